"""Similarity functions for sets represented as arrays of distinct values."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    arrow_udf,
    bit_count,
    call_function,
    lit,
    pmod,
    shiftright,
    size,
    struct,
    transform,
    xxhash64,
)

from boardsift.functions.arrays import let

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SKETCH_FIELDS = [f"bits_{index}" for index in range(8)]


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Compute the Jaccard similarity (intersection over union). At least one set must be non-empty."""
    intersection_size = size(array_intersect(left, right))
    return intersection_size / (size(left) + size(right) - intersection_size)


def parity_sketch(members: Column | str) -> Column:
    """Return a struct of the set's `size` and a 512-bit bitmap in which each member flips one bit."""

    def build_word(hashes: Column, index: int) -> Column:
        bucket = F.filter(
            hashes, lambda h: pmod(shiftright(h, 6), len(_SKETCH_FIELDS)) == index
        )
        masks = transform(
            bucket,
            lambda h: call_function(
                "shiftleft", lit(1).cast("long"), (h % 64).cast("int")
            ),
        )
        return aggregate(
            masks, lit(0).cast("long"), lambda acc, mask: acc.bitwiseXOR(mask)
        )

    def build_sketch(hashes: Column) -> Column:
        bitmap_words = (
            build_word(hashes, index).alias(name)
            for index, name in enumerate(_SKETCH_FIELDS)
        )
        return struct(size(hashes).alias("size"), *bitmap_words)

    return let(transform(members, lambda member: xxhash64(member)), build_sketch)


def jaccard_upper_bound(left: Column, right: Column) -> Column:
    """Compute an upper bound on `jaccard` from two `parity_sketch` values (Sandes, Teodoro and Melo, 2020).

    The Hamming distance between the sketches is a lower bound on the size of the symmetric difference.
    """
    hamming_distance = sum(
        bit_count(left[name].bitwiseXOR(right[name])) for name in _SKETCH_FIELDS
    )
    total_size = left["size"] + right["size"]
    return (total_size - hamming_distance) / (total_size + hamming_distance)


def minhash_bands(
    members: Column | str, num_bands: Column | int, rows_per_band: Column | int
) -> Column:
    """Compute one MinHash LSH key per band for a set.

    Two non-empty sets share a band's key with probability jaccard ** `rows_per_band`.
    """

    @arrow_udf("array<bigint>")
    def hash_bands(
        sets: pa.Array, band_counts: pa.Array, row_counts: pa.Array
    ) -> pa.Array:
        hashes = np.split(
            sets.flatten().to_numpy().view(np.uint64),
            np.cumsum(sets.value_lengths().to_numpy())[:-1],
        )
        shapes = list(zip(band_counts.to_pylist(), row_counts.to_pylist()))
        max_permutations = max(
            band_count * row_count for band_count, row_count in shapes
        )
        multipliers = (
            np.random.default_rng(0).integers(
                2**64, size=max_permutations, dtype=np.uint64
            )
            | 1
        )
        keys = []
        for set_hashes, shape in zip(hashes, shapes):
            signature = np.outer(set_hashes, multipliers[: shape[0] * shape[1]]).min(
                axis=0, initial=2**64 - 1
            )
            keys.append(signature.reshape(shape).sum(axis=1).view(np.int64))
        return pa.array(keys, pa.list_(pa.int64()))

    return hash_bands(
        transform(members, lambda member: xxhash64(member)),
        lit(num_bands),
        lit(rows_per_band),
    )
