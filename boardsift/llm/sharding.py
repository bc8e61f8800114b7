"""Deterministically shuffle and shard a corpus using a keyed permutation of its row numbers."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from boardsift.llm.batches import GOLDEN_GAMMA, mix64
from boardsift.llm.frames import unique_column_name, with_row_key
from boardsift.operators.ordering import number_rows


@dataclass(frozen=True)
class FeistelPermutation:
    """An invertible permutation of `range(size)`, computed without a lookup table.

    A balanced Feistel network permutes a domain whose size is the smallest power of four covering `size`.
    Out-of-range values are permuted again (cycle walking; Black and Rogaway, 2002), fewer than four times on average.
    """

    size: int
    seed: int = 0
    layers: int = 8

    def forward(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to their shuffled positions."""
        return self._walk(
            row_numbers, lambda left, right: self._network(left, right, self._keys())
        )

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to their row numbers."""
        return self._walk(
            positions,
            lambda left, right: self._network(right, left, self._keys()[::-1])[::-1],
        )

    @property
    def _half_bits(self) -> int:
        return max(1, ((self.size - 1).bit_length() + 1) // 2)

    def _keys(self) -> np.ndarray:
        mixed_seed = mix64(np.array([self.seed % 2**64], np.uint64))
        return mix64(
            mixed_seed
            + np.arange(1, self.layers + 1, dtype=np.uint64) * np.uint64(GOLDEN_GAMMA)
        )

    def _network(
        self, left: np.ndarray, right: np.ndarray, round_keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        for key in round_keys:
            left, right = right, left ^ mix64(right + key) >> (64 - self._half_bits)
        return left, right

    def _walk(self, values: np.ndarray, permute: Callable) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        bits = self._half_bits
        if (values >= self.size).any():
            raise ValueError(
                f"Only the numbers from 0 to {self.size - 1} are permuted."
            )
        pending = np.arange(len(values))
        while len(pending):
            left, right = permute(
                values[pending] >> bits, values[pending] & (1 << bits) - 1
            )
            values[pending] = left << bits | right
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add zero-based `shard` and `slot` (index within the shard) columns. Shard sizes differ by at most one row.

    Rows are numbered by `doc_id` (nulls first), and a `FeistelPermutation` maps each row number to a
    position p: shard `p % n_shards`, slot `p // n_shards`. The result depends on the ids and the seed,
    not on file layout or partitioning, and only ids are sorted. Every row, including duplicates, gets a
    unique slot regardless of its text. Existing `shard` and `slot` columns are overwritten; others pass through.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    key_col = unique_column_name(docs, "key")
    position_col = unique_column_name(docs, "position")
    keyed = with_row_key(docs, key_col)
    numbered = number_rows(keyed.select(key_col), "number", [key_col], start=0)
    permutation = FeistelPermutation(numbered.count(), seed)

    @arrow_udf("BIGINT")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    with_positions = keyed.join(
        numbered.select(key_col, permute("number").alias(position_col)), key_col
    )
    shard_columns = {
        "shard": (col(position_col) % n_shards).cast("int"),
        "slot": expr(f"{position_col} DIV {n_shards}"),
    }
    return with_positions.withColumns(shard_columns).drop(key_col, position_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by `shard`.

    A shard may span multiple files. Reading them in filename order yields its rows in slot order.
    """
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    ).write.parquet(path, partitionBy="shard")
