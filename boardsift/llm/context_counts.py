"""Count how often each byte follows each context, in a distributed table that scales with the corpus.

The table is sharded by context hash. Each block of texts sends one request per shard with its deduplicated
keys and receives their log odds, so no process has to load the whole table.
Keys, counts and log odds are shuffled as packed arrays, since per-row overhead would exceed the payload.
"""

import io
import struct
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first

from boardsift.llm import context_mixing
from boardsift.llm.batches import (
    GOLDEN_GAMMA,
    gives_memory_back,
    sizes_to_offsets,
    iter_text_chunks,
)
from boardsift.llm.context_mixing import Counts

_COUNT_CHUNK_BYTES = 2 << 20
_KEYS_PER_BATCH = 3 << 20
_COUNTS_SCHEMA = "shard BIGINT, keys BINARY, counts BINARY"
_HEADER_FORMAT = "<II"

Batches = Iterator[pa.RecordBatch]


def count_contexts(texts_df: DataFrame, num_shards: int) -> DataFrame:
    """Count the keys in the `text` column, returning one row of packed `keys` and `counts` per non-empty `shard`."""

    @gives_memory_back
    def count_partition(batches: Batches) -> Batches:
        leading_counts = (
            segments.count_leading() for segments in _iter_segment_chunks(batches)
        )
        for key_counts in map(
            Counts.completed, _accumulate_counts(leading_counts, _KEYS_PER_BATCH)
        ):
            for shard, indices in _partition_by_shard(key_counts.keys, num_shards):
                yield _serialize_counts(
                    shard, Counts(key_counts.keys[indices], key_counts.counts[indices])
                )

    def merge_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for key_counts in _accumulate_counts(map(_deserialize_counts, _rows(batches))):
            yield _serialize_counts(key[0].as_py(), key_counts)

    return (
        texts_df.mapInArrow(count_partition, _COUNTS_SCHEMA)
        .groupBy("shard")
        .applyInArrow(merge_shard, _COUNTS_SCHEMA)
    )


def odds_by_block(
    texts_df: DataFrame, counts_df: DataFrame, num_shards: int
) -> DataFrame:
    """Return rows of packed `keys` and their log `odds` for each `block` of `texts_df`; see `read_odds_table`."""

    def build_requests(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        @gives_memory_back
        def iter_shard_requests(batches: Batches) -> Batches:
            keys = context_mixing.collect_distinct_keys(_iter_segment_chunks(batches))
            for shard, indices in _partition_by_shard(keys, num_shards):
                yield pa.record_batch(
                    {
                        "block": [key[0].as_py()],
                        "shard": [shard],
                        "keys": [_pack_keys(keys[indices])],
                    }
                )

        yield from iter_shard_requests(batches)

    requests_df = texts_df.groupBy("block").applyInArrow(
        build_requests, "block BIGINT, shard BIGINT, keys BINARY"
    )
    combined_df = requests_df.unionByName(
        counts_df, allowMissingColumns=True
    ).repartition(num_shards, "shard")
    counts_first_df = combined_df.sortWithinPartitions(
        "shard", asc_nulls_first("block")
    )
    return counts_first_df.mapInArrow(
        _answer_odds_requests, "block BIGINT, keys BINARY, odds BINARY"
    )


def read_odds_table(responses: pa.Table) -> context_mixing.OddsTable:
    """Build the mixer's lookup table from the rows that `odds_by_block` returns for one block."""
    return context_mixing.OddsTable(
        (_unpack_keys(row["keys"]), _unpack_odds(row["odds"]))
        for row in _rows(responses.to_batches())
    )


@gives_memory_back
def _answer_odds_requests(batches: Batches) -> Batches:
    for _, shard_rows in groupby(_rows(batches), lambda row: row["shard"]):
        shard_counts = Counts(np.empty(0, np.uint64), np.empty(0, np.int64))
        for row in shard_rows:
            if row["block"] is None:
                shard_counts = _deserialize_counts(row)
            else:
                odds = _pack_odds(shard_counts.log_odds(_unpack_keys(row["keys"])))
                yield pa.record_batch(
                    {"block": [row["block"]], "keys": [row["keys"]], "odds": [odds]}
                )


def _iter_segment_chunks(batches: Batches) -> Iterator[context_mixing.Segments]:
    for chunk in iter_text_chunks(
        (batch["text"] for batch in batches), _COUNT_CHUNK_BYTES
    ):
        yield context_mixing.Segments.of_texts(pc.ascii_lower(chunk))


def _accumulate_counts(
    parts: Iterable[Counts], flush_threshold: float = np.inf
) -> Iterator[Counts]:
    """Sum partial counts, yielding and resetting the running total whenever it reaches `flush_threshold` keys."""
    buffer, num_keys = [], 0
    for part in parts:
        buffer.append(part)
        if (num_keys := num_keys + len(part.keys)) >= 1.5 * len(buffer[0].keys):
            buffer = [Counts.total(buffer)]
            if (num_keys := len(buffer[0].keys)) >= flush_threshold:
                yield buffer.pop()
                num_keys = 0
    if buffer:
        yield Counts.total(buffer) if len(buffer) > 1 else buffer.pop()


def _partition_by_shard(
    keys: np.ndarray, num_shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each non-empty shard with the indices of its keys, in order. Keys with the same context share a shard."""
    shard_ids = (((keys >> 8) * GOLDEN_GAMMA >> 32) * num_shards >> 32).astype(
        np.min_scalar_type(num_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    offsets = sizes_to_offsets(np.bincount(shard_ids))
    return (
        (shard, order[offsets[shard] : offsets[shard + 1]])
        for shard in np.flatnonzero(np.diff(offsets)).tolist()
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _serialize_counts(shard: int, key_counts: Counts) -> pa.RecordBatch:
    packed_counts = _compress_arrays(_to_byte_planes(key_counts.counts))
    return pa.record_batch(
        {
            "shard": [shard],
            "keys": [_pack_keys(key_counts.keys)],
            "counts": [packed_counts],
        }
    )


def _deserialize_counts(row: dict) -> Counts:
    (planes,) = _decompress_arrays(row["counts"])
    return Counts(
        _unpack_keys(row["keys"]),
        _from_byte_planes(planes.reshape(8, -1)).view(np.int64),
    )


def _pack_keys(keys: np.ndarray) -> bytes:
    """Compress keys sorted in ascending order. Each distinct context is stored once, delta-encoded."""
    deltas = np.diff(keys >> 8, prepend=np.uint64(0))
    is_new = deltas > 0
    return _compress_arrays(
        keys.astype(np.uint8),
        np.packbits(is_new),
        *_to_byte_planes(deltas.compress(is_new)),
    )


def _unpack_keys(packed: bytes) -> np.ndarray:
    next_bytes, flags, *planes = _decompress_arrays(packed)
    contexts = np.cumulative_sum(_from_byte_planes(planes), include_initial=True)
    return (
        contexts.take(np.unpackbits(flags, count=len(next_bytes)).cumsum(dtype=np.intp))
        << 8
        | next_bytes
    )


def _pack_odds(odds: np.ndarray) -> bytes:
    """Run-length encode and compress log odds, since most bits have the same log odds as the previous bit."""
    bit_odds = odds.view(np.uint8)
    is_run_start = np.ones(len(bit_odds), bool)
    is_run_start[1:] = bit_odds[1:] != bit_odds[:-1]
    return _compress_arrays(np.packbits(is_run_start), bit_odds.compress(is_run_start))


def _unpack_odds(packed: bytes) -> np.ndarray:
    flags, values = _decompress_arrays(packed)
    deltas = np.unpackbits(flags)
    deltas[np.flatnonzero(deltas.view(bool))] = np.diff(values, prepend=np.uint8(0))
    return deltas.cumsum(dtype=np.uint8).view(np.uint64)


def _to_byte_planes(values: np.ndarray) -> np.ndarray:
    """Transpose 64-bit values into byte planes (all first bytes, all second bytes, etc.) for better compression."""
    return values.view(np.uint8).reshape(-1, 8).T.copy()


def _from_byte_planes(planes: Iterable[np.ndarray]) -> np.ndarray:
    return np.stack(list(planes), axis=1).view(np.uint64).ravel()


def _compress_arrays(*arrays: np.ndarray) -> bytes:
    """Compress each byte array separately, prefixed by a header with its uncompressed and compressed sizes."""
    bodies = (pa.compress(array.ravel(), "zstd", asbytes=True) for array in arrays)
    return b"".join(
        struct.pack(_HEADER_FORMAT, array.size, len(body)) + body
        for array, body in zip(arrays, bodies)
    )


def _decompress_arrays(packed: bytes) -> Iterator[np.ndarray]:
    stream = io.BytesIO(packed)
    while header := stream.read(struct.calcsize(_HEADER_FORMAT)):
        raw_size, compressed_size = struct.unpack(_HEADER_FORMAT, header)
        yield np.frombuffer(
            pa.decompress(stream.read(compressed_size), raw_size, "zstd"), np.uint8
        )
