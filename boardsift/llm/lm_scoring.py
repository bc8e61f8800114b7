"""Score documents by their likelihood under a language model trained on the corpus.

The model is a byte-level context mixer (see `context_mixing`). A word unigram model of the same corpus
provides a baseline. Both treat a text as ASCII-lowercased words followed by an end-of-document token.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    sequence,
    struct,
)
from pyspark.sql.types import StructType

from boardsift.llm import context_mixing
from boardsift.llm.batches import (
    gives_memory_back,
    sizes_to_offsets,
    offsets_to_parent_indices,
    split_words,
    iter_text_chunks,
)
from boardsift.llm.context_counts import count_contexts, odds_by_block, read_odds_table
from boardsift.llm.frames import hash_to_block, prepare_text_for_udf
from boardsift.llm.shipping import PortableBroadcast
from boardsift.session import materialize, stage

SMOOTHING = 0.1
SHARD_BYTES, BLOCK_BYTES = 16 << 20, 24 << 20
_CHUNK_BYTES = 8 << 20
_TEXTS_PER_BATCH = 1024
_ROW_BYTES = 32
# Four length buckets per doubling, up to the maximum text size of 2 GB.
_LENGTH_LEVELS = 73
_MAX_COMMON_WORD_BYTES = 32
_METRICS_SCHEMA = "n_tokens BIGINT, known BIGINT, gain DOUBLE, rare_words ARRAY<STRING>, bits DOUBLE, bytes BIGINT"


@dataclass(frozen=True)
class CorpusModel:
    """Word and context statistics of the training corpus.

    `word_counts` holds each `word` and its `count`. `context_counts` holds the counts for each context, split
    into `shards` shards. Both grow with the corpus. `n_tokens` and `n_types` include the end-of-document
    token, which occurs `n_documents` times.
    """

    word_counts: DataFrame
    n_documents: int
    n_tokens: int
    n_types: int
    context_counts: DataFrame
    shards: int


def train_corpus_model(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> CorpusModel:
    """Count words and contexts in the full `text` of all rows, including duplicates. Null is treated as empty.

    Contexts get one shard per `shard_bytes` of text. This controls task memory and does not affect the counts.
    """
    texts = docs.select(prepare_text_for_udf(docs).alias("text"))
    partial_counts = texts.mapInArrow(_count_words, "word STRING, count BIGINT")
    word_counts = stage(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    vocab_size, num_words = word_counts.agg(
        count("*"), coalesce(F.sum("count"), lit(0))
    ).first()
    num_docs, num_shards = _count_rows_and_partitions(texts, shard_bytes)
    context_counts = materialize(count_contexts(texts, num_shards))
    return CorpusModel(
        word_counts,
        num_docs,
        num_words + num_docs,
        vocab_size + (num_docs > 0),
        context_counts,
        num_shards,
    )


def _count_rows_and_partitions(
    texts: DataFrame, partition_bytes: int
) -> tuple[int, int]:
    """Return the row count and the partition count for a target size of `partition_bytes`."""
    num_rows, text_bytes = texts.agg(
        count("*"), coalesce(F.sum(octet_length("text")), lit(0))
    ).first()
    return num_rows, _choose_partition_count(
        texts, text_bytes + num_rows * _ROW_BYTES, partition_bytes
    )


def _choose_partition_count(texts: DataFrame, size: int, partition_bytes: int) -> int:
    """Return how many partitions of `partition_bytes` are needed for `size` bytes, with at least one per core."""
    return max(
        -(-size // partition_bytes), texts.sparkSession.sparkContext.defaultParallelism
    )


def _partition_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Assign texts to blocks of roughly equal size and repartition by `block`.

    Scoring a block takes one step per byte of its longest text, so long texts are bucketed by length.
    The buckets occupy consecutive byte ranges, and each row is hashed to an offset in its bucket's range.
    """
    row_bytes = octet_length("text").cast("long") + _ROW_BYTES
    bucket = floor(
        4 * log2(greatest(row_bytes * _TEXTS_PER_BATCH / _CHUNK_BYTES, lit(1)))
    )
    bytes_by_bucket = dict(texts.groupBy(bucket).agg(F.sum(row_bytes)).collect())
    sizes = [bytes_by_bucket.get(bucket_id, 1) for bucket_id in range(_LENGTH_LEVELS)]
    num_blocks = _choose_partition_count(texts, sum(sizes), block_bytes)
    offset = lit(sizes_to_offsets(sizes).tolist())[bucket] + hash_to_block(
        struct("doc_id", "text"), lit(sizes)[bucket]
    )
    # Use more partitions than blocks so that few blocks hash to the same task.
    return texts.withColumn(
        "block", floor(offset / sum(sizes) * num_blocks)
    ).repartition(4 * num_blocks, "block")


@gives_memory_back
def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in iter_text_chunks((batch["text"] for batch in batches), _CHUNK_BYTES):
        word_counts = pc.value_counts(split_words(pc.ascii_lower(texts))[0])
        yield pa.record_batch(
            {"word": word_counts.field("values"), "count": word_counts.field("counts")}
        )


def score_documents(
    docs: DataFrame,
    model: CorpusModel,
    max_common_words: int = 1 << 19,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per row of `docs`, with its `doc_id` and the scores of its full `text`.

    - `score`: the log10 probability under the context mixer. `bits_per_byte` is the code length per byte.
    - `base_score`: the sum of `log10((c + 0.1) / (N + 0.1 * (V + 1)))` over its `n_tokens` tokens, where c is
      the token's training count, N the total training token count (`train_tokens`) and V the vocabulary size.
    - `n_known`: the number of tokens with c above 0.

    Up to `max_common_words` frequent, short words are broadcast and all others are looked up by a join, so
    counts are exact and no hot key is shuffled. A null or empty text has only the end-of-document token. Rows
    are scored independently regardless of id, and other columns are ignored. An empty model gives 8 bits per byte.

    A task scores about `block_bytes` of text at a time, and loads only the contexts of that text. Smaller
    blocks use less memory and give the same scores.
    """
    texts = docs.select("doc_id", prepare_text_for_udf(docs).alias("text"))
    partitioned = _partition_into_blocks(texts, block_bytes)
    odds = odds_by_block(partitioned, model.context_counts, model.shards)
    # Duplicate rows hash to the same block, so they are scored only once.
    distinct_docs = partitioned.groupBy("block", "doc_id", "text").agg(
        count("*").alias("copies")
    )
    schema = StructType(
        [
            *distinct_docs.select("doc_id", "copies").schema,
            *StructType.fromDDL(_METRICS_SCHEMA),
        ]
    )
    cogrouped = distinct_docs.groupBy("block").cogroup(odds.groupBy("block"))
    metrics = cogrouped.applyInArrow(_make_scorer(model, max_common_words), schema)
    keyed_metrics = stage(metrics.withColumn("row", monotonically_increasing_id()))
    rare_word_metrics = (
        keyed_metrics.select("row", explode("rare_words").alias("word"))
        .join(model.word_counts, "word")
        .groupBy("row")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("count") / SMOOTHING + 1)).alias("rare_gain"),
        )
    )
    unknown_score = float(
        np.log10(SMOOTHING / (model.n_tokens + SMOOTHING * (model.n_types + 1)))
    )
    copy_index = explode(sequence(lit(1), "copies"))
    return (
        keyed_metrics.join(rare_word_metrics, "row", "left")
        .withColumn("copy", copy_index)
        .select(
            "doc_id",
            "n_tokens",
            (col("known") + coalesce("rare_known", lit(0))).alias("n_known"),
            lit(model.n_tokens).cast("long").alias("train_tokens"),
            (
                col("n_tokens") * unknown_score
                + col("gain")
                + coalesce("rare_gain", lit(0.0))
            ).alias("base_score"),
            (col("bits") * -float(np.log10(2))).alias("score"),
            (col("bits") / col("bytes")).alias("bits_per_byte"),
        )
    )


def _get_common_words(word_counts: DataFrame, limit: int) -> pa.Table:
    """Return at most `limit` of the most frequent short words, using a histogram to avoid a sort."""
    short_words = word_counts.filter(octet_length("word") <= _MAX_COMMON_WORD_BYTES)
    bucket = floor(4 * log2("count"))
    running_total, min_bucket = 0, 1 << 30
    for bucket_id, num_words in sorted(
        short_words.groupBy(bucket).agg(count("*")).collect(), reverse=True
    ):
        if (running_total := running_total + num_words) <= limit:
            min_bucket = bucket_id
    return short_words.filter(bucket >= min_bucket).toArrow().combine_chunks()


def _make_scorer(
    model: CorpusModel, max_common_words: int
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a function that computes task-local metrics. `gain` is how much known tokens score above unknown ones."""
    common_words = _get_common_words(model.word_counts, max_common_words)
    gains = np.append(np.log10(common_words["count"].to_numpy() / SMOOTHING + 1), 0.0)
    broadcast_vocab = PortableBroadcast(
        model.word_counts.sparkSession, (common_words["word"].combine_chunks(), gains)
    )
    num_train_docs = model.n_documents

    def score_chunk(docs: pa.Table, odds_table: context_mixing.OddsTable) -> pa.Table:
        known_words, word_gains = broadcast_vocab.value
        words, offsets = split_words(pc.ascii_lower(docs["text"].combine_chunks()))
        word_ids = (
            pc.index_in(words, known_words.cast(words.type)).fill_null(-1).to_numpy()
        )
        rare_offsets = sizes_to_offsets(word_ids < 0)[offsets]
        bits, sizes = [], []
        for start in range(0, len(docs), _TEXTS_PER_BATCH):
            bounds = offsets[start : start + _TEXTS_PER_BATCH + 1]
            segments = context_mixing.Segments(
                words.slice(bounds[0], bounds[-1] - bounds[0]), bounds - bounds[0]
            )
            bits.append(context_mixing.compute_code_lengths(segments, odds_table))
            sizes.append(segments.text_bytes)
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "copies": docs["copies"],
                "n_tokens": np.diff(offsets) + 1,
                "known": np.diff(offsets)
                - np.diff(rare_offsets)
                + (num_train_docs > 0),
                "gain": np.bincount(
                    offsets_to_parent_indices(offsets), word_gains[word_ids], len(docs)
                )
                + np.log10(num_train_docs / SMOOTHING + 1),
                "rare_words": pa.ListArray.from_arrays(
                    rare_offsets, words.filter(pa.array(word_ids < 0))
                ),
                "bits": np.concatenate(bits),
                "bytes": np.concatenate(sizes),
            }
        )

    def score_block(docs: pa.Table, block_odds: pa.Table) -> pa.Table:
        @gives_memory_back
        def score_chunks(chunks: Iterator[np.ndarray]) -> Iterator[pa.Table]:
            odds_table = read_odds_table(block_odds)
            yield from (
                score_chunk(docs.take(indices), odds_table) for indices in chunks
            )

        # Sort by length so that texts in the same batch finish after a similar number of steps.
        sizes = pc.binary_length(docs["text"]).to_numpy()
        order = np.argsort(-sizes)
        split_points = (
            np.flatnonzero(np.diff(sizes_to_offsets(sizes[order])[:-1] // _CHUNK_BYTES))
            + 1
        )
        return pa.concat_tables(score_chunks(iter(np.split(order, split_points))))

    return score_block
