"""Identify languages with multinomial naive Bayes over hashed character n-grams."""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit

from boardsift.llm.batches import (
    to_python_list,
    to_code_points,
    gives_memory_back,
    sizes_to_offsets,
    iter_text_chunks,
)
from boardsift.llm.frames import prepare_text_for_udf, unique_column_name
from boardsift.llm.shipping import PortableBroadcast

UNDETERMINED = "und"
MAX_CELLS = 1 << 23
_CHUNK_BYTES = 128 << 10
_NGRAMS_PER_BATCH = 1 << 18
_SPACE_CODE_POINT = ord(" ")


@dataclass(frozen=True)
class LanguageModel:
    """The log probability of each n-gram bucket (rows) in each language (columns)."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    max_order: int


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalize texts to lowercase, space-padded words. Return code points, text offsets and a has-letter mask."""
    code_points = to_code_points(" " + "  ".join(to_python_list(texts)) + " ")
    offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy() + 2)
    char_map = np.bincount(code_points).astype(np.uint32)
    is_letter = np.zeros(len(char_map), bool)
    for code in np.flatnonzero(char_map).tolist():
        category = unicodedata.category(chr(code))[0]
        char_map[code], is_letter[code] = (
            ord(chr(code).lower()[0]) if category in "LM" else _SPACE_CODE_POINT
        ), category == "L"

    symbols = char_map.take(code_points)
    keep_mask = symbols != _SPACE_CODE_POINT
    keep_mask[1:] |= symbols[:-1] != _SPACE_CODE_POINT
    keep_mask[offsets[:-1]] = True
    sizes = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    return (
        symbols[keep_mask],
        sizes_to_offsets(sizes),
        np.logical_or.reduceat(is_letter.take(code_points), offsets[:-1]),
    )


def _iter_ngram_buckets(
    symbols: np.ndarray, offsets: np.ndarray, max_order: int, buckets: int
) -> Iterator[np.ndarray]:
    """For each order, yield the bucket of the n-gram ending at each symbol, or the sentinel `buckets` if none does."""
    hashes = np.zeros(len(symbols), np.uint32)
    prefix_positions = []
    for order in range(max_order):
        hashes = (np.roll(hashes ^ hashes >> 15, 1) + symbols) * np.uint32(0x9E3779B1)
        bucket_ids = (hashes >> (33 - buckets.bit_length())).astype(np.intp)
        for positions in prefix_positions:
            bucket_ids[positions] = buckets
        yield bucket_ids
        prefix_positions.append(np.minimum(offsets[:-1] + order, offsets[1:] - 1))


def train_language_model(
    docs: DataFrame, max_order: int = 4, bits: int = 18, smoothing: float = 0.1
) -> LanguageModel:
    """Train on all rows that have both `text` and `lang`. Duplicate rows are counted each time.

    Tasks count n-grams of 1 to `max_order` characters into `2 ** bits` buckets, and Spark sums the counts.
    With very many languages the number of buckets is reduced to keep the matrix within `MAX_CELLS`
    cells (32 MB). Languages whose texts contain no letters are excluded from the model.
    """
    labelled = docs.filter(col("lang").isNotNull())
    languages = sorted(
        row.lang
        for row in labelled.select("lang").distinct().limit(MAX_CELLS >> 8).collect()
    )
    if len(languages) == MAX_CELLS >> 8:
        raise ValueError(
            f"The column lang has {len(languages)} values or more, so it does not name languages."
        )
    buckets = 1 << min(bits, (MAX_CELLS // max(len(languages), 1)).bit_length() - 1)

    @gives_memory_back
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), buckets + 1), np.int64)
        doc_counts = np.zeros(len(languages), np.int64)
        for batch in batches:
            labels = pc.index_in(
                batch["lang"], pa.array(languages, batch["lang"].type)
            ).to_numpy()
            for label in np.unique(labels):
                for texts in iter_text_chunks(
                    [batch["text"].filter(pa.array(labels == label))], _CHUNK_BYTES
                ):
                    symbols, offsets, has_letter = _normalize_texts(texts)
                    doc_counts[label] += has_letter.sum()
                    for bucket_ids in _iter_ngram_buckets(
                        symbols, offsets, max_order, buckets
                    ):
                        bucket_ids[offsets[:-1][~has_letter]] = buckets
                        np.add.at(counts[label], bucket_ids, 1)
        # Reuse the sentinel bucket to store the document count.
        counts[:, buckets] = doc_counts
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "count": counts.ravel()[cells]})

    texts = labelled.select("lang", prepare_text_for_udf(docs).alias("text"))
    partial_counts = texts.mapInArrow(count_ngrams, "cell BIGINT, count BIGINT")
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((len(languages), buckets + 1))
    counts.ravel()[totals["cell"].to_numpy()] = totals["count"].to_numpy()

    observed_labels = np.flatnonzero(counts[:, buckets])
    doc_counts = counts[observed_labels, buckets]
    ngram_counts = counts[observed_labels, :buckets] + smoothing
    return LanguageModel(
        tuple(languages[label] for label in observed_labels),
        np.log(doc_counts / doc_counts.sum()),
        np.ascontiguousarray(
            np.log(ngram_counts / ngram_counts.sum(axis=1, keepdims=True)).T, np.float32
        ),
        max_order,
    )


def _predict(texts: pa.Array, model: LanguageModel, log_ratios: np.ndarray) -> pa.Array:
    """Multiply the sparse n-gram counts by `log_ratios` and return each text's best language and score."""
    symbols, offsets, has_letter = _normalize_texts(texts)
    log_ratio_sums = np.zeros((len(texts), len(model.languages)))
    for bucket_ids in _iter_ngram_buckets(
        symbols, offsets, model.max_order, len(log_ratios) - 1
    ):
        for start in range(0, len(bucket_ids), _NGRAMS_PER_BATCH):
            batch_offsets = np.clip(offsets - start, 0, _NGRAMS_PER_BATCH)
            text_indices = np.flatnonzero(np.diff(batch_offsets))
            batch_log_ratios = log_ratios.take(
                bucket_ids[start : start + _NGRAMS_PER_BATCH], axis=0
            )
            log_ratio_sums[text_indices] += np.add.reduceat(
                batch_log_ratios, batch_offsets[text_indices]
            )

    # Each character contributes one n-gram per order, so divide by `max_order` to correct for overcounting.
    log_odds = log_ratio_sums / model.max_order + model.log_priors
    scores = np.exp(
        log_odds.max(axis=1) - np.logaddexp.reduce(log_odds, axis=1, initial=0.0)
    )
    best_labels = np.where(has_letter, log_odds.argmax(axis=1), len(model.languages))
    columns = [
        pa.array([*model.languages, UNDETERMINED]).take(best_labels),
        pa.array(scores * has_letter),
    ]
    return pa.StructArray.from_arrays(columns, ["lang", "score"])


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of the full `text`, and its `score` from 0 to 1.

    The score is the posterior over the trained languages plus a background class with a uniform n-gram
    distribution, so text in an unknown script scores near 0. Ties are broken by language name. A text that
    is null or has no letters gets `und` and 0, as do all texts if the model is empty. Existing `lang_pred`
    and `score` columns are overwritten, and other columns pass through.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    broadcast_model = PortableBroadcast(docs.sparkSession, model)

    @arrow_udf("lang STRING, score DOUBLE")
    @gives_memory_back
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        log_likelihoods = broadcast_model.value.log_likelihoods
        log_ratios = np.pad(
            log_likelihoods + np.float32(np.log(len(log_likelihoods))), [(0, 1), (0, 0)]
        )
        for texts in iter_text_chunks(batches, _CHUNK_BYTES):
            yield _predict(texts, broadcast_model.value, log_ratios)

    pred_col = unique_column_name(docs, "prediction")
    predicted = docs.withColumn(
        pred_col, predict.asNondeterministic()(prepare_text_for_udf(docs))
    )
    return predicted.withColumns(
        {"lang_pred": col(pred_col)["lang"], "score": col(pred_col)["score"]}
    ).drop(pred_col)
