"""Tokenise documents and pack them into training sequences, splitting only those that are too long.

Token ids are stored as binary values of little-endian unsigned 32-bit integers, the format trainers read.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    desc,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from boardsift.llm.batches import (
    TOKEN_ID_DTYPE,
    to_python_list,
    to_binary_array,
    get_bytes_and_offsets,
    gives_memory_back,
    sizes_to_offsets,
    concat_ranges,
    split_words,
    iter_text_chunks,
)
from boardsift.llm.best_fit import plan_best_fit
from boardsift.llm.frames import prepare_text_for_udf, unique_column_name
from boardsift.llm.shipping import PortableBroadcast
from boardsift.llm.token_cache import TokenCache
from boardsift.operators.joins import broadcast_if_small
from boardsift.operators.ordering import number_rows
from boardsift.session import stage

_CHUNK_BYTES = 2 << 20
_WORDS_PER_BATCH = 512


def ignores_whitespace(tokenizer: Tokenizer) -> bool:
    """Check on a sample whether whitespace is only a delimiter, so texts can be encoded word by word."""
    sample = " One  two,\tthree's\r\n4 5\v6\f(seven) . "
    per_word_ids = [
        token
        for word in sample.split()
        for token in tokenizer.encode(word, add_special_tokens=False).ids
    ]
    return per_word_ids == tokenizer.encode(sample, add_special_tokens=False).ids


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    encoded = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in to_python_list(texts)
    )
    return pa.array(
        [np.array(ids, TOKEN_ID_DTYPE).tobytes() for ids in encoded], pa.binary()
    )


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Encode words in batches, using character offsets to map each token back to its word."""
    encoded_batches = [pa.array([], pa.binary())]
    for start in range(0, len(words), _WORDS_PER_BATCH):
        batch = to_python_list(words.slice(start, _WORDS_PER_BATCH))
        encoded = tokenizer.encode(" ".join(batch), add_special_tokens=False)
        word_starts = sizes_to_offsets([len(word) + 1 for word in batch])
        offsets = np.searchsorted(
            [token_start for token_start, _ in encoded.offsets], word_starts
        )
        encoded_batches.append(
            to_binary_array(np.array(encoded.ids, TOKEN_ID_DTYPE), offsets)
        )
    return pa.concat_arrays(encoded_batches)


def _split_token_ids(encoded: pa.Array, capacity: int, eos_id: int) -> pa.Array:
    """Append `eos_id` to each text's token ids and split them into pieces of at most `capacity` tokens."""
    data, offsets = get_bytes_and_offsets(encoded)
    offsets = offsets // TOKEN_ID_DTYPE.itemsize
    ids = np.insert(data.view(TOKEN_ID_DTYPE), offsets[1:], eos_id)
    offsets += np.arange(len(offsets))
    counts = -(-np.diff(offsets) // capacity)
    starts = (
        np.repeat(offsets[:-1], counts)
        + concat_ranges(np.zeros_like(counts), counts) * capacity
    )
    return pa.ListArray.from_arrays(
        sizes_to_offsets(counts), to_binary_array(ids, np.append(starts, len(ids)))
    )


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenise documents into one row per piece: `doc_id`, `piece` (zero-based), `start`, `length` and `ids`.

    Each document is encoded with the `tokenizers` library, without special tokens, and ends with `eos_id`;
    a null or empty text yields only `eos_id`. Only documents longer than `capacity` are split, into full
    pieces plus a remainder. Every row is a separate document, regardless of id. Other columns are ignored.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if ignores_whitespace(tokenizer):
        cache = TokenCache(partial(_encode_words, tokenizer))
        encoder = PortableBroadcast(
            docs.sparkSession, lambda texts: cache.encode_texts(*split_words(texts))
        )
    else:
        encoder = PortableBroadcast(
            docs.sparkSession, partial(_encode_texts, tokenizer)
        )

    @arrow_udf("ARRAY<BINARY>")
    @gives_memory_back
    def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches, _CHUNK_BYTES):
            yield _split_token_ids(encoder.value(texts), capacity, eos_id)

    pieces = docs.select(
        "doc_id",
        posexplode_outer(encode_pieces(prepare_text_for_udf(docs))).alias(
            "piece", "ids"
        ),
    )
    start = col("piece").cast("long") * capacity
    length = (octet_length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long")
    return pieces.select(
        "doc_id", "piece", start.alias("start"), length.alias("length"), "ids"
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add `sequence_id` and `offset` to rows that have a `doc_id`, a `piece` and a `length` up to `capacity`.

    The result matches global best-fit decreasing bin packing at any table size: a packing plan is built
    from the piece counts per length, then each piece is ranked and its placement looked up by rank.
    Ties in length are broken by id and piece. Only ids and lengths are sorted.
    """
    row_id_col = unique_column_name(pieces, "row")
    placement_col = unique_column_name(pieces, "place")
    staged = stage(pieces.withColumn(row_id_col, monotonically_increasing_id()))
    clamped_length = least(greatest("length", lit(0)), lit(capacity + 1))
    steps = plan_best_fit(
        dict(staged.groupBy(clamped_length).count().collect()), capacity
    )
    plan = PortableBroadcast(
        pieces.sparkSession, np.array(steps, np.int64).reshape(-1, 5).T.copy()
    )

    @arrow_udf("sequence_id BIGINT, offset BIGINT")
    def get_placement(ranks: pa.Array) -> pa.Array:
        step = np.searchsorted(plan.value[0], ranks.to_numpy(), "right") - 1
        first_piece, first_bin, pieces_per_bin, offset, length = plan.value[:, step]
        bins_before, pieces_before = np.divmod(
            ranks.to_numpy() - first_piece, pieces_per_bin
        )
        columns = [
            pa.array(first_bin + bins_before),
            pa.array(offset + pieces_before * length),
        ]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    sort_keys = [desc("length"), "doc_id", "piece", row_id_col]
    ranked = number_rows(
        staged.select("length", "doc_id", "piece", row_id_col),
        "rank",
        sort_keys,
        start=0,
    )
    packed = staged.join(
        broadcast_if_small(
            ranked.select(row_id_col, get_placement("rank").alias(placement_col))
        ),
        row_id_col,
    )
    return packed.withColumns(
        {name: col(placement_col)[name] for name in ("sequence_id", "offset")}
    ).drop(row_id_col, placement_col)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Split documents into pieces (see `tokenize_and_split`) and assign each a sequence id and offset."""
    return pack_pieces(
        tokenize_and_split(docs, tokenizer_path, capacity, eos_id), capacity
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids`, plus its pieces' `doc_ids` and `offsets` for attention masks."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
