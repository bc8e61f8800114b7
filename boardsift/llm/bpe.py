"""Encode and decode texts with a byte-level BPE vocabulary. Neither step requires a shuffle.

Token ids are packed into binary values as little-endian uint32, the format that trainers read.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, octet_length

from boardsift.llm.batches import TOKEN_ID_DTYPE, gives_memory_back, iter_text_chunks
from boardsift.llm.byte_pairs import Vocabulary
from boardsift.llm.frames import prepare_text_for_udf, unique_column_name
from boardsift.llm.pre_tokens import SPLIT_PATTERN, make_splitter
from boardsift.llm.shipping import PortableBroadcast
from boardsift.llm.token_cache import TokenCache

_CHUNK_BYTES = 3 << 20


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    pattern: str = SPLIT_PATTERN,
    decode: bool = False,
) -> DataFrame:
    """Tokenize the full `text` and add `ids` and `n_tokens`. Each match of `pattern` is encoded separately.

    The ids match tiktoken's `encode_ordinary`, so special token strings are treated as ordinary text.
    If `decode` is set, the same worker also adds `decoded`, as `decode_ids` would, for round-trip checks.

    Null or empty text produces no ids. Rows are encoded independently, regardless of their id. Other columns
    pass through, but any that share a name with an output column are replaced.
    """
    split = make_splitter(pattern)
    broadcast = PortableBroadcast(
        docs.sparkSession, (vocabulary, TokenCache(vocabulary.encode))
    )
    output_cols = ["ids", "decoded"] if decode else ["ids"]

    @arrow_udf(", ".join(f"{name} BINARY" for name in output_cols))
    @gives_memory_back
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_vocabulary, cache = broadcast.value
        for texts in iter_text_chunks(batches, _CHUNK_BYTES):
            ids = cache.encode_texts(*split(texts))
            yield pa.StructArray.from_arrays(
                [ids, local_vocabulary.decode(ids)] if decode else [ids], output_cols
            )

    temp_col = unique_column_name(docs, "encoded")
    encoded = docs.withColumn(
        temp_col, encode.asNondeterministic()(prepare_text_for_udf(docs))
    )
    encoded = encoded.withColumns(
        {name: col(temp_col)[name] for name in output_cols}
    ).drop(temp_col)
    return encoded.withColumn(
        "n_tokens", (octet_length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long")
    )


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `ids` into a `decoded` column. Null ids decode to empty bytes, and an unknown id raises an error.

    The result is binary because a slice of a text's ids may end in the middle of a multi-byte character.
    """
    broadcast = PortableBroadcast(encoded.sparkSession, vocabulary)

    @arrow_udf("BINARY")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(broadcast.value.decode, iter_text_chunks(batches, 1 << 20))

    return encoded.withColumn("decoded", decode(coalesce("ids", lit(b""))))
