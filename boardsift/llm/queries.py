"""Queries that apply each corpus operator to a full table. Each takes a SparkSession and a folder of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from boardsift.llm.bpe import encode_texts
from boardsift.llm.byte_pairs import Vocabulary
from boardsift.llm.embedding_dedup import group_near_duplicate_vectors
from boardsift.llm.inputs import (
    BYTE_VOCABULARY,
    PACKING_TOKENIZER,
    read_table,
    resolve_tokenizer_path,
)
from boardsift.llm.language import identify_language, train_language_model
from boardsift.llm.line_dedup import drop_duplicate_lines
from boardsift.llm.lm_scoring import score_documents, train_corpus_model
from boardsift.llm.near_dedup import NearDuplicateConfig, group_near_duplicates
from boardsift.llm.packing import pack_documents
from boardsift.llm.secret_scan import PATTERNS, RANDOM, scan_secrets
from boardsift.llm.sharding import assign_shards
from boardsift.llm.top_k import embedding_to_terms, search_top_k

# Brute-force DuckDB reference query for `top_inner_products`.
TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS weights
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT asked.vec_id AS query_id, stored.vec_id, list_dot_product(asked.weights, stored.weights)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS stored ON asked.vec_id <> stored.vec_id
    WHERE asked.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
"""


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents", "doc_id")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document's id hashes to `fold`. Documents with a null id belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's matches at cosine similarity 0.9 or higher, its duplicate group and its keep flag."""
    return group_near_duplicate_vectors(
        read_table(spark, folder, "embeddings", "vec_id")
    )


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 other vectors by inner product for each vector whose id is a multiple of 100."""
    vectors = read_table(spark, folder, "embeddings", "vec_id").withColumn(
        "terms", embedding_to_terms(col("embedding"))
    )
    return search_top_k(vectors.filter(col("vec_id") % 100 == 0), vectors)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    packed = pack_documents(
        _read_documents(spark, folder), resolve_tokenizer_path(PACKING_TOKENIZER)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and keep flag, using two-word shingles."""
    return group_near_duplicates(
        _read_documents(spark, folder), NearDuplicateConfig(shingle_words=2)
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked `held_out` from training."""
    docs = _read_documents(spark, folder)
    held_out = _in_fold(2, 4)
    model = train_language_model(docs.filter(~held_out))
    return identify_language(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's position in 24 shards of equal row count, with its stored size and checksum."""
    text = coalesce("text", lit(""))
    return assign_shards(_read_documents(spark, folder), 24).select(
        "doc_id",
        (octet_length(text).cast("long") + 8).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def byte_pair_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded bytes."""
    vocabulary = Vocabulary.from_file(resolve_tokenizer_path(BYTE_VOCABULARY))
    return encode_texts(_read_documents(spark, folder), vocabulary, decode=True).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of its pattern-matched spans, and all its spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    return scan_secrets(_read_documents(spark, folder), whole_matches=True).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        size(filter_by_kind(RANDOM)).cast("long").alias("n_random"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log probability, excluding the 10% marked `held_out` from training."""
    docs = _read_documents(spark, folder)
    held_out = _in_fold(0, 10)
    scored = score_documents(docs, train_corpus_model(docs.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines, keeping first occurrences, and return each document's text and dropped line count."""
    return drop_duplicate_lines(_read_documents(spark, folder)).select(
        "doc_id", "text", "n_lines_dropped"
    )
