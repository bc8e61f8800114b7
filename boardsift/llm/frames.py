"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    forall,
    lit,
    make_valid_utf8,
    pmod,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from boardsift.functions.batches import limit_batches
from boardsift.operators.joins import broadcast_if_small
from boardsift.operators.ordering import number_rows


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Append underscores to `candidate` until it does not collide with a column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def prepare_text_for_udf(docs: DataFrame) -> Column:
    """Return `sanitize_text()` and limit the size of batches sent to Python (see `limit_batches`)."""
    limit_batches(docs.sparkSession)
    return sanitize_text()


def fingerprint(value: Column) -> Column:
    """Return a 128-bit hash. A 64-bit hash would have collisions among 10^11 distinct values."""
    return struct(xxhash64(value).alias("high"), xxhash64(lit(1), value).alias("low"))


def hash_to_block(key: Column | str, num_blocks: Column | int, seed: int = 0) -> Column:
    """Hash `key` uniformly and deterministically to a block number in `[0, num_blocks)`."""
    return pmod(xxhash64(lit(seed), key), lit(num_blocks))


def is_finite_vector(vector: Column) -> Column:
    """Return whether a vector is non-null and has only finite components."""
    all_finite = forall(
        vector, lambda value: F.abs(value.cast("double")) < float("inf")
    )
    return coalesce(all_finite, lit(False))


def with_row_key(docs: DataFrame, key_col: str) -> DataFrame:
    """Add a unique row key that is stable across evaluations of the result.

    The key is `struct(doc_id, twin)`. `twin` is a zero-based row number among rows with the same id
    (including null), ordered by content hash. Only rows with duplicate ids are materialized, and a table
    with unique ids costs one scan of that column.
    """
    null_safe_id = struct("doc_id")
    id_counts = docs.groupBy(null_safe_id.alias(key_col)).agg(count("*").alias("rows"))
    duplicate_ids = id_counts.filter(col("rows") > 1).select(key_col)
    default_key = struct("doc_id", lit(0).cast("long").alias("twin"))
    if duplicate_ids.isEmpty():
        return docs.withColumn(key_col, default_key)

    duplicate_ids = broadcast_if_small(duplicate_ids)
    duplicate_docs = docs.join(duplicate_ids, null_safe_id == col(key_col), "left_semi")
    content_hash = xxhash64(to_json(struct("*")))
    nested = duplicate_docs.select(
        "doc_id", content_hash.alias("content"), struct("*").alias("row")
    )
    numbered = number_rows(
        nested.withColumn("part", spark_partition_id()),
        "twin",
        ["content", "part"],
        ["doc_id"],
        start=0,
    )
    unique_docs = docs.join(
        duplicate_ids, null_safe_id == col(key_col), "left_anti"
    ).withColumn(key_col, default_key)
    return unique_docs.union(
        numbered.select("row.*", struct("doc_id", "twin").alias(key_col))
    )
