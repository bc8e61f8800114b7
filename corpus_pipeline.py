"""Convert raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py DATA OUTPUT

Each stage reads the full, materialized output of the previous stage. All stages except the last
preserve their input columns. Handling of null texts, duplicate rows and other edge cases is
documented on each stage and the operator it calls. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from boardsift.llm.inputs import (
    PACKING_TOKENIZER,
    repartition_small_scan,
    resolve_tokenizer_path,
)
from boardsift.llm.language import UNDETERMINED, identify_language, train_language_model
from boardsift.llm.line_dedup import drop_duplicate_lines
from boardsift.llm.near_dedup import drop_near_duplicates
from boardsift.llm.packing import pack_documents
from boardsift.llm.secret_scan import mask_secrets
from boardsift.session import build_session, stage

MIN_LANGUAGE_SCORE = 0.5


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the id and text, nesting the original row in a struct so operators cannot overwrite its columns."""
    row_struct = struct("*").withField("text", lit(""))
    return repartition_small_scan(docs, "doc_id").select(
        "doc_id", "text", row_struct.alias("row")
    )


def _unwrap_rows(wrapped_docs: DataFrame) -> DataFrame:
    """Restore the original rows from the struct, using the current text."""
    return wrapped_docs.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _update_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or are not confidently classified as a labelled language.

    Unlabelled documents are classified like any other. If no document has a label, all are dropped.
    """
    scored = identify_language(
        _wrap_rows(docs), train_language_model(repartition_small_scan(docs, "doc_id"))
    )
    return _unwrap_rows(
        scored.filter(
            (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
        )
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that duplicate earlier ones, and drop documents left blank as a result."""
    deduped = drop_duplicate_lines(_wrap_rows(docs))
    return _update_char_count(
        _unwrap_rows(
            deduped.filter((col("n_lines_dropped") == 0) | col("text").rlike(r"\S"))
        )
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, based on five-word shingles."""
    return drop_near_duplicates(repartition_small_scan(docs, "doc_id"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets without dropping any documents."""
    return _update_char_count(mask_secrets(repartition_small_scan(docs, "doc_id")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document chunk and its position in a 2,048-token sequence."""
    return pack_documents(
        repartition_small_scan(docs, "doc_id"),
        resolve_tokenizer_path(PACKING_TOKENIZER),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_copies),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
