"""Ingest incoming capture files into the capture table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, sha2

from boardsift.operators.pages import is_valid
from boardsift.plans.quarantine import capture_quarantine, set_aside_captures
from boardsift.sources.runs import get_run_partitioned_table
from boardsift.sources.stored import StoredTable
from boardsift.sources.tables import RAW_LINE_COLUMN


def get_capture_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of valid captures, partitioned by run so jobs scan or retire only the runs they need."""
    return get_run_partitioned_table(spark, f"{output}/captures", sort_by=["kind"])


def ingest_captures(raw_captures: DataFrame, output: str) -> None:
    """Append valid captures to `captures` and invalid rows to `rejected_captures`, deduplicating both.

    Idempotent: re-ingesting the same files or restarting after an interruption adds only missing rows.
    """
    set_aside_captures(raw_captures, output)
    table = get_capture_table(raw_captures.sparkSession, output)
    new_captures = (
        raw_captures.filter(is_valid())
        .drop(RAW_LINE_COLUMN)
        .dropDuplicates(["capture_id"])
    )
    if table.exists():
        # A duplicate belongs to the same run as its original, so other runs need not be scanned.
        existing_captures = table.read_around(raw_captures)
        new_captures = new_captures.join(
            existing_captures, "capture_id", "left_anti"
        ).select(new_captures.columns)
    table.append(new_captures)


def build_ingest_audit(spark: SparkSession, output: str) -> DataFrame:
    """Return each ingested row's status, with the size and SHA-256 of its stored HTML."""
    accepted = get_capture_table(spark, output).read().withColumn("reason", lit("ok"))
    rejected = capture_quarantine(spark, output).read()
    return accepted.unionByName(rejected, allowMissingColumns=True).select(
        "capture_id",
        col("reason").alias("status"),
        "run_date",
        "keyword",
        "url",
        "captured_at",
        octet_length("html").cast("bigint").alias("html_bytes"),
        sha2("html", 256).alias("html_sha256"),
    )
