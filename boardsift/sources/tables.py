"""Read the input tables with their declared schemas."""

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, collect_set, when
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from boardsift.schemas import TABLE_SCHEMAS
from boardsift.sources.stored import StoredTable, read_stored_table

RAW_LINE_COLUMN = "raw_line"


def load_table(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    table_name: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Load Parquet or JSON Lines files with the schema of `table_name`, in batch or streaming mode.

    For `captures`, a malformed JSON line becomes a row of nulls with the original text in
    `raw_line`, so that it can be quarantined. For any other table, it fails the job.
    """
    if (table_name, file_format) != ("captures", "json"):
        return reader.load(
            path, file_format, TABLE_SCHEMAS[table_name], mode="FAILFAST"
        )
    schema = f"{TABLE_SCHEMAS[table_name]}, {RAW_LINE_COLUMN} STRING"
    df = reader.load(
        path, file_format, schema, columnNameOfCorruptRecord=RAW_LINE_COLUMN
    )
    is_valid = col(RAW_LINE_COLUMN).isNull()
    return df.withColumns({name: when(is_valid, col(name)) for name in df.columns[:-1]})


def repartition_small_scan(df: DataFrame, id_column: str) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. Large scans are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, id_column)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def scan_captures(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read captured pages from Parquet or JSON Lines files, repartitioning for parsing if needed."""
    return repartition_small_scan(
        load_table(spark.read, path, "captures", file_format), "capture_id"
    )


class Tables:
    """The input tables, each read from `<folder>/<name>.parquet` unless overridden in `paths`.

    An override may point to a `StoredTable`, JSON Lines files (if it ends in .json or .jsonl), or
    Parquet files.
    """

    def __init__(self, spark: SparkSession, folder: str | None, **paths: str):
        self.spark = spark
        self._folder = folder
        self._paths = paths

    def _read(self, table_name: str) -> DataFrame:
        if (path := self._paths.get(table_name)) is None:
            if self._folder is None:
                raise ValueError(
                    f"No place was given for the input table {table_name}."
                )
            return load_table(
                self.spark.read, f"{self._folder}/{table_name}.parquet", table_name
            )
        if StoredTable(self.spark, path).exists():
            return read_stored_table(self.spark, path).select(
                StructType.fromDDL(TABLE_SCHEMAS[table_name]).names
            )
        file_format = (
            "json" if path.rstrip("/").endswith((".json", ".jsonl")) else "parquet"
        )
        return load_table(self.spark.read, path, table_name, file_format)

    @cached_property
    def searches(self) -> DataFrame:
        """The configured searches, one row per keyword."""
        return self._read("searches")

    @cached_property
    def captures(self) -> DataFrame:
        """All pages loaded by the collector."""
        return repartition_small_scan(self._read("captures"), "capture_id")

    @cached_property
    def run_log(self) -> DataFrame:
        """One row per collector invocation."""
        return self._read("run_log")

    @cached_property
    def past_postings(self) -> DataFrame:
        """Raw records from previous runs."""
        return self._read("past_postings")

    @cached_property
    def run_files(self) -> DataFrame:
        """One row per upload of a JSON result document."""
        return repartition_small_scan(self._read("run_files"), "object_key")

    @cached_property
    def sheet_rows(self) -> DataFrame:
        """Spreadsheet rows produced by the earliest runs."""
        return self._read("sheet_rows")

    @cached_property
    def watch_terms(self) -> DataFrame:
        """Terms to search for in descriptions."""
        return self._read("watch_terms")

    @cached_property
    def pages(self) -> DataFrame:
        """Web pages from other sites."""
        return repartition_small_scan(self._read("pages"), "page_id")

    @cached_property
    def labelled_titles(self) -> DataFrame:
        """Job titles with manually labelled roles."""
        return self._read("labelled_titles")

    @cached_property
    def labelled_descriptions(self) -> DataFrame:
        """Job descriptions with manually labelled requirements."""
        return self._read("labelled_descriptions")


def filter_by_run_dates(df: DataFrame, run_dates: Sequence[date] | None) -> DataFrame:
    """Filter `df` to `run_dates`, or return all rows if None. The filter enables partition pruning."""
    return df if run_dates is None else df.filter(col("run_date").isin(list(run_dates)))


def collect_run_dates(df: DataFrame) -> list[date]:
    """Collect the distinct run dates in `df`. The result is small, with at most one entry per day."""
    return df.agg(collect_set("run_date")).collect()[0][0]
