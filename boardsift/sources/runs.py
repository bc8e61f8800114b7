"""Tables that store one result per run. Rerunning a date and keyword replaces its previous result."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from boardsift.schemas import RUN_KEY
from boardsift.sources.stored import StoredTable, read_stored_table


def get_run_partitioned_table(
    spark: SparkSession, path: str, key: Sequence[str] = RUN_KEY, **layout
) -> StoredTable:
    """Return a table with one partition per run, so each run can be read or replaced independently."""
    return StoredTable(spark, path, key, ["run_date"], spread_by="keyword", **layout)


def write_runs(
    postings: DataFrame,
    path: str,
    file_format: str = "parquet",
    runs: DataFrame | None = None,
) -> None:
    """Write postings partitioned by run, overwriting only the affected runs.

    `runs` lists the requested runs, so that old rows are also deleted for runs with no results.
    """
    table = get_run_partitioned_table(
        postings.sparkSession, path, sort_by=["first_seen"], file_format=file_format
    )
    table.replace(postings, runs)


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """Read the postings written by `write_runs`."""
    return read_stored_table(spark, path)


def write_per_run(
    rows: DataFrame,
    path: str,
    runs: DataFrame,
    order: Sequence[str] = (),
    key: Sequence[str] = RUN_KEY,
) -> StoredTable:
    """Replace the rows of `runs` in a table partitioned by run date and sorted by run key and `order`."""
    sort_by = [*(name for name in key if name != "run_date"), *order]
    table = StoredTable(rows.sparkSession, path, key, ["run_date"], sort_by)
    table.replace(rows, runs)
    return table
