"""Track the edit history of postings as a type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    explode,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from boardsift.operators.history import filter_with_description
from boardsift.operators.ordering import keep_first, keep_last
from boardsift.schemas import ADVERTISEMENT_FIELDS
from boardsift.sources.stored import StoredTable


def _get_versions_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable.by_hash(spark, f"{output}/posting_versions", "job_id")


def _build_versions(snapshots: DataFrame) -> DataFrame:
    """Collapse consecutive unchanged snapshots into versions. Expects one snapshot per posting and date."""
    posting_window = Window.partitionBy("job_id").orderBy("run_date")
    change_exprs = (
        when(~col(name).eqNullSafe(lag(name).over(posting_window)), name)
        for name in ADVERTISEMENT_FIELDS
    )
    changed_fields = when(
        row_number().over(posting_window) > 1, concat_ws(",", *change_exprs)
    )
    is_new_version = ~col("changed").eqNullSafe("")
    version_window = Window.partitionBy("job_id", "version_no")
    return (
        snapshots.withColumn("changed", changed_fields)
        .withColumn("version_no", count_if(is_new_version).over(posting_window))
        .withColumn("sightings", collect_list("sighting").over(version_window))
        .filter(is_new_version)
        .select(
            "job_id",
            "version_no",
            col("run_date").alias("valid_from"),
            lead("run_date").over(posting_window).alias("valid_to"),
            "changed",
            *ADVERTISEMENT_FIELDS,
            "sightings",
        )
    )


def _rebuild_versions(versions: DataFrame) -> DataFrame:
    """Explode stored and incoming versions into daily snapshots and recompute each posting's versions."""
    snapshots = (
        versions.repartition("job_id")
        .select("job_id", *ADVERTISEMENT_FIELDS, explode("sightings").alias("sighting"))
        .withColumn("run_date", col("sighting.run_date"))
    )
    return _build_versions(
        keep_first(snapshots, ["job_id", "run_date"], [desc("sighting")])
    )


def merge_versions(records: DataFrame, output: str, batch: str = "") -> None:
    """Merge records into `posting_versions`, using each posting's last record per date as its snapshot.

    Each version stores its source sightings, one per date. This allows a subsequent batch to close
    it and a late-arriving batch to split it, and makes replaying a batch idempotent.
    """
    snapshots = keep_last(
        filter_with_description(records),
        ["job_id", "run_date"],
        ["keyword", "first_seen"],
    )
    snapshots = snapshots.withColumn(
        "sighting", struct("run_date", "keyword", "first_seen")
    )
    _get_versions_table(records.sparkSession, output).merge(
        _build_versions(snapshots), _rebuild_versions, batch
    )


def read_versions(spark: SparkSession, output: str) -> DataFrame:
    """Return all versions with their `changed` fields. Each is valid from its first date until the next begins."""
    return _get_versions_table(spark, output).read().drop("sightings")
