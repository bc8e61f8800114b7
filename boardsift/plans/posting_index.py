"""Maintain the posting index by upserting one current row per job ID."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    collect_list,
    first,
    greatest,
    last,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    map_zip_with,
    max_by,
    struct,
)

from boardsift.operators.history import filter_with_job_id
from boardsift.operators.ordering import keep_last
from boardsift.schemas import SIGHTING_KEY
from boardsift.sources.stored import StoredTable

INDEXED_FIELDS = ("company", "job_title", "level", "job_type", "descriptions", "link")
_RECORD_KEY = [*SIGHTING_KEY, "link"]


def _get_index_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable.by_hash(spark, f"{output}/posting_index", "job_id")


def _current_record_order() -> list[Column]:
    """Return sort keys that put the latest record with a description last, so a blank page cannot overwrite it."""
    return [col("descriptions").isNotNull(), *map(col, _RECORD_KEY)]


def _upsert_sightings(records: DataFrame, output: str, batch: str) -> DataFrame:
    """Append new, deduplicated sightings to `sightings` and return all stored sightings for the records' dates."""
    table = StoredTable(
        records.sparkSession, f"{output}/sightings", _RECORD_KEY, ["run_date"]
    )
    incoming = records.select(*_RECORD_KEY, "job_id").distinct()
    table.append(
        (
            incoming.join(table.read_around(records), _RECORD_KEY, "left_anti")
            if table.exists()
            else incoming
        ),
        batch,
    )
    return table.read_around(records)


def _summarize_by_job_id(records: DataFrame, all_sightings: DataFrame) -> DataFrame:
    """Return the sighting counts by date and the current record for each job ID in `records`."""
    counts_by_date = map_from_entries(collect_list(struct("run_date", "count")))
    sighting_counts = (
        all_sightings.groupBy("job_id", "run_date")
        .count()
        .groupBy("job_id")
        .agg(counts_by_date.alias("sightings_on"))
    )
    current = keep_last(
        records.select("job_id", *SIGHTING_KEY, *INDEXED_FIELDS),
        ["job_id"],
        _current_record_order(),
    )
    return sighting_counts.join(current, "job_id")


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge the incoming and stored summaries for each job ID."""
    counts_by_date = map_zip_with(
        first("sightings_on"),
        last("sightings_on"),
        lambda _, left, right: greatest(left, right),
    )
    current = max_by(
        struct(*SIGHTING_KEY, *INDEXED_FIELDS), struct(*_current_record_order())
    )
    return (
        summaries.groupBy("job_id")
        .agg(counts_by_date.alias("sightings_on"), current.alias("current"))
        .select("job_id", "sightings_on", "current.*")
    )


def upsert_batch(records: DataFrame, output: str, batch: str = "") -> None:
    """Upsert records into `posting_index`, routing those without a job ID to `unidentified`.

    Sightings are stored per date, and each batch recomputes the counts for its dates. Batches may
    therefore arrive out of order, overlap, be replayed, or cover only part of a date.
    """
    spark = records.sparkSession
    unidentified = records.filter(col("job_id").isNull()).dropDuplicates(_RECORD_KEY)
    StoredTable(spark, f"{output}/unidentified", key=_RECORD_KEY).replace(
        unidentified, batch=batch
    )
    identified = filter_with_job_id(records)
    _get_index_table(spark, output).merge(
        _summarize_by_job_id(identified, _upsert_sightings(identified, output, batch)),
        _merge_summaries,
        batch,
    )


def read_posting_index(spark: SparkSession, output: str) -> DataFrame:
    """Return the first and last seen dates, sighting count and current field values for each job ID."""
    total_sightings = aggregate(
        map_values("sightings_on"), lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return (
        _get_index_table(spark, output)
        .read()
        .select(
            "job_id",
            array_min(map_keys("sightings_on")).alias("first_date"),
            array_max(map_keys("sightings_on")).alias("last_date"),
            total_sightings.alias("sightings"),
            *INDEXED_FIELDS,
        )
    )
