"""Views over historical records, where a posting can appear under multiple dates and keywords."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, max_by, sort_array, struct, when

from boardsift.operators.ordering import keep_last
from boardsift.schemas import SIGHTING_KEY


def filter_with_job_id(records: DataFrame) -> DataFrame:
    """Keep records that have a job id."""
    return records.filter(col("job_id").isNotNull())


def filter_with_description(records: DataFrame) -> DataFrame:
    """Keep records that have both a job id and a description."""
    return filter_with_job_id(records).filter(col("descriptions").isNotNull())


def latest_postings(records: DataFrame) -> DataFrame:
    """Return the latest record with a description for each job id."""
    return keep_last(filter_with_description(records), ["job_id"], SIGHTING_KEY)


def get_first_seen_dates(records: DataFrame) -> DataFrame:
    """Return each job id's earliest run date across all searches as `first_date`."""
    return (
        filter_with_job_id(records)
        .groupBy("job_id")
        .agg(F.min("run_date").alias("first_date"))
    )


def get_latest_postings_with_first_date(records: DataFrame) -> DataFrame:
    """Return the result of `get_latest_postings` joined with each job id's `first_date`."""
    return latest_postings(records).join(get_first_seen_dates(records), "job_id")


def online_spans(records: DataFrame, *fields: str) -> DataFrame:
    """Return `first_date`, `last_date` and the latest non-null value of each of `fields` per job id."""
    latest_values = (
        max_by(name, when(col(name).isNotNull(), struct(*SIGHTING_KEY))).alias(name)
        for name in fields
    )
    return (
        filter_with_job_id(records)
        .groupBy("job_id")
        .agg(
            F.min("run_date").alias("first_date"),
            F.max("run_date").alias("last_date"),
            *latest_values
        )
    )


def min_run_date(records: DataFrame) -> Column:
    """Return the earliest run date in `records` as a scalar subquery."""
    return records.agg(F.min("run_date")).scalar()


def max_run_date(records: DataFrame) -> Column:
    """Return the latest run date in `records` as a scalar subquery."""
    return records.agg(F.max("run_date")).scalar()


def distinct_run_dates(records: DataFrame) -> Column:
    """Return the distinct run dates, ascending, as a scalar subquery (at most one element per day)."""
    return records.agg(sort_array(collect_set("run_date"))).scalar()
