"""Sessionize each run's page loads to track progress and reveal stalls and restarts."""

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lag, lit, make_dt_interval
from pyspark.sql.streaming import StreamingQuery

from boardsift.functions.times import to_epoch_minute
from boardsift.schemas import RUN_KEY
from boardsift.sources.stored import StoredTable
from boardsift.streaming.feed import Feed, deduplicate_across_batches

_COUNT_COLUMNS = ("n_loads", "n_searches", "n_retries")


def load_sessions(spark: SparkSession, output: str) -> StoredTable:
    """Return the table maintained by `stream_load_sessions`."""
    return StoredTable(spark, f"{output}/load_sessions", RUN_KEY, ["run_date"])


def stream_load_sessions(
    feed: Feed, output: str, gap_minutes: int = 5
) -> list[StreamingQuery]:
    """Keep `load_sessions` up to date. A gap of more than `gap_minutes` starts a new session.

    Loads are pre-aggregated into time slots of `gap_minutes`, so a slot never spans two sessions
    and even the largest run reduces to a few hundred rows. Sessions are rebuilt from those slots
    after each micro-batch, which lets a late capture merge two sessions.
    """

    def aggregate_by_slot(intervals: DataFrame) -> DataFrame:
        return _merge_intervals(intervals.groupBy(*RUN_KEY, "slot"))

    def process_batch(captures: DataFrame, batch_id: str) -> None:
        loads = deduplicate_across_batches(
            captures, f"{output}/session_captures", batch_id
        ).select(
            *RUN_KEY,
            floor(to_epoch_minute(col("captured_at")) / gap_minutes).alias("slot"),
            col("captured_at").alias("first_load"),
            col("captured_at").alias("last_load"),
            lit(1).alias("n_loads"),
            (col("kind") == "search").cast("int").alias("n_searches"),
            (col("attempt") > 0).cast("int").alias("n_retries"),
        )
        slots_table = StoredTable(
            feed.spark, f"{output}/load_slots", [*RUN_KEY, "slot"], ["run_date"]
        )
        slots_table.merge(aggregate_by_slot(loads), aggregate_by_slot, batch_id)
        run_slots = slots_table.read_around(loads).join(
            loads.select(*RUN_KEY).distinct(), list(RUN_KEY), "left_semi"
        )
        load_sessions(feed.spark, output).replace(
            _sessionize(run_slots, gap_minutes), batch=batch_id
        )

    captures = feed.read("captures").select(
        "capture_id", *RUN_KEY, "kind", "attempt", "captured_at"
    )
    return [feed.for_each_batch(captures.dropna(), "load_sessions", process_batch)]


def _merge_intervals(intervals: GroupedData) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    return intervals.agg(
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
        *sum_exprs,
    )


def _sessionize(slots: DataFrame, gap_minutes: int) -> DataFrame:
    run_window = Window.partitionBy(*RUN_KEY).orderBy("slot")
    gap = col("first_load") - lag("last_load").over(run_window)
    flagged_slots = slots.withColumn(
        "resumed", gap > make_dt_interval(mins=lit(gap_minutes))
    )
    numbered_slots = flagged_slots.withColumn(
        "session_no", count_if("resumed").over(run_window)
    )
    return _merge_intervals(numbered_slots.groupBy(*RUN_KEY, "session_no")).drop(
        "session_no"
    )
