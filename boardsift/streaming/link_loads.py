"""Match links on incoming search pages to their detail page loads."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    explode_outer,
    floor,
    lit,
    make_dt_interval,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from boardsift.board import DEFAULT_BOARD, Board
from boardsift.functions.times import millis_between, to_epoch_minute
from boardsift.operators.joins import semi_join, look_up
from boardsift.operators.links import posting_link
from boardsift.operators.pages import TITLE_ONLY, is_successful_attempt, read_loads
from boardsift.schemas import RUN_KEY, RUN_LINK_KEY
from boardsift.session import materialize
from boardsift.sources.runs import get_run_partitioned_table
from boardsift.sources.stored import StoredTable
from boardsift.streaming.feed import Feed


def get_link_loads_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table maintained by `stream_link_loads`."""
    return StoredTable(
        spark, f"{output}/link_loads", ["search_id", "link"], ["run_date"]
    )


def stream_link_loads(
    feed: Feed, output: str, board: Board = DEFAULT_BOARD, wait_minutes: int = 10
) -> list[StreamingQuery]:
    """Upsert each link impression and its first page load within `wait_minutes` into the `link_loads` table.

    Either event may arrive first or arbitrarily late, so a watermarked stream-stream join would drop
    matches. Instead, both are stored in the `link_events` table. Each micro-batch reads only the
    partitions of its own runs and recomputes the matches for its links.
    """

    def upsert_batch(captures: DataFrame, batch_id: str) -> None:
        events_table = get_run_partitioned_table(feed.spark, f"{output}/link_events")
        new_events = materialize(
            build_link_events(read_loads(captures, board, detail_parts=TITLE_ONLY))
        )
        events_table.append(new_events, batch_id)
        affected_events = semi_join(
            events_table.read_around(new_events), new_events.select(*RUN_LINK_KEY)
        )
        get_link_loads_table(feed.spark, output).replace(
            match_loads(affected_events, wait_minutes), batch=batch_id
        )

    return [feed.for_each_batch(feed.read("captures"), "link_loads", upsert_batch)]


def build_link_events(loads: DataFrame) -> DataFrame:
    """Return one row per link impression on a search page (`shown` is true) and one per link load."""
    is_impression = col("kind") == "search"
    link = when(is_impression, posting_link()).otherwise(col("url"))
    return (
        loads.filter(is_successful_attempt())
        .withColumn("href", explode_outer("hrefs"))
        .select(
            *RUN_KEY,
            link.alias("link"),
            is_impression.alias("shown"),
            "capture_id",
            "captured_at",
        )
        .dropna(subset="link")
    )


def match_loads(events: DataFrame, wait_minutes: int) -> DataFrame:
    """Forward as-of join each link impression to its earliest load within `wait_minutes`, inclusive.

    To avoid pairing every impression with every load, each link's distinct timestamps are grouped into
    time buckets of `wait_minutes`, and each load is also copied into the preceding bucket. A single
    descending window pass per bucket then finds the next load for every timestamp.
    """
    is_impression = col("shown")
    event_key = [*RUN_LINK_KEY, "captured_at"]
    bucket = floor(to_epoch_minute(col("captured_at")) / wait_minutes)
    load = when(col("load_id").isNotNull(), struct("captured_at", "load_id"))
    buckets = when(load.isNull(), array(bucket)).otherwise(array(bucket, bucket - 1))
    lookahead_window = Window.partitionBy(*RUN_LINK_KEY, "slot").orderBy(
        desc("captured_at")
    )
    wait_time = col("next.captured_at") - col("captured_at")
    next_loads = (
        events.groupBy(event_key)
        .agg(
            F.min(when(~is_impression, col("capture_id"))).alias("load_id"),
            F.max(is_impression).alias("shown"),
        )
        .withColumn("slot", explode(buckets))
        .withColumn("next", F.min(load).over(lookahead_window))
        .filter(is_impression & (col("slot") == bucket))
        .filter(wait_time <= make_dt_interval(mins=lit(wait_minutes)))
        .select(*event_key, "next")
    )
    return look_up(
        events.filter(is_impression).distinct(), next_loads, event_key, "left"
    ).select(
        "run_date",
        col("capture_id").alias("search_id"),
        "link",
        col("next.load_id").alias("detail_id"),
        millis_between(col("captured_at"), col("next.captured_at")).alias("wait_ms"),
    )
