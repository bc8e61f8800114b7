"""Monitor the fraction of page loads blocked by a sign-in wall."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_dt_interval, window
from pyspark.sql.streaming import StreamingQuery

from boardsift.board import DEFAULT_BOARD, Board
from boardsift.operators.pages import is_valid, read_titles
from boardsift.sources.stored import StoredTable
from boardsift.streaming.feed import Feed, deduplicate_across_batches

WINDOW, SLIDE = "30 minutes", "10 minutes"


def wall_rates(spark: SparkSession, output: str) -> StoredTable:
    """Return the table maintained by `stream_wall_rates`."""
    return StoredTable(spark, f"{output}/wall_rates", key=["window_start", "kind"])


def stream_wall_rates(
    feed: Feed, output: str, board: Board = DEFAULT_BOARD, late_hours: int = 6
) -> list[StreamingQuery]:
    """Keep `wall_rates` up to date for each page kind and sliding event-time window.

    Windows are updated incrementally, so the latest ones are visible immediately. Captures that
    arrive more than `late_hours` late are excluded from the counts and appended to `late_captures`.
    """
    captures = feed.read("captures").filter(is_valid())
    delay = col("stored_at") - col("captured_at")
    is_late = delay > make_dt_interval(hours=lit(late_hours))

    def aggregate_rates(counts: DataFrame) -> DataFrame:
        sum_exprs = (F.sum(name).alias(name) for name in ("n_loads", "n_walls"))
        totals = counts.groupBy("window_start", "kind").agg(*sum_exprs)
        return totals.withColumn("wall_rate", col("n_walls") / col("n_loads"))

    def process_batch(loads: DataFrame, batch_id: str) -> None:
        counts = deduplicate_across_batches(
            loads, f"{output}/counted_captures", batch_id
        ).select(
            window("captured_at", WINDOW, SLIDE)["start"].alias("window_start"),
            "kind",
            lit(1).alias("n_loads"),
            col("blocked").cast("int").alias("n_walls"),
        )
        wall_rates(feed.spark, output).merge(
            aggregate_rates(counts), aggregate_rates, batch_id
        )

    captures_with_titles = read_titles(captures.filter(~is_late), board)
    loads = captures_with_titles.select(
        "capture_id", "run_date", "captured_at", "kind", "blocked"
    )
    return [
        feed.for_each_batch(loads, "wall_rates", process_batch),
        feed.append_to(captures.filter(is_late), output, "late_captures"),
    ]
