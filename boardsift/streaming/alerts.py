"""Streaming alerts for new and closed postings."""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_set,
    count,
    date_add,
    session_window,
    size,
)
from pyspark.sql.streaming import StreamingQuery

from boardsift.board import DEFAULT_BOARD, Board
from boardsift.functions.times import to_utc_instant
from boardsift.operators.extraction import (
    extract_company,
    extract_job_id,
    extract_job_title,
)
from boardsift.operators.pages import is_successful_attempt, read_loads
from boardsift.schemas import SIGHTING_KEY
from boardsift.session import materialize
from boardsift.sources.stored import StoredTable
from boardsift.streaming.feed import Feed, deduplicate_within_batches


def stream_new_posting_alerts(
    feed: Feed, history: DataFrame, output: str, board: Board = DEFAULT_BOARD
) -> list[StreamingQuery]:
    """Append one row to `alerts` for each (keyword, job ID) pair that is not in `history`.

    Historical pairs are stored in `known_pairs`, which is rewritten only when the history's input files
    change. They are kept out of streaming state, which holds one small entry per alert to prevent duplicates.
    """
    alert_key = ["keyword", "job_id"]
    known_pairs = StoredTable(feed.spark, f"{output}/known_pairs")
    history_version = sha256(
        "\n".join(sorted(history.inputFiles())).encode()
    ).hexdigest()
    known_pairs.overwrite(
        history.select(alert_key).dropna().distinct(), batch=history_version
    )
    sightings = (
        read_loads(feed.read("captures"), board, detail_parts=("title", "h1"))
        .filter((col("kind") == "detail") & is_successful_attempt())
        .withColumnRenamed("url", "link")
        .transform(extract_job_id)
        .transform(extract_company)
        .transform(extract_job_title)
        .dropna(subset=["job_id", "job_title"])
        .select(*alert_key, "capture_id", "link", "company", "job_title")
    )
    new_postings = deduplicate_within_batches(sightings, alert_key).join(
        known_pairs.read(), alert_key, "left_anti"
    )
    return [feed.append_to(new_postings.dropDuplicates(alert_key), output, "alerts")]


def get_closings_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table that `stream_closed_postings` appends to."""
    return StoredTable(spark, f"{output}/closings")


def stream_closed_postings(
    feed: Feed, output: str, absent_days: int = 3, grace_days: int = 0
) -> list[StreamingQuery]:
    """Append a posting's active period to `closings` once it has been absent from all searches for `absent_days`.

    An active period is a session window over run dates, which closes when the watermark reaches its end.
    The watermark lags the latest date by `grace_days`. Late records, whose own window the watermark has
    already passed, are excluded and written to `late_records` instead.
    """
    sightings = feed.read("past_postings").select("job_id", *SIGHTING_KEY)
    sessions = (
        sightings.withColumn("seen_at", to_utc_instant(col("run_date")))
        .withWatermark("seen_at", f"{grace_days} days")
        .groupBy("job_id", session_window("seen_at", f"{24 * absent_days} hours"))
        .agg(
            collect_set("run_date").alias("days"), count("job_id").alias("n_identified")
        )
    )
    # Records with a null job ID must still advance the watermark. Filter on an aggregate, because a
    # filter on the ID itself would be pushed down below the watermark.
    closings = sessions.filter(col("n_identified") > 0).select(
        "job_id",
        array_min("days").alias("first_date"),
        array_max("days").alias("last_date"),
        date_add(array_max("days"), absent_days).alias("closed_on"),
        size("days").cast("bigint").alias("days_seen"),
    )

    def write_batch(df: DataFrame, batch_id: str) -> None:
        is_late = to_utc_instant(date_add("run_date", absent_days)) <= feed.watermark(
            "closings", batch_id
        )
        df = materialize(df.filter(col("closed_on").isNotNull() | is_late))
        if not (late_df := df.filter(is_late)).isEmpty():
            StoredTable(feed.spark, f"{output}/late_records").append(
                late_df.select(sightings.columns), batch_id
            )
        get_closings_table(feed.spark, output).append(
            df.dropna(subset="closed_on").select(closings.columns), batch_id
        )

    # Run closings and raw sightings through a single query so that both use the same watermark.
    return [
        feed.for_each_batch(
            closings.unionByName(sightings, allowMissingColumns=True),
            "closings",
            write_batch,
        )
    ]
