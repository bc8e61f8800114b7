"""Run metrics, fetch failures and extraction issues, reported as tables instead of log lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    format_string,
    lit,
    posexplode_outer,
    when,
)

from boardsift.board import DEFAULT_BOARD
from boardsift.functions.links import job_id
from boardsift.functions.times import format_timestamp
from boardsift.operators.history import distinct_run_dates
from boardsift.operators.links import join_details, matches_keyword, posting_link
from boardsift.operators.ordering import keep_last
from boardsift.operators.pages import is_successful_attempt, get_usable_detail_pages
from boardsift.schemas import RUN_KEY, RUN_LINK_KEY

# Daily run summary template. Arguments: postings retrieved, start time, end time and mail subject.
SUMMARY_FORMAT = (
    "Completed run with total of %s jobs retrieved\nStart time: %s\nEnd time: %s\n\n%s"
)


def unique_link_counts(links: DataFrame) -> DataFrame:
    """Count links per run from the output of `count_links`. Runs without links are omitted."""
    return links.groupBy(*RUN_KEY).agg(count("*").alias("unique_links"))


def compute_link_funnel(search_pages: DataFrame) -> DataFrame:
    """Count each run's pages, anchors, anchors passing each link filter, and remaining unique links."""
    anchors = search_pages.select(
        *RUN_KEY, posexplode_outer("hrefs").alias("anchor_no", "href")
    )
    flagged_anchors = anchors.withColumns(
        {"matching": matches_keyword(), "link": posting_link()}
    )
    return flagged_anchors.groupBy(*RUN_KEY).agg(
        count_if(coalesce("anchor_no", lit(0)) == 0).alias("n_pages"),
        count("href").alias("n_anchors"),
        count_if("matching").alias("n_matching"),
        count("link").alias("n_kept"),
        count_distinct("link").alias("unique_links"),
    )


def get_expected_runs(searches: DataFrame, run_dates: DataFrame) -> DataFrame:
    """Return every combination of listed keyword and distinct `run_date` in `run_dates`."""
    return searches.select(
        explode(distinct_run_dates(run_dates)).alias("run_date"), "keyword"
    )


def find_failed_fetches(
    runs: DataFrame, links: DataFrame, loads: DataFrame
) -> DataFrame:
    """Return the searches in `runs` and the `links` that have no usable page, with a failure reason.

    A search has an empty `link`, and fails only if none of its result pages is usable.
    """
    request_key = [*RUN_KEY, "kind", "link"]
    requests = runs.select(
        *RUN_KEY, lit("search").alias("kind"), lit("").alias("link")
    ).union(links.select(*RUN_KEY, lit("detail"), "link"))
    load_counts = (
        loads.withColumn(
            "link", when(col("kind") == "detail", col("url")).otherwise("")
        )
        .select(
            *request_key,
            "capture_id",
            "blocked",
            is_successful_attempt().alias("usable")
        )
        .distinct()
        .groupBy(*request_key)
        .agg(
            count("*").alias("n_loads"),
            count_if("blocked").alias("n_walls"),
            count_if("usable").alias("n_usable"),
        )
    )
    reason = (
        when(col("n_loads") == 0, "never_loaded")
        .when(col("n_walls") > 0, "blocked")
        .otherwise("unusable")
    )
    return (
        requests.join(load_counts, request_key, "left")
        .fillna(0, ["n_loads", "n_walls", "n_usable"])
        .filter(col("n_usable") == 0)
        .select(*request_key, reason.alias("reason"), "n_loads", "n_walls")
    )


def missing_elements() -> Column:
    """Return the names of the elements missing from a `link`'s parsed page. Empty elements count as present."""
    sources = {
        "job_id": job_id("link"),
        "company": col("title"),
        "job_title": col("h1"),
        "description": col("blocks"),
    }
    return array_compact(
        array(*(when(source.isNull(), issue) for issue, source in sources.items()))
    )


def find_extraction_issues(links: DataFrame, loads: DataFrame) -> DataFrame:
    """Return one row for each element missing from each numbered link's page."""
    loads_with_issues = (
        loads.withColumn("link", col("url"))
        .withColumn("issues", missing_elements())
        .drop("link")
    )
    return join_details(links, get_usable_detail_pages(loads_with_issues)).select(
        *RUN_LINK_KEY, explode("issues").alias("issue"), "idx"
    )


def build_run_summary(
    postings: DataFrame,
    run_dates: DataFrame,
    run_log: DataFrame,
    subject: str = DEFAULT_BOARD.mail_subject,
) -> DataFrame:
    """Return the raw posting count, start and end times, and summary message per date in `run_dates`.

    Uses the last run started on each date. The message is null if no run started or that run crashed.
    """
    posting_counts = (
        postings.select("run_date", lit(1).alias("found"))
        .union(run_dates.select("run_date", lit(0)))
        .groupBy("run_date")
        .agg(F.sum("found").alias("jobs_retrieved"))
    )
    run_starts = run_log.withColumn("run_date", col("started_at").cast("date"))
    run_times = keep_last(run_starts, ["run_date"], ["started_at", "run_id"]).select(
        "run_date",
        format_timestamp(col("started_at")).alias("start_time"),
        format_timestamp(col("ended_at")).alias("end_time"),
    )
    message = format_string(
        SUMMARY_FORMAT, "jobs_retrieved", "start_time", "end_time", lit(subject)
    )
    return posting_counts.join(run_times, "run_date", "left").withColumn(
        "message", when(col("end_time").isNotNull(), message)
    )
