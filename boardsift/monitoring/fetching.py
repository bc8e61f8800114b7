"""Page load metrics for the collector: blocking, retries, redundant loads, page sizes and ingestion latency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    concat,
    count,
    count_if,
    flatten,
    lag,
    lit,
    octet_length,
    percentile_approx,
    row_number,
    size,
    when,
)

from boardsift.board import DEFAULT_BOARD, Board
from boardsift.functions.text import digest
from boardsift.functions.times import millis_between, to_epoch_minute, from_epoch_minute
from boardsift.operators.extraction import extract_postings
from boardsift.operators.pages import (
    MAX_ATTEMPTS,
    is_allowed_attempt,
    is_valid,
    read_loads,
    read_titles,
    get_usable_detail_pages,
)
from boardsift.schemas import CRITERIA_FIELDS, RUN_KEY

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def retry_yield(captures: DataFrame, board: Board = DEFAULT_BOARD) -> DataFrame:
    """Count URLs per date, page kind and outcome: succeeded on a given attempt, blocked or unfinished."""
    url_key = [*RUN_KEY, "kind", "url"]
    first_success = F.min(when(~col("blocked"), col("attempt")))
    outcome = (
        when(first_success.isNotNull(), concat(lit("attempt_"), first_success))
        .when(size(collect_set("attempt")) == MAX_ATTEMPTS, "blocked")
        .otherwise("unfinished")
    )
    total_urls = F.sum("n_addresses").over(Window.partitionBy("run_date", "kind"))
    return (
        read_titles(captures, board)
        .filter(is_allowed_attempt())
        .select(*url_key, "capture_id", "attempt", "blocked")
        .distinct()
        .groupBy(url_key)
        .agg(outcome.alias("outcome"), count("*").alias("n_loads"))
        .groupBy("run_date", "kind", "outcome")
        .agg(count("*").alias("n_addresses"), F.sum("n_loads").alias("n_loads"))
        .withColumn("share", col("n_addresses") / total_urls)
    )


def wall_storms(
    captures: DataFrame, board: Board = DEFAULT_BOARD, min_loads: int = 3
) -> DataFrame:
    """Find intervals of consecutive minutes that each have at least `min_loads` loads, half or more of them blocked."""
    spike_minutes = (
        read_titles(captures.filter(is_valid()), board)
        .select(
            "capture_id",
            "keyword",
            "blocked",
            to_epoch_minute(col("captured_at")).alias("minute"),
        )
        .distinct()
        .groupBy("minute")
        .agg(
            count("*").alias("n_loads"),
            count_if("blocked").alias("n_walls"),
            collect_set(when(col("blocked"), col("keyword"))).alias("keywords"),
        )
        .filter((col("n_loads") >= min_loads) & (2 * col("n_walls") >= col("n_loads")))
    )
    # This unpartitioned window sorts at most one row per minute, regardless of how many pages were loaded.
    spike_id = col("minute") - row_number().over(Window.orderBy("minute"))
    keywords = array_distinct(flatten(collect_set("keywords")))
    return (
        spike_minutes.withColumn("storm", spike_id)
        .groupBy("storm")
        .agg(
            from_epoch_minute(F.min("minute")).alias("storm_start"),
            from_epoch_minute(F.max("minute") + 1).alias("storm_end"),
            F.sum("n_loads").alias("n_loads"),
            F.sum("n_walls").alias("n_walls"),
            size(keywords).cast("bigint").alias("n_keywords"),
        )
        .drop("storm")
    )


def redundant_loads(captures: DataFrame, board: Board = DEFAULT_BOARD) -> DataFrame:
    """Count each run's detail pages that are new, unchanged or changed since their previous load."""
    with_sizes = captures.withColumn("html_bytes", octet_length("html"))
    pages = extract_postings(get_usable_detail_pages(read_loads(with_sizes, board)))
    content_hash = digest("company", "job_title", *CRITERIA_FIELDS, "descriptions")
    # A link has at most one usable page per run, which bounds the size of each window partition.
    prev_hash = lag("content").over(Window.partitionBy("link").orderBy(*RUN_KEY))
    is_unchanged = col("unchanged")
    return (
        pages.select(*RUN_KEY, "link", "html_bytes", content_hash.alias("content"))
        .withColumn("unchanged", col("content") == prev_hash)
        .groupBy(*RUN_KEY)
        .agg(
            count("*").alias("n_pages"),
            count_if(is_unchanged.isNull()).alias("n_first"),
            count_if(is_unchanged).alias("n_unchanged"),
            count_if(~is_unchanged).alias("n_changed"),
            F.sum(when(is_unchanged, col("html_bytes")).otherwise(0)).alias(
                "unchanged_bytes"
            ),
        )
    )


def compute_capture_quantiles(captures: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute approximate quantiles of page size and ingestion latency per date and page kind.

    The relative rank error is at most 1/`accuracy`.
    """
    metrics = captures.filter(col("kind").isin("search", "detail")).select(
        "run_date",
        "kind",
        octet_length("html").cast("bigint").alias("html_bytes"),
        millis_between(col("captured_at"), col("stored_at")).alias("delay_ms"),
    )
    return (
        metrics.unpivot(
            ["run_date", "kind"], ["html_bytes", "delay_ms"], "metric", "value"
        )
        .dropna(subset="value")
        .groupBy("run_date", "kind", "metric")
        .agg(
            count("*").alias("n_values"),
            percentile_approx("value", list(QUANTILES.values()), accuracy).alias(
                "quantiles"
            ),
            F.max("value").alias("max_value"),
        )
        .select(
            "run_date",
            "kind",
            "metric",
            "n_values",
            *(col("quantiles")[i].alias(name) for i, name in enumerate(QUANTILES)),
            "max_value",
        )
    )
