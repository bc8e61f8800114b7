"""Posting lifecycle reports: lifetimes, churn between runs, daily open counts and survival.

Records are first aggregated to one row per posting or per day, so every window partition is bounded
by the number of dates, regardless of how often a posting was seen.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    explode,
    get,
    inline,
    lag,
    lit,
    map_from_entries,
    product,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    unix_date,
    when,
)

from boardsift.operators.history import (
    distinct_run_dates,
    min_run_date,
    filter_with_job_id,
    max_run_date,
    online_spans,
)
from boardsift.schemas import RUN_KEY


def posting_lifetimes(records: DataFrame) -> DataFrame:
    """Compute how long each job id was online and how often it dropped out of search results.

    Gaps count only days on which data was collected, so a collection outage does not split an online period.
    """
    observations = (
        filter_with_job_id(records)
        .groupBy("job_id")
        .agg(
            sort_array(collect_set("run_date")).alias("days"),
            size(collect_set("keyword")).cast("bigint").alias("n_keywords"),
        )
    )
    day_numbers = transform("days", lambda day: array_position("calendar", day))
    absences = transform(
        "day_numbers",
        lambda day_number, i: coalesce(
            day_number - get("day_numbers", i - 1) - 1, lit(0)
        ),
    )
    first_date = array_min("days")
    last_date = array_max("days")
    return (
        observations.withColumn("calendar", distinct_run_dates(records))
        .withColumn("day_numbers", day_numbers)
        .withColumn("absences", absences)
        .select(
            "job_id",
            first_date.alias("first_date"),
            last_date.alias("last_date"),
            (datediff(last_date, first_date) + 1).alias("span_days"),
            size("days").cast("bigint").alias("days_seen"),
            "n_keywords",
            (size(array_remove("absences", 0)) + 1).cast("bigint").alias("n_spells"),
            array_max("absences").alias("longest_absence"),
            (last_date == array_max("calendar")).alias("is_open"),
        )
    )


def run_changes(records: DataFrame) -> DataFrame:
    """Count each run's new, returning, retained and removed job ids relative to the keyword's previous run."""
    last_seen = lag("run_date").over(
        Window.partitionBy("keyword", "job_id").orderBy("run_date")
    )
    previous_runs_window = (
        Window.partitionBy("keyword")
        .orderBy(unix_date("run_date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    conditions = {
        "n_new": col("last_seen").isNull(),
        "n_back": col("last_seen") < col("previous_date"),
        "n_kept": col("last_seen") == col("previous_date"),
    }
    run_size = col("n_new") + col("n_back") + col("n_kept")
    previous_run_size = lag(run_size, 1, 0).over(
        Window.partitionBy("keyword").orderBy("run_date")
    )
    return (
        records.select(*RUN_KEY, "job_id")
        .distinct()
        .withColumn("last_seen", last_seen)
        .groupBy(*RUN_KEY, "last_seen")
        .agg(count("job_id").alias("n_ids"))
        .withColumn("previous_date", F.max("run_date").over(previous_runs_window))
        .groupBy(*RUN_KEY, "previous_date")
        .agg(
            *(
                F.sum(when(cond, col("n_ids")).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            )
        )
        .withColumn("n_gone", previous_run_size - col("n_kept"))
    )


def open_postings_daily(records: DataFrame) -> DataFrame:
    """Count the postings opened, last seen and online per calendar day and industry."""
    spans = (
        online_spans(records, "industry2")
        .groupBy("industry2", "first_date", "last_date")
        .count()
    )

    def make_event(date_col: str, n_opened, n_last_seen):
        return struct(
            col(date_col).alias("on_date"),
            n_opened.alias("opened"),
            n_last_seen.alias("ended"),
        )

    n_postings = col("count")
    zero = lit(0).cast("bigint")
    events = array(
        make_event("first_date", n_postings, zero),
        make_event("last_date", zero, n_postings),
    )
    changes = struct(
        F.sum("opened").alias("n_opened"), F.sum("ended").alias("n_last_seen")
    )
    daily_changes = (
        spans.select(col("industry2").alias("industry"), inline(events))
        .groupBy("industry", "on_date")
        .agg(changes.alias("changes"))
        .groupBy("industry")
        .agg(
            map_from_entries(collect_list(struct("on_date", "changes"))).alias(
                "changes"
            )
        )
        .withColumn(
            "on_date", explode(sequence(min_run_date(records), max_run_date(records)))
        )
        .withColumn("changes", try_element_at("changes", "on_date"))
        .select("on_date", "industry", "changes.*")
        .fillna(0)
    )
    cumulative_window = Window.partitionBy("industry").orderBy("on_date")
    n_still_open = F.sum(col("n_opened") - col("n_last_seen")).over(cumulative_window)
    return daily_changes.withColumn("n_online", n_still_open + col("n_last_seen"))


def posting_survival(records: DataFrame, min_absent_days: int = 3) -> DataFrame:
    """Compute Kaplan-Meier estimates, by level, of the probability of staying online beyond each number of days.

    Postings seen on the first run date have an unknown start and are excluded. Those seen within the
    last `min_absent_days` days may still be online and are treated as right-censored.
    """
    duration_counts = (
        online_spans(records, "level")
        .filter(col("first_date") > min_run_date(records))
        .select(
            "level",
            (datediff("last_date", "first_date") + 1).alias("span_days"),
            (datediff(max_run_date(records), "last_date") >= min_absent_days).alias(
                "closed"
            ),
        )
        .groupBy("level", "span_days")
        .agg(count("*").alias("n_ids"), count_if("closed").alias("n_closed"))
    )
    level_window = Window.partitionBy("level")
    conditional_survival = 1 - col("n_closed") / col("n_at_risk")
    return (
        duration_counts.withColumn(
            "n_at_risk", F.sum("n_ids").over(level_window.orderBy(desc("span_days")))
        )
        .filter(col("n_closed") > 0)
        .withColumn(
            "survival",
            product(conditional_survival).over(level_window.orderBy("span_days")),
        )
        .select("level", "span_days", "n_at_risk", "n_closed", "survival")
    )
