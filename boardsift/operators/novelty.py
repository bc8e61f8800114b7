"""Identify new postings and links that still need to be fetched."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_and,
    coalesce,
    col,
    desc,
    expr,
    getbit,
    length,
    lit,
    when,
)

from boardsift.operators.history import get_first_seen_dates
from boardsift.operators.joins import look_up
from boardsift.operators.links import LINK_ORDER
from boardsift.operators.ordering import number_rows
from boardsift.operators.pages import MAX_ATTEMPTS, is_allowed_attempt
from boardsift.schemas import RUN_KEY, RUN_LINK_KEY


def find_new_postings(current: DataFrame, *history: DataFrame) -> DataFrame:
    """Return the rows of `current` whose job id has no earlier run date in `history` or `current`.

    A row without an id counts as new. `list_no` numbers each run's rows by descending id. Ids are
    variable-length strings, so they are sorted by length first to get numeric order.
    """
    all_records = reduce(
        DataFrame.union, (df.select("job_id", "run_date") for df in (current, *history))
    )
    new_postings = (
        look_up(current, get_first_seen_dates(all_records), ["job_id"], "left")
        .filter(col("job_id").isNull() | (col("run_date") == col("first_date")))
        .select(current.columns)
    )
    job_id_desc = [length("job_id").desc_nulls_last(), desc("job_id"), "link"]
    return number_rows(new_postings, "list_no", job_id_desc, within=RUN_KEY)


def build_fetch_queue(
    links: DataFrame, loads: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Queue links with attempts remaining that were never fetched or always blocked, in link order."""
    attempts = (
        loads.filter((col("kind") == "detail") & is_allowed_attempt(max_attempts))
        .groupBy(*RUN_KEY, col("url").alias("link"))
        .agg(
            bit_or(expr("shiftleft(1L, attempt)")).alias("tried"),
            bool_and("blocked").alias("only_walls"),
        )
    )
    unused_attempts = (
        when(getbit("tried", lit(n)) == 0, n) for n in range(max_attempts)
    )
    pending_links = (
        links.join(attempts, list(RUN_LINK_KEY), "left")
        .fillna({"tried": 0, "only_walls": True})
        .withColumns(
            {
                "attempts_used": bit_count("tried"),
                "next_attempt": coalesce(*unused_attempts),
            }
        )
        .filter(col("only_walls") & col("next_attempt").isNotNull())
    )
    return number_rows(pending_links, "queue_no", LINK_ORDER, within=RUN_KEY).select(
        *RUN_LINK_KEY, "attempts_used", "next_attempt", "queue_no"
    )
