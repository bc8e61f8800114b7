"""Enforce retention on the capture table by archiving records from expired runs to the history table."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length

from boardsift.board import DEFAULT_BOARD, Board
from boardsift.operators.extraction import extract_linked_postings
from boardsift.operators.links import filter_listed_keywords
from boardsift.operators.pages import read_loads
from boardsift.schemas import RUN_KEY, RUN_LINK_KEY
from boardsift.session import materialize
from boardsift.sources.stored import StoredTable
from boardsift.sources.tables import collect_run_dates, filter_by_run_dates


def retire_captures(
    captures: StoredTable,
    history: StoredTable,
    searches: DataFrame,
    keep_days: int = 3,
    board: Board = DEFAULT_BOARD,
) -> DataFrame:
    """Archive the listed keywords' runs that are more than `keep_days` older than the latest capture.

    Their postings are appended to `history`, skipping links already stored for the run. Only then are
    their rows deleted from `captures`, so the job is safe to restart at any point. The unreferenced
    data files are then listed by `captures.unused_folders()`. Returns each archived run with the number
    of records added (`n_added`) and the bytes of HTML removed (`freed_bytes`).
    """
    if keep_days < 0 or list(captures.key) != list(RUN_KEY):
        raise ValueError(
            "keep_days must not be negative, and the page table must be keyed by run."
        )
    run_dates = collect_run_dates(captures.read())
    expired_dates = [
        run_date
        for run_date in run_dates
        if run_date < max(run_dates) - timedelta(keep_days)
    ]
    expired_captures = filter_listed_keywords(
        filter_by_run_dates(captures.read(), expired_dates), searches
    )
    runs = materialize(
        expired_captures.groupBy(*RUN_KEY).agg(
            F.sum(octet_length("html")).alias("freed_bytes")
        )
    )

    existing_postings = history.read_around(runs)
    new_postings = extract_linked_postings(read_loads(expired_captures, board)).join(
        existing_postings, list(RUN_LINK_KEY), "left_anti"
    )
    inserted = history.read_commit(
        history.append(new_postings.select(existing_postings.columns))
    )
    captures.replace(expired_captures.limit(0), cleared=runs)
    return runs.join(
        inserted.groupBy(*RUN_KEY).agg(count("*").alias("n_added")),
        list(RUN_KEY),
        "left",
    ).fillna(0)
