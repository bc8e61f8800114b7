"""Daily batch jobs that process the pages captured each evening and store the results.

Each job takes a `Collection` and overwrites only its selected runs, so it is idempotent and safe
to restart after an interruption.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, explode, lit

from boardsift.board import DEFAULT_BOARD, Board
from boardsift.operators.documents import document_name
from boardsift.operators.extraction import (
    extract_facts,
    extract_job_id,
    extract_postings,
    get_linked_pages,
    extract_linked_postings,
)
from boardsift.operators.links import (
    collect_links,
    join_details,
    number_links,
    filter_listed_keywords,
)
from boardsift.operators.metrics import (
    get_expected_runs,
    find_failed_fetches,
    missing_elements,
    build_run_summary,
)
from boardsift.operators.novelty import build_fetch_queue, find_new_postings
from boardsift.operators.pages import (
    DETAIL_PARTS,
    TITLE_ONLY,
    read_loads,
    get_usable_detail_pages,
)
from boardsift.plans.quarantine import set_aside_captures
from boardsift.schemas import POSTING_FIELDS, RUN_KEY, RUN_LINK_KEY
from boardsift.session import materialize, run_concurrently, stage
from boardsift.sources.documents import write_run_documents
from boardsift.sources.files import withdraw_files, write_texts
from boardsift.sources.runs import write_per_run, write_runs
from boardsift.sources.stored import StoredTable


class Collection:
    """A job's input captures, and the `days` and `runs` whose results it overwrites.

    If `run_dates` is given, selects every listed keyword on those dates, even without captures.
    Otherwise, selects the listed runs with at least one capture. `keywords` filters either selection.
    """

    def __init__(
        self,
        searches: DataFrame,
        captures: DataFrame,
        run_dates: Sequence[date] | None = None,
        keywords: Sequence[str] | None = None,
        board: Board = DEFAULT_BOARD,
    ):
        date_filter = (
            lit(True) if run_dates is None else col("run_date").isin(list(run_dates))
        )
        keyword_filter = (
            lit(True) if keywords is None else col("keyword").isin(list(keywords))
        )
        is_selected = date_filter & keyword_filter
        listed_captures = filter_listed_keywords(captures, searches)
        self.board = board
        self.searches = searches.filter(keyword_filter)
        self.captures = captures.filter(is_selected)
        self._selected = listed_captures.filter(is_selected)
        self.unselected = listed_captures.filter(~is_selected)
        if run_dates is None:
            self.days = captures.select("run_date").dropna()
            self.runs = self._selected.select(*RUN_KEY).dropna().distinct()
        else:
            dates_table = pa.table({"run_date": pa.array(run_dates, pa.date32())})
            self.days = captures.sparkSession.createDataFrame(dates_table)
            self.runs = get_expected_runs(self.searches, self.days)

    def loads(self, detail_parts: Sequence[str] = DETAIL_PARTS) -> DataFrame:
        """Return the parsed page loads for the selected runs."""
        return read_loads(self._selected, self.board, detail_parts=detail_parts)


def publish_documents(collection: Collection, run_log: DataFrame, output: str) -> None:
    """Run the full daily pipeline, parsing each page once. Writes the following under `output`:

    - `documents`: one JSON document per run,
    - `failed_fetches` and `extraction_issues`: missing pages and page elements,
    - `rejected_captures`: invalid captures,
    - `withdrawn_documents`: previously published documents of runs that now have no records,
    - `messages`: a summary of each completed date across the selected keywords, written last.
    """
    loads, _ = run_concurrently(
        partial(stage, collection.loads(), partition_by="kind"),
        partial(set_aside_captures, collection.captures, output),
    )
    links = number_links(collect_links(loads))
    pages = extract_postings(join_details(links, get_usable_detail_pages(loads)))
    postings = stage(
        pages.select(
            *RUN_KEY, "idx", *POSTING_FIELDS, missing_elements().alias("issues")
        )
    )

    expected_runs = get_expected_runs(collection.searches, collection.days)
    issues = postings.select(*RUN_LINK_KEY, explode("issues").alias("issue"), "idx")
    stale_documents = collection.runs.subtract(
        postings.select(*RUN_KEY).distinct()
    ).select(document_name())
    summary, *_ = run_concurrently(
        partial(
            materialize,
            build_run_summary(
                postings, collection.days, run_log, collection.board.mail_subject
            ),
        ),
        partial(write_run_documents, postings, f"{output}/documents"),
        partial(
            withdraw_files,
            stale_documents,
            f"{output}/documents",
            f"{output}/withdrawn_documents",
        ),
        partial(
            write_per_run,
            find_failed_fetches(expected_runs, links, loads),
            f"{output}/failed_fetches",
            expected_runs,
        ),
        partial(
            write_per_run,
            issues,
            f"{output}/extraction_issues",
            collection.runs,
            ["idx"],
        ),
    )
    _write_messages(summary, output)


def summarize(collection: Collection, run_log: DataFrame, output: str) -> DataFrame:
    """Write only the daily pipeline's `messages` output and return the underlying summary."""
    pages = get_linked_pages(collection.loads(TITLE_ONLY))
    summary = materialize(
        build_run_summary(
            pages, collection.days, run_log, collection.board.mail_subject
        )
    )
    _write_messages(summary, output)
    return summary


def _write_messages(summary: DataFrame, output: str) -> None:
    messages = summary.filter(col("message").isNotNull()).select(
        concat(col("run_date").cast("string"), lit(".txt")).alias("file_name"),
        col("message").alias("text"),
    )
    write_texts(messages, f"{output}/messages")


def store_postings(
    collection: Collection, output: str, file_format: str = "parquet"
) -> None:
    """Write raw postings to the `postings` table and quarantine invalid captures."""
    set_aside_captures(collection.captures, output)
    write_runs(
        extract_linked_postings(collection.loads()),
        f"{output}/postings",
        file_format,
        collection.runs,
    )


def store_new_postings(
    collection: Collection, history: Sequence[DataFrame], output: str
) -> StoredTable:
    """Write each run's postings that were not seen on an earlier date to `new_postings`.

    Postings are checked against the `history` tables and all captured runs, selected or not. To
    avoid scanning old captures, pass only the new ones and include the stored postings in `history`.
    """
    unselected_loads = read_loads(
        collection.unselected, collection.board, detail_parts=TITLE_ONLY
    )
    output_cols = ("job_id", "company", "job_title")
    postings = extract_facts(
        get_linked_pages(collection.loads(("title", "h1", "criteria")))
    )
    current_postings = materialize(postings.select(*RUN_LINK_KEY, *output_cols))
    new_postings = find_new_postings(
        current_postings, extract_job_id(get_linked_pages(unselected_loads)), *history
    )
    result = new_postings.select(*RUN_LINK_KEY, "list_no", *output_cols)
    return write_per_run(result, f"{output}/new_postings", collection.runs, ["list_no"])


def queue_missing_pages(collection: Collection, output: str) -> StoredTable:
    """Write the links the collector still needs to fetch to `fetch_queue`. Does not fetch any pages."""
    loads = collection.loads(TITLE_ONLY)
    queue = build_fetch_queue(collect_links(loads), loads)
    return write_per_run(queue, f"{output}/fetch_queue", collection.runs, ["queue_no"])
