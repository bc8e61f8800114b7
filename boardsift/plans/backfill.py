"""Backfill stored postings after the job board changes its markup."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from boardsift.board import Board
from boardsift.operators.extraction import extract_criteria, extract_texts
from boardsift.operators.joins import look_up
from boardsift.operators.pages import read_loads, get_usable_detail_pages
from boardsift.schemas import CRITERIA_FIELDS, RUN_KEY, RUN_LINK_KEY, SNIPPET_FIELDS
from boardsift.session import materialize
from boardsift.sources.runs import read_runs, write_runs
from boardsift.sources.stored import StoredTable

# Fields that depend on a board's selectors.
SELECTED_FIELDS = (*CRITERIA_FIELDS, "descriptions", *SNIPPET_FIELDS)


def backfill_postings(captures: DataFrame, path: str, board: Board) -> DataFrame:
    """Reparse the pages with the selectors of `board` and update the postings at `path`.

    No rows are inserted or deleted, and only runs with changed rows are rewritten. Returns the
    updated rows with their new values and the number of changed fields.
    """
    spark = captures.sparkSession
    join_keys = list(RUN_LINK_KEY)
    stored_postings = read_runs(spark, path)
    detail_pages = get_usable_detail_pages(
        read_loads(captures, board, detail_parts=("title", "criteria", "blocks"))
    )
    reparsed = extract_texts(extract_criteria(detail_pages)).select(
        *join_keys, struct(*SELECTED_FIELDS).alias("new")
    )
    change_flags = [~col(name).eqNullSafe(col("new")[name]) for name in SELECTED_FIELDS]
    changes = materialize(
        stored_postings.join(reparsed, join_keys)
        .select(
            *join_keys,
            "new",
            sum(flag.cast("int") for flag in change_flags).alias("n_changed")
        )
        .filter(col("n_changed") > 0)
    )
    if not changes.isEmpty():
        postings_to_rewrite = look_up(
            stored_postings, changes.select(*RUN_KEY).distinct(), RUN_KEY, "left_semi"
        )
        updated_postings = postings_to_rewrite.join(
            changes, join_keys, "left"
        ).withColumns(
            {
                name: when(col("new").isNull(), col(name)).otherwise(col("new")[name])
                for name in SELECTED_FIELDS
            }
        )
        write_runs(
            updated_postings.select(stored_postings.columns),
            path,
            StoredTable.open(spark, path).file_format,
        )
        stored_postings = read_runs(spark, path)
    return stored_postings.join(changes, join_keys).select(
        *join_keys, "n_changed", *SELECTED_FIELDS
    )
