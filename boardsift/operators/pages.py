"""Validate and parse captured HTML, detect sign-in walls and select a usable attempt per page.

Pages are parsed in the scan stage, so `html` is dropped before the first shuffle.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    desc,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from boardsift.board import DEFAULT_BOARD, Board
from boardsift.functions.batches import limit_batches
from boardsift.functions.markup import parse_page
from boardsift.operators.ordering import keep_first
from boardsift.schemas import RUN_KEY

# Maximum number of times the collector fetches a URL.
MAX_ATTEMPTS = 3

TITLE_ONLY = ("title",)
SEARCH_PARTS = ("title", "hrefs")
DETAIL_PARTS = ("title", "h1", "criteria", "blocks")
PAGE_PARTS = ("title", "h1", "hrefs", "criteria", "blocks")

_REQUIRED_COLUMNS = (
    "capture_id",
    "run_date",
    "keyword",
    "kind",
    "url",
    "attempt",
    "captured_at",
    "stored_at",
)


def _validation_failures() -> dict[str, Column]:
    """Return failure conditions by reason, most severe first, written to allow Parquet predicate pushdown."""
    kind, page_seq = col("kind"), col("page_seq")
    return {
        "unreadable": reduce(or_, (col(name).isNull() for name in _REQUIRED_COLUMNS)),
        "bad_kind": ~kind.isin("search", "detail"),
        "bad_attempt": col("attempt") < 0,
        "bad_page_seq": (kind == "search") & (page_seq.isNull() | (page_seq < 0)),
        "no_html": col("html").isNull(),
    }


def is_valid() -> Column:
    """Check whether a capture passes validation. Sign-in walls and empty pages are valid."""
    return ~reduce(or_, _validation_failures().values())


def find_invalid_captures(captures: DataFrame) -> DataFrame:
    """Return the invalid captures, each with its first failed check as `reason`."""
    reason = coalesce(
        *(when(condition, name) for name, condition in _validation_failures().items())
    )
    return captures.filter(~is_valid()).withColumn("reason", reason)


def _replace_html(pages: DataFrame, parts: Column) -> DataFrame:
    limit_batches(pages.sparkSession)
    # The `inline` generator stops a filter on a parsed column from making Spark parse the page twice,
    # while filters on the other columns are still pushed down to the scan.
    return pages.select(
        *(name for name in pages.columns if name != "html"), inline(array(parts))
    )


def parse_pages(
    pages: DataFrame, parts: Sequence[str] = PAGE_PARTS, board: Board = DEFAULT_BOARD
) -> DataFrame:
    """Replace `html` with one column for each of `parts` (see `functions.markup.Page`)."""
    return _replace_html(
        pages, parse_page(col("html"), parts, board.description, board.criterion)
    )


def explode_page_items(parsed: DataFrame) -> DataFrame:
    """Return one row per title, heading, href, criterion and description block of each capture."""

    def build_item_struct(
        item_type: str, contents: Column, tags: Column | None = None
    ) -> Column:
        tags = array().cast("array<string>") if tags is None else tags
        return struct(
            lit(item_type).alias("item"), contents.alias("contents"), tags.alias("tags")
        )

    item_structs = array(
        build_item_struct("title", array_compact(array("title"))),
        build_item_struct("h1", array_compact(array("h1"))),
        build_item_struct("href", col("hrefs")),
        build_item_struct("criterion", col("criteria")),
        build_item_struct("block", col("blocks.text"), col("blocks.tag")),
    )
    return (
        parsed.dropDuplicates(["capture_id"])
        .select("capture_id", inline(item_structs))
        .select("capture_id", "item", posexplode(arrays_zip("tags", "contents")))
        .select(
            "capture_id",
            "item",
            "pos",
            col("col.tags").alias("tag"),
            col("col.contents").alias("content"),
        )
    )


def flag_blocked(
    parsed: DataFrame, titles: Sequence[str] = DEFAULT_BOARD.wall_titles
) -> DataFrame:
    """Add `blocked`, which is true if the title exactly matches a sign-in wall title."""
    return parsed.withColumn(
        "blocked", coalesce(col("title").isin(*titles), lit(False))
    )


def read_loads(
    captures: DataFrame,
    board: Board = DEFAULT_BOARD,
    search_parts: Sequence[str] = SEARCH_PARTS,
    detail_parts: Sequence[str] = DETAIL_PARTS,
) -> DataFrame:
    """Parse captures into page *loads*, the input to all downstream steps.

    A load is a capture with `html` replaced by `valid`, `blocked` and the parts requested for its
    page kind. Invalid captures are retained but not parsed. Duplicate rows are also retained.
    """
    parts = {}
    for kind, part_names in (("search", search_parts), ("detail", detail_parts)):
        html = when(col("valid") & (col("kind") == kind), col("html"))
        page = parse_page(html, part_names, board.description, board.criterion)
        for name in part_names:
            parts[name] = (
                coalesce(parts[name], page[name]) if name in parts else page[name]
            )
    parsed = _replace_html(
        captures.withColumn("valid", is_valid()),
        struct(*(value.alias(name) for name, value in parts.items())),
    )
    return flag_blocked(parsed, board.wall_titles)


def read_titles(captures: DataFrame, board: Board = DEFAULT_BOARD) -> DataFrame:
    """Return loads with only the title parsed, which is enough to detect sign-in walls."""
    return read_loads(captures, board, TITLE_ONLY, TITLE_ONLY)


def is_allowed_attempt(max_attempts: int = MAX_ATTEMPTS) -> Column:
    """Check whether a load is valid and within the collector's attempt limit."""
    return col("valid") & (col("attempt") < max_attempts)


def is_successful_attempt(max_attempts: int = MAX_ATTEMPTS) -> Column:
    """Check whether a load is an allowed attempt that was not blocked by a sign-in wall."""
    return is_allowed_attempt(max_attempts) & ~col("blocked")


def get_first_usable_captures(
    loads: DataFrame, max_attempts: int = MAX_ATTEMPTS, kind: str | None = None
) -> DataFrame:
    """Return the first successful attempt for each URL in a run.

    If a run was restarted, the latest capture of that attempt is kept. Passing `kind` keeps
    only those pages and leaves them partitioned by run and URL, ready to be joined with links.
    """
    candidates = loads.filter(is_successful_attempt(max_attempts))
    key_cols = [*RUN_KEY, "kind", "url"]
    if kind is not None:
        candidates = candidates.filter(col("kind") == kind)
        key_cols = [*RUN_KEY, "url"]
    return keep_first(candidates, key_cols, ["attempt", desc("capture_id")])


def get_usable_search_pages(loads: DataFrame) -> DataFrame:
    """Return the usable search result pages."""
    return get_first_usable_captures(loads, kind="search")


def get_usable_detail_pages(loads: DataFrame) -> DataFrame:
    """Return the usable detail pages, with `url` renamed to `link`."""
    return get_first_usable_captures(loads, kind="detail").withColumnRenamed(
        "url", "link"
    )
