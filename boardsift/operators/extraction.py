"""Extract postings from parsed detail pages. Field extraction only adds columns, so it needs no shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from boardsift.board import DEFAULT_BOARD, Board
from boardsift.functions import fields
from boardsift.functions.links import JOB_ID_PATTERN, job_id
from boardsift.operators.links import (
    collect_links,
    join_details,
    filter_listed_keywords,
)
from boardsift.operators.pages import read_loads, get_usable_detail_pages
from boardsift.schemas import (
    CRITERIA_FIELDS,
    POSTING_FIELDS,
    SIGHTING_KEY,
    SNIPPET_FIELDS,
)


def extract_job_id(pages: DataFrame, pattern: str = JOB_ID_PATTERN) -> DataFrame:
    """Add `job_id`, which is null unless the link contains exactly one id."""
    return pages.withColumn("job_id", job_id("link", pattern))


def stamp_provenance(pages: DataFrame) -> DataFrame:
    """Add `date_logged`, using the run date instead of the current date to keep reruns idempotent."""
    return pages.withColumn("date_logged", col("run_date"))


def extract_company(pages: DataFrame, marker: str = fields.COMPANY_MARKER) -> DataFrame:
    """Add `company`: the page title up to `marker`, untrimmed."""
    return pages.withColumn("company", fields.company("title", marker))


def extract_job_title(pages: DataFrame) -> DataFrame:
    """Add `job_title`: the first heading, untrimmed."""
    return pages.withColumn("job_title", col("h1"))


def extract_criteria(
    pages: DataFrame, names: Sequence[str] = CRITERIA_FIELDS
) -> DataFrame:
    """Add one column per name, mapped by position. A missing criterion shifts later values left."""
    return pages.withColumns(
        {
            name: fields.criterion("criteria", position)
            for position, name in enumerate(names)
        }
    )


def _add_description_lines(pages: DataFrame) -> DataFrame:
    if "lines" in pages.columns:
        return pages
    return pages.withColumn("lines", fields.extract_description_lines("blocks"))


def render_description(pages: DataFrame) -> DataFrame:
    """Add `descriptions`: the description's blocks as lines of text."""
    return _add_description_lines(pages).withColumn(
        "descriptions", fields.flatten_description(col("lines"))
    )


def extract_snippets(
    pages: DataFrame, terms: Sequence[str] = SNIPPET_FIELDS
) -> DataFrame:
    """Add a column named after each term with the blocks that contain it (case-sensitive)."""
    return _add_description_lines(pages).withColumns(
        {term: fields.build_snippet(col("lines"), term) for term in terms}
    )


def extract_facts(pages: DataFrame) -> DataFrame:
    """Add the metadata fields, derived from `link`, `run_date`, `title`, `h1` and `criteria`."""
    return (
        pages.transform(extract_job_id)
        .transform(stamp_provenance)
        .transform(extract_company)
        .transform(extract_job_title)
        .transform(extract_criteria)
    )


def extract_texts(pages: DataFrame) -> DataFrame:
    """Add the description and its snippets, derived from `blocks`."""
    return extract_snippets(render_description(pages))


def extract_postings(pages: DataFrame) -> DataFrame:
    """Add all twelve posting fields to every page, including incomplete pages."""
    return extract_texts(extract_facts(pages))


def get_linked_pages(loads: DataFrame) -> DataFrame:
    """Return the usable detail pages linked from their run's search pages, with `first_seen`."""
    return join_details(collect_links(loads), get_usable_detail_pages(loads))


def extract_linked_postings(loads: DataFrame) -> DataFrame:
    """Extract one raw posting per linked page."""
    return extract_postings(get_linked_pages(loads)).select(
        *SIGHTING_KEY, *POSTING_FIELDS
    )


def raw_postings(
    searches: DataFrame, captures: DataFrame, board: Board = DEFAULT_BOARD
) -> DataFrame:
    """Extract raw postings for all listed keywords and all dates in a single query plan."""
    return extract_linked_postings(
        read_loads(filter_listed_keywords(captures, searches), board)
    )
