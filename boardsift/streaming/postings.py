"""Keep the raw postings consistent with the batch pipeline as captures arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from boardsift.board import DEFAULT_BOARD, Board
from boardsift.operators.extraction import extract_postings
from boardsift.operators.joins import semi_join
from boardsift.operators.links import (
    collect_links,
    explode_links,
    join_details,
    filter_listed_keywords,
    filter_posting_anchors,
)
from boardsift.operators.pages import (
    is_successful_attempt,
    read_loads,
    get_usable_detail_pages,
)
from boardsift.plans.quarantine import set_aside_captures
from boardsift.schemas import POSTING_FIELDS, RUN_KEY, RUN_LINK_KEY, SIGHTING_KEY
from boardsift.session import materialize
from boardsift.sources.runs import get_run_partitioned_table
from boardsift.sources.stored import StoredTable
from boardsift.streaming.feed import Feed

# Approximate maximum number of links that fit in a broadcast join.
FEW_LINKS = 100_000


def get_live_postings_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table maintained by `stream_postings`."""
    return StoredTable(
        spark, f"{output}/live_postings", RUN_LINK_KEY, partition_by=["run_date"]
    )


def stream_postings(
    feed: Feed, searches: DataFrame, output: str, board: Board = DEFAULT_BOARD
) -> list[StreamingQuery]:
    """Update the `live_postings` table for each micro-batch and quarantine invalid captures.

    Captures can arrive arbitrarily late, so parsed pages are stored in the `parsed_pages` table
    rather than in streaming state. Each page is parsed once. A micro-batch reads only the pages of
    its own runs and rewrites only the links it affects.
    """

    def process_batch(captures: DataFrame, batch_id: str) -> None:
        set_aside_captures(captures, output)
        pages_table = get_run_partitioned_table(
            feed.spark, f"{output}/parsed_pages", sort_by=["kind"]
        )
        parsed_pages = read_loads(
            filter_listed_keywords(captures, searches), board
        ).filter(is_successful_attempt())
        new_pages = pages_table.read_commit(pages_table.append(parsed_pages, batch_id))
        stored_pages = pages_table.read_around(new_pages)

        affected_links = materialize(_find_affected_links(new_pages, stored_pages))
        postings = extract_postings(_get_linked_pages(stored_pages, affected_links))
        postings_table = get_live_postings_table(feed.spark, output)
        postings_table.replace(
            postings.select(*SIGHTING_KEY, *POSTING_FIELDS),
            cleared=affected_links,
            batch=batch_id,
        )

    return [feed.for_each_batch(feed.read("captures"), "postings", process_batch)]


def _get_linked_pages(stored_pages: DataFrame, affected_links: DataFrame) -> DataFrame:
    """Return the usable detail pages for the `affected_links` that appear on a usable search page.

    With too many links to broadcast, filtering the pages would shuffle them again, so the links are filtered instead.
    """
    links = collect_links(stored_pages)
    pages = stored_pages
    if affected_links.count() <= FEW_LINKS:
        pages = semi_join(stored_pages, affected_links.withColumnRenamed("link", "url"))
    else:
        links = links.join(affected_links, list(RUN_LINK_KEY), "left_semi")
    return join_details(links, get_usable_detail_pages(pages))


def _find_affected_links(new_pages: DataFrame, stored_pages: DataFrame) -> DataFrame:
    """Return the URLs of new detail pages and the links on any version of a new search page.

    Other versions are included because a new version may supersede them and remove their links.
    """
    is_search = col("kind") == "search"
    page_key = [*RUN_KEY, "url"]
    versions = semi_join(
        stored_pages.filter(is_search), new_pages.filter(is_search).select(page_key)
    )
    links = filter_posting_anchors(explode_links(versions)).select(*RUN_LINK_KEY)
    return links.union(new_pages.filter(~is_search).select(page_key)).distinct()
