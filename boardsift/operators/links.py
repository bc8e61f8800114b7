"""Build search URLs from the search list, and extract each run's posting links from search pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    contains,
    count,
    get,
    lit,
    posexplode,
    transform,
    when,
)

from boardsift.board import DEFAULT_BOARD, Board
from boardsift.functions import links as rules
from boardsift.operators.ordering import number_rows
from boardsift.operators.pages import parse_pages, get_usable_search_pages
from boardsift.schemas import RUN_KEY, RUN_LINK_KEY

# Two pages in a run can share a page number, so `link` breaks ties on `first_seen`.
LINK_ORDER = ("first_seen", "link")


def build_search_requests(
    searches: DataFrame, board: Board = DEFAULT_BOARD
) -> DataFrame:
    """Add the `slug` used to match each search's links and the `url` to fetch."""
    return searches.withColumns(
        {
            "slug": rules.slugify("keyword"),
            "url": rules.search_url("keyword", board.search_url),
        }
    )


def filter_listed_keywords(
    df: DataFrame, searches: DataFrame, max_inlined: int = 1000
) -> DataFrame:
    """Keep rows whose keyword is in the search list (case-sensitive).

    A short list is inlined as a filter that is pushed down to the scan. A long one uses a semi join.
    """
    keywords = searches.select("keyword")
    if len(keyword_rows := keywords.take(max_inlined + 1)) <= max_inlined:
        return df.filter(col("keyword").isin([row.keyword for row in keyword_rows]))
    return df.join(keywords, "keyword", "left_semi").select(df.columns)


def explode_links(search_pages: DataFrame) -> DataFrame:
    """Return one row per anchor, with its `href` and its position in the run's results as `first_seen`."""
    anchors = search_pages.select(
        *RUN_KEY, "page_seq", posexplode("hrefs").alias("anchor_no", "href")
    )
    first_seen = rules.encode_result_position(col("page_seq"), col("anchor_no"))
    return anchors.select(*RUN_KEY, "href", first_seen.alias("first_seen"))


def matches_keyword() -> Column:
    """Check whether an anchor's href, including the query string, contains its run's keyword slug."""
    return contains("href", rules.slugify("keyword"))


def filter_links_by_keyword(anchors: DataFrame) -> DataFrame:
    """Keep the anchors that match the search keyword."""
    return anchors.filter(matches_keyword())


def strip_query(anchors: DataFrame) -> DataFrame:
    """Add `link`: the href without its query string, which is only used for click tracking."""
    return anchors.withColumn("link", rules.strip_query_string("href"))


def drop_login_links(anchors: DataFrame, term: str = rules.LOGIN_TERM) -> DataFrame:
    """Drop the anchors whose `link` contains `term`."""
    return anchors.filter(~rules.is_login("link", term))


def count_links(anchors: DataFrame) -> DataFrame:
    """Return the anchor count and first position for each run and link."""
    return anchors.groupBy(*RUN_LINK_KEY).agg(
        count("*").alias("hits"), F.min("first_seen").alias("first_seen")
    )


def filter_posting_anchors(anchors: DataFrame) -> DataFrame:
    """Filter anchors by keyword before stripping the query string, then drop login links."""
    return drop_login_links(strip_query(filter_links_by_keyword(anchors)))


def posting_link() -> Column:
    """Return an anchor's link if it passes both link filters, otherwise null."""
    link = rules.strip_query_string("href")
    return when(matches_keyword() & ~rules.is_login(link), link)


def collect_links(loads: DataFrame) -> DataFrame:
    """Return the distinct posting links on each run's usable search pages."""
    return count_links(
        filter_posting_anchors(explode_links(get_usable_search_pages(loads)))
    )


def number_links(links: DataFrame) -> DataFrame:
    """Add `idx`, a 0-based index within each run in order of first appearance."""
    return number_rows(links, "idx", LINK_ORDER, within=RUN_KEY, start=0)


def join_details(links: DataFrame, details: DataFrame) -> DataFrame:
    """Join each link to its run's usable detail page, dropping unmatched links.

    Both sides grow with the data and are already partitioned by run and link, so a sort-merge join
    needs no extra shuffle. The hint prevents a broadcast if either side's size is underestimated.
    """
    return links.join(details.hint("merge"), list(RUN_LINK_KEY))


def outline_pages(pages: DataFrame) -> DataFrame:
    """Return the title, heading and link counts of arbitrary web pages, for profiling another site."""
    links = F.filter(
        transform("hrefs", lambda href: rules.strip_query_string(href)),
        lambda link: ~rules.is_login(link),
    )
    return (
        parse_pages(pages, ("title", "h1", "hrefs"))
        .withColumn("links", array_distinct(links))
        .select(
            "page_id",
            rules.strip_query_string("url").alias("link"),
            "title",
            col("h1").alias("heading"),
            coalesce(array_size("hrefs"), lit(0)).cast("bigint").alias("n_anchors"),
            coalesce(array_size("links"), lit(0)).cast("bigint").alias("unique_links"),
            get("links", 0).alias("first_link"),
        )
    )
