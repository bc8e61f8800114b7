"""Read-only extraction and cleaning queries over a directory of input tables."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from boardsift.operators import cleaning, extraction, links, metrics, pages, realignment
from boardsift.schemas import (
    CRITERIA_FIELDS,
    RUN_KEY,
    RUN_LINK_KEY,
    SIGHTING_KEY,
    SNIPPET_FIELDS,
)
from boardsift.sources.tables import Tables


def search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search URL for each keyword and the slug used to match its links."""
    return links.build_search_requests(Tables(spark, data_dir).searches)


def parse_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the title, heading, hrefs, criteria and description blocks of every capture."""
    captures = Tables(spark, data_dir).captures.select("capture_id", "html").dropna()
    return pages.explode_page_items(pages.parse_pages(captures))


def usable_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first load not blocked by a sign-in wall for each URL in a run."""
    usable = pages.get_first_usable_captures(
        pages.read_titles(Tables(spark, data_dir).captures)
    )
    return usable.select(*RUN_KEY, "kind", "url", "capture_id", "attempt", "title")


def search_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's distinct posting links with hit counts, numbered in order of first appearance."""
    loads = pages.read_loads(Tables(spark, data_dir).captures)
    return links.number_links(links.collect_links(loads))


def link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the anchors that pass each link filter and the remaining links per run."""
    loads = pages.read_loads(Tables(spark, data_dir).captures)
    return metrics.compute_link_funnel(pages.get_usable_search_pages(loads))


def _read_detail_pages(spark: SparkSession, data_dir: str, *parts: str) -> DataFrame:
    loads = pages.read_loads(
        Tables(spark, data_dir).captures, detail_parts=("title", *parts)
    )
    return pages.get_usable_detail_pages(loads)


def extract_posting_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the job id, company, title and criteria from every usable detail page, linked or not."""
    postings = extraction.extract_facts(
        _read_detail_pages(spark, data_dir, "h1", "criteria")
    )
    metadata_cols = ("job_id", "date_logged", "company", "job_title", *CRITERIA_FIELDS)
    return postings.select(*RUN_LINK_KEY, *metadata_cols)


def extract_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the flattened description and requirement snippets from every usable detail page."""
    postings = extraction.extract_texts(_read_detail_pages(spark, data_dir, "blocks"))
    return postings.select(*RUN_LINK_KEY, "descriptions", *SNIPPET_FIELDS)


def raw_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one raw posting per link with a usable page, for each run of a listed keyword."""
    tables = Tables(spark, data_dir)
    return extraction.raw_postings(tables.searches, tables.captures)


def failed_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's searches and links that have no usable page, with a failure reason."""
    tables = Tables(spark, data_dir)
    listed_captures = links.filter_listed_keywords(tables.captures, tables.searches)
    return metrics.find_failed_fetches(
        metrics.get_expected_runs(tables.searches, tables.captures),
        links.collect_links(pages.read_loads(listed_captures)),
        pages.read_titles(listed_captures),
    )


def extraction_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each element missing from each posting page."""
    tables = Tables(spark, data_dir)
    loads = pages.read_loads(
        links.filter_listed_keywords(tables.captures, tables.searches)
    )
    return metrics.find_extraction_issues(
        links.number_links(links.collect_links(loads)), loads
    )


def web_page_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title, heading and link counts for each page of another site."""
    return links.outline_pages(Tables(spark, data_dir).pages)


def clean_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored records as one sorted report, without empty rows and deduplicated per run."""
    return cleaning.clean_postings(Tables(spark, data_dir).past_postings)


def cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records cleaning removes per run, for each combination of its two flags."""
    flag_combinations = list(product((True, False), repeat=2))
    return cleaning.compute_cleaning_counts(
        Tables(spark, data_dir).past_postings, flag_combinations
    )


def realign_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored record's criteria, realigned where a missing value shifted them."""
    records = Tables(spark, data_dir).past_postings.select(
        *SIGHTING_KEY, *CRITERIA_FIELDS
    )
    return realignment.realign_criteria(records.distinct())
