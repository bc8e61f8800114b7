"""Expose each transformation step's output for a directory of input tables, to help trace data lineage."""

from pyspark.sql import DataFrame, SparkSession

from boardsift.operators import cleaning, documents, extraction, links, metrics, pages
from boardsift.schemas import (
    CRITERIA_FIELDS,
    POSTING_FIELDS,
    RUN_KEY,
    RUN_LINK_KEY,
    SIGHTING_KEY,
    SNIPPET_FIELDS,
)
from boardsift.sources.tables import Tables


def _read_loads(spark: SparkSession, data_dir: str, *detail_parts: str) -> DataFrame:
    return pages.read_loads(
        Tables(spark, data_dir).captures, detail_parts=("title", *detail_parts)
    )


def _read_detail_pages(spark: SparkSession, data_dir: str, *parts: str) -> DataFrame:
    return pages.get_usable_detail_pages(_read_loads(spark, data_dir, *parts))


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).past_postings.dropDuplicates(list(SIGHTING_KEY))


def flag_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid capture's title and whether it indicates a login wall."""
    loads = pages.read_titles(Tables(spark, data_dir).captures)
    return loads.filter("valid").select("capture_id", "title", "blocked").distinct()


def explode_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per anchor on the usable search pages."""
    return links.explode_links(
        pages.get_usable_search_pages(_read_loads(spark, data_dir))
    )


def filter_links_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anchors that contain their keyword's slug."""
    return links.filter_links_by_keyword(explode_links(spark, data_dir))


def strip_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching anchors with the query string stripped from each link."""
    return links.strip_query(filter_links_by_keyword(spark, data_dir))


def drop_login_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching anchors, excluding links to the login page."""
    return links.drop_login_links(strip_query(spark, data_dir))


def count_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the anchors for each distinct link in each run."""
    return links.count_links(drop_login_links(spark, data_dir))


def unique_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct links in each run."""
    return metrics.unique_link_counts(count_links(spark, data_dir))


def join_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each link that has a usable detail page to its selected capture."""
    linked_pages = extraction.get_linked_pages(_read_loads(spark, data_dir))
    return linked_pages.select(
        *RUN_LINK_KEY, "hits", "first_seen", "capture_id", "attempt"
    )


def extract_job_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the job ID from each usable detail page's link."""
    return extraction.extract_job_id(_read_detail_pages(spark, data_dir)).select(
        *RUN_LINK_KEY, "job_id"
    )


def stamp_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source and capture date of each usable detail page."""
    with_provenance = extraction.stamp_provenance(_read_detail_pages(spark, data_dir))
    return with_provenance.select(*RUN_LINK_KEY, "capture_id", "date_logged")


def extract_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable detail page's title and the company extracted from it."""
    with_company = extraction.extract_company(_read_detail_pages(spark, data_dir))
    return with_company.select(*RUN_LINK_KEY, "title", "company")


def extract_job_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the job title from each usable detail page."""
    with_job_title = extraction.extract_job_title(
        _read_detail_pages(spark, data_dir, "h1")
    )
    return with_job_title.select(*RUN_LINK_KEY, "job_title")


def extract_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first four criteria from each usable detail page."""
    with_criteria = extraction.extract_criteria(
        _read_detail_pages(spark, data_dir, "criteria")
    )
    return with_criteria.select(*RUN_LINK_KEY, *CRITERIA_FIELDS)


def render_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened description of each usable detail page."""
    with_description = extraction.render_description(
        _read_detail_pages(spark, data_dir, "blocks")
    )
    return with_description.select(*RUN_LINK_KEY, "descriptions")


def extract_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the blocks that mention a degree or experience from each usable detail page."""
    with_snippets = extraction.extract_snippets(
        _read_detail_pages(spark, data_dir, "blocks")
    )
    return with_snippets.select(*RUN_LINK_KEY, *SNIPPET_FIELDS)


def extract_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all twelve posting fields from each usable detail page, including unlinked pages."""
    detail_pages = _read_detail_pages(spark, data_dir, "h1", "criteria", "blocks")
    return extraction.extract_postings(detail_pages).select(*RUN_KEY, *POSTING_FIELDS)


def drop_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty stored records."""
    return cleaning.drop_empty(_read_records(spark, data_dir))


def drop_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stored records within each run, keeping the first per advertisement."""
    return cleaning.drop_reposts(Tables(spark, data_dir).past_postings)


def select_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored records with their columns in report order."""
    return cleaning.select_report(_read_records(spark, data_dir), *RUN_KEY)


def sort_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the stored records in report order without cleaning them."""
    return cleaning.sort_postings(_read_records(spark, data_dir))


def to_run_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each stored record as a JSON entry of its run's document."""
    return documents.to_run_documents(
        documents.index_records(Tables(spark, data_dir).past_postings)
    )
