"""Entry points that run the job market reports on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from boardsift.learning.titles import train_role_model
from boardsift.market import (
    demand,
    distinct_counts,
    employers,
    keywords,
    lifetimes,
    reworded,
    similar,
    titles,
)
from boardsift.session import new_scratch_folder
from boardsift.sources.tables import Tables


def posting_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each posting was online and how often it dropped out of search results."""
    return lifetimes.posting_lifetimes(Tables(spark, data_dir).past_postings)


def run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, returning, retained and removed postings relative to each keyword's previous run."""
    return lifetimes.run_changes(Tables(spark, data_dir).past_postings)


def open_postings_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postings opened, online and last seen per day and industry."""
    return lifetimes.open_postings_daily(Tables(spark, data_dir).past_postings)


def posting_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, by level, the probability that a posting stays online beyond each number of days."""
    return lifetimes.posting_survival(Tables(spark, data_dir).past_postings)


def top_hiring_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten companies with the most distinct advertisements per keyword and week."""
    return employers.top_hiring_companies(Tables(spark, data_dir).past_postings)


def company_repost_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each company reposts an advertisement under a new id, and the median gap in days."""
    return employers.company_repost_rates(Tables(spark, data_dir).past_postings)


def repost_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the job ids that belong to the same vacancy across edits and reposts."""
    return employers.repost_chains(Tables(spark, data_dir).past_postings)


def company_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each employer's spelling variants and former names to a canonical name."""
    return employers.company_aliases(Tables(spark, data_dir).past_postings)


def keyword_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise overlap between the postings returned by search keywords."""
    return keywords.keyword_overlap(Tables(spark, data_dir).past_postings)


def keyword_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank keywords by the number of additional postings each one covers."""
    return keywords.keyword_cover(Tables(spark, data_dir).past_postings)


def best_matches_per_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 postings per keyword by BM25 score, regardless of which search returned them."""
    tables = Tables(spark, data_dir)
    return keywords.rank_postings_by_bm25(tables.past_postings, tables.searches)


def suggest_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest frequent job title bigrams that are missing from the search keywords."""
    tables = Tables(spark, data_dir)
    return keywords.suggest_keywords(tables.past_postings, tables.searches)


def demand_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings and companies by keyword, level, job type and industry, with all subtotals."""
    return demand.demand_cube(Tables(spark, data_dir).past_postings)


def term_demand_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly share of postings that mention each watch term."""
    tables = Tables(spark, data_dir)
    return demand.term_demand_weekly(tables.past_postings, tables.watch_terms)


def skill_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of skills that frequently co-occur in postings."""
    tables = Tables(spark, data_dir)
    return demand.skill_bundles(tables.past_postings, tables.watch_terms)


def approx_distinct_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct posting counts per keyword."""
    records = Tables(spark, data_dir).past_postings
    sketches = distinct_counts.store_sketches(
        records, new_scratch_folder(spark, "sketches")
    )
    return distinct_counts.estimate_distinct_postings(sketches.read())


def frequent_job_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent job titles in search results, with approximate counts."""
    return titles.frequent_job_titles(Tables(spark, data_dir).past_postings)


def standard_job_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each free-form job title to a standard role name."""
    tables = Tables(spark, data_dir)
    return titles.standard_job_titles(
        tables.past_postings, train_role_model(tables.labelled_titles)
    )


def reworded_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate reposts from the same company and pair each with an original posting."""
    return reworded.reworded_reposts(Tables(spark, data_dir).past_postings)


def similar_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each posting, find five postings from other companies with similar skill requirements."""
    tables = Tables(spark, data_dir)
    return similar.similar_postings(tables.past_postings, tables.watch_terms)
