"""Entry points that run the monitoring reports on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from boardsift.monitoring import coverage, drift, fetching
from boardsift.sources.tables import Tables


def run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's counts from page loads to report rows."""
    tables = Tables(spark, data_dir)
    return coverage.run_reconciliation(tables.searches, tables.captures)


def missed_posting_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posting links dropped by a run's keyword and login filters."""
    return coverage.missed_posting_links(Tables(spark, data_dir).captures)


def scroll_depth_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new links found on each additional page of search results."""
    return coverage.scroll_depth_yield(Tables(spark, data_dir).captures)


def missing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a listed keyword has no stored results."""
    tables = Tables(spark, data_dir)
    return coverage.missing_runs(tables.searches, tables.past_postings)


def stale_run_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that are named for one keyword but contain another keyword's postings."""
    return coverage.find_stale_documents(Tables(spark, data_dir).run_files)


def retry_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the URLs that succeed on each attempt and those that remain blocked."""
    return fetching.retry_yield(Tables(spark, data_dir).captures)


def wall_storms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find time intervals in which at least half of the page loads were blocked by a login wall."""
    return fetching.wall_storms(Tables(spark, data_dir).captures)


def redundant_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detail page loads that refetched an unchanged posting."""
    return fetching.redundant_loads(Tables(spark, data_dir).captures)


def approx_capture_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily quantiles of page size and ingestion latency."""
    return fetching.compute_capture_quantiles(Tables(spark, data_dir).captures)


def markup_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect CSS class changes that silently break description and criteria extraction."""
    return drift.markup_drift(Tables(spark, data_dir).captures)


def criteria_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract criteria by label and flag pages where positional extraction is wrong."""
    return drift.criteria_by_label(Tables(spark, data_dir).captures)


def field_fill_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a field's fill rate drops well below the previous week's baseline."""
    return drift.field_fill_drift(Tables(spark, data_dir).past_postings)


def missed_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the experience and degree requirements missed by case-sensitive matching."""
    return drift.missed_requirements(Tables(spark, data_dir).past_postings)
