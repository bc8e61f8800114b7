"""Build one cleaned, sorted report per run from captured pages or stored documents.

Each report table has a companion table, suffixed `_counts`, that counts the rows removed by cleaning.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from boardsift.operators.cleaning import clean_and_count, clean_entries
from boardsift.operators.documents import current_uploads, decode_uploads, record_fields
from boardsift.operators.extraction import extract_linked_postings
from boardsift.operators.links import LINK_ORDER
from boardsift.plans.daily import Collection
from boardsift.plans.quarantine import set_aside_uploads
from boardsift.schemas import DOCUMENT_KEY, REPORT_FIELDS, RUN_KEY
from boardsift.session import run_concurrently
from boardsift.sources.documents import scan_uploads
from boardsift.sources.runs import write_per_run
from boardsift.sources.stored import StoredTable


def write_run_reports(
    collection: Collection,
    output: str,
    remove_nulls: bool = True,
    remove_duplicates: bool = True,
) -> StoredTable:
    """Write a report for each run in `collection` to `run_reports`."""
    report, counts = clean_and_count(
        extract_linked_postings(collection.loads()),
        LINK_ORDER,
        remove_nulls,
        remove_duplicates,
    )
    return _write_reports(
        report, counts, collection.runs, RUN_KEY, f"{output}/run_reports"
    )


def write_document_reports(
    uploads: DataFrame,
    output: str,
    remove_nulls: bool = True,
    remove_duplicates: bool = True,
) -> StoredTable:
    """Write a report for each current document to `document_reports` and quarantine unusable documents.

    Each document is a single row, so its records are cleaned and sorted within that row without a shuffle.
    """
    decoded_uploads = decode_uploads(current_uploads(uploads))
    cleaned = decoded_uploads.withColumn(
        "entries", clean_entries(col("entries"), remove_nulls, remove_duplicates)
    )
    documents = set_aside_uploads(cleaned, output).dropna(subset=list(DOCUMENT_KEY))
    report = (
        documents.select(*DOCUMENT_KEY, posexplode("entries.report"))
        .withColumn("row_no", (col("pos") + 1).cast("bigint"))
        .select(*DOCUMENT_KEY, "row_no", "col.idx", *record_fields(col("col.record")))
        .select(*DOCUMENT_KEY, "row_no", "idx", *REPORT_FIELDS)
    )
    counts = documents.filter(col("status") == "ok").select(
        *DOCUMENT_KEY, "entries.counts.*"
    )
    return _write_reports(
        report, counts, documents, DOCUMENT_KEY, f"{output}/document_reports"
    )


def write_folder_reports(
    spark: SparkSession, folder: str, installation: str, output: str, **options: bool
) -> StoredTable:
    """Run `write_document_reports` on the flat folder of documents written by one installation's daily pipeline."""
    return write_document_reports(
        scan_uploads(spark, folder, installation=installation), output, **options
    )


def _write_reports(
    report: DataFrame, counts: DataFrame, target_runs: DataFrame, key: tuple, path: str
) -> StoredTable:
    report_table, _ = run_concurrently(
        partial(write_per_run, report, path, target_runs, ["row_no"], key),
        partial(write_per_run, counts, f"{path}_counts", target_runs, key=key),
    )
    return report_table
