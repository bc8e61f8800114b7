"""Run batch jobs on a directory of input tables, write to a scratch folder, and return the stored results."""

from pyspark.sql import DataFrame, SparkSession

from boardsift.board import DEFAULT_BOARD
from boardsift.plans import backfill, daily, main_table, reports
from boardsift.plans.daily import Collection
from boardsift.session import new_scratch_folder
from boardsift.sources.documents import read_written_documents
from boardsift.sources.runs import read_runs
from boardsift.sources.sheets import read_sheets
from boardsift.sources.tables import Tables, collect_run_dates


def _build_full_collection(tables: Tables) -> Collection:
    return Collection(tables.searches, tables.captures)


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline and return the records from its published JSON documents."""
    tables = Tables(spark, data_dir)
    output = new_scratch_folder(spark, "daily-run")
    daily.publish_documents(_build_full_collection(tables), tables.run_log, output)
    return read_written_documents(spark, f"{output}/documents").drop("field_names")


def daily_run_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw postings for all dates, rerun the latest date, and return the stored table."""
    tables = Tables(spark, data_dir)
    output = new_scratch_folder(spark, "postings")
    daily.store_postings(_build_full_collection(tables), output)
    rerun_dates = sorted(collect_run_dates(tables.captures))[-1:]
    daily.store_postings(
        Collection(tables.searches, tables.captures, rerun_dates), output
    )
    return read_runs(spark, f"{output}/postings")


def write_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw postings as JSON Lines partitioned by run, and read them back."""
    output = new_scratch_folder(spark, "json-postings")
    daily.store_postings(
        _build_full_collection(Tables(spark, data_dir)), output, file_format="json"
    )
    return read_runs(spark, f"{output}/postings")


def daily_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retrieved posting count, start and end times, and completion message for each date."""
    tables = Tables(spark, data_dir)
    return daily.summarize(
        _build_full_collection(tables),
        tables.run_log,
        new_scratch_folder(spark, "summary"),
    )


def resume_fetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links still eligible for fetching, in queue order, with their next attempt number."""
    collection = _build_full_collection(Tables(spark, data_dir))
    return daily.queue_missing_pages(
        collection, new_scratch_folder(spark, "fetch-queue")
    ).read()


def report_from_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each run's cleaned, deduplicated and sorted report directly from the captured pages."""
    collection = _build_full_collection(Tables(spark, data_dir))
    return reports.write_run_reports(
        collection, new_scratch_folder(spark, "reports")
    ).read()


def report_from_run_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cleaned, sorted report from each current result document."""
    run_files = Tables(spark, data_dir).run_files
    return (
        reports.write_document_reports(run_files, new_scratch_folder(spark, "reports"))
        .read()
        .drop("idx")
    )


def report_from_daily_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline and build a cleaned, sorted report from each published document."""
    tables = Tables(spark, data_dir)
    output = new_scratch_folder(spark, "daily-run")
    daily.publish_documents(_build_full_collection(tables), tables.run_log, output)
    return reports.write_folder_reports(
        spark, f"{output}/documents", "home", output
    ).read()


def export_main_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the main table as sorted CSV sheets of 500 rows and read them back."""
    folder = new_scratch_folder(spark, "main-sheets")
    main_table.export_sheets(
        main_table.merge_runs(Tables(spark, data_dir).past_postings), folder
    )
    return read_sheets(spark, folder)


def merge_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all spreadsheets into a sorted table with one row per advertisement."""
    sheet_rows = Tables(spark, data_dir).sheet_rows
    return main_table.merge_sheets(
        sheet_rows, new_scratch_folder(spark, "sheets")
    ).read()


def rebuild_main_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate advertisements across spreadsheets, stored records, documents and captures."""
    tables = Tables(spark, data_dir)
    output = new_scratch_folder(spark, "main-table")
    return main_table.rebuild_main_table(
        tables.sheet_rows,
        tables.past_postings,
        tables.run_files,
        _build_full_collection(tables),
        output,
    ).read()


def backfill_with_new_selectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored postings that change when their pages are reparsed with broader selectors."""
    tables = Tables(spark, data_dir)
    output = new_scratch_folder(spark, "backfill")
    daily.store_postings(_build_full_collection(tables), output)
    return backfill.backfill_postings(
        tables.captures, f"{output}/postings", DEFAULT_BOARD.widened()
    )
