"""Build and maintain the deduplicated main table, which holds the earliest record of each advertisement."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, lit, min_by, struct

from boardsift.functions.fields import advertisement_key
from boardsift.operators.cleaning import drop_empty, drop_reposts, sort_postings
from boardsift.operators.documents import (
    current_uploads,
    decode_uploads,
    document_records,
)
from boardsift.operators.extraction import extract_linked_postings
from boardsift.plans.daily import Collection
from boardsift.plans.quarantine import set_aside_captures, set_aside_uploads
from boardsift.schemas import POSTING_FIELDS, REPORT_FIELDS, SIGHTING_KEY
from boardsift.sources.sheets import write_sheets
from boardsift.sources.stored import StoredTable

SHEET_ORDER = ("sheet_date", "sheet_id", "row_no")
# Sources of stored results, oldest first. When dates tie, the older source takes precedence.
ORIGINS = ("sheet", "past", "file", "capture")


def _aggregate_earliest(
    records: DataFrame,
    order_by: Sequence[str],
    value_cols: Sequence[str],
    *agg_exprs: Column,
) -> DataFrame:
    """Per `ad_key`, take `order_by` and `value_cols` from the earliest record and compute `agg_exprs` over all rows."""
    earliest = min_by(struct(*order_by, *value_cols), struct(*order_by, "link")).alias(
        "first"
    )
    aggregated = records.groupBy("ad_key").agg(earliest, *agg_exprs)
    return aggregated.select("first.*", *aggregated.drop("first").columns)


def _add_ad_key(records: DataFrame) -> DataFrame:
    return drop_empty(records).select("*", advertisement_key())


def merge_runs(*postings: DataFrame) -> DataFrame:
    """Union run results by column name and keep the earliest record of each advertisement."""
    all_postings = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), postings
    )
    return drop_reposts(drop_empty(all_postings), scope=())


def get_main_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table maintained by `merge_batch`."""
    return StoredTable.by_hash(spark, f"{output}/main", "ad_key")


def merge_batch(records: DataFrame, output: str, batch: str = "") -> None:
    """Merge stored records into the `main` table. A named `batch` is skipped if already committed."""
    merge_earliest(
        records, get_main_table(records.sparkSession, output), SIGHTING_KEY, batch
    )


def merge_earliest(
    records: DataFrame, table: StoredTable, order_by: Sequence[str], batch: str
) -> None:
    """Upsert each advertisement's earliest record by `order_by` into `table`, along with its `last_date`.

    Batches may arrive out of order or be replayed: an earlier sighting replaces the stored one.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        return _aggregate_earliest(
            df, order_by, POSTING_FIELDS, F.max("last_date").alias("last_date")
        )

    sightings = _add_ad_key(records).withColumn("last_date", col("run_date"))
    table.merge(deduplicate(sightings), deduplicate, batch)


def export_sheets(
    advertisements: DataFrame, folder: str, rows_per_sheet: int = 500
) -> str:
    """Export a main table as CSV sheets in report order, replacing the previous export, and return their folder."""
    return write_sheets(sort_postings(advertisements), folder, rows_per_sheet)


def merge_sheets(sheet_rows: DataFrame, output: str) -> StoredTable:
    """Overwrite the `sheets_main` table with the sorted, deduplicated advertisements from all spreadsheets."""
    keyed_rows = _add_ad_key(sheet_rows)
    sheet_counts = keyed_rows.groupBy("ad_key").agg(
        count_distinct("sheet_id").alias("n_sheets")
    )
    merged = (
        _aggregate_earliest(keyed_rows, SHEET_ORDER, REPORT_FIELDS)
        .join(sheet_counts, "ad_key")
        .drop("ad_key")
    )
    numbered = sort_postings(merged, SHEET_ORDER, number="main_no")
    table = StoredTable(
        sheet_rows.sparkSession, f"{output}/sheets_main", sort_by=["main_no"]
    )
    table.overwrite(
        numbered.select("main_no", "sheet_id", "row_no", "n_sheets", *REPORT_FIELDS)
    )
    return table


def _align_schema(
    records: DataFrame,
    origin: str,
    date_col: str,
    string_keys: Sequence[str],
    numeric_keys: Sequence[str],
) -> DataFrame:
    """Project one source onto the common schema. Its sort keys are `string_keys`, then `numeric_keys`."""
    return records.select(
        col(date_col).alias("first_date"),
        lit(ORIGINS.index(origin)).alias("generation"),
        array(*string_keys).cast("array<string>").alias("names"),
        array(*numeric_keys).cast("array<bigint>").alias("numbers"),
        lit(origin).alias("origin"),
        *REPORT_FIELDS,
    )


def rebuild_main_table(
    sheet_rows: DataFrame,
    past_postings: DataFrame,
    uploads: DataFrame,
    collection: Collection,
    output: str,
) -> StoredTable:
    """Run a full refresh of the `rebuilt_main` table from all four sources of stored results.

    The old table stays readable until the new one is complete.
    """
    set_aside_captures(collection.captures, output)
    decoded_uploads = set_aside_uploads(
        decode_uploads(current_uploads(uploads)), output
    )
    past_records = past_postings.dropDuplicates(list(SIGHTING_KEY))
    source_dfs = [
        _align_schema(sheet_rows, "sheet", "sheet_date", [], ["sheet_id", "row_no"]),
        _align_schema(past_records, "past", "run_date", ["keyword"], ["first_seen"]),
        _align_schema(
            document_records(decoded_uploads),
            "file",
            "run_date",
            ["folder", "keyword"],
            ["idx"],
        ),
        _align_schema(
            extract_linked_postings(collection.loads()),
            "capture",
            "run_date",
            ["keyword"],
            ["first_seen"],
        ),
    ]
    advertisements = _aggregate_earliest(
        _add_ad_key(reduce(DataFrame.unionByName, source_dfs)),
        ["first_date", "generation", "names", "numbers"],
        ["origin", *REPORT_FIELDS],
        F.max("first_date").alias("last_date"),
        count("*").alias("sightings"),
    )
    table = StoredTable(uploads.sparkSession, f"{output}/rebuilt_main")
    table.overwrite(
        advertisements.select(
            "origin", "first_date", "last_date", "sightings", *REPORT_FIELDS
        )
    )
    return table
