"""Read and write postings as numbered, spreadsheet-compatible CSV files (RFC 4180)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    length,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    size,
    substr,
    transform,
)

from boardsift.schemas import REPORT_FIELDS
from boardsift.sources.files import write_lines
from boardsift.sources.paths import SharedPath
from boardsift.sources.trees import read_whole_files

_CELL_PATTERN = r'("(?:[^"]++|"")*+"|[^,\r\n]*+)(?:,|\r\n)'
_COMPLETE_MARKER = ".complete"


def write_sheets(numbered_postings: DataFrame, folder: str, rows_per_sheet: int) -> str:
    """Export postings as CSV sheets, ordered by their 1-based `row_no`, and return the export directory.

    Each export is written to a new `export-<n>` directory and committed by an `export-<n>.complete`
    marker next to it, so readers never see a mix of sheets from different exports.
    """
    if rows_per_sheet < 1:
        raise ValueError("A sheet must hold at least one row.")

    def quote_cell(name: str) -> Column:
        value = nullif(col(name).cast("string"), lit(""))
        return coalesce(
            concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"')), lit("")
        )

    lines = numbered_postings.select(
        format_string(
            "sheet-%06d.csv", expr(f"(row_no - 1) DIV {rows_per_sheet} + 1")
        ).alias("file_name"),
        col("row_no").alias("position"),
        concat_ws(",", *map(quote_cell, REPORT_FIELDS)).alias("text"),
    )
    root = SharedPath(numbered_postings.sparkSession, folder)
    used_ids = (
        name.removeprefix("export-").removesuffix(_COMPLETE_MARKER)
        for name in root.names()
    )
    export_name = f"export-{max((int(number) for number in used_ids if number.isdecimal()), default=0) + 1:06d}"
    write_lines(
        lines,
        f"{folder}/{export_name}",
        frame=(",".join(REPORT_FIELDS) + "\r\n", "", ""),
        line_end="\r\n",
    )
    (root / f"{export_name}{_COMPLETE_MARKER}").create_text("")
    return f"{folder}/{export_name}"


def read_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest complete export, adding `sheet_no` and a per-sheet `row_no`. Empty cells become null.

    The files are parsed manually because Spark's CSV reader alters line breaks inside cells and does
    not provide row numbers.
    """
    if not (
        markers := [
            name
            for name in SharedPath(spark, folder).names()
            if name.endswith(_COMPLETE_MARKER)
        ]
    ):
        raise FileNotFoundError(f"No sheets have been exported to {folder}.")
    num_columns = len(REPORT_FIELDS)

    def parse_cell(index: int, name: str) -> Column:
        quoted = col("row")[index]
        unquoted = substr(quoted, lit(2), length(quoted) - 2)
        value = nullif(replace(unquoted, lit('""'), lit('"')), lit(""))
        return (value.cast("date") if name == "date_logged" else value).alias(name)

    sheets = read_whole_files(
        spark, f"{folder}/{max(markers).removesuffix(_COMPLETE_MARKER)}"
    ).select(
        regexp_extract("name", "[0-9]+", 0).cast("bigint").alias("sheet_no"),
        regexp_extract_all(col("content").cast("string"), lit(_CELL_PATTERN), 1).alias(
            "cells"
        ),
    )
    row_starts = sequence(lit(1), size("cells"), lit(num_columns))
    rows = transform(row_starts, lambda start: F.slice("cells", start, num_columns))
    return (
        sheets.select("sheet_no", posexplode(rows).alias("row_no", "row"))
        .filter(col("row_no") > 0)
        .select(
            "sheet_no",
            col("row_no").cast("bigint"),
            *(parse_cell(*field) for field in enumerate(REPORT_FIELDS)),
        )
    )
