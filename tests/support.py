"""Helpers for building small input tables and comparing results. All test data is synthetic."""

import math
from datetime import date, datetime, timedelta
from html import escape
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from boardsift.board import DEFAULT_BOARD
from boardsift.schemas import TABLE_SCHEMAS

BASE_DATE = date(2024, 3, 10)
BASE_TIMESTAMP = datetime(2024, 3, 10, 20)
DESCRIPTION = DEFAULT_BOARD.description.classes
CRITERION = DEFAULT_BOARD.criterion.classes
WALL, OTHER_WALL = (f"<title>{title}</title>" for title in DEFAULT_BOARD.wall_titles)

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "BOOLEAN": pa.bool_(),
    TABLE_SCHEMAS["labelled_descriptions"].split()[-1]: pa.list_(
        pa.struct(
            {
                "start": pa.int32(),
                "kind": pa.string(),
                "subject": pa.string(),
                "min_years": pa.int32(),
                "is_optional": pa.bool_(),
            }
        )
    ),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}
_ids = count(1)


def day(offset: int) -> date:
    return BASE_DATE + timedelta(days=offset)


def minute(offset: float) -> datetime:
    return BASE_TIMESTAMP + timedelta(minutes=offset)


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    columns = (column.split() for column in TABLE_SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        rows,
        pa.schema([(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns]),
    )


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from `rows` using the schema of input table `name`. Omitted fields are null."""
    return spark.createDataFrame(arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to `folder` as Parquet. Tables that are not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def searches(spark: SparkSession, *keywords: str) -> DataFrame:
    return table(
        spark, "searches", [{"keyword": keyword, "pages": 1} for keyword in keywords]
    )


def posting_html(company="Acme", title="Cook", text="<p>Soup</p>", criteria=()) -> str:
    spans = "".join(f'<span class="{CRITERION}">{value}</span>' for value in criteria)
    head = f"<title>{company} hiring {title}</title><h1>{title}</h1>"
    return f'{head}<div class="{DESCRIPTION}">{text}</div>{spans}'


def detail(url: str, html: str | None = posting_html(), **values) -> dict:
    """Build a detail page capture row. IDs increase in creation order."""
    captured_at = values.get("captured_at", BASE_TIMESTAMP)
    return {
        "capture_id": next(_ids),
        "run_date": BASE_DATE,
        "keyword": "cook",
        "kind": "detail",
        "url": url,
        "attempt": 0,
        "captured_at": captured_at,
        "stored_at": captured_at,
        "html": html,
    } | values


def search(*hrefs: str, page_seq: int | None = 0, **values) -> dict:
    html = "".join(f'<a href="{escape(href)}">job</a>' for href in hrefs)
    return detail(
        **{
            "url": f"/search?page={page_seq}",
            "html": html,
            "kind": "search",
            "page_seq": page_seq,
        }
        | values
    )


def record(job_id: str | None, day_offset: int = 0, **values) -> dict:
    """Build a stored job record. `first_seen` increases in creation order."""
    return {
        "run_date": day(day_offset),
        "keyword": "cook",
        "first_seen": next(_ids),
        "job_id": job_id,
        "date_logged": day(day_offset),
        "company": "Acme",
        "job_title": "Cook",
        "descriptions": "Soup\n",
        "link": f"/cook-{job_id}",
    } | values


def make_upload(
    body: str, key: str = "site/job-run-20240310-cook.json", at: float = 0
) -> dict:
    return {
        "upload_id": next(_ids),
        "object_key": key,
        "uploaded_at": minute(at),
        "body": body,
    }


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is not None, f"{value:.6f}" if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(rows, key=sort_key)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns of `df` (all by default) as tuples, sorted with nulls first."""
    collected = df.select(*columns or "*").toArrow()
    return _sort_rows(zip(*(column.to_pylist() for column in collected.columns)))


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted(df, column)]


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables in `folder` registered as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
        )
    return connection


def assert_matches_sql(df: DataFrame, statement: str, folder: str | Path) -> None:
    expected = connect_duckdb(folder).sql(statement)
    assert df.columns == expected.columns
    for actual_row, expected_row in zip(
        collect_sorted(df), _sort_rows(expected.fetchall()), strict=True
    ):
        normalized_row = (
            (
                b
                if isinstance(a, float)
                and isinstance(b, float)
                and math.isclose(a, b, abs_tol=1e-12)
                else a
            )
            for a, b in zip(actual_row, expected_row)
        )
        assert tuple(normalized_row) == expected_row


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
