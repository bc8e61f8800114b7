"""Tests for batch jobs under reruns, restarts, and late-arriving or overlapping batches."""

import csv
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from boardsift.board import DEFAULT_BOARD
from boardsift.plans import daily
from boardsift.plans.backfill import backfill_postings
from boardsift.plans.ingest import (
    get_capture_table,
    ingest_captures,
    build_ingest_audit,
)
from boardsift.plans.main_table import (
    export_sheets,
    get_main_table,
    merge_batch,
    merge_sheets,
)
from boardsift.plans.posting_index import read_posting_index, upsert_batch
from boardsift.plans.reports import write_run_reports, write_folder_reports
from boardsift.plans.retirement import retire_captures
from boardsift.plans.versions import merge_versions, read_versions
from boardsift.sources.runs import read_runs, get_run_partitioned_table
from boardsift.sources.sheets import read_sheets
from boardsift.sources.stored import StoredTable, read_stored_table
from tests.support import (
    BASE_DATE,
    DESCRIPTION,
    day,
    detail,
    minute,
    posting_html,
    record,
    collect_sorted,
    search,
    searches,
    table,
    values,
)


def make_collection(spark, captures, *filters, listed=("cook", "Cook", "")):
    return daily.Collection(
        searches(spark, *listed), table(spark, "captures", captures), *filters
    )


def run(*companies: str, **overrides) -> list[dict]:
    """Build captures for a run with one posting per company, with ID 1000000<alphabet position of its initial>."""
    links = {f"/cook-1000000{ord(company[0]) - 64}": company for company in companies}
    pages = [
        detail(link, posting_html(company), **overrides)
        for link, company in links.items()
    ]
    return [search(*links, **overrides), *pages]


def test_reports_read_published_documents_directly_from_store(spark, store):
    keywords = ["cook/1", "cook%2F1"]
    links = {keyword: f"/{keyword.lower()}" for keyword in keywords}
    captures = [
        page
        for keyword, link in links.items()
        for page in (search(link, keyword=keyword), detail(link, keyword=keyword))
    ]
    daily.publish_documents(
        make_collection(spark, captures, listed=keywords),
        table(spark, "run_log", []),
        store,
    )
    reports = write_folder_reports(spark, f"{store}/documents", "home", store).read()
    assert collect_sorted(reports, "folder", "keyword", "row_no", "link") == sorted(
        ("home", keyword, 1, link) for keyword, link in links.items()
    )


def test_retire_captures_archives_old_runs_exactly_once_after_failure(
    spark, output, monkeypatch
):
    expired_captures = [*run("A", "B"), detail("/cook-invalid", None)]
    capture_table = get_capture_table(spark, output)
    history_table = get_run_partitioned_table(spark, f"{output}/history")
    capture_table.append(
        table(
            spark,
            "captures",
            [
                *expired_captures,
                *run("C", keyword="unlisted"),
                *run("D", run_date=day(1)),
                search(run_date=day(4)),
            ],
        )
    )
    history_table.append(
        table(spark, "past_postings", [record("10000001", company="Held")])
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(StoredTable, "replace", lambda *_, **__: 1 / 0)
        retire_captures(capture_table, history_table, searches(spark, "cook"))
    assert capture_table.read().count() == 9

    freed_bytes = sum(len(capture["html"] or "") for capture in expired_captures)
    assert [
        values(
            retire_captures(capture_table, history_table, searches(spark, "cook")),
            "freed_bytes",
        )
        for _ in range(2)
    ] == [[freed_bytes], []]
    assert values(history_table.read(), "company") == ["B", "Held"]
    assert set(collect_sorted(capture_table.read(), "run_date", "keyword")) == {
        (BASE_DATE, "unlisted"),
        (day(1), "cook"),
        (day(4), "cook"),
    }
    assert any(
        "commit=1/run_date=2024-03-10/part=cook" in folder
        for folder in capture_table.unused_folders()
    )


def test_export_sheets_preserves_special_characters_and_overwrites_previous_export(
    spark, output
):
    texts = ['"a", b\r\nc\rd\n', " 007 \\", "é 🚀\x00", '""']
    export_dir = export_sheets(
        table(spark, "past_postings", [record(text, level="") for text in texts]),
        output,
        rows_per_sheet=3,
    )
    assert collect_sorted(
        read_sheets(spark, output),
        "sheet_no",
        "row_no",
        "job_id",
        "level",
        "date_logged",
    ) == [
        (i // 3 + 1, i % 3 + 1, text, None, BASE_DATE) for i, text in enumerate(texts)
    ]
    with Path(export_dir, "sheet-000001.csv").open(
        newline="", encoding="utf-8"
    ) as csv_file:
        assert [row["job_id"] for row in csv.DictReader(csv_file)] == texts[:3]
    export_sheets(table(spark, "past_postings", []), output)
    assert collect_sorted(read_sheets(spark, output)) == []


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_rerun_overwrites_selected_partitions_even_with_no_rows(
    spark, output, file_format
):
    initial_captures = [
        *run("A", "B"),
        *run("C", keyword="Cook"),
        *run("D", keyword=""),
        *run("E", run_date=day(1)),
    ]
    daily.store_postings(make_collection(spark, initial_captures), output, file_format)
    daily.store_postings(
        make_collection(spark, run("F"), [BASE_DATE], ["cook", "Cook"]),
        output,
        file_format,
    )
    assert collect_sorted(
        read_runs(spark, f"{output}/postings"),
        "company",
        "run_date",
        "keyword",
        "level",
        "degree",
    ) == [
        ("D", BASE_DATE, "", None, ""),
        ("E", day(1), "cook", None, ""),
        ("F", BASE_DATE, "cook", None, ""),
    ]


def test_run_report_is_written_in_row_order_with_cleaning_counts(spark, output):
    extra_captures = [
        search("/cook-again", "/cook-blank", page_seq=1),
        detail("/cook-again", posting_html("A")),
        detail("/cook-blank", ""),
    ]
    report_table = write_run_reports(
        make_collection(spark, [*run("C", "A", "B"), *extra_captures]), output
    )
    files = sorted(Path(report_table.path).rglob("*.parquet"))
    assert [
        name for file in files for name in pq.read_table(file)["company"].to_pylist()
    ] == ["A", "B", "C"]
    counts = read_stored_table(spark, f"{report_table.path}_counts")
    assert collect_sorted(counts, "n_raw", "n_empty", "n_reposts", "n_left") == [
        (5, 1, 1, 3)
    ]


def test_new_postings_for_one_date_exclude_previously_captured_postings(spark, output):
    captures = [*run("A", "B"), *run("B", "C", "D", run_date=day(1))]
    history = table(spark, "past_postings", [record("10000004", -5)])
    for _ in range(2):
        new_postings_table = daily.store_new_postings(
            make_collection(spark, captures, [day(1)]), [history], output
        )
        assert collect_sorted(
            new_postings_table.read(), "run_date", "list_no", "company"
        ) == [(day(1), 1, "C")]


def test_backfill_updates_changed_rows_and_is_idempotent(spark, output):
    drifted_html = posting_html("B").replace(DESCRIPTION, f"{DESCRIPTION} dark")
    captures = [
        *run("A"),
        search("/cook-b", page_seq=1),
        detail("/cook-b", drifted_html),
        *run("C", run_date=day(1)),
    ]
    daily.store_postings(make_collection(spark, captures), output)
    captures_df = table(spark, "captures", captures)
    path = f"{output}/postings"
    assert collect_sorted(
        backfill_postings(captures_df, path, DEFAULT_BOARD.widened()),
        "link",
        "n_changed",
    ) == [("/cook-b", 3)]
    assert collect_sorted(read_runs(spark, path), "company", "descriptions") == [
        (name, "Soup\n") for name in "ABC"
    ]
    assert backfill_postings(captures_df, path, DEFAULT_BOARD.widened()).isEmpty()


def test_late_arriving_older_record_replaces_stored_record(spark, output):
    newer_batch = [
        record("2", 5),
        record("3", 5, level=""),
        record("blank", company=None, job_title=None, descriptions=None),
    ]
    for batch in (newer_batch, [record("1", 1)], newer_batch):
        merge_batch(table(spark, "past_postings", batch), output)
    assert collect_sorted(
        get_main_table(spark, output).read(), "job_id", "run_date", "last_date"
    ) == [
        ("1", day(1), day(5)),
        ("3", day(5), day(5)),
    ]


def test_restart_skips_already_merged_batches(spark, output):
    merge_batch(table(spark, "past_postings", [record("1")]), output, batch="week 1")
    merge_batch(
        table(spark, "past_postings", [record("2", company="B")]),
        output,
        batch="week 1",
    )
    assert values(get_main_table(spark, output).read(), "job_id") == ["1"]


def test_merge_sheets_is_idempotent(spark, output):
    row_values = [
        (2, 0, 1, "A"),
        (1, 1, 1, "A"),
        (1, 1, 2, "A"),
        (1, 1, 3, None),
        (1, 1, 4, "0"),
    ]
    sheet_rows = [
        {"sheet_id": s, "sheet_date": day(d), "row_no": r, "company": c}
        for s, d, r, c in row_values
    ]
    for _ in range(2):
        merged = merge_sheets(table(spark, "sheet_rows", sheet_rows), output).read()
    assert collect_sorted(merged, "main_no", "company", "sheet_id", "n_sheets") == [
        (1, "0", 1, 1),
        (2, "A", 2, 2),
    ]


def test_index_upsert_ignores_duplicates_and_blank_page_content(spark, output):
    complete_record = record("1", 1, company="Known")
    blank_record = record("1", 2, descriptions=None)
    null_id_record = record(None, 1)
    late_record = record("1", 1, keyword="baker")
    older_batch = [record("1"), record("01", descriptions=None)]
    for batch in (
        [blank_record, complete_record, complete_record, null_id_record],
        older_batch,
        [late_record, null_id_record],
        [complete_record],
    ):
        upsert_batch(table(spark, "past_postings", batch), output)
    assert collect_sorted(
        read_posting_index(spark, output),
        "job_id",
        "first_date",
        "last_date",
        "sightings",
        "company",
    ) == [
        ("01", BASE_DATE, BASE_DATE, 1, "Acme"),
        ("1", BASE_DATE, day(2), 4, "Known"),
    ]
    assert read_stored_table(spark, f"{output}/unidentified").count() == 1


def test_merge_versions_closes_and_splits_validity_intervals_idempotently(
    spark, output
):
    first_batch = [
        record("1", 0),
        record("1", 2, keyword="baker", company="Overruled"),
        record("1", 2),
    ]
    second_batch = [record("1", 4, company="B", level="")]
    late_batch = [record("1", 1, job_title=None)]
    for batch in (first_batch, second_batch, first_batch, late_batch):
        merge_versions(table(spark, "past_postings", batch), output)
    assert collect_sorted(
        read_versions(spark, output), "version_no", "valid_from", "valid_to", "changed"
    ) == [
        (1, day(0), day(1), None),
        (2, day(1), day(2), "job_title"),
        (3, day(2), day(4), "job_title"),
        (4, day(4), None, "company,level"),
    ]
