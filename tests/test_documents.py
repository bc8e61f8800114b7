"""Tests for JSON result documents. The malformed bodies and edge-case names are synthetic."""

import hashlib
import json

import pytest
from boardsift.plans.reports import write_document_reports
from boardsift.sources.stored import StoredTable, read_stored_table
from tests.support import (
    get_executed_plan,
    record,
    collect_sorted,
    table,
    make_upload,
    values,
)

NAME = "job-run-20240310-cook.json"
EDGE_CASE_KEYWORDS = [
    "ui/ux",
    "../up",
    "c++ & r#",
    "100% a%2Fb",
    "É 中:文?*",
    " a\\b\n",
    "x.gz",
    "[a]{b}",
]


def test_documents_are_cleaned_without_a_shuffle(spark, output, monkeypatch):
    plans, original_replace = [], StoredTable.replace
    monkeypatch.setattr(
        StoredTable,
        "replace",
        lambda self, df, *args: plans.append(get_executed_plan(df))
        or original_replace(self, df, *args),
    )
    entries = {
        "10": {"company": "B"},
        "2": {"company": "B"},
        "3": {"link": "x"},
        "4": {"level": ""},
        "11": {"company": "A"},
    }
    uploads = table(spark, "run_files", [make_upload(json.dumps(entries))])
    for flags, expected_order, expected_counts in (
        ((True, True), [11, 2, 4], (1, 1, 3)),
        ((False, False), [11, 2, 10, 4, 3], (0, 0, 5)),
    ):
        report_table = write_document_reports(uploads, output, *flags)
        assert collect_sorted(report_table.read(), "row_no", "idx") == list(
            enumerate(expected_order, 1)
        )
        assert collect_sorted(
            read_stored_table(spark, f"{report_table.path}_counts"),
            "n_empty",
            "n_reposts",
            "n_left",
        ) == [expected_counts]
    assert not any("Exchange" in plan for plan in plans)
