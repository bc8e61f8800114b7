from itertools import product

import pytest

from boardsift.catalog import QUERIES
from boardsift.functions.text import digest
from boardsift.operators.cleaning import (
    clean_postings,
    compute_cleaning_counts,
    drop_reposts,
)
from boardsift.operators.realignment import realign_criteria
from boardsift.plans.main_table import merge_runs
from boardsift.schemas import CRITERIA_FIELDS, RUN_LINK_KEY
from tests.support import record, collect_sorted, table, values

BLANK_FIELDS = {"company": None, "job_title": None, "descriptions": None}


@pytest.fixture
def postings(spark):
    records = [
        record("0", company="acme", industry2="x"),
        record("repost", company="acme", industry2="y"),
        record("empty", **BLANK_FIELDS),
        record("3", company="Zeta", level="L"),
        record("4", company="acme", level="L"),
        record("5", company=None, descriptions=None),
        record("6", **BLANK_FIELDS | {"company": ""}),
        record("empty again", **BLANK_FIELDS),
    ]
    return table(spark, "past_postings", records[::-1] + records[:2])


def test_report_is_sorted_by_code_point_with_nulls_last(postings):
    assert collect_sorted(clean_postings(postings), "row_no", "job_id") == [
        (1, "6"),
        (2, "3"),
        (3, "4"),
        (4, "0"),
        (5, "5"),
    ]


def test_cleaning_counts_match_output_for_all_flag_combinations(postings):
    counts = compute_cleaning_counts(
        postings, list(product((False, True), repeat=2))
    ).drop("run_date", "keyword")
    assert collect_sorted(counts) == [
        (False, False, 8, 0, 0, 8),
        (False, True, 8, 0, 2, 6),
        (True, False, 8, 2, 0, 6),
        (True, True, 8, 2, 1, 5),
    ]
    for remove_nulls, remove_duplicates, *_, n_left in collect_sorted(counts):
        assert (
            clean_postings(postings, remove_nulls, remove_duplicates).count() == n_left
        )


def test_drop_reposts_deduplicates_per_run_unless_scope_is_empty(spark):
    postings = table(
        spark, "past_postings", [record("later", 1), record("first"), record("second")]
    )
    assert values(drop_reposts(postings), "job_id") == ["first", "later"]
    assert values(drop_reposts(postings, scope=()), "job_id") == ["first"]


def test_merge_runs_aligns_columns_by_name(spark):
    newer = table(
        spark,
        "past_postings",
        [record("2", 1, industry2="x"), record("3", 1, company="B", industry2="y")],
    )
    older = table(
        spark, "past_postings", [record("1"), record("blank", **BLANK_FIELDS)]
    ).drop("industry2")
    assert collect_sorted(merge_runs(newer, older), "job_id", "industry2") == [
        ("1", None),
        ("3", "y"),
    ]


def test_digest_distinguishes_nulls_empty_strings_and_field_boundaries(spark):
    pairs = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("a", ""),
        ("-", "a"),
        ("1:a", ""),
        (None, None),
        ("", ""),
    ]
    assert spark.createDataFrame(pairs, "a STRING, b STRING").select(
        digest("a", "b")
    ).distinct().count() == len(pairs)


def test_realign_criteria_moves_shifted_values_to_correct_columns(spark):
    cases = {
        ("Junior", "Part-time", "Food", "Inns"): (
            "Junior",
            "Part-time",
            "Food",
            "Inns",
            False,
        ),
        ("Part-time", "Food", "Inns", None): (None, "Part-time", "Food", "Inns", True),
        ("Junior", "Inns", None, None): ("Junior", None, None, "Inns", True),
        ("Food", "unheard of", None, None): (None, None, "Food", "unheard of", True),
        ("Junior", "Part-time", None, None): ("Junior", "Part-time", None, None, False),
        ("", None, None, None): ("", None, None, None, False),
        (None, "Inns", None, None): (None, "Inns", None, None, False),
        (None, None, None, None): (None, None, None, None, False),
    }
    records = [
        record(str(n), **dict(zip(CRITERIA_FIELDS, criteria)))
        for n, criteria in enumerate(cases)
    ]
    actual = collect_sorted(
        realign_criteria(table(spark, "past_postings", records)),
        "job_id",
        *CRITERIA_FIELDS,
        "was_shifted"
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_realigned_criteria_match_label_based_extraction(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    columns = [*RUN_LINK_KEY, *CRITERIA_FIELDS]
    realigned = set(
        collect_sorted(
            realign_criteria(QUERIES["extract_criteria"](spark, data_dir)), *columns
        )
    )
    labelled = collect_sorted(
        QUERIES["criteria_by_label"](spark, data_dir), "is_shifted", *columns
    )
    for is_shifted, min_match_rate in ((True, 0.9), (False, 0.999)):
        matches = [row[1:] in realigned for row in labelled if row[0] == is_shifted]
        assert sum(matches) >= min_match_rate * len(matches) > 0
