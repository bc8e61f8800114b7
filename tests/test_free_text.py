"""Tests for parsing requirements and job titles, using synthetic labelled examples."""

import pytest
from pyspark.sql.functions import lit

from boardsift.catalog import QUERIES
from boardsift.learning.titles import FALLBACK_ROLE, train_role_model
from boardsift.market.titles import standard_job_titles
from boardsift.sources.tables import Tables
from tests.support import record, collect_sorted, table, values

PARSED_FIELDS = (
    "kind",
    "skill",
    "min_years",
    "max_years",
    "degree",
    "field_of_study",
    "is_optional",
)


@pytest.fixture(scope="module")
def tables(spark, data_root) -> Tables:
    return Tables(spark, str(data_root / "sf0.01"))


def test_standardize_job_titles_strips_seniority_team_and_location(spark):
    expected = {
        "Data Analyst": ("Data Analyst", None),
        "\n Sr. Data Analyst - Payments (Blue Team)": ("Data Analyst", "senior"),
        "HEAD OF DATA ANALYST TEAM [Urgent]": ("Data Analyst", "director"),
        "Data Analyst II, Growth": ("Data Analyst", "associate"),
        "VP, Data Analyst": ("Data Analyst", "executive"),
        "Data Analyst Intern 🚀": ("Data Analyst", "intern"),
        "Weekend data analyst Singapore": ("Data Analyst", None),
        "UI/UX Designer": ("UI/UX Designer", None),
        "Junior UI/UX Designer / Staff Nurse": ("UI/UX Designer", "junior"),
        "Staff Nurse": ("Staff Nurse", None),
        "Staff Nurse / Data Analyst Director": ("Staff Nurse", "director"),
        "Health Safety And Environment Officer": (
            "Health Safety And Environment Officer",
            None,
        ),
        "Health Safety And Environment Officer (Ports)": (
            "Health Safety And Environment Officer",
            None,
        ),
        "Regional Health Safety And Environment Officer": (
            "Health Safety And Environment Officer",
            None,
        ),
        "Lion Tamer": (None, None),
        "": (None, None),
    }
    records = [
        record(title, job_title=title, company=title) for title in [*expected, None]
    ]
    titles = standard_job_titles(table(spark, "past_postings", records))
    actual = collect_sorted(titles, "job_title", "standard_title", "seniority")
    assert {title: tuple(parsed) for title, *parsed in actual} == expected


def test_role_model_meets_accuracy_threshold_on_held_out_titles(tables):
    held_out = tables.labelled_titles.filter("held_out").dropna()
    records = held_out.select(
        "job_title", *(lit("x").alias(name) for name in ("company", "job_id", "link"))
    )
    predictions = dict(
        collect_sorted(
            standard_job_titles(records, train_role_model(tables.labelled_titles)),
            "job_title",
            "standard_title",
        )
    )
    is_correct = [
        (predictions[title] or FALLBACK_ROLE) == role
        for title, role in collect_sorted(held_out, "job_title", "role")
    ]
    assert sum(is_correct) >= 0.93 * len(is_correct)


def test_standard_titles_have_low_cardinality_and_high_coverage(spark, data_root):
    role_counts = collect_sorted(
        QUERIES["standard_job_titles"](spark, str(data_root / "sf0.1")),
        "standard_title",
        "n_postings",
    )
    assert len({role for role, _ in role_counts}) < len(role_counts) / 40
    assert sum(n for role, n in role_counts if role) >= 0.99 * sum(
        n for _, n in role_counts
    )
