"""Test the market reports against hand-computed cases: ties, null groups, exact thresholds and date gaps."""

import math

import pytest

from tests.support import day, record


def make_sightings(job_id: str | None, *day_offsets: int, **overrides) -> list[dict]:
    return [record(job_id, day_offset, **overrides) for day_offset in day_offsets]


def make_watch_terms(*terms: str, topic: str | None = "skill") -> list[dict]:
    return [{"term": term, "topic": topic} for term in terms]


def test_day_without_runs_does_not_split_active_period(answer):
    records = [
        *make_sightings("a", 0, 1, 3),
        *make_sightings("b", 0, 5),
        *make_sightings("b", 0, keyword="Cook"),
        *make_sightings(None, 4),
    ]
    assert answer("posting_lifetimes", past_postings=records) == [
        ("a", day(0), day(3), 4, 3, 1, 1, 0, False),
        ("b", day(0), day(5), 6, 2, 2, 2, 3, True),
    ]


def test_run_is_compared_with_previous_run_regardless_of_gap(answer):
    records = [
        *make_sightings("kept", 0, 1, 9),
        *make_sightings("back", 0, 9),
        *make_sightings("gone", 1),
        *make_sightings("new", 9),
        *make_sightings(None, 10),
    ]
    assert [row[2:] for row in answer("run_changes", past_postings=records * 2)] == [
        (None, 2, 0, 0, 0),
        (day(0), 1, 0, 1, 1),
        (day(1), 1, 1, 1, 1),
        (day(9), 0, 0, 0, 3),
    ]


def test_open_postings_fill_date_gaps_and_use_last_known_industry(answer):
    records = [
        *make_sightings("a", 0, industry2="Food"),
        *make_sightings("a", 2),
        *make_sightings("b", 2),
    ]
    assert answer("open_postings_daily", past_postings=records) == [
        (day(0), None, 0, 0, 0),
        (day(0), "Food", 1, 0, 1),
        (day(1), None, 0, 0, 0),
        (day(1), "Food", 0, 0, 1),
        (day(2), None, 1, 1, 1),
        (day(2), "Food", 0, 1, 1),
    ]


def test_survival_counts_censored_postings_as_at_risk(answer):
    records = [
        *make_sightings("unknown start", 0, 10),
        *make_sightings("a", 1),
        *make_sightings("just closed", 6, 7),
        *make_sightings("censored", 7, 8),
        *make_sightings("d", 1, 3),
    ]
    assert answer("posting_survival", past_postings=records) == [
        (None, 1, 4, 1, 0.75),
        (None, 2, 3, 1, pytest.approx(0.5)),
        (None, 3, 1, 1, 0.0),
    ]


def test_top_companies_count_reposts_once_and_break_ties_by_name(answer):
    records = [record(name, 1, company=name) for name in "abcdefghijZ"] + [
        record("repost", 7, company="a"),
        record(None, 2, company="j", level=""),
    ]
    rows = answer("top_hiring_companies", past_postings=records)
    assert "".join(row[3] for row in rows) == "jZabcdefgh"
    assert (rows[0], rows[2]) == (
        (day(1), "cook", 1, "j", 2, 1, 2 / 12),
        (day(1), "cook", 3, "a", 1, 2, 1 / 12),
    )


def test_repost_gap_median_is_exact(answer):
    records = [
        *make_sightings("1", 0, 9),
        *make_sightings("2", 0),
        *make_sightings("3", 5),
        *make_sightings("3", 6, level=""),
        *make_sightings("4", 0, company="Calm"),
    ]
    assert answer("company_repost_rates", past_postings=records) == [
        ("Acme", 2, 2, 0.5, 2.5),
        ("Calm", 1, 0, 0.0, None),
    ]


def test_reposts_are_grouped_transitively_across_edits(answer):
    records = [
        *make_sightings("9", 0),
        *make_sightings("10", 0),
        *make_sightings("10", 1, level="x"),
        *make_sightings("3", 4, level="x"),
        *make_sightings("4", 2, level=""),
        *make_sightings("3", 8, descriptions=None),
    ]
    expected_group = ("10", 3, day(0), day(4))
    assert answer("repost_chains", past_postings=records) == [
        ("10", *expected_group),
        ("3", *expected_group),
        ("4", "4", 1, day(2), day(2)),
        ("9", *expected_group),
    ]


def test_aliases_are_resolved_by_normalized_name_and_shared_job_id(answer):
    job_companies = [
        ("1", "Acme"),
        (None, " ACME\n"),
        ("1", "Newco"),
        ("2", "Other"),
        ("2", " \t"),
    ]
    assert answer(
        "company_aliases",
        past_postings=[record(job_id, company=name) for job_id, name in job_companies],
    ) == [
        (" ACME\n", 0, "Acme", 3, 1),
        ("Acme", 1, "Acme", 3, 1),
        ("Newco", 1, "Acme", 3, 1),
        ("Other", 1, "Other", 1, 1),
    ]


KEYWORD_RECORDS = [
    record(job_id, keyword=keyword)
    for keyword, job_ids in {
        "a": "1234",
        "b": "345",
        "B": "56",
        "c": "12",
        "d": "78",
    }.items()
    for job_id in job_ids
]


def test_overlap_lists_only_keywords_that_share_a_posting(answer):
    assert answer("keyword_overlap", past_postings=KEYWORD_RECORDS * 2) == [
        ("B", "b", 2, 3, 1, 1 / 4, 1 / 2),
        ("a", "b", 4, 3, 2, 2 / 5, 2 / 3),
        ("a", "c", 4, 2, 2, 2 / 4, 1.0),
    ]


def test_coverage_ranks_by_marginal_gain_and_skips_redundant_keywords(answer):
    assert answer("keyword_cover", past_postings=KEYWORD_RECORDS) == [
        (1, "a", 4, 4, 0.5),
        (2, "B", 2, 6, 0.75),
        (3, "d", 2, 8, 1.0),
    ]
    assert answer("keyword_cover") == []


def test_best_matches_use_bm25_and_break_ties_by_id(answer):
    records = [
        record("9"),
        record("10"),
        record("other", job_title=None, descriptions="one two three four five"),
    ]
    expected_score = pytest.approx(
        math.log(1 + 1.5 / 2.5) * 2.2 / (1 + 1.2 * (0.25 + 0.75 * 2 / 3))
    )
    rows = answer(
        "best_matches_per_keyword",
        past_postings=records,
        searches=[{"keyword": "COOK cook", "pages": 1}],
    )
    assert rows == [
        ("COOK cook", 1, "10", expected_score),
        ("COOK cook", 2, "9", expected_score),
    ]


def test_suggestions_exclude_phrases_in_existing_searches(answer):
    titles = [
        ("A", "Senior C++ Dev"),
        ("B", "senior c++"),
        ("A", "C++ dev, C++ dev"),
        (None, "Head Cook"),
        ("A", "Line Cook"),
        ("A", None),
    ]
    records = [
        record(str(i), company=company, job_title=title)
        for i, (company, title) in enumerate(titles)
    ]
    assert answer(
        "suggest_keywords",
        past_postings=records,
        searches=[{"keyword": "fast LINE  cook", "pages": 1}],
    ) == [
        (1, "senior c++", 2, 2),
        (2, "c++ dev", 1, 2),
        (3, "dev c++", 1, 1),
        (4, "head cook", 0, 1),
    ]


def test_cube_distinguishes_subtotals_from_null_values(answer):
    rows = answer(
        "demand_cube",
        past_postings=[
            record("1"),
            record("1", level="x", company=None),
            record("2", descriptions=None),
        ],
    )
    assert len(rows) == 8 * 2 + 8
    assert [row for row in rows if row[0] in (11, 15)] == [
        (11, None, None, None, None, 1, 1),
        (11, None, "x", None, None, 1, 0),
        (15, None, None, None, None, 1, 1),
    ]


def test_weekly_demand_has_no_previous_share_after_a_gap_week(answer):
    records = [
        *make_sightings("1", 0, 1, 15),
        *make_sightings("2", 7, descriptions="soup"),
    ]
    assert answer(
        "term_demand_weekly",
        past_postings=records,
        watch_terms=make_watch_terms("Soup", "soup"),
    ) == [
        (day(-6), "Soup", 1, 1.0, None, 1),
        (day(-6), "soup", 0, 0.0, None, 2),
        (day(1), "Soup", 1, 0.5, 1.0, 1),
        (day(1), "soup", 1, 0.5, 0.0, 1),
        (day(15), "Soup", 1, 1.0, None, 1),
        (day(15), "soup", 0, 0.0, None, 2),
    ]


def test_skill_bundle_min_support_is_half_a_percent_inclusive(answer):
    descriptions = ["A B tea"] * 3 + ["A C"] * 2 + ["none"] * 595
    records = [record(str(i), descriptions=text) for i, text in enumerate(descriptions)]
    rows = answer(
        "skill_bundles",
        past_postings=records,
        watch_terms=make_watch_terms("A", "B", "C")
        + make_watch_terms("tea", topic="benefit"),
    )
    assert rows == [("A | B", 2, 3, 0.005, pytest.approx(120))]
