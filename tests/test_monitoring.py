"""Test the scraper's monitoring reports against hand-computed cases."""

import json

from tests.support import (
    CRITERION,
    BASE_DATE,
    DESCRIPTION,
    WALL,
    day,
    detail,
    minute,
    posting_html,
    record,
    search,
    make_upload,
)

COOK_SEARCHES = [{"keyword": "cook", "pages": 1}]


def test_link_counts_decrease_at_each_filter_stage(answer):
    page = search("/cook-1", "/cook-1?login", "/x?cook", "/cook-login", "/Cook")
    captures = [
        page,
        page,
        search(page_seq=3),
        search(keyword="baker"),
        search("/cook-2", page_seq=1, attempt=3),
    ]
    assert answer("link_counts", captures=captures) == [
        (BASE_DATE, "baker", 1, 0, 0, 0, 0),
        (BASE_DATE, "cook", 2, 5, 4, 3, 2),
    ]
    assert answer("unique_link_counts", captures=captures) == [(BASE_DATE, "cook", 2)]


def test_reconciliation_accounts_for_all_loads_and_links(answer):
    captures = [
        search("/cook-1", "/cook-repost", "/cook-blank", "/cook-walled", "/cook-never"),
        detail("/cook-1"),
        detail("/cook-repost"),
        detail("/cook-blank", ""),
        detail("/cook-walled", WALL, attempt=3),
        detail("/unlinked"),
        detail("/cook-1", None),
        detail("/cook-1", keyword="Cook"),
    ]
    assert answer(
        "run_reconciliation", captures=captures * 2, searches=COOK_SEARCHES
    ) == [(BASE_DATE, "cook", 7, 1, 1, 5, 2, 1, 3, 1, 1, 1)]


def test_missed_links_report_first_matching_reason(answer):
    hrefs = [
        "/Cook-login-11111111",
        "/Cook-22222222",
        "/Cook-22222222?x",
        "/baker-33333333",
        "/cook-44444444",
        "/about",
    ]
    assert [
        row[2:]
        for row in answer(
            "missed_posting_links",
            captures=[search(*hrefs), search(hrefs[3], keyword="baker")],
        )
    ] == [
        ("/Cook-22222222", "22222222", "case", 2, False),
        ("/Cook-login-11111111", "11111111", "login", 1, False),
        ("/baker-33333333", "33333333", "other_search", 1, True),
    ]


def test_scroll_depth_is_consecutive_and_links_count_on_first_occurrence(answer):
    captures = [
        search("/cook-1", page_seq=2),
        search("/cook-1", page_seq=5),
        search("/cook-2", "/cook-1", page_seq=9),
        search("/cook-1", "/cook-3", run_date=day(1)),
        search(keyword="baker"),
    ]
    assert answer("scroll_depth_yield", captures=captures) == [
        ("baker", 1, 1, 0, None),
        ("cook", 1, 2, 3, 0.75),
        ("cook", 2, 1, 0, 0.75),
        ("cook", 3, 1, 1, 1.0),
    ]


def test_missing_runs_include_leading_and_trailing_gaps(answer):
    records = [
        record("1", 0, keyword="Cook"),
        record("1", 1),
        record(None, 4),
        record("1", 5, keyword="unlisted"),
    ]
    assert answer(
        "missing_runs",
        past_postings=records,
        searches=[*COOK_SEARCHES, {"keyword": "never", "pages": 1}],
    ) == [
        ("cook", day(0), day(0), 1),
        ("cook", day(2), day(3), 2),
        ("cook", day(5), day(5), 1),
        ("never", day(0), day(5), 6),
    ]


def test_run_file_is_stale_when_under_half_of_links_match_its_keyword(answer):
    links_by_keyword = {
        "aa": ["aa1", "x"],
        "bb": ["bb1", "x"],
        "cc": ["cc1", "x", "x", "y"],
        "dd": ["y"],
    }
    uploads = [
        make_upload(
            json.dumps({i: {"link": link} for i, link in enumerate(links)}),
            f"site/job-run-20240310-{keyword}.json",
        )
        for keyword, links in links_by_keyword.items()
    ]
    assert answer("stale_run_files", run_files=uploads) == [
        ("site", BASE_DATE, "cc", 3, 1, "aa", 1),
        ("site", BASE_DATE, "dd", 1, 0, None, 0),
    ]


def test_url_is_blocked_only_after_all_three_attempts_fail(answer):
    blocked_captures = [
        detail(url, WALL, attempt=attempt)
        for url, attempts in {
            "won": [0],
            "blocked": [0, 1, 2],
            "open": [0, 2, 2],
        }.items()
        for attempt in attempts
    ]
    captures = [
        *blocked_captures,
        *blocked_captures,
        detail("won", attempt=1),
        detail("won", attempt=2),
        detail("blocked", attempt=3),
        detail("easy"),
    ]
    assert [row[2:] for row in answer("retry_yield", captures=captures)] == [
        ("attempt_0", 1, 1, 0.25),
        ("attempt_1", 1, 3, 0.25),
        ("blocked", 1, 3, 0.25),
        ("unfinished", 1, 3, 0.25),
    ]


def test_blocking_spike_spans_midnight_and_ends_at_minute_below_threshold(answer):
    loads_by_minute = {239: (2, 2), 240: (3, 0), 241: (2, 0), 242: (2, 1), 243: (1, 2)}
    captures = [
        detail(
            "x",
            html,
            captured_at=minute(minute_offset + 0.5),
            keyword=f"k{minute_offset % 2}",
        )
        for minute_offset, (n_blocked, n_unblocked) in loads_by_minute.items()
        for html in [WALL] * n_blocked + [""] * n_unblocked
    ]
    assert answer("wall_storms", captures=captures * 2) == [
        (minute(239), minute(241), 7, 5, 2),
        (minute(242), minute(243), 3, 2, 1),
    ]


def test_load_is_redundant_when_content_matches_previous_load(answer):
    restyled_html = f"{posting_html()}<i>é</i>"
    pages = [posting_html(), restyled_html, posting_html("New"), posting_html()]
    assert [
        row[2:]
        for row in answer(
            "redundant_loads",
            captures=[
                detail("x", html, run_date=day(i)) for i, html in enumerate(pages)
            ],
        )
    ] == [
        (1, 1, 0, 0, 0),
        (1, 0, 1, 0, len(restyled_html) + 1),
        (1, 0, 0, 1, 0),
        (1, 0, 0, 1, 0),
    ]


def test_markup_drift_counts_class_lists_once_per_page(answer):
    drifted_html = (
        f'<p class="dark\t{DESCRIPTION}"></p>' * 2 + f'<b class="{CRITERION}"></b>'
    )
    captures = [
        detail("a", posting_html(criteria="xy")),
        detail("b", drifted_html),
        detail("c", ""),
        detail("d", ""),
        detail("e", WALL),
    ]
    assert [row[1:] for row in answer("markup_drift", captures=captures)] == [
        ("criterion", CRITERION, 1, 0.25, True),
        ("description", f"dark {DESCRIPTION}", 1, 0.25, False),
        ("description", DESCRIPTION, 1, 0.25, True),
    ]


def test_fill_rate_at_exactly_80_percent_of_baseline_does_not_alert(answer):
    filled_by_day = {0: 5, 7: 4, 8: 3, 16: 0}
    records = [
        record("1", day_offset, level=" " if i < count else "")
        for day_offset, count in filled_by_day.items()
        for i in range(5)
    ]
    assert [
        row[2:]
        for row in answer("field_fill_drift", past_postings=records * 2)
        if row[1] == "level"
    ] == [
        (5, 5, 1.0, None, False),
        (5, 4, 0.8, 1.0, False),
        (5, 3, 0.6, 0.8, True),
        (5, 0, 0.0, None, False),
    ]


def test_requirements_with_case_mismatch_are_counted_as_missed(answer):
    records = [
        record("1", experience="•x"),
        record(None, descriptions="EXPERIENCE", experience=""),
        record("3"),
        record("4", descriptions=None),
    ]
    assert answer("missed_requirements", past_postings=records * 2) == [
        ("cook", "degree", 3, 0, 0, None),
        ("cook", "experience", 3, 1, 1, 0.5),
    ]


def test_rebuild_prefers_earliest_date_then_oldest_source(answer):
    posting_fields = {"company": "Acme", "job_title": "Cook", "descriptions": "Soup\n"}
    rows = answer(
        "rebuild_main_table",
        sheet_rows=[
            {"sheet_id": 1, "sheet_date": day(2), "row_no": 1, **posting_fields},
            {"sheet_id": 1, "sheet_date": day(2), "row_no": 2},
        ],
        past_postings=[record("past")] * 2 + [record("later", 1, company="B")],
        run_files=[make_upload(json.dumps({"0": posting_fields}))],
        captures=[
            search("/cook-a", "/cook-b"),
            detail("/cook-a"),
            detail("/cook-b", posting_html("B")),
        ],
        searches=COOK_SEARCHES,
    )
    assert [(*row[:4], row[-1]) for row in rows] == [
        ("capture", BASE_DATE, day(1), 2, "/cook-b"),
        ("past", BASE_DATE, day(2), 4, "/cook-past"),
    ]
