"""Tests for extracting postings from captures, with hand-computed expected results."""

from datetime import datetime

from pyspark.sql.functions import lit

from boardsift.board import Board
from boardsift.operators.extraction import extract_postings, raw_postings
from boardsift.operators.links import (
    collect_links,
    number_links,
    filter_listed_keywords,
    outline_pages,
    build_search_requests,
)
from boardsift.operators.metrics import (
    get_expected_runs,
    find_failed_fetches,
    build_run_summary,
)
from boardsift.operators.novelty import build_fetch_queue, find_new_postings
from boardsift.operators.pages import (
    get_first_usable_captures,
    find_invalid_captures,
    parse_pages,
    read_loads,
    get_usable_detail_pages,
)
from boardsift.schemas import CRITERIA_FIELDS
from tests.support import (
    BASE_DATE,
    OTHER_WALL,
    WALL,
    day,
    detail,
    posting_html,
    record,
    collect_sorted,
    search,
    searches,
    table,
)


def make_loads(spark, *captures):
    return read_loads(table(spark, "captures", list(captures)))


def make_postings(spark, *captures):
    return extract_postings(get_usable_detail_pages(make_loads(spark, *captures)))


def test_search_url_escapes_only_spaces(spark):
    board = Board(search_url="/find?q={keywords}&start=0")
    requests = build_search_requests(searches(spark, "C++  R&D/INGÉNIEUR "), board)
    assert collect_sorted(requests, "slug", "url") == [
        ("c++--r&d/ingénieur-", "/find?q=c++%20%20r&d/ingénieur%20&start=0")
    ]


def test_keyword_filter_selects_same_rows_with_and_without_inlining(spark):
    captures = table(
        spark,
        "captures",
        [detail(keyword, keyword=keyword) for keyword in ("cook", "Cook", "", "cook ")],
    )
    for max_inlined in (2, 1):
        assert collect_sorted(
            filter_listed_keywords(captures, searches(spark, "cook", ""), max_inlined),
            "url",
        ) == [("",), ("cook",)]


def test_invalid_captures_report_first_failed_check(spark):
    captures = [
        detail("a", None, kind="Detail", attempt=-1),
        detail("b", None, attempt=-1),
        search(url="c", page_seq=None, html=None),
        search(url="d", page_seq=-1),
        detail("e", None),
        detail("f", keyword=None),
        detail("valid", "", attempt=7),
    ]
    assert collect_sorted(
        find_invalid_captures(table(spark, "captures", captures)), "url", "reason"
    ) == [
        ("a", "bad_kind"),
        ("b", "bad_attempt"),
        ("c", "bad_page_seq"),
        ("d", "bad_page_seq"),
        ("e", "no_html"),
        ("f", "unreadable"),
    ]


def test_selects_first_attempt_not_blocked_by_login_wall(spark):
    loads = make_loads(
        spark,
        detail("third", WALL),
        detail("third", OTHER_WALL, attempt=1),
        detail("third", "", attempt=2),
        *(detail("too late", WALL, attempt=n) for n in range(3)),
        detail("too late", attempt=3),
        detail("near miss", WALL.replace("</", " </")),
        detail("restarted", "<title>old</title>"),
        detail("restarted", "<title>new</title>"),
        detail("restarted", "<title>retry</title>", attempt=1),
    )
    assert collect_sorted(
        get_first_usable_captures(loads), "url", "attempt", "title"
    ) == [
        ("near miss", 0, "Sign Up | ExampleJobs "),
        ("restarted", 0, "new"),
        ("third", 2, None),
    ]


def test_links_are_filtered_counted_and_numbered(spark):
    first_page = search(
        "/view/data-analyst-1?trk=a",
        "/view/data-analyst-1?trk=b?c",
        "/view/Data-Analyst-2",
        "/search?q=data-analyst",
        "/login?next=data-analyst",
        "/view/data-analyst-3?from=login",
        "/view/data-analyst-at-loginco-4",
        "/view/data-analyst-1#top",
        keyword="Data Analyst",
    )
    later_page = search(
        "/a/data-analyst", "/view/data-analyst-1", page_seq=2, keyword="Data Analyst"
    )
    links = number_links(
        collect_links(make_loads(spark, later_page, first_page, first_page))
    )
    assert collect_sorted(links, "idx", "link", "hits", "first_seen") == [
        (0, "/view/data-analyst-1", 3, 0),
        (1, "/search", 1, 3),
        (2, "/view/data-analyst-3", 1, 5),
        (3, "/view/data-analyst-1#top", 1, 7),
        (4, "/a/data-analyst", 1, 2 * 2**32),
    ]


def test_job_id_requires_exactly_one_match(spark):
    expected_ids = {
        "/a-00345678": "00345678",
        "/a-1234567": None,
        "/a/12345678": None,
        "/a-12345678x": "12345678",
        "/a-20240824-3900000001": None,
        "/a-١٢٣٤٥٦٧٨": "١٢٣٤٥٦٧٨",
        f"/a-{'9' * 30}": "9" * 30,
    }
    assert (
        dict(
            collect_sorted(
                make_postings(spark, *map(detail, expected_ids)), "link", "job_id"
            )
        )
        == expected_ids
    )


def test_company_and_title_are_not_trimmed(spark):
    postings = make_postings(
        spark,
        detail(
            "a", "<title> A &amp; B hiring X hiring Y</title><h1> Data <b>Lead</b></h1>"
        ),
        detail("b", "<title>Acme Hiring</title><h1></h1>"),
        detail("c", ""),
    )
    assert collect_sorted(postings, "link", "company", "job_title", "date_logged") == [
        ("a", " A & B", " Data Lead", BASE_DATE),
        ("b", "Acme Hiring", "", BASE_DATE),
        ("c", None, None, BASE_DATE),
    ]


def test_criteria_are_mapped_to_columns_by_position(spark):
    postings = make_postings(
        spark,
        detail("few", posting_html(criteria=["\n  Full-time \n"])),
        detail("many", posting_html(criteria=["\ta", " ", "c", "d", "e"])),
    )
    assert collect_sorted(postings, "link", *CRITERIA_FIELDS) == [
        ("few", "Full-time", None, None, None),
        ("many", "\ta", "", "c", "d"),
    ]


def test_extracts_description_and_snippets(spark):
    combined_text = "•experiencedegree\n"
    cases = {
        "": (None, None, None),
        "<br><br>": (None, None, None),
        "\n": ("\n", "", ""),
        "Intro<br><p>Experience counts</p>": ("Intro\nExperience counts\n", "", ""),
        "<ul><li>experience</li><li>degree</li></ul>": (
            combined_text,
            combined_text,
            combined_text,
        ),
        "<div><ol><li>inexperienced</li></ol></div>": (
            "inexperienced\n",
            "•inexperienced\n",
            "",
        ),
        "<p>\n a degree \n\n</p>": (" a degree \n", "", "• a degree \n"),
        "<!-- degree --><ol></ol>": ("\n•\n", "", ""),
    }
    postings = make_postings(
        spark, *(detail(text, posting_html(text=text)) for text in cases)
    )
    actual = collect_sorted(postings, "link", "descriptions", "experience", "degree")
    assert {link: tuple(fields) for link, *fields in actual} == cases


def test_ignores_pages_from_other_runs_and_unlisted_keywords(spark):
    captures = [
        search("/cook-1", "/cook-2"),
        detail("/cook-1"),
        detail("/cook-2", run_date=day(1)),
        detail("/cook-unlinked"),
        search("/cook-1", keyword="Cook"),
        detail("/cook-1", keyword="Cook"),
    ]
    postings = raw_postings(searches(spark, "cook"), table(spark, "captures", captures))
    assert collect_sorted(postings, "run_date", "keyword", "link") == [
        (BASE_DATE, "cook", "/cook-1")
    ]


def test_extraction_supports_custom_board_profile(spark):
    board = Board.from_json(
        '{"wall_titles": ["Stop"], "description": {"classes": "ad", "tag": "article"}}'
    )
    captures = [
        search("/cook-1"),
        detail("/cook-1", "<title>Stop</title>"),
        detail(
            "/cook-1",
            '<p class="ad">no</p><article class="wide ad">yes</article>',
            attempt=1,
        ),
    ]
    postings = raw_postings(
        searches(spark, "cook"), table(spark, "captures", captures), board
    )
    assert collect_sorted(postings, "descriptions") == [("yes\n",)]


def test_parse_pages_replaces_invalid_utf8_bytes(spark):
    # Synthetic page with a deliberately invalid UTF-8 byte.
    pages = spark.range(1).select(
        lit(b"<title>a\xffb</title>").cast("string").alias("html")
    )
    assert collect_sorted(parse_pages(pages, ["title"])) == [
        ("a\N{REPLACEMENT CHARACTER}b",)
    ]


def test_outline_pages_handles_generic_html(spark):
    html = '<h1></h1><a href="/login"><a href="/b?login"><a href="/b"><a href="/a"><a>'
    pages = table(
        spark, "pages", [{"page_id": 1, "url": "/p#x?y", "html": html}, {"page_id": 2}]
    )
    assert collect_sorted(outline_pages(pages)) == [
        (1, "/p#x", None, "", 4, 2, "/b"),
        (2, None, None, None, 0, 0, None),
    ]


def test_failed_fetches_report_failure_reason(spark):
    blocked_capture = detail("/cook-walled", WALL, attempt=3)
    loads = make_loads(
        spark,
        search("/cook-fine", "/cook-walled", "/cook-broken", "/cook-skipped"),
        search(page_seq=1, html=WALL),
        detail("/cook-fine"),
        blocked_capture,
        blocked_capture,
        detail("/cook-broken", None),
        detail("/cook-broken", WALL, attempt=-1),
    )
    failed = find_failed_fetches(
        get_expected_runs(searches(spark, "cook", "baker"), loads),
        collect_links(loads),
        loads,
    )
    assert collect_sorted(failed.drop("run_date")) == [
        ("baker", "search", "", "never_loaded", 0, 0),
        ("cook", "detail", "/cook-broken", "unusable", 2, 0),
        ("cook", "detail", "/cook-skipped", "never_loaded", 0, 0),
        ("cook", "detail", "/cook-walled", "blocked", 1, 1),
    ]


def test_fetch_queue_contains_links_with_remaining_attempts(spark):
    loads = make_loads(
        spark,
        search("/cook-done", "/cook-new", "/cook-spent", "/cook-gap"),
        detail("/cook-done", WALL),
        detail("/cook-done", attempt=1),
        *(detail("/cook-spent", WALL, attempt=n) for n in range(3)),
        *(detail("/cook-gap", WALL, attempt=n) for n in (0, 0, 2)),
        detail("/cook-gap", attempt=3),
    )
    queue = build_fetch_queue(collect_links(loads), loads)
    assert collect_sorted(
        queue, "queue_no", "link", "attempts_used", "next_attempt"
    ) == [
        (1, "/cook-new", 0, 0),
        (2, "/cook-gap", 2, 1),
    ]


def test_new_postings_are_sorted_by_id_descending(spark):
    current_records = [
        record(job_id, 1) for job_id in (None, "9", "10", "007", "7", "5")
    ]
    current = table(spark, "past_postings", [*current_records, record("9", 2)])
    history = table(
        spark,
        "past_postings",
        [record("7"), record(None), record("5", 1, keyword="other")],
    )
    assert collect_sorted(find_new_postings(current, history), "list_no", "job_id") == [
        (1, "007"),
        (2, "10"),
        (3, "9"),
        (4, "5"),
        (5, None),
    ]


def test_run_summary_uses_latest_start_time_without_dst_shift(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    run_log = [
        {"run_id": 1, "started_at": datetime(2024, 3, 10, 1), "ended_at": None},
        {
            "run_id": 2,
            "started_at": dst_gap_time,
            "ended_at": datetime(2024, 3, 11, 13, 5),
        },
        {"run_id": 3, "started_at": datetime(2024, 3, 11, 20), "ended_at": None},
    ]
    postings = table(
        spark, "past_postings", [record("1"), record("1", keyword="other")]
    )
    run_dates = table(spark, "past_postings", [record("1", n) for n in range(3)])
    message = "Completed run with total of 2 jobs retrieved\nStart time: 2024-03-10:0230\nEnd time: 2024-03-11:1305"
    message += "\n\nExampleJobs Summary"
    assert collect_sorted(
        build_run_summary(postings, run_dates, table(spark, "run_log", run_log))
    ) == [
        (day(0), 2, "2024-03-10:0230", "2024-03-11:1305", message),
        (day(1), 0, "2024-03-11:2000", None, None),
        (day(2), 0, None, None, None),
    ]
