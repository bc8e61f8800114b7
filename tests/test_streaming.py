"""Test the streaming jobs, stopping each after every input batch and restarting it from its checkpoint."""

import json
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from boardsift.session import configured
from boardsift.sources.stored import StoredTable, read_stored_table
from boardsift.streaming.alerts import (
    get_closings_table,
    stream_closed_postings,
    stream_new_posting_alerts,
)
from boardsift.streaming.feed import Feed
from boardsift.streaming.link_loads import get_link_loads_table, stream_link_loads
from boardsift.streaming.postings import get_live_postings_table, stream_postings
from boardsift.streaming.sessions import load_sessions, stream_load_sessions
from boardsift.streaming.uploads import get_live_main_table, stream_main_table
from boardsift.streaming.wall_rates import stream_wall_rates, wall_rates
from tests.support import (
    WALL,
    arrow_table,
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


@pytest.fixture
def deliver(spark, tmp_path, output):
    """Yield a function that writes rows to a new source file and runs a job until all input is processed."""
    feed = Feed(spark, str(tmp_path / "source"), str(tmp_path / "checkpoint"))
    Path(feed.source).mkdir()

    def run_batch(job, table_name: str, batch: list[dict], **job_kwargs) -> None:
        if batch:
            pq.write_table(
                arrow_table(table_name, batch),
                f"{feed.source}/{uuid.uuid4().hex}.parquet",
            )
        for query in job(feed, output=output, **job_kwargs):
            query.awaitTermination()

    # Use few shuffle partitions: each state store partition writes its own files in every micro-batch.
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield run_batch


@pytest.fixture
def crash_once(monkeypatch):
    """Return a function that makes the named table's next update fail partway through a micro-batch."""

    def inject_failure(table_name: str) -> None:
        original_replace = StoredTable.replace

        def failing_replace(self, *args, **kwargs):
            if self.path.endswith(table_name):
                monkeypatch.undo()
                raise RuntimeError("crashed")
            return original_replace(self, *args, **kwargs)

        monkeypatch.setattr(StoredTable, "replace", failing_replace)

    return inject_failure


def test_emits_one_alert_per_keyword_and_new_job_id(spark, deliver, output):
    history_df = table(spark, "past_postings", [record("11111111")])
    first_batch = [
        detail("/a-11111111"),
        detail("/a-11111111", keyword="baker"),
        *[detail("/a-22222222")] * 3,
        detail("/a-33333333", WALL + "<h1>Sign in</h1>"),
        detail("/a-44444444", "<title>No heading</title>"),
    ]
    deliver(stream_new_posting_alerts, "captures", first_batch, history=history_df)
    deliver(
        stream_new_posting_alerts,
        "captures",
        [detail("/b-22222222"), detail("/a-33333333")],
        history=history_df,
    )
    assert collect_sorted(
        spark.read.parquet(f"{output}/alerts"), "keyword", "link"
    ) == [
        ("baker", "/a-11111111"),
        ("cook", "/a-22222222"),
        ("cook", "/a-33333333"),
    ]


def test_posting_closes_on_third_day_without_a_sighting(spark, deliver, output):
    first_batch = [record("gone"), record("gone"), record("kept"), record("open", 2)]
    deliver(stream_closed_postings, "past_postings", first_batch)
    deliver(stream_closed_postings, "past_postings", [record("kept", 3)])
    assert values(get_closings_table(spark, output).read(), "job_id") == ["gone"]
    deliver(
        stream_closed_postings,
        "past_postings",
        [record("gone", 4), record("open", 5), record(None, 7)],
    )
    assert collect_sorted(get_closings_table(spark, output).read()) == [
        ("gone", day(0), day(0), day(3), 1),
        ("gone", day(4), day(4), day(7), 1),
        ("kept", day(0), day(3), day(6), 2),
    ]


def test_late_records_are_processed_or_quarantined(spark, deliver, output):
    deliver(stream_closed_postings, "past_postings", [record("punctual", 10)])
    deliver(
        stream_closed_postings,
        "past_postings",
        [record(f"{days_late} days late", 10 - days_late) for days_late in (2, 3, 4)],
    )
    deliver(stream_closed_postings, "past_postings", [record(None, 20)])
    assert values(get_closings_table(spark, output).read(), "job_id") == [
        "2 days late",
        "punctual",
    ]
    assert values(read_stored_table(spark, f"{output}/late_records"), "job_id") == [
        "3 days late",
        "4 days late",
    ]


@pytest.mark.parametrize(
    "job, result, per_load",
    [(stream_load_sessions, load_sessions, 1), (stream_wall_rates, wall_rates, 3)],
)
def test_clock_skew_and_backfill_do_not_drop_captures(
    spark, deliver, output, job, result, per_load
):
    current_capture = detail("now")
    future_capture = detail("ahead", captured_at=minute(600_000))
    backfill_capture = detail("old", run_date=day(-60), captured_at=minute(-60 * 1440))
    for batch in (
        [current_capture, future_capture],
        [detail("next")],
        [backfill_capture, current_capture],
    ):
        deliver(job, "captures", batch)
    assert sum(values(result(spark, output).read(), "n_loads")) == 4 * per_load


@pytest.mark.parametrize("job", [stream_postings, stream_link_loads])
def test_batch_scans_only_partitions_of_its_own_run(spark, deliver, monkeypatch, job):
    job_kwargs = (
        {"searches": searches(spark, "cook", "baker")} if job is stream_postings else {}
    )
    deliver(
        job,
        "captures",
        [search("/cook-1"), search("/baker-1", keyword="baker")],
        **job_kwargs,
    )
    scanned_files = []
    original_scan = StoredTable._scan
    monkeypatch.setattr(
        StoredTable,
        "_scan",
        lambda *args: scanned_files.extend(original_scan(*args).inputFiles())
        or original_scan(*args),
    )
    deliver(job, "captures", [detail("/cook-1")], **job_kwargs)
    assert any("part=cook" in file for file in scanned_files) and not any(
        "part=baker" in file for file in scanned_files
    )


def test_wall_rates_deduplicate_and_quarantine_late_captures(spark, deliver, output):
    blocked_capture = detail("wall", WALL)
    future_capture = detail("ahead", captured_at=minute(9000), stored_at=minute(1))
    deliver(
        stream_wall_rates,
        "captures",
        [blocked_capture, blocked_capture, future_capture],
    )
    max_delay_capture = detail("slow", captured_at=minute(10), stored_at=minute(370))
    deliver(
        stream_wall_rates,
        "captures",
        [blocked_capture, max_delay_capture, detail("late", stored_at=minute(360.1))],
    )
    assert collect_sorted(
        wall_rates(spark, output).read(), "window_start", "n_loads", "wall_rate"
    ) == [
        (minute(-20), 1, 1.0),
        (minute(-10), 2, 0.5),
        (minute(0), 2, 0.5),
        (minute(10), 1, 0.0),
        *((minute(9000 - minute_offset), 1, 0.0) for minute_offset in (20, 10, 0)),
    ]
    assert values(spark.read.parquet(f"{output}/late_captures"), "url") == ["late"]


def test_late_capture_merges_two_sessions(spark, deliver, crash_once, output):
    first_batch = [
        search(captured_at=minute(0)),
        detail("a", captured_at=minute(10)),
        detail("b", captured_at=minute(15.01)),
    ]
    deliver(stream_load_sessions, "captures", first_batch)
    assert load_sessions(spark, output).read().count() == 3
    late_capture = detail(
        "c", None, attempt=1, captured_at=minute(5), stored_at=minute(100_000)
    )
    crash_once("load_sessions")
    with pytest.raises(Exception, match="crashed"):
        deliver(stream_load_sessions, "captures", [late_capture, first_batch[0]])
    deliver(stream_load_sessions, "captures", [])
    assert collect_sorted(
        load_sessions(spark, output).read().drop("run_date", "keyword")
    ) == [
        (minute(0), minute(10), 3, 1, 1),
        (minute(15.01), minute(15.01), 1, 0, 0),
    ]


def test_link_matches_earliest_load_within_ten_minutes(spark, deliver, output):
    page = search(
        "/cook-edge",
        "/cook-edge?again",
        "/cook-slow",
        "/cook-twice",
        "/cook-now",
        captured_at=minute(7),
    )
    load_minutes = {
        "/cook-edge": 17,
        "/cook-slow": 17.001,
        "/cook-twice": 12,
        "/cook-now": 7,
    }
    deliver(
        stream_link_loads,
        "captures",
        [
            page,
            *(
                detail(url, captured_at=minute(minute_offset))
                for url, minute_offset in load_minutes.items()
            ),
        ],
    )
    earlier_loads = [
        detail("/cook-twice", captured_at=minute(minute_offset))
        for minute_offset in (6, 8, 8)
    ]
    deliver(
        stream_link_loads,
        "captures",
        [*earlier_loads, detail("/cook-slow", WALL, captured_at=minute(8))],
    )
    result_df = get_link_loads_table(spark, output).read()
    assert collect_sorted(result_df, "link", "wait_ms") == [
        ("/cook-edge", 600_000),
        ("/cook-now", 0),
        ("/cook-slow", None),
        ("/cook-twice", 60_000),
    ]
    assert (
        dict(collect_sorted(result_df, "link", "detail_id"))["/cook-twice"]
        == earlier_loads[1]["capture_id"]
    )


def test_large_batch_rewrites_only_affected_links(spark, deliver, output, monkeypatch):
    monkeypatch.setattr("boardsift.streaming.postings.FEW_LINKS", 0)
    searches_df = searches(spark, "cook")
    live_table = get_live_postings_table(spark, output)
    first_batch = [
        search("/cook-kept", "/cook-edited"),
        detail("/cook-kept"),
        detail("/cook-edited", attempt=1),
    ]
    for batch in (
        first_batch,
        [detail("/cook-edited", posting_html("New"))],
        [detail("/cook-kept", WALL)],
    ):
        deliver(stream_postings, "captures", batch, searches=searches_df)
    assert collect_sorted(live_table.read(), "link", "company") == [
        ("/cook-edited", "New"),
        ("/cook-kept", "Acme"),
    ]
    assert values(live_table.read_commit(2), "link") == ["/cook-edited"]
