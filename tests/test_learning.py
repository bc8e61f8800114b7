"""Evaluate the models on held-out rows, using metrics computed independently by the tests."""

import numpy as np
import pytest

from boardsift.learning.criteria import predict_job_function, predict_level
from boardsift.learning.early_close import predict_early_close
from boardsift.learning.roles import role_clusters
from boardsift.learning.volume import forecast_keyword_volume
from boardsift.learning.walls import detect_unknown_walls
from boardsift.sources.stored import read_stored_table
from boardsift.sources.tables import Tables
from tests.support import WALL, day, detail, record, collect_sorted, table, values


@pytest.fixture(scope="module")
def tables(spark, data_root) -> Tables:
    return Tables(spark, str(data_root / "sf0.01"))


def area_under_roc(labeled_scores: list[tuple[bool, float]]) -> float:
    positives, negatives = (
        np.array([score for label, score in labeled_scores if label is target])
        for target in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_text_model_handles_zero_or_one_training_class(spark, output):
    recent_records = [
        record("test", 1, industry1="Tea", industry2="x"),
        record("shifted", 14, industry1="Tea", job_title=None, descriptions=""),
    ]
    train_records = [
        record("train", 0, descriptions=None),
        record("train", 5, industry1="Soup", industry2="x"),
    ]
    assert collect_sorted(
        predict_job_function(table(spark, "past_postings", recent_records), output)
    ) == [
        ("shifted", "unlabelled", None, None, None),
        ("test", "test", "Tea", None, None),
    ]
    assert collect_sorted(
        predict_job_function(
            table(spark, "past_postings", train_records + recent_records), output
        )
    ) == [
        ("shifted", "unlabelled", None, "Soup", 1.0),
        ("test", "test", "Tea", "Soup", 1.0),
        ("train", "train", "Soup", "Soup", 1.0),
    ]


def test_predicts_rarest_of_many_classes(spark, output):
    labeled_records = [
        record(
            f"{class_index} {sample_index}",
            job_title=f"{class_index}",
            descriptions=f"{class_index}",
            industry1=f"Field {class_index}",
            industry2="x",
        )
        for class_index in range(101)
        for sample_index in range(2 if class_index == 100 else 3)
    ]
    predictions_df = predict_job_function(
        table(
            spark,
            "past_postings",
            [*labeled_records, record("new", 20, job_title="100", descriptions="100")],
        ),
        output,
    )
    assert (
        dict(collect_sorted(predictions_df, "job_id", "predicted"))["new"]
        == "Field 100"
    )


def test_early_close_assigns_folds_by_age_and_predicts_half_for_single_class(
    spark, output
):
    day_ranges = {
        "unknown start": (0, 30),
        "train": (8, 12),
        "old test": (9, 14),
        "young test": (22, 22),
        "pending": (23, 23),
    }
    records = [
        record(job_id, day_offset, company=None)
        for job_id, day_range in day_ranges.items()
        for day_offset in day_range
    ]
    assert collect_sorted(
        predict_early_close(table(spark, "past_postings", records), output)
    ) == [
        ("old test", "test", False, 0.5),
        ("pending", "pending", None, 0.5),
        ("train", "train", True, 0.5),
        ("young test", "test", True, 0.5),
    ]


def test_assigns_cluster_to_single_posting(spark, output):
    assert collect_sorted(
        role_clusters(table(spark, "past_postings", [record("1")]), output)
    ) == [("1", None, 0)]


def test_forecast_learns_weekly_seasonality_and_holds_out_last_week(spark, output):
    def get_daily_volume(day_offset: int) -> int:
        return 5 if day_offset > 27 else 20 if day(day_offset).weekday() == 6 else 100

    records = [
        record(str(n), day_offset)
        for day_offset in range(35)
        if day_offset != 30
        for n in range(get_daily_volume(day_offset))
    ]
    records.append(record("1", 34, keyword="new"))
    forecasts_df = forecast_keyword_volume(
        table(spark, "past_postings", records), output
    )
    assert collect_sorted(forecasts_df, "keyword", "on_date", "actual") == [
        ("cook", day(n), 5 if n < 35 and n != 30 else None) for n in range(28, 42)
    ]
    for on_date, forecast in collect_sorted(forecasts_df, "on_date", "forecast"):
        assert 15 < forecast < 50 if on_date.weekday() == 6 else 90 < forecast < 105


def test_forecast_error_is_within_tolerance_of_recent_mean_baseline(
    spark, tables, output
):
    forecast_keyword_volume(tables.past_postings, output)
    [(n_test, model_error, baseline_error)] = collect_sorted(
        read_stored_table(spark, f"{output}/volume_quality")
    )
    assert n_test >= 100 and model_error <= 1.05 * baseline_error


def test_detects_block_pages_regardless_of_title(spark, tables, output):
    # The same synthetic sign-in form with three title variants.
    form = '<form><label>Password<input type="password"></label><button>Continue</button></form>'
    titles = {-1: WALL, -2: "<title>Unheard of</title>", -3: ""}
    variants_df = table(
        spark,
        "captures",
        [detail("/x", title + form, capture_id=n) for n, title in titles.items()],
    )
    scored_df = detect_unknown_walls(tables.captures.union(variants_df), output)
    assert (
        area_under_roc(
            collect_sorted(scored_df.filter("fold = 'test'"), "is_wall", "wall_score")
        )
        >= 0.95
    )
    assert len(set(values(scored_df.filter("capture_id < 0"), "wall_score"))) == 1
    suspect_titles = values(
        read_stored_table(spark, f"{output}/suspect_titles"), "title"
    )
    assert "One more step" in suspect_titles and "Page not found" not in suspect_titles
