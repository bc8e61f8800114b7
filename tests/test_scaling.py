"""Test the skew-handling operators and the physical plans that the jobs rely on at scale."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    row_number,
    sort_array,
    spark_partition_id,
    when,
    xxhash64,
)

from boardsift.catalog import QUERIES
from boardsift.operators import joins
from boardsift.operators.components import label_components
from boardsift.operators.joins import broadcast_if_small, semi_join, look_up
from boardsift.operators.ordering import keep_last, number_rows, add_running_total
from boardsift.session import configured
from tests.support import get_executed_plan, collect_sorted

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_skewed_df(spark, n_rows: int = 6000):
    """Return a DataFrame with a null `key` in half of its rows and a pseudorandom `value`."""
    key = when(col("id") % 2 == 1, col("id") % 50)
    return spark.range(n_rows, numPartitions=8).select(
        "id", key.alias("key"), xxhash64("id").alias("value")
    )


def test_row_numbers_match_window_function_without_partition_skew(spark):
    with configured(spark, NO_COALESCING):
        numbered_df = number_rows(
            make_skewed_df(spark), "n", [desc("value")], within=["key"]
        )
        partition_sizes = numbered_df.groupBy(spark_partition_id()).count().collect()
        globally_numbered_df = number_rows(make_skewed_df(spark), "n", ["id"], start=0)
    window_row_number = row_number().over(
        Window.partitionBy("key").orderBy(desc("value"))
    )
    assert collect_sorted(numbered_df) == collect_sorted(
        make_skewed_df(spark).withColumn("n", window_row_number)
    )
    assert max(row["count"] for row in partition_sizes) < 6000 / 4
    assert all(
        row_id == n for row_id, n in collect_sorted(globally_numbered_df, "id", "n")
    )


def test_running_total_matches_window_function_across_blocks(spark):
    amount = col("value") % 100
    result_df = add_running_total(
        make_skewed_df(spark), "total", amount, "id", ["key"], block_bits=7
    )
    window_total = F.sum(amount).over(Window.partitionBy("key").orderBy("id"))
    assert collect_sorted(result_df) == collect_sorted(
        make_skewed_df(spark).withColumn("total", window_total)
    )


def test_keep_last_partially_deduplicates_before_shuffle(spark):
    plan = get_executed_plan(keep_last(make_skewed_df(spark), ["key"], ["id"]))
    assert "row_number(), 1, Partial" in plan.partition("Exchange")[2]


def test_look_up_allows_aqe_skew_join(spark):
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    skewed_df = make_skewed_df(spark, 40_000).fillna(0)
    with configured(spark, NO_BROADCAST | small_partition_conf):
        assert "skew=true" in get_executed_plan(
            look_up(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        )


def test_hot_key_is_partially_deduplicated_after_sort_merge_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "broadcast_if_small", lambda df: df)
    with configured(spark, NO_BROADCAST):
        matched_df = semi_join(
            make_skewed_df(spark), make_skewed_df(spark, 4).select("key")
        )
        plan = get_executed_plan(keep_last(matched_df, ["key"], ["id"]))
    assert collect_sorted(matched_df.select("key").distinct()) == [(None,), (1,), (3,)]
    assert (
        "row_number(), 1, Partial" in plan.partition("SortMergeJoin")[0]
        and "SortMergeJoin" in plan
    )


def test_broadcasts_only_when_measured_size_is_within_limit(spark):
    with configured(spark, NO_BROADCAST):
        under_limit_plan, over_limit_plan = (
            get_executed_plan(
                make_skewed_df(spark).join(
                    broadcast_if_small(spark.range(100), limit), "id"
                )
            )
            for limit in (10_000, 100)
        )
    assert (
        "BroadcastHashJoin" in under_limit_plan
        and "BroadcastHashJoin" not in over_limit_plan
    )


def test_connected_components_match_reference_implementation(spark):
    rng = random.Random(1)
    chain_edges = [
        (node, f"chain {node + offset}") for node in range(150) for offset in (0, 1)
    ]
    hub_edges = [(node, "hub") for node in range(200, 500)]
    random_edges = [
        (rng.randrange(480, 900), f"tangle {rng.randrange(250)}") for _ in range(450)
    ]
    memberships = chain_edges + hub_edges + random_edges
    expected = [{node} for node in range(900)]
    for group in {group for _, group in memberships}:
        members = {node for node, node_group in memberships if node_group == group}
        merged = set().union(
            *(component for component in expected if component & members)
        )
        expected = [component for component in expected if not component & members] + [
            merged
        ]

    labeled_df = label_components(
        spark.range(900),
        spark.createDataFrame(memberships, "id LONG, g STRING"),
        "id",
        "g",
    )
    components_df = labeled_df.groupBy("component").agg(
        sort_array(collect_list("id")).alias("ids")
    )
    assert sorted(row.ids for row in components_df.collect()) == sorted(
        map(sorted, expected)
    )


def test_pages_are_parsed_once_and_never_shuffled(spark, data_root):
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        plan = get_executed_plan(
            QUERIES["raw_postings"](spark, str(data_root / "sf0.001"))
        )
    udf_subplans = plan.split("ArrowEvalPython")[1:]
    assert len(udf_subplans) == 2
    assert all(
        "Exchange" not in subplan.partition("FileScan")[0] for subplan in udf_subplans
    )
