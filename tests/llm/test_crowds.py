import random
from collections import defaultdict
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql.functions import explode, lit, size

from boardsift.llm.crowds import split_oversized_groups
from boardsift.llm.linking import link_unmatched_members, link_to_leaders
from boardsift.llm.near_dedup import NearDuplicateConfig, group_near_duplicates
from tests.llm.support import make_corpus, random_text, mutate_words
from tests.support import collect_sorted


def get_candidate_pairs(spark, sets: list[set[int]]) -> set[tuple[int, int]]:
    """Split one group containing all sets and return the pairs that still share a group."""
    sets_df = spark.createDataFrame(
        pa.table({"node": range(len(sets)), "set": [sorted(items) for items in sets]})
    )
    members = split_oversized_groups(
        sets_df.select(lit(0).cast("long").alias("group"), "node"),
        sets_df.select("node", size("set").alias("n_elements")),
        lambda nodes_df: sets_df.join(nodes_df, "node").select(
            "node", explode("set").alias("element")
        ),
        min_percent=80,
        crowd_rows=10,
    )
    groups = defaultdict(list)
    for group, node in collect_sorted(members, "group", "node"):
        groups[group].append(node)
    return {
        pair for nodes in groups.values() for pair in combinations(sorted(nodes), 2)
    }


@pytest.mark.parametrize("least_own, pool", [(0, 10**6), (0, 120), (5, 250)])
def test_group_splitting_preserves_all_similar_pairs(spark, least_own, pool):
    rng = random.Random(pool)

    def random_set() -> set[int]:
        extra_items = rng.sample(range(100, 100 + pool), rng.randint(least_own, 11))
        return {*rng.sample(range(36), rng.randint(34, 36)), *extra_items}

    sets = [random_set() for _ in range(250)]
    sets += [
        set(rng.sample(sorted(items), len(items) - rng.randint(1, 9)))
        for items in sets[:60]
    ]
    pairs = combinations(enumerate(sets), 2)
    similar_pairs = {
        (i, j)
        for (i, left), (j, right) in pairs
        if 5 * len(left & right) >= 4 * len(left | right)
    }
    assert len(similar_pairs) > 50 and similar_pairs <= get_candidate_pairs(spark, sets)


@pytest.mark.parametrize("own_words", [20, 50])
def test_shared_template_does_not_trigger_all_pairs_comparison(spark, own_words):
    comparison_count = spark.sparkContext.accumulator(0)

    class CountingConfig(NearDuplicateConfig):
        def by_signature(self, batch):
            matcher = super().by_signature(batch)

            def counting_matcher(left, right):
                comparison_count.add(len(left))
                return matcher(left, right)

            return counting_matcher

    rng = random.Random(own_words)
    template = random_text(rng, 100)
    texts = [f"{template} {random_text(rng, own_words)}" for _ in range(2500)]
    texts += [f"{text} again" for text in texts[:500]]
    config = CountingConfig(block_rows=32)
    actual = collect_sorted(
        group_near_duplicates(make_corpus(spark, texts), config),
        "doc_id",
        "component_id",
    )
    assert actual == [(doc_id, doc_id % 2500) for doc_id in range(3000)]
    # The remaining comparisons are random collisions in small buckets. All pairs would take 1,500 per text.
    assert comparison_count.value < 2 * config.bands * len(texts)


def test_large_duplicate_cluster_shuffles_few_signatures_and_no_shingles(
    spark, monkeypatch
):
    signature_count = spark.sparkContext.accumulator(0)

    class CountingConfig(NearDuplicateConfig):
        def by_signature(self, batch):
            signature_count.add(len(batch))
            return super().by_signature(batch)

    monkeypatch.setattr(
        "boardsift.llm.near_dedup._shingles",
        lambda *_: pytest.fail("Shingles became rows."),
    )
    text = random_text(random.Random(0), 400)
    actual = group_near_duplicates(
        make_corpus(spark, [f"{text} {i}" for i in range(300)]), CountingConfig()
    )
    assert collect_sorted(actual, "doc_id", "component_id") == [
        (doc_id, 0) for doc_id in range(300)
    ]
    assert signature_count.value < 12 * 300


def test_cluster_is_compared_with_colliding_non_duplicates_once_across_bands(
    spark, monkeypatch
):
    signature_count = spark.sparkContext.accumulator(0)

    class CountingConfig(NearDuplicateConfig):
        def by_signature(self, batch):
            signature_count.add(len(batch))
            return super().by_signature(batch)

    monkeypatch.setattr(
        "boardsift.llm.near_dedup._shingles",
        lambda *_: pytest.fail("Shingles became rows."),
    )
    rng = random.Random(0)
    text = random_text(rng, 400)
    texts = [f"{text} {i}" for i in range(600)] + [
        mutate_words(rng, text, 30) for _ in range(100)
    ]
    actual = collect_sorted(
        group_near_duplicates(make_corpus(spark, texts), CountingConfig()),
        "doc_id",
        "component_id",
    )
    assert actual == [(doc_id, doc_id if doc_id >= 600 else 0) for doc_id in range(700)]
    assert signature_count.value < 12 * len(texts)


@pytest.mark.parametrize("load, regrouped", [(1 / 4, []), (1.0, [(0,), (1,)])])
def test_unmatched_members_link_to_their_only_match_with_or_without_regrouping(
    spark, load, regrouped
):
    edges = {*((0, node) for node in range(20)), (19, 20), (21, 22), (7, 31)}
    requested_groups = []

    def make_matcher(batch):
        nodes = batch["node"].to_numpy()
        return lambda left, right: [
            tuple(sorted(pair)) in edges for pair in zip(nodes[left], nodes[right])
        ]

    def regroup(df):
        requested_groups.extend(collect_sorted(df.select("group").distinct()))
        return df.withColumn("load", lit(1 / 32))

    rows = [
        (group, node)
        for group in (0, 1)
        for node in [*range(20), *range(20 + 6 * group, 26 + 6 * group)]
    ]
    labels, unresolved = link_to_leaders(
        spark.createDataFrame(rows, "group BIGINT, node BIGINT"),
        lambda df: df,
        make_matcher,
    )
    actual = collect_sorted(
        link_unmatched_members(
            unresolved.withColumn("load", lit(load)),
            labels,
            lambda df: df,
            make_matcher,
            regroup,
        )
    )
    components = {
        frozenset(node for node, component in actual if component == label)
        for _, label in actual
    }
    assert (
        components == {frozenset([*range(21), 31]), frozenset([21, 22])}
        and requested_groups == regrouped
    )
