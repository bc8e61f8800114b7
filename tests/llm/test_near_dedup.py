import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from boardsift.llm import crowds, linking
from boardsift.llm.batches import GOLDEN_GAMMA, mix64, sizes_to_offsets, rebatch_by_key
from boardsift.llm.components import connected_components
from boardsift.llm.near_dedup import (
    NearDuplicateConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from boardsift.llm.superminhash import compute_signatures
from boardsift.operators.joins import look_up
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_unchanged,
    make_corpus,
    random_text,
    mutate_words,
    reference_connected_components,
    add_conflicting_columns,
    words_of,
)
from tests.support import collect_sorted


def brute_force_near_dedup(texts: list, shingle_size: int) -> list[tuple]:
    shingles = [
        (
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, 1))
            }
            if words
            else set()
        )
        for words in map(words_of, texts)
    ]
    edges = (
        (left, right)
        for left, right in combinations(range(len(texts)), 2)
        if shingles[left]
        and 100 * len(shingles[left] & shingles[right])
        >= 80 * len(shingles[left] | shingles[right])
    )
    components = reference_connected_components(range(len(texts)), edges)
    return [
        (i, len(shingles[i]), components[i], components[i] == i)
        for i in range(len(texts))
    ]


def signature_without_early_stop(elements: np.ndarray, size: int) -> list[int]:
    signature = [2**64] * size
    for element in elements.tolist():
        slots = list(range(size))
        for rank in range(size):
            random_bits = int(
                mix64(
                    np.array([(element + (rank + 1) * GOLDEN_GAMMA) % 2**64], np.uint64)
                )[0]
            )
            swap_index = rank + ((random_bits >> 32) * (size - rank) >> 32)
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            signature[slots[rank]] = min(
                signature[slots[rank]], rank << 32 | random_bits & 0xFFFFFFFF
            )
    return signature


def test_early_stopping_does_not_change_signatures(monkeypatch):
    monkeypatch.setattr("boardsift.llm.superminhash._ELEMENTS_AT_ONCE", 50)
    sizes = [0, 1, 3, 0, 170, 20, 0]
    elements = mix64(np.arange(sum(sizes)))
    offsets = sizes_to_offsets(sizes)
    for signature, set_elements in zip(
        compute_signatures(elements, offsets, 24), np.split(elements, offsets[1:-1])
    ):
        assert not len(
            set_elements
        ) or signature.tolist() == signature_without_early_stop(set_elements, 24)


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = mix64(np.arange(400 * 100)).reshape(400, 100)
    signatures = compute_signatures(
        np.hstack([unions[:, :90], unions[:, 10:]]).ravel(), np.arange(801) * 90, 240
    )
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.005)
    assert estimates.var() < 0.7 * (0.8 * 0.2 / 240)


@pytest.mark.parametrize(
    "rule",
    [NearDuplicateConfig(2), NearDuplicateConfig(5, block_rows=4)],
    ids=["pairs", "tiny blocks"],
)
def test_groups_match_brute_force_on_dense_clusters_chains_and_borderline_duplicates(
    spark, rule
):
    rng = random.Random(1)
    base_text = random_text(rng, 200)
    shared_passage = random_text(rng, 80)
    chain = [random_text(rng, 150)]
    for _ in range(25):
        chain.append(mutate_words(rng, chain[-1], 3))
    texts = [
        *(
            mutate_words(rng, base_text, rng.choice([0, 1, 2, 3, 4, 5, 6, 9, 11, 12]))
            for _ in range(150)
        ),
        *(f"{random_text(rng, 15)} {shared_passage}" for _ in range(30)),
        *(random_text(rng, rng.randint(1, 300)) for _ in range(60)),
        *chain,
        *EDGE_CASE_TEXTS * 2,
        "One\tTWO",
        "one two\n",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    assert collect_sorted(
        group_near_duplicates(make_corpus(spark, texts), rule)
    ) == brute_force_near_dedup(texts, rule.shingle_words)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{i}" for i in range(60_000)]
    prefix = " ".join(f"v{i}" for i in range(81))
    texts = [
        prefix,
        f"{prefix} {' '.join(words[:20])}",
        f"{prefix} {' '.join(words[20:41])}",
    ]
    texts += [" ".join(words), " ".join(words[:40_000]), " ".join(words[5_000:])]
    assert collect_sorted(
        group_near_duplicates(make_corpus(spark, texts), NearDuplicateConfig(2)),
        "doc_id",
        "component_id",
    ) == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 3),
    ]


def test_keeps_one_row_per_group_regardless_of_ids_and_columns(spark):
    docs_df = add_conflicting_columns(
        make_corpus(
            spark,
            ["a b", "a b", "a b", "c", "d", None, None],
            [None, 7, 7, 7, None, 8, 9],
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted(deduplicated_df, "doc_id", "text") == [
        (None, "d"),
        (7, "a b"),
        (7, "c"),
        (8, None),
        (9, None),
    ]
    assert_conflicting_columns_unchanged(deduplicated_df)


def test_band_joins_are_not_auto_broadcast(spark, monkeypatch):
    plans = []
    config_key = "spark.sql.autoBroadcastJoinThreshold"
    original_threshold = spark.conf.get(config_key)

    def spy_look_up(*args):
        joined_df = look_up(*args)
        plans.append(joined_df._jdf.queryExecution().sparkPlan().toString())
        return joined_df

    for module in (crowds, linking):
        monkeypatch.setattr(module, "look_up", spy_look_up)
    text = random_text(random.Random(0), 100)
    assert collect_sorted(
        drop_near_duplicates(make_corpus(spark, [text, f"{text} again", "other"])),
        "doc_id",
    ) == [(0,), (2,)]
    assert plans and not any("Broadcast" in plan for plan in plans)
    assert spark.conf.get(config_key) == original_threshold


def test_empty_table(spark):
    assert collect_sorted(group_near_duplicates(make_corpus(spark, []))) == []


def test_rebatch_by_key_buffers_group_only_until_complete():
    batches = (
        pa.record_batch({"tile": pa.array(keys, pa.int64())})
        for keys in ([1], [1], [2], [], [2, 3, 4], [4], [5])
    )
    assert [batch["tile"].to_pylist() for batch in rebatch_by_key(batches, "tile")] == [
        [1, 1],
        [2, 2, 3],
        [4, 4],
        [5],
    ]


def test_connected_components_merge_across_tasks(spark):
    edges = (
        [(node, node + 1) for node in range(300)]
        + [(1000, leaf) for leaf in range(1001, 1100)]
        + [(5000, 5000)]
    )
    labels = collect_sorted(
        connected_components(
            spark.createDataFrame(edges, "node BIGINT, root BIGINT"), edges_per_task=50
        )
    )
    components = {
        frozenset(node for node, node_label in labels if node_label == label)
        for _, label in labels
    }
    assert components == {frozenset(range(301)), frozenset(range(1000, 1100))}
