import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from boardsift.llm.queries import shuffled_shards
from boardsift.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_unchanged,
    make_corpus,
    add_conflicting_columns,
)
from tests.support import collect_sorted


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, seed=size)
    indices = np.arange(size)
    positions = permutation.forward(indices)
    assert sorted(positions) == list(indices) == list(permutation.backward(positions))


def test_permutation_is_uncorrelated_seed_dependent_and_supports_large_domains():
    indices = np.arange(20_000)
    positions_a, positions_b = (
        FeistelPermutation(len(indices), seed).forward(indices) for seed in (0, 1)
    )
    assert (
        np.abs(
            np.corrcoef([indices, positions_a, positions_b, np.roll(positions_a, 1)])
            - np.eye(4)
        ).max()
        < 0.03
    )
    large_permutation = FeistelPermutation(10**15)
    assert list(large_permutation.backward(large_permutation.forward(indices))) == list(
        indices
    )
    with pytest.raises(ValueError):
        large_permutation.forward(np.array([10**15]))


def test_shard_assignment_follows_id_rank_regardless_of_partitioning(spark, tmp_path):
    doc_ids = [i * i - 50 for i in range(103)]
    positions = FeistelPermutation(103, seed=9).forward(np.arange(103)).tolist()
    sharded_df = assign_shards(
        make_corpus(spark, ["same"] * 103, doc_ids[::-1]).repartition(5), 4, seed=9
    )
    assert collect_sorted(sharded_df, "doc_id", "slot", "shard") == [
        (doc_id, *divmod(position, 4)) for doc_id, position in zip(doc_ids, positions)
    ]

    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=2").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(26))


def test_duplicate_rows_get_distinct_slots(spark):
    sharded_df = assign_shards(
        add_conflicting_columns(
            make_corpus(spark, ["a", "a", "b", None, None], [1, 1, 1, None, None])
        ),
        2,
    )
    assert collect_sorted(sharded_df, "shard", "slot") == [
        (0, 0),
        (0, 1),
        (0, 2),
        (1, 0),
        (1, 1),
    ]
    assert_conflicting_columns_unchanged(sharded_df)


def test_query_reports_sizes_and_checksums_for_edge_case_and_long_texts(
    spark, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, "é" * 1_000_000]
    make_corpus(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    encoded = [(text or "").encode() for text in texts]
    assert collect_sorted(
        shuffled_shards(spark, str(tmp_path)),
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "slot",
        "grown_shard",
    ) == [
        (doc_id, len(data) + 8, zlib.crc32(data), "rows", 0, None)
        for doc_id, data in enumerate(encoded)
    ]


def test_empty_table(spark):
    assert collect_sorted(assign_shards(make_corpus(spark, []), 3)) == []
