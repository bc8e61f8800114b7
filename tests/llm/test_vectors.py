import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from boardsift.llm.batches import sizes_to_offsets
from boardsift.llm.embedding_dedup import IndexSettings, group_near_duplicate_vectors
from boardsift.llm.maxscore import IndexShard
from boardsift.llm.queries import TOP_INNER_PRODUCTS_SQL, top_inner_products
from boardsift.llm.top_k import embedding_to_terms, search_top_k
from tests.llm.support import reference_connected_components, add_conflicting_columns
from tests.support import collect_sorted

INVALID_EMBEDDINGS = [None, [math.nan, 1.0], [math.inf, 1.0], [None, 1.0]]


def make_vectors_df(spark, embeddings: list, ids: list | None = None):
    ids = pa.array(range(len(embeddings)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table(
            {"vec_id": ids, "embedding": pa.array(embeddings, pa.list_(pa.float32()))}
        )
    )


def rotate_vectors(
    rng: np.random.Generator, vectors: np.ndarray, cosines: np.ndarray
) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    return cosines[:, None] * unit_vectors + np.sqrt(1 - cosines**2)[
        :, None
    ] * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def exact_adjacency_matrix(matrix: np.ndarray) -> np.ndarray:
    unit_vectors = matrix.astype(float) / np.linalg.norm(
        matrix.astype(float), axis=1, keepdims=True
    )
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(matrix), dtype=bool)


def test_recall_against_brute_force_just_above_threshold(spark):
    rng = np.random.default_rng(0)
    base_vectors = rng.standard_normal((2000, 64))
    matrix = np.vstack(
        [base_vectors, rotate_vectors(rng, base_vectors, rng.uniform(0.89, 0.92, 2000))]
    ).astype(np.float32)
    actual = collect_sorted(
        group_near_duplicate_vectors(
            make_vectors_df(spark, matrix.tolist()), settings=IndexSettings(lists=64)
        )
    )
    n_links = np.array([row[1] for row in actual])
    expected = exact_adjacency_matrix(matrix).sum(axis=1)
    assert (n_links <= expected).all() and n_links.sum() >= 0.97 * expected.sum()


def test_dense_clusters_and_duplicates_match_brute_force_with_small_blocks(spark):
    rng = np.random.default_rng(1)
    base_vectors = rng.standard_normal((100, 20))
    cluster = rotate_vectors(rng, base_vectors[[0] * 200], rng.uniform(0.9, 1.0, 200))
    matrix = rng.permutation(
        np.vstack([base_vectors, cluster, cluster[[3] * 60], base_vectors[[7] * 5] * 4])
    ).astype(np.float32)
    adjacency = exact_adjacency_matrix(matrix)
    components = reference_connected_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    groups_df = group_near_duplicate_vectors(
        make_vectors_df(spark, matrix.tolist()),
        settings=IndexSettings(recall=1.0, lists=3, block_rows=30),
    )
    assert collect_sorted(groups_df) == [
        (i, adjacency[i].sum(), components[i], components[i] == i)
        for i in range(len(matrix))
    ]


def test_invalid_and_zero_vectors_are_unmatched_and_threshold_is_inclusive(spark):
    unmatched = [*INVALID_EMBEDDINGS, [0.0, -0.0], []] * 2
    matched = [[1.0], [9.0, 3.0, 3.0, 1.0], [0.0, 3e38], [0.0, 3e38], [0.0, 1e-40]]
    groups_df = group_near_duplicate_vectors(
        add_conflicting_columns(
            make_vectors_df(
                spark, unmatched + matched, [*range(12), 20, 21, 30, 30, None]
            )
        )
    )
    assert collect_sorted(groups_df) == [
        (None, 2, 30, False),
        *((i, 0, i, True) for i in range(12)),
        (20, 1, 20, True),
        (21, 1, 20, False),
        (30, 2, 30, True),
        (30, 2, 30, True),
    ]


def test_empty_tables(spark):
    assert (
        collect_sorted(group_near_duplicate_vectors(make_vectors_df(spark, []))) == []
    )
    empty_df, single_row_df = (
        make_vectors_df(spark, embeddings).withColumn(
            "terms", embedding_to_terms(col("embedding"))
        )
        for embeddings in ([], [[1.0]])
    )
    assert (
        collect_sorted(search_top_k(empty_df, single_row_df))
        == collect_sorted(search_top_k(single_row_df, empty_df))
        == []
    )


def make_shard(vectors: list[dict]) -> IndexShard:
    entries = np.array(
        [entry for vector in vectors for entry in vector.items()], np.int64
    ).reshape(-1, 2)
    return IndexShard(
        entries[:, 0],
        entries[:, 1],
        sizes_to_offsets([len(vector) for vector in vectors]),
    )


SPARSE_VECTORS = st.dictionaries(st.integers(0, 7), st.integers(-3, 3))


@given(st.lists(SPARSE_VECTORS, max_size=30), SPARSE_VECTORS, st.integers(1, 6))
def test_shard_search_matches_brute_force_with_signed_weights_missing_terms_and_ties(
    vectors, query, k
):
    scores = {
        row: sum(weight * vector.get(term, 0) for term, weight in query.items())
        for row, vector in enumerate(vectors)
        if row != 2
    }
    actual = make_shard(vectors).search(
        np.array(list(query), np.int64),
        np.array(list(query.values()), np.int64),
        k,
        slice(2, 3),
    )
    assert list(zip(*actual)) == sorted(scores.items(), key=lambda entry: -entry[1])[:k]


def test_long_posting_lists_of_low_impact_terms_are_not_fully_scanned():
    shard = make_shard(
        [
            {0: 1, 1: 1} | ({2: 50 + row} if row % 100 == 0 else {})
            for row in range(5000)
        ]
    )
    assert shard.search(np.arange(3), np.ones(3, np.int64), 2, slice(0))[
        0
    ].tolist() == [4900, 4800]
    assert shard.postings_read < 100
    with pytest.raises(OverflowError):
        shard.search(np.array([2]), np.array([2**60]), 1, slice(0))


def test_top_k_matches_sql_regardless_of_sharding(spark, data_root):
    path = f"{data_root}/sf0.01/embeddings.parquet"
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW embeddings AS SELECT * FROM '{path}'")
    expected = sorted(connection.sql(TOP_INNER_PRODUCTS_SQL).fetchall())
    assert collect_sorted(top_inner_products(spark, f"{data_root}/sf0.01")) == expected
    vectors_df = spark.read.parquet(path).withColumn(
        "terms", embedding_to_terms(col("embedding"))
    )
    assert (
        collect_sorted(
            search_top_k(
                vectors_df.filter("vec_id % 100 = 0"),
                vectors_df,
                shard_rows=40,
                block_rows=2,
            )
        )
        == expected
    )


def test_top_k_handles_edge_case_and_duplicate_rows(spark):
    embeddings = [
        [1.0, -0.0001],
        [1.0, -0.0001],
        [-1.0],
        [0.5, 1.0],
        [0.5, 1.0],
        [],
        [9.0],
        *INVALID_EMBEDDINGS,
    ]
    vectors_df = add_conflicting_columns(
        make_vectors_df(spark, embeddings, [0, 0, 1, 3, 2, 4, None, 5, 6, 7, 8])
    )
    vectors_df = vectors_df.withColumn("terms", embedding_to_terms(col("embedding")))
    assert collect_sorted(
        search_top_k(vectors_df.filter("vec_id IN (0, 6)"), vectors_df)
    ) == [
        (0, 1, 2, 1024 * 511),
        (0, 2, 3, 1024 * 511),
        (0, 3, 4, 0),
        (0, 4, 1, -1024 * 1024),
    ]
