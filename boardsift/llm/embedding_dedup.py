"""Find near-duplicate embeddings with a product-quantised index and an exact cosine rerank.

Identical vectors are deduplicated into one weighted node. Each node is encoded in its nearest inverted list and
probes several lists. Lists and their queries are split into blocks, spreading a skewed list over many tasks.
Each task returns link counts and a spanning forest rather than individual pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    when,
)

from boardsift.llm.batches import to_binary_array, get_bytes_and_offsets
from boardsift.llm.components import UnionFind, connected_components, relabel
from boardsift.llm.frames import hash_to_block, fingerprint, is_finite_vector
from boardsift.llm.quantiser import ProductQuantiser, find_nearest_centroids
from boardsift.llm.shipping import PortableBroadcast
from boardsift.operators.joins import broadcast_if_small, look_up
from boardsift.session import materialize

_QUERIES_AT_ONCE, _PAIRS_AT_ONCE = 128, 2048
_ROUNDING_TOLERANCE = 1e-3


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building the index. `lists` defaults to about `sqrt(n) / 4` for n distinct vectors.

    Centroids and codebooks are fitted on a hash-based sample: 32 vectors per list, at least 8,192 and at
    most `max_sample_rows`. All vectors are indexed. The number of probes is chosen to reach the target `recall`
    for pairs exactly at the similarity threshold. `block_rows` limits task size and does not affect the result.
    """

    recall: float = 0.99
    lists: int | None = None
    subspace_width: int = 8
    max_sample_rows: int = 131_072
    block_rows: int = 2048
    seed: int = 0


def group_near_duplicate_vectors(
    vectors_df: DataFrame,
    min_cosine: float = 0.9,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each row of `vectors_df` (`vec_id`, `embedding`).

    Two rows are linked if the index finds them as a candidate pair and their double-precision cosine similarity
    is at least `min_cosine`. `n_links` counts a row's direct links, `component_id` is the smallest id in its
    connected component, and `kept` is true when that is the row's own id.

    A vector that is null, empty or zero, or has a null or non-finite element, is never linked.
    Shorter vectors are zero-padded. Each row counts as a separate vector, so duplicate rows link to
    each other. `component_id` is null only if all ids in the component are null. Other columns are ignored.
    """
    embedding = col("embedding")
    is_valid = is_finite_vector(embedding) & exists(embedding, lambda value: value != 0)
    fingerprinted_df = vectors_df.select(
        "vec_id", "embedding", when(is_valid, fingerprint(embedding)).alias("print")
    )
    nodes_df = materialize(
        fingerprinted_df.filter(col("print").isNotNull())
        .groupBy("print", "embedding")
        .agg(count("*").alias("weight"), F.min("vec_id").alias("first_id"))
        .withColumn("node", monotonically_increasing_id())
    )
    links_df = _find_links(nodes_df, min_cosine, settings)

    components_df = connected_components(links_df.select("node", "root"))
    labelled_df = relabel(
        nodes_df.drop("embedding").withColumn("component", col("node")), components_df
    )
    labelled_df = materialize(
        labelled_df.join(
            links_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
    )
    with_min_id_df = look_up(
        labelled_df,
        labelled_df.groupBy("component").agg(F.min("first_id").alias("least")),
        ["component"],
    )
    component_id = coalesce("least", "vec_id")
    return (
        fingerprinted_df.drop("embedding")
        .join(with_min_id_df, "print", "left")
        .select(
            "vec_id",
            (coalesce("links", lit(0)) + coalesce(col("weight") - 1, lit(0))).alias(
                "n_links"
            ),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
        )
    )


def _normalize_embeddings(
    embeddings: pa.Array, dim: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return double-precision vectors, their norms, and single-precision unit vectors for the index.

    Each vector is scaled by a power of two, which keeps its squares in range without changing cosine similarity.
    """
    vectors = np.zeros((len(embeddings), dim))
    vectors[np.arange(dim) < embeddings.value_lengths().to_numpy()[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    norms = np.linalg.norm(vectors, axis=1)
    return vectors, norms, (vectors / norms[:, None]).astype(np.float32)


def _fit_quantiser(
    nodes_df: DataFrame,
    num_nodes: int,
    dim: int,
    min_cosine: float,
    settings: IndexSettings,
) -> tuple[ProductQuantiser, int]:
    num_lists = settings.lists or min(
        math.ceil(math.sqrt(num_nodes) / 4), max(1, settings.max_sample_rows // 16)
    )
    sample_size = min(max(32 * num_lists, 8192), settings.max_sample_rows)
    sample_df = (
        nodes_df.filter(
            hash_to_block("print", num_nodes, settings.seed) < 1.1 * sample_size
        )
        .orderBy("print")
        .limit(sample_size)
    )
    sample = np.concatenate(
        [
            _normalize_embeddings(chunk, dim)[2]
            for chunk in sample_df.select("embedding").toArrow()[0].chunks
        ]
    )
    quantiser = ProductQuantiser.fit(
        sample, num_lists, settings.subspace_width, settings.seed
    )
    return quantiser, quantiser.sufficient_probes(
        sample, min_cosine, settings.recall, settings.seed
    )


def _find_links(
    nodes_df: DataFrame, min_cosine: float, settings: IndexSettings
) -> DataFrame:
    """Return, per tile, each linked `node` with its weighted link count (`links`) and its local union-find `root`."""
    schema = "node BIGINT, links BIGINT, root BIGINT"
    num_nodes, dim = nodes_df.agg(count("*"), F.max(size("embedding"))).first()
    if not num_nodes:
        return nodes_df.sparkSession.createDataFrame([], schema)
    quantiser, num_probes = _fit_quantiser(
        nodes_df, num_nodes, dim, min_cosine, settings
    )
    quantiser_bc = PortableBroadcast(nodes_df.sparkSession, quantiser)

    @arrow_udf("probes ARRAY<INT>, codes BINARY, error FLOAT")
    def encode_embeddings(embeddings: pa.Array) -> pa.Array:
        unit_vectors = _normalize_embeddings(embeddings, dim)[2]
        row_offsets = np.arange(len(embeddings) + 1)
        list_ids = find_nearest_centroids(
            unit_vectors, quantiser_bc.value.centres, num_probes
        ).astype(np.int32)
        codes, errors = quantiser_bc.value.encode(unit_vectors, list_ids[:, 0])
        probe_lists = pa.ListArray.from_arrays(
            row_offsets * num_probes, list_ids.ravel()
        )
        packed_codes = to_binary_array(codes.ravel(), row_offsets * codes.shape[1])
        return pa.StructArray.from_arrays(
            [probe_lists, packed_codes, pa.array(errors)], ["probes", "codes", "error"]
        )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _search_tile(
            tile.combine_chunks().to_batches()[0], quantiser_bc.value, dim, min_cosine
        )

    indexed_df = materialize(
        nodes_df.select(
            "node", "weight", "embedding", encode_embeddings("embedding").alias("entry")
        )
    )
    tiles_df = _build_tiles(
        indexed_df.withColumn("home", col("entry.probes")[0]), settings.block_rows
    )
    return materialize(
        tiles_df.groupBy("list", "stored_block", "query_block").applyInArrow(
            search_tile, schema
        )
    )


def _build_tiles(indexed_df: DataFrame, block_rows: int) -> DataFrame:
    """Pair each block of a list's stored entries with each block of its queries. Query rows have a null `entry`."""
    probes_df = indexed_df.withColumn("list", explode("entry.probes"))
    block_counts_df = probes_df.groupBy("list").agg(
        ceil(count_if(col("list") == col("home")) / block_rows).alias("stored_blocks"),
        ceil(count("*") / (2 * block_rows)).alias("query_blocks"),
    )
    probes_df = probes_df.join(
        broadcast_if_small(block_counts_df.filter(col("stored_blocks") > 0)), "list"
    )

    def salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salted_df = df.withColumn(
            f"{side}_block", hash_to_block("node", col(f"{side}_blocks"))
        )
        return salted_df.withColumn(
            f"{other_side}_block",
            explode(sequence(lit(0), col(f"{other_side}_blocks") - 1)),
        )

    stored_df = salt_and_replicate(
        probes_df.filter(col("list") == col("home")), "stored", "query"
    )
    queries_df = salt_and_replicate(probes_df.drop("entry"), "query", "stored")
    return stored_df.unionByName(queries_df, allowMissingColumns=True).drop(
        "stored_blocks", "query_blocks"
    )


def _iter_candidate_pairs(
    tile: pa.RecordBatch,
    unit_vectors: np.ndarray,
    quantiser: ProductQuantiser,
    min_cosine: float,
) -> Iterator:
    """Yield batches of (stored, query) row index pairs that pass the quantised distance filter.

    A vector lies within `error` of its reconstruction, so by the triangle inequality the filter loses no links. If two
    nodes probe each other's list, the pair is emitted only by the task in which the query has the lower node id.
    """
    is_stored = tile["entry"].is_valid().to_numpy(zero_copy_only=False)
    stored_idx = np.flatnonzero(is_stored)
    query_idx = np.flatnonzero(~is_stored)
    if not len(stored_idx):
        return
    probes, codes, errors = tile["entry"].take(stored_idx).flatten()
    probes = probes.flatten().to_numpy().reshape(len(stored_idx), -1)
    codes = get_bytes_and_offsets(codes)[0].reshape(len(stored_idx), -1)
    max_sq_dist = (
        math.sqrt(2 - 2 * min_cosine) + errors.to_numpy()[:, None]
    ) ** 2 + _ROUNDING_TOLERANCE
    nodes = tile["node"].to_numpy()
    list_ids = tile["home"].to_numpy()

    for query_start in range(0, len(query_idx), _QUERIES_AT_ONCE):
        batch_idx = query_idx[query_start : query_start + _QUERIES_AT_ONCE]
        rows, cols = np.nonzero(
            quantiser.asymmetric_distances(
                unit_vectors[batch_idx], list_ids[stored_idx[0]], codes
            )
            <= max_sq_dist
        )
        for offset in range(0, len(rows), _PAIRS_AT_ONCE):
            entry_idx = rows[offset : offset + _PAIRS_AT_ONCE]
            right = batch_idx[cols[offset : offset + _PAIRS_AT_ONCE]]
            should_emit = (nodes[right] < nodes[stored_idx[entry_idx]]) | (
                probes[entry_idx] != list_ids[right, None]
            ).all(axis=1)
            yield stored_idx[entry_idx[should_emit]], right[should_emit]


def _search_tile(
    tile: pa.RecordBatch, quantiser: ProductQuantiser, dim: int, min_cosine: float
) -> pa.Table:
    vectors, norms, unit_vectors = _normalize_embeddings(tile["embedding"], dim)
    nodes = tile["node"].to_numpy()
    weights = tile["weight"].to_numpy()
    union_find = UnionFind(nodes)
    link_counts = np.zeros(len(nodes), np.int64)
    for left, right in _iter_candidate_pairs(tile, unit_vectors, quantiser, min_cosine):
        is_match = (
            np.einsum("ij,ij->i", vectors[left], vectors[right])
            / (norms[left] * norms[right])
            >= min_cosine
        )
        left, right = left[is_match], right[is_match]
        np.add.at(link_counts, left, weights[right])
        np.add.at(link_counts, right, weights[left])
        union_find.union(left, right)
    linked_idx = np.flatnonzero(link_counts)
    return pa.table(
        {
            "node": nodes[linked_idx],
            "links": link_counts[linked_idx],
            "root": union_find.roots_at(linked_idx),
        }
    )
