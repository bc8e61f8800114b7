"""Exact top-k search by integer inner product: run MaxScore on each shard, then merge the results."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    monotonically_increasing_id,
    sequence,
    struct,
    transform,
    when,
)

from boardsift.llm.batches import sizes_to_offsets
from boardsift.llm.frames import hash_to_block, is_finite_vector
from boardsift.llm.maxscore import IndexShard
from boardsift.operators.ordering import keep_first, top_n_per_group
from boardsift.session import materialize


def embedding_to_terms(embedding: Column, scale: int = 1024) -> Column:
    """Quantize a dense vector to a term map: component i becomes term i with weight `floor(scale * x)`.

    Returns null if the vector is null or has a null or non-finite component.
    """
    weights = transform(embedding, lambda value: floor(value.cast("double") * scale))
    entries = transform(weights, lambda weight, term: struct(term.cast("long"), weight))
    return when(is_finite_vector(embedding), map_from_entries(entries))


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    shard_rows: int = 16_384,
    block_rows: int = 4096,
) -> DataFrame:
    """Return up to k top-scoring candidates per query as `query_id`, `rank` (one-based), `vec_id` and `score`.

    Both inputs have `vec_id` and `terms`, a map from integer terms to signed integer weights. Ties are
    broken by ascending id, and a query never matches its own id. Each task searches one shard of about
    `shard_rows` candidates for one block of up to about `block_rows` queries, so neither input has to
    fit in memory. These two sizes do not affect the result.

    Rows with a null id or null terms are dropped, and an empty map scores 0. Candidates are not
    deduplicated. Queries are deduplicated by id, keeping the one whose entries sort first. Other
    columns are ignored. The job fails if weights are large enough that a score could exceed 2 ** 62.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    # Partition by a unique row id to avoid skew, since many rows may share a vec_id.
    row_id = monotonically_increasing_id()
    valid_candidates = materialize(
        _select_valid_vectors(candidates).withColumn("row", row_id)
    )
    unique_queries = materialize(
        keep_first(
            _select_valid_vectors(queries), ["vec_id"], ["terms", "weights"]
        ).withColumn("row", row_id)
    )
    n_shards = max(1, math.ceil(valid_candidates.count() / shard_rows))
    parallelism = valid_candidates.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        math.ceil(unique_queries.count() / block_rows),
        math.ceil(parallelism / n_shards),
    )

    def assign_tiles(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        replica_id = explode(sequence(lit(0).cast("long"), lit(n_replicas - 1)))
        return df.select(
            "*",
            hash_to_block("row", n_buckets).alias(bucket_col),
            replica_id.alias(replica_col),
            lit(bucket_col).alias("side"),
        )

    def search_tile(tile: pa.Table) -> pa.Table:
        is_query = pc.equal(tile["side"], "block")
        return _search_shard(
            tile.filter(is_query), tile.filter(pc.invert(is_query)).sort_by("vec_id"), k
        )

    tiles = assign_tiles(
        valid_candidates, "shard", n_shards, "block", n_blocks
    ).unionByName(assign_tiles(unique_queries, "block", n_blocks, "shard", n_shards))
    tile_id = (col("shard") * n_blocks + col("block")).alias("tile")
    hits = (
        tiles.select("*", tile_id)
        .groupBy("tile")
        .applyInArrow(search_tile, "query_id BIGINT, vec_id BIGINT, score BIGINT")
    )
    top_hits = top_n_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    return df.filter(col("vec_id").isNotNull() & col("terms").isNotNull()).select(
        col("vec_id").cast("long"),
        map_keys("terms").cast("ARRAY<BIGINT>").alias("terms"),
        map_values("terms").cast("ARRAY<BIGINT>").alias("weights"),
    )


def _to_csr_arrays(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    terms, weights = (
        pc.list_flatten(vectors[name]).fill_null(0).to_numpy()
        for name in ("terms", "weights")
    )
    return (
        terms,
        weights,
        sizes_to_offsets(pc.list_value_length(vectors["terms"]).to_numpy()),
    )


def _search_shard(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    shard = IndexShard(*_to_csr_arrays(candidates))
    candidate_ids = candidates["vec_id"].to_numpy()
    terms, weights, offsets = _to_csr_arrays(queries)
    hits = [np.empty((3, 0), np.int64)]
    for query_id, start, stop in zip(
        queries["vec_id"].to_numpy(), offsets, offsets[1:]
    ):
        self_matches = slice(
            candidate_ids.searchsorted(query_id),
            candidate_ids.searchsorted(query_id, "right"),
        )
        rows, scores = shard.search(
            terms[start:stop], weights[start:stop], k, self_matches
        )
        hits.append(
            np.stack([np.full(len(rows), query_id), candidate_ids[rows], scores])
        )
    return pa.table(list(np.concatenate(hits, axis=1)), ["query_id", "vec_id", "score"])
