"""Cluster matching nodes into connected components, comparing only members of the same candidate group.

The full set of pairs is never materialized as rows. Each group is split into tiles of bounded size. A task
compares the pairs in a tile that it has not yet connected, and outputs only a spanning forest.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from boardsift.llm.batches import gives_memory_back, rebatch_by_key
from boardsift.llm.components import (
    EDGE_SCHEMA,
    UnionFind,
    connected_components,
    relabel,
)
from boardsift.llm.frames import hash_to_block
from boardsift.operators.joins import look_up
from boardsift.session import materialize, stage

# Takes rows with their features, and returns a vectorized match predicate over pairs of row indices.
PairMatcher = Callable[[pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]]
# Takes rows with a `node`, and adds the feature columns that the matcher needs.
FeatureLoader = Callable[[DataFrame], DataFrame]
# Takes rows of `group` and `node`. Returns smaller groups that keep matching pairs together, with each member's `load`.
Regrouper = Callable[[DataFrame], DataFrame]

# Regrouping costs many rows per member, while each block of unmatched members costs about two. Regrouping
# helps least when a large component stays together anyway.
_DIRECT_STRAY_BLOCKS = 4
_DIRECT_STRAY_BLOCKS_AT_LARGE_CORE = 8


def link_to_leaders(
    members: DataFrame, load_features: FeatureLoader, matcher: PairMatcher
) -> tuple[DataFrame, DataFrame]:
    """Compare each `node` to its group's leader (minimum node). Return the components and the unresolved groups.

    A duplicate cluster spans many groups with the same few leaders, so its features are shuffled only a few times.
    Unresolved groups still have several components. They follow the input schema of `link_unmatched_members`,
    except that they lack `load`.
    """
    leaders = members.groupBy("group").agg(
        F.count("*").alias("size"), F.min("node").alias("leader")
    )
    with_leaders = stage(
        look_up(members, leaders.filter(col("size") > 1).drop("size"), ["group"])
    )
    pairs = (
        with_leaders.filter(col("node") != col("leader"))
        .select(col("node").alias("follower"), "leader")
        .distinct()
    )
    endpoints = pairs.withColumn(
        "node", explode(array("follower", "leader"))
    ).withColumn("component", col("node"))
    labels = materialize(
        _link_tiles(
            endpoints, array(xxhash64("follower", "leader")), load_features, matcher
        )
    )
    labelled = stage(
        relabel(
            with_leaders.select("group", "node", col("node").alias("component")), labels
        )
    )
    return labels, stage(_merge_overlapping_groups(labelled))


def _merge_overlapping_groups(members: DataFrame) -> DataFrame:
    """Return members of unresolved groups, merging and deduplicating groups with the same majority component."""
    unresolved = look_up(
        members, _find_largest_components(members.withColumn("load", lit(1))), ["group"]
    )
    merge_key = when(col("core_load") > col("stray_load"), xxhash64("core")).otherwise(
        col("group")
    )
    merged = unresolved.groupBy(merge_key.alias("pool"), "node", "component").agg(
        collect_list("group").alias("sources")
    )
    return merged.withColumnRenamed("pool", "group")


def merge_components(*label_dfs: DataFrame) -> DataFrame:
    """Compute connected components over the union of several tables of `node` and `component`."""
    return connected_components(
        reduce(DataFrame.unionByName, label_dfs).withColumnRenamed("component", "root")
    )


def link_members(
    members: DataFrame,
    load_features: FeatureLoader,
    matcher: PairMatcher,
    regroup: Regrouper | None = None,
) -> DataFrame:
    """Return `node` and `component` for every node that `matcher` links to another member of one of its groups.

    `members` has `group`, `node` and `load`, the fraction of a block that the node's features occupy.
    It is read more than once.

    The result is equivalent to comparing all pairs in every group. Each member of an oversized group is
    first compared within two random blocks, which overlap enough to connect a duplicate cluster in linear
    time. `link_unmatched_members` handles the rest.
    """
    groups = members.groupBy("group").agg(
        F.count("*").alias("size"), ceil(F.sum("load")).alias("blocks")
    )
    candidates = materialize(
        look_up(members, groups.filter(col("size") > 1).drop("size"), ["group"])
    )
    candidates = candidates.withColumn("component", col("node"))

    random_blocks = [
        hash_to_block(struct("group", "node"), col("blocks"), seed) for seed in (0, 1)
    ]
    tiles = array_distinct(
        array(*(xxhash64("group", block) for block in random_blocks))
    )
    labels = materialize(_link_tiles(candidates, tiles, load_features, matcher))
    oversized = relabel(candidates.filter(col("blocks") > 1), labels).withColumn(
        "sources", array("group")
    )
    return link_unmatched_members(oversized, labels, load_features, matcher, regroup)


def link_unmatched_members(
    members: DataFrame,
    labels: DataFrame,
    load_features: FeatureLoader,
    matcher: PairMatcher,
    regroup: Regrouper | None = None,
) -> DataFrame:
    """Complete `labels` by comparing each unmatched member to all other members of its group.

    A member is unmatched if it is outside its group's largest component. `members` has `group`, `node`, `load`,
    the current `component`, and `sources`, the node's original groups that this group represents. If a group
    has many unmatched members, `regroup` first splits those source groups.
    """
    block_counts = (
        ceil(f"{part}_load").alias(f"{part}_blocks") for part in ("core", "stray")
    )
    groups = materialize(
        _find_largest_components(members).select("group", "core", *block_counts)
    )
    max_blocks = when(
        col("core_blocks") > 1, _DIRECT_STRAY_BLOCKS_AT_LARGE_CORE
    ).otherwise(_DIRECT_STRAY_BLOCKS)
    is_direct = col("stray_blocks") <= max_blocks if regroup else lit(True)
    num_direct, num_to_regroup = groups.agg(
        count_if(is_direct), count_if(~is_direct)
    ).first()
    if not num_direct + num_to_regroup:
        return labels

    core_block = col("stray_blocks") + hash_to_block("node", col("core_blocks"))
    block = when(col("component") == col("core"), core_block).otherwise(
        hash_to_block("node", col("stray_blocks"))
    )
    unresolved = stage(look_up(members, groups, ["group"]).withColumn("block", block))
    label_dfs = [labels]
    if num_direct:
        label_dfs.append(
            _link_tiles(
                unresolved.filter(is_direct),
                _build_unmatched_tiles(),
                load_features,
                matcher,
            )
        )
    if num_to_regroup:
        regrouped = regroup(
            unresolved.filter(~is_direct).select(
                explode("sources").alias("group"), "node"
            )
        )
        label_dfs.append(link_members(regrouped, load_features, matcher))
    return merge_components(*label_dfs)


def _find_largest_components(members: DataFrame) -> DataFrame:
    """For each `group` with several components, return the largest as `core`, and the load inside and outside it."""
    component_loads = members.groupBy("group", "component").agg(
        F.sum("load").alias("load")
    )
    return (
        component_loads.groupBy("group")
        .agg(
            F.count("*").alias("parts"),
            F.sum("load").alias("all"),
            F.max(struct("load", "component")).alias("core"),
        )
        .filter(col("parts") > 1)
        .select(
            "group",
            col("core.component").alias("core"),
            col("core.load").alias("core_load"),
            (col("all") - col("core.load")).alias("stray_load"),
        )
    )


def _build_unmatched_tiles() -> Column:
    """Build one tile for each pair of blocks in which at least one block holds unmatched members."""
    block = col("block")
    num_unmatched_blocks = col("stray_blocks")
    block_limit = when(
        block < num_unmatched_blocks, num_unmatched_blocks + col("core_blocks")
    ).otherwise(num_unmatched_blocks)
    return transform(
        array_remove(sequence(lit(0), block_limit - 1), block),
        lambda other: xxhash64("group", least(block, other), greatest(block, other)),
    )


def _link_tiles(
    members: DataFrame,
    tiles: Column,
    load_features: FeatureLoader,
    matcher: PairMatcher,
) -> DataFrame:
    """Compare all pairs of members within each of their `tiles` and return the merged component labels."""

    @gives_memory_back
    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            yield _build_spanning_forest(batch, matcher)

    tiled = load_features(
        members.select("node", "component", explode(tiles).alias("tile"))
    )
    return connected_components(
        tiled.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(link_partition, EDGE_SCHEMA)
    )


def _build_spanning_forest(
    batch: pa.RecordBatch, matcher: PairMatcher
) -> pa.RecordBatch:
    """Build a spanning forest by comparing rows at increasing offsets within each tile, vectorized across tiles."""
    tiles = batch["tile"].to_numpy()
    is_match = matcher(batch)
    tile_ends = np.searchsorted(tiles, tiles, "right")
    union_find = UnionFind(batch["component"].to_numpy())
    active_rows = np.arange(len(batch))
    for offset in count(1):
        active_rows = active_rows[active_rows + offset < tile_ends[active_rows]]
        if not len(active_rows):
            return union_find.edges()
        left = active_rows[union_find.apart(active_rows, active_rows + offset)]
        left = left[is_match(left, left + offset)]
        union_find.union(left, left + offset)
