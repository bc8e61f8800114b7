"""Connected components of nodes linked by shared group membership."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from boardsift.operators.joins import look_up
from boardsift.session import materialize


def label_components(
    nodes: DataFrame, memberships: DataFrame, node_col: str, group_col: str
) -> DataFrame:
    """Add `component` to `nodes`: the id of a representative node, shared by all connected nodes.

    `memberships` has one row per (`node_col`, `group_col`). Pairwise edges are never generated.
    Each iteration merges every node into the neighbour with the lowest hash under a new seed, and
    drops groups reduced to a single node. This is randomised contraction (Boegeholz, Brand and
    Todor, "In-database connected component analysis", 2020): the data shrinks with each iteration,
    and the number of iterations is logarithmic in the length of the longest chain.
    """
    members = memberships.select(
        col(node_col).alias("component"), col(group_col).alias("group")
    )
    merge_mappings = []
    for seed in count():
        sort_key = struct(xxhash64(lit(seed), "component").alias("lot"), "component")
        representatives = (
            members.groupBy("group")
            .agg(F.min(sort_key).alias("head"), F.max(sort_key).alias("tail"))
            .filter(col("head") != col("tail"))
            .select("group", "head")
        )
        active_members = materialize(look_up(members, representatives, ["group"]))
        if active_members.isEmpty():
            break
        mapping = active_members.groupBy("component").agg(
            F.min("head")["component"].alias("merged_into")
        )
        merge_mappings.append(mapping)
        members = (
            look_up(active_members, mapping, ["component"])
            .select(col("merged_into").alias("component"), "group")
            .distinct()
        )

    labelled = nodes.withColumn("component", col(node_col))
    for mapping in merge_mappings:
        labelled = look_up(labelled, mapping, ["component"], "left").select(
            *nodes.columns, coalesce("merged_into", "component").alias("component")
        )
    return labelled
