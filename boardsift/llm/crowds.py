"""Split the oversized buckets of a similarity search without losing any matching pair.

Texts that share a template land in the same buckets without being near-duplicates, and would be compared pairwise.
However, a match can lack only a small fraction of a set's elements. If more than that fraction is rare, every
match must contain one of the rare elements (prefix filtering; Xiao, Wang, Lin and Yu, 2008). Such a set is removed
from its bucket and compared only within its *posting lists*: the few sets that contain the same rare element.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    size,
    sort_array,
    when,
    xxhash64,
)

from boardsift.operators.joins import look_up
from boardsift.operators.ordering import top_n_per_group
from boardsift.session import materialize, stage

MAX_POSTING_LIST_SIZE = 16


def split_oversized_groups(
    members_df: DataFrame,
    sizes_df: DataFrame,
    get_elements: Callable[[DataFrame], DataFrame],
    min_percent: int,
    crowd_rows: int,
) -> DataFrame:
    """Regroup the `node`s of `members_df`, keeping together all pairs in a `group` at least `min_percent` similar.

    Similarity is the Jaccard index. `sizes_df` has each node's `n_elements`. `get_elements` returns the
    (`node`, `element`) rows of the given nodes, and is called only for those in groups larger than `crowd_rows`.
    """
    groups_df = members_df.groupBy("group").count().filter(col("count") > 1)
    flagged_df = stage(
        look_up(
            members_df,
            groups_df.select("group", (col("count") > crowd_rows).alias("is_crowd")),
            ["group"],
        )
    )
    small_df, oversized_df = (
        flagged_df.filter(col("is_crowd") == flag).drop("is_crowd")
        for flag in (False, True)
    )
    if oversized_df.isEmpty():
        return small_df

    nodes_df = materialize(
        sizes_df.join(oversized_df.select("node").distinct(), "node", "left_semi")
    )
    selected_df = stage(
        _select_posting_lists(
            _build_posting_lists(get_elements(nodes_df.select("node"))),
            nodes_df,
            min_percent,
        )
    )
    postings_df = selected_df.select("holders").filter(size("holders") > 1).distinct()
    regrouped_df = postings_df.select(
        xxhash64("holders").alias("group"), explode("holders").alias("node")
    )

    # Sets with no selected posting lists stay in their group, as do sets whose lists could miss a match of that size.
    coverage_df = oversized_df.join(
        nodes_df.join(
            selected_df.select("node", "meets_smaller").distinct(), "node", "left"
        ),
        "node",
    )
    min_sizes_df = (
        coverage_df.filter(col("meets_smaller").isNull())
        .groupBy("group")
        .agg(F.min("n_elements").alias("least"))
    )
    uncovered_df = look_up(
        coverage_df.filter(~col("meets_smaller").eqNullSafe(True)),
        min_sizes_df,
        ["group"],
    )
    retained_df = uncovered_df.filter(col("n_elements") >= col("least")).select(
        "group", "node"
    )
    return small_df.unionByName(stage(retained_df.unionByName(regrouped_df)))


def _build_posting_lists(elements_df: DataFrame) -> DataFrame:
    """Return the distinct posting lists (`holders`) of rare elements, and how many elements share each (`held`).

    One node over the size limit proves that an element is common, so each task shuffles at most that many per element.
    """
    capped_df = top_n_per_group(
        elements_df, ["element"], ["node"], MAX_POSTING_LIST_SIZE + 1, "rank"
    )
    postings_df = capped_df.groupBy("element").agg(
        sort_array(collect_list("node")).alias("holders")
    )
    return (
        postings_df.filter(size("holders") <= MAX_POSTING_LIST_SIZE)
        .groupBy("holders")
        .agg(count("*").alias("held"))
    )


def _select_posting_lists(
    postings_df: DataFrame, sizes_df: DataFrame, min_percent: int
) -> DataFrame:
    """For each `node` with enough rare elements, select the cheapest posting lists guaranteed to cover its matches.

    At Jaccard index j, a match at least as large as the node lacks at most `(1 - j) / (1 + j)` of its elements.
    A smaller match may lack `1 - j`; `meets_smaller` indicates whether the selected lists cover those too.
    """
    node_window = Window.partitionBy("node")
    cost_window = node_window.orderBy((size("holders") - 1) / col("held"), "holders")
    node_postings_df = (
        postings_df.withColumn("node", explode("holders"))
        .join(sizes_df, "node")
        .withColumns(
            {
                "rare": F.sum("held").over(node_window),
                "covered": F.sum("held").over(cost_window) - col("held"),
            }
        )
    )
    slack = (100 - min_percent) * col("n_elements")
    covers_smaller = 100 * col("rare") > slack
    scale = when(covers_smaller, 100).otherwise(100 + min_percent)
    selected_df = node_postings_df.filter(
        (scale * col("rare") > slack) & (scale * col("covered") <= slack)
    )
    return selected_df.select("node", "holders", covers_smaller.alias("meets_smaller"))
