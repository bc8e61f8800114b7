"""Aggregate employer demand: totals, watch term trends and frequent skill sets."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    grouping_id,
    inline,
    lit,
    product,
    rank,
    size,
    sort_array,
    struct,
    unix_date,
)

from boardsift.functions.terms import with_matched_terms
from boardsift.functions.times import week_start
from boardsift.operators.history import filter_with_description, latest_postings
from boardsift.operators.joins import look_up
from boardsift.session import materialize

CUBE_DIMENSIONS = ("keyword", "level", "job_type", "industry2")
# Watch terms with these topics are treated as skills.
SKILL_TOPICS = ("skill", "tool")


def demand_cube(records: DataFrame) -> DataFrame:
    """Count distinct postings and companies for every combination of the dimensions, with all subtotals.

    `total_mask` has a bit set for each rolled-up dimension, which distinguishes subtotals from nulls in the data.
    """
    return (
        filter_with_description(records)
        .select(*CUBE_DIMENSIONS, "job_id", "company")
        .distinct()
        .cube(*CUBE_DIMENSIONS)
        .agg(
            grouping_id().cast("int").alias("total_mask"),
            count_distinct("job_id").alias("n_postings"),
            count_distinct("company").alias("n_companies"),
        )
        .select("total_mask", *CUBE_DIMENSIONS, "n_postings", "n_companies")
    )


def term_demand_weekly(records: DataFrame, watch_terms: DataFrame) -> DataFrame:
    """Compute the weekly share of postings mentioning each watch term, with its rank and previous week's share."""
    # Append a null sentinel term to every posting; its count gives the weekly total.
    terms_with_sentinel = array_append("terms", lit(None).cast("string"))
    weekly_counts = (
        with_matched_terms(
            filter_with_description(records).select(
                "run_date", "job_id", "descriptions"
            ),
            "descriptions",
            watch_terms,
        )
        .select(
            week_start("run_date").alias("week_start"),
            "job_id",
            explode(terms_with_sentinel).alias("term"),
        )
        .groupBy("week_start", "term")
        .agg(count_distinct("job_id").alias("n"))
        .transform(materialize)
    )
    totals = weekly_counts.filter(col("term").isNull()).agg(
        collect_list(struct("week_start", col("n").alias("total")))
    )
    n_postings = coalesce("n", lit(0))
    previous_week_window = (
        Window.partitionBy("term").orderBy(unix_date("week_start")).rangeBetween(-7, -7)
    )
    rank_window = Window.partitionBy("week_start").orderBy(desc("n_postings"))
    return (
        watch_terms.select("term", inline(totals.scalar()))
        .join(weekly_counts, ["week_start", "term"], "left")
        .select(
            "week_start",
            "term",
            n_postings.alias("n_postings"),
            (n_postings / col("total")).alias("share"),
        )
        .withColumn("previous_share", F.max("share").over(previous_week_window))
        .withColumn("demand_rank", rank().over(rank_window).cast("bigint"))
    )


def filter_skill_terms(watch_terms: DataFrame) -> DataFrame:
    """Return the watch terms whose topic is in `SKILL_TOPICS`."""
    return watch_terms.filter(col("topic").isin(*SKILL_TOPICS))


def skill_bundles(
    records: DataFrame, watch_terms: DataFrame, min_support: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Mine frequent itemsets of two or more skills.

    An itemset must occur in at least two postings and in at least `min_support` of all postings.
    `lift` is the ratio of its observed support to the support expected if its skills were independent.
    """
    matched_postings = with_matched_terms(
        latest_postings(records).select("descriptions"),
        "descriptions",
        filter_skill_terms(watch_terms),
    )
    baskets = materialize(matched_postings.select(col("terms").alias("items")))
    n_postings = max(baskets.count(), 2)
    min_postings = max(2, math.ceil(min_support * n_postings))
    # FP-growth converts minSupport back to a count; subtract 0.5 so that rounding yields exactly min_postings.
    frequent_itemsets = (
        FPGrowth(minSupport=(min_postings - 0.5) / n_postings).fit(baskets).freqItemsets
    )
    itemsets = materialize(frequent_itemsets).withColumn(
        "support", col("freq") / n_postings
    )
    term_support = itemsets.filter(size("items") == 1).select(
        col("items")[0].alias("term"), col("support").alias("alone")
    )
    itemset_terms = itemsets.filter(size("items") > 1).withColumn(
        "term", explode("items")
    )
    return (
        look_up(itemset_terms, term_support, ["term"])
        .groupBy("items", "freq", "support")
        .agg(
            sort_array(collect_list("term")).alias("terms"),
            product("alone").alias("by_chance"),
        )
        .select(
            array_join("terms", " | ").alias("bundle"),
            size("terms").alias("n_terms"),
            col("freq").alias("n_postings"),
            "support",
            (col("support") / col("by_chance")).alias("lift"),
        )
    )
