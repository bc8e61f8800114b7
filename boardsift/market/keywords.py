"""Search keyword reports: overlap, coverage, relevance ranking and suggestions."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    least,
    lit,
    log1p,
    posexplode,
    posexplode_outer,
    row_number,
    size,
    sort_array,
    struct,
)

from boardsift.functions.text import word_pairs, tokenize_words
from boardsift.operators.history import filter_with_job_id, latest_postings
from boardsift.operators.joins import look_up
from boardsift.operators.ordering import number_rows, add_running_total, top_n_per_group
from boardsift.session import materialize

# Okapi BM25 parameters: term frequency saturation (k1) and document length normalization (b).
BM25_K1, BM25_B = 1.2, 0.75


def _count_keyword_sets(records: DataFrame) -> DataFrame:
    """Count postings by the exact set of `keywords` that returned them.

    Set size is bounded by the number of search keywords, and there are far fewer sets than postings.
    """
    return materialize(
        filter_with_job_id(records)
        .groupBy("job_id")
        .agg(sort_array(collect_set("keyword")).alias("keywords"))
        .groupBy("keywords")
        .agg(count("*").alias("n_ids"))
    )


def keyword_overlap(records: DataFrame) -> DataFrame:
    """Compute the shared posting count, Jaccard index and containment for each overlapping keyword pair."""
    exploded = _count_keyword_sets(records).select(
        "*", posexplode("keywords").alias("at", "keyword_a")
    )
    posting_counts = exploded.groupBy("keyword_a").agg(F.sum("n_ids").alias("n_a"))
    later_keywords = F.slice("keywords", col("at") + 2, size("keywords"))
    n_a = col("n_a")
    n_b = col("n_b")
    n_both = col("n_both")
    return (
        exploded.withColumn("keyword_b", explode(later_keywords))
        .groupBy("keyword_a", "keyword_b")
        .agg(F.sum("n_ids").alias("n_both"))
        .join(posting_counts, "keyword_a")
        .join(posting_counts.toDF("keyword_b", "n_b"), "keyword_b")
        .select("keyword_a", "keyword_b", n_a, n_b, n_both)
        .withColumn("jaccard", n_both / (n_a + n_b - n_both))
        .withColumn("containment", n_both / least(n_a, n_b))
    )


def keyword_cover(records: DataFrame) -> DataFrame:
    """Rank keywords by greedy set cover, at each step selecting the one that adds the most postings.

    Marginal gains never increase, so a keyword that ranks first in every uncovered set containing it
    will be selected with its current gain, regardless of earlier selections. Each iteration selects all
    such keywords, and sorting them by gain recovers the greedy order. No data is collected to the driver.
    """
    uncovered = keyword_sets = _count_keyword_sets(records)
    selections = []
    while not selections or not uncovered.isEmpty():
        exploded = uncovered.withColumn("keyword", explode("keywords"))
        gains = exploded.groupBy("keyword").agg((-F.sum("n_ids")).alias("rank"))
        best_keyword = F.min(struct("rank", "keyword")).alias("leader")
        best_per_set = materialize(
            look_up(exploded, gains, ["keyword"])
            .groupBy("keywords", "n_ids")
            .agg(best_keyword)
        )
        candidates = best_per_set.groupBy("leader").agg(F.sum("n_ids").alias("n_added"))
        selections.append(candidates.filter(col("n_added") == -col("leader.rank")))
        uncovered = look_up(best_per_set, selections[-1], ["leader"], "left_anti").drop(
            "leader"
        )

    steps = reduce(DataFrame.union, selections).select("leader.keyword", "n_added")
    ranked = number_rows(steps, "step_no", [desc("n_added"), "keyword"])
    cumulative = add_running_total(ranked, "n_covered", col("n_added"), "step_no", [])
    coverage = col("n_covered") / keyword_sets.agg(F.sum("n_ids")).scalar()
    return cumulative.select(
        col("step_no").cast("int"),
        "keyword",
        "n_added",
        "n_covered",
        coverage.alias("coverage"),
    )


def rank_postings_by_bm25(
    records: DataFrame, searches: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return the `top_n` postings per keyword, ranked by BM25 score over title and description."""
    query_terms = searches.select(
        "keyword", explode(array_distinct(tokenize_words("keyword"))).alias("word")
    )
    vocabulary = query_terms.select("word", col("word").alias("match")).distinct()
    # Keep each posting's first word even if it is not a query term, so that all document lengths are retained.
    term_frequencies = materialize(
        latest_postings(records)
        .select(
            "job_id",
            tokenize_words(concat_ws(" ", "job_title", "descriptions")).alias("words"),
        )
        .withColumn("length", size("words"))
        .select("job_id", "length", posexplode_outer("words").alias("at", "word"))
        .join(vocabulary, "word", "left")
        .withColumn("is_first", coalesce("at", lit(0)) == 0)
        .filter(col("is_first") | col("match").isNotNull())
        .groupBy("job_id", "length", col("match").alias("word"))
        .agg(count("*").alias("times"), F.max("is_first").alias("is_first"))
    )
    doc_lengths = term_frequencies.filter("is_first")
    n_postings, mean_length = (
        doc_lengths.agg(agg_func("length")).scalar() for agg_func in (count, avg)
    )
    idf = log1p((n_postings - col("count") + 0.5) / (col("count") + 0.5))
    idf_weights = (
        term_frequencies.groupBy("word")
        .count()
        .join(query_terms, "word")
        .withColumn("rarity", idf)
    )

    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * col("length") / mean_length)
    term_score = (
        col("rarity") * (BM25_K1 + 1) * col("times") / (col("times") + length_norm)
    )
    scores = (
        look_up(term_frequencies, idf_weights, ["word"])
        .withColumn("part", term_score)
        .groupBy("keyword", "job_id")
        .agg(F.sum("part").alias("score"))
    )
    # Round to six decimals so that the ranking of near-ties does not depend on floating-point summation order.
    top_matches = top_n_per_group(
        scores, ["keyword"], [F.round("score", 6).desc(), "job_id"], top_n, "match_no"
    )
    return top_matches.select("keyword", "match_no", "job_id", "score")


def suggest_keywords(
    records: DataFrame, searches: DataFrame, top_n: int = 50
) -> DataFrame:
    """Return the `top_n` job title bigrams by company count, excluding those already in a search keyword."""

    def explode_bigrams(df: DataFrame, text_col: str) -> DataFrame:
        tokenized = df.withColumn("words", tokenize_words(text_col, signs="+#"))
        return tokenized.withColumn(
            "phrase", explode(array_distinct(word_pairs("words")))
        )

    sort_order = [desc("n_companies"), desc("n_postings"), "phrase"]
    return (
        explode_bigrams(latest_postings(records), "job_title")
        .groupBy("phrase")
        .agg(
            count_distinct("company").alias("n_companies"),
            count("*").alias("n_postings"),
        )
        .join(explode_bigrams(searches, "keyword"), "phrase", "left_anti")
        .orderBy(sort_order)
        .limit(top_n)
        .select(row_number().over(Window.orderBy(*sort_order)).alias("phrase_no"), "*")
    )
