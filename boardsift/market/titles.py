"""Find frequent job titles and map titles to standard roles."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    desc,
    explode_outer,
    expr,
    flatten,
    inline,
    lit,
    nullif,
    pmod,
    size,
    spark_partition_id,
    split,
    transform,
    when,
)

from boardsift.functions.arrays import let
from boardsift.functions.text import lower, normalize_whitespace
from boardsift.functions.titles import (
    extract_main_title,
    extract_role,
    extract_seniority,
)
from boardsift.learning.titles import FALLBACK_ROLE, predict_roles
from boardsift.operators.joins import look_up
from boardsift.operators.ordering import keep_first
from boardsift.session import materialize

# A sketch tracking this many titles has a per-title count error of at most 0.05% of its input rows.
TRACKED_TITLES = 12_000
NUM_SKETCHES = 256


def frequent_job_titles(records: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return titles found in approximately `min_share` or more of all rows, ignoring case and spacing.

    Tasks build fixed-size frequent-item sketches, so the long tail of titles is never
    shuffled. The result may include titles up to 0.1 percentage points below `min_share`.
    """
    top_titles = expr(f"approx_top_k(title, {TRACKED_TITLES}, {TRACKED_TITLES})")
    sketches = materialize(
        records.filter(col("job_title").rlike("[^ \t\n]"))
        .select(
            normalize_whitespace(lower("job_title")).alias("title"),
            spark_partition_id().alias("task"),
        )
        .groupBy(pmod("task", lit(NUM_SKETCHES)))
        .agg(top_titles.alias("top"), count("*").alias("n_rows"))
    )
    threshold = (min_share - 0.0005) * sketches.agg(F.sum("n_rows")).scalar()
    return (
        sketches.select(inline("top"))
        .groupBy(col("item").alias("title"))
        .agg(F.sum("count").alias("approx_rows"))
        .filter(col("approx_rows") >= threshold)
    )


def _role_ngrams(role: Column, lengths: Column) -> Column:
    """Return the full role and its multi-word n-grams for each word count in `lengths`."""

    def build_ngrams(words: Column) -> Column:
        def ngrams_of_length(length: Column) -> Column:
            return transform(
                words, lambda _, i: array_join(F.slice(words, i + 1, length), " ")
            )

        return F.filter(
            flatten(transform(lengths, ngrams_of_length)),
            lambda phrase: phrase.contains(" "),
        )

    return array_distinct(concat(array(role), let(split(role, " "), build_ngrams)))


def standard_job_titles(
    records: DataFrame,
    model: PipelineModel | None = None,
    min_confidence: float = 0.5,
    min_companies: int = 2,
    min_share: float = 0.0005,
) -> DataFrame:
    """Return one row per distinct job title, with its standard role, seniority and posting count.

    Predictions from a `model` trained on labelled titles take precedence when they reach `min_confidence`
    (`matched_by` is "examples"). Otherwise, standard roles are derived from the records: titles, stripped of
    seniority, team and location, that at least `min_companies` use in at least `min_share` of the postings,
    each in its most frequent spelling ("role"). Any remaining title maps to the longest standard role it
    contains ("phrase"), or to null if there is none.
    """
    title_counts = materialize(
        records.dropna(subset="job_title")
        .groupBy("job_title", "company")
        .agg(count_distinct(coalesce("job_id", "link")).alias("n_postings"))
        .withColumn("main_part", extract_main_title(col("job_title")))
        .withColumn("spelling", extract_role(col("main_part")))
        .withColumns(
            {
                "role": lower("spelling"),
                "seniority": extract_seniority(col("main_part")),
            }
        )
    )
    posting_count = F.sum("n_postings").alias("n_postings")
    spellings = title_counts.groupBy(
        "role", col("spelling").alias("standard_title")
    ).agg(posting_count)
    canonical_names = keep_first(
        spellings, ["role"], [desc("n_postings"), "standard_title"]
    )
    standard_roles = materialize(
        title_counts.groupBy("role")
        .agg(
            count_distinct("company").alias("n_companies"),
            F.sum("n_postings").alias("weight"),
        )
        .filter(col("n_companies") >= min_companies)
        .filter(col("weight") >= min_share * title_counts.agg(posting_count).scalar())
        .join(canonical_names, "role")
        .select(col("role").alias("phrase"), "standard_title", "weight")
    )

    lengths = standard_roles.agg(collect_set(size(split("phrase", " ")))).scalar()
    distinct_titles = title_counts.groupBy("job_title", "role", "seniority").agg(
        posting_count
    )
    titles = predict_roles(distinct_titles, model).withColumn("lengths", lengths)
    phrases = titles.withColumn(
        "phrase", explode_outer(_role_ngrams(col("role"), col("lengths")))
    )
    candidates = look_up(phrases, standard_roles, ["phrase"], "left")
    is_confident = col("confidence") >= min_confidence
    predicted_role = nullif(col("predicted"), lit(FALLBACK_ROLE))
    is_match = col("standard_title").isNotNull()
    longest_first = [
        is_match.desc(),
        size(split("phrase", " ")).desc(),
        desc("weight"),
        "phrase",
    ]
    matched_by = when(col("phrase") == col("role"), "role").otherwise("phrase")
    return keep_first(candidates, ["job_title"], longest_first).select(
        "job_title",
        when(is_confident, predicted_role)
        .otherwise(col("standard_title"))
        .alias("standard_title"),
        "seniority",
        when(is_confident, "examples").when(is_match, matched_by).alias("matched_by"),
        "n_postings",
    )
