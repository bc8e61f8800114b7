"""Cluster postings by role, using only their text."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    Normalizer,
    SQLTransformer,
    VectorAssembler,
)
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    lit,
    sort_array,
    struct,
    substring_index,
)

from boardsift.functions.titles import extract_main_title, extract_role
from boardsift.learning.training import (
    N_FEATURES,
    ModelStore,
    distinct_words,
    posting_tokens,
)
from boardsift.operators.history import latest_postings
from boardsift.operators.ordering import top_n_per_group
from boardsift.session import materialize
from boardsift.sources.stored import StoredTable

TOP_WORDS_PER_CLUSTER = 10


def role_clusters(
    records: DataFrame, output: str, n_clusters: int = 16, seed: int = 0
) -> DataFrame:
    """Return each posting's stated job function and `cluster_id`, using spherical k-means on TF-IDF.

    All postings are clustered. The role in the title has the same weight as the full text, which keeps
    boilerplate from forming its own clusters. Each cluster's size and most distinctive words are
    written to the `role_clusters` table.
    """
    spark = records.sparkSession
    tokenized = _with_tokens(latest_postings(records))
    postings = materialize(
        tokenized.select("job_id", "industry1", "industry2", "role", "words")
    )
    store = ModelStore(spark, output, "roles")
    n_postings = postings.count()
    model = (
        store.train(_build_pipeline_stages(n_clusters, seed), postings)
        if n_postings
        else None
    )

    clustered = materialize(_assign_clusters(postings, model))
    StoredTable(spark, f"{output}/role_clusters").overwrite(
        _summarize_clusters(clustered, n_postings)
    )
    store.record(_compute_purity(clustered))
    return clustered.select("job_id", "industry1", "cluster_id")


def assign_roles(postings: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add `cluster_id` to any DataFrame with `job_title` and `descriptions`."""
    return _assign_clusters(_with_tokens(postings), model).select(
        *postings.columns, "cluster_id"
    )


def _with_tokens(postings: DataFrame) -> DataFrame:
    role = extract_role(extract_main_title(col("job_title")))
    return postings.withColumns(
        {"role": distinct_words(role), "words": posting_tokens()}
    )


def _assign_clusters(postings: DataFrame, model: PipelineModel | None) -> DataFrame:
    clustered = (
        model.transform(postings)
        if model
        else postings.withColumn("cluster_id", lit(0))
    )
    return clustered.select(*postings.columns, "cluster_id")


def _build_tfidf_stages(input_col: str) -> list:
    return [
        HashingTF(
            inputCol=input_col,
            outputCol=f"{input_col}_counts",
            numFeatures=N_FEATURES,
            binary=True,
        ),
        IDF(inputCol=f"{input_col}_counts", outputCol=f"{input_col}_weights"),
        Normalizer(inputCol=f"{input_col}_weights", outputCol=f"{input_col}_unit"),
    ]


def _build_pipeline_stages(n_clusters: int, seed: int) -> list:
    return [
        *_build_tfidf_stages("role"),
        *_build_tfidf_stages("words"),
        # Cosine distance is undefined for zero vectors, so add a small constant for texts with no useful words.
        SQLTransformer(statement="SELECT *, 0.001D AS anchor FROM __THIS__"),
        VectorAssembler(
            inputCols=["role_unit", "words_unit", "anchor"], outputCol="direction"
        ),
        KMeans(
            k=n_clusters,
            distanceMeasure="cosine",
            seed=seed,
            featuresCol="direction",
            predictionCol="cluster_id",
        ),
    ]


def _summarize_clusters(clustered: DataFrame, n_postings: int) -> DataFrame:
    """Return each cluster's size and the words whose in-cluster frequency most exceeds their overall frequency."""
    # One row per cluster, so it can be broadcast.
    cluster_sizes = clustered.groupBy("cluster_id").agg(count("*").alias("n_postings"))
    word_counts = (
        clustered.select("cluster_id", explode("words").alias("word"))
        .groupBy("cluster_id", "word")
        .count()
        .groupBy("cluster_id", substring_index("word", ":", -1).alias("word"))
        .agg(F.max("count").alias("count"))
        .withColumn(
            "overall",
            F.sum("count").over(Window.partitionBy("word")) / max(n_postings, 1),
        )
    )
    order_by = [(col("count") / col("n_postings") - col("overall")).desc(), "word"]
    counts_with_sizes = word_counts.join(broadcast(cluster_sizes), "cluster_id")
    top_words = top_n_per_group(
        counts_with_sizes, ["cluster_id"], order_by, TOP_WORDS_PER_CLUSTER, "place"
    )
    sorted_words = sort_array(collect_list(struct("place", "word")))["word"]
    return cluster_sizes.join(
        top_words.groupBy("cluster_id").agg(sorted_words.alias("words")),
        "cluster_id",
        "left",
    )


def _compute_purity(clustered: DataFrame) -> DataFrame:
    """Compute the fraction of postings with all four criteria that match their cluster's most common job function."""
    return (
        clustered.dropna(subset=["industry1", "industry2"])
        .groupBy("cluster_id", "industry1")
        .count()
        .groupBy("cluster_id")
        .agg(F.max("count").alias("commonest"), F.sum("count").alias("size"))
        .agg((F.sum("commonest") / F.sum("size")).alias("purity"))
    )
