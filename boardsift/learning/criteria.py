"""Train text classifiers for a posting's level and job function, to impute missing values."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, datediff, lit, when

from boardsift.learning.training import (
    ModelStore,
    classifier,
    fold,
    in_fold,
    most_likely,
    posting_tokens,
    with_features,
)
from boardsift.operators.history import (
    get_latest_postings_with_first_date,
    max_run_date,
)
from boardsift.session import materialize

# The seniority levels that the board offers.
LEVELS = (
    "Internship",
    "Entry level",
    "Associate",
    "Mid-Senior level",
    "Director",
    "Executive",
)
# Postings first seen within this many days of the latest run are held out for evaluation.
TEST_DAYS = 14


def predict_level(records: DataFrame, output: str) -> DataFrame:
    """Return each posting's fold, `actual` level (null unless in `LEVELS`) and `predicted` level."""
    label = when(col("level").isin(*LEVELS), col("level"))
    store = ModelStore(records.sparkSession, output, "level")
    return _train_and_score(records, label, store).drop("confidence")


def predict_job_function(records: DataFrame, output: str) -> DataFrame:
    """Return each posting's fold, `actual` and `predicted` job function, and `confidence`.

    If the fourth criterion is missing, the third may hold a shifted value, so it is not used as a label.
    """
    has_valid_label = col("industry2").isNotNull() & ~col("industry1").isin("", "Other")
    store = ModelStore(records.sparkSession, output, "job_function")
    return _train_and_score(records, when(has_valid_label, col("industry1")), store)


def classify(postings: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add `predicted` and `confidence` to any DataFrame with `job_title` and `descriptions`."""
    return most_likely(with_features(postings, posting_tokens()), model)


def _train_and_score(records: DataFrame, label: Column, store: ModelStore) -> DataFrame:
    is_recent = datediff(max_run_date(records), "first_date") < TEST_DAYS
    postings = materialize(
        with_features(
            get_latest_postings_with_first_date(records), posting_tokens()
        ).select(
            "job_id",
            fold(label, is_recent).alias("fold"),
            label.alias("actual"),
            "features",
        )
    )
    train = in_fold(postings, "train")
    model = None
    majority_class = None
    if not train.isEmpty():
        model = store.train(
            classifier(train, "actual", regParam=1e-3, maxIter=25, tol=1e-3), train
        )
        majority_class = model.stages[0].labels[0]

    scored = materialize(most_likely(postings, model))
    predictions = {"accuracy": col("predicted"), "baseline": lit(majority_class)}
    store.record(
        in_fold(scored, "test").agg(
            count("*").alias("n_test"),
            *(
                avg((col("actual") == pred).cast("double")).alias(metric)
                for metric, pred in predictions.items()
            ),
        )
    )
    return scored
