"""Predict from a posting's first record whether it will close early."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    datediff,
    lit,
    weekday,
    when,
)

from boardsift.functions.text import lower, normalize_whitespace
from boardsift.learning.training import (
    ModelStore,
    distinct_words,
    learn_chance,
    tagged,
    with_features,
)
from boardsift.operators.history import (
    min_run_date,
    filter_with_job_id,
    max_run_date,
    online_spans,
)
from boardsift.operators.ordering import keep_first
from boardsift.schemas import CRITERIA_FIELDS, SIGHTING_KEY

# A posting closes early if it is online for at most this many days.
EARLY_DAYS = 5
# Posting ages in days: the label is known from SETTLED_AGE, and labelled postings up to TEST_AGE form the test set.
SETTLED_AGE, TEST_AGE = 8, 21


def record_tokens() -> Column:
    """Build feature tokens from a record's company, criteria, weekday and title words."""
    field_tokens = (
        concat_ws(":", lit(name), lower(normalize_whitespace(name)))
        for name in ("company", *CRITERIA_FIELDS)
    )
    weekday_token = concat(lit("weekday:"), weekday("run_date"))
    return concat(
        array(*field_tokens, weekday_token),
        tagged("title", distinct_words("job_title")),
    )


def predict_early_close(records: DataFrame, output: str) -> DataFrame:
    """Return each job id's fold, `closed_early` label and predicted `probability` of closing early.

    Features come only from an id's first record. Ids seen on the first run date are excluded because
    their start date is unknown.
    """
    age_days = datediff(max_run_date(records), "first_date")
    has_label = age_days >= SETTLED_AGE
    postings = (
        with_features(
            keep_first(filter_with_job_id(records), ["job_id"], SIGHTING_KEY),
            record_tokens(),
        )
        .join(online_spans(records), "job_id")
        .filter(col("first_date") > min_run_date(records))
        .select(
            "job_id",
            when(~has_label, "pending")
            .when(age_days <= TEST_AGE, "test")
            .otherwise("train")
            .alias("fold"),
            when(has_label, datediff("last_date", "first_date") < EARLY_DAYS).alias(
                "closed_early"
            ),
            "features",
        )
    )
    store = ModelStore(records.sparkSession, output, "early_close")
    scored = learn_chance(postings, "closed_early", store, regParam=3e-3)
    return scored.withColumnRenamed("chance", "probability")
