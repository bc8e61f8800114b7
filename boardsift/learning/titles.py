"""Train a role classifier on hand-labelled job titles, tolerating synonyms, abbreviations and typos."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    substring_index,
)

from boardsift.functions.arrays import let
from boardsift.functions.text import word_pairs, tokenize_words
from boardsift.functions.titles import extract_main_title, extract_role
from boardsift.learning.training import classifier, most_likely, tagged, with_features

# The label for titles that do not name a role.
FALLBACK_ROLE = "Other"


def _title_tokens(title: Column) -> Column:
    """Return the words, word bigrams and character trigrams of the first role, plus the full title's word bigrams."""
    first_role = substring_index(
        extract_role(extract_main_title(regexp_replace(title, r"\A\s*\p{L}+:", ""))),
        " or ",
        1,
    )

    def build_ngrams(words: Column) -> Column:
        trigrams = regexp_extract_all(
            concat(lit(" "), array_join(words, " "), lit(" ")), lit("(?=(...))"), 1
        )
        return concat(
            tagged("word", words), tagged("pair", word_pairs(words)), trigrams
        )

    role_words = tokenize_words(coalesce(first_role, lit("")), "+#")
    return concat(
        let(role_words, build_ngrams),
        tagged("title", let(tokenize_words(title, "+#"), word_pairs)),
    )


def train_role_model(examples: DataFrame) -> PipelineModel | None:
    """Train on the labelled titles that are not held out. Return None if there are none."""
    train = examples.filter(~col("held_out")).dropna(subset=["job_title", "role"])
    if train.isEmpty():
        return None
    featurized = with_features(train, _title_tokens(col("job_title")))
    return Pipeline(
        stages=classifier(featurized, "role", regParam=3e-4, maxIter=30)
    ).fit(featurized)


def predict_roles(titles: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the `predicted` role and its `confidence` for each `job_title`, which must not be null."""
    return most_likely(with_features(titles, _title_tokens(col("job_title"))), model)
