import random

import pytest
from pyspark.sql.functions import avg, col, when

from boardsift.llm import language
from boardsift.llm.language import identify_language, train_language_model
from boardsift.llm.queries import document_languages
from tests.llm.support import (
    assert_conflicting_columns_unchanged,
    make_corpus,
    random_text,
    add_conflicting_columns,
)
from tests.support import collect_sorted, values

SYLLABLES = {
    "aa": "th er an in ou st",
    "bb": "sch ein ung ß keit ü",
    "cc": "ción ñ os ado ll ez",
}


@pytest.fixture(scope="module")
def labelled(spark):
    rng, langs = random.Random(0), [*SYLLABLES] * 20
    texts = [random_text(rng, 60, SYLLABLES[lang]) for lang in langs]
    return make_corpus(
        spark, [*texts, None, "123", "unlabelled"], langs=[*langs, "aa", "digits", None]
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled)


def test_held_out_accuracy_and_no_label_leakage(spark, data_root, tmp_path):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    predictions = document_languages(spark, f"{data_root}/sf0.01")
    held_out = predictions.filter("held_out").join(docs, "doc_id")
    assert (
        held_out.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        > 0.98
    )

    relabelled = docs.join(predictions, "doc_id").withColumn(
        "lang", when(col("held_out"), "xx").otherwise(col("lang"))
    )
    relabelled.select(docs.columns).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted(
        document_languages(spark, str(tmp_path)), "doc_id", "lang_pred"
    ) == collect_sorted(predictions, "doc_id", "lang_pred")


def test_texts_without_letters_are_undetermined_and_unknown_scripts_score_low(
    spark, model
):
    assert model.languages == ("aa", "bb", "cc")
    texts = [None, "", "12 + 3 ́ 😀", "ß", "SCHEINUNG", "совершенно другой язык"]
    predictions = collect_sorted(
        identify_language(make_corpus(spark, texts), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [row[1:] for row in predictions[:3]] == [("und", 0.0)] * 3
    assert [row[1] for row in predictions[3:5]] == ["bb", "bb"] and 0.9 < predictions[
        4
    ][2] <= 1
    assert predictions[5][1] in model.languages and predictions[5][2] < 0.05


def test_long_text_is_classified_without_truncation(spark, model):
    rng = random.Random(1)
    text = f"{random_text(rng, 50_000, SYLLABLES['aa'])} {random_text(rng, 120_000, SYLLABLES['cc'])}"
    assert values(
        identify_language(make_corpus(spark, [text]), model), "lang_pred"
    ) == ["cc"]


def test_ties_duplicate_rows_and_conflicting_columns(spark):
    docs = add_conflicting_columns(
        make_corpus(spark, ["same words"] * 2, [None, None], ["zz", "yy"])
    )
    predictions = identify_language(docs, train_language_model(docs))
    assert (
        collect_sorted(predictions, "lang_pred", "score")
        == [("yy", pytest.approx(0.5))] * 2
    )
    assert_conflicting_columns_unchanged(predictions)


def test_likelihood_matrix_size_is_bounded_across_languages(labelled, monkeypatch):
    monkeypatch.setattr(language, "MAX_CELLS", 1 << 12)
    assert train_language_model(labelled).log_likelihoods.size <= 1 << 12


def test_empty_tables(spark, model):
    assert collect_sorted(identify_language(make_corpus(spark, []), model)) == []
    untrained_model = train_language_model(make_corpus(spark, []))
    assert collect_sorted(
        identify_language(make_corpus(spark, ["words"]), untrained_model),
        "lang_pred",
        "score",
    ) == [("und", 0.0)]
