import random

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from boardsift.llm.inputs import PACKING_TOKENIZER, resolve_tokenizer_path
from boardsift.session import stage
from tests.llm.support import (
    assert_conflicting_columns_unchanged,
    make_corpus,
    random_text,
    mutate_words,
    add_conflicting_columns,
)
from tests.support import collect_sorted, values

FILTER_STAGES = corpus_pipeline.STAGES[:-1]


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(0)
    footer = "there is another there in theory"
    clean_texts = [random_text(rng, 150) for _ in range(6)] + [random_text(rng, 30_000)]
    texts = {
        0: f"{clean_texts[0]}\n{footer}",
        1: f"{clean_texts[1]}\n{footer}!",
        2: clean_texts[0],
        3: mutate_words(rng, clean_texts[1], 2),
        # This is a dummy password.
        4: f"{clean_texts[2]} password=hunter2hunter2 {clean_texts[3]}",
        5: "12 345",
        6: "совершенно другой язык " * 5,
        7: clean_texts[6],
    }
    docs_df = make_corpus(spark, list(texts.values()), langs=["en"] * 6 + [None, None])
    doc_ids_by_stage = []
    for _, apply in FILTER_STAGES:
        docs_df = stage(apply(spark, docs_df, "unused"))
        doc_ids_by_stage.append(values(docs_df, "doc_id"))
    assert doc_ids_by_stage == [
        [0, 1, 2, 3, 4, 7],
        [0, 1, 3, 4, 7],
        [0, 1, 4, 7],
        [0, 1, 4, 7],
    ]
    expected = {
        0: texts[0],
        1: clean_texts[1],
        4: f"{clean_texts[2]} password=[SECRET] {clean_texts[3]}",
        7: clean_texts[6],
    }
    assert collect_sorted(docs_df, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in expected.items()
    ]

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    pieces = collect_sorted(
        corpus_pipeline.pack_sequences(spark, docs_df, "unused"),
        "doc_id",
        "piece",
        "ids",
    )
    for doc_id, text in expected.items():
        token_ids = np.frombuffer(
            b"".join(piece[2] for piece in pieces if piece[0] == doc_id), "<u4"
        )
        assert token_ids.tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            0,
        ]


@pytest.mark.parametrize(
    "apply, expected",
    list(
        zip(
            (apply for _, apply in FILTER_STAGES),
            (
                ["same", "same"],
                [None, "", "same"],
                [None, "", "same"],
                [None, "", "same", "same"],
            ),
        )
    ),
)
def test_stage_handles_edge_case_rows_and_preserves_other_columns(
    spark, apply, expected
):
    extra_columns = {
        name: lit("mine")
        for name in ("score", "lang_pred", "n_lines_dropped", "kept", "secrets")
    }
    docs_df = make_corpus(
        spark, ["same", "same", None, ""], [1, 1, None, 2], ["en", "en", None, None]
    )
    docs_df = add_conflicting_columns(docs_df).withColumns(extra_columns)
    result_df = apply(spark, docs_df, "unused")
    assert result_df.dtypes == docs_df.dtypes
    assert collect_sorted(result_df, "text", *extra_columns) == [
        (text, *["mine"] * len(extra_columns)) for text in expected
    ]
    assert_conflicting_columns_unchanged(result_df)


def test_empty_table(spark, tmp_path):
    make_corpus(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted(corpus_pipeline.run(spark, str(tmp_path))) == []
