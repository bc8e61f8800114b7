"""Tests for secret scanning and masking. All keys and passwords are synthetic."""

import hashlib
import random
import re
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql.functions import col, lit

from boardsift.llm.queries import secret_spans
from boardsift.llm.randomness import ENCODINGS, infer_encoding, randomness_p_value
from boardsift.llm.secret_scan import (
    mask_secrets,
    scan_secrets,
    compute_structure_thresholds,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_unchanged,
    make_corpus,
    add_conflicting_columns,
)
from tests.support import get_executed_plan, collect_sorted, values

SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]
STRUCTURED_STRINGS = [
    "internationalization",
    "Donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBean",
    "state-of-the-art-language-model",
    "usr/local/share/applications",
    "MAXIMUM_NUMBER_OF_CONNECTIONS",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "A1A1A1A1A1A1A1A1A1A1A1A1",
    "annualfinancialreport2024",
    "12345678901234567890123",
    "xxxxxxxxxxxxxxxxxxxxxxx1",
    "--------------------------",
]


def random_secret(rng: random.Random, encoding: str, length: int) -> str:
    return "".join(rng.choices("".join(ENCODINGS[encoding]), k=length))


def test_known_patterns_match_reference_regex_scan(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "password",
        "PassWd",
        "token=",
        "Api_Key",
        "apikey",
        "ſecret",
        "secret",
        " ",
        " = ",
        ":",
        '"',
        "'",
        "\n",
        "😀é",
        "AKIA",
        "Q7Q7Q7Q7",
        "0123456789ab",
        "abcde",
        "x.y",
    ]
    texts = (
        ["".join(rng.choices(fragments, k=80)) for _ in range(300)]
        + EDGE_CASE_TEXTS
        + ["token=token: abcdefgh"]
    )
    texts.append("😀 words " * 50_000 + "token=0123456789abcdef01234567 " * 5_000)
    make_corpus(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spans_df = secret_spans(spark, str(tmp_path))
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(spans_df))

    for text, (_, *counts, digest, spans, _) in zip(
        texts, collect_sorted(spans_df), strict=True
    ):
        expected = sorted(
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, pattern, group, min_length) in enumerate(
                SECRET_PATTERNS
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        expected_spans = [span for _, _, span in expected]
        assert counts == [
            sum(matched_index == pattern_index for _, matched_index, _ in expected)
            for pattern_index in range(3)
        ]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span and not span.startswith("random")
        ] == expected_spans


def test_assignment_span_starts_at_name_and_min_length_applies_to_value(
    spark, tmp_path
):
    texts = [f"😀 Token = '{'0' * 24}'", "password = abcde", "api_key:abcdef"]
    make_corpus(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted(
        secret_spans(spark, str(tmp_path)), "doc_id", "n_assign", "spans"
    ) == [
        (0, 1, "assign:2:35,hex:11:35"),
        (1, 0, ""),
        (2, 1, "assign:0:14"),
    ]


def test_infers_smallest_matching_encoding(spark):
    tokens = ["09af", "09AF", "AZ27", "az89", "aZ09", "aZ+/", "aZ-_", "a+_"]
    encodings_df = make_corpus(spark, tokens).select(
        "doc_id", infer_encoding(col("text"))["name"]
    )
    assert [name for _, name in collect_sorted(encodings_df)] == [
        "hex",
        "hex_upper",
        "base32",
        "base36",
        "base62",
        "base64",
        "base64_url",
        None,
    ]


def test_random_token_rejection_rate_matches_significance_level(spark):
    rng = random.Random(1)
    tokens = [
        random_secret(rng, encoding, length)
        for encoding in ENCODINGS
        for length in (20, 40, 200)
        for _ in range(60)
    ]
    p_values = values(
        make_corpus(spark, tokens).select(
            randomness_p_value(col("text"), infer_encoding(col("text"))).alias("p")
        ),
        "p",
    )
    assert 0.02 < sum(p < 0.05 for p in p_values) / len(p_values) < 0.08


def test_detects_keys_of_unknown_format_and_ignores_structured_strings(spark):
    rng = random.Random(2)
    keys = [
        random_secret(rng, encoding, length)
        for encoding in list(ENCODINGS)[1:]
        for length in (28, 44)
        for _ in range(20)
    ]
    keys.append(random_secret(rng, "base64", 100_000))
    texts = [f"see 😀 {token}." for token in [*STRUCTURED_STRINGS, *keys]]
    secrets_by_doc = [
        secrets
        for _, secrets in collect_sorted(
            scan_secrets(make_corpus(spark, texts)), "doc_id", "secrets"
        )
    ]
    assert secrets_by_doc[: len(STRUCTURED_STRINGS)] == [[]] * len(STRUCTURED_STRINGS)
    hits = [
        {"kind": "random", "start": 6, "end": 6 + len(key)} in secrets
        for key, secrets in zip(keys, secrets_by_doc[len(STRUCTURED_STRINGS) :])
    ]
    assert sum(hits) >= 0.97 * len(keys) and hits[-1]


def test_detects_letter_only_and_digit_only_keys(spark):
    rng = random.Random(4)
    alphabets = (ascii_lowercase, ascii_uppercase, digits)
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in alphabets
        for length in (20, 26)
        for _ in range(20)
    ]
    secrets_by_doc = [
        secrets
        for _, secrets in collect_sorted(
            scan_secrets(make_corpus(spark, keys)), "doc_id", "secrets"
        )
    ]
    expected_kinds = [
        "hex" if key.isdigit() and len(key) >= 24 else "random" for key in keys
    ]
    hits = [
        secrets == [{"kind": kind, "start": 0, "end": len(key)}]
        for key, kind, secrets in zip(keys, expected_kinds, secrets_by_doc)
    ]
    assert sum(hits) >= 0.97 * len(keys)


def test_duplicate_tokens_do_not_affect_thresholds(spark):
    rng = random.Random(3)
    texts = [
        *STRUCTURED_STRINGS,
        *(random_secret(rng, "base62", 33) for _ in range(100)),
    ]
    assert (
        compute_structure_thresholds(
            make_corpus(spark, texts + [STRUCTURED_STRINGS[2]] * 500)
        )
        == compute_structure_thresholds(make_corpus(spark, texts))
        != {}
    )


def test_masking_merges_overlapping_secrets_and_preserves_other_columns(spark):
    texts = [
        f"😀 token = 'x.{'ab12' * 7}.y', AKIA{'Z9' * 8}",
        None,
        "",
        "clean",
        "clean",
    ]
    docs_df = add_conflicting_columns(
        make_corpus(spark, texts, [0, None, 2, 3, 3])
    ).withColumn("secrets", lit(1))
    masked_df = mask_secrets(docs_df, "#")
    assert masked_df.columns == docs_df.columns
    assert collect_sorted(masked_df, "doc_id", "text", "secrets") == [
        (None, None, 1),
        (0, "😀 token = '#', #", 1),
        (2, "", 1),
        (3, "clean", 1),
        (3, "clean", 1),
    ]
    assert_conflicting_columns_unchanged(masked_df)


def test_empty_table(spark):
    assert collect_sorted(scan_secrets(make_corpus(spark, []))) == []
