import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from boardsift.llm import context_counts, lm_scoring
from boardsift.llm import context_mixing as mixing
from boardsift.llm.batches import split_words
from boardsift.llm.lm_scoring import score_documents, train_corpus_model
from boardsift.llm.queries import language_model_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_text,
    add_conflicting_columns,
    words_of,
)
from tests.support import collect_sorted


def segments(*texts: str) -> mixing.Segments:
    return mixing.Segments(*split_words(pa.array(texts)))


def train_odds_table(train_texts: list[str], *texts: str) -> mixing.OddsTable:
    keys = segments(*texts).count_contexts().keys
    return mixing.OddsTable(
        [(keys, segments(*train_texts).count_contexts().log_odds(keys))]
    )


def get_byte_contexts(text: str) -> list[tuple[int, list[bytes]]]:
    """Return each byte of the text paired with its preceding context for every predictor."""
    data = b"\n" * 8 + f"{text}\n".encode()
    histories = ((data[i], data[i - 8 : i]) for i in range(8, len(data)))
    return [
        (
            byte,
            [*(history[-n:] for n in mixing.ORDERS), re.split(b"[ \n]", history)[-1]],
        )
        for byte, history in histories
    ]


def bit_counts(train_texts: list[str]) -> Counter:
    return Counter(
        (predictor, context, bit_pos, byte >> 7 - bit_pos)
        for text in train_texts
        for byte, contexts in get_byte_contexts(text)
        for predictor, context in enumerate(contexts)
        for bit_pos in range(8)
    )


def reference_bitwise_score(text: str, counts: Counter) -> float:
    """Return the code length from a standard bitwise coder that predicts P(1), observes the bit, then updates."""
    weights = defaultdict(lambda: np.full(mixing.PREDICTORS, 1 / mixing.PREDICTORS))
    gains, total_bits = defaultdict(lambda: 1.0), 0.0
    for byte, contexts in get_byte_contexts(text):
        gate = sum(len(contexts[-1]) >= min_length for min_length in (1, 3, 6))
        for bit_pos in range(8):
            zeros, ones = (
                np.array(
                    [
                        counts[*context_key, bit_pos, byte >> 8 - bit_pos << 1 | bit]
                        for context_key in enumerate(contexts)
                    ]
                )
                + 0.4
                for bit in (0, 1)
            )
            log_odds = np.rint(np.log(ones / zeros) * mixing.LOGIT_SCALE).clip(
                -127, 127
            )
            inputs = log_odds / mixing.LOGIT_SCALE
            mixer_weights = weights[gate, bit_pos]
            mixed_logit = float(np.clip(mixer_weights @ inputs, -16, 16))
            gain_key = bit_pos, min(int(abs(mixed_logit)), mixing.CONFIDENCE_LEVELS - 1)
            prob_one = 1 / (1 + math.exp(-gains[gain_key] * mixed_logit))
            bit = byte >> 7 - bit_pos & 1
            total_bits -= math.log2(prob_one if bit else 1 - prob_one)
            gains[gain_key] += mixing.MAP_RATE * (bit - prob_one) * mixed_logit
            mixer_weights += (
                mixing.MIXER_RATE * (bit - 1 / (1 + math.exp(-mixed_logit))) * inputs
            )
    return total_bits


def test_code_lengths_match_bitwise_reference():
    rng = random.Random(0)
    train_texts = [random_text(rng, 300) for _ in range(10)]
    texts = [random_text(rng, 120), "", "é 😀 \x00 odd", random_text(rng, 5)]
    counts = bit_counts(train_texts)
    expected = [reference_bitwise_score(text, counts) for text in texts]
    assert mixing.compute_code_lengths(
        segments(*texts), train_odds_table(train_texts, *texts)
    ) == pytest.approx(expected, rel=1e-3)


def test_mixer_and_map_state_persist_across_long_text():
    rng = random.Random(6)
    train_texts = [random_text(rng, 1000)]
    texts = [random_text(rng, 1500), random_text(rng, 400)]
    expected = [
        reference_bitwise_score(text, bit_counts(train_texts)) for text in texts
    ]
    assert mixing.compute_code_lengths(
        segments(*texts), train_odds_table(train_texts, *texts)
    ) == pytest.approx(expected, rel=1e-3)


def test_next_byte_probabilities_sum_to_one_and_depend_only_on_prefix():
    def get_next_contexts(text: str) -> np.ndarray:
        keys = segments(text).count_contexts().keys
        return (
            list(segments(text).steps(mixing.OddsTable([(keys, keys)])))[9][0][:, 0]
            >> 8
        )

    counts = segments(random_text(random.Random(4), 500)).count_contexts()
    assert np.array_equal(
        get_next_contexts("there are"), get_next_contexts("there are\x01 more")
    )
    contexts = np.union1d(counts.keys >> 8, get_next_contexts("there are"))
    log_odds = counts.log_odds(
        (contexts[:, None] << 8 | np.arange(256, dtype=np.uint64)).ravel()
    )
    probabilities = (
        1
        / (1 + np.exp(-log_odds.view(np.int8).reshape(-1, 256, 8) / mixing.LOGIT_SCALE))
    ).prod(axis=2)
    assert np.allclose(probabilities.sum(axis=1), 1)


def test_online_learning_reduces_code_length(monkeypatch):
    rng = random.Random(1)
    train_text = random_text(rng, 3000)
    text = random_text(rng, 1000)
    table = train_odds_table([train_text], text)
    held_out = segments(text)
    adaptive_bits = mixing.compute_code_lengths(held_out, table)
    monkeypatch.setattr(mixing, "MIXER_RATE", 0.0)
    monkeypatch.setattr(mixing, "MAP_RATE", 0.0)
    assert adaptive_bits < 0.97 * mixing.compute_code_lengths(held_out, table)


def test_unrelated_contexts_do_not_affect_scores(spark):
    # The noise is synthetic. Beyond its first byte it shares no context with the scored texts.
    noise = "".join(
        random.Random(5).choices("0123456789!#$%&()*+,-./:;<=>?@", k=1_000_000)
    )
    texts = ["a rare phrase seen once", "wholly unknown wording"]
    small_model_scores, large_model_scores = (
        collect_sorted(
            score_documents(
                make_corpus(spark, texts),
                train_corpus_model(make_corpus(spark, [texts[0], noise_text])),
            ),
            "score",
        )
        for noise_text in (noise[:20], noise)
    )
    assert large_model_scores == small_model_scores


@pytest.mark.parametrize("common_words", [0, 20, 10**6])
def test_scores_match_local_reference_for_any_common_word_limit(spark, common_words):
    rng = random.Random(2)
    train_texts = (
        [random_text(rng, rng.randint(1, 200)).title() for _ in range(40)]
        + EDGE_CASE_TEXTS
        + ["x" * 99]
    )
    texts = [*train_texts[-12:], random_text(rng, 40_000), "never seen"]
    model = train_corpus_model(
        make_corpus(spark, train_texts).repartition(3), shard_bytes=2000
    )
    normalized_train, normalized_texts = (
        [" ".join(words_of(text)) for text in corpus] for corpus in (train_texts, texts)
    )
    stored_counts = mixing.Counts.total(
        [
            context_counts._deserialize_counts(row)
            for row in model.context_counts.collect()
        ]
    )
    expected = segments(*normalized_train).count_contexts()
    assert np.array_equal(stored_counts.keys, expected.keys) and np.array_equal(
        stored_counts.counts, expected.counts
    )

    token_counts = Counter(
        token for text in train_texts for token in [*words_of(text), None]
    )
    code_lengths = mixing.compute_code_lengths(
        segments(*normalized_texts),
        train_odds_table(normalized_train, *normalized_texts),
    )
    total_tokens = token_counts.total()
    actual = collect_sorted(
        score_documents(make_corpus(spark, texts), model, common_words)
    )
    for text, code_length, row in zip(texts, code_lengths, actual, strict=True):
        tokens = [*words_of(text), None]
        base_score = sum(
            math.log10(
                (token_counts[token] + 0.1)
                / (total_tokens + 0.1 * (len(token_counts) + 1))
            )
            for token in tokens
        )
        assert row[1:4] == (
            len(tokens),
            sum(token in token_counts for token in tokens),
            total_tokens,
        )
        assert row[4:6] == (
            pytest.approx(base_score, rel=1e-9),
            pytest.approx(-code_length * math.log10(2), rel=1e-5),
        )


def test_held_out_prose_scores_far_better_than_noise(spark, tmp_path):
    rng = random.Random(3)
    held_out_ids = [
        doc_id for doc_id in range(200) if zlib.crc32(str(doc_id).encode()) % 10 == 0
    ]
    texts = [random_text(rng, 200) for _ in range(200)]
    texts[held_out_ids[0]] = "".join(rng.sample(texts[0], len(texts[0])))
    make_corpus(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    noise_row, *prose_rows = collect_sorted(
        language_model_scores(spark, str(tmp_path)).filter("held_out"),
        "doc_id",
        "train_tokens",
        "bits_per_byte",
    )
    assert [row[:2] for row in (noise_row, *prose_rows)] == [
        (doc_id, 201 * (200 - len(held_out_ids))) for doc_id in held_out_ids
    ]
    assert noise_row[2] > 2 * max(row[2] for row in prose_rows)


def test_handles_empty_tables_duplicate_rows_and_conflicting_columns(spark):
    model = train_corpus_model(make_corpus(spark, []))
    assert collect_sorted(score_documents(make_corpus(spark, []), model)) == []
    scored_df = score_documents(
        add_conflicting_columns(make_corpus(spark, ["a b", "a b", None], [1, 1, None])),
        model,
    )
    assert collect_sorted(
        scored_df, "doc_id", "n_tokens", "n_known", "base_score", "bits_per_byte"
    ) == [
        (None, 1, 0, 0.0, pytest.approx(8)),
        *[(1, 3, 0, 0.0, pytest.approx(8))] * 2,
    ]


def test_block_lookup_keys_match_counted_keys():
    rng = random.Random(7)
    texts = [
        *(random_text(rng, 50) for _ in range(9)),
        *(text or "" for text in EDGE_CASE_TEXTS),
        "a bb abcde abcdef abcdefghi",
    ]
    actual = segments(*texts).count_contexts()
    assert np.array_equal(
        mixing.collect_distinct_keys(map(segments, texts)), actual.keys
    )
    byte_contexts = (
        pair
        for text in texts
        for pair in get_byte_contexts(" ".join(re.findall(r"[^ \t-\r]+", text)))
    )
    expected = Counter(
        (byte, *context)
        for byte, contexts in byte_contexts
        for context in enumerate(contexts)
    )
    assert sorted(actual.counts.tolist()) == sorted(expected.values())


def test_only_bytes_in_long_words_need_second_lookup(monkeypatch):
    text = "most words are short but not unquestionably"
    lookup_sizes = []
    original_getitem = mixing._StaticHashTable.__getitem__
    table = train_odds_table([text], text)

    def spy_getitem(hash_table, keys):
        lookup_sizes.append(keys.size)
        return original_getitem(hash_table, keys)

    monkeypatch.setattr(mixing._StaticHashTable, "__getitem__", spy_getitem)
    mixing.compute_code_lengths(segments(text), table)
    assert sum(lookup_sizes) == len(f"{text}\n") + len("tionably\n")


def test_key_and_log_odds_serialization_is_compact_and_lossless():
    counts = segments(random_text(random.Random(8), 50_000)).count_contexts()
    for keys in (
        counts.keys[:0],
        np.array([0, 1, 256, 2**64 - 1], np.uint64),
        counts.keys,
    ):
        log_odds = counts.log_odds(keys)
        packed_keys = context_counts._pack_keys(keys)
        packed_odds = context_counts._pack_odds(log_odds)
        assert np.array_equal(context_counts._unpack_keys(packed_keys), keys)
        assert np.array_equal(context_counts._unpack_odds(packed_odds), log_odds)
    assert len(packed_keys) + len(packed_odds) < 5 * len(keys)


def test_collect_distinct_keys_avoids_sorting_duplicates(monkeypatch):
    text = random_text(random.Random(9), 2000)
    sort_sizes = []
    original_sorted_runs = mixing._sorted_runs
    expected = segments(text).count_contexts().keys

    def spy_sorted_runs(parts, *args):
        sort_sizes.extend(map(len, parts))
        return original_sorted_runs(parts, *args)

    monkeypatch.setattr(mixing, "_sorted_runs", spy_sorted_runs)
    assert np.array_equal(
        mixing.collect_distinct_keys(segments(text) for _ in range(50)), expected
    )
    assert sum(sort_sizes) < 10 * len(text)


def test_small_recent_key_cache_loses_no_keys(monkeypatch):
    rng = random.Random(10)
    texts = [random_text(rng, 300) for _ in range(5)] * 2
    monkeypatch.setattr(mixing, "_RECENT_KEY_BITS", 3)
    assert np.array_equal(
        mixing.collect_distinct_keys(map(segments, texts)),
        segments(*texts).count_contexts().keys,
    )


def test_long_texts_are_colocated_and_blocks_stay_balanced(spark, monkeypatch):
    captured_dfs = []

    def spy_odds_by_block(texts, *args):
        captured_dfs.append(texts)
        return context_counts.odds_by_block(texts, *args)

    monkeypatch.setattr(lm_scoring, "odds_by_block", spy_odds_by_block)
    docs_df = make_corpus(spark, ["long " * 2000] * 100 + ["tiny " * 200] * 7000)
    score_documents(
        docs_df, train_corpus_model(make_corpus(spark, ["long"])), block_bytes=1 << 20
    )
    assignments = collect_sorted(captured_dfs[0].selectExpr("block", "length(text)"))
    block_sizes = np.bincount(*zip(*assignments))
    assert (
        len({block for block, size in assignments if size == 10_000})
        <= len(block_sizes) / 4
    )
    assert block_sizes.sum() == 8_000_000 and block_sizes.max() < 1.25 * (1 << 20)


def test_code_length_is_independent_of_batching():
    rng = random.Random(11)
    texts = [random_text(rng, int(rng.expovariate(0.01))) for _ in range(400)]
    table = train_odds_table(texts[:200], *texts)
    unbatched_lengths = [
        mixing.compute_code_lengths(segments(text), table)[0] for text in texts[::10]
    ]
    assert mixing.compute_code_lengths(segments(*texts), table)[::10] == pytest.approx(
        unbatched_lengths, rel=1e-9
    )
    with pytest.raises(IndexError):
        mixing.compute_code_lengths(segments("0123456789"), table)


def test_segments_from_raw_texts_match_segments_from_split_words():
    # The fuzz inputs are synthetic.
    rng = random.Random(12)
    fuzz_texts = [
        "".join(rng.choices("ab \t\n\v\f\r\x00\x08\x0e\x1f\x85\xa0", k=size % 12))
        for size in range(500)
    ]
    for texts in (
        [""],
        [" ", "\n\n"],
        [text or "" for text in EDGE_CASE_TEXTS],
        fuzz_texts,
    ):
        actual = mixing.Segments.of_texts(pa.array(texts)).count_contexts()
        expected = segments(*texts).count_contexts()
        assert np.array_equal(actual.keys, expected.keys) and np.array_equal(
            actual.counts, expected.counts
        )


def test_log_odds_for_single_key_contexts_match_full_search():
    numbers = np.arange(1, 40_000, dtype=np.uint64)
    single_key_counts = mixing.Counts(numbers << 8 | 0x5A, numbers.astype(np.int64))
    for counts in (
        single_key_counts,
        segments(random_text(random.Random(13), 3000)).count_contexts(),
    ):
        assert np.array_equal(
            counts.log_odds(counts.keys), counts._work_out(counts.keys)
        )
