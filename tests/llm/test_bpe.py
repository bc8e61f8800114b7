import base64
import hashlib
import random
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from boardsift.llm.bpe import decode_ids, encode_texts
from boardsift.llm.byte_pairs import RankQueue, Vocabulary
from boardsift.llm.inputs import BYTE_VOCABULARY, resolve_tokenizer_path
from boardsift.llm.pre_tokens import SPLIT_PATTERN, make_splitter
from boardsift.llm.queries import byte_pair_tokens
from boardsift.llm.token_cache import TokenCache
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_unchanged,
    make_corpus,
    random_text,
    add_conflicting_columns,
)
from tests.support import collect_sorted

TRICKY_TEXTS = st.lists(
    st.sampled_from([*"''strevmldS   \n\xa0\x1c7½.é😀", "'re", "'ll"])
).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(resolve_tokenizer_path(BYTE_VOCABULARY))


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_rank_queue_pops_lowest_rank_with_sorted_positions():
    queue = RankQueue(300_000)
    queue.push(np.array([299_999, 64, -1, 4096, 64]), np.array([0, 9, 2, 3, 4]))
    rank, positions = queue.pop()
    assert (rank, positions.tolist()) == (64, [4, 9])
    queue.push(np.array([63, 0]), np.array([5, 6]))
    assert [queue.pop()[0] for _ in range(4)] == [0, 63, 4096, 299_999] and not queue


@pytest.mark.parametrize("seed", range(25))
def test_matches_tiktoken_with_arbitrary_merge_ranks(seed):
    rng = random.Random(seed)
    tokens = [
        bytes(token)
        for length in range(2, 6)
        for token in product(b"ab", repeat=length)
    ]
    vocab_tokens = [bytes([byte]) for byte in range(256)] + rng.sample(tokens, 35)
    ranks = {token: rank for rank, token in enumerate(vocab_tokens)}
    words = [
        "".join(rng.choices("ab", [3, rng.random()], k=rng.randint(1, 60)))
        for _ in range(200)
    ]
    actual = Vocabulary(ranks).encode(pa.array(words)).to_pylist()
    assert [
        np.frombuffer(ids, "<u4").tolist() for ids in actual
    ] == make_tiktoken_encoding(ranks).encode_ordinary_batch(words)


def test_matches_tiktoken_on_edge_case_texts_and_very_long_pre_tokens(spark, tmp_path):
    rng = random.Random(0)
    symbols = [*"aeé'st  \n\t\r7٣.-😀日\x1c\x1f\x85 ᠎​　﻿́", "'ll", "'S"]
    texts = ["".join(rng.choices(symbols, k=60)) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        random_text(rng, 20_000),
        random_text(rng, 8_000).replace(" ", ""),
        "a" * 50_001,
        "=" * 9_999,
        " " * 999,
    ]
    make_corpus(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")

    lines = map(
        bytes.split,
        Path(resolve_tokenizer_path(BYTE_VOCABULARY)).read_bytes().splitlines(),
    )
    encoding = make_tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )
    expected = []
    for doc_id, text in enumerate(texts):
        ids = np.array(encoding.encode_ordinary(text or ""), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (ids.tobytes(), (text or "").encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted(byte_pair_tokens(spark, str(tmp_path))) == expected


def get_pre_tokens(texts: list[str], pattern: str = SPLIT_PATTERN) -> list[list[str]]:
    pre_tokens, offsets = make_splitter(pattern)(pa.array(texts, pa.string()))
    return [
        pre_tokens[start:stop].cast(pa.string()).to_pylist()
        for start, stop in pairwise(offsets)
    ]


@settings(max_examples=1000, deadline=None)
@given(st.lists(TRICKY_TEXTS, min_size=1))
def test_batch_split_matches_per_text_regex_split(texts):
    assert get_pre_tokens(texts) == [
        regex.findall(SPLIT_PATTERN, text) for text in texts
    ]


@pytest.mark.parametrize("before", "a1.")
def test_split_boundaries_match_tiktoken_for_every_code_point(before):
    # The only merges pair `before` with the next byte, so the ids reveal every split after it.
    tokens = [
        prefix + bytes([byte])
        for prefix in (b"", before.encode())
        for byte in range(256)
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    text = "".join(
        f"{before}{chr(code)}\n" for code in (*range(0xD800), *range(0xE000, 0x110000))
    )
    (ids,) = (
        TokenCache(Vocabulary(ranks).encode)
        .encode_texts(*make_splitter(SPLIT_PATTERN)(pa.array([text])))
        .to_pylist()
    )
    assert np.array_equal(
        np.frombuffer(ids, "<u4"), make_tiktoken_encoding(ranks).encode_ordinary(text)
    )


def test_custom_split_patterns():
    assert get_pre_tokens(["12345 ab", ""], r"\p{N}{1,3}|\P{N}+") == [
        ["123", "45", " ab"],
        [],
    ]
    with pytest.raises(ValueError):
        make_splitter("(a)|b")


def test_full_cache_does_not_change_results(vocabulary):
    rng = random.Random(1)
    cache = TokenCache(vocabulary.encode, max_bytes=500)
    for _ in range(10):
        words = pa.array(random_text(rng, 100).split())
        assert cache.encode_texts(words, np.arange(101)) == vocabulary.encode(words)


def test_round_trip_with_duplicate_rows_and_conflicting_columns(spark, vocabulary):
    docs = add_conflicting_columns(
        make_corpus(spark, ["twice 😀", "twice 😀", None], [1, 1, None])
    )
    decoded = decode_ids(encode_texts(docs, vocabulary), vocabulary)
    assert collect_sorted(decoded, "doc_id", "decoded") == [
        (None, b""),
        *[(1, "twice 😀".encode())] * 2,
    ]
    assert_conflicting_columns_unchanged(decoded)


def test_empty_table_and_unknown_ids(spark, vocabulary):
    assert (
        collect_sorted(
            decode_ids(encode_texts(make_corpus(spark, []), vocabulary), vocabulary)
        )
        == []
    )
    with pytest.raises(IndexError):
        vocabulary.decode(pa.array([np.array([vocabulary.size], "<u4").tobytes()]))
