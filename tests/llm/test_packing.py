import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from boardsift.llm.best_fit import plan_best_fit
from boardsift.llm.inputs import PACKING_TOKENIZER, resolve_tokenizer_path
from boardsift.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_documents,
    pack_pieces,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_unchanged,
    make_corpus,
    random_text,
    add_conflicting_columns,
)
from tests.support import collect_sorted


def reference_best_fit_decreasing(lengths: list[int], capacity: int) -> list[int]:
    """Return the sorted bin loads produced by standard best-fit decreasing."""
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    return sorted(bin_loads)


@given(st.lists(st.integers(1, 16), max_size=80), st.integers(16, 40))
def test_plan_matches_sequential_best_fit_decreasing(lengths, capacity):
    steps = plan_best_fit(Counter(lengths), capacity)
    bin_loads = Counter()
    for rank, length in enumerate(sorted(lengths, reverse=True)):
        step = [step for step in steps if step.first_piece <= rank][-1]
        bins_before, pieces_before = divmod(rank - step.first_piece, step.per_bin)
        assert (step.length, step.offset + pieces_before * length) == (
            length,
            bin_loads[step.first_bin + bins_before],
        )
        bin_loads[step.first_bin + bins_before] += length
    assert sorted(bin_loads.values()) == reference_best_fit_decreasing(
        lengths, capacity
    )


def expected_pieces(texts: list, tokenizer_name: str, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    pieces = []
    for doc_id, text in enumerate(texts):
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            pieces.append(
                (doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes())
            )
    return pieces


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    rng = random.Random(0)
    fragments = [
        "a",
        "É",
        "İ",
        "Σ",
        "'s",
        "́",
        "̣",
        " ",
        " ",
        "\n",
        "\x1c",
        "\x85",
        " ",
        "7",
        ".",
        "😀",
        "ᄀ",
        "ᅡ",
    ]
    texts = [
        "".join(rng.choices([*fragments, "<|endoftext|>"], k=40)) for _ in range(300)
    ]
    texts += [*EDGE_CASE_TEXTS, random_text(rng, 30_000), "a " * 63, "a " * 64]
    assert collect_sorted(
        tokenize_and_split(make_corpus(spark, texts), resolve_tokenizer_path(name), 64)
    ) == expected_pieces(texts, name, 64)


def test_sequences_match_sequential_packing_and_preserve_all_pieces(spark):
    rng = random.Random(1)
    texts = (
        [random_text(rng, rng.randint(0, 50)) for _ in range(200)]
        + ["a tie"] * 100
        + EDGE_CASE_TEXTS
    )
    packed_df = pack_documents(
        make_corpus(spark, texts).repartition(3),
        resolve_tokenizer_path(PACKING_TOKENIZER),
        64,
    )
    sequences = dict(
        collect_sorted(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    expected = expected_pieces(texts, PACKING_TOKENIZER, 64)
    assert sorted(
        len(token_bytes) // 4 for token_bytes in sequences.values()
    ) == reference_best_fit_decreasing([piece[3] for piece in expected], 64)
    placements = collect_sorted(
        packed_df, "doc_id", "piece", "start", "length", "sequence_id", "offset"
    )
    assert [
        (*metadata, sequences[sequence_id][4 * offset :][: 4 * metadata[3]])
        for *metadata, sequence_id, offset in placements
    ] == expected


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs_df = add_conflicting_columns(
        make_corpus(spark, ["a", "a", None], [5, 5, None])
    )
    packed_df = pack_pieces(
        add_conflicting_columns(
            tokenize_and_split(docs_df, resolve_tokenizer_path(PACKING_TOKENIZER))
        )
    )
    assert collect_sorted(packed_df, "doc_id", "length", "sequence_id", "offset") == [
        (None, 1, 0, 4),
        (5, 2, 0, 0),
        (5, 2, 0, 2),
    ]
    assert_conflicting_columns_unchanged(packed_df)


def test_handles_empty_table_and_rejects_oversized_pieces(spark):
    assert (
        collect_sorted(
            pack_documents(
                make_corpus(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER)
            )
        )
        == []
    )
    with pytest.raises(ValueError):
        plan_best_fit({9: 1}, 8)
