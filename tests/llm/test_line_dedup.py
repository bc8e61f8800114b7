import random

import pytest

from boardsift.llm.line_dedup import drop_duplicate_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_unchanged,
    make_corpus,
    random_text,
    add_conflicting_columns,
)
from tests.support import collect_sorted


def within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    if abs(len(left) - len(right)) > max_edits:
        return False
    curr_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, curr_row = curr_row, [i]
        for j, right_char in enumerate(right):
            curr_row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    curr_row[j] + 1,
                )
            )
    return curr_row[-1] <= max_edits


def brute_force_line_dedup(texts: list, max_edits: int, min_chars: int) -> list[tuple]:
    seen, result = [], []
    for doc_id, text in enumerate(texts):
        lines = (text or "").split("\n")
        retained_lines = []
        for line in lines:
            fuzzy_matches = (
                min(len(line), len(prev)) >= min_chars
                and within_edit_distance(line, prev, max_edits)
                for prev in seen
            )
            if not line.encode().strip() or not (line in seen or any(fuzzy_matches)):
                retained_lines.append(line)
            seen.append(line)
        result.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines) - len(retained_lines),
            )
        )
    return result


def add_typos(rng: random.Random, line: str) -> str:
    for _ in range(rng.randint(0, 4)):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", "a", "b", "😀"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_matches_brute_force_with_many_near_duplicate_lines(spark, max_edits):
    rng = random.Random(max_edits)
    base_lines = [
        "".join(rng.choices("aab é", k=rng.randint(3, 22))) for _ in range(40)
    ]
    texts = [
        "\n".join(add_typos(rng, rng.choice(base_lines)) for _ in range(8))
        for _ in range(60)
    ] + EDGE_CASE_TEXTS * 2
    actual = drop_duplicate_lines(make_corpus(spark, texts), max_edits, min_chars=6)
    assert collect_sorted(
        actual, "doc_id", "text", "n_lines_dropped"
    ) == brute_force_line_dedup(texts, max_edits, 6)


def test_very_long_lines_and_documents(spark):
    line = random_text(random.Random(3), 12_000)
    texts = [
        line,
        f"{line[:-5]}#{line[-4:]}",
        f"##{line}",
        "the same again\n" * 20_000,
        "=" * 200_000,
        "=" * 200_001,
    ]
    assert collect_sorted(
        drop_duplicate_lines(make_corpus(spark, texts)),
        "doc_id",
        "text",
        "n_lines_dropped",
    ) == [
        (0, line, 0),
        (1, "", 1),
        (2, f"##{line}", 0),
        (3, "the same again\n", 19_999),
        (4, texts[4], 0),
        (5, "", 1),
    ]


def test_duplicate_and_null_ids_and_conflicting_columns(spark):
    docs = add_conflicting_columns(
        make_corpus(spark, ["a\nb", "a\nb", "c", "b\n\nd"], [4, 4, 4, None])
    )
    actual = drop_duplicate_lines(docs)
    assert collect_sorted(actual, "doc_id", "text") == [
        (None, "b\n\nd"),
        (4, ""),
        (4, "a"),
        (4, "c"),
    ]
    assert actual.columns == [*docs.columns, "n_lines_dropped"]
    assert_conflicting_columns_unchanged(actual)


def test_empty_table(spark):
    assert collect_sorted(drop_duplicate_lines(make_corpus(spark, []))) == []
