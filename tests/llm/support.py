"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names the operators use internally, including case variants, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "KEY_",
    "row",
    "node",
    "line",
    "gone",
    "place",
    "position",
    "prediction",
    "component",
    "count",
    "a.b",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\x00",
    "ß İ ΣΑΣ 😀 é     日本語",
    "<|endoftext|> it's",
]


def make_corpus(
    spark: SparkSession,
    texts: list,
    ids: Iterable | None = None,
    langs: list | None = None,
) -> DataFrame:
    """Build a documents DataFrame from `texts`, with sequential ids from 0 by default."""
    table = pa.table(
        {
            "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            "lang": pa.array(langs or [None] * len(texts), pa.string()),
            "source": pa.nulls(len(texts), pa.string()),
            "n_chars": pa.nulls(len(texts), pa.int64()),
        }
    )
    return spark.createDataFrame(table)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_unchanged(result: DataFrame) -> None:
    table = result.toArrow()
    assert {
        value for name in CONFLICTING_COLUMNS for value in table[name].to_pylist()
    } == {"mine"}


def random_text(
    rng: random.Random,
    n_words: int,
    syllables: str = "th er an in ou st ea ly ble tion wh re",
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def mutate_words(rng: random.Random, text: str, n_changes: int) -> str:
    words = text.split(" ")
    for idx in rng.sample(range(len(words)), n_changes):
        words[idx] = f"x{rng.getrandbits(32)}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
