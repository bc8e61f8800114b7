"""Multi-pattern substring matching for literal terms."""

import math
import sys
from collections.abc import Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    concat,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from boardsift.session import materialize

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_matched_terms(
    df: DataFrame, text_col: str, terms_df: DataFrame, terms_per_pass: int = 100_000
) -> DataFrame:
    """Add a `terms` column of the watch terms found in `text_col` (case-sensitive), sorted by code point.

    The terms are sent to every task, so long lists are matched in multiple passes of about `terms_per_pass` terms.
    """
    num_passes = max(1, math.ceil(terms_df.count() / terms_per_pass))
    df = df.withColumn("terms", array().cast("array<string>"))
    for pass_index in range(num_passes):
        bucket = (
            terms_df.filter(pmod(xxhash64("term"), lit(num_passes)) == pass_index)
            .select("term")
            .toArrow()
        )
        matched_terms = _find_terms(text_col, bucket["term"].to_pylist())
        df = (materialize(df) if pass_index else df).withColumn(
            "terms", concat("terms", matched_terms)
        )
    return df.withColumn("terms", sort_array("terms"))


def _find_terms(text_col: str, terms: Sequence[str]) -> Column:
    """Find terms in a single pass using Aho-Corasick, including matches inside words and inside other terms."""
    empty_terms = {""}.intersection(terms)

    @arrow_udf("array<string>")
    def find_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in terms:
            automaton.add_word(term, term)
        automaton.make_automaton()

        def find_matches(text: str | None) -> list[str]:
            if text is None:
                return []
            matches = automaton.iter(text) if len(automaton) else ()
            return list(empty_terms.union(term for _, term in matches))

        for batch in batches:
            yield pa.array(
                [find_matches(text) for text in batch.to_pylist()],
                pa.list_(pa.string()),
            )

    return find_terms(text_col)
