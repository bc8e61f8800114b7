"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Near duplicates are found by a deletion-neighbourhood join (Bocek, Hunt and Stiller, 2007): two lines are
within k edits only if deleting at most k characters from each makes them equal.

1. Deduplicate identical lines, keeping the earliest occurrence.
2. Filter candidates: lines within k edits share one of k + 1 segments. A line that shares none has no
   match, so it skips variant generation, which costs a row per character. This causes no false negatives.
3. Hash all deletion variants of the candidate lines and join on the hash.
4. Verify the edit distance of each match on the original text, and drop the later line.
"""

from collections.abc import Iterator
from itertools import combinations_with_replacement
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    first,
    floor,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from boardsift.functions.arrays import let
from boardsift.llm.batches import GOLDEN_GAMMA, to_python_list, to_code_points, mix64
from boardsift.llm.frames import (
    fingerprint,
    unique_column_name,
    sanitize_text,
    with_row_key,
)
from boardsift.operators.joins import broadcast_if_small, semi_join, look_up
from boardsift.operators.ordering import number_rows
from boardsift.session import materialize, stage

_VARIANTS_PER_BATCH = 200_000


def drop_duplicate_lines(
    docs: DataFrame, max_edits: int = 1, min_chars: int = 16
) -> DataFrame:
    """Remove duplicate lines from `text` and add their count as `n_lines_dropped`.

    Lines are split on line feeds and ordered by `doc_id` (nulls first), then by position. A line is dropped
    if it equals any earlier line, including one in the same document. It is also dropped if both have at
    least `min_chars` characters and are within `max_edits` insertions, deletions or substitutions. A line
    of n characters has about n ** max_edits variants, so values above 1 are only practical for short lines.

    Blank lines and null texts are preserved. Every row is returned, even if its text becomes empty.
    Rows that share an id are separate documents in a deterministic order, so a duplicate row loses all its
    non-blank lines. An existing `n_lines_dropped` column is overwritten, and other columns pass through.
    """
    if not 0 <= max_edits < min_chars:
        raise ValueError("max_edits must be at least 0 and less than min_chars.")
    key_col = unique_column_name(docs, "key")
    dropped_col = unique_column_name(docs, "gone")
    keyed = with_row_key(docs, key_col)
    positions = _find_duplicate_positions(
        keyed.select(col(key_col).alias("key"), "text"), max_edits, min_chars
    )
    to_drop = positions.groupBy(col("place.key").alias(key_col)).agg(
        collect_list("place.line_no").alias(dropped_col)
    )

    def remove_duplicates(lines: Column) -> Column:
        retained_line_nos = array_except(sequence(lit(0), size(lines) - 1), dropped_col)
        return array_join(
            transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    deduplicated_text = let(split("text", "\n"), remove_duplicates)
    updates = {
        "text": when(col(dropped_col).isNull(), col("text")).otherwise(
            deduplicated_text
        ),
        "n_lines_dropped": coalesce(array_size(dropped_col), lit(0)),
    }
    return (
        keyed.join(broadcast_if_small(to_drop), key_col, "left")
        .withColumns(updates)
        .drop(key_col, dropped_col)
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    lines = texts.select(
        "key", posexplode(split(sanitize_text(), "\n")).alias("line_no", "line")
    )
    return lines.filter(col("line").rlike(r"\S")).select(
        struct("key", "line_no").alias("place"), "line"
    )


def _find_duplicate_positions(
    texts: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """Return the position (`place`) of each line to drop. Only near-duplicate candidates are shuffled as text."""
    with_lengths = _explode_lines(texts).withColumn("chars", F.length("line"))
    segment_hashes = when(
        col("chars") >= min_chars,
        _hash_substrings(col("line"), col("chars"), max_edits),
    )
    lines = stage(
        with_lengths.select(
            "place",
            fingerprint(col("line")).alias("print"),
            segment_hashes.alias("stretches"),
        )
    )

    aggs = (
        F.min("place").alias("first"),
        count("*").alias("copies"),
        first("stretches").alias("stretches"),
    )
    distinct_lines = stage(lines.groupBy("print").agg(*aggs))
    repeated_lines = lines.join(
        distinct_lines.filter(col("copies") > 1).select("print", "first"), "print"
    )
    exact_duplicates = repeated_lines.filter(col("place") != col("first")).select(
        "place"
    )
    if not max_edits:
        return exact_duplicates

    line_segments = distinct_lines.select(
        col("first").alias("place"), explode("stretches").alias("stretch")
    )
    shared_segments = (
        line_segments.groupBy("stretch")
        .count()
        .filter(col("count") > 1)
        .select("stretch")
    )
    candidates = materialize(
        _get_lines_at(semi_join(line_segments, shared_segments), texts)
    )
    return exact_duplicates.union(
        _find_near_duplicate_positions(
            number_rows(candidates, "number", ["place"]), max_edits
        )
    )


def _get_lines_at(positions: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the `line` at each distinct `place`."""

    def select_lines(lines: Column) -> Column:
        def build_line_struct(line_no: Column) -> Column:
            return struct(
                struct("key", line_no.alias("line_no")).alias("place"),
                lines[line_no].alias("line"),
            )

        return transform("wanted", build_line_struct)

    line_nos = positions.groupBy("place.key").agg(
        collect_set("place.line_no").alias("wanted")
    )
    return texts.join(broadcast_if_small(line_nos), "key").select(
        inline(let(split(sanitize_text(), "\n"), select_lines))
    )


def _hash_substrings(line: Column, length: Column, max_edits: int) -> Column:
    """Hash substrings of a line so that any two lines within `max_edits` share at least one hash.

    Split the shorter line into `max_edits + 1` segments. At least one also occurs in the longer line, shifted
    from the start by at most the number of preceding segments, and from the end by at most the number of
    following segments (Li, Deng, Wang and Feng, "Pass-Join", 2011).
    """
    num_segments, hashes = max_edits + 1, []
    for length_diff in range(num_segments):
        shorter_len = length - length_diff
        for segment in range(num_segments):
            start, stop = (
                floor(shorter_len.cast("long") * i / num_segments).cast("int")
                for i in (segment, segment + 1)
            )
            remaining = max_edits - segment
            for shift in range(
                max(-segment, length_diff - remaining),
                min(segment, length_diff + remaining) + 1,
            ):
                hashes.append(
                    xxhash64(
                        shorter_len,
                        lit(segment),
                        line.substr(start + shift + 1, stop - start),
                    )
                )
    return array_distinct(array(*hashes))


def _find_near_duplicate_positions(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the positions of the distinct, numbered `lines` that are within `max_edits` of an earlier line.

    Each variant records its deletion positions (`gaps`). Two lines that share a variant differ by one edit
    per gap, and a gap common to both counts as a single substitution. The join key is therefore a variant and
    a subset of common gaps, and only the earliest line per key and gap count is needed. This avoids expanding
    a high-frequency variant into all pairs.
    """
    variants = stage(_explode_variants(lines, max_edits))
    variant_flags = variants.groupBy("variant").agg(
        (F.min("number") < F.max("number")).alias("is_shared")
    )
    shared_variants = materialize(
        semi_join(variants, variant_flags.filter("is_shared").select("variant"))
    )

    def extend_subsets(subsets: Column, gap: Column) -> Column:
        return concat(
            subsets, transform(subsets, lambda subset: array_append(subset, gap))
        )

    gap_subsets = aggregate(
        "gaps", array(array().cast("ARRAY<BIGINT>")), extend_subsets
    )
    keyed = shared_variants.select(
        "number",
        "variant",
        size("gaps").alias("n_gaps"),
        explode(gap_subsets).alias("common"),
    )
    earliest = keyed.groupBy("variant", "common", col("n_gaps").alias("its_gaps")).agg(
        F.min("number").alias("earlier")
    )
    num_edits = col("n_gaps") + col("its_gaps") - size("common")
    matches = (
        look_up(keyed, earliest, ["variant", "common"])
        .filter((col("earlier") < col("number")) & (num_edits <= max_edits))
        .groupBy("number", "variant")
        .agg(F.min("earlier").alias("earlier"))
        .select("number", "earlier")
        .distinct()
    )
    earlier_lines = lines.select(
        col("number").alias("earlier"), col("line").alias("earlier_line")
    )
    pairs = matches.join(lines, "number").join(earlier_lines, "earlier")

    @arrow_udf("BOOLEAN")
    def is_near_duplicate(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            [
                is_within_edit_distance(a, b, max_edits)
                for a, b in zip(to_python_list(left), to_python_list(right))
            ]
        )

    return (
        pairs.filter(is_near_duplicate("line", "earlier_line"))
        .select("place")
        .distinct()
    )


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the edit distance is at most `max_edits`. Spark's `levenshtein` is quadratic on long lines."""
    if abs(len(left) - len(right)) > max_edits:
        return False
    prefix_len = len(commonprefix([left, right]))
    suffix_pairs = (
        (left[prefix_len + i :], right[prefix_len + j :])
        for i, j in ((1, 1), (1, 0), (0, 1))
    )
    return prefix_len == min(len(left), len(right)) or any(
        is_within_edit_distance(*pair, max_edits - 1) for pair in suffix_pairs
    )


def _explode_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    def to_record_batch(
        buffer: list[tuple[int, np.ndarray, np.ndarray]],
    ) -> pa.RecordBatch:
        numbers, hashes, gaps = zip(*buffer)
        sizes = [len(chunk) for chunk in hashes]
        offsets = np.cumsum(
            np.repeat([0, *(chunk.shape[1] for chunk in gaps)], [1, *sizes]),
            dtype=np.int32,
        )
        return pa.record_batch(
            {
                "number": np.repeat(numbers, sizes),
                "variant": np.concatenate(hashes).view(np.int64),
                "gaps": pa.ListArray.from_arrays(
                    offsets, np.concatenate([chunk.ravel() for chunk in gaps])
                ),
            }
        )

    def generate_variants(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_variants = [], 0
        for batch in batches:
            for number, line in zip(
                batch["number"].to_numpy(), to_python_list(batch["line"])
            ):
                for hashes, gaps in deletion_variants(line, max_edits):
                    buffer.append((number, hashes, gaps))
                    if (
                        num_variants := num_variants + len(hashes)
                    ) >= _VARIANTS_PER_BATCH:
                        yield to_record_batch(buffer)
                        buffer, num_variants = [], 0
        if buffer:
            yield to_record_batch(buffer)

    return lines.select("number", "line").mapInArrow(
        generate_variants, "number BIGINT, variant BIGINT, gaps ARRAY<BIGINT>"
    )


def deletion_variants(
    line: str, max_edits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashes of all variants of `line` with up to `max_edits` deletions, and a row of gaps for each.

    A hash is a sum over (character, position), so two prefix sums cover every choice of the last deletion.
    A gap is encoded from its position in the variant and the number of earlier gaps at that position.
    """
    symbols = to_code_points(line).astype(np.uint64)
    salts = np.arange(1, len(symbols) + 1, dtype=np.uint64) * np.uint64(GOLDEN_GAMMA)
    yield mix64(symbols + salts).sum(keepdims=True), np.empty((1, 0), np.int64)

    for deletions in range(1, min(max_edits, len(symbols)) + 1):
        length = len(symbols) - deletions
        for leading_gaps in combinations_with_replacement(
            range(length + 1), deletions - 1
        ):
            remaining = np.delete(
                symbols, [gap + i for i, gap in enumerate(leading_gaps)]
            )
            shifted = mix64(remaining[1:] + salts[:length])
            hashes = np.cumsum(
                np.concatenate(
                    [
                        shifted.sum(keepdims=True),
                        mix64(remaining[:-1] + salts[:length]) - shifted,
                    ]
                )
            )
            last_gaps = np.arange(max(leading_gaps, default=0), length + 1)
            gaps = np.column_stack(
                [*(np.full(len(last_gaps), gap) for gap in leading_gaps), last_gaps]
            )
            repeats = np.tril(gaps[:, :, None] == gaps[:, None, :], -1).sum(axis=2)
            yield hashes[last_gaps], gaps * max_edits + repeats
