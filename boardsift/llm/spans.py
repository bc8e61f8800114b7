"""Column expressions for finding and masking text spans. Offsets are zero-based and count code points."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    concat,
    element_at,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from boardsift.functions.arrays import let


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array of non-negative integers.

    Each pass doubles the stride, which takes O(n log n) steps versus O(n^2) for appending to an array.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc, lambda value, i: combine(value, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(array) + 1))), array, scan_step
        )

    return let(values, scan)


def find_spans(
    text: Column, pattern: str, group: int = 0, use_match_start: bool = False
) -> Column:
    """Return the `start`, `end` (exclusive) and `value` of `group` in each leftmost, non-overlapping match.

    The group must end where the match ends, and matches must be non-empty. With `use_match_start`,
    `start` is the start of the full match.
    """
    matches, values = (
        regexp_extract_all(text, lit(pattern), group_index)
        for group_index in (0, group)
    )
    end_deltas = zip_with(
        split(text, pattern), matches, lambda gap, match: length(gap) + length(match)
    )
    spans = zip_with(
        prefix_scan(array_compact(end_deltas), lambda left, right: left + right),
        values,
        lambda end, value: struct(
            (end - length(value)).alias("start"), end.alias("end"), value.alias("value")
        ),
    )
    if use_match_start:
        spans = zip_with(
            spans,
            matches,
            lambda span, match: span.withField("start", span["end"] - length(match)),
        )
    return when(text.rlike(pattern), spans).otherwise(F.array())


def mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each group of overlapping spans with a single `mask`. `spans` must be sorted by start offset."""

    def apply_mask(bindings: Column) -> Column:
        characters = bindings["characters"]
        max_ends = bindings["reached"]

        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def build_segment(span: Column, i: Column) -> Column:
            return when(
                span["start"] >= max_ends[i],
                concat(slice_text(max_ends[i], span["start"]), lit(mask)),
            )

        suffix = slice_text(element_at(max_ends, -1), size(characters))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    max_ends = prefix_scan(array_prepend(spans["end"], 0), greatest)
    mask_inputs = struct(split(text, "").alias("characters"), max_ends.alias("reached"))
    return when(size(spans) > 0, let(mask_inputs, apply_mask)).otherwise(text)
