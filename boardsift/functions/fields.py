"""Column expressions that derive posting fields from the raw parts of a page."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    get,
    lit,
    size,
    struct,
    substring_index,
    transform,
    when,
)

from boardsift.functions.text import digest, strip
from boardsift.schemas import ADVERTISEMENT_FIELDS, ESSENTIAL_FIELDS

# Delimiter between the company and the role in a page title.
COMPANY_MARKER = " hiring"
# Characters trimmed from both ends of a criterion. Tabs are preserved.
CRITERION_PADDING = " \n"
# Prefix added once per list in a flattened description.
BULLET = "•"
LIST_TAGS = ("ul", "ol")


def company(title: Column | str, marker: str = COMPANY_MARKER) -> Column:
    """Return the title up to the first `marker`, or the whole title if the marker is absent."""
    return substring_index(title, marker, 1)


def criterion(criteria: Column | str, position: Column | int) -> Column:
    """Return the trimmed criterion at a zero-based position, or null if there is none."""
    return strip(get(criteria, position), CRITERION_PADDING)


def extract_description_lines(blocks: Column | str) -> Column:
    """Return an (is_list, text) struct for each block except <br>, trimming leading and trailing newlines."""

    def to_line(block: Column) -> Column:
        # Trimming scans the whole string, so skip it when there is nothing to trim.
        text = block["text"]
        text = when(
            text.startswith("\n") | text.endswith("\n"), strip(text, "\n")
        ).otherwise(text)
        return struct(
            block["tag"].isin(*LIST_TAGS).alias("is_list"), text.alias("text")
        )

    return transform(
        F.filter(blocks, lambda block: ~block["tag"].eqNullSafe("br")), to_line
    )


def flatten_description(lines: Column) -> Column:
    """Render the description as text, with a newline after each line and a bullet before each list."""

    def render_line(line: Column) -> Column:
        return concat(
            when(line["is_list"], BULLET).otherwise(""), line["text"], lit("\n")
        )

    return when(size(lines) > 0, array_join(transform(lines, render_line), ""))


def build_snippet(lines: Column, term: str) -> Column:
    """Return the lines containing `term` as bulleted text: empty if none match, null if there are no lines."""
    matching_lines = F.filter(lines["text"], lambda text: text.contains(term))
    bullets = transform(
        matching_lines, lambda text: concat(lit(BULLET), text, lit("\n"))
    )
    return when(size(lines) > 0, array_join(bullets, ""))


def is_empty(fields: Sequence[str] = ESSENTIAL_FIELDS) -> Column:
    """Check whether all `fields` are null. An empty string counts as a value."""
    return reduce(and_, (col(name).isNull() for name in fields))


def advertisement_key() -> Column:
    """Return a fixed-size hash key shared by all records of the same advertisement."""
    return digest(*ADVERTISEMENT_FIELDS).alias("ad_key")
