"""Text expressions that produce consistent results across machines and locales."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    btrim,
    coalesce,
    col,
    collate,
    concat,
    greatest,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    sha2,
    size,
    trim,
    unhex,
    zip_with,
)


def lower(text: Column | str) -> Column:
    """Convert to lowercase using Unicode rules. Spark's default `lower` depends on the JVM locale."""
    return F.lower(collate(text, "UNICODE")).cast("string")


def strip(text: Column | str, characters: str) -> Column:
    """Remove any of `characters` from both ends."""
    return btrim(text, lit(characters))


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse consecutive spaces, tabs and newlines into a single space and trim both ends."""
    return trim(regexp_replace(text, "[ \t\n]+", " "))


def contains_ignore_case(text: Column | str, substring: str) -> Column:
    """Check whether `text` contains `substring`, ignoring ASCII case."""
    return regexp_like(text, lit(rf"(?i)\Q{substring}\E"))


def tokenize_words(text: Column | str, signs: str = "") -> Column:
    """Split `text` into lowercase tokens of letters, decimal digits and characters in `signs`, preserving order."""
    return regexp_extract_all(lower(text), lit(rf"[\p{{L}}\p{{Nd}}{signs}]+"), 0)


def word_pairs(word_list: Column | str) -> Column:
    """Return the bigrams of `word_list`, each joined by a space."""
    next_words = F.slice(word_list, 2, greatest(size(word_list), lit(0)))
    return array_compact(
        zip_with(word_list, next_words, lambda a, b: concat(a, lit(" "), b))
    )


def digest(*columns: str) -> Column:
    """Hash `columns` with SHA-256 so that long values can be compared without shuffling them.

    Values are length-prefixed, so nulls, empty strings and text shifted across column
    boundaries all produce different hashes.
    """
    values = (col(name).cast("string") for name in columns)
    prefixed_values = (
        coalesce(concat(octet_length(v), lit(":"), v), lit("-")) for v in values
    )
    return unhex(sha2(concat(*prefixed_values), 256))
