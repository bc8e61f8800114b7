"""Column expressions for search URLs, posting links and job IDs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    contains,
    get,
    lit,
    regexp_extract_all,
    replace,
    shiftleft,
    shiftright,
    size,
    substring_index,
    when,
)

from boardsift.functions.text import lower

# A job ID is eight or more Unicode decimal digits following a hyphen.
JOB_ID_PATTERN = r"-(\p{Nd}{8,})"
# Substring that identifies a link to the sign-in page.
LOGIN_TERM = "login"
# `first_seen` packs the anchor position into this many low bits and the page sequence number into the high bits.
PAGE_SHIFT = 32


def slugify(keyword: Column | str) -> Column:
    """Convert a keyword to the slug used in posting links."""
    return replace(lower(keyword), lit(" "), lit("-"))


def search_url(keyword: Column | str, template: str) -> Column:
    """Build the search URL for a keyword. The board expects only spaces to be percent-encoded."""
    encoded_keyword = replace(lower(keyword), lit(" "), lit("%20"))
    return replace(lit(template), lit("{keywords}"), encoded_keyword)


def strip_query_string(url: Column | str) -> Column:
    """Return the part of `url` before the first question mark."""
    return substring_index(url, "?", 1)


def is_login(link: Column | str, term: str = LOGIN_TERM) -> Column:
    """Check whether `link` contains `term`, which marks it as a sign-in link."""
    return contains(link, lit(term))


def job_id(link: Column | str, pattern: str = JOB_ID_PATTERN) -> Column:
    """Extract the job ID from `link`. Return null unless there is exactly one match."""
    matches = regexp_extract_all(link, lit(pattern), 1)
    return when(size(matches) == 1, get(matches, 0))


def encode_result_position(page_seq: Column, anchor_no: Column) -> Column:
    """Build a bigint sort key that orders anchors by page, then by position within the page."""
    return shiftleft(page_seq.cast("bigint"), PAGE_SHIFT) + anchor_no


def decode_page_seq(first_seen: Column | str) -> Column:
    """Extract `page_seq` from a value produced by `encode_result_position`."""
    return shiftright(first_seen, PAGE_SHIFT).cast("int")
