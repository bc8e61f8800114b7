"""Column expressions for parsing English job titles."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    regexp_replace,
    substring_index,
    when,
)

from boardsift.functions.text import normalize_whitespace

# (prefix, suffix) regex patterns for each seniority level.
SENIORITY_PATTERNS = {
    "executive": ("chief|vp of|vp|vice president of|vice president", None),
    "director": ("head of|director of", "director"),
    "lead": ("lead|principal", "lead"),
    "senior": (r"senior|sr\.?|snr\.?", "iii|iv"),
    "associate": ("associate", "ii"),
    "junior": (r"junior|jr\.?|graduate|trainee|entry[- ]level", "i|trainee"),
    "intern": ("intern", "intern|internship"),
}
_PREFIXES = "|".join(prefix for prefix, _ in SENIORITY_PATTERNS.values())
_SUFFIXES = "|".join(suffix for _, suffix in SENIORITY_PATTERNS.values() if suffix)


def extract_main_title(title: Column) -> Column:
    """Remove bracketed text, symbols and anything after a separator such as a dash or comma."""
    cleaned = regexp_replace(
        title, r"\([^()]*\)|\[[^\[\]]*\]|（[^（）]*）|[\p{So}\p{Cf}\x{FE0F}\h]", " "
    )
    trimmed = regexp_replace(normalize_whitespace(cleaned), r"\A[-–—|/,: ]+", "")
    # Drop the separator after a seniority prefix: in "VP, Sales" the role follows the comma.
    normalized = regexp_replace(trimmed, rf"(?i)\A({_PREFIXES})(?:[,:]| [-–—]) ", "$1 ")
    return regexp_replace(normalized, r"(?s)(?: [-–—|@](?: |\z)| ?[,:]).*", "")


def extract_role(main_title: Column) -> Column:
    """Extract the first role from `main_title`, removing seniority terms unless nothing else remains."""
    first_role = substring_index(main_title, " / ", 1)
    seniority_pattern = (
        rf"(?i)\A(?:(?:{_PREFIXES}) ){{1,3}}|(?: (?:{_SUFFIXES}|team)){{1,3}}\z"
    )
    return nullif(regexp_replace(first_role, seniority_pattern, ""), lit(""))


def extract_seniority(main_title: Column) -> Column:
    """Return the highest seniority level in `main_title`, or null if none matches."""

    def build_pattern(prefix: str, suffix: str | None) -> str:
        return rf"(?i)\A(?:{prefix}) " + (rf"| (?:{suffix})\z" if suffix else "")

    return coalesce(
        *(
            when(main_title.rlike(build_pattern(*patterns)), level)
            for level, patterns in SENIORITY_PATTERNS.items()
        )
    )
