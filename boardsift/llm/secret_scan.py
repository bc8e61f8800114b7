"""Detect and mask secrets using only native Spark expressions. No text is shuffled.

Known secret formats are matched by regex. Any other long token is treated as a secret unless the
randomness tests show that it is structured. Across a large corpus some real keys would fail the tests
by chance and be missed, so tokens are classified as structured at a controlled false discovery rate (FDR).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    desc,
    floor,
    greatest,
    inline_outer,
    least,
    length,
    lit,
    log10,
    lower,
    shiftleft,
    shiftright,
    size,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from boardsift.functions.arrays import let
from boardsift.llm.frames import unique_column_name, sanitize_text
from boardsift.llm.randomness import PLAIN_ENCODINGS, infer_encoding, randomness_p_value
from boardsift.llm.spans import find_spans, mask_spans

# Known secret formats: (regex, capture group containing the secret, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM = "random"
KINDS = (*PATTERNS, RANDOM)

_WORD_OR_NUMBER = r"^([A-Z]?[a-z]+|[A-Z]+|[0-9]+)$"
_BINS_PER_DECADE, _LEAST_P = 20, 1e-20


def scan_secrets(
    docs: DataFrame,
    min_length: int = 20,
    fdr: float = 0.05,
    whole_matches: bool = False,
) -> DataFrame:
    """Add `secrets`: the `kind`, `start` and `end` of each secret in the full `text`, sorted by start and kind.

    Offsets are zero-based code point positions with exclusive ends. Each of `PATTERNS` is matched independently,
    so spans of different kinds may overlap. Tokens of at least `min_length` characters that pass the randomness
    tests get the kind `random` (see `compute_structure_thresholds` for `fdr`), unless a pattern has the same span.
    An assignment's span covers its value or, with `whole_matches`, its name through the end of its value.

    A null or empty text has no secrets. Each row is scanned separately, regardless of id. Other columns
    pass through, but an existing `secrets` column is replaced.
    """
    thresholds = compute_structure_thresholds(docs, min_length, fdr)
    threshold_map = create_map(
        *(lit(part) for entry in thresholds.items() for part in entry)
    ).cast("MAP<STRING, BIGINT>")

    def is_random(token: Column) -> Column:
        return coalesce(
            token["surprise"] < try_element_at(threshold_map, token["stratum"]),
            lit(True),
        )

    def find_all_spans(text: Column) -> Column:
        pattern_spans = concat(
            *(_find_pattern_spans(text, kind, whole_matches) for kind in PATTERNS)
        )
        random_tokens = F.filter(_score_candidate_tokens(text, min_length), is_random)
        return let(
            pattern_spans,
            lambda spans: concat(spans, _find_random_token_spans(random_tokens, spans)),
        )

    sorted_spans = array_sort(let(sanitize_text(), find_all_spans))
    labelled_spans = transform(
        sorted_spans,
        lambda span: struct(
            lit(list(KINDS))[span["kind"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )
    return docs.withColumn("secrets", labelled_spans)


def mask_secrets(
    docs: DataFrame, mask: str = "[SECRET]", min_length: int = 20, fdr: float = 0.05
) -> DataFrame:
    """Replace each secret found by `scan_secrets` with `mask`, leaving the rest of `docs` unchanged."""
    row_col = unique_column_name(docs, "row")
    scanned = scan_secrets(
        docs.select("text", struct("*").alias(row_col)), min_length, fdr
    )
    masked = when(
        size("secrets") > 0, mask_spans(sanitize_text(), col("secrets"), mask)
    ).otherwise(col("text"))
    return scanned.select(col(row_col).withField("text", masked).alias(row_col)).select(
        f"{row_col}.*"
    )


def compute_structure_thresholds(
    docs: DataFrame, min_length: int = 20, fdr: float = 0.05
) -> dict[str, int]:
    """Return the minimum `surprise` at which a token counts as structured, per encoding and length stratum.

    Applies the Benjamini-Hochberg procedure to all distinct tokens in the corpus, using a fixed-size
    histogram. Of the tokens classified as structured in a stratum, the expected fraction that are actually
    random is at most `fdr`. This level applies below 32 characters, where the tests have low power and words
    are common. It halves each time the length doubles, because structure is easier to detect in long tokens.
    """
    if min_length < 2:
        raise ValueError("A token needs at least two symbols to be tested.")
    tokens = docs.select(
        inline_outer(
            let(sanitize_text(), lambda text: _score_candidate_tokens(text, min_length))
        )
    )
    distinct_tokens = (
        tokens.dropna(subset="stratum")
        .select("stratum", "length_class", "surprise", "print")
        .distinct()
    )
    histogram = distinct_tokens.groupBy("stratum", "length_class", "surprise").count()

    window = Window.partitionBy("stratum")
    rank_fraction = F.sum("count").over(window.orderBy(desc("surprise"))) / F.sum(
        "count"
    ).over(window)
    alpha = fdr * least(lit(1.0), F.pow(2, 4 - col("length_class")))
    tested_bins = histogram.withColumn(
        "holds", F.pow(10, -col("surprise") / _BINS_PER_DECADE) <= alpha * rank_fraction
    )
    return dict(
        tested_bins.filter("holds").groupBy("stratum").agg(F.min("surprise")).collect()
    )


def _make_span(start: Column, kind: str, end: Column) -> Column:
    kind_index = lit(KINDS.index(kind))
    return struct(
        start.cast("int").alias("start"),
        kind_index.alias("kind"),
        end.cast("int").alias("end"),
    )


def _find_pattern_spans(text: Column, kind: str, whole_matches: bool) -> Column:
    pattern, group, min_length = PATTERNS[kind]
    matches = F.filter(
        find_spans(text, pattern, group, whole_matches),
        lambda span: length(span["value"]) >= min_length,
    )
    return transform(matches, lambda span: _make_span(span["start"], kind, span["end"]))


def _find_random_token_spans(random_tokens: Column, pattern_spans: Column) -> Column:
    def pack_offsets(spans: Column) -> Column:
        return transform(
            spans, lambda span: shiftleft(span["start"].cast("long"), 32) + span["end"]
        )

    unmatched_offsets = array_except(
        pack_offsets(random_tokens), pack_offsets(pattern_spans)
    )
    return transform(
        unmatched_offsets,
        lambda packed: _make_span(shiftright(packed, 32), RANDOM, packed % 2**32),
    )


def _score_candidate_tokens(text: Column, min_length: int) -> Column:
    """Return tokens that could be encoded bytes, each with its stratum and `surprise` (binned -log10 p-value).

    A match containing `+/_-` is tested in full as base64, and each long alphanumeric run in it is also tested.
    Word-like and numeric tokens get separate strata so that words do not skew the other thresholds.
    """
    base64_pattern, alnum_pattern = (
        f"[{symbols}]{{{min_length},}}" for symbols in ("A-Za-z0-9+/_-", "A-Za-z0-9")
    )
    candidates = concat(
        F.filter(
            find_spans(text, base64_pattern), lambda span: span["value"].rlike("[+/_-]")
        ),
        find_spans(text, alnum_pattern),
    )

    def infer_token_encoding(value: Column) -> Column:
        plain_encoding = when(
            value.rlike(_WORD_OR_NUMBER), infer_encoding(lower(value), PLAIN_ENCODINGS)
        )
        return plain_encoding.otherwise(infer_encoding(value))

    def score_token(span: Column, encoding: Column) -> Column:
        length_class = length(F.bin(span["end"] - span["start"])) - 1
        normalized = when(
            encoding["name"] == "letters", lower(span["value"])
        ).otherwise(span["value"])
        p_value = greatest(
            let(normalized, lambda value: randomness_p_value(value, encoding)),
            lit(_LEAST_P),
        )
        token = struct(
            span["start"].alias("start"),
            span["end"].alias("end"),
            xxhash64(span["value"]).alias("print"),
            length_class.alias("length_class"),
            concat_ws(":", encoding["name"], length_class).alias("stratum"),
            floor(-log10(p_value) * _BINS_PER_DECADE).alias("surprise"),
        )
        return when(encoding.isNotNull(), token)

    tokens = transform(
        candidates,
        lambda span: let(
            infer_token_encoding(span["value"]),
            lambda encoding: score_token(span, encoding),
        ),
    )
    return when(text.rlike(base64_pattern), array_compact(tokens)).otherwise(array())
