"""Detect near-duplicate reposts that exact matching misses because a few words changed.

Postings with the same company and description are deduplicated into one *text*. MinHash LSH assigns a
company's similar texts to shared buckets. Each text needs only one original, so buckets are not compared
pairwise: a text is compared with the earliest in its bucket, and only unmatched texts move on to later ones.
Parity sketches prune most pairs during the join, before rows are emitted, with no false negatives.
Texts built from one template can skew buckets without being similar, so after the first pass oversized
buckets are rebuilt from the words outside the company's template. Buckets are never truncated, and every
reported similarity is the exact Jaccard similarity of the word sets.
"""

from collections.abc import Callable
from functools import reduce
from itertools import chain, repeat

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    log,
    row_number,
    struct,
    when,
    xxhash64,
)

from boardsift.functions.sets import (
    jaccard,
    jaccard_upper_bound,
    minhash_bands,
    parity_sketch,
)
from boardsift.functions.text import digest, tokenize_words
from boardsift.operators.history import get_latest_postings_with_first_date
from boardsift.operators.joins import broadcast_if_small, look_up
from boardsift.operators.ordering import keep_first, top_n_per_group
from boardsift.session import materialize, measured_broadcasts, stage

MIN_SIMILARITY = 0.8
# Two texts share a bucket with probability 99.7% at similarity 0.8, and 0.2% at similarity 0.3.
BANDS, BAND_ROWS = 32, 8
# Candidates tried per bucket in each pass. The last value repeats until all texts are resolved.
# Spark only applies a per-group limit before the shuffle for limits of up to 1,000 rows.
TRIES = (1, 999)
# Up to this bucket size, comparing sketches is cheaper than rebucketing.
CROWD_ROWS = 4096
# Expected matching non-template bands for a pair at the threshold, so 99% of such pairs share at least one.
EXPECTED_BANDS = 4.6
# Rows per non-template band are chosen so that this many bands are enough to reach `EXPECTED_BANDS`.
NON_TEMPLATE_BANDS = 64
_CLASS_WIDTH = 1.25


def reworded_reposts(records: DataFrame) -> DataFrame:
    """Return postings whose description is similar, but not identical, to an earlier one from the same company."""
    with measured_broadcasts(records.sparkSession):
        postings = stage(
            get_latest_postings_with_first_date(records)
            .filter(
                col("company").isNotNull() & col("descriptions").rlike(r"[\p{L}\p{Nd}]")
            )
            .select(
                struct("first_date", "job_id").alias("posting"),
                digest("company", "descriptions").alias("text_key"),
                "company",
                "descriptions",
            )
        )
        # A text is identified by its first posting. An original only counts if it precedes the text's last posting.
        texts = stage(
            postings.groupBy("text_key", "company", "descriptions")
            .agg(F.min("posting").alias("text"), F.max("posting").alias("before"))
            .withColumn(
                "words", explode(array(array_distinct(tokenize_words("descriptions"))))
            )
            .withColumns(
                {
                    "bands": minhash_bands("words", BANDS, BAND_ROWS),
                    "sketch": parity_sketch("words"),
                }
            )
            .drop("descriptions")
        )

        originals = _find_originals(texts).join(
            texts.select("text", "text_key"), "text"
        )
        return materialize(
            look_up(postings, originals, ["text_key"])
            .filter(col("original") < col("posting"))
            .select(
                "posting.job_id",
                col("original.job_id").alias("original_id"),
                "similarity",
            )
        )


def _find_originals(texts: DataFrame) -> DataFrame:
    """Find a similar, earlier `original` for each text, falling back to the earliest similar text.

    In each of its buckets, a text is both a query (in `seekers`) and a candidate original (in `offers`).
    """
    bands = texts.withColumn("band", explode("bands"))
    members = bands.select(
        xxhash64("company", "band").alias("bucket"), "text", "before"
    )
    shared_buckets = members.groupBy("bucket").count().filter(col("count") > 1)
    seekers = stage(look_up(members, shared_buckets, ["bucket"], "left_semi"))
    offers = seekers.drop("before")

    matches = []
    for pass_no, batch_size in enumerate(chain(TRIES, repeat(TRIES[-1]))):
        if split_fn := {
            1: _rebucket_by_non_template_words,
            2: _split_by_rare_words,
        }.get(pass_no):
            seekers, offers = _split_oversized_buckets(split_fn, seekers, offers, texts)
        top_offers = stage(
            top_n_per_group(offers, ["bucket"], ["text"], batch_size + 1, "place")
        )
        matches.append(
            _find_earliest_match(
                _generate_candidate_pairs(
                    seekers, top_offers.filter(col("place") <= batch_size), texts
                ),
                texts,
            )
        )

        resolved = matches[-1].filter(col("original") < col("text"))
        next_offers = top_offers.filter(col("place") > batch_size).select(
            "bucket", col("text").alias("next")
        )
        eligible = look_up(seekers, next_offers, ["bucket"]).filter(
            col("next") < col("before")
        )
        pending = stage(eligible.join(resolved, "text", "left_anti"))
        if pending.isEmpty():
            break
        active_offers = look_up(
            offers, pending.select("bucket", "next").distinct(), ["bucket"]
        )
        offers = stage(active_offers.filter(col("text") >= col("next")).drop("next"))
        seekers = pending.drop("next")
    return keep_first(reduce(DataFrame.union, matches), ["text"], ["original"])


def _generate_candidate_pairs(
    seekers: DataFrame, offers: DataFrame, texts: DataFrame
) -> DataFrame:
    """Join seekers to offers by bucket, returning (`text`, `original`) pairs that pass the date and sketch filters."""
    sketches = texts.select("text", "sketch")
    offer_sketches = (
        offers.join(sketches, "text")
        .select("bucket", "text", "sketch")
        .toDF("bucket", "original", "offered")
    )
    return (
        look_up(seekers.join(sketches, "text"), offer_sketches, ["bucket"])
        .filter(jaccard_upper_bound(col("sketch"), col("offered")) >= MIN_SIMILARITY)
        .filter((col("original") != col("text")) & (col("original") < col("before")))
        .select("text", "before", "original")
    )


def _find_earliest_match(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the same result as `_compare`, checking a text's later candidates only if its earliest does not match."""
    earliest = materialize(keep_first(candidates, ["text"], ["original"]))
    matched = _compare(earliest, texts)
    unmatched = materialize(earliest.join(matched, "text", "left_anti").select("text"))
    if unmatched.isEmpty():
        return matched
    return matched.union(
        _compare(
            candidates.join(broadcast_if_small(unmatched), "text", "left_semi"), texts
        )
    )


def _split_oversized_buckets(
    split_fn: Callable, seekers: DataFrame, offers: DataFrame, texts: DataFrame
) -> list[DataFrame]:
    """Apply `split_fn` to buckets with more than `CROWD_ROWS` offers, leaving the others unchanged."""
    oversized = materialize(
        offers.groupBy("bucket").count().filter(col("count") > CROWD_ROWS)
    )
    if oversized.isEmpty():
        return [seekers, offers]
    split_sides = split_fn(
        *(
            look_up(members, oversized, ["bucket"], "left_semi")
            for members in (seekers, offers)
        ),
        texts,
    )
    return [
        stage(
            look_up(members, oversized, ["bucket"], "left_anti").unionByName(rebucketed)
        )
        for members, rebucketed in zip((seekers, offers), split_sides)
    ]


def _extract_non_template_words(texts: DataFrame) -> DataFrame:
    """Return each text's non-template words (`own`) and its template word count (`template`).

    A template word appears in more than half of the company's `texts`.
    """
    tokens = texts.select("company", "text", explode("words").alias("word"))
    text_counts = texts.groupBy("company").agg(count("*").alias("crowd"))
    doc_frequencies = look_up(
        tokens.groupBy("company", "word").count(), text_counts, ["company"]
    )
    is_non_template = 2 * col("count") <= col("crowd")
    return (
        look_up(tokens, doc_frequencies, ["company", "word"])
        .groupBy("company", "text")
        .agg(
            collect_list(when(is_non_template, col("word"))).alias("own"),
            count_if(~is_non_template).alias("template"),
        )
        .withColumn("size_class", floor(log(_CLASS_WIDTH, F.size("own") + 1)))
    )


def _filter_bucketed_texts(
    texts: DataFrame, seekers: DataFrame, offers: DataFrame
) -> DataFrame:
    return texts.join(
        seekers.select("text").union(offers.select("text")).distinct(),
        "text",
        "left_semi",
    )


def _rebucket_by_non_template_words(
    seekers: DataFrame, offers: DataFrame, texts: DataFrame
) -> list[DataFrame]:
    """Assign new buckets using MinHash bands of the words outside the company's template.

    If two similar texts share at most t template words and the union of their other words has size u, those
    words have a Jaccard similarity of at least `MIN_SIMILARITY - (1 - MIN_SIMILARITY) * t / u`. Band parameters
    are tuned to this lower bound for each pair of size classes close enough to contain similar texts.
    """
    text_words = stage(
        _extract_non_template_words(_filter_bucketed_texts(texts, seekers, offers))
    )
    size_classes = text_words.groupBy("company", "size_class").agg(
        struct(
            "size_class",
            F.min(F.size("own")).alias("own"),
            F.max("template").alias("template"),
        ).alias("class")
    )
    sides = [
        size_classes.select("company", col("class").alias(side))
        for side in ("seeker", "offer")
    ]
    slack = (1 - MIN_SIMILARITY) * least("seeker.template", "offer.template")
    seeker_size = col("seeker.own")
    offer_size = col("offer.own")
    union_size = greatest(
        seeker_size,
        offer_size,
        (seeker_size + offer_size + slack) / (1 + MIN_SIMILARITY),
    )
    lower_bound = greatest(MIN_SIMILARITY - slack / union_size, lit(1e-9))
    band_params = materialize(
        sides[0]
        .join(sides[1], "company")
        .filter(
            _CLASS_WIDTH * (least(seeker_size, offer_size) + 1) + slack
            >= MIN_SIMILARITY * greatest(seeker_size, offer_size)
        )
        .withColumn(
            "rows",
            floor(log(lit(EXPECTED_BANDS / NON_TEMPLATE_BANDS)) / log(lower_bound)),
        )
        .withColumn(
            "bands",
            when(
                col("rows") > 0, ceil(EXPECTED_BANDS / F.pow(lower_bound, "rows"))
            ).otherwise(1),
        )
    )

    def assign_buckets(members: DataFrame, side: str) -> DataFrame:
        side_params = band_params.withColumn("size_class", col(side)["size_class"])
        with_params = (
            members.drop("bucket")
            .distinct()
            .join(text_words, "text")
            .join(side_params, ["company", "size_class"])
        )
        banded = with_params.withColumn(
            "band", explode_outer(minhash_bands("own", col("bands"), col("rows")))
        )
        bucket = xxhash64("company", "seeker", "offer", "band")
        return banded.withColumn("bucket", bucket).select(members.columns)

    return [assign_buckets(seekers, "seeker"), assign_buckets(offers, "offer")]


def _split_by_rare_words(
    seekers: DataFrame, offers: DataFrame, texts: DataFrame
) -> list[DataFrame]:
    """Split buckets that are still oversized, as happens with very long templates, without losing matches.

    With words sorted by ascending frequency, two similar texts share a word within roughly the first
    fifth of the longer text and the first ninth of the shorter (prefix filtering; see Xiao et al.,
    "Efficient similarity joins for near duplicate detection", 2008).
    """
    bucketed_texts = _filter_bucketed_texts(texts, seekers, offers)
    tokens = bucketed_texts.select(
        "text", "company", F.size("words").alias("size"), explode("words").alias("word")
    )
    n_rarer = row_number().over(Window.partitionBy("text").orderBy("count", "word")) - 1
    size = col("size")
    suffix_size = col("size") - col("n_rarer")
    rare_words = materialize(
        look_up(tokens, tokens.groupBy("company", "word").count(), ["company", "word"])
        .withColumn("n_rarer", n_rarer)
        .filter((col("count") > 1) & (suffix_size / size >= MIN_SIMILARITY))
        .select(
            "text",
            "word",
            (suffix_size / (size + col("n_rarer")) >= MIN_SIMILARITY).alias(
                "fits_shorter"
            ),
        )
        .withColumn("longer", explode(lit(["seeker", "offer"])))
    )
    return [
        members.join(
            rare_words.filter((col("longer") == side) | col("fits_shorter")), "text"
        )
        .withColumn("bucket", xxhash64("bucket", "word", "longer"))
        .select(members.columns)
        for side, members in (("seeker", seekers), ("offer", offers))
    ]


def _compare(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each text's earliest candidate `original` with a Jaccard similarity of at least `MIN_SIMILARITY`."""
    pairs = materialize(candidates.select("text", "original").distinct())
    text_ids = broadcast_if_small(
        pairs.select(explode(array("text", "original")).alias("text")).distinct()
    )
    text_words = texts.select("text", "company", "words").join(
        text_ids, "text", "left_semi"
    )
    matches = (
        look_up(
            pairs.join(text_words, "text"),
            text_words.toDF("original", "company", "original_words"),
            ["original", "company"],
        )
        .select(
            "text", "original", jaccard("words", "original_words").alias("similarity")
        )
        .filter(col("similarity") >= MIN_SIMILARITY)
    )
    return materialize(keep_first(matches, ["text"], ["original"]))
