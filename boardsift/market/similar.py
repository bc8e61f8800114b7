"""Find each posting's nearest neighbors at other companies by required skills.

Among the skill sets that overlap a posting's skills in a given subset, the smallest are the most similar to it.
Each subset is therefore indexed with a shortlist of its smallest supersets, and a posting's top matches are
found in the shortlists of its subsets.

A set is indexed by each individual skill and by all subsets of a few sketches. A sketch is the set's first
`SKETCH_SIZE` skills in a random order shared by all sets. Similar sets have similar sketches, and a small set
equals its sketch.

This is exact for pairs of small sets. For pairs involving a larger set, the matches found so far give a lower
bound on similarity, and a join with lossless filters finds every set above it. The result is exact at any size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    bit_count,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    get,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from boardsift.functions.sets import jaccard
from boardsift.functions.terms import with_matched_terms
from boardsift.market.demand import filter_skill_terms
from boardsift.operators.history import latest_postings
from boardsift.operators.joins import look_up
from boardsift.operators.ordering import top_n_per_group
from boardsift.session import materialize

SKETCH_SIZE, SKETCHES = 7, 3
_TILE_SETS, _BITMAP_WORDS = 256, 4


def similar_postings(
    records: DataFrame, watch_terms: DataFrame, top_k: int = 5
) -> DataFrame:
    """Return each posting's `top_k` matches from other companies, ranked by Jaccard similarity of skills.

    Ties at the cutoff are broken arbitrarily but deterministically.
    """
    with_terms = with_matched_terms(
        latest_postings(records).dropna(subset="company"),
        "descriptions",
        filter_skill_terms(watch_terms),
    )
    skills = transform("terms", lambda term: xxhash64(term))
    postings = materialize(
        with_terms.select("job_id", "company", skills.alias("skills"))
    ).filter(size("skills") > 0)

    # Postings with the same skill set are interchangeable. A company owns a set if it has all of the set's postings.
    members = postings.select(
        "skills",
        col("company").alias("owner"),
        struct("job_id", "company").alias("other"),
    )
    companies = array_distinct("others.company")
    owner = when(size(companies) == 1, xxhash64(companies)).otherwise(
        xxhash64("skills")
    )
    skill_sets = materialize(
        _build_shortlists(members, "skills", ["other"], top_k).withColumns(
            {"set_no": xxhash64("skills"), "owner": owner}
        )
    )

    initial_pairs = materialize(_generate_candidate_pairs(skill_sets, top_k))
    kth_similarity = coalesce(get("partners", top_k - 1)["similarity"], lit(0.0))
    bounds = (
        _add_top_matches(postings, skill_sets, initial_pairs, top_k)
        .groupBy("set_no")
        .agg(F.min(kth_similarity).alias("bound"))
    )
    candidates = initial_pairs.union(
        _find_candidates_above_bound(skill_sets, bounds)
    ).distinct()
    return (
        _add_top_matches(postings, skill_sets, candidates, top_k)
        .select("job_id", posexplode("partners").alias("at", "other"))
        .withColumns({"match_no": col("at") + 1, "other_id": col("other.job_id")})
        .select("job_id", "match_no", "other_id", "other.similarity")
    )


def _add_top_matches(
    postings: DataFrame, skill_sets: DataFrame, candidates: DataFrame, top_k: int
) -> DataFrame:
    """Add a `partners` column with each posting's top matches among the postings of its candidate sets."""
    nearest_sets = _build_shortlists(
        candidates, "set_no", [desc("other.similarity"), "other"], top_k
    )
    nearest_postings = (
        nearest_sets.select("set_no", inline("others"))
        .join(skill_sets.select(col("set_no").alias("other_no"), "others"), "other_no")
        .select("set_no", "similarity", inline("others"))
        .select(
            "set_no",
            col("company").alias("owner"),
            struct("job_id", "company", "similarity").alias("other"),
        )
    )
    shortlists = _build_shortlists(
        nearest_postings, "set_no", [desc("other.similarity"), "other"], top_k
    )

    matches = F.filter("others", lambda other: other["company"] != col("company"))
    joined = look_up(
        postings.withColumn("set_no", xxhash64("skills")), shortlists, ["set_no"]
    )
    return joined.withColumn("partners", F.slice(matches, 1, top_k))


def _generate_candidate_pairs(skill_sets: DataFrame, top_k: int) -> DataFrame:
    """Pair each set with the sets shortlisted for its subsets, adding each candidate's owner and similarity."""
    subset_index = skill_sets.select(
        explode(_subset_keys(col("skills"))).alias("subset"),
        col("set_no").alias("other"),
        "owner",
        size("skills").alias("size"),
    )
    shortlists = _build_shortlists(
        subset_index, "subset", ["size", "other"], top_k
    ).filter(size("others") > 1)
    id_pairs = (
        look_up(subset_index, shortlists, ["subset"])
        .select("other", explode("others"))
        .toDF("set_no", "other_no")
    )
    left_sets = skill_sets.select("set_no", "skills")
    right_sets = skill_sets.select(
        col("set_no").alias("other_no"), col("skills").alias("other_skills"), "owner"
    )
    pairs = (
        id_pairs.union(skill_sets.select("set_no", "set_no"))
        .distinct()
        .join(left_sets, "set_no")
        .join(right_sets, "other_no")
    )
    similarity = jaccard("skills", "other_skills").alias("similarity")
    return pairs.select(
        "set_no", "owner", struct("other_no", similarity).alias("other")
    )


def _find_candidates_above_bound(skill_sets: DataFrame, bounds: DataFrame) -> DataFrame:
    """For each set, find all sets with similarity above its `bound`, skipping pairs where both fit in a sketch.

    The overlap of two sets is at most the shorter of their suffixes from the first shared skill, so each set
    probes the inverted index only with its rarest skills (prefix filtering). Each skill's index entries are
    salted into tiles to spread the work across tasks.
    """
    entries = materialize(_explode_skills_by_rarity(skill_sets))
    tile_counts = entries.groupBy("skill", "large").agg(
        ceil(count("*") / _TILE_SETS).alias("tiles")
    )
    skill_index = look_up(entries, tile_counts, ["skill", "large"]).select(
        "skill",
        "large",
        pmod("set_no", "tiles").alias("tile"),
        struct(*entries.columns).alias("held"),
    )
    prefixes = entries.join(bounds, "set_no").filter(
        col("left") / col("size") > col("bound")
    )
    probes = (
        look_up(
            prefixes.withColumnRenamed("large", "seeks_all"), tile_counts, ["skill"]
        )
        .filter(col("seeks_all") | col("large"))
        .withColumn("tile", explode(sequence(lit(0), col("tiles") - 1)))
    )

    # The inputs are small relative to the cost of the join, so AQE must not coalesce these partitions.
    join_keys = ["skill", "large", "tile"]
    num_partitions = int(
        skill_sets.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    pairs = probes.repartition(num_partitions, *join_keys).join(
        skill_index.repartition(num_partitions, *join_keys), join_keys
    )
    total_size = col("size") + col("held.size")
    hamming_distance = sum(
        bit_count(col(f"bits{n}").bitwiseXOR(col(f"held.bits{n}")))
        for n in range(_BITMAP_WORDS)
    )
    max_overlap = least(
        "left", "held.left", shiftright(total_size - hamming_distance, 1)
    )
    similarity = jaccard("skills", "held.skills")
    exceeds_bound = when(
        max_overlap / (total_size - max_overlap) > col("bound"),
        similarity > col("bound"),
    )
    candidate = struct(
        col("held.set_no").alias("other_no"), similarity.alias("similarity")
    )
    return pairs.filter(exceeds_bound).select(
        "set_no", "held.owner", candidate.alias("other")
    )


def _explode_skills_by_rarity(skill_sets: DataFrame) -> DataFrame:
    """Explode each set into one row per `skill`, rarest first, with its suffix length (`left`) and the set's bitmap.

    Skills may collide on a bit, so the Hamming distance between two bitmaps is a lower bound on the size
    of their sets' symmetric difference.
    """
    exploded = skill_sets.select("set_no", "owner", explode("skills").alias("skill"))
    with_counts = look_up(exploded, exploded.groupBy("skill").count(), ["skill"])
    word_index = pmod(shiftright("skill", 6), _BITMAP_WORDS)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod("skill", 64).cast("int")
    )
    sorted_sets = with_counts.groupBy("set_no", "owner").agg(
        sort_array(collect_list(struct("count", "skill")))["skill"].alias("skills"),
        count("*").alias("size"),
        *(
            bit_or(when(word_index == n, bit_mask).otherwise(0)).alias(f"bits{n}")
            for n in range(_BITMAP_WORDS)
        ),
    )
    entries = sorted_sets.select("*", posexplode("skills").alias("at", "skill"))
    return entries.withColumns(
        {"left": col("size") - col("at"), "large": col("size") > SKETCH_SIZE}
    ).drop("at")


def _build_shortlists(
    df: DataFrame, key: str, order_by: Sequence[Column | str], top_k: int
) -> DataFrame:
    """Collect a ranked `others` array per `key`, long enough to leave `top_k` after excluding any one `owner`.

    This requires `2 * top_k` entries, with at most `top_k` per owner.
    """
    top_per_owner = top_n_per_group(df, [key, "owner"], order_by, top_k, "place")
    shortlist = sort_array(collect_list(struct("place", "other")))["other"]
    return (
        top_n_per_group(top_per_owner, [key], order_by, 2 * top_k, "place")
        .groupBy(key)
        .agg(shortlist.alias("others"))
    )


def _subset_keys(skills: Column) -> Column:
    """Return keys for each individual skill and every non-empty subset of each sketch.

    A subset's key is the XOR of its skill hashes, so each additional skill doubles the list of keys.
    """

    def build_sketch(seed: int) -> Column:
        hashed = transform(
            skills,
            lambda skill: struct(xxhash64(lit(seed), skill), skill.alias("skill")),
        )
        return F.slice(sort_array(hashed)["skill"], 1, SKETCH_SIZE)

    def extend_subsets(keys: Column, skill: Column) -> Column:
        return concat(keys, transform(keys, lambda key: key.bitwiseXOR(skill)))

    empty_set_key = lit(0).cast("bigint")
    subsets = (
        aggregate(build_sketch(seed), array(empty_set_key), extend_subsets)
        for seed in range(SKETCHES)
    )
    return array_remove(array_distinct(concat(skills, *subsets)), empty_set_key)
