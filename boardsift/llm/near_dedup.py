"""Detect near-duplicate documents by the Jaccard similarity of their word shingles.

1. Compute a shingle set digest and a SuperMinHash signature for each text in a single pass.
2. Deduplicate identical shingle sets into one node, regardless of the number of copies.
3. Cluster nodes that share an LSH band and match in enough signature slots. Signatures are shuffled, not texts.
4. Fetch texts only for candidate clusters, verify matches on the full shingle sets, and group them.

Oversized buckets and candidate clusters that do not form a single component are pruned of texts that only
share boilerplate (see `crowds`).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    substring,
    xxhash64,
)

from boardsift.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    gives_memory_back,
    iter_text_chunks,
    iter_chunk_bounds,
)
from boardsift.llm.components import relabel
from boardsift.llm.crowds import split_oversized_groups
from boardsift.llm.frames import prepare_text_for_udf, unique_column_name, with_row_key
from boardsift.llm.linking import link_members, link_unmatched_members, link_to_leaders
from boardsift.llm.superminhash import build_shingle_sets, compute_signatures
from boardsift.operators.joins import broadcast_if_small, look_up
from boardsift.session import materialize, measured_broadcasts, stage

_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least
    `min_percent`. A pair with similarity s shares no band with probability about
    `(1 - s ** band_rows) ** bands`: by default 5e-6 at 0.8 and 6e-9 at 0.85. Reduce `band_rows` when
    lowering `min_percent`. A task compares two blocks at a time, each of about `block_rows` texts or
    `block_bytes` bytes; these two settings do not affect the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    band_rows: int = 6
    block_rows: int = 128
    block_bytes: int = 4 << 20

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.band_rows, self.block_rows) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                f"Counts must be positive and min_percent at most 100: {self}"
            )

    @property
    def slots(self) -> int:
        """The signature length. Each slot stores one byte of its hash value."""
        return self.bands * self.band_rows

    @property
    def min_agreement(self) -> int:
        """The minimum number of matching slots, chosen for a false negative probability below 1e-7."""
        slots = self.slots
        threshold = self.min_percent / 100
        binomial_pmf = (
            math.comb(slots, k) * threshold**k * (1 - threshold) ** (slots - k)
            for k in range(slots)
        )
        return sum(cdf < 1e-7 for cdf in accumulate(binomial_pmf))

    def by_signature(self, batch: pa.RecordBatch):
        """Return a vectorised predicate that flags row pairs as candidates based on their signatures."""
        signatures = get_bytes_and_offsets(batch["signature"])[0].reshape(
            -1, self.slots
        )
        min_matches = self.min_agreement
        return (
            lambda left, right: np.count_nonzero(
                signatures[left] == signatures[right], axis=1
            )
            >= min_matches
        )

    def by_full_sets(self, batch: pa.RecordBatch):
        """Return a vectorised predicate that verifies candidate row pairs by exact Jaccard similarity."""
        is_candidate, shingle_sets = self.by_signature(batch), []
        for texts in iter_text_chunks([batch["text"]], _CHUNK_BYTES):
            shingles, offsets = build_shingle_sets(texts, self.shingle_words)
            shingle_sets += np.split(shingles, offsets[1:-1])

        def meets_threshold(left_set: np.ndarray, right_set: np.ndarray) -> bool:
            merged = np.sort(np.concatenate([left_set, right_set]), kind="stable")
            intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
            return 100 * intersection_size >= self.min_percent * (
                len(merged) - intersection_size
            )

        def verify_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_match = is_candidate(left, right)
            for pair in np.flatnonzero(is_match):
                is_match[pair] = meets_threshold(
                    shingle_sets[left[pair]], shingle_sets[right[pair]]
                )
            return is_match

        return verify_pairs


def group_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Group near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    `component_id` is the smallest id in the row's connected component, and `kept` flags the single row
    retained for that id. A null text or one with no words has an empty shingle set and matches nothing.
    Rows with the same id are separate documents, and a group still keeps only one. Null ids sort last,
    so a group with only null ids has a null `component_id`. Other columns are ignored.
    """
    return _assign_duplicate_groups(
        with_row_key(docs.select("doc_id", "text"), "key"), config
    ).drop("key")


def drop_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return the rows of `docs` that `group_near_duplicates` marks as `kept`, preserving all columns."""
    key_col = unique_column_name(docs, "key")
    keyed_docs = with_row_key(docs, key_col)
    grouped = _assign_duplicate_groups(
        keyed_docs.select(col(key_col).alias("key"), "text"), config
    )
    duplicate_keys = grouped.filter(~col("kept")).select(col("key").alias(key_col))
    return keyed_docs.join(
        broadcast_if_small(duplicate_keys), key_col, "left_anti"
    ).drop(key_col)


def _compute_sketch(text: Column, config: NearDuplicateConfig) -> Column:
    @arrow_udf("n_shingles BIGINT, digest BINARY, signature BINARY")
    @gives_memory_back
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches, _CHUNK_BYTES):
            shingles, offsets = build_shingle_sets(texts, config.shingle_words)
            digests = [
                xxhash.xxh3_128_digest(shingle_set.tobytes())
                for shingle_set in np.split(shingles, offsets[1:-1])
            ]
            signatures = compute_signatures(shingles, offsets, config.slots).astype(
                np.uint8
            )
            packed = to_binary_array(
                signatures.ravel(), np.arange(len(offsets)) * config.slots
            )
            columns = [
                pa.array(np.diff(offsets)),
                pa.array(digests, pa.binary()),
                packed,
            ]
            yield pa.StructArray.from_arrays(
                columns, ["n_shingles", "digest", "signature"]
            )

    return sketch(text)


def _assign_duplicate_groups(
    keyed_docs: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    texts = keyed_docs.select("key", prepare_text_for_udf(keyed_docs).alias("text"))
    sketched = texts.select(
        "key",
        octet_length("text").alias("bytes"),
        _compute_sketch(col("text"), config).alias("sketch"),
    )
    sketches = stage(
        sketched.select(
            "key", "bytes", "sketch.*", monotonically_increasing_id().alias("node")
        )
    )

    representative = F.min(
        struct("node", "key", "bytes", "n_shingles", "signature")
    ).alias("copy")
    nodes = stage(
        sketches.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(representative)
        .select("digest", "copy.*")
    )
    digest_nodes = nodes.select("digest", col("node").alias("first_node"))
    initial_label = coalesce("first_node", "node").alias("component")
    with measured_broadcasts(keyed_docs.sparkSession):
        labels = _verify_candidate_clusters(
            _find_candidate_clusters(nodes, texts, config), nodes, texts, config
        )
        labelled = materialize(
            relabel(
                sketches.join(digest_nodes, "digest", "left").select(
                    "key", "n_shingles", initial_label
                ),
                labels,
            )
        )

    min_key = F.min(struct(col("key.doc_id").isNull().alias("lacks_id"), "key"))["key"]
    return look_up(
        labelled,
        labelled.groupBy("component").agg(min_key.alias("first")),
        ["component"],
    ).select(
        "key",
        "key.doc_id",
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        (col("key") == col("first")).alias("kept"),
    )


def _shingles(texts: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Explode each node's `text` into one (`node`, `element`) row per shingle."""

    @gives_memory_back
    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in iter_chunk_bounds(batch["text"], _CHUNK_BYTES):
                shingles, offsets = build_shingle_sets(
                    batch["text"][start:stop], config.shingle_words
                )
                node_ids = np.repeat(
                    batch["node"][start:stop].to_numpy(), np.diff(offsets)
                )
                yield pa.record_batch(
                    {"node": node_ids, "element": shingles.view(np.int64)}
                )

    return texts.select("node", "text").mapInArrow(
        explode_shingles, "node BIGINT, element BIGINT"
    )


def _split_oversized_buckets(
    members: DataFrame, nodes: DataFrame, texts: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    def get_shingles(node_ids: DataFrame) -> DataFrame:
        keys = nodes.join(node_ids, "node", "left_semi").select("node", "key")
        return _shingles(texts.join(broadcast_if_small(keys), "key"), config)

    set_sizes = nodes.select("node", col("n_shingles").alias("n_elements"))
    return split_oversized_groups(
        members, set_sizes, get_shingles, config.min_percent, config.block_rows
    )


def _find_candidate_clusters(
    nodes: DataFrame, texts: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    load = lit(1 / config.block_rows)

    def with_signatures(df: DataFrame) -> DataFrame:
        return look_up(df, nodes.select("node", "signature"), ["node"])

    def split_buckets(members: DataFrame) -> DataFrame:
        return _split_oversized_buckets(members, nodes, texts, config).withColumn(
            "load", load
        )

    bands = nodes.select(
        "node", "signature", explode(lit(list(range(config.bands)))).alias("band")
    )
    band_values = substring(
        "signature", col("band") * config.band_rows + 1, lit(config.band_rows)
    )
    buckets = bands.select(xxhash64("band", band_values).alias("group"), "node")
    components, unresolved = link_to_leaders(
        buckets, with_signatures, config.by_signature
    )
    return link_unmatched_members(
        unresolved.withColumn("load", load),
        components,
        with_signatures,
        config.by_signature,
        split_buckets,
    )


def _verify_candidate_clusters(
    clusters: DataFrame, nodes: DataFrame, texts: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    candidates = stage(
        nodes.join(clusters, "node").select(
            "node", "component", "key", "bytes", "signature"
        )
    )
    load = least(
        lit(1.0),
        greatest(lit(1 / config.block_rows), col("bytes") / config.block_bytes),
    )

    def with_texts(df: DataFrame) -> DataFrame:
        keyed_df = df.join(candidates.select("node", "key", "signature"), "node")
        candidate_texts = texts.join(
            broadcast_if_small(keyed_df.select("key").distinct()), "key", "left_semi"
        )
        return keyed_df.join(candidate_texts, "key").drop("key")

    def with_loads(members: DataFrame) -> DataFrame:
        return members.join(candidates.select("node", load.alias("load")), "node")

    cluster_members = candidates.select(
        col("component").alias("group"), "node", load.alias("load")
    )
    return link_members(
        cluster_members,
        with_texts,
        config.by_full_sets,
        lambda df: with_loads(_split_oversized_buckets(df, nodes, texts, config)),
    )
