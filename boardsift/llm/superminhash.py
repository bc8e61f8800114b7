"""Compute shingle sets and SuperMinHash signatures (Ertl, 2017) for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from boardsift.llm.batches import (
    GOLDEN_GAMMA,
    to_python_list,
    mix64,
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    split_words,
)

_ELEMENTS_AT_ONCE = 32_768
_UNFILLED = np.iinfo(np.uint64).max


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct `width`-word shingles as sorted 64-bit hashes, along with per-text offsets.

    Only ASCII letters are lowercased. A text shorter than `width` words yields one shingle, or none if it has no words.
    """
    words, word_offsets = split_words(pc.ascii_lower(texts))
    dict_encoded = words.dictionary_encode()
    distinct_words = to_python_list(dict_encoded.dictionary.cast(pa.binary()))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )

    # Zero-pad between texts so that shingles never cross a text boundary.
    word_counts = np.diff(word_offsets)
    padded_offsets = sizes_to_offsets(word_counts + width - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = word_hashes[
        dict_encoded.indices.to_numpy()
    ]
    shingle_counts = np.minimum(word_counts, np.maximum(word_counts - width + 1, 1))
    shingle_starts = concat_ranges(padded_offsets[:-1], shingle_counts)
    offsets = sizes_to_offsets(shingle_counts)
    shingles = padded[shingle_starts]
    for i in range(1, width):
        shingles = mix64(shingles) + padded[shingle_starts + i]

    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:stop].sort()
    is_first_occurrence = np.ones(len(shingles), bool)
    is_first_occurrence[1:] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets[:-1][shingle_counts > 0]] = True
    return shingles[is_first_occurrence], sizes_to_offsets(is_first_occurrence)[offsets]


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, n_slots: int
) -> np.ndarray:
    """Compute a signature of `n_slots` 32.32 fixed-point values for each set.

    Two signatures match in a slot with probability equal to the Jaccard index of their sets.
    Each element draws its own permutation of the slots and generates the candidate value `rank + fraction`
    for the slot at each rank; each slot keeps its minimum. Because an element cannot rank first in two
    slots, the estimate has lower variance than one based on independent MinHash values.
    """
    signatures = np.full((len(offsets) - 1, n_slots), _UNFILLED, np.uint64)
    set_ids = offsets_to_parent_indices(offsets)
    permutations = np.empty(
        (min(len(elements), _ELEMENTS_AT_ONCE), n_slots),
        np.min_scalar_type(n_slots - 1),
    )
    for start in range(0, len(elements), _ELEMENTS_AT_ONCE):
        chunk = slice(start, start + _ELEMENTS_AT_ONCE)
        first, last = set_ids[chunk][[0, -1]]
        permutations[:] = np.arange(n_slots, dtype=permutations.dtype)
        _update_slot_minima(
            signatures[first : last + 1],
            elements[chunk],
            set_ids[chunk] - first,
            permutations.ravel(),
        )
    return signatures


def _update_slot_minima(
    signatures: np.ndarray,
    elements: np.ndarray,
    set_ids: np.ndarray,
    permutations: np.ndarray,
) -> None:
    """Advance each element's Fisher-Yates shuffle one rank at a time, until no slot minimum can decrease."""
    n_slots = signatures.shape[1]
    row_offsets = np.arange(len(elements)) * n_slots
    active_sets = np.arange(len(signatures))[np.bincount(set_ids) > 0]
    for rank in range(n_slots):
        draws = mix64(elements + np.uint64((rank + 1) * GOLDEN_GAMMA % 2**64))
        swap_indices = (
            row_offsets + rank + ((draws >> 32) * (n_slots - rank) >> 32).view(np.int64)
        )
        slots = permutations[swap_indices]
        permutations[swap_indices] = permutations[row_offsets + rank]
        np.minimum.at(
            signatures.ravel(),
            set_ids * n_slots + slots,
            draws & 0xFFFFFFFF | rank << 32,
        )

        can_improve = signatures[active_sets].max(axis=1) >> 32 > rank
        if not can_improve.any():
            return
        if not can_improve.all():
            active_sets = active_sets[can_improve]
            is_active = np.bincount(active_sets, minlength=len(signatures)).astype(
                bool
            )[set_ids]
            elements = elements[is_active]
            set_ids = set_ids[is_active]
            row_offsets = row_offsets[is_active]
