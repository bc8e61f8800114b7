"""Byte-pair merging with a priority queue backed by a hierarchical bitmap.

All pre-tokens in a batch form one linked list. Each merge rank has a bucket of list positions, and
find-first-set on the bitmap gives the lowest non-empty rank. Runtime is roughly linear in the input size,
so a one-megabyte pre-token costs no more than a megabyte of short ones.
"""

import base64
from collections import defaultdict
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from boardsift.llm.batches import (
    TOKEN_ID_DTYPE,
    to_binary_array,
    get_bytes_and_offsets,
    concat_sequences,
    sizes_to_offsets,
)

_SENTINEL = -1


class RankQueue:
    """A bucket queue of positions by rank. Each upper-level bit marks a non-zero 64-bit word in the level below."""

    def __init__(self, n_ranks: int):
        self._buckets: dict[int, list[np.ndarray]] = defaultdict(list)
        self._levels = [[0] * -(-n_ranks // 64)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * -(-len(self._levels[-1]) // 64))

    def __bool__(self) -> bool:
        return bool(self._levels[-1][0])

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, skipping negative ranks."""
        order = np.argsort(ranks)[np.count_nonzero(ranks < 0) :]
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=_SENTINEL)).tolist()
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            self._buckets[rank].append(positions[start:stop])
            for words in self._levels:
                rank, bit = divmod(rank, 64)
                if words[rank] >> bit & 1:
                    break
                words[rank] |= 1 << bit

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and its positions in ascending order."""
        rank = 0
        for words in reversed(self._levels):
            rank = 64 * rank + (words[rank] & -words[rank]).bit_length() - 1
        index = rank
        for words in self._levels:
            index, bit = divmod(index, 64)
            words[index] &= ~(1 << bit)
            if words[index]:
                break
        return rank, np.sort(np.concatenate(self._buckets.pop(rank)))


class Vocabulary:
    """A BPE vocabulary of byte strings indexed by merge rank. A token's rank is its id."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.size = max(ranks.values()) + 1
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(self.size)], pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split_at]] * self.size + ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        )
        self._pairs, self._pair_ranks = np.array(
            [*merges, (self.size**2, _SENTINEL)], np.int64
        ).T.copy()

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a `.tiktoken` file, which has one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, pre_tokens: pa.Array) -> pa.Array:
        """Encode each pre-token as packed ids. Pre-tokens already in the vocabulary skip merging."""
        pre_tokens = pre_tokens.cast(pa.binary())
        token_ids = (
            pc.index_in(pre_tokens, self._tokens).fill_null(_SENTINEL).to_numpy()
        )
        packed_ids = to_binary_array(
            token_ids.astype(TOKEN_ID_DTYPE), np.arange(len(token_ids) + 1)
        )
        needs_merge = pa.array(token_ids == _SENTINEL)
        return pc.replace_with_mask(
            packed_ids,
            needs_merge,
            self._merge(*get_bytes_and_offsets(pre_tokens.filter(needs_merge))),
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each sequence of packed ids to bytes."""
        data, offsets = get_bytes_and_offsets(packed_ids)
        tokens = self._tokens.take(data.view(TOKEN_ID_DTYPE))
        if tokens.null_count:
            raise IndexError("Some ids are not in the vocabulary.")
        return concat_sequences(tokens, offsets // TOKEN_ID_DTYPE.itemsize)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each id pair, or `_SENTINEL` if it has no merge or either id is missing."""
        pairs = np.where(
            right < 0, _SENTINEL, left.astype(np.int64) * self.size + right
        )
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], _SENTINEL
        ).astype(np.int32)

    def _merge(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Apply BPE merges within each pre-token, lowest rank first, breaking ties from left to right."""
        # Sentinel nodes surround each pre-token so that no pair crosses a boundary.
        ids = np.insert(self._byte_ids[data], offsets, _SENTINEL)
        boundaries = offsets + np.arange(len(offsets))
        positions = np.arange(len(ids), dtype=np.int32)
        prev_pos, next_pos = positions - 1, positions + 1
        merge_ranks = np.append(self._ranks(ids[:-1], ids[1:]), np.int32(_SENTINEL))
        queue = RankQueue(self.size)
        queue.push(merge_ranks, positions)

        while queue:
            rank, candidates = queue.pop()
            candidates = candidates[merge_ranks[candidates] == rank]
            if not len(candidates):
                continue
            starts = _drop_overlapping_pairs(candidates, next_pos)
            left_pos = prev_pos[starts]
            right_pos = next_pos[next_pos[starts]]
            follows_merge = np.append(False, right_pos[:-1] == starts[1:])
            merged_ids = np.full(len(starts), rank)
            left_ranks = self._ranks(
                np.where(follows_merge, rank, ids[left_pos]), merged_ids
            )
            right_ranks = self._ranks(merged_ids, ids[right_pos])

            # If a merge creates a lower-rank pair, that pair goes first, so defer the pre-token's remaining merges.
            creates_lower_rank = (0 <= left_ranks) & (left_ranks < rank) | (
                0 <= right_ranks
            ) & (right_ranks < rank)
            left_pos[1:] = np.where(follows_merge[1:], starts[:-1], left_pos[1:])
            if creates_lower_rank.any():
                can_merge = _mask_through_first_marked(
                    creates_lower_rank, np.searchsorted(boundaries, starts)
                )
                starts = starts[can_merge]
                left_pos = left_pos[can_merge]
                right_pos = right_pos[can_merge]
                left_ranks = left_ranks[can_merge]
                right_ranks = right_ranks[can_merge]

            ids[next_pos[starts]] = merge_ranks[next_pos[starts]] = _SENTINEL
            ids[starts], next_pos[starts], prev_pos[right_pos] = rank, right_pos, starts
            merge_ranks[starts] = right_ranks
            merge_ranks[left_pos] = left_ranks
            changed = np.sort(np.concatenate([left_pos, candidates]))
            changed = changed[np.diff(changed, prepend=_SENTINEL) > 0]
            queue.push(merge_ranks[changed], changed)

        return to_binary_array(
            ids[ids != _SENTINEL].astype(TOKEN_ID_DTYPE),
            sizes_to_offsets(ids != _SENTINEL)[boundaries],
        )


def _drop_overlapping_pairs(starts: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in "aaaa"), starting with the leftmost."""
    overlaps = np.append(False, next_pos[starts[:-1]] == starts[1:])
    if not overlaps.any():
        return starts
    indices = np.arange(len(starts))
    return starts[
        (indices - np.maximum.accumulate(np.where(overlaps, 0, indices))) % 2 == 0
    ]


def _mask_through_first_marked(marked: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return a mask selecting each group's entries up to and including the first marked. `groups` must be sorted."""
    marks_before = np.cumsum(marked) - marked
    return marks_before == marks_before[np.searchsorted(groups, groups)]
