"""A bitwise text model using online logistic context mixing (Mahoney, 2005), vectorised over a batch of texts.

Predictors count which bits followed each context in the training corpus. When scoring a text, a mixer computes
a weighted sum of their log odds, with weights gated by the bit's position in its byte and the byte's position
in its word. An adaptive map then calibrates the confidence of the sum. Both are updated after every bit.

Each text is one segment of a byte stream, and all segments advance in lockstep, one byte per step.
Each text keeps its own mixer and map throughout, so its score never depends on other texts in the batch.
The eight bits of a byte have separate weights, so processing them in one step is equivalent to doing so in order.
Gates also have separate weights, and the mixer is independent of the map, so it runs first, vectorised over gates too.

A *key* packs a context into its upper 56 bits and the next byte into its lower 8. A fixed-order context is stored
verbatim along with its order. A word context is too long for that, so it is a 55-bit hash with the key's top bit set.
*Leading* keys are those of the highest order and of words too long to fit in it. All other keys are derived from them.
"""

from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from boardsift.llm.batches import (
    GOLDEN_GAMMA,
    to_binary_array,
    get_bytes_and_offsets,
    mix64,
    sizes_to_offsets,
)

# Context length in bytes of each fixed-order predictor. An additional predictor uses the current word prefix.
ORDERS = (2, 4, 6)
PREDICTORS = len(ORDERS) + 1
MIXER_RATE, MAP_RATE = 0.02, 0.01
LOGIT_SCALE = 12
GATES, CONFIDENCE_LEVELS = 4, 4

_HISTORY_BYTES = 8
_END, _SPACE = ord("\n"), ord(" ")
_BYTES_AT_ONCE, _WINDOW_BYTES = 1 << 15, 1 << 16
# Sized so that the per-bit values for one span fit in a CPU core's cache.
_SPAN_BYTES = 1 << 12
_RECENT_KEY_BITS = 19
_MIN_WORD_LENGTH_BY_GATE = np.array([0, 1, 3, 6], np.uint8)
_SALT_BY_WORD_LENGTH = mix64(np.arange(_HISTORY_BYTES + 1))
_WORD_KEY_FLAG = np.uint64(1 << 63)


class Counts:
    """Distinct `keys` in ascending order, with their occurrence `counts`."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.keys, self.counts = keys, counts

    @classmethod
    def total(cls, parts: list["Counts"]) -> "Counts":
        """Sum counts by key. Input keys may be duplicated or unsorted. Clears `parts` to free memory."""
        keys = np.concatenate([part.keys for part in parts])
        counts = np.concatenate([part.counts for part in parts])
        parts.clear()
        order = np.argsort(keys, kind="stable")
        keys = keys.take(order)
        counts = counts.take(order)
        del order
        run_ends = np.flatnonzero(np.append(keys[1:] != keys[:-1], True))
        keys = keys.take(run_ends)
        counts = counts.cumsum(out=counts).take(run_ends)
        counts[1:] -= counts[:-1]
        return cls(keys, counts)

    def completed(self) -> "Counts":
        """Derive the counts for all predictors from these leading-key counts."""
        word_start = self.keys.searchsorted(_WORD_KEY_FLAG)
        parts = [Counts(self.keys[:word_start], self.counts[:word_start])]
        word_parts = [Counts(self.keys[word_start:], self.counts[word_start:])]
        for start in range(0, word_start, _BYTES_AT_ONCE):
            short_word_idx, keys = _derive_short_word_keys(
                parts[0].keys[start : start + _BYTES_AT_ONCE]
            )
            order = np.argsort(keys)
            word_parts.append(
                Counts(
                    keys.take(order),
                    self.counts.take(start + short_word_idx.take(order)),
                )
            )
        parts.append(Counts.total(word_parts))
        for order in reversed(ORDERS[:-1]):
            parts.insert(
                0,
                Counts.total(
                    [Counts(_truncate_keys(parts[0].keys, order), parts[0].counts)]
                ),
            )
        return Counts(
            np.concatenate([part.keys for part in parts]),
            np.concatenate([part.counts for part in parts]),
        )

    def log_odds(self, query_keys: np.ndarray) -> np.ndarray:
        """Return eight signed bytes per query key: the log odds of each bit of its byte, given the preceding bits.

        Counts use additive smoothing, so an unseen context yields 0 and has no effect on the mixer.
        """
        if not len(self.keys):
            return np.zeros(len(query_keys), np.uint64)
        indices = self.keys[:-1].searchsorted(query_keys)
        odds = self._own_odds.take(indices)
        is_unseen = self.keys.take(indices) != query_keys
        odds[is_unseen] = self._work_out(query_keys[is_unseen])
        return odds

    @cached_property
    def _own_odds(self) -> np.ndarray:
        """Log odds of the stored keys. Most have a unique context, so their bits share one value and need no search."""
        odds = (
            _scaled_log_odds(self.counts, 0).astype(np.int8).repeat(8).view(np.uint64)
        )
        shares_prev_context = np.zeros(len(odds) + 1, bool)
        shares_prev_context[1:-1] = self.keys[1:] ^ self.keys[:-1] < 256
        for indices in _split_keys(
            np.flatnonzero(shares_prev_context[1:] | shares_prev_context[:-1])
        ):
            odds[indices] = self._work_out(self.keys.take(indices))
        return odds

    @cached_property
    def _counts_below(self) -> np.ndarray:
        return sizes_to_offsets(self.counts)

    def _work_out(self, query_keys: np.ndarray) -> np.ndarray:
        """Compute per-bit log odds by bisection: a context's keys are contiguous, and each bit halves their range."""
        prefix_sums = self._counts_below
        odds = np.empty((len(query_keys), 8), np.int8)
        low = prefix_sums[self.keys.searchsorted(query_keys >> 8 << 8)]
        high = prefix_sums[self.keys.searchsorted(query_keys | 255, "right")]
        for bit_idx, shift in enumerate(reversed(range(8))):
            mid = prefix_sums[
                self.keys.searchsorted((query_keys >> shift | 1) << shift)
            ]
            is_one = query_keys >> shift & 1 == 1
            odds_of_one = _scaled_log_odds(high - mid, mid - low)
            odds[:, bit_idx] = np.where(is_one, odds_of_one, -odds_of_one)
            low = np.where(is_one, mid, low)
            high = np.where(is_one, high, mid)
        return odds.view(np.uint64).ravel()


def _scaled_log_odds(ones: np.ndarray, zeros: np.ndarray | int) -> np.ndarray:
    return np.rint(np.log((ones + 0.4) / (zeros + 0.4)) * LOGIT_SCALE).clip(-127, 127)


class _StaticHashTable:
    """A read-only hash table of distinct keys. Looking up a missing key raises an `IndexError`.

    The hash is bijective. Its upper bits select a slot, which stores the remaining bits and the key's index, so one
    read both verifies and locates a key. On a collision, the earlier key is evicted and rehashed into the next level.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self._values, self._levels = values, []
        while len(keys):
            bits = len(keys).bit_length() + bool(self._levels)
            table = np.full(1 << bits, len(keys), np.uint64)
            evicted = []
            for _, slots, entries in self._claims(keys, bits):
                table[slots] = entries
            for start, slots, entries in self._claims(keys, bits):
                evicted.append(
                    start + np.flatnonzero(table.take(slots, mode="wrap") != entries)
                )
            self._levels.append((bits, table, evicted := np.concatenate(evicted)))
            keys = keys.take(evicted) * GOLDEN_GAMMA

    @staticmethod
    def _claims(
        keys: np.ndarray, bits: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the start index, target slots and packed slot entries for each chunk of keys."""
        for start in range(0, len(keys), _BYTES_AT_ONCE):
            hashes = keys[start : start + _BYTES_AT_ONCE] * GOLDEN_GAMMA
            indices = np.arange(start, start + len(hashes), dtype=np.uint64)
            yield start, (hashes >> 64 - bits).view(np.int64), hashes << bits | indices

    def _places(self, keys: np.ndarray, level: int = 0) -> np.ndarray:
        if not len(keys):
            return keys.view(np.int64)
        (bits, table, evicted), hashes = self._levels[level], keys * GOLDEN_GAMMA
        indices = table.take((hashes >> 64 - bits).view(np.int64), mode="wrap")
        indices ^= hashes << bits
        misses = np.flatnonzero(indices >= len(table))
        indices = indices.view(np.int64)
        indices[misses] = evicted.take(self._places(hashes.take(misses), level + 1))
        return indices

    def __getitem__(self, query_keys: np.ndarray) -> np.ndarray:
        """Return the values for `query_keys`, with shape (column, key)."""
        indices = self._places(query_keys)
        result = np.empty((self._values.shape[1], len(query_keys)), np.uint64)
        for start in range(0, len(query_keys), _SPAN_BYTES):
            span = slice(start, start + _SPAN_BYTES)
            result[:, span] = self._values.take(indices[span], axis=0).T
        return result


def _order_frequent_keys_last(
    chunks: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate chunks into keys and a column of odds, with frequent keys last. Clears `chunks` to free memory.

    Only frequent keys have high odds for their last bit. Sorting them last avoids eviction and improves cache locality.
    """
    keys, odds = map(np.concatenate, zip(*chunks))
    chunks.clear()
    order = np.argsort(odds.view(np.int8)[7::8], kind="stable")
    return keys.take(order), odds.take(order)[:, None]


class OddsTable:
    """A log odds lookup table for all keys in a set of texts, built from chunks of sorted keys and their odds."""

    def __init__(self, chunks: Iterable[tuple[np.ndarray, np.ndarray]]):
        chunks_by_kind = ([], [], [])
        boundary_keys = np.array([ORDERS[-1] << 56, _WORD_KEY_FLAG], np.uint64)
        for keys, odds in chunks:
            split_idx = keys.searchsorted(boundary_keys)
            for target, chunk in zip(
                chunks_by_kind,
                zip(np.split(keys, split_idx), np.split(odds, split_idx)),
            ):
                target.append(chunk)
        lower_order_table, self._words = (
            _StaticHashTable(*_order_frequent_keys_last(group))
            for group in chunks_by_kind[::2]
        )
        longest_keys, entries = _order_frequent_keys_last(chunks_by_kind[1])
        # The longest context contains the shorter ones and most words, so one lookup serves all predictors.
        entries = entries.repeat(PREDICTORS, axis=1)
        for keys, target in zip(_split_keys(longest_keys), _split_keys(entries)):
            for predictor, order in enumerate(ORDERS[:-1]):
                target[:, predictor] = lower_order_table[_truncate_keys(keys, order)][0]
            short_word_idx, word_keys = _derive_short_word_keys(keys)
            target[:, -1][short_word_idx] = self._words[word_keys][0]
        self._longest = _StaticHashTable(longest_keys, entries)

    def entries(
        self, longest_keys: np.ndarray, long_word_idx: np.ndarray, word_keys: np.ndarray
    ) -> np.ndarray:
        """Look up log odds by each byte's leading keys. The result has shape (predictor, byte)."""
        entries = self._longest[longest_keys]
        entries[-1][long_word_idx] = self._words[word_keys][0]
        return entries


class _Window:
    """The next `steps` bytes of the unfinished segments, copied into equal-width rows (`lanes`), one per segment.

    A *position* is a flat index into these rows. The `in_text` mask marks positions that fall within their segment.
    """

    def __init__(self, stream: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.lanes = len(starts)
        self.steps = int(lengths[0])
        width = self.steps + _HISTORY_BYTES
        self.in_text = (
            np.arange(width, dtype=np.int32) < lengths.astype(np.int32)[:, None]
        )
        self._stream = np.append(
            sliding_window_view(stream, width)[starts], stream[:_HISTORY_BYTES]
        )
        self._word_lengths = _word_lengths(self._stream) * self.in_text.ravel().view(
            np.uint8
        )

    def gates(self) -> np.ndarray:
        """Return a boolean mask of shape (gate, position) that assigns each byte to its gate."""
        gates = (
            self._word_lengths >= _MIN_WORD_LENGTH_BY_GATE[:, None]
        ) & self.in_text.ravel()
        gates[:-1] &= ~gates[1:]
        return gates

    def entries_at(
        self, positions: np.ndarray, table: OddsTable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all bytes' log odds (predictor, byte) in `positions` order, and their ranks (step, lane) in it."""
        ranks = np.zeros(self.in_text.size, np.intp)
        ranks[positions] = np.arange(len(positions))
        longest_keys, long_word_idx, word_keys = _leading_keys(
            self._stream, self._word_lengths
        )
        entries = table.entries(
            longest_keys.take(positions, mode="wrap"),
            ranks.take(long_word_idx),
            word_keys,
        )
        return entries, ranks.reshape(self.lanes, -1).T[: self.steps]


class Segments:
    """Tokenised texts in the model's input format: words joined by single spaces, followed by an end marker."""

    def __init__(self, words: pa.Array, offsets: np.ndarray):
        data, byte_offsets = get_bytes_and_offsets(
            pc.binary_join(
                pa.ListArray.from_arrays(offsets, words), pa.scalar(" ", words.type)
            )
        )
        # End markers both terminate each text and pad the history of the next one.
        self._stream = np.insert(data, np.repeat(byte_offsets, _HISTORY_BYTES), _END)
        self.text_bytes = np.diff(byte_offsets) + 1
        self.owners = np.argsort(-self.text_bytes, kind="stable")
        self._lengths = self.text_bytes[self.owners]
        self._starts = byte_offsets[self.owners] + self.owners * _HISTORY_BYTES

    @classmethod
    def of_texts(cls, texts: pa.Array) -> "Segments":
        """Build segments from raw texts by collapsing whitespace, avoiding the cost of splitting them into words."""
        data, offsets = get_bytes_and_offsets(pc.ascii_trim_whitespace(texts))
        is_space = (data == _SPACE) | (data >= ord("\t")) & (data <= ord("\r"))
        extra_space_idx = np.flatnonzero(is_space[1:] & is_space[:-1])
        collapsed = np.delete(
            np.maximum(data, is_space.view(np.uint8) * _SPACE), extra_space_idx
        )
        return cls(
            to_binary_array(collapsed, offsets - extra_space_idx.searchsorted(offsets)),
            np.arange(len(offsets)),
        )

    def windows(self) -> Iterator[_Window]:
        """Yield multi-step windows in which few segments end, so work that needs no model updates can be batched."""
        offset = 0
        negated_lengths = -self._lengths
        stream = np.pad(self._stream, (0, _WINDOW_BYTES))
        while lanes := negated_lengths.searchsorted(-offset):
            steps = min(
                _WINDOW_BYTES // lanes + 1, self._lengths[lanes * 3 // 4] - offset
            )
            yield _Window(
                stream,
                self._starts[:lanes] + offset,
                np.minimum(self._lengths[:lanes] - offset, steps),
            )
            offset += steps

    def steps(self, table: OddsTable) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per step, the entries (predictor, segment) and gate for the next byte of each unfinished segment."""
        for window in self.windows():
            positions = np.flatnonzero(window.in_text)
            (entries, ranks), gates = window.entries_at(
                positions, table
            ), window.gates().argmax(axis=0).take(positions)
            yield from (
                (entries[:, indices], gates[indices])
                for indices in map(np.compress, window.in_text.T, ranks)
            )

    def leading_keys(self) -> Iterator[np.ndarray]:
        """Yield the leading keys of every byte of the texts, in chunks."""
        in_text = np.ones(len(self._stream) - _HISTORY_BYTES, bool)
        in_text[
            (self._starts + self._lengths)[:, None] + np.arange(_HISTORY_BYTES - 1)
        ] = False
        for start in range(0, len(in_text), _BYTES_AT_ONCE):
            stream = self._stream[start : start + _BYTES_AT_ONCE + _HISTORY_BYTES]
            longest_keys, _, word_keys = _leading_keys(stream, _word_lengths(stream))
            yield from (
                longest_keys[in_text[start : start + _BYTES_AT_ONCE]],
                word_keys,
            )

    def count_leading(self) -> Counts:
        """Count the occurrences of each leading key in the texts."""
        keys, run_starts = _sorted_runs(list(self.leading_keys()))
        return Counts(keys.take(run_starts), np.diff(run_starts, append=len(keys)))

    def count_contexts(self) -> Counts:
        """Count the occurrences of each key in the texts, for all predictors."""
        return self.count_leading().completed()


def collect_distinct_keys(parts: Iterable[Segments]) -> np.ndarray:
    """Return the distinct keys of all predictors in these texts, in ascending order. Faster than counting them."""
    buffer = [np.empty(0, np.uint64)]
    recent_keys = np.zeros(1 << _RECENT_KEY_BITS, np.uint64)
    for part in parts:
        buffer.append(_filter_recent_keys(part.leading_keys(), recent_keys))
        if sum(map(len, buffer)) >= 2 * len(buffer[0]):
            buffer = [_merge_sorted_keys(buffer)]
    buffer = [_merge_sorted_keys(buffer)]
    keys = buffer[0][: buffer[0].searchsorted(_WORD_KEY_FLAG)]
    buffer.append(
        _filter_recent_keys(
            (_derive_short_word_keys(chunk)[1] for chunk in _split_keys(keys)),
            recent_keys,
        )
    )
    for order in reversed(ORDERS[:-1]):
        buffer.append(
            keys := _filter_recent_keys(
                (_truncate_keys(chunk, order) for chunk in _split_keys(keys)),
                recent_keys,
            )
        )
    return _merge_sorted_keys(buffer)


def _split_keys(keys: np.ndarray) -> list[np.ndarray]:
    return np.array_split(keys, len(keys) // _BYTES_AT_ONCE + 1)


def _filter_recent_keys(
    parts: Iterable[np.ndarray], recent_keys: np.ndarray
) -> np.ndarray:
    """Return the sorted, distinct keys of `parts` that are not in the `recent_keys` cache, and add them to it.

    The cache is direct-mapped: each slot holds the last full key hashed to it, or 0, which is never a valid key.
    This drops most duplicates before sorting. At worst, an evicted key is returned again.
    """
    new_keys = [np.empty(0, np.uint64)]
    for keys in parts:
        slots = (keys * GOLDEN_GAMMA >> 64 - _RECENT_KEY_BITS).view(np.int64)
        misses = np.flatnonzero(recent_keys.take(slots, mode="wrap") != keys)
        new_keys.append(keys.take(misses))
        recent_keys[slots.take(misses)] = new_keys[-1]
    return np.take(*_sorted_runs(new_keys))


def _merge_sorted_keys(parts: list[np.ndarray]) -> np.ndarray:
    """Merge and deduplicate sorted key arrays. A stable sort only has to merge the presorted runs."""
    return np.take(*_sorted_runs(parts, "stable"))


def _sorted_runs(
    parts: list[np.ndarray], kind: str | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return all keys sorted, and the start index of each run of equal keys. Clears `parts` to free memory."""
    keys = np.concatenate(parts)
    parts.clear()
    keys.sort(kind=kind)
    is_run_start = np.ones(len(keys), bool)
    is_run_start[1:] = keys[1:] != keys[:-1]
    return keys, np.flatnonzero(is_run_start)


def _leading_keys(
    stream: np.ndarray, word_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For bytes with a full history, return highest-order keys, indices of those in long words, and their word keys."""
    next_bytes = stream[_HISTORY_BYTES:]
    long_word_idx = np.flatnonzero(word_lengths >= ORDERS[-1])
    keys = np.ndarray(len(next_bytes), "<u8", stream, strides=1).copy()
    word_keys = _word_keys(
        keys.take(long_word_idx),
        next_bytes.take(long_word_idx),
        word_lengths.take(long_word_idx),
    )
    keys >>= 56 - 8 * ORDERS[-1]
    keys |= ORDERS[-1] << 56
    keys.view(np.uint8)[::8] = next_bytes
    return keys, long_word_idx, word_keys


def _word_keys(
    history: np.ndarray, next_bytes: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    word_hashes = (
        history >> 64 - 8 * lengths ^ _SALT_BY_WORD_LENGTH.take(lengths)
    ) * GOLDEN_GAMMA
    return word_hashes >> 9 << 8 | _WORD_KEY_FLAG | next_bytes


def _derive_short_word_keys(longest_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of highest-order keys whose context contains a word boundary, and their word keys."""
    in_word = np.ones(len(longest_keys), bool)
    lengths = np.zeros(len(longest_keys), np.uint8)
    for byte_idx in range(ORDERS[-1], 0, -1):
        context_bytes = (longest_keys >> 8 * byte_idx).astype(np.uint8)
        in_word &= (context_bytes != _SPACE) & (context_bytes != _END)
        lengths += in_word.view(np.uint8)
    short_word_idx = np.flatnonzero(~in_word)
    keys = longest_keys.take(short_word_idx)
    return short_word_idx, _word_keys(
        keys << 56 - 8 * ORDERS[-1], keys & 255, lengths.take(short_word_idx)
    )


def _truncate_keys(keys: np.ndarray, order: int) -> np.ndarray:
    """Truncate higher-order keys to `order` by dropping the oldest bytes of their contexts."""
    contexts = keys << 8 >> 16 >> 8 * ((keys >> 56) - order)
    return contexts << 8 | order << 56 | keys & 255


def _word_lengths(stream: np.ndarray) -> np.ndarray:
    """Return the length of the word prefix before each byte with a full history, capped at `_HISTORY_BYTES`."""
    is_word_byte = (stream != _SPACE) & (stream != _END)
    in_word = np.ones(len(stream) - _HISTORY_BYTES, bool)
    lengths = np.zeros(len(in_word), np.uint8)
    for lag in range(1, _HISTORY_BYTES + 1):
        in_word &= is_word_byte[_HISTORY_BYTES - lag : -lag]
        lengths += in_word.view(np.uint8)
    return lengths


def compute_code_lengths(segments: Segments, table: OddsTable) -> np.ndarray:
    """Return each text's code length in bits, given the log odds of all its keys.

    Log odds always refer to the observed bit. The model has no bias term, so the opposite bit would have
    the negated log odds, and the two probabilities sum to one.
    """
    num_texts = len(segments.owners)
    weights = np.full(
        (PREDICTORS, num_texts * GATES, 8), 1 / PREDICTORS / LOGIT_SCALE, np.float32
    )
    negated_gains = np.full(num_texts * 8 * CONFIDENCE_LEVELS, -1, np.float32)
    nats = np.zeros(num_texts)
    weight_idx = np.arange(num_texts * GATES)

    for window in segments.windows():
        set_ids, positions, step_offsets = _group_by_weight_set(window)
        weights = weights.take(weight_idx.take(set_ids), axis=1)
        weight_idx[set_ids] = np.arange(len(set_ids))
        entries, ranks = window.entries_at(positions, table)
        losses = _compute_calibrated_loss(
            _mix_log_odds(entries, step_offsets, weights), ranks, negated_gains
        )
        nats[: window.lanes] += losses.sum(
            axis=0, where=window.in_text.T[: window.steps].copy()
        )
    return np.bincount(segments.owners, nats) / np.log(2)


def _group_by_weight_set(window: _Window) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a window's weight set ids (most used first), their positions interleaved by step, and the step offsets."""
    positions = [np.flatnonzero(gate_mask) for gate_mask in window.gates()]
    lane_offsets = np.arange(window.lanes + 1) * window.in_text.shape[1]
    sizes = np.diff(
        [gate_positions.searchsorted(lane_offsets) for gate_positions in positions]
    )
    starts = sizes_to_offsets(sizes)[:-1].reshape(sizes.shape).T.ravel()
    sizes = sizes.T.ravel()
    set_ids = np.argsort(sizes.astype(np.min_scalar_type(window.steps)), kind="stable")[
        ::-1
    ]
    starts = starts[set_ids].astype(np.int32)
    sizes = sizes[set_ids].astype(np.int32)
    steps = np.arange(sizes[0], dtype=np.int32)[:, None]
    interleaved = np.concatenate(positions).take(
        (starts + steps)[steps < sizes], mode="wrap"
    )
    return set_ids, interleaved, sizes_to_offsets((-sizes).searchsorted(-steps.ravel()))


def _mix_log_odds(
    entries: np.ndarray, offsets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the mixed log odds (byte, bit). The n-th byte of each step uses and updates the n-th set of `weights`."""
    odds = entries.view(np.int8)
    weights = weights.reshape(PREDICTORS, -1)
    low, high, one, rate = (
        np.array(value, np.float32)
        for value in (-16, 16, 1, MIXER_RATE / LOGIT_SCALE**2)
    )
    mixed = np.empty(odds.shape[1], np.float32)
    for start, stop in pairwise((8 * offsets).tolist()):
        inputs = odds[:, start:stop].astype(np.float32)
        active_weights = weights[:, : stop - start]
        errors = np.exp(
            np.einsum("pb,pb->b", active_weights, inputs).clip(
                low, high, out=mixed[start:stop]
            )
        )
        errors += one
        inputs *= np.divide(rate, errors, out=errors)
        active_weights += inputs
    return mixed.reshape(-1, 8)


def _compute_calibrated_loss(
    mixed: np.ndarray, ranks: np.ndarray, negated_gains: np.ndarray
) -> np.ndarray:
    """Return the log loss in nats (step, lane) after scaling each bit's log odds by its confidence level's gain.

    Gains are learned online and updated in place. `ranks` (step, lane) holds row indices into `mixed`.
    A finished lane may point to any row, since its gains are not shared with other lanes.
    """
    one, rate = (np.array(value, np.float32) for value in (1, MAP_RATE))
    steps_per_span = _SPAN_BYTES // ranks.shape[1] + 1
    bits = 8 * ranks.shape[1]
    min_levels = np.tile(
        np.arange(bits, dtype=np.int32) * CONFIDENCE_LEVELS, (steps_per_span, 1)
    )
    max_levels = min_levels + (CONFIDENCE_LEVELS - 1)
    losses = []
    bit_weights = np.ones(8)
    for start in range(0, len(ranks), steps_per_span):
        odds = mixed.take(
            ranks[start : start + steps_per_span], axis=0, mode="wrap"
        ).reshape(-1, bits)
        levels = odds.astype(np.int32)
        inverse_probs = np.empty_like(odds)
        np.abs(levels, out=levels)
        levels += min_levels[: len(odds)]
        np.minimum(levels, max_levels[: len(odds)], out=levels)
        for gain_idx, step_odds, inverse_prob in zip(
            levels.astype(np.intp), odds, inverse_probs
        ):
            update = negated_gains.take(gain_idx, mode="wrap")
            update *= step_odds
            np.add(np.exp(update, update), one, inverse_prob)
            np.divide(rate, inverse_prob, update)
            update -= rate
            update *= step_odds
            np.add.at(negated_gains, gain_idx, update)
        losses.append(
            np.log(inverse_probs, out=inverse_probs)
            .astype(np.float64)
            .reshape(-1, 8)
            .dot(bit_weights)
        )
    return np.concatenate(losses).reshape(ranks.shape)
