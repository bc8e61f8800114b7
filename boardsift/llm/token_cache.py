"""Cache token ids by word so that a worker encodes each distinct word roughly once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from boardsift.llm.batches import (
    to_python_list,
    get_bytes_and_offsets,
    concat_sequences,
)


class _BinaryBuffer:
    """An append-only, contiguous buffer of binary values."""

    def __init__(self):
        self._data, self._ends = bytearray(), bytearray(8)

    def __len__(self) -> int:
        return len(self._ends) // 8 - 1

    @property
    def nbytes(self) -> int:
        return len(self._data) + len(self._ends)

    def extend(self, values: pa.Array) -> None:
        data, offsets = get_bytes_and_offsets(values)
        self._ends += (offsets[1:] + len(self._data)).tobytes()
        self._data += data.tobytes()

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._ends), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).take(
            indices
        )


class TokenCache:
    """A cache for `encode`, which maps words to packed token ids. It is cleared once it exceeds `max_bytes`.

    Words are looked up in a sorted hash index and then checked for equality, so results never depend on cache state.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], max_bytes: int = 96 << 20
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._forget()

    def encode_texts(self, words: pa.Array, offsets: np.ndarray) -> pa.Array:
        """Return the packed token ids for each sequence of words."""
        if (
            self._words.nbytes
            + self._ids.nbytes
            + self._hashes.nbytes
            + self._entries.nbytes
            > self._max_bytes
        ):
            self._forget()
        dict_encoded = words.dictionary_encode()
        entries = self._entries_of(dict_encoded.dictionary)
        return concat_sequences(
            self._ids.take(entries).take(dict_encoded.indices), offsets
        )

    def _forget(self) -> None:
        self._words, self._ids = _BinaryBuffer(), _BinaryBuffer()
        self._hashes, self._entries = np.empty(0, np.int64), np.empty(0, np.int32)

    def _entries_of(self, distinct_words: pa.Array) -> np.ndarray:
        word_bytes = distinct_words.cast(pa.large_binary())
        hashes = np.fromiter(
            map(hash, to_python_list(word_bytes)), np.int64, len(distinct_words)
        )
        hash_order = np.argsort(hashes)
        positions = self._hashes.searchsorted(hashes[hash_order])
        entries = np.zeros(len(distinct_words), np.int32)
        is_miss = np.ones(len(distinct_words), bool)
        if len(self._entries):
            entries[hash_order] = self._entries.take(positions, mode="clip")
            is_miss = pc.not_equal(self._words.take(entries), word_bytes).to_numpy(
                zero_copy_only=False
            )

        entries[is_miss] = len(self._words) + np.arange(is_miss.sum())
        new_words = distinct_words.filter(pa.array(is_miss))
        self._ids.extend(self._encode(new_words))
        self._words.extend(new_words)
        insert_mask = is_miss[hash_order]
        self._hashes = np.insert(
            self._hashes, positions[insert_mask], hashes[hash_order[insert_mask]]
        )
        self._entries = np.insert(
            self._entries, positions[insert_mask], entries[hash_order[insert_mask]]
        )
        return entries
