"""NumPy and Arrow helpers for code that runs on executors.

Variable-length sequences are stored as one flat array plus `offsets`: sequence i is
`values[offsets[i]:offsets[i + 1]]`.
"""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKEN_ID_DTYPE = np.dtype("<u4")
GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finaliser, which is bijective."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert sequence sizes to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges from `starts[i]` to `starts[i] + sizes[i]` (exclusive)."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the raw bytes of each sequence into one binary value."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def concat_sequences(strings: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate each sequence of strings into one binary value."""
    data, byte_offsets = get_bytes_and_offsets(strings)
    return to_binary_array(data, byte_offsets[offsets])


def to_python_list(strings: pa.Array) -> list:
    """Convert a string or binary array to a Python list; much faster than `to_pylist`."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def to_code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of `text`."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def iter_chunk_bounds(texts: pa.Array, chunk_bytes: int) -> Iterator[tuple[int, int]]:
    """Yield the (start, stop) indices of evenly sized chunks of about `chunk_bytes`, never splitting a text."""
    offsets = get_bytes_and_offsets(texts)[1]
    starts = offsets.searchsorted(
        np.linspace(
            0, offsets[-1], max(1, round(offsets[-1] / chunk_bytes)), endpoint=False
        )
    )
    return pairwise(np.unique([*starts, len(texts)]).tolist())


def iter_text_chunks(
    batches: Iterable[pa.Array], chunk_bytes: int
) -> Iterator[pa.Array]:
    """Split each batch of texts into chunks of about `chunk_bytes`."""
    return (
        texts[start:stop]
        for texts in batches
        for start, stop in iter_chunk_bounds(texts, chunk_bytes)
    )


def gives_memory_back(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Release freed memory to the OS after `task` finishes. Workers are reused and would otherwise retain it."""

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and hasattr(
            libc := ctypes.CDLL(None), "malloc_trim"
        ):
            libc.malloc_trim(0)

    return wrapper


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words with per-text offsets."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(pa.array(is_word)),
        sizes_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group spans two batches. The input must be sorted by the integer column `key`."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffered and buffered[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)
