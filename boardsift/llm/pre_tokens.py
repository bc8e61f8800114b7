"""Split texts into pre-tokens, the units within which BPE merges are applied."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from boardsift.llm.batches import (
    to_python_list,
    to_binary_array,
    get_bytes_and_offsets,
    to_code_points,
    sizes_to_offsets,
)

# The GPT-2 pre-tokenisation pattern, and the contraction suffixes that it keeps with their apostrophe.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTION_SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")
_SIGN, _LETTER, _NUMBER, _BLANK = range(4)

# Maps texts to a flat array of pre-tokens and each text's offsets into that array.
Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


def make_splitter(pattern: str) -> Splitter:
    """Return a function that splits texts into the matches of `pattern`.

    `SPLIT_PATTERN` has a vectorised implementation that uses Arrow's Unicode tables. Any other pattern is
    matched per text by the `regex` module, whose tables may recognise more letters than tiktoken's.
    """
    if pattern == SPLIT_PATTERN:
        return _split_by_char_class
    compiled = regex.compile(pattern)
    if compiled.groups:
        raise ValueError("The split pattern must not have capturing groups.")

    def split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        matches = [
            pa.array(compiled.findall(text), pa.string())
            for text in to_python_list(texts)
        ]
        return pa.concat_arrays(matches), sizes_to_offsets(
            [len(text_matches) for text_matches in matches]
        )

    return split


def _split_by_char_class(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, byte_offsets = get_bytes_and_offsets(texts)
    is_start = _starts(
        to_code_points(data.tobytes().decode()),
        sizes_to_offsets(pc.utf8_length(texts).to_numpy()),
    )
    is_boundary = np.append(data & 0xC0 != 0x80, True)
    is_boundary[is_boundary.copy()] = is_start
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), boundaries.searchsorted(byte_offsets)


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    unique_codes = pc.unique(code_points).to_numpy()
    characters = [chr(code) for code in unique_codes.tolist()]
    char_array = pa.array(characters, pa.string())
    class_table = np.full(unique_codes.max(initial=0) + 1, _SIGN, np.uint8)
    class_table[unique_codes[np.asarray(pc.utf8_is_alpha(char_array))]] = _LETTER
    class_table[unique_codes[np.asarray(pc.utf8_is_numeric(char_array))]] = _NUMBER
    class_table[[ord(char) for char in regex.findall(r"\s", "".join(characters))]] = (
        _BLANK
    )
    return class_table[code_points]


def _starts(code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the characters that start a `SPLIT_PATTERN` match, plus an end-of-input entry."""
    char_classes = _classify_code_points(code_points)
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[offsets] = True
    is_start = is_text_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before non-whitespace. A space prefixes the next pre-token;
    # any other whitespace character becomes its own pre-token.
    is_last_whitespace = (
        (char_classes[:-1] == _BLANK)
        & (char_classes[1:] != _BLANK)
        & ~is_text_boundary[1:-1]
    )
    is_start[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))
    is_start[:-2] |= is_last_whitespace

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTION_SUFFIXES:
        matches = apostrophes
        for distance, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + distance]]
            matches = matches[code_points[matches + distance] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return is_start
