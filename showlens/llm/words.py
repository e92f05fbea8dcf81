"""Split texts on ASCII whitespace and represent them as arrays of 64-bit word hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from showlens.llm.arrays import lengths_to_bounds, concat_ranges, unpack_bytes


class Words(NamedTuple):
    """The words of a batch of texts, flattened in text order."""

    hashes: np.ndarray
    # Byte offset and byte length of each word.
    starts: np.ndarray
    sizes: np.ndarray
    # Per-text offsets into the word arrays.
    bounds: np.ndarray

    def of_text(self, index: int) -> np.ndarray:
        return self.hashes[self.bounds[index] : self.bounds[index + 1]]

    def windows(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each sliding window within a text, and per-text offsets."""
        counts = np.maximum(np.diff(self.bounds) - window_size + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), lengths_to_bounds(counts)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes (space, and tab through carriage return)."""
    return (data == 32) | (data - np.uint8(9) <= 4)


def split_words(texts: pa.Array) -> Words:
    """Split texts into words and hash each word. Null texts produce no words."""
    data, text_bounds = unpack_bytes(texts)
    is_space = np.concatenate(([True], is_whitespace(data), [True]))
    is_boundary = is_space[:-1] | is_space[1:]
    is_boundary[text_bounds] = True
    starts = np.flatnonzero(is_boundary & ~is_space[1:])
    sizes = np.flatnonzero(is_boundary & ~is_space[:-1]) - starts
    return Words(
        _hash_slices(data, starts, sizes),
        starts,
        sizes,
        starts.searchsorted(text_bounds),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to uint64 values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the hash of each sliding window of words (n-gram), indexed by start position."""
    for step in _doubling_steps(window_size):
        hashes = mix64(hashes[:-step]) + hashes[step:] * 0x9E3779B97F4A7C15
    return hashes


def window_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window, indexed by start position."""
    for step in _doubling_steps(window_size):
        values = np.minimum(values[:-step], values[step:])
    return values


def _doubling_steps(window_size: int) -> list[int]:
    """Return the offsets at which to merge window pairs to grow from size 1 to ``window_size``."""
    return [
        min(2**power, window_size - 2**power)
        for power in range((window_size - 1).bit_length())
    ]


def _hash_slices(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each slice in 8-byte blocks, mixing in each block's distance from the slice's end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    block_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    block_counts = (sizes + 7) >> 3
    block_offsets = concat_ranges(np.zeros_like(starts), block_counts) << 3
    bytes_left = (np.repeat(sizes, block_counts) - block_offsets).view(np.uint64)
    blocks = block_view[np.repeat(starts, block_counts) + block_offsets] << (
        (8 - np.minimum(bytes_left, 8)) << 3
    )
    return np.add.reduceat(
        mix64(blocks + bytes_left * 0x9E3779B97F4A7C15),
        lengths_to_bounds(block_counts)[:-1],
    )
