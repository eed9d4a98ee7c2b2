"""Vectorized word tokenization and rolling n-gram hashing for batches of texts, using flat NumPy arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lapsewatch.llm.batches import flatten_utf8

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordArrays(NamedTuple):
    """Parallel arrays with one element per word in a batch of texts, in input order."""

    strings: pa.Array
    hashes: np.ndarray
    text: np.ndarray
    text_end: np.ndarray


def split_words(texts: pa.Array) -> WordArrays:
    """Split on ASCII whitespace. ``text`` is each word's row index, and ``text_end`` that row's exclusive end index."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    non_empty = pc.not_equal(word_lists.flatten(), "")
    words = word_lists.flatten().filter(non_empty)
    row_indices = pc.list_parent_indices(word_lists).filter(non_empty).to_numpy()
    return WordArrays(
        words,
        hash_strings(words),
        row_indices,
        np.cumsum(np.bincount(row_indices))[row_indices],
    )


def extend_rolling_hash(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Extend each n-gram's polynomial rolling hash by one word."""
    return hashes * _GOLDEN_RATIO_64 + next_hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so that every output bit depends on every input bit."""
    values = values.astype(np.uint64) + _GOLDEN_RATIO_64
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIER_2
    return values ^ (values >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string to 64 bits by summing its 8-byte chunks, each mixed with its distance from the end."""
    data, offsets = flatten_utf8(strings)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    chunk_counts = np.diff(offsets) // 8 + 1
    first_chunks = np.cumsum(chunk_counts) - chunk_counts
    chunk_starts = np.repeat(
        offsets[:-1] - 8 * first_chunks, chunk_counts
    ) + 8 * np.arange(chunk_counts.sum())
    remaining_bytes = np.repeat(offsets[1:], chunk_counts) - chunk_starts
    chunks = (
        uint64_windows[chunk_starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    return np.add.reduceat(
        mix64(extend_rolling_hash(remaining_bytes.astype(np.uint64), mix64(chunks))),
        first_chunks,
    )
