"""Vectorized word splitting and hashing. A word is a run of any characters other than ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from hustings.llm.arrays import (
    flatten_binary_column,
    sliding_uint64,
    lengths_to_offsets,
    ranges,
    splitmix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# 2^64 divided by the golden ratio: an odd multiplier that makes combined hashes order-dependent.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has the words ``offsets[t]`` to ``offsets[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, bounds = flatten_binary_column(texts)
        in_word = ~is_space(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        return cls(
            data,
            starts,
            np.flatnonzero(in_word & ~continues_word[1:]) + 1,
            np.searchsorted(starts, bounds),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, after lowercasing ASCII letters."""
        return hash_strings(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.starts, self.ends
        )


def hash_strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ``data[start:end]``, computed eight bytes at a time."""
    chunks = sliding_uint64(data)
    lengths = ends - starts

    def hash_chunk(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunk = chunks[positions] & _BYTE_MASKS[np.minimum(remaining, 8)]
        return splitmix64(splitmix64(chunk) + remaining.view(np.uint64))

    hashes = hash_chunk(starts, lengths)
    long_string_ids = np.flatnonzero(lengths > 8)
    tail_chunk_counts = (lengths[long_string_ids] - 1) // 8
    string_ids = np.repeat(long_string_ids, tail_chunk_counts)
    byte_offsets = 8 * ranges(1, tail_chunk_counts)
    tail_hashes = hash_chunk(
        starts[string_ids] + byte_offsets, lengths[string_ids] - byte_offsets
    )
    hashes[long_string_ids] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(tail_chunk_counts)[:-1]
    )
    return hashes


def ngram_hashes(hashes: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of the ``n``-gram starting at each word, truncated at the end of its text."""
    lengths = np.diff(offsets)
    positions = np.arange(len(hashes)) + np.repeat(
        (n - 1) * np.arange(len(lengths)), lengths
    )
    padded = np.zeros(len(hashes) + (n - 1) * (len(lengths) + 1), np.uint64)
    padded[positions] = hashes
    combined = np.full(len(padded) - n + 1, n, np.uint64)
    for shift in range(n):
        combined *= HASH_MULTIPLIER
        combined += padded[shift : shift + len(combined)]
    return splitmix64(combined[positions])
