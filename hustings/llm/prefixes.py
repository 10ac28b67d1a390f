"""Shingle sets and adaptive prefix filtering for set similarity joins.

Shingles are sorted by ascending corpus frequency. If two sets must share ``t`` shingles, then the first
``size - t + m`` of each have at least ``m`` in common, for any ``m`` up to ``t`` (Wang, Li and Feng, "Can We Beat the
Prefix Filtering?", 2012). For each set, ``m`` is chosen to minimise the estimated cost: a longer prefix scans more of
the inverted index, but leaves fewer candidates to verify.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from hustings.llm.arrays import (
    unique_per_segment,
    list_column,
    lengths_to_offsets,
    segment_ids,
    ranges,
    text_chunk_slices,
)
from hustings.llm.blocks import Block, TextBlocks
from hustings.llm.words import Words, ngram_hashes

Numbers = TypeVar("Numbers", Column, np.ndarray)

_CHUNK_BYTES = 1 << 18
# Verifying this many shingles costs about as much as joining one pair of index entries.
_SHINGLES_PER_ENTRY = 16
_SETS_SCHEMA = (
    "doc_ids array<long>, text_hash long, size long, matches long, typicality double, "
    "unshared long, prefix array<long>, suffix array<long>"
)


@dataclass(frozen=True)
class Similarity:
    """Similarity join settings: documents match if their shingle sets have Jaccard similarity >= ``threshold``.

    ``words`` is the shingle length. ``max_matches`` caps the required prefix overlap and affects only performance.
    """

    words: int = 5
    threshold: Fraction = Fraction(3, 4)
    max_matches: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.words, self.max_matches) < 1:
            raise ValueError(
                "The threshold must lie above 0 and up to 1, and the counts must be positive"
            )

    def suffices(self, overlap: Numbers, total_size: Numbers) -> Numbers:
        """Return whether ``overlap`` meets the Jaccard threshold for two sets whose sizes sum to ``total_size``."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return denominator * overlap >= numerator * (total_size - overlap)

    def in_prefix(
        self,
        size: Numbers,
        position: Numbers,
        other_size: Numbers,
        required_matches: Numbers,
    ) -> Numbers:
        """Return whether ``position`` is in the prefix for ``required_matches`` against a set of ``other_size``."""
        total_size = size + other_size
        return self.suffices(size, total_size) & self.suffices(
            size - position + required_matches - 1, total_size
        )


def build_prefix_sets(blocks: TextBlocks, config: Similarity) -> DataFrame:
    """Return one row per distinct text in each block, with its ``doc_ids`` and shingle set ``size``.

    Shingles are sorted by ascending frequency and split into a ``prefix``, sized for the required ``matches``, and a
    ``suffix``. Shingles unique to one text sort first and can never match, so only their count is stored, in
    ``unshared``. A text with too many of them cannot meet the threshold, so all its shingles count as unshared.
    ``typicality`` is the mean number of other texts that contain each of its rarest shingles.
    """
    return blocks.map_with_counts(
        lambda block: shingle_sets(block.texts, config.words)[0],
        lambda block, get_counts: _build_block_sets(block, get_counts, config),
        _SETS_SCHEMA,
    )


def shingle_sets(
    texts: pa.Array, words_per_shingle: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as a flat array, with per-text offsets."""
    shingles, sizes = [], []
    for chunk in text_chunk_slices(texts, _CHUNK_BYTES):
        words = Words.of(texts[chunk])
        lengths = np.diff(words.offsets)
        counts = np.maximum(lengths - words_per_shingle + 1, lengths > 0)
        hashes = ngram_hashes(words.hashes(), words.offsets, words_per_shingle)[
            ranges(words.offsets[:-1], counts)
        ]
        unique_hashes, _, offsets = unique_per_segment(
            hashes, lengths_to_offsets(counts)
        )
        shingles.append(unique_hashes)
        sizes.append(np.diff(offsets))
    return np.concatenate(shingles), lengths_to_offsets(np.concatenate(sizes))


def _build_block_sets(
    block: Block, get_counts: Callable[[np.ndarray], np.ndarray], config: Similarity
) -> pa.Table:
    shingles, offsets = shingle_sets(block.texts, config.words)
    sizes = np.diff(offsets)
    text_ids = segment_ids(offsets)
    frequencies = get_counts(shingles)
    numerator, denominator = config.threshold.as_integer_ratio()
    min_overlap = -(-sizes * numerator // denominator)
    n_shared = np.bincount(text_ids[frequencies > 1], minlength=len(sizes))
    n_shared[n_shared < min_overlap] = 0
    shared_idx = np.flatnonzero((frequencies > 1) & (n_shared > 0)[text_ids])
    shared_idx = shared_idx[
        np.argsort(text_ids[shared_idx] << 32 | frequencies[shared_idx], kind="stable")
    ]
    shingles = shingles[shared_idx].view(np.int64)
    starts = lengths_to_offsets(n_shared)[:-1]

    cumulative_entries = lengths_to_offsets(frequencies[shared_idx] - 1)
    match_options = np.arange(1, config.max_matches + 1)
    prefix_lengths = np.clip(
        (n_shared - min_overlap)[:, None] + match_options, 0, n_shared[:, None]
    )
    entry_counts = (
        cumulative_entries[starts[:, None] + prefix_lengths]
        - cumulative_entries[starts, None]
    )
    required_matches = choose_required_matches(entry_counts, sizes, min_overlap)
    n_prefix = prefix_lengths[np.arange(len(sizes)), required_matches - 1]
    return pa.table(
        {
            "doc_ids": list_column(
                block.rows["doc_id"].combine_chunks(), block.offsets
            ),
            "text_hash": block.rows["text_hash"].take(block.offsets[:-1]),
            "size": sizes,
            "matches": required_matches,
            "typicality": entry_counts[:, 0] / (sizes - min_overlap + 1),
            "unshared": sizes - n_shared,
            "prefix": list_column(
                shingles[ranges(starts, n_prefix)], lengths_to_offsets(n_prefix)
            ),
            "suffix": list_column(
                shingles[ranges(starts + n_prefix, n_shared - n_prefix)],
                lengths_to_offsets(n_shared - n_prefix),
            ),
        }
    )


def choose_required_matches(
    entry_counts: np.ndarray, sizes: np.ndarray, min_overlap: np.ndarray
) -> np.ndarray:
    """Choose the required prefix overlap that minimises each set's estimated cost.

    ``entry_counts[s, m - 1]`` is the number of index entries that set ``s`` joins to using the prefix for ``m``
    matches. Each candidate accounts for at least ``m`` entries, which bounds the number of candidates to verify.
    """
    match_options = np.arange(1, entry_counts.shape[1] + 1)
    costs = entry_counts + entry_counts // match_options * (
        sizes[:, None] / _SHINGLES_PER_ENTRY
    )
    return (
        np.where(match_options <= min_overlap[:, None], costs, np.inf).argmin(axis=1)
        + 1
    )
