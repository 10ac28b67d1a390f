"""Exact substring deduplication using suffix arrays: remove text that already occurs in an earlier document.

A *window* is a substring of ``length`` bytes. A suffix array of the whole corpus does not fit in one task, so windows
are sharded such that equal windows are co-located. A window's *anchor* is its minimizer (the minimum hash of its
shorter substrings), and a *passage* is a span of text whose windows share an anchor. Equal windows have equal anchors:

1. Count anchors across the corpus. A passage whose anchor occurs in only one text cannot match another text.
2. Shard the remaining passages by anchor, deduplicated within each block and tagged with their minimum ``doc_id``.
3. Sort the passage suffixes in each shard, which makes equal windows adjacent, and take each group's minimum id.
4. Send that id back to the blocks, which remove the window from every document with a higher id.

Identical texts within a block are searched once. Hashes are only used for sharding; window equality is
determined by comparing bytes.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hustings.llm.arrays import (
    binary_column,
    unique_per_segment,
    flatten_binary_column,
    flatten_list_column,
    list_column,
    sliding_uint64,
    lengths_to_offsets,
    segment_ids,
    chunk_slices,
    ranges,
    run_offsets,
    splitmix64,
)
from hustings.llm.blocks import BLOCK_BYTES, Block, TextBlocks
from hustings.llm.suffix_array import permuted_lcp, suffix_array
from hustings.llm.words import HASH_MULTIPLIER

_MAX_DOC_ID = np.iinfo(np.int64).max
_SCAN_BYTES = 1 << 15
_ARRAY_BYTES = 1 << 20
_PASSAGES_SCHEMA = "shard long, block long, anchors array<int>, starts array<int>, firsts array<long>, sizes array<int>, data binary"
_MATCHES_SCHEMA = (
    "block long, starts array<int>, windows array<int>, firsts array<long>"
)
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeats(
    docs: DataFrame, length: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs in a document with a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (byte ``start`` and exclusive
    ``end``), and the ``kept`` bytes, which may begin or end inside a UTF-8 character. Substrings are matched against
    the original input and never cross document boundaries. Null text is treated as empty, and long texts are not
    truncated. Rows with the same id are not deduplicated against each other, and a null id sorts last. Other columns
    are ignored, and an empty input returns no rows.
    """
    if length < 8:
        raise ValueError("Repeats must be at least 8 bytes long")
    blocks = TextBlocks(docs, block_bytes)
    shard_fn = partial(_shard_passages, length=length, shards=blocks.count)
    passages = blocks.deal(
        blocks.map_with_counts(
            partial(_distinct_anchors, length=length), shard_fn, _PASSAGES_SCHEMA
        ),
        "shard",
    )
    matches = passages.groupBy("shard").applyInArrow(
        lambda shard: _match_shard_passages(shard, length), _MATCHES_SCHEMA
    )
    return blocks.map_with(
        matches, partial(_remove_spans, length=length), _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _Passages:
    """A block's passages as parallel arrays of start offset, window count, anchor and text index."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, block: Block, length: int) -> "_Passages":
        """Split a block into passages of at most ``length`` windows, covering every window exactly once."""
        data, bounds = flatten_binary_column(block.texts)
        stops = np.maximum(bounds[1:] - length + 1, bounds[:-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[bounds] = is_boundary[stops] = True
        starts, anchors = _anchor_runs(data, length, is_boundary)
        text_ids = np.searchsorted(bounds, starts, "right") - 1
        window_counts = (
            np.minimum(np.append(starts[1:], len(data)), stops[text_ids]) - starts
        )
        passage_counts = -(-np.maximum(window_counts, 0) // length)
        run_ids = np.repeat(np.arange(len(starts)), passage_counts)
        shifts = length * ranges(0, passage_counts)
        return cls(
            starts[run_ids] + shifts,
            np.minimum(window_counts[run_ids] - shifts, length),
            anchors[run_ids],
            text_ids[run_ids],
        )

    def take(self, indices: np.ndarray) -> "_Passages":
        return _Passages(
            self.starts[indices],
            self.windows[indices],
            self.anchors[indices],
            self.texts[indices],
        )

    def content(self, block: Block, length: int) -> pa.Array:
        """Return the bytes of each passage."""
        data, _ = flatten_binary_column(block.texts)
        sizes = self.windows + length - 1
        rows = np.lib.stride_tricks.sliding_window_view(
            np.pad(data, (0, 2 * length)), 2 * length
        )
        chunks = [
            rows[self.starts[chunk]][np.arange(2 * length) < sizes[chunk, None]]
            for chunk in chunk_slices(lengths_to_offsets(sizes), _ARRAY_BYTES)
        ]
        return binary_column(
            np.concatenate([data[:0], *chunks]), lengths_to_offsets(sizes)
        )


def _anchor_runs(
    data: np.ndarray, length: int, is_boundary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and anchor of each run of windows sharing an anchor, also splitting at ``is_boundary``."""
    chunks = sliding_uint64(data)
    width = 8 * max(1, length // 16)
    hashes_per_window = length - width + 1
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    prev_anchor = np.uint64(0)
    for batch_start in range(0, len(data) - length + 1, _SCAN_BYTES):
        count = min(_SCAN_BYTES, len(data) - length + 1 - batch_start)
        chunk_hashes = (
            chunks[batch_start : batch_start + count + length - 8] * HASH_MULTIPLIER
        )
        chunk_hashes ^= chunk_hashes >> 32
        min_hashes = np.zeros(count + hashes_per_window - 1, np.uint64)
        for offset in range(0, width, 8):
            min_hashes += chunk_hashes[offset : offset + len(min_hashes)]
            min_hashes *= HASH_MULTIPLIER
        covered = 1
        while covered < hashes_per_window:
            step = min(covered, hashes_per_window - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        changes = np.flatnonzero(
            (min_hashes != np.append(prev_anchor, min_hashes[:-1]))
            | is_boundary[batch_start : batch_start + count]
        )
        starts.append(batch_start + changes)
        anchors.append(min_hashes[changes])
        prev_anchor = min_hashes[-1]
    return np.concatenate(starts), splitmix64(np.concatenate(anchors))


def _doc_ids(block: Block) -> np.ndarray:
    return block.rows["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()


def _min_doc_ids(block: Block) -> np.ndarray:
    """Return the minimum ``doc_id`` for each distinct text in the block."""
    return _min_per_group(_doc_ids(block), segment_ids(block.offsets))


def _distinct_anchors(block: Block, length: int) -> np.ndarray:
    """Return the distinct anchors of each text."""
    passages = _Passages.of(block, length)
    return unique_per_segment(
        passages.anchors,
        np.searchsorted(passages.texts, np.arange(len(block.texts) + 1)),
    )[0]


def _min_per_group(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return the minimum value of each group, indexed by zero-based group id."""
    minimums = np.full(group_ids.max(initial=-1) + 1, _MAX_DOC_ID)
    np.minimum.at(minimums, group_ids, values)
    return minimums


def _shard_passages(
    block: Block, count_of: Callable[[np.ndarray], np.ndarray], length: int, shards: int
) -> pa.Table:
    """Return one row per shard, holding the block's distinct passages whose anchor occurs in multiple texts."""
    passages = _Passages.of(block, length)
    passages = passages.take(np.flatnonzero(count_of(passages.anchors) > 1))
    encoded = passages.content(block, length).dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_doc_ids = _min_per_group(_min_doc_ids(block)[passages.texts], codes)
    distinct_passages = passages.take(_min_per_group(np.arange(len(codes)), codes))
    shard_ids = (distinct_passages.anchors % shards).astype(np.int64)
    order = np.lexsort((distinct_passages.anchors, shard_ids))
    offsets = run_offsets(shard_ids[order])
    data, bounds = flatten_binary_column(encoded.dictionary.take(order))
    return pa.table(
        {
            "shard": shard_ids[order][offsets[:-1]],
            "block": np.full(len(offsets) - 1, block.number),
            "anchors": list_column(
                (distinct_passages.anchors[order] >> 56).astype(np.int32), offsets
            ),
            "starts": list_column(
                distinct_passages.starts[order].astype(np.int32), offsets
            ),
            "firsts": list_column(min_doc_ids[order], offsets),
            "sizes": list_column(np.diff(bounds).astype(np.int32), offsets),
            "data": binary_column(data, bounds[offsets]),
        }
    )


def _match_shard_passages(shard: pa.Table, length: int) -> pa.Table:
    """Split each block's passages into runs of windows and return the earliest document id for each run."""
    sizes, row_offsets = flatten_list_column(shard["sizes"])
    encoded = binary_column(
        flatten_binary_column(shard["data"].combine_chunks())[0],
        lengths_to_offsets(sizes),
    ).dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_doc_ids = _min_per_group(flatten_list_column(shard["firsts"])[0], codes)
    # Split a large shard across several suffix arrays. Bucketing by anchor again keeps equal windows together.
    bucket_ids = _min_per_group(
        flatten_list_column(shard["anchors"])[0].astype(np.int64), codes
    )
    bucket_ids %= encoded.dictionary.nbytes // _ARRAY_BYTES + 1
    window_counts = pc.binary_length(encoded.dictionary).to_numpy() - length + 1
    window_offsets = lengths_to_offsets(window_counts)
    earliest_doc_ids = np.empty(window_offsets[-1], np.int64)
    for bucket_id in np.unique(bucket_ids):
        members = np.flatnonzero(bucket_ids == bucket_id)
        bucket_doc_ids = _earliest_documents(
            encoded.dictionary.take(members), min_doc_ids[members], length
        )
        earliest_doc_ids[ranges(window_offsets[members], window_counts[members])] = (
            bucket_doc_ids
        )

    runs = run_offsets(earliest_doc_ids, segment_ids(window_offsets))
    run_bounds = np.searchsorted(runs, window_offsets)
    run_counts = np.diff(run_bounds)[codes]
    run_ids = ranges(run_bounds[codes], run_counts)
    starts = (
        np.repeat(
            flatten_list_column(shard["starts"])[0] - window_offsets[codes], run_counts
        )
        + runs[run_ids]
    )
    offsets = lengths_to_offsets(run_counts)[row_offsets]
    return pa.table(
        {
            "block": shard["block"],
            "starts": list_column(starts.astype(np.int32), offsets),
            "windows": list_column(np.diff(runs)[run_ids].astype(np.int32), offsets),
            "firsts": list_column(earliest_doc_ids[runs[run_ids]], offsets),
        }
    )


def _earliest_documents(
    passages: pa.Array, min_doc_ids: np.ndarray, length: int
) -> np.ndarray:
    """For each window of each passage, return the minimum of ``min_doc_ids`` over all passages containing it."""
    data, bounds = flatten_binary_column(passages)
    suffixes = suffix_array(data)
    group_ids = np.empty(len(data), np.int32)
    group_ids[suffixes] = np.cumsum(
        (permuted_lcp(data, suffixes) < length)[suffixes], dtype=np.int32
    )
    window_counts = np.diff(bounds) - length + 1
    # Substrings that cross into the next passage are sorted with the rest, but are not valid windows.
    window_group_ids = group_ids[ranges(bounds[:-1], window_counts)]
    return _min_per_group(np.repeat(min_doc_ids, window_counts), window_group_ids)[
        window_group_ids
    ]


def _locate_matched_runs(
    block: Block, verdicts: pa.Table, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte range and earliest document id of each run, in order, for every occurrence of its passage."""
    starts, window_counts, min_doc_ids = (
        flatten_list_column(verdicts[name])[0]
        for name in ("starts", "windows", "firsts")
    )
    order = np.argsort(starts)
    starts = starts[order]
    window_counts = window_counts[order]
    min_doc_ids = min_doc_ids[order]
    passages = _Passages.of(block, length)
    matched_anchors = passages.anchors[
        np.searchsorted(passages.starts, starts, "right") - 1
    ]
    passages = passages.take(
        pc.indices_nonzero(
            pc.is_in(pa.array(passages.anchors), pa.array(matched_anchors))
        ).to_numpy()
    )
    codes = passages.content(block, length).dictionary_encode().indices.to_numpy()
    canonical_starts = _min_per_group(passages.starts, codes)[codes]
    first_run = np.searchsorted(starts, canonical_starts)
    run_counts = (
        np.searchsorted(starts, canonical_starts + passages.windows) - first_run
    )
    run_ids = ranges(first_run, run_counts)
    run_starts = starts[run_ids] + np.repeat(
        passages.starts - canonical_starts, run_counts
    )
    return (
        run_starts,
        run_starts + window_counts[run_ids] + length - 1,
        min_doc_ids[run_ids],
    )


def _removed_spans(
    block: Block, verdicts: pa.Table, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge runs that occur in an earlier document into maximal spans, and return their row, start and end."""
    starts, ends, run_min_ids = _locate_matched_runs(block, verdicts, length)
    bounds = flatten_binary_column(block.texts)[1]
    text_min_ids = _min_doc_ids(block)
    text_ids = np.searchsorted(bounds, starts, "right") - 1
    is_duplicate = run_min_ids < text_min_ids[text_ids]
    text_ids, starts, ends = (
        text_ids[is_duplicate],
        (starts - bounds[text_ids])[is_duplicate],
        (ends - bounds[text_ids])[is_duplicate],
    )
    span_bounds = run_offsets(text_ids, np.cumsum(starts > np.roll(ends, 1)))
    text_ids = text_ids[span_bounds[:-1]]
    starts = starts[span_bounds[:-1]]
    ends = ends[span_bounds[1:] - 1]

    # These spans apply to the first copy of each text. Later copies map to extra text ids with one full-length span.
    sizes = np.diff(bounds)
    long_text_ids = np.flatnonzero(sizes >= length)
    text_ids = np.append(text_ids, len(sizes) + long_text_ids)
    starts = np.pad(starts, (0, len(long_text_ids)))
    ends = np.append(ends, sizes[long_text_ids])
    row_text_ids = segment_ids(block.offsets)
    row_text_ids += len(sizes) * (_doc_ids(block) > text_min_ids[row_text_ids])
    first_span = np.searchsorted(text_ids, row_text_ids)
    span_counts = np.searchsorted(text_ids, row_text_ids, "right") - first_span
    span_ids = ranges(first_span, span_counts)
    return (
        segment_ids(lengths_to_offsets(span_counts)),
        starts[span_ids],
        ends[span_ids],
    )


def _remove_spans(block: Block, verdicts: pa.Table, length: int) -> pa.Table:
    """Remove the duplicate spans from each row, returning the spans and the remaining bytes."""
    row_ids, starts, ends = _removed_spans(block, verdicts, length)
    text_ids = segment_ids(block.offsets)
    span_offsets = np.searchsorted(row_ids, np.arange(len(text_ids) + 1))
    data, row_bounds = flatten_binary_column(block.texts.take(text_ids))
    span_bounds = np.column_stack([starts, ends]) + row_bounds[row_ids, None]
    segment_lengths = np.diff(span_bounds.ravel(), prepend=0, append=len(data))
    kept_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    return pa.table(
        {
            "doc_id": block.rows["doc_id"],
            "n_bytes": np.diff(row_bounds),
            "spans": list_column(
                pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
                span_offsets,
            ),
            "kept": binary_column(
                kept_bytes, row_bounds - lengths_to_offsets(ends - starts)[span_offsets]
            ),
        }
    )
