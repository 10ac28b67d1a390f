"""NumPy and Arrow steps that the operators' tasks share.

Many short sequences are held as one flat array plus ``offsets``, where sequence ``i`` is
``flat[offsets[i]:offsets[i + 1]]``. That is Arrow's own layout, so nothing is converted row by row.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where sequences of these lengths start when laid end to end, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For every element of the flat array, the number of its sequence."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start, start + 1, ...`` of the given lengths, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs in which none of ``columns`` changes."""
    cuts = np.zeros(len(columns[0]) + 1, bool)
    cuts[[0, -1]] = True
    for column in columns:
        cuts[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(cuts)


def unique_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each sequence's distinct values in order, how often each occurs, and their offsets. Sorts ``values`` in place."""
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    runs = run_offsets(values, segment_ids(offsets))
    return values[runs[:-1]], np.diff(runs), np.searchsorted(runs, offsets)


def chunk_slices(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Consecutive sequences in groups of about ``size`` elements. A longer sequence is never cut."""
    for start, end in pairwise(run_offsets(offsets[:-1] // size).tolist()):
        yield slice(start, end)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit numbers mapped one to one onto random-looking ones, by the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For every position up to the end of ``data``, the next eight bytes as one number, padded with zeros."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def flatten_binary_column(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a text or binary column. Null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_list_column(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The numbers and offsets of a list column. Null is empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """The reverse of ``flat_values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def text_chunk_slices(texts: pa.Array, size: int) -> Iterator[slice]:
    """The rows of a text column in groups of about ``size`` bytes, which bounds a task's working memory."""
    return chunk_slices(flatten_binary_column(texts)[1], size)


def split_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """``batches`` cut to about ``size`` bytes of ``text``. What Arrow has freed goes back to the system after each."""
    for batch in batches:
        for part in text_chunk_slices(batch["text"], size):
            yield batch[part]
            pa.default_memory_pool().release_unused()
