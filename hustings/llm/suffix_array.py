"""Build a shard's suffix array by induced sorting, along with its permuted longest common prefix (PLCP) array.

Sorting uses SA-IS (Nong, Zhang and Chan, 2009). A suffix is *S-type* (smaller) if it sorts before the next suffix and
*L-type* (larger) otherwise. An S-type suffix preceded by an L-type suffix is *leftmost S-type* (LMS). Once the LMS
suffixes are sorted, two scans induce the order of the rest.
The PLCP computation follows Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009).
"""

import numpy as np

from hustings.llm.arrays import sliding_uint64, lengths_to_offsets, ranges

_PENDING = -1
_MAX_CHUNK_SIZE = 1 << 15


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of the byte array ``data``, in lexicographic suffix order."""
    return _sort_suffixes(np.append(data.astype(np.int32) + 1, np.int32(0)))[1:]


def permuted_lcp(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """For each position, return the common prefix length of its suffix and the previous one in the suffix array.

    If both suffixes are preceded by the same byte, the value is one less than at the previous position. Only the
    remaining (irreducible) positions are compared, eight bytes at a time.
    """
    size, positions = len(data), np.arange(len(data))
    predecessors = np.empty(size, np.int64)
    predecessors[suffixes] = np.append(size, suffixes)[:size]
    prev_bytes = np.append(-1, data).astype(np.int16)
    prev_bytes[size] = -2
    chunks = sliding_uint64(data)
    match_ends = positions.copy()
    active = np.flatnonzero(prev_bytes[:size] != prev_bytes[predecessors])
    left, right = active, predecessors[active]
    while len(active):
        diff_bits = chunks[left] ^ chunks[right]
        match_lengths = np.minimum(
            np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3,
            size - np.maximum(left, right),
        )
        match_ends[active] = left + match_lengths
        full_matches = np.flatnonzero(match_lengths == 8)
        active = active[full_matches]
        left = left[full_matches] + 8
        right = right[full_matches] + 8
    return np.maximum.accumulate(match_ends) - positions


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Run SA-IS on a text that ends with a unique 0 sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms = np.flatnonzero(is_lms)
    sorter = _InducedSorter(text, is_s_type)
    substring_order = sorter.induce(lms)
    order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
        substring_order[is_lms[substring_order]]
    ]
    names = np.empty(len(lms), np.int32)
    names[order] = _name_substrings(
        text, lms[order], np.diff(lms, append=lms[-1])[order] + 1
    )
    if names.max() + 1 < len(lms):
        order = _sort_suffixes(names)
    return sorter.induce(lms[order])


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. All positions in a run of equal symbols share the type of the last."""
    changes = np.flatnonzero(text[:-1] != text[1:])
    return np.append(
        np.repeat(text[changes] < text[changes + 1], np.diff(changes, prepend=-1)), True
    )


def _name_substrings(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Assign dense ranks to the sorted LMS substrings, so that equal substrings share a rank."""
    is_new = np.append(False, lengths[1:] != lengths[:-1])
    candidates = np.flatnonzero(~is_new)[1:]
    sizes = lengths[candidates]
    positions = ranges(starts[candidates], sizes)
    mismatches = np.flatnonzero(
        text[positions]
        != text[
            positions + np.repeat(starts[candidates - 1] - starts[candidates], sizes)
        ]
    )
    is_new[np.repeat(candidates, sizes)[mismatches]] = True
    return np.cumsum(is_new)


class _InducedSorter:
    """Runs the two induced sorting scans. Each symbol has a bucket, with L-type suffixes before S-type suffixes."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray):
        self._text = text
        counts = np.bincount(2 * text + is_s_type, minlength=2 * (int(text.max()) + 1))
        self._is_smaller_slot = np.repeat(np.arange(len(counts)) % 2 == 1, counts)
        bounds = lengths_to_offsets(counts)[::2]
        self._heads = bounds[:-1]
        self._tails_from_end = len(text) - bounds[1:]
        # The preceding symbol of each position if it starts an L-type or S-type suffix respectively, otherwise 0.
        self._larger_before = np.append(np.int32(0), text[:-1] * ~is_s_type[:-1])
        self._smaller_before = np.append(np.int32(0), text[:-1] * is_s_type[:-1])

    def induce(self, lms: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the given order of the LMS suffixes."""
        # Slots that the first scan will not fill hold suffix 0, from which nothing is induced.
        suffixes = np.where(self._is_smaller_slot, np.int32(0), np.int32(_PENDING))
        _append_to_buckets(
            suffixes[::-1],
            self._tails_from_end.copy(),
            self._text[lms[::-1]],
            lms[::-1],
        )
        _scan(suffixes, self._heads.copy(), self._larger_before)
        suffixes[1:][self._is_smaller_slot[1:]] = _PENDING
        _scan(suffixes[::-1], self._tails_from_end.copy(), self._smaller_before)
        return suffixes


def _scan(slots: np.ndarray, next_free: np.ndarray, prev_symbols: np.ndarray) -> None:
    """Scan ``slots`` once, appending the predecessor of each suffix to its bucket.

    All slots before the next pending slot are final, so they can be processed as one vectorized chunk.
    """
    offset, chunk_size = 0, 256
    while offset < len(slots):
        chunk = slots[offset : offset + chunk_size]
        first_pending = int(chunk.argmin())
        if chunk[first_pending] == _PENDING:
            chunk = chunk[:first_pending]
        symbols = prev_symbols.take(chunk)
        (inducing,) = (symbols != 0).nonzero()
        if len(inducing):
            _append_to_buckets(
                slots, next_free, symbols.take(inducing), chunk.take(inducing) - 1
            )
        offset += len(chunk)
        chunk_size = min(2 * len(chunk) + 256, _MAX_CHUNK_SIZE)


def _append_to_buckets(
    slots: np.ndarray, next_free: np.ndarray, symbols: np.ndarray, suffixes: np.ndarray
) -> None:
    """Append ``suffixes`` to the buckets of their ``symbols``, preserving order, and advance ``next_free``."""
    indices = np.arange(len(symbols))
    sort_keys = symbols.astype(np.int64) << 32 | indices
    sort_keys.sort()
    buckets = sort_keys >> 32
    run_starts = indices.copy()
    run_starts[1:] *= buckets[1:] != buckets[:-1]
    slots[next_free.take(buckets) + indices - np.maximum.accumulate(run_starts)] = (
        suffixes.take(sort_keys & 0xFFFFFFFF)
    )
    np.add.at(next_free, buckets, 1)
