"""An adaptive context-mixing range coder for one block of token ids.

The probability of the next id is a weighted sum of three predictions: the frequencies of all ids so far (order 0), the
likely successor of the last id (order 1), and the likely successor of the last two (order 2). Mixing weights are
learned from each order's hit rate at the current confidence levels. The model is reset for each block and uses only
integer arithmetic, so the decoder reconstructs an identical model on any machine.

A block is split into lanes of consecutive ids. Each lane has its own coder state but all share the model, so one
vectorised NumPy step encodes one id per lane.
"""

import numpy as np

from hustings.llm.arrays import lengths_to_offsets

_ID_BITS = 19
MAX_VOCABULARY = 1 << _ID_BITS
_LANE_LENGTH = 256
_CONTEXT_BITS = 18
_FREQUENCY_BITS = 20
_WEIGHT_BITS = 10
_PROBABILITY_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
_WORD_BITS = 32
_WORD_MASK = (1 << _WORD_BITS) - 1
_FULL_RANGE = (1 << 64) - 1
_MAX_CONFIDENCE = 3
# A mixer context combines the order-2 and order-1 confidences with whether both predict the same id.
_MIXER_CONTEXTS = 2 * (_MAX_CONFIDENCE + 1) ** 2


def encode_ids(ids: np.ndarray, vocabulary_size: int) -> bytes:
    """Compress one or more token ids, which must be below ``vocabulary_size``."""
    if not 0 <= ids.min() <= ids.max() < vocabulary_size <= MAX_VOCABULARY:
        raise ValueError(
            f"Ids must lie in a vocabulary of at most {MAX_VOCABULARY} tokens"
        )
    lanes, steps = _lane_shape(len(ids))
    id_matrix = np.pad(ids.astype(np.int32), (0, lanes * steps - len(ids))).reshape(
        lanes, steps
    )
    model = _MixtureModel(lanes, vocabulary_size)
    low = np.zeros(lanes, np.uint64)
    width = np.full(lanes, _FULL_RANGE, np.uint64)
    lane_capacity = steps + 2
    words = np.zeros(lanes * lane_capacity, np.uint64)
    lane_starts = np.arange(lanes) * lane_capacity
    cursor = lane_starts.copy()
    for step_ids in np.ascontiguousarray(id_matrix.T):
        start, probability = model.interval(step_ids)
        scale = width >> _PROBABILITY_BITS
        increment = scale * start
        low += increment
        words[cursor[np.flatnonzero(low < increment)] - 1] += 1
        width = scale * probability
        renorm_lanes = np.flatnonzero(width <= _WORD_MASK)
        words[cursor[renorm_lanes]] = low[renorm_lanes] >> _WORD_BITS
        cursor[renorm_lanes] += 1
        low[renorm_lanes] <<= _WORD_BITS
        width[renorm_lanes] <<= _WORD_BITS
        model.learn(step_ids)
    words[cursor], words[cursor + 1] = low >> _WORD_BITS, low & _WORD_MASK
    while len(carry_idx := np.flatnonzero(words > _WORD_MASK)):
        words[carry_idx] -= 1 << _WORD_BITS
        words[carry_idx - 1] += 1
    lengths = cursor - lane_starts + 2
    payload = words.reshape(lanes, lane_capacity)[
        np.arange(lane_capacity) < lengths[:, None]
    ]
    return lengths.astype("<u2").tobytes() + payload.astype("<u4").tobytes()


def decode_ids(encoded: bytes, count: int, vocabulary_size: int) -> np.ndarray:
    """Decompress ``count`` token ids from the output of ``encode_ids``."""
    lanes, steps = _lane_shape(count)
    words = np.frombuffer(encoded, "<u4", offset=2 * lanes).astype(np.uint64)
    cursor = lengths_to_offsets(np.frombuffer(encoded, "<u2", lanes))[:-1] + 2
    model = _MixtureModel(lanes, vocabulary_size)
    range_offset = words[cursor - 2] << _WORD_BITS | words[cursor - 1]
    width = np.full(lanes, _FULL_RANGE, np.uint64)
    id_matrix = np.empty((steps, lanes), np.int32)
    for step in range(steps):
        scale = width >> _PROBABILITY_BITS
        id_matrix[step] = step_ids = model.id_at(
            (range_offset // scale).astype(np.int32)
        )
        start, probability = model.interval(step_ids)
        range_offset -= scale * start
        width = scale * probability
        renorm_lanes = np.flatnonzero(width <= _WORD_MASK)
        range_offset[renorm_lanes] = (
            range_offset[renorm_lanes] << _WORD_BITS | words[cursor[renorm_lanes]]
        )
        cursor[renorm_lanes] += 1
        width[renorm_lanes] <<= _WORD_BITS
        model.learn(step_ids)
    return id_matrix.T.ravel()[:count]


def _lane_shape(count: int) -> tuple[int, int]:
    lanes = -(-count // _LANE_LENGTH)
    return lanes, -(-count // lanes)


class _SuccessorPredictor:
    """Predicts the next id for each context by streaming majority vote, using the vote margin as confidence."""

    def __init__(self, n_contexts: int):
        self._entries = np.zeros(n_contexts, np.int32)

    def look_up(self, contexts: np.ndarray) -> None:
        self._contexts = contexts.astype(np.intp)
        entries = self._entries.take(self._contexts)
        self.ids, self.confidence = (
            entries & (MAX_VOCABULARY - 1),
            entries >> _ID_BITS & _MAX_CONFIDENCE,
        )

    def learn(self, actual_ids: np.ndarray, step: int) -> np.ndarray:
        """Update the votes with ``actual_ids`` and return a mask of the correct predictions."""
        hit = self.ids == actual_ids
        confidence = (
            self.confidence
            + (hit & (self.confidence < _MAX_CONFIDENCE))
            - (~hit & (self.confidence > 0))
        )
        ids = self.ids + (self.confidence == 0) * (actual_ids - self.ids)
        # Lanes may share a context. With the step in the high bits, the maximum picks the same new entry in any order.
        np.maximum.at(
            self._entries,
            self._contexts,
            (step * (_MAX_CONFIDENCE + 1) + confidence) << _ID_BITS | ids,
        )
        return hit


class _MixtureModel:
    """Mixture distribution of each lane's next id, as intervals of ``[0, 2 ** _PROBABILITY_BITS)`` ordered by id."""

    def __init__(self, lanes: int, vocabulary_size: int):
        self._counts = np.zeros(vocabulary_size, np.int64)
        self._successes = np.ones(_MIXER_CONTEXTS * 3, np.int64)
        self._order1 = _SuccessorPredictor(vocabulary_size)
        self._order2 = _SuccessorPredictor(1 << _CONTEXT_BITS)
        self._step = 0
        self._last = np.zeros(lanes, np.int32)
        self._rescale()
        self._predict(self._last)

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of the probability interval for each lane's id."""
        start = self._weight0 * self._starts.take(ids)
        probability = self._weight0 * self._frequencies.take(ids)
        for predicted_ids, mass in self._predictions:
            start += mass * (predicted_ids < ids)
            probability += mass * (predicted_ids == ids)
        return start.astype(np.uint64), probability.astype(np.uint64)

    def id_at(self, targets: np.ndarray) -> np.ndarray:
        """Invert each lane's CDF: subtract the order-1 and order-2 mass below the target, then look up the order-0 id."""
        (id1, mass1), (id2, mass2) = self._predictions
        start1 = self._weight0 * self._starts.take(id1) + mass2 * (id2 < id1)
        start2 = self._weight0 * self._starts.take(id2) + mass1 * (id1 <= id2)
        mass_below = np.minimum(np.maximum(targets - start1, 0), mass1) + np.minimum(
            np.maximum(targets - start2, 0), mass2
        )
        if self._owners is None:
            self._owners = np.repeat(
                np.arange(len(self._counts), dtype=np.int32), self._frequencies
            )
        return self._owners.take((targets - mass_below) // self._weight0)

    def learn(self, ids: np.ndarray) -> None:
        """Update the model with each lane's observed id, and predict the next."""
        self._step += 1
        hit1 = self._order1.learn(ids, self._step)
        hit2 = self._order2.learn(ids, self._step)
        if 2 * self._step <= _LANE_LENGTH:
            self._successes += np.bincount(
                3 * self._situations + hit2 + (hit1 | hit2),
                minlength=3 * _MIXER_CONTEXTS,
            )
            np.add.at(self._counts, ids, 1)
            if self._step.bit_count() == 1:
                self._rescale()
        self._predict(ids)

    def _rescale(self) -> None:
        """Quantize the counts into frequencies and weights. Runs whenever they double, up to a full lane's midpoint."""
        self._frequencies = _quantize_counts(64 * self._counts + 1, _FREQUENCY_BITS)
        self._starts = lengths_to_offsets(self._frequencies).astype(np.int32)
        self._weights = _quantize_counts(
            self._successes.reshape(_MIXER_CONTEXTS, 3), _WEIGHT_BITS
        ).T.copy()
        self._owners = None

    def _predict(self, last_ids: np.ndarray) -> None:
        order1, order2 = self._order1, self._order2
        bigram_hash = self._last.view(np.uint32) * 0x85EBCA6B + last_ids.view(np.uint32)
        order1.look_up(last_ids)
        order2.look_up(bigram_hash * 0x9E3779B1 >> (32 - _CONTEXT_BITS))
        self._last = last_ids
        confidences = order2.confidence * (_MAX_CONFIDENCE + 1) + order1.confidence
        self._situations = (2 * confidences + (order1.ids == order2.ids)).astype(
            np.intp
        )
        self._weight0, weight1, weight2 = (
            weights.take(self._situations) for weights in self._weights
        )
        self._predictions = (
            (order1.ids, weight1 << _FREQUENCY_BITS),
            (order2.ids, weight2 << _FREQUENCY_BITS),
        )


def _quantize_counts(counts: np.ndarray, bits: int) -> np.ndarray:
    """Scale each row of ``counts`` to positive integer frequencies that sum to at most ``2 ** bits``."""
    remaining_mass = (1 << bits) - counts.shape[-1]
    return (counts * remaining_mass // counts.sum(axis=-1, keepdims=True) + 1).astype(
        np.int32
    )
