"""An adaptive, context-mixing range coder for one block of token ids.

The probability of the next id is a weighted sum of three predictions: the id frequencies so far
(order 0), the id that usually follows the previous one (order 1) and the id that usually follows
the previous two (order 2). The mixing weights are also learned, separately per confidence state.

A block is split into lanes that advance in lockstep, each with its own range, so that one
vectorised NumPy operation codes an id in every lane. The lanes share one model, reset per block.
"""

from functools import cached_property

import numpy as np

from bonusbook.llm.common.arrays import lengths_to_offsets

LANE_LENGTH = 512
_FREQUENCY_BITS = 20
_WEIGHT_BITS = 10
_PRECISION = _FREQUENCY_BITS + _WEIGHT_BITS
MAX_VOCABULARY = 1 << _FREQUENCY_BITS - 1
_PAIR_BITS = 18

# Renormalisation keeps a range between 2**38 and 2**62 by shifting out 24-bit digits. Order 0 has
# at least 1/16 of the weight, so no probability is below 2**-24 and one shift per id is enough.
_DIGIT_BITS = 24
_FLOOR_BITS = 38
_SPARE_BITS = _FLOOR_BITS - _DIGIT_BITS
_DIGIT_MASK = (1 << _DIGIT_BITS) - 1
_FULL_RANGE = 1 << _FLOOR_BITS + _DIGIT_BITS
_PREDICTION_WEIGHT = 15 << _WEIGHT_BITS - 4

# A state encodes each predictor's confidence (0 to 3) and whether the two predictions agree.
_N_STATES = 4 * 4 * 2


class _FrequencyTable:
    """Order-0 model that allocates ``2**_FREQUENCY_BITS`` slots to ids by smoothed frequency."""

    def __init__(self, counts: np.ndarray):
        smoothed = counts * 16 + 1
        free_slots = (1 << _FREQUENCY_BITS) - len(counts)
        self.widths = (smoothed * free_slots // smoothed.sum() + 1).astype(np.int32)
        self.starts = lengths_to_offsets(self.widths).astype(np.int32)

    @cached_property
    def id_of_slot(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.widths), dtype=np.int32), self.widths)


class _ContextPredictor:
    """Higher-order model that predicts the next id for each context by running majority vote."""

    def __init__(self, n_contexts: int, n_lanes: int):
        self._table = np.zeros(n_contexts, np.int32)
        self.look_up(np.zeros(n_lanes, np.int32))

    def look_up(self, contexts: np.ndarray) -> None:
        self._contexts = contexts.astype(np.intp)
        self._entries = self._table.take(self._contexts)
        self.guess, self.confidence = self._entries >> 2, self._entries & 3

    def vote(self, ids: np.ndarray) -> np.ndarray:
        """Raise confidence on a hit. On a miss, lower it, or replace the prediction if it is 0."""
        hit = self.guess == ids
        on_hit = self._entries + (self.confidence < 3)
        on_miss = np.where(self.confidence == 0, ids << 2, self._entries - 1)
        self._table[self._contexts] = on_miss + (on_hit - on_miss) * hit
        return hit.view(np.uint8)


class _Model:
    """Predicts the next id in every lane. The encoder and decoder apply identical updates."""

    def __init__(self, vocab_size: int, n_lanes: int):
        self._counts = np.zeros(vocab_size, np.int64)
        self._uncounted: list[np.ndarray] = []
        self._steps = 0
        self._order0 = _FrequencyTable(self._counts)
        self._order1 = _ContextPredictor(vocab_size, n_lanes)
        self._order2 = _ContextPredictor(1 << _PAIR_BITS, n_lanes)
        self._previous = np.zeros(n_lanes, np.int32)
        # Per-state counts of which predictions were correct: neither, order 1, order 2 or both.
        self._outcomes = np.ones((_N_STATES, 4), np.int64)
        self._mix()

    def _mix(self) -> None:
        order1, order2 = self._order1, self._order2
        state = (
            order1.confidence << 3
            | order2.confidence << 1
            | (order1.guess == order2.guess)
        )
        self._state = state.astype(np.intp)
        weights = (
            self._outcomes
            * _PREDICTION_WEIGHT
            // self._outcomes.sum(axis=1, keepdims=True)
        )
        weights = weights.astype(np.int32) << _FREQUENCY_BITS
        self._mass1 = weights[:, 1].take(self._state)
        self._mass2 = (weights[:, 2] + weights[:, 3]).take(self._state)
        self._scale = (1 << _WEIGHT_BITS) - (
            self._mass1 + self._mass2 >> _FREQUENCY_BITS
        )

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each id's interval in the mixed distribution."""
        pred1 = self._order1.guess
        pred2 = self._order2.guess
        index = ids.astype(np.intp)
        start = self._scale * self._order0.starts.take(index)
        width = self._scale * self._order0.widths.take(index)
        start += self._mass1 * (pred1 < ids) + self._mass2 * (pred2 < ids)
        width += self._mass1 * (pred1 == ids) + self._mass2 * (pred2 == ids)
        return start, width

    def id_at(self, point: np.ndarray) -> np.ndarray:
        """Map points to ids by subtracting both predictions' mass, then using the order-0 table."""
        pred1 = self._order1.guess
        pred2 = self._order2.guess
        starts = self._order0.starts
        offset1 = (
            point - self._scale * starts.take(pred1) - self._mass2 * (pred2 < pred1)
        )
        offset2 = (
            point - self._scale * starts.take(pred2) - self._mass1 * (pred1 <= pred2)
        )
        point = point - np.minimum(np.maximum(offset1, 0), self._mass1)
        point -= np.minimum(np.maximum(offset2, 0), self._mass2)
        return self._order0.id_of_slot.take(point // self._scale, mode="clip")

    def learn(self, ids: np.ndarray) -> None:
        """Update the model with observed ids. Order 0 is rebuilt whenever their count doubles."""
        outcome = self._state << 2 | (
            self._order2.vote(ids) << 1 | self._order1.vote(ids)
        )
        self._outcomes += np.bincount(outcome, minlength=self._outcomes.size).reshape(
            -1, 4
        )
        self._order1.look_up(ids)
        self._order2.look_up((self._previous * 40503 ^ ids) & (1 << _PAIR_BITS) - 1)
        self._previous = ids
        self._uncounted.append(ids)
        self._steps += 1
        if self._steps.bit_count() == 1:
            self._counts += np.bincount(
                np.ravel(self._uncounted), minlength=len(self._counts)
            )
            self._order0, self._uncounted = _FrequencyTable(self._counts), []
        self._mix()


def _lane_shape(n_tokens: int) -> tuple[int, int]:
    n_lanes = -(-n_tokens // LANE_LENGTH)
    return n_lanes, -(-n_tokens // n_lanes)


def encode(ids: np.ndarray, vocab_size: int) -> bytes:
    """Compress one or more ids below ``vocab_size`` into per-lane digit counts, then all digits."""
    n_lanes, n_steps = _lane_shape(len(ids))
    grid = np.pad(ids, (0, n_lanes * n_steps - len(ids))).reshape(n_lanes, n_steps)
    model = _Model(vocab_size, n_lanes)
    low = np.zeros(n_lanes, np.int64)
    range_size = np.full(n_lanes, _FULL_RANGE)
    digits = np.zeros((n_steps + 2, n_lanes), np.int32)
    is_output = np.ones((n_steps + 2, n_lanes), bool)
    for step, step_ids in enumerate(grid.T.astype(np.int32, order="C")):
        start, width = model.interval(step_ids)
        unit = range_size >> _PRECISION
        low += unit * start
        range_size = unit * width
        is_output[step] = needs_renorm = range_size < 1 << _FLOOR_BITS
        digits[step] = low >> _FLOOR_BITS
        low = np.where(needs_renorm, low << _DIGIT_BITS & _FULL_RANGE - 1, low)
        range_size <<= needs_renorm * np.uint8(_DIGIT_BITS)
        model.learn(step_ids)
    # Flush two digits for a point far enough inside the range that trailing data has no effect.
    flush_value = (low >> _SPARE_BITS) + 1
    digits[n_steps], digits[n_steps + 1] = (
        flush_value >> _DIGIT_BITS,
        flush_value & _DIGIT_MASK,
    )
    stream = digits.T[is_output.T]
    while len(carry_indices := np.flatnonzero(stream > _DIGIT_MASK)):
        carries = stream[carry_indices] >> _DIGIT_BITS
        stream[carry_indices] &= _DIGIT_MASK
        stream[carry_indices - 1] += carries
    digit_bytes = stream.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3]
    return is_output.sum(axis=0).astype("<u2").tobytes() + digit_bytes.tobytes()


def decode(encoded: bytes, n_tokens: int, vocab_size: int) -> np.ndarray:
    """Decompress ``n_tokens`` ids from the output of ``encode``."""
    n_lanes, n_steps = _lane_shape(n_tokens)
    cursor = lengths_to_offsets(np.frombuffer(encoded, "<u2", n_lanes))[:-1]
    digit_bytes = np.frombuffer(encoded, np.uint8, offset=2 * n_lanes).reshape(-1, 3)
    stream = np.pad(digit_bytes, ((0, 2), (0, 1))).view("<i4").ravel().astype(np.int64)
    # A range is not a whole number of digits wide, so reads cross digit boundaries.
    leftover_bits = _DIGIT_BITS - _SPARE_BITS
    aligned_digits = (
        stream[2:-1] << _SPARE_BITS | stream[3:] >> leftover_bits
    ) & _DIGIT_MASK
    offset = stream[cursor] << _FLOOR_BITS | stream[cursor + 1] << _SPARE_BITS
    offset |= stream[cursor + 2] >> leftover_bits
    model = _Model(vocab_size, n_lanes)
    range_size = np.full(n_lanes, _FULL_RANGE)
    grid = np.zeros((n_steps, n_lanes), "<u4")
    for step in range(n_steps):
        unit = range_size >> _PRECISION
        grid[step] = step_ids = model.id_at((offset // unit).astype(np.int32))
        start, width = model.interval(step_ids)
        range_size = unit * width
        needs_renorm = range_size < 1 << _FLOOR_BITS
        shift = needs_renorm * _DIGIT_BITS
        offset = (offset - unit * start) << shift | aligned_digits.take(
            cursor
        ) * needs_renorm
        range_size <<= shift
        cursor += needs_renorm
        model.learn(step_ids)
    return grid.T.ravel()[:n_tokens]
