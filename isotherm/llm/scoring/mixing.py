"""Logistic context mixing, based on Mahoney, "Adaptive Weighing of Context Models" (2005).

Each byte is coded as eight bits. One predictor per context length counts the zeros and ones that
followed each hashed context. Their log odds are combined in a weighted sum, with weights selected
by a gate, and refined by an adaptive probability map. The weights and map are learned online.

Predictions depend only on the n-gram: a byte and the ``MAX_ORDER`` bytes before it, packed into one
integer with the predicted byte most significant. Each distinct n-gram is therefore processed once,
however often it occurs.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from isotherm.llm.arrays import sliding_uint64, hash_uint64
from isotherm.llm.scoring.tokens import END_BYTE

MAX_ORDER = 5
NUM_PREDICTORS = MAX_ORDER + 1

_PRIOR = np.float32(0.4)
_CONFIDENCE_LEVELS = 12
_MAP_KNOTS = 25
_MAX_LOG_ODDS = 11.999
_LEARNING_RATE = 0.08

_BIT_POSITIONS = np.arange(8, dtype=np.int32)[:, None]
_NUM_GATES = _CONFIDENCE_LEVELS * 3


def extract_grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the n-gram ending at each byte, left-padding each text with ``END_BYTE``."""
    padding = np.full(MAX_ORDER, END_BYTE, np.uint8)
    grams = sliding_uint64(np.append(padding, data))[: len(data)] & np.uint64(
        256**NUM_PREDICTORS - 1
    )
    for pos in range(MAX_ORDER):
        idx = offsets[:-1][np.diff(offsets) > pos] + pos
        padding_bits = 8 * (MAX_ORDER - pos)
        grams[idx] = grams[idx] >> padding_bits << padding_bits | int.from_bytes(
            padding[pos:], "little"
        )
    return grams


class BitDecisions(NamedTuple):
    """The eight binary decisions of each n-gram, as arrays of shape ``(8, num_grams)``.

    ``node`` is a leading 1 followed by the preceding bits of the byte. ``slot`` is a leading 1
    followed by the preceding bits of the same nibble.
    """

    bit: np.ndarray
    node: np.ndarray
    slot: np.ndarray

    @classmethod
    def of(cls, grams: np.ndarray) -> BitDecisions:
        byte = (grams >> 8 * MAX_ORDER).astype(np.int32)
        node = (byte | 256) >> 8 - _BIT_POSITIONS
        return cls(
            byte >> 7 - _BIT_POSITIONS & 1,
            node,
            node & (1 << _BIT_POSITIONS % 4) - 1 | 1 << _BIT_POSITIONS % 4,
        )


class Predictor(NamedTuple):
    """Counts of the zeros and ones observed after each context of ``order`` bytes.

    Each nibble has its own context. For each sorted 64-bit hash in ``contexts``, ``table`` holds 16
    slots of two counts. The last context is a sentinel for all unseen contexts.
    """

    order: int
    contexts: np.ndarray
    table: np.ndarray

    @classmethod
    def of(cls, order: int, grams: np.ndarray, counts: np.ndarray) -> Predictor:
        """Count the nibbles following each context, then derive the bit counts for each slot."""
        contexts, context_idx = np.unique(
            _hash_contexts(grams, order).ravel(), return_inverse=True
        )
        contexts = np.append(contexts, np.uint64(np.iinfo(np.uint64).max))
        byte = (grams >> 8 * MAX_ORDER).astype(np.int32)
        flat_idx = 16 * context_idx + np.append(byte >> 4, byte & 15)
        prefix_counts = np.bincount(
            flat_idx, np.tile(counts, 2), 16 * len(contexts)
        ).astype(np.float32)
        table = np.zeros((len(contexts), 16, 2), np.float32)
        for width in (8, 4, 2, 1):
            table[:, width : 2 * width] = prefix_counts.reshape(-1, width, 2)
            prefix_counts = prefix_counts[0::2] + prefix_counts[1::2]
        return cls(order, contexts, table.reshape(-1, 2))

    def seen(self, grams: np.ndarray, decisions: BitDecisions) -> np.ndarray:
        """Look up the zero and one counts for each bit of each n-gram."""
        hashes = _hash_contexts(grams, self.order)
        context_idx = np.searchsorted(self.contexts, hashes)
        context_idx[self.contexts[context_idx] != hashes] = len(self.contexts) - 1
        return self.table.take(
            16 * context_idx.repeat(4, axis=0) + decisions.slot, axis=0
        )


def _hash_contexts(grams: np.ndarray, order: int) -> np.ndarray:
    """Hash the contexts of the last byte's nibbles. The second context includes the high nibble."""
    history = (grams & np.uint64(256**MAX_ORDER - 1)) >> 8 * (MAX_ORDER - order)
    return hash_uint64(
        history << 8 | np.stack([np.zeros_like(grams), grams >> 8 * MAX_ORDER + 4 | 16])
    )


class Mixer:
    """The trainable mixing weights and adaptive map, stored in one flat ``parameters`` array."""

    def __init__(self, parameters: np.ndarray | None = None):
        if parameters is None:
            initial_weights = np.repeat(
                0.5 ** np.arange(NUM_PREDICTORS, 0, -1), _NUM_GATES
            )
            parameters = np.append(initial_weights, np.zeros(256 * _MAP_KNOTS))
        self.parameters = parameters.astype(np.float32)
        self._weights = self.parameters[: NUM_PREDICTORS * _NUM_GATES].reshape(
            NUM_PREDICTORS, _NUM_GATES
        )
        self._map = self.parameters[NUM_PREDICTORS * _NUM_GATES :]
        self._squared_gradients = np.ones(len(parameters))

    def bits(self, predictors: Sequence[Predictor], grams: np.ndarray) -> np.ndarray:
        """Return the cost in bits (negative log2 probability) of each n-gram's last byte."""
        decisions = BitDecisions.of(grams)
        bit_counts = np.stack(
            [predictor.seen(grams, decisions) for predictor in predictors]
        )
        log_odds = self._predict(bit_counts, decisions)[0]
        return np.log2(1 + np.exp(np.where(decisions.bit, -log_odds, log_odds))).sum(
            axis=0
        )

    def learn(
        self, predictors: Sequence[Predictor], grams: np.ndarray, counts: np.ndarray
    ) -> None:
        """Run one AdaGrad update on a mini-batch of training n-grams.

        The occurrence being predicted is subtracted from the counts first (leave-one-out).
        Otherwise, a context seen only once would appear to be a perfect predictor.
        """
        decisions = BitDecisions.of(grams)
        one_hot = np.stack([1 - decisions.bit, decisions.bit], axis=-1).astype(
            np.float32
        )
        bit_counts = (
            np.stack([predictor.seen(grams, decisions) for predictor in predictors])
            - one_hot
        )
        log_odds, inputs, gate, knot, fraction = self._predict(bit_counts, decisions)
        error = (1 / (1 + np.exp(-log_odds)) - decisions.bit) * counts

        def sum_by_index(
            index: np.ndarray, values: np.ndarray, size: int
        ) -> np.ndarray:
            return np.bincount(index.ravel(), values.ravel(), size)

        map_gradient = sum_by_index(knot, error * (1 - fraction), len(self._map))
        map_gradient += sum_by_index(knot + 1, error * fraction, len(self._map))
        gradient = np.concatenate(
            [*(sum_by_index(gate, error * x, _NUM_GATES) for x in inputs), map_gradient]
        )
        self._squared_gradients += gradient * gradient
        self.parameters -= _LEARNING_RATE * gradient / np.sqrt(self._squared_gradients)

    def _predict(
        self, bit_counts: np.ndarray, decisions: BitDecisions
    ) -> tuple[np.ndarray, ...]:
        """Return the log odds that each bit is 1, plus the intermediate values ``learn`` needs."""
        zeros = bit_counts[..., 0]
        ones = bit_counts[..., 1]
        inputs = np.log((ones + _PRIOR) / (zeros + _PRIOR))
        # Select the gate by the longest context's frequency and how deterministic its outcomes are.
        confidence = np.minimum(
            np.frexp(zeros[-1] + ones[-1])[1], _CONFIDENCE_LEVELS - 1
        )
        gate = 3 * confidence + np.minimum(np.minimum(zeros[-1], ones[-1]), 2).astype(
            np.int32
        )
        mixed = np.einsum("pbg,pbg->bg", self._weights.take(gate, axis=1), inputs)
        mixed = np.clip(mixed, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        mixed_floor = np.floor(mixed)
        knot = (
            decisions.node * _MAP_KNOTS + _MAP_KNOTS // 2 + mixed_floor.astype(np.int32)
        )
        fraction = mixed - mixed_floor
        refined = (
            mixed
            + self._map.take(knot) * (1 - fraction)
            + self._map.take(knot + 1) * fraction
        )
        return refined, inputs, gate, knot, fraction
