"""A gated logistic mixer followed by an adaptive probability map (APM), both updated online while scoring a text.

All log odds refer to the observed bit. The mixer and APM are symmetric in sign, so the opposite bit would have been
assigned the complementary probability.

Each predictor's output is quantized to one of a few levels. The mixer's entire input for a bit, its gate and the four
levels, is therefore encoded as one small integer: the context id. Context counts are sufficient statistics for any
amount of training text.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

N_PREDICTORS, N_GATES = 4, 14
# Levels range from -TOP_LEVEL to TOP_LEVEL. Quantization is finest near zero log odds, where it matters most.
TOP_LEVEL = 12
N_LEVELS = 2 * TOP_LEVEL + 1
N_LEVEL_COMBINATIONS = N_LEVELS**N_PREDICTORS
_LEVEL_SCALE, _LEVEL_SPREAD = 0.55, 3.6

# Number of APM bins per unit of log odds, and on each side of zero.
_BINS_PER_UNIT, _MAP_REACH = 8, 80
_BIN_PROBABILITIES = 1 / (
    1 + np.exp(-np.arange(-_MAP_REACH, _MAP_REACH + 1) / _BINS_PER_UNIT)
)
_MAP_BLEND_WEIGHT = 0.25
# Per bin: the pseudocount given to the mixer's own probability, and the cap on the count carried over from training.
_MAP_PRIOR, _MAP_MEMORY = 32, 512
_PRIOR_WEIGHT = 0.3
_LEARNING_RATE, _MAX_STEP = 2e-3, 0.1
# The mixer and APM are updated after each chunk of this many bits.
_STRETCH = 1024
_TEXT_BATCH_SIZE = 40


def quantize_log_odds(log_odds: np.ndarray) -> np.ndarray:
    return (
        np.rint(_LEVEL_SPREAD * np.arcsinh(log_odds / _LEVEL_SCALE))
        .clip(-TOP_LEVEL, TOP_LEVEL)
        .astype(np.int8)
    )


def _build_log_odds_table(n_predictors: int) -> np.ndarray:
    """Build a lookup table of mixer inputs for every combination of the predictors' quantized levels."""
    values = (
        _LEVEL_SCALE * np.sinh(np.arange(-TOP_LEVEL, TOP_LEVEL + 1) / _LEVEL_SPREAD)
    ).astype(np.float32)
    return np.stack(
        np.meshgrid(*[values] * n_predictors, indexing="ij"), axis=-1
    ).reshape(-1, n_predictors)


def _to_bin_indices(log_odds: np.ndarray) -> np.ndarray:
    bins = np.rint(_BINS_PER_UNIT * log_odds)
    bins += _MAP_REACH
    return bins.clip(0, 2 * _MAP_REACH, out=bins).astype(np.intp)


def _take_rows(
    table: np.ndarray, indices: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Return the rows at ``indices``, which must be in bounds. Wrap mode minimizes NumPy's bounds checking."""
    return table.take(indices, axis=0, out=out, mode="wrap")


def _fit_logistic_weights(inputs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit a logistic regression using damped Newton steps, with light L2 regularization towards the prior weights."""
    weights = np.full(N_PREDICTORS, _PRIOR_WEIGHT)
    l2_penalty = 10
    for _ in range(50):
        errors = (1 - np.tanh(inputs @ weights / 2)) / 2
        hessian = (
            inputs.T * (counts * errors * (1 - errors))
        ) @ inputs + l2_penalty * np.eye(N_PREDICTORS)
        step = np.linalg.solve(
            hessian, (counts * errors) @ inputs - l2_penalty * (weights - _PRIOR_WEIGHT)
        )
        weights += step / max(1, 4 * abs(step).max())
        if abs(step).max() < 1e-6:
            break
    return weights


class Mixer(NamedTuple):
    """Model state: a weight vector for each gate and a count of observed bits for each APM bin."""

    weights: np.ndarray
    outcomes: np.ndarray

    @classmethod
    def fitted(cls, context_counts: np.ndarray) -> "Mixer":
        """Fit the mixer weights and APM counts to the given context counts."""
        inputs = _build_log_odds_table(N_PREDICTORS).astype(np.float64)
        weights = []
        outcomes = _MAP_PRIOR * _BIN_PROBABILITIES
        for counts in context_counts.reshape(N_GATES, N_LEVEL_COMBINATIONS):
            seen = np.flatnonzero(counts)
            weights.append(_fit_logistic_weights(inputs[seen], counts[seen]))
            outcomes += np.bincount(
                _to_bin_indices(inputs[seen] @ weights[-1]), counts[seen], len(outcomes)
            )
        return cls(
            np.array(weights, np.float32),
            outcomes * np.minimum(1, _MAP_MEMORY / (outcomes + outcomes[::-1])),
        )


class StreamScorer:
    """Scores a stream of texts, each from the initial state ``start``. Results are independent of block boundaries."""

    def __init__(self, start: Mixer):
        self._inputs = _build_log_odds_table(N_PREDICTORS)
        self._errors = (
            (1 - _BIN_PROBABILITIES)
            .astype(np.float32)[:, None]
            .repeat(N_PREDICTORS, axis=1)
        )
        # Texts in a batch share flattened gate and bin arrays, so each needs its own offset into them.
        text_indices = np.arange(_TEXT_BATCH_SIZE).repeat(_STRETCH)
        self._first_gates = N_GATES * text_indices.astype(np.int32)
        self._first_bins = len(_BIN_PROBABILITIES) * text_indices
        self._fresh = self._unfinished = *start, np.zeros(())
        self._unread = np.zeros(0, np.int32)

    def read(self, context_ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each text that ends in this block. Texts are scored in batches."""
        starts = np.append(0, ends + len(self._unread))
        context_ids = np.concatenate(
            [self._unread, context_ids, np.zeros(_STRETCH, np.int32)]
        )
        lengths = np.diff(starts, append=len(context_ids) - _STRETCH)
        lengths[-1] -= lengths[-1] % _STRETCH
        self._unread = context_ids[starts[-1] + lengths[-1] : -_STRETCH].copy()

        weights, outcomes, bits = states = [
            np.repeat(initial[None], len(starts), axis=0) for initial in self._fresh
        ]
        weights[0], outcomes[0], bits[0] = self._unfinished
        windows = sliding_window_view(context_ids, _STRETCH)
        for offset in range(0, lengths.max(), _STRETCH):
            active = np.flatnonzero(lengths > offset)
            for batch_start in range(0, len(active), _TEXT_BATCH_SIZE):
                batch = active[batch_start : batch_start + _TEXT_BATCH_SIZE]
                chunks = windows[starts[batch] + offset]
                # Pad past the end of a text with zero log odds, which do not affect learning and cost exactly one bit each.
                for chunk, n_remaining in zip(
                    chunks, (lengths[batch] - offset).tolist()
                ):
                    chunk[n_remaining:] = N_LEVEL_COMBINATIONS // 2
                weights[batch], outcomes[batch], cost = self._learn(
                    weights[batch], outcomes[batch], chunks
                )
                bits[batch] += cost
        self._unfinished = [state[-1] for state in states]
        return (bits - -lengths % _STRETCH)[:-1]

    def _learn(
        self, weights: np.ndarray, outcomes: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Score one chunk per text and return the updated weights, updated APM counts and cost in bits."""
        context_ids = chunks.ravel()
        gates = context_ids // N_LEVEL_COMBINATIONS
        inputs = _take_rows(self._inputs, context_ids - gates * N_LEVEL_COMBINATIONS)
        gates = (gates + self._first_gates[: len(gates)]).astype(np.intp)
        terms = _take_rows(weights.reshape(-1, N_PREDICTORS), gates)
        terms *= inputs
        # Sum pairs of adjacent floats as complex numbers, which halves the work in the slowest steps.
        pairs = terms.view(np.complex64).T
        partial_sums = pairs[0] + pairs[1]
        bins = _to_bin_indices(partial_sums.real + partial_sums.imag)

        _take_rows(self._errors, bins, out=terms)
        terms *= inputs
        gradients = np.zeros_like(weights)
        for sums, pair in zip(gradients.view(np.complex64).reshape(-1, 2).T, pairs):
            np.add.at(sums, gates, pair)
        steps = (_LEARNING_RATE * gradients).clip(-_MAX_STEP, _MAX_STEP)

        bins += self._first_bins[: len(bins)]
        bin_counts = np.bincount(bins, minlength=outcomes.size).reshape(outcomes.shape)
        refined_probs = (
            1 - _MAP_BLEND_WEIGHT
        ) * _BIN_PROBABILITIES + _MAP_BLEND_WEIGHT * outcomes / (
            outcomes + outcomes[:, ::-1]
        )
        return (
            weights + steps,
            outcomes + bin_counts,
            -(bin_counts * np.log2(refined_probs)).sum(axis=1),
        )
