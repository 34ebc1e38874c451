"""Bit-by-bit reference implementation of the context-mixing model. Only the symbol encoding is passed in."""

import math
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from tests.llm.corpora import words


def _sigmoid(log_odds: float) -> float:
    return 1 / (1 + math.exp(-log_odds))


def _quantize_count(count: int) -> int:
    shift = max(0, count.bit_length() - 5)
    return count >> shift << shift


def _counts_to_feature(zeros: int, ones: int) -> float:
    level = round(3.6 * math.asinh(math.log((ones + 0.4) / (zeros + 0.4)) / 0.55))
    return 0.55 * math.sinh(max(-12, min(12, level)) / 3.6)


def _confidence_bucket(zeros: int, ones: int) -> int:
    if zeros and ones:
        return 4 + (zeros + ones >= 6) + (zeros + ones >= 32)
    return min(3, (zeros + ones).bit_length())


class ReferenceModel:
    def __init__(
        self,
        training_texts: list,
        dictionary,
        codes: list[int],
        code_lengths: list[int],
    ):
        self._symbols = cache(
            lambda word: next(dictionary.spell(pa.array([word]), 1 << 30))[32:].tolist()
        )
        self._bits = [
            f"{code:032b}"[:length] for code, length in zip(codes, code_lengths)
        ]
        self._counts = Counter(
            (context, bits[: depth + 1])
            for text in training_texts
            for _, contexts, bits in self._events(text)
            for context in contexts
            for depth in range(len(bits))
        )

    def _events(self, text) -> Iterator[tuple[bool, list, str]]:
        """Yield, for each symbol, whether it is word-internal, its four contexts and its bits."""
        history, prefix_bytes = self._symbols(""), b""
        for word in [*words(text), ""]:
            symbols = self._symbols(word)[: -1 if word else None]
            for position, symbol in enumerate(symbols):
                suffix = tuple(byte & 31 for byte in (bytes(3) + prefix_bytes)[-3:])
                contexts = enumerate([tuple(history[-32:]), (), suffix[1:], suffix])
                yield position > 0, [
                    (context_id, position > 0, context)
                    for context_id, context in contexts
                ], self._bits[symbol]
                history, prefix_bytes = (
                    symbols[: position + 1],
                    word.encode()[: position + 1 if len(symbols) > 1 else None],
                )

    def _predictions(
        self, text, left_out: int
    ) -> Iterator[tuple[int, np.ndarray, int]]:
        """Yield, for each bit, the mixer's gate index, each context's log odds of a 1, and the observed bit."""
        for is_word_internal, contexts, bits in self._events(text):
            for depth, bit in enumerate(bits):
                counts = [
                    [
                        _quantize_count(
                            self._counts[context, bits[:depth] + branch]
                            - left_out * (branch == bit)
                        )
                        for branch in "01"
                    ]
                    for context in contexts
                ]
                features = [
                    _counts_to_feature(*pair) * (depth < max_depth)
                    for pair, max_depth in zip(counts, (32, 32, 11, 7))
                ]
                yield 7 * is_word_internal + _confidence_bucket(*counts[0]), np.array(
                    features
                ), int(bit)

    def slopes(self, training_texts: list, weights: np.ndarray) -> np.ndarray:
        """Return the log-likelihood gradient over the training texts, using leave-one-out counts for each symbol."""
        gradient = np.zeros(weights.shape)
        for text in training_texts:
            for gate, features, bit in self._predictions(text, left_out=1):
                gradient[gate] += (bit - _sigmoid(weights[gate] @ features)) * features
        return gradient

    def bits(self, text, weights: np.ndarray, outcome_counts: np.ndarray) -> float:
        total_bits = 0.0
        gradient = np.zeros(weights.shape)
        new_counts = np.zeros(len(outcome_counts))
        for n_read, (gate, features, bit) in enumerate(
            self._predictions(text, left_out=0), start=1
        ):
            logit_bin = max(-80, min(80, round(8 * (weights[gate] @ features))))
            mixed_prob = _sigmoid(logit_bin / 8)
            calibrated_prob = outcome_counts[80 + logit_bin] / (
                outcome_counts[80 + logit_bin] + outcome_counts[80 - logit_bin]
            )
            prob_one = 0.75 * mixed_prob + 0.25 * calibrated_prob
            total_bits -= math.log2(prob_one if bit else 1 - prob_one)
            gradient[gate] += (bit - mixed_prob) * features
            new_counts[80 + (logit_bin if bit else -logit_bin)] += 1
            if n_read % 1024 == 0:
                weights = weights + (0.002 * gradient).clip(-0.1, 0.1)
                outcome_counts = outcome_counts + new_counts
                gradient = 0 * gradient
                new_counts = 0 * new_counts
        return total_bits
