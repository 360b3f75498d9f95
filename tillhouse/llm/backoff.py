"""Weighted automaton with failure arcs for the subset of an n-gram model reachable from one block of texts.

Each state is a history seen in training, and the root is the empty history. Each observed n-gram is an arc from its
history. Any other token is consumed after following failure arcs, each of which drops the oldest token of the history
and applies its backoff weight (Allauzen, Mohri and Roark, ACL 2003).
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd

# End-of-text token. As a history, it marks the start of the next text.
END = 0

_ROOT = 0
_NO_NGRAM = 0
_LANE_TOKENS = 256
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Ngrams:
    """Dictionary-encoded n-grams of one length: distinct ``keys`` and the key index (``which``) at each end position.

    Keys are ordered by first occurrence, so access to derived arrays is nearly sequential. The first key is a
    placeholder for positions where no n-gram ends.
    """

    keys: np.ndarray
    which: np.ndarray

    def first_positions(self) -> np.ndarray:
        """Return the end position of each key's first occurrence, excluding the placeholder."""
        running_max = np.maximum.accumulate(self.which)
        return 1 + np.flatnonzero(running_max[1:] != running_max[:-1])


@dataclass(frozen=True)
class TokenStream:
    """Concatenated ``tokens``: a leading END, then each END-terminated text. ``hashes`` maps token IDs to hashes."""

    tokens: np.ndarray
    hashes: np.ndarray
    lengths: np.ndarray

    def ngrams(self, length: int) -> Ngrams:
        """Return the n-grams contained in a single text, including the END that precedes it."""
        if length == 1:
            codes, unique_tokens = pd.factorize(
                np.append(np.int32(-1), self.tokens[1:]), size_hint=len(self.hashes)
            )
            return Ngrams(self.hashes[unique_tokens], codes)
        token_hashes = self.hashes.take(self.tokens)
        keys = token_hashes.copy()
        for lag in range(1, length):
            keys ^= keys >> np.uint64(32)
            keys *= _ODD_MULTIPLIER
            keys[lag:] += token_hashes[:-lag]
        text_starts = 1 + np.cumsum(self.lengths) - self.lengths
        keys[0] = _NO_NGRAM
        for offset in range(length - 2):
            keys[(text_starts + offset)[self.lengths > offset]] = _NO_NGRAM
        codes, keys = pd.factorize(keys)
        return Ngrams(keys, codes)

    def total(self, token_values: np.ndarray) -> np.ndarray:
        """Sum ``token_values`` by text. Expects one value per stream position."""
        return np.add.reduceat(token_values[1:], np.cumsum(self.lengths) - self.lengths)


@dataclass(frozen=True)
class Smoothing:
    """Hierarchical Dirichlet smoothing: ``P(w | h) = (c(hw) + m P(w | shorter h)) / (c(h) + m)``.

    The prior mass ``m`` grows with the history count, mirroring the growth in distinct continuations under Heaps' law.
    At the root, a pseudocount of 0.5 is added to each token and to a single class for all out-of-vocabulary tokens.
    """

    train_tokens: int
    distinct_tokens: int
    prior_scale: float = 16.0
    prior_growth: float = 0.7

    def unigram(self, counts: np.ndarray | int) -> np.ndarray:
        """Return the smoothed unigram probabilities for the given token counts."""
        return (counts + 0.5) / (self.train_tokens + 0.5 * (self.distinct_tokens + 1))

    def backoff(self, history_counts: np.ndarray) -> np.ndarray:
        """Return the backoff weights ``m / (c(h) + m)``, the probability mass reserved for the next lower order."""
        return 1 / (1 + history_counts ** (1 - self.prior_growth) / self.prior_scale)


class BackoffAutomaton:
    """The states and arcs reachable from a stream. ``get_counts(length, keys)`` returns n-gram training counts."""

    def __init__(
        self,
        stream: TokenStream,
        get_counts: Callable[[int, np.ndarray], np.ndarray],
        order: int,
        smoothing: Smoothing,
    ):
        self._order = order
        self._labels = len(stream.hashes)
        self._unknown_weight = np.log10(smoothing.unigram(0))
        self.token_counts = np.zeros(self._labels, np.int64)

        state_counts = np.zeros(1, np.int64)
        state_probability = np.ones(1)
        state_backoff = np.ones(1)
        failure = np.array([_ROOT], np.int32)
        state_at = np.full(len(stream.tokens), _ROOT, np.int32)
        start, arcs = _ROOT, []
        for length in range(1, order + 1):
            ngrams = stream.ngrams(length)
            all_counts = get_counts(length, ngrams.keys[1:])
            is_seen = all_counts > 0
            positions = ngrams.first_positions()[is_seen]
            counts = all_counts[is_seen]
            label = stream.tokens[positions]
            history = state_at[positions - 1]
            suffix = state_at[positions]

            if length == 1:
                self.token_counts[label] = counts
                probability = smoothing.unigram(counts)
            else:
                backoff = state_backoff[history]
                probability = (1 - backoff) * counts / state_counts[
                    history
                ] + backoff * state_probability[suffix]

            target = suffix
            if length < order:
                states = np.where(
                    is_seen,
                    len(failure) + np.cumsum(is_seen, dtype=np.int32) - 1,
                    _ROOT,
                )
                target = states[is_seen]
                state_at = np.append(np.int32(_ROOT), states)[ngrams.which]
                start = state_at[-1] if length == 1 else start
                state_at[0] = start
                state_counts = np.concatenate([state_counts, counts])
                state_probability = np.concatenate([state_probability, probability])
                state_backoff = np.concatenate(
                    [state_backoff, smoothing.backoff(counts)]
                )
                failure = np.concatenate([failure, suffix])
            arcs.append(
                (
                    self._arc_key(history, label),
                    np.log10(probability),
                    np.where(label == END, start, target),
                )
            )

        keys, self._arc_weight, self._arc_target = map(np.concatenate, zip(*arcs))
        self._arcs = pd.Index(keys)
        self._failure = failure
        self._failure_weight = np.log10(state_backoff)

    def _arc_key(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return states.astype(np.int64) * self._labels + tokens

    def _advance(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance each state by one token, in place, and return the summed weights of the arcs taken."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arc_indices = self._arcs.get_indexer(
                self._arc_key(states[pending], tokens[pending])
            )
            has_arc = arc_indices >= 0
            weights[pending[has_arc]] += self._arc_weight[arc_indices[has_arc]]
            states[pending[has_arc]] = self._arc_target[arc_indices[has_arc]]
            pending = pending[~has_arc]
            is_unknown = states[pending] == _ROOT
            weights[pending[is_unknown]] += self._unknown_weight
            pending = pending[~is_unknown]
            weights[pending] += self._failure_weight[states[pending]]
            states[pending] = self._failure[states[pending]]
        return weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token, computed in a single stateful left-to-right pass.

        The stream is split into lanes that advance in lockstep. A state depends only on the last ``order - 1`` tokens,
        so a lane primed with those tokens starts in exactly the state where the previous lane ends.
        """
        lane_starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.full(len(lane_starts), _ROOT)
        offsets = range(1 - self._order, _LANE_TOKENS)
        weights = [
            self._advance(states, tokens.take(lane_starts + offset, mode="clip"))
            for offset in offsets
        ]
        return np.column_stack(weights[self._order - 1 :]).ravel()[: len(tokens)]
