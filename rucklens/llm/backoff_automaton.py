"""A smoothed n-gram model as a weighted automaton with failure arcs, for one batch of texts.

A state is a token history. It has an arc for each token that followed it in training, and a
failure arc that backs off to the history without its oldest token (Allauzen, Mohri and Roark,
2003). Smoothing uses a Dirichlet prior (MacKay and Peto, 1995) whose mass ``m`` grows with the
history's count::

    P(w | h) = (c(h w) + m(h) * P(w | shorter h)) / (c(h) + m(h))

Scoring a text only requires the counts of its own n-grams, so the part of the automaton reachable
from a batch is built without loading the full model. The failure arc has weight ``m / (c + m)``.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from rucklens.llm import arrays

#: End-of-text token. As a history, it marks the start of the next text.
END_TOKEN = np.uint64(0xE0D0_E0D0_E0D0_E0D0)

#: Sentinel key for an n-gram that would span two texts.
CROSS_BOUNDARY_KEY = np.uint64(0)

_ROOT = 0
_LANE_TOKENS = 128


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters: unigram pseudocount ``added``, prior mass ``m = strength * c ** growth``."""

    added: float = 0.5
    strength: float = 8.0
    growth: float = 0.75


class TokenTotals(NamedTuple):
    """Total and distinct token counts in the training data."""

    tokens: int
    distinct: int


def token_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat stream of word hashes and the per-text offsets.

    :data:`END_TOKEN` starts the stream and ends each text. Offsets exclude the leading token.
    """
    words = arrays.split_words(pc.ascii_lower(texts))
    return np.insert(words.hashes(), words.bounds, END_TOKEN), words.bounds + np.arange(
        len(texts) + 1
    )


def ngram_keys(stream: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """For each length up to ``order``, yield the keys of the n-grams ending at each token."""
    keys = stream
    yield keys
    for length in range(2, order + 1):
        crosses_boundary = (keys == CROSS_BOUNDARY_KEY) | (stream == END_TOKEN) & (
            length > 2
        )
        extended = np.where(
            crosses_boundary[:-1],
            CROSS_BOUNDARY_KEY,
            _extend_ngram_keys(keys[:-1], stream[1:]),
        )
        keys = np.concatenate([[CROSS_BOUNDARY_KEY], extended])
        yield keys


@dataclass(frozen=True)
class Automaton:
    """A backoff automaton stored as a root entry followed by one entry per n-gram seen in training.

    Each entry holds the n-gram's arc and, if the n-gram is also a history, its state. The arc of
    entry ``i`` has weight ``weight[i]`` and leads to state ``target[i]``. The failure arc from
    state ``i`` has weight ``failure_weight[i]`` and leads to ``failure[i]``. The root's failure
    weight is the out-of-vocabulary token weight. All weights are base-10 logarithms.
    """

    keys: pd.Index
    weight: np.ndarray
    target: np.ndarray
    failure: np.ndarray
    failure_weight: np.ndarray
    order: int

    @classmethod
    def build(
        cls,
        stream: np.ndarray,
        counts: Sequence[np.ndarray],
        totals: TokenTotals,
        smoothing: Smoothing,
    ) -> "Automaton":
        """Build the automaton for ``stream``.

        For each n-gram length, ``counts`` holds the training counts of the sorted distinct keys.
        """
        order = len(counts)
        unigram_mass = totals.tokens + smoothing.added * (totals.distinct + 1)
        size = 1 + sum(map(np.count_nonzero, counts))
        entry_keys = np.zeros(size, np.uint64)
        probability = np.ones(size)
        entry_counts = np.ones(size)
        target = np.zeros(size, np.int32)
        failure = np.zeros(size, np.int32)

        def prior_mass(count: np.ndarray) -> np.ndarray:
            return smoothing.strength * count**smoothing.growth

        next_entry = 1
        entry_by_position = np.full(len(stream), _ROOT, np.int32)
        for length, (keys, count) in enumerate(
            zip(ngram_keys(stream, order), counts), 1
        ):
            unique_keys, inverse = np.unique(keys, return_inverse=True)
            is_known = count > 0
            positions = np.empty(len(unique_keys), np.int64)
            positions[inverse] = np.arange(len(keys))
            positions, count = positions[is_known], count[is_known]
            entries = np.arange(next_entry, next_entry + len(count))
            suffix = entry_by_position[positions]
            history = entry_by_position[positions - 1]

            entry_keys[entries], entry_counts[entries], failure[entries] = (
                unique_keys[is_known],
                count,
                suffix,
            )
            if length == 1:
                probability[entries] = (count + smoothing.added) / unigram_mass
            else:
                history_count = entry_counts[history]
                prior = prior_mass(entry_counts[history])
                probability[entries] = (count + prior * probability[suffix]) / (
                    history_count + prior
                )
            is_state = (length < order) & (
                (stream[positions] != END_TOKEN) | (length == 1)
            )
            target[entries] = np.where(is_state, entries, target[suffix])

            entry_by_key = np.full(len(unique_keys), _ROOT, np.int32)
            entry_by_key[is_known] = entries
            next_entry = next_entry + len(entries)
            entry_by_position = entry_by_key[inverse]

        backoff_weight = prior_mass(entry_counts) / (
            entry_counts + prior_mass(entry_counts)
        )
        backoff_weight[_ROOT] = smoothing.added / unigram_mass
        arc_arrays = np.log10(probability), target, failure, np.log10(backoff_weight)
        return cls(pd.Index(entry_keys), *arc_arrays, order)

    def traverse(self, stream: np.ndarray) -> np.ndarray:
        """Return the log probability of each token after the first, in one left-to-right pass.

        The stream is split into lanes for vectorised traversal. A state depends on at most
        ``order - 1`` tokens, so that many warm-up tokens put each lane in the correct start state.
        """
        warmup = self.order - 1
        padded = np.concatenate(
            [np.full(warmup, END_TOKEN), stream[1:], np.full(_LANE_TOKENS, END_TOKEN)]
        )
        lanes = np.lib.stride_tricks.sliding_window_view(padded, warmup + _LANE_TOKENS)
        lanes = lanes[::_LANE_TOKENS]
        states = np.full(len(lanes), _ROOT, np.int32)
        log_probs = np.column_stack([self._step(states, tokens) for tokens in lanes.T])
        return log_probs[:, warmup:].ravel()[: len(stream) - 1]

    def from_root(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's unigram log probability and whether it is in the vocabulary."""
        arcs = self.keys.get_indexer(tokens)
        return (
            np.where(arcs > 0, self.weight[arcs], self.failure_weight[_ROOT]),
            arcs > 0,
        )

    def _step(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance ``states`` in place, backing off until an arc matches, and return the summed weights."""
        log_probs = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            histories = self.keys.values[states[pending]]
            arcs = self.keys.get_indexer(_extend_ngram_keys(histories, tokens[pending]))
            matched = pending[arcs > 0]
            unmatched = pending[arcs <= 0]
            log_probs[matched] += self.weight[arcs[arcs > 0]]
            states[matched] = self.target[arcs[arcs > 0]]
            log_probs[unmatched] += self.failure_weight[states[unmatched]]
            pending = unmatched[states[unmatched] != _ROOT]
            states[pending] = self.failure[states[pending]]
        return log_probs


def _extend_ngram_keys(histories: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Return the key of each history extended by a token. For the root (key 0), this is the token."""
    return arrays.mix64(histories) + tokens
