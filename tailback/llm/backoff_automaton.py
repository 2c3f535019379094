"""An n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

Each n-gram corresponds to an arc and its target state, which share one 64-bit key. Weights use
interpolated absolute discounting, with additive smoothing for unigrams.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

from tailback.llm.arrays import ArrowColumn
from tailback.llm.words import ODD_MULTIPLIER, Words

DISCOUNT = 0.75
PSEUDO_COUNT = 0.1
ROOT_KEY = np.uint64(0)

# End-of-sequence token, also used as the context for a text's first word.
_EOS_TOKEN = np.uint64(0xA0761D6478BD642F)
_LABEL_MULTIPLIER = np.uint64(0xE7037ED1A0B428DB)
# The bits of a word's hash that distinguish the outgoing arcs of a non-root state.
_LABEL_MASK = np.uint64(0xFFFFFFFF)
_NO_LABEL = np.uint64(0)
_ROOT = -1
_LANE_TOKENS = 64


def hash_tokens(texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes, with an EOS token appended to each text, and their row offsets."""
    words = Words.ascii_lower(texts)
    return np.insert(
        words.hashes, words.bounds[1:], _EOS_TOKEN
    ), words.bounds + np.arange(len(words.bounds))


def arc_keys(heads: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return heads * ODD_MULTIPLIER + labels * _LABEL_MULTIPLIER


def ngrams(tokens: np.ndarray, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram heads and labels for each length up to ``order``, skipping n-grams that cross a text boundary.

    The head is the key of the arc's source state. For a unigram, it is the word's full hash.
    """
    yield tokens, np.zeros_like(tokens)
    tokens = np.insert(tokens, 0, _EOS_TOKEN)
    keys = arc_keys(tokens, _NO_LABEL)
    within_text = np.ones(len(tokens) - 1, bool)
    for length in range(2, order + 1):
        heads = keys[:-1]
        last_tokens = tokens[length - 1 :]
        labels = last_tokens & _LABEL_MASK
        yield heads[within_text], labels[within_text]
        keys = arc_keys(heads, labels)
        within_text = (within_text & (last_tokens != _EOS_TOKEN))[:-1]


class Paths(NamedTuple):
    """A batch of arc sequences. Path ``i`` starts at ``heads[i]`` and consumes ``lengths[i]`` of its ``labels``.

    ``homes`` holds the partition keys. All paths that contain a given arc have the same partition key.
    """

    homes: np.ndarray
    heads: np.ndarray
    lengths: np.ndarray
    labels: list[np.ndarray]


def ngram_paths(
    tokens: np.ndarray, order: int, hot_word_keys: np.ndarray
) -> Iterator[Paths]:
    """Yield paths that cover every n-gram of 2 to ``order`` words once, or every unigram if ``order`` is 1.

    N-grams that start at the same word form one path, partitioned by that word. The words in ``hot_word_keys``
    would skew their partitions, so each arc preceded only by hot words gets its own partition key.
    """
    *_, (heads, labels) = ngrams(tokens, min(order, 2))
    if order == 1:
        yield Paths(
            arc_keys(heads, labels), heads, np.ones(len(heads), np.uint32), [labels]
        )
        return
    labels = labels.astype(np.uint32)
    # Words with the same label share arcs, so if one is hot they must all be treated as hot.
    is_hot = pd.Index(arc_keys(tokens, _NO_LABEL) & _LABEL_MASK).isin(
        hot_word_keys & _LABEL_MASK
    )
    text_ends = np.flatnonzero(tokens == _EOS_TOKEN) + 1
    starts, after_hot = np.arange(len(tokens)), np.roll(is_hot, 1)
    remaining = np.minimum(
        np.repeat(text_ends, np.diff(text_ends, prepend=0)) - starts, order - 1
    ).astype(np.uint32)
    while len(starts):
        partition_keys = np.where(after_hot, arc_keys(heads, labels[starts]), heads)
        lengths = np.where(after_hot & is_hot[starts], 1, remaining)
        path_labels = [
            np.where(i < lengths, labels.take(starts + i, mode="clip"), 0)
            for i in range(order - 1)
        ]
        yield Paths(partition_keys, heads, lengths, path_labels)
        split = lengths < remaining
        heads, starts, remaining, after_hot = (
            partition_keys[split],
            starts[split] + 1,
            remaining[split] - 1,
            after_hot[split],
        )


class BackoffAutomaton:
    """The subset of a model reachable from a set of texts: arc keys, counts and target-state failure weights.

    Arc weights and their targets' failure arcs are computed lazily on first traversal, so neither is transferred.
    """

    def __init__(
        self,
        keys: np.ndarray,
        counts: np.ndarray,
        failure_weights: np.ndarray,
        n_tokens: int,
        n_words: int,
    ):
        self._index = pd.Index(keys)
        self._keys = np.append(keys, ROOT_KEY)
        self._counts = np.append(counts.astype(np.float64), 0.0)
        self._failure_weights = failure_weights
        self._failure = np.full(len(keys), _ROOT, np.int32)
        self._weights = np.full(len(keys) + 1, np.nan)
        self._smoothed_total = n_tokens + PSEUDO_COUNT * (n_words + 1)

    def word_counts(self, tokens: np.ndarray) -> np.ndarray:
        return self._counts[self._index.get_indexer(arc_keys(tokens, _NO_LABEL))]

    def root_weights(self, counts: np.ndarray) -> np.ndarray:
        """Return the smoothed unigram log10 probabilities for the given word counts."""
        return np.log10((counts + PSEUDO_COUNT) / self._smoothed_total)

    def traverse(self, tokens: np.ndarray, order: int) -> np.ndarray:
        """Compute the log10 probability of each token from ``hash_tokens`` in one left-to-right pass.

        Tokens are split into lanes processed in lockstep, so a long text is no slower than many short ones.
        A state depends on the last ``order - 1`` tokens, so each lane starts that much earlier to recover its state.
        """
        context_size = order - 1
        n_lanes = -(-len(tokens) // _LANE_TOKENS)
        padded = np.full(context_size + n_lanes * _LANE_TOKENS, _EOS_TOKEN)
        padded[context_size : context_size + len(tokens)] = tokens
        states = np.full(n_lanes, _ROOT)
        weights = np.empty((context_size + _LANE_TOKENS, n_lanes))
        for step in range(context_size + _LANE_TOKENS):
            states, weights[step] = self._advance(
                states, padded[step::_LANE_TOKENS][:n_lanes].copy()
            )
        return weights[context_size:].T.ravel()[: len(tokens)]

    def _advance(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token per state and return the next states and transition weights."""
        at_root = states == _ROOT
        keys = np.where(
            at_root,
            arc_keys(tokens, _NO_LABEL),
            arc_keys(self._keys[states], tokens & _LABEL_MASK),
        )
        targets = self._index.get_indexer(keys)
        weights = self._weights[targets]
        weights[at_root] = self.root_weights(self._counts[targets[at_root]])
        backoff_indices = np.flatnonzero(np.isnan(weights))
        if len(backoff_indices):
            states = states[backoff_indices]
            arcs = targets[backoff_indices]
            next_states, log_probs = self._advance(
                self._failure[states], tokens[backoff_indices]
            )
            log_probs += self._failure_weights[states]
            new = np.flatnonzero(arcs != _ROOT)
            states, arcs = states[new], arcs[new]
            log_probs[new] = np.log10(
                (self._counts[arcs] - DISCOUNT) / self._counts[states]
                + 10 ** log_probs[new]
            )
            self._weights[arcs], self._failure[arcs] = log_probs[new], next_states[new]
            next_states[new] = arcs
            targets[backoff_indices], weights[backoff_indices] = next_states, log_probs
        return targets, weights
