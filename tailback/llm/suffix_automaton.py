"""Word-level suffix automaton over a set of passages (Blumer et al., 1985)."""

from collections.abc import Iterable
from itertools import chain, count

import numpy as np

# Schema of a serialized automaton.
AUTOMATON_SCHEMA = "words binary, states binary, arcs binary"

# Separates passages. No word maps to this symbol, so matches cannot cross passage boundaries.
_SEPARATOR = 0


def build_automaton(passages: Iterable[bytes]) -> dict[str, bytes]:
    """Build an automaton that accepts any contiguous word sequence within a passage, serialized as flat arrays."""
    vocabulary, sequence = {}, []
    for passage in passages:
        sequence += [
            vocabulary.setdefault(word, len(vocabulary) + 1) for word in passage.split()
        ]
        sequence.append(_SEPARATOR)
    arcs, links, lengths, last = [{}], [-1], [0], 0
    for symbol in sequence:
        state, last = last, len(arcs)
        arcs.append({})
        links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and (target := arcs[state].setdefault(symbol, last)) == last:
            state = links[state]
        if state < 0:
            continue
        if lengths[target] == lengths[state] + 1:
            links[last] = target
            continue
        clone = len(arcs)
        arcs.append(arcs[target].copy())
        links.append(links[target])
        lengths.append(lengths[state] + 1)
        links[target] = links[last] = clone
        while state >= 0 and arcs[state][symbol] == target:
            arcs[state][symbol] = clone
            state = links[state]
    labels_then_targets = chain(
        chain.from_iterable(arcs), chain.from_iterable(map(dict.values, arcs))
    )
    return {
        "words": b" ".join(vocabulary),
        "states": np.array([links, lengths, list(map(len, arcs))], np.int32).tobytes(),
        "arcs": np.fromiter(labels_then_targets, np.int32).tobytes(),
    }


class SuffixAutomaton:
    """A suffix automaton deserialized from ``build_automaton`` output, used to match texts."""

    def __init__(self, words: bytes, states: bytes, arcs: bytes):
        links, lengths, out_degrees = np.frombuffer(states, np.int32).reshape(3, -1)
        labels, targets = np.frombuffer(arcs, np.int32).reshape(2, -1)
        # Each arc is keyed by its word's offset plus its source state.
        self._offsets = dict(zip(words.split(), count(len(links), len(links))))
        keys = labels.astype(np.int64) * len(links) + np.repeat(
            np.arange(len(links)), out_degrees
        )
        self._arcs = dict(zip(keys.tolist(), targets.tolist()))
        self._links = links.tolist()
        self._lengths = lengths.tolist()

    def matching_statistics(self, words: Iterable[bytes]) -> list[int]:
        """For each word, return the length of the longest sequence ending there that occurs in an indexed passage."""
        get_target = self._arcs.get
        links = self._links
        lengths = self._lengths
        state, match_length, match_lengths = 0, 0, []
        for offset in map(self._offsets.get, words):
            if offset is None:
                state, match_length = 0, 0
            else:
                while (target := get_target(offset + state)) is None:
                    state = links[state]
                    match_length = lengths[state]
                state, match_length = target, match_length + 1
            match_lengths.append(match_length)
        return match_lengths
