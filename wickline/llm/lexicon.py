"""Fuzzy matching of words against a lexicon, using Levenshtein automata over a trie."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

STEM_WILDCARD = "*"
_START, _UNKNOWN = 1, -1
_MAX_STATES = 100_000

Positions = tuple[tuple[int, int], ...]


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance: 0 for short terms and stems, to avoid false positives."""
    if term.endswith(STEM_WILDCARD) or len(term) < 5:
        return 0
    return 1 if len(term) < 9 else 2


class FuzzyMatcher:
    """Matches words by intersecting a lexicon's trie with each word's Levenshtein automaton.

    A state is the set of trie nodes reachable by editing the prefix read so far, each with its
    minimum edit distance. States and transitions are computed lazily and cached in a table, so all
    words in a batch advance together, with one vectorized operation per character.

    A term that ends in ``*`` is a stem, which matches any word with that prefix.
    """

    def __init__(self, terms: Sequence[str]):
        self._alphabet = np.array(
            sorted({ord(char) for term in terms for char in term}), int
        )
        symbols = {
            chr(code_point): symbol
            for symbol, code_point in enumerate(self._alphabet.tolist())
        }
        self._children: list[dict[int, int]] = [{}]
        self._most_edits = [max(map(allowed_edits, terms), default=0)]
        self._term_at: dict[int, tuple[int, int]] = {}
        self._stem_at: dict[int, int] = {}
        for term_index, term in enumerate(terms):
            node = self._insert(
                [symbols[char] for char in term.removesuffix(STEM_WILDCARD)], term
            )
            if term.endswith(STEM_WILDCARD):
                wildcard_node = self._new_node()
                self._stem_at[node] = self._stem_at[wildcard_node] = wildcard_node
                node = wildcard_node
            self._term_at[node] = term_index, allowed_edits(term)
        self._forget_states()

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each word's closest matching term (-1 if none) and the edit distance."""
        if len(self._states) > _MAX_STATES:
            self._forget_states()
        lengths = pc.utf8_length(words).to_numpy()
        code_points = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), "<u4"
        )
        symbol_lookup = np.full(0x110000, len(self._alphabet), np.int32)
        symbol_lookup[self._alphabet] = np.arange(len(self._alphabet))
        offsets = np.cumsum(lengths) - lengths
        states = np.full(len(words), _START)
        active, depth = np.flatnonzero(lengths), 0
        while len(active):
            symbols = symbol_lookup[code_points[offsets[active] + depth]]
            states[active] = self._advance(states[active], symbols)
            depth += 1
            active = active[~self._settled[states[active]] & (lengths[active] > depth)]
        edits, term_indices = self._verdicts[states].T
        return term_indices, edits

    def _new_node(self) -> int:
        self._children.append({})
        self._most_edits.append(0)
        return len(self._children) - 1

    def _insert(self, symbols: list[int], term: str) -> int:
        node = 0
        for symbol in symbols:
            if symbol not in self._children[node]:
                self._children[node][symbol] = self._new_node()
            node = self._children[node][symbol]
            self._most_edits[node] = max(self._most_edits[node], allowed_edits(term))
        return node

    def _forget_states(self) -> None:
        self._states: list[Positions] = []
        self._numbers: dict[Positions, int] = {}
        self._moves = np.full((1, len(self._alphabet) + 1), _UNKNOWN, np.int32)
        self._verdicts = np.zeros((1, 2), np.int32)
        self._settled = np.zeros(1, bool)
        self._number(())
        self._number(self._closure([(0, 0)]))

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        uncached = self._moves[states, symbols] == _UNKNOWN
        for state, symbol in set(
            zip(states[uncached].tolist(), symbols[uncached].tolist())
        ):
            next_state = self._number(self._step(self._states[state], symbol))
            self._moves[state, symbol] = next_state
        return self._moves[states, symbols]

    def _step(self, positions: Positions, symbol: int) -> Positions:
        """Consume one symbol as a match, a substitution or an insertion."""
        reachable = []
        for node, edits in positions:
            children = self._children[node]
            if symbol in children:
                reachable.append((children[symbol], edits))
            if node in self._stem_at:
                reachable.append((self._stem_at[node], edits))
            if edits < self._most_edits[node]:
                reachable += [
                    (next_node, edits + 1) for next_node in (node, *children.values())
                ]
        return self._closure(reachable)

    def _closure(self, stack: list[tuple[int, int]]) -> Positions:
        """Return the epsilon closure over deletions and wildcards, with minimum edits per node."""
        min_edits: dict[int, int] = {}
        while stack:
            node, edits = stack.pop()
            if edits < min_edits.get(node, self._most_edits[node] + 1):
                min_edits[node] = edits
                if node in self._stem_at:
                    stack.append((self._stem_at[node], edits))
                if edits < self._most_edits[node]:
                    stack += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]
        return tuple(sorted(min_edits.items()))

    def _number(self, positions: Positions) -> int:
        if positions in self._numbers:
            return self._numbers[positions]
        state = self._numbers[positions] = len(self._states)
        self._states.append(positions)
        if state == len(self._moves):
            self._moves = np.concatenate(
                [self._moves, np.full_like(self._moves, _UNKNOWN)]
            )
            self._verdicts = np.concatenate([self._verdicts, self._verdicts])
            self._settled = np.concatenate([self._settled, self._settled])
        terminals = [
            (edits, *self._term_at[node])
            for node, edits in positions
            if node in self._term_at
        ]
        matches = [
            (edits, term_index)
            for edits, term_index, max_edits in terminals
            if edits <= max_edits
        ]
        self._verdicts[state] = min(matches, default=(0, -1))
        self._settled[state] = all(
            self._stem_at.get(node) == node for node, _ in positions
        )
        return state
