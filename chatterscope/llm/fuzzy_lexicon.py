"""Fuzzy matching of words against a lexicon, to allow for misspellings.

The terms form a trie, which is intersected with the Levenshtein automaton. Each product state holds the trie nodes
reachable from the input so far, with their minimum edit distances. States and transitions are built lazily and
cached, so matching a word costs one lookup per character, regardless of lexicon size.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import lru_cache
from typing import NamedTuple

# A term that ends in this wildcard is a stem, which is matched as a prefix.
STEM_WILDCARD = "*"

# Cache size limits. Evicted states and match results are recomputed on demand.
_MAX_STATES = 100_000
_MAX_WORDS = 2**18


class Match(NamedTuple):
    term: str
    edits: int


class _TrieNode:
    """A trie node. ``budget`` is the maximum edit distance allowed by any term in its subtree."""

    def __init__(self):
        self.children: dict[str, _TrieNode] = {}
        self.terms: list[tuple[str, int]] = []
        self.budget = 0


class _AutomatonState:
    """A product automaton state. ``final`` matches apply if the word ends here, and ``stems`` even if it continues."""

    def __init__(self, reached: dict[_TrieNode, int]):
        self.reached = reached
        self.moves: dict[str, _AutomatonState] = {}
        self.final = [
            Match(term, edits)
            for node, edits in reached.items()
            for term, budget in node.terms
            if edits <= budget
        ]
        self.stems = [
            match for match in self.final if match.term.endswith(STEM_WILDCARD)
        ]


class FuzzyLexicon:
    """A lexicon with a maximum edit distance (insertions, deletions and substitutions) for each term.

    ``match(word)`` returns the match with the fewest edits, or None. Ties go to the longest term, then to the first in
    lexicographic order.
    """

    def __init__(self, edit_budgets: Mapping[str, int]):
        self._root = _TrieNode()
        for term, budget in edit_budgets.items():
            path = [self._root]
            for char in term.removesuffix(STEM_WILDCARD):
                path.append(path[-1].children.setdefault(char, _TrieNode()))
            path[-1].terms.append((term, budget))
            for node in path:
                node.budget = max(node.budget, budget)
        self._forget()
        self.match = lru_cache(_MAX_WORDS)(self._match)

    def _forget(self) -> None:
        self._states: dict[frozenset, _AutomatonState] = {}
        self._start = self._state([(self._root, 0)])

    def _state(self, positions: Iterable[tuple[_TrieNode, int]]) -> _AutomatonState:
        """Get or create the state for these positions and all those reachable by deleting characters from a term."""
        reached, pending = {}, list(positions)
        while pending:
            node, edits = pending.pop()
            if edits < reached.get(node, node.budget + 1):
                reached[node] = edits
                pending += [
                    (child, edits + 1)
                    for child in node.children.values()
                    if edits < child.budget
                ]
        key = frozenset(reached.items())
        if key not in self._states:
            self._states[key] = _AutomatonState(reached)
        return self._states[key]

    def _move(self, state: _AutomatonState, char: str) -> _AutomatonState:
        inserted = [(node, edits + 1) for node, edits in state.reached.items()]
        advanced = [
            (child, edits + (expected != char))
            for node, edits in state.reached.items()
            for expected, child in node.children.items()
        ]
        state.moves[char] = self._state(inserted + advanced)
        return state.moves[char]

    def _match(self, word: str) -> Match | None:
        if len(self._states) > _MAX_STATES:
            self._forget()
        state, matches = self._start, []
        for char in word:
            state = state.moves.get(char) or self._move(state, char)
            if not state.reached:
                break
            matches += state.stems
        matches += state.final
        return (
            min(matches, key=lambda match: (match.edits, -len(match.term), match.term))
            if matches
            else None
        )
