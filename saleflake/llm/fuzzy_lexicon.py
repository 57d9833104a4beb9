"""A word automaton: a Levenshtein automaton walked together with a lexicon trie.

``compile_lexicon`` turns terms into one table of byte transitions that accepts
every word within one edit of a term. ``WordAutomaton.match`` runs all words of a
block through it in step, so a word costs a few table look-ups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from saleflake.llm.words import TextBlock

EXACT, MISSPELLED = 1, 2
# Shorter terms (in UTF-8 bytes, and in characters) match exactly only: too many other words are one edit away.
FUZZY_LENGTH = 5
FUZZY_CHARACTERS = 4


@dataclass(frozen=True)
class Term:
    """``open`` terms match every word that begins with them, others match whole words."""

    text: str
    open: bool = False


@dataclass
class WordAutomaton:
    classes: np.ndarray  # byte -> column of ``moves``
    moves: np.ndarray  # (state, class) -> state; state 0 is dead
    ends: np.ndarray  # state -> 0, EXACT or MISSPELLED for a word that ends there

    def match(self, block: TextBlock) -> np.ndarray:
        """0, EXACT or MISSPELLED per word of the block."""
        out = np.zeros(len(block.starts), dtype=np.int8)
        words, at, ends = np.arange(len(out)), block.starts, block.ends
        states = np.ones(len(out), dtype=np.int64)
        while len(words):
            states = self.moves[states, self.classes[block.data[at]]]
            at = at + 1
            over = at == ends
            out[words[over]] = self.ends[states[over]]
            left = ~over & (states > 0)
            words, at, ends, states = words[left], at[left], ends[left], states[left]
        return out


def compile_lexicon(terms: list[Term]) -> WordAutomaton:
    """The automaton of ``terms``, which are in lower case and not empty."""
    children: list[dict[int, int]] = [{}]
    final: dict[int, tuple[bool, bool]] = {}  # trie node -> (open, misspellings count)
    for term in terms:
        node, raw = 0, term.text.encode()
        for byte in raw:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
            node = children[node][byte]
        final[node] = (term.open or final.get(node, (False,))[0], len(raw) >= FUZZY_LENGTH and len(term.text) >= FUZZY_CHARACTERS)
    alphabet = sorted({byte for one in children for byte in one})
    classes = np.zeros(256, dtype=np.int64)
    classes[alphabet] = np.arange(1, len(alphabet) + 1)

    def closed(places: set[tuple[int, int]]) -> frozenset:
        """With places that a left-out letter reaches; an exact place makes the same misspelled one needless."""
        places = places | {(child, 1) for node, edits in places if not edits for child in children[node].values()}
        return frozenset(x for x in places if not x[1] or (x[0], 0) not in places)

    def outcome(places: frozenset, only_open: bool) -> int:
        found = [edits for node, edits in places if node in final and (final[node][0] or not only_open) and (not edits or final[node][1])]
        return min(found) + 1 if found else 0

    def better(one: int, other: int) -> int:
        return min(x for x in (one, other) if x) if one or other else 0

    begin = (closed({(0, 0)}), 0)
    dead = (frozenset(), 0)
    numbers, todo, moves = {dead: 0, begin: 1}, [begin], {}
    while todo:
        state = todo.pop()
        places, sure = state
        row = []
        for byte in [None, *alphabet]:
            after = set()
            for node, edits in places:
                if byte in children[node]:
                    after.add((children[node][byte], edits))
                if not edits:
                    after.add((node, 1))
                    after.update((child, 1) for child in children[node].values())
            places_after = closed(after)
            new = (places_after, better(sure, outcome(places_after, True)))
            if new[1] == EXACT:
                new = (frozenset(), EXACT)
            if new not in numbers:
                numbers[new] = len(numbers)
                todo.append(new)
            row.append(numbers[new])
        moves[numbers[state]] = row
    table = np.zeros((len(numbers), len(alphabet) + 1), dtype=np.int32)
    for number, row in moves.items():
        table[number] = row
    ends = np.zeros(len(numbers), dtype=np.int8)
    for (places, sure), number in numbers.items():
        ends[number] = better(sure, outcome(places, False))
    return WordAutomaton(classes, table, ends)
