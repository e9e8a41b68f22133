"""Fuzzy matching of words against a lexicon's terms by edit distance.

Every word has a Levenshtein automaton. Its state holds the edit distances between the characters read so
far and the word's prefixes of similar length. The automata of all words traverse the lexicon's trie
together, and each is pruned as soon as no term in the subtree can match it. See Schulz and
Mihov, "Fast String Correction with Levenshtein Automata" (2002).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dishlake.llm.arrays import lengths_to_offsets, flatten_text_bytes

MAX_TERM_LENGTH = 40

_INFINITE_DISTANCE = 100


class Term(NamedTuple):
    """A lowercase word, or a stem that matches all longer words with that prefix."""

    text: str
    edits: int = 0
    is_stem: bool = False

    @classmethod
    def of(cls, text: str, is_stem: bool = False) -> "Term":
        """Create a term that allows one edit if it has at least five characters, or two if at least nine."""
        return cls(text.lower(), (len(text) >= 5) + (len(text) >= 9), is_stem)


@dataclass
class _Node:
    children: dict[int, "_Node"] = field(default_factory=dict)
    terms: list[Term] = field(default_factory=list)
    most_edits: int = 0


class Lexicon:
    """A trie of terms that supports fuzzy matching."""

    def __init__(self, terms: Sequence[Term]):
        self.terms = list(terms)
        self._root = _Node()
        for term in self.terms:
            if not 0 < len(term.text) <= MAX_TERM_LENGTH:
                raise ValueError(
                    f"a term must have 1 to {MAX_TERM_LENGTH} characters: {term.text!r}"
                )
            node = self._root
            for character in term.text:
                node = node.children.setdefault(ord(character), _Node())
                node.most_edits = max(node.most_edits, term.edits)
            node.terms.append(term)

    def matches(self, words: pa.Array) -> Iterator[tuple[Term, np.ndarray, np.ndarray]]:
        """Yield terms with the indices and edit distances of the words they match."""
        if not self.terms or not len(words):
            return
        max_edits = max(term.edits for term in self.terms)
        lengths = pc.utf8_length(words).to_numpy()
        characters = _character_matrix(
            words, lengths, max(len(term.text) for term in self.terms) + max_edits
        )
        offsets = np.arange(-max_edits, max_edits + 1)[:, None]
        initial_state = (
            np.where(offsets < 0, _INFINITE_DISTANCE, offsets)
            .astype(np.uint8)
            .repeat(len(words), axis=1)
        )
        stack = [(self._root, 0, np.arange(len(words)), initial_state)]
        while stack:
            node, depth, active, state = stack.pop()
            for term in node.terms:
                prefix_lengths = depth + offsets
                is_valid_end = (
                    prefix_lengths < lengths[active]
                    if term.is_stem
                    else prefix_lengths == lengths[active]
                )
                edits = np.where(is_valid_end, state, _INFINITE_DISTANCE).min(axis=0)
                yield term, active[edits <= term.edits], edits[edits <= term.edits]
            window = characters[max(0, depth - max_edits) : depth + max_edits + 1].take(
                active, axis=1
            )
            for character, child in node.children.items():
                next_state = _advance_automata(state, window != character)
                viable = np.flatnonzero(next_state.min(axis=0) <= child.most_edits)
                if len(viable) == len(active):
                    stack.append((child, depth + 1, active, next_state))
                elif len(viable):
                    stack.append(
                        (
                            child,
                            depth + 1,
                            active[viable],
                            next_state.take(viable, axis=1),
                        )
                    )


def _character_matrix(
    words: pa.Array, lengths: np.ndarray, num_positions: int
) -> np.ndarray:
    """Return a matrix with each word's character i in row i, padded with line feeds, which no word contains."""
    code_points = np.frombuffer(
        flatten_text_bytes(words)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    starts = lengths_to_offsets(lengths + 1)[:-1]
    return np.stack(
        [
            code_points[starts + np.minimum(position, lengths)]
            for position in range(num_positions)
        ]
    )


def _advance_automata(state: np.ndarray, mismatches: np.ndarray) -> np.ndarray:
    """Advance the automata by one character. ``mismatches`` aligns with the last rows of ``state``."""
    next_state = np.full_like(state, _INFINITE_DISTANCE)
    next_state[-len(mismatches) :] = state[-len(mismatches) :] + mismatches
    np.minimum(next_state[:-1], state[1:] + 1, out=next_state[:-1])
    for row in range(1, len(state)):
        np.minimum(next_state[row], next_state[row - 1] + 1, out=next_state[row])
    return next_state
