"""Select the words and stems that distinguish the positive texts of a labelled sample."""

import heapq
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dishlake.llm.arrays import lengths_to_offsets, run_starts
from dishlake.llm.lexicon import MAX_TERM_LENGTH, Lexicon, Term

MIN_PRECISION = 0.6
MIN_LOG_LIKELIHOOD_RATIO = 10.0
MIN_TEXTS = 2
TERMS_PER_TEXT = 3
MAX_BENIGN_NEIGHBOURS = 12
STEM_LENGTHS = range(3, 13)

_MIN_WORDS_PER_STEM = 3
_STEM_PENALTY = 3.0


class WordOccurrences(NamedTuple):
    """The distinct ``words`` in a batch of texts, with a (word, text) index pair for each word in a text."""

    words: pa.Array
    word_numbers: np.ndarray
    text_numbers: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """A sample's sorted distinct words, with negative text counts and an inverted index of positive texts.

    The positive texts containing word i are ``texts[bounds[i]:bounds[i + 1]]``. Words that share a prefix
    are adjacent, so a stem also maps to a contiguous range.
    """

    words: pa.Array
    negatives: np.ndarray
    texts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, batches: Iterable[WordOccurrences], is_positive: np.ndarray
    ) -> "Vocabulary":
        """Build the vocabulary one batch at a time, keeping only counts for the negative texts."""
        words = []
        negatives = []
        positive_word_indices = []
        texts = []
        offset = 0
        for batch_words, word_indices, text_indices in batches:
            positive_mask = is_positive[text_indices]
            words.append(batch_words)
            negatives.append(
                np.bincount(
                    word_indices[~positive_mask], minlength=len(batch_words)
                ).astype(np.int32)
            )
            positive_word_indices.append(word_indices[positive_mask] + offset)
            texts.append(text_indices[positive_mask])
            offset += len(batch_words)
        encoded = pa.concat_arrays(words).dictionary_encode()
        order = pc.sort_indices(encoded.dictionary).to_numpy()
        word_indices = np.argsort(order)[encoded.indices.to_numpy()]
        positive_word_indices = word_indices[np.concatenate(positive_word_indices)]
        return cls(
            encoded.dictionary.take(order),
            np.bincount(word_indices, np.concatenate(negatives), len(order)).astype(
                np.int64
            ),
            np.concatenate(texts)[np.argsort(positive_word_indices)],
            lengths_to_offsets(
                np.bincount(positive_word_indices, minlength=len(order))
            ),
        )


def select_discriminative_terms(vocabulary: Vocabulary) -> list[Term]:
    """Greedily select the highest-scoring terms that match enough texts not yet covered.

    A text is covered once it contains ``TERMS_PER_TEXT`` selected terms. Without this cap, every rare
    word of a positive text would be selected whenever the sample held a few near duplicates of it.
    """
    coverage = np.zeros(vocabulary.texts.max(initial=0) + 1, int)
    heap = [
        (-score, -len(term.text), term, score, texts)
        for term, score, texts in _score_terms(vocabulary)
    ]
    heapq.heapify(heap)
    selected = []
    while heap:
        _, tiebreaker, term, score, texts = heapq.heappop(heap)
        uncovered = coverage[texts] < TERMS_PER_TEXT
        gain = score * uncovered.mean()
        if uncovered.sum() < MIN_TEXTS or any(
            _terms_overlap(term, other) for other in selected
        ):
            continue
        if heap and gain < -heap[0][0]:
            heapq.heappush(heap, (-gain, tiebreaker, term, score, texts))
        else:
            selected.append(term)
            coverage[texts] += 1
    return selected


def limit_fuzzy_false_positives(
    terms: Sequence[Term], vocabulary: Vocabulary
) -> tuple[list[Term], list[str]]:
    """Return the terms with tightened edit limits, and an allowlist of the benign words they still match.

    A fuzzy match is benign, not a misspelling, if it occurs mostly in negative texts. A term with many
    benign neighbours will have more outside the sample, so it is allowed fewer edits.
    """
    is_benign = vocabulary.negatives >= np.diff(vocabulary.bounds)
    max_edits = {term: term.edits for term in terms}
    allowlist = set()
    for term, word_indices, edits in Lexicon(terms).matches(vocabulary.words):
        benign_match = is_benign[word_indices] & (edits > 0)
        while (
            np.count_nonzero(benign_match & (edits <= max_edits[term]))
            > MAX_BENIGN_NEIGHBOURS
        ):
            max_edits[term] -= 1
        allowlist.update(
            vocabulary.words.take(
                word_indices[benign_match & (edits <= max_edits[term])]
            ).to_pylist()
        )
    return [term._replace(edits=edits) for term, edits in max_edits.items()], sorted(
        allowlist
    )


def _terms_overlap(left: Term, right: Term) -> bool:
    """Return whether one of the terms is a stem of the other."""
    first, second = sorted([left, right])
    return (
        first.is_stem
        and second.text.startswith(first.text)
        and second.text != first.text
    )


def _score_terms(vocabulary: Vocabulary) -> Iterator[tuple[Term, float, np.ndarray]]:
    """Yield each high-precision term, its log-likelihood ratio against the base rate, and its positive texts."""
    pos_offsets = vocabulary.bounds
    neg_offsets = lengths_to_offsets(vocabulary.negatives)
    if not pos_offsets[-1] or not neg_offsets[-1]:
        return
    base_rate = pos_offsets[-1] / (pos_offsets[-1] + neg_offsets[-1])
    pos_word_offsets = lengths_to_offsets(np.diff(pos_offsets) > 0)
    for candidates, starts, ends, is_stem in _word_ranges(vocabulary.words):
        positives = pos_offsets[ends] - pos_offsets[starts]
        negatives = neg_offsets[ends] - neg_offsets[starts]
        precision = np.clip(
            positives / np.maximum(positives + negatives, 1), 1e-9, 1 - 1e-9
        )
        scores = positives * np.log(precision / base_rate) + negatives * np.log(
            (1 - precision) / (1 - base_rate)
        )
        scores -= is_stem * _STEM_PENALTY
        eligible = (precision >= max(MIN_PRECISION, base_rate)) & (
            scores >= MIN_LOG_LIKELIHOOD_RATIO
        )
        if is_stem:
            eligible &= (
                pos_word_offsets[ends] - pos_word_offsets[starts] >= _MIN_WORDS_PER_STEM
            )
        for index in np.flatnonzero(eligible):
            texts = np.unique(
                vocabulary.texts[pos_offsets[starts[index]] : pos_offsets[ends[index]]]
            )
            yield Term.of(candidates[index].as_py(), is_stem), float(
                scores[index]
            ), texts


def _word_ranges(
    words: pa.Array,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, bool]]:
    """Yield the whole words, then the stems of each length, with the range of word indices each matches."""
    lengths = pc.utf8_length(words).to_numpy()
    word_indices = np.flatnonzero(lengths <= MAX_TERM_LENGTH)
    yield words.take(word_indices), word_indices, word_indices + 1, False
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words, 0, length).dictionary_encode()
        starts = run_starts(stems.indices.to_numpy())
        yield stems.dictionary, starts + (lengths[starts] <= length), np.append(
            starts[1:], len(words)
        ), True
