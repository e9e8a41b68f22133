"""Score toxicity by fuzzy lexicon matching, weighting each hit by its context.

Words are matched against the lexicon with Levenshtein automata. A hit's score decreases with its
normalized edit distance and is then weighted by the surrounding words. A hit inside quotation marks,
on a quoted line or near a reporting verb is a mention and is downweighted; a hit near a second-person
word targets someone and is upweighted. Logistic regression maps the total, distinct, worst-passage
and density scores to a probability. Scoring takes a single pass with no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishlake.llm.arrays import Words, text_slices
from dishlake.llm.labelled import (
    SampleLimits,
    collect_labelled_sample,
    build_score_column,
)
from dishlake.llm.lexicon import Lexicon, Term
from dishlake.llm.lexicon_learning import (
    WordOccurrences,
    Vocabulary,
    limit_fuzzy_false_positives,
    select_discriminative_terms,
)

THRESHOLD = 0.3

# English, French, German and Spanish cues for reported speech or the mention of a word.
REPORTING_WORDS = frozenset(
    "said says wrote writes called quoted quotes word term "
    "dit écrit traité mot terme "
    "sagte schrieb nannte wort begriff "
    "dijo escribió llamó palabra término".split()
)
# Second-person forms in the same languages, excluding those that are common words in another.
SECOND_PERSON_WORDS = frozenset(
    "you your yourself tu toi vous dich dein bist tú usted".split()
)

# Characters used to mask a letter inside a word, as in "st*pid".
_MASK_CHARS = b"!$*@"
_OPENING_QUOTE_PATTERN = regex.compile(r'(?:(?<!\w)["“„](?!\s)|«)[^"“”„«»]*\Z')
_CLOSING_QUOTE_PATTERN = regex.compile(r'[^"“”„«»]*(?:(?<!\s)["”“](?!\w)|»)')
_SLICE_BYTES = 4 << 20
# Feature weights before training. One hit, however misspelled, is enough to flag a short text,
# but one mention is not.
_PRIOR_WEIGHTS = (-3.8, 1.0, 1.5, 2.0, 1.0)


@dataclass(frozen=True)
class ContextConfig:
    """Context window sizes, in words, and the factors that adjust a hit's score."""

    cue_words: int = 4
    quote_words: int = 30
    passage_words: int = 50
    edit_cost: float = 1.5
    quoted: float = 0.1
    reported: float = 0.4
    addressed: float = 1.5


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, an allowlist of benign words that resemble its terms, and logistic regression weights."""

    lexicon: Lexicon
    innocents: Sequence[str] = ()
    context: ContextConfig = ContextConfig()
    weights: Sequence[float] = _PRIOR_WEIGHTS

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return _sigmoid(self.features(texts) @ self.weights)

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return each text's intercept term and log total, distinct, worst-passage and per-100-word scores."""
        words, word_ids, dictionary = _dictionary_encode_words(texts)
        match_scores = self._strengths(dictionary)
        hits = np.flatnonzero((match_scores > 0)[word_ids])
        doc_indices = np.searchsorted(words.bounds, hits, "right") - 1
        scores = match_scores[word_ids[hits]] * self._usage(
            words, word_ids, dictionary, hits, doc_indices
        )

        totals = np.bincount(doc_indices, scores, len(texts))
        max_passage = np.zeros(len(texts))
        _, inverse, counts = np.unique(
            doc_indices << 32 | word_ids[hits], return_inverse=True, return_counts=True
        )
        distinct_totals = np.bincount(doc_indices, scores / counts[inverse], len(texts))
        passage_ends = np.minimum(
            hits + self.context.passage_words, words.bounds[doc_indices + 1]
        )
        cumulative = np.concatenate([[0], np.cumsum(scores)])
        np.maximum.at(
            max_passage,
            doc_indices,
            (cumulative[np.searchsorted(hits, passage_ends)] - cumulative[:-1]).round(
                6
            ),
        )
        density = 100 * totals / (words.counts + self.context.passage_words)
        return np.column_stack(
            [
                np.ones(len(texts)),
                *np.log1p([totals, distinct_totals, max_passage, density]),
            ]
        )

    def _strengths(self, dictionary: pa.Array) -> np.ndarray:
        """Score each word: 1 for an exact lexicon match, less for a fuzzy match, and 0 otherwise."""
        match_scores = np.zeros(len(dictionary))
        for term, word_ids, edits in self.lexicon.matches(dictionary):
            np.maximum.at(
                match_scores,
                word_ids,
                1 - self.context.edit_cost * edits / len(term.text),
            )
        match_scores[_is_in(dictionary, self.innocents) & (match_scores < 1)] = 0
        return match_scores

    def _usage(
        self, words: Words, word_ids, dictionary: pa.Array, hits, doc_indices
    ) -> np.ndarray:
        """Return the context multiplier for each hit."""
        context = self.context
        shifts = np.arange(-context.cue_words, context.cue_words + 1)[:, None]
        context_ids = word_ids[
            np.clip(
                hits + shifts,
                words.bounds[doc_indices],
                words.bounds[doc_indices + 1] - 1,
            )
        ]
        reported, addressed = (
            _is_in(dictionary, cues)[context_ids].any(axis=0)
            for cues in (REPORTING_WORDS, SECOND_PERSON_WORDS)
        )
        quoted = _is_quoted(words, hits, context.quote_words)
        factors = context.quoted, context.addressed, context.reported
        return np.select([quoted, addressed, reported], factors, 1)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    *,
    terms: Sequence[str] = (),
    sample: SampleLimits = SampleLimits(),
    context: ContextConfig = ContextConfig(),
) -> ToxicityModel:
    """Fit a lexicon and logistic regression to the 0/1 column ``labels.<label>``, within the ``sample`` limits.

    ``terms`` are seed words; a trailing ``*`` marks a stem. Rows with a null id or label are ignored.
    Without training data, the model uses only the seed terms.
    """
    texts, targets = collect_labelled_sample(docs, labels, label, sample)
    seed_terms = [Term.of(term.removesuffix("*"), term.endswith("*")) for term in terms]
    if not len(texts):
        return ToxicityModel(Lexicon(seed_terms), context=context)
    vocabulary = Vocabulary.of(_iter_word_occurrences(texts), targets == 1)
    selected_terms, allowlist = limit_fuzzy_false_positives(
        [*seed_terms, *select_discriminative_terms(vocabulary)], vocabulary
    )
    model = ToxicityModel(Lexicon(selected_terms), allowlist, context)
    features = np.concatenate(
        [model.features(texts[rows]) for rows in text_slices(texts)]
    )
    return replace(model, weights=_fit_logistic_regression(features, targets == 1))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``) for every row.

    The score depends only on the text, which is never truncated: duplicate rows get the same score, ids may
    be null and other columns are ignored. Null or empty text scores the same as text with no hits. Empty
    input gives empty output.
    """
    scored = docs.select("doc_id", _toxicity_score_column(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` predicts to be toxic, keeping all columns."""
    return docs.where(_toxicity_score_column(docs, model) < threshold)


def _toxicity_score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    return build_score_column(docs.sparkSession, model.probabilities, _SLICE_BYTES)


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    """Flag the bytes of letters, digits and non-ASCII scripts, and any mask character between two of them."""
    in_word = ((data | 32) - 97 < 26) | (data - 48 < 10) | (data >= 128)
    # These UTF-8 lead bytes start Latin-1 symbols, general punctuation and symbols, and emoji.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3), (0xF0, 4)):
        in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = False
    mask_positions = np.flatnonzero(
        np.logical_or.reduce([data == char for char in _MASK_CHARS])
    )
    in_word[mask_positions] = in_word[mask_positions - 1] & in_word[mask_positions + 1]
    return in_word


def _dictionary_encode_words(texts: pa.Array) -> tuple[Words, np.ndarray, pa.Array]:
    """Return the lowercased words, their dictionary indices and the dictionary of distinct words."""
    words = Words.of(pc.utf8_lower(texts), _is_word_byte)
    encoded = words.strings().dictionary_encode()
    return words, encoded.indices.to_numpy(), encoded.dictionary


def _is_in(words: pa.Array, value_set) -> np.ndarray:
    return pc.is_in(words, pa.array(list(value_set), words.type)).to_numpy(
        zero_copy_only=False
    )


def _is_quoted(words: Words, hits: np.ndarray, max_words: int) -> np.ndarray:
    """Flag hits on a line starting with ``>``, or enclosed by same-line quotation marks within ``max_words``."""
    line_breaks = np.concatenate([[-1], np.flatnonzero(words.data == 10)])
    starts = words.starts[hits]
    ends = words.starts[hits] + words.lengths[hits]
    line_numbers = np.searchsorted(line_breaks, starts)
    padded_starts = np.concatenate(
        [np.zeros(max_words, int), words.starts, np.full(max_words, len(words.data))]
    )
    lower_bounds = np.maximum(line_breaks[line_numbers - 1] + 1, padded_starts[hits])
    upper_bounds = np.minimum(
        line_breaks[line_numbers], padded_starts[hits + 2 * max_words]
    )
    text = words.data.tobytes()
    enclosed = [
        bool(
            _CLOSING_QUOTE_PATTERN.match(text[end:upper].decode())
            and _OPENING_QUOTE_PATTERN.search(text[lower:start].decode())
        )
        for lower, start, end, upper in zip(lower_bounds, starts, ends, upper_bounds)
    ]
    return np.array(enclosed, bool) | (
        words.data[line_breaks[line_numbers - 1] + 1] == ord(">")
    )


def _iter_word_occurrences(texts: pa.Array) -> Iterator[WordOccurrences]:
    for rows in text_slices(texts):
        words, word_ids, dictionary = _dictionary_encode_words(texts[rows])
        pairs = pd.unique(words.owners << 32 | word_ids)
        yield WordOccurrences(
            dictionary, pairs & 0xFFFFFFFF, (pairs >> 32) + rows.start
        )


def _fit_logistic_regression(
    features: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, ...]:
    """Fit logistic regression with damped Newton steps and L2 regularization towards the prior weights."""
    weights = np.array(_PRIOR_WEIGHTS)
    for _ in range(100):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (predicted - is_toxic) + weights - _PRIOR_WEIGHTS
        hessian = (features.T * (predicted * (1 - predicted))) @ features + np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(step).max())
    return tuple(weights.tolist())


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
