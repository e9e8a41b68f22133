"""A fastText-style quality classifier using supervised subword embeddings.

Based on Joulin, Grave, Bojanowski and Mikolov, "Bag of Tricks for Efficient Text Classification" (2017).
Words, word bigrams and character n-grams are hashed into an embedding table. A text is represented by
its mean embedding, and a softmax layer maps that to label probabilities. Both are trained by
stochastic gradient descent on a bounded sample; scoring takes one pass without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishlake.llm.arrays import (
    Words,
    lengths_to_offsets,
    is_visible,
    mix64,
    text_slices,
)
from dishlake.llm.labelled import (
    SampleLimits,
    collect_labelled_sample,
    build_score_column,
)

_SLICE_BYTES = 1 << 18
# Every example updates the output layer. At the full learning rate, noise shrinks it to zero and training stalls.
_OUTPUT_LR_SCALE = 0.02
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class SubwordFeaturizer:
    """Feature hasher for words, word bigrams and the character n-grams of each space-padded word."""

    bucket_bits: int = 18
    shortest: int = 2
    longest: int = 4

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the hash buckets for all texts and the per-text offsets, once per feature type."""
        words = Words.of(texts)
        word_hashes = words.hashes()
        previous_hashes = np.append(np.uint64(0), word_hashes)
        previous_hashes[words.bounds] = 0
        # Bigrams hash the difference of their word hashes, so all doubled words map to the same feature.
        for hashes in (word_hashes, mix64(word_hashes - previous_hashes[:-1])):
            yield (hashes >> np.uint64(64 - self.bucket_bits)).astype(
                np.uint32
            ), words.bounds

        padded_text = f" {words.data.tobytes().decode()}{' ' * self.longest}"
        code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32)
        visible = is_visible(code_points)
        code_points = (code_points + np.uint32(1)) * visible
        offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
        num_chars = offsets[-1]
        hashes = np.ones(num_chars, np.uint32)
        in_word = visible[:num_chars] | visible[1 : num_chars + 1]
        for pos in range(self.longest):
            hashes = (
                hashes ^ (hashes >> np.uint32(15)) ^ code_points[pos : pos + num_chars]
            ) * _HASH_MULTIPLIER
            if pos > 1:
                in_word &= visible[pos - 1 : pos - 1 + num_chars]
            if pos + 1 >= self.shortest:
                starts = np.flatnonzero(in_word)
                yield hashes[starts] >> np.uint32(
                    32 - self.bucket_bits
                ), np.searchsorted(starts, offsets)

    def shares(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct buckets and their relative frequencies."""
        for row_slice in text_slices(texts, _SLICE_BYTES):
            for features in zip(
                *(
                    np.split(buckets, offsets[1:-1])
                    for buckets, offsets in self.of(texts[row_slice])
                )
            ):
                buckets, counts = np.unique(
                    np.concatenate(features), return_counts=True
                )
                yield buckets, (counts / counts.sum()).astype(np.float32)


@dataclass(frozen=True)
class SubwordClassifier:
    """Binary classifier with one embedding per hash bucket and a softmax layer over the labels 0 and 1."""

    subwords: SubwordFeaturizer
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        logit_sums = np.zeros((len(texts), len(self.bias)))
        counts = np.zeros(len(texts))
        for buckets, offsets in self.subwords.of(texts):
            nonempty_rows = np.flatnonzero(np.diff(offsets))
            counts += np.diff(offsets)
            for label, logits in enumerate(self._bucket_logits):
                logit_sums[nonempty_rows, label] += np.add.reduceat(
                    logits.take(buckets), offsets[nonempty_rows]
                )
        return _softmax(logit_sums / np.maximum(counts, 1)[:, None] + self.bias)[:, 1]

    @cached_property
    def _bucket_logits(self) -> np.ndarray:
        """Per-bucket logits. The output layer is linear, so it can be applied before averaging the embeddings."""
        return self.output @ self.vectors.T


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    sample_limits: SampleLimits = SampleLimits(),
    featurizer: SubwordFeaturizer = SubwordFeaturizer(),
    embedding_dim: int = 8,
    epochs: int = 8,
    learning_rate: float = 0.5,
    seed: int = 0,
) -> SubwordClassifier:
    """Train a classifier to predict the 0/1 label in ``labels.<label_col>`` from the text alone.

    ``sample_limits`` bounds the training set. Null ids and labels are ignored. With no training
    examples, every text scores 0.5.
    """
    texts, label_values = collect_labelled_sample(
        docs, labels, label_col, sample_limits
    )
    examples = list(featurizer.shares(texts))
    targets = np.eye(2, dtype=np.float32)[(label_values == 1).astype(int)]
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << featurizer.bucket_bits, embedding_dim), np.float32)
    output_weights = rng.normal(0, embedding_dim**-0.5, (2, embedding_dim)).astype(
        np.float32
    )
    bias = np.zeros(2, np.float32)
    indices = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    for index, step_size in zip(
        indices,
        np.linspace(learning_rate, 0, len(indices), endpoint=False, dtype=np.float32),
    ):
        buckets, frequencies = examples[index]
        active_embeddings = embeddings.take(buckets, axis=0)
        mean_embedding = frequencies @ active_embeddings
        error = step_size * (
            targets[index] - _softmax(output_weights @ mean_embedding + bias)
        )
        # Normalize the update so that the change in the mean embedding is independent of text length.
        embeddings[buckets] = active_embeddings + np.outer(
            frequencies / (frequencies @ frequencies), error @ output_weights
        )
        output_weights += (
            _OUTPUT_LR_SCALE
            * np.outer(error, mean_embedding)
            / (1 + mean_embedding @ mean_embedding)
        )
        bias += error
    return SubwordClassifier(featurizer, embeddings, output_weights, bias)


def score_quality(
    docs: DataFrame, model: SubwordClassifier, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score`` in [0, 1] and ``predicted`` (1 if ``score >= threshold``) for each row.

    The score depends only on the text, which is never truncated: duplicate rows get the same score,
    ids may be null and other columns are ignored. A null, empty or blank text has no features and is
    scored from the model's bias alone. Empty input produces empty output.
    """
    score = build_score_column(docs.sparkSession, model.probabilities, _SLICE_BYTES)
    scored = docs.select("doc_id", score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
