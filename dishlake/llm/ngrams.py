"""Encode texts as n-grams of word codes, and shard the n-grams for counting and lookup.

A word's code is its 64-bit hash, except that frequent words get small integers, which compress well.
N-grams are stored as a matrix with one row per position, the predicted word last. The shard key is an
n-gram's last two words, or only the last if that word is rare. This co-locates every count a token can
back off to in one shard, while spreading the n-grams that end in a frequent word across all shards.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from dishlake.llm.arrays import (
    GOLDEN,
    Words,
    lengths_to_offsets,
    hash_columns,
    run_starts,
    text_slices,
)
from dishlake.llm.blocks import compress_columns, decompress_columns

ENCODE_BATCH_BYTES = 4 << 20

_END_TOKEN_HASH = GOLDEN
_RARE_WORD_BIT = np.uint64(1 << 63)


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's ASCII-lowercased words plus an end token, and the token count per text."""
    tokens, counts = [], []
    for row_slice in text_slices(texts):
        words = Words.of(pc.ascii_lower(texts[row_slice]))
        tokens.append(
            np.insert(words.hashes(), words.bounds[1:], _END_TOKEN_HASH)
            | _RARE_WORD_BIT
        )
        counts.append(words.counts + 1)
    return np.concatenate(tokens), np.concatenate(counts)


@dataclass(frozen=True)
class Codebook:
    """Hashes and counts of the frequent words, in descending frequency. Code 0 pads the start of each text."""

    words: np.ndarray
    counts: np.ndarray

    def ngrams(self, texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram ending at each token, and the token count per text."""
        tokens, counts = token_hashes(texts)
        word_indices = self._index.get_indexer(tokens)
        ngrams = np.zeros((order, len(tokens)), np.uint64)
        ngrams[-1] = np.where(
            word_indices < 0, tokens, (word_indices + 1).view(np.uint64)
        )
        for position in range(order - 2, -1, -1):
            ngrams[position, 1:] = ngrams[position + 1, :-1]
            ngrams[position, lengths_to_offsets(counts)[:-1]] = 0
        return ngrams, counts

    def count(self, codes: np.ndarray) -> np.ndarray:
        """Return the count for each word code, or zero for rare words."""
        return self._counts_by_code.take(codes.view(np.int64), mode="clip")

    @cached_property
    def _counts_by_code(self) -> np.ndarray:
        return np.append(0, self.counts)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.words)


def is_rare(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the words that are not in the codebook."""
    return codes >= _RARE_WORD_BIT


def shard_of(ngrams: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard id of each n-gram."""
    return (
        hash_columns([ngrams[-2] * ~is_rare(ngrams[-1]), ngrams[-1]])
        % np.uint64(num_shards)
    ).view(np.int64)


def context_keys(ngrams: np.ndarray) -> np.ndarray:
    """Hash the context (all but the last word) of each n-gram."""
    return np.broadcast_to(hash_columns(ngrams[:-1]), ngrams.shape[1]).astype(np.int64)


def sum_ngram_counts(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams and their total counts."""
    group_ids, unique_hashes = pd.factorize(hash_columns(ngrams))
    unique_indices = np.empty(len(unique_hashes), np.int64)
    totals = np.zeros(len(unique_hashes), np.uint64)
    unique_indices[group_ids] = np.arange(len(group_ids))
    np.add.at(totals, group_ids, counts)
    return ngrams.take(unique_indices, axis=1), totals


def compress_ngram_counts(ngrams: np.ndarray, counts: np.ndarray) -> bytes:
    """Compress n-grams and their counts into one block, sorting by the last two words for better compression."""
    sort_indices = np.argsort(
        ngrams[-2] << np.uint64(32) | ngrams[-1] & np.uint64(0xFFFFFFFF)
    )
    return compress_columns([*ngrams.take(sort_indices, axis=1), counts[sort_indices]])


class ShardCounts:
    """N-gram counts of every order in one shard. Lower orders are aggregated from its distinct n-grams."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, codebook: Codebook):
        self._codebook, self._indexes = codebook, {}
        rare_indices = np.flatnonzero(is_rare(ngrams[-1]))
        self._levels = {
            order: sum_ngram_counts(ngrams[-order:], counts)
            for order in range(2, len(ngrams))
        }
        self._levels |= {
            1: sum_ngram_counts(ngrams[-1:, rare_indices], counts[rare_indices]),
            len(ngrams): (ngrams, counts),
        }

    @classmethod
    def unpacked(cls, block: bytes, codebook: Codebook) -> "ShardCounts":
        """Load a shard from its compressed block in the stored table."""
        *ngrams, counts = decompress_columns(block)
        return cls(np.stack(ngrams), counts, codebook)

    def of_order(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard's distinct n-grams of ``order`` and their counts. Unigrams cover only rare words."""
        ngrams, counts = self._levels[order]
        return ngrams, counts.view(np.int64)

    def count(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the count of each n-gram. The n-grams' suffixes must belong to this shard."""
        if len(ngrams) > 1:
            return self._looked_up(ngrams)
        counts = self._codebook.count(ngrams[0])
        rare_indices = np.flatnonzero(is_rare(ngrams[0]))
        counts[rare_indices] = self._looked_up(ngrams[:, rare_indices])
        return counts

    def _looked_up(self, ngrams: np.ndarray) -> np.ndarray:
        if len(ngrams) not in self._indexes:
            known_ngrams, counts = self.of_order(len(ngrams))
            self._indexes[len(ngrams)] = pd.Index(
                hash_columns(known_ngrams)
            ), np.append(counts, 0)
        index, counts = self._indexes[len(ngrams)]
        return counts[index.get_indexer(hash_columns(ngrams))]
