"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from dishlake.llm.arrays import (
    lengths_to_offsets,
    is_visible,
    expand_ranges,
    flatten_text_bytes,
    text_slices,
)

MOST_REMEMBERED_WORDS = 1_000_000

_WORDS_PER_BATCH = 500
_PROBE_TEXT = " It's  two\twords,\r\n\x0b3 Cafés\x0c. (And) 45 more! e.g., so.'s end..."


def resolve_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts without adding special tokens. The vocabulary is embedded, so executors need no file.

    A tokenizer that marks word ends, drops whitespace and splits off punctuation gives a word the same ids
    in any context. In that case words are encoded once and cached, which is several times faster. When the
    cache is full, its newer half, which holds the rarer words, is evicted.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._words = pa.chunked_array([], pa.large_string())
        self._ids = np.empty(0, "<u4")
        self._bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's token ids as little-endian unsigned 32-bit integers."""
        if not self._words_stand_alone:
            return [np.array(self._plain(text), "<u4") for text in texts.to_pylist()]
        chunks = [_words(texts[rows]) for rows in text_slices(texts)]
        encoded = []
        for cache_indices, (_, bounds) in zip(
            self._look_up([words for words, _ in chunks]), chunks
        ):
            starts = self._bounds[cache_indices]
            lengths = self._bounds[cache_indices + 1] - starts
            encoded += np.split(
                self._ids[expand_ranges(starts, lengths)],
                lengths_to_offsets(lengths)[bounds[1:-1]],
            )
        return encoded

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _words_stand_alone(self) -> bool:
        has_word_suffix = bool(
            getattr(self._tokenizer.model, "end_of_word_suffix", None)
        )
        words = _words(pa.array([_PROBE_TEXT]))[0].to_pylist()
        return has_word_suffix and self._plain(_PROBE_TEXT) == list(
            chain(*map(self._plain, words))
        )

    def _plain(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _look_up(self, chunks: list[pa.Array]) -> list[np.ndarray]:
        """Return each word's cache index, adding any missing words to the cache."""
        if len(self._words) > MOST_REMEMBERED_WORDS:
            self._words = self._words[: MOST_REMEMBERED_WORDS // 2]
            self._bounds = self._bounds[: len(self._words) + 1]
            self._ids = self._ids[: self._bounds[-1]]
        encoded = pa.concat_arrays(chunks).dictionary_encode()
        # Probe the cached words against the much smaller input dictionary to avoid building a large hash table.
        dict_indices = (
            pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1, np.int32)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._remember(encoded.dictionary.take(misses))
        return np.split(
            cache_indices[encoded.indices.to_numpy()],
            np.cumsum([len(chunk) for chunk in chunks])[:-1],
        )

    def _remember(self, new_words: pa.Array) -> None:
        ids, ends = [self._ids], [self._bounds]
        for start in range(0, len(new_words), _WORDS_PER_BATCH):
            words = new_words[start : start + _WORDS_PER_BATCH].to_pylist()
            encoding = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, "<u4"))
            lengths = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(words)
            )
            ends.append(ends[-1][-1] + np.cumsum(lengths))
        self._words = (
            pa.chunked_array([*self._words.chunks, new_words])
            if len(new_words)
            else self._words
        )
        self._ids, self._bounds = np.concatenate(ids), np.concatenate(ends)


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on whitespace and between a letter and a comma or period; return the words and per-text bounds."""
    data, bounds = flatten_text_bytes(texts)
    visible = is_visible(data)
    is_word_start = visible.copy()
    is_word_start[1:] &= ~visible[:-1] | ((data[:-1] | 32) - 97 < 26) & (
        (data[1:] == 44) | (data[1:] == 46)
    )
    offsets = np.flatnonzero(np.append(is_word_start[visible], True))
    words = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, *map(pa.py_buffer, (offsets, data[visible]))
    )
    return words, np.searchsorted(np.flatnonzero(is_word_start), bounds)
