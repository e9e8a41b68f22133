"""Shared executor-side NumPy helpers for batch slicing, tokenization and hashing."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Process texts in slices of about this size so that temporary arrays stay in the CPU cache.
SLICE_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_SPAN_THRESHOLD = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values."""
    values = values ^ (values >> np.uint64(30))
    values *= _HASH_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _HASH_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def hash_columns(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute a row-wise hash of equal-length uint64 columns. Column order matters."""
    hashes = np.uint64(0)
    for column in columns:
        hashes = mix64(column + hashes + GOLDEN)
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of rows that differ from the previous row in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def runs(column: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield ``(value, slice)`` for each run of consecutive equal values."""
    starts = run_starts(column).tolist()
    for start, end in zip(starts, [*starts[1:], len(column)]):
        yield int(column[start]), slice(start, end)


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``target_bytes`` each. Individual texts are never split."""
    lengths = pc.binary_length(texts).to_numpy() + 1
    return (
        row_slice
        for _, row_slice in runs(lengths_to_offsets(lengths)[:-1] // target_bytes)
    )


def sliced(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``target_bytes`` of ``text``."""
    for batch in batches:
        # Workers are reused across tasks, and their allocators would otherwise retain freed memory.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        for row_slice in text_slices(batch["text"], target_bytes):
            yield batch[row_slice]


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one byte array of newline-terminated texts, and their offsets including the newlines."""
    newline = pa.scalar(b"\n", pa.large_binary())
    empty = pa.scalar(b"", pa.large_binary())
    joined = pc.binary_join_element_wise(texts.cast(pa.large_binary()), empty, newline)
    offsets = np.frombuffer(joined.buffers()[1], np.int64, len(joined) + 1)
    return np.frombuffer(joined.buffers()[2], np.uint8, offsets[-1]), offsets


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each span, eight bytes at a time, falling back to XXH3 for long spans."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    hashes = mix64(
        windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ^ lengths.astype(np.uint64) * GOLDEN
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_SPAN_THRESHOLD, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            windows[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            ^ hashes[pending]
        )
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


def is_visible(codes: np.ndarray) -> np.ndarray:
    """Return a mask that is False for ASCII whitespace (space, and tab through carriage return)."""
    return (codes != 32) & ((codes < 9) | (codes > 13))


@dataclass(frozen=True)
class Words:
    """Tokenized texts stored as byte spans of ``data``. Text i has words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, is_word_byte=is_visible) -> "Words":
        """Tokenize texts into runs of bytes that satisfy ``is_word_byte``, which must reject newlines."""
        data, offsets = flatten_text_bytes(texts)
        word_mask = is_word_byte(data)
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts = boundaries[::2].copy()
        return cls(
            data,
            word_mask,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return span_hashes(self.data, self.starts, self.lengths)

    def strings(self) -> pa.LargeStringArray:
        """Return the words as an Arrow string array."""
        buffers = pa.py_buffer(lengths_to_offsets(self.lengths)), pa.py_buffer(
            self.data[self.inside]
        )
        return pa.LargeStringArray.from_buffers(len(self.starts), *buffers)
