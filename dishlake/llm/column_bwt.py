"""Build a generalized suffix array for many short strings, one column of symbols at a time.

Based on Bauer, Cox, Rosone and Sciortino, "Lightweight LCP Construction for Next-Generation
Sequencing Datasets" (WABI 2012). Each round inserts the next longer suffix of every string into the
collection's Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array. Both are stored in
a file that each round scans sequentially while writing the next. The same pass computes the insert
positions and LCP values for the next round's suffixes.
"""

import io
import os
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO, NamedTuple

import numpy as np

from dishlake.llm.arrays import lengths_to_offsets

MAX_LCP = 254
ROWS_PER_BLOCK = 1 << 18

_BUFFERED_BYTES = 16 << 20
# This byte never occurs in valid UTF-8, so it is safe as a start-of-string sentinel.
_NO_SYMBOL = 255
_SYMBOLS = np.arange(256, dtype=np.uint8)


class SuffixRows(NamedTuple):
    """Sorted suffixes, each with its BWT symbol, LCP with the previous suffix and start offset."""

    symbols: np.ndarray
    shared: np.ndarray
    starts: np.ndarray


@dataclass
class _SuffixColumn:
    """The suffixes inserted in one round, ordered by position, and their LCPs with both neighbors."""

    places: np.ndarray
    starts: np.ndarray
    with_previous: np.ndarray
    with_next: np.ndarray


def sorted_suffixes(
    data: np.ndarray, offsets: np.ndarray, folder: str | None = None
) -> SuffixRows:
    """Sort all suffixes of the UTF-8 strings in ``data``, each of which is followed by a terminator byte.

    String i spans ``offsets[i]:offsets[i + 1]``, including its terminator. Empty suffixes sort first,
    and LCP values are capped at ``MAX_LCP``. The two temporary files spill to ``folder`` once they exceed
    their buffers and are deleted on return. If no folder is given, they stay in memory.
    """
    preceding_symbols = np.roll(data, 1)
    preceding_symbols[offsets[:-1]] = _NO_SYMBOL
    lengths = np.diff(offsets)
    with _create_spool_file(folder) as source, _create_spool_file(folder) as target:
        column, size = (
            _SuffixColumn(
                *(
                    np.empty(0, dtype)
                    for dtype in (np.int64, np.int32, np.uint8, np.uint8)
                )
            ),
            0,
        )
        # Start shorter strings in later rounds so that all finish together, keeping the early files small.
        for remaining in range(lengths.max(initial=0), 0, -1):
            num_active, new_starts = (
                np.count_nonzero(lengths > remaining),
                offsets[1:][lengths == remaining] - 1,
            )
            column = _with_empty_suffixes(column, new_starts, num_active)
            size += len(column.places)
            source.seek(0)
            target.seek(0)
            column = _next_column(
                _merge_column_into_blocks(
                    source, target, size, column, preceding_symbols
                ),
                num_active + len(new_starts),
            )
            source, target = target, source
        source.seek(0)
        return SuffixRows(
            *map(np.concatenate, zip(_read(source, 0), *_read_blocks(source, size)))
        )


def _create_spool_file(folder: str | None) -> BinaryIO:
    if folder is None:
        return io.BytesIO()
    os.makedirs(folder, exist_ok=True)
    return tempfile.SpooledTemporaryFile(_BUFFERED_BYTES, dir=folder)


def _read(file: BinaryIO, rows: int) -> SuffixRows:
    dtypes = map(np.dtype, (np.uint8, np.uint8, np.int32))
    return SuffixRows(
        *(np.frombuffer(file.read(rows * dtype.itemsize), dtype) for dtype in dtypes)
    )


def _read_blocks(file: BinaryIO, rows: int) -> Iterator[SuffixRows]:
    while rows:
        block = _read(file, int.from_bytes(file.read(4)))
        rows -= len(block.symbols)
        yield block


def _write(file: BinaryIO, block: SuffixRows) -> None:
    """Append a block to the file, splitting it evenly if it exceeds ``ROWS_PER_BLOCK``."""
    num_chunks = -(-len(block.symbols) // ROWS_PER_BLOCK)
    for chunk in zip(*(np.array_split(values, num_chunks) for values in block)):
        file.writelines([len(chunk[0]).to_bytes(4), *chunk])


def _with_empty_suffixes(
    column: _SuffixColumn, starts: np.ndarray, earlier: int
) -> _SuffixColumn:
    """Insert the empty suffixes of new strings after those of the ``earlier`` strings already added."""
    zero_lcp = np.zeros(len(starts), np.uint8)
    return _SuffixColumn(
        np.concatenate([earlier + np.arange(len(starts)), column.places + len(starts)]),
        np.concatenate([starts.astype(np.int32), column.starts]),
        np.concatenate([zero_lcp, column.with_previous]),
        np.concatenate([zero_lcp, column.with_next]),
    )


def _merge_column_into_blocks(
    source: BinaryIO,
    target: BinaryIO,
    size: int,
    column: _SuffixColumn,
    before: np.ndarray,
) -> Iterator[tuple[SuffixRows, np.ndarray]]:
    """Merge ``source`` and ``column`` into ``target``, yielding each block and a mask of its inserted rows.

    A new row goes in the same block as the next existing row, because it changes that row's LCP.
    """
    insertion_points = column.places - np.arange(len(column.places))
    source_size = size - len(column.places)
    rows_read = 0
    rows_inserted = 0
    for source_block in (
        _read_blocks(source, source_size) if source_size else [_read(source, 0)]
    ):
        offset = rows_read + rows_inserted
        rows_read = rows_read + len(source_block.symbols)
        inserts = slice(
            rows_inserted,
            np.searchsorted(insertion_points, rows_read + (rows_read == source_size)),
        )
        rows_inserted = inserts.stop
        positions = column.places[inserts] - offset
        is_new = np.zeros(len(source_block.symbols) + len(positions), bool)
        is_new[positions] = True
        is_existing = ~is_new
        block = SuffixRows(
            *(np.empty(len(is_new), values.dtype) for values in source_block)
        )
        for merged, values in zip(block, source_block):
            merged[is_existing] = values
        block.symbols[positions], block.starts[positions] = (
            before[column.starts[inserts]],
            column.starts[inserts],
        )
        block.shared.put(positions + 1, column.with_next[inserts], mode="clip")
        block.shared[positions] = column.with_previous[inserts]
        _write(target, block)
        yield block, is_new


def _next_column(
    blocks: Iterator[tuple[SuffixRows, np.ndarray]], num_strings: int
) -> _SuffixColumn:
    """Build the next column by extending each newly inserted suffix one symbol to the left.

    Suffixes extended by the same symbol keep their relative order, so a row's rank within its symbol
    determines its position (LF mapping). The LCP of two that become adjacent is one plus the minimum LCP
    between their rows. Only the last row for each symbol needs to be carried over to the next block.
    """
    total_counts = np.zeros(256, np.int64)
    carryover = np.empty(0, np.uint8), np.empty(0, np.uint8), np.empty(0, bool)
    ranked_suffixes, adjacent_pairs = [], []
    for block, is_new in blocks:
        num_carried = len(carryover[0])
        symbols, lcp, is_new = map(
            np.concatenate, zip(carryover, (block.symbols, block.shared, is_new))
        )
        order = np.argsort(symbols, kind="stable")
        bucket_ends = np.searchsorted(symbols, _SYMBOLS, "right", sorter=order)
        counts = np.diff(bucket_ends, prepend=0)
        total_counts[carryover[0]] -= 1
        rank_offsets = total_counts - (bucket_ends - counts)
        total_counts += counts

        sorted_is_new = is_new[order]
        idx = np.flatnonzero(sorted_is_new)
        idx = idx[order[idx] >= num_carried]
        ranked_suffixes.append(
            (
                symbols[order[idx]],
                idx + rank_offsets[symbols[order[idx]]],
                block.starts[order[idx] - num_carried],
            )
        )
        idx = np.flatnonzero(sorted_is_new[:-1] | sorted_is_new[1:])
        idx = idx[
            (symbols[order[idx]] == symbols[order[idx + 1]])
            & (idx < bucket_ends[_NO_SYMBOL - 1])
        ]
        min_lcp = _range_minima(lcp, order[idx] + 1, order[idx + 1] + 1)
        adjacent_pairs.append(
            (symbols[order[idx]], idx + rank_offsets[symbols[order[idx]]], min_lcp)
        )

        last_idx = np.sort(order[bucket_ends[counts > 0] - 1])
        carryover = (
            symbols[last_idx],
            np.minimum.reduceat(lcp, np.append(0, last_idx[:-1] + 1)),
            is_new[last_idx],
        )
    return _ranks_to_positions(
        ranked_suffixes,
        adjacent_pairs,
        first_place=num_strings + lengths_to_offsets(total_counts),
    )


def _ranks_to_positions(
    ranked_suffixes: list[tuple], adjacent_pairs: list[tuple], first_place: np.ndarray
) -> _SuffixColumn:
    """Convert per-symbol ranks to suffix array positions using the bucket offsets in ``first_place``."""
    symbols, ranks, starts = map(np.concatenate, zip(*ranked_suffixes))
    order = np.argsort(symbols, kind="stable")[
        : np.count_nonzero(symbols != _NO_SYMBOL)
    ]
    positions = (first_place[symbols] + ranks)[order]
    starts = starts[order]
    symbols, ranks, min_lcp = map(np.concatenate, zip(*adjacent_pairs))
    order = np.argsort(symbols, kind="stable")
    pair_positions = np.append(
        (first_place[symbols] + ranks)[order], first_place[-1] + 1
    )
    pair_lcp = np.append(np.minimum(min_lcp[order], MAX_LCP - 1) + 1, np.uint8(0))

    def get_lcp_with_next(rows: np.ndarray) -> np.ndarray:
        idx = np.searchsorted(pair_positions, rows)
        return pair_lcp[idx] * (pair_positions[idx] == rows)

    return _SuffixColumn(
        positions,
        starts - 1,
        get_lcp_with_next(positions - 1),
        get_lcp_with_next(positions),
    )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries using two overlapping power-of-two windows per range (sparse table)."""
    levels = (np.frexp(ends - starts)[1] - 1).astype(np.uint8)
    minima = np.empty(len(starts), values.dtype)
    for level in range(levels.max(initial=0) + 1):
        width = 1 << level
        query_idx = np.flatnonzero(levels == level)
        minima[query_idx] = np.minimum(
            values[starts[query_idx]], values[ends[query_idx] - width]
        )
        values = np.minimum(values[:-width], values[width:])
    return minima
