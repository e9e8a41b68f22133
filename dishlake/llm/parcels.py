"""Pack small numeric records into one row per target (a parcel) to avoid shuffling one row per record.

A large corpus has many targets, so a batch holds few records for each. All parcels in a batch are
therefore encoded and decoded with vectorized operations, with no per-parcel Python overhead.

``widths`` gives the byte width of each column in ``narrow``. Values that overflow it are stored in ``wide``.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dishlake.llm.arrays import lengths_to_offsets, run_starts, text_slices

PARCEL_DDL = "target long, widths binary, narrow binary, wide binary"
PARCEL_COLUMNS = ["target", "widths", "narrow", "wide"]

_DECODE_BATCH_BYTES = 2 << 20
_MAX_VALUE_BY_WIDTH = np.array([(1 << 8 * width) - 1 for width in range(9)], np.uint64)


def encode_parcels(
    targets: np.ndarray, columns: Sequence[np.ndarray]
) -> pa.RecordBatch:
    """Encode 64-bit columns as one parcel per target, preserving record order. Targets must be below 2**31."""
    sort_keys = np.sort(targets.astype(np.int64) << 32 | np.arange(len(targets)))
    targets = sort_keys >> 32
    sort_indices = sort_keys & 0xFFFFFFFF
    values = np.stack([column.view(np.uint64).take(sort_indices) for column in columns])
    widths = [_choose_byte_width(column) for column in values]
    widths[0] = widths[0] or 1

    narrow = np.empty((len(sort_indices), sum(widths)), np.uint8)
    is_wide = np.zeros(values.shape[::-1], bool)
    for col_index, width, offset in _record_layout(widths):
        is_wide[:, col_index] = values[col_index] >= _MAX_VALUE_BY_WIDTH[width]
        col_bytes = (
            np.minimum(values[col_index], _MAX_VALUE_BY_WIDTH[width])
            .astype("<u8", copy=False)
            .view(np.uint8)
        )
        for byte_index in range(width):
            narrow[:, offset + byte_index] = col_bytes[byte_index::8]
    row_indices, col_indices = np.divmod(np.flatnonzero(is_wide), len(widths))

    parcel_offsets = np.append(run_starts(targets), len(targets))
    arrays = [
        targets[parcel_offsets[:-1]],
        pa.repeat(bytes(widths), len(parcel_offsets) - 1),
        _to_binary_array(narrow.ravel(), parcel_offsets * sum(widths)),
        _to_binary_array(
            values[col_indices, row_indices],
            np.searchsorted(row_indices, parcel_offsets) * 8,
        ),
    ]
    return pa.record_batch(arrays, names=PARCEL_COLUMNS)


def decode_parcels(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Decode parcels in bulk, yielding uint64 matrices of shape (columns, records)."""
    for batch in batches:
        for widths in batch["widths"].unique():
            parcels = batch.select(["narrow", "wide"]).filter(
                pc.equal(batch["widths"], widths)
            )
            for row_slice in text_slices(parcels["narrow"], _DECODE_BATCH_BYTES):
                yield _decode_records(parcels[row_slice], list(widths.as_py()))


def _decode_records(parcels: pa.RecordBatch, widths: list[int]) -> np.ndarray:
    narrow = _flatten_binary_array(parcels["narrow"])
    record_size = sum(widths)
    padded = np.concatenate([narrow, np.zeros(8, np.uint8)])
    values = np.zeros((len(widths), len(narrow) // record_size), np.uint64)
    is_wide = np.zeros(values.shape[::-1], bool)
    for col_index, width, offset in _record_layout(widths):
        uint64_view = np.ndarray(values.shape[1], "<u8", padded, offset, (record_size,))
        is_wide[:, col_index] = (
            np.bitwise_and(
                uint64_view, _MAX_VALUE_BY_WIDTH[width], out=values[col_index]
            )
            == _MAX_VALUE_BY_WIDTH[width]
        )
    row_indices, col_indices = np.divmod(np.flatnonzero(is_wide), len(widths))
    values[col_indices, row_indices] = _flatten_binary_array(parcels["wide"]).view(
        np.uint64
    )
    return values


def _choose_byte_width(column: np.ndarray) -> int:
    """Return the byte width that minimizes the encoded size of a sample, or 0 for an all-zero column."""
    if not column.any():
        return 0
    sample = column[:: len(column) // 1000 + 1]
    return min(
        range(1, 9),
        key=lambda width: width * len(sample)
        + 8 * np.sum(sample >= _MAX_VALUE_BY_WIDTH[width]),
    )


def _record_layout(widths: list[int]) -> list[tuple[int, int, int]]:
    """Return the index, byte width and offset within a record of each column with a nonzero width."""
    offsets = lengths_to_offsets(widths).tolist()
    return [
        (col_index, width, offsets[col_index])
        for col_index, width in enumerate(widths)
        if width
    ]


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _flatten_binary_array(array: pa.Array) -> np.ndarray:
    array = array.cast(pa.large_binary())
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
