"""Compress columns of mostly small unsigned integers into one binary value for shuffling or storage."""

from collections.abc import Sequence

import numpy as np
import zstandard

from dishlake.llm.arrays import lengths_to_offsets

_LARGE_VALUE_SENTINEL = (1 << 24) - 1


def compress_columns(columns: Sequence[np.ndarray]) -> bytes:
    """Compress 64-bit columns of any length, storing small values in three byte planes and large ones in full."""
    values = np.concatenate([column.view(np.uint64) for column in columns])
    planes = (
        np.minimum(values, _LARGE_VALUE_SENTINEL)
        .astype("<u4")
        .view(np.uint8)
        .reshape(-1, 4)
    )
    parts = [
        np.array([len(column) for column in columns], "<u8"),
        *planes.T[:3],
        values[values >= _LARGE_VALUE_SENTINEL],
    ]
    frames = [zstandard.compress(part.tobytes(), 1) for part in parts]
    return b"".join(
        [np.array([len(frame) for frame in frames], "<u4").tobytes(), *frames]
    )


def decompress_columns(block: bytes) -> list[np.ndarray]:
    """Decompress a block produced by :func:`compress_columns` into uint64 columns."""
    frame_sizes = np.frombuffer(block, "<u4", 5)
    offsets = lengths_to_offsets(frame_sizes) + frame_sizes.nbytes
    lengths, *planes, large_values = (
        zstandard.decompress(block[start:end])
        for start, end in zip(offsets, offsets[1:])
    )
    values = np.zeros((len(planes[0]), 8), np.uint8)
    for byte_idx, plane in enumerate(planes):
        values[:, byte_idx] = np.frombuffer(plane, np.uint8)
    values = values.view("<u8").ravel()
    values[values == _LARGE_VALUE_SENTINEL] = np.frombuffer(large_values, np.uint64)
    return np.split(values, lengths_to_offsets(np.frombuffer(lengths, "<i8"))[1:-1])
