"""Pack documents into training windows using online sum-of-squares bin packing.

See Csirik, Johnson, Kenyon, Orlin, Shor and Weber, "On the Sum-of-Squares Algorithm for Bin Packing"
(JACM 2006). An array counts the open windows at each fill level, and each document is placed to
minimize the sum of the squared counts. This keeps gaps of all sizes available, so later documents
often fit exactly. Each partition is packed in a single streaming pass, without a shuffle.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dishlake.llm.arrays import sliced
from dishlake.llm.documents import sanitized_text
from dishlake.llm.tokens import Encoder
from dishlake.sources.shipping import ship_package

ID_BYTES = 4

_PIECE_TYPE = pa.struct(
    dict.fromkeys(
        ["doc_id", "start", "length", "doc_tokens", "offset", "row_id"], pa.int64()
    )
)
_SEQUENCES_SCHEMA = pa.schema(
    {"sequence_id": pa.int64(), "ids": pa.binary(), "pieces": pa.list_(_PIECE_TYPE)}
)
_ENCODE_BATCH_BYTES = 4 << 20
_SEQUENCES_PER_BATCH = 256


class Piece(NamedTuple):
    """A contiguous span of one document's token ids, beginning at offset ``start``."""

    doc_id: int | None
    row_id: int
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split the piece into its first ``length`` tokens and the remainder."""
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


class SumOfSquaresPacker:
    """Online bin packer that tracks the partially filled windows for one stream of documents."""

    def __init__(self, size: int):
        self.size = size
        self.open = 0
        self.counts = np.zeros(size + 1, np.int32)
        self._at_level: dict[int, list[list[Piece]]] = defaultdict(list)

    def best_level(self, length: int) -> int:
        """Return the best fill level for ``length`` tokens, or 0 for a new window. Ties go to the fuller window."""
        candidate_counts = self.counts[: self.size - length + 1]
        cost_deltas = 2 * self.counts[length:] + 1
        cost_deltas[-1] = 0
        cost_deltas[1:] += np.where(
            candidate_counts[1:] > 0, 1 - 2 * candidate_counts[1:], 1 << 30
        )
        return len(cost_deltas) - 1 - int(cost_deltas[::-1].argmin())

    def place(self, piece: Piece) -> Iterator[list[Piece]]:
        """Add a document and yield any windows it fills. It is split only if it is longer than a window."""
        while len(piece.ids) > self.size:
            full_piece, piece = piece.cut(self.size)
            yield [full_piece]
        level = self.best_level(len(piece.ids))
        window = self._take(level) if level else []
        window.append(piece)
        if level + len(piece.ids) == self.size:
            yield window
        else:
            self._put(window, level + len(piece.ids))

    def close(self) -> Iterator[list[Piece]]:
        """Fill and yield the fullest windows using pieces split from the emptiest, until at most one is open."""
        windows = deque(self.drain())
        while len(windows) > 1:
            window = windows.pop()
            free_space = self.size - _level(window)
            while free_space and windows:
                piece = windows[0].pop()
                if len(piece.ids) > free_space:
                    piece, remainder = piece.cut(free_space)
                    windows[0].append(remainder)
                window.append(piece)
                free_space -= len(piece.ids)
                if not windows[0]:
                    windows.popleft()
            if free_space:
                windows.append(window)
            else:
                yield window
        for window in windows:
            self._put(window, _level(window))

    def drain(self) -> list[list[Piece]]:
        """Remove and return all open windows in ascending order of fill level."""
        return [
            self._take(level)
            for level in np.repeat(np.arange(self.size + 1), self.counts).tolist()
        ]

    def _put(self, window: list[Piece], level: int) -> None:
        self._at_level[level].append(window)
        self.counts[level] += 1
        self.open += 1

    def _take(self, level: int) -> list[Piece]:
        self.counts[level] -= 1
        self.open -= 1
        return self._at_level[level].pop()


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    size: int = 4096,
    max_open_windows: int = 4096,
) -> DataFrame:
    """Tokenize and pack documents, returning ``sequence_id``, ``ids`` and document ``pieces`` per sequence.

    ``ids`` holds at most ``size`` little-endian uint32 token ids, without padding. ``end_id`` is
    appended to each document, so a null or empty text yields only that id. Long documents span multiple
    sequences. When ``max_open_windows`` windows are open, and at the end of a partition, open windows
    are filled by splitting documents, so only a partition's last sequence can be short. Every row is
    packed, including duplicates and null ids, and ``row_id`` distinguishes them. Other columns are
    ignored, and empty input produces empty output.
    """
    if size < 1:
        raise ValueError("a sequence must hold at least one id")
    ship_package(docs.sparkSession)
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer_path))

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << 33
        documents = _tokenize_documents(batches, encoder.value, end_id, count(first_id))
        sequences = map(
            _build_sequence_row,
            count(first_id),
            fill_windows(documents, size, max_open_windows),
        )
        while rows := list(islice(sequences, _SEQUENCES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, _SEQUENCES_SCHEMA)

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitized_text().alias("text")
    )
    return texts.mapInArrow(pack_partition, from_arrow_schema(_SEQUENCES_SCHEMA))


def sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode :func:`pack_sequences` output into one row per piece, with its ``sequence_id`` and own ``ids``."""
    start_byte = F.col("offset") * ID_BYTES + 1
    num_bytes = F.col("length") * ID_BYTES
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces"))
    return pieces.withColumn(
        "ids", F.substring("ids", start_byte.cast("int"), num_bytes.cast("int"))
    )


def fill_windows(
    documents: Iterable[Piece], size: int, max_open_windows: int
) -> Iterator[list[Piece]]:
    """Pack a stream of documents into windows. Only the last window can be partially filled."""
    packer = SumOfSquaresPacker(size)
    for document in documents:
        yield from packer.place(document)
        if packer.open >= max_open_windows:
            yield from packer.close()
    yield from packer.close()
    yield from packer.drain()


def _tokenize_documents(
    batches: Iterable[pa.RecordBatch],
    encoder: Encoder,
    end_id: int,
    row_ids: Iterator[int],
) -> Iterator[Piece]:
    end_token = np.array([end_id], "<u4")
    for batch in sliced(batches, _ENCODE_BATCH_BYTES):
        for doc_id, token_ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            yield Piece(
                doc_id,
                next(row_ids),
                len(token_ids) + 1,
                0,
                np.concatenate([token_ids, end_token]),
            )


def _level(window: list[Piece]) -> int:
    return sum(len(piece.ids) for piece in window)


def _build_sequence_row(sequence_id: int, window: list[Piece]) -> dict:
    pieces, offset = [], 0
    for doc_id, row_id, doc_tokens, start, token_ids in window:
        pieces.append((doc_id, start, len(token_ids), doc_tokens, offset, row_id))
        offset += len(token_ids)
    return {
        "sequence_id": sequence_id,
        "ids": b"".join(piece.ids for piece in window),
        "pieces": pieces,
    }
