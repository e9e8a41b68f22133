"""Exact substring deduplication using suffix sorting.

A single task cannot sort the suffixes of a whole corpus, so its sliding windows are first partitioned to
colocate equal windows. A window's anchor is its minimizer, the substring inside it with the smallest hash.
Consecutive windows with the same anchor form a piece. Equal windows have the same anchor at the same offset.

1. A window's fingerprint hashes its anchor and a substring on the anchor's longer side, so a piece has one
   or two. If they are unique in the corpus, the piece contains no duplicate and its bytes are not shuffled.
2. Identical pieces are deduplicated to the earliest, so a passage with a billion copies is one row. An
   anchor that is still skewed is split using more of the surrounding bytes.
3. In each bucket, the Burrows-Wheeler transform and longest common prefixes of the distinct candidate spans
   are built column by column. Adjacent suffixes that share a whole window are that window's occurrences,
   and the one at the earliest position is its first occurrence.
4. Windows of candidate pieces that are not first occurrences are removed from their documents.

Hashes only select candidates for comparison. Every match is verified on the actual bytes.
"""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishlake.llm.arrays import (
    lengths_to_offsets,
    mix64,
    hash_columns,
    expand_ranges,
    run_starts,
    sliced,
    flatten_text_bytes,
)
from dishlake.llm.column_bwt import MAX_LCP, sorted_suffixes
from dishlake.llm.documents import KEY_COLUMNS, KEY_DDL, Documents
from dishlake.llm.parcels import PARCEL_DDL, encode_parcels, decode_parcels
from dishlake.operators.joins import lookup_join
from dishlake.sources import scratch
from dishlake.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release_shuffles,
)

BYTES_PER_BUCKET = 2 << 20
FINGERPRINTS_PER_GROUP = 400_000
MOST_PIECES_PER_ANCHOR = 10_000

_ANCHOR_BATCH_BYTES = 1 << 17
_FINGERPRINTS_PER_BATCH = 250_000
_PIECE_COLUMNS = ["start", "windows", "offset", "reach"]
_SPAN_BROADCAST_BYTES = 16 << 20
_SPLIT_WIDTHS = 32, 8, 1
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def remove_repeated_substrings(docs: DataFrame, length: int = 100) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for every row.

    A byte of the UTF-8 text is removed if it lies in a substring of ``length`` bytes that also starts
    earlier, in the same document or one with a smaller id. Substrings may overlap, never cross documents,
    and are matched against the original input. Spans are the maximal removed ranges, as ``start`` and
    exclusive ``end``; they may split a multibyte character.

    Null text is treated as empty, short text is unchanged and long text is not truncated. Null ids sort
    last, and different texts with the same id are ordered by hash. Duplicate rows count as one document
    and get the same result. Other columns are ignored. Empty input gives empty output.
    """
    if not 1 <= length <= MAX_LCP:
        raise ValueError(f"the length must be 1 to {MAX_LCP}")
    corpus = Documents(docs)
    candidates = _pieces_with_shared_fingerprints(corpus, length)
    release_shuffles(corpus.spark)
    first_occurrences = materialize(
        _first_windows(_with_piece_bytes(candidates, corpus, length), length)
    )
    release_shuffles(corpus.spark)
    removed = materialize(_repeated_spans(candidates, first_occurrences, length))

    rows = corpus.rows.select(
        *KEY_COLUMNS, "doc_id", F.col("text").cast("binary").alias("text")
    )
    rows = lookup_join(
        rows,
        removed,
        KEY_COLUMNS,
        broadcast_bytes=_SPAN_BROADCAST_BYTES,
        salted=corpus.ids_repeat,
    )
    spans = F.coalesce("spans", F.array())
    n_bytes = F.length("text").cast("long").alias("n_bytes")
    return rows.select(
        "doc_id",
        n_bytes,
        spans.alias("spans"),
        _bytes_outside_spans(spans).alias("kept"),
    )


def _with_piece_bytes(
    candidates: DataFrame, corpus: Documents, length: int
) -> DataFrame:
    """Return one row per piece, with its ``bytes`` and its ``anchor`` hash."""

    def add_bytes(text: Column, piece: Column) -> Column:
        return piece.withField(
            "bytes", _slice_piece(text, piece["start"], piece["windows"], length)
        )

    texts = corpus.texts.withColumn("text", F.col("text").cast("binary"))
    # Materialize so the texts' shuffle files can be released before the pieces are shuffled.
    texts = materialize(texts.join(candidates, KEY_COLUMNS))
    release_shuffles(corpus.spark)
    pieces = _apply_to_bound_text(
        lambda text: F.transform("pieces", partial(add_bytes, text))
    )
    anchor = F.xxhash64(
        F.substring("bytes", F.col("offset") + 1, _anchor_bytes(length))
    )
    return texts.select(*KEY_COLUMNS, F.inline(pieces)).withColumn("anchor", anchor)


def _apply_to_bound_text(func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``text`` bound to a lambda variable, to avoid copying the binary column per slice."""
    return F.transform(F.array("text"), func)[0]


def _repeated_spans(
    candidates: DataFrame, first_occurrences: DataFrame, length: int
) -> DataFrame:
    """Return each document's byte ``spans`` covered by candidate windows that are not first occurrences."""
    edges = F.transform(
        "pieces", lambda piece: F.array(piece["start"], piece["start"] + piece["reach"])
    )
    return (
        candidates.select(*KEY_COLUMNS, F.flatten(edges).alias("edges"))
        .union(first_occurrences.select(*KEY_COLUMNS, F.array("start", "end")))
        .groupBy(*KEY_COLUMNS)
        .agg(F.flatten(F.collect_list("edges")).alias("edges"))
        .mapInArrow(
            partial(_removed_spans, length),
            f"{KEY_DDL}, spans array<struct<start: int, end: int>>",
        )
        .where(F.size("spans") > 0)
    )


def _bytes_outside_spans(spans: Column) -> Column:
    """Concatenate the bytes of ``text`` outside the spans. ``array_join`` needs strings; the casts are lossless."""

    def slice_gap(text: Column, start: Column, end: Column) -> Column:
        return F.substring(text, start + 1, end - start).cast("string")

    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length("text"))
    gaps = _apply_to_bound_text(
        lambda text: F.zip_with(starts, ends, partial(slice_gap, text))
    )
    return F.array_join(gaps, "").cast("binary")


def _anchor_bytes(length: int) -> int:
    """Return a power of two near ``length / 3``: long enough to be selective, short enough for windows to share."""
    return 1 << max(1, length // 3).bit_length() - 1


def _bytes_per_fingerprint(length: int) -> int:
    """Estimate the bytes of text per fingerprint.

    An average piece has 1.5 fingerprints and half the maximum number of windows that can share an anchor.
    """
    return (length - _anchor_bytes(length)) // 3 + 1


def _slice_piece(
    text: Column | str, start: Column, windows: Column, length: int
) -> Column:
    return F.substring(text, start + 1, windows + (length - 1))


def _pieces_with_shared_fingerprints(corpus: Documents, length: int) -> DataFrame:
    """Return each document's ``pieces`` that have a fingerprint occurring more than once in the corpus."""
    [(total_bytes,)] = corpus.rows.agg(
        F.sum(F.octet_length(F.col("row.text").cast("string")))
    ).collect()
    num_fingerprints = (total_bytes or 0) // _bytes_per_fingerprint(length)
    groups = max(
        corpus.spark.sparkContext.defaultParallelism,
        num_fingerprints // FINGERPRINTS_PER_GROUP + 1,
    )
    schema = f"{KEY_DDL}, pieces array<struct<{', '.join(f'{name}: int' for name in _PIECE_COLUMNS)}>>"
    scratch_dir = scratch.create_scratch_folder(corpus.spark)
    with scratch.scratch_scope(corpus.spark):
        # Materialize because a retried task could batch its texts, and so partition its fingerprints, differently.
        fingerprints = materialize(
            corpus.texts.mapInArrow(
                partial(_partition_fingerprints, length, groups), PARCEL_DDL
            )
        )
        candidates = fingerprints.groupBy("target").applyInArrow(
            lambda parcels: _find_candidate_pieces(parcels, groups), PARCEL_DDL
        )
        return scratch.store(
            candidates.groupBy("target").applyInArrow(_listed, schema), scratch_dir
        )


def _partition_fingerprints(
    length: int, groups: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield parcels that colocate equal fingerprints, each with its piece and a known-duplicate flag.

    Only a fingerprint's first occurrence in a batch has to be compared with other batches, so the rest are
    spread across all groups.
    """
    for batch in sliced(
        batches, _FINGERPRINTS_PER_BATCH * _bytes_per_fingerprint(length)
    ):
        chunks = [
            _compute_anchor_fingerprints(chunk, length)
            for chunk in sliced([batch], _ANCHOR_BATCH_BYTES)
        ]
        *keys, starts, windows, offsets, reach, fingerprints = np.hstack(chunks)
        codes, _ = pd.factorize(fingerprints)
        is_duplicate = (np.bincount(codes)[codes] > 1) | (reach > windows)
        is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
        targets = (
            np.where(is_first, fingerprints, np.arange(len(fingerprints))) % groups
        )
        short_fingerprints = fingerprints.view(np.uint64) >> np.uint64(24)
        yield encode_parcels(
            targets,
            [
                *keys,
                starts,
                windows,
                offsets,
                reach,
                short_fingerprints,
                is_duplicate.astype(np.int64),
            ],
        )


def _find_candidate_pieces(parcels: pa.Table, groups: int) -> pa.Table:
    """Return a group's pieces with duplicate fingerprints, as parcels partitioned by document."""
    *pieces, fingerprints, is_duplicate = np.hstack(
        list(decode_parcels(parcels.to_batches()))
    )
    candidate_indices = np.flatnonzero(
        pd.Index(fingerprints).duplicated(keep=False) | (is_duplicate > 0)
    )
    pieces = [column[candidate_indices] for column in pieces]
    return pa.table(
        encode_parcels(
            hash_columns(pieces[: len(KEY_COLUMNS)]) % np.uint64(groups), pieces
        )
    )


def _listed(parcels: pa.Table) -> pa.Table:
    """Collect each document's pieces into a sorted list, deduplicating those matched on both fingerprints."""
    pieces = np.hstack(list(decode_parcels(parcels.to_batches()))).view(np.int64)
    sort_keys = pieces[: len(KEY_COLUMNS) + 1]
    order = np.lexsort(sort_keys[::-1])
    pieces = pieces.take(order[run_starts(*sort_keys.take(order, axis=1))], axis=1)
    doc_starts = run_starts(*pieces[: len(KEY_COLUMNS)])
    structs = pa.StructArray.from_arrays(
        list(pieces[len(KEY_COLUMNS) :].astype(np.int32)), _PIECE_COLUMNS
    )
    piece_lists = pa.ListArray.from_arrays(
        np.append(doc_starts, len(structs)).astype(np.int32), structs
    )
    return pa.table(
        {name: key[doc_starts] for name, key in zip(KEY_COLUMNS, pieces)}
        | {"pieces": piece_lists}
    )


def _compute_anchor_fingerprints(batch: pa.RecordBatch, length: int) -> np.ndarray:
    """Return a matrix with one column per fingerprint: the document key, the piece and the fingerprint.

    A piece consists of its start, window count, anchor offset and ``reach`` (total windows covered).
    Periodic text would produce one piece per period, so consecutive copies of a piece are dropped and their
    windows are added to its ``reach``.
    """
    anchor_size = _anchor_bytes(length)
    data, bounds = flatten_text_bytes(batch["text"])
    if len(data) <= length:
        return np.empty((len(KEY_COLUMNS) + len(_PIECE_COLUMNS) + 1, 0), np.int64)
    hashes = _rolling_hashes(data, anchor_size)
    anchors = _sliding_argmin(hashes, length - anchor_size + 1)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        anchors[max(start, end - length) : end] = -1
    starts = run_starts(anchors)
    is_valid = anchors[starts] >= 0
    windows = np.diff(starts, append=len(anchors))[is_valid]
    starts = starts[is_valid]
    originals = np.flatnonzero(
        ~_is_copy_of_previous(data, hashes, starts, windows, length)
    )
    starts, windows, reach = (
        starts[originals],
        windows[originals],
        np.add.reduceat(windows, originals),
    )
    doc_indices = np.searchsorted(bounds, starts, "right") - 1
    anchors = anchors[starts]
    keys = [batch[name].to_numpy()[doc_indices] for name in KEY_COLUMNS]
    offsets = anchors - starts
    pieces = np.stack([*keys, starts - bounds[doc_indices], windows, offsets, reach])

    # Every window contains the substring either this far before its anchor or this far after it.
    step = (length - anchor_size) // 2
    before = np.flatnonzero(offsets > step)
    after = np.flatnonzero(offsets - windows < step)
    left_starts = np.concatenate([anchors[before] - step, anchors[after]])
    fingerprints = mix64(
        hashes[left_starts].astype(np.uint64) << np.uint64(32)
        | hashes[left_starts + step]
    )
    return np.vstack(
        [
            pieces.take(np.concatenate([before, after]), axis=1),
            fingerprints.view(np.int64),
        ]
    )


def _is_copy_of_previous(
    data: np.ndarray,
    hashes: np.ndarray,
    starts: np.ndarray,
    windows: np.ndarray,
    length: int,
) -> np.ndarray:
    """Flag pieces that start right after the previous piece's windows and have the same bytes."""
    candidates = (
        np.flatnonzero((windows[1:] == windows[:-1]) & (np.diff(starts) == windows[1:]))
        + 1
    )
    candidates = candidates[
        hashes[starts[candidates]] == hashes[starts[candidates - 1]]
    ]
    is_copy = np.zeros(len(starts), bool)
    for period in np.unique(windows[candidates]):
        indices = candidates[windows[candidates] == period]
        mismatches = np.flatnonzero(np.append(data[period:] != data[:-period], True))
        next_mismatch = mismatches[
            np.searchsorted(mismatches, starts[indices] - period)
        ]
        is_copy[indices] = next_mismatch >= starts[indices] + length - 1
    return is_copy


def _rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash the ``size`` bytes starting at each position, doubling the width on each pass."""
    hashes = data.astype(np.uint32) * _HASH_MULTIPLIER
    width = 1
    while step := min(width, size - width):
        left = hashes[:-step] >> np.uint32(15)
        left ^= hashes[:-step]
        left *= _HASH_MULTIPLIER
        left += hashes[step:]
        hashes, width = left, width + step
    return hashes * _HASH_MULTIPLIER


def _sliding_argmin(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window, doubling the width on each pass."""
    pairs = np.empty((len(values), 2), "<u4")
    pairs[:, 0], pairs[:, 1] = np.arange(len(values)), values
    minima, width = pairs.view("<u8").ravel(), 1
    while step := min(width, window_size - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    return minima.astype(np.int32)


def _deduplicate_pieces(pieces: DataFrame) -> tuple[DataFrame, int]:
    """Keep the earliest copy of each piece and return the materialized result and its total piece bytes."""
    distinct, metrics = materialize_with_metrics(
        pieces.groupBy("anchor", "offset", "windows", "bytes")
        .agg(F.min(F.struct(*KEY_COLUMNS, "start")).alias("first"))
        .select("anchor", "offset", "windows", "bytes", "first.*"),
        bytes=F.sum(F.length("bytes")),
    )
    release_shuffles(pieces.sparkSession)
    return distinct, metrics["bytes"] or 0


def _first_windows(pieces: DataFrame, length: int) -> DataFrame:
    """Return the ``start`` to ``end`` ranges of the pieces' windows that are first occurrences."""
    pieces, total_bytes = _deduplicate_pieces(pieces)
    unskewed_pieces = pieces.limit(0)
    for width in _SPLIT_WIDTHS:
        hot_anchors = (
            pieces.groupBy("anchor")
            .count()
            .where(F.col("count") > MOST_PIECES_PER_ANCHOR)
        )
        hot_anchors, metrics = materialize_with_metrics(
            hot_anchors.select("anchor"), anchors=F.count("*")
        )
        if not metrics["anchors"]:
            break
        unskewed_pieces = unskewed_pieces.union(
            lookup_join(pieces, hot_anchors, ["anchor"], "left_anti")
        )
        skewed_pieces = lookup_join(pieces, hot_anchors, ["anchor"], "left_semi")
        pieces, split_bytes = _deduplicate_pieces(
            _split_by_anchor_offset(skewed_pieces, width, length)
        )
        total_bytes += split_bytes

    return (
        unskewed_pieces.union(pieces)
        .withColumn("bucket", F.pmod("anchor", total_bytes // BYTES_PER_BUCKET + 1))
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _find_first_occurrences(bucket, length),
            f"{KEY_DDL}, start int, end int",
        )
    )


def _split_by_anchor_offset(pieces: DataFrame, width: int, length: int) -> DataFrame:
    """Split pieces so that the anchor offsets of each one's windows fall in one band of ``width`` offsets.

    The bytes around the anchor that all windows in a band share become the new anchor. At width 1 that is
    the whole window, so no two distinct pieces share an anchor.
    """
    offset, band = F.col("offset"), F.col("band")
    last_offset = offset - F.col("windows") + 1
    band_min = band * width
    band_max = F.least(
        band * width + (width - 1), F.lit(length - _anchor_bytes(length))
    )
    first_offset = F.least(band_max, offset)
    windows = first_offset - F.greatest(band_min, last_offset) + 1
    bands = F.sequence(
        F.floor(last_offset / width).cast("int"), F.floor(offset / width).cast("int")
    )
    return pieces.withColumn("band", F.explode(bands)).select(
        *KEY_COLUMNS,
        F.xxhash64(
            band,
            F.substring("bytes", offset - band_min + 1, length - band_max + band_min),
        ).alias("anchor"),
        (F.col("start") + offset - first_offset).alias("start"),
        windows.alias("windows"),
        first_offset.alias("offset"),
        _slice_piece("bytes", offset - first_offset, windows, length).alias("bytes"),
    )


def _find_first_occurrences(bucket: pa.Table, length: int) -> pa.Table:
    """Find the first occurrence of each window among a bucket's pieces.

    Only spans of windows whose hash is duplicated in the bucket are suffix-sorted; the rest must be unique.
    Pieces that differ only around a common passage produce identical spans, which are sorted once.
    """
    bucket = bucket.sort_by([(name, "ascending") for name in (*KEY_COLUMNS, "start")])
    data, bounds = flatten_text_bytes(bucket["bytes"].combine_chunks())
    window_starts = expand_ranges(bounds[:-1], bucket["windows"].to_numpy())
    is_candidate = pd.Index(_rolling_hashes(data, length)[window_starts]).duplicated(
        keep=False
    )

    starts, ends = _positions_to_ranges(window_starts[is_candidate])
    span_bytes, span_bounds, is_original = _deduplicate_spans(
        data, starts, ends - starts + length - 1
    )
    suffixes = sorted_suffixes(span_bytes, span_bounds, tempfile.gettempdir())
    is_earliest = np.zeros(len(span_bytes), bool)
    is_earliest[
        np.minimum.reduceat(suffixes.starts, np.flatnonzero(suffixes.shared < length))
    ] = True
    is_first = ~is_candidate
    original_indices = np.flatnonzero(is_candidate)[
        np.repeat(is_original, ends - starts)
    ]
    is_first[original_indices] = is_earliest[
        expand_ranges(span_bounds[:-1], (ends - starts)[is_original])
    ]

    starts, ends = _positions_to_ranges(window_starts[is_first])
    piece_indices = np.searchsorted(bounds, starts, "right") - 1
    shifts = (bucket["start"].to_numpy() - bounds[:-1])[piece_indices]
    edges = {
        "start": (starts + shifts).astype(np.int32),
        "end": (ends + shifts).astype(np.int32),
    }
    return pa.table(
        {name: bucket[name].take(piece_indices) for name in KEY_COLUMNS} | edges
    )


def _deduplicate_spans(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the bytes and bounds of the distinct spans, and a mask of their first occurrences."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(sizes)),
        pa.py_buffer(data[expand_ranges(starts, sizes)]),
    ]
    spans = pa.Array.from_buffers(
        pa.large_binary(), len(sizes), buffers
    ).dictionary_encode()
    is_original = (
        np.diff(np.maximum.accumulate(spans.indices.to_numpy()), prepend=-1) > 0
    )
    return *flatten_text_bytes(spans.dictionary), is_original


def _positions_to_ranges(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of consecutive positions."""
    run_offsets = run_starts(positions - np.arange(len(positions)))
    return positions[run_offsets], positions[run_offsets] + np.diff(
        run_offsets, append=len(positions)
    )


def _removed_spans(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the merged byte spans of the duplicate windows.

    First-occurrence ranges lie within pieces, so the sorted edges alternate between starts and ends.
    """
    for batch in batches:
        doc_indices = batch["edges"].value_parent_indices().to_numpy()
        edges = np.sort(doc_indices << 32 | batch["edges"].flatten().to_numpy())
        is_nonempty = edges[::2] < edges[1::2]
        starts = edges[::2][is_nonempty]
        ends = edges[1::2][is_nonempty] + (length - 1)
        is_span_start = starts > np.append(-1, ends)[:-1]
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        spans = pa.StructArray.from_arrays(
            [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
        )
        bounds = lengths_to_offsets(
            np.bincount(starts >> 32, minlength=len(batch))
        ).astype(np.int32)
        yield batch.select(KEY_COLUMNS).append_column(
            "spans", pa.ListArray.from_arrays(bounds, spans)
        )
