"""Exact deduplication using a tree merge of sorted runs of digests.

Each input partition is a leaf that sorts its digests into a run. In each binomial round, a merge node
(``holder``) forwards the entries whose next digest bit differs from the same bit of its own ID. After
log2(partitions) rounds, each digest range has been reduced to the root of its own binomial tree, so
no node holds much more than one partition of data. Each shuffle combines several rounds, and its
receivers merge correspondingly more runs. Duplicates are aggregated at every level, so even a text
with a billion copies does not cause skew.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishlake.llm.arrays import run_starts, runs
from dishlake.llm.documents import KEY_COLUMNS, Documents
from dishlake.operators.joins import lookup_join
from dishlake.sources.scratch import materialize, materialize_with_metrics

ROUNDS_PER_SHUFFLE = 3

# Big-endian so that a bytewise sort orders entries by fingerprint, with the row to keep first in each group.
_ENTRY = np.dtype(
    [("fingerprint", "V48"), ("id", ">u8"), ("row", ">u8"), ("size", ">u8")]
)
_RUNS_SCHEMA = pa.schema({"holder": pa.int64(), "run": pa.binary()})
_RUNS_DDL = "holder long, run binary"
_SIGN_BIT = np.uint64(1 << 63)
_ROW_BITS = 33


def find_exact_duplicates(
    docs_df: DataFrame, rounds_per_shuffle: int = ROUNDS_PER_SHUFFLE
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every input row.

    Texts are compared after collapsing each run of ASCII whitespace to a single space. To guard against
    digest collisions, the length and a second, independent hash must also match. Each group keeps
    exactly one row with the smallest ID (nulls last). Null and empty texts form one group. Texts may
    have any length, other columns are ignored, and empty input produces an empty result.
    """
    return _compute_dedup_results(Documents(docs_df), rounds_per_shuffle).drop(
        *KEY_COLUMNS
    )


def drop_exact_duplicates(
    docs_df: DataFrame, rounds_per_shuffle: int = ROUNDS_PER_SHUFFLE
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as ``kept``, with all original columns."""
    corpus = Documents(docs_df)
    return corpus.keep(_compute_dedup_results(corpus, rounds_per_shuffle))


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _fingerprint(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest followed by 16 bytes of collision checks (length and xxHash64)."""
    collision_checks = F.octet_length(text).cast("long"), F.xxhash64(text)
    return F.concat(
        _digest(text),
        *(F.unhex(F.lpad(F.hex(value), 16, "0")) for value in collision_checks),
    )


def _compute_dedup_results(corpus: Documents, rounds_per_shuffle: int) -> DataFrame:
    normalized_text = F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    fingerprints_df, metrics = materialize_with_metrics(
        corpus.rows.withColumn("text", normalized_text).select(
            *KEY_COLUMNS,
            "doc_id",
            _fingerprint(F.col("text")).alias("fingerprint"),
            F.monotonically_increasing_id().alias("row"),
        ),
        last_row=F.max("row"),
    )
    rounds = max(1, ((metrics["last_row"] or 0) >> _ROW_BITS).bit_length())
    duplicate_groups_df = materialize(
        _tree_merge_fingerprints(fingerprints_df, rounds, rounds_per_shuffle)
    )
    is_unique = F.col("group_size").isNull()
    return lookup_join(fingerprints_df, duplicate_groups_df, ["fingerprint"]).select(
        *KEY_COLUMNS,
        "doc_id",
        F.when(is_unique, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (is_unique | (F.col("row") == F.col("keep_row"))).alias("kept"),
        F.lower(F.hex(F.substring("fingerprint", 1, 32))).alias("text_sha256"),
    )


def _tree_merge_fingerprints(
    fingerprints_df: DataFrame, rounds: int, rounds_per_shuffle: int
) -> DataFrame:
    """Return each duplicated fingerprint with the row to keep and the group size."""

    def make_merge_stage(until: int):
        def merge_and_partition(holder: tuple, received: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                [
                    _partition_run(
                        _merge_runs(received), holder[0].as_py(), until, rounds
                    )
                ]
            )

        return merge_and_partition

    first_stage_end, *later_stage_ends = [
        *range(rounds_per_shuffle, rounds, rounds_per_shuffle),
        rounds,
    ]
    runs_df = fingerprints_df.select("fingerprint", "doc_key", "row").mapInArrow(
        partial(_build_leaf_runs, until=first_stage_end, rounds=rounds), _RUNS_DDL
    )
    for stage_end in later_stage_ends:
        runs_df = runs_df.groupBy("holder").applyInArrow(
            make_merge_stage(stage_end), _RUNS_DDL
        )
    return runs_df.groupBy("holder").applyInArrow(
        _finalize_duplicate_groups,
        "fingerprint binary, keep_id long, keep_row long, group_size long",
    )


def _build_leaf_runs(
    batches: Iterable[pa.RecordBatch], until: int, rounds: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = np.empty(len(batch), _ENTRY)
        entries["fingerprint"] = np.frombuffer(
            b"".join(batch["fingerprint"].to_pylist()), "V48"
        )
        entries["id"] = batch["doc_key"].to_numpy().view(np.uint64) ^ _SIGN_BIT
        entries["row"] = batch["row"].to_numpy()
        entries["size"] = 1
        for partition_id, row_slice in runs(entries["row"] >> _ROW_BITS):
            yield _partition_run(
                _aggregate_by_fingerprint(entries[row_slice].tobytes()),
                partition_id,
                until,
                rounds,
            )


def _partition_run(
    run: np.ndarray, holder: int, until: int, rounds: int
) -> pa.RecordBatch:
    """Partition a sorted run by the node that owns each entry after round ``until`` of ``rounds``."""
    root_ids = run.view(">u4")[:: _ENTRY.itemsize // 4].astype(np.int64) >> (
        32 - rounds
    )
    unrouted_mask = (1 << (rounds - until)) - 1
    node_slices = dict(runs(root_ids & ~unrouted_mask | holder & unrouted_mask))
    return pa.record_batch(
        [
            list(node_slices),
            [run[row_slice].tobytes() for row_slice in node_slices.values()],
        ],
        schema=_RUNS_SCHEMA,
    )


def _merge_runs(received: pa.Table) -> np.ndarray:
    return _aggregate_by_fingerprint(b"".join(received["run"].to_pylist()))


def _aggregate_by_fingerprint(entries: bytes) -> np.ndarray:
    """Reduce to one entry per fingerprint, in sorted order. The stable sort detects and merges presorted runs."""
    merged = np.sort(np.frombuffer(entries, f"S{_ENTRY.itemsize}"), kind="stable").view(
        _ENTRY
    )
    group_starts = run_starts(merged["fingerprint"])
    groups = merged[group_starts]
    groups["size"] = np.add.reduceat(merged["size"], group_starts)
    return groups


def _finalize_duplicate_groups(received: pa.Table) -> pa.Table:
    groups = _merge_runs(received)
    groups = groups[groups["size"] > 1]
    keep_ids = (groups["id"] ^ _SIGN_BIT).view(np.int64)
    return pa.table(
        {
            "fingerprint": pa.array(groups["fingerprint"].tolist(), pa.binary()),
            "keep_id": pa.array(keep_ids, mask=keep_ids == np.iinfo(np.int64).max),
            "keep_row": groups["row"].astype(np.int64),
            "group_size": groups["size"].astype(np.int64),
        }
    )
