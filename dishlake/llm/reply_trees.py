"""Compute reading order (preorder) and depth for reply trees of any size.

An Euler tour enters and exits every message once, and each step's predecessor can be derived from the
message's immediate neighbours in the tree. Counting entries back to the root gives a message's position,
and entries minus exits gives its depth. The counts are computed by pointer jumping: in memory within
each block of a conversation, then with joins for the few steps whose chains cross a block boundary.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishlake.operators.joins import lookup_join
from dishlake.operators.ordered import Ordering
from dishlake.sources.scratch import materialize_with_metrics

MESSAGES_PER_BLOCK = 20_000

_NO_STEP = -1
_STEPS_DDL = "thread long, step long, before long, entries long, exits long"


def with_reading_order(messages: DataFrame) -> DataFrame:
    """Add zero-based ``position`` and ``depth`` in preorder: each message is followed by all its replies.

    Each message has a ``thread``, a one-based ``number`` that is unique within the thread, and a smaller
    ``parent`` number, which is null only for the first message. Siblings are ordered by ``number``.
    """
    links, metrics = materialize_with_metrics(
        messages.select("thread", "number", "parent"), messages=F.count("*")
    )
    num_buckets = max(
        links.sparkSession.sparkContext.defaultParallelism,
        metrics["messages"] // MESSAGES_PER_BLOCK,
    )
    block = F.floor(F.col("step") / (2 * MESSAGES_PER_BLOCK))
    steps = _build_euler_tour(links).withColumn(
        "bucket", F.pmod(F.xxhash64("thread", block), num_buckets)
    )
    steps, num_pending = _materialize_steps(
        steps.groupBy("bucket").applyInArrow(_jump_pointers_locally, _STEPS_DDL)
    )
    while num_pending:
        steps, num_pending = _materialize_steps(_jump_pointers_globally(steps))
    positions = steps.where(F.col("step") % 2 == 0).select(
        "thread",
        F.shiftright("step", 1).alias("number"),
        (F.col("entries") - 1).alias("position"),
        (F.col("entries") - F.col("exits") - 1).alias("depth"),
    )
    return messages.join(positions, ["thread", "number"])


def _build_euler_tour(links: DataFrame) -> DataFrame:
    """Build the tour: step 2n enters message n, step 2n + 1 exits it, and ``before`` is the previous step."""
    sibling_order = Ordering(["thread", "parent"], ["number"])
    number = F.col("number")
    entry_predecessor = F.coalesce(
        2 * F.col("elder.number") + 1, 2 * F.col("parent"), F.lit(_NO_STEP)
    )
    entry_steps = sibling_order.with_previous(
        sibling_order.sliced(links), "elder"
    ).select("thread", 2 * number, entry_predecessor, F.lit(1), F.lit(0))
    last_children = links.groupBy("thread", F.col("parent").alias("number")).agg(
        F.max("number").alias("youngest")
    )
    exit_steps = links.join(last_children, ["thread", "number"], "left").select(
        "thread",
        2 * number + 1,
        F.coalesce(2 * F.col("youngest") + 1, 2 * number),
        F.lit(0),
        F.lit(1),
    )
    return entry_steps.union(exit_steps).toDF(
        "thread", "step", "before", "entries", "exits"
    )


def _materialize_steps(steps: DataFrame) -> tuple[DataFrame, int]:
    steps, metrics = materialize_with_metrics(
        steps, waiting=F.count_if(F.col("before") != _NO_STEP)
    )
    return steps, metrics["waiting"]


def _jump_pointers_locally(steps: pa.Table) -> pa.Table:
    names = "thread", "step", "before", "entries", "exits"
    columns = [steps[name].to_numpy().astype(np.int64) for name in names]
    thread, step, prev_step, entries, exits = columns
    pointers = pd.MultiIndex.from_arrays([thread, step]).get_indexer(
        pd.MultiIndex.from_arrays([thread, prev_step])
    )
    while len(active_rows := np.flatnonzero(pointers >= 0)):
        prev_rows = pointers[active_rows]
        entries[active_rows] += entries[prev_rows]
        exits[active_rows] += exits[prev_rows]
        prev_step[active_rows], pointers[active_rows] = (
            prev_step[prev_rows],
            pointers[prev_rows],
        )
    return pa.table(columns, names=names)


def _jump_pointers_globally(steps: DataFrame) -> DataFrame:
    is_pending = F.col("before") != _NO_STEP
    predecessors = steps.toDF(
        "thread", "before", "next_before", "more_entries", "more_exits"
    )
    updated = lookup_join(
        steps.where(is_pending), predecessors, ["thread", "before"]
    ).select(
        "thread",
        "step",
        "next_before",
        F.expr("entries + more_entries"),
        F.expr("exits + more_exits"),
    )
    return steps.where(~is_pending).union(updated)
