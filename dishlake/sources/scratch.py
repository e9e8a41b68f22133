"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from dishlake.session import is_local
from dishlake.sources import files

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temp directory if it is unset."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="dishlake-"))
        root = sc.getCheckpointDir()
    return files.qualify_path(spark, root)


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root for output with no configured destination."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid4().hex[:12]}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Return a new shared folder that lasts until the application or enclosing :func:`scratch_scope` ends."""
    if scope := _scope.get():
        return f"{scope}/{uuid4().hex}"
    return files.create_app_temp_folder(spark, f"{get_shared_root(spark)}/steps")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on success, so they do not accumulate over repeated runs."""
    with files.staging_folder(spark, f"{get_shared_root(spark)}/steps") as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def store(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite the plain Parquet table at ``path`` with ``frame`` and read it back."""
    files.require_replaceable(frame.sparkSession, path, "part-")
    frame.write.parquet(path, mode="overwrite")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a shared scratch table and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, it also gives
    the optimizer accurate size statistics and preserves column pruning for later reads.
    """
    return store(frame, create_scratch_folder(frame.sparkSession))


def materialize_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Run :func:`materialize` and collect aggregate ``metrics`` over all rows in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(frame.observe(observation, *metric_cols)), observation.get


def release_shuffles(spark: SparkSession) -> None:
    """Trigger cleanup of shuffle files from steps that are already materialized.

    Spark's ContextCleaner only detects them after a garbage collection, which it requests every 30 minutes.
    Listeners retain the last query's plan, so a trivial query runs first to release that reference.
    """
    spark.range(0, 1, 1, 1).collect()
    spark._jvm.System.gc()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
