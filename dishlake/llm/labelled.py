"""Helpers for fitting a classifier on a bounded sample of labelled documents and scoring the full corpus."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dishlake.llm.arrays import text_slices
from dishlake.llm.documents import sanitized_text
from dishlake.sources.scratch import materialize
from dishlake.sources.shipping import ship_package


@dataclass(frozen=True)
class SampleLimits:
    """The maximum number of distinct texts and total bytes in a training sample."""

    rows: int = 8_000
    bytes: int = 32 << 20


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, limits: SampleLimits
) -> tuple[pa.Array, np.ndarray]:
    """Collect a sample of full texts and their integer labels, in a deterministic pseudorandom order.

    ``labels`` needs ``doc_id`` and the ``label_col`` column. Rows in which either is null are dropped.
    Texts are deduplicated, keeping the highest label.
    """
    texts = docs.select("doc_id", sanitized_text().alias("text")).withColumn(
        "draw", F.xxhash64("text")
    )
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).dropna()
    sampled_keys = materialize(
        texts.select("doc_id", "draw", F.octet_length("text").alias("bytes"))
        .join(valid_labels, "doc_id")
        .groupBy("draw", "bytes")
        .agg(F.min("doc_id").alias("doc_id"), F.max("label").alias("label"))
        .filter(F.col("bytes") <= limits.bytes)
        .orderBy("draw")
        .limit(limits.rows)
        .withColumn("bytes", F.sum("bytes").over(Window.orderBy("draw")))
        .filter(F.col("bytes") <= limits.bytes)
    )
    sample = texts.join(F.broadcast(sampled_keys), ["doc_id", "draw"]).select(
        "draw", "text", "label"
    )
    sample = sample.distinct().toArrow().sort_by("draw")
    return sample["text"].combine_chunks(), sample["label"].to_numpy()


def build_score_column(
    spark: SparkSession, score_fn: Callable[[pa.Array], np.ndarray], slice_bytes: int
) -> Column:
    """Broadcast a fitted model and return a column that applies it to every full ``text``."""
    ship_package(spark)
    score_fn_bc = spark.sparkContext.broadcast(score_fn)

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        parts = [
            score_fn_bc.value(texts[rows]) for rows in text_slices(texts, slice_bytes)
        ]
        return pa.array(np.concatenate([[], *parts]))

    return score_texts(sanitized_text())
