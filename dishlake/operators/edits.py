"""Find strings at edit distance 1 without comparing all pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dishlake.operators.joins import lookup_join
from dishlake.sources.scratch import materialize


def find_one_edit_pairs(df: DataFrame, keys: Sequence[str], text_col: str) -> DataFrame:
    """Return all row pairs with equal ``keys`` whose ``text_col`` differs by exactly one code point edit.

    ``df`` must be unique on ``keys`` and ``text_col``. Each pair is returned as structs ``a`` and ``b``,
    with the string that sorts first in ``a``.

    Two such strings become equal after deleting the same position from both, or one position from
    the longer. Each string therefore emits one hash per deletion, and joining on those hashes yields
    only true matches apart from hash collisions, which the final check removes. The cost is linear
    in string length.
    """
    df = materialize(df.withColumn("_id", F.monotonically_increasing_id()))
    signatures = materialize(_compute_deletion_hashes(df, keys, text_col))
    deletions = signatures.filter(F.col("position") > 0)
    full_hashes = signatures.filter(F.col("position") == 0).select(
        F.col("_id").alias("other"), "signature"
    )
    other_deletions = deletions.withColumnRenamed("_id", "other")
    substitutions = deletions.join(other_deletions, ["signature", "position"]).filter(
        "_id < other"
    )
    matches = substitutions.unionByName(deletions.join(full_hashes, "signature"))
    candidates = materialize(
        matches.groupBy("_id", "other").agg(F.min("position").alias("position"))
    )

    row = F.struct(
        text_col, *(name for name in df.columns if name not in (text_col, "_id"))
    )
    rows_by_id = df.select("_id", row)
    pairs = lookup_join(candidates, rows_by_id.toDF("_id", "one"), ["_id"], "inner")
    pairs = lookup_join(
        pairs, rows_by_id.toDF("other", "two"), ["other"], "inner", count_on=candidates
    )
    for key in keys:
        pairs = pairs.filter(F.col("one")[key].eqNullSafe(F.col("two")[key]))

    def delete_char(side: str) -> Column:
        return F.overlay(F.col(side)[text_col], F.lit(""), "position", 1)

    verified = pairs.filter(
        delete_char("one").isin(F.col("two")[text_col], delete_char("two"))
    )
    return verified.select(
        F.least("one", "two").alias("a"), F.greatest("one", "two").alias("b")
    )


def _compute_deletion_hashes(
    df: DataFrame, keys: Sequence[str], text_col: str
) -> DataFrame:
    """Hash each string with the code point at ``position`` deleted. Position 0 hashes the full string.

    A string's hash is the XOR of its code points, each hashed with its position. A deletion leaves
    the prefix in place and shifts the suffix left by one, so two cumulative XORs cover every deletion.
    """
    position = F.col("position")
    chars = df.repartition("_id").select(
        "_id",
        F.xxhash64(F.lit(0), *keys).alias("group"),
        F.posexplode(F.split(F.concat(F.lit(" "), text_col), "")).alias(
            "position", "letter"
        ),
    )
    char_hash = F.xxhash64("letter", position)
    shifted_hash = F.xxhash64("letter", position - 1)
    window = Window.partitionBy("_id").orderBy(position)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix = F.bit_xor(char_hash).over(running_window).bitwiseXOR(char_hash)
    suffix = (
        F.bit_xor(shifted_hash)
        .over(full_window)
        .bitwiseXOR(F.bit_xor(shifted_hash).over(running_window))
    )
    text_hash = F.when(position > 0, prefix.bitwiseXOR(suffix)).otherwise(
        F.bit_xor(char_hash).over(full_window)
    )
    return chars.select(
        "_id", position, F.xxhash64("group", text_hash).alias("signature")
    )
