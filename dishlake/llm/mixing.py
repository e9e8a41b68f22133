"""Mix sources to target weights using systematic sampling.

A document's expected copy count is its source's target size divided by its actual size. These values
are accumulated into a running sum per source and shifted by one random offset. A document is sampled
once for each integer in its interval of that sum, so it gets its expected count rounded up or down.
Documents are sorted by size, so a source deviates from its target by less than its longest document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishlake.llm.documents import KEY_COLUMNS, Documents, join_document_results
from dishlake.operators.joins import lookup_join
from dishlake.operators.ordered import SLICE, Ordering
from dishlake.sources.scratch import materialize, materialize_with_metrics

# Expected copy counts are exact decimals so that their sums do not depend on partitioning.
_DECIMAL_SCALE = 12
_COPIES_TYPE = f"decimal(18, {_DECIMAL_SCALE})"


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a data mix.

    ``weights`` is either a mapping from source to weight (unlisted sources get zero) or a sequence of
    weights assigned round-robin to the sources in code point order, nulls last. The total word budget
    is ``share`` times the corpus word count. Each source is capped at ``most_repeats`` times its own
    word count, and any excess is redistributed by weight. ``seed`` determines the sampling offsets.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    most_repeats: int = 3
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.share, self.most_repeats) < 0:
            raise ValueError(
                "a mix needs weights, and none of its figures may be negative"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the sampling plan, with one row per input row.

    Output columns: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies``, ``source``.

    Sizes are word counts, split on ASCII whitespace, with no limit on text length. A null or empty
    text has size zero but is sampled like any other; a source with no words contributes nothing. Null
    is treated as a separate source. Ties in size are broken by a hash of the id, so the result is
    deterministic. Duplicate rows are all counted and get the same number of copies. Other columns are
    ignored, and empty input produces empty output.
    """
    corpus = Documents(docs, "source")
    plan = _copies(corpus, config)
    if corpus.ids_repeat:
        plan = lookup_join(corpus.rows.select(*KEY_COLUMNS), plan, KEY_COLUMNS)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def apply_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row, with all its columns, once per copy assigned by :func:`plan_mix`."""
    corpus = Documents(docs, "source")
    sampled = (
        _copies(corpus, config)
        .filter(F.col("copies") > 0)
        .select(*KEY_COLUMNS, "copies")
    )
    copy_index = F.explode(F.sequence(F.lit(1), "copies"))
    return (
        join_document_results(corpus.rows, sampled, KEY_COLUMNS)
        .select("row", copy_index)
        .select("row.*")
    )


def _copies(corpus: Documents, config: MixConfig) -> DataFrame:
    word_count = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    source = F.col("row.source").cast("string")
    sizes = corpus.rows.select(
        *KEY_COLUMNS, "doc_id", source.alias("source"), word_count.alias("size")
    )
    sizes = (
        sizes.groupBy(sizes.columns).count()
        if corpus.ids_repeat
        else sizes.withColumn("count", F.lit(1))
    )
    sizes = materialize(sizes)
    sources = sizes.groupBy("source").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    targets = _with_targets(_with_weights(sources, config.weights), config)

    ordering = Ordering(["source"], ["size", "tie", *KEY_COLUMNS])
    docs = lookup_join(sizes, targets, ["source"], nulls_match=True)
    docs = ordering.sliced_by_range(
        docs.withColumn("tie", F.xxhash64(*KEY_COLUMNS, F.lit(config.seed)))
    )
    expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0)).cast(
        _COPIES_TYPE
    )
    offset = (
        F.pmod(F.xxhash64("source", F.lit(config.seed)), 10**_DECIMAL_SCALE)
        / 10**_DECIMAL_SCALE
    ).cast(_COPIES_TYPE)
    interval_end = F.col("prefix_sum").cast(f"decimal(30, {_DECIMAL_SCALE})") + offset
    num_copies = (F.floor(interval_end) - F.floor(interval_end - expected_copies)).cast(
        "long"
    )
    return ordering.with_running_sums(docs, prefix_sum=expected_copies).withColumn(
        "copies", num_copies
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    ordering = Ordering([], ["is_null", "source"])
    ordered = ordering.sliced(sources.withColumn("is_null", F.isnull("source")))
    ranked = ordering.with_running_sums(ordered, place=F.lit(1))
    weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
    weight = F.get(F.lit([float(weight) for weight in weights]), weight_index)
    return ranked.select(*sources.columns, weight.alias("weight"))


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Set each source's target to its weight times a common scale factor, up to its cap (water-filling).

    Sources reach their caps in ascending order of cap / weight. Assuming that only the sources before
    a given one are capped yields a lower bound on the factor, which is exact at the first uncapped source.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * config.most_repeats
    sources, totals = materialize_with_metrics(
        sources, words=F.sum("source_size"), weight=F.sum(weight)
    )
    ordering = Ordering([], ["full_at", "source"])
    ordered = ordering.sliced(
        sources.filter(weight > 0).withColumn("full_at", cap / weight)
    )
    ordered = ordering.with_running_sums(ordered, caps=cap, weights=weight).drop(SLICE)

    def get_remaining(total: float, running_sum_col: str, current: Column) -> Column:
        return total - (F.col(running_sum_col) - current)

    remaining_words = get_remaining((totals["words"] or 0) * config.share, "caps", cap)
    remaining_weight = F.greatest(
        get_remaining(totals["weight"] or 0.0, "weights", weight), weight
    )
    scale_factor = (
        ordered.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    target = F.least(cap.cast("double"), weight * scale_factor)
    return sources.select("source", "source_size", target.alias("target"))
