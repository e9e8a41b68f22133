"""A Katz backoff language model with counts stored in partitioned tables.

Based on Katz, "Estimation of Probabilities from Sparse Data for the Language Model Component of a Speech
Recognizer" (1987). A seen n-gram's probability is its Good-Turing discounted count over its context's
count. An unseen n-gram gets the lower-order probability times the context's backoff weight, which
normalizes each context to exactly one. The remaining unigram probability mass goes to the unknown word.

N-grams are not pruned. The n-gram table has one packed row per shard, the context table one per context.
:mod:`dishlake.llm.katz_scoring` scores texts against these tables.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishlake.llm.arrays import hash_columns, run_starts, sliced
from dishlake.llm.blocks import decompress_columns
from dishlake.llm.documents import sanitized_text
from dishlake.llm.ngrams import (
    ENCODE_BATCH_BYTES,
    Codebook,
    ShardCounts,
    context_keys,
    compress_ngram_counts,
    shard_of,
    sum_ngram_counts,
    token_hashes,
)
from dishlake.llm.parcels import PARCEL_DDL, encode_parcels, decode_parcels
from dishlake.operators.joins import lookup_join
from dishlake.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release_shuffles,
)
from dishlake.sources.shipping import ship_package

TOKENS_PER_SHARD = 1_000_000
MOST_BROADCAST_ENTRIES = 500_000

_CONTEXT_SUMS_DDL = (
    "context long, parent long, count double, freed double, covered double"
)


def good_turing_losses(count_of_counts: list[int]) -> np.ndarray:
    """Compute Good-Turing discounts from the numbers of n-grams seen once, twice and so on.

    Entry r is subtracted from count r; the last covers all higher counts, which are reliable. If the input
    is too noisy for the formula, fewer counts are discounted; as a last resort, singletons are halved.
    """
    freqs = np.array(count_of_counts, float)
    discounts = np.zeros(len(count_of_counts) + 1)
    for cutoff in range(len(freqs) - 1, 1, -1):
        counts = np.arange(1, cutoff + 1)
        if (
            freqs[:cutoff].all()
            and (correction := (cutoff + 1) * freqs[cutoff] / freqs[0]) < 1
        ):
            adjusted = (
                (counts + 1) * freqs[1 : cutoff + 1] / freqs[:cutoff]
                - counts * correction
            ) / (1 - correction)
            if ((adjusted > 0) & (adjusted < counts)).all():
                discounts[counts] = counts - adjusted
                return discounts
    discounts[1] = 0.5
    return discounts


@dataclass(frozen=True)
class ModelSummary:
    """Size-bounded model state broadcast to every task. ``busy_shards`` maps skewed shards to relative load."""

    order: int
    tokens: int
    vocabulary: int
    freed_by_words: float
    shards: int
    codebook: Codebook
    losses: dict[int, np.ndarray]
    frequent_contexts: pa.Table | None = None
    frequent_ngrams: pa.Table | None = None
    busy_shards: dict[int, int] = field(default_factory=dict)

    @property
    def unknown_count(self) -> float:
        """The pseudocount for all unknown words: the total unigram discount, or one if that is zero."""
        return self.freed_by_words or 1.0

    @property
    def unigram_total(self) -> int:
        """The sum of all discounted unigram counts, including the unknown word."""
        return self.tokens + (not self.freed_by_words)

    def discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Subtract the Good-Turing discounts from n-gram counts."""
        return counts - self.losses[order].take(counts, mode="clip")

    def context_terms(
        self, contexts: np.ndarray, seen: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-probability term of each frequent context, and a mask of the infrequent ones."""
        index, terms = self._context_index
        positions = index.get_indexer(contexts)
        return terms.take(2 * positions + seen), positions < 0

    def ngram_terms(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the log probability of each frequent n-gram, and a mask of the infrequent ones."""
        index, terms = self._ngram_index
        positions = index.get_indexer(hash_columns(grams))
        return terms[positions], positions < 0

    @cached_property
    def _ngram_index(self) -> tuple[pd.Index, np.ndarray]:
        table = self.frequent_ngrams
        return pd.Index(table["ngram"].to_numpy()), np.append(
            table["term"].to_numpy(), 0
        )

    @cached_property
    def _context_index(self) -> tuple[pd.Index, np.ndarray]:
        table = self.frequent_contexts
        terms = np.log10([table["backoff"].to_numpy(), 1 / table["count"].to_numpy()]).T
        return pd.Index(table["context"].to_numpy()), np.vstack([terms, [0, 0]]).ravel()


@dataclass(frozen=True)
class KatzModel:
    """A fitted model: its summary and the materialized n-gram count and context tables."""

    summary: ModelSummary
    ngrams: DataFrame
    contexts: DataFrame


def fit_katz(docs: DataFrame, order: int = 2, discount_cutoff: int = 5) -> KatzModel:
    """Fit a Katz model on all n-grams up to ``order`` in every full ``text``. Rows are not deduplicated.

    Texts are split on ASCII whitespace, with A to Z lowercased and one end token appended. Each
    order above two needs several times the scratch space, as most of its contexts are seen only once.
    """
    if order < 2 or discount_cutoff < 1:
        raise ValueError(
            "a backoff model needs an order of at least 2, and a count to discount"
        )
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(sanitized_text().alias("text"))
    summary = _count_words(texts, order, discount_cutoff)
    release_shuffles(spark)
    ngrams, summary = _count_ngrams(texts, summary, discount_cutoff)
    release_shuffles(spark)
    contexts = _compute_backoff_weights(ngrams, summary)
    release_shuffles(spark)
    skewed_shards = _top_by_count(
        ngrams.select("shard", F.col("load").alias("count")).where(F.col("count") > 1)
    )
    shard_loads = dict(zip(*skewed_shards.to_pydict().values()))
    summary = replace(
        summary, frequent_contexts=_top_by_count(contexts), busy_shards=shard_loads
    )
    summary = replace(summary, frequent_ngrams=_frequent_ngrams(ngrams, summary))
    return KatzModel(summary, ngrams.drop("frequent"), contexts)


def _frequent_ngrams(ngrams: DataFrame, summary: ModelSummary) -> pa.Table:
    """Return hashes and log probabilities of the shards' top n-grams, at most ``MOST_BROADCAST_ENTRIES``."""
    parts = [
        np.stack(decompress_columns(block))
        for (block,) in ngrams.select("frequent").collect()
    ]
    combined = np.hstack([np.empty((summary.order + 1, 0), np.uint64), *parts])
    grams = combined[:-1]
    counts = combined[-1].view(np.int64)
    terms, rare_mask = summary.context_terms(context_keys(grams), counts > 0)
    terms += np.log10(summary.discounted(summary.order, counts))
    return pa.table(
        {"ngram": hash_columns(grams)[~rare_mask], "term": terms[~rare_mask]}
    )


def _top_by_count(table: DataFrame) -> pa.Table:
    """Collect up to ``MOST_BROADCAST_ENTRIES`` rows with the highest ``count``, using a histogram cutoff."""
    bucket = F.floor(8 * F.log2("count"))
    total_rows, min_bucket = 0, 1 << 30
    for bucket_id, size in sorted(
        table.groupBy(bucket).count().collect(), reverse=True
    ):
        if (total_rows := total_rows + size) <= MOST_BROADCAST_ENTRIES:
            min_bucket = bucket_id
    return table.where(bucket >= min_bucket).toArrow()


def _count_words(texts: DataFrame, order: int, discount_cutoff: int) -> ModelSummary:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 4 * ENCODE_BATCH_BYTES):
            words, counts = np.unique(
                token_hashes(batch["text"])[0], return_counts=True
            )
            yield pa.record_batch({"word": words.view(np.int64), "count": counts})

    count_aggs = {
        f"seen_{n}": F.count_if(F.col("count") == n)
        for n in range(1, discount_cutoff + 2)
    }
    word_counts, metrics = materialize_with_metrics(
        texts.mapInArrow(count_partition, "word long, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count")),
        vocabulary=F.count("*"),
        tokens=F.sum("count"),
        **count_aggs,
    )
    count_of_counts = [metrics[name] for name in count_aggs]
    top_words = _top_by_count(word_counts).sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    tokens = metrics["tokens"] or 0
    discounts = good_turing_losses(count_of_counts)
    return ModelSummary(
        order=order,
        tokens=tokens,
        vocabulary=metrics["vocabulary"],
        freed_by_words=float(discounts[1:] @ count_of_counts),
        shards=max(
            texts.sparkSession.sparkContext.defaultParallelism,
            -(-tokens // TOKENS_PER_SHARD),
        ),
        codebook=Codebook(
            top_words["word"].to_numpy().view(np.uint64), top_words["count"].to_numpy()
        ),
        losses={1: discounts},
    )


def _count_ngrams(
    texts: DataFrame, summary: ModelSummary, discount_cutoff: int
) -> tuple[DataFrame, ModelSummary]:
    summary_bc = texts.sparkSession.sparkContext.broadcast(summary)
    orders = range(2, summary.order + 1)
    small_counts = range(1, discount_cutoff + 2)
    metric_names = [
        f"order_{order}_seen_{count}" for order in orders for count in small_counts
    ]
    tokens_per_shard = TOKENS_PER_SHARD
    max_frequent = MOST_BROADCAST_ENTRIES // summary.shards

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, ENCODE_BATCH_BYTES):
            grams, _ = summary_bc.value.codebook.ngrams(
                batch["text"], summary_bc.value.order
            )
            grams, counts = sum_ngram_counts(grams, np.ones(grams.shape[1], np.uint64))
            yield encode_parcels(
                shard_of(grams, summary_bc.value.shards), [*grams, counts]
            )

    def merge_shard(
        shard_key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        grams, counts = _merge_count_blocks(
            decode_parcels(batches), 2 * tokens_per_shard
        )
        table = ShardCounts(grams, counts, summary_bc.value.codebook)
        counts_by_order = [table.of_order(order)[1] for order in orders]
        count_of_counts = [
            np.count_nonzero(freqs == count)
            for freqs in counts_by_order
            for count in small_counts
        ]
        is_frequent = (
            counts
            > np.sort(np.append(counts, np.uint64(0)))[
                -1 - min(max_frequent, len(counts))
            ]
        )
        blocks = compress_ngram_counts(grams, counts), compress_ngram_counts(
            grams[:, is_frequent], counts[is_frequent]
        )
        row = [
            shard_key[0].as_py(),
            *blocks,
            int(counts[~is_frequent].sum()) // tokens_per_shard,
            *count_of_counts,
        ]
        names = ["shard", "block", "frequent", "load", *metric_names]
        yield pa.record_batch([[value] for value in row], names=names)

    partials = texts.mapInArrow(count_partition, PARCEL_DDL)
    stats_ddl = ", ".join(f"{name} long" for name in ["load", *metric_names])
    ngrams, metrics = materialize_with_metrics(
        partials.groupBy("target").applyInArrow(
            merge_shard, f"shard long, block binary, frequent binary, {stats_ddl}"
        ),
        **{name: F.coalesce(F.sum(name), F.lit(0)) for name in metric_names},
    )
    count_of_counts = np.reshape(
        [metrics[name] for name in metric_names], (len(orders), -1)
    )
    discounts = summary.losses | dict(
        zip(orders, map(good_turing_losses, count_of_counts))
    )
    return ngrams, replace(summary, losses=discounts)


def _merge_count_blocks(
    blocks: Iterable[np.ndarray], max_pending: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sum blocks of counts, compacting periodically so that repeated n-grams do not accumulate in memory."""
    parts, pending = [], 0
    for block in blocks:
        parts.append(block)
        if (pending := pending + parts[-1].shape[1]) > max_pending:
            combined = np.hstack(parts)
            parts = [np.vstack(sum_ngram_counts(combined[:-1], combined[-1]))]
            pending = 0
    combined = np.hstack(parts)
    return sum_ngram_counts(combined[:-1], combined[-1])


def _compute_backoff_weights(ngrams: DataFrame, summary: ModelSummary) -> DataFrame:
    """Return each ``context`` with its ``count`` and its ``backoff`` weight.

    If all of a context's n-grams are too frequent to be discounted, its count is incremented by one to
    reserve probability mass for unseen words.
    """
    summary_bc = ngrams.sparkSession.sparkContext.broadcast(summary)

    def compute_partial_sums(
        order: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        blocks = (block.as_py() for batch in batches for block in batch["block"])
        return (
            _partial_context_sums(block, order, summary_bc.value) for block in blocks
        )

    contexts = lower_contexts = None
    for order in range(2, summary.order + 1):
        sums = (
            ngrams.select("block")
            .mapInArrow(partial(compute_partial_sums, order), PARCEL_DDL)
            .groupBy("target")
            .applyInArrow(_merge_context_sums, _CONTEXT_SUMS_DDL)
        )
        if lower_contexts is None:
            sums = sums.withColumn("parent_count", F.lit(summary.unigram_total))
        else:
            parents = lower_contexts.drop("backoff").toDF("parent", "parent_count")
            sums = lookup_join(materialize(sums), parents, ["parent"])
        pseudocount = (F.col("freed") == 0).cast("int")
        reserved_mass = (F.col("freed") + pseudocount) / (F.col("count") + pseudocount)
        uncovered_mass = (F.col("parent_count") - F.col("covered")) / F.col(
            "parent_count"
        )
        weights = sums.select(
            "context", F.col("count") + pseudocount, reserved_mass / uncovered_mass
        )
        lower_contexts = materialize(weights.toDF("context", "count", "backoff"))
        contexts = (
            lower_contexts if contexts is None else contexts.union(lower_contexts)
        )
    return contexts


def _partial_context_sums(
    block: bytes, order: int, summary: ModelSummary
) -> pa.RecordBatch:
    """Sum one shard's n-gram counts, discounts and discounted lower-order counts by context."""
    table = ShardCounts.unpacked(block, summary.codebook)
    grams, counts = table.of_order(order)
    group_ids, contexts = pd.factorize(context_keys(grams))
    parents = context_keys(grams[1:, run_starts(np.maximum.accumulate(group_ids))])
    totals = np.bincount(group_ids, counts).astype(np.int64)
    freed = np.bincount(group_ids, summary.losses[order].take(counts, mode="clip"))
    covered = np.bincount(
        group_ids, summary.discounted(order - 1, table.count(grams[1:]))
    )
    return encode_parcels(
        contexts % summary.shards, [contexts, parents, totals, freed, covered]
    )


def _merge_context_sums(parcels: pa.Table) -> pa.Table:
    """Merge the partial sums from all shards for one partition of contexts."""
    contexts, parents, counts, freed, covered = np.hstack(
        list(decode_parcels(parcels.to_batches()))
    ).view(np.int64)
    group_ids, contexts = pd.factorize(contexts)
    return pa.table(
        {
            "context": contexts,
            "parent": parents[run_starts(np.maximum.accumulate(group_ids))],
            "count": np.bincount(group_ids, counts),
            "freed": np.bincount(group_ids, freed.view(np.float64)),
            "covered": np.bincount(group_ids, covered.view(np.float64)),
        }
    )
