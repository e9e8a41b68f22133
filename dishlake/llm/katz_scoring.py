"""Score texts with a Katz model that is too large for a single machine.

The most frequent n-grams are broadcast and scored map-side. Other tokens are shuffled in parcels (packed
record batches) to the shard holding their counts, where they back off from the highest order to the lowest.
Skewed shards are replicated, with their tokens salted across the replicas. The most frequent contexts are
broadcast to avoid hot keys; the others are joined. Per-document partial sums are also shuffled in parcels,
since a long document has some in nearly every shard.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dishlake.llm.arrays import (
    lengths_to_offsets,
    hash_columns,
    run_starts,
    runs,
    sliced,
)
from dishlake.llm.documents import KEY_COLUMNS, Documents
from dishlake.llm.katz import KatzModel, ModelSummary
from dishlake.llm.ngrams import (
    ENCODE_BATCH_BYTES,
    ShardCounts,
    context_keys,
    is_rare,
    shard_of,
)
from dishlake.llm.parcels import (
    PARCEL_COLUMNS,
    PARCEL_DDL,
    encode_parcels,
    decode_parcels,
)
from dishlake.sources.scratch import materialize, release_shuffles

_RESPONSE_SCHEMA = pa.schema(
    dict.fromkeys([*KEY_COLUMNS, "context", "target"], pa.int64())
    | dict.fromkeys(PARCEL_COLUMNS[1:], pa.binary())
    | {"seen": pa.bool_()}
)
_SUM_COLUMNS = ["n_tokens", "n_known", "base_score", "score"]
# Scores are summed as integer multiples of this unit, which compress well and make sums order-independent.
_FIXED_POINT_UNIT = 2.0**-32
_SHARDS_PER_REDUCER = 4


def score_documents(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` per row.

    ``score`` is the model's log10 probability of the untruncated text, and ``base_score`` that of an
    add-one unigram model. A null or empty text is scored as just the end token. Ids may be null, duplicate
    rows get the same score and other columns are ignored. A model fitted on no texts has only the unknown
    word and scores 0. Empty input gives empty output.
    """
    corpus = Documents(docs)
    summary_bc = corpus.spark.sparkContext.broadcast(model.summary)
    requests = corpus.texts.mapInArrow(
        partial(_build_lookup_requests, summary_bc), PARCEL_DDL
    )
    skew_threshold = min(model.summary.busy_shards.values(), default=None)
    replicas = F.when(F.col("load") >= skew_threshold, F.col("load")).otherwise(1)
    tables = model.ngrams.select(
        "shard", "block", F.explode(F.sequence(F.lit(0), replicas - 1)).alias("lane")
    )
    tables = tables.select(
        (F.col("shard") + F.col("lane") * model.summary.shards).alias("target"), "block"
    )
    responses = materialize(
        requests.unionByName(tables, allowMissingColumns=True)
        .repartition("target")
        .sortWithinPartitions("target", F.asc_nulls_first("widths"))
        .mapInArrow(
            partial(_process_lookup_requests, summary_bc),
            from_arrow_schema(_RESPONSE_SCHEMA),
        )
    )
    release_shuffles(corpus.spark)

    context_term = F.when(F.col("seen"), -F.log10("count")).otherwise(
        F.log10("backoff")
    )
    context_units = F.rint(context_term / _FIXED_POINT_UNIT).cast("long").alias("score")
    sums = (
        responses.select(*PARCEL_COLUMNS)
        .where(F.col("target").isNotNull())
        .repartition("target")
        .sortWithinPartitions("target")
        .mapInArrow(
            _sum_by_document,
            ", ".join(f"{name} long" for name in KEY_COLUMNS + _SUM_COLUMNS),
        )
        .unionByName(
            responses.join(model.contexts, "context").select(
                *KEY_COLUMNS, context_units
            ),
            True,
        )
        .groupBy(*KEY_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        .withColumns(
            {name: F.col(name) * _FIXED_POINT_UNIT for name in ("base_score", "score")}
        )
    )
    train_tokens = F.lit(model.summary.tokens).cast("long").alias("train_tokens")
    scored = corpus.rows.select(*KEY_COLUMNS, "doc_id").join(sums, KEY_COLUMNS)
    return scored.select(
        "doc_id", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def _build_lookup_requests(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield parcels of keys and n-grams for the shard replicas, and of partial sums with a negative target.

    The document key determines the replica, so a retried task routes every token to the same target.
    """
    summary = shared.value
    replicas = np.ones(summary.shards, np.int64)
    replicas[list(summary.busy_shards)] = list(summary.busy_shards.values())
    for batch in sliced(batches, ENCODE_BATCH_BYTES):
        keys = [batch[name].to_numpy() for name in KEY_COLUMNS]
        sums, grams, doc_indices = _score_locally(batch["text"], summary)
        parcels = _partition_sums(keys, sums, summary)
        yield parcels.set_column(0, "target", pa.array(~parcels["target"].to_numpy()))
        targets = shard_of(grams, summary.shards)
        targets += _hash_keys(keys)[doc_indices] % replicas[targets] * summary.shards
        yield encode_parcels(targets, [*(key[doc_indices] for key in keys), *grams])


def _score_locally(
    texts: pa.Array, summary: ModelSummary
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return per-text partial sums from the summary alone, the unresolved n-grams, and their text indices.

    Rare words are treated as unknown here, and their shards add the correction.
    """
    grams, lengths = summary.codebook.ngrams(texts, summary.order)
    log_probs, needs_lookup = summary.ngram_terms(grams)
    counts = summary.codebook.count(grams[-1])
    starts = lengths_to_offsets(lengths)[:-1]
    base_log_probs = np.log10((counts + 1) / (summary.tokens + summary.vocabulary + 1))
    sums = [
        lengths,
        *(
            np.add.reduceat(values, starts)
            for values in (counts > 0, base_log_probs, log_probs)
        ),
    ]
    doc_indices = np.repeat(
        np.arange(len(texts)), np.add.reduceat(needs_lookup, starts)
    )
    return sums, grams.compress(needs_lookup, axis=1), doc_indices


def _hash_keys(keys: Sequence[np.ndarray]) -> np.ndarray:
    return (hash_columns(key.view(np.uint64) for key in keys) >> np.uint64(1)).view(
        np.int64
    )


def _partition_sums(
    keys: Sequence[np.ndarray], sums: list[np.ndarray], summary: ModelSummary
) -> pa.RecordBatch:
    """Partition partial sums into parcels by document key. Scores are zigzag-encoded to keep them small."""
    units = (
        np.rint(scores / _FIXED_POINT_UNIT).astype(np.int64) for scores in sums[2:]
    )
    reducer_ids = _hash_keys(keys) % -(-summary.shards // _SHARDS_PER_REDUCER)
    return encode_parcels(
        reducer_ids,
        [*keys, *sums[:2], *(values << 1 ^ values >> 63 for values in units)],
    )


def _process_lookup_requests(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Resolve each replica's requests against its count table, which sorts first, and forward partial sums."""
    summary, current_target = shared.value, None
    empty_table = ShardCounts(
        np.empty((summary.order, 0), np.uint64),
        np.empty(0, np.uint64),
        summary.codebook,
    )
    for batch in batches:
        for target, rows in runs(batch["target"].to_numpy()):
            parcels = batch[rows]
            if target < 0:
                yield _pad_missing_columns(
                    {name: parcels[name] for name in PARCEL_COLUMNS}
                    | {"target": [~target] * len(parcels)}
                )
                continue
            if target != current_target:
                current_target, table = target, empty_table
            if block := parcels["block"][0].as_py():
                table, parcels = (
                    ShardCounts.unpacked(block, summary.codebook),
                    parcels[1:],
                )
            for records in decode_parcels([parcels]):
                yield _build_response(
                    records[: len(KEY_COLUMNS)],
                    records[len(KEY_COLUMNS) :],
                    table,
                    summary,
                )


def _build_response(
    keys: np.ndarray, grams: np.ndarray, table: ShardCounts, summary: ModelSummary
) -> pa.RecordBatch:
    """Return parcels of per-document sums over these tokens, plus one row per context that needs a join."""
    parts = []

    def compute_log_probs(grams: np.ndarray, token_indices: np.ndarray) -> np.ndarray:
        counts = table.count(grams)
        seen = counts > 0
        discounted = summary.discounted(len(grams), counts)
        if len(grams) == 1:
            return np.log10(
                np.where(seen, discounted, summary.unknown_count)
                / summary.unigram_total
            )
        contexts = context_keys(grams)
        unseen = np.flatnonzero(~seen)
        log_probs, rare_mask = summary.context_terms(contexts, seen)
        parts.append(
            dict(
                zip(
                    KEY_COLUMNS,
                    keys.take(token_indices[rare_mask], axis=1).view(np.int64),
                )
            )
        )
        parts[-1].update(context=contexts[rare_mask], seen=seen[rare_mask])
        log_probs += np.log10(np.where(seen, discounted, 1))
        log_probs[unseen] += compute_log_probs(
            grams[1:].take(unseen, axis=1), token_indices[unseen]
        )
        return log_probs

    starts = run_starts(*keys)
    rare_indices = np.flatnonzero(is_rare(grams[-1]))
    scores = np.add.reduceat(
        compute_log_probs(grams, np.arange(grams.shape[1])), starts
    )
    doc_indices = np.searchsorted(starts, rare_indices, "right") - 1
    counts = table.count(grams[-1:, rare_indices])
    n_known = np.bincount(doc_indices[counts > 0], minlength=len(starts))
    sums = [
        np.zeros_like(n_known),
        n_known,
        np.bincount(doc_indices, np.log10(counts + 1), len(starts)),
        scores,
    ]
    # Most rows have only a score. Encode them separately so that their all-zero columns take no space.
    for rows in (np.flatnonzero(n_known == 0), np.flatnonzero(n_known)):
        parcels = _partition_sums(
            keys.take(starts[rows], axis=1), [values[rows] for values in sums], summary
        )
        parts.append(dict(zip(PARCEL_COLUMNS, parcels.columns)))
    return pa.concat_batches([_pad_missing_columns(part) for part in parts])


def _pad_missing_columns(columns: dict) -> pa.RecordBatch:
    """Build a batch with the response schema, filling missing columns with nulls."""
    num_rows = max(map(len, columns.values()))
    padded = [
        columns.get(field.name, pa.nulls(num_rows, field.type))
        for field in _RESPONSE_SCHEMA
    ]
    return pa.record_batch(padded, schema=_RESPONSE_SCHEMA)


def _sum_by_document(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate partial sums by document, many parcels at a time."""
    for records in decode_parcels(batches):
        records[-2:] = records[-2:] >> np.uint64(1) ^ -(records[-2:] & np.uint64(1))
        sums = pa.table(list(records.view(np.int64)), names=KEY_COLUMNS + _SUM_COLUMNS)
        totals = sums.group_by(KEY_COLUMNS, use_threads=False).aggregate(
            [(name, "sum") for name in _SUM_COLUMNS]
        )
        yield from totals.rename_columns(
            {f"{name}_sum": name for name in _SUM_COLUMNS}
        ).to_batches()
