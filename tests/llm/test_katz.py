import cProfile
import math
import pstats
import random
from collections import Counter, defaultdict
from dataclasses import replace
from functools import cache
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from dishlake.llm import blocks, katz, katz_scoring, parcels
from dishlake.llm.arrays import runs
from dishlake.llm.katz_scoring import score_documents
from tests.llm.corpus import documents, generate_edge_case_rows, generate_text
from tests.support import assert_same_rows, collect_rows


def ngrams(text, order):
    tokens = ["<s>"] * (order - 1) + (text or "").encode().lower().split() + ["</s>"]
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


def build_reference_model(texts, order):
    """Build a naive in-memory Katz backoff model. Return its P(word | context) function and unigram counts."""
    counts_by_context = defaultdict(dict)
    discounts = {}
    for length in range(1, order + 1):
        counts = Counter(ngram for text in texts for ngram in ngrams(text, length))
        counts_of_counts = Counter(counts.values())
        discounts[length] = katz.good_turing_losses(
            [counts_of_counts[count] for count in range(1, 7)]
        )
        for ngram, count in counts.items():
            counts_by_context[ngram[:-1]][ngram[-1]] = count

    @cache
    def discounted_probs(context):
        counts = counts_by_context[context]
        discounted = {
            word: count - discounts[len(context) + 1][min(count, 6)]
            for word, count in counts.items()
        }
        total = sum(counts.values()) + (discounted == counts)
        return {word: count / total for word, count in discounted.items()}

    @cache
    def backoff_weight(context):
        lower_order_mass = (
            sum(probability(context[1:], word) for word in discounted_probs(context))
            if context
            else 0
        )
        return (1 - sum(discounted_probs(context).values())) / (1 - lower_order_mass)

    def probability(context, word):
        if word in discounted_probs(context):
            return discounted_probs(context)[word]
        return backoff_weight(context) * (
            probability(context[1:], word) if context else 1
        )

    return probability, counts_by_context[()]


def generate_zipf_text(seed):
    rng = random.Random(seed)
    return " ".join(f"W{int(rng.paretovariate(0.4))}" for _ in range(rng.randrange(80)))


@pytest.mark.parametrize("order, broadcast_entries", [(2, 500_000), (3, 20), (2, 5)])
def test_scores_match_reference_model(spark, monkeypatch, order, broadcast_entries):
    monkeypatch.setattr(katz, "MOST_BROADCAST_ENTRIES", broadcast_entries)
    monkeypatch.setattr(katz, "TOKENS_PER_SHARD", 1_000)
    train_rows = generate_edge_case_rows(3_000) + [
        (100 + n, generate_zipf_text(n)) for n in range(200)
    ]
    train_rows += [(500, "always together " * 2_500 + "end")]
    eval_rows = (
        train_rows
        + [(600 + n, generate_zipf_text(600 + n)) for n in range(30)]
        + [(700, "always unheard-of w1")]
    )

    probability, unigram_counts = build_reference_model(
        [row[1] for row in train_rows], order
    )
    for context in [
        (b"w1", b"w1"),
        (b"together", b"always"),
        ("<s>", "<s>"),
        (b"never", b"seen"),
    ]:
        total = sum(
            probability(context[1 - order :], word)
            for word in [*unigram_counts, "unknown"]
        )
        assert total == pytest.approx(1)

    def build_expected_row(doc_id, text, *_):
        doc_ngrams = ngrams(text, order)
        total_tokens = sum(unigram_counts.values())
        counts = [unigram_counts.get(ngram[-1], 0) for ngram in doc_ngrams]
        base_score = sum(
            math.log10((count + 1) / (total_tokens + len(unigram_counts) + 1))
            for count in counts
        )
        score = sum(
            math.log10(probability(ngram[:-1], ngram[-1])) for ngram in doc_ngrams
        )
        return (
            doc_id,
            len(doc_ngrams),
            sum(count > 0 for count in counts),
            total_tokens,
            base_score,
            score,
        )

    model = katz.fit_katz(documents(spark, train_rows), order)
    assert_same_rows(
        score_documents(documents(spark, eval_rows), model),
        [build_expected_row(*row) for row in eval_rows],
    )


def test_empty_model_treats_all_words_as_unknown(spark):
    scored_df = score_documents(
        documents(spark, [(1, "a b")]), katz.fit_katz(documents(spark, []))
    )
    assert collect_rows(scored_df) == [(1, 3, 0, 0, 0.0, 0.0)]


def test_lookup_request_call_count_does_not_scale_with_shards(spark):
    summary = katz.fit_katz(documents(spark, [(1, generate_text(1, 2_000))])).summary
    texts = [generate_text(seed, 200) for seed in range(100)]
    batch = pa.record_batch(
        {"doc_key": list(range(100)), "variant": [0] * 100, "text": texts}
    )

    def count_calls(num_shards):
        broadcast_stub = SimpleNamespace(value=replace(summary, shards=num_shards))
        with cProfile.Profile() as profile:
            num_rows = sum(
                map(len, katz_scoring._build_lookup_requests(broadcast_stub, [batch]))
            )
        assert num_rows > num_shards / 2
        return pstats.Stats(profile).total_calls

    baseline_calls = count_calls(8)
    scaled_calls = count_calls(2_000)
    assert scaled_calls < 2 * baseline_calls


def test_parcel_round_trip_preserves_records_and_targets():
    rng = np.random.default_rng(0)
    expected = []
    batches = []
    boundary_values = [
        0,
        1,
        *(2**bits + offset for bits in range(8, 64, 8) for offset in (-2, -1, 0)),
        2**64 - 1,
    ]
    for rows, upper_bound in [
        (0, 1),
        (1, 1),
        (500, 1),
        (500, 256),
        (3_000, 2**24),
        (500, 2**64),
    ]:
        columns = rng.integers(upper_bound, size=(3, rows), dtype=np.uint64)
        targets = rng.integers(7, size=rows)
        columns[1, : len(boundary_values)] = np.array(boundary_values[:rows], np.uint64)
        expected += zip(targets.tolist(), *columns.tolist())
        batches.append(parcels.encode_parcels(targets, columns))
    [batch] = (
        pa.Table.from_batches(batches).sort_by("target").combine_chunks().to_batches()
    )
    actual = [
        (target, *record)
        for target, rows in runs(batch["target"].to_numpy())
        for records in parcels.decode_parcels([batch[rows]])
        for record in records.T.tolist()
    ]
    assert sorted(actual) == sorted(expected)


def test_total_good_turing_discount_equals_singleton_count():
    counts_of_counts = [1000, 300, 150, 90, 60, 43]
    discounts = katz.good_turing_losses(counts_of_counts)
    assert discounts[1:] @ counts_of_counts == pytest.approx(1000)
    assert 1 - discounts[1] == pytest.approx((0.6 - 0.258) / (1 - 0.258))
    assert list(katz.good_turing_losses([5, 0, 9, 0, 0, 0])) == [0, 0.5, 0, 0, 0, 0, 0]


def test_blocks_round_trip():
    columns = [
        np.array(values, np.uint64)
        for values in ([0, 2**24 - 2, 2**24 - 1, 2**64 - 1], [], [7])
    ]
    assert [
        list(column)
        for column in blocks.decompress_columns(blocks.compress_columns(columns))
    ] == [list(c) for c in columns]
