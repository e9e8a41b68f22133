import pyarrow as pa

from dishlake.llm import quality
from dishlake.llm.labelled import SampleLimits, collect_labelled_sample
from tests.llm.corpus import documents, labels, generate_edge_case_rows, generate_text
from tests.support import collect_rows


def junk(seed):
    """Generate synthetic low-quality text by inserting punctuation noise between words."""
    return generate_text(seed, 60).replace(" ", ["### ", " | ", "!! "][seed % 3])


def test_classifies_text_quality_and_scores_edge_case_rows(spark):
    rows = [(100 + n, generate_text(n, 60) if n % 2 else junk(n)) for n in range(160)]
    docs_df = documents(spark, rows + generate_edge_case_rows())
    label_rows = [(doc_id, doc_id % 2) for doc_id, _ in rows[:120]]
    label_rows += [(None, 1), (1, None), (2, 0), (5, 1), (5, 1)]
    scored = collect_rows(
        quality.score_quality(
            docs_df, quality.fit_quality(docs_df, labels(spark, "quality", label_rows))
        )
    )
    assert len(scored) == len(rows) + len(generate_edge_case_rows())
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in scored
    )
    assert all(
        predicted == doc_id % 2
        for doc_id, _, predicted in scored
        if (doc_id or 0) >= 220
    )


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = documents(spark, generate_edge_case_rows())
    model = quality.fit_quality(docs_df, labels(spark, "quality", []))
    assert {
        score for _, score, _ in collect_rows(quality.score_quality(docs_df, model))
    } == {0.5}


def test_features_are_independent_of_batching():
    texts = ["ab", "", " é ", "日本語 words\nend", "x"]
    batched = quality.SubwordFeaturizer().shares(pa.array(texts))
    for text, (buckets, frequencies) in zip(texts, batched, strict=True):
        [(unbatched_buckets, unbatched_frequencies)] = (
            quality.SubwordFeaturizer().shares(pa.array([text]))
        )
        assert list(buckets) == list(unbatched_buckets) and list(frequencies) == list(
            unbatched_frequencies
        )


def test_sample_respects_row_and_byte_limits_without_truncation(spark):
    docs_df = documents(spark, [(n, f"{n:0100}") for n in range(50)])
    labels_df = labels(spark, "quality", [(n, 1) for n in range(50)])
    for limits, expected_count in (
        (SampleLimits(rows=7), 7),
        (SampleLimits(bytes=450), 4),
    ):
        texts, _ = collect_labelled_sample(docs_df, labels_df, "quality", limits)
        assert [len(text) for text in texts.to_pylist()] == [100] * expected_count
