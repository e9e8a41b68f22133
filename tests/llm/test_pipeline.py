"""End-to-end tests of the corpus pipeline on synthetic cases. The toxic words are made up."""

from collections import Counter

import corpus_pipeline
from dishlake.sources.scratch import store
from tests.llm.corpus import documents, labels, generate_edge_case_rows, generate_text
from tests.support import collect_rows


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, monkeypatch):
    clean_rows = [
        (100 + n, generate_text(100 + n, 150), "abc"[n % 3]) for n in range(60)
    ]
    toxic_rows = [
        (200 + n, generate_text(200 + n, 80) + " grumblor zargle", "a")
        for n in range(15)
    ]
    duplicates = [
        (300, clean_rows[0][1].replace(" ", "\n "), "b"),
        (301, clean_rows[1][1] + " and a little more", "c"),
    ]
    docs_df = documents(
        spark, generate_edge_case_rows(3_000) + clean_rows + toxic_rows + duplicates
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    label_rows = (
        [(row[0], 0) for row in clean_rows]
        + [(row[0], 1) for row in toxic_rows[:12]]
        + [(None, None)]
    )
    labels(spark, "toxic", label_rows).write.parquet(str(tmp_path / "labels.parquet"))

    stage_dfs = []

    def store_spy(df, path):
        stage_dfs.append(store(df, path))
        return stage_dfs[-1]

    monkeypatch.setattr(corpus_pipeline, "store", store_spy)
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))

    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    input_ids, non_toxic_ids, exact_deduped_ids, near_deduped_ids, mixed_ids = (
        Counter(doc_id for (doc_id,) in collect_rows(df.select("doc_id")))
        for df in [docs_df, *stage_dfs[:-1]]
    )
    assert input_ids - non_toxic_ids == Counter(range(200, 215))
    assert non_toxic_ids - exact_deduped_ids == Counter([2, None, None, 5, 300])
    assert exact_deduped_ids - near_deduped_ids == Counter([3, 301])
    assert (
        set(mixed_ids) < set(near_deduped_ids)
        and 1 < max(mixed_ids[doc_id] for doc_id, *_ in clean_rows) <= 3
    )
    assert (
        Counter(
            row[0]
            for row in collect_rows(pieces_df.select("doc_id", "row_id").distinct())
        )
        == mixed_ids
    )


def test_empty_corpus_produces_no_sequences(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).isEmpty()
