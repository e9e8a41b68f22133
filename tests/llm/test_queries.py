"""Tests for the built-in corpus queries against sample and empty tables."""

import inspect
import zlib
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dishlake.definitions import get_sql_definition
from dishlake.llm import queries, recipe
from dishlake.llm.tokens import resolve_tokenizer_path
from tests.support import assert_matches_sql, collect_rows


@pytest.mark.parametrize(
    "query", [queries.exact_duplicate_groups, queries.nearest_embeddings]
)
def test_query_matches_sql_definition(spark, sample_dirs, query):
    for data_dir in sample_dirs:
        assert_matches_sql(
            query(spark, data_dir), get_sql_definition(query.__name__), data_dir
        )


def test_language_model_matches_sql_counts_and_beats_unigram_baseline_on_held_out_docs(
    spark, tmp_path, small_dir
):
    docs = pq.read_table(f"{small_dir}/documents.parquet")
    held_out_ids = [
        doc_id
        for doc_id in docs["doc_id"].to_pylist()
        if zlib.crc32(b"%d" % doc_id) % 7 == 2
    ]
    pq.write_table(docs, tmp_path / "documents.parquet")
    pq.write_table(pa.table({"doc_id": held_out_ids}), tmp_path / "held_out.parquet")

    scored_df = queries.language_model_scores(spark, str(tmp_path))
    assert_matches_sql(
        scored_df.drop("score"), get_sql_definition("unigram_scores"), tmp_path
    )
    [(score, base_score)] = collect_rows(
        scored_df.filter("held_out").agg(F.sum("score"), F.sum("base_score"))
    )
    assert base_score < score < 0


@pytest.mark.parametrize(
    "query, label, least",
    [
        (queries.quality_scores, "quality", 0.97),
        (queries.toxicity_scores, "toxic", 0.9),
    ],
)
def test_classifier_meets_per_class_recall_on_held_out_docs(
    spark, large_dir, query, label, least
):
    scored_df = query(spark, large_dir).filter("held_out")
    labelled_df = scored_df.join(
        recipe.read_table(spark, large_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        collect_rows(labelled_df.groupBy(label).avg("predicted"))
    )
    assert positive_rate_by_label[1] >= least and positive_rate_by_label[0] <= 0.03


def test_piece_checksums_match_tokenizer_output(spark, small_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(recipe.TOKENIZER_FILENAME))
    docs = collect_rows(
        pq.read_table(f"{small_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    token_ids_by_doc = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in docs
    }
    pieces = queries.packed_pieces(spark, small_dir).collect()
    for piece in pieces:
        expected_ids = token_ids_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(
            b"".join(token_id.to_bytes(4, "little") for token_id in expected_ids)
        )
    assert sum(piece.length for piece in pieces) == sum(
        map(len, token_ids_by_doc.values())
    )


def test_empty_tables_produce_empty_results(spark, empty_corpus_dir):
    functions = inspect.getmembers(queries, inspect.isfunction)
    query_functions = [
        query for _, query in functions if query.__module__ == queries.__name__
    ]
    with ThreadPoolExecutor() as pool:
        counts = list(
            pool.map(
                lambda query: len(query(spark, empty_corpus_dir).collect()),
                query_functions,
            )
        )
    assert counts == [0] * 10
