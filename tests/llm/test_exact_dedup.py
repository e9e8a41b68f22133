import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dishlake.llm import exact_dedup
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    id_order,
    generate_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows


def brute_force(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (
            doc_id,
            min(ids, key=id_order),
            len(ids),
            rank == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for rank, doc_id in enumerate(sorted(ids, key=id_order))
    ]


@pytest.mark.parametrize("rounds_per_shuffle", [1, 3])
def test_finds_duplicates_across_all_merge_tree_levels(spark, rounds_per_shuffle):
    rows = generate_edge_case_rows() + [
        (100 + n, generate_text(n % 70 if n % 3 else 0, 8)) for n in range(400)
    ]
    rows += [
        (900, "a  b"),
        (901, "a\n\tb"),
        (902, " a b"),
        (903, "A b"),
        (904, "a b"),
        (905, " "),
    ]
    result_df = exact_dedup.find_exact_duplicates(
        documents(spark, rows, partitions=13), rounds_per_shuffle
    )
    assert_same_rows(result_df, brute_force(rows))


def test_hash_collision_is_not_treated_as_duplicate(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_digest", lambda text: F.lit(bytes(32)))
    result_df = exact_dedup.find_exact_duplicates(
        documents(spark, [(1, "ab"), (2, "ba"), (3, "ab")])
    )
    assert_same_rows(result_df.select("doc_id", "keep_id"), [(1, 1), (2, 2), (3, 1)])


def test_drop_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    deduped_rows = collect_rows(
        exact_dedup.drop_exact_duplicates(documents(spark, generate_edge_case_rows()))
    )
    assert sorted(row[0] for row in deduped_rows) == [-7, 1, 3, 4, 5, 6, 6, 8, 9]
    assert all(
        row[:3] in generate_edge_case_rows() and list(row[3:]) == CONFLICTING_COLUMNS
        for row in deduped_rows
    )
