import math
from collections import Counter

import pytest

from dishlake.llm.mixing import MixConfig, apply_mix, plan_mix
from dishlake.operators import ordered
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    generate_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows


def get_targets_by_source(plan):
    return {row["source"]: row["target"] for row in plan}


def test_sources_meet_capped_targets_regardless_of_partitioning(spark, monkeypatch):
    sizes_by_source = {
        "B": [10] * 10,
        "a": range(1, 201),
        "b": [30] * 100,
        "é": [0, 0],
        None: [40] * 170,
    }
    rows = [
        (f"{source}{n}", size, source)
        for source, sizes in sizes_by_source.items()
        for n, size in enumerate(sizes)
    ]
    rows = [
        (n, generate_text(seed, size), source)
        for n, (seed, size, source) in enumerate(rows)
    ]
    plan = plan_mix(documents(spark, rows), MixConfig((5, 2, 1))).toArrow()

    # Of the 30,000-word budget, B is capped at 300 and é is empty; a, b and null split the other 29,700 2:1:2.
    expected_targets = {"B": 300, "a": 11_880, "b": 5_940, "é": 0, None: 11_880}
    assert get_targets_by_source(plan.to_pylist()) == pytest.approx(expected_targets)
    for source, target in expected_targets.items():
        source_rows = [row for row in plan.to_pylist() if row["source"] == source]
        sampling_rate = target / max(1, sum(sizes_by_source[source]))
        assert abs(sum(row["taken"] for row in source_rows) - target) <= max(
            sizes_by_source[source]
        )
        assert {row["copies"] for row in source_rows} == {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }

    monkeypatch.setattr(ordered, "ROWS_PER_SLICE", 7)
    assert_same_rows(
        plan_mix(documents(spark, rows[::-1], partitions=5), MixConfig((5, 2, 1))), plan
    )


def test_edge_case_rows_are_sampled_according_to_plan(spark):
    docs_df = documents(spark, generate_edge_case_rows())
    config = MixConfig({"a": 1, "b": 1, None: 1}, share=1.5, seed=3)
    plan = plan_mix(docs_df, config).toArrow().to_pylist()
    mixed_rows = collect_rows(apply_mix(docs_df, config))
    assert len(plan) == len(generate_edge_case_rows())
    assert get_targets_by_source(plan) == pytest.approx(
        {"a": 1.5 * 30_268 - 423, "b": 3 * 141, "é": 0, None: 0}
    )
    planned_counts = Counter(
        row["doc_id"] for row in plan for _ in range(row["copies"])
    )
    assert Counter(row[0] for row in mixed_rows) == planned_counts
    assert all(
        row[:3] in generate_edge_case_rows() and list(row[3:]) == CONFLICTING_COLUMNS
        for row in mixed_rows
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixConfig((1, -1))
