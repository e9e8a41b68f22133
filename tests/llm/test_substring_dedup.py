import os
import random
from itertools import groupby

import pyarrow as pa
import pytest

from dishlake.llm import column_bwt, substring_dedup
from dishlake.llm.arrays import flatten_text_bytes
from dishlake.sources.scratch import scratch_scope
from tests.llm.corpus import documents, id_order, generate_edge_case_rows, generate_text
from tests.support import assert_same_rows


def brute_force(rows, length):
    seen, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda row: id_order(row[0])
    ):
        data = (text or "").encode()
        removed_mask = [False] * len(data)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed_mask[start : start + length] = [True] * length
            seen.add(data[start : start + length])
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.__getitem__)
            if is_removed
        ]
        deduped_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        results[doc_id, text] = doc_id, len(data), spans, deduped_bytes
    return [results[row[:2]] for row in rows]


@pytest.mark.parametrize("rows_per_block, in_files", [(1 << 18, False), (16, True)])
def test_builds_suffix_array_bwt_and_lcp_array(
    monkeypatch, tmp_path, rows_per_block, in_files
):
    monkeypatch.setattr(column_bwt, "ROWS_PER_BLOCK", rows_per_block)
    rng = random.Random(0)
    for alphabet in ("a", "ab", "abc\x00é\n"):
        strings = [
            "".join(rng.choices(alphabet, k=rng.randrange(20))).encode()
            for _ in range(25)
        ]
        data, bounds = flatten_text_bytes(pa.array(strings))
        rows = column_bwt.sorted_suffixes(
            data, bounds, str(tmp_path) if in_files else None
        )
        splits_by_offset = {
            start + n: (s[:n], s[n:])
            for s, start in zip(strings, bounds)
            for n in range(len(s) + 1)
        }
        prefixes, suffixes = zip(*(splits_by_offset[start] for start in rows.starts))
        assert sorted(rows.starts) == sorted(splits_by_offset) and list(
            suffixes
        ) == sorted(suffixes)
        assert list(rows.symbols) == [
            prefix[-1] if prefix else 255 for prefix in prefixes
        ]
        common_prefixes = map(os.path.commonprefix, zip(suffixes, suffixes[1:]))
        assert list(rows.shared) == [0, *map(len, common_prefixes)]
    assert not list(tmp_path.iterdir())


def test_spilled_suffix_sort_matches_in_memory_sort(monkeypatch, tmp_path):
    data, bounds = flatten_text_bytes(
        pa.array([generate_text(seed, 10) for seed in range(20)])
    )
    monkeypatch.setattr(column_bwt, "_BUFFERED_BYTES", 1_000)
    spilled = column_bwt.sorted_suffixes(data, bounds, str(tmp_path))
    assert list(map(list, spilled)) == list(
        map(list, column_bwt.sorted_suffixes(data, bounds))
    )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("length, most_pieces", [(100, 10_000), (100, 3), (7, 10_000)])
def test_removed_bytes_match_brute_force(spark, monkeypatch, length, most_pieces):
    monkeypatch.setattr(substring_dedup, "MOST_PIECES_PER_ANCHOR", most_pieces)
    monkeypatch.setattr(substring_dedup, "BYTES_PER_BUCKET", 50_000)
    rng = random.Random(1)
    passage = generate_text(20, 60).replace("w", "é")
    excerpts = [
        passage[rng.randrange(150) : rng.randrange(150, 340)] for _ in range(40)
    ]
    texts = [
        generate_text(200 + n, 20) + excerpt + generate_text(n, 20)
        for n, excerpt in enumerate(excerpts)
    ]
    texts += [
        "ab" * 200,
        "q" * 99,
        "q" * 100,
        "q" * 101,
        passage[:60],
        passage[60:120],
        passage + passage,
    ]
    # Two first-occurrence windows with duplicate windows on both sides.
    texts += [
        generate_text(n, 30)[start:end]
        for n in range(50, 55)
        for start, end in ((0, 101), (4, 105), (0, 105))
    ]
    texts += ["stutter " * 60 + "stop" + "stutter " * 40, "z" * 200_000]
    rows = generate_edge_case_rows(3_000) + list(enumerate(texts, 100))
    deduped_df = substring_dedup.remove_repeated_substrings(
        documents(spark, rows), length
    )
    assert_same_rows(deduped_df, brute_force(rows, length))


def test_common_phrase_much_shorter_than_window_is_not_shuffled(spark, monkeypatch):
    shuffled_doc_keys = []
    original_first_windows = substring_dedup._first_windows

    def first_windows_spy(pieces_df, length):
        shuffled_doc_keys.extend(row.doc_key for row in pieces_df.collect())
        return original_first_windows(pieces_df, length)

    monkeypatch.setattr(substring_dedup, "_first_windows", first_windows_spy)
    phrase = "the same few words stand in the middle of every text"
    rows = [
        (n, f"{generate_text(n, 30)} {phrase} {generate_text(500 + n, 30)}")
        for n in range(200)
    ]
    rows.append((200, rows[0][1]))
    assert_same_rows(
        substring_dedup.remove_repeated_substrings(documents(spark, rows)),
        brute_force(rows, 100),
    )
    assert set(shuffled_doc_keys) == {0, 200}


def test_passage_repeated_in_different_contexts_is_sorted_once(monkeypatch):
    input_sizes = []
    passage = generate_text(1, 40)[:120]

    def sorted_suffixes_spy(data, bounds, folder):
        input_sizes.append(len(data))
        return column_bwt.sorted_suffixes(data, bounds, folder)

    monkeypatch.setattr(substring_dedup, "sorted_suffixes", sorted_suffixes_spy)
    common_fields = {"variant": 0, "start": 0, "windows": 23}
    pieces = [
        common_fields | {"doc_key": n, "bytes": f"{n:c}{passage}{n:c}".encode()}
        for n in range(100)
    ]
    first_occurrences = substring_dedup._find_first_occurrences(
        pa.Table.from_pylist(pieces), 100
    )
    boundary_windows = [
        (n, 0, start, start + 1) for n in range(1, 100) for start in (0, 22)
    ]
    assert_same_rows(first_occurrences, [(0, 0, 0, 23), *boundary_windows])
    assert input_sizes == [len(passage) + 1]


def test_runs_inside_existing_scratch_scope(spark):
    rows = [(1, generate_text(1, 40), "a"), (2, "again " + generate_text(1, 40), "a")]
    with scratch_scope(spark):
        assert_same_rows(
            substring_dedup.remove_repeated_substrings(documents(spark, rows)),
            brute_force(rows, 100),
        )


def test_handles_megabyte_texts_and_thousands_of_spans(spark):
    long_text = generate_text(1, 300_000)
    passage = generate_text(2, 30)
    interleaved_text = "".join(
        f"{passage} {generate_text(100 + n, 5)} " for n in range(3_000)
    )
    rows = [(1, long_text), (2, long_text), (3, interleaved_text)]
    deduped_df = substring_dedup.remove_repeated_substrings(documents(spark, rows))
    expected_pair = [
        (1, len(long_text), [], long_text.encode()),
        (2, len(long_text), [{"start": 0, "end": len(long_text)}], b""),
    ]
    assert_same_rows(deduped_df, expected_pair + brute_force(rows[2:], 100))
