import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from dishlake.llm import packing, tokens
from tests.llm.corpus import documents, generate_edge_case_rows, generate_text
from tests.support import assert_same_rows


def pieces(lengths):
    return [
        packing.Piece(n, n, length, 0, np.arange(length))
        for n, length in enumerate(lengths)
    ]


def test_each_placement_minimizes_sum_of_squares():
    rng = random.Random(0)
    packer = packing.SumOfSquaresPacker(20)

    def compute_placement_cost(level, length):
        counts = packer.counts.copy()
        counts[level] -= 1
        counts[level + length] += 1
        return sum(counts[1:20] ** 2)

    for piece in pieces(rng.randint(1, 20) for _ in range(500)):
        length = len(piece.ids)
        min_cost = min(
            compute_placement_cost(h, length)
            for h in range(21 - length)
            if h == 0 or packer.counts[h]
        )
        list(packer.place(piece))
        assert sum(packer.counts**2) == min_cost


@pytest.mark.parametrize("most_open, most_cut", [(1000, 0.02), (4, 0.5)])
def test_fills_all_but_last_window_with_few_document_splits(most_open, most_cut):
    rng = random.Random(1)
    stream = pieces(rng.randint(1, 60) for _ in range(3000))
    windows = list(packing.fill_windows(stream, 100, most_open))
    *full_sizes, last_size = [
        sum(len(piece.ids) for piece in window) for window in windows
    ]
    assert set(full_sizes) == {100} and sum(full_sizes) + last_size == sum(
        len(piece.ids) for piece in stream
    )
    assert sum(map(len, windows)) <= len(stream) * (1 + most_cut)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoding_matches_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokens, "MOST_REMEMBERED_WORDS", 50)
    path = tokens.resolve_tokenizer_path(name)
    rng = random.Random(2)
    alphabet = [*"aAbΣς1.,'s \n\t\x0b\x1c\x85 ́ İ日🙂", "<|endoftext|>", "'ll"]
    encoder = tokens.Encoder(path)
    tokenizer = Tokenizer.from_file(path)
    for _ in range(5):
        texts = ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(60)]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [list(ids) for ids in encoder.encode(pa.array(texts))] == expected


def test_packed_sequences_reconstruct_every_row(spark):
    path = tokens.resolve_tokenizer_path("word_bpe_49k.json")
    rows = generate_edge_case_rows() + [
        (100 + n, generate_text(n, n)) for n in range(80)
    ]
    packed = packing.sequence_pieces(
        packing.pack_sequences(documents(spark, rows), path, end_id=2, size=256)
    )
    packed = packed.toArrow().to_pylist()

    sequence_lengths = defaultdict(int)
    reconstructed = defaultdict(list)
    for piece in sorted(packed, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    for piece in sorted(packed, key=lambda piece: piece["start"]):
        ids = reconstructed[piece["doc_id"], piece["doc_tokens"], piece["row_id"]]
        assert piece["start"] == len(ids)
        ids += np.frombuffer(piece["ids"], "<u4").tolist()
    assert (
        max(sequence_lengths.values()) == 256
        and sum(size < 256 for size in sequence_lengths.values()) <= 3
    )

    tokenizer = Tokenizer.from_file(path)
    expected = [
        (row[0], tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [2])
        for row in rows
    ]
    assert all(
        len(ids) == doc_tokens for (_, doc_tokens, _), ids in reconstructed.items()
    )
    assert_same_rows([(key[0], ids) for key, ids in reconstructed.items()], expected)
