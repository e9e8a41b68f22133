"""Tests for quote parsing and conversation threading. All messages are synthetic."""

import random
import textwrap

from pyspark.sql import functions as F

from dishlake.llm import reply_trees
from dishlake.llm.quotations import parse_message, thread_conversations
from dishlake.operators import ordered
from tests.llm.corpus import generate_text
from tests.support import assert_same_rows


def run_threading(spark, rows):
    messages_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    conflicting_columns = dict.fromkeys(
        ["thread", "number", "parent", "position", "tie"], F.lit("extra")
    )
    return thread_conversations(messages_df.withColumns(conflicting_columns))


def test_parses_quote_levels_attributions_and_code_blocks():
    quotation = "Kim wrote:\n> Sam wrote:\n> > Old  one.\n> Newer\n> one.\n"
    text, sentences = parse_message(quotation + "\nMine.\n```\n>>> 1\n```")
    assert text == "Mine.\n```\n>>> 1\n```"
    assert [sentence.level for sentence in sentences] == [2, 1, 0, 0]
    assert [s.hash for s in sentences[:2]] == [
        s.hash for s in parse_message("old one. NEWER one.")[1]
    ]
    assert parse_message("She wrote:\n2 > 1\n")[0] == "She wrote:\n2 > 1\n"


def test_threads_example_conversation_and_edge_case_rows(spark):
    long_text = generate_text(0, 30_000)
    rows = [
        (1, 0, "a", "Shall we meet? I prefer Monday."),
        (1, 1, "b", "> Shall we meet?\nYes, gladly."),
        (1, 2, "c", "Not for me.\n> i prefer\n> Monday."),
        (1, 3, "a", "> > Shall we meet? I prefer Monday.\n> Yes, gladly.\nGood."),
        (1, 3, "a", "> > Shall we meet? I prefer Monday.\n> Yes, gladly.\nGood."),
        (1, 4, None, "> Nobody said this.\nOdd."),
        (2, None, "a", None),
        (2, 7, "b", "> Shall we meet?"),
        (None, 0, "a", long_text),
    ]
    assert_same_rows(
        run_threading(spark, rows),
        [
            (1, 0, 0, 0, None, False, "a", "Shall we meet? I prefer Monday."),
            (1, 1, 1, 1, 0, True, "b", "Yes, gladly."),
            (1, 2, 2, 3, 1, True, "a", "Good."),
            (1, 3, 3, 4, 3, False, None, "Odd."),
            (1, 4, 1, 2, 0, True, "c", "Not for me."),
            (2, 0, 0, None, None, False, "a", ""),
            (2, 1, 1, 7, None, False, "b", ""),
            (None, 0, 0, 0, None, False, "a", long_text),
        ],
    )


def test_reconstructs_reply_tree_spanning_multiple_blocks(spark, monkeypatch):
    monkeypatch.setattr(reply_trees, "MESSAGES_PER_BLOCK", 40)
    monkeypatch.setattr(ordered, "ROWS_PER_SLICE", 25)
    rng = random.Random(0)
    texts = [generate_text(n, 12) + "." for n in range(120)]
    parents = [None]
    parents += [
        0 if rng.random() < 0.35 else rng.randrange(max(0, n - 3), n)
        for n in range(1, 120)
    ]

    def build_message(turn):
        quoted = (
            ""
            if turn == 0
            else textwrap.indent(textwrap.fill(texts[parents[turn]], 30), "> ") + "\n"
        )
        return quoted + texts[turn]

    def walk(turn, depth):
        yield depth, turn, parents[turn], texts[turn]
        for reply in (n for n, parent in enumerate(parents) if parent == turn):
            yield from walk(reply, depth + 1)

    result_df = run_threading(
        spark, [(1, turn, "a", build_message(turn)) for turn in range(120)]
    )
    expected = [(position, *row) for position, row in enumerate(walk(0, 0))]
    assert_same_rows(
        result_df.select("position", "depth", "turn", "reply_to", "text"), expected
    )
