"""Thread messages into conversations in reply order and strip their quoted text.

Email clients trim and rewrap quoted text, so quotes are matched sentence by sentence after normalizing
case and whitespace. Only the sentence hashes are shuffled. Each sentence is attributed to the first
message in its conversation that wrote it. This is an aggregation, so it tolerates skew such as a
greeting that appears in a third of all messages.
"""

import re
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dishlake.llm.documents import sanitized_text
from dishlake.llm.reply_trees import with_reading_order
from dishlake.operators.joins import lookup_join
from dishlake.operators.ordered import Ordering
from dishlake.sources.scratch import materialize
from dishlake.sources.shipping import ship_package

_QUOTE_PREFIX_PATTERN = re.compile(r"(?: {0,3}>)*")
# The attribution line that email clients put before a quote, in English, French, German and Spanish.
_ATTRIBUTION_PATTERN = re.compile(
    r"\b(?:wrote|writes|a écrit|schrieb|escribió)\b[^:]{0,80}:\s*$", re.IGNORECASE
)
_SENTENCE_END_PATTERN = re.compile(r"(?<=[.!?]) ")
_CODE_FENCE = "```"

_SENTENCE_TYPE = pa.struct(
    {"level": pa.int32(), "sentence": pa.int64(), "characters": pa.int32()}
)
_PARSED_SCHEMA = pa.schema(
    {"conv_id": pa.int64(), "turn": pa.int64(), "role": pa.string(), "tie": pa.int64()}
    | {"text": pa.string(), "sentences": pa.list_(_SENTENCE_TYPE)}
)


class Sentence(NamedTuple):
    """A sentence's quote level (0 if unquoted), hash and length."""

    level: int
    hash: int
    characters: int


def parse_message(text: str) -> tuple[str, list[Sentence]]:
    """Return the unquoted text and the distinct sentences at every quote level.

    A line's level is its number of leading ``>``, except inside a fenced code block. Attribution lines
    are removed along with their quotes. The text of a message without quotes is returned unchanged.
    """
    lines, in_code_block = [], False
    for line in text.split("\n"):
        prefix = "" if in_code_block else _QUOTE_PREFIX_PATTERN.match(line)[0]
        in_code_block ^= (
            line.lstrip().startswith(_CODE_FENCE) and line.count(_CODE_FENCE) == 1
        )
        lines.append((prefix.count(">"), line[len(prefix) :]))
    if any(level for level, _ in lines):
        lines = _strip_attributions(lines)
        unquoted_groups = (
            group for level, group in groupby(lines, itemgetter(0)) if not level
        )
        blocks = ("\n".join(line for _, line in group) for group in unquoted_groups)
        text = "\n".join(block.strip("\r\n") for block in blocks if block.strip())
    return text, list(dict.fromkeys(_split_sentences(lines)))


def thread_conversations(messages: DataFrame) -> DataFrame:
    """Strip the quotes from each message and add its position in the conversation's reply order.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. The result
    adds ``position``, ``depth``, ``reply_to`` (the parent's turn) and ``linked_by_quote``. A message's
    parent is the earlier message it quotes most at the shallowest quote level with a match; ties go to
    the later one. If no quote matches, the parent is the preceding message.

    Null text is treated as empty and long text is not truncated. Duplicate rows are dropped. Null ids form
    one conversation, null turns sort first, and equal turns are ordered by a hash. Empty input gives
    empty output.
    """
    ship_package(messages.sparkSession)
    typed_cols = (
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.col("role").cast("string"),
    )
    parsed = materialize(
        messages.select(
            *typed_cols,
            F.xxhash64("role", sanitized_text()).alias("tie"),
            sanitized_text().alias("text")
        )
        .distinct()
        .mapInArrow(_parse_message_batches, from_arrow_schema(_PARSED_SCHEMA))
        .withColumn("message", F.monotonically_increasing_id())
        .withColumn("thread", F.coalesce("conv_id", F.lit(-(2**63))))
    )
    turn_order = Ordering(["thread"], ["turn", "tie", "message"])
    turns = turn_order.sliced(parsed.select(*turn_order.keys, *turn_order.order))
    numbered = turn_order.with_running_sums(turns, number=F.lit(1))
    parsed = materialize(
        parsed.join(numbered.select("message", "number"), "message").drop(
            "message", "tie"
        )
    )

    prev_number = F.nullif(F.col("number") - 1, F.lit(0))
    linked = materialize(
        parsed.select("thread", "number")
        .join(_find_quoted_parents(parsed), ["thread", "number"], "left")
        .withColumns(
            {
                "linked_by_quote": F.col("parent").isNotNull(),
                "parent": F.coalesce("parent", prev_number),
            }
        )
    )
    parents = parsed.select(
        "thread", F.col("number").alias("parent"), F.col("turn").alias("reply_to")
    )
    threaded = lookup_join(
        with_reading_order(linked), parents, ["thread", "parent"], count_on=linked
    )
    return parsed.join(threaded, ["thread", "number"]).select(
        "conv_id",
        "position",
        "depth",
        "turn",
        "reply_to",
        "linked_by_quote",
        "role",
        "text",
    )


def _find_quoted_parents(parsed: DataFrame) -> DataFrame:
    """Find the ``parent`` of each message that quotes an earlier message."""
    sentences = parsed.select("thread", "number", F.inline("sentences"))
    is_unquoted = F.col("level") == 0
    first_occurrences = (
        sentences.where(is_unquoted)
        .groupBy("thread", "sentence")
        .agg(F.min("number").alias("parent"))
    )
    rank_key = F.struct((-F.col("level")).alias("nearness"), "characters", "parent")
    return (
        lookup_join(
            sentences.where(~is_unquoted),
            first_occurrences,
            ["thread", "sentence"],
            "inner",
        )
        .where(F.col("parent") < F.col("number"))
        .groupBy("thread", "number", "level", "parent")
        .agg(F.sum("characters").alias("characters"))
        .groupBy("thread", "number")
        .agg(F.max(rank_key)["parent"].alias("parent"))
    )


def _parse_message_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        texts, sentences = zip(*map(parse_message, batch["text"].to_pylist()))
        yield pa.record_batch(
            [*batch.drop_columns("text").columns, texts, sentences],
            schema=_PARSED_SCHEMA,
        )


def _strip_attributions(lines: list[tuple[int, str]]) -> list[tuple[int, str]]:
    filtered_lines, next_level = [], 0
    for level, line in reversed(lines):
        if not (level < next_level and _ATTRIBUTION_PATTERN.search(line)):
            filtered_lines.append((level, line))
        if line.strip():
            next_level = level
    return filtered_lines[::-1]


def _split_sentences(lines: list[tuple[int, str]]) -> Iterator[Sentence]:
    for (level, has_text), paragraph in groupby(
        lines, lambda line: (line[0], bool(line[1].strip()))
    ):
        if has_text:
            words = (
                unicodedata.normalize("NFKC", " ".join(map(itemgetter(1), paragraph)))
                .casefold()
                .split()
            )
            for sentence in _SENTENCE_END_PATTERN.split(" ".join(words)):
                yield Sentence(
                    level,
                    xxhash.xxh3_64_intdigest(sentence.encode()) >> 1,
                    len(sentence),
                )
