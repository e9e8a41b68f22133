"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})
# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = "row doc_key variant kept score size copies count node bag anchor start target ids _salt".split()


def generate_text(seed, num_words, vocab_size=5000):
    """Generate a string of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def generate_edge_case_rows(long_text_words=30_000):
    """Generate rows with nulls in each column, empty and very long texts, duplicate rows and IDs, and Unicode."""
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\r\n\x0b\x0c", "a"),
        (None, generate_text(1, 40), "b"),
        (None, None, None),
        (4, generate_text(1, 40), "b"),
        (5, generate_text(2, 60), "a"),
        (5, generate_text(2, 60), "a"),
        (6, generate_text(3, 30), "b"),
        (6, generate_text(4, 30), "b"),
        (-7, "Ünï cödé 日本語 🙂 é \x00 <|endoftext|> it's", "é"),
        (8, generate_text(5, long_text_words), "a"),
        (9, "x" * 3000, "b"),
    ]


def documents(spark, rows, partitions=3):
    """Build a DataFrame from (doc_id, text) or (doc_id, text, source) rows, adding ``CONFLICTING_COLUMNS``."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    return (
        spark.createDataFrame(table)
        .withColumns(extra_columns)
        .repartition(partitions, "doc_id")
    )


def labels(spark, label_col, rows):
    """Build a DataFrame from (doc_id, label) rows."""
    schema = pa.schema({"doc_id": pa.int64(), label_col: pa.int32()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def id_order(doc_id):
    """Return a sort key that orders IDs ascending, nulls last."""
    return doc_id is None, doc_id or 0
