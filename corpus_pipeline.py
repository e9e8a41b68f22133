"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the input table directory. All stages
except the last preserve the input columns, including any extra ones. Every stage treats null text as
empty, processes long text without truncation, sorts null ids last, and returns an empty DataFrame for
empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from dishlake.llm import exact_dedup, mixing, near_dedup, packing, recipe, toxicity
from dishlake.llm.tokens import resolve_tokenizer_path
from dishlake.sources.scratch import new_output_path, release_shuffles, store


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon trained on ``labels``. Duplicate rows get the same result."""
    return toxicity.drop_toxic(docs, recipe.train_toxicity_model(spark, docs, sf_dir))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences and keeping one row with the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, choosing the smallest id."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times to match the source weights. Null counts as a source."""
    return mixing.apply_mix(docs, recipe.MIX_CONFIG)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences and return the piece manifest. ``row_id`` identifies each document copy."""
    tokenizer_path = resolve_tokenizer_path(recipe.TOKENIZER_FILENAME)
    sequences = packing.pack_sequences(
        docs, tokenizer_path, recipe.EOS_TOKEN_ID, recipe.SEQUENCE_TOKENS
    )
    return recipe.piece_manifest(sequences)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory."""
    output_dir = new_output_path(spark, "corpus")
    docs = recipe.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
        release_shuffles(spark)
    return docs
