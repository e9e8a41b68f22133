"""Queries that run the corpus operators with production settings on a directory of ``<name>.parquet`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishlake.llm import (
    exact_dedup,
    hamming_search,
    katz,
    katz_scoring,
    mixing,
    near_dedup,
    packing,
    quality,
    quotations,
    recipe,
    substring_dedup,
    toxicity,
)
from dishlake.llm.documents import in_fold
from dishlake.llm.recipe import read_table
from dishlake.llm.tokens import resolve_tokenizer_path


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th embedding by Hamming distance between sign bits."""
    code = hamming_search.binary_quantize(F.col("embedding"))
    codes = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), code.alias("code")
    )
    return hamming_search.find_nearest_codes(
        codes, codes.filter(F.col("id") % 100 == 0), k=10
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate class, using 5-word shingles and a similarity threshold of 0.8."""
    return near_dedup.find_near_duplicates(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a Katz bigram model trained with 1/7 of documents held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(7, 2)
    scored = katz_scoring.score_documents(
        docs, katz.fit_katz(docs.filter(~held_out), order=2)
    )
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the location of every piece."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(recipe.TOKENIZER_FILENAME)
    sequences = packing.pack_sequences(
        docs, tokenizer_path, recipe.EOS_TOKEN_ID, recipe.SEQUENCE_TOKENS
    )
    return recipe.piece_manifest(sequences)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document, with source weights 5, 2 and 1 assigned round-robin."""
    return mixing.plan_mix(read_table(spark, data_dir, "documents"), recipe.MIX_CONFIG)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing every previously seen 100-byte substring."""
    cleaned = substring_dedup.remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), length=100
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a classifier trained with 1/3 of the labels held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    model = quality.fit_quality(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def conversation_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message with quoted text removed, along with its position in the conversation's reply order."""
    return quotations.thread_conversations(read_table(spark, data_dir, "conversations"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon trained with 1/4 of the labels held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(*recipe.TOXICITY_TEST_FOLD)
    scored = toxicity.score_toxicity(
        docs, recipe.train_toxicity_model(spark, docs, data_dir)
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its exact-duplicate group, ignoring whitespace differences."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))
