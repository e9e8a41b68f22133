"""Production settings shared by the predefined queries and the corpus pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishlake.llm import mixing, packing, toxicity
from dishlake.llm.documents import in_fold

MIX_CONFIG = mixing.MixConfig(weights=(5, 2, 1), share=1.0, most_repeats=3)
TOXICITY_TEST_FOLD = 4, 2
TOKENIZER_FILENAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
SEQUENCE_TOKENS = 4096


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``, which may be a path or URI."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on the ``labels`` table, holding out a quarter of it for testing."""
    labels = read_table(spark, data_dir, "labels")
    return toxicity.fit_toxicity(docs, labels.filter(~in_fold(*TOXICITY_TEST_FOLD)))


def piece_manifest(sequences: DataFrame) -> DataFrame:
    """Return each piece's location in the packed sequences, with a checksum of its token ids."""
    pieces = packing.sequence_pieces(sequences).withColumn("ids_crc32", F.crc32("ids"))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "row_id",
    )
