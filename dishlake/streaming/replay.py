"""Replay historical data through a streaming job for bootstrapping or testing.

The data is delivered in batches, and the job is restarted for each one. A replay therefore exercises
production conditions: late-arriving data and checkpoint recovery.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishlake.functions.times import epoch_seconds
from dishlake.sources import files
from dishlake.sources.line_archive import split_into_chunks, write_chunks
from dishlake.sources.scratch import create_scratch_folder
from dishlake.streaming.job import StreamJob

REPLAY_BATCHES = 2


def replay_rows(
    job: StreamJob, df: DataFrame, arrival_col: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay ``df`` in batches covering equal intervals of ``arrival_col`` and return the job's result."""
    arrival_secs = epoch_seconds(F.col(arrival_col).cast("timestamp_ntz"))
    min_secs, max_secs = df.agg(F.min(arrival_secs), F.max(arrival_secs)).first()
    batch_index = F.floor(
        (arrival_secs - min_secs) * num_batches / (F.lit(max_secs) - min_secs + 1)
    )
    folder = create_scratch_folder(job.spark)
    df.withColumn("wave", batch_index).write.partitionBy("wave").parquet(
        f"{folder}/recorded"
    )
    return _replay_batches(job, folder, num_batches)


def replay_csv_files(
    job: StreamJob, lines: DataFrame, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay archived CSV files in batches and return the job's result."""
    folder = create_scratch_folder(job.spark)
    chunks = split_into_chunks(lines).withColumn(
        "wave", F.pmod(F.xxhash64("piece"), F.lit(num_batches))
    )
    write_chunks(chunks, f"{folder}/recorded", "wave")
    return _replay_batches(job, folder, num_batches)


def _replay_batches(job: StreamJob, folder: str, num_batches: int) -> DataFrame:
    for batch_index in range(num_batches):
        batch_path = f"{folder}/recorded/wave={batch_index}"
        if files.exists(job.spark, batch_path):
            files.move(job.spark, batch_path, f"{folder}/inbox/{batch_index}")
            job.run(job.feed(f"{folder}/inbox"))
    return job.result()
