"""Backfill a streaming job from stored tables."""

from pyspark.sql import DataFrame

from parqline.scratch import scratch_path
from parqline.sources.folders import exists, make_folder, rename
from parqline.streaming.base import (
    AVAILABLE_NOW_TRIGGER,
    StreamJob,
    read_parquet_stream,
)


def write_backfill_batches(df: DataFrame, num_batches: int) -> list[str]:
    """Split `df` into `num_batches` similarly sized Parquet directories in one pass and return their paths."""
    spark = df.sparkSession
    root = scratch_path(spark, "instalments")
    batched_df = df.selectExpr(
        "*",
        f"pmod(xxhash64(monotonically_increasing_id()), {num_batches}) AS instalment",
    )
    batched_df.write.parquet(root, partitionBy="instalment")
    return [
        make_folder(spark, f"{root}/instalment={index}") for index in range(num_batches)
    ]


def backfill(job: StreamJob, *tables: DataFrame, num_batches: int = 3) -> DataFrame:
    """Replay `tables`, one per input stream, through a new `job` and return its result.

    The job stops after each batch and resumes from its checkpoint for the next, as it would
    when run on a schedule. Row order is not guaranteed, and no job depends on it.
    """
    spark = job.spark
    if exists(spark, job.root):
        raise FileExistsError(f"A backfill needs a new folder, but {job.root} exists")
    input_dirs = [make_folder(spark, scratch_path(spark, "feed")) for _ in tables]
    staged_batches = [write_backfill_batches(table, num_batches) for table in tables]
    for index in range(num_batches):
        for input_dir, batch_dirs in zip(input_dirs, staged_batches):
            rename(spark, batch_dirs[index], f"{input_dir}/{index}")
        streams = (
            read_parquet_stream(spark, input_dir, table.schema)
            for input_dir, table in zip(input_dirs, tables)
        )
        job.start(*streams, trigger=AVAILABLE_NOW_TRIGGER).awaitTermination()
    return job.read()
