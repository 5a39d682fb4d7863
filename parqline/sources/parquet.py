"""Read and write Parquet datasets with Spark's built-in Parquet source."""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from parqline.sources.folders import qualify_path
from parqline.sources.publish import write_folder

# Minimum records for a row range to get its own task, and a cap on ranges because each one decodes the file again.
STRETCH_RECORDS = 100_000
_MAX_ROW_RANGES = 8


def literal_path(path: str) -> str:
    """Escape glob characters in `path` so that Spark's readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def scan_parquet(spark: SparkSession, *paths: str) -> DataFrame:
    """Recursively read all files under `paths` into one DataFrame, merging their schemas.

    Columns are matched by name and partition discovery is disabled. As usual in Spark, names that start
    with `_` or `.` are ignored. Conflicting column types raise an error.
    """
    return spark.read.options(recursiveFileLookup=True, mergeSchema=True).parquet(
        *map(literal_path, paths)
    )


def scan_files(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    skip_damaged: bool = False,
) -> DataFrame:
    """Read files that share a known schema, verifying their page checksums.

    With `skip_damaged`, a corrupt file is read only up to the error, so the caller must validate its row count.
    """
    reader = spark.read.schema(schema).option(
        "parquet.page.verify-checksum.enabled", True
    )
    return reader.option("ignoreCorruptFiles", skip_damaged).parquet(
        *map(literal_path, paths)
    )


def assumes_legacy_calendar(spark: SparkSession) -> bool:
    """Return whether the session rebases ancient dates from the Julian calendar in files without calendar metadata."""
    rebase_modes = (
        spark.conf.get(f"spark.sql.parquet.{type_name}RebaseModeInRead")
        for type_name in ("datetime", "int96")
    )
    return "LEGACY" in map(str.upper, rebase_modes)


def split_into_row_ranges(
    file: DataFrame, records: int, num_row_groups: int
) -> DataFrame:
    """Split a single-file scan across more tasks than it has row groups, preserving its rows and their order.

    Spark assigns each row group to one task. Here several tasks decode it and each keeps one row
    range, which is worthwhile when processing a row costs much more than decoding it.
    """
    num_ranges = max(
        1, min(records // STRETCH_RECORDS, _MAX_ROW_RANGES // max(1, num_row_groups))
    )
    if num_ranges == 1:
        return file
    range_index = (
        file.metadataColumn("_metadata")["row_index"] / (records // num_ranges + 1)
    ).cast("int")
    range_dfs = [file.filter(range_index == index) for index in range(num_ranges - 1)]
    return reduce(
        DataFrame.union, [*range_dfs, file.filter(range_index >= num_ranges - 1)]
    )


def write_table(rows: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Overwrite `folder` with `rows` as Parquet and return a DataFrame that reads the written table."""
    spark = rows.sparkSession
    folder = qualify_path(spark, folder)
    write_folder(
        rows,
        folder,
        lambda df, path: df.write.parquet(path, partitionBy=list(partition_by)),
    )
    return spark.read.schema(rows.schema).parquet(literal_path(folder))
