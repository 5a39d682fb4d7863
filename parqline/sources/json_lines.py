"""Read and write JSON Lines folders with Spark's built-in JSON source."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, struct
from pyspark.sql.types import StructType

from parqline.functions.json_encoding import (
    UNLIMITED_JSON_OPTIONS,
    LOSSLESS_JSON_OPTIONS,
    MAP_KEY_DEDUP_POLICY,
    cast_map_keys,
    has_non_string_keys,
    stringify_map_keys,
    to_string_key_type,
)
from parqline.functions.sql import aliased_columns, quoted
from parqline.session import session_setting
from parqline.sources.folders import qualify_path
from parqline.sources.parquet import literal_path
from parqline.sources.publish import write_folder


def write_json_lines(records: DataFrame, folder: str, root: str | None = None) -> int:
    """Overwrite `folder` with one JSON object per row and return the row count.

    The count is observed during the write, so the input is read once and never shuffled.
    """
    if has_non_string_keys(records.schema):
        records = stringify_map_keys(
            records.select(struct("*").alias("record")), "record"
        ).select("record.*")
    observation = Observation()
    observed_df = records.observe(observation, *aliased_columns(records="count(1)"))
    with session_setting(records.sparkSession, *MAP_KEY_DEDUP_POLICY):
        write_folder(
            observed_df, qualify_path(records.sparkSession, folder), _save_json, root
        )
    return observation.get.get("records", 0)


def write_text_lines(lines: DataFrame, folder: str) -> None:
    """Overwrite `folder` with a single-column DataFrame of preformatted lines."""
    write_folder(
        lines,
        qualify_path(lines.sparkSession, folder),
        lambda df, path: df.write.text(path),
    )


def read_json_lines(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of `write_json_lines`, restoring the original types. Malformed lines raise an error."""
    reader = spark.read.schema(to_string_key_type(schema)).options(
        **UNLIMITED_JSON_OPTIONS, mode="FAILFAST"
    )
    map_key_casts = {
        field.name: expr(cast_map_keys(quoted(field.name), field.dataType))
        for field in schema
        if has_non_string_keys(field.dataType)
    }
    return reader.json(literal_path(folder)).withColumns(map_key_casts)


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw lines of all part files in `folder` into column `line`, in no guaranteed order."""
    return spark.read.text(literal_path(folder), recursiveFileLookup=True).toDF("line")


def _save_json(records: DataFrame, path: str) -> None:
    records.write.options(**LOSSLESS_JSON_OPTIONS, compression="none").json(path)
