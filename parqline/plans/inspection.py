"""Inspect uploaded files without reading their records."""

from pyspark.sql import DataFrame, SparkSession

from parqline.operators.schemas import schema_drift
from parqline.operators.stores import file_manifest
from parqline.scratch import materialize
from parqline.sources.folders import exists, qualify_path
from parqline.sources.listing import list_objects
from parqline.sources.parquet_files import file_columns, list_data_files, slice_files


def landing_files(spark: SparkSession, landing: str) -> DataFrame:
    """List `landing`, including hidden and empty files. Raises `FileNotFoundError` if it does not exist."""
    if not exists(spark, qualify_path(spark, landing)):
        raise FileNotFoundError(f"There is no landing folder {landing}")
    return list_objects(spark, landing)


def landing_manifest(spark: SparkSession, landing: str) -> DataFrame:
    """Return every file under `landing`, with its size and whether its name is accepted."""
    return file_manifest(landing_files(spark, landing))


def detect_upload_schema_drift(uploads: DataFrame) -> DataFrame:
    """Report the columns missing from each `input_key`, based on the Parquet footers at its `root` path.

    Uploads with no readable file have no schema and are omitted.
    """
    files = file_columns(slice_files(list_data_files(uploads)))
    return schema_drift(materialize(files.select("input_key", "columns"), "footers"))
