"""Queries that validate and reload the JSON in the output store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from parqline.operators import json_checks
from parqline.operators.schema_inference import infer_folder_schemas
from parqline.plans.loading import load_json_lines
from parqline.scratch import destination_or_scratch
from parqline.sources.tables import TRIP_PAYLOAD_SCHEMA, load_table
from parqline.sources.tasks import repartition_small_scan


def _load_output_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(load_table(spark, data_dir, "output_text"))


def output_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each part file as JSON Lines and locate its first malformed line, if any."""
    return json_checks.validate_parts(_load_output_lines(spark, data_dir))


def output_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields in each output and their JSON types."""
    return json_checks.count_field_types(_load_output_lines(spark, data_dir))


def output_schema_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each output folder's nested schema so it can be read without the source file."""
    return infer_folder_schemas(_load_output_lines(spark, data_dir))


def output_read_back(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Load valid trip records into a typed table, quarantine the remaining lines, and return the table."""
    folder = destination_or_scratch(spark, destination, "trips")
    return load_json_lines(
        _load_output_lines(spark, data_dir),
        StructType.fromDDL(TRIP_PAYLOAD_SCHEMA),
        folder,
    ).table
