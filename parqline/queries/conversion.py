"""Queries that read Parquet and write JSON Lines. Write queries compute their results from the output files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import map_entries, sort_array
from pyspark.sql.types import MapType

from parqline.operators.payloads import encode_records
from parqline.plans import conversion
from parqline.plans.upload_parts import describe_parts, write_sized_parts
from parqline.scratch import destination_or_scratch
from parqline.sources.job_log import JobLog
from parqline.sources.json_lines import (
    read_json_lines,
    read_text_lines,
    write_json_lines,
)
from parqline.sources.parquet import scan_parquet
from parqline.sources.tables import load_table, table_path


def parquet_scan(
    spark: SparkSession, data_dir: str, dataset: str = "lineitem"
) -> DataFrame:
    """Read all rows and columns of a Parquet dataset using the schema stored in its files."""
    return scan_parquet(spark, table_path(data_dir, dataset))


PARQUET_SCAN_SQL = "SELECT * FROM lineitem"


def convert_dataset(
    spark: SparkSession,
    data_dir: str,
    dataset: str = "lineitem",
    job_id: str = "job-1",
    destination: str | None = None,
) -> DataFrame:
    """Convert a dataset in a single job and return the outcome with the output line count."""
    root = destination_or_scratch(spark, destination, "conversion")
    result = conversion.convert_dataset(
        job_id, table_path(data_dir, dataset), root, JobLog(spark, f"{root}/jobs")
    )
    lines = read_text_lines(spark, conversion.output_folder(spark, job_id, root))
    return result.drop("skipped_files").withColumn(
        "lines_written", lines.groupBy().count().scalar()
    )


CONVERT_DATASET_SQL = """
SELECT 'job-1' AS job_id, 'COMPLETED' AS status, 'output/job-1/output.json' AS output_key,
       count(*) AS record_count, count(*) AS lines_written
FROM lineitem
"""


def _round_trip_json_lines(records: DataFrame, destination: str | None) -> DataFrame:
    folder = destination_or_scratch(records.sparkSession, destination, "json")
    write_json_lines(records, folder)
    return read_json_lines(records.sparkSession, folder, records.schema)


def json_sink(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Round-trip the trip records through JSON Lines, preserving all values."""
    return _round_trip_json_lines(
        load_table(spark, data_dir, "trip_records"), destination
    )


JSON_SINK_SQL = "SELECT * FROM trip_records"


def json_sink_nested(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Round-trip meter messages (decimal, binary and nested types) through JSON Lines. Maps become sorted entries."""
    records = _round_trip_json_lines(
        load_table(spark, data_dir, "meter_messages"), destination
    )
    map_columns = [
        field.name for field in records.schema if isinstance(field.dataType, MapType)
    ]
    return records.withColumns(
        {name: sort_array(map_entries(name)) for name in map_columns}
    )


JSON_SINK_NESTED_SQL = """
SELECT * REPLACE (list_sort(map_entries(tags)) AS tags, list_sort(map_entries(faults)) AS faults) FROM meter_messages
"""


def json_sink_sized_parts(
    spark: SparkSession,
    data_dir: str,
    records_per_part: int = 1000,
    destination: str | None = None,
) -> DataFrame:
    """Write each upload in row order as numbered part files of bounded size, and return a summary of each part."""
    root = destination_or_scratch(spark, destination, "parts")
    return describe_parts(
        write_sized_parts(
            load_table(spark, data_dir, "trip_records"), root, records_per_part
        ),
        root,
    )


JSON_SINK_SIZED_PARTS_SQL = """
SELECT input_key, part_no, count(*) AS line_count, min(row_no) AS first_row_no, max(row_no) AS last_row_no
FROM (SELECT *, (row_number() OVER (PARTITION BY input_key ORDER BY row_no) - 1) // 1000 AS part_no FROM trip_records)
GROUP BY input_key, part_no
"""


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each meter message as one JSON line, preserving its values and structure."""
    return encode_records(load_table(spark, data_dir, "meter_messages"))
