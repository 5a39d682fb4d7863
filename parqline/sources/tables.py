"""The service's tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

TRIP_PAYLOAD_SCHEMA = (
    "vendor_code int, pickup_at timestamp_ntz, dropoff_at timestamp_ntz, store_forward string, "
    "rate_code int, pickup_zone_id bigint, dropoff_zone_id bigint, passenger_count int, "
    "trip_distance double, fare_amount double, tip_amount double, tolls_amount double, "
    "total_amount double, payment_type int, congestion_fee double"
)

METER_PAYLOAD_SCHEMA = (
    "device_id bigint, pulse_count bigint, is_hired boolean, voltage float, odometer double, "
    "balance decimal(38,10), note string, raw_frame binary, service_day date, sent_at timestamp, "
    "device_clock timestamp_ntz, gps struct<lat:double,lon:double>, speeds array<bigint>, "
    "stops array<struct<place:string,wait_seconds:int>>, tags map<string,string>, faults map<int,string>"
)

SCHEMAS = {
    "job_events": (
        "job_id string, seq bigint, event_at timestamp, status string, file_name string, "
        "created_at timestamp, updated_at timestamp, input_key string, file_size bigint, "
        "run_id string, output_key string, error_message string, record_count bigint"
    ),
    "job_items": "job_id string, item string",
    "upload_requests": "request_id bigint, requested_at timestamp, file_name string, file_size bigint",
    "start_requests": "request_id bigint, requested_at timestamp, job_id string, run_id string",
    "read_requests": "request_id bigint, requested_at timestamp, route string, job_id string, download string",
    "input_objects": "input_key string, size_bytes bigint, modified_at timestamp, checksum string, magic string",
    "trip_records": f"input_key string, row_no bigint, {TRIP_PAYLOAD_SCHEMA}",
    "meter_messages": f"input_key string, row_no bigint, {METER_PAYLOAD_SCHEMA}",
    "output_objects": "object_key string, size_bytes bigint, modified_at timestamp",
    "output_text": "object_key string, line_no bigint, line string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a service table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
