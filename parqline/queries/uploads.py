"""Queries that audit the object stores and profile uploads before conversion."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from parqline.operators import payloads, stores
from parqline.queries.jobs import (
    JOB_STATE_SQL,
    SNAPSHOT_TIME,
    SNAPSHOT_TIME_SQL,
    job_state,
)
from parqline.sources.tables import load_table


def parquet_name_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct upload requests whose file name ends in `.parquet`."""
    return stores.accepted_files(
        load_table(spark, data_dir, "upload_requests")
    ).distinct()


PARQUET_NAME_FILTER_SQL = (
    "SELECT DISTINCT * FROM upload_requests WHERE ends_with(file_name, '.parquet')"
)


def record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact record count of each readable upload, including empty ones."""
    return stores.count_records(
        *(
            load_table(spark, data_dir, name)
            for name in ("input_objects", "trip_records", "meter_messages")
        )
    )


RECORD_COUNT_SQL = """
SELECT input_key, size_bytes, count(row_no) AS record_count
FROM input_objects
LEFT JOIN (SELECT input_key, row_no FROM trip_records UNION ALL SELECT input_key, row_no FROM meter_messages)
    USING (input_key)
WHERE magic = 'PAR1' GROUP BY input_key, size_bytes
"""


def upload_audit(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Check whether each unfinished job's input was fully uploaded and is a Parquet file."""
    return stores.audit_uploads(
        job_state(spark, data_dir), load_table(spark, data_dir, "input_objects"), now
    )


UPLOAD_AUDIT_SQL = f"""
SELECT job_id, status, jobs.input_key, file_size, size_bytes,
       CASE WHEN jobs.input_key IS NULL THEN 'no_input_key'
            WHEN files.input_key IS NULL AND created_at > {SNAPSHOT_TIME_SQL} - INTERVAL 1 HOUR THEN 'awaiting_upload'
            WHEN files.input_key IS NULL THEN 'missing'
            WHEN size_bytes = 0 THEN 'zero_bytes'
            WHEN file_size <> size_bytes THEN 'size_mismatch'
            WHEN magic IS DISTINCT FROM 'PAR1' THEN 'not_parquet'
            ELSE 'ok' END AS finding
FROM ({JOB_STATE_SQL}) jobs LEFT JOIN input_objects files ON jobs.input_key = files.input_key
WHERE status <> 'COMPLETED'
"""


def duplicate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate uploads so that their jobs can share a single conversion."""
    return stores.duplicate_uploads(load_table(spark, data_dir, "input_objects"))


DUPLICATE_UPLOADS_SQL = """
SELECT input_key, size_bytes, first_value(input_key) OVER (same ORDER BY modified_at, input_key) AS original_key,
       count(*) OVER same AS copies, input_key = original_key AS is_original
FROM input_objects WHERE size_bytes > 0 AND checksum <> ''
WINDOW same AS (PARTITION BY checksum, size_bytes) QUALIFY copies > 1
"""


def orphan_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects that no job references, as candidates for cleanup."""
    inputs = load_table(spark, data_dir, "input_objects")
    outputs = load_table(spark, data_dir, "output_objects")
    return stores.orphan_objects(job_state(spark, data_dir), inputs, outputs)


ORPHAN_OBJECTS_SQL = f"""
WITH jobs AS ({JOB_STATE_SQL})
SELECT 'input' AS store, input_key AS object_key, size_bytes, modified_at
FROM input_objects ANTI JOIN jobs USING (input_key)
UNION ALL
SELECT 'output', object_key, size_bytes, modified_at
FROM output_objects ANTI JOIN jobs ON output_key <> '' AND starts_with(object_key, output_key || '/')
"""


def storage_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up object counts and bytes at every folder level of the input and output stores."""
    inputs = load_table(spark, data_dir, "input_objects")
    outputs = load_table(spark, data_dir, "output_objects")
    return stores.folder_usage(stores.union_store_listings(inputs, outputs))


STORAGE_USAGE_SQL = """
WITH objects AS (
    SELECT 'input' AS store, input_key AS key, size_bytes, modified_at FROM input_objects
    UNION ALL SELECT 'output', object_key, size_bytes, modified_at FROM output_objects
), prefixes AS (SELECT *, left(key, unnest(range(length(key) + 1))) AS folder FROM objects)
SELECT store, folder, count(*) AS object_count, sum(size_bytes)::DECIMAL(38, 0) AS total_bytes,
       max(modified_at) AS newest_at
FROM prefixes WHERE folder = '' OR ends_with(folder, '/') GROUP BY store, folder
"""


def payload_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each upload's columns: nulls, non-finite values (invalid as JSON numbers) and min/max."""
    return payloads.profile_columns(load_table(spark, data_dir, "trip_records"))


PAYLOAD_PROFILE_SQL = """
WITH cells AS (
    UNPIVOT (SELECT input_key, {'kind': typeof(COLUMNS(* EXCLUDE (input_key, row_no))),
                                'text': COLUMNS(* EXCLUDE (input_key, row_no))::VARCHAR} FROM trip_records)
    ON COLUMNS(* EXCLUDE (input_key)) INTO NAME column_name VALUE cell
), typed AS (
    SELECT *, CASE WHEN cell.kind IN ('INTEGER', 'BIGINT', 'DOUBLE') THEN try_cast(cell.text AS DOUBLE) END AS number,
              CASE WHEN cell.kind = 'TIMESTAMP' THEN try_cast(cell.text AS TIMESTAMP) END AS moment
    FROM cells
)
SELECT input_key, column_name, count(*) AS records, count(*) - count(cell.text) AS null_count,
       count(*) FILTER (NOT isfinite(number)) AS non_finite_count,
       min(number) FILTER (isfinite(number)) AS min_number, max(number) FILTER (isfinite(number)) AS max_number,
       min(moment) AS min_time, max(moment) AS max_time
FROM typed GROUP BY input_key, column_name
"""


def payload_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each column of each upload in a single pass."""
    return payloads.estimate_distinct_values(
        load_table(spark, data_dir, "trip_records")
    )


def json_size_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each upload's JSON output size, for planning storage and part counts."""
    return payloads.estimate_json_size(load_table(spark, data_dir, "trip_records"))


def overlapping_upload_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group uploads that share trip records, directly or transitively. Rows with a null `pickup_at` never match."""
    return payloads.group_overlapping_uploads(
        load_table(spark, data_dir, "trip_records"), "pickup_at IS NOT NULL"
    )


OVERLAPPING_UPLOAD_GROUPS_SQL = """
WITH RECURSIVE trips AS (
    SELECT * EXCLUDE (input_key, row_no), list(input_key) AS holders
    FROM trip_records WHERE pickup_at IS NOT NULL GROUP BY ALL HAVING count(DISTINCT input_key) > 1
), shared AS (
    SELECT unnest(holders) AS input_key, list_min(holders) AS other FROM trips
), links AS (
    SELECT input_key, other FROM shared UNION SELECT other, input_key FROM shared
), reach(input_key, reached) AS (
    SELECT DISTINCT input_key, input_key FROM trip_records
    UNION SELECT reach.input_key, other FROM reach JOIN links ON links.input_key = reached
)
SELECT input_key, min(reached) AS group_key, count(*) AS group_size,
       (SELECT count(*) FROM shared WHERE shared.input_key = reach.input_key) AS shared_records
FROM reach GROUP BY input_key
"""
