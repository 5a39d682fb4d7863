"""Views of the job table for the status service and the dashboard."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from parqline.model import JOB_ATTRIBUTES
from parqline.operators import job_views
from parqline.operators.job_items import format_job_items
from parqline.operators.job_state import build_job_state
from parqline.scratch import destination_or_scratch
from parqline.sources.json_lines import read_text_lines, write_text_lines
from parqline.sources.tables import load_table

# Timestamp of the table snapshot, used as the default `now` in time-dependent queries.
SNAPSHOT_TIME = datetime(2025, 4, 1, tzinfo=UTC)
SNAPSHOT_TIME_SQL = f"TIMESTAMPTZ '{SNAPSHOT_TIME}'"


def job_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each job, using the latest non-null value of each attribute."""
    return build_job_state(load_table(spark, data_dir, "job_events"))


JOB_STATE_SQL = f"""
SELECT job_id, {", ".join(f"arg_max({name}, seq) FILTER ({name} IS NOT NULL) AS {name}" for name in JOB_ATTRIBUTES)}
FROM job_events GROUP BY job_id
"""


def job_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all jobs with their eight public attributes, without pagination."""
    return job_views.list_jobs(job_state(spark, data_dir))


JOB_LIST_SQL = f"""
SELECT job_id, file_name, status, created_at, updated_at, output_key, error_message, record_count
FROM ({JOB_STATE_SQL})
"""


def job_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each job lookup request: the job's current state or a "Job not found" error."""
    return job_views.resolve_lookups(
        load_table(spark, data_dir, "read_requests"), job_state(spark, data_dir)
    )


JOB_LOOKUP_SQL = f"""
SELECT request_id, calls.job_id,
       CASE WHEN jobs.job_id IS NULL THEN 404 ELSE 200 END AS http_status,
       CASE WHEN jobs.job_id IS NULL THEN 'Job not found' END AS error,
       jobs.* EXCLUDE (job_id)
FROM (SELECT DISTINCT request_id, job_id FROM read_requests WHERE route = 'job') calls
LEFT JOIN ({JOB_LIST_SQL}) jobs ON calls.job_id = jobs.job_id
"""


def jobs_startable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jobs that are still PENDING and can be started."""
    return job_views.startable_jobs(job_state(spark, data_dir))


JOBS_STARTABLE_SQL = f"""
SELECT job_id, file_name, input_key, file_size, created_at FROM ({JOB_STATE_SQL}) WHERE status = 'PENDING'
"""


def jobs_with_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jobs whose output is available to view and download."""
    return job_views.jobs_offering_output(job_state(spark, data_dir))


JOBS_WITH_OUTPUT_SQL = f"""
SELECT job_id, file_name, output_key, record_count, updated_at
FROM ({JOB_STATE_SQL}) WHERE status = 'COMPLETED' AND output_key <> ''
"""


def job_input_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input key of each job with a start request, or an error message if it has none."""
    return job_views.resolve_inputs(
        load_table(spark, data_dir, "start_requests"), job_state(spark, data_dir)
    )


JOB_INPUT_RESOLVE_SQL = f"""
SELECT job_id, input_key, CASE WHEN input_key IS NULL THEN 'Job ' || job_id || ' not found in database' END AS error
FROM (SELECT DISTINCT job_id FROM start_requests WHERE job_id IS NOT NULL)
LEFT JOIN ({JOB_STATE_SQL}) USING (job_id)
"""


def job_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's dashboard fields: status color, size in MB, formatted timestamps and download name."""
    return job_views.dashboard_report(job_state(spark, data_dir))


JOB_REPORT_SQL = rf"""
SELECT job_id, file_name, status,
       CASE status WHEN 'PENDING' THEN '#ffa500' WHEN 'RUNNING' THEN '#007bff'
                   WHEN 'COMPLETED' THEN '#28a745' WHEN 'FAILED' THEN '#dc3545' ELSE '#6c757d' END AS status_color,
       ((sign(file_size) * ((abs(file_size::HUGEINT) * 100 + 524288) // 1048576))::BIGINT * 0.01)::DECIMAL(18, 2)
           AS size_mb,
       strftime(timezone('UTC', created_at), '%-m/%-d/%Y, %-I:%M:%S %p') AS created_text,
       strftime(timezone('UTC', updated_at), '%-m/%-d/%Y, %-I:%M:%S %p') AS updated_text,
       record_count::VARCHAR AS records_text,
       nullif(error_message, '') AS error_text,
       regexp_replace(file_name, '\.parquet', '.json') AS download_name
FROM ({JOB_STATE_SQL})
"""


def job_list_json(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write each job in the status service's JSON response format and read the output back."""
    folder = destination_or_scratch(spark, destination, "job-list")
    write_text_lines(
        job_views.format_job_responses(job_state(spark, data_dir)).select("body"),
        folder,
    )
    return read_text_lines(spark, folder).selectExpr(
        "get_json_object(line, '$.jobId') AS job_id", "line AS body"
    )


def job_items_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each job as an item with typed attributes, for loading into a key-value store that serves lookups."""
    return format_job_items(job_state(spark, data_dir))
