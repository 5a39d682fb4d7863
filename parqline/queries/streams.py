"""Queries that backfill each streaming job from the stored tables and return its final result."""

from pyspark.sql import DataFrame, SparkSession

from parqline.functions.sql import aliased_columns
from parqline.plans.upload_parts import read_parts
from parqline.queries.history import DISTINCT_WRITES_SQL
from parqline.queries.jobs import JOB_STATE_SQL
from parqline.scratch import destination_or_scratch
from parqline.sources.tables import load_table
from parqline.streaming.alerts import Notifications, TimeoutAlerts
from parqline.streaming.backfill import backfill
from parqline.streaming.base import StreamJob
from parqline.streaming.dashboard import HourlyActivity, LiveJobs, StatusTotals
from parqline.streaming.intake import ContinuousConversion, Registrations, StartQueue


def _run_backfill(
    job_class: type[StreamJob],
    spark: SparkSession,
    data_dir: str,
    destination: str | None,
    *table_names: str,
) -> DataFrame:
    job = job_class(spark, destination_or_scratch(spark, destination, "stream"))
    return backfill(job, *(load_table(spark, data_dir, name) for name in table_names))


def job_state_stream(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Incrementally maintain each job's current state from the event log."""
    return _run_backfill(LiveJobs, spark, data_dir, destination, "job_events")


def job_status_counts_stream(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Maintain running job totals by status."""
    return _run_backfill(StatusTotals, spark, data_dir, destination, "job_events")


STATUS_TOTALS_SQL = f"""
SELECT status, count(*) AS jobs, coalesce(sum(file_size), 0)::DECIMAL(38, 0) AS total_bytes,
       coalesce(sum(record_count), 0)::DECIMAL(38, 0) AS total_records
FROM ({JOB_STATE_SQL}) GROUP BY status
"""


def job_activity_stream(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Count registrations, starts, successes, failures and converted records per hour."""
    return _run_backfill(HourlyActivity, spark, data_dir, destination, "job_events")


HOURLY_ACTIVITY_SQL = f"""
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', event_at))) AS hour_start, status, count(*) AS writes,
       coalesce(sum(record_count), 0)::DECIMAL(38, 0) AS total_records
FROM ({DISTINCT_WRITES_SQL}) GROUP BY hour_start, status
"""


def job_register_stream(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Register exactly one job per accepted upload request as it arrives, despite redelivery and restarts."""
    return _run_backfill(Registrations, spark, data_dir, destination, "upload_requests")


def jobs_ready_stream(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Join registrations with incoming files so that a job can start as soon as its input arrives."""
    return _run_backfill(
        StartQueue, spark, data_dir, destination, "job_events", "input_objects"
    )


READY_JOBS_SQL = """
SELECT DISTINCT job_id, seq, input_key, event_at AS registered_at, modified_at AS arrived_at, size_bytes
FROM job_events JOIN input_objects USING (input_key)
WHERE status = 'PENDING' AND magic = 'PAR1'
  AND modified_at BETWEEN event_at - INTERVAL 1 HOUR AND event_at + INTERVAL 1 HOUR
"""


def convert_stream(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Convert records as they arrive and return each upload's running count with a summary of its output."""
    records = load_table(spark, data_dir, "trip_records")
    job = ContinuousConversion(
        spark, destination_or_scratch(spark, destination, "stream")
    )
    counts = backfill(job, records)
    return counts.join(
        read_parts(counts, job.output_root, _summarize_lines), "input_key", "left"
    )


def _summarize_lines(lines: DataFrame) -> DataFrame:
    parsed = lines.selectExpr(
        "folder", "json_tuple(line, 'row_no', 'pickup_at') AS (row_no, pickup_at)"
    )
    return parsed.groupBy("folder").agg(
        *aliased_columns(
            lines_written="count(1)",
            distinct_rows="count(DISTINCT bigint(row_no))",
            last_pickup_at="max(CAST(pickup_at AS TIMESTAMP_NTZ))",
        )
    )


CONVERTED_UPLOADS_SQL = """
SELECT input_key, count(*) AS record_count, count(*) AS lines_written, count(DISTINCT row_no) AS distinct_rows,
       max(pickup_at) AS last_pickup_at
FROM trip_records GROUP BY input_key
"""


def job_notifications_stream(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Emit exactly one notification for each job completion or failure."""
    return _run_backfill(Notifications, spark, data_dir, destination, "job_events")


NOTIFICATIONS_SQL = f"""
SELECT job_id, seq, status, event_at,
       (SELECT arg_max(file_name, seq) FROM job_events earlier
        WHERE earlier.job_id = outcome.job_id AND earlier.seq <= outcome.seq AND file_name IS NOT NULL) AS file_name,
       record_count, error_message
FROM ({DISTINCT_WRITES_SQL}) outcome WHERE status IN ('COMPLETED', 'FAILED')
"""


def job_timeouts_stream(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Emit an alert for each run that reported no terminal status within the timeout."""
    return _run_backfill(TimeoutAlerts, spark, data_dir, destination, "job_events")


TIMEOUT_ALERTS_SQL = f"""
SELECT * FROM (
    SELECT job_id, seq, run_id, event_at AS started_at, event_at + INTERVAL 60 MINUTE AS deadline,
           (SELECT min(event_at) FROM job_events later
            WHERE later.job_id = run.job_id AND later.seq > run.seq AND status IN ('COMPLETED', 'FAILED'))
               AS reported_at
    FROM ({DISTINCT_WRITES_SQL}) run WHERE status = 'RUNNING'
)
WHERE deadline < (SELECT max(event_at) FROM job_events) AND coalesce(reported_at > deadline, true)
"""
