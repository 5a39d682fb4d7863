"""Job runs, status history and operational metrics derived from the job log."""

from pyspark.sql import DataFrame, SparkSession

from parqline.operators import job_health, job_history, job_metrics, traffic
from parqline.scratch import scratch_path
from parqline.sources.parquet import write_table
from parqline.sources.tables import load_table

DISTINCT_WRITES_SQL = "SELECT DISTINCT * FROM job_events"


def job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per job run, with its start time, end time, outcome and error."""
    return job_history.job_runs(load_table(spark, data_dir, "job_events"))


JOB_RUNS_SQL = f"""
WITH writes AS (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY seq) AS place FROM ({DISTINCT_WRITES_SQL}))
SELECT run.job_id, row_number() OVER (PARTITION BY run.job_id ORDER BY run.seq)::INT AS attempt, run.run_id,
       run.event_at AS started_at, coalesce(ending.status, 'UNFINISHED') AS outcome, ending.event_at AS ended_at,
       (epoch_us(ending.event_at) - epoch_us(run.event_at)) / 1e6 AS duration_seconds,
       ending.record_count, ending.error_message
FROM writes run LEFT JOIN writes ending
  ON ending.job_id = run.job_id AND ending.place = run.place + 1 AND ending.status IN ('COMPLETED', 'FAILED')
WHERE run.status = 'RUNNING'
"""


def job_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the status history table (SCD Type 2), with one row per period a job spent in a status."""
    periods = job_history.status_periods(load_table(spark, data_dir, "job_events"))
    return write_table(periods, scratch_path(spark, "status-history"))


JOB_STATUS_HISTORY_SQL = f"""
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY seq)
              - row_number() OVER (PARTITION BY job_id, status ORDER BY seq) AS island
    FROM ({DISTINCT_WRITES_SQL})
), periods AS (
    SELECT job_id, status, min(seq) AS seq, arg_min(event_at, seq) AS valid_from, count(*) AS writes
    FROM islands GROUP BY job_id, status, island
)
SELECT job_id, (row_number() OVER job)::INT AS period_no, status, valid_from, lead(valid_from) OVER job AS valid_to,
       lead(seq) OVER job IS NULL AS is_current, writes
FROM periods WINDOW job AS (PARTITION BY job_id ORDER BY seq)
"""


def job_status_at_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job state as of the time of each lookup request."""
    requests = load_table(spark, data_dir, "read_requests")
    events = load_table(spark, data_dir, "job_events")
    return job_history.job_state_at_lookup_time(requests, events)


JOB_STATUS_AT_LOOKUP_SQL = """
SELECT request_id, calls.job_id, requested_at, count(seq) > 0 AS found, arg_max(status, seq) AS status,
       arg_max(output_key, seq) FILTER (output_key IS NOT NULL) AS output_key,
       arg_max(error_message, seq) FILTER (error_message IS NOT NULL) AS error_message,
       arg_max(record_count, seq) FILTER (record_count IS NOT NULL) AS record_count
FROM read_requests calls LEFT JOIN job_events seen ON seen.job_id = calls.job_id AND event_at <= requested_at
WHERE route = 'job' GROUP BY request_id, calls.job_id, requested_at
"""


def redundant_lookups_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure polling overhead as the hourly count of lookups whose job was unchanged since its previous lookup."""
    requests = load_table(spark, data_dir, "read_requests")
    events = load_table(spark, data_dir, "job_events")
    return traffic.redundant_lookups(requests, events)


REDUNDANT_LOOKUPS_HOURLY_SQL = """
WITH calls AS (
    SELECT *, lag(requested_at) OVER (PARTITION BY job_id ORDER BY requested_at, request_id) AS asked_before
    FROM (SELECT DISTINCT * FROM read_requests WHERE route = 'job' AND job_id IS NOT NULL)
)
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', requested_at))) AS hour_start, count(*) AS lookups,
       count(asked_before) FILTER (NOT EXISTS (
           SELECT 1 FROM job_events
           WHERE job_events.job_id = calls.job_id AND event_at > asked_before AND event_at <= requested_at
       )) AS redundant
FROM calls GROUP BY hour_start
"""


def job_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the status transitions in the log and flag those outside the normal job lifecycle."""
    return job_history.status_transitions(load_table(spark, data_dir, "job_events"))


JOB_TRANSITIONS_SQL = f"""
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT job_id) AS jobs,
       CASE WHEN from_status IS NULL THEN to_status = 'PENDING'
            WHEN from_status = 'PENDING' THEN to_status = 'RUNNING'
            ELSE from_status = 'RUNNING' AND to_status IN ('COMPLETED', 'FAILED') END AS is_normal
FROM (SELECT job_id, lag(status) OVER (PARTITION BY job_id ORDER BY seq) AS from_status, status AS to_status
      FROM ({DISTINCT_WRITES_SQL}))
GROUP BY from_status, to_status
"""


def job_outcomes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily metrics: files registered, runs started, success rate and records converted."""
    return job_metrics.daily_outcomes(load_table(spark, data_dir, "job_events"))


JOB_OUTCOMES_DAILY_SQL = f"""
SELECT timezone('UTC', event_at)::DATE AS event_date,
       count(*) FILTER (status = 'PENDING') AS registered, count(*) FILTER (status = 'RUNNING') AS started,
       count(*) FILTER (status = 'COMPLETED') AS completed, count(*) FILTER (status = 'FAILED') AS failed,
       completed / nullif(completed + failed, 0) AS success_rate,
       coalesce(sum(record_count) FILTER (status = 'COMPLETED'), 0)::DECIMAL(38, 0) AS records_converted,
       coalesce(sum(file_size) FILTER (status = 'PENDING'), 0)::DECIMAL(38, 0) AS bytes_registered
FROM ({DISTINCT_WRITES_SQL}) GROUP BY event_date
"""


def job_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the jobs in each status at the end of each day."""
    return job_metrics.daily_backlog(load_table(spark, data_dir, "job_events"))


JOB_BACKLOG_DAILY_SQL = """
WITH writes AS (SELECT job_id, seq, status, timezone('UTC', event_at)::DATE AS written_on FROM job_events)
SELECT event_date, status, count(*) AS jobs
FROM (SELECT event_date, arg_max(status, seq) AS status
      FROM (SELECT DISTINCT written_on AS event_date FROM writes) JOIN writes ON written_on <= event_date
      GROUP BY event_date, job_id)
GROUP BY event_date, status
"""


def failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures by normalized error message, along with the affected jobs that later succeeded."""
    return job_health.failure_reasons(load_table(spark, data_dir, "job_events"))


FAILURE_REASONS_SQL = rf"""
WITH failures AS (
    SELECT job_id, event_at, regexp_extract(error_message, '^[^:\n]*') AS headline,
           arg_max(status, seq) OVER (PARTITION BY job_id) AS last_status
    FROM ({DISTINCT_WRITES_SQL}) QUALIFY status = 'FAILED'
)
SELECT coalesce(nullif(trim(regexp_replace(replace(headline, job_id, '<id>'), '[0-9]+', '#', 'g'), ' '), ''), '(none)')
           AS reason,
       count(*) AS failures, count(DISTINCT job_id) AS jobs,
       count(DISTINCT job_id) FILTER (last_status = 'COMPLETED') AS recovered_jobs,
       min(event_at) AS first_at, max(event_at) AS last_at
FROM failures GROUP BY reason
"""


def job_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed jobs with their next retry time, using exponential backoff."""
    return job_health.retry_queue(load_table(spark, data_dir, "job_events"))


JOB_RETRY_QUEUE_SQL = f"""
WITH writes AS (
    SELECT *, max(seq) FILTER (status = 'COMPLETED') OVER (PARTITION BY job_id) AS completed_seq
    FROM ({DISTINCT_WRITES_SQL})
)
SELECT job_id, arg_max(event_at, seq) AS failed_at,
       count(*) FILTER (status = 'FAILED' AND coalesce(seq > completed_seq, true)) AS failures,
       failures >= 5 OR count(input_key) = 0 AS give_up,
       CASE WHEN NOT give_up THEN failed_at + to_seconds([60, 120, 240, 480][failures]) END AS retry_at
FROM writes GROUP BY job_id HAVING arg_max(status, seq) = 'FAILED'
"""


def run_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent conversions per hour."""
    return job_metrics.hourly_concurrency(job_runs(spark, data_dir))


RUN_CONCURRENCY_SQL = f"""
WITH spans AS (
    SELECT job_id, attempt, started_at, coalesce(ended_at, started_at + INTERVAL 60 MINUTE) AS ends_at
    FROM ({JOB_RUNS_SQL}) WHERE ends_at > started_at
)
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', started_at))) AS hour_start,
       count(*) AS runs_started, max(running) AS peak_running
FROM (SELECT run.started_at, count(*) AS running
      FROM spans run JOIN spans other ON other.started_at <= run.started_at AND run.started_at < other.ends_at
      GROUP BY run.job_id, run.attempt, run.started_at)
GROUP BY hour_start
"""


def run_cost_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly compute cost of conversions by outcome (completed, failed or unfinished)."""
    return job_metrics.monthly_cost(job_runs(spark, data_dir))


RUN_COST_MONTHLY_SQL = f"""
SELECT date_trunc('month', timezone('UTC', started_at))::DATE AS month_start, outcome, count(*) AS runs,
       sum(least(greatest(coalesce(duration_seconds, 3600), 0), 3600)) * 2 / 3600 AS worker_hours,
       worker_hours * 0.44 AS cost_usd
FROM ({JOB_RUNS_SQL}) GROUP BY month_start, outcome
"""


def run_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and tail quantiles of run duration by week and outcome."""
    return job_metrics.weekly_duration_quantiles(job_runs(spark, data_dir))
