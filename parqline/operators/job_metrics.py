"""Operational metrics: throughput, backlog, concurrency, duration and cost."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from parqline.functions.sql import exact_sum, aliased_columns
from parqline.functions.times import add_seconds, utc_date, truncate_to_utc_hour
from parqline.model import (
    IS_COMPLETED,
    IS_FAILED,
    IS_OUTCOME,
    IS_PENDING,
    IS_RUNNING,
    RUN_TIMEOUT_SECONDS,
)
from parqline.operators.job_state import deduplicate_events

# Billing defaults: workers per run and the price per worker-hour in US dollars.
WORKERS_PER_RUN = 2
USD_PER_WORKER_HOUR = 0.44


def daily_outcomes(events: DataFrame) -> DataFrame:
    """Aggregate registrations, starts, outcomes, success rate, and record and byte totals per UTC day."""
    deduplicated = deduplicate_events(
        events,
        f"{utc_date('event_at')} AS event_date",
        "status",
        "record_count",
        "file_size",
    )
    return deduplicated.groupBy("event_date").agg(
        *aliased_columns(
            registered=f"count_if({IS_PENDING})",
            started=f"count_if({IS_RUNNING})",
            completed=f"count_if({IS_COMPLETED})",
            failed=f"count_if({IS_FAILED})",
            success_rate=f"try_divide(count_if({IS_COMPLETED}), count_if({IS_OUTCOME}))",
            records_converted=exact_sum(
                f"CASE WHEN {IS_COMPLETED} THEN record_count END"
            ),
            bytes_registered=exact_sum(f"CASE WHEN {IS_PENDING} THEN file_size END"),
        )
    )


def hourly_activity(events: DataFrame) -> DataFrame:
    """Count events and sum their record counts per UTC hour and status. Supports streaming DataFrames."""
    with_hour = events.selectExpr(
        "job_id",
        "seq",
        f"{truncate_to_utc_hour('event_at')} AS hour_start",
        "status",
        "record_count",
    )
    return (
        with_hour.dropDuplicates(["job_id", "seq"])
        .groupBy("hour_start", "status")
        .agg(
            *aliased_columns(writes="count(1)", total_records=exact_sum("record_count"))
        )
    )


def daily_backlog(events: DataFrame) -> DataFrame:
    """Count the jobs in each status at the end of each UTC day that has events.

    To avoid a row per job per day, each job contributes +1 when it enters a status and -1 when it
    leaves, and a running sum gives the counts. Both windows hold at most one row per calendar day.
    """
    with_day = events.selectExpr(
        "job_id", "seq", "status", f"{utc_date('event_at')} AS day"
    )
    job_window = "OVER (PARTITION BY job_id ORDER BY day)"
    status_window = "OVER (PARTITION BY status ORDER BY day)"
    deltas = (
        with_day.groupBy("job_id", "day")
        .agg(*aliased_columns(last_write="max(struct(seq, status))"))
        .selectExpr(
            "job_id", "day", f"(max(last_write) {job_window}).status AS entered"
        )
        .selectExpr("day", "entered", f"lag(entered) {job_window} AS left_behind")
        .selectExpr("day", "stack(2, entered, 1, left_behind, -1) AS (status, change)")
    )
    status_counts = (
        deltas.filter("status IS NOT NULL")
        .groupBy("status", "day")
        .agg(*aliased_columns(change="sum(change)"))
        .selectExpr(
            "status",
            "day",
            f"lead(day) {status_window} AS next_day",
            f"sum(change) {status_window} AS jobs",
        )
    )
    fill_dates_expr = (
        "filter(days, other -> other >= day AND (next_day IS NULL OR other < next_day))"
    )
    return (
        status_counts.filter("jobs > 0")
        .withColumn("days", with_day.agg(collect_set("day")).scalar())
        .selectExpr(f"explode({fill_dates_expr}) AS event_date", "status", "jobs")
    )


def hourly_concurrency(
    runs: DataFrame, timeout_seconds: int = RUN_TIMEOUT_SECONDS
) -> DataFrame:
    """Return the number of starts and the peak concurrency at any start, for each UTC hour in which runs started.

    An unfinished run counts as active until its timeout. Concurrency is a running sum over all starts
    and ends, computed hierarchically so no single task processes them all: within each second, then
    within each hour, then across hours. Window sizes are bounded by time, regardless of data volume.
    """
    end_expr = f"coalesce(ended_at, {add_seconds('started_at', timeout_seconds)})"
    intervals = runs.selectExpr(
        "unix_micros(started_at) AS since", f"unix_micros({end_expr}) AS until"
    ).filter("until > since")
    deltas = (
        intervals.selectExpr("stack(2, since, 1, until, -1) AS (period, change)")
        .groupBy("period")
        .agg(*aliased_columns(change="sum(change)", starts="count_if(change > 0)"))
        .selectExpr("*", "CASE WHEN starts > 0 THEN change END AS peak")
    )
    hourly = _merge_periods(_merge_periods(deltas, 1_000_000), 3600)
    return hourly.selectExpr(
        "timestamp_seconds(period * 3600) AS hour_start",
        "starts AS runs_started",
        "peak + sum(change) OVER (ORDER BY period) - change AS peak_running",
    ).filter("runs_started > 0")


def _merge_periods(periods: DataFrame, bucket_size: int) -> DataFrame:
    """Roll up every `bucket_size` consecutive periods. `peak` is relative to the concurrency at its period's start."""
    return (
        periods.selectExpr(
            "*", f"(period - pmod(period, {bucket_size})) DIV {bucket_size} AS longer"
        )
        .selectExpr(
            "*",
            "sum(change) OVER (PARTITION BY longer ORDER BY period) - change AS level",
        )
        .groupBy(*aliased_columns(period="longer"))
        .agg(
            *aliased_columns(
                change="sum(change)", starts="sum(starts)", peak="max(level + peak)"
            )
        )
    )


def monthly_cost(
    runs: DataFrame,
    workers: int = WORKERS_PER_RUN,
    usd_per_worker_hour: float = USD_PER_WORKER_HOUR,
    timeout_seconds: int = RUN_TIMEOUT_SECONDS,
) -> DataFrame:
    """Compute cost per UTC month and outcome.

    Billed time is capped at the timeout, and unfinished runs are billed for the full timeout.
    """
    billed_seconds = f"least(greatest(coalesce(duration_seconds, {timeout_seconds}), 0), {timeout_seconds})"
    worker_hours = f"{workers} * sum({billed_seconds}) / 3600"
    return runs.groupBy(
        *aliased_columns(month_start=f"trunc({utc_date('started_at')}, 'MONTH')"),
        "outcome",
    ).agg(
        *aliased_columns(
            runs="count(1)",
            worker_hours=worker_hours,
            cost_usd=f"{worker_hours} * {usd_per_worker_hour}D",
        )
    )


def weekly_duration_quantiles(runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute the p50, p90 and p99 durations of finished runs per UTC week and outcome.

    Percentiles are approximated with a mergeable sketch, with a relative rank error of at most `1 / accuracy`.
    """
    weekly = (
        runs.filter("ended_at IS NOT NULL")
        .groupBy(
            *aliased_columns(week_start=f"trunc({utc_date('started_at')}, 'WEEK')"),
            "outcome",
        )
        .agg(
            *aliased_columns(
                runs="count(1)",
                marks=f"percentile_approx(duration_seconds, array(0.5, 0.9, 0.99), {accuracy})",
            )
        )
    )
    return weekly.selectExpr(
        "week_start",
        "outcome",
        "runs",
        "marks[0] AS p50",
        "marks[1] AS p90",
        "marks[2] AS p99",
    )
