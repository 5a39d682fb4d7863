"""Health checks for jobs that have timed out, are incorrectly marked RUNNING, or need a retry."""

from datetime import datetime

from pyspark.sql import DataFrame

from parqline.functions.sql import instant, aliased_columns
from parqline.functions.times import add_seconds
from parqline.model import (
    IS_COMPLETED,
    IS_FAILED,
    IS_OUTCOME,
    IS_RUNNING,
    RUN_TIMEOUT_SECONDS,
)
from parqline.operators.job_state import deduplicate_events, build_job_state
from parqline.operators.ordered import running_min, scan
from parqline.operators.skew import lookup_join


def find_timed_out_jobs(
    events: DataFrame, now: datetime | None, timeout_seconds: int = RUN_TIMEOUT_SECONDS
) -> DataFrame:
    """Return `(job_id, running_since)` for RUNNING jobs that still have an unfinished run after the timeout."""
    is_timed_out = f"open_runs > 0 AND {add_seconds('running_since', timeout_seconds)} < {instant(now)}"
    return (
        _get_running_jobs(events).filter(is_timed_out).select("job_id", "running_since")
    )


def find_overwritten_outcomes(events: DataFrame) -> DataFrame:
    """Return `(job_id, outcome, outcome_seq)` for jobs marked RUNNING although every run has finished.

    This race condition occurs when a short run finishes before its RUNNING event is written.
    """
    return (
        _get_running_jobs(events)
        .filter("open_runs <= 0")
        .select("job_id", "outcome", "outcome_seq")
    )


def _get_running_jobs(events: DataFrame) -> DataFrame:
    aggregations = aliased_columns(
        status="max_by(status, seq)",
        running_since="max_by(event_at, seq)",
        open_runs=f"count_if({IS_RUNNING}) - count_if({IS_OUTCOME})",
        outcome=f"max_by(status, seq) FILTER (WHERE {IS_OUTCOME})",
        outcome_seq=f"max(seq) FILTER (WHERE {IS_OUTCOME})",
    )
    return (
        deduplicate_events(events, "event_at", "status")
        .groupBy("job_id")
        .agg(*aggregations)
        .filter(IS_RUNNING)
    )


def compute_run_deadlines(
    events: DataFrame, timeout_seconds: int = RUN_TIMEOUT_SECONDS
) -> DataFrame:
    """Return each RUNNING event with its `deadline` and `reported_at`, the earliest time of any later outcome."""
    with_reverse_seq = events.selectExpr(
        "job_id", "seq", "~seq AS from_last", "event_at", "status", "run_id"
    )
    earliest_outcome = running_min(f"CASE WHEN {IS_OUTCOME} THEN event_at END")
    with_reported_at = scan(
        with_reverse_seq,
        ["job_id"],
        ["from_last"],
        {"reported_at": earliest_outcome},
        drop_copies=True,
    )
    return with_reported_at.filter(IS_RUNNING).selectExpr(
        "job_id",
        "seq",
        "run_id",
        "event_at AS started_at",
        f"{add_seconds('event_at', timeout_seconds)} AS deadline",
        "reported_at",
    )


def retry_queue(
    events: DataFrame, base_delay_seconds: int = 60, max_failures: int = 5
) -> DataFrame:
    """Return FAILED jobs with their next retry time, using exponential backoff.

    The delay doubles with each failure since the last success. A job is not retried once it reaches
    `max_failures` consecutive failures, or if it never had an input.
    """
    aggregations = aliased_columns(
        has_failed=f"max_by({IS_FAILED}, seq)",
        failed_at="max_by(event_at, seq)",
        completed_seq=f"max(seq) FILTER (WHERE {IS_COMPLETED})",
        has_input="bool_or(input_key IS NOT NULL)",
    )
    failed_jobs = events.groupBy("job_id").agg(*aggregations).filter("has_failed")
    failures = events.filter(IS_FAILED)
    failure_counts = (
        lookup_join(
            deduplicate_events(failures), failed_jobs, ["job_id"], probe=failures
        )
        .filter("completed_seq IS NULL OR seq > completed_seq")
        .groupBy("job_id", "failed_at", "has_input")
        .agg(*aliased_columns(failures="count(1)"))
        .selectExpr(
            "job_id",
            "failed_at",
            "failures",
            f"failures >= {max_failures} OR NOT has_input AS give_up",
        )
    )
    delay = f"shiftleft({base_delay_seconds}L, int(failures) - 1)"
    return failure_counts.selectExpr(
        "*",
        f"CASE WHEN NOT give_up THEN {add_seconds('failed_at', delay)} END AS retry_at",
    )


def failure_reasons(events: DataFrame) -> DataFrame:
    """Count failures, affected jobs and recovered jobs by error message prefix, with ids and numbers masked."""
    prefix_expr = r"substring_index(substring_index(error_message, ':', 1), '\n', 1)"
    masked_expr = (
        f"trim(regexp_replace(replace({prefix_expr}, job_id, '<id>'), '[0-9]+', '#'))"
    )
    failures = deduplicate_events(
        events.filter(IS_FAILED),
        "event_at",
        f"coalesce(nullif({masked_expr}, ''), '(none)') AS reason",
    )
    per_job = failures.groupBy("job_id", "reason").agg(
        *aliased_columns(
            failures="count(1)", first_at="min(event_at)", last_at="max(event_at)"
        )
    )
    with_status = lookup_join(
        per_job,
        build_job_state(events, ["status"]),
        ["job_id"],
        probe=events.filter(IS_FAILED),
    )
    return with_status.groupBy("reason").agg(
        *aliased_columns(
            failures="sum(failures)",
            jobs="count(1)",
            recovered_jobs=f"count_if({IS_COMPLETED})",
            first_at="min(first_at)",
            last_at="max(last_at)",
        )
    )
