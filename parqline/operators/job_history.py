"""Reconstruct each job's history from its ordered events.

A job stuck in a retry loop, or polled by a runaway client, can heavily skew a table. All window
operations therefore go through `scan`, which splits hot keys across tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from parqline.functions.sql import aliased_columns
from parqline.functions.times import seconds_between
from parqline.model import COMPLETED, FAILED, IS_OUTCOME, IS_RUNNING, PENDING, RUNNING
from parqline.operators.job_views import IS_JOB_LOOKUP
from parqline.operators.ordered import (
    Step,
    lead_value,
    last_non_null,
    lag_value,
    running_max,
    running_sum,
    scan,
)

UNFINISHED = "UNFINISHED"

# Expected status transitions for a job that runs once. They are not enforced.
VALID_TRANSITIONS = (
    (None, PENDING),
    (PENDING, RUNNING),
    (RUNNING, COMPLETED),
    (RUNNING, FAILED),
)


def scan_job_events(events: DataFrame, steps: Mapping[str, Step]) -> DataFrame:
    """Compute `steps` over each job's deduplicated events, ordered by `seq`."""
    return scan(events, ["job_id"], ["seq"], steps, drop_copies=True)


def scan_lookups_and_events(
    read_requests: DataFrame,
    events: DataFrame,
    attributes: Sequence[str],
    steps: Mapping[str, Step],
) -> DataFrame:
    """Compute `steps` over each job's combined timeline of lookups and events, and return the lookup rows.

    This only needs a sort, whereas a join would produce a row for every lookup-event pair. Rows have
    `moment`, `is_call` and `id` (a request id or a `seq`); events also have `attributes`. Events sort
    before lookups with the same timestamp.
    """
    event_rows = events.selectExpr(
        "job_id", "event_at AS moment", "false AS is_call", "seq AS id", *attributes
    )
    lookups = read_requests.filter(IS_JOB_LOOKUP)
    lookup_rows = lookups.selectExpr(
        "job_id", "requested_at AS moment", "true AS is_call", "request_id AS id"
    )
    timeline = event_rows.unionByName(lookup_rows, allowMissingColumns=True)
    return scan(
        timeline, ["job_id"], ["moment", "is_call", "id"], steps, drop_copies=True
    ).filter("is_call")


def job_runs(events: DataFrame) -> DataFrame:
    """Return one row per RUNNING event. The run ends at the job's next event if that is COMPLETED or FAILED."""
    projected = events.select(
        "job_id", "seq", "event_at", "status", "run_id", "record_count", "error_message"
    )
    outcome_expr = (
        f"struct(CASE WHEN {IS_OUTCOME} THEN struct(status, event_at) END AS write)"
    )
    with_next_event = scan_job_events(
        projected,
        {
            "attempt": running_sum(f"int({IS_RUNNING})"),
            "ending": lead_value(outcome_expr),
            "report": lead_value("struct(record_count, error_message)"),
        },
    )
    return with_next_event.filter(IS_RUNNING).selectExpr(
        "job_id",
        "int(attempt) AS attempt",
        "run_id",
        "event_at AS started_at",
        f"coalesce(ending.write.status, '{UNFINISHED}') AS outcome",
        "ending.write.event_at AS ended_at",
        f"{seconds_between('event_at', 'ending.write.event_at')} AS duration_seconds",
        "CASE WHEN ending.write IS NOT NULL THEN report.record_count END AS record_count",
        "CASE WHEN ending.write IS NOT NULL THEN report.error_message END AS error_message",
    )


def status_periods(events: DataFrame) -> DataFrame:
    """Collapse consecutive events with the same status into SCD Type 2 periods, each valid until the next begins."""
    projected = events.select("job_id", "seq", "event_at", "status")
    with_adjacent = scan_job_events(
        projected,
        {"status_before": lag_value("status"), "next_at": lead_value("event_at")},
    )
    change_count = running_sum("int(status IS DISTINCT FROM status_before)")
    with_period_no = scan(
        with_adjacent, ["job_id"], ["seq"], {"period_no": change_count}, probe=events
    )
    periods = with_period_no.groupBy("job_id", "period_no", "status").agg(
        *aliased_columns(
            valid_from="min_by(event_at, seq)",
            valid_to="max_by(next_at, seq)",
            writes="count(1)",
        )
    )
    return periods.selectExpr(
        "job_id",
        "int(period_no) AS period_no",
        "status",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
        "writes",
    )


def status_transitions(events: DataFrame) -> DataFrame:
    """Count occurrences and distinct jobs per status transition, and flag whether the transition is expected."""
    transitions = scan_job_events(
        events.selectExpr("job_id", "seq", "status AS to_status"),
        {"from_status": lag_value("to_status")},
    )
    per_job = transitions.groupBy("job_id", "from_status", "to_status").count()
    totals = per_job.groupBy("from_status", "to_status").agg(
        *aliased_columns(transitions="sum(count)", jobs="count(1)")
    )
    is_normal = " OR ".join(
        f"(from_status <=> {repr(from_status) if from_status else 'NULL'} AND to_status = '{to_status}')"
        for from_status, to_status in VALID_TRANSITIONS
    )
    return totals.selectExpr("*", f"{is_normal} AS is_normal")


def job_state_at_lookup_time(read_requests: DataFrame, events: DataFrame) -> DataFrame:
    """Return the point-in-time job state for each lookup request.

    Timestamps determine which events are visible to a request. Among those, each attribute takes
    the non-null value with the highest `seq`.
    """
    attributes = ("status", "output_key", "error_message", "record_count")
    latest_value_steps = {
        f"seen_{name}": running_max(f"if({name} IS NULL, NULL, struct(id, {name}))")
        for name in attributes
    }
    return scan_lookups_and_events(
        read_requests, events, attributes, latest_value_steps
    ).selectExpr(
        "id AS request_id",
        "job_id",
        "moment AS requested_at",
        "seen_status IS NOT NULL AS found",
        *(f"seen_{name}.{name} AS {name}" for name in attributes),
    )


def outcome_notifications(events: DataFrame) -> DataFrame:
    """Return one row per COMPLETED or FAILED event, with the job's file name as of that event."""
    with_file_name = scan_job_events(events, {"known_name": last_non_null("file_name")})
    return with_file_name.filter(IS_OUTCOME).selectExpr(
        "job_id",
        "seq",
        "status",
        "event_at",
        "known_name AS file_name",
        "record_count",
        "error_message",
    )
