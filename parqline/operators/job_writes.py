"""Build job lifecycle events. Each is a partial update that leaves other attributes unchanged."""

from datetime import datetime

from pyspark.sql import DataFrame

from parqline.functions.keys import is_parquet_name, upload_key
from parqline.functions.sql import instant, last_non_null, aliased_columns
from parqline.model import COMPLETED, EVENT_COLUMNS, FAILED, PENDING, RUNNING

# Attributes set by outcome events. Empty strings become null so they do not overwrite the previous value.
_OUTPUT_EXPRS = ("nullif(output_key, '') AS output_key", "record_count")
_ERROR_EXPR = "nullif(error_message, '') AS error_message"


def to_event_schema(updates: DataFrame) -> DataFrame:
    """Cast partial updates to the full event log schema, filling missing columns with null."""
    input_columns = set(updates.columns)
    return updates.selectExpr(
        *(
            f"CAST({name if name in input_columns else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in EVENT_COLUMNS.items()
        )
    )


def validate_upload_requests(requests: DataFrame) -> DataFrame:
    """Add a `rejection` column with the reason an upload request is invalid, or null if it is valid."""
    rejection_expr = f"""CASE
        WHEN NOT {is_parquet_name("file_name")} THEN 'not_parquet'
        WHEN file_size IS NULL THEN 'no_size' END"""
    return requests.selectExpr("*", f"{rejection_expr} AS rejection")


def create_pending_jobs(
    validated_requests: DataFrame, input_key: str = upload_key("job_id", "file_name")
) -> DataFrame:
    """Create a PENDING job for each accepted request, adding `job_id`, `status`, `created_at` and `input_key`.

    The ids are non-deterministic, so the result must be materialized before use. `input_key` is a SQL
    expression for the file's location and defaults to the upload key given to the client.
    """
    with_id = validated_requests.selectExpr(
        "*", "CASE WHEN rejection IS NULL THEN uuid() END AS job_id"
    )
    job_exprs = {
        "status": f"'{PENDING}'",
        "created_at": "requested_at",
        "input_key": input_key,
    }
    return with_id.selectExpr(
        "*",
        *(
            f"CASE WHEN rejection IS NULL THEN {value} END AS {name}"
            for name, value in job_exprs.items()
        ),
    )


def registration_events(pending_jobs: DataFrame) -> DataFrame:
    """Build the initial event for each job created by `create_pending_jobs`."""
    return to_event_schema(
        pending_jobs.filter("job_id IS NOT NULL").selectExpr(
            "*", "1 AS seq", "created_at AS event_at"
        )
    )


def build_start_writes(requests: DataFrame) -> DataFrame:
    """Build one RUNNING event per job from its start requests, with the request count in `starts`.

    Requests without a job id are dropped. A job with multiple requests gets the latest timestamp
    and the latest non-null run id.
    """
    per_job = (
        requests.filter("job_id IS NOT NULL")
        .distinct()
        .groupBy("job_id")
        .agg(
            *aliased_columns(
                updated_at="max(requested_at)",
                run_id=last_non_null("run_id", "struct(requested_at, request_id)"),
                starts="count(1)",
            )
        )
    )
    return per_job.selectExpr("*", f"'{RUNNING}' AS status", "updated_at AS event_at")


def mark_running(runs: DataFrame, now: datetime | None = None) -> DataFrame:
    """Build RUNNING events from `(job_id, run_id)` rows."""
    return mark(runs, f"'{RUNNING}'", now, "run_id")


def mark_completed(results: DataFrame, now: datetime | None = None) -> DataFrame:
    """Build COMPLETED events from `(job_id, output_key, record_count)` rows.

    An empty key becomes null; a count of 0 is kept.
    """
    return mark(results, f"'{COMPLETED}'", now, *_OUTPUT_EXPRS)


def mark_failed(failures: DataFrame, now: datetime | None = None) -> DataFrame:
    """Build FAILED events from `(job_id, error_message)` rows. An empty message becomes null."""
    return mark(failures, f"'{FAILED}'", now, _ERROR_EXPR)


def mark_outcomes(outcomes: DataFrame, now: datetime | None = None) -> DataFrame:
    """Build outcome events from rows with a `status` and the input columns of `mark_completed` and `mark_failed`."""
    return mark(outcomes, "status", now, *_OUTPUT_EXPRS, _ERROR_EXPR)


def mark(
    jobs: DataFrame, status_expr: str, now: datetime | None, *attributes: str
) -> DataFrame:
    """Build events that set the status to `status_expr`, plus `updated_at` and `attributes`. Keep `seq` if present."""
    now_expr = instant(now)
    seq_columns = ["seq"] if "seq" in jobs.columns else []
    return jobs.selectExpr(
        "job_id",
        f"{now_expr} AS event_at",
        f"{status_expr} AS status",
        f"{now_expr} AS updated_at",
        *attributes,
        *seq_columns,
    )
