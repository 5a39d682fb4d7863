"""Job log maintenance. Rerunning any of these operations makes no further changes."""

from datetime import datetime

from pyspark.sql import DataFrame

from parqline.model import RUN_TIMEOUT_SECONDS
from parqline.operators.job_health import find_overwritten_outcomes, find_timed_out_jobs
from parqline.operators.job_state import compact_log
from parqline.operators.job_writes import mark, mark_failed
from parqline.scratch import materialize
from parqline.sources.folders import exists, qualify_path
from parqline.sources.job_log import JobLog


def sweep_timeouts(
    log: JobLog, now: datetime | None = None, timeout_seconds: int = RUN_TIMEOUT_SECONDS
) -> DataFrame:
    """Mark timed-out jobs as FAILED. Returns the updated records, with `running_since`."""
    timed_out = materialize(
        find_timed_out_jobs(log.events(), now, timeout_seconds), "overdue"
    )
    message = f"Timed out after {timeout_seconds / 60:g} minutes"
    log.record(
        mark_failed(
            timed_out.selectExpr("job_id", f"'{message}' AS error_message"), now
        )
    )
    return log.jobs(among=timed_out).join(timed_out, "job_id")


def repair_statuses(log: JobLog, now: datetime | None = None) -> DataFrame:
    """Restore terminal statuses overwritten by a late RUNNING event. Returns the updated jobs, with `outcome_seq`."""
    overwritten = materialize(find_overwritten_outcomes(log.events()), "hidden")
    log.record(mark(overwritten, "outcome", now))
    return log.jobs(among=overwritten).join(overwritten.drop("outcome"), "job_id")


def write_compacted_log(events: DataFrame, new_path: str) -> JobLog:
    """Write a compacted log that replays to the same job state, leaving the original unchanged.

    Files are sorted by job, so a single-job lookup can skip most of each file.
    """
    if exists(events.sparkSession, qualify_path(events.sparkSession, new_path)):
        raise FileExistsError(
            f"A compacted log needs a new folder, but {new_path} exists"
        )
    return JobLog.from_events(
        compact_log(events).sortWithinPartitions("job_id", "seq"), new_path
    )
