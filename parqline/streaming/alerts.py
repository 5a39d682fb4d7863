"""Streaming outcome notifications and run timeout alerts.

The result for an event depends on the job's other events, which may arrive later. Each streaming job
stores the log columns it needs, recomputes results for the jobs affected by a micro-batch, reading
only their buckets, and upserts only the changed rows. History is stored in a table rather than
per-key state, so a skewed job with many events can still be split across tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from parqline.functions.sql import aliased_columns
from parqline.model import IS_OUTCOME, IS_RUNNING, RUN_TIMEOUT_SECONDS
from parqline.operators.job_health import compute_run_deadlines
from parqline.operators.job_history import outcome_notifications
from parqline.operators.skew import materialize_if_large
from parqline.streaming.base import StreamJob, for_each_batch

_EVENT_SCHEMA = "job_id string, seq bigint, status string, event_at timestamp"
_NOTIFICATION_SCHEMA = (
    f"{_EVENT_SCHEMA}, file_name string, record_count bigint, error_message string"
)
_RUN_EVENT_SCHEMA = f"{_EVENT_SCHEMA}, run_id string"
_ALERT_SCHEMA = (
    "job_id string, seq bigint, run_id string, started_at timestamp, deadline timestamp, "
    "reported_at timestamp, standing boolean"
)


class Notifications(StreamJob):
    """Maintain an outbox with one row per completion or failure. A late-arriving file name updates its row."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._history = self._table("history", _NOTIFICATION_SCHEMA, bucket_by="job_id")
        self.outbox = self._table(
            "outbox", _NOTIFICATION_SCHEMA, keys=["job_id", "seq"], bucket_by="job_id"
        )

    def read(self) -> DataFrame:
        return self.outbox.read()

    def _writer(self, events: DataFrame) -> DataStreamWriter:
        relevant_events = events.filter(
            f"{IS_OUTCOME} OR file_name IS NOT NULL"
        ).select(*self._history.columns)
        return for_each_batch(relevant_events, self._apply)

    def _apply(self, batch_id: int, events: DataFrame) -> None:
        self._history.commit(batch_id, events)
        affected_ids = materialize_if_large(
            self._history.written_by(batch_id).select("job_id").distinct(), "touched"
        )
        notifications = outcome_notifications(self._history.read(among=affected_ids))
        sent = self.outbox.read(among=affected_ids).selectExpr(
            "job_id", "seq", "true AS sent", "file_name AS sent_name"
        )
        joined = notifications.join(sent, ["job_id", "seq"], "left")
        self.outbox.commit(
            batch_id,
            joined.filter("sent IS NULL OR file_name IS DISTINCT FROM sent_name"),
        )


class TimeoutAlerts(StreamJob):
    """Raise one alert per run with no outcome by its deadline. Retract it if an on-time outcome arrives late.

    The clock is the maximum `event_at` of the whole stream, so events from other jobs can time out
    an inactive job. To support this, runs that have not reached their deadline are tracked in a small separate table.
    """

    def __init__(
        self, spark: SparkSession, root: str, timeout_seconds: int = RUN_TIMEOUT_SECONDS
    ):
        super().__init__(spark, root)
        self._timeout_seconds = timeout_seconds
        self._history = self._table("history", _RUN_EVENT_SCHEMA, bucket_by="job_id")
        self._not_yet_due = self._table(
            "not-yet-due", "job_id string, event_at timestamp"
        )
        self._alerts = self._table(
            "alerts", _ALERT_SCHEMA, keys=["job_id", "seq"], bucket_by="job_id"
        )

    def read(self) -> DataFrame:
        return self._alerts.read().filter("standing").drop("standing")

    def _writer(self, events: DataFrame) -> DataStreamWriter:
        return for_each_batch(events.select(*self._history.columns), self._apply)

    def _apply(self, batch_id: int, events: DataFrame) -> None:
        self._history.commit(batch_id, events)
        new_events = self._history.written_by(batch_id)
        latest_micros = (
            new_events.agg(*aliased_columns(micros="unix_micros(max(event_at))"))
            .first()
            .micros
        )
        if latest_micros is None:
            return
        clock_micros = max(
            self._alerts.notes.get("clock_micros", latest_micros), latest_micros
        )

        tracked_runs = self._not_yet_due.read()
        is_due = f"event_at < timestamp_micros({clock_micros - self._timeout_seconds * 1_000_000})"
        job_ids = new_events.select("job_id").union(
            tracked_runs.filter(is_due).select("job_id")
        )
        affected_ids = materialize_if_large(job_ids.distinct(), "touched")
        is_overdue = f"deadline < timestamp_micros({clock_micros}) AND (reported_at IS NULL OR reported_at > deadline)"
        history = self._history.read(among=affected_ids).filter(
            f"{IS_RUNNING} OR {IS_OUTCOME}"
        )
        runs = compute_run_deadlines(history, self._timeout_seconds).selectExpr(
            "*", f"{is_overdue} AS standing"
        )
        active_alerts = self._alerts.read(among=affected_ids).filter("standing")
        previous_state = active_alerts.selectExpr(
            "job_id", "seq", "true AS stood", "reported_at AS stored_report"
        )
        alert_updates = runs.join(previous_state, ["job_id", "seq"], "left").filter(
            "if(stood, NOT standing OR reported_at IS DISTINCT FROM stored_report, standing)"
        )
        self._alerts.commit(
            batch_id, alert_updates, notes={"clock_micros": clock_micros}
        )
        # Commit this last, so newly due runs are still tracked if the query stops between the two commits.
        started_runs = tracked_runs.union(
            new_events.filter(IS_RUNNING).select(*tracked_runs.columns)
        )
        self._not_yet_due.commit(
            batch_id, started_runs.filter(f"NOT {is_due}").distinct(), replace=True
        )
