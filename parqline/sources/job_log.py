"""The job store: an append-only Parquet event log of partial updates."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from parqline.functions.sql import last_non_null, aliased_columns
from parqline.operators.job_state import build_job_state
from parqline.operators.job_writes import to_event_schema
from parqline.operators.skew import lookup_join
from parqline.sources.folders import exists, make_folder, qualify_path, rename
from parqline.sources.parquet import literal_path
from parqline.sources.publish import REPLACED_FOLDER, new_run_id, staging_folder
from parqline.sources.tables import SCHEMAS


class JobLog:
    """A folder of events that aggregate into the job table. It can also be read as a stream.

    The log is append-only except for `rewrite`, so a DataFrame read from it is a point-in-time snapshot.
    Plain Parquet has no locking: concurrent writers must not update the same job.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = qualify_path(spark, path)
        self._outgoing = f"{self.path}.outgoing"

    @classmethod
    def from_events(cls, events: DataFrame, path: str) -> "JobLog":
        """Create a log at `path` and append `events` to it."""
        log = cls(events.sparkSession, path)
        log.append(events)
        return log

    def events(self, among: DataFrame | None = None) -> DataFrame:
        """Return the events of all jobs, or only of those whose `job_id` is in `among`."""
        paths = (
            [literal_path(folder)]
            if exists(self.spark, folder := self._live_folder())
            else []
        )
        events = self.spark.read.schema(SCHEMAS["job_events"]).parquet(*paths)
        if among is None:
            return events
        return lookup_join(
            events,
            among.select("job_id").distinct(),
            ["job_id"],
            "left_semi",
            spread_by="seq",
        )

    def jobs(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current state of all jobs, or only of those whose `job_id` is in `among`."""
        return build_job_state(self.events(among))

    def with_next_seq(self, df: DataFrame, *attributes: str) -> DataFrame:
        """Add each job's next `seq` to `df`, which has one row per job, in a single scan of the log.

        The same scan adds the current value of each of `attributes` as `stored_<name>`.
        """
        latest_value_exprs = {
            f"stored_{name}": last_non_null(name) for name in attributes
        }
        stored_state = (
            self.events(among=df)
            .groupBy("job_id")
            .agg(*aliased_columns(seq="max(seq) + 1", **latest_value_exprs))
        )
        return df.join(stored_state, "job_id", "left").fillna(1, ["seq"])

    def append(self, events: DataFrame) -> None:
        """Append events that already have a `seq`."""
        to_event_schema(events).write.mode("append").parquet(self._live_folder())

    def record(self, updates: DataFrame) -> None:
        """Append `updates`, at most one per job, each sequenced after that job's existing events."""
        self.append(self.with_next_seq(updates))

    def rewrite(self, events: DataFrame) -> None:
        """Replace the log with `events`, a subset of its current events. Requires exclusive access.

        The old folder stays live until the new one is in place, so an interruption at any point leaves
        one complete version. The old folder is then archived under `_replaced` next to the log.
        """
        with staging_folder(self.spark, posixpath.dirname(self.path)) as staging:
            to_event_schema(events).write.parquet(f"{staging}/new")
            if exists(self.spark, self.path):
                self._shelve_outgoing()
                rename(self.spark, self.path, self._outgoing)
            rename(self.spark, f"{staging}/new", self.path)
        self._shelve_outgoing()

    def _live_folder(self) -> str:
        """Return the log's path, or the outgoing folder if a `rewrite` was interrupted mid-swap."""
        rewrite_interrupted = not exists(self.spark, self.path) and exists(
            self.spark, self._outgoing
        )
        return self._outgoing if rewrite_interrupted else self.path

    def _shelve_outgoing(self) -> None:
        if exists(self.spark, self._outgoing):
            parent, name = posixpath.split(self.path)
            archive_folder = make_folder(
                self.spark, f"{parent}/{REPLACED_FOLDER}/{new_run_id()}"
            )
            rename(self.spark, self._outgoing, f"{archive_folder}/{name}")
