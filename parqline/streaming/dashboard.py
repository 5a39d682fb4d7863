"""Dashboard tables, updated incrementally from the job event stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from parqline.functions.sql import exact_sum, aliased_columns
from parqline.model import JOB_ATTRIBUTES
from parqline.operators.job_metrics import hourly_activity
from parqline.operators.job_state import build_job_state
from parqline.scratch import materialize
from parqline.streaming.base import StreamJob, for_each_batch, create_table_sink


class LiveJobs(StreamJob):
    """Maintain the current state of every job. Each micro-batch upserts only the affected jobs."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        attributes_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in JOB_ATTRIBUTES.items()
        )
        self._jobs = self._table(
            "jobs", f"job_id string, {attributes_ddl}", keys=["job_id"]
        )

    def read(self) -> DataFrame:
        return self._jobs.read()

    def _writer(self, events: DataFrame) -> DataStreamWriter:
        return create_table_sink(build_job_state(events), self._jobs, "update")


class StatusTotals(StreamJob):
    """Maintain job, byte and record totals per status. Updates subtract a job's old values and add its new ones."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        job_schema = (
            "job_id string, status string, file_size bigint, record_count bigint"
        )
        self._counted = self._table(
            "counted", job_schema, keys=["job_id"], bucket_by="job_id"
        )
        self._totals = self._table(
            "totals",
            "status string, jobs bigint, total_bytes decimal(38,0), total_records decimal(38,0)",
            ["status"],
        )

    def read(self) -> DataFrame:
        return self._totals.read().filter("jobs > 0")

    def _writer(self, events: DataFrame) -> DataStreamWriter:
        return for_each_batch(
            build_job_state(events, ["status", "file_size", "record_count"]),
            self._apply,
            "update",
        )

    def _apply(self, batch_id: int, jobs: DataFrame) -> None:
        updated_jobs = materialize(jobs, "changed")
        previous_state = self._counted.read(among=updated_jobs.select("job_id"))
        contributions = (
            self._totals.read()
            .union(_get_signed_contributions(updated_jobs, "+"))
            .union(_get_signed_contributions(previous_state, "-"))
        )
        totals = contributions.groupBy("status").agg(
            *aliased_columns(
                jobs="sum(jobs)",
                total_bytes=exact_sum("total_bytes"),
                total_records=exact_sum("total_records"),
            )
        )
        # Commit the totals first, so they are not recomputed if the query stops between the two commits.
        self._totals.commit(batch_id, totals)
        self._counted.commit(batch_id, updated_jobs)


class HourlyActivity(StreamJob):
    """Maintain event and record counts per hour and status. Late events update their event-time window."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = "hour_start timestamp, status string, writes bigint, total_records decimal(38,0)"
        self._hours = self._table("hours", schema, keys=["hour_start", "status"])

    def read(self) -> DataFrame:
        return self._hours.read()

    def _writer(self, events: DataFrame) -> DataStreamWriter:
        return create_table_sink(hourly_activity(events), self._hours, "update")


def _get_signed_contributions(jobs: DataFrame, sign: str) -> DataFrame:
    amount_exprs = (
        f"{sign}CAST({name} AS DECIMAL(38,0))" for name in ("file_size", "record_count")
    )
    return jobs.selectExpr("status", f"{sign}1L", *amount_exprs)
