"""Streaming upload ingestion: register uploads, detect file arrivals, handle start requests and convert records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from parqline.functions.sql import aliased_columns
from parqline.functions.times import seconds_between
from parqline.model import IS_PENDING, UPLOAD_URL_TTL_SECONDS
from parqline.operators.job_writes import (
    create_pending_jobs,
    registration_events,
    validate_upload_requests,
)
from parqline.operators.stores import IS_READABLE
from parqline.plans.conversion import OUTCOME_SCHEMA, convert_jobs
from parqline.plans.upload_parts import RECORDS_PER_PART, add_sized_parts
from parqline.scratch import materialize
from parqline.sources.job_log import JobLog
from parqline.streaming.base import StreamJob, for_each_batch, create_table_sink

_REGISTRATION_SCHEMA = (
    "request_id bigint, job_id string, file_name string, file_size bigint, status string, "
    "created_at timestamp, input_key string"
)
_REJECTED_REQUEST_SCHEMA = "request_id bigint, requested_at timestamp, file_name string, file_size bigint, rejection string"
_READY_JOB_SCHEMA = "job_id string, seq bigint, input_key string, registered_at timestamp, arrived_at timestamp, size_bytes bigint"


class Registrations(StreamJob):
    """Deduplicate upload requests, create one PENDING job per valid request, and quarantine the rest.

    If `log` is given, new jobs are also appended to it. They are read from the committed batch, so a
    replayed batch appends only exact duplicates, which log readers deduplicate.
    """

    def __init__(self, spark: SparkSession, root: str, log: JobLog | None = None):
        super().__init__(spark, root)
        self._log = log
        self._jobs = self._table("jobs", _REGISTRATION_SCHEMA)
        self._quarantine = self._table("quarantine", _REJECTED_REQUEST_SCHEMA)

    def read(self) -> DataFrame:
        return self._jobs.read()

    def read_quarantine(self) -> DataFrame:
        return self._quarantine.read()

    def _writer(self, requests: DataFrame) -> DataStreamWriter:
        return for_each_batch(
            validate_upload_requests(requests.dropDuplicates(["request_id"])),
            self._apply,
        )

    def _apply(self, batch_id: int, validated_requests: DataFrame) -> None:
        requests = materialize(validated_requests, "calls")
        self._quarantine.commit(batch_id, requests.filter("rejection IS NOT NULL"))
        self._jobs.commit(
            batch_id, create_pending_jobs(requests.filter("rejection IS NULL"))
        )
        if self._log:
            self._log.append(registration_events(self._jobs.written_by(batch_id)))


class StartQueue(StreamJob):
    """Enqueue each registration exactly once if its file is readable and arrived within the upload URL's TTL.

    Either side of the stream-stream join may arrive first and is buffered in state. Registrations are salted
    across `num_salts` state keys per input key to limit skew when many reference the same file.
    """

    def __init__(self, spark: SparkSession, root: str, num_salts: int = 8):
        super().__init__(spark, root)
        self._spread = num_salts
        self._queue = self._table("queue", _READY_JOB_SCHEMA)

    def read(self) -> DataFrame:
        return self._queue.read()

    def _writer(self, events: DataFrame, input_objects: DataFrame) -> DataStreamWriter:
        registrations = (
            events.filter(f"{IS_PENDING} AND input_key IS NOT NULL")
            .selectExpr(
                "job_id",
                "seq",
                "input_key",
                "event_at AS registered_at",
                f"pmod(hash(job_id, seq), {self._spread}) AS salt",
            )
            .dropDuplicates(["job_id", "seq"])
        )
        arrivals = input_objects.filter(IS_READABLE).selectExpr(
            "input_key",
            "modified_at AS arrived_at",
            "size_bytes",
            f"explode(sequence(0, {self._spread - 1})) AS salt",
        )
        within_ttl = f"abs({seconds_between('registered_at', 'arrived_at')}) <= {UPLOAD_URL_TTL_SECONDS}"
        return create_table_sink(
            registrations.join(arrivals, ["input_key", "salt"]).filter(within_ttl),
            self._queue,
        )


class ConversionService(StreamJob):
    """Process start requests as they arrive, running one batch of conversions per micro-batch.

    Duplicate requests are ignored, but a new request for the same job reruns it. The
    result is the outcome of each job's latest run.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        input_root: str,
        output_root: str,
        log: JobLog,
    ):
        super().__init__(spark, root)
        self._convert = partial(
            convert_jobs, input_root=input_root, output_root=output_root, log=log
        )
        self._outcomes = self._table("outcomes", OUTCOME_SCHEMA, keys=["job_id"])

    def read(self) -> DataFrame:
        return self._outcomes.read()

    def _writer(self, requests: DataFrame) -> DataStreamWriter:
        return for_each_batch(requests.dropDuplicates(["request_id"]), self._apply)

    def _apply(self, batch_id: int, new_requests: DataFrame) -> None:
        requests = materialize(new_requests, "calls")
        if batch_id > self._outcomes.last_batch:
            self._outcomes.commit(batch_id, self._convert(requests))


class ContinuousConversion(StreamJob):
    """Append incoming records to their upload's directory under `output_root` and keep a running count per upload.

    Part file names include the batch ID, so a replayed batch overwrites the same files.
    """

    def __init__(
        self, spark: SparkSession, root: str, records_per_part: int = RECORDS_PER_PART
    ):
        super().__init__(spark, root)
        self.output_root = f"{self.root}/output"
        self._records_per_part = records_per_part
        self._counts = self._table(
            "counts",
            "input_key string, record_count bigint",
            keys=["input_key"],
            bucket_by="input_key",
        )

    def read(self) -> DataFrame:
        return self._counts.read()

    def _writer(self, records: DataFrame) -> DataStreamWriter:
        return for_each_batch(records, self._apply)

    def _apply(self, batch_id: int, records: DataFrame) -> None:
        parts = add_sized_parts(
            records,
            self.output_root,
            self._records_per_part,
            prefix=f"batch-{batch_id:012d}-part",
        )
        previous_counts = self._counts.read(among=parts.select("input_key").distinct())
        counts = previous_counts.union(parts.select("input_key", "line_count"))
        self._counts.commit(
            batch_id,
            counts.groupBy("input_key").agg(
                *aliased_columns(record_count="sum(record_count)")
            ),
        )
