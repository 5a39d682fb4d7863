"""Job store updates. Queries that modify the log operate on a copy in `destination` or a scratch directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from parqline.functions.keys import output_key
from parqline.model import JOB_ATTRIBUTES
from parqline.operators import job_writes
from parqline.plans import intake, maintenance
from parqline.plans.job_table import JobTable
from parqline.plans.loading import import_job_items
from parqline.plans.retention import Retention
from parqline.queries.jobs import (
    JOB_INPUT_RESOLVE_SQL,
    JOB_STATE_SQL,
    SNAPSHOT_TIME,
    SNAPSHOT_TIME_SQL,
    job_input_resolve,
)
from parqline.queries.uploads import RECORD_COUNT_SQL, record_count
from parqline.scratch import destination_or_scratch, materialize, scratch_path
from parqline.sources.job_log import JobLog
from parqline.sources.tables import load_table
from parqline.sources.tasks import repartition_small_scan
from parqline.streaming.backfill import write_backfill_batches

RETENTION_CUTOFF = datetime(2025, 3, 30, tzinfo=UTC)

NEXT_SEQ_SQL = "(SELECT coalesce(max(seq), 0) + 1 FROM job_events WHERE job_events.job_id = marked.job_id)"


def _copy_job_log(
    spark: SparkSession, data_dir: str, destination: str | None
) -> JobLog:
    return JobLog.from_events(
        load_table(spark, data_dir, "job_events"),
        destination_or_scratch(spark, destination, "log"),
    )


def _append_and_read_back(events: DataFrame, log: JobLog) -> DataFrame:
    """Append one event per job to the log and read the appended events back."""
    sequenced = materialize(log.with_next_seq(events), "writes")
    log.append(sequenced)
    return (
        log.events()
        .join(sequenced, ["job_id", "seq"], "left_semi")
        .select(*sequenced.columns)
    )


def job_register(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Validate upload requests and register the accepted ones as new PENDING jobs."""
    log = JobLog(spark, destination_or_scratch(spark, destination, "log"))
    return intake.register_uploads(load_table(spark, data_dir, "upload_requests"), log)


def job_start(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Apply start requests to the job store and return the updated state of the started jobs."""
    requests = load_table(spark, data_dir, "start_requests")
    started = intake.start_jobs(requests, _copy_job_log(spark, data_dir, destination))
    preserved_columns = ("file_name", "output_key", "error_message", "record_count")
    return started.select(
        "job_id",
        "status",
        "previous_status",
        "updated_at",
        "run_id",
        "starts",
        *preserved_columns,
    )


MERGED_START_REQUESTS_SQL = """
SELECT job_id, count(*) AS starts, max(requested_at) AS updated_at,
       last(run_id ORDER BY requested_at, request_id) FILTER (run_id IS NOT NULL) AS run_id
FROM (SELECT DISTINCT * FROM start_requests WHERE job_id IS NOT NULL) GROUP BY job_id
"""

JOB_START_SQL = f"""
SELECT job_id, 'RUNNING' AS status, jobs.status AS previous_status, calls.updated_at,
       coalesce(calls.run_id, jobs.run_id) AS run_id, starts, file_name, output_key, error_message, record_count
FROM ({MERGED_START_REQUESTS_SQL}) calls LEFT JOIN ({JOB_STATE_SQL}) jobs USING (job_id)
"""


def job_mark_running(
    spark: SparkSession,
    data_dir: str,
    now: datetime = SNAPSHOT_TIME,
    destination: str | None = None,
) -> DataFrame:
    """Append a RUNNING event for each job with a start request."""
    runs = job_writes.build_start_writes(load_table(spark, data_dir, "start_requests"))
    return _append_and_read_back(
        job_writes.mark_running(runs, now), _copy_job_log(spark, data_dir, destination)
    )


JOB_MARK_RUNNING_SQL = f"""
SELECT job_id, {SNAPSHOT_TIME_SQL} AS event_at, 'RUNNING' AS status, {SNAPSHOT_TIME_SQL} AS updated_at, run_id,
       {NEXT_SEQ_SQL} AS seq
FROM ({MERGED_START_REQUESTS_SQL}) marked
"""


def job_mark_completed(
    spark: SparkSession,
    data_dir: str,
    now: datetime = SNAPSHOT_TIME,
    destination: str | None = None,
) -> DataFrame:
    """Append a COMPLETED event (output key, record count) for each job with a start request and a readable upload."""
    job_counts = job_input_resolve(spark, data_dir).join(
        record_count(spark, data_dir), "input_key"
    )
    results = job_counts.selectExpr("*", f"{output_key('job_id')} AS output_key")
    return _append_and_read_back(
        job_writes.mark_completed(results, now),
        _copy_job_log(spark, data_dir, destination),
    )


JOB_MARK_COMPLETED_SQL = f"""
SELECT job_id, {SNAPSHOT_TIME_SQL} AS event_at, 'COMPLETED' AS status, {SNAPSHOT_TIME_SQL} AS updated_at,
       'output/' || job_id || '/output.json' AS output_key, record_count, {NEXT_SEQ_SQL} AS seq
FROM ({JOB_INPUT_RESOLVE_SQL}) marked JOIN ({RECORD_COUNT_SQL}) USING (input_key)
"""


def job_mark_failed(
    spark: SparkSession,
    data_dir: str,
    now: datetime = SNAPSHOT_TIME,
    destination: str | None = None,
) -> DataFrame:
    """Append a FAILED event, including the error message, for each unregistered job with a start request."""
    unresolved = job_input_resolve(spark, data_dir).filter("error IS NOT NULL")
    failures = unresolved.withColumnRenamed("error", "error_message")
    return _append_and_read_back(
        job_writes.mark_failed(failures, now),
        _copy_job_log(spark, data_dir, destination),
    )


JOB_MARK_FAILED_SQL = f"""
SELECT job_id, {SNAPSHOT_TIME_SQL} AS event_at, 'FAILED' AS status, {SNAPSHOT_TIME_SQL} AS updated_at,
       error AS error_message, {NEXT_SEQ_SQL} AS seq
FROM ({JOB_INPUT_RESOLVE_SQL}) marked WHERE error IS NOT NULL
"""


def job_items_import(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Load a job store export into a typed table and return its rows along with the quarantined items."""
    items = repartition_small_scan(load_table(spark, data_dir, "job_items"))
    loaded = import_job_items(
        items, destination_or_scratch(spark, destination, "import")
    )
    malformed = loaded.quarantine.selectExpr("job_id", "true AS malformed")
    return loaded.table.selectExpr("*", "false AS malformed").unionByName(
        malformed, allowMissingColumns=True
    )


JOB_ITEMS_IMPORT_SQL = r"""
WITH items AS (
    SELECT job_id, CASE WHEN json_valid(item) THEN CASE json_type(item) WHEN 'OBJECT' THEN item::JSON END END AS item
    FROM job_items
), members AS (
    SELECT job_id, item IS NULL AS malformed,
           [CASE json_type(value) WHEN 'VARCHAR' THEN value ->> '$' END
            FOR value IN json_extract(item, ['$.fileName.S', '$.status.S', '$.inputS3Key.S', '$.glueJobRunId.S',
                                             '$.outputS3Key.S', '$.errorMessage.S', '$.createdAt.S', '$.updatedAt.S',
                                             '$.fileSize.N', '$.recordCount.N'])] AS texts
    FROM items
), typed AS (
    SELECT *,
           [CASE WHEN regexp_full_match(value, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z?')
                 THEN timezone('UTC', try_cast(rtrim(value, 'Z') AS TIMESTAMP)) END FOR value IN texts[7:8]] AS times,
           [CASE WHEN regexp_full_match(value, '-?\d+') THEN try_cast(value AS BIGINT) END
            FOR value IN texts[9:10]] AS numbers
    FROM members
)
SELECT job_id, texts[1] AS file_name, texts[2] AS status, times[1] AS created_at, times[2] AS updated_at,
       texts[3] AS input_key, numbers[1] AS file_size, texts[4] AS run_id, texts[5] AS output_key,
       texts[6] AS error_message, numbers[2] AS record_count, malformed
FROM typed
"""


def job_table_upsert(
    spark: SparkSession, data_dir: str, batches: int = 3, destination: str | None = None
) -> DataFrame:
    """Initialize a persisted job table from the export, then upsert the full log into it in batches."""
    loaded = import_job_items(
        repartition_small_scan(load_table(spark, data_dir, "job_items")),
        scratch_path(spark, "import"),
    )
    table = JobTable(spark, destination_or_scratch(spark, destination, "job-table"))
    table.import_jobs(loaded.table)
    for batch_folder in write_backfill_batches(
        load_table(spark, data_dir, "job_events"), batches
    ):
        table.merge(JobLog(spark, batch_folder).events())
    return table.read()


JOB_TABLE_UPSERT_SQL = f"""
SELECT coalesce(logged.job_id, imported.job_id) AS job_id,
       {", ".join(f"coalesce(logged.{name}, imported.{name}) AS {name}" for name in JOB_ATTRIBUTES)},
       CASE WHEN imported.job_id IS NULL THEN 'inserted' WHEN logged.job_id IS NULL THEN 'kept' ELSE 'updated' END
           AS origin
FROM ({JOB_STATE_SQL}) logged
FULL JOIN (SELECT * FROM ({JOB_ITEMS_IMPORT_SQL}) WHERE NOT malformed) imported ON logged.job_id = imported.job_id
"""


def job_log_compact(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write and return a compacted log without duplicate or fully superseded events."""
    events = load_table(spark, data_dir, "job_events")
    return maintenance.write_compacted_log(
        events, destination_or_scratch(spark, destination, "log")
    ).events()


JOB_LOG_COMPACT_SQL = f"""
SELECT * FROM (SELECT DISTINCT * FROM job_events) WINDOW job AS (PARTITION BY job_id)
QUALIFY {" OR ".join(f"seq = max(seq) FILTER ({name} IS NOT NULL) OVER job" for name in JOB_ATTRIBUTES)}
"""

RUNNING_JOBS_SQL = """
SELECT job_id, arg_max(event_at, seq) AS running_since,
       count(*) FILTER (status = 'RUNNING') AS starts,
       count(*) FILTER (status IN ('COMPLETED', 'FAILED')) AS outcomes,
       arg_max(status, seq) FILTER (status IN ('COMPLETED', 'FAILED')) AS outcome,
       max(seq) FILTER (status IN ('COMPLETED', 'FAILED')) AS outcome_seq
FROM (SELECT DISTINCT * FROM job_events) GROUP BY job_id HAVING arg_max(status, seq) = 'RUNNING'
"""


def job_timeout_sweep(
    spark: SparkSession,
    data_dir: str,
    now: datetime = SNAPSHOT_TIME,
    destination: str | None = None,
) -> DataFrame:
    """Mark jobs whose run timed out without an outcome as FAILED, and return their updated state."""
    timed_out = maintenance.sweep_timeouts(
        _copy_job_log(spark, data_dir, destination), now
    )
    preserved_columns = ("run_id", "output_key", "record_count")
    return timed_out.select(
        "job_id",
        "status",
        "updated_at",
        "error_message",
        "running_since",
        *preserved_columns,
    )


JOB_TIMEOUT_SWEEP_SQL = f"""
SELECT job_id, 'FAILED' AS status, {SNAPSHOT_TIME_SQL} AS updated_at, 'Timed out after 60 minutes' AS error_message,
       running_since, run_id, output_key, record_count
FROM ({RUNNING_JOBS_SQL}) JOIN ({JOB_STATE_SQL}) USING (job_id)
WHERE starts > outcomes AND running_since < {SNAPSHOT_TIME_SQL} - INTERVAL 60 MINUTE
"""


def job_status_repair(
    spark: SparkSession,
    data_dir: str,
    now: datetime = SNAPSHOT_TIME,
    destination: str | None = None,
) -> DataFrame:
    """Restore terminal statuses overwritten by a late RUNNING event, and return the repaired jobs."""
    repaired = maintenance.repair_statuses(
        _copy_job_log(spark, data_dir, destination), now
    )
    preserved_columns = ("output_key", "record_count", "error_message")
    return repaired.select(
        "job_id", "status", "outcome_seq", "updated_at", *preserved_columns
    )


JOB_STATUS_REPAIR_SQL = f"""
SELECT job_id, outcome AS status, outcome_seq, {SNAPSHOT_TIME_SQL} AS updated_at,
       output_key, record_count, error_message
FROM ({RUNNING_JOBS_SQL}) JOIN ({JOB_STATE_SQL}) USING (job_id) WHERE outcomes >= starts
"""


def retention_purge(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = RETENTION_CUTOFF,
    destination: str | None = None,
) -> DataFrame:
    """Archive finished jobs last used before `cutoff`, and mark their files for deletion."""
    root = destination_or_scratch(spark, destination, "retention")
    tables = (
        load_table(spark, data_dir, name)
        for name in ("read_requests", "input_objects", "output_objects")
    )
    return Retention(spark, root).purge(
        _copy_job_log(spark, data_dir, f"{root}/jobs"), *tables, cutoff
    )


RETENTION_PURGE_SQL = f"""
WITH uses AS (
    SELECT job_id, event_at AS used_at, seq FROM job_events
    UNION ALL SELECT job_id, requested_at, NULL FROM read_requests WHERE route = 'output'
), jobs AS (
    SELECT *, status IN ('COMPLETED', 'FAILED') AND last_used_at < TIMESTAMPTZ '{RETENTION_CUTOFF}' AS expires
    FROM ({JOB_STATE_SQL})
    JOIN (SELECT job_id, max(used_at) AS last_used_at, count(DISTINCT seq) AS archived_events FROM uses GROUP BY job_id)
    USING (job_id)
), owned AS (
    SELECT job_id, expires, 'input' AS store, input_key AS object_key, size_bytes
    FROM jobs JOIN input_objects USING (input_key)
    UNION ALL SELECT job_id, expires, 'output', object_key, size_bytes
    FROM jobs JOIN output_objects ON starts_with(object_key, output_key || '/') WHERE output_key <> ''
), released AS (
    SELECT job_id, size_bytes FROM owned QUALIFY bool_and(expires) OVER (PARTITION BY store, object_key)
)
SELECT job_id, status, last_used_at, archived_events, count(size_bytes) AS released_objects,
       coalesce(sum(size_bytes), 0)::DECIMAL(38, 0) AS released_bytes
FROM jobs LEFT JOIN released USING (job_id) WHERE expires GROUP BY job_id, status, last_used_at, archived_events
"""
