"""Ingest files: register and store uploads, start their jobs, and process a landing folder end to end."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from parqline.functions.keys import is_parquet_name, last_segment, storage_path
from parqline.functions.sql import aliased_columns
from parqline.model import JOB_ATTRIBUTES, HAS_COMPLETED_OUTPUT
from parqline.operators.job_views import UNKNOWN_JOB_ERROR
from parqline.operators.job_writes import (
    create_pending_jobs,
    registration_events,
    validate_upload_requests,
    build_start_writes,
)
from parqline.operators.skew import lookup_join
from parqline.plans.conversion import convert_unfinished
from parqline.plans.delivery import export_outputs, list_outputs, files_as_pieces
from parqline.plans.inspection import landing_files
from parqline.scratch import materialize
from parqline.sources.batch_table import BatchTable
from parqline.sources.folders import qualify_path
from parqline.sources.job_log import JobLog
from parqline.sources.storage import copy_file
from parqline.sources.tasks import map_files, repartition_work

REJECTED = "REJECTED"


def register_uploads(requests: DataFrame, log: JobLog) -> DataFrame:
    """Create a PENDING job for each accepted request. Returns every request with its job or `rejection`.

    Redelivered requests are deduplicated, but distinct requests for the same file create separate jobs.
    """
    registrations = materialize(
        create_pending_jobs(validate_upload_requests(requests.distinct())), "receipts"
    )
    log.append(registration_events(registrations))
    return registrations.select(
        "request_id",
        "file_name",
        "file_size",
        "rejection",
        "job_id",
        "status",
        "created_at",
        "input_key",
    )


def store_uploads(files: DataFrame, input_root: str, log: JobLog) -> DataFrame:
    """Copy each `source` file to the input key of its registered `job_id`. Expects one row per job.

    Each copy is atomic and overwrites any earlier upload. The job record is unchanged.
    Returns each `job_id` with its `input_key` and `size_bytes`, or with an `error`.
    """

    def copy_upload(file: dict) -> Iterator[dict]:
        try:
            yield (
                file
                if file["error"]
                else {**file, "size_bytes": copy_file(file["source"], file["target"])}
            )
        except OSError as error:
            yield {**file, "error": str(error)}

    target = storage_path(qualify_path(log.spark, input_root), "input_key")
    uploads = files.select("job_id", "source").join(
        log.jobs(among=files).select("job_id", "input_key"), "job_id", "left"
    )
    copies = uploads.select(
        "*",
        *aliased_columns(
            target=target, error=f"if(input_key IS NULL, {UNKNOWN_JOB_ERROR}, NULL)"
        ),
    )
    result_schema = "job_id string, input_key string, size_bytes bigint, error string"
    return materialize(
        map_files(repartition_work(copies, "job_id"), copy_upload, result_schema),
        "uploads",
    )


def start_jobs(requests: DataFrame, log: JobLog) -> DataFrame:
    """Set the requested jobs to RUNNING. Returns the updated records, with `previous_status` and `starts`.

    Starting a job does not clear existing attributes. Job IDs missing from the log are inserted.
    """
    writes = materialize(
        log.with_next_seq(build_start_writes(requests), *JOB_ATTRIBUTES), "starts"
    )
    log.append(writes)
    written_cols = set(writes.columns)
    attribute_exprs = (
        f"coalesce({name if name in written_cols else 'NULL'}, stored_{name}) AS {name}"
        for name in JOB_ATTRIBUTES
    )
    return writes.selectExpr(
        "job_id", *attribute_exprs, "stored_status AS previous_status", "starts"
    )


def scan_landing(spark: SparkSession, landing: str, work_root: str) -> DataFrame:
    """Run a new job for every file under `landing` that was added or modified since the last scan.

    Files are read directly from `landing`. The job log and part files go to `jobs` and `output` under `work_root`.
    A job's creation time is its file's modification time, so the log alone tracks which file versions have
    been seen. Earlier jobs and their outputs are preserved, even if their source file is deleted.

    Returns every job, with `is_latest` marking the latest per file and `is_landed` marking file versions
    still in the folder, plus a REJECTED row with no job for each file with an invalid name.
    """
    log = JobLog(spark, f"{work_root}/jobs")
    version_keys = ["input_key", "file_size", "created_at"]
    files = landing_files(spark, landing).selectExpr(
        "object_key AS input_key",
        "size_bytes AS file_size",
        "modified_at AS created_at",
        f"{last_segment('object_key')} AS file_name",
        "true AS is_landed",
    )
    new_files = files.join(log.events(), version_keys, "left_anti")
    requests = new_files.selectExpr(
        "input_key AS path", "file_name", "file_size", "created_at AS requested_at"
    )
    registrations = materialize(
        registration_events(
            create_pending_jobs(validate_upload_requests(requests), input_key="path")
        ),
        "arrivals",
    )
    if not registrations.isEmpty():
        log.append(registrations)

    convert_unfinished(landing, work_root, log)

    jobs = materialize(
        log.jobs()
        .join(files.drop("file_name"), version_keys, "left")
        .fillna(False, ["is_landed"]),
        "jobs",
    )
    latest_jobs = jobs.groupBy("input_key").agg(
        *aliased_columns(newest="max(struct(is_landed, created_at, job_id)).job_id")
    )
    with_latest = lookup_join(jobs, latest_jobs, ["input_key"], "left")
    rejected = files.filter(f"NOT {is_parquet_name('file_name')}")
    return with_latest.selectExpr(
        "job_id", *JOB_ATTRIBUTES, "is_landed", "job_id = newest AS is_latest"
    ).unionByName(
        rejected.selectExpr("*", f"'{REJECTED}' AS status", "true AS is_latest"),
        allowMissingColumns=True,
    )


def process_landing(spark: SparkSession, landing: str, work_root: str) -> DataFrame:
    """Run `scan_landing`, export completed jobs to `<work_root>/downloads`, and report on each landed file.

    Idempotent: rerunning after an interruption or a change to the folder does not repeat completed work.
    """
    jobs = scan_landing(spark, landing, work_root)
    current_jobs = jobs.filter("is_landed AND is_latest")
    return current_jobs.join(
        _export_new_outputs(jobs, work_root), "job_id", "left"
    ).selectExpr(
        "input_key",
        "file_name",
        "job_id",
        "status",
        "record_count",
        "download_name",
        "line_count AS exported_lines",
        "path AS download_path",
        "error_message",
    )


def _export_new_outputs(jobs: DataFrame, work_root: str) -> DataFrame:
    """Export the outputs of runs that have not been exported yet. Returns every job's latest export."""
    schema = "job_id string, run_id string, download_name string, line_count bigint, path string"
    exports = BatchTable(
        jobs.sparkSession, f"{work_root}/exports", schema, keys=["job_id"]
    )
    to_export = materialize(
        jobs.filter(HAS_COMPLETED_OUTPUT).join(
            exports.read(), ["job_id", "run_id"], "left_anti"
        ),
        "due",
    )
    written = export_outputs(
        to_export,
        files_as_pieces(list_outputs(to_export, work_root)),
        f"{work_root}/downloads",
    )
    exports.commit(
        exports.last_batch + 1,
        written.join(to_export.select("job_id", "run_id"), "job_id"),
    )
    return exports.read()
