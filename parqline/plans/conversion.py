"""Convert Parquet uploads to JSON Lines and record the outcomes in the job log.

A single file that Spark supports goes directly from its Parquet reader to its JSON writer. Folders and
job batches go through `file_conversion`, which isolates failures per upload. Both paths serialize records
identically, using the columns of each record's source file, and preserve record order within a file.
A rerun overwrites an output only if it succeeds.
"""

import json
import posixpath
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from parqline.functions.keys import output_key, storage_path
from parqline.functions.sql import aliased_columns, text
from parqline.model import (
    COMPLETED,
    FAILED,
    IS_FAILED,
    IS_PENDING,
    IS_RUNNING,
    PENDING,
    RUNNING,
)
from parqline.operators.job_views import UNKNOWN_JOB_ERROR, find_jobs, create_job_ids_df
from parqline.operators.job_writes import (
    to_event_schema,
    mark,
    mark_completed,
    mark_failed,
    mark_outcomes,
    mark_running,
    registration_events,
    build_start_writes,
)
from parqline.operators.schemas import type_conflicts
from parqline.plans.file_conversion import convert_slices, slice_uploads
from parqline.scratch import materialize, materialize_step
from parqline.sources.folders import qualify_path
from parqline.sources.job_log import JobLog
from parqline.sources.json_lines import write_json_lines
from parqline.sources.parquet import split_into_row_ranges, scan_files
from parqline.sources.parquet_files import (
    file_columns,
    list_data_files,
    compute_file_slices,
)
from parqline.sources.parquet_layout import ARROW_ONLY
from parqline.sources.publish import new_run_id
from parqline.sources.scans import is_spark_readable_path
from parqline.sources.storage import get_file_info

# Schema for the outcome of a single job run.
OUTCOME_SCHEMA = (
    "job_id string, run_id string, status string, failure string, error_message string, "
    "output_key string, record_count bigint, skipped_files bigint"
)


class ConversionError(RuntimeError):
    """Raised when the conversion of a single job fails."""


class FolderConversion(NamedTuple):
    """Result of a folder conversion: output folder, record count, skipped file count and column type conflicts."""

    folder: str
    record_count: int
    skipped_files: int
    conflicts: DataFrame


def convert_dataset(
    job_id: str,
    input_path: str,
    output_root: str,
    log: JobLog,
    input_root: str | None = None,
) -> DataFrame:
    """Convert one dataset of any schema as job `job_id`. Errors are recorded in the job log, then raised.

    The job stores the dataset's name, size and input key, so it can be exported, resumed and rerun like any
    other. The input key is the path relative to `input_root`, which defaults to the dataset's parent folder.
    Returns one row: `job_id`, `status`, `output_key`, `record_count` and `skipped_files`.
    """
    spark = log.spark
    input_path = qualify_path(spark, input_path)
    output_root = qualify_path(spark, output_root)
    input_root = qualify_path(
        spark, input_root or posixpath.dirname(input_path)
    ).rstrip("/")
    if not input_path.startswith(f"{input_root}/"):
        raise ValueError(f"{input_path} does not lie under {input_root}")
    job = _start_dataset(
        job_id, input_path, input_path.removeprefix(f"{input_root}/"), log
    )
    try:
        record_count, skipped_files = _write_dataset(
            spark, job_id, input_path, output_root
        )
    except Exception as error:
        message = (
            error.java_exception.toString()
            if isinstance(error, Py4JJavaError)
            else str(error)
        )
        log.append(
            mark_failed(job.selectExpr("*", f"{text(message)} AS error_message"))
        )
        raise ConversionError(message) from error
    result = job.selectExpr(
        "*",
        f"'{COMPLETED}' AS status",
        f"{output_key('job_id')} AS output_key",
        f"{record_count}L AS record_count",
        f"{skipped_files}L AS skipped_files",
    )
    log.append(mark_completed(result))
    return result.drop("seq")


def convert_folder(
    spark: SparkSession, job_id: str, input_path: str, output_root: str
) -> FolderConversion:
    """Convert files that have conflicting types, or that Spark cannot read, to one output without type coercion.

    Column type conflicts are also written to `type_conflicts.json` next to the output folder.
    """
    output_root = qualify_path(spark, output_root)
    upload = create_job_ids_df(spark, job_id).selectExpr(
        "*", f"{text(qualify_path(spark, input_path))} AS root"
    )
    slices = slice_uploads(upload)
    outcome = convert_slices(upload, slices, output_root, new_run_id()).first()
    if outcome.failure:
        raise ConversionError(outcome.error_message)

    folder = output_folder(spark, job_id, output_root)
    conflicts = type_conflicts(file_columns(slices))
    write_json_lines(
        conflicts, f"{posixpath.dirname(folder)}/type_conflicts.json", output_root
    )
    return FolderConversion(
        folder, outcome.record_count, outcome.skipped_files, conflicts
    )


def convert_jobs(
    job_ids: DataFrame, input_root: str, output_root: str, log: JobLog
) -> DataFrame:
    """Run every job in column `job_id`, regardless of status, recording RUNNING and then its outcome.

    If the rows are start requests, each run uses the latest non-null `run_id` requested for its job. All other
    runs get a new ID. Returns one `OUTCOME_SCHEMA` row per job, where `failure` is null, `unknown_job`,
    `missing_input`, `unreadable` or `unwritable`.
    """
    input_root, output_root = qualify_path(log.spark, input_root), qualify_path(
        log.spark, output_root
    )
    if "request_id" in job_ids.columns:
        requested_jobs = build_start_writes(
            job_ids.select("request_id", "requested_at", "job_id", "run_id")
        )
    else:
        requested_jobs = (
            job_ids.select("job_id")
            .dropna()
            .distinct()
            .selectExpr("*", "string(NULL) AS run_id")
        )

    def run_conversions() -> DataFrame:
        resolved_jobs = log.with_next_seq(requested_jobs, "input_key").select(
            "job_id",
            "seq",
            *aliased_columns(run_id="coalesce(run_id, uuid())", key="stored_input_key"),
        )
        runs = materialize(resolved_jobs, "runs")
        if runs.isEmpty():
            return log.spark.createDataFrame([], f"{OUTCOME_SCHEMA}, seq bigint")
        log.append(mark_running(runs))

        uploads = runs.filter("key IS NOT NULL").selectExpr(
            "job_id", f"{storage_path(input_root, 'key')} AS root"
        )
        results = convert_slices(
            uploads, slice_uploads(uploads), output_root, new_run_id()
        )
        succeeded = "key IS NOT NULL AND failure IS NULL"
        return runs.join(results, "job_id", "left").selectExpr(
            "job_id",
            "run_id",
            f"if({succeeded}, '{COMPLETED}', '{FAILED}') AS status",
            "if(key IS NULL, 'unknown_job', failure) AS failure",
            f"if(key IS NULL, {UNKNOWN_JOB_ERROR}, error_message) AS error_message",
            f"CASE WHEN {succeeded} THEN {output_key('job_id')} END AS output_key",
            f"CASE WHEN {succeeded} THEN record_count END AS record_count",
            "skipped_files",
            "seq + 1 AS seq",
        )

    outcomes = materialize_step(log.spark, "outcomes", run_conversions)
    if not outcomes.isEmpty():
        log.append(mark_outcomes(outcomes))
    return outcomes.drop("seq")


def convert_job(
    job_id: str, input_root: str, output_root: str, log: JobLog
) -> DataFrame:
    """Run one registered job and return its outcome. Failures are recorded in the job log, then raised."""
    outcome = convert_jobs(
        create_job_ids_df(log.spark, job_id), input_root, output_root, log
    )
    if failed := outcome.filter(IS_FAILED).first():
        raise ConversionError(failed.error_message)
    return outcome


def convert_unfinished(input_root: str, output_root: str, log: JobLog) -> DataFrame:
    """Run the jobs that are PENDING or were left RUNNING, e.g. after an interruption. Finished jobs are skipped.

    COMPLETED is recorded only after all part files are published, so the job log alone determines the
    remaining work. Any partial output from an interrupted run is overwritten.
    """
    unfinished = materialize(
        log.jobs().filter(f"{IS_PENDING} OR {IS_RUNNING}").select("job_id"),
        "unfinished",
    )
    return convert_jobs(unfinished, input_root, output_root, log)


def output_folder(spark: SparkSession, job_id: str, output_root: str) -> str:
    """Return the path of a job's output folder."""
    folder_expr = storage_path(qualify_path(spark, output_root), output_key("job_id"))
    return create_job_ids_df(spark, job_id).selectExpr(folder_expr).first()[0]


def _start_dataset(
    job_id: str, input_path: str, input_key: str, log: JobLog
) -> DataFrame:
    """Record the job as RUNNING on this input, registering it if new, and return it with its next `seq`."""
    job = create_job_ids_df(log.spark, job_id)
    file_info = get_file_info(input_path)
    size_bytes = file_info.size
    if not file_info.is_file:
        files = list_data_files(job.selectExpr(f"{text(input_path)} AS root"))
        size_bytes = (
            files.selectExpr("sum(size_bytes) FILTER (WHERE NOT skipped)").first()[0]
            or 0
        )
    file_name = posixpath.basename(input_key)
    upload_columns = (
        f"{text(file_name)} AS file_name",
        f"{text(input_key)} AS input_key",
        f"{size_bytes}L AS file_size",
    )

    latest_seq = find_jobs(log.events(), job_id).selectExpr("max(seq)").first()[0]
    seq = 2 if latest_seq is None else latest_seq + 1
    started = job.selectExpr("*", f"{seq}L AS seq")
    events = to_event_schema(
        mark(
            started,
            f"'{RUNNING}'",
            None,
            f"{text(new_run_id())} AS run_id",
            *upload_columns,
        )
    )
    if latest_seq is None:
        registered = job.selectExpr(
            "*", f"'{PENDING}' AS status", "now() AS created_at", *upload_columns
        )
        events = registration_events(registered).union(events).coalesce(1)
    log.append(events)
    return job.selectExpr("*", f"{seq + 1}L AS seq")


def _write_dataset(
    spark: SparkSession, job_id: str, input_path: str, output_root: str
) -> tuple[int, int]:
    """Write the dataset as JSON Lines and return the counts of records written and files skipped."""
    slices = (
        compute_file_slices(input_path)
        if get_file_info(input_path).is_file and is_spark_readable_path(input_path)
        else [{}]
    )
    if slices[0].get("reader", ARROW_ONLY) == ARROW_ONLY:
        converted = convert_folder(spark, job_id, input_path, output_root)
        return converted.record_count, converted.skipped_files
    source = scan_files(
        spark, [input_path], StructType.fromJson(json.loads(slices[0]["schema"]))
    )
    records = split_into_row_ranges(
        source,
        slices[0]["file_records"],
        sum(file_slice["group_count"] for file_slice in slices),
    )
    return (
        write_json_lines(
            records, output_folder(spark, job_id, output_root), output_root
        ),
        0,
    )
