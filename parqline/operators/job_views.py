"""Views of the job table for the status service and the dashboard."""

from pyspark.sql import DataFrame, SparkSession

from parqline.functions.display import (
    format_iso_time,
    format_megabytes,
    format_display_time,
    status_color,
)
from parqline.functions.json_encoding import lowercase_unicode_escapes
from parqline.functions.keys import download_name
from parqline.functions.sql import aliased_columns, text
from parqline.model import IS_PENDING, HAS_COMPLETED_OUTPUT
from parqline.operators.skew import lookup_join

PUBLIC_ATTRIBUTES = (
    "file_name",
    "status",
    "created_at",
    "updated_at",
    "output_key",
    "error_message",
    "record_count",
)

IS_JOB_LOOKUP = "route = 'job'"
UNKNOWN_JOB_ERROR = "concat('Job ', job_id, ' not found in database')"


def create_job_ids_df(spark: SparkSession, *job_ids: str) -> DataFrame:
    """Create a DataFrame with a single `job_id` column from a small number of ids."""
    return spark.sql(
        f"VALUES {', '.join(f'({text(job_id)})' for job_id in job_ids)} AS jobs(job_id)"
    )


def find_jobs(jobs: DataFrame, *job_ids: str) -> DataFrame:
    """Return the jobs with the given ids, ignoring unknown ids. The filter is pushed down to the event log scan."""
    return jobs.filter(f"job_id IN ({', '.join(map(text, job_ids))})")


def list_jobs(jobs: DataFrame) -> DataFrame:
    """Return all jobs with their public attributes."""
    return jobs.select("job_id", *PUBLIC_ATTRIBUTES)


def startable_jobs(jobs: DataFrame) -> DataFrame:
    """Return the PENDING jobs, which are available to start."""
    return jobs.filter(IS_PENDING).select(
        "job_id", "file_name", "input_key", "file_size", "created_at"
    )


def jobs_offering_output(jobs: DataFrame) -> DataFrame:
    """Return the COMPLETED jobs with an output key, whose output can be viewed or downloaded."""
    return jobs.filter(HAS_COMPLETED_OUTPUT).select(
        "job_id", "file_name", "output_key", "record_count", "updated_at"
    )


def resolve_lookups(read_requests: DataFrame, jobs: DataFrame) -> DataFrame:
    """Resolve each lookup request to HTTP 200 with the job record, or 404 if the job is not found."""
    lookups = read_requests.filter(IS_JOB_LOOKUP).select("request_id", "job_id")
    existing_jobs = list_jobs(jobs).selectExpr("*", "true AS found")
    return lookup_join(
        lookups.distinct(), existing_jobs, ["job_id"], "left", probe=lookups
    ).selectExpr(
        "request_id",
        "job_id",
        "if(found, 200, 404) AS http_status",
        "if(found, NULL, 'Job not found') AS error",
        *PUBLIC_ATTRIBUTES,
    )


def resolve_inputs(requests: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return one row per requested `job_id`, with its `input_key` or an `error` if it has none."""
    requested_ids = requests.select("job_id").filter("job_id IS NOT NULL").distinct()
    return requested_ids.join(jobs, "job_id", "left").selectExpr(
        "job_id",
        "input_key",
        f"CASE WHEN input_key IS NULL THEN {UNKNOWN_JOB_ERROR} END AS error",
    )


def dashboard_report(jobs: DataFrame) -> DataFrame:
    """Return the display text and status colour for each job's dashboard card."""
    return jobs.select(
        "job_id",
        "file_name",
        "status",
        *aliased_columns(
            status_color=status_color("status"),
            size_mb=format_megabytes("file_size"),
            created_text=format_display_time("created_at"),
            updated_text=format_display_time("updated_at"),
            records_text="string(record_count)",
            error_text="nullif(error_message, '')",
            download_name=download_name("file_name"),
        ),
    )


def format_job_responses(jobs: DataFrame) -> DataFrame:
    """Serialize each job as the status service's JSON response `body`. All values are strings; nulls are omitted."""
    # Response fields, in the order clients receive them.
    members = {
        "jobId": "job_id",
        "fileName": "file_name",
        "status": "status",
        "createdAt": format_iso_time("created_at"),
        "updatedAt": format_iso_time("updated_at"),
        "outputS3Key": "output_key",
        "errorMessage": "error_message",
        "recordCount": "string(record_count)",
    }
    fields = ", ".join(f"{value} AS {name}" for name, value in members.items())
    encoded = jobs.selectExpr(
        "job_id", f"to_json(struct({fields}), map('ignoreNullFields', 'true')) AS body"
    )
    return encoded.selectExpr("job_id", f"{lowercase_unicode_escapes('body')} AS body")
