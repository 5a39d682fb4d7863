"""Join jobs to the objects in their output folders.

`objects` is any DataFrame with an `object_key` column, such as an output store listing or a per-file summary.
"""

from pyspark.sql import DataFrame

from parqline.functions.keys import download_name, ancestor_folders, is_visible
from parqline.functions.sql import last_non_null, aliased_columns
from parqline.model import HAS_OUTPUT_KEY, IS_COMPLETED, IS_OUTCOME
from parqline.operators.job_state import deduplicate_events
from parqline.operators.ordered import running_count, scan
from parqline.operators.skew import lookup_join, materialize_if_large

IS_OUTPUT_CALL = "route = 'output'"
IS_DOWNLOAD = "(download <=> 'true')"

NO_OUTPUT_ERROR = "Output not found"
NO_FILES_ERROR = "Output files not found"

# A part file is an object that contains records, which excludes marker files and empty files.
IS_PART = f"size_bytes > 0 AND {is_visible('object_key')}"


def explode_parent_folders(objects: DataFrame) -> DataFrame:
    """Return one row per object and ancestor folder, with the folder as `output_key`."""
    return objects.selectExpr(
        "*", f"explode({ancestor_folders('object_key')}) AS output_key"
    )


def join_output_objects(jobs: DataFrame, objects: DataFrame) -> DataFrame:
    """Join each job to the objects at any depth under its output key, regardless of job status."""
    return lookup_join(
        explode_parent_folders(objects), jobs.filter(HAS_OUTPUT_KEY), ["output_key"]
    )


def numbered_parts(jobs: DataFrame, objects: DataFrame) -> DataFrame:
    """Return each job's part files, numbered from 1 in the byte order of their keys."""
    job_objects = join_output_objects(jobs, objects.filter(IS_PART))
    parts = materialize_if_large(
        job_objects.selectExpr(
            "job_id", "object_key AS part_key", "size_bytes AS part_bytes"
        ),
        "parts",
    )
    numbered = scan(parts, ["job_id"], ["part_key"], {"part_no": running_count()})
    return numbered.select("job_id", "part_key", "part_no", "part_bytes")


def locate_outputs(jobs: DataFrame, objects: DataFrame) -> DataFrame:
    """Return the jobs that have an output key, with their `part_count` and the listing row of their `first_part`."""
    listing_columns = [
        "object_key",
        *(name for name in objects.columns if name != "object_key"),
    ]
    folder_totals = (
        explode_parent_folders(objects.filter(IS_PART))
        .groupBy("output_key")
        .agg(
            *aliased_columns(
                part_count="count(1)",
                first_part=f"min(struct({', '.join(listing_columns)}))",
            )
        )
    )
    outputs = jobs.filter(HAS_OUTPUT_KEY).select(
        "job_id", "file_name", "output_key", "record_count"
    )
    return _with_folder_totals(outputs, folder_totals).fillna(0, ["part_count"])


def resolve_outputs(
    requests: DataFrame, jobs: DataFrame, objects: DataFrame
) -> DataFrame:
    """Return each distinct request with its job's output (see `locate_outputs`) or an `error`.

    Job status is ignored, so the output of an earlier run stays available. A job that
    converted zero records is expected to have no part files, so that is not an error.
    """
    error_expr = f"""CASE
        WHEN output_key IS NULL THEN '{NO_OUTPUT_ERROR}'
        WHEN part_count = 0 AND record_count IS DISTINCT FROM 0 THEN '{NO_FILES_ERROR}' END"""
    resolved = lookup_join(
        requests.distinct(),
        locate_outputs(jobs, objects),
        ["job_id"],
        "left",
        probe=requests,
    )
    return resolved.selectExpr("*", f"{error_expr} AS error")


def resolve_downloads(
    read_requests: DataFrame, jobs: DataFrame, objects: DataFrame
) -> DataFrame:
    """Resolve each download request to the first part file and a download file name, or to an error."""
    download_requests = read_requests.filter(
        f"{IS_OUTPUT_CALL} AND {IS_DOWNLOAD}"
    ).select("request_id", "job_id")
    return resolve_outputs(
        download_requests, jobs, objects.select("object_key", "size_bytes")
    ).selectExpr(
        "request_id",
        "job_id",
        "error",
        "CASE WHEN error IS NULL THEN part_count END AS part_count",
        "first_part.object_key AS part_key",
        "first_part.size_bytes AS part_bytes",
        f"CASE WHEN error IS NULL THEN {download_name('file_name')} END AS download_name",
    )


def filter_preview_requests(read_requests: DataFrame) -> DataFrame:
    """Return the `job_id` of each request that previews an output rather than downloading it."""
    return read_requests.filter(
        f"{IS_OUTPUT_CALL} AND NOT {IS_DOWNLOAD} AND job_id IS NOT NULL"
    ).select("job_id")


def reconcile_counts(jobs: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare each job's stored record count with the line count of its folder. `lines` has one row per line."""
    part_line_counts = (
        lines.groupBy("object_key").count().filter(is_visible("object_key"))
    )
    folder_totals = (
        explode_parent_folders(part_line_counts)
        .groupBy("output_key")
        .agg(*aliased_columns(line_count="sum(count)", part_count="count(1)"))
    )
    verdict_expr = """CASE
        WHEN record_count IS NULL THEN 'no_count'
        WHEN record_count = line_count THEN 'match'
        WHEN line_count = 0 THEN 'no_files'
        WHEN line_count > record_count THEN 'surplus'
        ELSE 'short' END"""
    outputs = jobs.filter(HAS_OUTPUT_KEY).select(
        "job_id", "status", "output_key", "record_count"
    )
    job_counts = _with_folder_totals(outputs, folder_totals).fillna(
        0, ["line_count", "part_count"]
    )
    return job_counts.selectExpr(
        "job_id",
        "status",
        "record_count",
        "line_count",
        "part_count",
        f"{verdict_expr} AS verdict",
    )


def stale_objects(events: DataFrame, objects: DataFrame) -> DataFrame:
    """Return the objects in each job's folder that its last successful run cannot have written.

    That run's write window starts at the previous outcome and ends at its own completion. Older
    objects are attributed to an earlier run, and newer objects to a later run.
    """
    last_success_aggs = aliased_columns(
        output_key=last_non_null("output_key"),
        done_seq=f"max(seq) FILTER (WHERE {IS_COMPLETED})",
        done_at=f"max_by(event_at, seq) FILTER (WHERE {IS_COMPLETED})",
    )
    last_successes = (
        events.groupBy("job_id").agg(*last_success_aggs).filter("done_seq IS NOT NULL")
    )
    outcomes = events.filter(IS_OUTCOME)
    write_windows = (
        lookup_join(
            deduplicate_events(outcomes, "event_at"),
            last_successes,
            ["job_id"],
            probe=outcomes,
        )
        .groupBy("job_id", "output_key", "done_at")
        .agg(
            *aliased_columns(
                prior_at="max_by(event_at, seq) FILTER (WHERE seq < done_seq)"
            )
        )
    )
    left_by_expr = "CASE WHEN modified_at > done_at THEN 'later_run' WHEN modified_at <= prior_at THEN 'earlier_run' END"
    classified = join_output_objects(write_windows, objects).selectExpr(
        "job_id", "object_key", "size_bytes", f"{left_by_expr} AS left_by"
    )
    return classified.filter("left_by IS NOT NULL")


def _with_folder_totals(outputs: DataFrame, folder_totals: DataFrame) -> DataFrame:
    """Left join each job to `folder_totals` on `output_key`, which any number of jobs may share."""
    return lookup_join(
        materialize_if_large(outputs, "outputs"),
        folder_totals,
        ["output_key"],
        "left",
        spread_by="job_id",
    )
