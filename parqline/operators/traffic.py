"""Analyze read traffic: output usage, redundant polling and the most requested jobs."""

import math

from pyspark.sql import DataFrame

from parqline.functions.sql import aliased_columns
from parqline.functions.times import truncate_to_utc_hour
from parqline.model import HAS_OUTPUT_KEY
from parqline.operators.job_history import scan_lookups_and_events
from parqline.operators.ordered import lag_value
from parqline.operators.outputs import IS_DOWNLOAD, IS_OUTPUT_CALL

_SKETCH_MERGE_GROUPS = 64


def output_usage(jobs: DataFrame, read_requests: DataFrame) -> DataFrame:
    """Count previews and downloads for every job that has an output, including jobs with no requests."""
    output_requests = read_requests.filter(IS_OUTPUT_CALL).selectExpr(
        "request_id", "job_id", "requested_at", f"{IS_DOWNLOAD} AS is_download"
    )
    usage = (
        output_requests.distinct()
        .groupBy("job_id")
        .agg(
            *aliased_columns(
                previews="count_if(NOT is_download)",
                downloads="count_if(is_download)",
                first_read_at="min(requested_at)",
                last_read_at="max(requested_at)",
            )
        )
    )
    outputs = jobs.filter(HAS_OUTPUT_KEY).select("job_id", "output_key")
    return outputs.join(usage, "job_id", "left").fillna(0, ["previews", "downloads"])


def redundant_lookups(read_requests: DataFrame, events: DataFrame) -> DataFrame:
    """Count total and redundant job lookups per UTC hour.

    A lookup is redundant if no event was written for its job since that job's previous lookup. This is
    the traffic that caching, or replacing polling with notifications, would save.
    """
    lookups = read_requests.filter("job_id IS NOT NULL")
    flagged_lookups = scan_lookups_and_events(
        lookups, events, [], {"after_call": lag_value("is_call")}
    )
    lookups_by_hour = flagged_lookups.groupBy(
        *aliased_columns(hour_start=truncate_to_utc_hour("moment"))
    )
    return lookups_by_hour.agg(
        *aliased_columns(lookups="count(1)", redundant="count_if(after_call)")
    )


def hot_jobs(
    read_requests: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find the jobs that receive at least `min_share` of all job requests, in one pass without shuffling IDs.

    Estimates are within `tolerance` times the request total, and no job below `min_share - tolerance` is reported.
    Each task builds a frequent-items sketch, whose error is at most `3.5 / max_items_tracked` of the total.
    Sketches are merged in two stages, so no single task receives one from every input split.
    """
    max_items_tracked = math.ceil(10 / tolerance)
    threshold = min_share - tolerance / 2
    job_requests = read_requests.filter("job_id IS NOT NULL").selectExpr(
        "job_id", f"pmod(spark_partition_id(), {_SKETCH_MERGE_GROUPS}) AS merger"
    )
    sketches = job_requests.groupBy("merger").agg(
        *aliased_columns(
            sketch=f"approx_top_k_accumulate(job_id, {max_items_tracked})",
            calls="count(1)",
        )
    )
    # Unlike a global aggregate, grouping by a constant returns no rows when there are no requests.
    merged = sketches.groupBy(*aliased_columns(everything="true")).agg(
        *aliased_columns(
            sketch=f"approx_top_k_combine(sketch, {max_items_tracked})",
            total_calls="sum(calls)",
        )
    )
    candidates_expr = f"inline(approx_top_k_estimate(sketch, {math.ceil(1 / (min_share - tolerance))}))"
    return merged.selectExpr(
        f"{candidates_expr} AS (job_id, calls_estimate)", "total_calls"
    ).filter(f"calls_estimate >= {threshold}D * total_calls")
