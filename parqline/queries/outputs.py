"""Queries that locate, export, audit and compact job outputs."""

from pyspark.sql import DataFrame, SparkSession

from parqline.model import HAS_COMPLETED_OUTPUT
from parqline.operators import outputs, traffic
from parqline.plans import delivery
from parqline.queries.jobs import JOB_STATE_SQL, job_state
from parqline.scratch import destination_or_scratch, materialize
from parqline.sources.tables import load_table

JOBS_WITH_KEY_SQL = f"SELECT * FROM ({JOB_STATE_SQL}) WHERE output_key <> ''"


def output_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each job's output part files, numbered in object key order."""
    return outputs.numbered_parts(
        job_state(spark, data_dir), load_table(spark, data_dir, "output_objects")
    )


OUTPUT_PARTS_SQL = f"""
SELECT job_id, object_key AS part_key, row_number() OVER (PARTITION BY job_id ORDER BY object_key) AS part_no,
       size_bytes AS part_bytes
FROM ({JOBS_WITH_KEY_SQL}) JOIN output_objects ON starts_with(object_key, output_key || '/')
WHERE size_bytes > 0 AND regexp_matches(object_key, '/[^/_.][^/]*$')
"""


def output_first_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first part file of each job that has one. Previews and downloads start from this file."""
    job_outputs = outputs.locate_outputs(
        job_state(spark, data_dir), load_table(spark, data_dir, "output_objects")
    )
    return job_outputs.filter("first_part IS NOT NULL").selectExpr(
        "job_id",
        "first_part.object_key AS part_key",
        "first_part.size_bytes AS part_bytes",
    )


OUTPUT_FIRST_PART_SQL = (
    f"SELECT job_id, part_key, part_bytes FROM ({OUTPUT_PARTS_SQL}) WHERE part_no = 1"
)


def output_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each output request to the job's output folder, with an error if it cannot be served."""
    calls = (
        load_table(spark, data_dir, "read_requests")
        .filter(outputs.IS_OUTPUT_CALL)
        .select("request_id", "job_id")
    )
    resolved = outputs.resolve_outputs(
        calls, job_state(spark, data_dir), load_table(spark, data_dir, "output_objects")
    )
    return resolved.select("request_id", "job_id", "output_key", "error")


RESOLVED_OUTPUT_REQUESTS_SQL = f"""
SELECT *, CASE WHEN output_key IS NULL THEN 'Output not found'
               WHEN part_count IS NULL AND record_count IS DISTINCT FROM 0 THEN 'Output files not found' END AS error
FROM (SELECT DISTINCT request_id, job_id, download FROM read_requests WHERE route = 'output')
LEFT JOIN ({JOBS_WITH_KEY_SQL}) USING (job_id)
LEFT JOIN (SELECT job_id, count(*) AS part_count, min(part_key) AS part_key, arg_min(part_bytes, part_no) AS part_bytes
           FROM ({OUTPUT_PARTS_SQL}) GROUP BY job_id) USING (job_id)
"""

OUTPUT_RESOLVE_SQL = f"SELECT request_id, job_id, output_key, error FROM ({RESOLVED_OUTPUT_REQUESTS_SQL})"


def output_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each download request to the first part file and a download file name, or to an error."""
    requests = load_table(spark, data_dir, "read_requests")
    objects = load_table(spark, data_dir, "output_objects")
    return outputs.resolve_downloads(requests, job_state(spark, data_dir), objects)


OUTPUT_DOWNLOAD_SQL = rf"""
SELECT request_id, job_id, error, CASE WHEN error IS NULL THEN coalesce(part_count, 0) END AS part_count,
       part_key, part_bytes,
       CASE WHEN error IS NULL THEN regexp_replace(file_name, '\.parquet', '.json') END AS download_name
FROM ({RESOLVED_OUTPUT_REQUESTS_SQL}) WHERE download = 'true'
"""


def output_export(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Export each completed job's full output as a single file named after its input."""
    completed = job_state(spark, data_dir).filter(HAS_COMPLETED_OUTPUT)
    jobs = materialize(
        completed.select("job_id", "status", "file_name", "output_key", "record_count"),
        "jobs",
    )
    chunks = delivery.spool_text(
        delivery.filter_exportable_lines(
            jobs, load_table(spark, data_dir, "output_text")
        )
    )
    return delivery.export_outputs(
        jobs, chunks, destination_or_scratch(spark, destination, "downloads")
    ).drop("path")


JOB_LINES_SQL = f"""
SELECT job_id, object_key, line_no, line
FROM ({JOBS_WITH_KEY_SQL})
JOIN (SELECT DISTINCT object_key FROM output_text) ON starts_with(object_key, output_key || '/')
JOIN output_text USING (object_key)
WHERE regexp_matches(object_key, '/[^/_.][^/]*$')
"""

OUTPUT_EXPORT_SQL = rf"""
SELECT job_id, coalesce(regexp_replace(file_name, '\.parquet', '.json'), 'output.json') AS download_name,
       part_count, line_count, strlen(content) AS byte_count, sha256(content) AS sha256
FROM (SELECT job_id, file_name, record_count, count(DISTINCT object_key) AS part_count, count(line) AS line_count,
             coalesce(string_agg(line || chr(10), '' ORDER BY object_key, line_no), '') AS content
      FROM ({JOBS_WITH_KEY_SQL}) LEFT JOIN ({JOB_LINES_SQL}) USING (job_id)
      WHERE status = 'COMPLETED' GROUP BY job_id, file_name, record_count)
WHERE line_count > 0 OR record_count = 0
"""


def output_count_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each job's stored record count with the actual line count of its output folder."""
    return outputs.reconcile_counts(
        job_state(spark, data_dir), load_table(spark, data_dir, "output_text")
    )


OUTPUT_COUNT_RECONCILE_SQL = f"""
SELECT job_id, status, record_count, count(line) AS line_count, count(DISTINCT object_key) AS part_count,
       CASE WHEN record_count IS NULL THEN 'no_count' WHEN record_count = line_count THEN 'match'
            WHEN line_count = 0 THEN 'no_files' WHEN line_count > record_count THEN 'surplus'
            ELSE 'short' END AS verdict
FROM ({JOBS_WITH_KEY_SQL}) LEFT JOIN ({JOB_LINES_SQL}) USING (job_id) GROUP BY job_id, status, record_count
"""


def output_stale_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale files in each job's output folder, left by runs other than its latest successful one."""
    return outputs.stale_objects(
        load_table(spark, data_dir, "job_events"),
        load_table(spark, data_dir, "output_objects"),
    )


OUTPUT_STALE_PARTS_SQL = f"""
WITH outcomes AS (
    SELECT job_id, seq, status, event_at, lag(event_at) OVER (PARTITION BY job_id ORDER BY seq) AS prior_at
    FROM (SELECT DISTINCT * FROM job_events WHERE status IN ('COMPLETED', 'FAILED'))
), done AS (
    SELECT * FROM outcomes WHERE status = 'COMPLETED' QUALIFY seq = max(seq) OVER (PARTITION BY job_id)
)
SELECT job_id, object_key, size_bytes,
       CASE WHEN modified_at > event_at THEN 'later_run' ELSE 'earlier_run' END AS left_by
FROM done JOIN ({JOBS_WITH_KEY_SQL}) USING (job_id) JOIN output_objects ON starts_with(object_key, output_key || '/')
WHERE modified_at > event_at OR modified_at <= prior_at
"""


def output_compact(
    spark: SparkSession,
    data_dir: str,
    target_bytes: int = 65_536,
    destination: str | None = None,
) -> DataFrame:
    """Compact each folder's small part files into larger ones, preserving all lines and their order."""
    chunks = delivery.spool_text(load_table(spark, data_dir, "output_text"))
    return delivery.compact_parts(
        chunks, destination_or_scratch(spark, destination, "compacted"), target_bytes
    )


OUTPUT_COMPACT_SQL = """
WITH parts AS (
    SELECT object_key, regexp_replace(object_key, '[^/]*$', '') AS folder, count(*) AS lines,
           sum(strlen(line) + 1) AS bytes
    FROM output_text GROUP BY object_key
)
SELECT folder, file_no::BIGINT AS file_no, count(*) AS part_count, min(object_key) AS first_part_key,
       sum(lines)::BIGINT AS line_count, sum(bytes)::BIGINT AS byte_count
FROM (SELECT *, (sum(bytes) OVER (PARTITION BY folder ORDER BY object_key) - bytes) // 65536 AS file_no FROM parts)
GROUP BY folder, file_no
"""


def output_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count previews and downloads per output, including outputs that were never requested."""
    return traffic.output_usage(
        job_state(spark, data_dir), load_table(spark, data_dir, "read_requests")
    )


OUTPUT_USAGE_SQL = f"""
SELECT job_id, output_key, count(request_id) FILTER (download IS DISTINCT FROM 'true') AS previews,
       count(request_id) FILTER (download = 'true') AS downloads,
       min(requested_at) AS first_read_at, max(requested_at) AS last_read_at
FROM ({JOBS_WITH_KEY_SQL}) LEFT JOIN (SELECT DISTINCT * FROM read_requests WHERE route = 'output') USING (job_id)
GROUP BY job_id, output_key
"""


def hot_jobs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs that receive at least 0.5% of all requests, as candidates for caching or throttling."""
    return traffic.hot_jobs(load_table(spark, data_dir, "read_requests"))
