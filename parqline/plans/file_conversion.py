"""Convert a batch of uploads at file granularity.

1. Tasks list the uploads and read their Parquet footers, producing one row per file slice.
2. Spark's Parquet source reads the files in concurrent scans, one per schema, and the JVM encodes
   the records into staged part files. A file is complete when its output line count matches the
   record count in its footer.
3. PyArrow concurrently reads files with names or types that Spark rejects, then retries incomplete files
   and reports their read errors. The JVM encodes these records too, so the output is identical.
4. An upload's part files are published only if all of them succeeded. Otherwise its previous output is kept.

Spark's source collects the path and status of every file on the driver. When there are too many small files
for one scan, tasks therefore read them with PyArrow first, and only the failures fall back to step 2.

Records are never shuffled. `uploads` has a `job_id` and a `root`, the path of that job's file or folder.
"""

import json
import logging
import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import batched, chain

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from parqline.functions.json_encoding import (
    MAP_KEY_DEDUP_POLICY,
    to_json,
    stringify_map_keys,
)
from parqline.functions.keys import output_key, relative_path, storage_path
from parqline.functions.sql import aliased_columns
from parqline.scratch import materialize, scratch_path
from parqline.session import session_setting, task_slots
from parqline.sources.line_files import plan_line_file_writes, write_line_files
from parqline.sources.parquet import assumes_legacy_calendar, literal_path, scan_files
from parqline.sources.parquet_files import list_data_files, read_slices, slice_files
from parqline.sources.parquet_layout import ANY_READER, ARROW_ONLY, SPARK_ONLY
from parqline.sources.publish import replace_folders, staging_folder
from parqline.sources.scans import (
    FILES_PER_SCAN,
    decoded,
    is_spark_safe_path,
    batch_paths_by_key,
    strip_scheme_and_authority,
    materialize_concurrently,
)

# Number of schemas batched into one Spark job. Each schema needs its own encoder.
SCHEMAS_PER_JOB = 8

# At or above this size, a file's path and status metadata is under 0.1% of its size.
SMALL_FILE_BYTES = 1 << 20

_CAN_SHARE_SCAN = (
    f"reader != '{ARROW_ONLY}' AND NOT repeated AND {is_spark_safe_path('path')}"
)

# The part file at `path` contains the records of the `source` file starting at `position`.
_PART_COLUMNS = ("job_id", "source", "position", "path", "line_count", "read_error")

# Schema of the per-part task reports. Spark scans set `scan` and `url` instead of `job_id` and `source`.
_REPORT_FIELDS = (
    "file string, scan string, url string, job_id string, source string, position bigint, path string, "
    "line_count bigint, read_error string"
)

_log = logging.getLogger(__name__)


def slice_uploads(uploads: DataFrame) -> DataFrame:
    """Materialize all slices of the uploads, each with its file's `schema_id`."""
    return materialize(
        slice_files(list_data_files(uploads)).selectExpr(
            "*", "md5(schema) AS schema_id"
        ),
        "slices",
    )


def convert_slices(
    uploads: DataFrame, slices: DataFrame, output_root: str, run_id: str
) -> DataFrame:
    """Write and publish part files. Returns each `job_id` with its `failure`, `error_message` and `record_count`.

    `skipped_files` counts the Parquet files in an upload's hidden folders. Their paths are written next to
    its output, under `skipped_files/<run_id>`.
    """
    spark = uploads.sparkSession
    with staging_folder(spark, output_root) as staging, session_setting(
        spark, *MAP_KEY_DEDUP_POLICY
    ):
        parts = _stage_parts(slices, staging)
        results = materialize(
            _results_per_job(uploads, slices, parts, output_root), "results"
        )
        succeeded = results.filter("failure IS NULL")
        # Part names sort by position within the source file, which preserves its record order.
        part_name = (
            f"format_string('{run_id}-%s-part-%016d.json', md5(source), position)"
        )
        staged_files = succeeded.join(parts, "job_id", "left").select(
            "folder", "path", *aliased_columns(name=part_name)
        )
        publish_errors = replace_folders(
            succeeded.select("folder"), staged_files, output_root
        )
    _report_skipped(slices.filter("skipped"), output_root, run_id)

    folder_errors = publish_errors.groupBy("folder").agg(
        *aliased_columns(refusal="min(publish_error)")
    )
    return results.join(folder_errors, "folder", "left").selectExpr(
        "job_id",
        "if(refusal IS NULL, failure, 'unwritable') AS failure",
        "coalesce(refusal, error_message) AS error_message",
        "record_count",
        "skipped_files",
    )


def _stage_parts(slices: DataFrame, staging: str) -> DataFrame:
    """Stage the uploads whose footers are all valid, and return one row of `_PART_COLUMNS` per part file."""
    readable = slices.filter("file_records > 0").join(
        slices.filter("read_error IS NOT NULL"), "job_id", "left_anti"
    )
    is_small_file = f"records > 0 AND size_bytes < {SMALL_FILE_BYTES} AND reader = '{ANY_READER}' AND {_CAN_SHARE_SCAN}"
    if (
        assumes_legacy_calendar(slices.sparkSession)
        or slices.filter(is_small_file).count() <= FILES_PER_SCAN
    ):
        return _stage_with_spark_scans(readable, staging)

    parts = _stage_with_arrow(readable.filter(is_small_file), staging)
    # Both sides have about one row per file, so a broadcast join would not help.
    converted = parts.selectExpr("job_id", "source AS path").hint("merge")
    remaining = materialize(
        readable.join(converted, ["job_id", "path"], "left_anti"), "slices"
    )
    return parts.unionByName(_stage_with_spark_scans(remaining, staging))


def _stage_with_arrow(slices: DataFrame, staging: str) -> DataFrame:
    """Stage with PyArrow and return the parts of fully read files. Paths are never collected to the driver."""
    writers = (partial(_try_writer, write) for write in _arrow_writers(slices, staging))
    parts = materialize_concurrently(
        slices.sparkSession, _REPORT_FIELDS, writers
    ).select(*_PART_COLUMNS)
    return parts.join(
        parts.filter("read_error IS NOT NULL"), ["job_id", "source"], "left_anti"
    )


def _stage_with_spark_scans(slices: DataFrame, staging: str) -> DataFrame:
    """Stage each file, using Spark's Parquet source where possible, and return its parts or read error."""
    parts, remaining = _try_stage_slices(
        slices, f"if({_CAN_SHARE_SCAN}, schema_id, NULL)", SCHEMAS_PER_JOB, staging
    )
    if remaining.isEmpty():
        return parts

    # Fall back to PyArrow. Retry each Spark-only file in its own scan to isolate failures.
    retried_parts, failed = _try_stage_slices(
        remaining,
        f"if(reader = '{SPARK_ONLY}', concat(job_id, ' ', path), NULL)",
        1,
        staging,
    )
    error_expr = "concat('Only Spark reads the VARIANT or interval columns of ', path, ', and it refuses the file')"
    errors = failed.selectExpr("job_id", f"{error_expr} AS read_error")
    return parts.union(retried_parts).unionByName(errors, allowMissingColumns=True)


def _try_stage_slices(
    slices: DataFrame, scan: str, scans_per_job: int, staging: str
) -> tuple[DataFrame, DataFrame]:
    """Stage files in scans grouped by the `scan` expression. Where it is null, use PyArrow if supported.

    Returns the staged parts, and the slices of files that were not read or were scanned incompletely.
    """
    planned = slices.selectExpr(
        "*", f"{scan} AS scan", f"{strip_scheme_and_authority('path')} AS place"
    )
    uses_arrow = f"(scan IS NULL AND reader != '{SPARK_ONLY}')"
    writers = chain(
        _spark_writers(planned.filter("scan IS NOT NULL"), scans_per_job, staging),
        _arrow_writers(planned.filter(f"{uses_arrow} AND records > 0"), staging),
    )
    reports = materialize_concurrently(slices.sparkSession, _REPORT_FIELDS, writers)

    by_file = reports.filter("job_id IS NULL").groupBy(
        *aliased_columns(origin="substring_index(file, '@', 1)")
    )
    files = by_file.agg(
        *aliased_columns(
            scan="max(scan)",
            place=strip_scheme_and_authority(decoded("max(url)")),
            file_records="sum(line_count)",
            parts="collect_list(struct(bigint(substring_index(file, '@', -1)) AS position, path, line_count))",
        )
    )
    matched = planned.filter(f"NOT {uses_arrow}").join(
        files, ["scan", "place", "file_records"], "left"
    )
    checked = materialize(matched, "checked")
    scanned = checked.filter("first_group = 0").selectExpr(
        "job_id", "path AS source", "inline(parts)"
    )
    parts = (
        reports.filter("job_id IS NOT NULL")
        .select(*_PART_COLUMNS)
        .unionByName(scanned, allowMissingColumns=True)
    )
    return parts, checked.filter("parts IS NULL").select(*slices.columns)


def _try_writer(write: Callable[[str], None], reports: str) -> None:
    try:
        write(reports)
    except (PySparkException, Py4JJavaError) as error:
        _log.warning(
            "A scan failed, and its files will be read another way: %.300s", error
        )


def _spark_writers(
    slices: DataFrame, scans_per_job: int, staging: str
) -> Iterator[Callable[[str], None]]:
    """Yield writers that each convert a batch of scans in one Spark job. Reports are written only on success."""

    def convert(scans: Sequence[tuple], reports: str) -> None:
        lines = (
            _scan_lines(slices.sparkSession, *scan_key, paths)
            for scan_key, paths in scans
        )
        plan_line_file_writes(reduce(DataFrame.union, lines), staging).write.parquet(
            reports
        )

    for scans in batched(
        batch_paths_by_key(slices.filter("first_group = 0"), "scan", "schema"),
        scans_per_job,
    ):
        yield partial(_try_writer, partial(convert, scans))


def _scan_lines(
    spark: SparkSession, scan: str, schema: str, paths: Sequence[str]
) -> DataFrame:
    """Read same-schema files as JSON lines, one part per split. Only a file's first row has `scan` and `url`."""
    rows = scan_files(
        spark, paths, StructType.fromJson(json.loads(schema)), skip_damaged=True
    )
    records = rows.select(
        expr("struct(*) AS record"),
        rows.metadataColumn("_metadata").alias("at"),
        lit(scan),
    )
    return stringify_map_keys(
        records.toDF("record", "at", "scan"), "record"
    ).selectExpr(
        f"concat('{uuid.uuid4().hex}/', hex(xxhash64(at.file_path)), '@', at.file_block_start) AS file",
        "if(at.row_index = 0, scan, NULL) AS scan",
        "if(at.row_index = 0, at.file_path, NULL) AS url",
        f"{to_json('record')} AS line",
    )


def _arrow_writers(slices: DataFrame, staging: str) -> Iterator[Callable[[str], None]]:
    """Yield writers that each convert a batch of schemas in one Spark job. Unreadable slices get a `read_error`."""
    spark = slices.sparkSession
    slices_path = scratch_path(slices.sparkSession, "slices")
    slices.write.parquet(slices_path, partitionBy="schema_id")

    def read_schema_lines(layout: Row) -> DataFrame:
        partition_path = literal_path(f"{slices_path}/schema_id={layout.schema_id}")
        return _slice_lines(
            spark.read.schema(slices.schema).parquet(partition_path), layout
        )

    def convert(layouts: Sequence[Row], reports: str) -> None:
        plan_line_file_writes(
            reduce(DataFrame.union, map(read_schema_lines, layouts)), staging
        ).write.parquet(reports)

    layouts = slices.groupBy("schema_id").agg(
        *aliased_columns(schema="first(schema)", slices="count(1)", load="sum(load)")
    )
    for batch in batched(layouts.toLocalIterator(), SCHEMAS_PER_JOB):
        yield partial(convert, batch)


def _slice_lines(slices: DataFrame, layout: Row) -> DataFrame:
    """Read same-schema slices as JSON lines, with about one full slice per task.

    Part files are spread across subfolders because some file systems limit directory size.
    """
    num_partitions = min(
        layout.slices, max(task_slots(slices.sparkSession), math.ceil(layout.load))
    )
    file_expr = (
        "overlay(md5(concat_ws(' ', job_id, path, first_group)), '/', 3, 0) AS file"
    )
    with_metadata = slices.repartition(num_partitions).selectExpr(
        "*", "path AS source", "bigint(first_group) AS position", file_expr
    )
    metadata_cols = ["job_id", "source", "position", "file"]
    records = read_slices(
        with_metadata, StructType.fromJson(json.loads(layout.schema)), metadata_cols
    )
    return stringify_map_keys(records, "record").selectExpr(
        *metadata_cols, "read_error", f"{to_json('record')} AS line"
    )


def _results_per_job(
    uploads: DataFrame, slices: DataFrame, parts: DataFrame, output_root: str
) -> DataFrame:
    """Aggregate results per job. `record_count` sums its parts: 0 with files but no parts, null with no files."""
    footers = slices.selectExpr(
        "job_id", "if(skipped, NULL, 0L) AS line_count", "read_error", "skipped"
    )
    reports = uploads.unionByName(parts, allowMissingColumns=True).unionByName(
        footers, allowMissingColumns=True
    )
    totals = reports.groupBy("job_id").agg(
        *aliased_columns(
            root="min(root)",
            error="min(read_error)",
            record_count="sum(line_count)",
            skips="count_if(skipped)",
        )
    )
    return totals.selectExpr(
        "job_id",
        "CASE WHEN record_count IS NULL THEN 'missing_input' WHEN error IS NOT NULL THEN 'unreadable' END AS failure",
        "if(record_count IS NULL, concat('No file at the input path: ', root), error) AS error_message",
        "record_count",
        "skips AS skipped_files",
        f"{storage_path(output_root, output_key('job_id'))} AS folder",
    )


def _report_skipped(files: DataFrame, output_root: str, run_id: str) -> None:
    if not files.isEmpty():
        key_expr = f"concat('output/', job_id, '/skipped_files/{run_id}/part-', spark_partition_id(), '.json') AS key"
        lines = files.sortWithinPartitions("job_id").selectExpr(
            key_expr, f"{to_json('struct(path)')} AS line"
        )
        write_line_files(
            lines.selectExpr(f"{relative_path('key')} AS file", "line"), output_root
        )
