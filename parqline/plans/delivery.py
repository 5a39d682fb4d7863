"""Serve converted output: previews, numbered lines, single-file exports and compaction.

`objects` is a listing of physical files with `object_key`, `path` and `size_bytes`. It comes from
`list_objects` for an entire store, or from `list_outputs` for specific jobs' output folders.
"""

from functools import partial

from pyspark.sql import DataFrame

from parqline.functions.display import preview_text
from parqline.functions.keys import (
    download_name,
    is_visible,
    parent_folder,
    relative_path,
    encode_path_segment,
    storage_path,
)
from parqline.functions.sql import aliased_columns, text
from parqline.model import HAS_OUTPUT_KEY, HAS_COMPLETED_OUTPUT
from parqline.operators.ordered import running_sum, scan
from parqline.operators.outputs import (
    IS_PART,
    NO_FILES_ERROR,
    NO_OUTPUT_ERROR,
    join_output_objects,
    resolve_outputs,
)
from parqline.operators.skew import lookup_join, materialize_if_large
from parqline.scratch import materialize, scratch_path
from parqline.sources.folders import exists, qualify_path
from parqline.sources.line_files import (
    BLOCK_BYTES,
    concatenate_files,
    count_lines,
    split_into_blocks,
    read_heads,
    read_lines,
    summarize_blocks,
    write_line_files,
)
from parqline.sources.listing import list_under, require_complete_listing
from parqline.sources.publish import write_folders

PREVIEW_LINES = 10
UNNAMED_EXPORT = "output.json"

# An output with more part files than this is split across tasks, regardless of its size.
PARTS_PER_READER = 256


def list_outputs(jobs: DataFrame, output_root: str) -> DataFrame:
    """List the objects in the jobs' output folders, deduplicated in case folders are nested."""
    return (
        _list_folders(jobs, output_root)
        .drop("output_key")
        .dropDuplicates(["object_key"])
    )


def count_output_lines(jobs: DataFrame, output_root: str) -> DataFrame:
    """Add `lines_written`, the actual line count of each job's output folder, or null if it has none."""
    parts = count_lines(_list_folders(jobs, output_root).filter(IS_PART))
    line_counts = parts.groupBy("output_key").agg(
        *aliased_columns(lines="sum(line_count)")
    )
    return jobs.join(line_counts, "output_key", "left").selectExpr(
        *jobs.columns,
        f"CASE WHEN {HAS_OUTPUT_KEY} THEN coalesce(lines, 0) END AS lines_written",
    )


def preview_outputs(
    job_ids: DataFrame,
    jobs: DataFrame,
    objects: DataFrame,
    max_lines: int = PREVIEW_LINES,
) -> DataFrame:
    """Return preview `content` or an `error` per distinct `job_id`, reading only the head of one part file."""
    resolved = resolve_outputs(job_ids, jobs, objects).selectExpr(
        "job_id", "error", "record_count", "first_part.path"
    )
    content = preview_text("head", "record_count", max_lines)
    return read_heads(resolved, max_lines).selectExpr(
        "job_id", "error", f"CASE WHEN error IS NULL THEN {content} END AS content"
    )


def numbered_lines(
    jobs: DataFrame, objects: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each job's raw output lines, with a 1-based `record_no` that runs across its part files.

    An output that fits in one block is read and numbered by one task in a single pass. For larger outputs,
    a first pass counts the lines per block to compute each block's line offset, so blocks can be read
    independently. The text is never shuffled in either case.
    """
    job_parts = join_output_objects(jobs, objects.filter(IS_PART))
    parts = materialize(
        job_parts.selectExpr("job_id", "object_key AS part_key", "path", "size_bytes"),
        "parts",
    )
    sizes = parts.groupBy("job_id").agg(
        *aliased_columns(bytes="sum(size_bytes)", parts="count(1)")
    )
    large_outputs = materialize(
        sizes.filter(f"bytes > {block_bytes} OR parts > {PARTS_PER_READER}"),
        "large-outputs",
    )

    blocks = split_into_blocks(parts, block_bytes)
    with_offsets = blocks.selectExpr("*", "0L AS lines_before")
    if not large_outputs.isEmpty():
        large_output_blocks = _with_line_offsets(
            lookup_join(blocks, large_outputs, ["job_id"], "left_semi")
        )
        with_offsets = lookup_join(
            with_offsets, large_outputs, ["job_id"], "left_anti"
        ).unionByName(large_output_blocks)
    lines = read_lines(with_offsets, ["job_id", "lines_before"], ["part_key"])
    return lines.selectExpr(
        "job_id", "lines_before + line_in_group AS record_no", "part_key", "line"
    )


def files_as_pieces(objects: DataFrame) -> DataFrame:
    """Convert a listing to the `pieces` input of `export_outputs` and `compact_parts`, one piece per file."""
    return objects.selectExpr(
        "object_key",
        "0L AS piece_no",
        "path",
        "size_bytes",
        "bigint(NULL) AS line_count",
    )


def spool_text(lines: DataFrame) -> DataFrame:
    """Write `(object_key, line_no, line)` rows to scratch files and return them as `pieces`.

    A single range sort orders the lines of every file. A large file is split into one piece per range
    partition it spans, which keeps the sort balanced across tasks.
    """
    sorted_lines = lines.repartitionByRange(
        "object_key", "line_no"
    ).sortWithinPartitions("object_key", "line_no")
    file_lines = sorted_lines.selectExpr(
        "concat(spark_partition_id(), '/', sha2(object_key, 256)) AS file",
        "object_key",
        "line_no AS piece_no",
        "line",
    )
    return write_line_files(file_lines, scratch_path(lines.sparkSession, "spool")).drop(
        "file"
    )


def filter_exportable_lines(jobs: DataFrame, lines: DataFrame) -> DataFrame:
    """Filter `lines` by `object_key` to those that `export_outputs` would export for these jobs."""
    files = lines.select("object_key").distinct().filter(is_visible("object_key"))
    parts = join_output_objects(
        jobs.filter(HAS_COMPLETED_OUTPUT).select("output_key").distinct(), files
    )
    return lookup_join(
        lines,
        materialize(parts.select("object_key"), "offered-parts"),
        ["object_key"],
        "left_semi",
    )


def download_outputs(
    job_ids: DataFrame, jobs: DataFrame, output_root: str, destination: str
) -> DataFrame:
    """Export the full output of each distinct `job_id` as a single file, like `export_outputs`.

    Job status is ignored, so the output of an earlier run stays available. A job without output
    gets an `error` instead of a file.
    """
    requested = materialize(
        job_ids.select("job_id").distinct().join(jobs, "job_id", "left"), "asked"
    )
    files = _export(
        requested.filter(HAS_OUTPUT_KEY),
        files_as_pieces(list_outputs(requested, output_root)),
        destination,
    )
    error_expr = f"CASE WHEN path IS NULL THEN if({HAS_OUTPUT_KEY}, '{NO_FILES_ERROR}', '{NO_OUTPUT_ERROR}') END AS error"
    return (
        requested.select("job_id", "output_key")
        .join(files, "job_id", "left")
        .selectExpr(*files.columns, error_expr)
    )


def export_outputs(
    jobs: DataFrame, pieces: DataFrame, destination: str, first_part_only: bool = False
) -> DataFrame:
    """Write each COMPLETED job's output to a single file, `<destination>/<job id>/<download name>`.

    Names are escaped as needed, and any previous export of the job is overwritten. Jobs are exported
    in parallel, but each file is written by one task, so consumers of very large outputs should read
    the part files instead. Returns one row per file, with its `path`, counts and `sha256`.
    """
    return _export(
        jobs.filter(HAS_COMPLETED_OUTPUT), pieces, destination, first_part_only
    )


def compact_parts(
    pieces: DataFrame, new_root: str, target_bytes: int = 128 << 20
) -> DataFrame:
    """Copy every folder to `new_root`, merging its part files in order into files of about `target_bytes`.

    Parts are never split: each is assigned to an output file by its starting byte offset within the
    folder. Returns one row per written file.
    """
    new_root = qualify_path(pieces.sparkSession, new_root)
    if exists(pieces.sparkSession, new_root):
        raise FileExistsError(
            f"Compaction writes to a new folder, but {new_root} exists"
        )
    parts = pieces.groupBy("object_key").agg(
        *aliased_columns(part_bytes="sum(size_bytes)", known_lines="sum(line_count)")
    )
    with_folder = parts.selectExpr("*", f"{parent_folder('object_key')} AS folder")
    running_totals = scan(
        with_folder,
        ["folder"],
        ["object_key"],
        {"bytes_so_far": running_sum("part_bytes")},
    )
    file_expr = relative_path("format_string('%spart-%012d.json', folder, file_no)")
    numbered = running_totals.selectExpr(
        "*", f"(bytes_so_far - part_bytes) DIV {target_bytes} AS file_no"
    )
    assignments = materialize(
        numbered.selectExpr("*", f"{file_expr} AS file"), "assigned"
    )

    written = concatenate_files(
        lookup_join(pieces, assignments, ["object_key"]),
        ["object_key", "piece_no"],
        new_root,
    )
    totals = assignments.groupBy("file", "folder", "file_no").agg(
        *aliased_columns(
            part_count="count(1)",
            first_part_key="min(object_key)",
            known_lines="sum(known_lines)",
        )
    )
    return totals.join(written, "file").selectExpr(
        "folder",
        "file_no",
        "part_count",
        "first_part_key",
        "coalesce(known_lines, line_count) AS line_count",
        "byte_count",
    )


def _with_line_offsets(blocks: DataFrame) -> DataFrame:
    """Add `lines_before`, the line count of the job's preceding blocks. Blocks without lines are dropped."""
    block_counts = materialize(
        summarize_blocks(blocks).drop("first_line", "last_line"), "blocks"
    )
    running_totals = scan(
        block_counts,
        ["job_id"],
        ["part_key", "block_start"],
        {"lines_so_far": running_sum("line_count")},
    )
    return running_totals.selectExpr(
        *blocks.columns, "lines_so_far - line_count AS lines_before"
    )


def _export(
    jobs: DataFrame, pieces: DataFrame, destination: str, first_part_only: bool = False
) -> DataFrame:
    destination = qualify_path(jobs.sparkSession, destination)
    exports = jobs.selectExpr(
        "job_id",
        "output_key",
        "record_count",
        f"coalesce({download_name('file_name')}, '{UNNAMED_EXPORT}') AS download_name",
    )
    file_expr = f"concat({encode_path_segment('job_id')}, '/', {encode_path_segment('download_name')})"
    exports = materialize(exports, "offered").selectExpr("*", f"{file_expr} AS file")
    contents = materialize_if_large(
        join_output_objects(exports, pieces.filter(IS_PART)), "contents"
    )
    if first_part_only:
        first_parts = contents.groupBy("job_id").agg(
            *aliased_columns(object_key="min(object_key)")
        )
        contents = contents.join(first_parts, ["job_id", "object_key"], "left_semi")
    contents = contents.unionByName(
        exports.filter("record_count = 0"), allowMissingColumns=True
    )

    write = partial(concatenate_files, contents, ["object_key", "piece_no"])
    written = write_folders(jobs.sparkSession, destination, write)
    totals = contents.groupBy("file", "job_id", "download_name").agg(
        *aliased_columns(
            part_count="count(DISTINCT object_key)", known_lines="sum(line_count)"
        )
    )
    return totals.join(written, "file").selectExpr(
        "job_id",
        "download_name",
        "part_count",
        "coalesce(known_lines, line_count) AS line_count",
        "byte_count",
        "sha256",
        f"concat({text(destination + '/')}, file) AS path",
    )


def _list_folders(jobs: DataFrame, output_root: str) -> DataFrame:
    root = storage_path(qualify_path(jobs.sparkSession, output_root), "output_key")
    folders = (
        jobs.filter(HAS_OUTPUT_KEY)
        .select("output_key")
        .distinct()
        .selectExpr("*", f"{root} AS root")
    )
    return require_complete_listing(list_under(folders)).selectExpr(
        "concat(output_key, '/', name) AS object_key",
        "output_key",
        "path",
        "size_bytes",
        "modified_at",
    )
