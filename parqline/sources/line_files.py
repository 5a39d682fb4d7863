"""Read and write text files with exact file names and line order.

Spark's text sink generates its own file names, and its text source does not expose line positions.
Here Spark only assigns lines or byte ranges to tasks, which stream them directly.
"""

import hashlib
import io
from collections.abc import Iterator, Sequence
from contextlib import closing
from functools import partial
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from parqline.functions.sql import aliased_columns
from parqline.scratch import materialize
from parqline.sources.scans import (
    FILES_PER_SCAN,
    decoded,
    is_spark_safe_path,
    batch_paths_by_key,
    strip_scheme_and_authority,
    materialize_concurrently,
)
from parqline.sources.storage import create_file, open_file
from parqline.sources.tasks import (
    map_files,
    map_task_rows,
    repartition_work,
    to_batches,
    with_fields,
)

# Maximum bytes of a file that a task holds in memory at once, plus the remainder of the last line.
BLOCK_BYTES = 16 << 20

_LINES_PER_BATCH = 8192

# Buffer small blocks up to this size, because per-batch overhead exceeds the cost of reading a small file.
_READ_BUFFER_BYTES = 1 << 20

_IS_COMPRESSED = "(path RLIKE '(?i)[.](bz2|deflate|gz|gzip|lz4|lzo|snappy|zst|zstd)$')"


def write_line_files(lines: DataFrame, root: str) -> DataFrame:
    """Write each `line` to the path `file` under `root`, and return one row per file.

    This does not shuffle, so a file's rows must be contiguous and ordered within one partition. A
    null `file` continues the previous row's file, and a null `line` writes nothing. The result
    has `file`, `path`, `line_count`, `size_bytes` and the last non-null value of every other column.
    """
    return materialize(plan_line_file_writes(lines, root), "written")


def plan_line_file_writes(lines: DataFrame, root: str) -> DataFrame:
    """Build the lazy plan for `write_line_files`. The files are written each time it is evaluated."""
    metadata_df = lines.drop("line")
    schema = with_fields(
        metadata_df.schema, "path string, line_count bigint, size_bytes bigint"
    )
    arrow_schema = to_arrow_schema(schema)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks_by_file = groupby(_texts_by_file(batches), itemgetter(0))
        summaries = (
            _write_file(f"{root}/{file}", chunks) for file, chunks in chunks_by_file
        )
        return to_batches(summaries, arrow_schema)

    terminated_lines = lines.selectExpr(
        *metadata_df.columns, r"concat(line, '\n') AS line"
    )
    return terminated_lines.mapInArrow(write_partition, schema)


def concatenate_files(pieces: DataFrame, order: Sequence[str], root: str) -> DataFrame:
    """Concatenate the text files at `path`, sorted by `order`, into the path `file` under `root`.

    Only the file list is shuffled; contents are streamed from storage to storage. A row with a
    null path adds no content. Returns `file`, `line_count`, `byte_count` and `sha256`.
    """
    sorted_pieces = (
        repartition_work(pieces, "file")
        .sortWithinPartitions("file", *order)
        .select("file", "path")
    )
    schema = "file string, line_count bigint, byte_count bigint, sha256 string"
    return materialize(
        map_task_rows(sorted_pieces, partial(_concatenate, root=root), schema), "joined"
    )


def count_lines(files: DataFrame) -> DataFrame:
    """Add each file's `line_count`, given its `path` and `size_bytes`. Files without lines are dropped.

    Uses Spark's text source if the file list fits in one scan, except for paths it might misread. That
    source collects every file's path and status on the driver, so for longer lists the tasks count
    newlines directly and the text source only handles files that need decompression.
    """
    spark = files.sparkSession

    def write_line_counts(paths: Sequence[str], output_path: str) -> None:
        lines = spark.read.text(list(paths), lineSep="\n")
        lines.groupBy(
            *aliased_columns(url="_metadata.file_path")
        ).count().write.parquet(output_path)

    use_text_source = is_spark_safe_path("path")
    if files.count() > FILES_PER_SCAN:
        use_text_source = f"({_IS_COMPRESSED} AND {use_text_source})"
    text_source_files = files.where(use_text_source)
    direct_read_files = files.where(f"NOT {use_text_source}")
    count_jobs = (
        partial(write_line_counts, paths)
        for _, paths in batch_paths_by_key(text_source_files)
    )
    counts = materialize_concurrently(spark, "url string, count bigint", count_jobs)
    counts = counts.selectExpr(
        f"{strip_scheme_and_authority(decoded('url'))} AS _place", "count AS line_count"
    )
    counted_files = (
        text_source_files.selectExpr(
            "*", f"{strip_scheme_and_authority('path')} AS _place"
        )
        .join(counts, "_place")
        .drop("_place")
    )
    if direct_read_files.isEmpty():
        return counted_files
    # The text source finds no lines in a BOM-only file. Match that so results don't depend on the list's length.
    is_bom_only = (
        rf"size_bytes = 3 AND first_line = '\uFEFF' AND {is_spark_safe_path('path')}"
    )
    blocks = summarize_blocks(split_into_blocks(direct_read_files)).where(
        f"NOT ({is_bom_only})"
    )
    return counted_files.union(
        blocks.groupBy(*files.columns).agg(
            *aliased_columns(line_count="sum(line_count)")
        )
    )


def split_into_blocks(files: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Split each file (`path`, `size_bytes`) into one row per byte range, so large files can be read in parallel.

    A block contains the lines that start in the range [`block_start`, `block_end`).
    """
    block_start_expr = (
        f"explode(sequence(0L, size_bytes - 1, {block_bytes}L)) AS block_start"
    )
    return (
        files.where("size_bytes > 0")
        .selectExpr("*", block_start_expr)
        .selectExpr("*", f"block_start + {block_bytes}L AS block_end")
    )


def summarize_blocks(blocks: DataFrame) -> DataFrame:
    """Add each block's `line_count`, `first_line` and `last_line`. Blocks without lines are dropped."""
    schema = with_fields(
        blocks.schema, "line_count bigint, first_line string, last_line string"
    )
    return map_files(
        repartition_work(blocks, "path", "block_start"), _summarize_block, schema
    )


def read_lines(
    blocks: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each raw `line` with its 1-based `line_in_group` and its block's `keys` and `order` columns.

    Blocks are grouped by `keys`. A single task reads a group's files in `order` and numbers the lines consecutively.
    """
    passthrough_columns = [*keys, *order]
    schema = with_fields(
        blocks.select(*passthrough_columns).schema, "line_in_group bigint, line binary"
    )
    sorted_blocks = repartition_work(blocks, *keys).sortWithinPartitions(
        *passthrough_columns, "block_start"
    )
    raw_lines = sorted_blocks.mapInArrow(
        partial(_read_groups, keys=keys, schema=to_arrow_schema(schema)), schema
    )
    return raw_lines.selectExpr(
        *passthrough_columns, "line_in_group", "CAST(line AS STRING) AS line"
    )


def read_heads(files: DataFrame, count: int) -> DataFrame:
    """Add `head`, the first `count` lines of the file at `path`. The rest of the file is not read."""

    def read_head(file: dict) -> Iterator[dict]:
        head = []
        if file["path"] is not None:
            with _open_lines(file["path"]) as stream:
                head = [
                    _decode(line.removesuffix(b"\n")) for line in islice(stream, count)
                ]
        yield {**file, "head": head}

    return map_files(
        repartition_work(files),
        read_head,
        with_fields(files.schema, "head array<string>"),
    )


def split_batches_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split batches wherever column `file` changes, yielding `(file, batch slice)` pairs."""
    file = None
    for batch in batches:
        runs, start = pc.run_end_encode(batch["file"]), 0
        for name, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            file = name or file
            yield file, batch.slice(start, end - start)
            start = end


def _texts_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Buffer, int, dict]]:
    """Yield `(file name, text buffer, line count, metadata columns)` for each file in each batch."""
    file = None
    for batch in filter(len, batches):
        runs = pc.run_end_encode(batch["file"])
        cuts = np.concatenate(
            [[0], runs.run_ends[:-1].filter(runs.values[1:].is_valid()), [len(batch)]]
        )
        lines, bounds = _drop_nulls(batch["line"], cuts)
        metadata_columns = {
            name: _last_non_null_values(batch[name], cuts)
            for name in batch.column_names
            if name != "line"
        }
        for data, line_count, *values in zip(
            _slice_text_buffers(lines, bounds),
            np.diff(bounds).tolist(),
            *metadata_columns.values(),
        ):
            metadata = {
                name: value
                for name, value in zip(metadata_columns, values)
                if value is not None
            }
            file = metadata.get("file") or file
            yield file, data, line_count, metadata


def _drop_nulls(column: pa.Array, cuts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Drop nulls from `column` and remap the split offsets in `cuts` to the filtered array."""
    if not column.null_count:
        return column, cuts
    return column.drop_null(), np.searchsorted(np.flatnonzero(column.is_valid()), cuts)


def _last_non_null_values(column: pa.Array, cuts: np.ndarray) -> list:
    """Return the last non-null value in each segment delimited by `cuts`, or None if it has none."""
    values, bounds = _drop_nulls(column, cuts)
    return values.take(pa.array(bounds[1:] - 1, mask=np.diff(bounds) == 0)).to_pylist()


def _slice_text_buffers(strings: pa.Array, cuts: np.ndarray) -> list[pa.Buffer]:
    """Return one buffer per segment delimited by `cuts`. Arrow stores strings contiguously, so this is zero-copy."""
    if not len(strings):
        return [pa.py_buffer(b"")] * (len(cuts) - 1)
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64 if pa.types.is_large_string(strings.type) else np.int32
    )
    return [
        data.slice(start, end - start)
        for start, end in pairwise(offsets[strings.offset + cuts].tolist())
    ]


def _write_file(path: str, chunks: Iterator[tuple[str, pa.Buffer, int, dict]]) -> dict:
    summary = {"path": path, "line_count": 0, "size_bytes": 0}
    with create_file(path) as stream:
        for _, data, line_count, metadata in chunks:
            summary |= metadata
            summary["line_count"] += line_count
            summary["size_bytes"] += stream.write(data)
    return summary


def _concatenate(pieces: Iterator[dict], root: str) -> Iterator[dict]:
    for file, file_pieces in groupby(pieces, itemgetter("file")):
        digest = hashlib.sha256()
        line_count = 0
        byte_count = 0
        with create_file(f"{root}/{file}") as target:
            for data in (
                data
                for piece in file_pieces
                if piece["path"]
                for data in _read_with_trailing_newline(piece["path"])
            ):
                digest.update(data)
                line_count += data.count(b"\n")
                byte_count += target.write(data)
        yield {
            "file": file,
            "line_count": line_count,
            "byte_count": byte_count,
            "sha256": digest.hexdigest(),
        }


def _read_with_trailing_newline(path: str) -> Iterator[bytes]:
    """Yield a file's bytes, adding a trailing newline if missing so that concatenation does not merge lines."""
    ends_with_newline = True
    with open_file(path) as source:
        while data := source.read(min(BLOCK_BYTES, source.size())):
            ends_with_newline = data.endswith(b"\n")
            yield data
    if not ends_with_newline:
        yield b"\n"


def _open_lines(path: str) -> closing[io.BufferedReader]:
    return closing(io.BufferedReader(open_file(path), 1 << 16))


def _read_block(block: dict) -> bytes:
    """Read the lines that start in a block, each terminated by a newline."""
    with _open_lines(block["path"]) as stream:
        if block["block_start"]:
            stream.seek(block["block_start"] - 1)
            stream.readline()
        data = stream.read(
            max(0, min(block["block_end"], block["size_bytes"]) - stream.tell())
        )
        if data and not data.endswith(b"\n"):
            data += stream.readline().removesuffix(b"\n") + b"\n"
    return data


def _read_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    current_group, last_line_number = None, 0
    for batch in batches:
        buffered_blocks, buffered_bytes = [], 0
        for end, block in enumerate(batch.to_pylist(), start=1):
            if (block_group := [block[key] for key in keys]) != current_group:
                current_group, last_line_number = block_group, 0
            data = _read_block(block)
            line_count = data.count(b"\n")
            last_line_number = last_line_number + line_count
            buffered_bytes = buffered_bytes + len(data)
            buffered_blocks.append((data, line_count, last_line_number))
            if buffered_bytes >= _READ_BUFFER_BYTES or end == len(batch):
                yield from _line_batches(
                    batch[end - len(buffered_blocks) : end].select(schema.names[:-2]),
                    buffered_blocks,
                    schema,
                )
                buffered_blocks, buffered_bytes = [], 0


def _line_batches(
    block_metadata: pa.RecordBatch,
    blocks: Sequence[tuple[bytes, int, int]],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Yield batches of lines from `(data, line count, last line number)` blocks, each with a `block_metadata` row."""
    chunks, line_counts, last_line_numbers = zip(*blocks)
    lines = pc.split_pattern(pa.array([b"".join(chunks)]), b"\n").flatten()[:-1]
    cumulative_counts = np.cumsum(line_counts)
    line_offsets = np.array(last_line_numbers) - cumulative_counts
    for start in range(0, len(lines), _LINES_PER_BATCH):
        batch_lines = lines.slice(start, _LINES_PER_BATCH)
        positions = np.arange(len(batch_lines)) + start + 1
        block_indices = np.searchsorted(cumulative_counts, positions)
        yield pa.record_batch(
            [
                *block_metadata.take(block_indices).columns,
                positions + line_offsets[block_indices],
                batch_lines,
            ],
            schema=schema,
        )


def _summarize_block(block: dict) -> Iterator[dict]:
    if data := _read_block(block):
        first_line = data[: data.index(b"\n")]
        last_line = data[data.rfind(b"\n", 0, -1) + 1 : -1]
        yield {
            **block,
            "line_count": data.count(b"\n"),
            "first_line": _decode(first_line),
            "last_line": _decode(last_line),
        }


def _decode(line: bytes) -> str:
    return line.decode(errors="replace")
