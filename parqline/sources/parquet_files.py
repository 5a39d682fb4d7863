"""Read many unrelated Parquet files at once, each with its own schema.

Each file is a row of a DataFrame. Tasks read the footers and split large files into slices of row
groups. A corrupt file produces an error row instead of failing the
Spark job shared by all the other files.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, repeat
from operator import itemgetter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parqline.functions.keys import is_parquet_name
from parqline.sources.arrow_types import to_spark_records
from parqline.sources.listing import list_under
from parqline.sources.parquet_layout import (
    Layout,
    has_legacy_nanoseconds,
    layout_key,
    infer_layout,
)
from parqline.sources.storage import open_file
from parqline.sources.tasks import (
    map_task_rows,
    repartition_work,
    to_batches,
    with_fields,
)

# A slice ends once it reaches this many records or this many uncompressed bytes.
SLICE_RECORDS = 250_000
SLICE_BYTES = 128 << 20

_BATCH_RECORDS = 8192
_BATCH_BYTES = 16 << 20
_READ_ERRORS = (
    OSError,
    ValueError,
    RecursionError,
    pa.ArrowException,
    PySparkException,
)

_SLICE_FIELDS = (
    "schema string, reader string, file_records bigint, repeated boolean, "
    "first_group int, group_count int, records bigint, load double, read_error string"
)


def list_data_files(uploads: DataFrame) -> DataFrame:
    """List the data files of each upload, given its path in column `root`.

    A single-file upload is included regardless of its name. In a folder upload, names that start
    with `_` or `.` are excluded as marker files unless they end in `.parquet`. Subfolders with those
    prefixes hold the writer's temporary files, so Parquet files in them are flagged as `skipped`.
    """
    files = list_under(uploads).where(
        f"name NOT RLIKE '(^|/)[_.]' OR {is_parquet_name('name')}"
    )
    return files.selectExpr("*", "name RLIKE '(^|/)[_.][^/]*/' AS skipped")


def slice_files(files: DataFrame, slice_records: int = SLICE_RECORDS) -> DataFrame:
    """Read the footer of every listed file and return its slices, at least one row per file.

    Adds the file's `schema` and `reader` (see `Layout`), `file_records`, and `repeated`, which flags duplicate
    entries in `files`. For each slice, adds `first_group`, `group_count`, `records`, and `load`,
    where 1 means a full slice. Unreadable files get a `read_error` instead, and skipped files get neither.
    """
    schema = with_fields(files.schema, _SLICE_FIELDS)
    sorted_files = repartition_work(files, "path").sortWithinPartitions(
        "path", "skipped"
    )
    return map_task_rows(
        sorted_files, partial(_read_footers, slice_records=slice_records), schema
    )


def compute_file_slices(
    path: str,
    slice_records: int = SLICE_RECORDS,
    layout_cache: dict[tuple, Layout] | None = None,
) -> list[dict]:
    """Return the slices of one file (see `slice_files`). `layout_cache` holds layouts inferred for earlier files."""
    layout_cache = {} if layout_cache is None else layout_cache
    try:
        with open_file(path) as source:
            parquet_file = _open_parquet(source)
            if (key := layout_key(parquet_file)) not in layout_cache:
                layout_cache[key] = infer_layout(parquet_file)
            slices = list(_slice_row_groups(parquet_file.metadata, slice_records))
    except _READ_ERRORS as error:
        return [{"read_error": _describe_error(path, error)}]
    file_metadata = {
        **layout_cache[key]._asdict(),
        "file_records": sum(file_slice["records"] for file_slice in slices),
    }
    return [file_slice | file_metadata for file_slice in slices]


def file_columns(slices: DataFrame) -> DataFrame:
    """Return one row per readable file, with a `columns` array of each column's `name` and `type`."""
    fields_expr = (
        "from_json(schema, 'fields array<struct<name:string,type:string>>').fields"
    )
    return slices.where("first_group = 0").selectExpr("*", f"{fields_expr} AS columns")


def read_slices(
    slices: DataFrame, record_type: StructType, labels: Sequence[str]
) -> DataFrame:
    """Read slices that share a schema into column `record`, preserving file order.

    Each slice starts with a header row containing only its `labels` columns, to avoid repeating them on
    every record. A slice that cannot be read in full ends with a row containing only a `read_error`.
    """
    schema = with_fields(slices.select(*labels).schema, "read_error string").add(
        "record", record_type
    )
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_slice in (row for batch in batches for row in batch.to_pylist()):
            yield from to_batches([file_slice], arrow_schema)
            try:
                for records in _read_slice(file_slice):
                    null_columns = [
                        pa.nulls(len(records), data_type)
                        for data_type in arrow_schema.types[:-1]
                    ]
                    yield pa.record_batch([*null_columns, records], schema=arrow_schema)
            except _READ_ERRORS as error:
                yield from to_batches(
                    [{"read_error": _describe_error(file_slice["path"], error)}],
                    arrow_schema,
                )

    return slices.select(
        *labels, "path", "first_group", "group_count", "records"
    ).mapInArrow(read_partition, schema)


def _open_parquet(source: pa.NativeFile, int96_unit: str = "us") -> pq.ParquetFile:
    return pq.ParquetFile(
        source,
        coerce_int96_timestamp_unit=int96_unit,
        page_checksum_verification=True,
        buffer_size=1 << 20,
    )


def _read_footers(files: Iterator[dict], slice_records: int) -> Iterator[dict]:
    layout_cache: dict[tuple, Layout] = {}
    for (path, skipped), entries in groupby(files, itemgetter("path", "skipped")):
        slices = (
            compute_file_slices(path, slice_records, layout_cache)
            if path and not skipped
            else [{}]
        )
        for index, file in enumerate(entries):
            file_metadata = {
                **file,
                "repeated": index > 0,
                "read_error": file["listing_error"],
            }
            yield from (file_metadata | file_slice for file_slice in slices)


def _slice_row_groups(footer: pq.FileMetaData, slice_records: int) -> Iterator[dict]:
    first_group, record_count, size_bytes = 0, 0, 0
    for end in range(1, footer.num_row_groups + 1):
        row_group = footer.row_group(end - 1)
        record_count = record_count + row_group.num_rows
        size_bytes = size_bytes + row_group.total_byte_size
        load = max(record_count / slice_records, size_bytes / SLICE_BYTES)
        if load >= 1 or end == footer.num_row_groups:
            yield {
                "first_group": first_group,
                "group_count": end - first_group,
                "records": record_count,
                "load": load,
            }
            first_group, record_count, size_bytes = end, 0, 0
    if not footer.num_row_groups:
        yield {"first_group": 0, "group_count": 0, "records": 0, "load": 0.0}


def _read_slice(file_slice: dict) -> Iterator[pa.StructArray]:
    row_groups = list(
        range(
            file_slice["first_group"],
            file_slice["first_group"] + file_slice["group_count"],
        )
    )
    records_read = 0
    with open_file(file_slice["path"]) as source:
        parquet_file = _open_parquet(source)
        if row_groups[-1] < parquet_file.num_row_groups:
            size_bytes = sum(
                parquet_file.metadata.row_group(index).total_byte_size
                for index in row_groups
            )
            batch_size = min(
                _BATCH_RECORDS,
                1 + _BATCH_BYTES * file_slice["records"] // (size_bytes + 1),
            )
            batches, nanosecond_batches = parquet_file.iter_batches(
                batch_size, row_groups, use_threads=False
            ), repeat(None)
            if has_legacy_nanoseconds(parquet_file):
                nanosecond_batches = _open_parquet(source, "ns").iter_batches(
                    batch_size, row_groups, use_threads=False
                )
            for batch, nanosecond_batch in zip(batches, nanosecond_batches):
                records_read += len(batch)
                yield to_spark_records(batch, parquet_file.schema, nanosecond_batch)
    if records_read != file_slice["records"]:
        raise ValueError(
            f"expected {file_slice['records']} records but found {records_read}"
        )


def _describe_error(path: str, error: Exception) -> str:
    return f"Not a readable Parquet file: {path}: {error}"
