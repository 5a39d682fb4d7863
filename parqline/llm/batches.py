"""Helpers for running NumPy code on size-bounded Arrow batches in Spark."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parqline.llm.arrays import lengths_to_offsets, batch_slices, run_starts

BATCH_BYTES = 1 << 20

# Per-row overhead added to the text size, so that batches of empty strings are also bounded.
_ROW_BYTES = 256


def map_batches(
    df: DataFrame,
    fields: str | StructType,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
) -> DataFrame:
    """Apply `func` with `mapInArrow`, converting the column lists it yields to batches with the schema `fields`."""
    schema = StructType.fromDDL(fields) if isinstance(fields, str) else fields
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            arrays = [
                column if isinstance(column, pa.Array) else pa.array(column, arrow_type)
                for column, arrow_type in zip(columns, arrow_schema.types, strict=True)
            ]
            yield pa.record_batch(arrays, names=arrow_schema.names)

    # PySpark resolves input columns by name, which fails for duplicate names and names containing a dot.
    names = [name.lower() for name in df.columns]
    safe_names = (
        name if name.isidentifier() and names.count(name) == 1 else f"_{i}"
        for i, name in enumerate(names)
    )
    return df.toDF(*safe_names).mapInArrow(process_partition, schema)


def with_computed_columns(
    df: DataFrame,
    input_columns: Sequence[str],
    fields: str,
    compute: Callable[..., Sequence],
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns defined by `fields` without a shuffle, replacing existing columns of the same name.

    `compute` receives one Arrow array per input column and returns one column per field. Each call
    processes approximately `batch_bytes` of the first input column.
    """
    added_schema = StructType.fromDDL(fields)
    names = [name.lower() for name in df.columns]
    passthrough_indices = [
        i
        for i, name in enumerate(names)
        if name not in map(str.lower, added_schema.names)
    ]
    input_indices = [names.index(name.lower()) for name in input_columns]

    def add_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in split_batches_by_size(batches, input_indices[0], batch_bytes):
            yield [
                *map(batch.column, passthrough_indices),
                *compute(*map(batch.column, input_indices)),
            ]

    return map_batches(
        df,
        StructType([df.schema[i] for i in passthrough_indices] + added_schema.fields),
        add_columns,
    )


def cache_per_worker[Value](spark: SparkSession, value: Value) -> Callable[[], Value]:
    """Return a getter for a copy of `value` shared by consecutive tasks on the same Python worker.

    Use this only for caching: workers retain broadcast values, but correctness must not depend on it.
    """
    cache = spark.sparkContext.broadcast({})
    return lambda: cache.value.setdefault("value", value)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str | int, batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds approximately `batch_bytes` bytes in `column`."""
    for batch in batches:
        for row_slice in batch_slices(
            byte_lengths(batch.column(column)) + _ROW_BYTES, batch_bytes
        ):
            yield batch[row_slice]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` into batches of about `target_rows` rows without splitting any group."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= target_rows and (
            last_group_start := run_starts(batch[key].to_numpy())[-1]
        ):
            yield pa.concat_batches([*buffer[:-1], batch[:last_group_start]])
            buffer = [batch[last_group_start:]]
    if buffer:
        yield pa.concat_batches(buffer)


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the size in bytes of each string or numeric list, treating nulls as empty."""
    if pa.types.is_list(values.type):
        return (
            values.value_lengths().fill_null(0).to_numpy().astype(np.int64)
            * values.type.value_type.byte_width
        )
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each string, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def as_strings(texts: pa.Array) -> list[str]:
    """Decode each value as UTF-8, replacing invalid bytes with U+FFFD and treating nulls as empty."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Build a ListArray by splitting `values` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
