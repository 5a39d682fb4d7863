"""Lossless conversion of unsupported Parquet types to Spark-compatible types.

| Parquet type                     | Spark and JSON representation           |
| -------------------------------- | --------------------------------------- |
| nanosecond timestamp             | ISO string, 9 fractional digits         |
| INT96 timestamp                  | ISO string, 6 or 9 fractional digits    |
| Parquet INTERVAL                 | struct of months, days and milliseconds |
| time of day                      | ISO string at the source precision      |
| unsigned integer                 | next wider integer, or decimal(20)      |
| duration                         | integer count in the source unit        |
| UUID                             | canonical UUID string                   |
| decimal with precision above 38  | string                                  |
"""

from collections.abc import Callable
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import types

_MAX_DECIMAL_DIGITS = 38

_PRIMITIVE_CASTS = {
    pa.uint8(): pa.int16(),
    pa.uint16(): pa.int32(),
    pa.uint32(): pa.int64(),
    pa.uint64(): pa.decimal128(20, 0),
    pa.float16(): pa.float32(),
    pa.date64(): pa.date32(),
    pa.null(): pa.string(),
    pa.large_string(): pa.string(),
    pa.string_view(): pa.string(),
    pa.large_binary(): pa.binary(),
    pa.binary_view(): pa.binary(),
}


def to_spark_records(
    batch: pa.RecordBatch,
    parquet_schema: pq.ParquetSchema,
    nanos_batch: pa.RecordBatch | None = None,
) -> pa.StructArray:
    """Convert a record batch read from Parquet to a struct array of Spark-compatible types.

    `batch` holds INT96 timestamps in microseconds. To preserve full precision, also pass the same rows
    read in nanoseconds as `nanos_batch`. Those values overflow outside a range of a few centuries,
    but their sub-microsecond digits can still be recovered.
    """
    nanos_leaves = []

    def collect_leaf(leaf: pa.Array) -> pa.Array:
        nanos_leaves.append(leaf)
        return leaf

    if nanos_batch is not None:
        _convert(nanos_batch.to_struct_array(), collect_leaf)
    leaves = zip_longest(parquet_schema, nanos_leaves)
    return _convert(
        batch.to_struct_array(), lambda values: _convert_leaf(values, *next(leaves))
    )


def _convert(
    values: pa.Array, convert_leaf: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Recursively apply `convert_leaf` to each leaf array, in Parquet leaf column order."""
    dtype = values.type
    if isinstance(dtype, pa.UuidType):
        return _format_uuids(_convert(values.storage, convert_leaf))
    if isinstance(dtype, pa.BaseExtensionType):
        return _convert(values.storage, convert_leaf)
    if types.is_dictionary(dtype):
        return _convert(values.dictionary_decode(), convert_leaf)
    if not types.is_nested(dtype):
        return convert_leaf(values)

    if values.offset:
        values = pa.concat_arrays([values])
    null_mask = values.is_null()
    if types.is_struct(dtype):
        fields = [_convert(field, convert_leaf) for field in values.flatten()]
        return pa.StructArray.from_arrays(fields, names=dtype.names, mask=null_mask)
    if types.is_map(dtype):
        keys = _convert(values.keys, convert_leaf)
        items = _convert(values.items, convert_leaf)
        return pa.MapArray.from_arrays(values.offsets, keys, items, mask=null_mask)
    lists = values.cast(pa.list_(dtype.value_type))
    return pa.ListArray.from_arrays(
        lists.offsets, _convert(lists.values, convert_leaf), mask=null_mask
    )


def _convert_leaf(
    values: pa.Array, column_schema: pq.ColumnSchema, nanos_values: pa.Array | None
) -> pa.Array:
    dtype = values.type
    if types.is_decimal(dtype) or types.is_time(dtype):
        # A corrupt file can contain out-of-range values. Validating here limits the failure to that file.
        values.validate(full=True)
    if types.is_timestamp(dtype):
        # INT96 has no time zone, but writers, including Spark, use it to represent an instant.
        is_instant = dtype.tz is not None or column_schema.physical_type == "INT96"
        if column_schema.physical_type == "INT96" and nanos_values is not None:
            return _format_iso_times(
                values, _nanosecond_digits(values, nanos_values), "Z"
            )
        if dtype.unit == "ns":
            return _format_iso_times(values, "Z" if is_instant else "")
        return values.cast(pa.timestamp("us", "UTC" if is_instant else None))
    if types.is_time(dtype):
        return values.cast(pa.string())
    if types.is_duration(dtype):
        return values.cast(pa.int64())
    if types.is_decimal(dtype):
        fits_spark_decimal = dtype.precision <= _MAX_DECIMAL_DIGITS
        return values.cast(
            pa.decimal128(dtype.precision, dtype.scale)
            if fits_spark_decimal
            else pa.string()
        )
    if column_schema.converted_type == "INTERVAL":
        return _interval_parts(values)
    if types.is_fixed_size_binary(dtype):
        return values.cast(pa.binary())
    return values.cast(_PRIMITIVE_CASTS[dtype]) if dtype in _PRIMITIVE_CASTS else values


def _format_iso_times(timestamps: pa.Array, *suffixes: pa.Array | str) -> pa.Array:
    formatted = timestamps.cast(pa.timestamp(timestamps.type.unit)).cast(pa.string())
    if pc.any(pc.starts_with(formatted, "<")).as_py():
        raise ValueError("a timestamp lies outside the calendar")
    return pc.binary_join_element_wise(
        pc.replace_substring(formatted, " ", "T"), *suffixes, ""
    )


def _nanosecond_digits(microseconds: pa.Array, nanoseconds: pa.Array) -> pa.Array:
    """Return the three sub-microsecond digits, or an empty string if zero. The arithmetic wraps on overflow."""
    remainder = pc.subtract(
        nanoseconds.view(pa.int64()), pc.multiply(microseconds.view(pa.int64()), 1000)
    )
    return pc.if_else(
        pc.equal(remainder, 0), "", pc.ascii_lpad(remainder.cast(pa.string()), 3, "0")
    )


def _interval_parts(values: pa.Array) -> pa.Array:
    packed = b"".join(values.fill_null(bytes(12)).to_numpy(zero_copy_only=False))
    parts = np.frombuffer(packed, "<u4").reshape(-1, 3).T.astype(np.int64)
    return pa.StructArray.from_arrays(
        list(parts), ["months", "days", "milliseconds"], mask=values.is_null()
    )


def _format_uuids(values: pa.Array) -> pa.Array:
    packed = b"".join(values.fill_null(bytes(16)).to_numpy(zero_copy_only=False))
    hex_digits = np.frombuffer(packed.hex().encode(), "S1").reshape(-1, 32)
    uuid_strings = (
        np.insert(hex_digits, [8, 12, 16, 20], b"-", axis=1).view("S36").ravel()
    )
    return pa.array(
        uuid_strings, pa.string(), mask=values.is_null().to_numpy(zero_copy_only=False)
    )
