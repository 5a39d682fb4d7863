"""Lossless JSON serialization and deserialization of records."""

import json
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    regexp_extract,
    struct,
    transform,
    transform_keys,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from parqline.functions.sql import to_ddl, options, quoted, text

# By default Spark omits null fields, truncates timestamps to milliseconds and uses the session time zone.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}

# The reader needs no timestamp formats: Spark's default parser preserves microseconds and is faster.
# These reader limits must be raised because the writer does not enforce them.
UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)
)

# Session config for `stringify_map_keys`. Parquet specifies that a duplicate map key takes its last value.
MAP_KEY_DEDUP_POLICY = ("spark.sql.mapKeyDedupPolicy", "LAST_WIN")

# Map key types whose string cast matches their JSON representation regardless of session config.
_SIMPLE_KEY_TYPES = (StringType, IntegralType, BooleanType, DateType)

# Serialized JSON size in bytes of each fixed-width type, including quotes.
_FIXED_WIDTHS = {DateType: 12, TimestampNTZType: 28, TimestampType: 29}


def to_json(value: str) -> str:
    """Serialize a struct, array or map as single-line JSON."""
    return f"to_json({value}, {options(LOSSLESS_JSON_OPTIONS)})"


def with_json_line(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add a `line` column containing `columns` serialized as a single-line JSON object."""
    struct_df = df.withColumn(
        "line", expr(f"struct({', '.join(map(quoted, columns))})")
    )
    return stringify_map_keys(struct_df, "line").withColumn(
        "line", expr(to_json("line"))
    )


def lowercase_unicode_escapes(document: str) -> str:
    """Lowercase the hex digits in JSON control character escapes to match web clients."""
    lowercased = document
    for digit in "ABCDEF":
        pattern = rf"r'(?<!\\)((?:\\\\)*+\\u00[01]){digit}'"
        lowercased = f"regexp_replace({lowercased}, {pattern}, '$1{digit.lower()}')"
    return rf"if(contains({document}, r'\u00'), {lowercased}, {document})"


def to_string_key_type(data_type: DataType) -> DataType:
    """Return a JSON-compatible version of `data_type` in which all map keys are strings."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, to_string_key_type(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(to_string_key_type(data_type.elementType))
    if isinstance(data_type, MapType):
        return MapType(StringType(), to_string_key_type(data_type.valueType))
    return data_type


def stringify_map_keys(df: DataFrame, column: str) -> DataFrame:
    """Recursively convert the map keys in `column` to strings, using their JSON value representation.

    Binary keys become base64, timestamps use UTC and structs become JSON objects, so distinct keys stay
    distinct. Fields are accessed by position because their names may come from an upload.
    """
    data_type = df.schema[column].dataType
    if not has_non_string_keys(data_type):
        return df
    value = col(quoted(column))
    if not all(
        isinstance(key_type, _SIMPLE_KEY_TYPES) for key_type in _key_types(data_type)
    ):
        value = _encode_map_keys(
            value.cast(_rename_fields_by_position(data_type)),
            _rename_fields_by_position(data_type),
        )
    return df.withColumn(column, value.cast(to_string_key_type(data_type)))


def has_non_string_keys(data_type: DataType) -> bool:
    """Check whether `data_type` contains a map with non-string keys at any depth."""
    return not all(
        isinstance(key_type, StringType) for key_type in _key_types(data_type)
    )


def cast_map_keys(value: str, data_type: DataType) -> str:
    """Cast the string map keys in `value` back to their types in `data_type`. Inverse of `stringify_map_keys`."""
    if "map<" not in data_type.simpleString():
        return value
    if isinstance(data_type, ArrayType):
        return f"transform({value}, element -> {cast_map_keys('element', data_type.elementType)})"
    if isinstance(data_type, MapType):
        map_expr = f"transform_values({value}, (key, item) -> {cast_map_keys('item', data_type.valueType)})"
        return f"transform_keys({map_expr}, (key, item) -> {_key_from_json(data_type.keyType)})"
    fields = (
        f"{text(field.name)}, {cast_map_keys(f'{value}.{quoted(field.name)}', field.dataType)}"
        for field in data_type
    )
    return f"CASE WHEN {value} IS NOT NULL THEN named_struct({', '.join(fields)}) END"


def _key_from_json(key_type: DataType) -> str:
    if isinstance(key_type, (StructType, ArrayType, MapType)):
        return cast_map_keys(
            f"from_json(key, {text(to_ddl(to_string_key_type(key_type)))})", key_type
        )
    return (
        "unbase64(key)"
        if isinstance(key_type, BinaryType)
        else f"CAST(key AS {key_type.simpleString()})"
    )


def _key_types(data_type: DataType) -> Iterator[DataType]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _key_types(field.dataType)
    elif isinstance(data_type, ArrayType):
        yield from _key_types(data_type.elementType)
    elif isinstance(data_type, MapType):
        yield data_type.keyType
        yield from _key_types(data_type.valueType)


def _rename_fields_by_position(data_type: DataType) -> DataType:
    """Rename struct fields by position, except inside map keys, where field names are serialized."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(f"_{i}", _rename_fields_by_position(field.dataType))
                for i, field in enumerate(data_type)
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_rename_fields_by_position(data_type.elementType))
    if isinstance(data_type, MapType):
        return MapType(
            data_type.keyType, _rename_fields_by_position(data_type.valueType)
        )
    return data_type


def _encode_map_keys(value: Column, data_type: DataType) -> Column:
    if not has_non_string_keys(data_type):
        return value
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: _encode_map_keys(element, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        fields = (
            _encode_map_keys(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        )
        return when(value.isNotNull(), struct(*fields))
    map_col = transform_values(
        value, lambda key, item: _encode_map_keys(item, data_type.valueType)
    )
    if isinstance(data_type.keyType, StringType):
        return map_col
    return transform_keys(map_col, lambda key, item: _to_unquoted_json(key))


def _to_unquoted_json(value: Column) -> Column:
    return regexp_extract(
        F.to_json(array(value), LOSSLESS_JSON_OPTIONS), r'(?s)\A\["?(.*?)"?\]\z', 1
    )


def json_line_bytes(fields: list[StructField]) -> str:
    """Compute the byte size of a record's JSON line, including the newline, mostly without serializing it."""
    name_bytes = sum(
        len(json.dumps(field.name, ensure_ascii=False).encode()) for field in fields
    )
    delimiter_bytes = 2 * len(fields) + 2
    value_sizes = (
        f"if({quoted(field.name)} IS NULL, 4, {_value_bytes(field)})"
        for field in fields
    )
    return " + ".join([f"{name_bytes + delimiter_bytes}L", *value_sizes])


def _value_bytes(field: StructField) -> str:
    value = quoted(field.name)
    data_type = field.dataType
    string_length = f"length(CAST({value} AS STRING))"
    json_length = f"octet_length({to_json(f'array({value})')}) - 2"
    if type(data_type) in _FIXED_WIDTHS:
        return str(_FIXED_WIDTHS[type(data_type)])
    if isinstance(data_type, (IntegralType, BooleanType)):
        return string_length
    if isinstance(data_type, StringType):
        return rf"""if({value} RLIKE r'["\\\x00-\x1f]', {json_length}, octet_length({value}) + 2)"""
    if isinstance(data_type, DoubleType):
        # Formatting doubles is slow, so compute the length directly for small values with at most two decimals.
        cents = f"rint({value} * 100)"
        return f"""CASE
            WHEN abs({value}) < 100 AND {cents} / 100 = {value}
                THEN 3 + int({value} < 0) + int(abs({value}) >= 10) + int(int({cents}) % 10 != 0)
            ELSE {string_length} + if({is_finite(value)}, 0, 2) END"""
    return json_length


def is_finite(number: str) -> str:
    """Check that `number` is not NaN or infinite, which JSON numbers cannot represent. Spark sorts NaN last."""
    return f"abs({number}) < double('Infinity')"
