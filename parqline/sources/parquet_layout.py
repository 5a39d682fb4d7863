"""Infer a Parquet file's schema from its footer and determine which readers can read it losslessly."""

import json
import re
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from parqline.sources.arrow_types import to_spark_records

# Reader compatibility. Spark lacks the types in `arrow_types`, and PyArrow lacks VARIANT and Spark's intervals.
ANY_READER = "any"
SPARK_ONLY = "spark"
ARROW_ONLY = "arrow"

# Both readers support the file, but only Spark rebases its ancient dates from the Julian calendar.
SPARK_FIRST = "spark first"

_SPARK_VERSION_KEY = b"org.apache.spark.version"
_LEGACY_CALENDAR_KEYS = {
    b"org.apache.spark.legacyDateTime",
    b"org.apache.spark.legacyINT96",
}
_SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"
_SPARK_SUPPORTED_ANNOTATIONS = {
    "NONE",
    "STRING",
    "ENUM",
    "JSON",
    "BSON",
    "INT",
    "DATE",
    "DECIMAL",
    "TIMESTAMP",
}
_SPARK_ONLY_TYPE = re.compile(r"variant|interval [a-z]+( to [a-z]+)?")
_VARIANT_GROUP = re.compile(r"\(Variant(\(\d+\))?\) \{$", re.MULTILINE)


class Layout(NamedTuple):
    """A file's Spark `schema` as JSON, and its compatible `reader`."""

    schema: str
    reader: str


def layout_key(parquet_file: pq.ParquetFile) -> tuple:
    """Return a cache key that is equal only for files with the same layout."""
    schemas = (
        parquet_file.schema_arrow.remove_metadata(),
        _stored_schema(parquet_file),
        _get_declared_spark_schema(parquet_file),
    )
    return *schemas, _has_legacy_calendar(parquet_file)


def infer_layout(parquet_file: pq.ParquetFile) -> Layout:
    """Infer the file's schema and reader. Raises ValueError if neither reader can convert it losslessly."""
    inferred_schema = _record_type(parquet_file)
    declared_schema = _with_declared_types(
        inferred_schema, json.loads(_get_declared_spark_schema(parquet_file) or "null")
    )
    is_spark_compatible = not has_legacy_nanoseconds(parquet_file) and all(
        map(_is_supported_by_spark, parquet_file.schema)
    )
    if declared_schema != inferred_schema and is_spark_compatible:
        return Layout(declared_schema.json(), SPARK_ONLY)
    if declared_schema != inferred_schema or _VARIANT_GROUP.search(
        _stored_schema(parquet_file)
    ):
        raise ValueError(
            "VARIANT and interval columns need a file that Spark wrote and can read in full"
        )
    if not is_spark_compatible:
        return Layout(inferred_schema.json(), ARROW_ONLY)
    return Layout(
        inferred_schema.json(),
        SPARK_FIRST if _has_legacy_calendar(parquet_file) else ANY_READER,
    )


def has_legacy_nanoseconds(parquet_file: pq.ParquetFile) -> bool:
    """Return whether the file has INT96 timestamps that may use nanosecond precision. Spark writes microseconds."""
    return any(
        leaf.physical_type == "INT96" for leaf in parquet_file.schema
    ) and not _get_declared_spark_schema(parquet_file)


def _has_legacy_calendar(parquet_file: pq.ParquetFile) -> bool:
    """Return whether the file uses Julian dates or timestamps: written by Spark before 3.1, or flagged as legacy."""
    metadata = parquet_file.metadata.metadata or {}
    return metadata.get(
        _SPARK_VERSION_KEY, b"3.1"
    ) < b"3.1" or not _LEGACY_CALENDAR_KEYS.isdisjoint(metadata)


def _get_declared_spark_schema(parquet_file: pq.ParquetFile) -> bytes | None:
    """Return the footer's Spark schema only if Spark wrote the file, since other tools copy it into derived files."""
    footer = parquet_file.metadata
    return (
        (footer.metadata or {}).get(_SPARK_SCHEMA_KEY)
        if footer.created_by.startswith("parquet-mr")
        else None
    )


def _stored_schema(parquet_file: pq.ParquetFile) -> str:
    return str(parquet_file.schema).partition("\n")[2]


def _is_supported_by_spark(leaf: pq.ColumnSchema) -> bool:
    annotation = leaf.logical_type
    return (
        annotation.type in _SPARK_SUPPORTED_ANNOTATIONS
        and leaf.precision <= 38
        and "nanoseconds" not in str(annotation)
    )


def _record_type(parquet_file: pq.ParquetFile) -> StructType:
    """Convert the file's schema, as read by PyArrow, to Spark types.

    Spark rejects duplicate field names, and Arrow cannot serialize very deeply nested types. Both are
    validated here so that an error fails only this file.
    """
    schema = parquet_file.schema_arrow
    empty_batch = pa.record_batch(
        [pa.nulls(0, data_type) for data_type in schema.types], schema=schema
    )
    empty_records = to_spark_records(
        empty_batch,
        parquet_file.schema,
        empty_batch if has_legacy_nanoseconds(parquet_file) else None,
    )
    record_type = from_arrow_type(empty_records.type, prefer_timestamp_ntz=True)
    to_arrow_schema(
        StructType().add("record", record_type),
        error_on_duplicated_field_names_in_struct=True,
    )
    pa.record_batch({"record": empty_records}).serialize()
    return record_type.toNullable()


def _with_declared_types(inferred: DataType, declared: object) -> DataType:
    """Apply the VARIANT and interval types from Spark's declared schema to `inferred`.

    Nothing else is taken from the declared schema: it comes from an untrusted upload, and parsing it could execute code.
    """
    if isinstance(declared, str) and _SPARK_ONLY_TYPE.fullmatch(declared):
        return StructField.fromJson({"name": "", "type": declared}).dataType
    if not isinstance(declared, dict):
        return inferred
    if isinstance(inferred, ArrayType):
        return ArrayType(
            _with_declared_types(inferred.elementType, declared.get("elementType"))
        )
    if isinstance(inferred, MapType):
        key_type = _with_declared_types(inferred.keyType, declared.get("keyType"))
        return MapType(
            key_type,
            _with_declared_types(inferred.valueType, declared.get("valueType")),
        )
    if isinstance(inferred, StructType) and isinstance(
        fields := declared.get("fields"), list
    ):
        declared_types = {
            str(field.get("name")): field.get("type")
            for field in fields
            if isinstance(field, dict)
        }
        return StructType(
            [
                StructField(
                    field.name,
                    _with_declared_types(
                        field.dataType, declared_types.get(field.name)
                    ),
                )
                for field in inferred
            ]
        )
    return inferred
