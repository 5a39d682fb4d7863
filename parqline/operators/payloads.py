"""Profile and compare upload records before and after conversion.

`records` has an `input_key`, an optional `row_no`, and payload columns of any schema. All operators
aggregate before shuffling or partition by content, so a very large upload is distributed across all tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StructField,
    TimestampNTZType,
)

from parqline.functions.json_encoding import (
    is_finite,
    json_line_bytes,
    to_json,
    with_json_line,
)
from parqline.functions.sql import aliased_columns, quoted, text
from parqline.model import RECORD_POSITION_COLUMNS, payload_columns
from parqline.operators.components import connected_components
from parqline.operators.skew import lookup_join
from parqline.scratch import materialize

_FLOAT_TYPES = (FloatType, DoubleType)


def encode_records(records: DataFrame) -> DataFrame:
    """Return each record's position columns and its payload serialized as a JSON `line`."""
    return with_json_line(records, payload_columns(records.columns)).select(
        *RECORD_POSITION_COLUMNS, "line"
    )


def profile_columns(records: DataFrame) -> DataFrame:
    """Count nulls and non-finite values per upload and column, and compute the min and max of the rest."""

    def build_profile_aggs(field: StructField) -> dict[str, str]:
        column = quoted(field.name)
        data_type = field.dataType
        finite_predicate = (
            is_finite(column) if isinstance(data_type, _FLOAT_TYPES) else "true"
        )
        is_numeric = isinstance(data_type, NumericType)
        is_timestamp = isinstance(data_type, TimestampNTZType)
        return {
            "records": "count(1)",
            "null_count": f"count(1) - count({column})",
            "non_finite_count": f"count_if(NOT {finite_predicate})",
            "min_number": (
                f"double(min({column}) FILTER (WHERE {finite_predicate}))"
                if is_numeric
                else "double(NULL)"
            ),
            "max_number": (
                f"double(max({column}) FILTER (WHERE {finite_predicate}))"
                if is_numeric
                else "double(NULL)"
            ),
            "min_time": (
                f"min({column})" if is_timestamp else "CAST(NULL AS TIMESTAMP_NTZ)"
            ),
            "max_time": (
                f"max({column})" if is_timestamp else "CAST(NULL AS TIMESTAMP_NTZ)"
            ),
        }

    return _aggregate_per_upload_and_column(
        records,
        {field.name: build_profile_aggs(field) for field in _payload_fields(records)},
    )


def estimate_distinct_values(records: DataFrame, precision_bits: int = 13) -> DataFrame:
    """Estimate the distinct count per upload and column with a HyperLogLog sketch.

    The standard error is about `1.04 / sqrt(2 ** precision_bits)`, and small counts are nearly exact.
    """

    def build_cardinality_aggs(field: StructField) -> dict[str, str]:
        column = quoted(field.name)
        # Spark's hash normalizes NaNs and signed zeros, but does not support maps.
        hashable = (
            to_json(column) if "map<" in field.dataType.simpleString() else column
        )
        sketch = f"hll_sketch_agg(CASE WHEN {column} IS NOT NULL THEN xxhash64({hashable}) END, {precision_bits})"
        return {
            "non_null_count": f"count({column})",
            "distinct_estimate": f"least(hll_sketch_estimate({sketch}), count({column}))",
        }

    return _aggregate_per_upload_and_column(
        records,
        {
            field.name: build_cardinality_aggs(field)
            for field in _payload_fields(records)
        },
    )


def estimate_json_size(records: DataFrame) -> DataFrame:
    """Return each upload's record count and estimated JSON Lines size in bytes, without serializing it."""
    line_sizes = records.selectExpr(
        "input_key", f"{json_line_bytes(_payload_fields(records))} AS line_bytes"
    )
    return line_sizes.groupBy("input_key").agg(
        *aliased_columns(records="count(1)", estimated_bytes="sum(line_bytes)")
    )


def compare_records(
    source: DataFrame, converted: DataFrame, key: str = "input_key"
) -> DataFrame:
    """Compare the `payload` values of two DataFrames as multisets, per upload. Column `key` identifies the upload.

    Detects missing, duplicated and modified records even when the counts match. Grouping semantics
    apply: null equals null, NaN equals NaN and 0.0 equals -0.0.
    """
    combined = source.selectExpr(key, "payload", "true AS is_source").union(
        converted.selectExpr(key, "payload", "false AS is_source")
    )
    payload_counts = combined.groupBy(key, "payload").agg(
        *aliased_columns(wanted="count_if(is_source)", found="count_if(NOT is_source)")
    )
    totals = payload_counts.groupBy(key).agg(
        *aliased_columns(
            input_records="sum(wanted)",
            output_records="sum(found)",
            missing_records="sum(greatest(wanted - found, 0))",
            extra_records="sum(greatest(found - wanted, 0))",
        )
    )
    return totals.selectExpr("*", "missing_records = 0 AND extra_records = 0 AS intact")


def pack_payloads(records: DataFrame) -> DataFrame:
    """Return `(input_key, payload)` rows with the payload columns packed into one struct."""
    return records.selectExpr(
        "input_key",
        f"struct({', '.join(map(quoted, payload_columns(records.columns)))}) AS payload",
    )


def group_overlapping_uploads(
    records: DataFrame, link_predicate: str = "true"
) -> DataFrame:
    """Group uploads that share records, directly or transitively.

    Only rows matching the SQL expression `link_predicate` can link two uploads. A record found in
    many uploads links each of them to the one with the minimum `input_key`, avoiding pairwise edges.
    """
    edges = materialize(_shared_record_links(records.filter(link_predicate)), "links")
    components = connected_components(
        edges.selectExpr("input_key AS node", "root")
    ).toDF("input_key", "group_key")
    members = (
        records.select("input_key")
        .distinct()
        .join(
            edges.groupBy("input_key").agg(
                *aliased_columns(shared_records="sum(shared_records)")
            ),
            "input_key",
            "left",
        )
        .join(components, "input_key", "left")
        .selectExpr(
            "input_key", "coalesce(group_key, input_key) AS group_key", "shared_records"
        )
    )
    members_with_counts = lookup_join(
        members,
        components.groupBy("group_key").count(),
        ["group_key"],
        "left",
        probe=components,
    )
    return members_with_counts.selectExpr(
        "input_key",
        "group_key",
        "coalesce(count, 0) + 1 AS group_size",
        "coalesce(shared_records, 0) AS shared_records",
    )


def _shared_record_links(records: DataFrame) -> DataFrame:
    """Count `shared_records` per `input_key` and `root`, the minimum `input_key` that contains the record.

    Most records are unique. A first pass filters those out by shuffling only an 8-byte hash per record,
    and the remaining candidates are compared by value.
    """
    hashed = pack_payloads(records).selectExpr("*", "xxhash64(payload) AS digest")
    duplicate_hashes = materialize(
        hashed.groupBy("digest").count().filter("count > 1").select("digest"),
        "repeated",
    )
    payload_counts = hashed.groupBy("digest", "payload", "input_key").count()
    candidates = materialize(
        payload_counts.join(duplicate_hashes, "digest", "left_semi"), "holdings"
    )
    payload_roots = candidates.groupBy("payload").agg(
        *aliased_columns(root="min(input_key)", uploads="count(1)")
    )
    shared = lookup_join(candidates, payload_roots.filter("uploads > 1"), ["payload"])
    return shared.groupBy("input_key", "root").agg(
        *aliased_columns(shared_records="sum(count)")
    )


def _payload_fields(records: DataFrame) -> list[StructField]:
    return [records.schema[name] for name in payload_columns(records.columns)]


def _aggregate_per_upload_and_column(
    records: DataFrame, aggs_by_column: dict[str, dict[str, str]]
) -> DataFrame:
    """Aggregate all columns in a single pass, then unpivot to one row per upload and column."""
    structs = (
        f"struct({text(column)} AS column_name, {', '.join(f'{expr} AS {name}' for name, expr in aggs.items())})"
        for column, aggs in aggs_by_column.items()
    )
    wide = records.groupBy("input_key").agg(
        *aliased_columns(columns=f"array({', '.join(structs)})")
    )
    return wide.selectExpr("input_key", "inline(columns)")
