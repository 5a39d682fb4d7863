"""Validate and parse JSON Lines text, given as `(object_key, line_no, line)` rows.

Lines are parsed map-side. Only counts and schemas are shuffled, never the raw text.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from parqline.functions import json_parsing as strict
from parqline.functions.keys import parent_folder
from parqline.functions.sql import pushdown_barrier, let, aliased_columns, quoted, text


def validate_parts(lines: DataFrame) -> DataFrame:
    """Count valid, blank and malformed lines per file, and report the first malformed line number."""
    line_type_expr = f"""CASE
        WHEN {strict.is_blank("line")} THEN 'blank'
        WHEN {strict.is_json_object("line")} THEN 'record'
        ELSE 'bad' END"""
    return (
        lines.selectExpr(
            "object_key", "line_no", pushdown_barrier(line_type_expr, "kind")
        )
        .groupBy("object_key")
        .agg(
            *aliased_columns(
                line_count="count(1)",
                record_lines="count_if(kind = 'record')",
                blank_lines="count_if(kind = 'blank')",
                bad_lines="count_if(kind = 'bad')",
                first_bad_line_no="min(line_no) FILTER (WHERE kind = 'bad')",
            )
        )
    )


def count_field_types(lines: DataFrame) -> DataFrame:
    """Count records by folder, top-level field and JSON type. Malformed lines are ignored."""
    with_folder = lines.selectExpr(f"{parent_folder('object_key')} AS folder", "line")
    fields = with_folder.selectExpr(
        "folder", f"inline({strict.parse_all_members('line')})"
    )
    type_counts = fields.groupBy(
        "folder", "key", *aliased_columns(json_type=strict.json_type("value"))
    ).count()
    return type_counts.selectExpr(
        "folder",
        f"{strict.as_string('key')} AS field_name",
        "json_type",
        "count AS records",
    )


def parse_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each line into the flat columns of `schema`, or flag it as `quarantined` and keep its `raw_line`.

    A line is valid if it is a single JSON object with at least one schema field, and every schema
    field present is null or matches its type. Values are not coerced: a quoted number is not numeric.
    """
    members = {field.name: strict.get_member("members", field.name) for field in schema}
    value_exprs = ", ".join(
        f"{strict.as_type(members[field.name], field.dataType)} AS {quoted(field.name)}"
        for field in schema
    )
    types_match = " AND ".join(
        f"({raw} IS NULL OR typed.{quoted(name)} IS NOT NULL)"
        for name, raw in members.items()
    )
    has_value = f"coalesce({', '.join(members.values())}) IS NOT NULL"
    has_schema_field = f"arrays_overlap(json_object_keys(line), array({', '.join(map(text, members))}))"
    is_valid = f"members IS NOT NULL AND {types_match} AND ({has_value} OR {has_schema_field} IS TRUE)"

    validated_expr = let(
        "typed", f"struct({value_exprs})", f"CASE WHEN {is_valid} THEN typed END"
    )
    record_expr = let("members", strict.parse_members("line", members), validated_expr)
    return lines.selectExpr("*", pushdown_barrier(record_expr, "record")).selectExpr(
        "object_key",
        "line_no",
        "record.*",
        "CASE WHEN record IS NULL THEN line END AS raw_line",
        "record IS NULL AS quarantined",
    )
