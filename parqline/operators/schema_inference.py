"""Infer read schemas from raw JSON Lines."""

from pyspark.sql import DataFrame

from parqline.functions.json_parsing import parse_variant
from parqline.functions.keys import parent_folder
from parqline.functions.sql import pushdown_barrier, aliased_columns
from parqline.scratch import materialize
from parqline.session import session_setting

# Values that represent doubles, but that the variant parser would treat as strings or reject.
_NON_FINITE = r'"NaN"|"-?Infinity"'
_VERY_LONG_NUMBER = r"(?=[-0-9.]{100})-?(?:0|[1-9]\d*+)(?:\.\d++)?"

# Maps type patterns in a variant schema to the DDL types used to read them.
_DDL_TYPE_REPLACEMENTS = {
    r"OBJECT<>": "VARIANT",
    r"OBJECT(?=<)": "STRUCT",
    r"VOID(?=[,>])": "STRING",
    r"DECIMAL\((?:[1-9]|1[0-5]),[0-9]+\)": "DOUBLE",
}

# Lookahead for an even number of remaining backticks, which means the match is outside a quoted field name.
_OUTSIDE_BACKTICKS = r"(?=(?:[^`]*+`[^`]*+`)*+[^`]*+\z)"


def infer_folder_schemas(lines: DataFrame) -> DataFrame:
    """Infer a nested Spark DDL `schema` that fits all records in each folder, from `(object_key, line)` rows.

    No sampling is used, and tasks merge their schemas before the shuffle. To avoid dropping values, numeric
    types are widened as needed, all-null fields become strings, and fields with conflicting types become
    VARIANT. Field names that differ only in case stay distinct; reading them requires
    `spark.sql.caseSensitive`. Lines that are not JSON objects are counted in `skipped_lines`, and a
    folder with only such lines has a null schema.
    """
    schema_aggs = aliased_columns(
        schema=f"CASE WHEN count(record) > 0 THEN {_normalize_schema_ddl('schema_of_variant_agg(record)')} END",
        records="count(record)",
        skipped_lines="count(1) - count(record)",
    )
    with session_setting(
        lines.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"
    ):
        parsed = lines.selectExpr(
            f"{parent_folder('object_key')} AS folder",
            pushdown_barrier(_parse_variant("line"), "record"),
        )
        return materialize(parsed.groupBy("folder").agg(*schema_aggs), "schemas")


def _parse_variant(line: str) -> str:
    """Parse `line` as a variant, replacing unsupported doubles with a placeholder.

    The regex replacement is a fallback, so most lines avoid its cost.
    """
    unsupported_double_pattern = (
        rf"(?<=[:,\[\s])(?:{_NON_FINITE}|{_VERY_LONG_NUMBER})(?=\s*[,}}\]])"
    )
    sanitized_line = f"regexp_replace({line}, r'{unsupported_double_pattern}', '0e0')"
    is_finite = (
        f"""NOT contains({line}, '"NaN"') AND NOT contains({line}, 'Infinity"')"""
    )
    return f"coalesce(CASE WHEN {is_finite} THEN {parse_variant(line)} END, {parse_variant(sanitized_line)})"


def _normalize_schema_ddl(schema: str) -> str:
    for pattern, replacement in _DDL_TYPE_REPLACEMENTS.items():
        schema = rf"regexp_replace({schema}, r'\b{pattern}{_OUTSIDE_BACKTICKS}', '{replacement}')"
    return schema
