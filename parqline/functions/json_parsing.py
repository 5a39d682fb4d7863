"""Strict parsing of untrusted JSON.

`from_json` alone is too permissive to validate a line. Two workarounds make it strict:

* It stops after the first value and ignores trailing content. The line is therefore parsed inside an
  array, between two sentinels that contain its hash so that it cannot forge them. The array parses as
  [sentinel, value, sentinel] only if the line contains exactly one value.
* `1` and `"1"` are indistinguishable when read as strings, so every string in the line is first
  prefixed with a marker. In this module, a *member* is a value in that encoding: a marked string,
  the JSON text of any other type, or null.
"""

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from parqline.functions.json_encoding import UNLIMITED_JSON_OPTIONS
from parqline.functions.sql import to_ddl, let, options, quoted, text
from parqline.functions.times import parse_timestamp_ntz

_STRING_MARKER = "~"
_SENTINEL = "__seal__"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
    **UNLIMITED_JSON_OPTIONS,
}


def is_blank(line: str) -> str:
    return rf"{line} RLIKE r'^[ \t\r\n]*+\z'"


def is_json_object(line: str) -> str:
    """Check whether `line` is exactly one well-formed JSON object, ignoring surrounding whitespace."""
    return f"({_parse_single_object(line, line, f'struct<{_SENTINEL}:string>')} IS NOT NULL)"


def parse_object(line: str, schema: StructType) -> str:
    """Parse `line` into a struct. Return null unless it is exactly one JSON object readable with `schema`."""
    ddl_with_sentinel = to_ddl(
        StructType([*schema.fields, StructField(_SENTINEL, StringType())])
    )
    # Without this option Spark rejects the quoted "NaN" produced by its own writer.
    parsed = _parse_single_object(
        line, line, ddl_with_sentinel, allowNonNumericNumbers="true"
    )
    fields = ", ".join(f"{text(name)}, found.{quoted(name)}" for name in schema.names)
    return let(
        "found", parsed, f"CASE WHEN found IS NOT NULL THEN named_struct({fields}) END"
    )


def parse_variant(line: str) -> str:
    """Parse `line` into a variant. Return null unless it is exactly one JSON object.

    The variant parser is strict except for trailing content, so a single trailing sentinel is enough.
    """
    parsed = f"try_parse_json(concat('[', {line}, ',', xxhash64({line}), ']'))"
    sentinel_matches = f"try_variant_get(it, '$[1]', 'bigint') = xxhash64({line})"
    value = let(
        "it", parsed, f"CASE WHEN {sentinel_matches} THEN variant_get(it, '$[0]') END"
    )
    return rf"CASE WHEN {line} RLIKE r'^\s*+\{{' THEN {value} END"


def parse_members(line: str, names: Iterable[str]) -> str:
    """Parse the named members of `line` into a struct. Return null unless it is exactly one JSON object.

    Access members with `get_member`. Duplicate keys take the last value.
    """
    fields = ",".join(f"{quoted(_STRING_MARKER + name)}:string" for name in names)
    return _parse_single_object(
        line, _mark_strings(line), f"struct<{_SENTINEL}:string,{fields}>"
    )


def parse_all_members(line: str) -> str:
    """Parse `line` into an array of (key, value) members. Return null unless it is exactly one JSON object.

    Keys also carry the string marker. The parser retains duplicate keys, so only the last occurrence is kept.
    """
    entries = f"map_entries({_parse_single_object(line, _mark_strings(line), 'map<string,string>')})"
    has_unique_keys = "size(array_distinct(entries.key)) = size(entries)"
    is_last = "place + array_position(reverse(entries.key), entry.key) = size(entries)"
    return let(
        "entries",
        entries,
        f"if({has_unique_keys}, entries, filter(entries, (entry, place) -> {is_last}))",
    )


def get_member(parsed: str, name: str) -> str:
    """Extract a member from the result of `parse_members`."""
    return f"{parsed}.{quoted(_STRING_MARKER + name)}"


def get_nested_member(value: str, name: str) -> str:
    """Extract a nested member. Return null if the parent member is not an object."""
    return get_member(
        f"from_json({value}, {text(quoted(_STRING_MARKER + name) + ' string')})", name
    )


def json_type(value: str) -> str:
    """Return a member's JSON type: string, object, array, boolean, null or number."""
    return f"""CASE left(coalesce({value}, 'null'), 1)
        WHEN '{_STRING_MARKER}' THEN 'string'
        WHEN '{{' THEN 'object'
        WHEN '[' THEN 'array'
        WHEN 't' THEN 'boolean'
        WHEN 'f' THEN 'boolean'
        WHEN 'n' THEN 'null'
        ELSE 'number' END"""


def as_string(value: str) -> str:
    """Return a string member without its marker, or null for any other type."""
    return (
        f"CASE WHEN startswith({value}, '{_STRING_MARKER}') THEN substr({value}, 2) END"
    )


def as_type(value: str, data_type: DataType) -> str:
    """Cast a member to `data_type`. Return null if it does not match that type's JSON representation."""
    if isinstance(data_type, StringType):
        return as_string(value)
    if isinstance(data_type, BooleanType):
        return f"CASE {value} WHEN 'true' THEN true WHEN 'false' THEN false END"
    if isinstance(data_type, IntegralType):
        return f"try_cast({value} AS {data_type.simpleString()})"
    if isinstance(data_type, (FloatType, DoubleType)):
        # The parser returns a number that overflows a double as "Infinity", including the quotes.
        literals = [
            f"{_STRING_MARKER}NaN",
            f"{_STRING_MARKER}Infinity",
            f"{_STRING_MARKER}-Infinity",
            '"Infinity"',
            '"-Infinity"',
        ]
        is_non_finite = f"{value} IN ({', '.join(map(text, literals))})"
        number = f"if({is_non_finite}, btrim({value}, '{_STRING_MARKER}\"'), {value})"
        return f"try_cast({number} AS {data_type.simpleString()})"
    if isinstance(data_type, TimestampNTZType):
        return parse_timestamp_ntz(as_string(value))
    raise ValueError(f"Strict reading does not cover {data_type.simpleString()}")


def _mark_strings(line: str) -> str:
    return rf"""regexp_replace({line}, r'(?s)"((?:[^"\\]++|\\.)*+"?)', '"{_STRING_MARKER}$1')"""


def _parse_single_object(
    line: str, document: str, object_type: str, **json_options: str
) -> str:
    digest = f"string(xxhash64({line}))"
    sentinel = f"""concat('{{"{_SENTINEL}":"', {digest}, '"}}')"""
    wrapped = f"""concat('{{"items":[', {sentinel}, ',', {document}, ',', {sentinel}, ']}}')"""
    schema = text(f"items array<{object_type}>, rejected string")
    parsed = f"from_json({wrapped}, {schema}, {options(_STRICT_JSON_OPTIONS | json_options)})"
    sentinels_match = " AND ".join(
        f"get(it.items, {i}).{_SENTINEL} = {digest}" for i in (0, 2)
    )
    is_valid = f"it.rejected IS NULL AND size(it.items) = 3 AND {sentinels_match}"
    return let("it", parsed, f"CASE WHEN {is_valid} THEN get(it.items, 1) END")
