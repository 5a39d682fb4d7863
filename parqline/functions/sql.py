"""Helpers for building SQL literals, identifiers and expressions for use with the DataFrame API."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, DataType, MapType, StructType


def quoted(name: str) -> str:
    """Quote a column name. Reject `${...}`, which Spark would substitute with a config value or secret."""
    if "${" in name:
        raise ValueError(f"Rename the column {name!r} first")
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Build a string literal. `$` is escaped to prevent Spark's `${...}` variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def instant(timestamp: datetime | None) -> str:
    """Build a literal from a timezone-aware `timestamp`, or return `current_timestamp()` for None."""
    if timestamp is None:
        return "current_timestamp()"
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} has no time zone")
    return f"TIMESTAMP'{timestamp.isoformat()}'"


def options(values: Mapping[str, str]) -> str:
    """Build a map literal for the options argument of `to_json` and `from_json`."""
    return (
        "map("
        + ", ".join(f"{text(name)}, {text(value)}" for name, value in values.items())
        + ")"
    )


def to_ddl(data_type: DataType) -> str:
    """Convert a data type to a DDL string with quoted field names."""
    if isinstance(data_type, StructType):
        return f"struct<{','.join(f'{quoted(field.name)}:{to_ddl(field.dataType)}' for field in data_type)}>"
    if isinstance(data_type, ArrayType):
        return f"array<{to_ddl(data_type.elementType)}>"
    if isinstance(data_type, MapType):
        return f"map<{to_ddl(data_type.keyType)},{to_ddl(data_type.valueType)}>"
    return data_type.simpleString()


def aliased_columns(**expressions: str) -> list[Column]:
    """Build one aliased Column per keyword, for methods like `agg` and `groupBy` that do not accept SQL strings."""
    return [
        expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def let(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` in the expression `body`, evaluating `value` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def pushdown_barrier(expression: str, name: str) -> str:
    """Alias an expensive `expression` as `name` for `selectExpr`, blocking predicate pushdown.

    Spark inlines a regular column's expression into every filter pushed below the projection, but does
    not push filters on a generator's output below the generator.
    """
    return f"explode(array({expression})) AS {name}"


def last_non_null(column: str, order_by: str = "seq") -> str:
    """Build an aggregate returning the last non-null value of `column`, ordered by `order_by`."""
    return f"max_by({column}, {order_by}) FILTER (WHERE {column} IS NOT NULL)"


def exact_sum(column: str) -> str:
    """Build an overflow-safe sum of 64-bit integers that returns 0 when there are no values."""
    return f"coalesce(sum(CAST({column} AS DECIMAL(38,0))), 0)"
