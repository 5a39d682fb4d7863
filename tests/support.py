"""Test helpers for building small tables and comparing results against DuckDB."""

import math
import os
from collections import Counter
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parqline.operators.skew import GROUP_ROWS_SETTING
from parqline.sources.tables import SCHEMAS

START_TIME = datetime(2025, 3, 1, tzinfo=UTC)
UUID_PATTERN = r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"


def data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def at(**offset: float) -> datetime:
    return START_TIME + timedelta(**offset)


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts (missing columns are null). `schema` is DDL or a table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(SCHEMAS.get(schema, schema))
    )


def make_event(
    job_id: str,
    seq: int,
    status: str,
    minute: float | None = None,
    **attributes: object,
) -> dict:
    """Build a job log event, timestamped `seq` minutes after `START_TIME` by default."""
    return {
        "job_id": job_id,
        "seq": seq,
        "status": status,
        "event_at": at(minutes=seq if minute is None else minute),
        **attributes,
    }


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect `df` into a dict mapping `key`, which must be unique, to the value or values of `columns`."""
    rows = collect_dicts(df)
    by_key = {
        row[key]: (
            row[columns[0]]
            if len(columns) == 1
            else tuple(row[name] for name in columns)
        )
        for row in rows
    }
    assert len(by_key) == len(rows), f"{key} is not unique"
    return by_key


def evaluate(
    spark: SparkSession, expression: str, data_type: str, values: list
) -> list:
    """Evaluate a SQL expression over the `value` column for each of `values`, preserving input order."""
    df = frame(spark, f"place int, value {data_type}", list(enumerate(values)))
    results = collect_by_key(
        df.selectExpr("place", f"{expression} AS result"), "place", "result"
    )
    return [results[index] for index in range(len(values))]


def read_table_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def write_file(path: Path, content: bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def write_parquet(path: Path, columns: dict | pa.Table, **options: object) -> None:
    sink = pa.BufferOutputStream()
    pq.write_table(pa.table(columns), sink, **options)
    write_file(path, sink.getvalue().to_pybytes())


def read_file_tree(folder: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in sorted(folder.rglob("*"))
        if path.is_file()
    }


def read_part_lines(folder: Path) -> list[str]:
    """Read the lines of all files in `folder` in filename order, skipping hidden and metadata files."""
    parts = (
        content
        for name, content in read_file_tree(folder).items()
        if name[0] not in "._"
    )
    return b"".join(parts).decode().split("\n")[:-1]


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns and rows, including duplicates, in any row order. Floats use 11 significant digits."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    actual_counts, expected_counts = (
        Counter(map(_normalize_value, table.to_pylist()))
        for table in (actual, expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:3]}\nmissing: {missing[:3]}"


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, folder: str) -> None:
    assert_same_rows(actual, run_sql(sql, folder))


class ConcurrentQueryRunner(ThreadPoolExecutor):
    """Run the queries for a module's selected tests concurrently, each in its own Spark session.

    Query planning dominates runtime on small tables, so this is several times faster than running them sequentially.
    """

    def __init__(
        self,
        request: pytest.FixtureRequest,
        spark: SparkSession,
        folder: str,
        group_rows: str,
    ):
        super().__init__(max_workers=6)
        self.folder = folder
        tests = [
            test
            for test in request.session.items
            if test.module is request.module and "query" in test.fixturenames
        ]
        queries = dict.fromkeys(test.callspec.params["query"] for test in tests)
        self._results = {
            query: self.submit(self._run, query, spark.newSession(), group_rows)
            for query in queries
        }

    def result(self, query: Callable) -> pa.Table:
        return self._results[query].result()

    def _run(self, query: Callable, session: SparkSession, group_rows: str) -> pa.Table:
        session.conf.set(GROUP_ROWS_SETTING, group_rows)
        return query(session, self.folder).toArrow()


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        return tuple(
            (name, _normalize_value(field_value)) for name, field_value in value.items()
        )
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.11g}")
    return value
