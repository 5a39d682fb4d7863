"""Tests for strict JSON Lines parsing against a reference implementation built on Python's json module."""

import json
import random
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import from_json, to_json
from pyspark.sql.types import StructType

from parqline.operators.schema_inference import infer_folder_schemas
from parqline.plans.loading import import_job_items, load_json_lines
from parqline.queries import output_text
from parqline.session import session_setting
from parqline.sources.tables import TRIP_PAYLOAD_SCHEMA, load_table
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    collect_by_key,
    data_dir,
    collect_dicts,
    frame,
    read_table_rows,
)

# Synthetic lines that pass and fail each validation rule. Many are intentionally malformed.
EDGE_CASE_LINES = [
    "",
    " \t\r\n",
    "\x0b",
    "{}",
    "[]",
    "null",
    "1",
    '"text"',
    '[{"vendor_code":1}]',
    ' {"vendor_code" : 1}\r\n',
    '\N{ZERO WIDTH NO-BREAK SPACE}{"vendor_code":1}',
    '{"vendor_code":1}{"vendor_code":2}',
    '{"vendor_code":1},{"vendor_code":2}',
    '{"vendor_code":1},{"__seal__":"1"}]}',
    '{"vendor_code":1}],"items":[{"vendor_code":2}',
    '{"vendor_code":1} // note',
    "{'vendor_code':1}",
    '{"vendor_code":01}',
    '{"vendor_code":1,}',
    '{"vendor_code":"1"}',
    '{"vendor_code":1.0}',
    '{"vendor_code":1e0}',
    '{"vendor_code":-0}',
    '{"vendor_code":2147483648}',
    '{"vendor_code":null}',
    '{"vendor_code":true}',
    '{"Vendor_Code":1}',
    '{"vendor\\u005fcode":1}',
    '{"vendor_code":"x","vendor_code":3}',
    '{"vendor_code":3,"vendor_code":null,"other":{"a":1,"a":[2]}}',
    '{"pickup_zone_id":9223372036854775807,"dropoff_zone_id":-9223372036854775808}',
    '{"pickup_zone_id":9223372036854775808}',
    '{"fare_amount":NaN}',
    '{"fare_amount":"NaN","tip_amount":"-Infinity","tolls_amount":7,"total_amount":1e400}',
    '{"fare_amount":"1.5"}',
    '{"fare_amount":"+Infinity"}',
    '{"fare_amount":0.1000000000000000055511151231257827}',
    '{"store_forward":1}',
    '{"store_forward":"~\\"a:\\\\","a.b":{},"":[],"__seal__":1,"rejected":false}',
    '{"store_forward":"raw\ttab"}',
    '{"store_forward":"\\x"}',
    '{"store_forward":"\\ud83d\\ude95 🚕"}',
    '{"pickup_at":"2025-03-09T02:30:00.1"}',
    '{"pickup_at":"2025-02-30T00:00:00"}',
    '{"pickup_at":"2025-01-01T00:00:00Z"}',
    '{"pickup_at":1700000000}',
    '{"vendor_code":1,"long":"' + '\\"' * 40_000 + '"}',
    '{"vendor_code":1,"digits":' + "7" * 1500 + "}",
]
JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    int: "number",
    float: "number",
    str: "string",
    list: "array",
    dict: "object",
}
TRIP_TYPES = dict(column.split() for column in TRIP_PAYLOAD_SCHEMA.split(", "))


def generate_mutated_lines(count):
    """Yield synthetic fuzz inputs by randomly inserting, deleting or replacing characters in edge-case lines."""
    rng = random.Random(5)
    for _ in range(count):
        line = rng.choice(
            [line for line in EDGE_CASE_LINES if len(line) < 200 and "\\ud" not in line]
        )
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(line))
            line = (
                line[:position]
                + rng.choice(["", *'{}[]",:\\ 01e.-n'])
                + line[position + rng.randint(0, 1) :]
            )
        yield line


@pytest.fixture(scope="module", params=["typical", "tricky", "empty"])
def folder(request, spark, empty_tables, tmp_path_factory):
    if request.param != "tricky":
        return data_dir("sf0.01") if request.param == "typical" else empty_tables
    rows = [
        (f"folder-{index // 2}/part", index, line)
        for index, line in enumerate([*EDGE_CASE_LINES, *generate_mutated_lines(3000)])
    ]
    path = tmp_path_factory.mktemp("lines")
    pq.write_table(make_arrow_table("output_text", rows), path / "output_text.parquet")
    return str(path)


def parse_json_object(line):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def cast_to_column_type(value, data_type):
    if value is None or (data_type == "string" and isinstance(value, str)):
        return value
    limit = {"int": 2**31, "bigint": 2**63}.get(data_type)
    if limit and type(value) is int and -limit <= value < limit:
        return value
    if data_type == "double" and (
        type(value) in (int, float) or value in ("NaN", "Infinity", "-Infinity")
    ):
        return float(value)
    if data_type == "timestamp_ntz" and re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?", str(value)
    ):
        return datetime.fromisoformat(value)
    raise ValueError(value)


def parse_trip(line):
    record = parse_json_object(line)
    if not record or not record.keys() & TRIP_TYPES.keys():
        return None
    try:
        return {
            name: cast_to_column_type(record.get(name), data_type)
            for name, data_type in TRIP_TYPES.items()
        }
    except ValueError:
        return None


def test_classifies_each_line_as_record_blank_or_malformed(spark, folder):
    parts = defaultdict(lambda: {"record": [], "blank": [], "bad": []})
    for row in read_table_rows(folder, "output_text"):
        category = (
            "blank"
            if not row["line"].strip(" \t\r\n")
            else "bad" if parse_json_object(row["line"]) is None else "record"
        )
        parts[row["object_key"]][category].append(row["line_no"])
    expected = {
        key: (
            sum(map(len, categories.values())),
            *map(len, categories.values()),
            min(categories["bad"], default=None),
        )
        for key, categories in parts.items()
    }
    result = output_text.output_validate(spark, folder)
    assert collect_by_key(result, *result.columns) == expected


def test_counts_fields_by_json_type(spark, folder):
    expected = Counter(
        (
            row["object_key"][: row["object_key"].rfind("/") + 1],
            name,
            JSON_TYPES[type(value)],
        )
        for row in read_table_rows(folder, "output_text")
        for name, value in (parse_json_object(row["line"]) or {}).items()
    )
    schema = "folder string, field_name string, json_type string, records bigint"
    assert_same_rows(
        output_text.output_field_census(spark, folder),
        make_arrow_table(schema, [(*key, n) for key, n in expected.items()]),
    )


def test_loads_only_lines_matching_schema(spark, folder):
    expected = [
        row | trip
        for row in read_table_rows(folder, "output_text")
        if (trip := parse_trip(row["line"]))
    ]
    schema = f"object_key string, line_no bigint, {TRIP_PAYLOAD_SCHEMA}"
    assert_same_rows(
        output_text.output_read_back(spark, folder), make_arrow_table(schema, expected)
    )


def test_invalid_lines_are_quarantined_unchanged(spark, folder, tmp_path):
    loaded = load_json_lines(
        load_table(spark, folder, "output_text"),
        StructType.fromDDL(TRIP_PAYLOAD_SCHEMA),
        tmp_path / "trips",
    )
    expected = [
        tuple(row.values())
        for row in read_table_rows(folder, "output_text")
        if not parse_trip(row["line"])
    ]
    assert_same_rows(
        loaded.quarantine,
        make_arrow_table(
            "object_key string, line_no bigint, raw_line string", expected
        ),
    )


def test_schema_inference_accounts_for_every_line(spark, folder):
    expected = defaultdict(lambda: [0, 0])
    for row in read_table_rows(folder, "output_text"):
        expected[row["object_key"].rpartition("/")[0] + "/"][
            parse_json_object(row["line"]) is None
        ] += 1
    inferred = collect_by_key(
        output_text.output_schema_infer(spark, folder),
        "folder",
        "records",
        "skipped_lines",
    )
    assert inferred == {name: tuple(counts) for name, counts in expected.items()}


def test_every_record_parses_with_inferred_folder_schema(spark):
    schemas = collect_by_key(
        output_text.output_schema_infer(spark, data_dir("sf0.01")), "folder", "schema"
    )
    lines_by_schema = defaultdict(list)
    for row in read_table_rows(data_dir("sf0.01"), "output_text"):
        if parse_json_object(row["line"]):
            lines_by_schema[schemas[row["object_key"].rpartition("/")[0] + "/"]].append(
                (row["line"],)
            )

    with session_setting(spark, "spark.sql.caseSensitive", "true"):
        for schema, lines in lines_by_schema.items():
            round_tripped = to_json(
                from_json("line", schema, {"mode": "FAILFAST"})
            ).alias("again")
            for row in collect_dicts(
                frame(spark, "line string", lines).select("line", round_tripped)
            ):
                assert json.loads(row["again"]).keys() >= {
                    name
                    for name, value in parse_json_object(row["line"]).items()
                    if value is not None
                }


def test_schema_inference_widens_types_and_merges_nested_fields(spark):
    folders = {
        "numbers/": [
            '{"a":1,"b":0.0,"c":"NaN"}',
            '{"a":2,"b":1.5,"c":0.5,"d":12345678901234567890.5}',
        ],
        "nested/": [
            '{"a":[{"x":1}],"b":null,"c":[],"d":{}}',
            '{"a":[{"y":true},null]}',
        ],
        "conflict/": ['{"a":1,"a":{"b":1}}', '{"a":"text","OBJECT<VOID>":1,"VOID":1}'],
        "junk/": ["[1]"],
    }
    lines = frame(
        spark,
        "output_text",
        [(f"{name}part", 1, line) for name, lines in folders.items() for line in lines],
    )
    assert collect_by_key(infer_folder_schemas(lines), "folder", "schema") == {
        "numbers/": "STRUCT<a: BIGINT, b: DOUBLE, c: DOUBLE, d: DECIMAL(21,1)>",
        "nested/": "STRUCT<a: ARRAY<STRUCT<x: BIGINT, y: BOOLEAN>>, b: STRING, c: ARRAY<STRING>, d: VARIANT>",
        "conflict/": "STRUCT<`OBJECT<VOID>`: BIGINT, VOID: BIGINT, a: VARIANT>",
        "junk/": None,
    }


def test_import_keeps_valid_attributes_and_quarantines_malformed_job_items(
    spark, tmp_path
):
    # Synthetic job items, some intentionally malformed.
    items = {
        "repeated": '{"status":{"S":"old"},"status":{"S":"x","S":"new"},"fileSize":{"N":"007"}}',
        "mistyped": '{"status":{"S":7},"fileSize":{"N":7},"createdAt":{"S":"2025-01-01T00:00:00"}}',
        "nested text": '{"status":"{\\"S\\":\\"x\\"}"}',
        "trailing": '{"status":{"S":"x"}},',
    }
    loaded = import_job_items(
        frame(spark, "job_items", list(items.items())), tmp_path / "jobs"
    )
    assert collect_by_key(
        loaded.table, "job_id", "status", "file_size", "created_at"
    ) == {
        "repeated": ("new", 7, None),
        "mistyped": (None, None, datetime(2025, 1, 1, tzinfo=UTC)),
        "nested text": (None, None, None),
    }
    assert collect_by_key(loaded.quarantine, "job_id", "raw_item") == {
        "trailing": items["trailing"]
    }
