"""Tests for JSON serialization: exact output text and lossless round trips."""

import base64
import json
import math
from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from parqline.plans.conversion import ConversionError, convert_dataset, convert_folder
from parqline.queries.conversion import json_encode
from parqline.queries.jobs import JOB_LIST_SQL, job_list_json
from parqline.session import session_setting
from parqline.sources.json_lines import read_json_lines, write_json_lines
from tests.support import (
    collect_by_key,
    collect_dicts,
    read_part_lines,
    run_sql,
    read_table_rows,
    write_file,
    write_parquet,
)

SAMPLE_TIMESTAMP = datetime(2025, 1, 2, 3, 4, 5, 123456)

# Column name -> (Arrow type, sample value, expected JSON).
COMMON_TYPES = {
    "int64": (pa.int64(), 2**63 - 1, "9223372036854775807"),
    "uint32": (pa.uint32(), 2**32 - 1, "4294967295"),
    "uint64": (pa.uint64(), 2**64 - 1, "18446744073709551615"),
    "bool": (pa.bool_(), True, "true"),
    "float": (pa.float32(), 0.1, "0.1"),
    "doubles": (
        pa.list_(pa.float64()),
        [1e7, -0.0, math.nan, -math.inf, None],
        '[1.0E7,-0.0,"NaN","-Infinity",null]',
    ),
    "decimal": (pa.decimal128(38, 10), Decimal("1.5"), "1.5000000000"),
    "text": (pa.large_string(), 'a\n"é"', r'"a\n\"é\""'),
    "category": (pa.dictionary(pa.int8(), pa.string()), "x", '"x"'),
    "bytes": (pa.binary(2), b"\x00\xff", '"AP8="'),
    "date": (pa.date32(), date(2025, 1, 2), '"2025-01-02"'),
    "wall clock": (
        pa.timestamp("us"),
        SAMPLE_TIMESTAMP,
        '"2025-01-02T03:04:05.123456"',
    ),
    "in.stant": (
        pa.timestamp("ms", "Asia/Tokyo"),
        SAMPLE_TIMESTAMP.replace(tzinfo=UTC),
        '"2025-01-02T03:04:05.123000Z"',
    ),
    "str`uct": (
        pa.struct({"a b": pa.int8(), "c": pa.string()}),
        {"a b": 1},
        '{"a b":1,"c":null}',
    ),
    "by number": (
        pa.map_(pa.int32(), pa.string()),
        [(1, "a"), (2, None)],
        '{"1":"a","2":null}',
    ),
    "${env:HOME}": (pa.map_(pa.int8(), pa.int8()), [(1, 2)], '{"1":2}'),
    "by day": (
        pa.map_(pa.date32(), pa.large_list(pa.int8())),
        [(date(2025, 1, 2), [])],
        '{"2025-01-02":[]}',
    ),
    "by bytes": (
        pa.map_(pa.binary(), pa.int8()),
        [(b"\xff", 0), (b"\xff", 1), (b"\xfe", 2)],
        '{"/w==":1,"/g==":2}',
    ),
    "by instant": (
        pa.list_(pa.map_(pa.timestamp("us", "UTC"), pa.int8())),
        [[(datetime(2025, 11, 2, hour, tzinfo=UTC), hour) for hour in (4, 5)]],
        '[{"2025-11-02T04:00:00.000000Z":4,"2025-11-02T05:00:00.000000Z":5}]',
    ),
    "by struct": (
        pa.map_(pa.struct({"a": pa.string()}), pa.int8()),
        [({"a": None}, 1), ({"a": "null"}, 2)],
        r'{"{\"a\":null}":1,"{\"a\":\"null\"}":2}',
    ),
}
ARROW_ONLY_TYPES = {
    "nanos": (pa.timestamp("ns"), -211, '"1969-12-31T23:59:59.999999789"'),
    "zoned nanos": (
        pa.list_(pa.timestamp("ns", "Asia/Tokyo")),
        [0, None],
        '["1970-01-01T00:00:00.000000000Z",null]',
    ),
    "time": (
        pa.struct({"at": pa.time64("us")}),
        {"at": time(1, 2, 3)},
        '{"at":"01:02:03.000000"}',
    ),
    "duration": (pa.duration("us"), timedelta(seconds=5), "5000000"),
    "half": (pa.float16(), np.float16(0.5), "0.5"),
    "wide": (pa.decimal256(50, 1), Decimal("9" * 49 + ".5"), f'"{"9" * 49}.5"'),
    "uuid": (pa.uuid(), bytes(range(16)), '"00010203-0405-0607-0809-0a0b0c0d0e0f"'),
    "nothing": (pa.null(), None, "null"),
    "NOTHING": (
        pa.map_(pa.uint64(), pa.time32("ms")),
        [(2**64 - 1, time(1))],
        '{"18446744073709551615":"01:00:00.000"}',
    ),
}


def write_typed_file(path, columns):
    """Write a Parquet file with one populated row and one all-null row, and return the expected JSON lines."""
    write_parquet(
        path,
        {
            name: pa.array([value, None], arrow_type)
            for name, (arrow_type, value, _) in columns.items()
        },
    )
    values = ",".join(
        f'"{name}":{expected}' for name, (_, _, expected) in columns.items()
    )
    return [
        "{" + values + "}",
        "{" + ",".join(f'"{name}":null' for name in columns) + "}",
    ]


def convert_with_each_reader(log, file):
    """Return the lines from direct conversion, Spark's bulk reader and PyArrow (forced by a hidden file name)."""
    folder = file.parent
    write_file(folder / "_hidden", file.read_bytes())
    convert_dataset("direct", file, folder, log)
    convert_folder(log.spark, "by-spark", file, folder)
    convert_folder(log.spark, "by-arrow", folder / "_hidden", folder)
    return [
        read_part_lines(folder / f"output/{job_id}/output.json")
        for job_id in ("direct", "by-spark", "by-arrow")
    ]


@pytest.mark.parametrize(
    "columns", [COMMON_TYPES, ARROW_ONLY_TYPES], ids=["common", "foreign"]
)
def test_all_readers_produce_identical_json_for_every_type(log, tmp_path, columns):
    expected = write_typed_file(tmp_path / "in.parquet", columns)
    assert convert_with_each_reader(log, tmp_path / "in.parquet") == [expected] * 3


def test_all_readers_agree_on_nested_records_across_batches_and_row_groups(
    log, awkward_tables, tmp_path
):
    messages = pa.concat_tables(
        [pq.read_table(f"{awkward_tables}/meter_messages.parquet")] * 250
    )
    write_parquet(tmp_path / "in.parquet", messages, row_group_size=4999)
    direct_lines, spark_lines, arrow_lines = convert_with_each_reader(
        log, tmp_path / "in.parquet"
    )
    assert (
        len(direct_lines) == len(messages)
        and direct_lines == spark_lines == arrow_lines
    )


def test_int96_timestamps_serialize_as_utc_without_overflow(spark, tmp_path):
    columns = {"id": [1], "at": pa.array([[{"when": datetime(9999, 1, 1)}]])}
    write_parquet(
        tmp_path / "in.parquet",
        columns,
        use_deprecated_int96_timestamps=True,
        store_schema=False,
    )
    convert_folder(spark, "job", tmp_path / "in.parquet", tmp_path)
    assert read_part_lines(tmp_path / "output/job/output.json") == [
        '{"id":1,"at":[{"when":"9999-01-01T00:00:00.000000Z"}]}'
    ]


def test_int96_timestamps_keep_nanosecond_precision(log, tmp_path):
    columns = {"at": pa.array([20_123_456_789, -999, None], pa.timestamp("ns"))}
    write_parquet(
        tmp_path / "in.parquet", columns, use_deprecated_int96_timestamps=True
    )
    convert_dataset("job", tmp_path / "in.parquet", tmp_path, log)
    assert [
        json.loads(line)["at"]
        for line in read_part_lines(tmp_path / "output/job/output.json")
    ] == [
        "1970-01-01T00:00:20.123456789Z",
        "1969-12-31T23:59:59.999999001Z",
        None,
    ]


def test_variants_and_intervals_convert_with_spark_and_fail_with_pyarrow(
    spark, log, tmp_path
):
    select_list = """parse_json('{"a":1}') AS v, array(INTERVAL 3 DAYS) AS d, INTERVAL 2 YEARS AS y"""
    spark.sql(f"SELECT {select_list}").write.parquet(f"{tmp_path}/in")
    (file,) = tmp_path.glob("in/part-*")
    write_file(tmp_path / "in/[copy].parquet", file.read_bytes())
    expected_line = """{"v":{"a":1},"d":["INTERVAL '3' DAY"],"y":"INTERVAL '2' YEAR"}"""
    for job_id, source, copies in [("file", file, 1), ("folder", tmp_path / "in", 2)]:
        convert_dataset(job_id, source, tmp_path, log)
        assert (
            read_part_lines(tmp_path / f"output/{job_id}/output.json")
            == [expected_line] * copies
        )

    write_file(tmp_path / "_hidden.parquet", file.read_bytes())
    with pytest.raises(
        ConversionError, match="Only Spark reads the VARIANT or interval columns"
    ):
        convert_dataset("hidden", tmp_path / "_hidden.parquet", tmp_path, log)


def test_native_parquet_intervals_keep_months_days_and_milliseconds(log, tmp_path):
    duckdb.sql(
        "SELECT unnest([INTERVAL '14 months 3 days 5 seconds', NULL]) AS i"
    ).write_parquet(f"{tmp_path}/in")
    convert_dataset("job", tmp_path / "in", tmp_path, log)
    assert read_part_lines(tmp_path / "output/job/output.json") == [
        '{"i":{"months":14,"days":3,"milliseconds":5000}}',
        '{"i":null}',
    ]


def matches_arrow_value(parsed, value, arrow_type):
    """Return whether a JSON value, parsed with floats as Decimal, matches the Arrow value."""
    if value is None:
        return parsed is None
    if pa.types.is_struct(arrow_type):
        return list(parsed) == arrow_type.names and all(
            matches_arrow_value(parsed[field.name], value[field.name], field.type)
            for field in arrow_type
        )
    if pa.types.is_map(arrow_type):
        return parsed == {str(key): item for key, item in value}
    if pa.types.is_list(arrow_type):
        return all(
            matches_arrow_value(actual, expected, arrow_type.value_type)
            for actual, expected in zip(parsed, value, strict=True)
        )
    if pa.types.is_floating(arrow_type):
        return (
            pa.scalar(float(parsed), arrow_type).as_py() == value
            if math.isfinite(value)
            else parsed == json.dumps(value)
        )
    if pa.types.is_timestamp(arrow_type):
        return parsed == value.isoformat(timespec="microseconds").replace("+00:00", "Z")
    if pa.types.is_binary(arrow_type):
        return parsed == base64.b64encode(value).decode()
    return parsed == (value.isoformat() if pa.types.is_date(arrow_type) else value)


def test_encoded_lines_round_trip_to_source_records(spark, tables):
    payload_type = pa.struct(
        list(run_sql("SELECT * FROM meter_messages", tables).schema)[2:]
    )
    lines = {
        (row["input_key"], row["row_no"]): row["line"]
        for row in collect_dicts(json_encode(spark, tables))
    }
    for record in read_table_rows(tables, "meter_messages"):
        line = lines.pop((record["input_key"], record["row_no"]))
        assert not set(line) & set("\r\n")
        assert matches_arrow_value(
            json.loads(line, parse_float=Decimal), record, payload_type
        ), line
    assert not lines


def test_job_json_bodies_match_web_client_format(spark, tables):
    def format_value(value):
        return (
            value.isoformat(timespec="milliseconds").replace("+00:00", "Z")
            if isinstance(value, datetime)
            else str(value)
        )

    field_names = [
        "jobId",
        "fileName",
        "status",
        "createdAt",
        "updatedAt",
        "outputS3Key",
        "errorMessage",
        "recordCount",
    ]
    expected = {}
    for job in run_sql(JOB_LIST_SQL, tables).to_pylist():
        fields = {
            name: format_value(value)
            for name, value in zip(field_names, job.values())
            if value is not None
        }
        expected[job["job_id"]] = json.dumps(
            fields, ensure_ascii=False, separators=(",", ":")
        )
    assert collect_by_key(job_list_json(spark, tables), "job_id", "body") == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_map_key_types_round_trip_at_any_depth(spark, tmp_path, ansi):
    with session_setting(spark, "spark.sql.ansi.enabled", ansi):
        records = spark.sql(
            """SELECT array(named_struct('by id', map(1L, map(DATE'2025-01-02', 'a'))), NULL) AS nested,
            map(X'ff', map(TIMESTAMP'2025-11-02 04:00:00Z', 1), X'fe', NULL) AS by_bytes,
            map(named_struct('a', 'x"'), map(0.1D, 1, double('inf'), 2)) AS by_struct"""
        )
        assert write_json_lines(records, tmp_path / "out") == 1
        assert (
            read_json_lines(spark, tmp_path / "out", records.schema).collect()
            == records.collect()
        )


def test_read_json_lines_fails_on_malformed_record(spark, tmp_path):
    # The second record is intentionally truncated.
    write_file(tmp_path / "part-0.json", b'{"id":1}\n{"id":\n')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_json_lines(spark, tmp_path, spark.range(0).schema).collect()
