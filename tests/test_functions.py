"""Tests for the scalar name, key, time and display functions."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from parqline.functions import display, keys, times
from parqline.functions.sql import instant, quoted, text
from tests.awkward import FILE_NAMES, TEXTS
from tests.support import evaluate


def assert_expression_results(spark, expression, data_type, cases):
    assert (
        dict(zip(cases, evaluate(spark, expression, data_type, list(cases)))) == cases
    )


def test_is_parquet_name_requires_exact_suffix(spark):
    cases = {
        "a.parquet": True,
        ".parquet": True,
        "a.PARQUET": False,
        "xparquet": False,
        "a.parquet\n": False,
        None: False,
    }
    assert_expression_results(spark, keys.is_parquet_name("value"), "string", cases)


def test_download_name_replaces_only_first_match(spark):
    cases = {
        "a.parquet": "a.json",
        "a.parquet.parquet": "a.json.parquet",
        ".parquet": ".json",
        "a.PARQUET": "a.PARQUET",
        "xparquet": "xparquet",
        "$1\n.parquet": "$1\n.json",
        None: None,
    }
    assert_expression_results(spark, keys.download_name("value"), "string", cases)


def test_extracts_ancestor_and_parent_folders_from_key(spark):
    assert_expression_results(
        spark,
        keys.ancestor_folders("value"),
        "string",
        {"a/b/c": ["a", "a/b"], "a": [], "/é//": ["", "/é", "/é/"]},
    )
    assert_expression_results(
        spark,
        keys.parent_folder("value"),
        "string",
        {"a/é/🚕": "a/é/", "a": "", "a/": "a/"},
    )


def test_storage_path_preserves_valid_keys_and_prevents_traversal(spark):
    literal, *escaped = evaluate(
        spark,
        keys.storage_path("/in", "value"),
        "string",
        ["u/_a [1]:%", "../x", "/etc", "é" * 200],
    )
    assert literal == "/in/u/_a [1]:%"
    for path in escaped:
        assert all(
            0 < len(segment.encode()) <= 255 and segment != ".."
            for segment in path.split("/")[1:]
        )


def test_encoded_path_segments_are_unique_valid_and_not_hidden(spark):
    names = [
        "déjà 🚕 [1].json",
        *FILE_NAMES,
        ".",
        "..",
        "%",
        "%2E",
        "a/b",
        "a%2Fb",
        "a b/",
        "a+b/",
        "é" * 201 + ".parquet",
    ]
    encoded = evaluate(spark, keys.encode_path_segment("value"), "string", names)
    assert len(set(encoded)) == len(names)
    assert all(
        name[0] not in "._"
        and len(name.encode()) <= 255
        and not set(name) & set("/\x00\n:")
        for name in encoded
    )
    assert encoded[0] == names[0]
    assert encoded[-1].endswith(".parquet")


def test_format_megabytes_rounds_half_away_from_zero(spark):
    cases = {
        0: "0.00",
        131072: "0.13",
        131071: "0.12",
        -131072: "-0.13",
        1205862: "1.15",
        2**63 - 1: "8796093022208.00",
    }
    assert_expression_results(
        spark,
        display.format_megabytes("value"),
        "bigint",
        {size: Decimal(expected) for size, expected in cases.items()},
    )


def test_timestamps_are_formatted_in_utc_with_truncated_fractions(spark):
    afternoon = datetime(2025, 3, 7, 13, 5, 9, 120999, UTC)
    dst_gap = datetime(2025, 3, 9, 2, 30, tzinfo=UTC)
    display_cases = {
        afternoon: "3/7/2025, 1:05:09 PM",
        dst_gap: "3/9/2025, 2:30:00 AM",
        None: None,
    }
    assert_expression_results(
        spark, display.format_display_time("value"), "timestamp", display_cases
    )
    assert_expression_results(
        spark,
        display.format_iso_time("value"),
        "timestamp",
        {afternoon: "2025-03-07T13:05:09.120Z"},
    )


def test_utc_date_and_hour_handle_pre_epoch_timestamps(spark):
    timestamp = datetime(1969, 12, 31, 23, 59, 59, 999999, UTC)
    assert_expression_results(
        spark, times.utc_date("value"), "timestamp", {timestamp: date(1969, 12, 31)}
    )
    assert_expression_results(
        spark,
        times.truncate_to_utc_hour("value"),
        "timestamp",
        {timestamp: datetime(1969, 12, 31, 23, tzinfo=UTC)},
    )


def test_parse_utc_accepts_only_valid_iso_timestamps(spark):
    out_of_range = [
        "2025-02-29T00:00:00",
        "2025-01-01T24:00:00",
        "2025-01-01T00:00:60",
        "0000-01-01T00:00:00",
    ]
    unsupported_formats = [
        "2025-01-01 00:00:00",
        "2025-01-01T00:00:00+01:00",
        "2025-01-01T00:00:00.1234567",
        "2025-01-01T00:00:00\n",
    ]
    cases = {
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
        "2025-01-01T00:00:00.12Z": datetime(2025, 1, 1, 0, 0, 0, 120000, UTC),
    }
    assert_expression_results(
        spark,
        times.parse_utc("value"),
        "string",
        cases | dict.fromkeys(out_of_range + unsupported_formats),
    )


def test_strings_round_trip_as_sql_literals(spark):
    values = [*FILE_NAMES, *TEXTS, "${env:HOME}", "\\u0041 \\% ''"]
    assert (
        spark.sql(f"SELECT array({', '.join(map(text, values))})").first()[0] == values
    )


def test_quoted_rejects_variable_substitution_in_column_name():
    with pytest.raises(ValueError, match="Rename"):
        quoted("${env:HOME}")


def test_instant_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        instant(datetime(2025, 1, 1))
