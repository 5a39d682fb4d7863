"""Tests that estimates match exact results within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from parqline.operators import job_metrics, payloads, traffic
from parqline.queries import history, outputs, uploads
from parqline.sources.tables import load_table
from tests.support import collect_by_key, collect_dicts, run_sql, read_table_rows


def assert_quantiles(row, durations):
    assert row["runs"] == len(durations) and row["p50"] <= row["p90"] <= row["p99"]
    for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
        ranks = range(
            bisect_left(durations, row[name]) + 1,
            bisect_right(durations, row[name]) + 1,
        )
        assert (
            min(abs(rank - quantile * len(durations)) for rank in ranks)
            <= 0.001 * len(durations) + 1
        )


def test_quantiles_are_observed_durations_within_rank_error(spark, tables):
    durations_by_group = defaultdict(list)
    for run in run_sql(
        f"FROM ({history.JOB_RUNS_SQL}) WHERE ended_at IS NOT NULL", tables
    ).to_pylist():
        start_date = run["started_at"].date()
        durations_by_group[
            start_date - timedelta(start_date.weekday()), run["outcome"]
        ].append(run["duration_seconds"])
    for row in collect_dicts(history.run_duration_quantiles(spark, tables)):
        assert_quantiles(
            row, sorted(durations_by_group.pop((row["week_start"], row["outcome"])))
        )
    assert not durations_by_group


def test_quantiles_stay_within_rank_error_after_sketch_compaction(spark):
    runs = spark.range(300_000).selectExpr(
        "now() AS started_at",
        "now() AS ended_at",
        "'' AS outcome",
        "double(id) AS duration_seconds",
    )
    assert_quantiles(
        *collect_dicts(job_metrics.weekly_duration_quantiles(runs)), range(300_000)
    )


def test_distinct_estimates_are_within_tolerance(spark, tables):
    column_values = defaultdict(list)
    for record in read_table_rows(tables, "trip_records"):
        for name, value in list(record.items())[2:]:
            is_nan = isinstance(value, float) and math.isnan(value)
            column_values[record["input_key"], name] += (
                [] if value is None else ["NaN" if is_nan else value]
            )
    for row in collect_dicts(uploads.payload_distinct_approx(spark, tables)):
        non_null_values = column_values.pop((row["input_key"], row["column_name"]))
        assert row["distinct_estimate"] <= row["non_null_count"] == len(non_null_values)
        assert abs(row["distinct_estimate"] - len(set(non_null_values))) <= 0.05 * len(
            set(non_null_values)
        )
    assert not column_values


def test_distinct_estimates_are_within_tolerance_for_large_upload(spark):
    records = spark.range(500_000).selectExpr(
        "'a' AS input_key", "id", "double(id % 40000) AS some", "map(1, id % 3) AS few"
    )
    estimates = collect_by_key(
        payloads.estimate_distinct_values(records), "column_name", "distinct_estimate"
    )
    assert estimates == pytest.approx(
        {"id": 500_000, "some": 40_000, "few": 3}, rel=0.05
    )


def assert_hot_jobs(estimates, call_counts):
    total = call_counts.total()
    assert estimates.keys() >= {
        job_id for job_id, count in call_counts.items() if count >= 0.005 * total
    }
    for job_id, (estimate, total_calls) in estimates.items():
        assert (
            call_counts[job_id] >= 0.004 * total
            and abs(estimate - call_counts[job_id]) <= 0.001 * total
            and total_calls == total
        )


def test_detects_all_hot_jobs(spark, tables):
    call_counts = Counter(
        request["job_id"]
        for request in read_table_rows(tables, "read_requests")
        if request["job_id"] is not None
    )
    assert_hot_jobs(
        collect_by_key(
            outputs.hot_jobs_approx(spark, tables),
            "job_id",
            "calls_estimate",
            "total_calls",
        ),
        call_counts,
    )


def test_detects_hot_jobs_when_cardinality_exceeds_sketch_capacity(spark):
    job_id_expr = """CASE
        WHEN id % 200 = 1 THEN 'just hot'
        WHEN id % 260 = 2 THEN 'not quite'
        WHEN id % 3 = 0 THEN 'hottest'
        ELSE string(id) END"""
    requests = spark.range(600_000).selectExpr(f"{job_id_expr} AS job_id")
    call_counts = Counter(requests.toArrow()["job_id"].to_pylist())
    assert_hot_jobs(
        collect_by_key(
            traffic.hot_jobs(requests), "job_id", "calls_estimate", "total_calls"
        ),
        call_counts,
    )


def compute_exact_sizes(records):
    sizes = Counter()
    for row in collect_dicts(payloads.encode_records(records)):
        sizes[row["input_key"]] += len(row["line"].encode()) + 1
    return dict(sizes)


def test_size_estimates_are_within_one_percent_of_actual_json_size(spark, tables):
    estimates = uploads.json_size_estimate(spark, tables)
    assert collect_by_key(estimates, "input_key", "records") == Counter(
        row["input_key"] for row in read_table_rows(tables, "trip_records")
    )
    assert collect_by_key(estimates, "input_key", "estimated_bytes") == pytest.approx(
        compute_exact_sizes(load_table(spark, tables, "trip_records")), rel=0.01
    )


def test_size_estimates_support_nested_types(spark, awkward_tables):
    messages = load_table(spark, awkward_tables, "meter_messages")
    assert collect_by_key(
        payloads.estimate_json_size(messages), "input_key", "estimated_bytes"
    ) == pytest.approx(compute_exact_sizes(messages), rel=0.01)
