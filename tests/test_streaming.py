"""Tests for streaming jobs with late data, redelivery and mid-batch failures."""

import re
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from parqline.queries.streams import convert_stream, job_register_stream
from parqline.sources.batch_table import BatchTable
from parqline.sources.tables import SCHEMAS
from parqline.streaming.alerts import Notifications, TimeoutAlerts
from parqline.streaming.base import AVAILABLE_NOW_TRIGGER, read_parquet_stream
from parqline.streaming.dashboard import HourlyActivity, LiveJobs, StatusTotals
from parqline.streaming.intake import (
    ContinuousConversion,
    ConversionService,
    Registrations,
    StartQueue,
)
from tests.support import (
    UUID_PATTERN,
    make_arrow_table,
    at,
    collect_by_key,
    collect_dicts,
    make_event,
    frame,
    read_part_lines,
    read_table_rows,
    write_parquet,
)


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Provide a function that runs a streaming job on one batch of rows per input and returns its result.

    A failure is injected after each new table commit, before Spark checkpoints the micro-batch as complete.
    The job is restarted until it succeeds, so every micro-batch runs at least twice.
    """
    original_commit = BatchTable.commit

    def commit_then_fail(table, batch_id, *args, **kwargs):
        is_new_batch = batch_id > table.last_batch
        original_commit(table, batch_id, *args, **kwargs)
        if is_new_batch:
            raise InterruptedError("stopped for the test")

    monkeypatch.setattr(BatchTable, "commit", commit_then_fail)

    def run_with_restarts(job, **inputs):
        for name, rows in inputs.items():
            write_parquet(
                tmp_path / name / f"{len(list(tmp_path.glob(f'{name}/*')))}.parquet",
                make_arrow_table(name, rows),
            )
        while True:
            try:
                streams = (
                    read_parquet_stream(spark, tmp_path / name, SCHEMAS[name])
                    for name in inputs
                )
                job.start(*streams, trigger=AVAILABLE_NOW_TRIGGER).awaitTermination()
                return job.read()
            except StreamingQueryException as error:
                if "stopped for the test" not in str(error):
                    raise

    return run_with_restarts


def test_late_event_fills_nulls_without_overwriting_newer_values(
    spark, tmp_path, deliver
):
    job = LiveJobs(spark, tmp_path / "job")
    deliver(
        job,
        job_events=[
            make_event("a", 3, "COMPLETED", record_count=0),
            make_event("b", 1, "PENDING"),
        ],
    )
    jobs_df = deliver(
        job,
        job_events=[
            make_event("a", 1, "PENDING", file_name="a.parquet", record_count=9)
        ],
    )
    assert collect_by_key(jobs_df, "job_id", "status", "file_name", "record_count") == {
        "a": ("COMPLETED", "a.parquet", 0),
        "b": ("PENDING", None, None),
    }


def test_status_change_removes_job_from_previous_status_total(spark, tmp_path, deliver):
    job = StatusTotals(spark, tmp_path / "job")
    pending_events = [
        make_event("a", 1, "PENDING", file_size=10),
        make_event("b", 1, "PENDING", file_size=5),
    ]
    assert collect_by_key(
        deliver(job, job_events=pending_events), "status", "jobs", "total_bytes"
    ) == {"PENDING": (2, 15)}
    totals_df = deliver(
        job,
        job_events=[
            *pending_events,
            make_event("a", 2, "COMPLETED", record_count=7),
            make_event("b", 2, "RUNNING"),
        ],
    )
    assert collect_by_key(
        totals_df, "status", "jobs", "total_bytes", "total_records"
    ) == {"COMPLETED": (1, 10, 7), "RUNNING": (1, 5, 0)}


def test_hourly_activity_includes_late_events_and_ignores_duplicates(
    spark, tmp_path, deliver
):
    job = HourlyActivity(spark, tmp_path / "job")
    first_batch = [
        make_event("a", 1, "COMPLETED", minute=0, record_count=2),
        make_event("b", 1, "COMPLETED", minute=60_000),
    ]
    deliver(job, job_events=first_batch)
    hourly_df = deliver(
        job,
        job_events=[
            *first_batch,
            make_event("c", 1, "COMPLETED", minute=59, record_count=3),
        ],
    )
    assert collect_by_key(hourly_df, "hour_start", "writes", "total_records") == {
        at(): (2, 5),
        at(hours=1000): (1, 0),
    }


def test_redelivered_request_keeps_same_job_id(spark, tmp_path, log, deliver):
    job = Registrations(spark, tmp_path / "job", log)
    requests = [
        (1, at(), "a.parquet", 1),
        (2, at(), "a.csv", 1),
        (3, at(), "a.parquet", None),
    ]
    first_job_ids = collect_by_key(
        deliver(job, upload_requests=requests), "request_id", "job_id"
    )
    second_job_ids = collect_by_key(
        deliver(job, upload_requests=[*requests, (4, at(), "a.parquet", 1)]),
        "request_id",
        "job_id",
    )
    assert second_job_ids.keys() == {1, 4} and second_job_ids[1] == first_job_ids[1]
    assert collect_by_key(job.read_quarantine(), "request_id", "rejection") == {
        2: "not_parquet",
        3: "no_size",
    }
    assert collect_by_key(log.jobs(), "job_id", "status") == dict.fromkeys(
        second_job_ids.values(), "PENDING"
    )


def test_each_valid_request_is_registered_once(spark, tables):
    requests = read_table_rows(tables, "upload_requests")
    valid_requests = {
        request["request_id"]: request
        for request in requests
        if (request["file_name"] or "").endswith(".parquet")
        and request["file_size"] is not None
    }
    jobs = collect_dicts(job_register_stream(spark, tables))
    for job in jobs:
        _, requested_at, name, size = valid_requests.pop(job["request_id"]).values()
        assert re.fullmatch(UUID_PATTERN, job["job_id"])
        assert list(job.values())[2:] == [
            name,
            size,
            "PENDING",
            requested_at,
            f"uploads/{job['job_id']}/{name}",
        ]
    assert not valid_requests and len({job["job_id"] for job in jobs}) == len(jobs)


def test_start_queue_joins_jobs_and_uploads_in_either_arrival_order(
    spark, tmp_path, deliver
):
    def make_upload(key, minutes, magic="PAR1"):
        return (key, 1, at(minutes=minutes), None, magic)

    def make_pending_event(key):
        return make_event(key, 1, "PENDING", minute=0, input_key=key)

    job = StartQueue(spark, tmp_path / "job")
    pending_events = [
        make_pending_event(key) for key in ("job first", "too late", "unreadable")
    ]
    assert deliver(
        job,
        job_events=pending_events,
        input_objects=[make_upload("file first", -60), make_upload("stray", 99_999)],
    ).isEmpty()
    uploads = [
        make_upload("job first", 60),
        make_upload("too late", 60.001),
        make_upload("unreadable", 0, "par1"),
    ]
    queue_df = deliver(
        job,
        job_events=[*pending_events, make_pending_event("file first")],
        input_objects=uploads,
    )
    assert collect_by_key(queue_df, "job_id", "arrived_at") == {
        "job first": at(minutes=60),
        "file first": at(minutes=-60),
    }


def test_redelivered_start_request_runs_job_once(spark, tmp_path, log, deliver):
    write_parquet(tmp_path / "uploads/file", {"id": [1]})
    log.append(
        frame(spark, "job_events", [make_event("a", 1, "PENDING", input_key="file")])
    )
    job = ConversionService(
        spark, tmp_path / "job", tmp_path / "uploads", tmp_path / "store", log
    )
    deliver(job, start_requests=[(1, at(), "a", "run-1")])
    outcomes_df = deliver(
        job,
        start_requests=[(1, at(), "a", "run-1"), (2, at(), "nobody"), (3, at(), None)],
    )
    assert collect_by_key(outcomes_df, "job_id", "failure", "record_count") == {
        "a": (None, 1),
        "nobody": ("unknown_job", None),
    }
    assert collect_by_key(
        log.events().filter("job_id = 'a' AND status = 'RUNNING'"), "seq", "run_id"
    ) == {2: "run-1"}
    assert read_part_lines(tmp_path / "store/output/a/output.json") == ['{"id":1}']


def test_records_are_converted_exactly_once(spark, tmp_path, deliver):
    job = ContinuousConversion(spark, tmp_path / "job", records_per_part=2)
    deliver(job, trip_records=[("a", 1), ("a", 2), ("a", 3), ("b", 1)])
    assert collect_by_key(
        deliver(job, trip_records=[("a", 4)]), "input_key", "record_count"
    ) == {"a": 4, "b": 1}
    assert [
        line.split(",")[0] for line in read_part_lines(tmp_path / "job/output/a")
    ] == [f'{{"row_no":{n}' for n in (1, 2, 3, 4)]


def test_convert_stream_counts_lines_with_edge_case_keys_and_duplicate_rows(
    spark, tmp_path
):
    keys = ["", "/", "a/b", "a%2Fb", "a b+c", "_hidden", "long/" * 60]
    latest_pickup = datetime(2025, 3, 1, microsecond=1)
    rows = [
        (key, row_no, None, pickup_at)
        for key in keys
        for row_no, pickup_at in [(1, None), (1, None), (2, latest_pickup)]
    ]
    write_parquet(
        tmp_path / "trip_records.parquet",
        make_arrow_table("trip_records", [*rows, ("bare",), (None, 1)]),
    )
    columns = ("record_count", "lines_written", "distinct_rows", "last_pickup_at")
    assert collect_by_key(convert_stream(spark, tmp_path), "input_key", *columns) == {
        **dict.fromkeys(keys, (3, 3, 2, latest_pickup)),
        "bare": (1, 1, 0, None),
        None: (1, None, None, None),
    }


def test_notification_is_rewritten_only_when_changed(spark, tmp_path, deliver):
    job = Notifications(spark, tmp_path / "job")
    outcome_events = [
        make_event("a", 2, "FAILED", error_message="why"),
        make_event("a", 4, "COMPLETED", file_name="renamed"),
    ]
    assert collect_by_key(
        deliver(job, job_events=outcome_events), "seq", "file_name"
    ) == {2: None, 4: "renamed"}
    outbox_df = deliver(
        job,
        job_events=[*outcome_events, make_event("a", 1, "PENDING", file_name="first")],
    )
    assert collect_by_key(outbox_df, "seq", "file_name", "error_message") == {
        2: ("first", "why"),
        4: ("renamed", None),
    }
    assert [row["seq"] for row in collect_dicts(job.outbox.written_by(1))] == [2]


def test_timeout_alert_is_raised_then_retracted_if_run_met_deadline(
    spark, tmp_path, deliver
):
    job = TimeoutAlerts(spark, tmp_path / "job")
    running_events = [
        make_event(job_id, 1, "RUNNING", minute=0)
        for job_id in ("silent", "in time", "slow")
    ]
    assert deliver(
        job, job_events=[*running_events, make_event("clock", 1, "PENDING", minute=60)]
    ).isEmpty()
    assert (
        deliver(job, job_events=[make_event("clock", 2, "PENDING", minute=61)]).count()
        == 3
    )
    alerts_df = deliver(
        job,
        job_events=[
            make_event("in time", 2, "COMPLETED", minute=60),
            make_event("slow", 2, "FAILED", minute=60.5),
        ],
    )
    assert collect_by_key(alerts_df, "job_id", "reported_at") == {
        "silent": None,
        "slow": at(minutes=60.5),
    }


def test_default_trigger_keeps_processing_new_events(spark, tmp_path):
    job = LiveJobs(spark, tmp_path / "job")
    write_parquet(
        tmp_path / "log/0.parquet",
        make_arrow_table("job_events", [make_event("a", 1, "PENDING")]),
    )
    query = job.start(
        read_parquet_stream(spark, tmp_path / "log", SCHEMAS["job_events"])
    )
    try:
        query.processAllAvailable()
        write_parquet(
            tmp_path / "log/1.parquet",
            make_arrow_table("job_events", [make_event("a", 2, "RUNNING")]),
        )
        query.processAllAvailable()
        assert collect_by_key(job.read(), "job_id", "status") == {"a": "RUNNING"}
    finally:
        query.stop()
