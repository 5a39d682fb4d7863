"""Boundary-value tests for queries, using small inline datasets and hand-computed expected results."""

import math
from datetime import UTC, date, datetime, timedelta

import pytest

from parqline.queries import history, jobs, outputs, uploads
from parqline.sources.tables import SCHEMAS
from tests.support import make_arrow_table, at, collect_dicts, make_event, write_parquet

ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def check(spark, tmp_path):
    """Run a query and compare the selected columns with the expected rows. Unspecified input tables are empty."""

    def assert_query_result(query, columns, expected, **tables):
        for name in SCHEMAS:
            write_parquet(
                tmp_path / f"{name}.parquet",
                make_arrow_table(name, tables.get(name, [])),
            )
        actual = [
            tuple(row[name] for name in columns.split())
            for row in collect_dicts(query(spark, str(tmp_path)))
        ]
        assert len(actual) == len(expected) and set(actual) == set(expected)

    return assert_query_result


def make_completed_event(job_id, output_key, record_count=None, **fields):
    return make_event(
        job_id,
        5,
        "COMPLETED",
        output_key=output_key,
        record_count=record_count,
        **fields,
    )


def upload(key, size=10, magic="PAR1"):
    return (key, size, at(), None, magic)


def test_job_lookup(check):
    requests = [(1, at(days=-1), "job", "a")] * 2 + [
        (2, at(), "job", "A"),
        (3, at(), "job", "a "),
        (4, at(), "job", None),
    ]
    check(
        jobs.job_lookup,
        "request_id http_status error status file_name",
        [
            (1, 200, None, "RUNNING", "a.parquet"),
            *(
                (request_id, 404, "Job not found", None, None)
                for request_id in (2, 3, 4)
            ),
        ],
        job_events=[
            make_event("a", 2, "RUNNING", minute=0),
            make_event("a", 1, "PENDING", minute=9, file_name="a.parquet"),
        ],
        read_requests=[*requests, (5, at(), "output", "a"), (6, at(), "list", None)],
    )


def test_jobs_startable(check):
    events = [
        make_event("new", 1, "PENDING", file_size=3),
        make_event("lower", 1, "pending"),
        make_event("reset", 2, "PENDING"),
    ]
    events += [
        make_event("reset", 1, "FAILED", file_size=4),
        make_event("started", 1, "PENDING"),
        make_event("started", 2, "RUNNING"),
    ]
    check(
        jobs.jobs_startable,
        "job_id file_size",
        [("new", 3), ("reset", 4)],
        job_events=events * 2,
    )


def test_jobs_with_output(check):
    events = [
        make_completed_event("zero", "z", 0),
        make_completed_event("blank", " "),
        make_completed_event("empty", ""),
        make_completed_event("keyless", None),
    ]
    events += [
        make_completed_event("rerun", "r"),
        make_event("rerun", 6, "FAILED"),
        make_event("zero", 1, "FAILED", error_message="old"),
    ]
    check(
        jobs.jobs_with_output,
        "job_id record_count",
        [("zero", 0), ("blank", None)],
        job_events=events,
    )


OBJECT_SIZES = {"o/0": 0, "o/a": 1, "o/Z": 2, "o/é": 3, "o/_d/x": 4}
OBJECTS = [
    (key, OBJECT_SIZES.get(key, 5), at())
    for key in (*OBJECT_SIZES, "o/_SUCCESS", "o/.crc", "o/d/", "o.bak/a", "o")
]


def test_output_parts(check):
    parts = [("o/Z", 1, 2), ("o/_d/x", 2, 4), ("o/a", 3, 1), ("o/é", 4, 3)]
    check(
        outputs.output_parts,
        "job_id part_key part_no part_bytes",
        [(job_id, *part) for job_id in "ab" for part in parts],
        job_events=[
            make_completed_event("a", "o"),
            make_completed_event("b", "o"),
            make_event("b", 6, "FAILED"),
            make_completed_event("c", ""),
        ],
        output_objects=OBJECTS,
    )


def test_output_download(check):
    requested_job_ids = ["a", "zero", "lost", "uncounted", "keyless", None]
    requests = [
        (request_id, at(), "output", job_id, "true")
        for request_id, job_id in enumerate(requested_job_ids)
    ]
    events = [
        make_completed_event("a", "o", 9, file_name="x.parquet.parquet"),
        make_completed_event("zero", "z", 0, file_name="z"),
    ]
    events += [
        make_completed_event("lost", "l", 1, file_name="l"),
        make_completed_event("uncounted", "u"),
        make_completed_event("keyless", ""),
    ]
    check(
        outputs.output_download,
        "job_id error part_count part_key part_bytes download_name",
        [("a", None, 4, "o/Z", 2, "x.json.parquet"), ("zero", None, 0, None, None, "z")]
        + [
            (job_id, "Output files not found", None, None, None, None)
            for job_id in ("lost", "uncounted")
        ]
        + [
            (job_id, "Output not found", None, None, None, None)
            for job_id in ("keyless", None)
        ],
        job_events=events,
        read_requests=[
            *requests,
            *requests,
            (8, at(), "output", "a", "TRUE"),
            (9, at(), "job", "a", "true"),
        ],
        output_objects=OBJECTS,
    )


def test_record_count(check):
    check(
        uploads.record_count,
        "input_key record_count",
        [("both", 3), ("empty", 0)],
        input_objects=[
            upload("both"),
            upload("empty"),
            upload("lower", magic="par1"),
            upload("none", magic=None),
        ],
        trip_records=[("both", 1), ("both", 2), ("Both", 1), ("lower", 1)],
        meter_messages=[("both", 1), ("unlisted", 1)],
    )


def test_output_stale_parts(check):
    mtimes = {
        "o/1": at(minutes=3),
        "o/2": at(minutes=3) + ONE_MICROSECOND,
        "o/3": at(minutes=5),
        "o/_4": at(minutes=5) + ONE_MICROSECOND,
    }
    events = [
        make_event("a", seq, status)
        for seq, status in [(1, "FAILED"), (3, "FAILED"), (4, "RUNNING"), (7, "FAILED")]
    ]
    check(
        outputs.output_stale_parts,
        "object_key left_by",
        [("o/1", "earlier_run"), ("o/_4", "later_run")],
        job_events=[
            *events,
            make_completed_event("a", "o"),
            make_completed_event("first try", "f"),
        ]
        * 2,
        output_objects=[
            *((key, 0, mtime) for key, mtime in mtimes.items()),
            ("f/old", 1, at(days=-9)),
        ],
    )


def test_output_count_reconcile(check):
    counts = {"match": 3, "surplus": 2, "short": 4, "no_count": None}
    events = [
        make_completed_event(verdict, "o", count) for verdict, count in counts.items()
    ]
    check(
        outputs.output_count_reconcile,
        "job_id line_count part_count verdict",
        [
            *((verdict, 3, 2, verdict) for verdict in counts),
            ("zero", 0, 0, "match"),
            ("lost", 0, 0, "no_files"),
        ],
        job_events=[
            *events,
            make_completed_event("zero", "z", 0),
            make_completed_event("lost", "l", 1),
        ],
        output_text=[
            ("o/a", 1, ""),
            ("o/a", 2, ""),
            ("o/d/b", 1, "{"),
            ("o/_SUCCESS", 1, "{}"),
            ("o2/a", 1, "{}"),
        ],
    )


def test_upload_audit(check):
    link_expiry_cutoff = datetime(2025, 3, 31, 23, tzinfo=UTC)
    cases = [
        ("no_input_key", {}),
        (
            "awaiting_upload",
            {"input_key": "absent", "created_at": link_expiry_cutoff + ONE_MICROSECOND},
        ),
        ("missing", {"input_key": "absent", "created_at": link_expiry_cutoff}),
        ("missing", {"input_key": "absent"}),
        ("zero_bytes", {"input_key": "zero", "file_size": 10}),
        ("size_mismatch", {"input_key": "text", "file_size": 11}),
        ("not_parquet", {"input_key": "text", "file_size": 10}),
        ("ok", {"input_key": "sound"}),
    ]
    check(
        uploads.upload_audit,
        "job_id finding",
        [(str(i), finding) for i, (finding, _) in enumerate(cases)],
        job_events=[
            make_completed_event("done", "o"),
            *(
                make_event(str(i), 1, "FAILED", **fields)
                for i, (_, fields) in enumerate(cases)
            ),
        ],
        input_objects=[
            upload("zero", 0, None),
            upload("text", magic=None),
            upload("sound"),
        ],
    )


def test_orphan_objects(check):
    events = [
        make_event("a", 1, "PENDING", input_key="replaced"),
        make_completed_event("a", "o", input_key="kept"),
    ]
    check(
        uploads.orphan_objects,
        "store object_key",
        [
            ("input", "replaced"),
            ("input", "o/a"),
            ("output", "o.bak/a"),
            ("output", "o"),
            ("output", "/x"),
        ],
        job_events=[
            *events,
            make_event("a", 6, "FAILED"),
            make_completed_event("empty", ""),
            make_completed_event("wildcard", "o%"),
        ],
        input_objects=[upload("replaced"), upload("kept"), upload("o/a")],
        output_objects=[*OBJECTS, ("/x", 1, at())],
    )


def test_job_retry_queue(check):
    events = [
        make_event(str(n), seq, "FAILED", input_key="k")
        for n in (1, 4, 5)
        for seq in range(1, n + 1)
    ]
    events += [
        make_event("again", seq, "COMPLETED" if seq == 5 else "FAILED", input_key="k")
        for seq in range(1, 8)
    ]
    events += [make_event("keyless", 1, "FAILED")]
    events += [
        make_event("running", 1, "FAILED", input_key="k"),
        make_event("running", 2, "RUNNING"),
    ]
    check(
        history.job_retry_queue,
        "job_id failures give_up retry_at",
        [
            ("1", 1, False, at(minutes=1 + 1)),
            ("4", 4, False, at(minutes=4 + 8)),
            ("again", 2, False, at(minutes=7 + 2)),
        ]
        + [("5", 5, True, None), ("keyless", 1, True, None)],
        job_events=events * 2,
    )


def test_job_status_history(check):
    event_args = [
        (1, "RUNNING", 10),
        (4, "RUNNING", 2),
        (5, "FAILED", 5),
        (6, "failed", 6),
        (9, "RUNNING", 9),
    ]
    check(
        history.job_status_history,
        "period_no status valid_from valid_to is_current writes",
        [
            (1, "RUNNING", at(minutes=10), at(minutes=5), False, 2),
            (2, "FAILED", at(minutes=5), at(minutes=6), False, 1),
            (3, "failed", at(minutes=6), at(minutes=9), False, 1),
            (4, "RUNNING", at(minutes=9), None, True, 1),
        ],
        job_events=[make_event("a", *args) for args in event_args] * 2,
    )


def test_job_backlog_daily(check):
    day_minutes, (march_1, march_2, march_4) = 24 * 60, (
        date(2025, 3, day) for day in (1, 2, 4)
    )
    event_args = [
        ("a", 1, "PENDING", day_minutes - 0.01),
        ("a", 2, "RUNNING", day_minutes),
        ("c", 1, "RUNNING", 3 * day_minutes),
    ]
    event_args += [
        ("b", 2, "FAILED", day_minutes),
        ("b", 1, "PENDING", 3 * day_minutes),
    ]
    check(
        history.job_backlog_daily,
        "event_date status jobs",
        [(march_1, "PENDING", 1), (march_2, "RUNNING", 1), (march_2, "FAILED", 1)]
        + [(march_4, "RUNNING", 2), (march_4, "FAILED", 1)],
        job_events=[make_event(*args) for args in event_args] * 2,
    )


def test_run_concurrency(check):
    run_intervals = {
        "a": (0, 10),
        "b": (10, 20),
        "instant": (10, 10),
        "backwards": (15, 5),
        "silent": (30, None),
    }
    run_intervals |= {
        "c": (89, 90),
        "d": (90, 95),
        "e": (90, 200),
        "f": (180, 181),
        "g": (180, 181),
    }
    events = [
        make_event(job_id, 1, "RUNNING", start)
        for job_id, (start, _) in run_intervals.items()
    ]
    events += [
        make_event(job_id, 2, "FAILED", end)
        for job_id, (_, end) in run_intervals.items()
        if end
    ]
    check(
        history.run_concurrency,
        "hour_start runs_started peak_running",
        [(at(), 3, 1), (at(hours=1), 3, 2), (at(hours=3), 2, 3)],
        job_events=events * 2,
    )


def test_payload_profile(check):
    min_time = datetime(1999, 1, 1)
    max_time = datetime(2025, 3, 9, 2, 30)
    rows = [
        (-1.5, "", max_time),
        (2.0, None, min_time),
        (math.nan, None, None),
        (-math.inf, None, None),
        (None, "Y", None),
    ]
    populated_columns = ("trip_distance", "store_forward", "pickup_at")
    check(
        lambda *args: uploads.payload_profile(*args).filter(
            f"column_name IN {(*populated_columns, 'vendor_code')}"
        ),
        "column_name records null_count non_finite_count min_number max_number min_time max_time",
        [
            ("trip_distance", 5, 1, 2, -1.5, 2.0, None, None),
            ("store_forward", 5, 3, 0, None, None, None, None),
            ("pickup_at", 5, 3, 0, None, None, min_time, max_time),
            ("vendor_code", 5, 5, 0, None, None, None, None),
        ],
        trip_records=[
            {"input_key": "a", "row_no": n, **dict(zip(populated_columns, row))}
            for n, row in enumerate(rows)
        ],
    )
