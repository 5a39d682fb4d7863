"""Tests for the job log, log maintenance and persisted tables."""

import re
from itertools import permutations

import pytest

from parqline.operators import job_writes
from parqline.operators.job_items import parse_job_items
from parqline.operators.job_state import compact_log, build_job_state
from parqline.plans import intake, maintenance
from parqline.plans.job_table import JobTable
from parqline.queries.job_updates import job_register
from parqline.queries.jobs import JOB_STATE_SQL, job_items_export
from parqline.sources import batch_table
from parqline.sources.batch_table import BatchTable
from parqline.sources.tables import load_table
from tests.support import (
    UUID_PATTERN,
    assert_matches_sql,
    assert_same_rows,
    at,
    collect_by_key,
    collect_dicts,
    make_event,
    frame,
    read_table_rows,
)


def test_later_events_never_null_out_attributes(spark):
    events = [
        make_event("retried", 2, "COMPLETED", output_key="out", record_count=0),
        make_event("retried", 1, "FAILED", error_message="first try"),
        make_event("rerun", 1, "COMPLETED", minute=9, output_key="out", record_count=5),
        make_event("rerun", 7, "FAILED", minute=0, error_message=""),
    ]
    jobs = build_job_state(frame(spark, "job_events", events * 2))
    assert collect_by_key(
        jobs, "job_id", "status", "output_key", "record_count", "error_message"
    ) == {
        "retried": ("COMPLETED", "out", 0, "first try"),
        "rerun": ("FAILED", "out", 5, ""),
    }


def test_recorded_updates_get_next_seq_and_ignore_empty_strings(spark, log):
    assert log.jobs().isEmpty()
    log.append(
        frame(
            spark,
            "job_events",
            [
                make_event(
                    "a",
                    40,
                    "FAILED",
                    output_key="old",
                    error_message="old",
                    record_count=9,
                )
            ],
        )
    )
    log.record(
        job_writes.mark_completed(
            frame(
                spark,
                "job_id string, output_key string, record_count int",
                [("a", "", 0)],
            )
        )
    )
    log.record(
        job_writes.mark_failed(
            frame(
                spark,
                "job_id string, error_message string",
                [("a", ""), ("new", "why")],
            ),
            at(),
        )
    )
    assert sorted(
        tuple(row.values())
        for row in collect_dicts(log.events().select("job_id", "seq"))
    ) == [("a", 40), ("a", 41), ("a", 42), ("new", 1)]
    assert collect_by_key(
        log.jobs(),
        "job_id",
        "status",
        "updated_at",
        "output_key",
        "error_message",
        "record_count",
    ) == {
        "a": ("FAILED", at(), "old", "old", 0),
        "new": ("FAILED", at(), None, "why", None),
    }


def test_each_upload_request_is_rejected_or_creates_one_job(spark, tables):
    requests = {
        request["request_id"]: request
        for request in read_table_rows(tables, "upload_requests")
    }
    responses = collect_dicts(job_register(spark, tables))
    for response in responses:
        request = requests.pop(response["request_id"])
        name, size, job_id = (
            request["file_name"],
            request["file_size"],
            response["job_id"],
        )
        rejection = (
            "not_parquet"
            if not (name or "").endswith(".parquet")
            else "no_size" if size is None else None
        )
        expected_job = (
            [None] * 4
            if rejection
            else [
                job_id,
                "PENDING",
                request["requested_at"],
                f"uploads/{job_id}/{name}",
            ]
        )
        assert list(response.values())[1:] == [name, size, rejection, *expected_job]
    job_ids = [
        response["job_id"] for response in responses if not response["rejection"]
    ]
    assert (
        not requests
        and len(set(job_ids)) == len(job_ids)
        and all(re.fullmatch(UUID_PATTERN, job_id) for job_id in job_ids)
    )


def test_register_uploads_returns_persisted_job_ids(spark, awkward_tables, log):
    responses = intake.register_uploads(
        load_table(spark, awkward_tables, "upload_requests"), log
    )
    columns = ["job_id", "file_name", "file_size", "status", "created_at", "input_key"]
    assert_same_rows(
        log.events().select(columns),
        responses.filter("rejection IS NULL").select(columns),
    )


def test_job_items_round_trip_through_export_and_import(spark, tables):
    imported = parse_job_items(job_items_export(spark, tables))
    assert_matches_sql(imported.drop("malformed", "raw_item"), JOB_STATE_SQL, tables)


def test_start_jobs_updates_only_requested_jobs(spark, log):
    log.append(
        frame(
            spark,
            "job_events",
            [
                make_event("called", 1, "FAILED", run_id="old"),
                make_event("other", 1, "PENDING"),
            ],
        )
    )
    intake.start_jobs(
        frame(
            spark,
            "start_requests",
            [(1, at(), "called", None), (2, at(), None, "refused")],
        ),
        log,
    )
    assert collect_by_key(log.jobs(), "job_id", "status", "run_id") == {
        "called": ("RUNNING", "old"),
        "other": ("PENDING", None),
    }


def test_timeout_sweep_and_status_repair_are_disjoint_and_idempotent(spark, log):
    events = [
        make_event("silent", 1, "RUNNING", minute=0),
        make_event("just in time", 1, "RUNNING", minute=1),
        make_event("overtaken", 1, "COMPLETED", minute=0),
        *[make_event("overtaken", 2, "RUNNING", minute=0)] * 2,
    ]
    log.append(frame(spark, "job_events", events))
    now = at(minutes=61)
    assert collect_by_key(
        maintenance.sweep_timeouts(log, now), "job_id", "error_message"
    ) == {"silent": "Timed out after 60 minutes"}
    assert collect_by_key(
        maintenance.repair_statuses(log, now), "job_id", "outcome_seq"
    ) == {"overtaken": 1}
    assert (
        maintenance.sweep_timeouts(log, now).isEmpty()
        and maintenance.repair_statuses(log, now).isEmpty()
    )
    assert collect_by_key(log.jobs(), "job_id", "status") == {
        "silent": "FAILED",
        "just in time": "RUNNING",
        "overtaken": "COMPLETED",
    }


def test_log_compaction_preserves_job_state_and_is_idempotent(
    spark, awkward_tables, tmp_path
):
    events = load_table(spark, awkward_tables, "job_events")
    compacted = maintenance.write_compacted_log(events, tmp_path / "compacted")
    assert_same_rows(compacted.jobs(), build_job_state(events))
    assert_same_rows(compact_log(compacted.events()), compacted.events())
    with pytest.raises(FileExistsError):
        maintenance.write_compacted_log(events, tmp_path / "compacted")


@pytest.mark.parametrize("order", list(permutations(range(2))))
def test_merge_is_order_independent_and_idempotent(spark, tmp_path, order):
    batches = [
        [make_event("a", -5, "FAILED", error_message="late", record_count=1)],
        [
            make_event("a", 2, "COMPLETED", record_count=0),
            make_event("b", 1, "PENDING"),
        ],
    ]
    table = JobTable(spark, tmp_path / "jobs")
    imported = [
        make_event(
            job_id, 99, "RUNNING", file_name="imported", error_message="imported"
        )
        for job_id in "ac"
    ]
    table.import_jobs(frame(spark, "job_events", imported))
    for batch_index in (*order, order[0]):
        table.merge(frame(spark, "job_events", batches[batch_index]))
    assert collect_by_key(
        table.read(),
        "job_id",
        "status",
        "file_name",
        "error_message",
        "record_count",
        "origin",
    ) == {
        "a": ("COMPLETED", "imported", "late", 0, "updated"),
        "b": ("PENDING", None, None, None, "inserted"),
        "c": ("RUNNING", "imported", "imported", None, "kept"),
    }


def test_batch_commit_is_idempotent_and_atomic(spark, tmp_path):
    table = BatchTable(spark, tmp_path / "table", "id bigint")
    table.commit(0, spark.range(2))
    table.commit(0, spark.range(5))
    with pytest.raises(Exception, match="stop"):
        table.commit(
            1, spark.range(9).selectExpr("if(id < 8, id, raise_error('stop')) AS id")
        )
    assert (table.last_batch, table.read().count()) == (0, 2)
    table.commit(1, spark.range(3))
    assert table.read().count() == 5


def test_folder_compaction_keeps_latest_row_per_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_table, "MERGE_WIDTH", 2)
    table = BatchTable(spark, tmp_path / "table", "id int, value int", keys=["id"])
    expected = {}
    for batch_id in range(5):
        changes = {batch_id: batch_id, batch_id + 1: None, 0: batch_id}
        table.commit(batch_id, frame(spark, "id int, value int", list(changes.items())))
        expected |= changes
        assert collect_by_key(table.read(), "id", "value") == expected
        assert collect_by_key(table.written_by(batch_id), "id", "value") == changes
        assert (
            BatchTable(spark, tmp_path / "table", "id int, value int").last_batch
            == batch_id
        )
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2


def test_writer_deletes_only_its_own_unreferenced_folders_after_retention(
    spark, tmp_path, monkeypatch
):
    BatchTable(spark, tmp_path, "id bigint").commit(0, spark.range(1))
    existing_folders = set(tmp_path.glob("data-*"))
    table = BatchTable(spark, tmp_path, "id bigint")
    for batch_id in (1, 2):
        table.commit(batch_id, spark.range(batch_id), replace=True)
    assert len(list(tmp_path.glob("data-*"))) == 3
    monkeypatch.setattr(batch_table, "KEEP_SECONDS", 0)
    table.commit(3, spark.range(3), replace=True)
    assert table.read().count() == 3
    assert (
        len(folders := set(tmp_path.glob("data-*"))) == 2 and existing_folders < folders
    )
