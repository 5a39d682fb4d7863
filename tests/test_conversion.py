"""Tests for converting files on disk: output, failure handling and the resulting job log state."""

import json
import os
import random
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from parqline.operators.job_views import create_job_ids_df
from parqline.plans import conversion, file_conversion
from parqline.plans.conversion import ConversionError
from parqline.plans.delivery import count_output_lines
from parqline.plans.inspection import detect_upload_schema_drift
from parqline.plans.intake import process_landing, scan_landing
from parqline.session import session_setting
from parqline.sources import parquet
from parqline.sources.parquet import scan_parquet
from parqline.sources.parquet_files import SLICE_RECORDS
from tests.support import (
    at,
    collect_by_key,
    collect_dicts,
    make_event,
    read_file_tree,
    frame,
    read_part_lines,
    write_file,
    write_parquet,
)

# Synthetic content for an upload that is not Parquet.
NOT_PARQUET = b"id,amount\n1,0.5\n"


@pytest.fixture
def uploads(tmp_path):
    return tmp_path / "uploads"


@pytest.fixture
def store(tmp_path):
    return tmp_path / "store"


def register(log, **input_keys):
    log.append(
        frame(
            log.spark,
            "job_events",
            [
                make_event(job_id, 1, "PENDING", input_key=key)
                for job_id, key in input_keys.items()
            ],
        )
    )
    return create_job_ids_df(log.spark, *input_keys)


def read_output_records(store, job_id):
    return [
        json.loads(line)
        for line in read_part_lines(store / "output" / job_id / "output.json")
    ]


def get_status_history(log, job_id):
    return [
        row["status"]
        for row in collect_dicts(
            log.events().filter(f"job_id = '{job_id}'").orderBy("seq")
        )
    ]


def write_corrupt_parquet(path):
    """Write a Parquet file with a valid footer and first row group, and a corrupt second row group."""
    write_parquet(path, {"id": range(2000)}, row_group_size=1000, use_dictionary=False)
    page_offset = pq.read_metadata(path).row_group(1).column(0).data_page_offset
    content = bytearray(path.read_bytes())
    content[page_offset : page_offset + 64] = b"\xff" * 64
    path.write_bytes(content)


def test_batch_isolates_schemas_and_failures(spark, log, uploads, store):
    write_parquet(uploads / "_a[1] {b}*: 100%\n.parquet", {"id": [1, 1, None]})
    write_parquet(uploads / "folder/y=1/a.parquet", {"id": ["text"]})
    write_parquet(uploads / "folder/b.parquet", {"other": [True]})
    write_file(uploads / "folder/_SUCCESS", b"")
    write_parquet(uploads / "empty.parquet", {"id": pa.array([], pa.int32())})
    write_parquet(uploads / "twice.parquet", pa.table([[1], [2]], names=["id", "id"]))
    write_file(uploads / "text.parquet", NOT_PARQUET)
    write_file(uploads / "zero.parquet", b"")
    write_corrupt_parquet(uploads / "damaged.parquet")
    file_stems = ("empty", "twice", "text", "zero", "damaged", "missing")
    jobs = register(
        log,
        odd="_a[1] {b}*: 100%\n.parquet",
        folder="folder",
        **{name: f"{name}.parquet" for name in file_stems},
    )

    outcomes = conversion.convert_jobs(
        jobs.union(create_job_ids_df(spark, "odd", "nobody")), uploads, store, log
    )

    assert collect_by_key(
        count_output_lines(outcomes, store),
        "job_id",
        "failure",
        "record_count",
        "lines_written",
    ) == {
        "odd": (None, 3, 3),
        "folder": (None, 2, 2),
        "empty": (None, 0, 0),
        "missing": ("missing_input", None, None),
        "nobody": ("unknown_job", None, None),
    } | dict.fromkeys(
        ("twice", "text", "zero", "damaged"), ("unreadable", None, None)
    )
    assert read_output_records(store, "odd") == [{"id": 1}, {"id": 1}, {"id": None}]
    assert sorted(read_output_records(store, "folder"), key=str) == [
        {"id": "text"},
        {"other": True},
    ]
    assert {name.split("/")[1] for name in read_file_tree(store)} == {"odd", "folder"}
    assert {folder.parent.name for folder in store.glob("output/*/output.json")} == {
        "odd",
        "folder",
        "empty",
    }

    compared_columns = (
        "job_id",
        "status",
        "run_id",
        "output_key",
        "record_count",
        "error_message",
    )
    assert collect_by_key(log.jobs(), *compared_columns) == collect_by_key(
        outcomes, *compared_columns
    )
    assert (
        collect_by_key(outcomes, "job_id", "error_message")["nobody"]
        == "Job nobody not found in database"
    )
    assert get_status_history(log, "empty") == ["PENDING", "RUNNING", "COMPLETED"]


def test_malformed_or_corrupt_files_do_not_abort_batch(
    log, awkward_tables, uploads, store
):
    # Synthetic inputs: a decimal precision overflow, excessive nesting and random byte corruption.
    write_parquet(
        uploads / "overflow", {"a": pa.array([Decimal(120)]).view(pa.decimal128(2, 0))}
    )
    write_parquet(uploads / "deep", {"a": [json.loads('{"a":' * 80 + "1" + "}" * 80)]})
    write_parquet(
        uploads / "sound",
        pq.read_table(f"{awkward_tables}/meter_messages.parquet"),
        compression="none",
    )
    rng = random.Random(1)
    for i in range(300):
        content = bytearray((uploads / "sound").read_bytes())
        content[rng.randrange(len(content))] = rng.randrange(256)
        write_file(uploads / f"damaged-{i}", content)

    jobs = register(log, **{path.name: path.name for path in uploads.iterdir()})
    outcomes = collect_by_key(
        conversion.convert_jobs(jobs, uploads, store, log),
        "job_id",
        "failure",
        "record_count",
    )
    assert (outcomes["sound"], outcomes["overflow"], outcomes["deep"]) == (
        (None, 80),
        *[("unreadable", None)] * 2,
    )
    assert all(
        len(read_output_records(store, job_id)) == (count or 0)
        for job_id, (_, count) in outcomes.items()
    )


@pytest.mark.parametrize(
    "name",
    ["large.parquet", "_large.parquet"],
    ids=["read by Spark", "read by PyArrow"],
)
def test_large_upload_is_split_across_tasks_and_preserves_order(
    spark, log, uploads, store, name
):
    record_count = 3 * SLICE_RECORDS - 5
    write_parquet(
        uploads / name, {"id": range(record_count)}, row_group_size=SLICE_RECORDS // 2
    )
    register(log, large=name)
    with session_setting(
        spark,
        "spark.sql.files.maxPartitionBytes",
        str((uploads / name).stat().st_size // 3 + 1),
    ):
        assert (
            conversion.convert_job("large", uploads, store, log).first().record_count
            == record_count
        )
    assert len(read_file_tree(store)) == 3
    assert read_part_lines(store / "output/large/output.json") == [
        f'{{"id":{i}}}' for i in range(record_count)
    ]


def test_falls_back_to_pyarrow_only_for_files_spark_cannot_read(
    log, uploads, store, monkeypatch
):
    names = ["plain.parquet", "a b+%41é'.parquet", "a b+%41'.parquet", "06:30.parquet"]
    for name in names:
        write_parquet(uploads / name, {"id": [1], "_metadata": ["mine"]})
    write_parquet(uploads / "nanos.parquet", {"at": pa.array([1], pa.timestamp("ns"))})
    write_corrupt_parquet(uploads / "damaged.parquet")
    read_slices = file_conversion.read_slices
    pyarrow_files = []

    def spy_read_slices(slices, *args):
        pyarrow_files.extend(
            row["name"] or row["job_id"] for row in collect_dicts(slices)
        )
        return read_slices(slices, *args)

    monkeypatch.setattr(file_conversion, "read_slices", spy_read_slices)
    conversion.convert_jobs(
        register(log, **{path.name: path.name for path in uploads.iterdir()}),
        uploads,
        store,
        log,
    )
    assert sorted(pyarrow_files) == [
        "06:30.parquet",
        "a b+%41é'.parquet",
        "damaged.parquet",
        "nanos.parquet",
    ]
    assert [read_output_records(store, name) for name in names] == [
        [{"id": 1, "_metadata": "mine"}]
    ] * len(names)


def test_every_parquet_file_in_folder_is_converted_or_reported_as_skipped(
    log, uploads, store
):
    files = {
        "a.parquet": [1],
        "_b.parquet": [2, 3],
        "sub/.c.parquet": [4],
        "_temporary/0/d.parquet": [5],
    }
    for name, ids in files.items():
        write_parquet(uploads / name, {"id": ids})
    for marker in ("_SUCCESS", ".a.parquet.crc", "_temporary/note"):
        write_file(uploads / marker, NOT_PARQUET)
    result = conversion.convert_dataset("job", uploads, store, log).first()
    assert sorted(record["id"] for record in read_output_records(store, "job")) == [
        1,
        2,
        3,
        4,
    ]
    assert (result.record_count, result.skipped_files) == (4, 1)
    reports = read_file_tree(store / "output/job/skipped_files").values()
    assert list(map(json.loads, reports)) == [
        {"path": f"{uploads}/_temporary/0/d.parquet"}
    ]


def test_records_keep_source_file_schema_regardless_of_file_name(log, uploads, store):
    for name in ("a", "b", "c:1"):
        write_parquet(uploads / f"{name}.parquet", {name[0]: [1]})
    conversion.convert_dataset("job", uploads, store, log)
    assert sorted(read_output_records(store, "job"), key=str) == [
        {"a": 1},
        {"b": 1},
        {"c": 1},
    ]


def test_run_id_comes_from_latest_request_or_is_uniquely_generated(
    spark, log, uploads, store
):
    log.append(
        frame(
            spark,
            "job_events",
            [make_event(job_id, 1, "FAILED", run_id="old") for job_id in "abc"],
        )
    )
    requests = [
        (1, at(), "a", "early"),
        (2, at(minutes=1), "a", "late"),
        (3, at(), "b", None),
        (4, at(), "c", None),
    ]
    conversion.convert_jobs(
        frame(spark, "start_requests", requests), uploads, store, log
    )
    run_ids = collect_by_key(log.jobs(), "job_id", "run_id")
    assert run_ids["a"] == "late" and len({*run_ids.values(), "old"}) == 4


def test_converts_batch_exceeding_schemas_per_job_limit(
    log, uploads, store, monkeypatch
):
    monkeypatch.setattr(file_conversion, "SCHEMAS_PER_JOB", 2)
    for name in "abcde":
        write_parquet(uploads / name, {name: [1]})
    conversion.convert_jobs(
        register(log, **{name: name for name in "abcde"}), uploads, store, log
    )
    assert [read_output_records(store, name) for name in "abcde"] == [
        [{name: 1}] for name in "abcde"
    ]


def test_rerun_replaces_output_only_on_success(spark, log, uploads, store):
    names = ("changed", "emptied", "broken", "untouched")
    for name in names:
        write_parquet(uploads / name, {"id": [1, 2]})
    conversion.convert_jobs(
        register(log, **{name: name for name in names}), uploads, store, log
    )
    original_files = read_file_tree(store)

    write_parquet(uploads / "changed", {"id": [3]})
    write_parquet(uploads / "emptied", {"id": pa.array([], pa.int64())})
    write_corrupt_parquet(uploads / "broken")
    conversion.convert_jobs(create_job_ids_df(spark, *names[:3]), uploads, store, log)

    assert [read_output_records(store, name) for name in names] == [
        [{"id": 3}],
        [],
        [{"id": 1}, {"id": 2}],
        [{"id": 1}, {"id": 2}],
    ]
    assert collect_by_key(log.jobs(), "job_id", "status", "record_count") == dict(
        zip(
            names, [("COMPLETED", 1), ("COMPLETED", 0), ("FAILED", 2), ("COMPLETED", 2)]
        )
    )
    assert all(
        any(name.endswith(original_name) for name in read_file_tree(store))
        for original_name in original_files
    )


def test_resume_after_interruption_reruns_only_unfinished_jobs(
    spark, log, uploads, store, monkeypatch
):
    for name in ("done", "stopped", "waiting"):
        write_parquet(uploads / name, {"id": [1, 2]})
    register(log, done="done", stopped="stopped", waiting="waiting")
    conversion.convert_job("done", uploads, store, log)
    completed_files = read_file_tree(store / "output/done")

    def raise_interrupt(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(file_conversion, "replace_folders", raise_interrupt)
        conversion.convert_job("stopped", uploads, store, log)
    write_file(store / "output/stopped/output.json/half-written.json", b'{"id":1}\n')
    assert get_status_history(log, "stopped") == ["PENDING", "RUNNING"]

    assert collect_by_key(
        conversion.convert_unfinished(uploads, store, log), "job_id", "record_count"
    ) == {"stopped": 2, "waiting": 2}
    assert read_output_records(store, "stopped") == [{"id": 1}, {"id": 2}]
    assert read_file_tree(store / "output/done") == completed_files

    all_files = read_file_tree(store.parent)
    assert conversion.convert_unfinished(uploads, store, log).isEmpty()
    assert read_file_tree(store.parent) == all_files


def test_rerun_is_idempotent_under_task_retries(log, uploads, store, monkeypatch):
    write_parquet(uploads / "a", {"id": [1, 2]})
    write_file(store / "output/job/output.json/earlier.json", b'{"id":0}\n')
    jobs = register(log, job="a")
    map_in_arrow = type(jobs).mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def run_then_fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise InterruptedError

        return map_in_arrow(df, run_then_fail_first_attempt, schema)

    monkeypatch.setattr(type(jobs), "mapInArrow", flaky_map_in_arrow)
    assert collect_by_key(
        conversion.convert_jobs(jobs, uploads, store, log), "job_id", "record_count"
    ) == {"job": 2}
    assert list(read_file_tree(store / "output").values()) == [b'{"id":1}\n{"id":2}\n']
    assert list(read_file_tree(store / "_replaced").values()) == [b'{"id":0}\n']


def test_unwritable_output_folder_fails_only_its_job(log, uploads, store):
    write_parquet(uploads / "a", {"id": [1]})
    write_file(store / "output/blocked", b"a file where the job's folder should be")
    outcomes = conversion.convert_jobs(
        register(log, blocked="a", free="a"), uploads, store, log
    )
    assert collect_by_key(outcomes, "job_id", "failure") == {
        "blocked": "unwritable",
        "free": None,
    }


def test_rejects_path_traversal_in_input_key(log, uploads, store, tmp_path):
    write_parquet(tmp_path / "private.parquet", {"id": [1]})
    uploads.mkdir()
    register(log, nosy="../private.parquet")
    with pytest.raises(ConversionError, match="No file"):
        conversion.convert_job("nosy", uploads, store, log)
    assert get_status_history(log, "nosy") == ["PENDING", "RUNNING", "FAILED"]


@pytest.mark.parametrize("name", ["a b.parquet", "a[1] b.parquet"])
def test_dataset_output_is_replaced_on_success_and_preserved_on_failure(
    log, uploads, store, name
):
    source = uploads / name
    for ids in ([1, 2, 3], [4]):
        write_parquet(source, {"id": ids})
        result = conversion.convert_dataset("job", source, store, log)
        assert tuple(result.first()) == (
            "job",
            "COMPLETED",
            "output/job/output.json",
            len(ids),
            0,
        )

    write_corrupt_parquet(source)
    with pytest.raises(ConversionError):
        conversion.convert_dataset("job", source, store, log)
    write_file(source, NOT_PARQUET)
    with pytest.raises(ConversionError, match="Not a readable Parquet file"):
        conversion.convert_dataset("job", source, store, log)

    assert read_output_records(store, "job") == [{"id": 4}]
    assert (
        get_status_history(log, "job")
        == ["PENDING"] + ["RUNNING", "COMPLETED"] * 2 + ["RUNNING", "FAILED"] * 2
    )
    assert "Not a readable Parquet file" in log.jobs().first().error_message


@pytest.mark.parametrize("row_group_size", [1000, 400])
def test_single_file_output_is_independent_of_task_count(
    spark, log, uploads, store, monkeypatch, row_group_size
):
    write_parquet(
        uploads / "a.parquet", {"id": range(1000)}, row_group_size=row_group_size
    )
    conversion.convert_dataset("alone", uploads / "a.parquet", store, log)
    monkeypatch.setattr(parquet, "STRETCH_RECORDS", 100)
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "2000"):
        conversion.convert_dataset("shared", uploads / "a.parquet", store, log)
    for job_id in ("alone", "shared"):
        assert read_part_lines(store / f"output/{job_id}/output.json") == [
            f'{{"id":{i}}}' for i in range(1000)
        ]
    assert (
        sum(
            path.stat().st_size > 0
            for path in store.glob("output/shared/output.json/part-*")
        )
        >= 3
    )


def test_dataset_job_keeps_input_metadata_and_can_be_resumed(
    log, uploads, store, monkeypatch
):
    write_parquet(uploads / "2025/trips.parquet", {"id": [1]})

    def raise_interrupt(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(conversion, "write_json_lines", raise_interrupt)
        conversion.convert_dataset(
            "job", uploads / "2025/trips.parquet", store, log, input_root=uploads
        )
    assert collect_by_key(
        conversion.convert_unfinished(uploads, store, log), "job_id", "record_count"
    ) == {"job": 1}
    job = log.jobs().first()
    assert (job.file_name, job.input_key) == (
        "trips.parquet",
        "2025/trips.parquet",
    ) and job.created_at
    assert job.file_size == (uploads / job.input_key).stat().st_size


@pytest.mark.parametrize("name", ["_hidden.parquet", "06:30.parquet"])
def test_converts_dataset_with_file_name_unsupported_by_spark(
    log, uploads, store, name
):
    write_parquet(uploads / name, {"id": [1]})
    conversion.convert_dataset("job", uploads / name, store, log)
    assert read_output_records(store, "job") == [{"id": 1}]


def test_conflicting_types_are_preserved_and_reported(spark, uploads, store):
    for name, value in {"a": 1, "b": 1.5, "c": "1", "d": "2"}.items():
        write_parquet(uploads / f"{name}.parquet", {"name": [name], "value": [value]})
    result = conversion.convert_folder(spark, "job", uploads, store)
    assert {
        record["name"]: record["value"] for record in read_output_records(store, "job")
    } == {"a": 1, "b": 1.5, "c": "1", "d": "2"}
    assert collect_by_key(result.conflicts, "column_type", "column_name", "files") == {
        "long": ("value", 1),
        "double": ("value", 1),
        "string": ("value", 2),
    }
    assert len(read_part_lines(store / "output/job/type_conflicts.json")) == 3


def test_recursive_scan_merges_schemas_without_partition_discovery(spark, tmp_path):
    write_parquet(tmp_path / "one[1]/a.parquet", {"id": [1]})
    write_parquet(tmp_path / "one[1]/y=1/b.parquet", {"extra": ["x"], "id": [2]})
    write_parquet(tmp_path / "two/d/e/c.parquet", {"id": [3]})
    write_file(tmp_path / "two/_SUCCESS", b"")
    records = scan_parquet(spark, tmp_path / "one[1]", tmp_path / "two")
    assert sorted(records.columns) == ["extra", "id"]
    assert collect_by_key(records, "id", "extra") == {1: None, 2: "x", 3: None}


def test_schema_drift_reports_missing_columns_per_upload(spark, uploads):
    for name, columns in {
        "full": "abC",
        "reordered": "Cba",
        "narrow": "b",
        "split/1": "a",
        "split/2": "b",
    }.items():
        write_parquet(uploads / name, {column: [1] for column in columns})
    write_file(uploads / "broken", NOT_PARQUET)
    roots = frame(
        spark,
        "input_key string, root string",
        [(path.name, str(path)) for path in uploads.iterdir()],
    )
    drift = detect_upload_schema_drift(roots)
    assert collect_by_key(
        drift, "input_key", "column_count", "missing_columns", "same_schema_uploads"
    ) == {
        "full": (3, "", 2),
        "reordered": (3, "", 2),
        "narrow": (1, "C,a", 1),
        "split": (2, "C", 1),
    }


def test_landing_files_are_processed_end_to_end_exactly_once(spark, uploads, store):
    write_parquet(uploads / "x/.parquet.parquet", {"id": [1, 2]})
    write_parquet(uploads / "y/empty.parquet", {"id": pa.array([], pa.int64())})
    write_parquet(uploads / "wrong.PARQUET", {"id": [1]})
    write_file(uploads / "broken.parquet", NOT_PARQUET)

    report = process_landing(spark, uploads, store)
    assert collect_by_key(
        report, "input_key", "status", "record_count", "download_name", "exported_lines"
    ) == {
        "x/.parquet.parquet": ("COMPLETED", 2, ".json.parquet", 2),
        "y/empty.parquet": ("COMPLETED", 0, "empty.json", 0),
        "wrong.PARQUET": ("REJECTED", None, None, None),
        "broken.parquet": ("FAILED", None, None, None),
    }
    assert sorted(read_file_tree(store / "downloads").values()) == [
        b"",
        b'{"id":1}\n{"id":2}\n',
    ]

    write_parquet(uploads / "late.parquet", {"id": [3]})
    second_report = process_landing(spark, uploads, store)
    assert (
        collect_by_key(second_report, *report.columns).items()
        > collect_by_key(report, *report.columns).items()
    )
    assert sorted(read_file_tree(store / "downloads").values()) == [
        b"",
        b'{"id":1}\n{"id":2}\n',
        b'{"id":3}\n',
    ]
    assert not (store / "_replaced").exists()


def test_modified_landing_file_creates_new_job(spark, uploads, store):
    for name in ("grown", "restored", "gone"):
        write_parquet(uploads / f"{name}.parquet", {"id": [1, 2]})
    write_file(uploads / "half.parquet", b"PAR1")
    initial_jobs = collect_by_key(
        scan_landing(spark, uploads, store),
        "job_id",
        "file_name",
        "status",
        "record_count",
    )

    write_parquet(uploads / "grown.parquet", {"id": range(5)})
    write_parquet(uploads / "half.parquet", {"id": [1]})
    os.utime(uploads / "restored.parquet", (0, 0))
    (uploads / "gone.parquet").unlink()
    jobs = scan_landing(spark, uploads, store)

    assert (
        collect_by_key(jobs, "job_id", "file_name", "status", "record_count").items()
        > initial_jobs.items()
    )
    latest_jobs = collect_by_key(
        jobs.filter("is_latest"), "file_name", "job_id", "record_count"
    )
    assert {
        name: (job_id in initial_jobs, count)
        for name, (job_id, count) in latest_jobs.items()
    } == {
        "grown.parquet": (False, 5),
        "half.parquet": (False, 1),
        "restored.parquet": (False, 2),
        "gone.parquet": (True, 2),
    }
    all_files = read_file_tree(store)
    assert (
        scan_landing(spark, uploads, store).count() == 7
        and read_file_tree(store) == all_files
    )
