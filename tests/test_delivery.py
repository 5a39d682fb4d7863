"""Tests for previews, line numbering, exports, compaction and sized parts, checked against files on disk."""

import hashlib
import json
from pathlib import Path

import pytest

from parqline.operators.job_views import create_job_ids_df
from parqline.plans import delivery
from parqline.plans.upload_parts import add_sized_parts, verify_parts, write_sized_parts
from parqline.session import session_setting
from parqline.sources.line_files import write_line_files
from parqline.sources.listing import list_objects
from parqline.sources.publish import write_folders
from parqline.sources.tables import load_table
from tests.support import (
    collect_by_key,
    collect_dicts,
    read_file_tree,
    frame,
    read_part_lines,
    write_file,
)

TWELVE_LINES = "".join(f"line {i}\n" for i in range(12))
STORE_FILES = {
    "long/part-0": "",
    "long/part-1": TWELVE_LINES,
    "long/part-2": "\N{ZERO WIDTH NO-BREAK SPACE}é🚕\r\n\n\nno line feed",
    "long/sub/part": "deep\n",
    "long/_SUCCESS": "marker\n",
    "long.bak/part-0": "sibling\n",
    "short/part": "a\nb\n",
}
LONG_OUTPUT = TWELVE_LINES + STORE_FILES["long/part-2"] + "\ndeep\n"


@pytest.fixture
def store(tmp_path):
    for key, content in STORE_FILES.items():
        write_file(tmp_path / "store" / key, content.encode())
    return tmp_path / "store"


@pytest.fixture
def jobs(spark):
    rows = [
        ("long", "COMPLETED", "../a.parquet", "long", 17),
        ("short", "COMPLETED", "../a.parquet", "short", None),
        ("rerun", "FAILED", "b.parquet", "short", 2),
        ("inner", "FAILED", "b.parquet", "long/sub", 1),
        ("empty", "COMPLETED", None, "empty", 0),
        ("lost", "COMPLETED", "c.parquet", "lost", 5),
        ("keyless", "COMPLETED", "d.parquet", "", 5),
    ]
    return frame(
        spark,
        "job_id string, status string, file_name string, output_key string, record_count bigint",
        rows,
    )


def test_preview_shows_head_of_first_non_empty_part(spark, jobs, store):
    requested_jobs = create_job_ids_df(
        spark, "long", "long", "short", "rerun", "empty", "lost", "keyless", "nobody"
    )
    format_footer = "\n\n... (showing first 10 records out of {} total records)".format
    previews = delivery.preview_outputs(
        requested_jobs, jobs, delivery.list_outputs(jobs, store)
    )
    assert collect_by_key(previews, "job_id", "error", "content") == {
        "long": (None, "\n".join(TWELVE_LINES.split("\n")[:10]) + format_footer(17)),
        "short": (None, "a\nb\n" + format_footer("undefined")),
        "rerun": (None, "a\nb\n" + format_footer(2)),
        "empty": (None, format_footer(0)),
        "lost": ("Output files not found", None),
        "keyless": ("Output not found", None),
        "nobody": ("Output not found", None),
    }


@pytest.mark.usefixtures("split_small_groups")
@pytest.mark.parametrize("block_bytes", [1, 7, 1000])
def test_line_numbers_are_independent_of_block_size(jobs, store, block_bytes):
    lines = delivery.numbered_lines(
        jobs, delivery.list_outputs(jobs, store), block_bytes
    ).filter("job_id = 'long'")
    assert collect_by_key(lines, "record_no", "line") == dict(
        enumerate(LONG_OUTPUT.split("\n")[:-1], start=1)
    )


def test_only_outputs_too_large_for_one_task_are_read_twice(
    spark, tmp_path, monkeypatch
):
    outputs = {
        "small": ["a\n\n", "b"],
        "heavy": ["c" * 30 + "\nd\n"],
        "scattered": ["e\n", "f\n", "g\n"],
    }
    for job_id, parts in outputs.items():
        for part_index, content in enumerate(parts):
            write_file(tmp_path / job_id / f"part-{part_index}", content.encode())
    summarize_blocks = delivery.summarize_blocks
    summarized_job_ids = set()

    def spy_summarize_blocks(blocks):
        summarized_job_ids.update(row["job_id"] for row in collect_dicts(blocks))
        return summarize_blocks(blocks)

    monkeypatch.setattr(delivery, "summarize_blocks", spy_summarize_blocks)
    monkeypatch.setattr(delivery, "PARTS_PER_READER", 2, raising=False)
    jobs = create_job_ids_df(spark, *outputs).selectExpr("*", "job_id AS output_key")
    lines = delivery.numbered_lines(jobs, list_objects(spark, tmp_path), block_bytes=20)
    assert sorted(
        map(tuple, lines.select("job_id", "record_no", "line").collect())
    ) == sorted(
        (job_id, *line)
        for job_id, parts in outputs.items()
        for line in enumerate("".join(parts).splitlines(), start=1)
    )
    assert summarized_job_ids == {"heavy", "scattered"}


def test_small_parts_are_combined_into_arrow_batches(spark, tmp_path, monkeypatch):
    for part in range(100):
        write_file(
            tmp_path / f"job/part-{part:02}",
            "".join(f"{part * 100 + n}\n" for n in range(100)).encode(),
        )
    jobs = create_job_ids_df(spark, "job").selectExpr("*", "job_id AS output_key")
    objects = list_objects(spark, tmp_path)
    map_in_arrow = type(jobs).mapInArrow
    batch_count = spark.sparkContext.accumulator(0)

    def spy_map_in_arrow(df, func, schema):
        def count_batches(batches):
            for batch in func(batches):
                batch_count.add(1)
                yield batch

        return map_in_arrow(df, count_batches, schema)

    monkeypatch.setattr(type(jobs), "mapInArrow", spy_map_in_arrow)
    lines = collect_by_key(
        delivery.numbered_lines(jobs, objects), "record_no", "part_key", "line"
    )
    assert lines == {n + 1: (f"job/part-{n // 100:02}", str(n)) for n in range(10_000)}
    assert batch_count.value == 2


@pytest.mark.parametrize("batch_rows", ["1", "3", "100"])
def test_written_files_are_independent_of_arrow_batch_size(spark, tmp_path, batch_rows):
    rows = [
        ("a", "1", 1),
        (None, None, 2),
        (None, "é", None),
        ("b", None, None),
        ("c", "", 3),
        ("c", "4", None),
    ]
    with session_setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows
    ):
        file_stats = write_line_files(
            frame(spark, "file string, line string, tag int", rows).coalesce(1),
            str(tmp_path),
        )
    assert read_file_tree(tmp_path) == {"a": "1\né\n".encode(), "b": b"", "c": b"\n4\n"}
    assert collect_by_key(file_stats, "file", "line_count", "size_bytes", "tag") == {
        "a": (2, 5, 2),
        "b": (0, 0, None),
        "c": (2, 3, 3),
    }


def test_counts_lines_per_job_including_shared_outputs(jobs, store):
    line_counts = collect_by_key(
        delivery.count_output_lines(jobs, store), "job_id", "lines_written"
    )
    assert line_counts == {
        "long": 17,
        "short": 2,
        "rerun": 2,
        "inner": 1,
        "empty": 0,
        "lost": 0,
        "keyless": None,
    }


def test_export_writes_one_file_per_job_inside_destination(jobs, store, tmp_path):
    chunks = delivery.files_as_pieces(delivery.list_outputs(jobs, store))
    exports = collect_dicts(
        delivery.export_outputs(jobs, chunks, tmp_path / "downloads")
    )
    contents = {row["job_id"]: Path(row["path"]).read_bytes() for row in exports}
    assert contents == {"long": LONG_OUTPUT.encode(), "short": b"a\nb\n", "empty": b""}
    assert read_file_tree(tmp_path / "downloads").keys() == {
        "long/%2E.%2Fa.json",
        "short/%2E.%2Fa.json",
        "empty/output.json",
    }
    for row in exports:
        content = contents[row["job_id"]]
        assert (row["line_count"], row["byte_count"]) == (
            content.count(b"\n"),
            len(content),
        )
        assert row["sha256"] == hashlib.sha256(content).hexdigest()


def test_export_replaces_previous_export_of_same_job_only(jobs, store, tmp_path):
    chunks = delivery.files_as_pieces(delivery.list_outputs(jobs, store))
    delivery.export_outputs(jobs, chunks, tmp_path / "downloads")
    renamed_jobs = jobs.filter("job_id = 'long'").replace("../a.parquet", "new.parquet")
    delivery.export_outputs(
        renamed_jobs, chunks, tmp_path / "downloads", first_part_only=True
    )
    assert read_file_tree(tmp_path / "downloads/long") == {
        "new.json": TWELVE_LINES.encode()
    }
    assert list(read_file_tree(tmp_path / "downloads/short").values()) == [b"a\nb\n"]


def test_compaction_merges_whole_parts_in_order(spark, tmp_path):
    parts = {
        "a/1": b"1\n",
        "a/2": b"2" * 20 + b"\n",
        "a/3": b"3\n",
        "a/4": b"\n",
        "a/b/1": b"5\n",
        "top": b"6\n",
    }
    for key, content in parts.items():
        write_file(tmp_path / "old" / key, content)
    chunks = delivery.files_as_pieces(list_objects(spark, tmp_path / "old"))

    report = delivery.compact_parts(chunks, tmp_path / "new", target_bytes=10)
    assert read_file_tree(tmp_path / "new") == {
        "a/part-000000000000.json": parts["a/1"] + parts["a/2"],
        "a/part-000000000002.json": b"3\n\n",
        "a/b/part-000000000000.json": b"5\n",
        "part-000000000000.json": b"6\n",
    }
    assert collect_by_key(
        report, "first_part_key", "part_count", "line_count", "byte_count"
    )["a/3"] == (2, 2, 3)
    with pytest.raises(FileExistsError):
        delivery.compact_parts(chunks, tmp_path / "old")


@pytest.mark.usefixtures("split_small_groups")
def test_sized_parts_preserve_order_under_skew_and_replace_previous_parts(
    spark, tmp_path
):
    rows = [("hot", 1000 - 7 * i) for i in range(205)] + [
        (f"cold-{i % 20}", i) for i in range(60)
    ]
    records = frame(spark, "input_key string, row_no bigint", rows)
    for records_per_part, expected_counts in (
        (10, [10] * 20 + [5]),
        (100, [100, 100, 5]),
    ):
        write_sized_parts(records, tmp_path / "parts", records_per_part)
        assert [
            content.count(b"\n")
            for content in read_file_tree(tmp_path / "parts/hot").values()
        ] == expected_counts
        for key in ("hot", "cold-3"):
            row_numbers = [
                json.loads(line)["row_no"]
                for line in read_part_lines(tmp_path / "parts" / key)
            ]
            assert row_numbers == sorted(
                row_no for input_key, row_no in rows if input_key == key
            )


@pytest.mark.parametrize("table", ["trip_records", "meter_messages"])
def test_written_parts_pass_verification(spark, awkward_tables, tmp_path, table):
    records = load_table(spark, awkward_tables, table)
    write_sized_parts(records, tmp_path / "parts")
    assert set(
        collect_by_key(
            verify_parts(records, tmp_path / "parts"), "input_key", "intact"
        ).values()
    ) == {True}


def test_verification_detects_corruption_even_when_record_counts_match(spark, tmp_path):
    # Deliberately corrupted outputs. Each source upload contains the values 1 and null.
    outputs = {
        "doubled": '{"v":1}\n{"v":1}\n',
        "altered": '{"v":2}\n{"v":null}\n',
        "garbled": '{"v":1}\n{"v":nu\n',
        "lost": "",
    }
    for key, content in outputs.items():
        write_file(tmp_path / key / "part", content.encode())
    records = frame(
        spark,
        "input_key string, v int",
        [(key, value) for key in outputs for value in (1, None)],
    )
    report = verify_parts(records, tmp_path)
    assert collect_by_key(
        report, "input_key", "output_records", "missing_records", "extra_records"
    ) == {
        "doubled": (2, 1, 1),
        "altered": (2, 1, 1),
        "garbled": (2, 1, 1),
        "lost": (0, 2, 0),
    }


@pytest.mark.usefixtures("split_small_groups")
def test_verification_handles_edge_case_keys_duplicates_and_empty_input(
    spark, tmp_path
):
    keys = ["", "/", "a/b", "a%2Fb", "a b+c", "_hidden", "null", "long/" * 60]
    rows = [
        (key, 1, value)
        for key in [*keys, None, "unwritten"]
        for value in ("twice", "twice", None)
    ]
    records = frame(spark, "input_key string, row_no bigint, v string", rows)
    add_sized_parts(records.filter("input_key != 'unwritten'"), tmp_path / "parts")

    def run_verification(source, folder):
        columns = (
            "input_records",
            "output_records",
            "missing_records",
            "extra_records",
            "intact",
        )
        return collect_by_key(
            verify_parts(source, tmp_path / folder), "input_key", *columns
        )

    intact = (3, 3, 0, 0, True)
    missing = (3, 0, 3, 0, False)
    assert run_verification(records, "parts") == {
        **dict.fromkeys(keys, intact),
        None: missing,
        "unwritten": missing,
    }
    assert run_verification(records, "nowhere") == dict.fromkeys(
        [*keys, None, "unwritten"], missing
    )
    assert run_verification(records.limit(0), "parts") == {}


@pytest.mark.parametrize(
    ("kind", "value", "written"),
    [("int", 1, "1"), ("map<int,int>", [(1, 2)], '{"1":2}')],
)
def test_verification_ignores_folders_of_other_uploads(
    spark, tmp_path, kind, value, written
):
    write_file(tmp_path / "mine/part", f'{{"v":{written}}}\n'.encode())
    write_file(tmp_path / "other/part", b'{"v":{"no number":2}}\n')
    records = frame(spark, f"input_key string, v {kind}", [("mine", value)])
    assert collect_by_key(verify_parts(records, tmp_path), "input_key", "intact") == {
        "mine": True
    }


def test_export_filter_keeps_only_lines_of_exportable_jobs(spark, jobs):
    keys = [
        "long/part",
        "long/sub/part",
        "long/_SUCCESS",
        "long.bak/part",
        "failed/part",
        "/part",
    ]
    lines = frame(spark, "output_text", [(key, 1, "{}") for key in keys])
    failed_jobs = frame(
        spark,
        "job_id string, status string, output_key string",
        [("failed", "FAILED", "failed")],
    )
    exportable_lines = delivery.filter_exportable_lines(
        jobs.unionByName(failed_jobs, allowMissingColumns=True), lines
    )
    assert (
        sorted(row["object_key"] for row in collect_dicts(exportable_lines)) == keys[:2]
    )


def test_download_ignores_job_status_and_reports_missing_output(
    spark, jobs, store, tmp_path
):
    requested_jobs = create_job_ids_df(
        spark, "rerun", "rerun", "empty", "lost", "keyless", "nobody"
    )
    downloads = delivery.download_outputs(
        requested_jobs, jobs, store, tmp_path / "downloads"
    )
    assert collect_by_key(downloads, "job_id", "line_count", "error") == {
        "rerun": (2, None),
        "empty": (0, None),
        "lost": (None, "Output files not found"),
        "keyless": (None, "Output not found"),
        "nobody": (None, "Output not found"),
    }


def test_failed_initial_write_leaves_no_part_files(spark, tmp_path):
    records = spark.range(50).selectExpr("string(id) AS input_key", "id AS row_no")

    def write_then_fail(root):
        add_sized_parts(records, root)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        write_folders(spark, f"{tmp_path}/parts", write_then_fail)
    assert not list(tmp_path.iterdir())
