"""Tests for how much data the driver fetches when scanning files listed in a DataFrame."""

import gzip
import json

import pyarrow as pa
import pytest
from pyspark.sql.functions import raise_error

from parqline.operators.job_views import create_job_ids_df
from parqline.plans import file_conversion
from parqline.plans.conversion import convert_jobs
from parqline.plans.delivery import count_output_lines
from parqline.session import session_setting
from parqline.sources import line_files, scans
from parqline.sources.listing import list_objects
from tests.support import (
    collect_by_key,
    make_event,
    frame,
    read_part_lines,
    write_file,
    write_parquet,
)
from tests.test_conversion import register, write_corrupt_parquet
from tests.test_json_encoding import COMMON_TYPES, write_typed_file


@pytest.fixture
def fetched(spark, monkeypatch):
    """Record the repr of every row streamed to the driver through `toLocalIterator`."""
    fetched_rows, df_class = [], type(spark.range(0))
    to_local_iterator = df_class.toLocalIterator

    def recording_iterator(df):
        for row in to_local_iterator(df):
            fetched_rows.append(repr(row))
            yield row

    monkeypatch.setattr(df_class, "toLocalIterator", recording_iterator)
    return fetched_rows


def test_schema_is_fetched_once_per_path_batch(spark, fetched, monkeypatch):
    monkeypatch.setattr(scans, "FILES_PER_SCAN", 100)
    files = [(f"/a/{i}", "common") for i in range(250)] + [
        ("/a/0", "rare"),
        ("/b", "rare"),
        ("/c", None),
    ]
    batches = list(
        scans.batch_paths_by_key(
            frame(spark, "path string, schema string", files + files[:9]), "schema"
        )
    )
    assert {(path, schema) for (schema,), paths in batches for path in paths} == set(
        files
    )
    assert [len(paths) for _, paths in batches] == [1, 100, 100, 50, 2]
    assert "".join(fetched).count("common") == 3


@pytest.mark.parametrize("files_per_scan, plain_paths_fetched", [(5, 4), (4, 0)])
def test_count_lines_does_not_fetch_uncompressed_paths_above_scan_limit(
    spark, tmp_path, fetched, monkeypatch, files_per_scan, plain_paths_fetched
):
    monkeypatch.setattr(line_files, "FILES_PER_SCAN", files_per_scan, raising=False)
    # Synthetic edge cases: mixed line endings, a BOM-only file, and invalid UTF-8.
    files = {
        "ends.txt": (b"1\r2\r\n\n3", 3),
        "mark.txt": (b"\xef\xbb\xbf", 0),
        "blank.txt": (b"\n\n", 2),
        "broken.txt": (b"\xff\n\xc3", 2),
        "packed.gz": (gzip.compress(b"line\n" * 50), 50),
    }
    for name, (content, _) in files.items():
        write_file(tmp_path / name, content)
    line_counts = collect_by_key(
        line_files.count_lines(list_objects(spark, tmp_path)),
        "object_key",
        "line_count",
    )
    assert line_counts == {name: count for name, (_, count) in files.items() if count}
    assert "".join(fetched).count(".txt") == plain_paths_fetched


def test_job_batch_fetches_each_schema_once_and_no_output_paths(
    spark, log, tmp_path, fetched, monkeypatch
):
    monkeypatch.setattr(line_files, "FILES_PER_SCAN", 5, raising=False)
    column_by_job = {
        f"{column}-{i}": column for column in ("fare", "speed") for i in range(4)
    }
    for job_id, column in column_by_job.items():
        write_parquet(tmp_path / "uploads" / job_id, {column: [1, 2]})
    log.append(
        frame(
            spark,
            "job_events",
            [
                make_event(job_id, 1, "PENDING", input_key=job_id)
                for job_id in column_by_job
            ],
        )
    )
    outcomes_df = convert_jobs(
        create_job_ids_df(spark, *column_by_job),
        tmp_path / "uploads",
        tmp_path / "store",
        log,
    )
    counts = collect_by_key(
        count_output_lines(outcomes_df, tmp_path / "store"),
        "job_id",
        "record_count",
        "lines_written",
    )
    assert counts == dict.fromkeys(column_by_job, (2, 2))
    for job_id, column in column_by_job.items():
        lines = read_part_lines(tmp_path / "store/output" / job_id / "output.json")
        assert list(map(json.loads, lines)) == [{column: 1}, {column: 2}]
    assert [
        "".join(fetched).count(substring)
        for substring in ('"fare"', '"speed"', "output.json")
    ] == [1, 1, 0]


@pytest.fixture
def convert_long_list(log, tmp_path, monkeypatch):
    """Run one job per entry in `uploads` with a two-file scan limit, returning each job's failure or output lines."""
    monkeypatch.setattr(file_conversion, "FILES_PER_SCAN", 2, raising=False)

    def convert():
        jobs_df = register(
            log, **{path.name: path.name for path in (tmp_path / "uploads").iterdir()}
        )
        failures = collect_by_key(
            convert_jobs(jobs_df, tmp_path / "uploads", tmp_path, log),
            "job_id",
            "failure",
        )
        return {
            job_id: failure
            or read_part_lines(tmp_path / f"output/{job_id}/output.json")
            for job_id, failure in failures.items()
        }

    return convert


def test_converts_many_small_uploads_without_fetching_paths(
    tmp_path, fetched, convert_long_list
):
    uploads_dir = tmp_path / "uploads"
    ids = range(200_000)
    expected_small = {
        f"small-{i}": write_typed_file(uploads_dir / f"small-{i}", COMMON_TYPES)
        for i in range(3)
    }
    write_parquet(uploads_dir / "large", {"id": ids}, compression="none")
    write_corrupt_parquet(uploads_dir / "damaged")
    assert convert_long_list() == expected_small | {
        "large": [f'{{"id":{i}}}' for i in ids],
        "damaged": "unreadable",
    }
    assert [
        "".join(fetched).count(f"uploads/{name}")
        for name in ("small", "large", "damaged")
    ] == [0, 1, 1]


def test_small_uploads_fall_back_to_spark_reader_on_task_failure(
    tmp_path, monkeypatch, convert_long_list
):
    for name in "abc":
        write_parquet(tmp_path / "uploads" / name, {"id": [1, 2]})
    read_slices = file_conversion.read_slices
    error_expr = raise_error("made up for the test").cast("string")
    monkeypatch.setattr(
        file_conversion,
        "read_slices",
        lambda *args: read_slices(*args).withColumn("read_error", error_expr),
    )
    assert convert_long_list() == {name: ['{"id":1}', '{"id":2}'] for name in "abc"}


@pytest.mark.parametrize(
    "read_mode, unmarked_day", [("CORRECTED", "1000-01-06"), ("LEGACY", "1000-01-01")]
)
def test_conversion_respects_datetime_rebase_mode_above_scan_limit(
    spark, tmp_path, convert_long_list, read_mode, unmarked_day
):
    for write_mode in ("LEGACY", "CORRECTED"):
        with session_setting(
            spark, "spark.sql.parquet.datetimeRebaseModeInWrite", write_mode
        ):
            spark.sql("SELECT DATE'1000-01-01' AS day").write.parquet(
                f"{tmp_path}/uploads/{write_mode}"
            )
    for name in "abc":
        write_parquet(
            tmp_path / "uploads" / name, {"day": pa.array([-354_280], pa.date32())}
        )
    expected_dates = dict.fromkeys(
        ("LEGACY", "CORRECTED"), "1000-01-01"
    ) | dict.fromkeys("abc", unmarked_day)
    with session_setting(
        spark, "spark.sql.parquet.datetimeRebaseModeInRead", read_mode
    ):
        assert convert_long_list() == {
            job_id: [f'{{"day":"{day}"}}'] for job_id, day in expected_dates.items()
        }
