"""Tests for the CLI, run against the shared test Spark session."""

import pytest

from parqline.cli import main
from tests.support import (
    data_dir,
    make_event,
    read_file_tree,
    frame,
    read_part_lines,
    write_parquet,
)


def test_convert_then_list_preview_and_export(spark, tmp_path, capsys):
    write_parquet(tmp_path / "in.parquet", {"id": [7]})
    log_args = ["--log", f"{tmp_path}/log"]
    output_args = ["--output-root", f"{tmp_path}/store"]

    assert (
        main(["convert", "job-7", f"{tmp_path}/in.parquet", *log_args, *output_args])
        == 0
    )
    capsys.readouterr()
    assert main(["jobs", "--job", "job-7", *log_args]) == 0
    assert "output/job-7/output.json" in capsys.readouterr().out
    assert main(["preview", "job-7", *log_args, *output_args]) == 0
    assert (
        capsys.readouterr().out
        == '{"id":7}\n\n\n... (showing first 10 records out of 1 total records)\n'
    )
    assert main(["export", f"{tmp_path}/downloads", *log_args, *output_args]) == 0
    assert read_file_tree(tmp_path / "downloads") == {"job-7/in.json": b'{"id":7}\n'}


def test_register_upload_run_and_download_as_separate_steps(spark, tmp_path, capsys):
    write_parquet(tmp_path / "local", {"id": [7]})
    log_args, input_args, output_args = (
        ["--" + name, f"{tmp_path}/{name}"]
        for name in ("log", "input-root", "output-root")
    )
    assert main(["register", "trips.csv", "10", *log_args]) == 1
    assert main(["register", "trips.parquet", "10", *log_args]) == 0
    job_id = capsys.readouterr().out.strip()

    assert (
        main(["download", job_id, f"{tmp_path}/downloads", *log_args, *output_args])
        == 1
    )
    assert "Output not found" in capsys.readouterr().err
    assert main(["upload", "nobody", f"{tmp_path}/local", *log_args, *input_args]) == 1
    assert main(["upload", job_id, f"{tmp_path}/local", *log_args, *input_args]) == 0
    assert list(read_file_tree(tmp_path / "input-root")) == [
        f"uploads/{job_id}/trips.parquet"
    ]
    assert main(["run", job_id, *log_args, *input_args, *output_args]) == 0
    assert (
        main(["download", job_id, f"{tmp_path}/downloads", *log_args, *output_args])
        == 0
    )
    assert read_file_tree(tmp_path / "downloads") == {
        f"{job_id}/trips.json": b'{"id":7}\n'
    }


def test_query_writes_files_to_given_directory(spark, tmp_path):
    assert (
        main(
            ["query", "job_list_json", data_dir("sf0.001"), "--to", f"{tmp_path}/list"]
        )
        == 0
    )
    assert read_part_lines(tmp_path / "list")[0].startswith('{"jobId":')
    with pytest.raises(SystemExit):
        main(["query", "job_list", data_dir("sf0.001"), "--to", f"{tmp_path}/other"])


def test_single_job_failure_returns_nonzero_exit_code(spark, tmp_path, capsys):
    assert (
        main(
            [
                "run",
                "nobody",
                "--log",
                f"{tmp_path}/log",
                "--input-root",
                str(tmp_path),
                "--output-root",
                str(tmp_path),
            ]
        )
        == 1
    )
    assert "Job nobody not found in database" in capsys.readouterr().err


def test_ingest_fails_on_missing_landing_directory(spark, tmp_path, capsys):
    assert main(["ingest", f"{tmp_path}/mistyped", f"{tmp_path}/work"]) == 1
    assert "no landing folder" in capsys.readouterr().err


def test_sweep_timeout_appears_in_streaming_view(spark, log, tmp_path, capsys):
    log.append(frame(spark, "job_events", [make_event("silent", 1, "RUNNING")]))
    assert main(["sweep", "--log", log.path]) == 0
    capsys.readouterr()
    assert (
        main(
            [
                "follow",
                "notifications",
                f"{tmp_path}/view",
                "--log",
                log.path,
                "--drain",
            ]
        )
        == 0
    )
    assert "Timed out after 60 minutes" in capsys.readouterr().out


def test_lists_runs_and_saves_queries(spark, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert "job_transitions" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "job_transitions",
                data_dir("sf0.001"),
                "--save",
                f"{tmp_path}/result",
            ]
        )
        == 0
    )
    assert "is_normal" in spark.read.parquet(f"{tmp_path}/result").columns
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", str(tmp_path)])
