"""Tests for listing, writing and replacing files, and for scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from parqline.scratch import materialize, scratch_path, scratch_scope
from parqline.session import session_setting
from parqline.sources import publish, storage
from parqline.sources.batch_table import BatchTable
from parqline.sources.json_lines import write_json_lines
from parqline.sources.line_files import write_line_files
from parqline.sources.listing import list_objects, list_under
from parqline.sources.storage import create_file, move_file
from tests.support import (
    collect_by_key,
    read_file_tree,
    frame,
    read_part_lines,
    write_file,
)

FILE_TREE = {
    "zero": b"",
    "_hidden/.dot": b"1",
    "a b/%41/[x]*/c:d\n": b"22",
    "e\N{COMBINING ACUTE ACCENT}/é": b"333",
}


@pytest.fixture
def tree(tmp_path):
    for name, content in FILE_TREE.items():
        write_file(tmp_path / "tree" / name, content)
    return tmp_path / "tree"


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_listing_returns_all_files_with_literal_names(spark, tree, scheme):
    sizes_by_key = collect_by_key(
        list_objects(spark, f"{scheme}{tree}/"), "object_key", "size_bytes"
    )
    assert sizes_by_key == {name: len(content) for name, content in FILE_TREE.items()}


def test_timed_out_directory_walk_is_completed_by_other_tasks(spark, tree):
    roots = frame(
        spark,
        "root string",
        [(str(tree),), (str(tree / "zero"),), (str(tree / "absent"),)],
    )
    assert collect_by_key(list_under(roots, walk_seconds=0), "name", "path").keys() == {
        *FILE_TREE,
        "",
    }


def test_listing_propagates_filesystem_errors(spark, tmp_path):
    with pytest.raises(Exception, match="name too long"):
        list_objects(spark, tmp_path / ("x" * 300)).collect()


def test_create_file_is_atomic(tmp_path):
    write_file(tmp_path / "a", b"earlier")
    with pytest.raises(InterruptedError), create_file(f"{tmp_path}/a") as stream:
        stream.write(b"half")
        raise InterruptedError
    assert read_file_tree(tmp_path) == {"a": b"earlier"}


def test_move_file_is_idempotent_but_fails_if_source_and_target_are_missing(tmp_path):
    write_file(tmp_path / "a", b"1")
    for _ in range(2):
        move_file(f"{tmp_path}/a", f"{tmp_path}/new/b")
    assert read_file_tree(tmp_path) == {"new/b": b"1"}
    with pytest.raises(OSError):
        move_file(f"{tmp_path}/a", f"{tmp_path}/c")


@pytest.mark.parametrize("large_types", ["false", "true"])
def test_task_retry_does_not_drop_or_duplicate_lines(spark, tmp_path, large_types):
    def fail_on_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 5 and TaskContext.get().attemptNumber() == 0:
                raise InterruptedError
            yield batch

    lines = spark.range(100, numPartitions=1).selectExpr(
        "string(id DIV 30) AS file", "string(id) AS line"
    )
    with (
        session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "8"),
        session_setting(
            spark, "spark.sql.execution.arrow.useLargeVarTypes", large_types
        ),
    ):
        file_stats = write_line_files(
            lines.mapInArrow(fail_on_first_attempt, lines.schema), str(tmp_path)
        )
    assert collect_by_key(file_stats, "file", "line_count") == {
        "0": 30,
        "1": 30,
        "2": 30,
        "3": 10,
    }
    assert read_part_lines(tmp_path) == [str(i) for i in range(100)]


def test_folder_is_replaced_only_on_success_and_previous_files_are_archived(
    spark, tmp_path
):
    folder = tmp_path / "out"
    write_json_lines(spark.range(1), folder)
    with pytest.raises(Exception, match="stop"):
        write_json_lines(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stop')) AS id"),
            folder,
        )
    assert read_part_lines(folder) == ['{"id":0}']

    assert write_json_lines(spark.range(0), folder) == 0
    assert read_part_lines(folder) == []
    [archive_folder] = (tmp_path / "_replaced").iterdir()
    assert read_part_lines(archive_folder / "out") == ['{"id":0}']
    assert {path.name for path in tmp_path.iterdir()} == {"out", "_replaced"}


@pytest.mark.parametrize(
    "stuck", ["out/a/1", "new/a/2"], ids=["an earlier file", "a new file"]
)
def test_folder_replacement_rolls_back_on_move_failure(
    spark, tmp_path, monkeypatch, stuck
):
    files = [(folder, name) for folder in "ab" for name in "12"]
    for folder, name in files:
        write_file(tmp_path / "out" / folder / name, b"earlier")
        write_file(tmp_path / "new" / folder / name, b"new")
    rows = [
        (f"{tmp_path}/out/{folder}", name, f"{tmp_path}/new/{folder}/{name}")
        for folder, name in files
    ]
    staged_files = frame(spark, "folder string, name string, path string", rows)

    def move_or_fail(source, target):
        if source.endswith(stuck):
            raise PermissionError("stuck")
        move_file(source, target)

    monkeypatch.setattr(publish, "move_file", move_or_fail)
    publish_errors = publish.replace_folders(
        staged_files.select("folder").distinct(), staged_files, f"{tmp_path}/out"
    )
    assert collect_by_key(publish_errors, "folder", "publish_error") == {
        f"{tmp_path}/out/a": "stuck"
    }
    assert read_file_tree(tmp_path / "out/a") == {"1": b"earlier", "2": b"earlier"}
    assert read_file_tree(tmp_path / "out/b") == {"1": b"new", "2": b"new"}


def test_materialized_rows_are_computed_once_and_cleaned_up_on_scope_exit(spark):
    with scratch_scope(spark):
        materialized = materialize(
            spark.range(5).selectExpr(
                "id", "reflect('java.lang.System', 'nanoTime') AS drawn"
            ),
            "draws",
        )
        assert collect_by_key(materialized, "id", "drawn") == collect_by_key(
            materialized.select("*"), "id", "drawn"
        )
        scratch_folder = Path(scratch_path(spark, "other").removeprefix("file:")).parent
        assert read_file_tree(scratch_folder)
    assert not scratch_folder.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "x")


def test_scratch_and_batch_tables_support_hadoop_only_filesystems(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.cluster.link./shared", tmp_path.as_uri()
    )
    with (
        session_setting(
            spark, "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"
        ),
        session_setting(
            spark, "spark.checkpoint.dir", "viewfs://cluster/shared/scratch"
        ),
    ):
        table = BatchTable(spark, "viewfs://cluster/shared/table", "id bigint")
        table.commit(0, materialize(spark.range(3), "ids"))
    assert table.read().count() == 3
    assert read_file_tree(tmp_path / "scratch")


def test_object_store_path_preserves_bucket_and_literal_key(monkeypatch):
    filesystem = object()
    monkeypatch.setitem(
        storage._filesystem_cache, "s3://bucket/", (filesystem, "bucket")
    )
    assert storage.locate("s3a://bucket/a b/%41#?.parquet") == (
        filesystem,
        "bucket/a b/%41#?.parquet",
    )
