"""Replace the contents of output folders without deleting any data.

New files are written to a staging folder and moved into place only when all of them are complete,
so a failed run leaves the previous output intact. Replaced files are archived under
`_replaced/<run id>/`, where an operator can restore them.
"""

import uuid
from collections.abc import Callable, Iterator
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from parqline.functions.keys import last_segment, parent_folder
from parqline.functions.sql import text
from parqline.scratch import materialize
from parqline.sources.folders import TemporaryFolder, exists, make_folder, rename
from parqline.sources.listing import list_objects, list_under
from parqline.sources.storage import create_folder, move_file
from parqline.sources.tasks import map_files, repartition_work

REPLACED_FOLDER = "_replaced"


def new_run_id() -> str:
    """Generate a unique run ID that sorts chronologically."""
    return f"run-{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def staging_folder(spark: SparkSession, root: str) -> TemporaryFolder:
    """Return a hidden staging folder on the same file system as `root`, so files can be moved into place."""
    return TemporaryFolder(spark, root, "_staging")


def replace_folders(
    folders: DataFrame, staged_files: DataFrame, root: str
) -> DataFrame:
    """Replace the contents of each distinct `folder` under `root` with its `staged_files`.

    Each staged file has a target `folder` and `name` and a current `path`; a row with a null path only
    ensures that the folder exists. Tasks move files individually, so a folder of any size is processed
    in parallel. If a move fails, its folder is rolled back and returned as
    `(folder, publish_error)`.
    """
    existing_files = list_under(folders.selectExpr("folder AS root")).withColumnRenamed(
        "root", "folder"
    )
    archive_path_expr = f"concat({text(f'{root}/{REPLACED_FOLDER}/{new_run_id()}')}, substr(path, {len(root) + 1}))"
    archive_moves = existing_files.filter("path IS NOT NULL").selectExpr(
        "folder", "path", f"{archive_path_expr} AS target"
    )
    publish_moves = staged_files.selectExpr(
        "folder", "path", "concat(folder, '/', name) AS target"
    )

    archive_failures = existing_files.filter("path IS NULL").selectExpr(
        "folder", "listing_error AS publish_error"
    )
    if not existing_files.isEmpty():
        archive_failures = archive_failures.union(_move(archive_moves))
        publish_moves = publish_moves.join(archive_failures, "folder", "left_anti")
    failures = archive_failures.union(_move(publish_moves))

    if not failures.isEmpty():
        _roll_back_moves(publish_moves, failures)
        _roll_back_moves(archive_moves, failures)
    return failures


def write_folders(
    spark: SparkSession, root: str, write: Callable[[str], DataFrame]
) -> DataFrame:
    """Overwrite only the folders under `root` that the `write` callback writes to.

    `write` receives the root to write under and returns its files as `<folder>/<name>` in column
    `file`. If `root` does not exist yet, it is published atomically.
    """
    if not exists(spark, root):
        with staging_folder(spark, root.rpartition("/")[0]) as staging:
            written_files = write(make_folder(spark, f"{staging}/new"))
            rename(spark, f"{staging}/new", root)
        return written_files.drop("path")
    with staging_folder(spark, root) as staging:
        written_files = write(staging)
        staged_files = written_files.selectExpr(
            f"trim(TRAILING '/' FROM concat({text(root + '/')}, {parent_folder('file')})) AS folder",
            f"{last_segment('file')} AS name",
            f"concat({text(staging + '/')}, file) AS path",
        )
        _raise_on_failed_moves(
            replace_folders(
                staged_files.select("folder").distinct(), staged_files, root
            )
        )
    return written_files.drop("path")


def write_folder(
    rows: DataFrame,
    folder: str,
    save: Callable[[DataFrame, str], None],
    root: str | None = None,
) -> None:
    """Overwrite `folder` with `rows`, using the `save` callback to invoke a Spark writer.

    Spark's built-in overwrite mode clears the folder first, which loses data if the write then fails.
    Staged and replaced files are stored under `root`, which defaults to the folder's parent.
    """
    spark = rows.sparkSession
    if not exists(spark, folder):
        save(rows, folder)
        return
    root = root or folder.rpartition("/")[0]
    with staging_folder(spark, root) as staging:
        save(rows, f"{staging}/new")
        files = list_objects(spark, f"{staging}/new")
        staged_files = files.selectExpr(
            f"{text(folder)} AS folder", "object_key AS name", "path"
        )
        _raise_on_failed_moves(
            replace_folders(
                spark.sql(f"SELECT {text(folder)} AS folder"), staged_files, root
            )
        )


def _raise_on_failed_moves(failures: DataFrame) -> None:
    if failure := failures.first():
        raise OSError(f"Cannot replace {failure.folder}: {failure.publish_error}")


def _move(moves: DataFrame) -> DataFrame:
    return materialize(
        map_files(
            repartition_work(moves, "path"),
            _try_move,
            "folder string, publish_error string",
        ),
        "moves",
    )


def _roll_back_moves(moves: DataFrame, folders: DataFrame) -> None:
    moves_to_revert = moves.filter("path IS NOT NULL").join(
        folders, "folder", "left_semi"
    )
    _move(moves_to_revert.selectExpr("folder", "target AS path", "path AS target"))


def _try_move(move: dict) -> Iterator[dict]:
    try:
        if move["path"] is None:
            create_folder(move["folder"])
        else:
            move_file(move["path"], move["target"])
    except OSError as error:
        yield {"folder": move["folder"], "publish_error": str(error)}
