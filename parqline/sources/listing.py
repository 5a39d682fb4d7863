"""Distributed recursive file listings, materialized as tables.

Spark's `binaryFile` source collects every path on the driver, and skips empty files and
names that start with `_` or `.`. These listings have neither limitation and never open a file.
"""

import time
from collections import deque
from collections.abc import Iterator
from functools import partial, reduce

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from parqline.functions.sql import text
from parqline.scratch import materialize
from parqline.sources.folders import qualify_path
from parqline.sources.storage import list_folder, get_file_info
from parqline.sources.tasks import map_files, repartition_work, with_fields

# Time budget for walking one folder, after which its unvisited subfolders are redistributed across tasks.
WALK_SECONDS = 1.0


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """List all files under `root` as `object_key` (relative to `root`), `path`, `size_bytes` and `modified_at`."""
    files = list_under(spark.sql(f"SELECT {text(qualify_path(spark, root))} AS root"))
    return require_complete_listing(files).selectExpr(
        "name AS object_key", "path", "size_bytes", "modified_at"
    )


def list_under(roots: DataFrame, walk_seconds: float = WALK_SECONDS) -> DataFrame:
    """Recursively list each path in column `root`, returning one row per file with the input columns preserved.

    Adds `name` (relative to the root, and empty if the root is itself a file), `path`, `size_bytes`
    and `modified_at`. A missing root produces no rows. A folder that cannot be listed
    produces one row with a `listing_error`.
    """
    pending = roots.selectExpr("*", "'' AS name")
    schema = with_fields(
        pending.schema,
        "path string, size_bytes bigint, modified_at timestamp, listing_error string, unwalked boolean",
    )
    listings = []
    while True:
        listing = map_files(
            repartition_work(pending, "root", "name"),
            partial(_walk, seconds=walk_seconds),
            schema,
        )
        listings.append(materialize(listing, "listing"))
        pending = listings[-1].filter("unwalked").select(*pending.columns)
        if pending.isEmpty():
            return (
                reduce(DataFrame.union, listings)
                .filter("unwalked IS NULL")
                .drop("unwalked")
            )


def require_complete_listing(files: DataFrame) -> DataFrame:
    """Return a listing that raises on evaluation if any folder could not be listed, to avoid partial results."""
    return files.filter(
        "if(listing_error IS NULL, true, raise_error(listing_error))"
    ).drop("listing_error")


def _walk(start: dict, seconds: float) -> Iterator[dict]:
    deadline = time.monotonic() + seconds
    folders = deque([start["name"]])
    while folders:
        folder = folders.popleft()
        try:
            entries = _entries(start["root"], folder)
        except (OSError, ValueError) as error:
            entries = []
            yield {**start, "name": folder, "listing_error": str(error)}
        for name, entry in entries:
            if entry.type == fs.FileType.Directory:
                folders.append(name)
            elif entry.is_file:
                path = _join(start["root"], name)
                yield {
                    **start,
                    "name": name,
                    "path": path,
                    "size_bytes": entry.size,
                    "modified_at": entry.mtime,
                }
        if time.monotonic() >= deadline:
            break
    yield from ({**start, "name": folder, "unwalked": True} for folder in folders)


def _entries(root: str, folder: str) -> list[tuple[str, fs.FileInfo]]:
    if not folder and (root_info := get_file_info(root)).type != fs.FileType.Directory:
        return [("", root_info)]
    return [
        (_join(folder, entry.base_name), entry)
        for entry in list_folder(_join(root, folder))
    ]


def _join(folder: str, name: str) -> str:
    return f"{folder}/{name}" if folder and name else folder or name
