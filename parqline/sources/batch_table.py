"""A Parquet table with atomic, exactly-once batch commits."""

import json
import time
from bisect import bisect_left
from collections.abc import Container, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from parqline.functions.sql import aliased_columns, text
from parqline.operators.skew import lookup_join
from parqline.session import task_slots
from parqline.sources.folders import (
    TemporaryFolder,
    write_small_file,
    child_names,
    exists,
    qualify_path,
    read_small_file,
)
from parqline.sources.parquet import literal_path
from parqline.sources.scans import limit_listing_parallelism

# Number of same-generation folders that are compacted into one folder of the next generation.
MERGE_WIDTH = 16

# Retention period for folders dropped from the manifest, so that in-flight reads can finish.
KEEP_SECONDS = 3600

# Limit on the lookup values pushed down to the scan. Pushdown lets it skip most pages of a bucket.
_MAX_PUSHDOWN_VALUES = 500

_BUCKET_PREFIX = "_bucket="


class BatchTable:
    """A table that writes each batch to its own folder and commits it by listing it in a new manifest.

    A crash at any point therefore leaves the previous version readable, and a replayed batch is
    detected by its ID. With `keys`, batches are upserted: readers see each key's row from the latest
    batch that contains it. Without keys, batches are appended. Concurrent writers are not supported.

    With `bucket_by`, a string column, rows are hash-bucketed and sorted by that column, and lookups on
    it scan only the matching buckets. A writer deletes the folders it wrote an hour after compacting
    them; folders written by an earlier process are left in place.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        bucket_by: str | None = None,
    ):
        self.spark = spark
        self.path = qualify_path(spark, path)
        self.keys = list(keys)
        self._bucket_by = bucket_by
        self._stored_schema = StructType.fromDDL(f"{schema}, _batch bigint")
        self.columns = self._stored_schema.names[:-1]
        self._version_seen = 0
        self._last_needed: dict[TemporaryFolder, float | None] = {}

    @property
    def last_batch(self) -> int:
        """The ID of the latest committed batch, or -1 if there is none."""
        return self._manifest()["last_batch"]

    @property
    def notes(self) -> dict:
        """The metadata committed with the latest batch."""
        return self._manifest()["notes"]

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to rows matching `among`, a DataFrame of distinct keys."""
        manifest = self._manifest()
        if among is None or not manifest["folders"]:
            rows = self._scan(manifest["folders"])
        else:
            rows = lookup_join(
                self._scan_for(among, manifest), among, among.columns, "left_semi"
            )
        return self._latest(rows, manifest["folders"]).select(*self.columns)

    def written_by(self, batch_id: int) -> DataFrame:
        """Return the rows written by a batch and not overwritten since. Older folders are not scanned."""
        folders = [
            folder
            for folder in self._manifest()["folders"]
            if folder.get("last_batch", batch_id) >= batch_id
        ]
        return (
            self._latest(self._scan(folders), folders)
            .filter(f"_batch = {batch_id}")
            .select(*self.columns)
        )

    def commit(
        self,
        batch_id: int,
        rows: DataFrame,
        notes: Mapping | None = None,
        replace: bool = False,
    ) -> None:
        """Commit `rows` as batch `batch_id`, unless already committed. With `replace`, overwrite the whole table."""
        version = self._latest_version()
        manifest = self._read_manifest(version)
        if batch_id <= manifest["last_batch"]:
            return
        bucket_count = manifest.get("bucket_count") or task_slots(self.spark)

        def write_data(df: DataFrame, generation: int) -> dict:
            return {
                **self._write_folder(df, bucket_count),
                "generation": generation,
                "last_batch": batch_id,
            }

        folders = [] if replace else manifest["folders"]
        folders.append(
            write_data(rows.selectExpr(*self.columns, f"{batch_id}L AS _batch"), 0)
        )
        while (
            len(folders) >= MERGE_WIDTH
            and folders[-MERGE_WIDTH]["generation"] == folders[-1]["generation"]
        ):
            inputs = folders[-MERGE_WIDTH:]
            folders[-MERGE_WIDTH:] = [
                write_data(
                    self._latest(self._scan(inputs), inputs),
                    inputs[0]["generation"] + 1,
                )
            ]
        manifest = {
            "last_batch": batch_id,
            "folders": folders,
            "bucket_count": bucket_count,
            "notes": dict(notes or {}),
        }
        write_small_file(
            self.spark, self._manifest_path(version + 1), json.dumps(manifest).encode()
        )
        self._remove_unneeded({f"{self.path}/{folder['name']}" for folder in folders})

    def _manifest(self) -> dict:
        return self._read_manifest(self._latest_version())

    def _read_manifest(self, version: int) -> dict:
        if not version:
            return {"last_batch": -1, "folders": [], "notes": {}}
        return json.loads(read_small_file(self.spark, self._manifest_path(version)))

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_manifests/{version}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous from 1, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not exists(self.spark, self._manifest_path(version))

        step = 1
        while not is_missing(self._version_seen + step):
            self._version_seen, step = self._version_seen + step, step * 2
        candidates = range(self._version_seen + 1, self._version_seen + step)
        self._version_seen += bisect_left(candidates, True, key=is_missing)
        return self._version_seen

    def _bucket(self, count: int) -> str:
        return f"pmod(xxhash64({self._bucket_by}), {count}) AS _bucket"

    def _write_folder(self, rows: DataFrame, bucket_count: int) -> dict:
        folder = TemporaryFolder(self.spark, self.path, "data")
        rows = rows.to(self._stored_schema)
        self._last_needed[folder] = None
        entry = {"name": folder.path.rpartition("/")[2]}
        if not self._bucket_by:
            rows.write.parquet(folder.path, mode="append")
            return entry
        bucketed = rows.selectExpr("*", self._bucket(bucket_count)).hint(
            "rebalance", "_bucket"
        )
        bucketed.sortWithinPartitions("_bucket", self._bucket_by).write.parquet(
            folder.path, "append", "_bucket"
        )
        bucket_dirs = (
            name
            for name in child_names(self.spark, folder.path)
            if name.startswith(_BUCKET_PREFIX)
        )
        return {
            **entry,
            "buckets": sorted(
                int(name.removeprefix(_BUCKET_PREFIX)) for name in bucket_dirs
            ),
        }

    def _remove_unneeded(self, active_paths: Container[str]) -> None:
        for folder in [
            folder for folder in self._last_needed if folder.path not in active_paths
        ]:
            self._last_needed[folder] = self._last_needed[folder] or time.monotonic()
            if time.monotonic() - self._last_needed[folder] >= KEEP_SECONDS:
                folder.remove()
                del self._last_needed[folder]

    def _scan(
        self, folders: list[dict], buckets: Container[int] | None = None
    ) -> DataFrame:
        paths = [folder["name"] for folder in folders if "buckets" not in folder] + [
            f"{folder['name']}/{_BUCKET_PREFIX}{bucket}"
            for folder in folders
            for bucket in folder.get("buckets", ())
            if buckets is None or bucket in buckets
        ]
        with limit_listing_parallelism(self.spark):
            reader = self.spark.read.schema(self._stored_schema)
            return reader.parquet(
                *(literal_path(f"{self.path}/{path}") for path in paths)
            )

    def _scan_for(self, among: DataFrame, manifest: dict) -> DataFrame:
        """Scan the rows that may match `among`, using bucket pruning and predicate pushdown where possible.

        Only a bounded number of lookup values, or their bucket IDs, are collected to the driver.
        """
        if self._bucket_by not in among.columns:
            return self._scan(manifest["folders"])
        lookup = among.selectExpr(
            self._bucket_by, self._bucket(manifest.get("bucket_count", 1))
        ).dropna()
        key_to_bucket = dict(lookup.take(_MAX_PUSHDOWN_VALUES))
        if len(key_to_bucket) == _MAX_PUSHDOWN_VALUES or among.columns != [
            self._bucket_by
        ]:
            return self._scan(
                manifest["folders"],
                {row[0] for row in lookup.select("_bucket").distinct().collect()},
            )
        rows = self._scan(manifest["folders"], set(key_to_bucket.values()))
        return rows.filter(
            f"{self._bucket_by} IN ({', '.join(map(text, key_to_bucket)) or 'NULL'})"
        )

    def _latest(self, rows: DataFrame, folders: list[dict]) -> DataFrame:
        if not self.keys or len(folders) < 2:
            return rows
        agg_exprs = {
            name: f"max_by({name}, _batch)"
            for name in self._stored_schema.names
            if name not in self.keys
        }
        return rows.groupBy(*self.keys).agg(*aliased_columns(**agg_exprs))
