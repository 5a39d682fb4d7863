"""Read the files listed in a DataFrame using Spark's built-in file sources.

File sources need explicit paths and list them on the driver. Paths are therefore fetched in
bounded batches, and the resulting scans run concurrently and write to one materialized table.
"""

import math
import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from itertools import batched, groupby

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from parqline.functions.sql import aliased_columns, text
from parqline.scratch import scratch_path
from parqline.session import session_setting, task_slots
from parqline.sources.folders import make_folder

FILES_PER_SCAN = 10_000
_MAX_CONCURRENT_JOBS = 8

_URI_PREFIX_PATTERN = r"[a-z][a-z0-9+.-]*:(?://[^/]*)?"

# Spark skips or misreads hidden files, in-progress copies, and names containing colons or
# glob characters. Whether it finds a non-ASCII path depends on the JVM locale.
_SPARK_SAFE_PATH_PATTERN = rf"\A(?:{_URI_PREFIX_PATTERN})?+(?![ -~]*(?:[^ -~]|[:*?\[\]{{}}\\]|/[_.][^/]*$|\._COPYING_$))"


def is_spark_safe_path(path: str) -> str:
    """Return a SQL predicate that checks whether Spark's file sources will read the `path` expression literally."""
    return f"({path} RLIKE {text(_SPARK_SAFE_PATH_PATTERN)})"


def is_spark_readable_path(path: str) -> bool:
    """Apply the `is_spark_safe_path` check to a single path in Python."""
    return re.match(_SPARK_SAFE_PATH_PATTERN, path) is not None


def strip_scheme_and_authority(path: str) -> str:
    """Return SQL that strips the URI scheme and authority from `path`, since they have several equivalent forms."""
    return f"regexp_replace({path}, {text('^' + _URI_PREFIX_PATTERN)}, '')"


def decoded(url: str) -> str:
    """Return SQL that percent-decodes all or part of a `_metadata.file_path` value."""
    return f"if(contains({url}, '%'), url_decode(replace({url}, '+', '%2B')), {url})"


def batch_paths_by_key(
    files: DataFrame, *keys: str
) -> Iterator[tuple[tuple, tuple[str, ...]]]:
    """Group distinct paths by `keys` and yield (key values, paths) in batches of up to `FILES_PER_SCAN`.

    A key value such as a schema can be far longer than a path. Executors therefore group paths into hash
    buckets of at most about one batch, so key values are sorted and fetched only once per bucket.
    """
    if not (num_buckets := math.ceil(files.count() / FILES_PER_SCAN)):
        return
    grouped = files.groupBy(
        *keys, *aliased_columns(_packet=f"pmod(xxhash64(path), {num_buckets})")
    )
    rows = (
        grouped.agg(*aliased_columns(paths="sort_array(collect_set(path))"))
        .orderBy(*keys, "_packet")
        .toLocalIterator()
    )
    for key_values, group in groupby(rows, lambda row: row[: len(keys)]):
        for paths in batched(
            (path for row in group for path in row.paths), FILES_PER_SCAN
        ):
            yield key_values, paths


def materialize_concurrently(
    spark: SparkSession, schema: str, writers: Iterable[Callable[[str], None]]
) -> DataFrame:
    """Run `writers` concurrently, each writing Parquet to a new directory, and return their combined output."""
    output_dir = make_folder(spark, scratch_path(spark, "reports"))
    futures = deque()
    with limit_listing_parallelism(spark), ThreadPoolExecutor(
        _MAX_CONCURRENT_JOBS
    ) as pool:
        for index, write in enumerate(writers):
            futures.append(
                pool.submit(
                    inheritable_thread_target(spark)(write), f"{output_dir}/{index}"
                )
            )
            if len(futures) > 4 * _MAX_CONCURRENT_JOBS:
                futures.popleft().result()
        for future in futures:
            future.result()
        return spark.read.schema(schema).parquet(output_dir, recursiveFileLookup=True)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that limits file listing to one task per core instead of one per path."""
    return session_setting(
        spark,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        str(task_slots(spark)),
    )
