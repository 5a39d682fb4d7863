"""Helpers for running file operations inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parqline.session import task_slots

_RESULTS_PER_BATCH = 1024
_ROWS_PER_CHUNK = 64
_TASKS_PER_SPLIT = 8


def map_task_rows(
    df: DataFrame,
    func: Callable[[Iterator[dict]], Iterable[dict]],
    schema: StructType | str,
) -> DataFrame:
    """Pass each partition's rows to `func`, in order, and return the rows it yields.

    Each row represents a file or file split, never a single record, so the per-row Python
    overhead is small compared with the storage call it triggers.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        return to_batches(func(rows), arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_files(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], schema: StructType | str
) -> DataFrame:
    """Apply `func` to every row of `df` and flatten the results."""
    return map_task_rows(
        df, lambda rows: (result for row in rows for result in func(row)), schema
    )


def to_batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batched(rows, _RESULTS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(batch), schema)


def with_fields(schema: StructType, fields_ddl: str) -> StructType:
    """Return a nullable copy of `schema` with the fields in `fields_ddl` appended."""
    return StructType(
        schema.toNullable().fields + StructType.fromDDL(fields_ddl).fields
    )


def repartition_work(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition work items across all cores.

    The partition count is explicit because these rows are tiny: adaptive query execution (AQE)
    would otherwise size the stage by bytes and coalesce all the work into one task.
    """
    return df.repartition(task_slots(df.sparkSession), *keys)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a file scan that would leave most cores idle. Return larger scans unchanged.

    This is worthwhile before expensive per-row work, such as writing or parsing JSON. A row's index in its
    split is deterministic, so a retried task sends the same rows to the same partitions.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = df.rdd.getNumPartitions()
    if not 0 < 2 * num_splits <= num_cores:
        return df
    # The low 33 bits of the ID are the row's index in its split, so the first partition starts with the first rows.
    partition_id = expr(
        f"int((monotonically_increasing_id() & {2**33 - 1}) DIV {_ROWS_PER_CHUNK})"
    )
    return df.repartitionById(
        min(num_cores, num_splits * _TASKS_PER_SPLIT), partition_id
    )
