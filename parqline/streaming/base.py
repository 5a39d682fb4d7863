"""Base class, triggers, sources and sinks shared by the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from parqline.scratch import scratch_scope
from parqline.session import session_setting, task_slots
from parqline.sources.batch_table import BatchTable
from parqline.sources.folders import qualify_path
from parqline.sources.parquet import literal_path

# Arguments for `DataStreamWriter.trigger`.
FIVE_SECOND_TRIGGER = {"processingTime": "5 seconds"}
AVAILABLE_NOW_TRIGGER = {"availableNow": True}


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Read Parquet files arriving under `folder`, such as a job log, as a stream."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    return reader.parquet(literal_path(folder))


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under `root` and resumes from them on restart.

    Watermarks are not used, because an event may arrive days late and must still be processed. State therefore
    grows with the number of keys and should use the RocksDB state store that `build_session` configures.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = qualify_path(spark, root)

    def start(
        self, *streams: DataFrame, trigger: Mapping = FIVE_SECOND_TRIGGER
    ) -> StreamingQuery:
        """Start the job on its input streams, resuming from the checkpoint if one exists."""
        writer = self._writer(*streams).option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
        # Cap state partitions: each writes files in every micro-batch, and Spark never coalesces them.
        num_partitions = min(
            int(self.spark.conf.get("spark.sql.shuffle.partitions")),
            task_slots(self.spark),
        )
        with session_setting(
            self.spark, "spark.sql.shuffle.partitions", str(num_partitions)
        ):
            return writer.trigger(**trigger).start()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's stored result as of its latest micro-batch."""

    @abstractmethod
    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's transformations and sink."""

    def _table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str] = (),
        bucket_by: str | None = None,
    ) -> BatchTable:
        return BatchTable(self.spark, f"{self.root}/{name}", schema, keys, bucket_by)


def for_each_batch(
    stream: DataFrame, func: Callable[[int, DataFrame], None], mode: str = "append"
) -> DataStreamWriter:
    """Create a sink that calls `func` with each micro-batch's ID and DataFrame, then cleans up its scratch files."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        # Spark disables AQE for stateful streams. Re-enable it, since this is ordinary batch processing.
        with scratch_scope(spark), session_setting(
            spark, "spark.sql.adaptive.enabled", "true"
        ):
            func(batch_id, batch_df)

    return stream.writeStream.outputMode(mode).foreachBatch(process_batch)


def create_table_sink(
    stream: DataFrame, table: BatchTable, mode: str = "append"
) -> DataStreamWriter:
    """Create a sink that commits each micro-batch to `table`."""

    def commit_batch(batch_id: int, batch_df: DataFrame) -> None:
        if batch_id > table.last_batch:
            table.commit(batch_id, batch_df)
        else:
            # This batch was committed before a restart, but must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()

    return for_each_batch(stream, commit_batch, mode)
