"""A materialized table of current job records, so readers do not have to replay the full log each time."""

from pyspark.sql import DataFrame, SparkSession

from parqline.functions.sql import last_non_null, aliased_columns
from parqline.model import JOB_ATTRIBUTES
from parqline.sources.batch_table import BatchTable

_SCHEMA = ", ".join(
    [
        "job_id string",
        "imported boolean",
        *(
            f"{name} {data_type}, {name}_seq bigint"
            for name, data_type in JOB_ATTRIBUTES.items()
        ),
    ]
)


class JobTable:
    """Stores each job attribute with the `seq` of the event that set it. Only a higher `seq` overwrites it.

    Merges are therefore idempotent and independent of batch order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = BatchTable(
            spark, path, _SCHEMA, keys=["job_id"], bucket_by="job_id"
        )

    def import_jobs(self, jobs: DataFrame) -> None:
        """Backfill job records that predate the log. Any event takes precedence over imported values."""
        self._merge(jobs.selectExpr("job_id", "true AS imported", *JOB_ATTRIBUTES))

    def merge(self, events: DataFrame) -> None:
        """Upsert a batch of events, reading only the affected buckets and writing only the affected jobs."""
        seq_exprs = (
            f"CASE WHEN {name} IS NOT NULL THEN seq END AS {name}_seq"
            for name in JOB_ATTRIBUTES
        )
        self._merge(
            events.selectExpr(
                "job_id", "false AS imported", *JOB_ATTRIBUTES, *seq_exprs
            )
        )

    def read(self) -> DataFrame:
        """Return every job with its `origin`: `kept` or `updated` for imported jobs, otherwise `inserted`."""
        origin = "CASE WHEN NOT imported THEN 'inserted' WHEN status_seq IS NULL THEN 'kept' ELSE 'updated' END"
        return self._table.read().selectExpr(
            "job_id", *JOB_ATTRIBUTES, f"{origin} AS origin"
        )

    def _merge(self, changes: DataFrame) -> None:
        existing = self._table.read(among=changes.select("job_id").distinct())
        versions = existing.unionByName(changes, allowMissingColumns=True)
        # Imported values have no seq. Inside a struct, null sorts before every number.
        value_aggs = {
            name: last_non_null(name, f"struct({name}_seq)") for name in JOB_ATTRIBUTES
        }
        seq_aggs = {f"{name}_seq": f"max({name}_seq)" for name in JOB_ATTRIBUTES}
        merged = versions.groupBy("job_id").agg(
            *aliased_columns(imported="bool_or(imported)", **value_aggs, **seq_aggs)
        )
        self._table.commit(self._table.last_batch + 1, merged)
