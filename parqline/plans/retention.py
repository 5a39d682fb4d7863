"""Archive and purge finished jobs that are no longer in use."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from parqline.functions.sql import exact_sum, instant, last_non_null, aliased_columns
from parqline.model import HAS_OUTPUT_KEY, IS_OUTCOME
from parqline.operators.outputs import IS_OUTPUT_CALL, explode_parent_folders
from parqline.operators.skew import lookup_join
from parqline.scratch import materialize, materialize_step
from parqline.sources.batch_table import BatchTable
from parqline.sources.job_log import JobLog
from parqline.sources.tables import SCHEMAS


class Retention:
    """Manages two tables under `root`: `archive` for purged jobs' events and `deletions` for deletable objects.

    Objects are not deleted here. That is left to a process with delete permission on the stores.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.archive = BatchTable(spark, f"{root}/archive", SCHEMAS["job_events"])
        self.deletions = BatchTable(
            spark,
            f"{root}/deletions",
            "store string, object_key string, size_bytes bigint",
        )

    def purge(
        self,
        log: JobLog,
        read_requests: DataFrame,
        inputs: DataFrame,
        outputs: DataFrame,
        cutoff: datetime,
    ) -> DataFrame:
        """Purge COMPLETED and FAILED jobs with no events or output requests since `cutoff`.

        An object listed in `inputs` or `outputs` is marked for deletion if every job that owns it has expired.
        The log is rewritten last and inserts into both tables are idempotent, so an interrupted purge can be
        completed by rerunning it. Returns each purged job with its archived event and deletable object totals.
        """

        def purge_expired() -> DataFrame:
            jobs = materialize(
                _jobs_with_expiry(log.events(), read_requests, cutoff), "expiry"
            )
            expired = jobs.filter("expires")
            deletable = materialize(
                _deletable_objects(jobs, inputs, outputs), "released"
            )
            if not expired.isEmpty():
                _insert_new_rows(
                    self.archive, log.events(among=expired), ["job_id", "seq"]
                )
                _insert_new_rows(self.deletions, deletable, ["store", "object_key"])
                log.rewrite(
                    lookup_join(
                        log.events(), expired.select("job_id"), ["job_id"], "left_anti"
                    )
                )
            return self._report(expired, deletable)

        return materialize_step(log.spark, "retired", purge_expired)

    def _report(self, expired: DataFrame, deletable: DataFrame) -> DataFrame:
        totals = deletable.groupBy("store", "claim").agg(
            *aliased_columns(objects="count(1)", bytes=exact_sum("size_bytes"))
        )
        by_job = lookup_join(
            _ownership_claims(expired), totals, ["store", "claim"]
        ).groupBy("job_id")
        archived = (
            self.archive.read()
            .groupBy("job_id")
            .agg(*aliased_columns(archived_events="count(1)"))
        )
        return (
            expired.join(archived, "job_id")
            .join(
                by_job.agg(
                    *aliased_columns(objects="sum(objects)", bytes="sum(bytes)")
                ),
                "job_id",
                "left",
            )
            .selectExpr(
                "job_id",
                "status",
                "last_used_at",
                "archived_events",
                "coalesce(objects, 0) AS released_objects",
                "coalesce(bytes, 0) AS released_bytes",
            )
        )


def _jobs_with_expiry(
    events: DataFrame, read_requests: DataFrame, cutoff: datetime
) -> DataFrame:
    state_aggs = {
        name: last_non_null(name) for name in ("status", "input_key", "output_key")
    }
    jobs = events.groupBy("job_id").agg(
        *aliased_columns(**state_aggs, written_at="max(event_at)")
    )
    last_reads = (
        read_requests.filter(IS_OUTPUT_CALL)
        .groupBy("job_id")
        .agg(*aliased_columns(read_at="max(requested_at)"))
    )
    with_last_used = jobs.join(last_reads, "job_id", "left").selectExpr(
        "*", "greatest(written_at, read_at) AS last_used_at"
    )
    return with_last_used.selectExpr(
        "*", f"{IS_OUTCOME} AND last_used_at < {instant(cutoff)} AS expires"
    )


def _ownership_claims(jobs: DataFrame) -> DataFrame:
    """Unpivot each job's input key and output folder into `(store, claim)` ownership rows."""
    unpivot_expr = f"stack(2, 'input', input_key, 'output', if({HAS_OUTPUT_KEY}, output_key, NULL)) AS (store, claim)"
    return jobs.selectExpr("job_id", "expires", unpivot_expr).filter(
        "claim IS NOT NULL"
    )


def _deletable_objects(
    jobs: DataFrame, inputs: DataFrame, outputs: DataFrame
) -> DataFrame:
    """Return each object whose owners have all expired, once per `claim`. Owners are aggregated before the join."""
    claims = (
        _ownership_claims(jobs)
        .groupBy("store", "claim")
        .agg(*aliased_columns(expires="bool_and(expires)"))
    )
    uploads = inputs.selectExpr(
        "'input' AS store",
        "input_key AS claim",
        "input_key AS object_key",
        "size_bytes",
    )
    objects = uploads.union(
        explode_parent_folders(outputs).selectExpr(
            "'output'", "output_key", "object_key", "size_bytes"
        )
    )
    by_object = lookup_join(objects, claims, ["store", "claim"]).groupBy(
        "store", "object_key", "size_bytes"
    )
    deletable = by_object.agg(
        *aliased_columns(expires="bool_and(expires)", claims="collect_list(claim)")
    ).filter("expires")
    return deletable.selectExpr(
        "store", "object_key", "size_bytes", "explode(claims) AS claim"
    )


def _insert_new_rows(table: BatchTable, df: DataFrame, keys: list[str]) -> None:
    table.commit(
        table.last_batch + 1,
        df.dropDuplicates(keys).join(table.read(), keys, "left_anti"),
    )
