"""Build the current state of each job from the event log of partial updates.

An event sets some attributes and never clears any, so each attribute is aggregated independently: a
successful retry keeps the previous error, and a failed rerun keeps the previous output. Partial
aggregation runs before the shuffle, so a job emits one row per task regardless of its event count.
The result is unaffected by row order or duplicate events.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from parqline.functions.sql import last_non_null, aliased_columns
from parqline.model import JOB_ATTRIBUTES


def build_job_state(
    events: DataFrame, attributes: Iterable[str] = JOB_ATTRIBUTES
) -> DataFrame:
    """Return one row per job, with each attribute's last non-null value by `seq`. Supports streaming DataFrames."""
    return events.groupBy("job_id").agg(
        *aliased_columns(**{name: last_non_null(name) for name in attributes})
    )


def compact_log(events: DataFrame) -> DataFrame:
    """Deduplicate events and keep only those holding an attribute's latest value. Job state is preserved."""
    latest_seq_exprs = ", ".join(
        f"max(seq) FILTER (WHERE {name} IS NOT NULL)" for name in JOB_ATTRIBUTES
    )
    per_job = events.groupBy("job_id").agg(
        *aliased_columns(seqs=f"array({latest_seq_exprs})")
    )
    retained_keys = per_job.selectExpr("job_id", "explode(array_distinct(seqs)) AS seq")
    return events.dropDuplicates(["job_id", "seq"]).join(
        retained_keys, ["job_id", "seq"], "left_semi"
    )


def deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    """Select `job_id`, `seq` and the given columns or expressions, and drop duplicate rows."""
    return events.selectExpr("job_id", "seq", *columns).distinct()
