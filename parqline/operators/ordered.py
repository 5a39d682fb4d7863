"""Skew-tolerant window functions for groups too large for one task.

A standard window sends each group to a single task. Here, non-skewed groups still use one, while
hot keys are range-partitioned by their sort order. The window runs within each range, and results
are corrected across range boundaries using one summary row per range.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from parqline.functions.sql import aliased_columns
from parqline.operators.skew import find_hot_keys
from parqline.scratch import materialize

_FRAME_THROUGH_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_FRAME_BEFORE_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class Step:
    """A window function over `value`, with SQL templates for merging its results across range partitions."""

    value: str
    function: str
    summary: str
    merge: str = "coalesce({inside}, {outside})"
    frame: str = _FRAME_THROUGH_CURRENT_ROW

    def over_rows(self, window: str) -> str:
        return f"{self.function.format(value=self.value)} OVER ({window} {self.frame})"

    def over_summaries(self, summary: str, window: str) -> str:
        return f"{self.function.format(value=summary)} OVER ({window} {_FRAME_BEFORE_CURRENT_ROW if self.frame else ''})"


def running_sum(value: str) -> Step:
    """Compute the cumulative sum of `value` through the current row. `value` must not be null."""
    return Step(
        value, "sum({value})", "sum({value})", "{inside} + coalesce({outside}, 0)"
    )


def running_count() -> Step:
    """Compute the 1-based row number within the group."""
    return running_sum("1")


def running_max(value: str) -> Step:
    return Step(value, "max({value})", "max({value})", "greatest({inside}, {outside})")


def running_min(value: str) -> Step:
    return Step(value, "min({value})", "min({value})", "least({inside}, {outside})")


def last_non_null(value: str) -> Step:
    """Get the last non-null `value` up to and including the current row (forward fill)."""
    return Step(
        value,
        "last({value}, true)",
        "max_by({value}, {order}) FILTER (WHERE {value} IS NOT NULL)",
    )


def last_non_null_before(value: str) -> Step:
    """Get the last non-null `value` before the current row."""
    return replace(last_non_null(value), frame=_FRAME_BEFORE_CURRENT_ROW)


def lag_value(value: str) -> Step:
    """Get `value` from the previous row. Nullable values must be wrapped in a struct."""
    return Step(value, "lag({value})", "max_by({value}, {order})", frame="")


def lead_value(value: str) -> Step:
    """Get `value` from the next row. Nullable values must be wrapped in a struct."""
    return Step(value, "lead({value})", "min_by({value}, {order})", frame="")


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    steps: Mapping[str, Step],
    drop_copies: bool = False,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add one column per step, computed over a window partitioned by `keys` and ordered by `order_by`.

    `order_by` must uniquely identify rows within a group. `drop_copies` deduplicates rows on `keys`
    and `order_by`. `probe` is a cheaper DataFrame with the same keys, used to detect hot keys.
    """
    regular_result, hot_result = scan_split_by_skew(
        df, keys, order_by, steps, drop_copies, probe
    )
    return (
        regular_result if hot_result is None else regular_result.unionByName(hot_result)
    )


def scan_split_by_skew(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    steps: Mapping[str, Step],
    drop_copies: bool = False,
    probe: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Return separate `scan` results for non-skewed groups (each in one partition) and hot keys (None if absent)."""
    hot_keys = find_hot_keys(df if probe is None else probe, keys)
    regular_rows = df if hot_keys is None else df.filter(f"NOT {hot_keys.predicate}")
    if drop_copies:
        regular_rows = regular_rows.repartition(*keys).dropDuplicates(
            [*keys, *order_by]
        )
    regular_result = _scan_with_windows(regular_rows, keys, order_by, steps)
    if hot_keys is None:
        return regular_result, None

    hot_rows = df.filter(hot_keys.predicate)
    if drop_copies:
        hot_rows = hot_rows.dropDuplicates([*keys, *order_by])
    # Range boundaries are non-deterministic, so materialize the partitioned rows before they are read twice.
    partitioned = hot_rows.repartitionByRange(
        hot_keys.pieces, *keys, *order_by
    ).selectExpr("*", "spark_partition_id() AS _range")
    return regular_result, _scan_ranges(
        materialize(partitioned, "ranges"), hot_keys.pieces, keys, order_by, steps
    )


def _scan_with_windows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    steps: Mapping[str, Step],
) -> DataFrame:
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
    return df.select(
        "*",
        *aliased_columns(
            **{name: step.over_rows(window) for name, step in steps.items()}
        ),
    )


def _scan_ranges(
    df: DataFrame,
    num_partitions: int,
    keys: Sequence[str],
    order_by: Sequence[str],
    steps: Mapping[str, Step],
) -> DataFrame:
    group_key = f"struct({', '.join(keys)})"
    sort_key = f"struct({', '.join(order_by)})"
    summaries = df.groupBy(*aliased_columns(_group=group_key), "_range").agg(
        *aliased_columns(
            **{
                name: step.summary.format(value=step.value, order=sort_key)
                for name, step in steps.items()
            }
        )
    )
    summary_window = "PARTITION BY _group ORDER BY _range"
    boundary_values = summaries.selectExpr(
        "_group",
        "_range",
        *(
            f"{step.over_summaries(name, summary_window)} AS _{name}"
            for name, step in steps.items()
        ),
    )
    partitioned = df.repartitionById(num_partitions, "_range")
    partial_results = _scan_with_windows(
        partitioned, [*keys, "_range"], order_by, steps
    ).selectExpr("*", f"{group_key} AS _group")
    # Safe to broadcast: at most one row per range plus one per hot key, which is under ten per shuffle partition.
    joined = partial_results.join(broadcast(boundary_values), ["_group", "_range"])
    merge_exprs = {
        name: step.merge.format(inside=name, outside=f"_{name}")
        for name, step in steps.items()
    }
    return joined.select(*df.columns, *aliased_columns(**merge_exprs)).drop("_range")
