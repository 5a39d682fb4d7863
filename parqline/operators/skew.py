"""Hot key detection and salted joins for skewed data."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from parqline.scratch import materialize

# Row count below which a group is never split. The Spark setting overrides the default.
GROUP_ROWS_SETTING = "spark.parqline.groupRows"
DEFAULT_GROUP_ROWS = 100_000

# Expected sample size for the smallest hot group, which estimates its row count to within about 10%.
_SAMPLES_PER_GROUP = 100

# Splits are hash partitioned, so they distribute evenly only if each partition gets several.
_SPLITS_PER_PARTITION = 8

# Approximate stored row size. Hot key detection is skipped for inputs smaller than one group of such rows.
_STORED_BYTES_PER_ROW = 64


@dataclass(frozen=True)
class HotKeys:
    """A SQL `predicate` matching the rows with hot keys, and the number of `pieces` to split them into."""

    predicate: str
    pieces: int


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Return the keys that each have more rows than an average shuffle partition, or None.

    Hot keys cannot outnumber partitions, which bounds the data collected to the driver. Counts are
    estimated from a small sample of the key columns. The estimate only affects how rows are distributed
    across tasks, never query results.
    """
    if _is_small_input(rows):
        return None

    group_row_limit = _get_group_row_limit(rows)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, _SAMPLES_PER_GROUP / group_row_limit)
    hash_expr = f"xxhash64({', '.join(keys)})"
    sample_counts = (
        rows.selectExpr(f"{hash_expr} AS digest")
        .sample(fraction, seed=0)
        .rollup("digest")
        .count()
    )
    top_counts = (
        sample_counts.filter(f"count > {group_row_limit * fraction}")
        .orderBy(desc("count"))
        .limit(num_partitions + 1)
    )
    counts_by_hash = dict(top_counts.collect())

    samples_per_partition = counts_by_hash.pop(None, 0) / num_partitions
    hot_counts = {
        key_hash: count
        for key_hash, count in counts_by_hash.items()
        if count > samples_per_partition
    }
    if not hot_counts:
        return None
    return HotKeys(
        predicate=f"{hash_expr} IN ({', '.join(f'{key_hash}L' for key_hash in hot_counts)})",
        pieces=math.ceil(
            _SPLITS_PER_PARTITION * sum(hot_counts.values()) / samples_per_partition
        ),
    )


def lookup_join(
    skewed: DataFrame,
    few: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    probe: DataFrame | None = None,
    spread_by: str = "*",
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join where the left side, `skewed`, may have hot keys.

    Hot keys are salted: their rows in `skewed` get a salt from a content hash, and their rows in the lookup
    table `few` are replicated per salt. Adaptive query execution cannot do this when `few` was just
    aggregated by the join key, which is the usual case here. `probe` is a cheaper DataFrame to sample for
    the keys of `skewed`, such as its source table. `spread_by` lists the columns hashed into the salt.
    """
    hot_keys = find_hot_keys(skewed if probe is None else probe, keys)
    if hot_keys is None:
        return skewed.join(few, list(keys), how)
    num_salts_expr = f"if({hot_keys.predicate}, {hot_keys.pieces}, 1)"
    salted = skewed.selectExpr(
        "*", f"pmod(hash({spread_by}), {num_salts_expr}) AS _salt"
    )
    replicated = few.selectExpr(
        "*", f"explode(sequence(0, {num_salts_expr} - 1)) AS _salt"
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def materialize_if_large(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame for reuse, unless its input is small enough that recomputing is cheaper."""
    return rows if _is_small_input(rows) else materialize(rows, label)


def _get_group_row_limit(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def _is_small_input(rows: DataFrame) -> bool:
    """Return whether the sources of `rows` total less than one group. Spark reports unknown sizes as very large."""
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    size_bytes = sum(
        int(str(sources.apply(index).stats().sizeInBytes()))
        for index in range(sources.size())
    )
    return size_bytes < _get_group_row_limit(rows) * _STORED_BYTES_PER_ROW
