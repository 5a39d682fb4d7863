"""Verify that hot keys are split across tasks without changing results."""

import random

import pytest

from parqline.operators import ordered
from parqline.operators.components import connected_components
from parqline.operators.skew import find_hot_keys, lookup_join
from parqline.session import session_setting
from tests.support import assert_same_rows, collect_by_key, collect_dicts, frame

pytestmark = pytest.mark.usefixtures("split_small_groups")


@pytest.fixture
def rows():
    """Return skewed rows: a third share one key, a quarter have a null key, and values have long runs of nulls."""
    rng = random.Random(7)
    keys = (
        ["hot"] * 400
        + [None] * 300
        + [f"cold-{rng.randrange(100)}" for _ in range(500)]
    )
    sort_keys = rng.sample(range(-(10**15), 10**15), len(keys))
    return [
        (key, sort_key, rng.randrange(100) if rng.random() < 0.02 else None)
        for key, sort_key in zip(keys, sort_keys)
    ]


def table(spark, rows):
    return frame(spark, "key string, place bigint, value int", rows)


def get_max_partition_fraction(df):
    with session_setting(
        df.sparkSession, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        row_counts = collect_by_key(
            df.selectExpr("spark_partition_id() AS task", "*").groupBy("task").count(),
            "task",
            "count",
        )
    return max(row_counts.values()) / sum(row_counts.values())


def test_only_keys_above_skew_threshold_are_hot(spark, rows):
    hot_keys = find_hot_keys(table(spark, rows), ["key"])
    assert {
        row["key"]
        for row in collect_dicts(table(spark, rows).filter(hot_keys.predicate))
    } == {"hot", None}
    assert find_hot_keys(table(spark, rows).filter("key LIKE 'cold%'"), ["key"]) is None


def test_scan_matches_sequential_computation_per_group(spark, rows):
    steps = {
        "number": ordered.running_count(),
        "total": ordered.running_sum("coalesce(value, 0)"),
        "highest": ordered.running_max("value"),
        "lowest": ordered.running_min("value"),
        "known": ordered.last_non_null("value"),
        "known_before": ordered.last_non_null_before("value"),
        "before": ordered.lag_value("place"),
        "after": ordered.lead_value("place"),
    }
    expected = {}
    for key in {row[0] for row in rows}:
        _, sort_keys, values = zip(
            *sorted((row for row in rows if row[0] == key), key=lambda row: row[1])
        )
        non_nulls = []
        for index, (sort_key, value) in enumerate(zip(sort_keys, values)):
            prev_non_null = non_nulls[-1] if non_nulls else None
            non_nulls += [value] if value is not None else []
            running_aggs = (
                index + 1,
                sum(non_nulls),
                max(non_nulls, default=None),
                min(non_nulls, default=None),
                non_nulls[-1] if non_nulls else None,
            )
            expected[sort_key] = (
                *running_aggs,
                prev_non_null,
                (None, *sort_keys)[index],
                (*sort_keys, None)[index + 1],
            )

    scanned_df = ordered.scan(
        table(spark, rows + rows[::3]), ["key"], ["place"], steps, drop_copies=True
    )
    assert collect_by_key(scanned_df, "place", *steps) == expected


def test_scan_splits_hot_key_across_partitions(spark, rows):
    _, hot_df = ordered.scan_split_by_skew(
        table(spark, rows), ["key"], ["place"], {"number": ordered.running_count()}
    )
    assert (
        get_max_partition_fraction(hot_df.filter("key = 'hot' AND number > 0")) < 0.15
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, rows, how):
    lookup_df = frame(
        spark,
        "key string, label string",
        [("hot", "a"), ("hot", "b"), ("cold-1", "c"), (None, "d")],
    )
    assert_same_rows(
        lookup_join(table(spark, rows), lookup_df, ["key"], how),
        table(spark, rows).join(lookup_df, "key", how),
    )


def test_lookup_join_splits_hot_key_across_partitions(spark, rows):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        joined_df = lookup_join(
            table(spark, rows), table(spark, rows).groupBy("key").sum("value"), ["key"]
        )
        assert get_max_partition_fraction(joined_df.filter("key = 'hot'")) < 0.5


@pytest.mark.parametrize("edges_per_batch", [1, 10_000])
def test_connected_components_resolves_long_chains(spark, edges_per_batch):
    nodes = random.Random(3).sample(range(1000), 100)
    chain = nodes[:60]
    star = nodes[60:98]
    pair = nodes[98:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        tuple(pair),
        tuple(reversed(pair)),
    ]
    with session_setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(edges_per_batch)
    ):
        roots_df = connected_components(frame(spark, "node int, root int", edges))
    assert collect_by_key(roots_df, "node", "root") == {
        node: min(component)
        for component in (chain, star, pair)
        for node in component
        if node != min(component)
    }
