"""Check skew-aware operators against plain Python references, using inputs with a hot key."""

import random
import statistics
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedclean.operators import ordered
from feedclean.operators.components import connected_components
from feedclean.operators.groups import top_per_group, with_group_totals
from feedclean.operators.joins import (
    SkewedKey,
    fits_broadcast,
    join_lookup,
    join_null_safe,
)
from feedclean.workspace import materialize
from tests.comparing import assert_same_frames, assert_same_rows, collect_rows
from tests.rows import at, naive_utc


def _frame(spark, column_names, rows):
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), column_names.split())
    ).repartition(4)


@pytest.fixture(scope="module")
def steps():
    """Return skewed (key, position, state) rows, sorted by position."""
    rng = random.Random(3)
    keys = ["hot"] * 200 + ["warm"] * 100 + ["", *map(str, range(100))]
    return [(rng.choice(keys), n, rng.choice("aaaaaab")) for n in range(-4000, 8000)]


def _group_by_key(rows):
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(tuple(rest))
    return groups


def test_hot_key_is_split_into_ordered_blocks(spark, steps):
    blocks_df = ordered.with_blocks(
        _frame(spark, "key place state", steps), "key", ["place"]
    )
    blocks = [
        row.block for row in blocks_df.where("key = 'hot'").orderBy("place").collect()
    ]
    assert blocks == sorted(blocks)
    assert len(set(blocks)) > 1


@pytest.mark.parametrize(
    "state_of", [lambda state: state, lambda state: "always the same"]
)
def test_runs_continue_across_blocks(spark, steps, state_of):
    steps = [(key, position, state_of(state)) for key, position, state in steps]
    expected = []
    for key, group in _group_by_key(steps).items():
        runs = (list(run) for _, run in groupby(group, lambda step: step[1]))
        expected += [
            (key, run_number, run[0][0], len(run))
            for run_number, run in enumerate(runs, 1)
        ]
    actual_df = ordered.find_runs(
        _frame(spark, "key place state", steps), "key", ["place"], "state"
    )
    assert_same_rows(collect_rows(actual_df), expected)


def test_rows_are_numbered_across_blocks(spark, steps):
    df = _frame(spark, "key place state", steps)
    numbered_df = ordered.with_row_number(df, "row_no", ["key", "place"])
    assert_same_rows(
        collect_rows(numbered_df), [(*x, n) for n, x in enumerate(sorted(steps), 1)]
    )


def test_with_next_event_matches_forward_asof_join(spark, steps):
    probes = [
        (key, position, position // 40)
        for key, position, state in steps
        if state == "a"
    ]
    events = [(key, position // 40) for key, position, state in steps if state == "b"]
    events_by_key = _group_by_key(events)
    expected = []
    for key, probe_id, second in probes:
        next_events = events_by_key[key][bisect_left(events_by_key[key], (second,)) :]
        expected.append(
            (probe_id, naive_utc(next_events[0][0]) if next_events else None)
        )

    actual_df = ordered.with_next_event(
        _frame(spark, "key probe_id since", [(*x[:2], at(x[2])) for x in probes]),
        _frame(spark, "key event_ts", [(key, at(second)) for key, second in events]),
        "key",
        F.col("since"),
        "probe_id",
    )
    assert_same_rows(collect_rows(actual_df.select("probe_id", "event_ts")), expected)


def test_medians_are_exact(spark):
    rng = random.Random(5)
    groups = {
        "one": [7],
        "far apart": [1, 10**12],
        "signed": [-9, -1, 0, 4],
        None: [5, 5, 5, 9, None],
        "dense": [10**9 + rng.randrange(1000) for _ in range(2000)],
        "spread": [int(10 ** rng.uniform(0, 12)) for _ in range(2001)],
        "without values": [None],
    }
    df = _frame(
        spark,
        "key amount",
        [(key, x) for key, values in groups.items() for x in values],
    )
    counts_df = df.groupBy("key", "amount").count()
    non_null_values = {
        key: [x for x in values if x is not None] for key, values in groups.items()
    }
    assert dict(
        collect_rows(ordered.exact_median(counts_df, ["key"], "amount", "count"))
    ) == {
        key: statistics.median(values)
        for key, values in non_null_values.items()
        if values
    }


def test_group_totals_are_added_to_every_row(spark, steps):
    groups = _group_by_key(steps)
    df = _frame(spark, "key place state", steps)
    actual_df = with_group_totals(
        df, "key", "place", first=(F.min, "place"), size=(F.sum, F.lit(1))
    )
    expected = [(*step, groups[step[0]][0][0], len(groups[step[0]])) for step in steps]
    assert_same_rows(collect_rows(actual_df), expected)


def test_top_rows_are_ranked_per_group(spark, steps):
    top_df = top_per_group(
        _frame(spark, "key place state", steps), "key", [F.desc("place")], 2
    )
    expected = [
        (key, *group[-n], n)
        for key, group in _group_by_key(steps).items()
        for n in (1, 2)
    ]
    assert_same_rows(collect_rows(top_df), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, steps, how):
    skewed_df = _frame(spark, "key place state", steps + [(None, 0, "a")] * 3000)
    lookup_df = _frame(
        spark, "key note", [("hot", 1), ("hot", 2), ("7", 3), ("absent", 4), (None, 5)]
    )
    joined_df = SkewedKey(skewed_df, "key").salted_join(skewed_df, lookup_df, how)
    assert_same_frames(joined_df, skewed_df.join(lookup_df, "key", how))


def test_non_broadcast_lookup_spreads_duplicate_rows_across_partitions(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    duplicates_df = spark.range(6400, numPartitions=64).select(
        (F.col("id") * 0).alias("key")
    )
    joined_df = join_lookup(duplicates_df, spark.range(10).toDF("key"), "key")
    partition_sizes = Counter(collect_rows(joined_df.select(F.spark_partition_id())))
    assert partition_sizes.total() == 6400
    assert max(partition_sizes.values()) < 6400 / 3


def test_fits_broadcast_uses_session_threshold(spark, setting):
    df = materialize(spark.range(10_000))
    assert fits_broadcast(df)
    setting("spark.sql.autoBroadcastJoinThreshold", "1kb")
    assert not fits_broadcast(df)


def test_null_safe_join_matches_null_keys(spark):
    left_df = _frame(spark, "key mine", [(None, 1), ("a", 2), ("b", 3)])
    right_df = _frame(spark, "key theirs", [(None, 4), ("a", 5)])
    joined_df = join_null_safe(left_df, right_df, ["key"], "left")
    assert_same_rows(
        collect_rows(joined_df), [(None, 1, 4), ("a", 2, 5), ("b", 3, None)]
    )


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_connected_components_handles_long_chains_and_large_stars(
    spark, setting, broadcast_limit
):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    subgraphs = [
        [(n, n + 1) for n in range(120)],
        [(1000, n) for n in range(1001, 1500)],
        [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)],
        [(3000, 3000)],
    ]
    components_df = connected_components(
        _frame(spark, "a b", [edge for edges in subgraphs for edge in edges])
    )
    actual = _group_by_key(
        collect_rows(components_df.select("component", "node"))
    ).values()
    expected = [
        sorted({(node,) for edge in edges for node in edge}) for edges in subgraphs
    ]
    assert sorted(map(sorted, actual)) == expected


def test_salted_join_preserves_nested_map_columns(spark):
    df = spark.range(40).selectExpr(
        "id % 2 AS key", "struct(map('n', id) AS extras) AS row"
    )
    lookup_df = spark.range(2).selectExpr("id AS key", "id + 10 AS value")
    joined_df = SkewedKey(df, "key").salted_join(df, lookup_df)
    actual = joined_df.selectExpr("row.extras['n']", "value").collect()
    assert sorted(map(tuple, actual)) == [(n, n % 2 + 10) for n in range(40)]
