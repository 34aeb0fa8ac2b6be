"""Ordered window calculations that scale to groups of any size.

A plain window sorts a whole group in one task. These operators range-partition large groups into
blocks, process the blocks in parallel, and propagate only one summary row per block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedclean.operators.groups import MergeableAggregate
from feedclean.workspace import materialize

# Approximate rows per block. Blocks grow larger when needed to stay within MAX_SPLIT_POINTS.
MIN_BLOCK_ROWS = 1000
MAX_SPLIT_POINTS = 4096

# Number of log-scale blocks per power of two when computing a median.
_BLOCKS_PER_DOUBLING = 256

_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)


def search_sorted_right(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are at most ``value``, using binary search."""

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    steps = [2**power for power in range(MAX_SPLIT_POINTS.bit_length(), -1, -1)]
    return F.aggregate(F.lit(steps), F.lit(0), advance)


def with_blocks(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add ``block``, which range-partitions each group by ``order_by``; null for unsplit groups.

    Split points are randomly sampled from all rows, so blocks are similar in size regardless of
    skew in the key or sort columns. The sample does not affect results computed over the blocks.
    """
    df = materialize(df)
    row_count = df.count()
    if row_count <= MIN_BLOCK_ROWS:
        return df.withColumn("block", F.lit(None).cast("int"))
    sort_key = F.struct(*order_by)
    fraction = min(1 / MIN_BLOCK_ROWS, 0.9 * MAX_SPLIT_POINTS / row_count)
    grouped_sample = df.sample(fraction, seed=0).limit(MAX_SPLIT_POINTS).groupBy(key)
    split_points = materialize(
        grouped_sample.agg(F.sort_array(F.collect_list(sort_key)).alias("cuts"))
    )
    block = F.when(F.isnotnull("cuts"), search_sorted_right(F.col("cuts"), sort_key))
    return (
        df.join(F.broadcast(split_points), key, "left")
        .withColumn("block", block)
        .drop("cuts")
    )


def with_running(
    df: DataFrame,
    output_col: str,
    agg_fn: MergeableAggregate,
    value_col: str,
    key: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Add the aggregate of ``value_col`` over a group's preceding rows; null for its first row.

    ``df`` must have a ``block`` column that is non-decreasing in ``order_by``, as added by
    ``with_blocks``. A carry-in row with the aggregate of all earlier blocks precedes each block.
    """
    preceding_blocks = (
        Window.partitionBy(key).orderBy("block").rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    carry_in_df = (
        df.where(F.isnotnull("block"))
        .groupBy(key, "block")
        .agg(agg_fn(value_col).alias(value_col))
        .withColumns(
            {
                value_col: agg_fn(value_col).over(preceding_blocks),
                "is_lead": F.lit(True),
            }
        )
    )
    block_window = Window.partitionBy(key, "block").orderBy(
        F.asc_nulls_last("is_lead"), *order_by
    )
    return (
        df.unionByName(carry_in_df, allowMissingColumns=True)
        .withColumn(
            output_col,
            agg_fn(value_col).over(block_window.rowsBetween(*_PRECEDING_ROWS_FRAME)),
        )
        .where(F.isnull("is_lead"))
        .drop("is_lead")
    )


def with_running_overall(
    df: DataFrame,
    output_col: str,
    agg_fn: MergeableAggregate,
    value: Column,
    order_by: Sequence[str],
) -> DataFrame:
    """Apply ``with_running`` to a whole DataFrame without shuffling it to a single partition."""
    blocked_df = with_blocks(
        df.withColumns({"whole": F.lit(0), "term": value}), "whole", order_by
    )
    running_df = with_running(blocked_df, output_col, agg_fn, "term", "whole", order_by)
    return running_df.select(*df.columns, output_col)


def with_row_number(
    df: DataFrame, output_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Add a global 1-based row number, sorted by ``order_by``."""
    counted_df = with_running_overall(df, output_col, F.sum, F.lit(1), order_by)
    return counted_df.withColumn(output_col, F.zeroifnull(output_col) + 1)


def _find_runs_per_block(
    df: DataFrame, key: str, order_by: Sequence[str], state_col: str
) -> DataFrame:
    """Return each run's first row per block, with a block-local ``run_no`` and ``row_total``."""
    window = Window.partitionBy(key, "block").orderBy(*order_by)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged_df = df.withColumns(
        {
            "opens": ~F.col(state_col).eqNullSafe(F.lag(state_col).over(window)),
            "rows_left": F.count("*").over(full_window)
            - F.row_number().over(window)
            + 1,
        }
    )
    run_length = F.col("rows_left") - F.lead("rows_left", default=0).over(window)
    return flagged_df.where("opens").select(
        *df.columns,
        F.row_number().over(window).alias("run_no"),
        run_length.alias("row_total")
    )


def _compute_block_run_offsets(runs: DataFrame, key: str, state_col: str) -> DataFrame:
    """For each block of a split group, count the group's runs that end before the block."""
    window = Window.partitionBy(key).orderBy("block")
    continues_run = F.col("first_state").eqNullSafe(F.lag("last_state").over(window))
    return (
        runs.where(F.isnotnull("block"))
        .groupBy(key, "block")
        .agg(
            F.count("*").alias("runs"),
            F.min_by(state_col, "run_no").alias("first_state"),
            F.max_by(state_col, "run_no").alias("last_state"),
        )
        .withColumn("new_runs", F.col("runs") - continues_run.cast("int"))
        .select(
            key,
            "block",
            (F.sum("new_runs").over(window) - F.col("runs")).alias("earlier"),
        )
    )


def find_runs(
    df: DataFrame, key: str, order_by: Sequence[str], state_col: str
) -> DataFrame:
    """Return one row per run of a key's consecutive rows with the same non-null ``state_col``.

    The result has ``key``, a 1-based ``run_no``, the ``order_by`` columns of the run's first row,
    and ``row_total``. ``order_by`` must not have ties.
    """
    runs = materialize(
        _find_runs_per_block(with_blocks(df, key, order_by), key, order_by, state_col)
    )
    # Each split point yields at most two blocks, so this has at most 2 * MAX_SPLIT_POINTS rows.
    offsets = F.broadcast(materialize(_compute_block_run_offsets(runs, key, state_col)))
    return (
        runs.join(offsets, [key, "block"], "left")
        .groupBy(key, (F.zeroifnull("earlier") + F.col("run_no")).alias("run_no"))
        .agg(
            F.min(F.struct(*order_by)).alias("start"),
            F.sum("row_total").alias("row_total"),
        )
        .select(key, "run_no", "start.*", "row_total")
    )


def with_next_event(
    probes: DataFrame, events: DataFrame, key: str, start_ts: Column, probe_id_col: str
) -> DataFrame:
    """Add ``event_ts``: the first event for the probe's key at or after ``start_ts``, or null.

    This is a forward as-of join. ``events`` has the columns ``key`` and ``event_ts``. The inputs
    are unioned and scanned in reverse time order to avoid a pairwise join. On equal timestamps,
    the event sorts first because its ``probe_id_col`` is null.
    """
    probes_df = probes.withColumn("countdown", -F.unix_micros(start_ts))
    # Deduplicate events: duplicates share a sort key, so they cannot be split across blocks.
    distinct_events = events.select(key, "event_ts").distinct()
    events_df = distinct_events.withColumn("countdown", -F.unix_micros("event_ts"))
    order_by = ["countdown", probe_id_col]
    timeline = with_blocks(
        probes_df.unionByName(events_df, allowMissingColumns=True), key, order_by
    )
    return (
        with_running(timeline, "next_ts", F.min, "event_ts", key, order_by)
        .where(F.isnotnull(probe_id_col))
        .select(*probes.columns, F.col("next_ts").alias("event_ts"))
    )


def exact_median(
    value_counts: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Return ``keys`` and the exact ``median`` for each group with a non-null ``value_col``.

    ``value_counts`` has one row per group and value, with the value's frequency in ``count_col``.
    Only the blocks that contain the middle values are sorted.
    """
    signed_log = F.signum(value_col) * F.log2(
        F.abs(F.col(value_col).cast("double")) + 1
    )
    blocked_df = value_counts.where(F.isnotnull(value_col)).select(
        F.struct(*keys).alias("group"),
        F.floor(signed_log * _BLOCKS_PER_DOUBLING).alias("block"),
        F.col(value_col).alias("value"),
        F.col(count_col).alias("rows"),
    )

    # A range of ``row_count`` values ending at ``end_rank`` contains a middle value if its bounds
    # include half of the group's ``total``.
    row_count = F.col("rows")
    end_rank = F.col("reach")
    total = F.col("total")
    contains_median = total.between(2 * (end_rank - row_count), 2 * end_rank)
    group_window = Window.partitionBy("group")
    median_blocks = (
        blocked_df.groupBy("group", "block")
        .agg(F.sum(row_count).alias("rows"))
        .withColumn("total", F.sum(row_count).over(group_window))
        .withColumn("reach", F.sum(row_count).over(group_window.orderBy("block")))
        .where(contains_median)
        .select("group", "block", "total", (end_rank - row_count).alias("skipped"))
    )
    block_window = Window.partitionBy("group", "block").orderBy("value")
    return (
        blocked_df.join(median_blocks, ["group", "block"])
        .withColumn("reach", F.col("skipped") + F.sum(row_count).over(block_window))
        .where(contains_median)
        .groupBy("group")
        .agg(F.avg("value").alias("median"))
        .select("group.*", "median")
    )
