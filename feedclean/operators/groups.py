"""Skew-safe group operations that never shuffle all of a group's rows to a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedclean.functions.times import MICROS_PER_SECOND

# Number of salt buckets that a hot key is split into.
NUM_SALT_BUCKETS = 1024

# ``F.min``, ``F.max`` or ``F.sum``: an aggregate that can also merge its own partial results.
MergeableAggregate = Callable[[Column | str], Column]


def with_group_totals(
    df: DataFrame,
    key: str,
    salt_by: str,
    **aggs: tuple[MergeableAggregate, Column | str]
) -> DataFrame:
    """Add group aggregates to each row, like a window partitioned by the non-null ``key``.

    Pass each aggregate as ``name=(agg_fn, value)``. Groups are salted on ``salt_by``, which
    should vary within a group, so only partial aggregates are merged in a single task.
    """
    salted_df = df.withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), F.lit(NUM_SALT_BUCKETS))
    )
    partial_df = salted_df.groupBy(key, "salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items())
    )
    group_window = Window.partitionBy(key)
    merged_df = partial_df.withColumns(
        {name: agg_fn(name).over(group_window) for name, (agg_fn, _) in aggs.items()}
    )
    return salted_df.join(merged_df, [key, "salt"]).drop("salt")


def top_per_group(
    df: DataFrame, key: str, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group by ``order_by``, with a 1-based ``rank_no``.

    Spark applies the per-group limit in each task before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("rank_no", rank).where(F.col("rank_no") <= n)


def count_subquery(df: DataFrame) -> Column:
    """Return the row count of ``df`` as a scalar subquery for use in another DataFrame."""
    return df.select(F.count("*")).scalar()


def count_by_delay_threshold(
    df: DataFrame,
    delay_micros: Column,
    threshold_col: str,
    thresholds_seconds: Sequence[int],
) -> DataFrame:
    """Count the rows within and outside each delay threshold, keyed by ``threshold_col``."""
    threshold_counts = [
        F.struct(
            F.lit(seconds).cast("bigint").alias(threshold_col),
            F.count_if(delay_micros <= seconds * MICROS_PER_SECOND).alias(
                "caught_total"
            ),
        )
        for seconds in thresholds_seconds
    ]
    return (
        df.agg(F.array(*threshold_counts).alias("tallies"), F.count("*").alias("total"))
        .select(F.inline("tallies"), "total")
        .select(
            threshold_col,
            "caught_total",
            (F.col("total") - F.col("caught_total")).alias("missed_total"),
            F.try_divide("caught_total", "total").alias("caught_share"),
        )
    )
