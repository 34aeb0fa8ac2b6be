"""Joins that handle skewed or null join keys."""

from collections.abc import Iterator, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedclean.operators.groups import NUM_SALT_BUCKETS
from feedclean.workspace import materialize

# Estimated storage overhead per value, in bytes, on top of its string length.
_VALUE_OVERHEAD = 8


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold.

    Spark derives the estimate from file sizes, so use this on materialized DataFrames.
    """
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= _get_broadcast_threshold(df)


class SkewedKey:
    """A possibly skewed join key of ``df``, for joins to lookup tables with few rows per key.

    Key frequencies are computed once, and only if a lookup table is too large to broadcast.
    """

    def __init__(self, df: DataFrame, key: str):
        self._rows = df
        self._key = key

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Broadcast the lookup table if it fits; otherwise fall back to ``salted_join``."""
        if fits_broadcast(lookup_df):
            return df.join(F.broadcast(lookup_df), self._key, how)
        return self.salted_join(df, lookup_df, how)

    def salted_join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Run an inner or left join, salting each hot key into normal-sized buckets.

        The salt includes the partition ID to spread out exact duplicates. Unlike a random salt,
        it is stable across task retries.
        """
        hashable_cols = (name for name, dtype in df.dtypes if "map<" not in dtype)
        salt = F.pmod(F.xxhash64(F.spark_partition_id(), *hashable_cols), "salts")
        all_salts = F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
        salted_df = self._with_salts(df).withColumn("salt", salt).drop("salts")
        replicated_df = (
            self._with_salts(lookup_df).withColumn("salt", all_salts).drop("salts")
        )
        return salted_df.join(replicated_df, [self._key, "salt"], how).drop("salt")

    @cached_property
    def _hot(self) -> DataFrame:
        """Keys with over 1/N of the rows, where N is ``NUM_SALT_BUCKETS``. Always fewer than N."""
        counts = self._rows.groupBy(F.xxhash64(self._key).alias("hot_hash")).count()
        num_salts = F.ceil(
            F.col("count") * NUM_SALT_BUCKETS / counts.agg(F.sum("count")).scalar()
        )
        return materialize(
            counts.select("hot_hash", num_salts.alias("salts")).where("salts > 1")
        )

    def _with_salts(self, df: DataFrame) -> DataFrame:
        is_hot = F.xxhash64(self._key) == F.col("hot_hash")
        joined_df = df.join(F.broadcast(self._hot), is_hot, "left")
        return joined_df.drop("hot_hash").fillna({"salts": 1})


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with a one-off ``SkewedKey.join``."""
    return SkewedKey(df, key).join(df, lookup_df, how)


def find_paths_containing(
    stored_df: DataFrame, values_df: DataFrame
) -> Iterator[tuple[list[str], DataFrame]]:
    """Yield batches of paths that contain any of the given values, with the values to match.

    ``stored_df`` has the single column of ``values_df`` plus each row's file or directory path. If
    the values are too large to broadcast, each batch gets only its own and is sized so they fit.
    A batch can then be filtered without a shuffle, unless a single path has too many values.
    """
    (value_col,), threshold = values_df.columns, _get_broadcast_threshold(values_df)
    (path_col,) = set(stored_df.columns) - {value_col}
    matched_df = join_lookup(stored_df, values_df, value_col, "left_semi")
    if threshold <= 0 or fits_broadcast(values_df):
        if paths := [
            path for (path,) in matched_df.select(path_col).distinct().collect()
        ]:
            yield paths, values_df
        return

    matched_df, batches, remaining_bytes = materialize(matched_df.distinct()), [], 0
    value_bytes = F.sum(
        F.octet_length(F.col(value_col).cast("string")) + _VALUE_OVERHEAD
    )
    for path, size_bytes in sorted(
        matched_df.groupBy(path_col).agg(value_bytes).collect()
    ):
        if size_bytes > remaining_bytes:
            batches.append([])
            remaining_bytes = threshold
        batches[-1].append(path)
        remaining_bytes -= size_bytes
    for paths in batches:
        yield paths, materialize(
            matched_df.where(F.col(path_col).isin(paths)).select(value_col).distinct()
        )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left join on ``keys`` using null-safe equality."""
    aliases = {name: f"right_{name}" for name in keys}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
