"""Track recently emitted keys by event time, for streaming deduplication.

Spark's watermark would also expire keys, but it drops every message older than the watermark, and
one producer with a fast clock advances it for all the others. Here event time only expires keys.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedclean.functions.times import MICROS_PER_SECOND, micros_between, time_bucket
from feedclean.sources.tables import FolderTable


class RecentKeyStore:
    """Stores ``content`` and ``msg_ts`` under ``root``, partitioned by the last bucket needing them.

    Each time bucket is one horizon wide. Future buckets share partitions that double in width,
    so a batch spanning years writes only a few files.
    """

    def __init__(self, spark: SparkSession, root: str, horizon_seconds: int):
        self._table = FolderTable(spark, root, partition_by=["slot"])
        self._horizon_seconds = horizon_seconds

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return rows whose ``content`` was not seen within the horizon before or after them."""
        if not self._table.exists():
            return df
        seen_df = self._table.read()
        gap_micros = F.abs(micros_between(seen_df["msg_ts"], df["msg_ts"]))
        is_in_horizon = gap_micros < self._horizon_seconds * MICROS_PER_SECOND
        return df.join(
            seen_df, (df["content"] == seen_df["content"]) & is_in_horizon, "left_anti"
        )

    def remember(self, emitted_df: DataFrame, load_id: str) -> None:
        """Record the keys of emitted rows, and evict buckets that are a full horizon old.

        The current event time is the median timestamp of the new rows, or of all rows if that is
        earlier, so a few skewed clocks cannot shift it.
        """
        new_df = emitted_df.select("content", "msg_ts")
        bucket = time_bucket("msg_ts", self._horizon_seconds)
        buckets_df = new_df.select(bucket.alias("any_slot"), bucket.alias("fresh_slot"))
        if self._table.exists():
            stored_df = self._table.read().select(bucket.alias("any_slot"))
            buckets_df = buckets_df.unionByName(stored_df, allowMissingColumns=True)
        overall_median, new_median = buckets_df.agg(
            *(F.percentile_approx(x, 0.5) for x in buckets_df.columns)
        ).first()
        if new_median is not None:
            min_bucket = min(overall_median, new_median) - 1
            bucket_span = F.pow(F.lit(2), F.ceil(F.log2(bucket - min_bucket + 1))).cast(
                "bigint"
            )
            retained_df = new_df.where(bucket >= min_bucket).withColumn(
                "slot", min_bucket + bucket_span - 1
            )
            self._table.append(retained_df.hint("rebalance", "slot"), load_id)
            self._table.drop_partitions(
                lambda path: int(path.removeprefix("slot=")) < min_bucket
            )
