"""Deduplicate rows by key.

Every operator reduces a key's rows across many tasks before the final merge, so a hot key costs
no more than any other.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedclean.functions.fields import digest
from feedclean.functions.object_keys import sanitize_id

# Number of shards a hot key is spread over in a stream. Checkpointed state depends on this value.
STREAM_SHARDS = 256

# Processing-time TTL of per-shard state. Spark's clock must never move back by more than this.
SHARD_STATE_TTL = "1 minute"

# Fallback ordering for archived writes that cannot be ordered by sequence number.
TIME_ORDER = ("ingest_ts", "msg_partition", "msg_offset")

# Writes with the same key overwrite each other. The name comes first because that sorts faster.
DAILY_OBJECT_KEY = ("object_name", "archive_day")


def _pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    agg_df = df.groupBy(*keys).agg(
        agg_fn(F.struct(*order_by, *other_cols)).alias("picked")
    )
    return agg_df.select(
        *(name if name in keys else f"picked.{name}" for name in df.columns)
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order_by``. Null keys compare equal.

    Ties are broken by the remaining columns, so the result does not depend on input order.
    """
    return _pick_per_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key. See ``first_per_key``."""
    return _pick_per_key(df, keys, order_by, F.max)


def drop_retry_duplicates(records: DataFrame) -> DataFrame:
    """Drop exact duplicates caused by retried writes, which share the same ``seq``."""
    return records.dropDuplicates(["seq"])


def with_object_name(records: DataFrame) -> DataFrame:
    """Add ``object_name``, the name that a record is archived under."""
    return records.withColumn("object_name", sanitize_id(F.col("unique_id")))


def latest_per_day(records: DataFrame, order_by: Sequence[str] = ("seq",)) -> DataFrame:
    """Return the latest record for each ``archive_day`` and object name (last write wins)."""
    return last_per_key(with_object_name(records), DAILY_OBJECT_KEY, order_by).drop(
        "object_name"
    )


def get_latest_writes(writes: DataFrame) -> DataFrame:
    """Return the latest write per day and ``object_name`` in an archive with multiple producers.

    If every write for a key has a ``seq``, the highest wins. Otherwise the latest by
    ``TIME_ORDER`` wins and its ``seq`` is set to null. If the latest write by time is not the
    winner, it is kept in the ``runner_up`` struct. Together, these two writes are enough to
    resolve conflicts with later writes.
    """
    fields = [
        *TIME_ORDER,
        *(x for x in writes.columns if x not in (*DAILY_OBJECT_KEY, *TIME_ORDER)),
    ]
    write = F.struct(*fields)
    latest_by_time = F.max(write)
    latest_by_seq = F.max(F.struct("seq", write.alias("write")))["write"]
    all_have_seq = F.every(F.isnotnull("seq"))
    fallback = latest_by_time.withField("seq", F.lit(None).cast("bigint"))
    return (
        with_object_name(writes)
        .groupBy(*DAILY_OBJECT_KEY)
        .agg(
            F.when(all_have_seq, latest_by_seq).otherwise(fallback).alias("winner"),
            F.when(
                all_have_seq & (latest_by_time != latest_by_seq), latest_by_time
            ).alias("runner_up"),
        )
        .select(*DAILY_OBJECT_KEY, "winner.*", "runner_up")
    )


def stream_dedup(
    stream_df: DataFrame, key: Column, shard_by: Sequence[str]
) -> DataFrame:
    """Emit one row the first time a key is seen, across micro-batches and restarts.

    Streaming deduplication has no map-side combine. The first stage therefore shards each key by
    the ``shard_by`` columns, so the second stage sees at most one row per shard. Shard state
    expires quickly, so only the second stage keeps long-lived state: one row per key.
    """
    shard = F.pmod(F.xxhash64(*shard_by), F.lit(STREAM_SHARDS))
    dedup_cols = {
        "dedup_key": key,
        "dedup_shard": shard,
        "dedup_clock": F.current_timestamp(),
    }
    return (
        stream_df.withColumns(dedup_cols)
        .withWatermark("dedup_clock", SHARD_STATE_TTL)
        .dropDuplicatesWithinWatermark(["dedup_key", "dedup_shard"])
        .drop("dedup_shard", "dedup_clock")
        .dropDuplicates(["dedup_key"])
        .drop("dedup_key")
    )


def dedup_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame on the string columns ``keys``.

    Batch mode keeps the first row by ``order_by``. Streaming mode keeps a row from the first
    micro-batch that contains the key, and stores only the key's digest in state.
    """
    if df.isStreaming:
        return stream_dedup(df, digest(keys), order_by)
    return first_per_key(df, keys, order_by)
