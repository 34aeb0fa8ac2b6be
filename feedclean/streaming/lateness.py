"""Flag late messages, whose timestamps lag well behind their partition's high-water mark."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedclean.functions.times import MICROS_PER_SECOND, micros_between, utc_day
from feedclean.operators.messages import with_preceding_max
from feedclean.schema import MESSAGE_POSITION
from feedclean.sources.tables import Table
from feedclean.sources.topics import Topic
from feedclean.streaming.running import Progress, for_each_batch
from feedclean.workspace import cached

LATE_AFTER_SECONDS = 10 * 60

_MIN_OFFSET_SENTINEL = -(2**63)


def find_late_messages(
    messages: DataFrame,
    marks: DataFrame | None,
    tolerance_seconds: int = LATE_AFTER_SECONDS,
) -> DataFrame:
    """Return messages more than ``tolerance_seconds`` older than one at a lower offset.

    ``marks`` holds each ``msg_partition``'s high-water mark: its latest ``msg_ts`` before these
    messages.
    """
    if marks is not None:
        messages = messages.unionByName(
            marks.withColumn("msg_offset", F.lit(_MIN_OFFSET_SENTINEL))
        )
    delay_micros = micros_between("msg_ts", "newest_ts")
    return (
        with_preceding_max(messages, "newest_ts", "msg_ts")
        .where(delay_micros > tolerance_seconds * MICROS_PER_SECOND)
        .select(
            *MESSAGE_POSITION,
            "msg_ts",
            "newest_ts",
            F.call_function("div", delay_micros, F.lit(MICROS_PER_SECOND)).alias(
                "late_seconds"
            ),
            (utc_day("msg_ts") < utc_day("newest_ts")).alias("reopens_day"),
        )
    )


def start_lateness_monitor(
    topic: Topic,
    late: Table,
    marks: Table,
    progress: Progress,
    tolerance_seconds: int = LATE_AFTER_SECONDS,
) -> StreamingQuery:
    """Append late messages to ``late``, tracking each partition's high-water mark in ``marks``.

    The marks are updated last, so a replayed batch is evaluated against the same marks as before.
    """

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        previous_marks = marks.read() if marks.exists() else None
        with cached(batch_df):
            late.append(
                find_late_messages(batch_df, previous_marks, tolerance_seconds), load_id
            )
            timestamps = batch_df.select("msg_partition", "msg_ts")
            if previous_marks is not None:
                timestamps = timestamps.unionByName(previous_marks)
            marks.replace(
                timestamps.groupBy("msg_partition").agg(F.max("msg_ts").alias("msg_ts"))
            )

    return for_each_batch(
        topic.read_stream().select(*MESSAGE_POSITION, "msg_ts"), write_batch, progress
    )
