"""Streaming metrics for feed volume and scraper data quality.

No watermark is applied: every message is counted in its own window, however late it arrives.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedclean.functions.fields import flag_to_boolean, parse_count
from feedclean.functions.times import utc_hour
from feedclean.operators.dedup import stream_dedup
from feedclean.operators.messages import parse_messages
from feedclean.rules import PLACEHOLDERS
from feedclean.schema import MESSAGE_POSITION
from feedclean.sources.tables import Table
from feedclean.sources.topics import Topic
from feedclean.streaming.running import Progress, upsert_stream

ALERT_WINDOW = "1 hour"
ALERT_SLIDE = "15 minutes"
ALERT_MIN_MESSAGES = 5
ALERT_SHARE = 0.5


def _read_valid_messages(topic: Topic, *fields: str) -> DataFrame:
    return parse_messages(topic.read_stream(), fields).where(F.col("status") == "ok")


def start_hourly_volume(
    topic: Topic, figures: Table, progress: Progress
) -> StreamingQuery:
    """Upsert message, distinct pin and download counts and max followers per hour and category.

    Structured Streaming does not support exact distinct counts, so messages are deduplicated to
    the first per pin, hour and category, then unioned with the full stream before aggregating.
    """
    group_cols = ("hour_start", "category")
    valid_df = _read_valid_messages(
        topic, "category", "unique_id", "downloaded", "follower_count"
    )
    messages_df = valid_df.select(
        utc_hour("msg_ts").alias("hour_start"),
        "category",
        flag_to_boolean(F.col("downloaded")).alias("downloaded"),
        parse_count(F.col("follower_count")).alias("followers"),
    )
    pin_events_df = valid_df.where(F.isnotnull("unique_id")).select(
        utc_hour("msg_ts").alias("hour_start"),
        "category",
        "unique_id",
        *MESSAGE_POSITION
    )
    pins_df = stream_dedup(
        pin_events_df, F.struct(*group_cols, "unique_id"), MESSAGE_POSITION
    )
    totals_df = (
        messages_df.unionByName(pins_df, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            F.count_if(F.isnull("unique_id")).alias("message_total"),
            F.count("unique_id").alias("pin_total"),
            F.count_if("downloaded").alias("downloaded_total"),
            F.max("followers").alias("max_followers"),
        )
    )
    return upsert_stream(totals_df, figures, group_cols, progress)


def start_placeholder_alerts(
    topic: Topic, windows: Table, progress: Progress
) -> StreamingQuery:
    """Count placeholders per field and sliding window, and set ``alert`` if the rate is high."""
    placeholder_counts = [
        F.struct(
            F.lit(field_name).alias("field_name"),
            F.count_if(F.col(field_name) == placeholder).alias("placeholder_total"),
        )
        for field_name, placeholder in PLACEHOLDERS.items()
    ]
    total = F.col("message_total")
    alert = (total >= ALERT_MIN_MESSAGES) & (
        F.col("placeholder_total") > total * ALERT_SHARE
    )
    alerts_df = (
        _read_valid_messages(topic, *PLACEHOLDERS)
        .groupBy(F.window("msg_ts", ALERT_WINDOW, ALERT_SLIDE))
        .agg(
            F.count("*").alias("message_total"),
            F.array(*placeholder_counts).alias("tallies"),
        )
        .select(F.col("window.start").alias("window_start"), total, F.inline("tallies"))
        .select(
            "window_start",
            "field_name",
            total,
            "placeholder_total",
            alert.alias("alert"),
        )
    )
    return upsert_stream(alerts_df, windows, ["window_start", "field_name"], progress)
