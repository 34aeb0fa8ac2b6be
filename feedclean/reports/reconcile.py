"""Reconcile the topic, archive, serving table and daily tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedclean.functions.times import utc_day
from feedclean.operators.cleaning import clean_values
from feedclean.operators.messages import parse_messages
from feedclean.rules import CONTENT_KEY, DETAIL_FIELDS
from feedclean.sources.archive import with_archive_day


def reconcile_topic_with_archive(messages: DataFrame, records: DataFrame) -> DataFrame:
    """Find the (day, pin) pairs with more records in the topic than in the archive."""
    join_keys = ["archive_day", "unique_id"]
    topic_counts_df = (
        parse_messages(messages, ["unique_id"])
        .where(F.isnotnull("unique_id"))
        .groupBy(utc_day("msg_ts").alias("archive_day"), "unique_id")
        .agg(
            F.count("*").alias("message_total"),
            F.min("msg_ts").alias("first_msg_ts"),
            F.max("msg_ts").alias("last_msg_ts"),
        )
    )
    dated_df = with_archive_day(records)
    archive_counts_df = dated_df.groupBy(*join_keys).agg(
        F.count_distinct("seq").alias("archived_total")
    )
    archived_total = F.col("archived_total")
    finding = F.when(archived_total == 0, "absent").otherwise("short").alias("finding")
    return (
        topic_counts_df.join(archive_counts_df, join_keys, "left")
        .fillna({"archived_total": 0})
        .where(F.col("message_total") > archived_total)
        .select(
            *join_keys,
            "message_total",
            archived_total,
            finding,
            "first_msg_ts",
            "last_msg_ts"
        )
    )


def reconcile_serving_with_records(
    serving_table: DataFrame, records: DataFrame
) -> DataFrame:
    """Compare the serving table with freshly cleaned raw records, per content key.

    A single aggregation covers both sides and also selects the record that deduplication keeps.
    All served rows equal that record if and only if their minimum and maximum do.
    """
    details = F.struct(*DETAIL_FIELDS)
    expected_df = clean_values(records).select(
        *CONTENT_KEY, "seq", details.alias("expected")
    )
    actual_df = serving_table.select(*CONTENT_KEY, details.alias("found"))
    expected_details = F.min_by("expected", "seq")
    served_rows = F.count("found")
    finding = (
        F.when(served_rows == 0, "missing")
        .when(F.isnull(expected_details), "unexpected")
        .when(
            (F.min("found") != expected_details) | (F.max("found") != expected_details),
            "differs",
        )
        .when(served_rows > 1, "doubled")
        .otherwise("matches")
    )
    return (
        expected_df.unionByName(actual_df, allowMissingColumns=True)
        .groupBy(*CONTENT_KEY)
        .agg(served_rows.alias("served_rows"), finding.alias("finding"))
    )


def reconcile_serving_with_daily(
    serving_table: DataFrame, daily_pins: DataFrame
) -> DataFrame:
    """Count each content key's rows in the serving table and its days in the daily tables.

    Content overwritten on the same day appears in the serving table but not in any daily table.
    """
    return (
        serving_table.select(*CONTENT_KEY)
        .unionByName(
            daily_pins.select(*CONTENT_KEY, "archive_day"), allowMissingColumns=True
        )
        .groupBy(*CONTENT_KEY)
        .agg(
            F.count_if(F.isnull("archive_day")).alias("served_rows"),
            F.count("archive_day").alias("batch_days"),
            F.min("archive_day").alias("first_batch_day"),
        )
    )
