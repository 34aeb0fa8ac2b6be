"""Pipeline health reports: offset gaps, late data, missed runs and volume anomalies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedclean.functions.times import (
    HOUR_SECONDS,
    micros_between,
    previous_day,
    time_bucket,
    utc_day,
)
from feedclean.operators.groups import count_subquery, count_by_delay_threshold
from feedclean.operators.joins import join_lookup
from feedclean.operators.messages import with_preceding_max
from feedclean.schema import MESSAGE_POSITION

BASELINE_DAYS = 7

# An arrival logged more than this many days from its record's day is treated as a clock error.
PLAUSIBLE_DAYS = 180

ALLOWED_LATENESS_SECONDS = (0, 60, 600, 3600, 21600, 86400, 259200, 604800)


def topic_partition_audit(messages: DataFrame) -> DataFrame:
    """Report each partition's share of the messages and its offset gaps."""
    message_sizes_df = messages.select(
        *MESSAGE_POSITION,
        F.coalesce(F.octet_length("msg_value"), F.lit(0)).alias("bytes")
    )
    gap = F.coalesce(F.col("msg_offset") - F.col("previous_offset") - 1, F.lit(0))
    return (
        with_preceding_max(message_sizes_df, "previous_offset", "msg_offset")
        .groupBy("msg_partition")
        .agg(
            F.count("*").alias("message_total"),
            (F.count("*") / count_subquery(messages)).alias("message_share"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.count_if(gap > 0).alias("gap_total"),
            F.sum(gap).alias("missing_offsets"),
            F.max(gap).alias("largest_gap"),
            F.sum("bytes").alias("value_bytes"),
        )
    )


def lateness_coverage(
    messages: DataFrame, thresholds_seconds: Sequence[int] = ALLOWED_LATENESS_SECONDS
) -> DataFrame:
    """Count the messages that arrive within each allowed lateness threshold.

    Lateness is measured against the latest timestamp seen so far in the partition. A watermark
    with the same delay could drop the messages that exceed a threshold.
    """
    timestamps_df = messages.select(*MESSAGE_POSITION, "msg_ts")
    delay = F.zeroifnull(micros_between("msg_ts", "newest_ts"))
    running_max_df = with_preceding_max(timestamps_df, "newest_ts", "msg_ts")
    return count_by_delay_threshold(
        running_max_df, delay, "allowance_seconds", thresholds_seconds
    )


def _build_time_spine(df: DataFrame, time_col: str) -> DataFrame:
    """Generate every day or hour from the minimum to the maximum of ``time_col``, without gaps."""
    return df.agg(F.sequence(F.min(time_col), F.max(time_col)).alias("steps")).select(
        F.explode("steps").alias(time_col)
    )


def missed_days(records: DataFrame, attempts: DataFrame) -> DataFrame:
    """Report the daily task's status for every archive day and flag days that need a backfill."""
    dated_df = records.withColumn("archive_day", utc_day("ingest_ts"))
    daily_counts_df = dated_df.groupBy("archive_day").agg(
        F.count_distinct("seq").alias("record_total"),
        F.count_distinct("unique_id").alias("pin_total"),
    )
    succeeded = F.bool_or(F.col("outcome") == "success")
    run_status_df = attempts.groupBy(previous_day("run_date").alias("archive_day")).agg(
        F.count("*").alias("attempt_total"),
        F.when(succeeded, "done").otherwise("unfinished").alias("status"),
    )
    return (
        _build_time_spine(dated_df, "archive_day")
        .join(daily_counts_df, "archive_day", "left")
        .join(run_status_df, "archive_day", "left")
        .fillna(
            {"record_total": 0, "pin_total": 0, "attempt_total": 0, "status": "no_run"}
        )
        .withColumn(
            "needs_backfill", (F.col("status") != "done") & (F.col("record_total") > 0)
        )
    )


def stale_days(
    records: DataFrame, arrivals: DataFrame, attempts: DataFrame
) -> DataFrame:
    """For each cleaned day with records, count the late arrivals its last successful run missed.

    ``arrivals`` is the archiver's log. A record is late if its first write became readable after
    the run started. Each record is evaluated on its own log entries, so a clock error does not
    affect other records. ``unknown_total`` counts the records without a plausible entry.
    """
    successful_runs_df = attempts.where(F.col("outcome") == "success")
    last_success_df = successful_runs_df.groupBy(
        previous_day("run_date").alias("archive_day")
    ).agg(F.max("started_ts").alias("cleaned_ts"))
    days_apart = F.abs(F.date_diff(utc_day("arrived_ts"), "archive_day"))
    first_arrivals_df = (
        records.select("seq", utc_day("ingest_ts").alias("archive_day"))
        .distinct()
        .join(arrivals.select("seq", "arrived_ts").distinct(), "seq", "left")
        .groupBy("seq", "archive_day")
        .agg(
            F.min(F.when(days_apart <= PLAUSIBLE_DAYS, F.col("arrived_ts"))).alias(
                "arrived_ts"
            )
        )
    )
    return (
        join_lookup(first_arrivals_df, last_success_df, "archive_day")
        .groupBy("archive_day", "cleaned_ts")
        .agg(
            F.count("*").alias("record_total"),
            F.count_if(F.col("arrived_ts") > F.col("cleaned_ts")).alias("late_total"),
            F.count_if(F.isnull("arrived_ts")).alias("unknown_total"),
        )
        .withColumn("needs_rerun", F.col("late_total") > 0)
    )


def hourly_volume_anomalies(records: DataFrame) -> DataFrame:
    """Compare each hour's record count with the median for that hour over the previous week."""
    bucketed_df = records.withColumn("hour", time_bucket("ingest_ts", HOUR_SECONDS))
    hourly_counts_df = bucketed_df.groupBy("hour").agg(
        F.count_distinct("seq").alias("record_total")
    )
    total = F.col("record_total")
    baseline = F.col("baseline")
    hour_of_day_window = Window.partitionBy(F.pmod("hour", F.lit(24))).orderBy("hour")
    baseline_window = hour_of_day_window.rowsBetween(-BASELINE_DAYS, -1)
    prior_counts = F.sort_array(F.collect_list(total).over(baseline_window))
    median = F.when(
        F.size(prior_counts) == BASELINE_DAYS, F.get(prior_counts, BASELINE_DAYS // 2)
    )
    finding = (
        F.when(total * 2 < baseline, "drop")
        .when(total > baseline * 2, "spike")
        .when(F.isnotnull(baseline), "normal")
    )
    hour_start = F.timestamp_seconds(F.col("hour") * HOUR_SECONDS)
    return (
        _build_time_spine(bucketed_df, "hour")
        .join(hourly_counts_df, "hour", "left")
        .fillna({"record_total": 0})
        .select(hour_start.alias("hour_start"), total, median.alias("baseline"))
        .withColumn("finding", finding)
    )
