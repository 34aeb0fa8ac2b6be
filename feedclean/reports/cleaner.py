"""Audit reports on the records that cleaning keeps and drops."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedclean import rules
from feedclean.functions.fields import (
    digest,
    is_sparse,
    concat_matching_names,
    parse_count,
)
from feedclean.functions.object_keys import object_key, sanitize_id
from feedclean.functions.times import micros_between
from feedclean.operators.cleaning import clean_values, null_placeholders
from feedclean.operators.groups import count_by_delay_threshold, with_group_totals
from feedclean.sources.archive import with_archive_day

HORIZONS_SECONDS = (1, 60, 600, 3600, 21600, 86400, 604800)


def row_outcomes(records: DataFrame) -> DataFrame:
    """Classify each record as ``kept``, ``duplicate`` or ``sparse`` and list its nulled fields."""
    nulled_fields = concat_matching_names(
        {name: F.col(name) == text for name, text in rules.PLACEHOLDERS.items()}
    )
    raw_count = F.col("follower_count")
    flagged_df = (
        null_placeholders(records.withColumn("nulled_fields", nulled_fields))
        .groupBy(
            "seq",
            "unique_id",
            "nulled_fields",
            (F.isnotnull(raw_count) & F.isnull(parse_count(raw_count))).alias(
                "count_unreadable"
            ),
            is_sparse().alias("is_sparse"),
            digest().alias("content"),
        )
        .agg(F.count("*").alias("copy_total"))
    )
    outcome = (
        F.when(F.col("is_sparse"), "sparse")
        .when(F.col("seq") == F.col("first_seq"), "kept")
        .otherwise("duplicate")
    )
    return with_group_totals(
        flagged_df, "content", "seq", first_seq=(F.min, "seq")
    ).select(
        "seq",
        "unique_id",
        "copy_total",
        outcome.alias("outcome"),
        F.when(~F.col("is_sparse"), F.col("first_seq")).alias("survivor_seq"),
        "nulled_fields",
        "count_unreadable",
    )


def daily_funnel(records: DataFrame) -> DataFrame:
    """Break down each day's raw row count into repeated, overwritten, sparse and clean rows."""
    object_stats_df = (
        null_placeholders(with_archive_day(records))
        .groupBy("archive_day", sanitize_id(F.col("unique_id")))
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct("seq").alias("records"),
            F.max_by(is_sparse(), "seq").alias("ends_sparse"),
        )
    )
    return object_stats_df.groupBy("archive_day").agg(
        F.sum("rows").alias("raw_rows"),
        F.sum(F.col("rows") - F.col("records")).alias("repeated_rows"),
        F.sum(F.col("records") - 1).alias("overwritten_rows"),
        F.count_if("ends_sparse").alias("sparse_rows"),
        F.count_if(~F.col("ends_sparse")).alias("clean_rows"),
    )


def duplicate_conflicts(records: DataFrame) -> DataFrame:
    """Find duplicates that differ outside the content key, where it matters which one is kept."""
    record_count = F.count("*")
    conflict_conditions = {
        name: (F.min(name) != F.max(name)) | F.count(name).between(1, record_count - 1)
        for name in rules.DETAIL_FIELDS
    }
    return (
        clean_values(records)
        .select(digest().alias("content"), "unique_id", "seq", *rules.DETAIL_FIELDS)
        .distinct()
        .groupBy("content", "unique_id")
        .agg(
            F.min("seq").alias("survivor_seq"),
            record_count.alias("record_total"),
            concat_matching_names(conflict_conditions).alias("conflicting_fields"),
            F.min("follower_count").alias("min_followers"),
            F.max("follower_count").alias("max_followers"),
        )
        .where(F.col("conflicting_fields") != "")
        .select(
            "survivor_seq",
            "unique_id",
            "record_total",
            "conflicting_fields",
            "min_followers",
            "max_followers",
        )
    )


def dedup_horizon_coverage(
    records: DataFrame, horizons_seconds: Sequence[int] = HORIZONS_SECONDS
) -> DataFrame:
    """Count the duplicates that streaming deduplication would catch per state retention horizon."""
    occurrences_df = clean_values(records).select(
        digest().alias("content"), "ingest_ts", "seq"
    )
    earliest_agg = (F.min, F.struct("ingest_ts", "seq"))
    duplicates_df = with_group_totals(
        occurrences_df.distinct(), "content", "seq", first=earliest_agg
    ).where(F.col("seq") != F.col("first.seq"))
    delay = micros_between("first.ingest_ts", "ingest_ts")
    return count_by_delay_threshold(
        duplicates_df, delay, "horizon_seconds", horizons_seconds
    )


def object_key_collisions(records: DataFrame) -> DataFrame:
    """Find archive keys that distinct ids share on the same day, which causes overwrites."""
    id_stats_df = (
        with_archive_day(records)
        .groupBy("archive_day", "unique_id")
        .agg(F.count_distinct("seq").alias("records"), F.max("seq").alias("last_seq"))
    )
    return (
        id_stats_df.groupBy(
            sanitize_id(F.col("unique_id")).alias("name"), "archive_day"
        )
        .agg(
            F.count("*").alias("id_total"),
            F.sum("records").alias("record_total"),
            F.max_by("unique_id", "last_seq").alias("winner_id"),
            (F.sum("records") - F.max_by("records", "last_seq")).alias("lost_records"),
        )
        .where(F.col("id_total") > 1)
        .select(
            object_key(F.col("archive_day"), F.col("name")).alias("object_key"), "*"
        )
        .drop("archive_day", "name")
    )
