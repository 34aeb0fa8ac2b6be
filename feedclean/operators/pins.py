"""Track pins over time: current state, version history and daily changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedclean.functions.fields import digest, concat_matching_names
from feedclean.operators.cleaning import clean_values
from feedclean.operators.dedup import drop_retry_duplicates, last_per_key
from feedclean.operators.ordered import find_runs
from feedclean.rules import CONTENT_FIELDS
from feedclean.schema import CLEAN_COLUMNS
from feedclean.workspace import materialize

_VERSION_ORDER = ("ingest_ts", "seq")


def latest_pins(
    records: DataFrame, columns: Sequence[str] = CLEAN_COLUMNS
) -> DataFrame:
    """Return one cleaned row per pin ID, taken from its latest non-sparse record.

    Only the requested ``columns`` are shuffled.
    """
    cleaned_df = clean_values(records).select(
        *dict.fromkeys(["unique_id", *_VERSION_ORDER, *columns])
    )
    return last_per_key(cleaned_df, ["unique_id"], _VERSION_ORDER).select(*columns)


def pin_latest_state(records: DataFrame) -> DataFrame:
    """Return ``latest_pins`` with first-seen and last-seen timestamps and a record count."""
    pin_stats = (
        clean_values(records)
        .groupBy("unique_id")
        .agg(
            F.min("ingest_ts").alias("first_seen_ts"),
            F.max("ingest_ts").alias("last_seen_ts"),
            F.count_distinct("seq").alias("record_total"),
        )
    )
    return latest_pins(records).join(pin_stats, "unique_id")


def pin_history(records: DataFrame) -> DataFrame:
    """Build each pin's SCD Type 2 history: numbered versions, each valid until the next edit.

    Changes are detected on digests; content is joined back only for each version's first record.
    """
    cleaned_df = clean_values(records)
    timeline = cleaned_df.select(
        "unique_id", *_VERSION_ORDER, digest(CONTENT_FIELDS).alias("content")
    )
    versions = materialize(
        find_runs(timeline.distinct(), "unique_id", _VERSION_ORDER, "content")
    )
    end_times = versions.select(
        "unique_id",
        (F.col("run_no") - 1).alias("run_no"),
        F.col("ingest_ts").alias("valid_to"),
    )
    return (
        versions.join(end_times, ["unique_id", "run_no"], "left")
        .join(drop_retry_duplicates(cleaned_df.select("seq", *CONTENT_FIELDS)), "seq")
        .select(
            "unique_id",
            F.col("run_no").alias("version_no"),
            *CONTENT_FIELDS,
            F.col("ingest_ts").alias("valid_from"),
            "valid_to",
            F.col("row_total").alias("record_total"),
        )
    )


def daily_pin_changes(daily_df: DataFrame) -> DataFrame:
    """Build a change feed of new and updated pins from the daily clean tables.

    A pin has at most one row per day, so its window stays small no matter how often it was sent.
    """
    window = Window.partitionBy("unique_id").orderBy("archive_day")
    changed_fields = concat_matching_names(
        {
            name: ~F.col(name).eqNullSafe(F.lag(name).over(window))
            for name in CLEAN_COLUMNS
            if name != "unique_id"
        }
    )
    diff_df = daily_df.select(
        "archive_day",
        "unique_id",
        F.lag("archive_day").over(window).alias("previous_day"),
        changed_fields.alias("changed"),
    )
    is_new = F.isnull("previous_day")
    return diff_df.where(is_new | (F.col("changed") != "")).select(
        "archive_day",
        "unique_id",
        F.when(is_new, "new").otherwise("changed").alias("change_kind"),
        "previous_day",
        F.when(~is_new, F.col("changed")).alias("changed_fields"),
    )
