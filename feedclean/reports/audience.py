"""Audience reports: follower counts by category, over time and for images not yet downloaded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedclean.functions.fields import flag_to_boolean, is_image_url, parse_count
from feedclean.operators.cleaning import clean_projection
from feedclean.operators.groups import top_per_group
from feedclean.operators.joins import join_null_safe
from feedclean.operators.ordered import exact_median
from feedclean.operators.pins import latest_pins

_DIMENSIONS = ("category", "is_image_or_video")

# Entry order must match Spark's grouping_id() values.
_GROUPING_SETS = {
    "both": _DIMENSIONS,
    "category": ("category",),
    "media": ("is_image_or_video",),
    "all": (),
}


def _aggregate_grouping_sets(
    df: DataFrame, extra_group_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    grouping_sets = [
        [*extra_group_cols, *dimensions] for dimensions in _GROUPING_SETS.values()
    ]
    label = F.get(F.lit(list(_GROUPING_SETS)), F.grouping_id().cast("int")).alias(
        "grouped_by"
    )
    return df.groupingSets(grouping_sets, *extra_group_cols, *_DIMENSIONS).agg(
        label, *agg_exprs
    )


def category_media_summary(records: DataFrame) -> DataFrame:
    """Aggregate clean rows by category and media type, with subtotals, total and exact medians."""
    group_cols = ["grouped_by", *_DIMENSIONS]
    pins = clean_projection(
        records, *_DIMENSIONS, "unique_id", "downloaded", "follower_count"
    )
    # Sum as decimal to avoid overflow and keep the result independent of row order.
    follower_sum = F.sum(F.col("follower_count").cast("decimal(28, 0)")).cast("double")
    metrics = _aggregate_grouping_sets(
        pins,
        [],
        F.count("*").alias("row_total"),
        F.count_distinct("unique_id").alias("pin_total"),
        F.count_if("downloaded").alias("downloaded_total"),
        F.try_divide(follower_sum, F.count("follower_count")).alias("mean_followers"),
        F.max("follower_count").alias("max_followers"),
    )
    value_counts = _aggregate_grouping_sets(
        pins, ["follower_count"], F.count("*").alias("row_total")
    )
    medians = exact_median(value_counts, group_cols, "follower_count", "row_total")
    return join_null_safe(metrics, medians, group_cols, "left").select(
        *group_cols,
        "row_total",
        "pin_total",
        "downloaded_total",
        "mean_followers",
        F.col("median").alias("median_followers"),
        "max_followers",
    )


def top_pins_per_category(records: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top pins by follower count in each category, using each pin's latest state."""
    output_cols = ("unique_id", "title", "follower_count")
    pins = latest_pins(records, ["category", *output_cols]).where(
        F.isnotnull("follower_count")
    )
    top_pins = top_per_group(
        pins, "category", [F.desc("follower_count"), "unique_id"], top_n
    )
    return top_pins.select("category", "rank_no", *output_cols)


def follower_growth(records: DataFrame) -> DataFrame:
    """Compute each pin's follower growth between its first and last observation."""
    follower_count = parse_count(F.col("follower_count")).alias("count")
    observations = records.select(
        "unique_id", "ingest_ts", "seq", follower_count
    ).distinct()
    observation = F.when(F.isnotnull("count"), F.struct("ingest_ts", "seq", "count"))
    growth = F.col("last.count") - F.col("first.count")
    return (
        observations.groupBy("unique_id")
        .agg(
            F.count("count").alias("reading_total"),
            F.min(observation).alias("first"),
            F.max(observation).alias("last"),
            F.max("count").alias("peak_count"),
        )
        .where(F.col("first.ingest_ts") != F.col("last.ingest_ts"))
        .select(
            "unique_id",
            "reading_total",
            F.col("first.ingest_ts").alias("first_ts"),
            F.col("last.ingest_ts").alias("last_ts"),
            F.col("first.count").alias("first_count"),
            F.col("last.count").alias("last_count"),
            "peak_count",
            growth.alias("growth"),
            F.try_divide(growth, "first.count").alias("growth_rate"),
        )
    )


def download_backlog(records: DataFrame) -> DataFrame:
    """Return image URLs never marked as downloaded, with the maximum follower count for each."""
    image_pin_stats = (
        records.where(is_image_url(F.col("image_src")))
        .groupBy("image_src", "unique_id")
        .agg(
            F.count_distinct("seq").alias("records"),
            F.min("ingest_ts").alias("first_seen_ts"),
            F.max(parse_count(F.col("follower_count"))).alias("followers"),
            F.count_if(flag_to_boolean(F.col("downloaded"))).alias("saves"),
        )
    )
    return (
        image_pin_stats.groupBy("image_src")
        .agg(
            F.count("*").alias("pin_total"),
            F.sum("records").alias("record_total"),
            F.min("first_seen_ts").alias("first_seen_ts"),
            F.max("followers").alias("max_followers"),
            F.sum("saves").alias("saves"),
        )
        .where(F.col("saves") == 0)
        .drop("saves")
    )
