"""Approximate reports that trade a small, known error for much less memory and compute."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedclean.operators.cleaning import (
    clean_projection,
    clean_records,
    null_placeholders,
)
from feedclean.operators.groups import top_per_group
from feedclean.operators.joins import join_lookup, join_null_safe
from feedclean.operators.sketches import frequent_values, probe_bloom_filter
from feedclean.schema import CLEAN_COLUMNS
from feedclean.sources.archive import with_archive_day
from feedclean.workspace import materialize

# 2 ** 15 registers: 16 kB per day, with a standard error of 0.6%.
SKETCH_BITS = 15

PERCENTILES = (25, 50, 75, 90, 99)

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 2000


def summarize_days(records: DataFrame) -> DataFrame:
    """Return one row per archive day with its ``row_total`` and a HyperLogLog sketch of its ids."""
    sketch = F.hll_sketch_agg(F.xxhash64("unique_id"), SKETCH_BITS)
    grouped_by_day = with_archive_day(records).groupBy("archive_day")
    return grouped_by_day.agg(
        F.count("*").alias("row_total"), sketch.alias("id_sketch")
    )


def estimate_distinct_pins_between(
    summaries: DataFrame, first_day: date, last_day: date
) -> int:
    """Estimate the distinct id count for an inclusive date range from the daily summaries."""
    in_range_df = summaries.where(F.col("archive_day").between(first_day, last_day))
    return in_range_df.agg(F.hll_sketch_estimate(F.hll_union_agg("id_sketch"))).first()[
        0
    ]


def estimate_distinct_pins_by_day(summaries: DataFrame) -> DataFrame:
    """Estimate the daily, trailing 7-day and cumulative distinct id counts for each day.

    The windows run over one summary row per day rather than over the records.
    """

    def estimate_pins_since(start_offset: int) -> Column:
        window = Window.orderBy(F.unix_date("archive_day")).rangeBetween(
            start_offset, 0
        )
        return F.hll_sketch_estimate(F.hll_union_agg("id_sketch").over(window))

    return summaries.select(
        "archive_day",
        "row_total",
        F.hll_sketch_estimate("id_sketch").alias("day_pins"),
        estimate_pins_since(-6).alias("week_pins"),
        estimate_pins_since(Window.unboundedPreceding).alias("pins_to_date"),
    )


def follower_quantiles(
    records: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of the clean table's follower counts per category."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx("follower_count", fractions, QUANTILE_ACCURACY)
    percentile_entries = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "counts")
    )
    return (
        clean_projection(records, "category", "follower_count")
        .where(F.isnotnull("follower_count"))
        .groupBy("category")
        .agg(F.count("*").alias("row_total"), quantiles.alias("counts"))
        .select("*", percentile_entries.alias("percent_point", "follower_count"))
        .select("category", "percent_point", "row_total", "follower_count")
    )


def heavy_hitters(records: DataFrame, min_share: float = 1 / 500) -> DataFrame:
    """Find ids and image URLs that make up at least ``min_share`` of a field's non-null values."""
    unpivoted_df = null_placeholders(records).unpivot(
        [], ["unique_id", "image_src"], "field_name", "field_value"
    )
    return frequent_values(unpivoted_df, "field_name", "field_value", min_share)


def flag_possibly_served(records: DataFrame, served_filter: DataFrame) -> DataFrame:
    """Return each incoming id, with ``maybe_served`` false if the Bloom filter proves it is new."""
    pins_df = records.groupBy("unique_id").agg(
        F.count_distinct("seq").alias("record_total")
    )
    return probe_bloom_filter(pins_df, "unique_id", served_filter, "maybe_served")


def review_sample(records: DataFrame, size: int = 20, seed: int = 42) -> DataFrame:
    """Draw a stratified random sample of ``size`` clean rows per category for manual review.

    Rows are ranked by a hash of the seed and their ``seq``, so the sample is independent of input
    order. Sampling runs on a narrow projection, and text is joined back only for the sampled rows.
    """
    pins_df = clean_projection(records, "category")
    selected_df = top_per_group(
        pins_df, "category", [F.xxhash64(F.lit(seed), "seq"), "seq"], size
    )
    category_counts_df = pins_df.groupBy("category").agg(
        F.count("*").alias("category_rows")
    )
    sample_keys_df = materialize(
        join_null_safe(selected_df, category_counts_df, ["category"]).select(
            "seq", "category_rows"
        )
    )
    sample_df = clean_records(
        join_lookup(records, sample_keys_df, "seq"), keep=sample_keys_df.columns
    )
    return sample_df.select("seq", *CLEAN_COLUMNS, "category_rows")
