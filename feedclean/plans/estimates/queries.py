"""Plans for the approximate reports."""

from pyspark.sql import DataFrame, SparkSession

from feedclean.jobs.summaries import store_day_summaries, store_served_filter
from feedclean.plans.capture import InputDataset
from feedclean.plans.sandbox import Sandbox
from feedclean.reports import estimates


def approx_distinct_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct pins from stored daily sketches."""
    return store_day_summaries(
        InputDataset(spark, data_dir).records, Sandbox(spark).table("summaries")
    )


def approx_follower_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate follower count quantiles for each category."""
    return estimates.follower_quantiles(InputDataset(spark, data_dir).records)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent IDs and image URLs in the feed."""
    return estimates.heavy_hitters(InputDataset(spark, data_dir).records)


def approx_seen_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify incoming IDs that are definitely new, using a stored filter of served IDs."""
    dataset = InputDataset(spark, data_dir)
    filter_table = Sandbox(spark).table("served_filter")
    store_served_filter(dataset.served, filter_table)
    return estimates.flag_possibly_served(dataset.records, filter_table.read())


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 20 clean rows per category."""
    return estimates.review_sample(InputDataset(spark, data_dir).records)
