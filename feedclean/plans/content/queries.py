"""Plans for the category, audience, tag and repost reports."""

from pyspark.sql import DataFrame, SparkSession

from feedclean.operators.cleaning import clean_days
from feedclean.operators.pins import latest_pins
from feedclean.plans.capture import InputDataset
from feedclean.reports import audience, reposts, tag_network, tags
from feedclean.sources.archive import with_archive_day


def category_media_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the clean table by category and media type, with subtotals and a grand total."""
    return audience.category_media_summary(InputDataset(spark, data_dir).records)


def top_pins_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 pins by follower count in each category."""
    return audience.top_pins_per_category(InputDataset(spark, data_dir).records)


def follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pin's follower growth between its first and last scrape."""
    return audience.follower_growth(InputDataset(spark, data_dir).records)


def download_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the downloader's backlog of images that were never saved."""
    return audience.download_backlog(InputDataset(spark, data_dir).records)


def top_tags_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent tags in each category."""
    pins = latest_pins(InputDataset(spark, data_dir).records, ["category", "tag_list"])
    return tags.top_tags_per_category(pins)


def trending_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 10 tags by usage growth relative to the previous week."""
    records = with_archive_day(InputDataset(spark, data_dir).records)
    return tags.trending_tags(clean_days(records, columns=["tag_list"]))


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring tag pairs and their lift."""
    return tag_network.tag_pairs(
        latest_pins(InputDataset(spark, data_dir).records, ["tag_list"])
    )


def tag_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's centrality in the tag co-occurrence graph."""
    return tag_network.tag_rank(
        latest_pins(InputDataset(spark, data_dir).records, ["tag_list"])
    )


def repost_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each ID to a repost cluster: a connected component linked by shared images."""
    return reposts.repost_clusters(InputDataset(spark, data_dir).records)
