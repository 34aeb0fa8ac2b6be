"""Reports on top and trending tags."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedclean.functions.text import tags_of
from feedclean.operators.groups import top_per_group
from feedclean.operators.joins import join_null_safe

TREND_DAYS = 7


def top_tags_per_category(pins: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each category's most frequent tags, with the share of its pins that use them."""
    tag_counts_df = (
        pins.select("category", F.explode(tags_of("tag_list")).alias("tag"))
        .groupBy("category", "tag")
        .agg(F.count("*").alias("pin_total"))
    )
    top_tags_df = top_per_group(
        tag_counts_df, "category", [F.desc("pin_total"), "tag"], top_n
    )
    category_counts_df = pins.groupBy("category").agg(
        F.count("*").alias("category_pins")
    )
    share = F.col("pin_total") / F.col("category_pins")
    return join_null_safe(top_tags_df, category_counts_df, ["category"]).select(
        "category", "rank_no", "tag", "pin_total", share.alias("pin_share")
    )


def trending_tags(daily_pins: DataFrame, top_n: int = 10) -> DataFrame:
    """For each day in the daily clean tables, return the tags that grew most on the prior week."""
    prior_week_window = (
        Window.partitionBy("tag")
        .orderBy(F.unix_date("archive_day"))
        .rangeBetween(-TREND_DAYS, -1)
    )
    trending_df = (
        daily_pins.select("archive_day", F.explode(tags_of("tag_list")).alias("tag"))
        .groupBy("archive_day", "tag")
        .agg(F.count("*").alias("day_pins"))
        .withColumn(
            "prior_pins",
            F.coalesce(F.sum("day_pins").over(prior_week_window), F.lit(0)),
        )
        .withColumn("rise", F.col("day_pins") * TREND_DAYS - F.col("prior_pins"))
        .where(F.col("rise") > 0)
    )
    top_tags_df = top_per_group(
        trending_df, "archive_day", [F.desc("rise"), "tag"], top_n
    )
    return top_tags_df.select(
        "archive_day", "rank_no", "tag", "day_pins", "prior_pins", "rise"
    )
