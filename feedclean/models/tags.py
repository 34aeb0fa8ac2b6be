"""Suggest tags for untagged pins based on their words and category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedclean.functions.text import tags_of, words_of
from feedclean.models import associations
from feedclean.sources.tables import Table
from feedclean.workspace import materialize

INPUT_COLUMNS = ("unique_id", "category", "title", "description", "tag_list")
NUM_SUGGESTIONS = 5


def describe(pins: DataFrame) -> DataFrame:
    """Return each pin's ``labels`` (its tags), ``features`` (excluding tags) and ``data_split``."""
    # Words never contain a colon, so the category feature cannot collide with a word.
    category = F.concat(F.lit("category:"), F.coalesce("category", F.lit("")))
    split = (
        F.when(F.size("labels") == 0, "untagged")
        .when(associations.is_held_out(), "test")
        .otherwise("train")
    )
    return pins.select(
        "unique_id",
        tags_of("tag_list").alias("labels"),
        F.array_append(words_of("title", "description"), category).alias("features"),
    ).withColumn("data_split", split)


def suggest(featurized: DataFrame, model: Table) -> DataFrame:
    """Return the top tags for each pin, with a 1-based ``rank_no``."""
    pins = featurized.select("unique_id", "data_split", "features")
    ranked = associations.rank_labels(pins, model.read(), NUM_SUGGESTIONS)
    return ranked.select(
        "unique_id", "data_split", "rank_no", F.col("label").alias("tag")
    )


def hit_rate(suggestions: DataFrame, featurized: DataFrame) -> DataFrame:
    """Return a single row with the test suggestion count and the fraction matching actual tags."""
    held_out = featurized.where(F.col("data_split") == "test").select(
        "unique_id", "labels"
    )
    is_hit = F.array_contains("labels", F.col("tag"))
    return suggestions.join(held_out, "unique_id").agg(
        F.count("*").alias("test_suggestions"),
        F.avg(is_hit.cast("int")).alias("hit_rate"),
    )


def train_and_suggest(pins: DataFrame, model: Table, report: Table) -> DataFrame:
    """Fit on the training split, save the model and hit rate, and suggest tags for other pins."""
    featurized = materialize(describe(pins))
    is_training = F.col("data_split") == "train"
    model.replace(associations.fit(featurized.where(is_training), NUM_SUGGESTIONS))
    suggestions = materialize(suggest(featurized.where(~is_training), model))
    report.replace(hit_rate(suggestions, featurized))
    return suggestions
