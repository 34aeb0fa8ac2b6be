"""Plans that train models on the latest state of each pin."""

from pyspark.sql import DataFrame, SparkSession

from feedclean.models import categories, tags, themes
from feedclean.operators.pins import latest_pins
from feedclean.plans.capture import InputDataset
from feedclean.plans.sandbox import Sandbox


def category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pin's actual category and the category predicted from its text."""
    sandbox = Sandbox(spark)
    pins = latest_pins(InputDataset(spark, data_dir).records, categories.INPUT_COLUMNS)
    return categories.train_and_predict(
        pins, sandbox.table("model"), sandbox.table("accuracy")
    )


def tag_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest five tags for each untagged pin and each pin in the holdout set."""
    sandbox = Sandbox(spark)
    pins = latest_pins(InputDataset(spark, data_dir).records, tags.INPUT_COLUMNS)
    return tags.train_and_suggest(
        pins, sandbox.table("model"), sandbox.table("hit_rate")
    )


def pin_topic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pins by theme and return each pin with its cluster's size and top terms."""
    return themes.find_themes(
        latest_pins(InputDataset(spark, data_dir).records, themes.INPUT_COLUMNS)
    )
