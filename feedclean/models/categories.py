"""Predict categories from pin text to fill in missing values and flag miscategorized pins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedclean.functions.text import words_of
from feedclean.models import associations
from feedclean.rules import CONTENT_FIELDS
from feedclean.sources.tables import Table
from feedclean.workspace import materialize

INPUT_COLUMNS = ("unique_id", "category", *CONTENT_FIELDS)


def extract_features(pins: DataFrame) -> DataFrame:
    """Return each pin's ``data_split`` and ``features`` (its title, description and tag words)."""
    split = (
        F.when(F.coalesce("category", F.lit("")) == "", "unlabelled")
        .when(associations.is_held_out(), "test")
        .otherwise("train")
    )
    words = words_of(*CONTENT_FIELDS)
    return pins.select(
        "unique_id", split.alias("data_split"), "category", words.alias("features")
    )


def predict(featurized: DataFrame, model: Table) -> DataFrame:
    """Replace ``features`` with ``predicted_category``, which is null only for an empty model."""
    top_labels = associations.rank_labels(
        featurized.select("unique_id", "features"), model.read(), 1
    )
    predictions = top_labels.select(
        "unique_id", F.col("label").alias("predicted_category")
    )
    return featurized.drop("features").join(predictions, "unique_id", "left")


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row with the test set size and accuracy."""
    is_correct = F.col("category").eqNullSafe(F.col("predicted_category"))
    return predictions.where(F.col("data_split") == "test").agg(
        F.count("*").alias("test_pins"), F.avg(is_correct.cast("int")).alias("accuracy")
    )


def train_and_predict(pins: DataFrame, model: Table, report: Table) -> DataFrame:
    """Fit on the training split, save the model and its accuracy, and predict for all pins."""
    featurized = materialize(extract_features(pins))
    training = featurized.where(F.col("data_split") == "train")
    model.replace(
        associations.fit(training.withColumn("labels", F.array("category")), 1)
    )
    predictions = materialize(predict(featurized, model))
    report.replace(accuracy(predictions))
    return predictions
