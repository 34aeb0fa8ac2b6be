"""A feature-label association model, stored as a table.

A label's score for a pin is its prior (its share of all training pins) plus a vote from each of the
pin's features that makes the label significantly more likely. Scores are fixed-point integers in
millionths, so sums are order-independent and rankings are reproducible. Unlike a weight matrix, the
table does not have to fit on one machine, regardless of the number of words and labels.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedclean.operators.groups import count_subquery, top_per_group
from feedclean.operators.joins import join_lookup
from feedclean.workspace import materialize

# Pins whose id ends in one of these suffixes form the held-out test set.
HELD_OUT_SUFFIXES = ("0", "1", "2")

# Pseudocount added to each feature's pin count to down-weight rare features.
SMOOTHING_PINS = 3

# Minimum gain over a label's prior for a feature to vote for that label.
MIN_GAIN = 0.05

_FIXED_POINT_SCALE = 1_000_000
_FEATURES_PER_CHUNK = 256

# Sentinel feature shared by every pin. Real features are never empty strings.
_BIAS_FEATURE = ""


def is_held_out() -> Column:
    """Return whether a pin is held out from training."""
    return F.right("unique_id", F.lit(1)).isin(*HELD_OUT_SUFFIXES)


def _gain(pair_count: Column) -> Column:
    """Estimate a feature's gain over a label's prior from their co-occurrence count.

    The count is reduced by one standard deviation to discount chance co-occurrences.
    """
    return (pair_count - F.sqrt(pair_count)) / (
        F.col("feature_pins") + SMOOTHING_PINS
    ) - F.col("share")


def _count_pins_by(examples: DataFrame, column: str) -> DataFrame:
    exploded = examples.select(F.explode(f"{column}s").alias(column))
    return exploded.groupBy(column).agg(F.count("*").alias(f"{column}_pins"))


def _generate_candidate_pairs(
    examples: DataFrame, features: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return each pin's feature-label pairs whose upper bound on gain reaches ``MIN_GAIN``.

    This mainly prunes common words paired with rare tags. Features are split into chunks so that a
    pin with many features is distributed across tasks.
    """
    chunk_ids = F.sequence(F.lit(0), F.floor(F.size("features") / _FEATURES_PER_CHUNK))
    pin_features = examples.select(
        "unique_id", F.posexplode("features").alias("place", "feature")
    ).select(
        "unique_id",
        F.floor(F.col("place") / _FEATURES_PER_CHUNK).alias("strip"),
        "feature",
    )
    pin_labels = examples.select(
        "unique_id",
        F.explode(chunk_ids).alias("strip"),
        F.explode("labels").alias("label"),
    )
    pin_features = join_lookup(
        pin_features, features.where("feature_pins > 1"), "feature"
    )
    pin_labels = join_lookup(pin_labels, labels.where("label_pins > 1"), "label")
    can_reach_min_gain = _gain(F.least("feature_pins", "label_pins")) >= MIN_GAIN
    return pin_features.join(pin_labels, ["unique_id", "strip"]).where(
        can_reach_min_gain
    )


def fit(examples: DataFrame, num_fallbacks: int) -> DataFrame:
    """Fit a model on pins with a ``unique_id`` and arrays of distinct ``features`` and ``labels``.

    Returns rows of ``feature``, ``label``, ``prior`` and ``vote``. The ``num_fallbacks`` most
    frequent labels also get a fallback row that applies to every pin.
    """
    prior = F.col("label_pins") / count_subquery(examples)
    labels = materialize(_count_pins_by(examples, "label").withColumn("share", prior))
    votes = (
        _generate_candidate_pairs(
            examples, materialize(_count_pins_by(examples, "feature")), labels
        )
        .groupBy("feature", "label", "feature_pins", "share")
        .agg(_gain(F.count("*")).alias("gain"))
        .where(F.col("gain") >= MIN_GAIN)
    )
    fallback_labels = labels.orderBy(F.desc("share"), "label").limit(num_fallbacks)
    return votes.unionByName(fallback_labels, allowMissingColumns=True).select(
        F.coalesce("feature", F.lit(_BIAS_FEATURE)).alias("feature"),
        "label",
        F.floor(F.col("share") * _FIXED_POINT_SCALE).alias("prior"),
        F.floor(F.zeroifnull("gain") * _FIXED_POINT_SCALE).alias("vote"),
    )


def rank_labels(pins: DataFrame, model: DataFrame, top_k: int) -> DataFrame:
    """Replace each pin's ``features`` with its ``top_k`` labels, as ``label`` and ``rank_no``.

    Pins are repartitioned first, so the exploded rows need no shuffle when the model is broadcast.
    """
    passthrough_cols = [name for name in pins.columns if name != "features"]
    feature = F.explode(F.array_append("features", _BIAS_FEATURE)).alias("feature")
    pin_features = pins.repartition("unique_id").select(*passthrough_cols, feature)
    scored = (
        join_lookup(pin_features, model, "feature")
        .groupBy(*passthrough_cols, "label")
        .agg((F.max("prior") + F.sum("vote")).alias("score"))
    )
    return top_per_group(scored, "unique_id", [F.desc("score"), "label"], top_k).drop(
        "score"
    )
