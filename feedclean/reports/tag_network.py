"""Reports on the tag co-occurrence graph. Inputs have one ``tag_list`` per pin."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedclean.functions.text import tags_of
from feedclean.operators.groups import count_subquery
from feedclean.operators.joins import SkewedKey, join_lookup
from feedclean.workspace import cached, materialize

# Chunk size for long tag lists, so that pair generation is spread across tasks.
STRIP_TAGS = 64

# Maximum number of tags for which scores are broadcast (16 bytes per tag).
MAX_BROADCAST_TAGS = 2_000_000

_CHECKPOINT_INTERVAL = 5


class _TagNetwork(NamedTuple):
    """Pins and tags with numeric surrogate keys, which keep rows narrow in later shuffles."""

    # ``pin_no`` and ``tags`` for each pin with at least one tag.
    pins: DataFrame
    # ``tag_no``, ``tag``, ``pins`` (pin count) and ``strength`` (total co-occurrence count).
    tags: DataFrame
    # One row per tag and pin, with ``pin_no`` and ``others`` (the count of the pin's other tags).
    uses: DataFrame


def _build_tag_network(pins: DataFrame) -> _TagNetwork:
    surrogate_key = F.monotonically_increasing_id()
    tag_lists_df = materialize(
        pins.select(surrogate_key.alias("pin_no"), tags_of("tag_list").alias("tags"))
    )
    other_tag_count = (F.size("tags") - 1).alias("others")
    pin_tags_df = tag_lists_df.select(
        "pin_no", other_tag_count, F.explode("tags").alias("tag")
    )
    tag_stats_df = pin_tags_df.groupBy("tag").agg(
        F.count("*").alias("pins"), F.sum("others").alias("strength")
    )
    tags_df = materialize(tag_stats_df.withColumn("tag_no", surrogate_key))
    return _TagNetwork(
        tag_lists_df.where(F.size("tags") > 0),
        tags_df,
        join_lookup(pin_tags_df, tags_df, "tag"),
    )


def _count_pairs(pin_tags_df: DataFrame) -> DataFrame:
    """Count the pins (``pair_pins``) for each co-occurring pair of tag numbers, with ``a < b``.

    Identical lists are weighted and expanded into pairs once, and pairs are aggregated map-side.
    """
    tag_lists_df = pin_tags_df.groupBy("pin_no").agg(
        F.sort_array(F.collect_list("tag_no")).alias("tags")
    )
    size = F.size("tags")
    chunks_df = (
        tag_lists_df.where(size > 1)
        .select(
            "tags",
            F.explode(F.sequence(F.lit(1), size - 1, F.lit(STRIP_TAGS))).alias("start"),
        )
        .groupBy(F.slice("tags", "start", size).alias("tags"))
        .agg(F.count("*").alias("weight"))
    )
    return (
        chunks_df.select(
            "*", F.posexplode(F.slice("tags", 1, STRIP_TAGS)).alias("place", "a")
        )
        .select(
            "a",
            F.explode(F.slice("tags", F.col("place") + 2, size)).alias("b"),
            "weight",
        )
        .groupBy("a", "b")
        .agg(F.sum("weight").alias("pair_pins"))
    )


def tag_pairs(pins: DataFrame, min_pins: int = 3) -> DataFrame:
    """Return the tag pairs that co-occur on at least ``min_pins`` pins, with their lift.

    Tags below that support cannot be in a frequent pair, so they are pruned before pairing.
    """
    network = _build_tag_network(pins)
    is_frequent = F.col("pins") >= min_pins
    pair_counts_df = _count_pairs(network.uses.where(is_frequent))
    frequent_pairs_df = pairs_df = materialize(
        pair_counts_df.where(F.col("pair_pins") >= min_pins)
    )
    tag_lookup_df = network.tags.where(is_frequent).select(
        "tag_no", F.struct("tag", "pins")
    )
    for key in ("a", "b"):
        pairs_df = SkewedKey(frequent_pairs_df, key).join(
            pairs_df, tag_lookup_df.toDF(key, f"{key}_tag")
        )

    first = F.least("a_tag", "b_tag")
    second = F.greatest("a_tag", "b_tag")
    lift_numerator = F.col("pair_pins").cast("double") * count_subquery(network.pins)
    return pairs_df.select(
        first["tag"].alias("tag_a"),
        second["tag"].alias("tag_b"),
        "pair_pins",
        first["pins"].alias("a_pins"),
        second["pins"].alias("b_pins"),
        (lift_numerator / (first["pins"].cast("double") * second["pins"])).alias(
            "lift"
        ),
    )


def _count_neighbours(pin_tags_df: DataFrame) -> DataFrame:
    """Count the distinct neighbours of each tag that appears on more than one pin.

    A singleton tag appears on only one pin and is always a distinct neighbour, so singletons are
    counted directly without generating pairs.
    """
    shared_tags_df = pin_tags_df.where(F.col("pins") > 1)
    other_shared_count = F.count("*").over(Window.partitionBy("pin_no")) - 1
    singleton_counts_df = shared_tags_df.select(
        "tag_no", (F.col("others") - other_shared_count).alias("met")
    )
    pair_endpoints_df = _count_pairs(shared_tags_df).select(
        F.explode(F.array("a", "b")), F.lit(1)
    )
    return (
        singleton_counts_df.union(pair_endpoints_df)
        .groupBy("tag_no")
        .agg(F.sum("met").alias("neighbour_total"))
    )


def tag_rank(
    pins: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    max_broadcast_tags: int = MAX_BROADCAST_TAGS,
) -> DataFrame:
    """Compute PageRank over tags, weighting each edge by the number of pins with both tags.

    The iterations need no edge list. Through each pin, a tag receives the sum of the contributions
    of the pin's tags minus its own, so an iteration is linear in the number of (pin, tag) rows.
    """
    network = _build_tag_network(pins)
    tags_df = network.tags.where(F.col("strength") > 0)
    tag_count = max(tags_df.count(), 1)
    pin_tags_df = network.uses.where(F.col("others") > 0).drop("tag")

    contribution = (F.col("score") / F.col("strength")).alias("offer")
    incoming_score = F.sum("offer").over(Window.partitionBy("pin_no")) - F.col("offer")
    score = ((1 - damping) / tag_count + damping * F.sum("received")).alias("score")

    scores_df = tags_df.withColumn("score", F.lit(1 / tag_count))
    with cached(
        pin_tags_df.repartition("pin_no").sortWithinPartitions("pin_no")
    ) as pin_tags_df:
        neighbour_counts_df = materialize(_count_neighbours(pin_tags_df))
        skewed_tag_key = SkewedKey(pin_tags_df, "tag_no")
        for iteration in range(1, iterations + 1):
            contributions_df = scores_df.select("tag_no", contribution)
            if tag_count <= max_broadcast_tags:
                joined_df = pin_tags_df.join(F.broadcast(contributions_df), "tag_no")
            else:
                joined_df = skewed_tag_key.salted_join(pin_tags_df, contributions_df)
            scores_df = (
                joined_df.withColumn("received", incoming_score)
                .groupBy("tag_no", "strength")
                .agg(score)
            )
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores_df = materialize(scores_df)

    neighbour_total = F.coalesce("neighbour_total", "strength").alias("neighbour_total")
    return (
        tags_df.join(scores_df.select("tag_no", "score"), "tag_no")
        .join(neighbour_counts_df, "tag_no", "left")
        .select("tag", neighbour_total, "strength", "score")
    )
