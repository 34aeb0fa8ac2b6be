"""Detect reposted pins, which deduplication by id misses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedclean.functions.fields import is_image_url
from feedclean.operators.components import connected_components
from feedclean.operators.groups import with_group_totals


def repost_clusters(records: DataFrame) -> DataFrame:
    """Cluster ids into connected components by shared image URL, labelled by their minimum id.

    Ids that share an image are linked to its minimum id rather than pairwise, so each image needs
    at most one edge per id regardless of its popularity.
    """
    pin_images_df = records.where(is_image_url(F.col("image_src"))).select(
        "image_src", "unique_id"
    )
    min_id_agg = (F.min, "unique_id")
    edges_df = (
        with_group_totals(
            pin_images_df.distinct(), "image_src", "unique_id", a=min_id_agg
        )
        .select("a", F.col("unique_id").alias("b"))
        .where(F.col("a") != F.col("b"))
    )
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "unique_id"
    )
    clusters_df = with_group_totals(
        components_df,
        "component",
        "unique_id",
        cluster_id=min_id_agg,
        cluster_size=(F.sum, F.lit(1)),
    )
    return (
        records.select("unique_id")
        .distinct()
        .join(clusters_df, "unique_id", "left")
        .select(
            "unique_id",
            F.coalesce("cluster_id", "unique_id").alias("cluster_id"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        )
    )
