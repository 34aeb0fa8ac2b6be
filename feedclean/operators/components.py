"""Compute connected components by iterative graph contraction.

Each iteration labels every node with the minimum-hash node among itself and its neighbours, then
merges nodes that share a label. This shrinks a component by a constant factor on average, so a
chain of length n takes about log n iterations (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedclean.operators.joins import SkewedKey, fits_broadcast, join_lookup
from feedclean.workspace import materialize

_EDGE_COLUMNS = ("a", "b")


def _assign_component_labels(edges: DataFrame, seed: int) -> DataFrame:
    hashes = {endpoint: F.xxhash64(F.lit(seed), endpoint) for endpoint in _EDGE_COLUMNS}
    candidates = edges.select(
        F.explode(F.array(*_EDGE_COLUMNS)).alias("node"),
        F.when(hashes["a"] < hashes["b"], F.col("a"))
        .otherwise(F.col("b"))
        .alias("component"),
        F.least(*hashes.values()).alias("rank"),
    )
    return candidates.groupBy("node").agg(
        F.min_by("component", "rank").alias("component")
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = edges
    for endpoint in _EDGE_COLUMNS:
        labelled = SkewedKey(edges, endpoint).join(
            labelled, labels.toDF(endpoint, f"new_{endpoint}")
        )
    return (
        labelled.where(F.col("new_a") != F.col("new_b"))
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row of ``node`` and ``component`` per node in edge columns ``a`` and ``b``.

    Each component is identified by one of its nodes.
    """
    edges = materialize(edges)
    label_maps = [_assign_component_labels(edges, 0)]
    while not (edges := materialize(_contract_edges(edges, label_maps[-1]))).isEmpty():
        label_maps.append(_assign_component_labels(edges, len(label_maps)))

    members = label_maps[0]
    for labels in label_maps[1:]:
        merged = join_lookup(
            members, labels.toDF("component", "merged_into"), "component", "left"
        )
        members = merged.select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
        if labels is label_maps[-1] or not fits_broadcast(labels):
            members = materialize(members)
    return members
