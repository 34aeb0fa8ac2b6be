"""Exact Jaccard similarity join of documents on word shingles, using size-banded tiles.

Sets of similar size are packed into bounded blocks, and a *tile* compares one block with another.
Bit counts of hashed bitmaps give an upper bound on each overlap, and only the pairs that could
still reach the threshold have their sorted arrays intersected. A pair that reaches it is a *link*.

Self-joining a whole size band would be quadratic in the corpus size, so prefix filtering is used:
only blocks that share a *prefix* shingle form a tile. A set's prefix holds enough of its rarest
shingles that two similar sets must share one (Chaudhuri, Ganti and Kaushik, "A primitive operator
for similarity joins in data cleaning", 2006). Most documents share none and enter no tile, and
boilerplate is too common to be in a prefix. Each pair is in at most one tile; no link is missed.

Counting the links among n near duplicates takes n * n comparisons, though in bounded tiles. When
only the groups are needed, a large cluster is first compared against one of its own blocks in
linear time, and the sets connected by that pass are not compared again.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedclean.llm.arrays import lengths_to_offsets
from feedclean.llm.chunks import (
    Chunks,
    lookup_document_frequencies,
    read_unique_documents,
)
from feedclean.llm.corpus import keeping_only_result, saved
from feedclean.llm.tiles import shingle_sets, iter_tiles
from feedclean.operators.components import connected_components
from feedclean.operators.joins import join_lookup

# Approximate maximum number of sets per block, regardless of set size.
_SETS_PER_BLOCK = 512

# Buckets with at least this many blocks use two passes; below it, comparing all pairs is cheaper.
_LARGE_GROUP_BLOCKS = 8

_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the Jaccard similarity join.

    Two texts are linked if the similarity of their ``words``-word shingle sets is at least
    ``threshold``. Words are split on ASCII whitespace, with A to Z lower-cased. A text with fewer
    words is one shingle, and a text without words has no links. Shingles are compared by 64-bit
    hashes. ``block_shingles`` and ``chunk_bytes`` control task size and never affect the result.
    """

    words: int = 5
    threshold: float = 0.75
    block_shingles: int = 2**18
    chunk_bytes: int | None = None

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must lie in (0, 1]"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


def _build_shingle_sets(chunks: Chunks, similarity: SimilarityConfig) -> DataFrame:
    """Return ``n_shingles`` per distinct text, plus ``shingles`` and ``prefix`` for candidates.

    ``prefix`` holds only the prefix shingles that also occur in another document.
    """
    width = similarity.words
    ratio = similarity.ratio
    chunk_count = chunks.count

    def concat_sets(sets) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.uint64), *sets])

    def shingle_chunk(chunk: pa.Table, shared: pa.Table) -> pa.Table:
        docs = read_unique_documents(chunk)
        sets = list(shingle_sets(docs["text"], width))
        sizes = np.array(list(map(len, sets)), np.int64)
        counts = np.split(
            lookup_document_frequencies(concat_sets(sets), shared, chunk_count),
            lengths_to_offsets(sizes)[1:-1],
        )
        shingles = [None] * len(sets)
        prefixes = [None] * len(sets)
        for i, (hashes, doc_freqs) in enumerate(zip(sets, counts, strict=False)):
            prefix_length = min(
                len(hashes) - ceil(ratio * len(hashes)) + 1, len(hashes)
            )
            if (unique_count := np.count_nonzero(doc_freqs == 1)) < prefix_length:
                rarest = np.argsort(doc_freqs, kind="stable")[
                    unique_count:prefix_length
                ]
                shingles[i] = hashes.tobytes()
                prefixes[i] = hashes[rarest].view(np.int64)
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "n_shingles": sizes,
                "shingles": pa.array(shingles, pa.binary()),
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            }
        )

    shared = chunks.shared_keys(lambda texts: concat_sets(shingle_sets(texts, width)))
    schema = "doc_id bigint, n_shingles bigint, shingles binary, prefix array<bigint>"
    return saved(chunks.receive(shared, shingle_chunk, schema))


def _find_min_neighbours(postings: DataFrame) -> DataFrame:
    """Map each ``holder`` of a shared ``shingle`` to ``least``, the minimum id on its shingles."""
    id_ranges = (
        postings.groupBy("shingle")
        .agg(F.min("holder").alias("least"), F.max("holder").alias("greatest"))
        .where("least < greatest")
    )
    matched = join_lookup(postings, saved(id_ranges.drop("greatest")), "shingle")
    return saved(matched.groupBy("holder").agg(F.min("least").alias("least")))


def _assign_buckets(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each candidate set a bucket (``shelf``), keyed by cluster (``family``) and size band.

    A set joins the cluster of the smallest id with which it shares a prefix shingle, and clusters
    then merge in the same way. This co-locates near duplicates and separates unrelated sets, which
    limits the tile count: each fragment of a large cluster would need a tile with all its blocks.
    """
    sets = sets.where(F.isnotnull("prefix"))
    shingle = F.explode("prefix").alias("shingle")
    initial_clusters = _find_min_neighbours(
        sets.select(F.col("doc_id").alias("holder"), shingle)
    )
    members = sets.join(initial_clusters.toDF("doc_id", "holder"), "doc_id")
    cluster_merges = _find_min_neighbours(
        saved(members.select("holder", shingle).distinct())
    )
    bucket = F.struct(
        F.coalesce("least", "holder").alias("family"),
        F.lit(False).alias("is_connected"),
        # Bands are slightly wider than the threshold's size ratio, so links never skip a band.
        F.floor(F.log(1.001 / similarity.ratio, "n_shingles")).alias("band"),
    )
    merged = join_lookup(
        members.drop("shingles", "prefix"), cluster_merges, "holder", "left"
    )
    return saved(merged.select("doc_id", "n_shingles", bucket.alias("shelf")))


def _assign_blocks(buckets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each set a ``block`` by hash-partitioning its bucket into bounded-size ``parts``."""
    block_fraction = F.col("n_shingles") / similarity.block_shingles
    load = F.least(F.greatest(block_fraction, F.lit(1 / _SETS_PER_BLOCK)), F.lit(1.0))
    oversized = (
        buckets.groupBy("shelf")
        .agg(F.ceil(F.sum(load)).alias("parts"))
        .where("parts > 1")
    )
    block = F.struct("shelf", F.pmod(F.xxhash64("doc_id"), "parts").alias("part"))
    with_parts = join_lookup(buckets, saved(oversized), "shelf", "left").fillna(
        {"parts": 1}
    )
    return saved(with_parts.select("doc_id", block.alias("block"), "parts"))


def _find_candidate_tiles(sets: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the ``left`` and ``right`` blocks of each tile that may contain a required link.

    A connected bucket is matched as a single range of blocks, so its own blocks are never paired.
    """
    is_connected = F.col("block.shelf.is_connected")
    part = F.col("block.part")
    block_range = F.struct(
        "block.shelf",
        F.when(is_connected, 0).otherwise(part).alias("first"),
        F.when(is_connected, F.col("parts") - 1).otherwise(part).alias("last"),
    )
    block_ranges = blocks.select("doc_id", block_range.alias("run"))
    prefix_index = (
        block_ranges.join(sets, "doc_id").select(F.explode("prefix"), "run").distinct()
    )
    both_connected = F.col("a.shelf.is_connected") & F.col("b.shelf.is_connected")
    cross_tiles = (
        prefix_index.toDF("shingle", "a")
        .join(prefix_index.toDF("shingle", "b"), "shingle")
        .where("a < b and abs(a.shelf.band - b.shelf.band) <= 1")
        .where(~both_connected | (F.col("a.shelf.family") != F.col("b.shelf.family")))
        .select("a", "b")
        .distinct()
        .withColumn("a_part", F.explode(F.sequence("a.first", "a.last")))
        .withColumn("b_part", F.explode(F.sequence("b.first", "b.last")))
        .select(
            *(
                F.struct(f"{side}.shelf", F.col(f"{side}_part").alias("part"))
                for side in "ab"
            )
        )
    )
    self_join_blocks = blocks.where(~is_connected).select("block").distinct()
    return cross_tiles.union(self_join_blocks.select("block", "block")).toDF(
        "left", "right"
    )


def _filled(tiles: DataFrame, blocks: DataFrame, sets: DataFrame) -> DataFrame:
    """Replicate each set to every tile containing its block, sorted as ``iter_tiles`` expects."""
    return (
        tiles.withColumn("block", F.explode(F.array_distinct(F.array("left", "right"))))
        .join(blocks.drop("parts"), "block")
        .join(sets.select("doc_id", "shingles").dropna(), "doc_id")
        .repartition("left", "right")
        .sortWithinPartitions("left", "right", "block")
    )


def _build_tile_rows(sets: DataFrame, blocks: DataFrame) -> DataFrame:
    return _filled(
        _find_candidate_tiles(sets.where(F.isnotnull("prefix")), blocks), blocks, sets
    )


@keeping_only_result
def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return all similar pairs as ``left_id`` < ``right_id``, with ``jaccard`` and ``is_copy``.

    Each distinct text is represented by its smallest id, and its exact duplicates are paired only
    with that id. Nulls and duplicate ids are handled as in ``similarity_groups``.
    """
    ratio = similarity.ratio

    def emit_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in iter_tiles(batches):
            for row, neighbours, jaccard in tile.links(ratio):
                pair_ids = tile.doc_ids[row], tile.doc_ids[neighbours]
                columns = [np.minimum(*pair_ids), np.maximum(*pair_ids), jaccard]
                yield pa.record_batch(columns, ["left_id", "right_id", "jaccard"])

    chunks = Chunks.of(docs, similarity.chunk_bytes)
    sets = _build_shingle_sets(chunks, similarity)
    schema = "left_id bigint, right_id bigint, jaccard double"
    blocks = _assign_blocks(_assign_buckets(sets, similarity), similarity)
    links = _build_tile_rows(sets, blocks).mapInArrow(emit_links, schema)
    non_empty_ids = sets.where("n_shingles > 0").select(
        F.col("doc_id").alias("original_id")
    )
    exact_duplicates = join_lookup(chunks.copies, non_empty_ids, "original_id")
    return links.withColumn("is_copy", F.lit(False)).union(
        exact_duplicates.select("original_id", "doc_id", F.lit(1.0), F.lit(True))
    )


def _find_tile_components(
    tile_rows: DataFrame, ratio: Fraction, count_links: bool
) -> DataFrame:
    """Return each linked set's ``n_links`` and its component's smallest id within each tile.

    A tile of near duplicates therefore produces one row per set, however many links it contains.
    """

    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for tile in iter_tiles(batches):
            roots = tile.doc_ids.copy()
            degrees = np.zeros(len(tile.doc_ids), np.int64)
            for row, neighbours, _ in tile.links(ratio, None if count_links else roots):
                degrees[row] += len(neighbours)
                degrees[neighbours] += 1
                if (roots[neighbours] != roots[row]).any():
                    merged_roots = np.append(roots[neighbours], roots[row])
                    roots[np.isin(roots, merged_roots, kind="sort")] = (
                        merged_roots.min()
                    )
            for doc_id, root, degree in np.stack(
                [tile.doc_ids, roots, degrees], 1
            ).tolist():
                if degree:
                    rows.append({"doc_id": doc_id, "root_id": root, "n_links": degree})
            if len(rows) >= _ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows)
                rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    return saved(
        tile_rows.mapInArrow(
            label_components, "doc_id bigint, root_id bigint, n_links bigint"
        )
    )


def _merge_tile_components(tile_components: DataFrame) -> DataFrame:
    """Return the global ``component_id`` and total ``n_links`` of each linked set.

    Only the roots that different tiles assigned to the same set still need to be connected.
    """
    linked = tile_components.groupBy("doc_id").agg(
        F.min("root_id").alias("node"),
        F.collect_set("root_id").alias("roots"),
        F.sum("n_links").alias("n_links"),
    )
    root_edges = linked.select(F.col("node").alias("a"), F.explode("roots").alias("b"))
    members = saved(connected_components(root_edges.where("a < b").distinct()))
    min_ids = saved(members.groupBy("component").agg(F.min("node").alias("least_id")))
    labels = saved(
        join_lookup(members, min_ids, "component").select("node", "least_id")
    )
    return join_lookup(linked.drop("roots"), labels, "node", "left").select(
        "doc_id", F.coalesce("least_id", "node").alias("component_id"), "n_links"
    )


def _cluster_sets(
    sets: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Find the connected components of all sets. ``n_links`` is valid only with ``count_links``."""
    buckets = _assign_buckets(sets, similarity)
    ratio = similarity.ratio
    blocks = _assign_blocks(buckets, similarity)
    if (
        count_links
        or (
            large_buckets := blocks.where(F.col("parts") >= _LARGE_GROUP_BLOCKS)
        ).isEmpty()
    ):
        return _merge_tile_components(
            _find_tile_components(_build_tile_rows(sets, blocks), ratio, count_links)
        )

    anchor_block = F.col("block").withField("part", F.lit(0).cast("bigint"))
    anchor_tiles = large_buckets.select(
        anchor_block.alias("left"), F.col("block").alias("right")
    ).distinct()
    first_pass = _find_tile_components(
        _filled(anchor_tiles, large_buckets, sets), ratio, count_links
    )
    # Move each large bucket's largest component to its own cluster, which needs no internal tiles.
    labelled = saved(buckets.join(_merge_tile_components(first_pass), "doc_id", "left"))
    largest_components = saved(
        labelled.groupBy("shelf", "component_id")
        .count()
        .dropna()
        .groupBy("shelf")
        .agg(
            F.max(F.struct("count", "component_id"))["component_id"].alias(
                "greatest_id"
            )
        )
    )
    connected_bucket = F.col("shelf").withField("family", F.col("greatest_id"))
    connected_bucket = connected_bucket.withField("is_connected", F.lit(True))
    bucket = F.when(
        F.col("component_id") == F.col("greatest_id"), connected_bucket
    ).otherwise(F.col("shelf"))
    buckets = saved(
        join_lookup(labelled, largest_components, "shelf", "left").withColumn(
            "shelf", bucket
        )
    )
    second_pass = _find_tile_components(
        _build_tile_rows(sets, _assign_blocks(buckets, similarity)), ratio, count_links
    )
    return _merge_tile_components(first_pass.unionByName(second_pass))


@keeping_only_result
def similarity_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    count_links: bool = True,
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id`` and ``n_links``.

    ``component_id`` is the smallest id in the document's connected component, including its own.
    ``n_links`` counts the other distinct texts linked to its text, and is null without
    ``count_links``. ``original_id`` is the smallest id with identical text.

    Null text is treated as empty, rows with a null id are dropped, duplicate ids are deduplicated
    by keeping the maximum text, and other columns are ignored.
    """
    chunks = Chunks.of(docs, similarity.chunk_bytes)
    sets = _build_shingle_sets(chunks, similarity)
    originals = saved(
        sets.select("doc_id", "n_shingles")
        .join(_cluster_sets(sets, similarity, count_links), "doc_id", "left")
        .withColumnRenamed("doc_id", "original_id")
    )
    all_docs = originals.withColumn("doc_id", F.col("original_id")).unionByName(
        join_lookup(chunks.copies, originals, "original_id")
    )
    component_id = F.when(
        F.col("n_shingles") > 0, F.coalesce("component_id", "original_id")
    )
    return all_docs.select(
        "doc_id",
        "n_shingles",
        F.coalesce(component_id, "doc_id").alias("component_id"),
        F.when(F.lit(count_links), F.zeroifnull("n_links")).alias("n_links"),
        "original_id",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose id is null or the smallest in its group."""
    groups = similarity_groups(docs, similarity, count_links=False)
    duplicates = groups.where("doc_id > component_id").select("doc_id")
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")
