"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from feedclean.llm import jaccard, tiles
from feedclean.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    similar_pairs,
    similarity_groups,
)
from feedclean.llm.queries import jaccard_groups, get_reference_sql
from tests.comparing import assert_same_frames, assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql_statement,
    documents,
    deduplicate_by_id,
    generate_words,
)


class BruteForceJaccard:
    def __init__(self, rows, shingle_size, threshold):
        self.texts = deduplicate_by_id(rows)
        self.originals = {}
        self.sets = {}
        for doc_id, text in self.texts.items():
            if self.originals.setdefault(text, doc_id) == doc_id:
                words = text.encode().lower().split()
                starts = range(max(len(words) - shingle_size + 1, bool(words)))
                self.sets[doc_id] = {tuple(words[i : i + shingle_size]) for i in starts}
        self.links = {
            (a, b): float(score)
            for (a, left), (b, right) in combinations(self.sets.items(), 2)
            if (overlap := len(left & right))
            and (score := Fraction(overlap, len(left) + len(right) - overlap))
            >= threshold
        }

    def groups(self):
        components = {doc_id: {doc_id} for doc_id in self.sets}
        for a, b in self.links:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
        for doc_id, text in self.texts.items():
            original = self.originals[text]
            size = len(self.sets[original])
            degree = sum(original in edge for edge in self.links)
            yield doc_id, size, (
                min(components[original]) if size else doc_id
            ), degree, original


@pytest.fixture(scope="module")
def relatives():
    """Near-duplicate chains and clusters around the threshold, exact duplicates and edge cases."""
    rng = random.Random(2)
    chain, cluster_base, long_doc, boilerplate = (
        generate_words(rng, n) for n in (260, 80, 30_000, 40)
    )
    word_lists = [chain[start : start + 46] for start in range(0, 200, 6)]
    word_lists += [
        chain[::-1][:n] for n in (7, 8, 16, 20, 25, 33, 34, 44, 58, 76, 100, 133)
    ]
    word_lists += [
        long_doc,
        long_doc[5000:],
        long_doc[9000:-9000],
        *(boilerplate + generate_words(rng, n) for n in range(30)),
    ]
    for _ in range(70):
        word_lists.append(list(cluster_base))
        for position in rng.sample(range(80), rng.choice([1, 1, 2, 3])):
            word_lists[-1][position] = generate_words(rng, 1)[0]
    texts = [
        *map(" ".join, word_lists),
        *[" ".join(cluster_base)] * 70,
        "\n".join(cluster_base).upper(),
    ]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        "a b",
        "A  b",
        "b a",
        "É",
        "é",
        "y" * 90 + "1",
        "y" * 90 + "2",
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    return [*rows, rows[3], (rows[20][0], "zz top"), (None, texts[0])]


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(block_shingles=600, chunk_bytes=90_000),
        SimilarityConfig(words=2, threshold=0.5),
    ],
)
def test_groups_and_link_counts_match_brute_force(
    spark, setting, relatives, similarity
):
    setting(
        "spark.sql.autoBroadcastJoinThreshold", "-1" if similarity.words == 5 else "1m"
    )
    expected = BruteForceJaccard(relatives, similarity.words, similarity.threshold)
    actual = similarity_groups(documents(spark, relatives), similarity)
    assert_same_rows(collect_rows(actual), expected.groups())


def test_grouping_skips_tiles_within_a_connected_component(
    spark, relatives, monkeypatch
):
    tile_counts, original_filled = [], jaccard._filled

    def spy_filled(planned_tiles, *args):
        tile_counts.append(planned_tiles.count())
        return original_filled(planned_tiles, *args)

    monkeypatch.setattr(jaccard, "_filled", spy_filled)
    boilerplate = " ".join(generate_words(random.Random(3), 100))
    rows = relatives + [(1000 + i, f"{boilerplate} {i}") for i in range(300)]
    similarity = SimilarityConfig(block_shingles=300)
    expected = BruteForceJaccard(rows, 5, 0.75).groups()
    actual = similarity_groups(documents(spark, rows), similarity, count_links=False)
    assert_same_rows(
        [row[:3] for row in collect_rows(actual)], [row[:3] for row in expected]
    )
    # The 300 boilerplate documents alone fill about 100 blocks, or 5,000 tiles without pruning.
    assert sum(tile_counts) < 1500


def test_finds_all_similar_pairs_and_lists_exact_duplicates_once(spark, relatives):
    expected = BruteForceJaccard(relatives, 5, 0.75)
    assert 0.75 in expected.links.values()
    exact_duplicates = [
        (original, doc_id, 1.0, True)
        for doc_id, size, _, _, original in expected.groups()
        if size and original != doc_id
    ]
    actual = similar_pairs(
        documents(spark, relatives), SimilarityConfig(block_shingles=2000)
    )
    near_duplicates = [(*pair, score, False) for pair, score in expected.links.items()]
    assert_same_rows(collect_rows(actual), near_duplicates + exact_duplicates)


def test_drop_near_duplicates_keeps_one_unmodified_document_per_group(spark):
    docs = documents(
        spark, [(3, "a b"), (2, "A B"), (4, "c"), (5, None), (6, ""), (None, "c")]
    )
    assert_same_frames(
        drop_near_duplicates(docs), docs.where("doc_id is distinct from 3")
    )


def test_bitmap_filter_skips_intersection_for_dissimilar_sets(monkeypatch):
    rng = np.random.default_rng(0)
    shingle_sets = [
        np.sort(rng.integers(2**64, size=200, dtype=np.uint64)) for _ in range(50)
    ]
    monkeypatch.delattr(tiles, "_overlaps")
    assert list(tiles.Tile(np.arange(50), shingle_sets).links(Fraction(3, 4))) == []


def test_block_paired_with_empty_block_is_not_self_joined():
    identical_sets = [np.arange(9, dtype=np.uint64)] * 2
    assert (
        list(tiles.Tile(np.arange(2), identical_sets, split=2).links(Fraction(3, 4)))
        == []
    )


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)


def test_jaccard_groups_match_sql_on_full_dataset(spark, data_dir):
    assert_matches_sql_statement(
        jaccard_groups(spark, data_dir), get_reference_sql("jaccard_groups"), data_dir
    )
