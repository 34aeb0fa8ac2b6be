"""Tests that fingerprint collision rates match the generalised Jaccard similarity."""

import pytest
from pyspark.sql import functions as F

from feedclean.llm.fingerprints import (
    fingerprint_to_hex,
    fingerprint_terms,
    fingerprint_texts,
    likeness,
)
from tests.comparing import get_physical_plan, collect_rows
from tests.llm.corpora import documents

# Each case is a pair of weight vectors over the same terms.
_CASES = [
    ([1, 1, 1, 0], [0, 1, 1, 1]),
    ([1, 1, 1], [2, 1, 5]),
    ([40, 3, 1, 0], [10, 3, 2, 1]),
    ([0.001, 0.003], [0.002, 0.001]),
    ([0.5, 1, 2.5], [1, 0.25, 2.5]),
    ([7, 0], [0, 7]),
    ([7, 1], [7, 1]),
]


def test_collision_rate_matches_generalised_jaccard_similarity(spark):
    rows = [
        (case_id, side, term_id, float(weight))
        for case_id, pair in enumerate(_CASES)
        for side, weights in enumerate(pair)
        for term_id, weight in enumerate([*weights, "nan", "inf", -side])
    ]
    terms = (
        spark.createDataFrame(rows, "x int, side int, number int, weight double")
        .withColumn("trial", F.explode(F.sequence(F.lit(1), F.lit(2500))))
        .withColumn("term", F.concat_ws("/", "trial", "number"))
    )
    fingerprints = fingerprint_terms(terms, ["x", "trial", "side"], size=8)
    collision_rates = (
        fingerprints.groupBy("x", "trial")
        .agg(likeness(F.min("fingerprint"), F.max("fingerprint")).alias("likeness"))
        .groupBy("x")
        .avg("likeness")
    )
    expected = {
        n: sum(map(min, *pair)) / sum(map(max, *pair)) for n, pair in enumerate(_CASES)
    }
    assert dict(collect_rows(collision_rates)) == pytest.approx(expected, abs=0.012)


def test_text_fingerprints_are_weighted_by_term_frequency(spark):
    long_text = "filler " * 50_000
    rows = [
        (1, "a b a c a b"),
        (1, "a b a c a b"),
        (2, "B\tA c\na a b"),
        (3, None),
        (4, " \n"),
    ]
    rows += [(None, ""), (5, long_text), (6, long_text + "end " * 50_000), (7, "a b c")]
    fingerprints = fingerprint_texts(documents(spark, rows))
    actual = dict(
        collect_rows(fingerprints.select("doc_id", fingerprint_to_hex("fingerprint")))
    )
    terms = spark.sql(
        "VALUES (1, 'a', 3), (1, 'b', 2), (1, 'b', 1), (1, 'c', 1), (1, 'd', null)"
    )
    expected = fingerprint_terms(terms.toDF("doc_id", "term", "weight"))
    assert (
        actual[1]
        == actual[2]
        == expected.select(fingerprint_to_hex("fingerprint")).first()[0]
        != actual[7]
    )
    assert actual[3] == actual[4] == actual[None]
    assert actual[5] != actual[6]
    assert set(map(len, actual.values())) == {8 * 32}
    assert get_physical_plan(fingerprints).count(") Exchange") == 1
    assert "Python" not in get_physical_plan(fingerprints)


def test_empty_input_produces_no_fingerprints(spark):
    assert fingerprint_texts(documents(spark, []), size=2).collect() == []
