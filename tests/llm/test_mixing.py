"""Tests that data mixing meets its targets without bias, regardless of block partitioning."""

import random
from collections import Counter

import numpy as np
import pytest

from feedclean.llm import recipe
from feedclean.llm.mixing import (
    LANDING_SIZE,
    apply_mix,
    run_flight_phase,
    run_landing_phase,
    plan_mix,
)
from feedclean.llm.queries import balanced_mix
from tests.comparing import assert_same_frames, collect_rows
from tests.llm.corpora import documents


def _sum_by_source(plan_rows, column):
    totals = Counter()
    for row in plan_rows:
        totals[row.source] += row[column]
    return totals


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(1)
    sizes = np.array([5000, 0, 0, 0, *rng.integers(1, 90, 56)])
    probabilities = rng.random(60)
    samples = np.array(
        [run_flight_phase(probabilities, sizes, rng) for _ in range(1000)]
    )
    assert samples @ sizes == pytest.approx(probabilities @ sizes)
    assert samples.sum(axis=1) == pytest.approx(probabilities.sum())
    assert ((samples > 0) & (samples < 1)).sum(axis=1).max() <= LANDING_SIZE
    assert samples.mean(axis=0) == pytest.approx(probabilities, abs=0.06)


def test_landing_phase_rounding_preserves_total_size():
    sizes = np.array([9, 1, 2, 7, 8])
    assert run_landing_phase(np.array([1, 0.5, 0.5, 0.5, 0.5]), sizes) @ sizes == 18


def test_skewed_source_meets_target_across_multiple_blocks(spark):
    rng = random.Random(1)
    texts = ("w " * int(rng.lognormvariate(3, 1)) for _ in range(1200))
    rows = [(n, text, "hot" if n % 4 else "b") for n, text in enumerate(texts)]
    docs = documents(spark, rows)
    weights = spark.sql("VALUES ('hot', 1), ('b', 1)").toDF("source", "weight")
    plan = plan_mix(docs, weights, 0.7, block_rows=100)
    plan_rows = plan.collect()
    total_words = sum(len(text.split()) for _, text, _ in rows)
    for source, sampled_words in _sum_by_source(plan_rows, "taken").items():
        assert sampled_words == pytest.approx(0.35 * total_words, abs=5)
        source_rows = [row for row in plan_rows if row.source == source]
        rate = source_rows[0].target / source_rows[0].source_size
        assert {row.copies for row in source_rows} == {int(rate), int(rate) + 1}
        assert sum(row.copies for row in source_rows) == pytest.approx(
            rate * len(source_rows), abs=3
        )
    assert_same_frames(
        plan_mix(docs.repartition(3), weights, 0.7, block_rows=100), plan
    )


def test_redistributes_budget_above_source_cap(spark):
    sizes = {"B": 10, "a": 100, "é": 50, None: 40}
    docs = documents(
        spark, [(n, "w " * sizes[source], source) for n, source in enumerate(sizes)]
    )
    targets = dict(collect_rows(recipe.build_mix_plan(docs).select("source", "target")))
    assert targets == pytest.approx({"B": 20, "a": 100, "é": 100, None: 80})


def test_edge_case_rows_are_planned_and_upsampled_unchanged(spark):
    rows = [
        (1, None, "a"),
        (2, "x\ty z", "a"),
        (2, "x y", "a"),
        (None, "w " * 50_000, None),
    ]
    docs = documents(
        spark, [*rows, (3, "", "blank"), (4, "x", "unlisted"), (5, "x", "negative")]
    )
    weights = spark.sql(
        "VALUES ('a', 1), ('a', null), (null, 1), ('blank', 1), ('negative', -1)"
    )
    plan = plan_mix(docs, weights.toDF("source", "weight"), 5.0)
    assert set(collect_rows(plan.select("doc_id", "size", "copies"))) == {
        *[(1, 0, 2), (2, 4, 2), (None, 50_000, 2)],
        *[(3, 0, 0), (4, 1, 0), (5, 1, 0)],
    }
    assert_same_frames(apply_mix(docs, plan), documents(spark, rows * 2))


def test_balanced_mix_meets_targets_on_full_dataset(spark, data_dir):
    plan_rows = balanced_mix(spark, data_dir).collect()
    texts = dict(
        collect_rows(
            recipe.table(spark, data_dir, "documents").select("doc_id", "text")
        )
    )
    sizes = {
        doc_id: len((text or "").encode().split()) for doc_id, text in texts.items()
    }
    assert {row.doc_id: row["size"] for row in plan_rows} == sizes
    targets = {row.source: row.target for row in plan_rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert dict(_sum_by_source(plan_rows, "taken")) == pytest.approx(targets, rel=0.01)
    assert max(row.copies for row in plan_rows) == 2
