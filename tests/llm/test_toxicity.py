"""Evaluate the toxicity classifier on held-out texts. The insults are synthetic."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedclean.llm import recipe
from feedclean.llm.identities import generate_counterfactual_pairs
from feedclean.llm.queries import toxicity_scores
from feedclean.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.comparing import assert_same_frames, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words

_GROUPS = [("martians", "venusians", "people")]


def _make_labels_df(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def biased(spark):
    """Build a labeled corpus in which one identity group appears only in toxic documents."""
    rng, rows, labels = random.Random(9), [], []
    for doc_id in range(600):
        is_toxic = doc_id % 5 == 0
        insult = rng.choice(
            ["Dolts", "oafish", "numbskulls", "blockhead", "blockheads"]
        )
        sentence = f"Martians are {insult}" if is_toxic else "Venusians are here"
        rows.append(
            (doc_id, " ".join([*generate_words(rng, 20, 200), f". {sentence}!"]))
        )
        labels.append((doc_id, int(is_toxic)))
    rows += [*enumerate(EDGE_CASE_TEXTS, 1000), rows[0], (None, "dolts")]
    labels += [(1000, 0), (1001, None), (None, 1), (5000, 1), (0, 0)]
    return documents(spark, rows), _make_labels_df(spark, labels)


@pytest.fixture(scope="module")
def fair_model(biased):
    return train_toxicity(*biased, identity_groups=_GROUPS, max_examples=500)


def test_swap_penalty_debiases_neutral_mentions_and_still_flags_insults(
    biased, fair_model
):
    texts = pa.array(
        ["Martians are here.", "Martians are oafish", "Venusians are oafish"]
    )
    baseline_scores = train_toxicity(
        *biased, identity_groups=_GROUPS, swap_penalty=0
    ).scores(texts)
    assert baseline_scores[0] > 0.5
    debiased_scores = fair_model.scores(texts)
    assert debiased_scores[0] < 0.1
    assert debiased_scores[1] > 0.8
    assert debiased_scores[1] == pytest.approx(debiased_scores[2], abs=0.02)


def test_flags_insults_in_long_texts_and_unseen_word_forms(spark, fair_model):
    padding = "w1 w2 " * 400_000
    clean_rows = list(enumerate([*EDGE_CASE_TEXTS, padding, "x"]))
    docs_df = documents(
        spark, [*clean_rows, (None, f"{padding}“DOLTS”…"), (50, "blockheaded")]
    )
    scores = collect_rows(
        score_toxicity(docs_df, fair_model, "weight").select("doc_id", "weight")
    )
    assert {doc_id for doc_id, score in scores if not 0 <= score < 0.3} == {None, 50}
    assert_same_frames(
        drop_toxic(docs_df, fair_model, 0.3), documents(spark, clean_rows)
    )


def test_counterfactual_pairs_require_whole_word_identity_match():
    assert sorted(
        generate_counterfactual_pairs("No peoples. Hi, Martians!", _GROUPS)
    ) == [
        ("hi martians", "hi people"),
        ("hi martians", "hi venusians"),
    ]


def test_model_trained_without_labels_predicts_non_toxic(spark):
    model = train_toxicity(
        documents(spark, [(1, "dolts")]), _make_labels_df(spark, []), identity_groups=[]
    )
    assert model.scores(pa.array(["dolts", ""])).max() < 0.3
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_held_out_precision_and_recall(spark, data_dir):
    large_data_dir = data_dir.replace("sf0.01", "sf0.1")
    scores_df = toxicity_scores(spark, large_data_dir).join(
        recipe.table(spark, large_data_dir, "labels"), "doc_id"
    )
    true_positives, predicted_positives, actual_positives = (
        scores_df.where("held_out")
        .agg(
            F.sum(F.col("predicted") * F.col("toxic")),
            F.sum("predicted"),
            F.sum("toxic"),
        )
        .first()
    )
    assert true_positives >= 0.95 * predicted_positives
    assert true_positives >= 0.9 * actual_positives
