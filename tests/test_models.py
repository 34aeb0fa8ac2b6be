"""Evaluate the models on held-out pins. Small inputs are synthetic."""

import random
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from feedclean.models import associations, categories, tags, themes, voting
from feedclean.operators.pins import latest_pins
from feedclean.plans.capture import InputDataset
from feedclean.plans.learning import queries as plans
from tests.comparing import assert_same_frames, assert_same_rows, collect_rows, run_sql
from tests.rows import SERVING_SCHEMA, make_df

HOLDOUT_PREFIXES = ("0", "1", "2")


@pytest.fixture(scope="module")
def pins(spark, data_dir):
    return latest_pins(InputDataset(spark, data_dir).records)


def _tags_by_pin(data_dir):
    by_pin = defaultdict(set)
    for unique_id, tag in run_sql(
        data_dir, "SELECT unique_id, tag FROM t", t="tag_uses"
    ):
        by_pin[unique_id].add(tag)
    return dict(by_pin)


def test_every_pin_is_assigned_a_category_from_training_set(spark, capture_dir):
    def assign_split(unique_id, category):
        return (
            "unlabelled"
            if not category
            else "test" if unique_id.endswith(HOLDOUT_PREFIXES) else "train"
        )

    labels = run_sql(
        capture_dir, "SELECT unique_id, category FROM t", t="pin_latest_state"
    )
    predictions = collect_rows(plans.category_prediction(spark, capture_dir))
    assert_same_rows(
        [row[:3] for row in predictions],
        [(x, assign_split(x, y), y) for x, y in labels],
    )
    assert {row[3] for row in predictions} <= {
        row[2] for row in predictions if row[1] == "train"
    }


def test_category_model_beats_majority_class_baseline(pins, new_table):
    metrics_table = new_table()
    predictions = categories.train_and_predict(
        pins, new_table(), metrics_table
    ).collect()
    train_counts = Counter(
        row.category for row in predictions if row.data_split == "train"
    )
    test_rows = [row for row in predictions if row.data_split == "test"]
    num_correct = sum(row.predicted_category == row.category for row in test_rows)
    assert num_correct >= 2 * sum(
        row.category == train_counts.most_common(1)[0][0] for row in test_rows
    )
    assert collect_rows(metrics_table.read()) == [
        (len(test_rows), pytest.approx(num_correct / len(test_rows)))
    ]


def test_saved_model_reproduces_predictions_without_label_leakage(pins, new_table):
    model_table = new_table()
    columns = ["unique_id", "predicted_category"]
    corrupted_label = F.when(F.col("unique_id").rlike(r"[012]\z"), "wrong").otherwise(
        F.col("category")
    )
    categories.train_and_predict(
        pins.withColumn("category", corrupted_label), model_table, new_table()
    )
    actual_df = categories.predict(
        categories.extract_features(pins.repartition(3)), model_table
    )
    expected_df = categories.train_and_predict(pins, new_table(), new_table())
    assert_same_frames(actual_df.select(*columns), expected_df.select(*columns))


def test_predictions_are_null_without_training_data(spark, new_table):
    pins_df = make_df(
        spark,
        SERVING_SCHEMA,
        [{"unique_id": "0", "category": "kites"}, {"unique_id": "9"}],
    )
    predictions_df = categories.train_and_predict(pins_df, new_table(), new_table())
    assert [row.predicted_category for row in predictions_df.collect()] == [None, None]


def test_untagged_and_held_out_pins_get_five_tags_from_training_set(spark, capture_dir):
    pin_tags = _tags_by_pin(capture_dir)
    train_tags = set().union(
        *(pin_tags[x] for x in pin_tags if not x.endswith(HOLDOUT_PREFIXES))
    )
    ids = [
        x
        for (x,) in run_sql(
            capture_dir, "SELECT unique_id FROM t", t="pin_latest_state"
        )
    ]
    expected = [
        (unique_id, "test" if unique_id in pin_tags else "untagged", rank)
        for unique_id in ids
        if unique_id not in pin_tags or unique_id.endswith(HOLDOUT_PREFIXES)
        for rank in range(1, min(len(train_tags), 5) + 1)
    ]
    suggestions = collect_rows(plans.tag_suggestions(spark, capture_dir))
    assert_same_rows([row[:3] for row in suggestions], expected)
    assert len({(row[0], row[3]) for row in suggestions}) == len(suggestions)
    assert {row[3] for row in suggestions} <= train_tags


def test_tag_suggestions_beat_popularity_baseline(pins, data_dir, new_table):
    pin_tags = _tags_by_pin(data_dir)
    metrics_table = new_table()
    tag_counts = Counter(
        tag for x in pin_tags if not x.endswith(HOLDOUT_PREFIXES) for tag in pin_tags[x]
    )
    top_tags = set(sorted(tag_counts, key=lambda tag: (-tag_counts[tag], tag))[:5])
    suggestions_df = tags.train_and_suggest(pins, new_table(), metrics_table)
    test_rows = suggestions_df.where("data_split = 'test'").collect()
    hits = sum(row.tag in pin_tags[row.unique_id] for row in test_rows)
    assert hits >= 1.5 * sum(
        len(pin_tags[x] & top_tags) for x in pin_tags if x.endswith(HOLDOUT_PREFIXES)
    )
    assert collect_rows(metrics_table.read()) == [
        (len(test_rows), pytest.approx(hits / len(test_rows)))
    ]


def test_candidate_pruning_preserves_all_qualifying_associations(pins):
    train_df = tags.describe(pins).where("data_split = 'train'")
    actual_df = associations.fit(train_df, 0).select("feature", "label")
    rows = train_df.collect()
    word_counts = Counter(word for row in rows for word in row.features)
    label_counts = Counter(tag for row in rows for tag in row.labels)
    pair_counts = Counter(
        pair for row in rows for pair in product(row.features, row.labels)
    )
    assert set(collect_rows(actual_df)) == {
        (word, tag)
        for (word, tag), count in pair_counts.items()
        if (count - count**0.5) / (word_counts[word] + 3)
        - label_counts[tag] / len(rows)
        >= 0.05
    }


@pytest.mark.parametrize("homes", [["kites", "ink", None], ["kites"] * 3])
def test_clustering_recovers_synthetic_themes_within_categories(spark, homes):
    rng = random.Random(2)

    def make_pin(index):
        words = [f"theme{index % 6}word{n}" for n in rng.sample(range(8), 5)]
        return {
            "unique_id": str(index),
            "category": homes[index % 3],
            "title": " ".join(words[:2]),
            "description": f"the {words[2]} and a {words[3]}",
            "tag_list": words[4],
        }

    noise_pins = [
        {"unique_id": "everyday", "title": "the and a"},
        {"unique_id": "wordless"},
    ]
    assignments = themes.find_themes(
        make_df(spark, SERVING_SCHEMA, [*map(make_pin, range(360)), *noise_pins])
    ).collect()
    assert {row.unique_id for row in assignments if row.theme_name is None} == {
        "wordless"
    }
    themed_rows = [row for row in assignments if row.unique_id.isdigit()]
    assert list(Counter(row.theme_name for row in themed_rows).values()) == [60] * 6
    for row in themed_rows:
        assert row.theme_pins == sum(
            other.theme_name == row.theme_name for other in assignments
        )
        assert (
            row.typical_words.count(f"theme{int(row.unique_id) % 6}")
            == themes.NUM_TYPICAL_WORDS
        )


def test_voting_returns_only_changed_theme_assignments(spark):
    rng = random.Random(5)
    vocabulary = sorted(["a", "a\0b", "a\0c", "é", "#é", *map(str, range(10))])
    ids = [None, None, "twice", "twice", *map(str, range(200))]
    rows = [(pin_id, rng.sample(vocabulary, rng.randrange(6))) for pin_id in ids]
    previous_votes = {
        word: (rng.randrange(1, 5), rng.randrange(3)) for word in vocabulary[1:]
    }
    current_votes = previous_votes | {"a": (5, 2)}

    def make_votes_df(term_votes):
        indexed_votes = [
            (vocabulary.index(word) + 1, *theme_vote)
            for word, theme_vote in term_votes.items()
        ]
        return spark.createDataFrame(indexed_votes, "term_no int, theme int, vote long")

    def assign_themes(term_votes):
        scores = defaultdict(Counter)
        for pin_id, terms in rows:
            for theme, vote in (
                term_votes[term] for term in terms if term in term_votes
            ):
                scores[pin_id][theme] += vote
        return {
            (pin_id, max((n, theme) for theme, n in x.items())[1])
            for pin_id, x in scores.items()
        }

    terms_df = spark.createDataFrame(rows, "unique_id string, terms array<string>")
    with voting.voters_of(terms_df) as voters:
        initial_assignments = collect_rows(
            voters.moves(make_votes_df(previous_votes)).select("unique_id", "theme")
        )
        changes_df = voters.moves(
            make_votes_df(current_votes), make_votes_df(previous_votes)
        )
        changes = collect_rows(changes_df.select("unique_id", "theme", "change"))
    before = assign_themes(previous_votes)
    after = assign_themes(current_votes)
    assert before != after
    assert_same_rows(initial_assignments, list(before))
    assert_same_rows(
        changes, [(*x, 1) for x in after - before] + [(*x, -1) for x in before - after]
    )


def test_themes_are_more_granular_than_categories_with_high_purity(spark, data_dir):
    assignments = plans.pin_topic_clusters(spark, data_dir).collect()
    category_counts_by_theme = defaultdict(Counter)
    for row in filter(lambda row: row.theme_name, assignments):
        category_counts_by_theme[row.theme_name][row.category] += 1
    num_assigned = sum(counts.total() for counts in category_counts_by_theme.values())
    assert num_assigned > 0.8 * len(assignments)
    assert len(category_counts_by_theme) > len(
        {counts.most_common(1)[0][0] for counts in category_counts_by_theme.values()}
    )
    assert (
        sum(max(counts.values()) for counts in category_counts_by_theme.values())
        > 0.7 * num_assigned
    )
