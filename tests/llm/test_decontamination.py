"""Tests for decontamination against a brute-force n-gram search. Benchmark items are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from feedclean.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from feedclean.llm.queries import benchmark_overlap, get_reference_sql
from tests.comparing import (
    assert_same_frames,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql_statement,
    documents,
    generate_words,
)


def _make_benchmark_df(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def _words(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def _brute_force_contamination(doc_id, text, items):
    words = _words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in ((item_id, _words(text)) for item_id, text in items):
        for ngram in {item[i : i + 10] for i in range(max(len(item) - 9, bool(item)))}:
            for i in range(len(words)):
                if words[i : i + len(ngram)] == ngram:
                    matched_positions.update(range(i, i + len(ngram)))
                    matched_item_ids.add(item_id)
    return (
        doc_id,
        len(words),
        sorted(matched_positions),
        sorted(matched_item_ids - {None}),
    )


@pytest.mark.parametrize("limit", [2**20, 0])
def test_flags_exactly_the_words_in_matching_ngrams(spark, setting, limit):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(10)
    passage = generate_words(rng, 25)
    items = [
        (10, " ".join(passage)),
        (9, ", ".join(passage[5:15]).upper()),
        (2, "É x_y"),
        (3, "?"),
    ]
    items += [(None, "nameless item"), (4, None), items[0]]
    texts = [
        *EDGE_CASE_TEXTS,
        "é x y",
        "(É X-Y) É x",
        "a nameless item",
        "w " * 20_000 + items[0][1],
    ]
    for _ in range(60):
        start = rng.randrange(20)
        excerpt = passage[start : start + rng.choice([9, 10, 11, 25])]
        texts.append(
            "\n".join(
                generate_words(rng, rng.randrange(3)) + excerpt * rng.choice([1, 2])
            )
        )
    rows = [*enumerate(texts), (8, "nameless item")]
    docs = documents(spark, [*rows, rows[9], (None, texts[9])])
    actual = find_contamination(
        docs, _make_benchmark_df(spark, items), max_broadcast_bytes=limit
    )
    expected = [_brute_force_contamination(*row, items) for row in rows]
    assert_same_rows(collect_rows(actual.drop("text_hash")), expected)
    assert ("SortMergeJoin" in get_physical_plan(actual)) == (limit == 0)


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *columns: F.hash(*columns) % 2)
    docs = documents(spark, [(1, "a b c d e f"), (2, "f e d c")])
    actual = find_contamination(
        docs, _make_benchmark_df(spark, [(7, "c d"), (8, "x y"), (9, "y z")])
    )
    actual = actual.select("doc_id", "hit_words", "item_ids")
    assert_same_rows(collect_rows(actual), [(1, [2, 3], [7]), (2, [], [])])


def test_removes_contaminated_spans_or_documents(spark):
    clean_rows = [(2, "Nothing, here. "), (3, None), (None, "")]
    docs = documents(
        spark, [(1, "- Quiz: WHO won? Me.\nWho won"), (4, "who won"), *clean_rows]
    )
    findings = find_contamination(docs, _make_benchmark_df(spark, [(1, "Who won?")]))
    expected = documents(spark, [(1, "- Quiz: Me.\n"), (4, ""), *clean_rows])
    assert_same_frames(remove_contaminated_spans(docs, findings), expected)
    assert_same_frames(drop_contaminated(docs, findings), documents(spark, clean_rows))


def test_empty_benchmark_produces_no_matches(spark):
    actual = find_contamination(
        documents(spark, [(1, "a b")]), _make_benchmark_df(spark, [])
    )
    assert collect_rows(actual.drop("text_hash")) == [(1, 2, [], [])]


def test_benchmark_overlap_matches_sql_in_one_scan_without_python_udfs(spark, data_dir):
    actual = benchmark_overlap(spark, data_dir)
    plan = get_physical_plan(actual)
    assert plan.count("regexp_extract_all(") == plan.count(") Exchange") == 1
    assert not re.search("Python|Arrow|Pandas", plan)
    assert_matches_sql_statement(
        actual, get_reference_sql("benchmark_overlap"), data_dir
    )
