"""End-to-end tests of the pipeline stages. The corpus, including its toxic text, is synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from feedclean.llm.corpus import saved
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words


def _write_corpus(spark, output_dir, rows, toxic_ids, benchmark_text):
    documents(spark, rows).coalesce(2).write.parquet(
        str(output_dir / "documents.parquet")
    )
    doc_ids = [row[0] for row in rows]
    labels = {
        "doc_id": doc_ids,
        "toxic": [int(doc_id in toxic_ids) for doc_id in doc_ids],
    }
    schema = pa.schema(dict.fromkeys(labels, pa.int64()))
    pq.write_table(pa.table(labels, schema), output_dir / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        output_dir / "benchmark.parquet",
    )
    return str(output_dir)


def test_each_stage_removes_only_the_expected_documents(spark, tmp_path):
    rng = random.Random(5)
    texts = [" ".join(generate_words(rng, 60)) for _ in range(200)]
    benchmark_text = " ".join(generate_words(rng, 12))
    for i in range(30):
        texts[i] += " numbskull"
    texts[40:43] = [texts[39], texts[39] + " more", texts[0].removesuffix(" numbskull")]
    texts[50] += f" {benchmark_text}"
    rows = [
        (n, text, ["a", "b", None][n % 3])
        for n, text in enumerate([*texts, *EDGE_CASE_TEXTS])
    ]
    corpus_dir = _write_corpus(
        spark, tmp_path, [*rows, rows[60]], range(30), benchmark_text
    )

    docs, id_counts = spark.read.parquet(f"{corpus_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == documents(spark, []).dtypes
        docs = saved(stage(spark, docs, corpus_dir))
        id_counts[name] = Counter(row.doc_id for row in docs.collect())

    assert id_counts["toxicity"].keys() == set(range(30, len(rows)))
    assert id_counts["toxicity"] - id_counts["near_duplicates"] == {40: 1, 41: 1}
    assert id_counts["near_duplicates"] - id_counts["decontamination"] == {50: 1}
    words_before, words_after = (
        sum(
            len((rows[doc_id][1] or "").encode().split())
            for doc_id in id_counts[name].elements()
        )
        for name in ("decontamination", "mixing")
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.01)
    assert id_counts["token_output"] == id_counts["mixing"]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, _write_corpus(spark, tmp_path, [], (), "")).collect()
        == []
    )
