"""Test that token IDs read from a store match the tokenizer's output for each full text."""

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedclean.llm.encoding import Encoder
from feedclean.llm.perfect_hash import compute_buckets, find_pilots, compute_slots
from feedclean.llm.queries import token_checksums
from feedclean.llm.recipe import TOKENIZER_FILE
from feedclean.llm.token_store import TokenStore, write_tokens
from tests.comparing import collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words

_TEXT_FRAGMENTS = [
    *"ab1 .,'\n\t\x1c\x85\xa0 　᠎éà€\U0001f9f6",
    "'s",
    "  ",
    "<|endoftext|>",
]


def _tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(_tokenizer_path())


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Tokenizer.from_file(_tokenizer_path()), {})


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=25).map("".join), min_size=1
    )
)
def test_chunked_encoding_matches_tokenizer(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == [_ids(tokenizer, text) for text in texts]


@pytest.mark.parametrize("count", [0, 1, 2, 3, 17, 50_000])
def test_hash_is_minimal_and_perfect(count):
    keys = np.stack([np.arange(count) // 2 - 5, np.arange(count) % 2], axis=1)
    slots = compute_slots(keys, find_pilots(keys)[compute_buckets(keys, count)], count)
    assert sorted(slots) == list(range(count))


@pytest.mark.parametrize(
    ("name", "end_id"), [(TOKENIZER_FILE, 0), ("word_bpe_49k.json", 70_000)]
)
def test_store_round_trip(spark, setting, tmp_path, name, end_id):
    setting("spark.sql.adaptive.coalescePartitions.enabled", str(bool(end_id)).lower())
    rng, root = random.Random(6), tmp_path / "a store"
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(rng, count)) for count in [20_000, *range(80)]),
    ]
    rows = list(zip(rng.sample(range(-200, 200), len(texts)), texts, strict=True))
    rows += [rows[9], rows[9], (rows[9][0], "another text"), (2**63 - 1, "last")]
    write_tokens(
        documents(spark, [*rows, (None, "no id")]),
        str(root),
        _tokenizer_path(name),
        end_id,
    )

    tokenizer = Tokenizer.from_file(_tokenizer_path(name))
    expected = {}
    token_stream = []
    for doc_id, text in sorted((doc_id, text or "") for doc_id, text in rows):
        ids = [*_ids(tokenizer, text), end_id]
        expected[doc_id, sum(key[0] == doc_id for key in expected)] = (
            len(token_stream),
            ids,
        )
        token_stream += ids
    store = TokenStore.open(str(root))
    raw_bytes = b"".join(map(Path.read_bytes, sorted(root.glob("shard-*.bin"))))
    assert np.frombuffer(raw_bytes, "<u4" if end_id else "<u2").tolist() == token_stream
    assert sorted(collect_rows(store.fetch(store.keys(spark)))) == [
        (*key, start, len(ids), np.array(ids, "<u4").tobytes())
        for key, (start, ids) in expected.items()
    ]

    lookup_keys = [
        (doc_id, copy_no) for doc_id in range(-200, 200) for copy_no in (0, 2)
    ]
    actual = {
        key: ids.tolist() for key in lookup_keys if (ids := store.get(*key)) is not None
    }
    assert actual == {key: expected[key][1] for key in lookup_keys if key in expected}
    odd_id_rows = store.fetch(spark.range(-199, 200, 2).toDF("doc_id")).collect()
    assert {
        (row.doc_id, 0): np.frombuffer(row.ids, "<u4").tolist() for row in odd_id_rows
    } == {key: ids for key, ids in actual.items() if key[0] % 2 and not key[1]}


def test_splits_output_into_size_limited_shards(spark, tokenizer, tmp_path):
    text = "word " * 200
    docs_df = documents(spark, [(doc_id, text) for doc_id in range(300)])
    store = write_tokens(
        docs_df, str(tmp_path), _tokenizer_path(), shard_bytes=10 * (len(text) + 1)
    )
    ids = [*_ids(tokenizer, text), 0]
    assert store.shard_tokens == [10 * len(ids)] * 30
    assert store.get(299).tolist() == ids


def test_empty_store_returns_no_rows_and_rejects_overwrite(spark, tmp_path):
    store = write_tokens(documents(spark, []), str(tmp_path), _tokenizer_path())
    assert store.get(1) is None
    assert store.fetch(spark.range(3).toDF("doc_id")).collect() == []
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, []), str(tmp_path), _tokenizer_path())


def test_full_table_checksums_match_tokenizer(spark, data_dir, tokenizer):
    expected, start = [], 0
    for doc in (
        pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array([*_ids(tokenizer, doc["text"]), 0], "<u4")
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(collect_rows(token_checksums(spark, data_dir))) == expected
