"""Test substring deduplication against brute force, and the BWT merge against a suffix sort."""

import random
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedclean.llm.bwt import merge_transforms, suffix_order
from feedclean.llm.queries import repeated_passages
from feedclean.llm.repeats import remove_duplicate_substrings
from tests.comparing import get_physical_plan, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    deduplicate_by_id,
    generate_words,
)


def _brute_force_repeats(texts, window):
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = text.encode()
        windows = [
            data[offset : offset + window] for offset in range(len(data) - window + 1)
        ]
        duplicate_mask = bytearray(len(data))
        for offset, content in enumerate(windows):
            if content in seen:
                duplicate_mask[offset : offset + window] = b"\1" * window
        seen.update(windows)
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        retained_bytes = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results[doc_id] = (
            len(data),
            [(run[0], run[-1] + 1) for run in runs],
            retained_bytes,
        )
    return results


@pytest.fixture(scope="module")
def patchwork():
    """Build documents that share substrings at varied offsets, plus duplicates and edge cases."""
    rng = random.Random(4)
    shared_text = " ".join(generate_words(rng, 30)) + " é€\U0001f9f6" * 5
    texts = [
        " ".join(generate_words(rng, 15_000)),
        "a" * 300,
        "a" * 49,
        "a" * 50,
        "ab" * 99,
        "ba" * 40,
    ]
    for _ in range(120):
        fragments = [" ".join(generate_words(rng, 8)), shared_text[rng.randrange(20) :]]
        for source_text in rng.choices(texts, k=3):
            start = rng.randrange(len(source_text))
            fragments.append(
                source_text[start : start + rng.choice([20, 49, 50, 51, 77, 200])]
            )
        texts.append("".join(rng.sample(fragments, 4)))
    texts += [*EDGE_CASE_TEXTS * 2, *[texts[9]] * 60, texts[0][7:]]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    return [
        *rows,
        rows[8],
        (rows[10][0], "zz" + shared_text),
        (None, shared_text),
        (2**63 - 1, shared_text),
    ]


@pytest.mark.parametrize(
    ("window", "options"),
    [
        (50, {}),
        (50, {"chunk_bytes": 20_000, "hot_holders": 3}),
        (7, {"chunk_bytes": 90_000}),
    ],
)
def test_removes_exactly_the_duplicate_bytes(spark, patchwork, window, options):
    actual = remove_duplicate_substrings(
        documents(spark, patchwork), window, **options
    ).collect()
    expected = _brute_force_repeats(deduplicate_by_id(patchwork), window)
    assert sorted(row.doc_id for row in actual) == list(expected)
    for row in actual:
        assert (row.n_bytes, list(map(tuple, row.spans)), row.kept) == expected[
            row.doc_id
        ]


def test_split_multibyte_character_is_replaced(spark):
    result_df = remove_duplicate_substrings(
        documents(spark, [(1, "abcé"), (2, "abcè!"), (3, None)]), 4
    )
    assert sorted(collect_rows(result_df.select("doc_id", "text"))) == [
        (1, "abcé"),
        (2, "�!"),
        (3, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_full_table_matches_reference_and_shuffles_text_once(spark, data_dir):
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    expected = _brute_force_repeats(
        deduplicate_by_id(zip(docs["doc_id"], docs["text"], strict=True)), 50
    )
    result_df = repeated_passages(spark, data_dir)
    assert sorted(map(tuple, result_df.collect())) == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (size, spans, retained_bytes) in expected.items()
    ]
    assert get_physical_plan(result_df).count(") ReusedExchange") == 2


_TOKEN_SEQUENCES = st.lists(
    st.lists(st.integers(1, 3), max_size=12), min_size=1, max_size=4
)


@settings(deadline=None)
@given(st.lists(_TOKEN_SEQUENCES, min_size=1, max_size=4))
def test_merged_shards_match_global_suffix_sort(shards):
    shards = [
        np.array([x for s in strings for x in (*s, 0)], np.uint8) for strings in shards
    ]
    suffix_arrays = list(map(suffix_order, shards))
    merged_order, lcp = merge_transforms(
        [s[order - 1] for s, order in zip(shards, suffix_arrays, strict=True)], 13
    )

    text = np.concatenate(shards).tobytes()
    suffixes = sorted(
        (text[offset : text.index(0, offset)], offset) for offset in range(len(text))
    )
    shard_offsets = np.cumsum([0, *map(len, shards)])
    positions = np.concatenate(list(map(np.add, suffix_arrays, shard_offsets)))
    assert positions[merged_order].tolist() == [offset for _, offset in suffixes]
    for (previous, _), (suffix, _), length in zip(
        suffixes, suffixes[1:], lcp[1:], strict=False
    ):
        assert length == max(
            n for n in range(len(previous) + 1) if previous[:n] == suffix[:n]
        )
