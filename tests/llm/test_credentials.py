"""Tests for secret detection, classification and redaction. All credentials here are fake."""

import random
import re
from hashlib import sha256

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from feedclean.llm.credentials import redact_secrets, scan_secrets
from feedclean.llm.queries import secret_findings
from tests.comparing import assert_same_frames, assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents

_REFERENCE_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        12,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 18),
    "hex": ("([0-9a-f]+)", 16),
}


def _find_expected_spans(text, group=1):
    spans = [
        (kind, *match.span(group))
        for kind, (pattern, min_length) in _REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def _scan(spark, rows):
    """Scan ``rows`` for secrets, parsing each source as ``owner/repository``."""
    owner, repository = (F.get(F.split("source", "/"), i) for i in (0, 1))
    return scan_secrets(documents(spark, rows), owner, repository)


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    example_secret = "token=q8Zr2LmX0vTp"
    live_secret = "api_key: 'h4Kd9sWq1BnM'"
    opaque_token = "tk_9fQ2xLm7Vb3Zr8Kd1Wp5Hs6Y"
    rows = [
        (n, f"{example_secret} {opaque_token[::-1]}", f"o{n % 3}/r{n % 2}")
        for n in range(300)
    ]
    rows += [(1000 + n, f"{live_secret} {opaque_token}", f"me/r{n}") for n in range(9)]
    rows += [
        (2000, "secret=Zx81mQp0LkT4", None),
        (2001, "secret=Zx81mQp0LkT4", "you/r"),
    ] * 2
    rows += [(3000, "password=your_password_here " + "aB1" * 9, "me/r0")]
    actual = (
        _scan(spark, rows)
        .groupBy("kind", "n_owners", "n_repositories", "verdict")
        .count()
    )
    assert set(collect_rows(actual)) == {
        ("assign", 3, 6, "example", 300),
        ("assign", 1, 9, "live", 9),
        ("opaque", 1, 9, "live", 9),
        ("assign", 2, 2, "shared", 2),
        ("assign", 1, 1, "weak", 1),
    }


def test_spans_use_code_point_offsets_and_rejected_matches_consume_text(spark):
    rng = random.Random(7)
    fragments = [
        "Token",
        "ſecret",
        "SECRET",
        "apikey",
        ": ",
        "=",
        '"',
        " ",
        "AKIA",
        "ZZZZ999",
        "é",
    ]
    fragments += ["0123abcd", "deadbee", "\U0001f9f6", "token: secret: ", "passwd="]
    texts = [
        "".join(rng.choices(fragments, k=count)) for count in [30] * 400 + [30_000]
    ]
    texts += EDGE_CASE_TEXTS
    actual = _scan(spark, enumerate(texts)).where("kind <> 'opaque'")
    expected = [
        (doc_id, *span)
        for doc_id, text in enumerate(texts)
        for span in _find_expected_spans(text)
    ]
    assert {kind for _, kind, _, _ in expected} == _REFERENCE_PATTERNS.keys()
    assert_same_rows(
        collect_rows(actual.select("doc_id", "kind", "start", "end")), expected
    )


def test_redaction_preserves_examples_and_surrounding_text(spark):
    example = "token=q8Zr2LmX0vTp"
    unchanged = [(n, example, f"o{n}/r") for n in range(5)]
    unchanged += [(10, text, "me/r") for text in EDGE_CASE_TEXTS]
    redactions = [
        (
            10,
            f"é {example} secret=ZZ9f3ac2e87b1d5f60ZZ!",
            f"é {example} secret=<assign>!",
        ),
        (
            None,
            "AKIAQ7ZR2LMX0VTP4K \U0001f9f6 9f3ac2e87b1d5f60",
            "<access> \U0001f9f6 <hex>",
        ),
        (11, "x 9f3ac2e87b1d5f60" * 5000, "x <hex>" * 5000),
    ] * 2
    before = unchanged + [(doc_id, text, "me/r") for doc_id, text, _ in redactions]
    after = unchanged + [(doc_id, text, "me/r") for doc_id, _, text in redactions]
    secrets = _scan(spark, before).where("verdict <> 'example'")
    assert_same_frames(
        redact_secrets(documents(spark, before), secrets), documents(spark, after)
    )


def test_scan_and_redaction_handle_empty_input(spark):
    assert (secrets := _scan(spark, [])).collect() == []
    assert redact_secrets(documents(spark, []), secrets).collect() == []


def test_findings_list_full_matches_ordered_by_start_offset(spark, tmp_path):
    expected = {
        "\U0001f9f6 Token = '9f3ac2e87b1d5f60'": "assign:2:27,hex:11:27",
        "9f3ac2e87b1d5f6api_key:AKIAQ7ZR2LMX0VTP4K": "hex:0:16,assign:15:41,access:23:41",
        "password = q8Zr2LmX0vT": "",
        None: "",
    }
    docs = documents(spark, enumerate(expected)).withColumn("lang", F.lit("en"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    findings = secret_findings(spark, str(tmp_path)).orderBy("doc_id").collect()
    for row, spans in zip(findings, expected.values(), strict=True):
        assert (row.spans, row.base_sha256) == (
            spans,
            sha256(spans.encode()).hexdigest(),
        )
        assert all(
            row[f"n_{kind}"] == spans.count(kind) for kind in _REFERENCE_PATTERNS
        )


def test_secret_findings_match_reference_on_full_dataset(spark, data_dir):
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    findings_by_id = {
        row.doc_id: row for row in secret_findings(spark, data_dir).collect()
    }
    assert len(findings_by_id) == len(docs)
    for doc in docs:
        row = findings_by_id[doc["doc_id"]]
        spans = [
            ":".join(map(str, x)) for x in _find_expected_spans(doc["text"], group=0)
        ]
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == sum(kind in span for span in spans)
            for kind in _REFERENCE_PATTERNS
        )
        assert set(spans) <= set(row.spans.split(","))
