"""Detect secrets and classify them as examples or real credentials based on ownership.

A key that appears in many owners' repositories is assumed to be copied from documentation. A
high-entropy key with a single owner is probably live, however often it appears. Candidate values
are stored and shuffled only as hashes.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from math import log2
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedclean.llm.corpus import saved, sanitized_text
from feedclean.operators.joins import join_lookup
from feedclean.schema import to_ddl

EXAMPLE = "example"
SHARED = "shared"
WEAK = "weak"
LIVE = "live"


@dataclass(frozen=True)
class _SecretPattern:
    """A regex whose last capture group is a secret if it has at least ``min_length`` characters."""

    pattern: str
    min_length: int = 0


# Matches of these patterns are reported regardless of their verdict.
_HIGH_CONFIDENCE_PATTERNS = {
    "assign": _SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=12,
    ),
    "access": _SecretPattern(r"(AKIA[A-Z0-9]{14,})"),
    "hex": _SecretPattern(r"([0-9a-f]{16,})"),
}
HIGH_CONFIDENCE_KINDS = tuple(_HIGH_CONFIDENCE_PATTERNS)

# Any other long mixed-case token with digits. This is a weak signal, so reporting depends on
# ownership.
OPAQUE_KIND = "opaque"
_SECRET_PATTERNS = {
    **_HIGH_CONFIDENCE_PATTERNS,
    OPAQUE_KIND: _SecretPattern(r"([A-Za-z0-9+_-]{24,})"),
}
SECRET_KINDS = tuple(_SECRET_PATTERNS)

# Substrings that indicate a placeholder value.
_PLACEHOLDER_PATTERN = re.compile(
    "example|sample|dummy|placeholder|changeme|your|xxxx|0123456", re.IGNORECASE
)
_MIN_BITS_PER_CHARACTER = 2.5

_SPAN_COLUMNS = ("kind", "start", "end")
_CANDIDATE_SCHEMA = {
    "kind": "string",
    "start": "bigint",
    "end": "bigint",
    "match_start": "bigint",
    "secret_hash": "string",
    "looks_random": "boolean",
}


def _is_likely_secret(value: str) -> bool:
    probabilities = (count / len(value) for count in Counter(value).values())
    entropy = -sum(p * log2(p) for p in probabilities)
    return entropy >= _MIN_BITS_PER_CHARACTER and not _PLACEHOLDER_PATTERN.search(value)


def _find_candidates(text: str, kinds: list[str]) -> Iterator[tuple]:
    covered = bytearray(len(text))
    for kind in kinds:
        for match in re.finditer(_SECRET_PATTERNS[kind].pattern, text, re.ASCII):
            value, (start, end) = match[match.lastindex], match.span(match.lastindex)
            if kind == OPAQUE_KIND:
                is_mixed = all(
                    re.search(pattern, value)
                    for pattern in ("[0-9]", "[a-z]", ".[A-Z]")
                )
                if not is_mixed or any(covered[start:end]):
                    continue
            if len(value) >= _SECRET_PATTERNS[kind].min_length:
                covered[start:end] = b"\1" * len(value)
                secret_hash = sha256(value.encode()).hexdigest()
                yield kind, start, end, match.start(), secret_hash, _is_likely_secret(
                    value
                )


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Prefilter with Arrow's regex engine, which rules out most texts much faster than Python's.
        kinds_by_row: dict[int, list[str]] = {}
        for kind, rule in _SECRET_PATTERNS.items():
            matches = pc.match_substring_regex(batch["text"], rule.pattern)
            for row_idx in pc.indices_nonzero(matches).to_pylist():
                kinds_by_row.setdefault(row_idx, []).append(kind)
        candidates = [
            (row_idx, *candidate)
            for row_idx, kinds in kinds_by_row.items()
            for candidate in _find_candidates(batch["text"][row_idx].as_py(), kinds)
        ]
        if candidates:
            row_indices, *candidate_cols = map(pa.array, zip(*candidates, strict=True))
            metadata = batch.drop_columns("text").take(row_indices)
            yield pa.record_batch(
                metadata.columns + candidate_cols,
                [*metadata.column_names, *_CANDIDATE_SCHEMA],
            )


def scan_secrets(
    docs: DataFrame,
    owner: Column,
    repository: Column,
    *,
    example_owners: int = 3,
    example_repositories: int = 5,
) -> DataFrame:
    """Return one row per secret occurrence in each document, with a corpus-wide ``verdict``.

    The verdict is ``example`` if the value occurs across at least ``example_owners`` owners and
    ``example_repositories`` repositories, ``weak`` if it does not look random, ``shared`` if it has
    multiple owners, and ``live`` if it has one. ``HIGH_CONFIDENCE_KINDS`` are always reported, as
    leftmost non-overlapping matches within each kind; ``opaque`` tokens only if they are live.

    The other columns are ``doc_id``, ``kind``, ``start`` and exclusive ``end`` of the value in code
    points, ``secret_hash``, ``n_owners`` and ``n_repositories``. Null texts yield no matches. Null
    counts as one owner, one repository per owner, and a valid id. Duplicate rows and extra columns
    are ignored. Texts that share an id are all scanned and are distinguished by ``text_hash``. The
    full match spans ``match_start`` to ``end``; for an assignment, it also includes the name before
    the value.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        F.xxhash64(sanitized_text()).alias("text_hash"),
        F.xxhash64(owner).alias("owner"),
        F.xxhash64(repository).alias("repository"),
        sanitized_text(),
    )
    schema = f"doc_id bigint, text_hash bigint, owner bigint, repository bigint, {to_ddl(_CANDIDATE_SCHEMA)}"
    candidates = saved(texts.mapInArrow(_scan, schema))
    # Partial aggregation before each shuffle avoids skew from values in millions of repositories.
    ownership = saved(
        candidates.select("secret_hash", "owner", "repository")
        .distinct()
        .groupBy("secret_hash", "owner")
        .count()
        .groupBy("secret_hash")
        .agg(F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories"))
    )

    n_owners = F.col("n_owners")
    n_repositories = F.col("n_repositories")
    verdict = (
        F.when(
            (n_owners >= example_owners) & (n_repositories >= example_repositories),
            EXAMPLE,
        )
        .when(~F.col("looks_random"), WEAK)
        .when(n_owners > 1, SHARED)
        .otherwise(LIVE)
    )
    location_cols = ("doc_id", "text_hash", *_SPAN_COLUMNS)
    return (
        join_lookup(
            candidates.drop("owner", "repository").distinct(), ownership, "secret_hash"
        )
        .withColumn("verdict", verdict)
        .where((F.col("kind") != OPAQUE_KIND) | (F.col("verdict") == LIVE))
        .select(
            *location_cols,
            "secret_hash",
            n_owners,
            n_repositories,
            "verdict",
            "match_start",
        )
    )


def _redact_spans(text: str, spans: list[dict], replacement: str) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=itemgetter("start", "kind")):
        if span["start"] >= cursor:
            parts += [
                text[cursor : span["start"]],
                replacement.format(kind=span["kind"]),
            ]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def redact_secrets(
    docs: DataFrame, secrets: DataFrame, replacement: str = "<{kind}>"
) -> DataFrame:
    """Return all rows of ``docs``, substituting ``replacement`` for each secret in ``text``.

    ``secrets`` holds rows from ``scan_secrets``; filter out any that need no redaction, such as
    examples. Overlapping secrets share the first one's replacement. Other texts, including nulls,
    and all other columns are unchanged. Only texts containing a secret leave the JVM.
    """

    @F.arrow_udf("string")
    def redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist(), strict=True)
        return pa.array(
            [
                text and _redact_spans(text, text_spans, replacement)
                for text, text_spans in pairs
            ],
            pa.string(),
        )

    def build_join_key(text_hash: Column) -> Column:
        doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
        return F.struct(doc_id, text_hash.alias("text_hash")).alias("holder")

    spans = F.collect_set(F.struct(*_SPAN_COLUMNS)).alias("spans")
    spans_by_doc = saved(secrets.groupBy(build_join_key(F.col("text_hash"))).agg(spans))
    keyed_docs = docs.select(
        build_join_key(F.xxhash64(sanitized_text())), F.struct("*").alias("row")
    )
    redacted = redact(
        F.when(F.isnotnull("spans"), F.make_valid_utf8("row.text")), "spans"
    )
    return (
        join_lookup(keyed_docs, spans_by_doc, "holder", "left")
        .select(
            F.col("row")
            .withField("text", F.coalesce(redacted, "row.text"))
            .alias("row")
        )
        .select("row.*")
    )
