"""Queries that apply the operators to a directory of corpus tables, returning one row per document.

Texts and lists are reported as digests. Queries that can be expressed in plain SQL have a DuckDB
reference implementation in ``sql``.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedclean.llm import recipe
from feedclean.llm.credentials import (
    HIGH_CONFIDENCE_KINDS,
    EXAMPLE,
    SECRET_KINDS,
    LIVE,
    scan_secrets,
)
from feedclean.llm.jaccard import similarity_groups
from feedclean.llm.repeats import remove_duplicate_substrings
from feedclean.llm.toxicity import score_toxicity


def get_reference_sql(name: str) -> str:
    """Return the reference SQL for the query ``name``. It expects the tables to exist as views."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return recipe.table(spark, data_dir, "documents")


def _array_size(array: Column | str) -> Column:
    return F.size(array).cast("bigint")


def balanced_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, along with its source's size and target."""
    plan = recipe.build_mix_plan(_read_documents(spark, data_dir))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and the smallest id with identical text."""
    return similarity_groups(_read_documents(spark, data_dir), count_links=False).drop(
        "n_links"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings seen in earlier documents; return removal counts and the result's digest."""
    return remove_duplicate_substrings(
        _read_documents(spark, data_dir), recipe.MIN_REPEAT_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        _array_size("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's offset in a token store and the checksum of its stored token ids."""
    return recipe.write_and_checksum_tokens(_read_documents(spark, data_dir)).drop(
        "copy_no", "store"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, using ``source`` as the owner and ``lang`` as the repository.

    Spans cover the full match, so the span of an assignment starts at the variable name.
    """
    docs = _read_documents(spark, data_dir)
    rank = F.array_position(F.lit(list(SECRET_KINDS)), F.col("kind")).alias("rank")
    secret = F.struct(
        F.col("match_start").alias("start"), rank, "kind", "end", "verdict"
    )
    secrets_by_doc = (
        scan_secrets(docs, owner=F.col("source"), repository=F.col("lang"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(secret)).alias("secrets"))
    )

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter(
            F.coalesce("secrets", F.array()), lambda s: s[field].isin(*values)
        )

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    return (
        docs.select("doc_id")
        .distinct()
        .join(secrets_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            *(
                _array_size(filter_secrets("kind", kind)).alias(f"n_{kind}")
                for kind in HIGH_CONFIDENCE_KINDS
            ),
            F.sha2(
                format_spans(filter_secrets("kind", *HIGH_CONFIDENCE_KINDS)), 256
            ).alias("base_sha256"),
            format_spans(filter_secrets("kind", *SECRET_KINDS)).alias("spans"),
            *(
                _array_size(filter_secrets("verdict", name)).alias(f"n_{name}")
                for name in (LIVE, EXAMPLE)
            ),
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction and whether its label was held out."""
    scored = score_toxicity(
        _read_documents(spark, data_dir), recipe.train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        recipe.is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= recipe.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return recipe.find_benchmark_contamination(
        _read_documents(spark, data_dir), data_dir
    ).select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )
