"""Detect and remove benchmark contamination in training texts, using only Spark built-ins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedclean.llm.corpus import (
    ascii_lower,
    select_texts_with_id,
    saved,
    sanitized_text,
)
from feedclean.operators.joins import SkewedKey

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

# Hash table overhead, excluding the text itself: per n-gram, and per word or item id.
_ENTRY_BYTES, _ELEMENT_BYTES = 96, 16


def _words(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(text), F.lit(f"[^{_SEPARATORS}]+"), 0)


def build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return each distinct n-gram (``window``), its ``hash`` and the ``item_ids`` containing it."""
    last_start = F.greatest(F.size("words") - ngram_size + 1, F.lit(1))
    return (
        benchmark.select("item_id", _words(sanitized_text()).alias("words"))
        .where(F.size("words") > 0)
        .withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
        .groupBy(F.slice("words", F.col("start"), ngram_size).alias("window"))
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("hash", F.xxhash64("window"))
    )


def _match_ngrams(
    texts: DataFrame, benchmark_ngrams: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    """Return candidate ``start`` positions in each text, with the matching ``window``, if any."""
    entry_bytes = (
        _ENTRY_BYTES
        + _ELEMENT_BYTES * (F.size("window") + F.size("item_ids"))
        + F.octet_length(F.array_join("window", ""))
    )
    lengths, table_bytes = benchmark_ngrams.agg(
        F.collect_set(F.size("window")), F.sum(entry_bytes)
    ).first()

    ngram = F.slice("words", F.col("start") + 1, F.col("length"))
    starts = F.sequence(F.lit(0), F.greatest(F.col("n_words") - 1, F.lit(0)))
    doc_ngrams = (
        texts.select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            _words(F.col("text")).alias("words"),
        )
        .withColumn("n_words", F.size("words"))
        .withColumn("length", F.explode(F.lit(sorted(lengths) or [1])))
        .withColumn("start", F.explode(starts))
        .withColumn("hash", F.xxhash64(ngram))
    )
    if (table_bytes or 0) <= max_broadcast_bytes:
        joined = doc_ngrams.join(
            F.broadcast(benchmark_ngrams), "hash", "left"
        ).withColumn("seen", ngram)
    else:
        doc_ngrams = doc_ngrams.withColumn("seen", ngram).drop("words")
        joined = SkewedKey(doc_ngrams, "hash").salted_join(
            doc_ngrams, benchmark_ngrams, "left"
        )

    # Keep start 0 to retain texts without matches. Compare the words to rule out hash collisions.
    is_exact_match = F.col("seen") == F.col("window")
    return joined.where("start = 0 or window is not null").withColumns(
        {name: F.when(is_exact_match, F.col(name)) for name in ("window", "item_ids")}
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    *,
    max_broadcast_bytes: int = 2**28,
) -> DataFrame:
    """Find the words in each document that belong to a benchmark n-gram of ``ngram_size`` words.

    ``benchmark`` has ``item_id`` and ``text``; a shorter item forms a single n-gram. Matching
    ignores ASCII case and punctuation. The result has ``doc_id``, ``text_hash``, ``n_words``,
    ``hit_words`` (sorted zero-based word indices) and the sorted ``item_ids`` of matched n-grams.

    The n-grams are broadcast as a hash table to avoid shuffling the texts. If the table's estimated
    size exceeds ``max_broadcast_bytes``, a salted join is used instead, with the same result.

    Null texts have no words, and items without words have no n-grams. Items with a null id match
    but are not listed. Rows with a null ``doc_id`` are dropped, duplicate rows yield one row,
    distinct texts that share an id yield one row each, and extra columns are ignored.
    """
    if ngram_size < 1:
        raise ValueError("A window needs a word")
    benchmark_ngrams = saved(build_benchmark_ngrams(benchmark, ngram_size))
    hit_indices = F.sequence("start", F.col("start") + F.array_size("window") - 1)

    def collect_union(arrays: Column) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))

    return (
        _match_ngrams(select_texts_with_id(docs), benchmark_ngrams, max_broadcast_bytes)
        .groupBy(
            "doc_id", "text_hash", F.col("n_words").cast("bigint").alias("n_words")
        )
        .agg(
            collect_union(hit_indices).alias("hit_words"),
            collect_union(F.col("item_ids")).alias("item_ids"),
        )
    )


def drop_contaminated(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` was flagged by ``find_contamination``; keep the rest unchanged."""
    contaminated = saved(findings.where(F.size("hit_words") > 0).select("doc_id"))
    return docs.join(
        contaminated, docs["doc_id"] == contaminated["doc_id"], "left_anti"
    )


def remove_contaminated_spans(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Remove contaminated words and their trailing separators from ``text``, keeping all rows."""
    contaminated = saved(
        findings.where(F.size("hit_words") > 0).select(
            "doc_id", "text_hash", "hit_words"
        )
    )
    text = F.make_valid_utf8("row.text")
    segments = F.regexp_extract_all(
        text, F.lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0
    )

    def join_clean_words(words: Column) -> Column:
        clean_indices = F.array_except(
            F.sequence(F.lit(0), F.size(words) - 1), "hit_words"
        )
        return F.array_join(F.transform(clean_indices, lambda i: words[i]), "")

    # Bind the segments to a lambda argument so they are extracted once rather than for every word.
    clean_body = F.transform(F.array(segments), join_clean_words)[0]
    clean_text = F.concat(F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0), clean_body)
    new_text = F.when(F.isnull("hit_words"), F.col("row.text")).otherwise(clean_text)
    return (
        docs.select(
            "doc_id",
            F.xxhash64(sanitized_text()).alias("text_hash"),
            F.struct("*").alias("row"),
        )
        .join(contaminated, ["doc_id", "text_hash"], "left")
        .select(F.col("row").withField("text", new_text).alias("row"))
        .select("row.*")
    )
