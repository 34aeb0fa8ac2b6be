"""Weighted MinHash fingerprints via consistent weighted sampling, using only Spark built-ins.

Two fingerprints match at each position with probability equal to the generalised Jaccard similarity
of their terms: the sum of the minimum weights over the sum of the maximum weights (Ioffe, "Improved
consistent sampling, weighted minhash and L1 sketching", 2010).

For each position and term, r and c are sampled from Gamma(2, 1) and beta is uniform. The weight w
gives the step t = floor(ln w / r + beta) and the value a = c / exp(r * (t - beta + 1)), and the
term with the smallest a is selected. Here r, c and beta are derived from exponential samples x, y
and z, which gives exactly the same joint distribution:

    c = x + y,    r = ln(c / x) + z,    beta = z / r,    and so    a = x / exp(r * t).

A term of weight 1, as most words are, has t = 0 and a = x, and needs no logarithm to be ranked.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedclean.llm.corpus import WORD_PATTERN

# Beyond this, exp(-a) approaches underflow and distinct values would get the same rank.
_UNDERFLOW_EXPONENT = 700


def _uniform_hash(position: Column, stream: int) -> Column:
    """Hash the term, position and stream to a deterministic uniform value between 0 and 1."""
    bits = F.xxhash64(
        F.col("term").bitwiseXOR(F.shiftleft(position, 2).bitwiseOR(stream))
    )
    return F.when(
        F.isnotnull(position), (F.shiftrightunsigned(bits, 12) + 0.5) * 2.0**-52
    )


def _compute_signatures(terms: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Aggregate rows of ``key_<n>``, hashed ``term`` and ``weight`` into a ``fingerprint`` per key.

    A term of weight 1 uses one row for all positions; other terms are exploded to one row per
    position. These rows exist only in the scan's generated code; one row per key is shuffled.
    """
    position, weight = F.col("place"), F.col("weight")
    x, z, r, t, a = map(F.col, "xzrta")
    # Rank decreases as a grows. It depends only on the term and step, so it identifies the sample.
    rank = (
        F.when(t == 0, _uniform_hash(position, 0))
        .when(a < _UNDERFLOW_EXPONENT, F.exp(-a))
        .otherwise(-a)
    )
    ranked = (
        terms.withColumn("log_weight", F.when(weight != 1, F.log(weight)))
        .withColumn(
            "place", F.explode_outer(F.when(weight != 1, F.lit(list(range(size)))))
        )
        .withColumns(
            {
                "x": -F.log(_uniform_hash(position, 0)),
                "z": -F.log(_uniform_hash(position, 2)),
            }
        )
        .withColumn("c", x - F.log(_uniform_hash(position, 1)))
        .withColumn("r", F.log(F.col("c") / x) + z)
        .withColumn("t", F.floor((F.col("log_weight") + z) / r))
        .withColumn("a", F.when(t != 0, x * F.exp(-r * t)))
        .withColumn("rank", rank)
    )
    max_ranks = (
        F.max(
            F.when(F.isnull(position), _uniform_hash(F.lit(n), 0)).when(
                position == n, F.col("rank")
            )
        )
        for n in range(size)
    )
    fingerprint = F.array(*(F.hash(max_rank) for max_rank in max_ranks))
    grouped = ranked.groupBy(*(f"key_{i}" for i in range(len(keys))))
    return grouped.agg(fingerprint.alias("fingerprint")).toDF(*keys, "fingerprint")


def _alias_keys_by_position(keys: Sequence[str]) -> list[Column]:
    return [F.col(key).alias(f"key_{i}") for i, key in enumerate(keys)]


def fingerprint_terms(
    terms: DataFrame, keys: Sequence[str] = ("doc_id",), size: int = 32
) -> DataFrame:
    """Compute a ``fingerprint`` of ``size`` integers per key from rows of ``term`` and ``weight``.

    Rows whose weight is not a positive, finite number are ignored, as are other columns. Duplicate
    terms use their maximum weight. Null keys and terms are treated as ordinary values.
    """
    weight = F.col("weight").cast("double")
    valid_terms = terms.where((weight > 0) & (weight < float("inf")))
    hashed = valid_terms.select(
        *_alias_keys_by_position(keys), F.xxhash64("term").alias("term"), weight
    )
    return _compute_signatures(hashed, keys, size)


def fingerprint_texts(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), size: int = 32
) -> DataFrame:
    """Compute ``fingerprint_terms`` for the lower-cased words of ``text``, weighted by count.

    Words are counted within each row to avoid shuffling them. Null texts and texts without words
    share one fingerprint. Duplicate rows have no effect, a key with several texts uses each word's
    maximum count across them, and other columns are ignored.
    """
    words = F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(WORD_PATTERN), 0
    )
    hashes = F.col("hashes")
    word_count = F.greatest(F.size("hashes"), F.lit(1))
    run_starts = F.filter(
        F.sequence(F.lit(0), word_count - 1),
        lambda i: (i == 0) | (F.get(hashes, i) != F.get(hashes, i - 1)),
    )
    run_end = F.coalesce(F.get("firsts", F.col("run") + 1), word_count)
    terms = (
        docs.select(
            *_alias_keys_by_position(keys),
            F.sort_array(F.transform(words, lambda word: F.xxhash64(word))).alias(
                "hashes"
            ),
        )
        .withColumn("firsts", run_starts)
        .select("*", F.posexplode_outer("firsts").alias("run", "first"))
        .withColumn("term", F.zeroifnull(F.get(hashes, F.col("first"))))
        .withColumn("weight", run_end - F.col("first"))
    )
    return _compute_signatures(terms, keys, size)


def likeness(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of positions at which two fingerprints match.

    As an estimate of the similarity, its standard error is at most 0.5 / sqrt(size).
    """
    matches = F.zip_with(left, right, lambda x, y: x == y)
    return F.size(F.array_remove(matches, False)) / F.size(left)


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Encode a fingerprint as a string with eight hexadecimal digits per position."""

    def to_hex(value: Column) -> Column:
        return F.lpad(F.hex(value.cast("bigint").bitwiseAND(2**32 - 1)), 8, "0")

    return F.lower(F.array_join(F.transform(fingerprint, to_hex), ""))
