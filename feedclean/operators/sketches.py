"""Sketches for approximate queries over a large feed, with known error bounds."""

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Five values per 64-bit word and five bits per value give a false positive rate of about 0.9%.
VALUES_PER_WORD = 5
BITS_PER_VALUE = 5

# Number of tasks that merge partial sketches before the final merge.
_MERGE_FAN_IN = 64


def frequent_values(
    df: DataFrame, group_col: str, value_col: str, support: float
) -> DataFrame:
    """Return the values with frequency of at least ``support`` per group, with ``estimated_rows``.

    Runs in one pass with a fixed number of counters per task. Values below ``support / 2`` are
    never reported, and the estimation error is at most ``support / 4`` of the group's row count.
    """
    num_candidates = ceil(2 / support)
    # The sketch overcounts by at most 3.5 / num_counters of all rows.
    num_counters = ceil(14 / support)
    partial_df = (
        df.where(F.isnotnull(value_col))
        .select(
            group_col,
            value_col,
            (F.spark_partition_id() % _MERGE_FAN_IN).alias("shard"),
        )
        .groupBy(group_col, "shard")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", value_col, F.lit(num_counters)
            ).alias("sketch"),
            F.count("*").alias("row_total"),
        )
    )
    merged_df = partial_df.groupBy(group_col).agg(
        F.call_function("approx_top_k_combine", "sketch", F.lit(num_counters)).alias(
            "sketch"
        ),
        F.sum("row_total").alias("row_total"),
    )
    top_k = F.call_function("approx_top_k_estimate", "sketch", F.lit(num_candidates))
    return (
        merged_df.select(
            group_col, "row_total", F.inline(top_k).alias(value_col, "estimated_rows")
        )
        .where(F.col("estimated_rows") >= F.col("row_total") * (0.75 * support))
        .drop("row_total")
    )


def _word_index(value_col: str, num_words: int) -> Column:
    return F.pmod(F.xxhash64(value_col), F.lit(num_words))


def _bit_mask(value_col: str) -> Column:
    one = F.lit(1).cast("bigint")
    positions = (
        F.pmod(F.xxhash64(value_col, F.lit(n)), F.lit(64))
        for n in range(BITS_PER_VALUE)
    )
    masks = (
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


def build_bloom_filter(df: DataFrame, value_col: str) -> DataFrame:
    """Build a blocked Bloom filter of a column's non-null values as a DataFrame of 64-bit words.

    Each value sets all its bits in one word. The filter grows with the data, so it stays
    distributed and never has to fit on a single machine.
    """
    values_df = df.select(value_col).dropna()
    distinct_count = values_df.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(value_col)))
    ).first()[0]
    num_words = max(ceil(distinct_count / VALUES_PER_WORD), 1024)
    grouped = values_df.groupBy(_word_index(value_col, num_words).alias("word_no"))
    return grouped.agg(F.bit_or(_bit_mask(value_col)).alias("bits")).withColumn(
        "word_total", F.lit(num_words).cast("bigint")
    )


def probe_bloom_filter(
    df: DataFrame, value_col: str, bloom_df: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``, which is false if ``value_col`` is definitely not in the Bloom filter."""
    size_row = bloom_df.select("word_total").first()
    if size_row is None:
        return df.withColumn(output_col, F.lit(False))
    probe_df = df.withColumns(
        {"word_no": _word_index(value_col, size_row[0]), "wanted": _bit_mask(value_col)}
    )
    might_contain = (
        F.col("bits").bitwiseAND(F.col("wanted")).eqNullSafe(F.col("wanted"))
    )
    return probe_df.join(bloom_df, "word_no", "left").select(
        *df.columns, might_contain.alias(output_col)
    )
