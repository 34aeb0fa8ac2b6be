"""Test that sketches and samples stay within their documented error bounds of exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from math import sqrt

import pytest
from pyspark.sql import functions as F

from feedclean.jobs.summaries import store_day_summaries
from feedclean.operators.sketches import (
    build_bloom_filter,
    frequent_values,
    probe_bloom_filter,
)
from feedclean.plans.capture import InputDataset
from feedclean.plans.estimates import queries as plans
from feedclean.reports import estimates
from feedclean.rules import PLACEHOLDERS
from feedclean.schema import CLEAN_COLUMNS
from feedclean.workspace import materialize
from tests.comparing import assert_same_frames, collect_rows, run_sql
from tests.rows import DAY, START


def _approx(expected):
    return pytest.approx(expected, rel=0.05, abs=2)


def _group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_distinct_pins_per_day_week_and_to_date(spark, capture_dir):
    ids_by_day = _group_by_key(
        run_sql(capture_dir, "SELECT archive_day, unique_id FROM t", t="records")
    )

    def count_distinct(last_day, window_days):
        return len(
            {
                x
                for day in ids_by_day
                if 0 <= (last_day - day).days < window_days
                for x in ids_by_day[day]
            }
        )

    assert sorted(collect_rows(plans.approx_distinct_pins(spark, capture_dir))) == [
        (
            day,
            len(ids_by_day[day]),
            *(
                _approx(count_distinct(day, window_days))
                for window_days in (1, 7, 10**6)
            ),
        )
        for day in sorted(ids_by_day)
    ]


def test_sketches_from_separate_loads_merge_over_date_range(spark, new_table):
    summary_table = new_table()
    for day, first_id in [(0, 0), (1, 100_000), (2, 10**7), (1, 100_000)]:
        records_df = spark.range(first_id, first_id + 200_000).select(
            F.col("id").cast("string").alias("unique_id"),
            F.timestamp_seconds(F.lit(START.timestamp() + day * DAY)).alias(
                "ingest_ts"
            ),
        )
        store_day_summaries(records_df, summary_table)
    two_day_estimate = estimates.estimate_distinct_pins_between(
        summary_table.read(), date(2024, 1, 5), date(2024, 1, 6)
    )
    assert two_day_estimate == _approx(300_000)
    assert [len(row.id_sketch) < 40_000 for row in summary_table.read().collect()] == [
        True
    ] * 3


def test_quantiles_are_observed_values_within_rank_error(spark, capture_dir):
    query = "SELECT category, follower_count FROM t WHERE follower_count IS NOT NULL ORDER BY 2"
    counts_by_category = _group_by_key(run_sql(capture_dir, query, t="clean_batch"))
    actual = collect_rows(
        plans.approx_follower_quantiles(spark, capture_dir).orderBy("percent_point")
    )
    assert Counter(row[0] for row in actual) == dict.fromkeys(counts_by_category, 5)
    for category, percentile, total, estimate in actual:
        sorted_counts = counts_by_category[category]
        tolerance = total / 200 + 1
        min_rank = bisect_left(sorted_counts, estimate) + 1
        max_rank = bisect_right(sorted_counts, estimate)
        assert total == len(sorted_counts)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= total * percentile / 100 <= max_rank + tolerance
    for quantiles in _group_by_key((row[0], row[3]) for row in actual).values():
        assert quantiles == sorted(quantiles)


def assert_heavy_hitters(estimated_counts, exact_counts, total):
    assert {
        value for value, count in exact_counts.items() if count >= total / 500
    } <= estimated_counts.keys()
    for value, estimate in estimated_counts.items():
        assert exact_counts[value] >= total / 1000
        assert abs(estimate - exact_counts[value]) <= total / 1000


def test_heavy_hitters(spark, capture_dir):
    actual = collect_rows(plans.approx_heavy_hitters(spark, capture_dir))
    for field in ("unique_id", "image_src"):
        values = run_sql(capture_dir, f"SELECT {field} FROM raw_pins")
        exact_counts = Counter(
            x for (x,) in values if x not in (None, PLACEHOLDERS.get(field))
        )
        estimated_counts = {
            value: estimate for name, value, estimate in actual if name == field
        }
        assert_heavy_hitters(estimated_counts, exact_counts, exact_counts.total())


@pytest.mark.parametrize("order", ["id", "-id", "xxhash64(id)"])
def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark, order):
    total = 300_000
    exact_counts = {"a third": 100_000, "just in": 600, "open": 450, "just out": 299}
    value_col, start = F.col("id").cast("string"), 0
    for name, count in exact_counts.items():
        value_col = F.when(
            F.col("id").between(start, start + count - 1), name
        ).otherwise(value_col)
        start += count
    count = (
        spark.range(total)
        .orderBy(F.expr(order))
        .select(F.lit(0).alias("g"), value_col.alias("v"))
    )
    result_df = frequent_values(count, "g", "v", 1 / 500).select("v", "estimated_rows")
    assert_heavy_hitters(dict(collect_rows(result_df)), exact_counts, total)


def test_seen_filter_has_no_false_negatives(spark, capture_dir):
    query = "SELECT unique_id, count(DISTINCT seq) FROM raw_pins GROUP BY ALL"
    incoming_counts = dict(run_sql(capture_dir, query))
    served_ids = {
        x for (x,) in run_sql(capture_dir, "SELECT unique_id FROM served_pins")
    }
    actual = collect_rows(plans.approx_seen_filter(spark, capture_dir))
    assert sorted(row[:2] for row in actual) == sorted(incoming_counts.items())
    matched_ids = {unique_id for unique_id, _, maybe_served in actual if maybe_served}
    assert incoming_counts.keys() & served_ids <= matched_ids
    assert (
        len(matched_ids - served_ids)
        <= 0.02 * len(incoming_counts.keys() - served_ids) + 5
    )


def test_full_bloom_filter_is_compact_with_low_false_positive_rate(spark):
    values_df = spark.range(200_000).withColumn("value", F.col("id").cast("string"))
    is_member = F.col("id") < 100_000
    bloom_df = materialize(build_bloom_filter(values_df.where(is_member), "value"))
    assert bloom_df.count() * 16 <= 4 * 100_000
    matched_df = probe_bloom_filter(values_df, "value", bloom_df, "passes").where(
        "passes"
    )
    counts = dict(collect_rows(matched_df.groupBy(is_member).count()))
    assert counts[True] == 100_000
    assert counts[False] < 0.02 * 100_000


def test_stratified_sample_draws_clean_rows_without_position_bias(spark, capture_dir):
    query = f"SELECT seq, {', '.join(CLEAN_COLUMNS)} FROM t ORDER BY seq"
    pins_by_category = _group_by_key(
        (row[-1], row) for row in run_sql(capture_dir, query, t="survivors")
    )
    samples = _group_by_key(
        (row[-2], row) for row in collect_rows(plans.review_sample(spark, capture_dir))
    )
    in_first_half = []
    for category, pins in pins_by_category.items():
        assert (
            len(set(samples[category])) == len(samples[category]) == min(len(pins), 20)
        )
        assert set(samples[category]) <= {(*row, len(pins)) for row in pins}
        if len(pins) > 100:
            in_first_half += [
                row[0] < pins[len(pins) // 2][0] for row in samples[category]
            ]
    assert abs(sum(in_first_half) - len(in_first_half) / 2) <= 2 * sqrt(
        len(in_first_half)
    )


def test_sample_depends_on_seed_not_row_order(spark, data_dir):
    records_df = InputDataset(spark, data_dir).records
    sample_df = estimates.review_sample(records_df)
    shuffled_df = records_df.repartition(5).sortWithinPartitions(F.rand(1))
    assert_same_frames(estimates.review_sample(shuffled_df), sample_df)
    assert set(collect_rows(estimates.review_sample(records_df, seed=1))) != set(
        collect_rows(sample_df)
    )
