"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from feedclean.operators.pins import latest_pins
from feedclean.plans import all_plans
from feedclean.reports.tag_network import tag_rank
from tests.comparing import assert_matches_sql, assert_same_frames, get_physical_plan

PLANS = all_plans()


@pytest.fixture
def plan_of(spark, data_dir):
    return lambda name: get_physical_plan(PLANS[name](spark, data_dir))


def _count_operators(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize("name", ["clean_batch", "clean_by_rules", "latest_per_day"])
def test_deduplication_uses_single_shuffle_with_partial_aggregation(plan_of, name):
    plan = plan_of(name)
    assert _count_operators(plan, "Exchange") == 1
    assert re.search("partial_(min|max)", plan)


@pytest.mark.parametrize(
    ("name", "parses"), [("parse_messages", 1), ("validate_records", 2)]
)
def test_parsing_avoids_shuffle_and_is_not_inlined_into_filters(
    spark, data_dir, name, parses
):
    plan = get_physical_plan(PLANS[name](spark, data_dir).where("title <> description"))
    assert _count_operators(plan, "Exchange") == 0
    assert plan.count("from_json(") == parses


def test_report_scan_prunes_unused_columns(plan_of):
    read_schemas = set(
        re.findall(r"ReadSchema: (.*)", plan_of("object_key_collisions"))
    )
    assert read_schemas == {"struct<seq:bigint,ingest_ts:timestamp,unique_id:string>"}


def test_date_filter_prunes_daily_table_partitions(spark, data_dir):
    filtered_df = PLANS["backfill_clean"](spark, data_dir).where(
        "archive_day = DATE '2024-01-05'"
    )
    assert re.search(
        r"PartitionFilters: .*archive_day#\d+ = 2024-01-05",
        get_physical_plan(filtered_df),
    )


@pytest.mark.parametrize(
    "name", ["top_pins_per_category", "top_tags_per_category", "trending_tags"]
)
def test_rankings_apply_window_group_limit_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


def test_preview_avoids_global_sort(plan_of):
    assert _count_operators(plan_of("preview_clean"), "TakeOrderedAndProject") == 1


@pytest.mark.parametrize("name", ["placeholder_discovery", "tag_pairs"])
def test_plans_match_sql_with_auto_broadcast_disabled(
    spark, setting, awkward_dir, name
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_matches_sql(PLANS[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.parametrize(
    "name", ["review_sample", "tag_suggestions", "pin_topic_clusters"]
)
def test_results_are_unchanged_with_auto_broadcast_disabled(
    spark, setting, data_dir, name
):
    baseline_df = PLANS[name](spark, data_dir)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_same_frames(PLANS[name](spark, data_dir), baseline_df)


def test_tag_rank_without_broadcast_scores(awkward):
    ranked_df = tag_rank(
        latest_pins(awkward.records, ["tag_list"]), max_broadcast_tags=0
    )
    assert_matches_sql(ranked_df, "tag_rank", awkward.data_dir)
