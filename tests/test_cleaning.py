"""Tests for the cleaning rules, using small sets of synthetic records."""

import pytest
from pyspark.sql import functions as F

from feedclean.operators.cleaning import (
    clean_days,
    clean_records,
    null_listed_placeholders,
)
from feedclean.rules import PLACEHOLDERS
from feedclean.schema import CLEAN_TYPES
from feedclean.sources.archive import with_archive_day
from tests.comparing import assert_same_frames
from tests.rows import DAY, RECORD_SCHEMA, RULE_SCHEMA, make_df, record

NO_TITLE = PLACEHOLDERS["title"]
NO_TAGS = PLACEHOLDERS["tag_list"]


def _make_traceable_records(spark, records):
    """Build a DataFrame with ``seq`` copied to ``follower_count`` to identify retained records."""
    return make_df(spark, RECORD_SCHEMA, records).withColumn(
        "follower_count", F.col("seq").cast("string")
    )


def test_cleans_record_into_typed_row(spark):
    raw_record = record(
        1, title=NO_TITLE, is_image_or_video="multi-video(story page format)"
    )
    pins_df = clean_records(make_df(spark, RECORD_SCHEMA, [raw_record]))
    assert pins_df.dtypes == list(CLEAN_TYPES.items())
    assert pins_df.first().asDict() == {
        "unique_id": "a-1",
        "title": None,
        "description": "A description",
        "follower_count": 1500,
        "tag_list": "red,blue",
        "is_image_or_video": "multi-video",
        "image_src": "https://images.example/1.jpg",
        "downloaded": True,
        "save_location": "/data/kites",
        "category": "kites",
    }


DEDUP_CASES = {
    "two placeholders are sparse": ([record(1, title=NO_TITLE, tag_list=NO_TAGS)], []),
    "empty text is content": (
        [record(1, title="", description="", tag_list=None)],
        [1],
    ),
    "a placeholder has one column": (
        [record(1, description=NO_TITLE, tag_list=None)],
        [1],
    ),
    "the lowest seq wins": ([record(2, 0), record(1, DAY), record(1, DAY)], [1]),
    "an edit is new content": ([record(1), record(2, title="A title ")], [1, 2]),
    "null equals its placeholder": (
        [record(1, title=None), record(2, title=NO_TITLE)],
        [1],
    ),
    "null differs from empty text": (
        [record(1, title=None), record(2, title="")],
        [1, 2],
    ),
}

LAST_WRITE_CASES = {
    "the highest seq wins": ([record(2, 0), record(1, 60, title="Other")], [2]),
    "days are separate": ([record(1, -1), record(2, 0)], [1, 2]),
    "hyphen and underscore collide": ([record(1), record(2, unique_id="a_1")], [2]),
    "case is kept": ([record(1), record(2, unique_id="A-1")], [1, 2]),
    "a sparse write hides a full one": (
        [record(1), record(2, title=None, tag_list=None)],
        [],
    ),
}


@pytest.mark.parametrize("case", DEDUP_CASES)
def test_drops_sparse_and_duplicate_records(spark, case):
    records, expected = DEDUP_CASES[case]
    pins_df = clean_records(_make_traceable_records(spark, records))
    assert sorted(pin.follower_count for pin in pins_df.collect()) == expected


@pytest.mark.parametrize("case", LAST_WRITE_CASES)
def test_last_write_wins_per_day(spark, case):
    records, expected = LAST_WRITE_CASES[case]
    pins_df = clean_days(with_archive_day(_make_traceable_records(spark, records)))
    assert sorted(pin.follower_count for pin in pins_df.collect()) == expected


@pytest.mark.parametrize("order", [["seq"], []])
def test_result_is_independent_of_input_order(awkward, order):
    records_df = awkward.records
    shuffled_df = (
        records_df.union(records_df).repartition(5).sortWithinPartitions(F.rand(3))
    )
    assert_same_frames(
        clean_records(shuffled_df, order), clean_records(records_df, order)
    )


def test_default_rule_table_matches_builtin_rules(spark, awkward):
    default_rules_df = make_df(
        spark,
        RULE_SCHEMA,
        (dict(zip(RULE_SCHEMA.names, rule)) for rule in PLACEHOLDERS.items()),
    )
    result_df = clean_records(awkward.records, rule_table=default_rules_df)
    assert_same_frames(result_df, clean_records(awkward.records))


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_joined_rule_table_matches_inlined_rules(setting, awkward, broadcast_limit):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    joined_df = null_listed_placeholders(
        awkward.records, awkward.rule_table, max_inline_rules=2
    )
    assert_same_frames(
        joined_df, null_listed_placeholders(awkward.records, awkward.rule_table)
    )
