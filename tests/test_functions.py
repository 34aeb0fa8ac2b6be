"""Value-level tests for column expressions. Edge-case strings are synthetic."""

import re
from datetime import UTC, date, datetime, timedelta
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedclean.functions import fields, object_keys, text, times
from tests.rows import DAY, at

# Each example triggers a Spark job, so batch a list of values into every example.
HYPOTHESIS_SETTINGS = settings(
    max_examples=4, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def evaluate(spark):
    """Return a helper that evaluates a column expression and maps each input to its result."""

    def evaluate_expression(expression, values, data_type="string"):
        values = list(values)
        column = F.explode(F.lit(values).cast(f"array<{data_type}>")).alias("value")
        result_df = (
            spark.range(1, numPartitions=1)
            .select(column)
            .select(expression(F.col("value")))
        )
        return dict(zip(values, (row[0] for row in result_df.collect()), strict=True))

    return evaluate_expression


def test_null_if_equal_requires_exact_match(evaluate):
    cases = {"n/a": None, "N/A": "N/A", "n/a ": "n/a ", "": "", None: None}
    assert evaluate(lambda value: fields.null_if_equal(value, "n/a"), cases) == cases


def test_expand_count_suffix_uses_string_replacement(evaluate):
    cases = {
        "25k": "25000",
        "1.5k": "1.5000",
        "1kk": "1000000",
        "2B": "2000000000",
        "5K": "5K",
    }
    assert evaluate(fields.expand_count_suffix, cases) == cases


def test_parse_count_scales_without_precision_loss(evaluate):
    cases = {
        "0": 0,
        " 742 ": 742,
        "1.005k": 1005,
        "1.2345k": 1234,
        "0.9": 0,
        "6M": 6_000_000,
        "3B": 3_000_000_000,
        "9223372036.854775807B": 2**63 - 1,
    }
    assert evaluate(fields.parse_count, cases) == cases


def test_parse_count_returns_null_for_invalid_input(evaluate):
    malformed = [
        None,
        "",
        "k",
        "5K",
        "1kk",
        "-5",
        "+5",
        "1,204",
        "1.",
        ".5k",
        "1e3",
        "7\n",
        "\t7",
        "٣",
    ]
    too_large = ["99999999999B", "9223372036.854775808B", "1" * 16]
    assert set(evaluate(fields.parse_count, malformed + too_large).values()) == {None}


def _reference_parse_count(raw_count):
    match = re.fullmatch(r" *([0-9]{1,15}(?:\.[0-9]{1,9})?)([kMB]?) *", raw_count)
    number = match and int(
        Fraction(match[1]) * 1000 ** ["", "k", "M", "B"].index(match[2])
    )
    return number if match and number < 2**63 else None


_DIGITS = st.integers(0, 10**16).map(str) | st.integers(0, 999).map(str)
_COUNT_STRING_PARTS = st.tuples(
    _DIGITS, st.sampled_from(["", "."]), _DIGITS, st.sampled_from("kMB K")
)


@HYPOTHESIS_SETTINGS
@given(st.lists(_COUNT_STRING_PARTS.map("".join), min_size=100))
def test_parse_count_matches_reference(evaluate, raw_counts):
    assert evaluate(fields.parse_count, raw_counts) == {
        x: _reference_parse_count(x) for x in raw_counts
    }


def test_boilerplate_is_stripped_at_any_position(evaluate):
    path_cases = {
        "Local save in /data/art": "/data/art",
        "a Local save in b": "a b",
        None: None,
    }
    assert evaluate(fields.strip_save_prefix, path_cases) == path_cases
    media_cases = {
        "multi-video(story page format)": "multi-video",
        " x (story page format)": "x",
    }
    assert evaluate(fields.normalize_media_type, media_cases) == media_cases


def test_flag_to_boolean_treats_nonzero_as_true(evaluate):
    cases = {0: False, 1: True, -2: True, None: None}
    assert evaluate(fields.flag_to_boolean, cases, "int") == cases


def test_digest_avoids_null_and_delimiter_collisions(spark):
    values = [None, "", ":", "a", "a:", ":a", "-1", "0", "1:a"]
    pairs_df = spark.createDataFrame(
        [(a, b) for a in values for b in values], "a string, b string"
    )
    assert (
        pairs_df.select(fields.digest(["a", "b"])).distinct().count()
        == len(values) ** 2
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.text("aAbÉ,, \t\n", max_size=12), min_size=100))
def test_tags_are_trimmed_lowercased_and_deduplicated(evaluate, tag_lists):
    def parse_tags(tag_list):
        tags = (tag.strip(" ").lower() for tag in tag_list.split(","))
        return list(dict.fromkeys(filter(None, tags)))

    assert evaluate(text.tags_of, tag_lists) == {x: parse_tags(x) for x in tag_lists}


def test_tokenization_preserves_combining_marks(evaluate):
    cases = {
        "Cafe\u0301, 2 cats; CATS!": ["cafe\u0301", "2", "cats"],
        "...": [],
        None: [],
    }
    assert evaluate(text.words_of, cases) == cases


def test_object_key_is_zero_padded_and_sanitized(evaluate):
    def build_key(unique_id):
        return object_keys.object_key(
            F.lit(date(2024, 3, 5)), object_keys.sanitize_id(unique_id)
        )

    assert evaluate(build_key, ["a-B-c"]) == {
        "a-B-c": "raw_data/year=2024/month=03/day=05/a_B_c.json"
    }


def test_key_day_parses_only_well_formed_keys(evaluate):
    cases = {
        "raw_data/year=2024/month=02/day=29/a.json": date(2024, 2, 29),
        "raw_data/year=2024/month=02/day=29/.json": date(2024, 2, 29),
        "raw_data/year=2023/month=02/day=29/a.json": None,
        "raw_data/year=2024/month=2/day=29/a.json": None,
        "raw_data/year=2024/month=02/day=29/b/a.json": None,
        "raw_data/year=2024/month=02/day=29/a.json.tmp": None,
        "2024-02-29": None,
    }
    assert evaluate(object_keys.key_day, cases) == cases


def test_date_round_trips_through_partition_path():
    assert object_keys.day_of(object_keys.folder_of(date(2024, 1, 5))) == date(
        2024, 1, 5
    )
    assert object_keys.day_of("raw_data/year=2024/month=02/day=30") is None


def test_day_boundary_is_midnight_utc(evaluate):
    cases = {
        at(-1e-6): date(2024, 1, 4),
        at(0): date(2024, 1, 5),
        at(DAY - 1e-6): date(2024, 1, 5),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC): date(1969, 12, 31),
    }
    assert evaluate(times.utc_day, cases, "timestamp") == cases


def test_processing_date_is_day_before_run_date(evaluate):
    cases = {date(2024, 3, 1): date(2024, 2, 29), date(2024, 1, 1): date(2023, 12, 31)}
    assert evaluate(times.previous_day, cases, "date") == cases
    assert {
        run_date: times.resolve_processing_date(run_date) for run_date in cases
    } == cases


def test_run_date_defaults_to_today():
    before = datetime.now(UTC)
    processing_date = times.resolve_processing_date()
    after = datetime.now(UTC)
    assert before.date() <= processing_date + timedelta(days=1) <= after.date()
