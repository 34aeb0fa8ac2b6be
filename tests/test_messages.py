"""Check parsing and validation against Python's json module, using corrupted synthetic bodies."""

import json
import random
import re

import pytest
from pyspark.sql import functions as F

from feedclean.operators.cleaning import clean_values
from feedclean.operators.messages import encode_json, parse_messages
from feedclean.operators.validation import validate_records, with_failure_reasons
from feedclean.schema import INTEGER_FIELDS, FIELD_TO_COLUMN, RECORD_COLUMNS
from tests import rows
from tests.comparing import collect_rows
from tests.rows import body, make_df


def _parse_values(spark, values):
    messages_df = make_df(
        spark,
        rows.MESSAGE_SCHEMA,
        (rows.make_message(*pair) for pair in enumerate(values)),
    )
    return parse_messages(messages_df).orderBy("msg_offset").collect()


def _make_requests_df(spark, bodies):
    return make_df(
        spark, rows.REQUESTS, (rows.make_request(*pair) for pair in enumerate(bodies))
    )


def _validate_bodies(spark, bodies):
    return (
        validate_records(_make_requests_df(spark, bodies))
        .orderBy("request_id")
        .collect()
    )


def _parse_strict_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _is_valid_field(field, value):
    if value is None or isinstance(value, list | dict):
        return False
    if field not in INTEGER_FIELDS:
        return True
    if isinstance(value, str) and not re.fullmatch(" *[+-]?[0-9]+ *", value):
        return False
    return -(2**31) <= int(value) < 2**31


@pytest.fixture(scope="module")
def mutated_bodies():
    """Return fuzzed copies of a valid body, each with one deletion, replacement or insertion."""
    rng = random.Random(7)
    valid_body = body(title='Say "hi"\n', extra={"list": [1, -2.5, None, "\\"]})
    fragments = [
        "",
        *"{}[]\",:\\ \n\x00'0-./",
        "null",
        "NaN",
        "},{",
        "]}",
        "//",
        "\ufeff",
        "{}",
    ]
    positions = [0, len(valid_body)] * 100 + rng.choices(range(len(valid_body)), k=3000)
    return [
        valid_body[:pos]
        + rng.choice(fragments)
        + valid_body[pos + rng.choice([0, 1, 1, 5, 999]) :]
        for pos in positions
    ]


def test_message_parses_iff_it_is_a_single_strict_json_object(spark, mutated_bodies):
    for text, row in zip(
        mutated_bodies, _parse_values(spark, mutated_bodies), strict=True
    ):
        payload = _parse_strict_json_object(text)
        assert (row.status == "ok") == (payload is not None), text
        for field, column in FIELD_TO_COLUMN.items():
            value = (payload or {}).get(field)
            if field in INTEGER_FIELDS:
                assert row[column] == (value if type(value) is int else None), text
            elif isinstance(value, str | None):
                assert row[column] == value, text


def test_validation_reports_exactly_the_invalid_fields(spark, mutated_bodies):
    for text, row in zip(
        mutated_bodies, _validate_bodies(spark, mutated_bodies), strict=True
    ):
        if (payload := _parse_strict_json_object(text)) is None:
            failed_fields = ["body"]
        else:
            failed_fields = [
                x
                for x in sorted(FIELD_TO_COLUMN)
                if not _is_valid_field(x, payload.get(x))
            ]
        assert (row.accepted, row.failed_fields) == (
            not failed_fields,
            ",".join(failed_fields) or None,
        ), text


def test_status_reports_parse_failure_reason(spark):
    cases = {
        None: "empty",
        b"": "empty",
        b'{"a": "\xff"}': "bad_utf8",
        b" ": "not_object",
    }
    cases |= {b"[{}]": "not_object", b"{}{}": "not_object", b" {}\n": "ok"}
    assert [row.status for row in _parse_values(spark, cases)] == list(cases.values())


def test_invalid_field_does_not_affect_other_fields(spark):
    invalid_values = ["7", 7.9, 7.0, True, 2**31, 10**30, [7], {"n": 7}, None]
    for row in _parse_values(spark, [body(index=value) for value in invalid_values]):
        assert (row.pin_index, row.downloaded, row.title) == (None, 1, "A title")


def test_string_field_stores_non_string_values_as_json(spark):
    values = [5, 10**30, True, [1, "a"], {"z": 1, "a": None}]
    parsed = _parse_values(spark, [body(title=value) for value in values])
    assert [json.loads(row.title) for row in parsed] == values


def test_string_fields_preserve_numeric_literals(spark):
    numbers = [
        "12345678.0",
        "25000000.5",
        "1.50",
        "1e400",
        "-0",
        "0",
        "-1E+2",
        "1" + "0" * 40,
    ]
    nested = ['[1.50,{"n":1e400,"s":"2.50\\",3.0]"},-7]']
    template = body(
        title='a:1.50,"b":2.0}', follower_count="?", index=7.5, image_src="1.50"
    )
    bodies = [template.replace('"?"', f" {value}\n") for value in numbers + nested]
    parsed = _parse_values(spark, bodies)
    assert [row.follower_count for row in parsed] == numbers + nested
    assert {(row.title, row.image_src) for row in parsed} == {
        ('a:1.50,"b":2.0}', "1.50")
    }
    validated_df = validate_records(_make_requests_df(spark, bodies)).orderBy(
        "request_id"
    )
    assert [row.follower_count for row in validated_df.collect()] == [*numbers, None]
    assert [row.follower_count for row in clean_values(validated_df).take(2)] == [
        12345678,
        25000000,
    ]


def test_duplicate_nested_keys_do_not_bypass_validation(spark):
    payload = body(title={"a": 1}, tag_list="?").replace('"?"', '{"a": 1, "a": 2}')
    assert [row.failed_fields for row in _validate_bodies(spark, [payload])] == [
        "tag_list,title"
    ]


def test_integers_are_coerced(spark):
    cases = [
        ("7", 7),
        (" -7 ", -7),
        ("+007", 7),
        (7.9, 7),
        (-7.9, -7),
        (True, 1),
        (False, 0),
    ]
    cases += [
        (2**31 - 0.5, 2**31 - 1),
        (-(2**31), -(2**31)),
        ("0" * 30 + "1", 1),
        (1e-300, 0),
    ]
    cases += [
        (invalid, None)
        for invalid in ("7.9", "", "7\n", "1e3", "٣", 2**31, str(2**31), 1e300, [7])
    ]
    results = _validate_bodies(spark, [body(index=value) for value, _ in cases])
    assert [row.pin_index for row in results] == [coerced for _, coerced in cases]


def test_only_scalars_are_coerced_to_strings(spark):
    cases = [(5, "5"), (10**30, str(10**30)), ("", ""), ("{}", "{}"), ("[1]", "[1]")]
    cases += [({}, None), ([1], None), (None, None)]
    results = _validate_bodies(spark, [body(title=value) for value, _ in cases])
    assert [row.title for row in results] == [coerced for _, coerced in cases]


def test_rejected_request_has_null_record_columns(spark):
    for row in _validate_bodies(spark, [body(title=None), None]):
        assert {row[column] for column in RECORD_COLUMNS} == {None}


def test_failure_reasons_distinguish_null_invalid_and_missing_fields(spark):
    payload = rows.members(title=None, index=None, downloaded="yes", category=[])
    del payload["tag_list"]
    reasons = (
        with_failure_reasons(_make_requests_df(spark, [json.dumps(payload)]))
        .first()
        .reasons
    )
    assert {field: reason for field, reason in reasons.items() if reason} == {
        "title": "null",
        "index": "null",
        "downloaded": "bad_value",
        "category": "bad_value",
        "tag_list": "missing",
    }


def test_json_encoding_round_trips(spark):
    titles = [
        None,
        "",
        " ",
        'a"b\\c\r\n\x00\u2028',
        "Cafe\u0301 \U0001f9f6",
        "{",
        "long " * 50_000,
    ]
    records_df = make_df(
        spark,
        rows.RECORD_SCHEMA,
        (rows.record(0, title=title, index=None) for title in titles),
    )
    decoded_df = parse_messages(records_df.select(encode_json().alias("msg_value")))
    valid_df = decoded_df.where(F.col("status") == "ok")
    assert collect_rows(valid_df.select(*RECORD_COLUMNS)) == collect_rows(
        records_df.select(*RECORD_COLUMNS)
    )
