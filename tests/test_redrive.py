"""Check request repair against a Python reference. Bodies are synthetic and deliberately malformed."""

import json

import pytest

from feedclean.jobs.redrive import redrive_requests, revalidate_requests
from feedclean.operators.validation import validate_records
from feedclean.plans.capture import InputDataset
from feedclean.plans.intake.queries import redrive_rejected_requests
from feedclean.rules import PLACEHOLDERS
from feedclean.schema import FIELD_TYPES
from tests.comparing import assert_same_frames, collect_rows
from tests.failures import FlakySink
from tests.rows import REQUESTS, body, make_df, make_request


def _normalize_field_name(name):
    return name.encode().lower().replace(b"_", b"")


def _reference_repair(text):
    try:
        payload = json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return text
    payload = payload[0] if isinstance(payload, list) and len(payload) == 1 else payload
    if not isinstance(payload, dict):
        return text
    for field in FIELD_TYPES.keys() - payload.keys():
        if (
            len(
                matches := [
                    name
                    for name in payload
                    if _normalize_field_name(name) == _normalize_field_name(field)
                ]
            )
            == 1
        ):
            payload[field] = payload[matches[0]]
    if isinstance(tags := payload.get("tag_list"), list) and all(
        isinstance(x, str) for x in tags
    ):
        payload["tag_list"] = ",".join(tags)
    return json.dumps(
        payload | {k: v for k, v in PLACEHOLDERS.items() if payload.get(k) is None}
    )


def _assert_matches_reference_repair(spark, actual_df, requests_df):
    rejected_rows = validate_records(requests_df).where("not accepted").collect()
    repaired_df = make_df(
        spark,
        REQUESTS,
        (make_request(x.request_id, _reference_repair(x.body)) for x in rejected_rows),
    )
    expected_df = validate_records(repaired_df).withColumnRenamed(
        "accepted", "recovered"
    )
    assert_same_frames(actual_df, expected_df.select(*actual_df.columns))


def test_repair_rules_and_edge_cases(spark):
    renamed = body().replace('"unique_id"', '"UniqueID"')
    bodies = [
        f" [\n{body()}] ",
        f"[{body()},1]",
        f"[[{body()}]]",
        f"[{renamed}]",
        "[]",
        None,
        "{}",
    ]
    bodies += [renamed, renamed.replace('"title"', '"unique__id"')]
    bodies += [body(unique_id=None, UniqueId="x"), body().replace("index", "İndex")]
    bodies += [
        body(tag_list=x)
        for x in ([], ["a", ' "b', ""], ["a", None], ["a", 1.5], [["a"]])
    ]
    bodies += [
        body(title=None, follower_count=x, index=7.9) for x in (10**40, 12345678.5, {})
    ]
    bodies += [body(tag_list=["x"]).replace("tag_list", "TAGLIST")]
    requests_df = make_df(
        spark, REQUESTS, (make_request(*pair) for pair in enumerate([body(), *bodies]))
    )
    actual_df = revalidate_requests(requests_df).drop("received_ts", "body")
    assert actual_df.where("recovered").count() == 8
    _assert_matches_reference_repair(spark, actual_df, requests_df)


def test_redrive_plan_matches_reference(spark, capture_dir):
    actual_df = redrive_rejected_requests(spark, capture_dir)
    _assert_matches_reference_repair(
        spark, actual_df, InputDataset(spark, capture_dir).requests
    )


def test_redrive_resumes_after_failure_without_publishing_duplicates(
    spark, topic, new_table
):
    bodies = [body(title=None), "cut {", body(), body(title=None), body(category=None)]
    requests_df = make_df(
        spark, REQUESTS, (make_request(*pair) for pair in enumerate(bodies))
    )
    flaky_sink = FlakySink(topic)
    quarantine = new_table()
    outcomes_table = new_table()
    flaky_sink.fails_next = True
    with pytest.raises(ConnectionError):
        redrive_requests(
            requests_df.where("request_id < 2"), flaky_sink, quarantine, outcomes_table
        )
    for _ in range(2):
        redrive_requests(requests_df, flaky_sink, quarantine, outcomes_table)
    assert sorted(row.seq for row in topic.read().collect()) == [0, 3]
    quarantined_df = quarantine.read().select("request_id", "body", "failed_fields")
    assert sorted(collect_rows(quarantined_df)) == [
        (1, "cut {", "body"),
        (4, bodies[4], "category"),
    ]
