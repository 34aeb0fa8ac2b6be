"""Tests for reports and their boundary conditions, using synthetic rows and hand-computed results."""

from datetime import date

from feedclean.reports import flow
from feedclean.reports.payloads import rejected_request_outcomes
from feedclean.reports.placeholders import audit_rules
from feedclean.reports.values import category_spellings
from feedclean.schema import REQUEST_SCHEMA
from feedclean.sources.topics import LandingFolder
from feedclean.streaming.lateness import find_late_messages
from feedclean.streaming.publish_audit import start_publish_audit
from feedclean.streaming.resends import start_session_tracker
from feedclean.streaming.running import await_all
from tests import rows
from tests.comparing import assert_same_rows, collect_rows
from tests.rows import (
    DAY,
    HOUR,
    at,
    body,
    make_df,
    make_message,
    record,
    make_request,
    naive_utc,
)

MICROSECOND = 1e-6


def test_clock_skew_does_not_affect_other_stale_day_findings(spark):
    ingest_times = {1: 0, 2: 365 * DAY, 3: 10, 4: 20, 5: 30, 6: DAY, 7: DAY, 8: DAY}
    records = make_df(
        spark, rows.RECORD_SCHEMA, [record(*pair) for pair in ingest_times.items()] * 2
    )
    arrival_times = [
        (1, 5),
        (1, 2 * DAY),
        (2, 6),
        (3, DAY + HOUR),
        (4, DAY + HOUR + MICROSECOND),
        (6, DAY + 5),
    ]
    arrival_times += [(7, 366 * DAY), (8, -364 * DAY), (8, DAY + 9), (99, 0)]
    arrivals = make_df(
        spark,
        rows.ARRIVAL_SCHEMA,
        ({"seq": n, "arrived_ts": at(x)} for n, x in arrival_times),
    )
    runs = [(6, DAY, "success"), (6, DAY + HOUR, "success"), (6, 3 * DAY, "failed")]
    attempts = [
        {"run_date": date(2024, 1, day), "started_ts": at(seconds), "outcome": outcome}
        for day, seconds, outcome in [*runs, (7, 2 * DAY, "success")]
    ]
    result = flow.stale_days(
        records, arrivals, make_df(spark, rows.ATTEMPT_SCHEMA, attempts)
    )
    assert sorted(collect_rows(result)) == [
        (date(2024, 1, 5), naive_utc(DAY + HOUR), 4, 1, 1, True),
        (date(2024, 1, 6), naive_utc(2 * DAY), 3, 0, 1, False),
    ]


def test_rule_audit_counts_records_dropped_solely_by_each_rule(spark):
    records = [
        *[record(1, title="n/a")] * 2,
        record(2, title="n/a", description=None),
        record(3, title="n/a", description=None, tag_list=None, image_src="none"),
    ]
    rule_rows = [
        ("title", "n/a"),
        ("title", "n/a"),
        ("image_src", "none"),
        ("title", "?"),
        ("x", "y"),
    ]
    rules = make_df(
        spark,
        rows.RULE_SCHEMA,
        (dict(zip(rows.RULE_SCHEMA.names, x, strict=True)) for x in rule_rows),
    )
    assert sorted(
        collect_rows(audit_rules(make_df(spark, rows.RECORD_SCHEMA, records), rules))
    ) == [
        ("image_src", "none", 1, 1, 0, "active"),
        ("title", "?", 1, 0, 0, "unused"),
        ("title", "n/a", 2, 3, 1, "active"),
        ("x", "y", 1, 0, 0, "ignored"),
    ]


def test_category_variants_map_to_most_frequent_spelling(spark):
    names = [
        "paper-kites",
        "paper-kites",
        " Paper_ kites",
        "paperkites",
        "ink",
        "Ink",
        None,
    ]
    records = [record(seq, category=name) for seq, name in enumerate(names)]
    result = category_spellings(
        make_df(spark, rows.RECORD_SCHEMA, records + [records[2]] * 5)
    )
    assert sorted(collect_rows(result)) == [
        (" Paper_ kites", 1, "paper-kites", 2),
        ("ink", 1, "Ink", 1),
    ]


def test_only_requests_at_or_after_rejection_count_as_resends(spark):
    payloads = [
        (body(title=None), 5),
        (body(), 5),
        (body(), 9),
        (body(index="x"), 9 + MICROSECOND),
        ("{", 0),
    ]
    requests = make_df(
        spark,
        rows.REQUESTS,
        (make_request(n, *pair) for n, pair in enumerate(payloads)),
    )
    assert sorted(collect_rows(rejected_request_outcomes(requests))) == [
        (0, "a-1", naive_utc(5), "title", "resent", naive_utc(5)),
        (3, "a-1", naive_utc(9 + MICROSECOND), "index", "lost", None),
        (4, None, naive_utc(0), "body", "unknown", None),
    ]


def test_delay_of_exactly_ten_minutes_is_not_late(spark):
    times = [(600, 0), (0, 0), (-MICROSECOND, 0), (600, 0), (-HOUR, 1)]
    messages = make_df(
        spark,
        rows.MESSAGE_SCHEMA,
        (make_message(n, None, *x) for n, x in enumerate(times)),
    )
    assert collect_rows(find_late_messages(messages, None)) == [
        (0, 2, naive_utc(-MICROSECOND), naive_utc(600), 600, True)
    ]
    coverage = flow.lateness_coverage(messages, [0, 600, 601])
    assert_same_rows(
        collect_rows(coverage), [(0, 3, 2, 0.6), (600, 4, 1, 0.8), (601, 5, 0, 1.0)]
    )


def test_volume_at_exactly_half_or_twice_baseline_is_normal(spark):
    volumes = {day * 24 + hour: 4 for day in range(7) for hour in range(4)}
    volumes |= {168: 1, 169: 2, 170: 8, 171: 9}
    hours = [hour for hour, count in volumes.items() for _ in range(count)]
    records = make_df(
        spark,
        rows.RECORD_SCHEMA,
        (record(n, hour * HOUR) for n, hour in enumerate(hours)),
    )
    result = (
        flow.hourly_volume_anomalies(records)
        .where("baseline = 4")
        .orderBy("hour_start")
    )
    assert [row.finding for row in result.collect()] == [
        "drop",
        "normal",
        "normal",
        "spike",
    ]


def test_gap_of_exactly_thirty_minutes_does_not_split_session(
    spark, topic, new_table, progress
):
    sessions = new_table()
    times = [0, 1800, 3600 + MICROSECOND]
    topic.deliver(
        make_df(
            spark,
            rows.MESSAGE_SCHEMA,
            (make_message(n, body(), x) for n, x in enumerate(times)),
        )
    )
    await_all(start_session_tracker(topic, sessions, progress))
    result = sessions.read().select("first_ts", "message_total")
    assert sorted(collect_rows(result)) == [
        (naive_utc(0), 2),
        (naive_utc(3600 + MICROSECOND), 1),
    ]


def test_publish_audit_match_window_is_inclusive(
    spark, topic, new_table, progress, tmp_path
):
    delays = {"a": -1 - MICROSECOND, "b": -1, "c": 60, "d": 60 + MICROSECOND}
    message_args = [
        (n, body(unique_id=pin_id), delay)
        for n, (pin_id, delay) in enumerate(delays.items())
    ]
    request_log = LandingFolder(spark, str(tmp_path / "requests"), REQUEST_SCHEMA)
    audit_results = new_table()
    request_log.deliver(
        make_df(
            spark,
            rows.REQUESTS,
            (make_request(n, payload) for n, payload, _ in message_args),
        )
    )
    topic.deliver(
        make_df(
            spark, rows.MESSAGE_SCHEMA, (make_message(*args) for args in message_args)
        )
    )
    await_all(
        start_publish_audit(
            request_log.read_stream(), topic, audit_results, new_table(), progress
        )
    )
    result = dict(
        collect_rows(audit_results.read().select("unique_id", "first_msg_ts"))
    )
    assert result == {"a": None, "b": naive_utc(-1), "c": naive_utc(60), "d": None}
