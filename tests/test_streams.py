"""Tests that streaming results do not depend on micro-batch boundaries, failures or restarts.

Most tests deliver their input in batches with out-of-order event times. After the first delivery, a
micro-batch fails once its rows have been written, so the restarted query replays that batch.
The messages are synthetic and the failures are injected.
"""

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from feedclean.functions.object_keys import day_folder
from feedclean.jobs.daily import clean_archive_days
from feedclean.operators.cleaning import project_output
from feedclean.plans.sandbox import split_into_batches
from feedclean.reports.reconcile import reconcile_serving_with_daily
from feedclean.rules import CONTENT_KEY, DETAIL_FIELDS
from feedclean.schema import MESSAGE_POSITION, RECORD_COLUMNS, REQUEST_SCHEMA
from feedclean.sources.jdbc import JdbcTable
from feedclean.sources.tables import IS_DELETED, DayPartitionedTable
from feedclean.sources.topics import LandingFolder
from feedclean.streaming import latest, volume
from feedclean.streaming.feed import PipelineStores, run_pipeline
from feedclean.streaming.intake import start_archiver
from feedclean.streaming.lateness import start_lateness_monitor
from feedclean.streaming.publish_audit import start_publish_audit
from feedclean.streaming.resends import resend_bursts, start_session_tracker
from feedclean.streaming.running import Progress, await_all
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows, run_sql
from tests.failures import FlakySink, WriteOnlyTable, run_with_restarts
from tests.rows import (
    DAY,
    HOUR,
    MESSAGE_SCHEMA,
    REQUESTS,
    at,
    body,
    make_df,
    make_message,
    make_request,
    naive_utc,
)

KEY_FIRST_COLUMNS = (*CONTENT_KEY, *DETAIL_FIELDS)
KEY_WIDTH = len(CONTENT_KEY)


@pytest.fixture
def flaky(new_table):
    return FlakySink(new_table())


@pytest.fixture
def consume(awkward, topic):
    """Run a job over the edge-case messages in three batches, each partition in offset order."""

    def run(start_query, flaky_sink):
        batches = split_into_batches(awkward.messages, "msg_offset", 3)
        run_with_restarts(
            batches, topic.deliver, lambda: await_all(start_query()), flaky_sink
        )

    return run


def read_served_keys(data_dir):
    return run_sql(data_dir, f"SELECT {', '.join(CONTENT_KEY)} FROM served_pins")


@pytest.mark.parametrize(
    ("name", "start"),
    [
        ("stream_upsert_latest", latest.start_latest_upserter),
        ("stream_hourly_volume", volume.start_hourly_volume),
        ("stream_placeholder_alerts", volume.start_placeholder_alerts),
    ],
)
def test_streaming_tables_include_late_messages(
    awkward, topic, any_table, progress, consume, name, start
):
    table = FlakySink(any_table)
    consume(lambda: start(topic, table, progress), table)
    assert_matches_sql(table.read(), name, awkward.data_dir)


def test_hourly_volume_uses_single_streaming_source(awkward, new_table, progress):
    await_all(
        query := volume.start_hourly_volume(awkward.topic(), new_table(), progress)
    )
    assert len(query.lastProgress.sources) == 1


def test_session_state_persists_across_restarts(
    awkward, topic, flaky, progress, consume
):
    consume(lambda: start_session_tracker(topic, flaky, progress), flaky)
    assert_matches_sql(resend_bursts(flaky), "stream_resend_sessions", awkward.data_dir)


def test_late_message_merges_two_sessions(spark, topic, any_table, progress):
    for times in ([0, HOUR, 2 * HOUR], [HOUR / 2]):
        topic.deliver(
            make_df(
                spark, MESSAGE_SCHEMA, (make_message(int(x), body(), x) for x in times)
            )
        )
        await_all(start_session_tracker(topic, any_table, progress))
    sessions = any_table.read().select("first_ts", "last_ts", "message_total")
    assert_same_rows(
        collect_rows(sessions),
        [
            (naive_utc(0), naive_utc(HOUR), 3),
            (naive_utc(2 * HOUR), naive_utc(2 * HOUR), 1),
        ],
    )


def test_message_burst_is_aggregated_and_only_changed_sessions_are_written(
    spark, topic, new_table, progress
):
    sessions = new_table()
    burst = [make_message(n, body(), HOUR + n % 60) for n in range(3000)]
    topic.deliver(
        make_df(spark, MESSAGE_SCHEMA, [*burst, make_message(3000, body(), DAY)])
    )
    await_all(query := start_session_tracker(topic, WriteOnlyTable(sessions), progress))
    assert query.lastProgress.stateOperators[0].numRowsUpdated == 1

    previous_load_no = sessions.last_load_no()
    topic.deliver(
        make_df(spark, MESSAGE_SCHEMA, [make_message(3001, body(), HOUR - 1)])
    )
    await_all(start_session_tracker(topic, WriteOnlyTable(sessions), progress))
    changes = sessions.read_with_removals(previous_load_no).select(
        "first_ts", "message_total", IS_DELETED
    )
    assert_same_rows(
        collect_rows(changes),
        [(naive_utc(HOUR - 1), 3001, False), (naive_utc(HOUR), 3000, True)],
    )


def test_pins_in_same_state_shard_keep_separate_sessions(
    spark, topic, new_table, progress, monkeypatch
):
    monkeypatch.setattr("feedclean.streaming.resends.SESSION_SHARDS", 2)
    sessions = new_table()
    pin_ids = ["", "a", "A", "a ", "a\0b", "a\0c", "\U0001f9f6", *map(str, range(20))]
    message_args = [
        (body(unique_id=pin_id), time) for pin_id in pin_ids for time in (0, HOUR)
    ]
    topic.deliver(
        make_df(
            spark,
            MESSAGE_SCHEMA,
            (make_message(n, *x) for n, x in enumerate(message_args)),
        )
    )
    await_all(query := start_session_tracker(topic, sessions, progress))
    assert query.lastProgress.stateOperators[0].numRowsUpdated == 2
    assert sessions.read().count() == len(message_args)

    previous_load_no = sessions.last_load_no()
    late_ids = pin_ids[::2]
    late_messages = (
        make_message(n, body(unique_id=pin_id), HOUR / 2)
        for n, pin_id in enumerate(late_ids, len(message_args))
    )
    topic.deliver(make_df(spark, MESSAGE_SCHEMA, late_messages))
    await_all(start_session_tracker(topic, sessions, progress))
    changes = sessions.read_with_removals(previous_load_no)
    assert_same_rows(
        collect_rows(
            changes.select("unique_id", "first_ts", "message_total", IS_DELETED)
        ),
        [
            (pin_id, *x)
            for pin_id in late_ids
            for x in [(naive_utc(0), 3, False), (naive_utc(HOUR), 1, True)]
        ],
    )


@pytest.mark.parametrize("failing", ["late", "marks"])
def test_high_watermarks_persist_across_restarts(
    awkward, topic, flaky, new_table, progress, consume, failing
):
    stores = {"late": new_table(), "marks": new_table(), failing: flaky}
    consume(lambda: start_lateness_monitor(topic, progress=progress, **stores), flaky)
    assert_matches_sql(stores["late"].read(), "stream_late_messages", awkward.data_dir)


def test_publish_audit_matches_requests_across_batches(
    spark, awkward, topic, flaky, new_table, progress, tmp_path
):
    request_log = LandingFolder(spark, str(tmp_path / "requests"), REQUEST_SCHEMA)
    seen_messages = new_table()

    def deliver(batch_pair):
        request_log.deliver(batch_pair[0])
        topic.deliver(batch_pair[1])

    def run():
        await_all(
            start_publish_audit(
                request_log.read_stream(), topic, flaky, seen_messages, progress
            )
        )

    request_batches = split_into_batches(awkward.requests, "request_id", 3)
    message_batches = split_into_batches(awkward.messages, "msg_offset", 3)
    run_with_restarts(
        zip(request_batches, message_batches, strict=True), deliver, run, flaky
    )
    assert_matches_sql(flaky.read(), "stream_publish_audit", awkward.data_dir)


def test_reevaluated_request_keeps_earliest_match(
    spark, topic, new_table, progress, tmp_path
):
    request_log = LandingFolder(spark, str(tmp_path / "requests"), REQUEST_SCHEMA)
    audit_results = new_table()
    seen_messages = new_table()
    # Use one pin per second of a time bucket to cover every way a match can cross a bucket boundary.
    pins = {second: body(unique_id=str(second)) for second in range(61)}
    request_log.deliver(
        make_df(spark, REQUESTS, (make_request(n, pin, n) for n, pin in pins.items()))
    )
    for batch_no, (delay, expected_delay) in enumerate(
        [(60, 60), (-62, 60), (-1, -1), (61, -1)]
    ):
        messages = (
            make_message(100 * batch_no + n, pin, n + delay) for n, pin in pins.items()
        )
        topic.deliver(make_df(spark, MESSAGE_SCHEMA, messages))
        stores = WriteOnlyTable(audit_results), seen_messages
        await_all(
            start_publish_audit(request_log.read_stream(), topic, *stores, progress)
        )
        result = collect_rows(audit_results.read().select("request_id", "first_msg_ts"))
        assert_same_rows(result, [(n, naive_utc(n + expected_delay)) for n in pins])


def test_batch_without_valid_messages_leaves_results_unchanged(
    spark, topic, new_table, progress, tmp_path
):
    request_log = LandingFolder(spark, str(tmp_path / "requests"), REQUEST_SCHEMA)
    request_log.deliver(make_df(spark, REQUESTS, [make_request(1, body())]))
    sessions = new_table()
    audit_results = new_table()
    seen_messages = new_table()
    for offset, value in enumerate([body(), None]):
        topic.deliver(make_df(spark, MESSAGE_SCHEMA, [make_message(offset, value)]))
        await_all(
            start_session_tracker(
                topic, sessions, Progress(str(tmp_path / "sessions"))
            ),
            start_publish_audit(
                request_log.read_stream(), topic, audit_results, seen_messages, progress
            ),
        )
    assert [row.message_total for row in sessions.read().collect()] == [1]
    assert [row.published for row in audit_results.read().collect()] == [True]


def test_daily_clean_stream_updates_earlier_days(awkward, archive, flaky, progress):
    def run():
        await_all(latest.start_daily_clean_stream(archive, flaky, progress))

    first, second, third = split_into_batches(awkward.records, "seq", 3)
    run_with_restarts([first, third, second], archive.write, run, flaky)
    result = project_output(flaky.read(), "archive_day", "seq")
    assert_matches_sql(result, "stream_archive_clean", awkward.data_dir)

    idle_query = latest.start_daily_clean_stream(archive, flaky, progress)
    await_all(idle_query)
    assert sum(batch.numInputRows for batch in idle_query.recentProgress) == 0


def test_archiver_writes_each_message_exactly_once(
    awkward, topic, archive, flaky, progress, tmp_path
):
    def run():
        await_all(start_archiver(topic, archive, flaky, progress))

    run_with_restarts(
        split_into_batches(awkward.messages, "msg_offset", 3), topic.deliver, run, flaky
    )
    orphaned_task_file = (
        tmp_path / "archive/_drafts/x/year=2024/month=01/day=05/part-lost.json"
    )
    orphaned_task_file.parent.mkdir(parents=True)
    orphaned_task_file.write_text(body())

    archived = archive.read_days(archive.days()).select(
        *MESSAGE_POSITION,
        F.col("ingest_ts").alias("msg_ts"),
        day_folder(F.col("archive_day")).alias("day_folder"),
        *RECORD_COLUMNS,
    )
    assert_matches_sql(archived, "topic_to_archive", awkward.data_dir)
    assert archived.count() + flaky.read().count() == awkward.messages.count()
    day_files = archive.read_days([date(2024, 1, 5)]).inputFiles()
    assert [file.split("/")[-2] for file in day_files] == ["day=05"] * 3


def _make_messages_df(spark, message_tuples):
    """Build a messages DataFrame from ``(offset, seq, unique_id, title, hour)`` tuples; ``seq`` may be None."""
    rows = (
        make_message(offset, body(unique_id=unique_id, title=title), hour * HOUR)
        | {"seq": seq}
        for offset, seq, unique_id, title, hour in message_tuples
    )
    return make_df(
        spark,
        MESSAGE_SCHEMA.append(MESSAGE_SCHEMA.field("msg_offset").with_name("seq")),
        rows,
    )


def test_archiver_deduplicates_republished_messages_by_seq(
    spark, topic, archive, new_table, progress
):
    batches = [[1, 2, 1, None], [2, 3, None], [1, 2, 3], [9]]
    for batch_no, seqs in enumerate(batches):
        message_tuples = [
            (10 * batch_no + n, seq, "a", "One", 0) for n, seq in enumerate(seqs)
        ]
        topic.deliver(_make_messages_df(spark, message_tuples))
        await_all(start_archiver(topic, archive, new_table(), progress))
    archived = archive.read_days(archive.days()).select("seq", "msg_offset")
    assert_same_rows(
        collect_rows(archived),
        [(1, 0), (2, 1), (None, 3), (3, 11), (None, 12), (9, 30)],
    )


def test_keeps_latest_message_from_producers_with_and_without_seq(
    spark, topic, archive, new_table, progress, tmp_path
):
    batches = [
        [
            (0, 5, "mixed", "lost", 8),
            (1, 7, "numbered", "won", 8),
            (2, 6, "numbered", "lost", 20),
        ],
        [
            (3, None, "mixed", "won", 20),
            (4, 9, "three", "lost", 8),
            (5, 8, "three", "won", 20),
        ],
        [(6, 10, "mixed", "lost", 9), (7, None, "three", "lost", 12)],
    ]
    streaming_table = new_table()
    daily_table = DayPartitionedTable(spark, str(tmp_path / "daily"))
    for batch in batches:
        topic.deliver(_make_messages_df(spark, batch))
        await_all(start_archiver(topic, archive, new_table(), progress.of("archiver")))
        await_all(
            latest.start_daily_clean_stream(
                archive, streaming_table, progress.of("follower")
            )
        )
    clean_archive_days(archive, daily_table, archive.days())
    for table in (daily_table, streaming_table):
        assert [row.title for row in table.read().collect()] == ["won"] * 3


def test_archiver_startup_failure_leaves_no_active_queries(
    spark, topic, archive, progress
):
    topic.create()
    unreachable_table = JdbcTable(spark, "jdbc:derby:memory:absent", "set_aside")
    with pytest.raises(Py4JJavaError, match="not found"):
        start_archiver(topic, archive, unreachable_table, progress)
    assert spark.streams.active == []


def test_publish_audit_fails_on_null_request_id(
    spark, topic, new_table, progress, tmp_path
):
    topic.create()
    request_log = LandingFolder(spark, str(tmp_path / "requests"), REQUEST_SCHEMA)
    request_log.deliver(make_df(spark, REQUESTS, [make_request(None, body())]))
    with pytest.raises(StreamingQueryException, match="needs numbered requests"):
        await_all(
            start_publish_audit(
                request_log.read_stream(), topic, new_table(), new_table(), progress
            )
        )


def test_end_to_end_pipeline_resumes_after_failure(
    spark, awkward, topic, archive, new_table, progress, tmp_path
):
    request_log = LandingFolder(spark, str(tmp_path / "requests"), REQUEST_SCHEMA)
    stores = PipelineStores(
        FlakySink(topic), new_table(), archive, new_table(), serving=new_table()
    )

    def run():
        run_pipeline(request_log.read_stream(), stores, progress)

    run_with_restarts(
        split_into_batches(awkward.requests, "request_id", 2),
        request_log.deliver,
        run,
        stores.topic,
    )
    archived_count = archive.read_days(archive.days()).count()
    assert archived_count + stores.rejects.read().count() == awkward.requests.count()
    daily_table = DayPartitionedTable(spark, str(tmp_path / "daily"))
    clean_archive_days(archive, daily_table, archive.days())
    reconciliation = reconcile_serving_with_daily(
        stores.serving.read(), daily_table.read()
    )
    assert_matches_sql(reconciliation, "feed_end_to_end", awkward.data_dir)
