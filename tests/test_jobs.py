"""Tests for the side outputs and idempotency of the batch jobs.

Inputs are synthetic, and some are deliberately malformed.
"""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from feedclean.jobs import daily, intake, objects
from feedclean.jobs.quarantine import quarantine_dropped
from feedclean.operators.cleaning import clean_records, project_output
from feedclean.operators.messages import parse_messages
from feedclean.schema import CLEAN_COLUMNS, MESSAGE_POSITION
from feedclean.sources.tables import DayPartitionedTable
from tests import rows
from tests.comparing import (
    assert_matches_sql,
    assert_same_frames,
    assert_same_rows,
    collect_rows,
    run_sql,
)
from tests.rows import DAY, body, make_df, record

JANUARY_5 = date(2024, 1, 5)
JANUARY_6 = date(2024, 1, 6)


@pytest.fixture
def day_table(spark, tmp_path):
    return DayPartitionedTable(spark, str(tmp_path / "daily"))


def _collect_titles(table):
    return sorted((row.archive_day.day, row.title) for row in table.read().collect())


def test_each_request_is_published_or_rejected_exactly_once(awkward, topic, new_table):
    rejects_table = new_table()
    for _ in range(2):
        intake.publish_requests(awkward.requests, topic, rejects_table, "one load")
    expected = run_sql(
        awkward.data_dir,
        "SELECT request_id, body, failed_fields FROM verdicts JOIN pin_requests USING (request_id)"
        " WHERE NOT accepted",
        verdicts="validate_records",
    )
    assert_same_rows(collect_rows(rejects_table.read().drop("received_ts")), expected)
    assert topic.read().count() + len(expected) == awkward.requests.count()


def test_replay_records_skipped_objects(awkward, topic, new_table):
    skipped_table = new_table()
    intake.replay_objects(awkward.objects, topic, skipped_table)
    reasons = dict(collect_rows(skipped_table.read().select("object_key", "reason")))
    assert reasons["raw_data/unsorted/a.json"] == "stray_key"
    assert set(reasons.values()) == {"stray_key", "invalid_body"}
    assert topic.read().count() + len(reasons) == awkward.objects.count()


def test_daily_clean_overwrites_only_target_partition(spark, archive, day_table):
    def write_two_days(seq, title):
        archive.write(
            make_df(
                spark,
                rows.RECORD_SCHEMA,
                (record(seq, x, title=title) for x in (-DAY, 0)),
            )
        )

    write_two_days(1, "old")
    daily.daily_clean(archive, day_table, JANUARY_5)
    daily.daily_clean(archive, day_table, JANUARY_6)
    write_two_days(2, "new")
    assert daily.daily_clean(archive, day_table, JANUARY_6) == JANUARY_5
    assert _collect_titles(day_table) == [(4, "old"), (5, "new")]


def test_daily_clean_allows_empty_day_but_fails_on_missing_archive(
    spark, archive, day_table
):
    with pytest.raises(FileNotFoundError):
        daily.daily_clean(archive, day_table, JANUARY_6)
    archive.write(make_df(spark, rows.RECORD_SCHEMA, [record(1, -DAY)]))
    daily.daily_clean(archive, day_table, JANUARY_6)
    assert day_table.read().columns == ["archive_day", *CLEAN_COLUMNS]
    assert day_table.read().isEmpty()


def test_catch_up_processes_only_missing_completed_days(spark, archive, day_table):
    archive.write(
        make_df(
            spark,
            rows.RECORD_SCHEMA,
            (record(day, day * DAY) for day in (-3, -1, 0, 1)),
        )
    )
    daily.daily_clean(archive, day_table, JANUARY_5)
    assert daily.catch_up(archive, day_table, JANUARY_6) == [
        date(2024, 1, 2),
        JANUARY_5,
    ]
    assert daily.catch_up(archive, day_table, JANUARY_6) == []
    assert [day for day, _ in _collect_titles(day_table)] == [2, 4, 5]


def test_backfill_is_idempotent(awkward, day_table):
    for _ in range(2):
        daily.backfill(awkward.records, day_table)
    assert_matches_sql(day_table.read(), "backfill_clean", awkward.data_dir)


def test_malformed_objects_are_quarantined(spark, tmp_path, day_table):
    prefix = "raw_data/year=2024/month=01/day=05"
    bodies = {
        f"{prefix}/a.json": body(),
        f"{prefix}/b.json": body()[:-1],
        f"{prefix}/c.json": "",
    }
    objects_df = make_df(
        spark,
        rows.OBJECT_SCHEMA,
        (rows.make_archive_object(*pair) for pair in bodies.items()),
    )
    quarantine = DayPartitionedTable(spark, str(tmp_path / "damaged"))
    daily.clean_object_day(objects_df, day_table, quarantine, JANUARY_5)
    assert _collect_titles(day_table) == [(5, "A title")]
    assert sorted(row.body for row in quarantine.read().collect()) == ["", body()[:-1]]


def test_incremental_load_handles_overlapping_date_ranges(awkward, new_table):
    table = new_table()
    for start, end in [(-20, -7), (-20, -7), (-10, 0), (1, 20)]:
        date_bounds = (JANUARY_5 + timedelta(days=offset) for offset in (start, end))
        daily.load_new_content(awkward.records, table, *date_bounds)
    actual_df = project_output(table.read(), "first_day")
    assert_matches_sql(actual_df, "incremental_clean", awkward.data_dir)


def test_quarantine_stores_dropped_records_unmodified(awkward, new_table):
    quarantine = new_table()
    quarantine_dropped(awkward.records, quarantine)
    clean_df = clean_records(awkward.records, keep=["seq"])
    dropped_df = awkward.records.distinct().join(clean_df, "seq", "left_anti")
    assert_same_frames(quarantine.read().select(*dropped_df.columns), dropped_df)
    assert set(collect_rows(quarantine.read().select("outcome"))) == {
        ("sparse",),
        ("duplicate",),
    }


def test_upsert_is_order_independent_and_idempotent(awkward, new_table):
    target_table = new_table()
    quarantine = new_table()
    for predicate in ("msg_partition > 0", "msg_partition = 0"):
        objects.upsert_objects(
            awkward.messages.where(predicate), awkward.objects, target_table, quarantine
        )
    expected = run_sql(
        awkward.data_dir,
        "SELECT * EXCLUDE (merge_action) FROM o",
        o="archive_upsert_objects",
    )
    merged_df = target_table.read()
    assert_same_rows(collect_rows(merged_df.select(*objects.OBJECT_COLUMNS)), expected)

    objects.upsert_objects(awkward.messages, awkward.objects, target_table, quarantine)
    assert_same_frames(target_table.read(), merged_df)
    missing_id_df = parse_messages(awkward.messages).where(F.isnull("unique_id"))
    columns = [*MESSAGE_POSITION, "msg_value"]
    assert_same_frames(
        quarantine.read().select(*columns), missing_id_df.select(*columns)
    )


def test_compaction_accounts_for_every_object(awkward, tmp_path, new_table):
    quarantine = new_table()
    for _ in range(2):
        compacted_table = objects.compact_objects(
            awkward.objects, str(tmp_path / "packed"), quarantine
        )
    combined_df = compacted_table.read().unionByName(
        quarantine.read(), allowMissingColumns=True
    )
    assert_same_frames(combined_df.select(*objects.OBJECT_COLUMNS), awkward.objects)
    files = compacted_table.read().inputFiles()
    assert len(files) == compacted_table.read().select("archive_day").distinct().count()
    assert any("/year=2024/month=01/day=05/" in file for file in files)


def test_object_relocation_is_idempotent(awkward, new_table):
    corrected_table = new_table()
    plan_df = objects.refile_objects(awkward.objects, corrected_table)
    retained_df = plan_df.where("refile_action <> 'superseded'").join(
        awkward.objects, "object_key"
    )
    expected_df = retained_df.withColumn(
        "object_key", F.coalesce("new_key", "object_key")
    )
    assert_same_frames(
        corrected_table.read(), expected_df.select(*objects.OBJECT_COLUMNS)
    )
    rerun_actions_df = objects.plan_relocation(corrected_table.read()).select(
        "refile_action"
    )
    assert set(collect_rows(rerun_actions_df)) == {("stays",), ("ignored",)}
