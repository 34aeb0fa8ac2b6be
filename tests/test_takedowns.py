"""Tests that takedowns permanently delete only the requested pins. All pins and failures are synthetic."""

from hashlib import sha256
from pathlib import Path
from shutil import copytree

import pytest
from pyspark.sql import DataFrameWriter

from feedclean.jobs.daily import backfill
from feedclean.jobs.erasure import erase_pins
from feedclean.plans.sandbox import split_into_batches
from feedclean.rules import CONTENT_KEY
from feedclean.schema import TAKEDOWN_SCHEMA
from feedclean.sources.archive import Archive
from feedclean.sources.files import Folder
from feedclean.sources.tables import DayPartitionedTable
from feedclean.sources.topics import LandingFolder
from feedclean.streaming.running import await_all
from feedclean.streaming.takedowns import start_takedown_cleaner
from tests import rows
from tests.comparing import assert_matches_sql, assert_same_frames, collect_rows
from tests.failures import FlakySink, run_with_restarts
from tests.rows import DAY, body, make_df, record, make_archive_object


def _make_takedowns_df(spark, *pin_ids):
    return make_df(
        spark,
        rows.TAKEDOWNS,
        (rows.make_takedown(*pair) for pair in enumerate(pin_ids)),
    )


@pytest.fixture
def records(spark):
    pin_days = [
        ("gone-1", 0),
        ("gone_1", 0),
        ("later", 0),
        ("gone-1", 1),
        ("kept", 2),
        ("kept", 2),
    ]
    input_rows = (
        record(9 - n, day * DAY, unique_id=pin_id)
        for n, (pin_id, day) in enumerate(pin_days)
    )
    return make_df(spark, rows.RECORD_SCHEMA, input_rows)


def _read_archived_records(archive, reference_df):
    return archive.read_days(archive.days()).select(*reference_df.columns)


@pytest.mark.parametrize("options", [{}, {"compression": "gzip"}])
def test_erasure_deletes_all_copies_without_rewriting_other_partitions(
    spark, tmp_path, records, options
):
    archive = Archive(spark, str(tmp_path / "an archive"), options)
    daily_table = DayPartitionedTable(spark, str(tmp_path / "daily"))
    archive.write(records)
    for _ in range(2):
        backfill(records, daily_table)

    def list_last_day_files():
        files = [
            *_read_archived_records(archive, records).inputFiles(),
            *daily_table.read().inputFiles(),
        ]
        return [file for file in files if Path(file).parent.name.endswith("07")]

    initial_files = list_last_day_files()
    for pin_ids in (["gone-1", None], ["gone-1", "later"]):
        assert (
            erase_pins(_make_takedowns_df(spark, *pin_ids), archive, daily=daily_table)
            == []
        )
    assert_same_frames(
        _read_archived_records(archive, records),
        records.where("unique_id in ('gone_1', 'kept')"),
    )
    assert list_last_day_files() == initial_files
    recursive_reader = spark.read.option("recursiveFileLookup", True)
    assert recursive_reader.json(str(tmp_path / "an archive")).count() == 3
    assert collect_rows(
        recursive_reader.parquet(str(tmp_path / "daily")).select("unique_id")
    ) == [("kept",)]


def test_erasure_supersedes_and_reports_files_from_other_runs(
    spark, tmp_path, records, monkeypatch
):
    Archive(spark, str(tmp_path / "made")).write(records)
    archive = Archive(spark, str(copytree(tmp_path / "made", tmp_path / "old")))
    original_rename = Folder.rename

    def failing_rename(folder, name, new_name):
        if "day=05" in new_name:
            raise OSError("made to fail")
        original_rename(folder, name, new_name)

    expected = records.where("unique_id <> 'gone-1'")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made to fail"):
        patch.setattr(Folder, "rename", failing_rename)
        erase_pins(_make_takedowns_df(spark, "gone-1"), archive)
    assert_same_frames(
        _read_archived_records(archive, records).where("unique_id <> 'gone-1'"),
        expected,
    )

    undeleted_files = erase_pins(_make_takedowns_df(spark, "gone-1"), archive)
    files = (tmp_path / "old/raw_data").rglob("*.json")
    files_with_erased_pin = [file for file in files if "gone-1" in file.read_text()]
    assert undeleted_files == sorted(map(str, files_with_erased_pin))
    assert_same_frames(_read_archived_records(archive, records), expected)
    assert archive.read_inferred().count() == expected.count()


@pytest.mark.parametrize("broadcast_limit", ["10m", "4k", "-1"])
def test_retained_rows_are_shuffled_only_when_broadcast_is_disabled(
    spark, tmp_path, archive, setting, monkeypatch, broadcast_limit
):
    pin_ids = [sha256(bytes([n])).hexdigest() for n in range(240)]
    input_rows = (
        record(n, n % 3 * DAY, unique_id=pin_id) for n, pin_id in enumerate(pin_ids)
    )
    records = make_df(spark, rows.RECORD_SCHEMA, input_rows)
    daily_table = DayPartitionedTable(spark, str(tmp_path / "daily"))
    archive.write(records)
    backfill(records, daily_table)
    plans = []
    original_partition_by = DataFrameWriter.partitionBy

    def capture_plan(writer, *partition_columns):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        return original_partition_by(writer, *partition_columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", capture_plan)
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    setting("spark.sql.files.maxPartitionBytes", "8k")
    assert (
        erase_pins(
            _make_takedowns_df(spark, *pin_ids[:120]), archive, daily=daily_table
        )
        == []
    )
    assert {" Exchange " in plan for plan in plans} == {broadcast_limit == "-1"}
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "8k"
    expected = records.where("seq >= 120")
    assert_same_frames(_read_archived_records(archive, records), expected)
    assert_same_frames(
        daily_table.read().select("unique_id"), expected.select("unique_id")
    )


def test_erasure_matches_objects_by_body_id_with_fallback_to_key(spark, any_table):
    erased = {
        "d/x.json": body(unique_id="a-b"),
        "d/a_b.json": "cut {",
        "d/e/f_g.json": "{}",
    }
    retained = {
        "e/a_b.json": body(unique_id="a_b"),
        "d/xa_b.json": "",
        "a_b.json": "",
        "f_g.json": "",
    }
    any_table.append(
        make_df(
            spark,
            rows.OBJECT_SCHEMA,
            (make_archive_object(*x) for x in (erased | retained).items()),
        )
    )
    erase_pins(_make_takedowns_df(spark, "a-b", "e/f-g"), object_store=any_table)
    assert dict(collect_rows(any_table.read().select("object_key", "body"))) == retained


def test_blocklisted_pins_are_never_reinserted(
    spark, awkward, topic, any_table, new_table, progress, tmp_path
):
    takedown_log, blocklist = (
        LandingFolder(spark, str(tmp_path / "takedowns"), TAKEDOWN_SCHEMA),
        new_table(),
    )
    serving = FlakySink(any_table)
    serving.append(awkward.served)

    def deliver(batch_pair):
        takedown_log.deliver(batch_pair[0])
        topic.deliver(batch_pair[1])

    def run(checkpoint=progress):
        await_all(
            start_takedown_cleaner(
                takedown_log.read_stream(), topic, serving, blocklist, checkpoint
            )
        )

    takedown_batches = split_into_batches(awkward.takedowns, "takedown_id", 2)
    message_batches = split_into_batches(awkward.messages, "msg_offset", 2)
    run_with_restarts(
        zip(takedown_batches, message_batches, strict=True), deliver, run, serving
    )
    takedown_log = LandingFolder(
        spark, str(tmp_path / "no more takedowns"), TAKEDOWN_SCHEMA
    )
    takedown_log.create()
    run(progress.of("lost"))
    key_counts = (
        serving.read()
        .groupBy(*CONTENT_KEY)
        .count()
        .withColumnRenamed("count", "served_rows")
    )
    assert_matches_sql(key_counts, "stream_takedowns", awkward.data_dir)
