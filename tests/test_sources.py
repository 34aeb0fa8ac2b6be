"""Tests for the archive, topics, address parsing and intermediate storage. All records are synthetic."""

import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from feedclean.sources.addresses import open_table, open_topic
from feedclean.sources.archive import Archive
from feedclean.sources.files import Folder
from feedclean.sources.jdbc import JdbcTable
from feedclean.sources.tables import FolderTable
from feedclean.sources.topics import FolderTopic, from_kafka_columns, to_kafka_columns
from feedclean.workspace import materialize, get_shared_folder, short_lived_steps
from tests.comparing import assert_same_frames, collect_rows
from tests.rows import (
    DAY,
    RECORD_SCHEMA,
    at,
    body,
    with_failing_partition,
    make_df,
    members,
    record,
    naive_utc,
)

JANUARY_5 = date(2024, 1, 5)
JANUARY_5_FOLDER = "raw_data/year=2024/month=01/day=05"


@pytest.fixture
def outgoing(spark):
    return spark.range(4).select(
        F.col("id").alias("seq"),
        F.lit(at(1e-6)).alias("msg_ts"),
        F.lit(b"{}").alias("msg_value"),
    )


def test_archive_writes_plain_json_to_zero_padded_partitions(spark, archive, tmp_path):
    archive.write(make_df(spark, RECORD_SCHEMA, [record(7, 1e-6)]))
    (file,) = (tmp_path / "archive" / JANUARY_5_FOLDER).glob("*.json")
    ingest_metadata = {"seq": 7, "ingest_ts": "2024-01-05T00:00:00.000001Z"}
    assert json.loads(file.read_text()) == members() | ingest_metadata


def test_archive_round_trips_edge_case_strings(spark, archive):
    texts = [None, "", " a ", 'a"b\\c\r\n\x00\u2028\x85', "Cafe\u0301 \U0001f9f6"]
    records = make_df(spark, RECORD_SCHEMA, (record(1, title=text) for text in texts))
    archive.write(records)
    assert_same_frames(archive.read_days([JANUARY_5]).select(*records.columns), records)


def test_compressed_and_plain_files_are_read_together(spark, archive, tmp_path):
    gzip_archive = Archive(spark, str(tmp_path / "archive"), {"compression": "gzip"})
    gzip_archive.write(make_df(spark, RECORD_SCHEMA, [record(1)]))
    archive.write(make_df(spark, RECORD_SCHEMA, [record(2)]))
    result = archive.read_days([JANUARY_5])
    assert sorted(row.seq for row in result.collect()) == [1, 2]
    assert sorted(file.rpartition(".")[2] for file in result.inputFiles()) == [
        "gz",
        "json",
    ]


def test_read_range_prunes_day_partitions(spark, archive):
    archive.write(
        make_df(
            spark, RECORD_SCHEMA, (record(day, day * DAY) for day in (-9, -5, 0, 1))
        )
    )
    result = archive.read_range(date(2023, 12, 30), JANUARY_5)
    assert sorted(row.seq for row in result.collect()) == [-5, 0]
    assert {file.split("/")[-2] for file in result.inputFiles()} == {"day=31", "day=05"}


def test_archive_writes_one_file_per_day_from_mixed_partitions(spark, archive):
    archive.write(
        make_df(
            spark, RECORD_SCHEMA, (record(n, n % 3 * DAY) for n in range(90))
        ).repartition(8)
    )
    assert len(archive.read_days(archive.days()).inputFiles()) == 3


def test_retry_completes_partial_archive_write_without_duplicates(
    spark, archive, monkeypatch
):
    records = make_df(spark, RECORD_SCHEMA, (record(n, n * DAY) for n in range(3)))
    original_rename = Folder.rename

    def failing_rename(folder, name, new_name):
        if "day=06" in new_name:
            raise OSError("made to fail")
        original_rename(folder, name, new_name)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made to fail"):
        patch.setattr(Folder, "rename", failing_rename)
        archive.write(records, "load")
    for _ in range(2):
        archive.write(records, "load")
    assert sorted(row.seq for row in archive.read_days(archive.days()).collect()) == [
        0,
        1,
        2,
    ]


def test_discard_deletes_only_paths_created_by_current_run(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    folder = Folder(spark, str(tmp_path))
    Path(folder.claim("ours")).mkdir()
    with pytest.raises(FileExistsError):
        folder.claim("theirs")
    assert [folder.discard(name) for name in ("", "theirs", "ours")] == [
        False,
        False,
        True,
    ]
    assert [path.name for path in tmp_path.iterdir()] == ["theirs"]


def test_read_objects_returns_file_keys_and_bodies(archive, tmp_path):
    bodies = {
        f"{JANUARY_5_FOLDER}/a b%20é.json": body(),
        "raw_data/stray/c.tmp": "cut {",
    }
    for key, text in bodies.items():
        file = tmp_path / "archive" / key
        file.parent.mkdir(parents=True)
        file.write_text(text)

    def read_bodies(day=None):
        return dict(
            collect_rows(archive.read_objects(day).select("object_key", "body"))
        )

    assert read_bodies() == bodies
    assert list(read_bodies(JANUARY_5).values()) == [body()]
    assert read_bodies(date(2024, 1, 6)) == {}


def test_folder_topic_publish_is_atomic_and_idempotent_with_increasing_offsets(
    topic, outgoing
):
    topic.publish(outgoing, "first")
    topic.publish(outgoing, "first")
    with pytest.raises(PySparkException, match="made to fail"):
        topic.publish(with_failing_partition(outgoing), "second")
    assert topic.read().count() == 4

    topic.publish(outgoing.withColumn("seq", F.col("seq") + 4), "second")
    messages = topic.read().orderBy("seq").collect()
    assert len({(row.msg_partition, row.msg_offset) for row in messages}) == 8
    offsets = [row.msg_offset for row in messages]
    assert max(offsets[:4]) < min(offsets[4:])
    assert {row.msg_key for row in messages} == {None}


def _simulate_kafka_round_trip(sink_df):
    """Simulate reading back rows written to Spark's Kafka sink, returning them as messages."""
    source_columns = {
        "key": F.lit(None).cast("binary"),
        "partition": F.lit(3),
        "offset": F.lit(9),
    }
    return from_kafka_columns(
        sink_df.withColumns(source_columns | {"timestamp": F.lit(at(DAY))})
    )


def test_timestamp_and_seq_round_trip_through_kafka_headers(outgoing):
    received = _simulate_kafka_round_trip(to_kafka_columns(outgoing))
    assert_same_frames(received.select(*outgoing.columns), outgoing)


@pytest.mark.parametrize("header", [None, b"soon", b"9" * 18])
def test_null_or_invalid_header_falls_back_to_broker_timestamp(outgoing, header):
    header_struct = F.struct(
        F.lit("sent-micros").alias("key"), F.lit(header).cast("binary").alias("value")
    )
    bad_header_df = to_kafka_columns(outgoing).withColumn(
        "headers", F.array(header_struct)
    )
    assert set(
        collect_rows(_simulate_kafka_round_trip(bad_header_df).select("msg_ts", "seq"))
    ) == {(naive_utc(DAY), None)}


def test_kafka_address_subscribes_from_earliest_offsets(spark):
    topic = open_topic(
        spark, "kafka://a.example:9092,b.example:9092/pins", {"minPartitions": "64"}
    )
    assert topic.read_options == {
        "kafka.bootstrap.servers": "a.example:9092,b.example:9092",
        "subscribe": "pins",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
        "minPartitions": "64",
    }
    assert topic.write_options["topic"] == "pins"


def test_address_selects_storage_backend(spark, tmp_path, database_url):
    assert isinstance(open_topic(spark, str(tmp_path)), FolderTopic)
    assert isinstance(open_table(spark, str(tmp_path)), FolderTable)
    assert isinstance(open_table(spark, f"{database_url}#pins"), JdbcTable)
    with pytest.raises(ValueError, match="kafka://"):
        open_topic(spark, "kafka://a.example:9092")
    with pytest.raises(ValueError, match="#table"):
        open_table(spark, database_url)


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(get_shared_folder(spark).removeprefix("file:") in file for file in files)


def test_short_lived_steps_cleans_up_only_files_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with short_lived_steps(spark):
        files = [
            Path(urlparse(file).path) for file in materialize(outer_df).inputFiles()
        ]
        assert {file.exists() for file in files} == {True}
    assert {file.exists() for file in files} == {False}
    assert materialize(outer_df).count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_folder(configured_spark) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
