"""Tests that loads are atomic and idempotent for both folder and JDBC tables. All rows are synthetic."""

import json
import re
from collections import Counter
from datetime import date
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from feedclean.sources.database import Database, escape_nul, unescape_nul
from feedclean.sources.files import Folder
from feedclean.sources.jdbc import JdbcTable
from feedclean.sources.tables import IS_DELETED, DayPartitionedTable, FolderTable
from tests.comparing import (
    assert_same_frames,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
)
from tests.rows import with_failing_partition, make_df

PAIR_SCHEMA = pa.schema({"name": pa.string(), "amount": pa.int64()})
FIRST, SECOND, THIRD = (date(2024, 1, day) for day in (1, 2, 3))


@pytest.fixture
def pairs(spark):
    return lambda *tuples: make_df(
        spark, PAIR_SCHEMA, (dict(zip(PAIR_SCHEMA.names, x)) for x in tuples)
    )


def assert_table_rows(table, *expected):
    assert_same_rows(collect_rows(table.read()), expected)


def test_create_makes_empty_table_and_is_idempotent(any_table, pairs):
    assert not any_table.exists()
    any_table.create(pairs().schema)
    assert any_table.read().dtypes == pairs().dtypes
    any_table.append(pairs(("a", 1)))
    any_table.create(pairs().schema)
    assert_table_rows(any_table, ("a", 1))


def test_edge_case_values_round_trip(any_table, pairs):
    edge_cases = [
        (None, None),
        ("", 0),
        (" a ", -1),
        ("Cafe\u0301 \U0001f9f6'\"\n", 2**63 - 1),
    ]
    edge_cases += [("long " * 20_000, 1), ("", 0)]
    any_table.append(pairs(*edge_cases))
    assert_table_rows(any_table, *edge_cases)


def test_append_is_idempotent_per_load_id(any_table, pairs):
    written = [
        any_table.append(pairs(("a", 1)), load_id)
        for load_id in ("it's/1", "it's/1", "2")
    ]
    assert written == [True, False, True]
    assert_table_rows(any_table, ("a", 1), ("a", 1))


def test_failed_load_leaves_table_unchanged_and_can_be_retried(any_table, pairs):
    any_table.append(pairs(("old", 0)))
    batch = pairs(("a", 1), ("b", 2), ("old", 3))
    for write in (any_table.replace, lambda df: any_table.append(df, "load")):
        with pytest.raises(PySparkException, match="made to fail"):
            write(with_failing_partition(batch))
        assert_table_rows(any_table, ("old", 0))
    assert any_table.append(batch, "load")
    assert any_table.read().count() == 4


def test_upsert_replaces_all_rows_with_matching_keys(any_table, pairs):
    any_table.append(pairs(("a", 1), ("a", 2), ("b", 3), ("b", 3), (None, 4), ("c", 5)))
    any_table.upsert(pairs(("a", 6), ("d", 7), (None, 8), ("C", 9)), ["name"])
    any_table.upsert(pairs(("d", 10)), ["name"])
    any_table.append(pairs(("a", 11)))
    unchanged_rows = [("b", 3), ("b", 3), ("c", 5)]
    assert_table_rows(
        any_table, *unchanged_rows, ("a", 6), (None, 8), ("C", 9), ("d", 10), ("a", 11)
    )


def test_keys_differing_in_trailing_spaces_are_distinct(any_table, pairs):
    any_table.append(pairs(("a", 1), ("", 2)))
    any_table.upsert(pairs(("a ", 3), (" ", 4)), ["name"])
    assert_table_rows(any_table, ("a", 1), ("", 2), ("a ", 3), (" ", 4))


def test_upsert_deletes_tombstoned_keys(any_table, pairs):
    any_table.append(pairs(("a", 1), ("b", 2)))
    changes = pairs(("a", 0), ("b", 3), ("c", 0)).withColumn(
        IS_DELETED, F.col("amount") == 0
    )
    any_table.upsert(changes, ["name"])
    assert_table_rows(any_table, ("b", 3))


def test_upsert_ignores_older_versions(any_table, pairs):
    for batch in (
        pairs(("a", 5), ("b", 5), ("c", 5)),
        pairs(("a", 4), ("b", 6), ("c", 5)),
    ):
        any_table.upsert(batch, ["name"], version=["amount"])
    assert_table_rows(any_table, ("a", 5), ("b", 6), ("c", 5))


def test_replace_accepts_rows_derived_from_same_table(any_table, pairs):
    any_table.append(pairs(("a", 1), ("a", 1)))
    any_table.replace(any_table.read().distinct())
    assert_table_rows(any_table, ("a", 1))


def test_compaction_preserves_tombstones_and_load_ids(new_table, pairs):
    table = new_table()
    upsert_kwargs = {"keys": ["name"], "version": ["amount"]}
    table.upsert(pairs(("a", 1), ("b", 1)), load_id="first", **upsert_kwargs)
    table.upsert(pairs(("a", 5)).withColumn(IS_DELETED, F.lit(True)), **upsert_kwargs)
    table.compact()
    superseded = table.superseded_folders()
    assert len(superseded) == 2
    assert not any(
        folder in file for folder in superseded for file in table.read().inputFiles()
    )

    assert not table.upsert(pairs(("c", 1)), load_id="first", **upsert_kwargs)
    table.upsert(pairs(("a", 4)), **upsert_kwargs)
    assert_table_rows(table, ("b", 1))


def test_upserts_merge_on_read_and_compaction_rewrites_only_changed_partitions(
    spark, tmp_path, pairs
):
    table = FolderTable(spark, str(tmp_path), partition_by=["name"])
    table.append(pairs(("a", 0), ("b", 0)))
    initial_files = set(table.read().inputFiles())
    for amount in (3, 1, 2):
        table.upsert(pairs(("a", amount)), ["name"], version=["amount"])
    assert initial_files < set(table.read().inputFiles())
    assert "partial_max" in get_physical_plan(table.read())
    table.compact()
    unchanged_files = initial_files.intersection(table.read().inputFiles())
    assert [file.split("/")[-2] for file in unchanged_files] == ["name=b"]
    assert_table_rows(table, ("a", 3), ("b", 0))


def test_compaction_preserves_concurrent_upsert(spark, tmp_path, monkeypatch, pairs):
    writer, compactor = (FolderTable(spark, str(tmp_path)) for _ in range(2))
    for batch in (pairs(("a", 1), ("b", 1)), pairs(("b", 2))):
        writer.upsert(batch, ["name"])
    original_write = compactor._write

    def write_after_concurrent_upsert(*args):
        writer.upsert(pairs(("a", 3)), ["name"])
        return original_write(*args)

    monkeypatch.setattr(compactor, "_write", write_after_concurrent_upsert)
    compactor.compact()
    assert_table_rows(writer, ("a", 3), ("b", 2))


def test_finds_latest_manifest_without_listing_history(
    spark, tmp_path, monkeypatch, pairs
):
    FolderTable(spark, str(tmp_path)).append(pairs(("a", 1)))
    first_manifest = json.loads((tmp_path / "_manifests/1.json").read_text())
    for version in range(2, 2001):
        manifest_json = json.dumps(first_manifest | {"edition": version})
        (tmp_path / f"_manifests/{version}.json").write_text(manifest_json)
    exists_calls, original_exists = [], Folder.exists
    monkeypatch.delattr(Folder, "glob")
    monkeypatch.setattr(
        Folder,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    assert_table_rows(FolderTable(spark, str(tmp_path)), ("a", 1))
    assert len(exists_calls) < 25
    assert {"_manifests/2000.json", "_manifests/2001.json"} <= {
        name for _, name in exists_calls
    }


def test_skewed_key_in_existing_rows_is_split_across_tasks(spark, setting, new_table):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10kb")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10kb")
    table = new_table()
    ids_df = spark.range(80_000, numPartitions=8)
    table.append(ids_df.withColumn("name", F.when(F.col("id") < 100, F.col("id"))))
    table.upsert(spark.range(10).withColumn("name", F.col("id")), ["name"])
    partition_ids_df = table.read().select(F.spark_partition_id(), "id")
    rows_per_partition = Counter(
        partition_id for partition_id, _ in collect_rows(partition_ids_df)
    )
    assert rows_per_partition.total() == 80_000
    assert max(rows_per_partition.values()) < 60_000


def test_reading_missing_folder_table_raises(new_table):
    with pytest.raises(FileNotFoundError):
        new_table().read()


def test_day_partitions_are_replaced_independently(spark, tmp_path, pairs):
    def make_day_df(day, *tuples):
        return pairs(*tuples).withColumn("archive_day", F.lit(day))

    table = DayPartitionedTable(spark, str(tmp_path))
    all_days_df = (
        make_day_df(FIRST, ("a", 1))
        .union(make_day_df(SECOND, ("b", 2)))
        .union(make_day_df(THIRD, ("c", 3)))
    )
    table.replace_days(all_days_df, [FIRST, SECOND, THIRD])
    table.replace_days(make_day_df(SECOND, ("d", 4)), [SECOND])
    table.replace_days(make_day_df(THIRD), [THIRD])
    with pytest.raises(PySparkException, match="made to fail"):
        table.replace_days(
            with_failing_partition(make_day_df(FIRST, ("e", 5), ("f", 6))), [FIRST]
        )

    assert_table_rows(table, ("a", 1, FIRST), ("d", 4, SECOND))
    assert table.days() == [FIRST, SECOND, THIRD]
    superseded = [Path(folder).name for folder in table.superseded_folders()]
    assert superseded == [f"archive_day={SECOND}", f"archive_day={THIRD}"]
    with pytest.raises(ValueError, match="daily table"):
        FolderTable(spark, str(tmp_path)).read()


def test_jdbc_append_deduplicates_rows_from_retried_tasks(
    spark, database_url, monkeypatch, pairs
):
    original_write = Database.write

    def write_twice(database, table, df):
        original_write(database, table, df)
        original_write(database, table, df.limit(2))

    monkeypatch.setattr(Database, "write", write_twice)
    table = JdbcTable(spark, database_url, f"t_{uuid4().hex[:8]}")
    table.append(pairs(("a", 1), ("a", 1), ("b", 2)))
    assert_table_rows(table, ("a", 1), ("a", 1), ("b", 2))


def test_jdbc_append_runs_no_ddl_and_copies_no_rows(
    spark, database_url, monkeypatch, pairs
):
    table = JdbcTable(spark, database_url, f"t_{uuid4().hex[:8]}")
    table.append(pairs(("a", 1)), "first")
    statements = []
    original_execute = Database.execute
    monkeypatch.setattr(
        Database,
        "execute",
        lambda *args: statements.extend(args[1:]) or original_execute(*args),
    )
    table.append(pairs(("b", 2)), "second")
    assert not re.search("CREATE|ALTER|DROP|SELECT", " ".join(statements))
    assert_table_rows(table, ("a", 1), ("b", 2))


def test_rows_from_interrupted_jdbc_append_are_never_visible(
    spark, database_url, monkeypatch, pairs
):
    table_name = f"t_{uuid4().hex[:8]}"
    original_write = Database.write
    table = JdbcTable(spark, database_url, table_name)
    table.append(pairs(("old", 0)))

    def interrupt_after_partial_write(database, target, df):
        original_write(database, target, df.limit(1))
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Database, "write", interrupt_after_partial_write)
        table.append(pairs(("a", 1), ("b", 2)), "load")
    assert_table_rows(table, ("old", 0))
    assert table.append(pairs(("a", 1), ("b", 2)), "load")
    assert (
        Database(spark, database_url).number(f"SELECT COUNT(*) FROM {table_name}") == 3
    )


def test_upsert_rejects_keys_too_long_for_derby_to_compare(spark, database_url, pairs):
    table = JdbcTable(spark, database_url, f"t_{uuid4().hex[:8]}")
    long_prefix = "k" * 40_000
    table.append(pairs((f"{long_prefix}1", 1)))
    with pytest.raises(ValueError, match="too long"):
        table.upsert(pairs((f"{long_prefix}2", 2)), ["name"])
    assert_table_rows(table, (f"{long_prefix}1", 1))


def test_appends_to_externally_created_jdbc_table(spark, database_url, pairs):
    table_name = f"t_{uuid4().hex[:8]}"
    pairs(("old", 1)).write.jdbc(database_url, table_name)
    table = JdbcTable(spark, database_url, table_name)
    table.append(pairs(("new", 2)))
    assert_table_rows(table, ("old", 1), ("new", 2))


def test_jdbc_table_is_read_in_parallel(spark, database_url):
    table = JdbcTable(
        spark, database_url, f"t_{uuid4().hex[:8]}", {"numPartitions": "4"}
    )
    table.append(spark.range(100))
    assert table.read().select(F.spark_partition_id()).distinct().count() == 4


def test_jdbc_table_without_key_is_fully_read_in_parallel(spark, database_url, pairs):
    table_name = f"t_{uuid4().hex[:8]}"
    rows = [(None, 0), *(("é" * size, size) for size in range(9))]
    pairs(*rows).write.jdbc(database_url, table_name)
    table = JdbcTable(spark, database_url, table_name, {"numPartitions": "4"})
    assert_table_rows(table, *rows)
    assert table.read().select(F.spark_partition_id()).distinct().count() == 4


def test_nul_escaping_for_postgresql_round_trips(pairs):
    texts = [
        "a\0b\0",
        "a\ufffdb\ufffd",
        "\ufdd00",
        "\ufdd01\0",
        "\ufdd0\ufdd0",
        "\0001",
        None,
    ]
    df = pairs(*((text, 1) for text in texts))
    assert escape_nul(df).where(F.col("name").contains("\0")).isEmpty()
    assert_same_frames(unescape_nul(escape_nul(df)), df)
