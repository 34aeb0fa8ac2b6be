"""Batch jobs that clean the archive by daily partition."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedclean.functions.fields import digest
from feedclean.functions.object_keys import OBJECT_SUFFIX, folder_of
from feedclean.functions.times import resolve_processing_date, previous_day, within_days
from feedclean.operators.cleaning import (
    clean_days,
    clean_records,
    clean_values,
    clean_and_flag_sparse,
    project_output,
)
from feedclean.operators.dedup import first_per_key, get_latest_writes
from feedclean.operators.messages import flatten_struct, parse_json
from feedclean.schema import CLEAN_COLUMNS
from feedclean.sources.archive import ARRIVAL_ORDER, Archive, with_archive_day
from feedclean.sources.tables import DayPartitionedTable, Table
from feedclean.workspace import cached


def list_archive_days(records: DataFrame) -> list[date]:
    """Return the distinct archive days in ``records``, in ascending order."""
    days = with_archive_day(records).select("archive_day").distinct()
    return sorted(row.archive_day for row in days.collect())


def clean_archive_days(
    archive: Archive,
    table: DayPartitionedTable,
    days: Collection[date],
    columns: Sequence[str] = CLEAN_COLUMNS,
) -> None:
    """Overwrite ``days`` in the cleaned table, in one scan of only those archive partitions."""
    latest_writes = get_latest_writes(
        clean_and_flag_sparse(archive.read_days(days), ARRIVAL_ORDER, columns)
    )
    table.replace_days(
        latest_writes.where("not is_sparse").select("archive_day", *columns), days
    )


def daily_clean(
    archive: Archive, table: DayPartitionedTable, run_date: date | None = None
) -> date:
    """Clean the day before ``run_date`` (default: today in UTC) and return the processed date."""
    day = resolve_processing_date(run_date)
    clean_archive_days(archive, table, [day])
    return day


def catch_up(
    archive: Archive, table: DayPartitionedTable, run_date: date | None = None
) -> list[date]:
    """Backfill and return the archive days before ``run_date`` that are missing from the table."""
    loaded_days = set(table.days())
    last_day = resolve_processing_date(run_date)
    missing_days = [
        day for day in archive.days() if day <= last_day and day not in loaded_days
    ]
    if missing_days:
        clean_archive_days(archive, table, missing_days)
    return missing_days


def replay_attempts(
    archive: Archive, table: DayPartitionedTable, attempts: DataFrame
) -> None:
    """Replay the daily task's attempt log into the cleaned table.

    Failed attempts commit nothing and successful reruns are idempotent, so only days with at least
    one successful attempt need processing. They are cleaned in a single batch.
    """
    successes = attempts.where(F.col("outcome") == "success")
    days = successes.select(previous_day("run_date")).distinct().collect()
    clean_archive_days(archive, table, [day for (day,) in days])


def backfill(records: DataFrame, table: DayPartitionedTable) -> None:
    """Rebuild every daily partition covered by the raw records in a single run."""
    table.replace_days(
        clean_days(with_archive_day(records)), list_archive_days(records)
    )


def clean_object_day(
    objects: DataFrame,
    table: DayPartitionedTable,
    quarantine: DayPartitionedTable,
    day: date,
) -> None:
    """Clean one day of a record-per-object archive, where each key already holds its latest write.

    Deduplication keeps the record with the lowest object key, so retries are deterministic. Objects
    whose body is not a JSON object go to ``quarantine``.
    """
    prefix = f"{folder_of(day)}/"
    key = F.col("object_key")
    is_direct_child = F.locate("/", key, len(prefix) + 1) == 0
    day_objects = objects.where(
        key.startswith(prefix) & key.endswith(OBJECT_SUFFIX) & is_direct_child
    )
    parsed = parse_json(day_objects.withColumn("archive_day", F.lit(day)), "body")
    with cached(
        parsed.withColumn("body", F.when(F.isnull("record"), F.col("body")))
    ) as cached_df:
        quarantine.replace_days(
            cached_df.where(F.isnull("record")).drop("record"), [day]
        )
        pins = clean_records(
            flatten_struct(cached_df), ["object_key"], keep=["archive_day"]
        )
        table.replace_days(pins, [day])


def load_new_content(
    records: DataFrame, table: Table, first_day: date, last_day: date
) -> None:
    """Append previously unseen content from a date range to a cumulative cleaned table.

    Rows include ``first_day`` and ``content_digest``. Later loads only need to read the digest to
    deduplicate against existing rows. The load is idempotent.
    """
    in_range = records.where(within_days(F.col("ingest_ts"), first_day, last_day))
    pins = clean_values(with_archive_day(in_range)).withColumn(
        "content_digest", digest()
    )
    pins = project_output(pins, "content_digest", "archive_day", "seq")
    deduplicated = first_per_key(pins, ["content_digest"], ["archive_day", "seq"])
    if table.exists():
        deduplicated = deduplicated.join(table.read(), "content_digest", "left_anti")
    table.append(deduplicated.withColumnRenamed("archive_day", "first_day").drop("seq"))
