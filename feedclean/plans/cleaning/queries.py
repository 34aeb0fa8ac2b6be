"""Plans for batch, daily and incremental cleaning of raw records, and for change history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedclean.functions.times import resolve_processing_date
from feedclean.jobs import daily
from feedclean.operators import pins
from feedclean.operators.cleaning import clean_days, clean_records, project_output
from feedclean.operators.preview import first_rows
from feedclean.plans.capture import InputDataset
from feedclean.plans.sandbox import Sandbox, split_into_batches
from feedclean.rules import CONTENT_KEY
from feedclean.sources.archive import with_archive_day
from feedclean.sources.tables import FolderTable
from feedclean.streaming.latest import start_daily_clean_stream
from feedclean.streaming.running import await_all

RUN_DATE = date(2024, 1, 6)


def clean_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast types, null out placeholders, drop sparse records and deduplicate by content key."""
    return clean_records(InputDataset(spark, data_dir).records)


def clean_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean table using placeholders from the manually maintained rule table."""
    dataset = InputDataset(spark, data_dir)
    return clean_records(dataset.records, rule_table=dataset.rule_table)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 raw rows in arrival order."""
    return first_rows(InputDataset(spark, data_dir).records, ["seq"])


def preview_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of the clean table, ordered by content key."""
    return first_rows(clean_batch(spark, data_dir), CONTENT_KEY)


def daily_clean(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily task once on the JSON archive and return its output table."""
    sandbox = Sandbox(spark)
    table = sandbox.day_table("daily")
    daily.daily_clean(
        sandbox.archive(InputDataset(spark, data_dir).records), table, run_date
    )
    return table.read()


def daily_clean_objects(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily task once on the per-record archive and return its output table."""
    sandbox = Sandbox(spark)
    table = sandbox.day_table("daily")
    corrupt_table = sandbox.day_table("damaged")
    daily.clean_object_day(
        InputDataset(spark, data_dir).objects,
        table,
        corrupt_table,
        resolve_processing_date(run_date),
    )
    return project_output(table.read())


def daily_clean_scheduled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily tables by replaying scheduled runs, including failed and duplicate runs."""
    dataset = InputDataset(spark, data_dir)
    sandbox = Sandbox(spark)
    table = sandbox.day_table("daily")
    daily.replay_attempts(sandbox.archive(dataset.records), table, dataset.attempts)
    return table.read()


def backfill_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily tables for all days in a single run."""
    table = Sandbox(spark).day_table("daily")
    daily.backfill(InputDataset(spark, data_dir).records, table)
    return table.read()


def incremental_clean(
    spark: SparkSession, data_dir: str, num_loads: int = 3
) -> DataFrame:
    """Build a cumulative clean table by incrementally loading consecutive date ranges."""
    records = InputDataset(spark, data_dir).records
    table = Sandbox(spark).table("cumulative")
    # If there are no records, run one empty load so the table is still created.
    days = daily.list_archive_days(records) or [RUN_DATE]
    for i in range(num_loads):
        if load_days := days[
            len(days) * i // num_loads : len(days) * (i + 1) // num_loads
        ]:
            daily.load_new_content(records, table, load_days[0], load_days[-1])
    return project_output(table.read(), "first_day")


def stream_archive_clean(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Update the daily tables with a streaming query as files land in the archive."""
    sandbox = Sandbox(spark)
    archive = sandbox.archive()
    table = FolderTable(spark, sandbox.location("daily"), partition_by=["archive_day"])
    for batch_df in split_into_batches(
        InputDataset(spark, data_dir).records, "seq", num_batches
    ):
        archive.write(batch_df)
        await_all(start_daily_clean_stream(archive, table, sandbox.progress))
    return project_output(table.read(), "archive_day", "seq")


def pin_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pin's latest state, including when and how often it was seen."""
    return pins.pin_latest_state(InputDataset(spark, data_dir).records)


def pin_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pin's version history with validity intervals (SCD Type 2)."""
    return pins.pin_history(InputDataset(spark, data_dir).records)


def daily_pin_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new and updated pins in each day's clean table."""
    return pins.daily_pin_changes(
        clean_days(with_archive_day(InputDataset(spark, data_dir).records))
    )
