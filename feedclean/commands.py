"""CLI commands. Each command's options are derived from its function signature."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedclean.functions.times import resolve_processing_date, date_range
from feedclean.jobs import (
    daily,
    erasure,
    intake,
    objects,
    quarantine,
    serving,
    summaries,
)
from feedclean.jobs.redrive import redrive_requests
from feedclean.jobs.warehouse import Warehouse
from feedclean.models import categories, tags
from feedclean.operators.cleaning import clean_records
from feedclean.operators.pins import latest_pins
from feedclean.operators.preview import first_rows
from feedclean.plans import all_plans
from feedclean.plans.capture import InputDataset, fill_seq_and_timestamp
from feedclean.rules import CONTENT_KEY
from feedclean.sources.archive import ARRIVAL_ORDER, Archive
from feedclean.sources.tables import DayPartitionedTable, FolderTable, Table
from feedclean.sources.topics import Topic
from feedclean.streaming import (
    cleaning,
    lateness,
    latest,
    publish_audit,
    resends,
    volume,
)
from feedclean.streaming.feed import PipelineStores, run_batch_path, run_pipeline
from feedclean.streaming.intake import start_archiver, start_topic_copy
from feedclean.streaming.running import Progress
from feedclean.streaming.takedowns import start_takedown_cleaner


def feed(
    requests: DataFrame,
    topic: Topic,
    rejects: Table,
    archive: Archive,
    set_aside: Table,
    progress: Progress,
    serving: Table | None = None,
) -> None:
    """Validate and publish requests, archive the topic, and clean it into a serving table."""
    run_pipeline(
        requests, PipelineStores(topic, rejects, archive, set_aside, serving), progress
    )


def clean(
    records: DataFrame, rule_table: DataFrame | None = None, into: Table | None = None
) -> DataFrame:
    """Clean raw records, optionally write the result, and preview the first rows.

    Deduplication keeps the earliest record, based on whichever arrival-order columns are present.
    """
    order_by = [name for name in ARRIVAL_ORDER if name in records.columns]
    pins = clean_records(records, order_by, rule_table=rule_table)
    return first_rows(_write_and_read_back(pins, into), CONTENT_KEY)


def daily_task(
    archive: Archive, table: DayPartitionedTable, run_date: date | None = None
) -> DataFrame:
    """Clean, write and preview the archive partition for the day before the run date.

    The run date defaults to today in UTC. The task is idempotent.
    """
    return _preview_day(table, daily.daily_clean(archive, table, run_date))


def daily_objects(
    archive: Archive,
    table: DayPartitionedTable,
    damaged: DayPartitionedTable,
    run_date: date | None = None,
) -> DataFrame:
    """Run the daily task on an archive that stores one record per object."""
    day = resolve_processing_date(run_date)
    daily.clean_object_day(archive.read_objects(day), table, damaged, day)
    return _preview_day(table, day)


def backfill(
    archive: Archive,
    table: DayPartitionedTable,
    first_day: date | None = None,
    last_day: date | None = None,
) -> None:
    """Rebuild the cleaned daily partitions for a date range, defaulting to the whole archive."""
    archived_days = archive.days()
    days = (
        date_range(first_day or archived_days[0], last_day or archived_days[-1])
        if archived_days
        else []
    )
    daily.clean_archive_days(archive, table, days)


def follow_archive(
    spark: SparkSession, archive: Archive, table: str, progress: Progress
) -> StreamingQuery:
    """Incrementally update the cleaned daily table at path ``table`` as archive files arrive."""
    daily_table = FolderTable(spark, table, partition_by=["archive_day"])
    return latest.start_daily_clean_stream(archive, daily_table, progress)


def redrive(
    rejected: DataFrame, topic: Topic, unmended: Table, outcomes: Table
) -> None:
    """Repair rejected requests, publish each recovered request once, and quarantine the rest."""
    requests = rejected.select("request_id", "received_ts", "body")
    redrive_requests(requests, topic, unmended, outcomes)


def load_warehouse(
    records: DataFrame,
    pin_table: Table,
    tag_table: Table,
    link_table: Table,
    load_no: int,
) -> None:
    """Load each pin's latest state into pin, tag and link tables with stable surrogate keys."""
    Warehouse(pin_table, tag_table, link_table).load(records, load_no)


def learn_categories(
    records: DataFrame, model: Table, report: Table, into: Table
) -> DataFrame:
    """Train and save a category model, write a prediction for every pin, and show its accuracy."""
    pins = latest_pins(records, categories.INPUT_COLUMNS)
    into.replace(categories.train_and_predict(pins, model, report))
    return report.read()


def predict_categories(
    records: DataFrame, model: Table, into: Table | None = None
) -> DataFrame:
    """Predict categories for new records using a saved model."""
    features = categories.extract_features(
        latest_pins(records, categories.INPUT_COLUMNS)
    )
    return _write_and_read_back(
        categories.predict(features, model).drop("data_split"), into
    )


def learn_tags(
    records: DataFrame, model: Table, report: Table, into: Table
) -> DataFrame:
    """Train and save a tag model, write suggestions for untagged pins, and show its hit rate."""
    into.replace(
        tags.train_and_suggest(latest_pins(records, tags.INPUT_COLUMNS), model, report)
    )
    return report.read()


def scan(
    archive: Archive, first_day: date, last_day: date, into: Table | None = None
) -> DataFrame:
    """Read raw records from the archive for a date range."""
    return _write_and_read_back(archive.read_range(first_day, last_day), into)


def show(table: Table) -> DataFrame:
    """Preview the rows of a table."""
    return table.read()


def show_days(table: DayPartitionedTable) -> DataFrame:
    """Show row counts for the most recent partitions of a daily table."""
    return (
        table.read()
        .groupBy("archive_day")
        .count()
        .orderBy("archive_day", ascending=False)
    )


def compact(table: FolderTable) -> list[str]:
    """Compact each changed partition into a single load and list the superseded folders."""
    table.compact()
    return table.superseded_folders()


def capture(
    spark: SparkSession,
    data_dir: str,
    requests: DataFrame | None = None,
    messages: DataFrame | None = None,
    archive: Archive | None = None,
    objects: DataFrame | None = None,
    served: DataFrame | None = None,
    attempts: DataFrame | None = None,
    rule_table: DataFrame | None = None,
    arrivals: DataFrame | None = None,
    takedowns: DataFrame | None = None,
) -> None:
    """Snapshot live data stores into a new input dataset for running plans."""
    tables = {
        "pin_requests": requests,
        "pin_messages": messages,
        "raw_pins": fill_seq_and_timestamp(archive) if archive else None,
        "archive_objects": objects,
        "served_pins": served,
        "scheduled_runs": attempts,
        "placeholder_rules": rule_table,
        "pin_arrivals": arrivals,
        "takedown_requests": takedowns,
    }
    for name, df in tables.items():
        if df is not None:
            InputDataset(spark, data_dir).add(name, df)


def plan(
    spark: SparkSession, name: str, data_dir: str, into: Table | None = None
) -> DataFrame:
    """Run a job or report on a snapshot of the feed."""
    plans = all_plans()
    if name not in plans:
        raise ValueError(
            f"There is no plan {name!r}. Choose from: {', '.join(sorted(plans))}"
        )
    return _write_and_read_back(plans[name](spark, data_dir), into)


def _preview_day(table: DayPartitionedTable, day: date) -> DataFrame:
    pins = table.read()
    return first_rows(pins.where(pins["archive_day"] == day), CONTENT_KEY)


def _write_and_read_back(df: DataFrame, table: Table | None) -> DataFrame:
    if table is None:
        return df
    table.replace(df)
    return table.read()


COMMANDS: dict[str, Callable] = {
    "feed": feed,
    "publish": intake.publish_requests,
    "redrive": redrive,
    "archive": start_archiver,
    "archive-and-clean": run_batch_path,
    "serve": cleaning.start_cleaner,
    "serve-resume": cleaning.resume_cleaner,
    "serve-bounded": cleaning.start_bounded_cleaner,
    "serve-latest": latest.start_latest_upserter,
    "serve-takedowns": start_takedown_cleaner,
    "erase": erasure.erase_pins,
    "clean": clean,
    "daily": daily_task,
    "daily-objects": daily_objects,
    "backfill": backfill,
    "catch-up": daily.catch_up,
    "follow-archive": follow_archive,
    "load-new": daily.load_new_content,
    "quarantine": quarantine.quarantine_dropped,
    "append": serving.append_clean,
    "upsert": serving.upsert_latest,
    "repair": serving.repair,
    "export": serving.export,
    "load-warehouse": load_warehouse,
    "replay-objects": intake.replay_objects,
    "upsert-objects": objects.upsert_objects,
    "compact-objects": objects.compact_objects,
    "refile-objects": objects.refile_objects,
    "copy-topic": start_topic_copy,
    "dead-letters": cleaning.start_dead_letter_router,
    "watch-volume": volume.start_hourly_volume,
    "watch-placeholders": volume.start_placeholder_alerts,
    "watch-resends": resends.start_session_tracker,
    "watch-lateness": lateness.start_lateness_monitor,
    "watch-publishing": publish_audit.start_publish_audit,
    "summarize-days": summaries.store_day_summaries,
    "summarize-served": summaries.store_served_filter,
    "learn-categories": learn_categories,
    "predict-categories": predict_categories,
    "learn-tags": learn_tags,
    "scan": scan,
    "show": show,
    "show-days": show_days,
    "compact": compact,
    "capture": capture,
    "plan": plan,
}
