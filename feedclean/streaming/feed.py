"""Orchestrate the end-to-end feed pipeline::

requests -> topic -+-> archive -> daily tables
                   +-> serving table
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from feedclean.jobs.daily import clean_archive_days
from feedclean.operators.dedup import TIME_ORDER
from feedclean.schema import CLEAN_COLUMNS
from feedclean.sources.archive import Archive
from feedclean.sources.tables import DayPartitionedTable, Table
from feedclean.sources.topics import Topic
from feedclean.streaming.cleaning import start_cleaner
from feedclean.streaming.intake import start_archiver, start_publisher
from feedclean.streaming.running import Progress, await_all


@dataclass(frozen=True)
class PipelineStores:
    """The pipeline's data stores. Without a ``serving`` table, the pipeline ends at the archive."""

    topic: Topic
    rejects: Table
    archive: Archive
    set_aside: Table
    serving: Table | None = None


def run_pipeline(
    requests: DataFrame, stores: PipelineStores, progress: Progress
) -> None:
    """Run the publisher and the topic's consumers, each with its own checkpoint.

    With a trigger interval, the streams run concurrently. Otherwise the consumers start after the
    publisher finishes, so they see everything it published.
    """
    queries = [
        start_publisher(
            requests, stores.topic, stores.rejects, progress.of("publisher")
        )
    ]
    try:
        if progress.interval is None:
            await_all(*queries)
        archiver = start_archiver(
            stores.topic, stores.archive, stores.set_aside, progress.of("archiver")
        )
        queries.append(archiver)
        if stores.serving is not None:
            queries.append(
                start_cleaner(stores.topic, stores.serving, progress.of("cleaner"))
            )
        await_all(*queries)
    finally:
        for query in queries:
            query.stop()


def run_batch_path(
    topic: Topic,
    archive: Archive,
    set_aside: Table,
    daily: DayPartitionedTable,
    checkpoint: str,
) -> None:
    """Drain the topic into the archive, and rebuild the daily tables for all archived days.

    Each row has the clean columns, plus the timestamp and position of the message retained by
    deduplication.
    """
    await_all(start_archiver(topic, archive, set_aside, Progress(checkpoint)))
    clean_archive_days(archive, daily, archive.days(), [*TIME_ORDER, *CLEAN_COLUMNS])
