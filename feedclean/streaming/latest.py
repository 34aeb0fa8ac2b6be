"""Maintain tables of the latest row per key, even when records arrive out of order.

These streams are stateless. Each micro-batch is deduplicated to its latest rows, and only those are
written. An older row never overwrites a newer one, even if the checkpoint is lost.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedclean.operators.cleaning import clean_and_flag_sparse
from feedclean.operators.dedup import DAILY_OBJECT_KEY, last_per_key, get_latest_writes
from feedclean.schema import CLEAN_COLUMNS, MESSAGE_POSITION
from feedclean.sources.archive import ARRIVAL_ORDER, Archive
from feedclean.sources.tables import IS_DELETED, FolderTable, Table
from feedclean.sources.topics import Topic
from feedclean.streaming.cleaning import usable_pins
from feedclean.streaming.running import Progress, for_each_batch
from feedclean.workspace import cached, materialize

_MESSAGE_ORDER = ("msg_ts", *MESSAGE_POSITION)


def start_latest_upserter(
    topic: Topic, current: Table, progress: Progress
) -> StreamingQuery:
    """Upsert the latest usable message for each pin into ``current``."""
    pins = usable_pins(topic).where(F.isnotnull("unique_id"))
    versions_df = pins.select(*CLEAN_COLUMNS, *_MESSAGE_ORDER)

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        latest_df = last_per_key(batch_df, ["unique_id"], _MESSAGE_ORDER)
        current.upsert(latest_df, ["unique_id"], load_id, _MESSAGE_ORDER)

    current.create(versions_df.schema)
    return for_each_batch(versions_df, write_batch, progress)


def _to_candidate_writes(latest_df: DataFrame) -> DataFrame:
    """Expand ``get_latest_writes`` output into separate rows for latest and runner-up writes."""
    runner_up_df = latest_df.where(F.isnotnull("runner_up")).select(
        *DAILY_OBJECT_KEY, "runner_up.*"
    )
    return latest_df.drop("runner_up").unionByName(runner_up_df)


def start_daily_clean_stream(
    archive: Archive, daily: FolderTable, progress: Progress
) -> StreamingQuery:
    """Incrementally update the daily clean table as archive files arrive, including past days.

    A pin's latest write replaces its row for that day, or deletes the row if the write is sparse.
    Only the days affected by a batch are read, and no existing file is rewritten.
    """
    flagged_df = clean_and_flag_sparse(archive.read_stream(), ARRIVAL_ORDER)
    writes_df = flagged_df.withColumnRenamed("is_sparse", IS_DELETED)

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(get_latest_writes(batch_df)) as new_df:
            days = new_df.agg(F.collect_set("archive_day")).first()[0]
            stored_df = daily.read_with_removals().where(
                F.col("archive_day").isin(days)
            )
            key_conditions = [
                stored_df[name].eqNullSafe(new_df[name]) for name in DAILY_OBJECT_KEY
            ]
            combined_df = new_df.unionByName(
                materialize(stored_df.join(new_df, key_conditions, "left_semi"))
            )
            latest_df = get_latest_writes(_to_candidate_writes(combined_df)).hint(
                "rebalance", "archive_day"
            )
            daily.upsert(latest_df, DAILY_OBJECT_KEY, load_id)

    daily.create(get_latest_writes(writes_df).schema)
    return for_each_batch(writes_df, write_batch, progress)
