"""Helpers for starting streaming queries and awaiting their termination."""

from collections.abc import Callable, Sequence
from concurrent.futures import Future
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedclean.session import STREAM_STATE_SETTINGS, defaulting_to
from feedclean.sources.files import Folder
from feedclean.sources.tables import Table
from feedclean.workspace import short_lived_steps


@dataclass(frozen=True)
class Progress:
    """Checkpoint location and trigger settings for a streaming query.

    With an ``interval`` such as ``"1 minute"``, the query runs until it is stopped. Without one,
    it processes all available data and terminates.
    """

    checkpoint: str
    interval: str | None = None

    def of(self, part: str) -> "Progress":
        """Return settings for one of a job's queries, checkpointed in the subdirectory ``part``."""
        return replace(self, checkpoint=f"{self.checkpoint}/{part}")

    def has_begun(self, spark: SparkSession) -> bool:
        """Return whether a query has planned a batch under this checkpoint."""
        return any(Folder(spark, self.checkpoint).glob("offsets/[0-9]*"))

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger_args = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger_args)
            .start()
        )


def for_each_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], bool | None],
    progress: Progress,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch`` on every micro-batch, passing a load ID for idempotent writes.

    A batch replayed after a failure keeps its ID; a new checkpoint produces new IDs. If
    ``write_batch`` returns ``False`` because the load was already committed, the batch is still
    evaluated, since the streaming state must advance with it.
    """
    query_id: Future[str] = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_steps(batch_df.sparkSession):
            if write_batch(batch_df, f"{query_id.result()}/{batch_id}") is False:
                batch_df.write.save(format="noop", mode="append")

    with defaulting_to(stream_df.sparkSession, STREAM_STATE_SETTINGS):
        query = progress.start(
            stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        )
    query_id.set_result(query.id)
    return query


def is_first_batch(load_id: str) -> bool:
    """Return whether a load ID from ``for_each_batch`` belongs to a checkpoint's first batch."""
    return load_id.endswith("/0")


def append_stream(
    stream_df: DataFrame, table: Table, progress: Progress
) -> StreamingQuery:
    """Append a stream to a table, writing each batch exactly once."""
    table.create(stream_df.schema)
    return for_each_batch(stream_df, table.append, progress)


def upsert_stream(
    aggregated_df: DataFrame, table: Table, keys: Sequence[str], progress: Progress
) -> StreamingQuery:
    """Keep a table in sync with a streaming aggregation by upserting only the changed rows."""
    table.create(aggregated_df.schema)
    return for_each_batch(
        aggregated_df,
        lambda df, load_id: table.upsert(df, keys, load_id),
        progress,
        "update",
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = queries
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
