"""Ingestion streams: publish requests to the topic, and write the topic to the raw archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedclean.jobs.intake import publish_requests
from feedclean.operators.messages import parse_messages, unarchivable_reason
from feedclean.schema import MESSAGE_POSITION, RECORD_COLUMNS
from feedclean.sources.archive import Archive
from feedclean.sources.tables import Table
from feedclean.sources.topics import Topic
from feedclean.streaming.running import Progress, append_stream, for_each_batch
from feedclean.workspace import cached


def start_publisher(
    requests: DataFrame, topic: Topic, rejects: Table, progress: Progress
) -> StreamingQuery:
    """Validate a stream of requests, publish accepted ones and write the rest to ``rejects``."""
    topic.create()
    return for_each_batch(
        requests,
        lambda df, load_id: publish_requests(df, topic, rejects, load_id),
        progress,
    )


def start_archiver(
    topic: Topic, archive: Archive, set_aside: Table, progress: Progress
) -> StreamingQuery:
    """Archive raw messages with their topic partition and offset, partitioned by message date.

    Messages that are unparseable or have no ID are quarantined in ``set_aside`` with their raw
    payload. Each message is fetched and parsed once, and publisher redeliveries are deduplicated.
    """
    is_archivable = F.isnull("reason")
    quarantine_columns = [*MESSAGE_POSITION, "msg_ts", "msg_value", "reason"]
    routed_df = (
        parse_messages(topic.read_stream())
        .withColumn("reason", unarchivable_reason())
        .withColumn("msg_value", F.when(~is_archivable, F.col("msg_value")))
        .select(*quarantine_columns, "seq", *RECORD_COLUMNS)
    )
    set_aside.create(routed_df.select(*quarantine_columns).schema)

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(batch_df):
            records = batch_df.where(is_archivable).withColumnRenamed(
                "msg_ts", "ingest_ts"
            )
            archive.write_messages(records.drop("msg_value", "reason"), load_id)
            set_aside.append(
                batch_df.where(~is_archivable).select(*quarantine_columns), load_id
            )

    return for_each_batch(routed_df, write_batch, progress)


def start_topic_copy(topic: Topic, copy: Table, progress: Progress) -> StreamingQuery:
    """Copy raw messages and their positions to a table, to keep them beyond topic retention."""
    return append_stream(topic.read_stream(), copy, progress)
