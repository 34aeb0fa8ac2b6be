"""Plans for validation, publishing and archiving."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedclean.functions.object_keys import day_folder
from feedclean.jobs.daily import clean_archive_days
from feedclean.jobs.intake import publish_requests, replay_objects
from feedclean.jobs.redrive import redrive_requests
from feedclean.operators import messages, validation
from feedclean.plans.capture import InputDataset
from feedclean.plans.sandbox import Sandbox
from feedclean.reports.reconcile import reconcile_serving_with_daily
from feedclean.schema import MESSAGE_POSITION, RECORD_COLUMNS
from feedclean.sources.archive import Archive
from feedclean.sources.tables import Table
from feedclean.streaming.feed import PipelineStores, run_batch_path, run_pipeline
from feedclean.streaming.intake import start_archiver, start_topic_copy
from feedclean.streaming.running import await_all


def _read_archived_records(archive: Archive) -> DataFrame:
    records = archive.read_days(archive.days())
    return records.withColumn("day_folder", day_folder(F.col("archive_day")))


def _run_pipeline(
    dataset: InputDataset, sandbox: Sandbox, serving_table: Table | None = None
) -> Archive:
    stores = PipelineStores(
        sandbox.topic(),
        sandbox.table("rejects"),
        sandbox.archive(),
        sandbox.table("set_aside"),
        serving_table,
    )
    run_pipeline(dataset.request_stream(), stores, sandbox.progress)
    return stores.archive


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's validation result, with its coerced values or failed fields."""
    validated = validation.validate_records(InputDataset(spark, data_dir).requests)
    return validated.drop("received_ts", "body")


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into record columns and a parse status."""
    parsed = messages.parse_messages(InputDataset(spark, data_dir).messages)
    return parsed.select(*MESSAGE_POSITION, "status", *RECORD_COLUMNS)


def topic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic from the earliest offsets and return messages with hex-encoded values."""
    topic = InputDataset(spark, data_dir).topic()
    sandbox = Sandbox(spark)
    sink = sandbox.table("copy")
    await_all(start_topic_copy(topic, sink, sandbox.progress))
    return sink.read().select(
        *MESSAGE_POSITION, "msg_ts", F.hex("msg_value").alias("value_hex")
    )


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish raw records as JSON messages and read them back from the topic."""
    topic = Sandbox(spark).topic()
    envelope = {"msg_value": messages.encode_json(), "msg_ts": F.col("ingest_ts")}
    topic.publish(InputDataset(spark, data_dir).records.withColumns(envelope))
    decoded = messages.decode_payload(topic.read())
    return decoded.select("seq", "msg_ts", F.col("payload").alias("message_json"))


def ingest_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid requests and read the resulting messages back from the topic."""
    sandbox = Sandbox(spark)
    topic = sandbox.topic()
    publish_requests(
        InputDataset(spark, data_dir).requests, topic, sandbox.table("rejects")
    )
    parsed = messages.parse_messages(topic.read())
    return parsed.select(F.col("payload").alias("message_json"), *RECORD_COLUMNS)


def archive_replay_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the per-record archive to the topic and read the messages back."""
    sandbox = Sandbox(spark)
    topic = sandbox.topic()
    replay_objects(
        InputDataset(spark, data_dir).objects, topic, sandbox.table("skipped")
    )
    return messages.parse_messages(topic.read()).select("msg_ts", *RECORD_COLUMNS)


def topic_to_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the topic into the archive and return the archived records."""
    topic = InputDataset(spark, data_dir).topic()
    sandbox = Sandbox(spark)
    archive = sandbox.archive()
    await_all(
        start_archiver(topic, archive, sandbox.table("set_aside"), sandbox.progress)
    )
    return _read_archived_records(archive).select(
        *MESSAGE_POSITION,
        F.col("ingest_ts").alias("msg_ts"),
        "day_folder",
        *RECORD_COLUMNS
    )


def ingest_to_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, publish and archive the requests, then return the archived records."""
    archive = _run_pipeline(InputDataset(spark, data_dir), Sandbox(spark))
    return _read_archived_records(archive).select("day_folder", *RECORD_COLUMNS)


def feed_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the serving and daily tables from the same topic and return their differences."""
    sandbox = Sandbox(spark)
    serving_table = sandbox.table("serving")
    daily_table = sandbox.day_table("daily")
    archive = _run_pipeline(InputDataset(spark, data_dir), sandbox, serving_table)
    clean_archive_days(archive, daily_table, archive.days())
    return reconcile_serving_with_daily(serving_table.read(), daily_table.read())


def topic_to_daily_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic, clean each day's partition and return the daily tables."""
    topic = InputDataset(spark, data_dir).topic()
    sandbox = Sandbox(spark)
    daily_table = sandbox.day_table("daily")
    run_batch_path(
        topic,
        sandbox.archive(),
        sandbox.table("set_aside"),
        daily_table,
        sandbox.progress.checkpoint,
    )
    return daily_table.read().withColumnRenamed("ingest_ts", "msg_ts")


def redrive_rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and redrive rejected requests, reporting whether each pin was recovered."""
    sandbox = Sandbox(spark)
    requests = InputDataset(spark, data_dir).requests
    outcomes_table = sandbox.table("outcomes")
    redrive_requests(
        requests, sandbox.topic(), sandbox.table("quarantine"), outcomes_table
    )
    return outcomes_table.read().select(
        "request_id", "recovered", "failed_fields", *RECORD_COLUMNS
    )
