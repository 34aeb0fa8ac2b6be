"""Plans for the streaming queries that monitor the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedclean.plans.capture import InputDataset
from feedclean.plans.sandbox import Sandbox, split_into_batches
from feedclean.streaming.lateness import start_lateness_monitor
from feedclean.streaming.publish_audit import start_publish_audit
from feedclean.streaming.resends import resend_bursts, start_session_tracker
from feedclean.streaming.running import await_all
from feedclean.streaming.volume import start_hourly_volume, start_placeholder_alerts


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute message, distinct pin and download counts and max followers by hour and category."""
    topic = InputDataset(spark, data_dir).topic()
    sandbox = Sandbox(spark)
    metrics_table = sandbox.table("figures")
    await_all(start_hourly_volume(topic, metrics_table, sandbox.progress))
    return metrics_table.read()


def stream_placeholder_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count placeholders in sliding windows and flag windows that indicate scraper failures."""
    topic = InputDataset(spark, data_dir).topic()
    sandbox = Sandbox(spark)
    windows_table = sandbox.table("windows")
    await_all(start_placeholder_alerts(topic, windows_table, sandbox.progress))
    return windows_table.read()


def stream_resend_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions in which a pin was sent more than once."""
    topic = InputDataset(spark, data_dir).topic()
    sandbox = Sandbox(spark)
    sessions_table = sandbox.table("sessions")
    await_all(start_session_tracker(topic, sessions_table, sandbox.progress))
    return resend_bursts(sessions_table)


def stream_late_messages(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Return messages that arrived more than 10 minutes behind their partition's latest timestamp.

    Messages are delivered in offset ranges, and the monitor resumes from its checkpoint for each.
    """
    sandbox = Sandbox(spark)
    topic = sandbox.topic()
    late_table = sandbox.table("late")
    message_metadata = InputDataset(spark, data_dir).messages.drop(
        "msg_key", "msg_value"
    )
    for batch_df in split_into_batches(message_metadata, "msg_offset", num_batches):
        topic.deliver(batch_df)
        await_all(
            start_lateness_monitor(
                topic, late_table, sandbox.table("marks"), sandbox.progress
            )
        )
    return late_table.read()


def stream_publish_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each accepted request's pin reached the topic within one minute."""
    dataset = InputDataset(spark, data_dir)
    sandbox = Sandbox(spark)
    requests = dataset.request_stream()
    topic = dataset.topic()
    audit_table = sandbox.table("verdicts")
    await_all(
        start_publish_audit(
            requests, topic, audit_table, sandbox.table("sightings"), sandbox.progress
        )
    )
    return audit_table.read()
