"""Plans for the data quality reports."""

from pyspark.sql import DataFrame, SparkSession

from feedclean.jobs.quarantine import quarantine_dropped
from feedclean.plans.capture import InputDataset
from feedclean.plans.sandbox import Sandbox
from feedclean.reports import cleaner, flow, payloads, placeholders, reconcile, values


def clean_row_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's cleaning outcome and write dropped records to a quarantine table."""
    return quarantine_dropped(
        InputDataset(spark, data_dir).records, Sandbox(spark).table("quarantine")
    )


def daily_clean_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each day's raw row count into duplicate, overwritten, sparse and clean rows."""
    return cleaner.daily_funnel(InputDataset(spark, data_dir).records)


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates that share a content key but have conflicting values in other columns."""
    return cleaner.duplicate_conflicts(InputDataset(spark, data_dir).records)


def dedup_horizon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of duplicates a stream would detect for each state retention period."""
    return cleaner.dedup_horizon_coverage(InputDataset(spark, data_dir).records)


def object_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archive object keys shared by different IDs."""
    return cleaner.object_key_collisions(InputDataset(spark, data_dir).records)


def missing_value_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls, placeholders and blank strings by day, category and field."""
    return values.missing_value_rates(InputDataset(spark, data_dir).records)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's nulls, distinct values and lengths before and after cleaning."""
    return values.column_profile(InputDataset(spark, data_dir).records)


def placeholder_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate placeholders: values shared by an unusually large number of pins."""
    dataset = InputDataset(spark, data_dir)
    return placeholders.discover_placeholders(dataset.records, dataset.rule_table)


def placeholder_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records each placeholder rule changes or drops, and identify unused rules."""
    dataset = InputDataset(spark, data_dir)
    return placeholders.audit_rules(dataset.records, dataset.rule_table)


def category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that fragment the metrics of a more common category."""
    return values.category_spellings(InputDataset(spark, data_dir).records)


def field_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean rows whose ID, media type, URL, flag or save path fails a consistency check."""
    return values.failed_consistency_checks(InputDataset(spark, data_dir).records)


def reject_reasons_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize request rejections by day, field and reason."""
    return payloads.reject_reasons_daily(InputDataset(spark, data_dir).requests)


def rejected_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each rejected request's pin was later accepted or was lost."""
    return payloads.rejected_request_outcomes(InputDataset(spark, data_dir).requests)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON fields and value types clients send, and when each was first seen."""
    return payloads.schema_drift(InputDataset(spark, data_dir).requests)


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message volume and missing offsets for each topic partition."""
    return flow.topic_partition_audit(InputDataset(spark, data_dir).messages)


def lateness_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of messages that arrive on time for each watermark delay."""
    return flow.lateness_coverage(InputDataset(spark, data_dir).messages)


def missed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each archive day was missed by scheduled runs and needs a backfill."""
    dataset = InputDataset(spark, data_dir)
    return flow.missed_days(dataset.records, dataset.attempts)


def stale_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each cleaned day needs reprocessing because records arrived after its run."""
    dataset = InputDataset(spark, data_dir)
    return flow.stale_days(dataset.records, dataset.arrivals, dataset.attempts)


def hourly_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly ingestion volume, flagging drops and spikes relative to the previous week."""
    return flow.hourly_volume_anomalies(InputDataset(spark, data_dir).records)


def topic_archive_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days and pins with fewer records in the archive than in the topic."""
    dataset = InputDataset(spark, data_dir)
    return reconcile.reconcile_topic_with_archive(dataset.messages, dataset.records)


def serving_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, unexpected, stale and duplicate rows in the serving table."""
    dataset = InputDataset(spark, data_dir)
    return reconcile.reconcile_serving_with_records(dataset.served, dataset.records)
