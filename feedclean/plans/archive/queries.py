"""Plans for the day-partitioned archive and the legacy one-object-per-record archive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedclean.jobs import objects
from feedclean.plans.capture import InputDataset
from feedclean.plans.sandbox import Sandbox
from feedclean.reports.payloads import infer_schema
from feedclean.schema import MESSAGE_POSITION


def archive_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw records as JSON partitioned by day, then read them back."""
    archive = Sandbox(spark).archive(InputDataset(spark, data_dir).records)
    return archive.read_days(archive.days()).drop(*MESSAGE_POSITION)


def archive_scan_day(
    spark: SparkSession, data_dir: str, day: date = date(2024, 1, 5)
) -> DataFrame:
    """Read one day of the archive, scanning only that partition."""
    archive = Sandbox(spark).archive(InputDataset(spark, data_dir).records)
    return archive.read_days([day]).drop(*MESSAGE_POSITION)


def archive_scan_range(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2023, 12, 26),
    last_day: date = date(2024, 1, 5),
) -> DataFrame:
    """Read a date range from the archive, pruning all other partitions."""
    archive = Sandbox(spark).archive(InputDataset(spark, data_dir).records)
    return archive.read_range(first_day, last_day).drop(*MESSAGE_POSITION)


def json_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the whole archive using Spark's schema inference."""
    return Sandbox(spark).archive(InputDataset(spark, data_dir).records).read_inferred()


def infer_archive_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field name in the archived objects with the common type of its values."""
    return infer_schema(InputDataset(spark, data_dir).objects)


def archive_upsert_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert topic messages into the keyed archive and return it with each key's merge action."""
    dataset = InputDataset(spark, data_dir)
    sandbox = Sandbox(spark)
    target_table = sandbox.table("objects")
    objects.upsert_objects(
        dataset.messages, dataset.objects, target_table, sandbox.table("set_aside")
    )
    return target_table.read().drop(*MESSAGE_POSITION).fillna({"merge_action": "kept"})


def compact_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archived objects into large files per day, then read them back."""
    sandbox = Sandbox(spark)
    compacted = objects.compact_objects(
        InputDataset(spark, data_dir).objects,
        sandbox.location("packed"),
        sandbox.table("quarantine"),
    )
    return compacted.read().select("object_key", "archive_day", "modified_ts", "body")


def repartition_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the archive by write date and return the outcome for each object."""
    return objects.refile_objects(
        InputDataset(spark, data_dir).objects, Sandbox(spark).table("refiled")
    )
