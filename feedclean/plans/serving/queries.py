"""Plans for the serving table. Non-JDBC plans use a ``FolderTable`` in place of the database."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from feedclean.jobs.warehouse import Warehouse
from feedclean.operators.cleaning import project_output
from feedclean.plans.capture import InputDataset
from feedclean.plans.sandbox import Sandbox, split_into_batches
from feedclean.rules import CONTENT_KEY
from feedclean.schema import MESSAGE_POSITION
from feedclean.streaming.latest import start_latest_upserter
from feedclean.streaming.running import await_all

FIRST_LOAD_UNTIL = datetime(2024, 1, 1, tzinfo=UTC)


def stream_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert topic messages into a table holding the latest row for each pin."""
    topic = InputDataset(spark, data_dir).topic()
    sandbox = Sandbox(spark)
    latest_table = sandbox.table("current")
    await_all(start_latest_upserter(topic, latest_table, sandbox.progress))
    return latest_table.read()


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load records before ``FIRST_LOAD_UNTIL``, then all records; return pins joined to tags."""
    records = InputDataset(spark, data_dir).records
    sandbox = Sandbox(spark)
    warehouse = Warehouse(
        sandbox.table("pins"), sandbox.table("tags"), sandbox.table("links")
    )
    warehouse.load(records.where(records["ingest_ts"] < FIRST_LOAD_UNTIL), 1)
    warehouse.load(records, 2)
    keys = ["pin_key", "tag_key", "pin_load", "tag_load"]
    return warehouse.tagged_pins().select(
        "unique_id", "tag", *keys, "category", "follower_count"
    )
