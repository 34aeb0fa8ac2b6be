"""Plans for processing pin takedown requests."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedclean.jobs import erasure
from feedclean.jobs.daily import backfill
from feedclean.plans.capture import InputDataset
from feedclean.plans.sandbox import Sandbox
from feedclean.rules import CONTENT_KEY
from feedclean.streaming.running import await_all
from feedclean.streaming.takedowns import start_takedown_cleaner


def erase_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply takedowns to both archives and the daily and serving tables; return remaining rows."""
    dataset = InputDataset(spark, data_dir)
    sandbox = Sandbox(spark)
    # Use gzip: nearly the whole archive may be written twice, and uncompressed JSON is 4x the size.
    archive = sandbox.archive(dataset.records, compression="gzip")
    daily_table = sandbox.day_table("daily")
    objects_table = sandbox.table("objects", dataset.objects)
    serving_table = sandbox.table("serving", dataset.served)
    backfill(dataset.records, daily_table)
    erasure.erase_pins(
        dataset.takedowns, archive, objects_table, daily_table, serving_table
    )
    stores = {
        "archive": archive.read_days(archive.days()),
        "objects": objects_table.read(),
        "daily": daily_table.read(),
        "serving": serving_table.read(),
    }
    output_cols = ["archive_day", "seq", *CONTENT_KEY, "object_key", "body"]
    labeled_dfs = (
        df.select(
            F.lit(name).alias("store"), *(c for c in output_cols if c in df.columns)
        )
        for name, df in stores.items()
    )
    remaining = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled_dfs
    )
    return remaining.select("store", *output_cols)


def stream_takedowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages and takedowns into the serving table, then count rows per content key."""
    dataset = InputDataset(spark, data_dir)
    sandbox = Sandbox(spark)
    serving_table = sandbox.table("serving", dataset.served)
    blocklist_table = sandbox.table("barred")
    takedowns = dataset.takedown_stream()
    topic = dataset.topic()
    await_all(
        start_takedown_cleaner(
            takedowns, topic, serving_table, blocklist_table, sandbox.progress
        )
    )
    return (
        serving_table.read()
        .groupBy(*CONTENT_KEY)
        .agg(F.count("*").alias("served_rows"))
    )
