"""Maintenance jobs for an archive that stores one record per object.

Objects are rows of ``object_key``, ``modified_ts`` and ``body``, as returned by
``Archive.read_objects``. The jobs write to tables and never modify the source objects.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedclean.functions.object_keys import (
    key_day,
    extract_object_name,
    object_key,
    sanitize_id,
)
from feedclean.functions.times import date_partition_columns, utc_day
from feedclean.operators.messages import parse_json, parse_messages, unarchivable_reason
from feedclean.schema import MESSAGE_POSITION
from feedclean.sources.archive import DAY_PARTITION_COLUMNS
from feedclean.sources.tables import FolderTable, Table
from feedclean.workspace import cached

OBJECT_COLUMNS = ("object_key", "modified_ts", "body")


def _get_writes_to_upsert(writes: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each key's latest write unless already up to date. Existing bodies are not read."""
    existing_metadata = existing.drop("body").withColumn("is_stored", F.lit(True))
    latest = F.max(F.struct("modified_ts", *MESSAGE_POSITION, "is_stored", "body"))
    action = F.when(F.bool_or("is_stored"), "replaced").otherwise("inserted")
    return (
        writes.unionByName(existing_metadata, allowMissingColumns=True)
        .groupBy("object_key")
        .agg(latest.alias("last"), action.alias("merge_action"))
        .select("*", "last.*")
        .where(F.isnull("is_stored"))
        .select(*writes.columns, "merge_action")
    )


def upsert_objects(
    messages: DataFrame, objects: DataFrame, store: FolderTable, set_aside: Table
) -> None:
    """Upsert messages into a copy of the archive, using last-write-wins for each day and id.

    The first run initializes ``store`` from ``objects``. Upserted rows record the message position
    and a ``merge_action`` of ``inserted`` or ``replaced``. Original objects have neither, so
    messages take precedence over them on timestamp ties, while replaying a message is a no-op.
    """
    if not store.exists():
        store.replace(objects)
    parsed = parse_messages(messages, ["unique_id"]).select(
        *MESSAGE_POSITION,
        "msg_ts",
        "msg_value",
        unarchivable_reason().alias("reason"),
        "unique_id",
    )
    with cached(parsed):
        set_aside.upsert(
            parsed.where(F.isnotnull("reason")).drop("unique_id"), MESSAGE_POSITION
        )
        writes = parsed.where(F.isnull("reason")).select(
            object_key(utc_day("msg_ts"), sanitize_id(F.col("unique_id"))).alias(
                "object_key"
            ),
            F.col("msg_ts").alias("modified_ts"),
            F.col("msg_value").cast("string").alias("body"),
            *MESSAGE_POSITION,
        )
        store.upsert(_get_writes_to_upsert(writes, store.read()), ["object_key"])


def compact_objects(objects: DataFrame, target: str, quarantine: Table) -> FolderTable:
    """Compact objects into day-partitioned Parquet files under ``target``, preserving bodies.

    Objects flagged ``stray_key`` or ``damaged_body`` go to ``quarantine``. Reruns overwrite both
    outputs.
    """
    day = F.col("archive_day")
    reason = F.when(F.isnull(day), "stray_key").when(F.isnull("record"), "damaged_body")
    objects_with_day = objects.withColumn("archive_day", key_day(F.col("object_key")))
    validated = (
        parse_json(objects_with_day, "body", ["unique_id"])
        .withColumn("reason", reason)
        .drop("record")
    )
    compacted_table = FolderTable(
        objects.sparkSession, target, partition_by=DAY_PARTITION_COLUMNS
    )
    with cached(validated):
        quarantine.replace(validated.where(F.isnotnull("reason")).drop("archive_day"))
        valid_objects = validated.where(F.isnull("reason")).hint(
            "rebalance", "archive_day"
        )
        compacted_table.replace(
            valid_objects.drop("reason").withColumns(date_partition_columns(day))
        )
    return compacted_table


def plan_relocation(objects: DataFrame) -> DataFrame:
    """Add each object's target key (``new_key``) and ``refile_action``.

    The target partition is the UTC date of ``modified_ts``. When target keys collide, the latest
    object is marked ``stays`` or ``moved`` and the rest ``superseded``. Names are unique within a
    folder, so window partitions stay small. Keys outside the archive layout are marked ``ignored``.
    """
    key = F.col("object_key")
    has_valid_key = F.isnotnull(key_day(key))
    new_key = F.when(
        has_valid_key, object_key(utc_day("modified_ts"), extract_object_name(key))
    )
    key_window = Window.partitionBy(F.coalesce("new_key", key)).orderBy(
        F.desc("modified_ts"), key.desc()
    )
    action = (
        F.when(F.isnull("new_key"), "ignored")
        .when(F.row_number().over(key_window) > 1, "superseded")
        .when(F.col("new_key") == key, "stays")
        .otherwise("moved")
    )
    return objects.withColumn("new_key", new_key).withColumn("refile_action", action)


def refile_objects(objects: DataFrame, corrected: Table) -> DataFrame:
    """Write a copy of the archive with corrected partition dates and return the relocation plan."""
    plan = plan_relocation(objects)
    latest_objects = plan.where(F.col("refile_action") != "superseded")
    relocated = latest_objects.withColumn(
        "object_key", F.coalesce("new_key", "object_key")
    )
    corrected.replace(relocated.select(*OBJECT_COLUMNS))
    return plan.select("object_key", "new_key", "refile_action")
