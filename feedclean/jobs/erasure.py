"""Delete pins with takedown requests from every data store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedclean.functions.object_keys import OBJECT_SUFFIX, sanitize_id
from feedclean.operators.joins import join_lookup
from feedclean.operators.messages import parse_json
from feedclean.sources.archive import Archive
from feedclean.sources.tables import DayPartitionedTable, Table
from feedclean.workspace import materialize


def _find_object_keys(objects: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the keys of objects matching ``ids`` by body, or by name if the body has no id."""
    parsed = parse_json(objects, "body", ["unique_id"])
    object_ids = materialize(parsed.select("object_key", "record.unique_id"))
    body_matches = join_lookup(object_ids, ids, "unique_id", "left_semi")

    # Ids can contain slashes, so every key suffix that follows a slash is a candidate object name.
    segments = F.split("object_key", "/")
    suffixes = F.transform(
        segments,
        lambda _, i: F.array_join(F.slice(segments, i + 2, F.size(segments)), "/"),
    )
    candidates = object_ids.where(F.isnull("unique_id")).withColumn(
        "name", F.explode(suffixes)
    )
    name = F.concat(sanitize_id(F.col("unique_id")), F.lit(OBJECT_SUFFIX)).alias("name")
    name_matches = join_lookup(candidates, ids.select(name), "name", "left_semi")
    return materialize(
        body_matches.select("object_key")
        .union(name_matches.select("object_key"))
        .distinct()
    )


def erase_pins(
    takedowns: DataFrame,
    archive: Archive | None = None,
    object_store: Table | None = None,
    daily: DayPartitionedTable | None = None,
    serving: Table | None = None,
) -> list[str]:
    """Delete every row whose ``unique_id`` is in ``takedowns`` from the given stores.

    Only affected files or partitions are rewritten, each atomically, so an interrupted run loses no
    other data and the next run completes it. Superseded copies created by this run are deleted.
    Other superseded copies are no longer read, and their locations are returned for the store owner
    to delete. Erasure is complete when the returned list is empty.
    """
    ids = materialize(
        takedowns.where(F.isnotnull("unique_id")).select("unique_id").distinct()
    )
    stores = [store for store in (archive, daily, serving) if store is not None]
    stale_locations = [location for store in stores for location in store.erase(ids)]
    if object_store is not None:
        stale_locations += object_store.erase(
            _find_object_keys(object_store.read(), ids)
        )
    return stale_locations
