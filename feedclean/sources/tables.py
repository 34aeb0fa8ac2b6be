"""Parquet tables with atomic, idempotent loads.

Each load is a regular Spark write to a new directory, ``load_no=<number>``, and becomes visible
once a manifest lists it. Data files are never overwritten or moved after the write, so an
interrupted run leaves the table unchanged, even on an object store.
"""

import logging
import time
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import date
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedclean.operators.dedup import last_per_key
from feedclean.operators.joins import fits_broadcast, join_lookup, find_paths_containing
from feedclean.sources.files import Folder
from feedclean.sources.manifests import (
    Manifest,
    ManifestStore,
    load_no_of,
    partition_of,
)

# Optional tombstone column: an upserted row with this set to true deletes its key.
IS_DELETED = "is_deleted"

_log = logging.getLogger(__name__)


class Table(Protocol):
    """Table interface used by the jobs. Every change is atomic.

    ``append`` and ``upsert`` skip a load whose ``load_id`` is already committed, and return whether
    the load was written.
    """

    def exists(self) -> bool:
        """Return whether the table has been created."""

    def create(self, schema: StructType) -> None:
        """Create an empty table if none exists. The first load also creates the table."""

    def read(self) -> DataFrame:
        """Return the table's current rows."""

    def has_load(self, load_id: str) -> bool:
        """Return whether a load with this ID has been committed."""

    def append(self, df: DataFrame, load_id: str | None = None) -> bool:
        """Append ``df`` to the table."""

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        load_id: str | None = None,
        version: Sequence[str] = (),
    ) -> bool:
        """Upsert ``df``, which must have one row per key, replacing all matching stored rows.

        If the stored row is greater in the ``version`` columns, it is kept and the new row dropped.
        All upserts into a table must use the same key and version columns.
        """

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""

    def erase(self, values_df: DataFrame) -> list[str]:
        """Permanently delete rows matching ``values_df``, a single column of distinct values.

        Returns the locations of older copies that the table's owner still needs to delete.
        """


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).limit(0)


def _drop_superseded_rows(
    df: DataFrame, other_df: DataFrame, manifest: Manifest
) -> DataFrame:
    """Drop rows whose key has a newer row in ``other_df``, by version and then load number."""
    order_columns = [*manifest.version, "load_no"]
    rank, other_rank = (
        F.struct(*(side[name] for name in order_columns)) for side in (df, other_df)
    )
    key_conditions = [df[name].eqNullSafe(other_df[name]) for name in manifest.keys]
    return df.join(other_df, [*key_conditions, rank < other_rank], "left_anti")


def _repartition_for_write(df: DataFrame, manifest: Manifest) -> DataFrame:
    """Rebalance by the partition columns to avoid writing many small files."""
    return df.hint("rebalance", *manifest.partition_by)


class _TableStorage:
    def __init__(
        self, spark: SparkSession, root: str, partition_by: Sequence[str] = ()
    ):
        self._spark = spark
        self._root = Folder(spark, root)
        self._manifests = ManifestStore(self._root)
        self._blank = Manifest(partition_by=partition_by)

    def exists(self) -> bool:
        return self._manifests.newest().edition > 0

    def erase(self, values_df: DataFrame) -> list[str]:
        """Rewrite the partitions containing any value in ``values_df``; see ``Table.erase``."""
        manifest, (column,) = self._manifest(), values_df.columns
        depth = len(manifest.partition_by)
        partition_path = F.array_join(
            F.slice(F.split("_metadata.file_path", "/"), -depth - 1, depth), "/"
        )
        if manifest.parts:
            stored_df = self._scan(manifest, manifest.parts).select(
                column, partition_path.alias("levels")
            )
            groups = find_paths_containing(stored_df, values_df)
            self._rewrite(
                manifest, (self._sieved(manifest, *group) for group in groups)
            )
        superseded = self._superseded()
        return [
            self._root.uri_of(part)
            for part in superseded
            if not self._root.discard(part)
        ]

    def _sieved(
        self, manifest: Manifest, partition_paths: Collection[str], values_df: DataFrame
    ) -> tuple[list[str], DataFrame]:
        """Return the given partitions' parts, and their rows that do not match ``values_df``.

        The rows keep their existing partitioning unless a join has shuffled them.
        """
        partitions = set(map(unquote, partition_paths))
        parts = [part for part in manifest.parts if partition_of(part) in partitions]
        df = join_lookup(
            self._merged(manifest, parts), values_df, *values_df.columns, "left_anti"
        )
        is_shuffled = any(map(manifest.parts.get, parts)) or not fits_broadcast(
            values_df
        )
        return parts, (
            _repartition_for_write(df, manifest)
            if is_shuffled and manifest.partition_by
            else df
        )

    def superseded_folders(self) -> list[str]:
        """Return directories that new reads do not use. Call only when no load is in progress."""
        return [self._root.uri_of(part) for part in self._superseded()]

    def _superseded(self) -> list[str]:
        manifest = self._manifest()
        return sorted(
            set(self._parts_of("*", manifest.partition_by)) - manifest.parts.keys()
        )

    def _manifest(self) -> Manifest:
        if not (manifest := self._manifests.newest()).edition:
            raise FileNotFoundError(f"There is no table at {self._root.uri}")
        if (manifest.days is not None) != isinstance(self, DayPartitionedTable):
            raise ValueError(
                f"{self._root.uri} is opened as a daily table only if it is one"
            )
        return manifest

    def _parts_of(self, load_no: int | str, partition_by: Sequence[str]) -> list[str]:
        return list(
            self._root.glob(
                "/".join(
                    [f"load_no={load_no}", *(f"{name}=*" for name in partition_by)]
                )
            )
        )

    def _write(
        self, df: DataFrame, partition_by: Sequence[str], load_no: int
    ) -> list[str]:
        while self._root.exists(f"load_no={load_no}"):
            load_no += 1
        df.write.partitionBy(*partition_by).parquet(
            self._root.claim(f"load_no={load_no}")
        )
        return self._parts_of(load_no, partition_by)

    def _add(
        self,
        df: DataFrame,
        prepare_manifest: Callable[[Manifest], Manifest],
        load_id: str | None = None,
        *,
        is_upsert: bool = False,
    ) -> bool:
        """Write ``df`` and commit it on top of the manifest returned by ``prepare_manifest``."""
        if load_id and self._manifests.has_load(load_id):
            _log.info("Skipped load %s, which %s has already", load_id, self._root.uri)
            return False
        snapshot = self._manifest() if self.exists() else self._blank
        # Timestamp-based load numbers avoid path collisions between writers of different days.
        load_no = max(
            [time.time_ns() // 1000, *(load_no_of(part) + 2 for part in snapshot.parts)]
        )
        new_parts = dict.fromkeys(
            self._write(df, snapshot.partition_by, load_no), is_upsert
        )
        schema = df.drop(IS_DELETED).schema.jsonValue()

        def add_parts(manifest: Manifest) -> Manifest:
            base = prepare_manifest(manifest).but(
                schema=schema, partition_by=snapshot.partition_by
            )
            return base.but(parts={**base.parts, **new_parts})

        self._manifests.commit(add_parts, load_id)
        _log.info("Committed load %s to %s", load_id or load_no, self._root.uri)
        return True

    def _rewrite(
        self, manifest: Manifest, rewrites: Iterable[tuple[list[str], DataFrame]]
    ) -> None:
        """Atomically replace parts with their rewritten rows. Concurrent loads take precedence."""
        replaced_parts, new_parts = set(), []
        for parts, df in rewrites:
            replaced_parts.update(parts)
            new_parts += self._write(
                df, manifest.partition_by, max(map(load_no_of, parts)) + 1
            )
        if not replaced_parts:
            return

        def replace_parts(latest: Manifest) -> Manifest:
            if not replaced_parts <= latest.parts.keys():
                raise RuntimeError(
                    f"{self._root.uri} was rewritten meanwhile; try again"
                )
            retained_parts = latest.without(replaced_parts.__contains__).parts
            return latest.but(
                parts={**retained_parts, **dict.fromkeys(new_parts, False)}
            )

        self._manifests.commit(replace_parts)

    def _scan(self, manifest: Manifest, parts: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        schema = schema.add(IS_DELETED, "boolean").add("load_no", "long")
        if not parts:
            return create_empty_df(self._spark, schema)
        reader = self._spark.read.schema(schema).option("basePath", self._root.uri)
        return reader.parquet(*map(self._root.uri_of, parts))

    def _merged(self, manifest: Manifest, parts: Collection[str]) -> DataFrame:
        """Return the rows in ``parts`` that no upsert has superseded, including tombstones.

        Upserts are deduplicated to one row per key before being joined to the base rows.
        """
        upsert_parts = [part for part in parts if manifest.parts[part]]
        base_parts = [part for part in parts if not manifest.parts[part]]
        df = self._scan(manifest, upsert_parts or base_parts)
        if len(set(map(load_no_of, upsert_parts))) > 1:
            df = last_per_key(df, manifest.keys, [*manifest.version, "load_no"])
        if upsert_parts and base_parts:
            base_df = self._scan(manifest, base_parts)
            changes_df = (
                _drop_superseded_rows(df, base_df, manifest) if manifest.version else df
            )
            df = _drop_superseded_rows(base_df, df, manifest).unionByName(changes_df)
        return df.select(*StructType.fromJson(manifest.schema).names, IS_DELETED)


class FolderTable(_TableStorage):
    """A directory-backed ``Table`` for a single writer. ``compact`` may run concurrently with it.

    Upserts are merge-on-read: each writes only its own rows. The table uses the schema of its
    latest load and the partition columns it was created with.
    """

    def create(self, schema: StructType) -> None:
        if not self.exists():
            table_schema = StructType(
                [field for field in schema if field.name != IS_DELETED]
            )
            initial = self._blank.but(schema=table_schema.jsonValue())
            self._manifests.commit(
                lambda manifest: manifest if manifest.edition else initial
            )

    def has_load(self, load_id: str) -> bool:
        return self._manifests.has_load(load_id)

    def last_load_no(self) -> int:
        """Return the latest load number. Pass it to ``read`` to get only subsequent loads."""
        return max(map(load_no_of, self._manifest().parts), default=0)

    def read(self, after_load_no: int = 0) -> DataFrame:
        df = self.read_with_removals(after_load_no)
        return df.where(~F.col(IS_DELETED).eqNullSafe(True)).drop(IS_DELETED)

    def read_with_removals(self, after_load_no: int = 0) -> DataFrame:
        """Like ``read``, but include upserted tombstones, flagged by ``IS_DELETED``."""
        manifest = self._manifest()
        parts = [part for part in manifest.parts if load_no_of(part) > after_load_no]
        return self._merged(manifest, parts)

    def append(self, df: DataFrame, load_id: str | None = None) -> bool:
        return self._add(df, lambda manifest: manifest, load_id)

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        load_id: str | None = None,
        version: Sequence[str] = (),
    ) -> bool:
        return self._add(
            df,
            lambda manifest: manifest.but(keys=keys, version=version),
            load_id,
            is_upsert=True,
        )

    def replace(self, df: DataFrame) -> None:
        self._add(df, lambda manifest: manifest.but(parts={}))

    def drop_partitions(self, should_drop: Callable[[str], bool]) -> None:
        """Drop the partitions whose path satisfies ``should_drop``, without reading any data."""
        if dropped := {
            part for part in self._manifest().parts if should_drop(partition_of(part))
        }:
            self._manifests.commit(
                lambda manifest: manifest.without(dropped.__contains__)
            )
            for part in dropped:
                self._root.discard(part)

    def compact(self) -> None:
        """Compact each partition with multiple loads into a single load, retaining tombstones."""
        manifest = self._manifest()
        load_counts = Counter(map(partition_of, manifest.parts))
        keys_span_partitions = any(manifest.parts.values()) and set(
            manifest.partition_by
        ) - set(manifest.keys)
        parts = [
            part
            for part in manifest.parts
            if load_counts[partition_of(part)] > 1 or keys_span_partitions
        ]
        if parts:
            self._rewrite(
                manifest,
                [
                    (
                        parts,
                        _repartition_for_write(self._merged(manifest, parts), manifest),
                    )
                ],
            )


class DayPartitionedTable(_TableStorage):
    """A table partitioned by ``archive_day``, where each load overwrites whole partitions.

    Runs for different days may write concurrently.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, ["archive_day"])

    def replace_days(self, df: DataFrame, days: Collection[date]) -> None:
        """Atomically overwrite ``days`` with ``df``. A day with no rows in ``df`` becomes empty."""
        partitions = {f"archive_day={day}" for day in days}

        def reset_days(manifest: Manifest) -> Manifest:
            base = manifest.without(lambda part: partition_of(part) in partitions)
            return base.but(days=sorted({*(manifest.days or ()), *map(str, days)}))

        self._add(
            df.hint("rebalance", "archive_day") if len(days) > 1 else df, reset_days
        )

    def days(self) -> list[date]:
        """Return the days that have been written, including empty ones."""
        return list(map(date.fromisoformat, self._manifests.newest().days or ()))

    def read(self) -> DataFrame:
        """Return the current rows for all days. Filtering on ``archive_day`` prunes partitions."""
        manifest = self._manifest()
        return self._merged(manifest, manifest.parts).drop(IS_DELETED)
