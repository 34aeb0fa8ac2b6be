"""A JDBC table with atomic, idempotent loads.

Spark commits JDBC writes per task, so a retried task inserts duplicates. An append therefore tags
each row with its attempt ID, task ID and row index, and executors insert directly into the target
table. Rows are then deduplicated on this metadata, and the load is recorded in the commit log,
``<table>_loads``. Until then, the attempt is listed in ``<table>_attempts``: its rows are excluded
from reads, and are deleted if it fails or is retried.

Upserts, overwrites and appends to tables without the metadata columns use a staging table, whose
rows are copied in a single transaction. All statements are standard SQL supported by PostgreSQL
and Derby.
"""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedclean.sources.database import Database
from feedclean.sources.files import load_label
from feedclean.sources.tables import IS_DELETED, create_empty_df
from feedclean.workspace import materialize

# Surrogate key added to tables created by this module, used to partition reads.
ROW_ID = "row_id"

# Metadata columns added to the same tables to identify each appended row.
_LOAD_METADATA_COLUMNS = ("load_attempt", "load_row", "load_task")

# ``monotonically_increasing_id`` stores the row index within a task in its lower 33 bits.
_ROWS_PER_TASK = 2**33

_log = logging.getLogger(__name__)


class JdbcTable:
    """A JDBC-backed ``Table``. ``options`` are Spark JDBC options, including credentials."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._database = Database(spark, url, options)
        self._name = name
        self._ledger = f"{name}_loads"
        self._attempts = f"{name}_attempts"

    def exists(self) -> bool:
        return self._database.has_table(self._name)

    def create(self, schema: StructType) -> None:
        if not self.exists():
            self._create(
                self._name, create_empty_df(self._spark, schema).drop(IS_DELETED)
            )
            table = self._name
            index_columns = ", ".join(f'"{col}"' for col in _LOAD_METADATA_COLUMNS)
            self._database.execute(
                f'ALTER TABLE {table} ADD PRIMARY KEY ("{ROW_ID}")',
                *(
                    f'ALTER TABLE {table} ADD COLUMN "{col}" BIGINT'
                    for col in _LOAD_METADATA_COLUMNS
                ),
                f"CREATE INDEX labels_{uuid4().hex[:12]} ON {table} ({index_columns})",
            )

    def has_load(self, load_id: str) -> bool:
        query = f"SELECT COUNT(*) FROM {self._ledger} WHERE load_label = '{load_label(load_id)}'"
        return (
            self._database.has_table(self._ledger) and self._database.number(query) > 0
        )

    def read(self) -> DataFrame:
        """Read the table in parallel.

        Reads are partitioned by ``row_id`` unless the options specify otherwise. Externally created
        tables without that column are partitioned by the total length of each row's strings.
        """
        dtypes = dict(self._database.read(self._name).dtypes)
        if ROW_ID not in dtypes:
            string_columns = (
                name for name, dtype in dtypes.items() if dtype == "string"
            )
            length_expr = " + ".join(
                f'COALESCE(LENGTH("{name}"), 0)' for name in string_columns
            )
            return self._database.read_by_remainder(self._name, length_expr or "0")
        bounds = {
            bound: str(
                self._database.number(f'SELECT {agg}("{ROW_ID}") FROM {self._name}')
            )
            for bound, agg in (("lowerBound", "MIN"), ("upperBound", "MAX"))
        }
        relation = self._name
        if set(_LOAD_METADATA_COLUMNS) <= dtypes.keys() and self._database.has_table(
            self._attempts
        ):
            is_uncommitted = f'EXISTS (SELECT 1 FROM {self._attempts} WHERE attempt = "load_attempt")'
            relation = f"(SELECT * FROM {self._name} WHERE NOT {is_uncommitted}) landed"
        return self._database.read(relation, partitionColumn=ROW_ID, **bounds).drop(
            ROW_ID, *_LOAD_METADATA_COLUMNS
        )

    def append(self, df: DataFrame, load_id: str | None = None) -> bool:
        if not self._prepare(df, load_id):
            return False
        if set(_LOAD_METADATA_COLUMNS) <= set(self._database.read(self._name).columns):
            self._insert(df, load_label(load_id))
        else:
            self._move_in(df, load_label(load_id), lambda staging_table: [])
        return True

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        load_id: str | None = None,
        version: Sequence[str] = (),
    ) -> bool:
        """Upsert by ``keys``. ``version`` columns must be non-null; deletes leave no tombstone."""

        def build_deletes(staging_table: str) -> list[str]:
            conditions = self._key_matches(staging_table, dict(df.select(*keys).dtypes))
            target_deletes = [
                _build_delete_sql(self._name, staging_table, cond)
                for cond in conditions
            ]
            if not version:
                return target_deletes
            is_stale = _build_greater_than_sql(self._name, staging_table, version)
            stale_conditions = (f"{cond} AND {is_stale}" for cond in conditions)
            return [
                *(
                    _build_delete_sql(staging_table, self._name, cond)
                    for cond in stale_conditions
                ),
                *target_deletes,
            ]

        if should_load := self._prepare(df, load_id):
            self._move_in(df, load_label(load_id), build_deletes)
        return should_load

    def replace(self, df: DataFrame) -> None:
        self._prepare(df, None)
        self._move_in(
            df, load_label(None), lambda staging_table: [f"DELETE FROM {self._name}"]
        )

    def erase(self, keys_df: DataFrame) -> list[str]:
        if not self.exists():
            raise FileNotFoundError(f"There is no table {self._name}")
        self.upsert(keys_df.withColumn(IS_DELETED, F.lit(True)), keys_df.columns)
        return []

    def _prepare(self, df: DataFrame, load_id: str | None) -> bool:
        """Return False for a committed load; otherwise create any missing tables and return True."""
        if load_id and self.has_load(load_id):
            _log.info("Skipped load %s, which %s has already", load_id, self._name)
            return False
        control_tables = {
            self._ledger: "load_label CHAR(32) PRIMARY KEY",
            self._attempts: "attempt BIGINT PRIMARY KEY, load_label CHAR(32)",
        }
        for table, columns in control_tables.items():
            if not self._database.has_table(table):
                self._database.execute(f"CREATE TABLE {table} ({columns})")
        self.create(df.schema)
        return True

    def _insert(self, df: DataFrame, label: str) -> None:
        database = self._database
        table = self._name
        attempt_id = uuid4().int >> 65
        row_index = F.monotonically_increasing_id() % _ROWS_PER_TASK
        metadata = (
            col.cast("bigint")
            for col in (F.lit(attempt_id), row_index, F.spark_partition_id())
        )
        # Sort deterministically so that a retried task assigns the same index to each row.
        sorted_df = df.sortWithinPartitions(F.xxhash64(*df.columns))
        self._undo_attempts(label)
        database.execute(
            f"INSERT INTO {self._attempts} VALUES ({attempt_id}, '{label}')"
        )
        try:
            database.write(
                table,
                sorted_df.withColumns(
                    dict(zip(_LOAD_METADATA_COLUMNS, metadata, strict=True))
                ),
            )
            database.execute(
                *self._repeats_of(attempt_id),
                f"INSERT INTO {self._ledger} VALUES ('{label}')",
                f"DELETE FROM {self._attempts} WHERE attempt = {attempt_id}",
            )
        except Exception:
            self._undo_attempts(label)
            raise
        _log.info("Committed load %s to %s", label, table)

    def _repeats_of(self, attempt_id: int) -> list[str]:
        """Build SQL to delete duplicates from task retries, detected by a repeated first row."""
        table = self._name
        attempt_filter = f'{table}."load_attempt" = {attempt_id}'
        first_rows_sql = f'FROM {table} WHERE {attempt_filter} AND "load_row" = 0'
        if not self._database.number(
            f'SELECT COUNT(*) - COUNT(DISTINCT "load_task") {first_rows_sql}'
        ):
            return []
        same_metadata = " AND ".join(
            f'earlier."{col}" = {table}."{col}"' for col in _LOAD_METADATA_COLUMNS
        )
        is_duplicate = f'{same_metadata} AND earlier."{ROW_ID}" < {table}."{ROW_ID}"'
        return [
            f"{_build_delete_sql(table, f'{table} earlier', is_duplicate)} AND {attempt_filter}"
        ]

    def _undo_attempts(self, label: str) -> None:
        """Delete the rows written by a load's uncommitted attempts.

        These rows cannot be reused, as a replayed micro-batch may select different rows per key.
        The attempts remain listed so that late commits from straggler tasks are never read.
        """
        uncommitted_sql = f"FROM {self._attempts} WHERE load_label = '{label}'"
        if self._database.number(f"SELECT COUNT(*) {uncommitted_sql}"):
            is_uncommitted = f'"load_attempt" IN (SELECT attempt {uncommitted_sql})'
            self._database.execute(f"DELETE FROM {self._name} WHERE {is_uncommitted}")

    def _move_in(
        self, df: DataFrame, label: str, build_deletes: Callable[[str], list[str]]
    ) -> None:
        columns = ", ".join(f'"{name}"' for name in df.columns if name != IS_DELETED)
        where_clause = (
            f' WHERE NOT COALESCE("{IS_DELETED}", FALSE)'
            if IS_DELETED in df.columns
            else ""
        )
        with self._staged(df) as staging_table:
            self._database.execute(
                f"INSERT INTO {self._ledger} VALUES ('{label}')",
                *build_deletes(staging_table),
                f"INSERT INTO {self._name} ({columns}) SELECT {columns} FROM {staging_table}{where_clause}",
            )
        _log.info("Committed load %s to %s", label, self._name)

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Yield a temporary staging table holding ``df``, without duplicates from task retries."""
        database = self._database
        indexed_df = materialize(
            df.withColumn("staged_no", F.monotonically_increasing_id())
        )
        staging_table = f"{self._name}_{uuid4().hex[:12]}"
        self._create(staging_table, indexed_df)
        try:
            database.write(staging_table, indexed_df)
            if database.number(
                f'SELECT COUNT(*) - COUNT(DISTINCT "staged_no") FROM {staging_table}'
            ):
                is_duplicate = (
                    f'earlier."staged_no" = {staging_table}."staged_no"'
                    f' AND earlier."{ROW_ID}" < {staging_table}."{ROW_ID}"'
                )
                database.execute(
                    _build_delete_sql(
                        staging_table, f"{staging_table} earlier", is_duplicate
                    )
                )
            yield staging_table
        finally:
            database.execute(f"DROP TABLE {staging_table}")

    def _key_matches(
        self, staging_table: str, key_types: Mapping[str, str]
    ) -> list[str]:
        """Build key join conditions. Null keys are matched separately to keep the equi-join fast."""
        equi_conditions, null_safe_conditions = [], []
        for key, dtype in key_types.items():
            columns = operands = [
                f'{table}."{key}"' for table in (staging_table, self._name)
            ]
            if dtype == "string":
                self._database.require_comparable(staging_table, key)
                operands = map(self._database.comparable_text, columns)
            equi_conditions.append(" = ".join(operands))
            null_safe_conditions.append(
                f"({equi_conditions[-1]} OR {columns[0]} IS NULL AND {columns[1]} IS NULL)"
            )

        conditions = [" AND ".join(equi_conditions)]
        has_null = " OR ".join(f'{staging_table}."{key}" IS NULL' for key in key_types)
        if self._database.number(
            f"SELECT COUNT(*) FROM {staging_table} WHERE {has_null}"
        ):
            conditions.append(" AND ".join([f"({has_null})", *null_safe_conditions]))
        return conditions

    def _create(self, table: str, template_df: DataFrame) -> None:
        self._database.write(table, template_df.limit(0))
        self._database.execute(
            f'ALTER TABLE {table} ADD COLUMN "{ROW_ID}" BIGINT GENERATED ALWAYS AS IDENTITY'
        )


def _build_delete_sql(target: str, source: str, condition: str) -> str:
    return (
        f"DELETE FROM {target} WHERE EXISTS (SELECT 1 FROM {source} WHERE {condition})"
    )


def _build_greater_than_sql(
    left_table: str, right_table: str, columns: Sequence[str]
) -> str:
    """Build a lexicographic ``left_table > right_table`` predicate over ``columns``."""
    left, right = (f'{table}."{columns[0]}"' for table in (left_table, right_table))
    if len(columns) == 1:
        return f"{left} > {right}"
    return f"({left} > {right} OR {left} = {right} AND {_build_greater_than_sql(left_table, right_table, columns[1:])})"
