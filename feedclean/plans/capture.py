"""An input dataset captured from the feed, with one Parquet table per pipeline stage."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedclean import schema
from feedclean.functions.times import DAY_SECONDS
from feedclean.operators.dedup import TIME_ORDER
from feedclean.operators.ordered import with_row_number
from feedclean.sources.archive import Archive
from feedclean.sources.topics import LandingFolder, FolderTopic

_RECORD_TYPES = {
    schema.FIELD_TO_COLUMN[name]: dtype for name, dtype in schema.FIELD_TYPES.items()
}

_TABLES = {
    "pin_requests": schema.REQUEST_SCHEMA,
    "pin_messages": schema.MESSAGE_SCHEMA,
    "raw_pins": f"seq bigint, ingest_ts timestamp, {schema.to_ddl(_RECORD_TYPES)}",
    "archive_objects": "object_key string, modified_ts timestamp, body string",
    "served_pins": schema.to_ddl(schema.CLEAN_TYPES),
    "scheduled_runs": "run_id bigint, run_date date, started_ts timestamp, outcome string",
    "placeholder_rules": "field_name string, placeholder string",
    "pin_arrivals": "seq bigint, arrived_ts timestamp",
    "takedown_requests": schema.TAKEDOWN_SCHEMA,
}

# Streams read whole files, up to this many bytes per micro-batch.
_BATCH_LIMIT = {"maxBytesPerTrigger": str(256 * 2**30)}


def fill_seq_and_timestamp(archive: Archive) -> DataFrame:
    """Read the full archive and fill in the ``seq`` and ``ingest_ts`` an input dataset requires.

    A null timestamp defaults to the start of the archive day. If any ``seq`` is null, all records
    are renumbered in timestamp and position order.
    """
    midnight = F.timestamp_seconds(
        F.unix_date("archive_day").cast("bigint") * DAY_SECONDS
    )
    records = archive.read_days(archive.days())
    records = records.withColumn("ingest_ts", F.coalesce("ingest_ts", midnight))
    if records.where(F.isnull("seq")).isEmpty():
        return records
    numbered = with_row_number(records, "arrival_no", [*TIME_ORDER, "seq", "unique_id"])
    return numbered.withColumn("seq", F.col("arrival_no"))


@dataclass(frozen=True)
class InputDataset:
    """The input tables in ``data_dir``, each a file or directory named ``<table>.parquet``."""

    spark: SparkSession
    data_dir: str

    def _path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.schema(_TABLES[table]).parquet(self._path(table))

    def add(self, table: str, df: DataFrame) -> None:
        """Write a table to the dataset. Fails if the table already exists."""
        df.select(*StructType.fromDDL(_TABLES[table]).names).write.parquet(
            self._path(table)
        )

    @property
    def requests(self) -> DataFrame:
        """Unvalidated request bodies posted by clients."""
        return self._read("pin_requests")

    @property
    def messages(self) -> DataFrame:
        """The topic's messages."""
        return self._read("pin_messages")

    @property
    def records(self) -> DataFrame:
        """Archived records, parsed but not cleaned. Rows with the same ``seq`` are duplicates."""
        return self._read("raw_pins")

    @property
    def objects(self) -> DataFrame:
        """The legacy archive, which stores one object per record."""
        return self._read("archive_objects")

    @property
    def served(self) -> DataFrame:
        """A snapshot of the serving table after previous loads."""
        return self._read("served_pins")

    @property
    def attempts(self) -> DataFrame:
        """The scheduler's run log for the daily task."""
        return self._read("scheduled_runs")

    @property
    def rule_table(self) -> DataFrame:
        """The manually maintained list of placeholders for missing values."""
        return self._read("placeholder_rules")

    @property
    def arrivals(self) -> DataFrame:
        """The archiver's log of when each write of a record became readable."""
        return self._read("pin_arrivals")

    @property
    def takedowns(self) -> DataFrame:
        """Requests to permanently delete a pin."""
        return self._read("takedown_requests")

    def _stream(self, table: str) -> DataFrame:
        return LandingFolder(
            self.spark, self._path(table), _TABLES[table], _BATCH_LIMIT
        ).read_stream()

    def request_stream(self) -> DataFrame:
        """Stream ``requests`` directly from the source files."""
        return self._stream("pin_requests")

    def takedown_stream(self) -> DataFrame:
        """Stream ``takedowns`` directly from the source files."""
        return self._stream("takedown_requests")

    def topic(self) -> FolderTopic:
        """Expose ``messages`` as a topic backed by the source files, which are unordered."""
        return FolderTopic(self.spark, self._path("pin_messages"), _BATCH_LIMIT)
