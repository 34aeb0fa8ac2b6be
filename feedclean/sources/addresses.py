"""Resolve addresses to topics, tables, requests and raw records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedclean.schema import FIELD_TO_COLUMN, REQUEST_SCHEMA
from feedclean.sources.archive import ARCHIVE_SCHEMA, Archive
from feedclean.sources.jdbc import JdbcTable
from feedclean.sources.tables import FolderTable, Table
from feedclean.sources.topics import LandingFolder, FolderTopic, KafkaTopic, Topic

_KAFKA_SCHEME = "kafka://"
_JSON_LINES_EXTENSIONS = (".json", ".jsonl")

Options = Mapping[str, str] | None


def open_topic(
    spark: SparkSession,
    address: str,
    kafka_options: Options = None,
    file_options: Options = None,
) -> Topic:
    """Open a Kafka topic for ``kafka://host:port[,host:port]/name``, otherwise a folder topic."""
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(spark, address, file_options)
    servers, _, topic_name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not (servers and topic_name):
        raise ValueError("A Kafka address looks like kafka://host:port/topic")
    return KafkaTopic(spark, servers, topic_name, kafka_options)


def open_table(
    spark: SparkSession, address: str, jdbc_options: Options = None
) -> Table:
    """Open a JDBC table for ``<JDBC URL>#name``, otherwise a folder table."""
    if not address.startswith("jdbc:"):
        return FolderTable(spark, address)
    url, _, table_name = address.rpartition("#")
    if not (url and table_name):
        raise ValueError(
            "A database address looks like jdbc:postgresql://host/database#table"
        )
    return JdbcTable(spark, url, table_name, jdbc_options)


def read_rows(
    spark: SparkSession, address: str, jdbc_options: Options = None
) -> DataFrame:
    """Read the table at ``address``, falling back to plain Parquet files."""
    table = open_table(spark, address, jdbc_options)
    if isinstance(table, FolderTable) and not table.exists():
        return spark.read.parquet(address)
    return table.read()


def read_records(
    spark: SparkSession, address: str, jdbc_options: Options = None
) -> DataFrame:
    """Read raw records from JSON Lines files or a full archive, falling back to ``read_rows``."""
    if address.endswith(_JSON_LINES_EXTENSIONS):
        return spark.read.json(address, ARCHIVE_SCHEMA).withColumnsRenamed(
            FIELD_TO_COLUMN
        )
    if (
        not address.startswith("jdbc:")
        and (archive := Archive(spark, address)).exists()
    ):
        return archive.read_days(archive.days())
    return read_rows(spark, address, jdbc_options)


def read_requests(
    spark: SparkSession,
    address: str,
    file_options: Options = None,
    *,
    as_stream: bool = False,
) -> DataFrame:
    """Read requests from a Parquet directory, or from JSON Lines files with one request per line.

    For JSON Lines input, ``request_id`` is null and ``received_ts`` is the file modification time.
    """
    if not address.endswith(_JSON_LINES_EXTENSIONS):
        request_log = LandingFolder(spark, address, REQUEST_SCHEMA, file_options)
        return request_log.read_stream() if as_stream else request_log.read()
    reader = spark.readStream if as_stream else spark.read
    return reader.load(address, "text", **(file_options or {})).select(
        F.lit(None).cast("bigint").alias("request_id"),
        F.col("_metadata.file_modification_time").alias("received_ts"),
        F.col("value").alias("body"),
    )
