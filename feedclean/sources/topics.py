"""Message topics backed by Kafka, or by a directory when no broker is available."""

from collections.abc import Mapping
from typing import Protocol
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedclean.schema import MESSAGE_SCHEMA
from feedclean.sources.files import Folder, load_label

# Spark's Kafka sink cannot set the message timestamp, so it is sent in a header, like ``seq``.
TIME_HEADER = "sent-micros"
SEQ_HEADER = "seq"

# The last microsecond of year 9999. Archive partition paths cannot represent later dates.
_MAX_TIMESTAMP_MICROS = 253_402_300_799_999_999

# Number of low bits that ``monotonically_increasing_id`` uses for the row index in a partition.
_ROW_BITS = 33

# Path template for the markers that record which offset ranges a ``FolderTopic`` has allocated.
_OFFSET_RANGE_PATH = "_offsets/{}"


class Topic(Protocol):
    """Topic interface used by the jobs. Messages are read with ``schema.MESSAGE_SCHEMA``."""

    def create(self) -> None:
        """Initialize the topic so consumers can subscribe before the first message is published."""

    def read(self) -> DataFrame:
        """Read all messages published so far as a batch."""

    def read_stream(self) -> DataFrame:
        """Read all messages as a stream, starting from the earliest offset."""

    def publish(self, messages: DataFrame, load_id: str | None = None) -> None:
        """Publish rows of ``msg_value``, ``msg_ts`` and ``seq`` as messages without a key."""


def from_kafka_columns(df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the message schema.

    Falls back to the broker's timestamp if the time header is missing, invalid or out of range.
    """

    def parse_header(name: str) -> Column:
        first_match = F.get(
            F.filter("headers", lambda header: header["key"] == name), 0
        )
        return first_match["value"].cast("string").try_cast("bigint")

    sent_micros = parse_header(TIME_HEADER)
    sent_ts = F.when(
        sent_micros.between(0, _MAX_TIMESTAMP_MICROS), F.timestamp_micros(sent_micros)
    )
    return df.select(
        F.col("partition").cast("bigint").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.coalesce(sent_ts, "timestamp").alias("msg_ts"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        parse_header(SEQ_HEADER).alias("seq"),
    )


def to_kafka_columns(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by Spark's Kafka sink."""
    header_values = {TIME_HEADER: F.unix_micros("msg_ts"), SEQ_HEADER: F.col("seq")}
    headers = [
        F.struct(
            F.lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
        )
        for name, value in header_values.items()
    ]
    return messages.select(
        F.col("msg_value").alias("value"), F.array(*headers).alias("headers")
    )


class KafkaTopic:
    """A Kafka-backed ``Topic``. ``options`` are passed to Spark's Kafka connector.

    The connector provides at-least-once delivery. A redelivered message keeps its ``seq``, so
    the archiver and the cleaners can deduplicate it.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        common_options = {"kafka.bootstrap.servers": servers, **(options or {})}
        self.write_options = {"topic": name, **common_options}
        self.read_options = {
            "subscribe": name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            **common_options,
        }

    def create(self) -> None:
        """Do nothing; Kafka topics are provisioned on the broker."""

    def read(self) -> DataFrame:
        return from_kafka_columns(
            self._spark.read.load(format="kafka", **self.read_options)
        )

    def read_stream(self) -> DataFrame:
        return from_kafka_columns(
            self._spark.readStream.load(format="kafka", **self.read_options)
        )

    def publish(self, messages: DataFrame, load_id: str | None = None) -> None:
        to_kafka_columns(messages).write.save(format="kafka", **self.write_options)


class LandingFolder:
    """A landing directory that receives Parquet deliveries atomically and can be read as a stream.

    Each delivery is staged and then renamed, so the file system must rename directories atomically.
    ``options`` are passed to Spark's file source, for example ``maxBytesPerTrigger``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        options: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._root = Folder(spark, root)
        self._schema = schema
        self._options = {"recursiveFileLookup": "true", **(options or {})}

    def create(self) -> None:
        self._root.make()

    def read(self) -> DataFrame:
        return self._spark.read.load(
            self._root.uri, "parquet", self._schema, **self._options
        )

    def read_stream(self) -> DataFrame:
        return self._spark.readStream.load(
            self._root.uri, "parquet", self._schema, **self._options
        )

    def deliver(self, df: DataFrame, load_id: str | None = None) -> None:
        """Write ``df`` unchanged, unless a delivery with this ``load_id`` already exists."""
        delivery_dir = f"delivery-{load_label(load_id)}"
        if not self._root.exists(delivery_dir):
            staging_dir = f"_draft-{uuid4().hex}"
            df.write.parquet(self._root.uri_of(staging_dir))
            self._root.rename(staging_dir, delivery_dir)


class FolderTopic(LandingFolder):
    """A ``Topic`` backed by a directory of message files. Supports one publisher at a time."""

    def __init__(
        self, spark: SparkSession, root: str, options: Mapping[str, str] | None = None
    ):
        super().__init__(spark, root, MESSAGE_SCHEMA, options)

    def publish(self, messages: DataFrame, load_id: str | None = None) -> None:
        """Publish one topic partition per task, with offsets above all earlier deliveries."""
        last_range_no = self._root.last_number(_OFFSET_RANGE_PATH)
        self._root.make(_OFFSET_RANGE_PATH.format(last_range_no + 1))
        first_offset = last_range_no << _ROW_BITS
        row_index = F.monotonically_increasing_id() % (1 << _ROW_BITS)
        output_df = messages.select(
            F.spark_partition_id().cast("bigint").alias("msg_partition"),
            (row_index + first_offset).alias("msg_offset"),
            "msg_ts",
            F.lit(None).cast("binary").alias("msg_key"),
            "msg_value",
            "seq",
        )
        self.deliver(output_df, load_id)
