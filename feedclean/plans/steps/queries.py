"""Plans that apply a single transformation to a whole table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedclean.functions import fields, object_keys, times
from feedclean.operators import cleaning, dedup, messages
from feedclean.plans.capture import InputDataset
from feedclean.plans.sandbox import Sandbox
from feedclean.rules import CONTENT_KEY, PLACEHOLDERS
from feedclean.schema import MESSAGE_POSITION
from feedclean.sources.archive import with_archive_day
from feedclean.streaming.running import append_stream, await_all


def null_if_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's title, replacing the placeholder with null."""
    title = fields.null_if_equal(F.col("title"), PLACEHOLDERS["title"])
    return InputDataset(spark, data_dir).records.select("seq", title.alias("title"))


def null_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace all placeholders in the raw records with null."""
    return cleaning.null_placeholders(InputDataset(spark, data_dir).records)


def drop_sparse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop records with too few populated fields after replacing placeholders with null."""
    return cleaning.drop_sparse_rows(null_placeholders(spark, data_dir))


def project_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 10 output columns from the cleaned records, before deduplication."""
    return cleaning.project_output(
        cleaning.clean_values(InputDataset(spark, data_dir).records)
    )


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by content key, keeping the first record. Sparse records are included."""
    return dedup.dedup_by_key(null_placeholders(spark, data_dir), CONTENT_KEY, ["seq"])


def latest_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw record for each pin and day."""
    return dedup.latest_per_day(with_archive_day(InputDataset(spark, data_dir).records))


def decode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message value to a string, or null if it is not valid UTF-8."""
    decoded = messages.decode_payload(InputDataset(spark, data_dir).messages)
    return decoded.select(*MESSAGE_POSITION, "payload")


def parse_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each archived object's body into a record and flag whether it is a JSON object."""
    parsed = messages.parse_json(InputDataset(spark, data_dir).objects, "body")
    return parsed.select(
        "object_key", F.isnotnull("record").alias("is_object"), "record.*"
    )


def flatten_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each message's parsed record into top-level columns."""
    parsed = messages.parse_json(decode_payload(spark, data_dir), "payload")
    return messages.flatten_struct(parsed).drop("payload")


def encode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each record as a JSON message payload."""
    payload = messages.encode_json().cast("string")
    return InputDataset(spark, data_dir).records.select(
        "seq", payload.alias("message_json")
    )


def expand_count_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct follower count string with its suffix expanded and its parsed value."""
    count_text = F.col("count_text")
    return (
        InputDataset(spark, data_dir)
        .records.where(F.isnotnull("follower_count"))
        .groupBy(F.col("follower_count").alias("count_text"))
        .agg(F.count_distinct("seq").alias("record_total"))
        .withColumn("expanded_text", fields.expand_count_suffix(count_text))
        .withColumn("count_value", fields.parse_count(count_text))
    )


def parse_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw follower count string and its parsed numeric value."""
    count_value = fields.parse_count(F.col("follower_count")).alias("count_value")
    return InputDataset(spark, data_dir).records.select(
        "seq", "follower_count", count_value
    )


def strip_save_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the text prefix from each record's save location."""
    save_path = fields.strip_save_prefix(F.col("save_location"))
    return InputDataset(spark, data_dir).records.select(
        "seq", save_path.alias("save_location")
    )


def normalize_media_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the format annotation from each record's media type."""
    media_type = fields.normalize_media_type(F.col("is_image_or_video"))
    return InputDataset(spark, data_dir).records.select(
        "seq", media_type.alias("is_image_or_video")
    )


def flag_to_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each record's download flag to a boolean."""
    flag = fields.flag_to_boolean(F.col("downloaded"))
    return InputDataset(spark, data_dir).records.select("seq", flag.alias("downloaded"))


def sanitize_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's ID and its sanitized archive object name."""
    object_name = object_keys.sanitize_id(F.col("unique_id"))
    return InputDataset(spark, data_dir).records.select(
        "seq", "unique_id", object_name.alias("object_name")
    )


def date_partition_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each record's year, month and day archive partition columns."""
    partition_cols = times.date_partition_columns(times.utc_day("ingest_ts"))
    return (
        InputDataset(spark, data_dir)
        .records.withColumns(partition_cols)
        .select("seq", *partition_cols)
    )


def object_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each record's object key for an archive with one object per day and pin."""
    object_name = object_keys.sanitize_id(F.col("unique_id"))
    key = object_keys.object_key(times.utc_day("ingest_ts"), object_name)
    return InputDataset(spark, data_dir).records.select("seq", key.alias("object_key"))


def previous_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive day each daily task attempt processes and that day's raw row count."""
    dataset = InputDataset(spark, data_dir)
    attempts = dataset.attempts.withColumn(
        "archive_day", times.previous_day("run_date")
    )
    daily_counts = with_archive_day(dataset.records).groupBy("archive_day").count()
    return attempts.join(daily_counts, "archive_day", "left").select(
        "run_id",
        "run_date",
        "archive_day",
        F.coalesce("count", F.lit(0)).alias("raw_rows"),
    )


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate parseable messages in a stream, including sparse ones; return content keys."""
    topic = InputDataset(spark, data_dir).topic()
    sandbox = Sandbox(spark)
    parsed = messages.parse_messages(topic.read_stream()).where(F.col("status") == "ok")
    keys = cleaning.null_placeholders(parsed).select(*MESSAGE_POSITION, *CONTENT_KEY)
    deduplicated = dedup.dedup_by_key(keys, CONTENT_KEY, MESSAGE_POSITION)
    table = sandbox.table("firsts")
    await_all(append_stream(deduplicated, table, sandbox.progress))
    return table.read().select(*CONTENT_KEY)
