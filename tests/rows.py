"""Helpers for building small test inputs. All pins are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedclean.schema import CLEAN_TYPES, FIELD_TO_COLUMN, FIELD_TYPES

START = datetime(2024, 1, 5, tzinfo=UTC)
HOUR = 3600
DAY = 24 * HOUR

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
}

RECORD_SCHEMA = pa.schema(
    {"seq": pa.int64(), "ingest_ts": _TIMESTAMP_TYPE}
    | {
        FIELD_TO_COLUMN[name]: _ARROW_TYPES[dtype]
        for name, dtype in FIELD_TYPES.items()
    }
)
REQUESTS = pa.schema(
    {"request_id": pa.int64(), "received_ts": _TIMESTAMP_TYPE, "body": pa.string()}
)
MESSAGE_SCHEMA = pa.schema(
    {
        "msg_partition": pa.int64(),
        "msg_offset": pa.int64(),
        "msg_ts": _TIMESTAMP_TYPE,
        "msg_key": pa.binary(),
        "msg_value": pa.binary(),
    }
)
OBJECT_SCHEMA = pa.schema(
    {"object_key": pa.string(), "modified_ts": _TIMESTAMP_TYPE, "body": pa.string()}
)
SERVING_SCHEMA = pa.schema(
    {name: _ARROW_TYPES[dtype] for name, dtype in CLEAN_TYPES.items()}
)
ATTEMPT_SCHEMA = pa.schema(
    {
        "run_id": pa.int64(),
        "run_date": pa.date32(),
        "started_ts": _TIMESTAMP_TYPE,
        "outcome": pa.string(),
    }
)
RULE_SCHEMA = pa.schema({"field_name": pa.string(), "placeholder": pa.string()})
ARRIVAL_SCHEMA = pa.schema({"seq": pa.int64(), "arrived_ts": _TIMESTAMP_TYPE})
TAKEDOWNS = pa.schema(
    {
        "takedown_id": pa.int64(),
        "unique_id": pa.string(),
        "requested_ts": _TIMESTAMP_TYPE,
    }
)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def naive_utc(seconds: float) -> datetime:
    """Return ``at(seconds)`` as a naive datetime, matching ``comparing.collect_rows`` output."""
    return at(seconds).replace(tzinfo=None)


def members(**overrides) -> dict:
    return {
        "category": "kites",
        "index": 1,
        "unique_id": "a-1",
        "title": "A title",
        "description": "A description",
        "follower_count": "1.5k",
        "tag_list": "red,blue",
        "is_image_or_video": "image",
        "image_src": "https://images.example/1.jpg",
        "downloaded": 1,
        "save_location": "Local save in /data/kites",
    } | overrides


def body(**overrides) -> str:
    return json.dumps(members(**overrides), ensure_ascii=False)


def record(seq: int, seconds: float = 0, **overrides) -> dict:
    columns = {
        FIELD_TO_COLUMN[name]: value for name, value in members(**overrides).items()
    }
    return {"seq": seq, "ingest_ts": at(seconds)} | columns


def make_request(request_id: int, text: str | None, seconds: float = 0) -> dict:
    return {"request_id": request_id, "received_ts": at(seconds), "body": text}


def make_message(
    offset: int, value: str | bytes | None, seconds: float = 0, partition: int = 0
) -> dict:
    return {
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_ts": at(seconds),
        "msg_value": value.encode() if isinstance(value, str) else value,
    }


def make_archive_object(key: str, text: str, seconds: float = 0) -> dict:
    return {"object_key": key, "modified_ts": at(seconds), "body": text}


def make_takedown(takedown_id: int, unique_id: str | None) -> dict:
    return {"takedown_id": takedown_id, "unique_id": unique_id, "requested_ts": at(0)}


def make_df(
    spark: SparkSession, schema: pa.Schema, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), schema))


def with_failing_partition(df: DataFrame) -> DataFrame:
    """Repartition ``df`` into two partitions, the second of which raises when evaluated."""
    failing_predicate = F.when(F.spark_partition_id() == 0, True).otherwise(
        F.raise_error("made to fail")
    )
    return df.coalesce(1).repartition(2).where(failing_predicate)
