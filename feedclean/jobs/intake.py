"""Feed ingestion: validate payloads, publish valid records and store rejected ones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedclean.functions.object_keys import key_day
from feedclean.operators.messages import encode_json
from feedclean.operators.validation import validate_records
from feedclean.sources.tables import Table
from feedclean.sources.topics import Topic
from feedclean.workspace import cached


def _write_accepted_and_rejected(
    validated: DataFrame,
    metadata_columns: Sequence[Column],
    reject_columns: Sequence[str],
    topic: Topic,
    rejects: Table,
    load_id: str | None,
) -> None:
    """Publish accepted records and append rejected ones, using a single validation pass."""
    is_accepted = F.col("accepted")
    routed = validated.select(
        "accepted",
        *metadata_columns,
        F.when(is_accepted, encode_json()).alias("msg_value"),
        *(F.when(~is_accepted, F.col(name)).alias(name) for name in reject_columns),
    )
    with cached(routed):
        rejects.append(routed.where(~is_accepted).select(*reject_columns), load_id)
        topic.publish(routed.where(is_accepted), load_id)


def publish_requests(
    requests: DataFrame, topic: Topic, rejects: Table, load_id: str | None = None
) -> None:
    """Publish each valid request as a JSON message and store the rest with their failed fields.

    Each message uses the request's ``received_ts`` as ``msg_ts`` and its ``request_id`` as ``seq``.
    """
    metadata_columns = [
        F.col("received_ts").alias("msg_ts"),
        F.col("request_id").alias("seq"),
    ]
    reject_columns = ["request_id", "received_ts", "body", "failed_fields"]
    _write_accepted_and_rejected(
        validate_records(requests),
        metadata_columns,
        reject_columns,
        topic,
        rejects,
        load_id,
    )


def replay_objects(
    objects: DataFrame, topic: Topic, skipped: Table, load_id: str | None = None
) -> None:
    """Republish archived objects with their original timestamps to rebuild a consumer's state.

    Invalid objects are written to ``skipped`` with the reason ``stray_key`` or ``invalid_body``.
    """
    has_invalid_key = F.isnull(key_day(F.col("object_key")))
    validated = validate_records(objects).withColumns(
        {
            "accepted": F.col("accepted") & ~has_invalid_key,
            "reason": F.when(has_invalid_key, "stray_key").otherwise("invalid_body"),
        }
    )
    metadata_columns = [
        F.col("modified_ts").alias("msg_ts"),
        F.lit(None).cast("bigint").alias("seq"),
    ]
    reject_columns = ["object_key", "reason", "failed_fields"]
    _write_accepted_and_rejected(
        validated, metadata_columns, reject_columns, topic, skipped, load_id
    )
