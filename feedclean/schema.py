"""Schemas for pin data at each stage of the pipeline."""

from collections.abc import Mapping

# The fields of a record's JSON object, with their types.
FIELD_TYPES = {
    "category": "string",
    "index": "int",
    "unique_id": "string",
    "title": "string",
    "description": "string",
    "follower_count": "string",
    "tag_list": "string",
    "is_image_or_video": "string",
    "image_src": "string",
    "downloaded": "int",
    "save_location": "string",
}
STRING_FIELDS = tuple(name for name, dtype in FIELD_TYPES.items() if dtype == "string")
INTEGER_FIELDS = tuple(name for name, dtype in FIELD_TYPES.items() if dtype == "int")

# Maps JSON fields to column names. "index" is a reserved word in many databases.
FIELD_TO_COLUMN = {name: name for name in FIELD_TYPES} | {"index": "pin_index"}
RECORD_COLUMNS = tuple(FIELD_TO_COLUMN.values())

# The columns of every clean table, with their types.
CLEAN_TYPES = {
    "unique_id": "string",
    "title": "string",
    "description": "string",
    "follower_count": "bigint",
    "tag_list": "string",
    "is_image_or_video": "string",
    "image_src": "string",
    "downloaded": "boolean",
    "save_location": "string",
    "category": "string",
}
CLEAN_COLUMNS = tuple(CLEAN_TYPES)

# Composite key that identifies a message within its topic.
MESSAGE_POSITION = ("msg_partition", "msg_offset")

REQUEST_SCHEMA = "request_id bigint, received_ts timestamp, body string"
TAKEDOWN_SCHEMA = "takedown_id bigint, unique_id string, requested_ts timestamp"

# ``seq`` is the publisher's arrival sequence number; it is null for messages from other producers.
MESSAGE_SCHEMA = (
    "msg_partition bigint, msg_offset bigint, msg_ts timestamp, "
    "msg_key binary, msg_value binary, seq bigint"
)


def to_ddl(types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in types.items())
