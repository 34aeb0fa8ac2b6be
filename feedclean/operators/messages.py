"""Serialize and deserialize topic messages. Malformed messages never fail a job."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedclean.operators.json_objects import with_json_struct
from feedclean.operators.ordered import with_running
from feedclean.schema import INTEGER_FIELDS, FIELD_TO_COLUMN

ALL_MEMBERS = tuple(FIELD_TO_COLUMN)

# Topic partitions are processed in blocks of 2 ** 16 offsets.
_OFFSET_BLOCK_BITS = 16


def encode_json() -> Column:
    """Serialize a row's record columns as a UTF-8 encoded JSON object."""
    fields = [F.col(column).alias(field) for field, column in FIELD_TO_COLUMN.items()]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).cast("binary")


def decode_payload(messages: DataFrame) -> DataFrame:
    """Add ``payload``: the message value as a string, or null if it is not valid UTF-8."""
    return messages.withColumn(
        "payload", F.try_validate_utf8(F.col("msg_value").cast("string"))
    )


def with_raw_members(
    df: DataFrame, output_col: str, text: Column, fields: Sequence[str] = ALL_MEMBERS
) -> DataFrame:
    """Add a struct of raw record fields: integer fields as variants and the rest as strings."""
    field_types = {
        field: "variant" if field in INTEGER_FIELDS else "string" for field in fields
    }
    return with_json_struct(df, output_col, text, field_types)


def parse_json(
    df: DataFrame, json_col: str, fields: Sequence[str] = ALL_MEMBERS
) -> DataFrame:
    """Parse ``json_col`` leniently into ``record``, null if it is not a single JSON object.

    Missing fields are null. String fields keep non-string values as JSON text, preserving number
    formatting. Integer fields are null unless they contain a 32-bit JSON integer.
    """

    def parse_field(field: str) -> Column:
        raw_value = F.col(f"record.{field}")
        if field in INTEGER_FIELDS:
            return F.when(
                F.schema_of_variant(raw_value) == "BIGINT", raw_value.try_cast("int")
            )
        return raw_value

    record = F.struct(
        *(parse_field(field).alias(FIELD_TO_COLUMN[field]) for field in fields)
    )
    raw_df = with_raw_members(df, "record", F.col(json_col), fields)
    return raw_df.withColumn("record", F.when(F.isnotnull("record"), record))


def flatten_struct(df: DataFrame, struct_col: str = "record") -> DataFrame:
    """Replace a struct column with its fields."""
    return df.select("*", f"{struct_col}.*").drop(struct_col)


def parse_messages(
    messages: DataFrame, fields: Sequence[str] = ALL_MEMBERS
) -> DataFrame:
    """Add ``payload``, ``status`` and the record columns to every message.

    ``status`` is ``ok``, or one of ``empty``, ``bad_utf8`` and ``not_object`` with all fields null.
    Pass only the ``fields`` that a job needs to avoid decoding the rest.
    """
    status = (
        F.when(F.isnotnull("record"), "ok")
        .when(F.isnull("msg_value") | (F.octet_length("msg_value") == 0), "empty")
        .when(F.isnull("payload"), "bad_utf8")
        .otherwise("not_object")
    )
    parsed_df = parse_json(decode_payload(messages), "payload", fields)
    return flatten_struct(parsed_df.withColumn("status", status))


def unarchivable_reason() -> Column:
    """Return the reason a parsed message cannot be archived by pin ID, or null if it can."""
    return F.when(F.col("status") != "ok", F.col("status")).when(
        F.isnull("unique_id"), "no_id"
    )


def with_preceding_max(
    messages: DataFrame, output_col: str, value_col: str
) -> DataFrame:
    """Add the maximum of ``value_col`` over earlier offsets in the same topic partition."""
    blocked_df = messages.withColumn(
        "block", F.shiftright("msg_offset", _OFFSET_BLOCK_BITS)
    )
    return with_running(
        blocked_df, output_col, F.max, value_col, "msg_partition", ["msg_offset"]
    ).drop("block")
