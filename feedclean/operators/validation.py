"""Validate JSON bodies against the strict record schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedclean.functions.fields import concat_matching_names
from feedclean.operators.json_objects import with_json_struct
from feedclean.operators.messages import with_raw_members
from feedclean.schema import (
    INTEGER_FIELDS,
    FIELD_TO_COLUMN,
    RECORD_COLUMNS,
    STRING_FIELDS,
)


def _as_integer(raw_value: Column) -> Column:
    """Coerce to int: truncate numbers, map booleans to 1 and 0, and parse only integer strings."""
    is_digits = raw_value.try_cast("string").rlike(r"\A *[+-]?[0-9]+ *\z")
    return F.when(
        (F.schema_of_variant(raw_value) != "STRING") | is_digits,
        raw_value.try_cast("int"),
    )


def _as_text(field: str) -> Column:
    """Coerce a scalar to a string; return null for objects and arrays.

    A value starting with ``{`` or ``[`` is accepted only if its variant type is string.
    """
    raw_value = F.col(f"sent.{field}")
    is_string = F.schema_of_variant(F.col(f"typed.{field}")) == "STRING"
    is_plain_scalar = ~F.substring(raw_value, 1, 1).isin("{", "[")
    return F.when(is_plain_scalar | is_string, raw_value)


def _coerce_members(df: DataFrame) -> DataFrame:
    """Add the record columns, coerced to their types. Invalid fields become null.

    When parsed as strings, missing fields look like nulls, and objects look like strings starting
    with a brace. Only these few ambiguous bodies are reparsed as variants into ``typed``.
    """
    first_chars = F.array(
        *(F.substring(f"sent.{field}", 1, 1) for field in STRING_FIELDS)
    )
    is_ambiguous = F.coalesce(
        F.arrays_overlap(first_chars, F.lit(["{", "["])), F.isnotnull("sent")
    )
    typed_df = with_json_struct(
        with_raw_members(df, "sent", F.col("body")),
        "typed",
        F.when(is_ambiguous, F.col("body")),
        dict.fromkeys(STRING_FIELDS, "variant"),
    )
    return typed_df.withColumns(
        {
            column: (
                _as_integer(F.col(f"sent.{field}"))
                if field in INTEGER_FIELDS
                else _as_text(field)
            )
            for field, column in FIELD_TO_COLUMN.items()
        }
    )


def validate_records(df: DataFrame) -> DataFrame:
    """Validate each ``body``, adding ``accepted``, ``failed_fields`` and the record columns.

    A body is accepted if it is a single JSON object with every field present, non-null and
    coercible to its type. Otherwise all record columns are null, and ``failed_fields`` lists the
    invalid fields, or is ``body`` if the body is not a JSON object.
    """
    failed_fields = concat_matching_names(
        {field: F.isnull(column) for field, column in FIELD_TO_COLUMN.items()}
    )
    validated_df = _coerce_members(df).withColumn(
        "failed", F.when(F.isnull("sent"), "body").otherwise(failed_fields)
    )
    accepted = F.col("failed") == ""
    return validated_df.select(
        *df.columns,
        accepted.alias("accepted"),
        F.when(~accepted, F.col("failed")).alias("failed_fields"),
        *(F.when(accepted, F.col(name)).alias(name) for name in RECORD_COLUMNS),
    )


def with_failure_reasons(df: DataFrame) -> DataFrame:
    """Add ``reasons``, which maps each field to its failure reason, or to null if it is valid.

    The reasons are ``missing``, ``null`` and ``bad_value``. A body that is not a JSON object gets
    the single entry ``body``, with the reason ``not_object``.
    """
    entries = []
    for field, column in FIELD_TO_COLUMN.items():
        raw_value = F.col("sent" if field in INTEGER_FIELDS else "typed")[field]
        reason = (
            F.when(F.isnotnull(column), None)
            .when(F.is_variant_null(raw_value), "null")
            .when(F.isnull(f"sent.{field}"), "missing")
            .otherwise("bad_value")
        )
        entries += [F.lit(field), reason]
    body_error = F.create_map(F.lit("body"), F.lit("not_object"))
    reasons = F.when(F.isnull("sent"), body_error).otherwise(F.create_map(*entries))
    return _coerce_members(df).select(*df.columns, reasons.alias("reasons"))
