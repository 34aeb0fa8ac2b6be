"""Repair common client errors in JSON bodies so that they can be revalidated."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedclean.operators.json_objects import (
    escape_numbers,
    unescape_numbers,
    with_json_map,
)
from feedclean.rules import PLACEHOLDERS
from feedclean.schema import FIELD_TYPES

_JSON_ARRAY_PATTERN = r"(?s)\A[ \t\n\r]*\[(.*)\][ \t\n\r]*\z"


def _resolve_member_value(field: str) -> Column:
    """Look up a field by exact name, falling back to a unique match ignoring case and ``_``."""

    def find_values(predicate) -> Column:
        return F.filter(
            F.map_entries("members"), lambda entry: predicate(entry["key"])
        )["value"]

    normalized = field.replace("_", "")
    exact_matches = find_values(lambda name: name == field)
    loose_matches = find_values(
        lambda name: F.translate(name, f"{ascii_uppercase}_", ascii_lowercase)
        == normalized
    )
    return F.coalesce(
        F.try_element_at(exact_matches, F.lit(-1)),
        F.when(F.size(loose_matches) == 1, loose_matches[0]),
    )


def _join_tag_array(value: Column) -> Column:
    """Join an array containing only strings with commas; return any other value unchanged."""
    elements = value.try_cast("array<variant>")
    all_strings = F.forall(
        elements, lambda x: unescape_numbers(F.to_json(x)).startswith('"')
    )
    joined = F.array_join(elements.cast("array<string>"), ",").cast("variant")
    return F.when(all_strings, joined).otherwise(value)


def repair_bodies(df: DataFrame) -> DataFrame:
    """Rewrite ``body`` as a JSON object of the record's fields, applying safe repairs.

    Unwraps a single-object array, normalizes field names, joins tag arrays, and fills missing
    optional strings with the scraper's placeholders. A body that does not contain a strictly valid
    JSON object is left unchanged.
    """
    unwrapped = escape_numbers(F.regexp_replace("body", _JSON_ARRAY_PATTERN, "$1"))
    parsed_df = with_json_map(df, "members", unwrapped, "variant")
    raw_fields = F.struct(
        *(_resolve_member_value(field).alias(field) for field in FIELD_TYPES)
    )

    values = {field: F.col(f"sent.{field}") for field in FIELD_TYPES}
    for field, placeholder in PLACEHOLDERS.items():
        value = values[field]
        normalized = _join_tag_array(value) if field == "tag_list" else value
        is_missing = F.isnull(value) | F.is_variant_null(value)
        values[field] = F.when(
            is_missing, F.lit(placeholder).cast("variant")
        ).otherwise(normalized)
    repaired = unescape_numbers(
        F.to_json(F.struct(*(x.alias(name) for name, x in values.items())))
    )
    body = F.when(F.isnull("members"), F.col("body")).otherwise(repaired)
    return (
        parsed_df.withColumn("sent", raw_fields)
        .withColumn("body", body)
        .select(*df.columns)
    )
