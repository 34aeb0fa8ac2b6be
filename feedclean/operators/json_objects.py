"""Strict JSON parsing: input is valid only if it is exactly one well-formed object."""

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedclean.schema import to_ddl

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "damaged",
}

# Random, so that a producer cannot forge it.
_SENTINEL = f"mark{uuid4().hex}"

# From the previous match, skip strings, plain integers and punctuation to the next other number.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|(?!-0)-?[0-9]{1,18}+(?![0-9.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,\]}])"
)

# Matches a number the parser round-tripped through a double, or a value that may contain one.
_MAYBE_REFORMATTED_PATTERN = (
    r'\A(?:[\[{]|(?:0|-?[0-9]+\.[0-9]+(?:E-?[0-9]+)?|"-?Infinity")\z)'
)
_DOUBLE_LENGTH_BOUND = 32


def escape_numbers(text: Column) -> Column:
    """Wrap numbers the parser would reformat, such as ``1.50``, in sentinel-prefixed strings."""
    return F.regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_SENTINEL}$2"')


def unescape_numbers(text: Column) -> Column:
    """Reverse ``escape_numbers`` in a JSON document or in a value extracted from one."""
    return F.regexp_replace(text, f'"?{_SENTINEL}([^"]*)"?', "$1")


def _preserve_number_format(value: Column, text: Column, field: str) -> Column:
    """Restore the original number formatting in a field parsed from ``text`` as a string.

    Only the rare values that may have been reformatted are extracted again.
    """
    original = unescape_numbers(F.get_json_object(escape_numbers(text), f"$.{field}"))
    maybe_reformatted = value.substr(1, _DOUBLE_LENGTH_BOUND).rlike(
        _MAYBE_REFORMATTED_PATTERN
    )
    return F.coalesce(F.when(maybe_reformatted, original), value)


def _parse_with_sentinel(text: Column, schema: str, field: str) -> Column:
    """Parse ``text`` inside the envelope ``{"SENTINEL": [text, {"field": "SENTINEL"}]}``.

    Spark's parser ignores content after the first value and continues past errors within a field.
    In the envelope, the sentinel is the second element only if the text is one complete value, and
    any error is reported in ``damaged``. Returns a single-element array: exploding it stops the
    optimizer from inlining the parse and its checks into every downstream filter.
    """

    def extract_value(envelope: Column) -> Column:
        values = envelope[_SENTINEL]
        has_sentinel = (F.size(values) == 2) & (
            F.get(values, 1)[field].cast("string") == _SENTINEL
        )
        return F.when(F.isnull(envelope["damaged"]) & has_sentinel, F.get(values, 0))

    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{{"{field}":"{_SENTINEL}"}}]}}')
    )
    parsed = F.from_json(
        wrapped, f"{_SENTINEL} array<{schema}>, damaged string", _STRICT_JSON_OPTIONS
    )
    return F.transform(F.array(parsed), extract_value)


def with_json_struct(
    df: DataFrame, output_col: str, text: Column, field_types: Mapping[str, str]
) -> DataFrame:
    """Add selected JSON fields as a struct column, null if ``text`` is not a valid JSON object.

    ``field_types`` maps each field to ``string`` or ``variant``. Both accept any value, so an
    unexpected value never affects other fields. String fields keep the original number formatting.
    """

    def restore_numbers(obj: Column) -> Column:
        fields = (
            (
                (
                    _preserve_number_format(obj[field], text, field)
                    if dtype == "string"
                    else obj[field]
                ),
                field,
            )
            for field, dtype in field_types.items()
        )
        return F.when(
            F.isnotnull(obj), F.struct(*(x.alias(field) for x, field in fields))
        )

    parsed = _parse_with_sentinel(
        text, f"struct<{to_ddl(field_types)}>", next(iter(field_types))
    )
    if "string" in field_types.values():
        parsed = F.transform(parsed, restore_numbers)
    return df.withColumn(output_col, F.explode(parsed))


def with_json_map(
    df: DataFrame, output_col: str, text: Column, value_type: str
) -> DataFrame:
    """Add all JSON fields as a map column, null if ``text`` is not a valid JSON object."""
    return df.withColumn(
        output_col,
        F.explode(_parse_with_sentinel(text, f"map<string, {value_type}>", "end")),
    )


def json_kind(variant_type: Column) -> Column:
    """Map a type name returned by ``schema_of_variant`` to its JSON type."""
    return (
        F.when(variant_type == "STRING", "string")
        .when(variant_type == "VOID", "null")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.startswith("OBJECT"), "object")
        .otherwise("number")
    )
