"""Transform raw records into clean pins. Batch and streaming jobs share the same steps."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedclean import rules
from feedclean.functions import fields
from feedclean.operators.dedup import dedup_by_key, first_per_key, latest_per_day
from feedclean.operators.joins import SkewedKey
from feedclean.schema import CLEAN_COLUMNS, STRING_FIELDS
from feedclean.workspace import materialize

# Rule tables up to this size are inlined as literals; larger ones are joined.
MAX_INLINE_RULES = 1000


def null_placeholders(
    records: DataFrame, placeholders: Mapping[str, str] = rules.PLACEHOLDERS
) -> DataFrame:
    """Replace each column's placeholder value with null."""
    return records.withColumns(
        {
            name: fields.null_if_equal(F.col(name), value)
            for name, value in placeholders.items()
        }
    )


def is_valid_rule() -> Column:
    """Return whether a rule has a non-null ``placeholder`` and targets a string field."""
    return (
        F.col("field_name").isin(*STRING_FIELDS) & F.isnotnull("placeholder")
    ).eqNullSafe(True)


def null_listed_placeholders(
    records: DataFrame, rule_table: DataFrame, max_inline_rules: int = MAX_INLINE_RULES
) -> DataFrame:
    """Null out values that match a ``field_name`` and ``placeholder`` row in ``rule_table``.

    Rules that are incomplete or do not target a string field are ignored.
    """
    valid_rules = (
        rule_table.where(is_valid_rule()).select("field_name", "placeholder").distinct()
    )
    inline_rules = valid_rules.take(max_inline_rules + 1)
    if len(inline_rules) > max_inline_rules:
        return _null_placeholders_by_join(records, valid_rules)
    placeholders: dict[str, list[str]] = {}
    for name, value in inline_rules:
        placeholders.setdefault(name, []).append(value)
    return records.withColumns(
        {
            name: fields.null_if_equal(F.col(name), *values)
            for name, values in placeholders.items()
        }
    )


def _null_placeholders_by_join(records: DataFrame, valid_rules: DataFrame) -> DataFrame:
    all_rules = materialize(valid_rules)
    cleaned = records
    for (name,) in all_rules.select("field_name").distinct().take(len(STRING_FIELDS)):
        lookup = all_rules.where(F.col("field_name") == name).withColumnRenamed(
            "placeholder", name
        )
        cleaned = (
            SkewedKey(records, name)
            .join(cleaned, lookup, "left")
            .withColumn(name, F.when(F.isnull("field_name"), F.col(name)))
            .select(*records.columns)
        )
    return cleaned


def drop_sparse_rows(
    records: DataFrame,
    content_cols: Sequence[str] = rules.CONTENT_FIELDS,
    min_populated: int = rules.MIN_CONTENT_FIELDS,
) -> DataFrame:
    """Keep rows with values in at least ``min_populated`` of the ``content_cols``."""
    return records.where(~fields.is_sparse(content_cols, min_populated))


def normalize_values(records: DataFrame) -> DataFrame:
    """Parse the follower count and download flag, and strip scraper artifacts from text fields."""
    return records.withColumns(
        {
            "follower_count": fields.parse_count(F.col("follower_count")),
            "is_image_or_video": fields.normalize_media_type(
                F.col("is_image_or_video")
            ),
            "downloaded": fields.flag_to_boolean(F.col("downloaded")),
            "save_location": fields.strip_save_prefix(F.col("save_location")),
        }
    )


def project_output(pins: DataFrame, *leading_cols: str) -> DataFrame:
    """Select any ``leading_cols`` followed by the ten clean columns."""
    return pins.select(*leading_cols, *CLEAN_COLUMNS)


def clean_values(records: DataFrame, rule_table: DataFrame | None = None) -> DataFrame:
    """Apply row-level cleaning and drop sparse records, keeping duplicates and extra columns.

    If given, ``rule_table`` replaces the built-in placeholders.
    """
    if rule_table is None:
        cleaned = null_placeholders(records)
    else:
        cleaned = null_listed_placeholders(records, rule_table)
    return normalize_values(drop_sparse_rows(cleaned))


def clean_records(
    records: DataFrame,
    order_by: Sequence[str] = ("seq",),
    *,
    keep: Sequence[str] = (),
    rule_table: DataFrame | None = None,
) -> DataFrame:
    """Clean records and deduplicate on the content key, keeping the first by ``order_by``.

    ``keep`` lists extra columns to pass through. Sparse rows are dropped before the only shuffle.
    """
    pins = project_output(
        clean_values(records, rule_table), *dict.fromkeys([*keep, *order_by])
    )
    return project_output(dedup_by_key(pins, rules.CONTENT_KEY, order_by), *keep)


def clean_projection(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``seq`` and ``columns`` of the clean table, shuffling a digest instead of content."""
    projected = clean_values(records).select(
        fields.digest().alias("content_digest"), "seq", *columns
    )
    return first_per_key(projected, ["content_digest"], ["seq"]).drop("content_digest")


def clean_and_flag_sparse(
    records: DataFrame, order_by: Sequence[str], columns: Sequence[str] = CLEAN_COLUMNS
) -> DataFrame:
    """Return each record's day, ``order_by``, id, cleaned ``columns`` and ``is_sparse`` flag."""
    output_cols = dict.fromkeys(["archive_day", *order_by, "unique_id", *columns])
    cleaned = normalize_values(null_placeholders(records))
    return cleaned.select(*output_cols, fields.is_sparse().alias("is_sparse"))


def clean_days(
    records: DataFrame,
    order_by: Sequence[str] = ("seq",),
    columns: Sequence[str] = CLEAN_COLUMNS,
) -> DataFrame:
    """Build the daily clean tables from the latest record per day and id, dropping sparse ones.

    The latest record is selected first, so a later sparse record supersedes an earlier complete
    one. That leaves at most one row per day and id, so no content deduplication is needed.
    """
    latest = latest_per_day(clean_and_flag_sparse(records, order_by, columns), order_by)
    return latest.where(~F.col("is_sparse")).select("archive_day", *columns)
