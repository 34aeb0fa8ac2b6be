"""Column expressions for cleaning, validating and comparing record fields."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedclean import rules

_AMOUNT = r"[0-9]{1,15}(?:\.[0-9]{1,9})?"


def null_if_equal(value: Column, *placeholders: str) -> Column:
    """Replace values that exactly match one of ``placeholders`` with null."""
    return F.when(~value.isin(*placeholders), value)


def expand_count_suffix(text: Column) -> Column:
    """Replace each count suffix with zeros, so ``25k`` becomes ``25000``.

    This is string replacement: ``1.5k`` becomes ``1.5000``. Use ``parse_count`` for the number.
    """
    for suffix, zeros in rules.COUNT_SUFFIX_ZEROS.items():
        text = F.replace(text, F.lit(suffix), F.lit("0" * zeros))
    return text


def parse_count(text: Column) -> Column:
    """Parse a count such as ``742`` or ``1.5k`` as a bigint, rounded down.

    Decimal arithmetic makes ``1.005k`` exactly 1005. Returns null on invalid input or overflow.
    """
    suffixes = "".join(rules.COUNT_SUFFIX_ZEROS)
    trimmed = F.trim(text)
    factor = F.lit(1)
    for suffix, zeros in rules.COUNT_SUFFIX_ZEROS.items():
        factor = F.when(trimmed.endswith(suffix), 10**zeros).otherwise(factor)
    amount = F.rtrim(trimmed, F.lit(suffixes)).try_cast("decimal(24, 9)")
    return F.when(
        trimmed.rlike(rf"\A{_AMOUNT}[{suffixes}]?\z"),
        (amount * factor).try_cast("bigint"),
    )


def strip_save_prefix(text: Column, prefix: str = rules.SAVE_PREFIX) -> Column:
    """Remove every occurrence of ``prefix`` from the save location."""
    return F.replace(text, F.lit(prefix))


def normalize_media_type(
    text: Column, notes: Sequence[str] = (rules.FORMAT_NOTE,)
) -> Column:
    """Remove each substring in ``notes`` from the media type, in order, then trim spaces."""
    for note in notes:
        text = F.replace(text, F.lit(note))
    return F.trim(text)


def flag_to_boolean(flag: Column) -> Column:
    """Convert a numeric flag to a boolean: false for zero, true for any other number."""
    return flag != 0


def is_image_url(text: Column) -> Column:
    """Check whether the text starts with ``http://`` or ``https://``."""
    return text.startswith("http://") | text.startswith("https://")


def is_sparse(
    fields: Sequence[str] = rules.CONTENT_FIELDS,
    minimum: int = rules.MIN_CONTENT_FIELDS,
) -> Column:
    """Check whether fewer than ``minimum`` fields are non-null. Empty strings count as non-null."""
    return sum(F.isnotnull(name).cast("int") for name in fields) < minimum


def digest(fields: Sequence[str] = rules.CONTENT_KEY) -> Column:
    """Hash string columns into a 32-byte SHA-256 digest to reduce shuffle and state size.

    Field lengths are included to distinguish null from an empty string and to prevent collisions
    when a value contains the delimiter.
    """
    lengths = [F.coalesce(F.octet_length(name), F.lit(-1)) for name in fields]
    return F.unhex(F.sha2(F.concat_ws(":", *lengths, *fields), 256))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true as a sorted, comma-separated string."""
    return F.concat_ws(
        ",", *(F.when(conditions[name], name) for name in sorted(conditions))
    )
