"""Tokenize a pin's text into tags and words."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _distinct_matches(text: Column, pattern: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(pattern), 0))


def tags_of(tag_list: Column | str) -> Column:
    """Split a comma-separated list into distinct, trimmed, lowercase tags."""
    return _distinct_matches(F.coalesce(tag_list, F.lit("")), "[^, ](?:[^,]*[^, ])?")


def words_of(*texts: Column | str) -> Column:
    """Extract distinct lowercase words from the given text columns, ignoring nulls."""
    return _distinct_matches(F.concat_ws(" ", *texts), r"[\p{L}\p{M}\p{N}]+")
