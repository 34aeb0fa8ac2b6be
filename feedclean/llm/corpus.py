"""Shared corpus operator helpers for reading texts and materializing intermediate results."""

from collections.abc import Callable
from contextvars import copy_context
from functools import wraps
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedclean.session import defaulting_to
from feedclean.workspace import materialize, short_lived_steps

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit(""))).alias("text")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``sanitized_text`` from rows with a non-null id."""
    return docs.where(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("bigint"), sanitized_text()
    )


def deduplicate_texts_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate ``select_texts_with_id`` by id, keeping the lexicographically greatest text.

    The duplicate check reads only the ids, so texts are not shuffled if the ids are already unique.
    """
    texts = select_texts_with_id(docs)
    if texts.groupBy("doc_id").count().where("count > 1").count() == 0:
        return texts
    return texts.groupBy("doc_id").agg(F.max("text").alias("text"))


def saved(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage, clean up its shuffle files and return the result."""
    with defaulting_to(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows)


def keeping_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and then delete its intermediate tables."""

    @wraps(operator)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        outer_context = copy_context()
        with short_lived_steps(rows.sparkSession):
            return outer_context.run(saved, operator(rows, *args, **kwargs))

    return wrapper
