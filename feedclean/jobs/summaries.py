"""Persist the sketches used for approximate queries."""

from pyspark.sql import DataFrame

from feedclean.operators.sketches import build_bloom_filter
from feedclean.reports.estimates import estimate_distinct_pins_by_day, summarize_days
from feedclean.sources.tables import Table


def store_day_summaries(records: DataFrame, summaries: Table) -> DataFrame:
    """Upsert daily summaries of raw records and estimate distinct pin counts for all stored days.

    ``records`` must cover complete days, since their existing summaries are replaced. Other days
    are left unchanged and their records are not read.
    """
    summaries.upsert(summarize_days(records), ["archive_day"])
    return estimate_distinct_pins_by_day(summaries.read())


def store_served_filter(served: DataFrame, served_filter: Table) -> None:
    """Store a Bloom filter of served ids so that later loads can detect new ids."""
    served_filter.replace(build_bloom_filter(served, "unique_id"))
