"""Quarantine records dropped during cleaning for later inspection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedclean.operators.dedup import drop_retry_duplicates
from feedclean.reports.cleaner import row_outcomes
from feedclean.sources.tables import Table
from feedclean.workspace import materialize


def quarantine_dropped(records: DataFrame, quarantine: Table) -> DataFrame:
    """Quarantine sparse and duplicate records with their raw values and return all row outcomes."""
    outcomes = materialize(row_outcomes(records))
    dropped = outcomes.where(F.col("outcome") != "kept").select(
        "seq", "outcome", "survivor_seq"
    )
    quarantine.replace(drop_retry_duplicates(records).join(dropped, "seq"))
    return outcomes
