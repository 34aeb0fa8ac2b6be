"""Deterministic previews of a table's first rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PREVIEW_ROWS = 20


def first_rows(
    df: DataFrame, order_by: Sequence[str], n: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, nulls first, with a 1-based ``row_no``.

    Each task keeps only its own top ``n`` rows, which avoids a full sort.
    """
    row_no = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_no.alias("row_no"), "*")
