"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables up to this many rows are broadcast explicitly.
MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it provably has at most ``max_rows`` rows, else ``df``.

    The check counts at most ``max_rows + 1`` rows, so it is cheap even when
    the table is large; beyond the bound the join is left to the planner
    (sort-merge with AQE skew handling).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
