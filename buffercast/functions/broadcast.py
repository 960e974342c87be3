"""Broadcast behind a size check.

Reference tables (base rates, thresholds, scenarios) are keyed by currency or by
scenario, so they stay small however large the feeds grow. They are still only
broadcast after a bounded count proves them small; a table over the bound is
left to the planner, which shuffles it (or lets adaptive execution broadcast it
from runtime statistics).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a reference table may hold and still be copied to every executor.
MAX_BROADCAST_ROWS = 200_000


def checked_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """`F.broadcast(df)` if it has at most `max_rows` rows, else `df` unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
