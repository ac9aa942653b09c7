"""Joins to lookup tables whose size is checked before they are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is shipped whole to every task.
BROADCAST_MAX_ROWS = 200_000


def is_small(lookup: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``lookup`` has at most ``max_rows`` rows; they are counted, not assumed."""
    return lookup.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(lookup: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``lookup`` marked for broadcast when it has at most ``max_rows`` rows.

    The row count is measured, not assumed. A larger table is returned
    unmarked, so the join falls back to a shuffle join that AQE can still
    convert or split at run time.
    """
    return F.broadcast(lookup) if is_small(lookup, max_rows) else lookup
