"""Join helpers that broadcast a side only after proving it small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a lookup table (a dictionary or a relation parameter table) that may be
# copied to every executor.  Beyond this the join stays a shuffle join, and
# adaptive execution still converts it when runtime sizes turn out small.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast when it has at most ``max_rows`` rows.

    The count is an action, so pass a table that is cheap to count: a scan, a
    checkpoint or an aggregate over few groups.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
