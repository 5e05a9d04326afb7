"""Join helpers that keep broadcasting behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a dimension may have to be broadcast to every executor.  Key
# columns of a dimension this size take a few tens of MB as a hash table.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when it holds at most ``max_rows`` rows; otherwise leave
    it to a shuffled join, where adaptive execution splits skewed keys.

    The count is cheap for stored tables (Parquet footers only)."""
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df
