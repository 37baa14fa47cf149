"""Broadcasting behind a size check.

A side is broadcast only after counting it: below the bound the join runs
without shuffling the large side; above it the plain join stays, and the
large side keeps whatever partitioning it already has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count shipped to every task as a broadcast side.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """`df` with a broadcast hint when it has at most `max_rows` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
