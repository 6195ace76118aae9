"""Join helpers.

Only lookups with a measured size bound are broadcast.  Everything else is
left to the planner: with adaptive execution on, a shuffle join becomes a
broadcast at run time when the side's materialised size is below the
threshold, and skewed partitions are split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup broadcast without a shuffle; a lookup above it is joined by shuffle.
MAX_BROADCAST_ROWS = 100_000


def bounded_broadcast(lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``lookup`` for broadcast if it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the lookup turns out to be large; a large lookup is returned unchanged and
    joined by shuffle.
    """
    if lookup.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(lookup)
    return lookup
