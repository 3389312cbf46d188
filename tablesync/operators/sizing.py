"""Broadcasting a join side only once its size is known.

A join on a coarse key (a batch, a table) sends every row of one key to one task when it shuffles, so
a key holding a third of the rows stalls the job. Broadcasting the small side avoids the shuffle; it is
done only after counting that side, and the plain join remains for a side that turns out large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows, otherwise unchanged.

    The count runs a job over ``df``; use it on small control frames, persisted when reused.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
