"""Joins with an explicit size check before broadcasting.

A broadcast join ships one side to every executor, so it is only safe when that side has a
known bound.  :func:`checked_broadcast` proves the bound by materialising the side in the
shared checkpoint folder (which also cuts its lineage, so a lost executor does not replay
the shuffles that built it) and counting it; beyond the bound the caller gets an ordinary
shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropline.session import checkpoint_root

# Rows of a narrow side (a few ids and flags) that are still cheap to send to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                      materialize: bool = True) -> DataFrame:
    """``broadcast(df)`` when ``df`` holds at most ``max_rows`` rows, else ``df`` unchanged.

    With ``materialize`` the side is checkpointed first, so the count and the join read
    the same stored rows instead of recomputing them.
    """
    if materialize:
        checkpoint_root(df.sparkSession)
        df = df.checkpoint(eager=True)
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
