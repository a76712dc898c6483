"""Joins against a computed side whose size is checked before broadcasting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.settings import byte_setting, ensure_checkpoint_dir

# Bytes assumed per row of a small statistics table when sizing a broadcast.
ROW_BYTES = 64


def broadcast_row_limit(df: DataFrame) -> int:
    """Rows that fit the session's broadcast threshold at ``ROW_BYTES`` each."""
    limit = byte_setting(df.sparkSession, "spark.sql.autoBroadcastJoinThreshold", "10485760")
    return max(limit, 0) // ROW_BYTES


def join_checked(big: DataFrame, small: DataFrame, on: list[Column] | list[str],
                 how: str = "left") -> DataFrame:
    """Join ``big`` to a computed ``small`` side, broadcasting it only when
    its measured row count fits the broadcast threshold.

    ``small`` is materialised once with ``checkpoint()`` (written to the
    shared checkpoint folder, so lineage is cut and a lost executor does not
    recompute it), counted, and then broadcast or left to a shuffle join.
    """
    ensure_checkpoint_dir(small.sparkSession)
    fixed = small.checkpoint()
    rows = fixed.count()
    side = F.broadcast(fixed) if rows <= broadcast_row_limit(fixed) else fixed
    return big.join(side, on, how)
