"""Partial results of a stream's micro-batches, merged level by level.

Each micro-batch adds one small result.  Whenever ``FAN`` results in a row cover
equally many batches, one merged result takes their place.  After n batches a
reader thus opens some FAN * log(n) results, and each row is rewritten log(n)
times at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from transitlens.sources.commits import (
    clear_folders, commit, live_folders, read_folders, stored_folders,
)

FAN = 10
PART = "batches"


def _span(folder: str) -> tuple[int, int]:
    first, last = folder.removeprefix(f"{PART}=").split("-")
    return int(first), int(last)


def read_partials(spark: SparkSession, out: str, like: DataFrame) -> DataFrame:
    """All stored results, which have the columns of ``like``."""
    return read_folders(spark, out, live_folders(spark, out), like.schema).select(like.columns)


def add_partial(result: DataFrame, out: str, batch_id: int,
                merge: Callable[[DataFrame], DataFrame], fan: int = FAN) -> None:
    """Store the result of a micro-batch; one that is retried after its commit is left out."""
    spark = result.sparkSession
    held = sorted(live_folders(spark, out), key=_span)
    if held and batch_id <= _span(held[-1])[1]:
        return
    result.write.mode("overwrite").parquet(f"{out}/{PART}={batch_id}-{batch_id}")
    held.append(f"{PART}={batch_id}-{batch_id}")
    while len({b - a for a, b in map(_span, held[-fan:])}) == 1 and len(held) >= fan:
        several = held[-fan:]
        merged = f"{PART}={_span(several[0])[0]}-{_span(several[-1])[1]}"
        (merge(read_folders(spark, out, several, result.schema).select(result.columns))
         .write.mode("overwrite").parquet(f"{out}/{merged}"))
        held[-fan:] = [merged]
    commit(spark, out, held)
    if _span(held[-1])[0] < batch_id:
        clear_folders(spark, out, [PART], list(stored_folders(spark, out) - set(held)))
