"""The ping store: the one Parquet table of decoded pings that every model reads.

Batch jobs and streams write it alike.  Rows lie under
``ping_hour=yyyy-MM-dd-HH/ingest_batch=<name>.<attempt>``: the hour lets readers
skip what is outside their window.  Readers follow the store's commit log, so a
repeated write replaces its earlier attempt, and expired pings go, in one step.
Nothing is deduplicated.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from transitlens.functions import ts_literal
from transitlens.operators.staging import retention_cutoff
from transitlens.schemas import PING_HOUR, PING_HOUR_FORMAT, PINGS
from transitlens.settings import RETENTION
from transitlens.sources.commits import (
    clear_folders, commit, live_folders, read_folders, stored_folders,
)

PING_COLUMNS = [f.name for f in PINGS.fields]
BATCH = "ingest_batch"
STORED = StructType(PINGS.fields + [StructField(PING_HOUR, StringType()),
                                    StructField(BATCH, StringType())])


def _hour(folder: str) -> str:
    return folder.split("/")[0].split("=")[1]


def _batch(folder: str) -> str:
    """Name of the batch that a folder belongs to, whatever the attempt."""
    return folder.split(f"{BATCH}=")[1].rsplit(".", 1)[0]


def _add(rows: DataFrame, store: str, attempt: str) -> list[str]:
    """Write rows that carry the store's partition columns; returns their new folders."""
    rows.write.mode("append").partitionBy(PING_HOUR, BATCH).parquet(store)
    return [f for f in stored_folders(rows.sparkSession, store) if f.endswith(f".{attempt}")]


def append_pings(pings: DataFrame, store: str, batch: str | None = None) -> list[str]:
    """Add pings to the store, creating it if needed.

    Writing rows again under the same ``batch`` name (letters, digits and
    dashes) replaces them; without a name every call adds its rows.  Returns the
    folders that hold the rows.
    """
    spark, attempt = pings.sparkSession, uuid.uuid4().hex[:12]
    name = batch or uuid.uuid4().hex
    added = _add(pings.select(
        *PING_COLUMNS, F.date_format("timestamp", PING_HOUR_FORMAT).alias(PING_HOUR),
        F.lit(f"{name}.{attempt}").alias(BATCH)), store, attempt)
    commit(spark, store, [f for f in live_folders(spark, store) if _batch(f) != name] + added)
    return added


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The store's pings, with the hour partition column for pruning."""
    return read_folders(spark, store, live_folders(spark, store), STORED).drop(BATCH)


def read_added(spark: SparkSession, store: str, added: list[str]) -> DataFrame | None:
    """The rows of folders that :func:`append_pings` returned, or None if some have expired since."""
    whole = set(added) <= set(live_folders(spark, store))
    return read_folders(spark, store, added, STORED).select(*PING_COLUMNS) if whole else None


def _clear_dead(spark: SparkSession, store: str, live: list[str]) -> None:
    """Take what the log doesn't name out of storage, whole hours at once."""
    hours = {_hour(f) for f in live}
    dead = {f if _hour(f) in hours else f.split("/")[0]
            for f in stored_folders(spark, store) - set(live)}
    clear_folders(spark, store, [PING_HOUR, BATCH], list(dead))


def expire_pings(spark: SparkSession, store: str, as_of: datetime | str,
                 retention: timedelta = RETENTION) -> int:
    """Remove every stored ping with ``timestamp < as_of - retention``.

    A ping exactly at the cutoff stays.  Batches with pings on both sides of it
    are written anew without the expired ones.  One commit then replaces all
    that expired, and storage is cleared after it.  Running it again with the
    same ``as_of`` changes nothing.  Returns the number of folders that went.
    """
    cutoff = retention_cutoff(as_of, retention)
    cut_hour, live = cutoff.strftime("%Y-%m-%d-%H"), F.col("timestamp") >= ts_literal(cutoff)
    held = live_folders(spark, store)
    at_cut = read_folders(spark, store, [f for f in held if _hour(f) == cut_hour], STORED)
    touched = {r[BATCH]: r["some_live"] for r in at_cut.groupBy(BATCH).agg(
        F.bool_and(live).alias("all_live"), F.bool_or(live).alias("some_live"))
        .filter(~F.col("all_live")).collect()}
    gone = [f for f in held if _hour(f) < cut_hour
            or _hour(f) == cut_hour and f.split(f"{BATCH}=")[1] in touched]
    mixed, attempt = [b for b, some_live in touched.items() if some_live], uuid.uuid4().hex[:12]
    again = F.concat(F.regexp_extract(BATCH, r"^(.*)\.", 1), F.lit(f".{attempt}"))
    added = _add(at_cut.filter(F.col(BATCH).isin(mixed) & live).withColumn(BATCH, again), store,
                 attempt) if mixed else []
    if gone:
        held = [f for f in held if f not in gone] + added
        commit(spark, store, held)
    _clear_dead(spark, store, held)
    return len(gone)
