"""Versioned publishing: readers see a table's old or new content, never a part.

Each publish writes new version folders and then commits them together, so
readers move to a snapshot of several tables as a whole.  Replaced versions
stay until :func:`remove_replaced` takes them out of storage.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.functions import utc_instant
from transitlens.sources.commits import clear_folders, commit, live_folders, stored_folders

_STAMP = "%Y%m%dT%H%M%S%fZ"


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame],
            at: datetime | str | None = None, lasting: bool = False) -> str:
    """Write the tables as one new version under ``root`` and commit it.

    Every table replaces its previous version, or with ``lasting`` adds to its
    versions.  ``at`` is the instant the version is dated, by default now.
    """
    written = datetime.now(timezone.utc)
    dated = utc_instant(at) if at else written
    version = f"{written.strftime(_STAMP)}-{dated.strftime(_STAMP)}-{uuid.uuid4().hex[:8]}"
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{root}/{name}/v={version}")
    kept = [f for f in live_folders(spark, root) if lasting or f.split("/")[0] not in tables]
    commit(spark, root, kept + [f"{name}/v={version}" for name in tables])
    return version


def committed_versions(spark: SparkSession, root: str, name: str) -> list[str]:
    """The versions that make up a published table, oldest first."""
    return sorted(f.split("/v=")[1] for f in live_folders(spark, root) if f.split("/")[0] == name)


def latest_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Newest committed version of a table, or None."""
    versions = committed_versions(spark, root, name)
    return versions[-1] if versions else None


def read_version(spark: SparkSession, root: str, name: str, version: str) -> DataFrame:
    """One version of a published table."""
    return spark.read.parquet(f"{root}/{name}/v={version}")


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest committed content of a published table."""
    version = latest_version(spark, root, name)
    if version is None:
        raise FileNotFoundError(f"no committed version of {name} under {root}")
    return read_version(spark, root, name, version)


def remove_replaced(spark: SparkSession, root: str, keep: int = 0) -> None:
    """Take versions that no longer count out of storage, those of stopped runs included.

    The ``keep`` newest of each table stay for readers that still use them.
    """
    live = live_folders(spark, root)
    for name in {f.split("/")[0] for f in live}:
        replaced = sorted(v for v in stored_folders(spark, f"{root}/{name}") if f"{name}/{v}" not in live)
        clear_folders(spark, f"{root}/{name}", ["v"], replaced[:len(replaced) - keep])


def stored_versions(spark: SparkSession, root: str) -> DataFrame:
    """``table_name``, ``published_at`` and ``rows`` of every version that storage holds."""
    found = []
    for name in sorted({f.split("/")[0] for f in live_folders(spark, root)}):
        rows = {r["v"]: r["count"] for r in spark.read.schema("v string").parquet(f"{root}/{name}")
                .groupBy("v").count().collect()}
        versions = [f.removeprefix("v=") for f in stored_folders(spark, f"{root}/{name}")]
        found += [(name, v.split("-")[1], rows.get(v, 0)) for v in versions]
    return spark.createDataFrame(found, "table_name string, stamp string, rows long").select(
        "table_name", F.to_timestamp("stamp", "yyyyMMdd'T'HHmmssSSSSSS'Z'").alias("published_at"), "rows")
