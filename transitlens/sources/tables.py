"""Scan the input tables with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.schemas import PING_HOUR, TABLES
from transitlens.settings import ensure_small_tasks


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select a table's declared columns in order, cast to the declared types.

    Extra columns are dropped, except the ping store's hour partition column,
    which is kept so that time filters can prune partitions.
    """
    schema = TABLES[name]
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    if name == "pings" and PING_HOUR in df.columns:
        cols.append(F.col(PING_HOUR))
    return df.select(*cols)


def table_path(root: str, name: str) -> str:
    """Location of a table under a data folder: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the input tables (Parquet) from a data folder."""
    ensure_small_tasks(spark)
    return conform(spark.read.parquet(table_path(root, name)), name)


def load_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    """Read several input tables from a data folder."""
    return {name: load_table(spark, root, name) for name in names}


def latest_ping_time(pings: DataFrame):
    """The greatest ping timestamp as an aware UTC datetime, or None when empty.

    Jobs that are not given an explicit ``as_of`` evaluate at this instant:
    the state of the store right after its newest ingest.
    """
    from datetime import datetime, timedelta, timezone

    row = pings.agg(F.unix_micros(F.max("timestamp")).alias("us")).first()
    if row is None or row["us"] is None:
        return None
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=row["us"])


# Columns read from each GTFS text file of an extracted feed folder.
GTFS_TABLE_COLUMNS = {
    "stops": ["stop_id", "stop_name", "stop_lat", "stop_lon"],
    "routes": ["route_id", "route_short_name", "route_long_name", "route_type"],
    "trips": ["trip_id", "route_id", "shape_id", "direction_id"],
    "stop_times": ["trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence"],
    "shapes": ["shape_id", "shape_pt_lat", "shape_pt_lon", "shape_pt_sequence"],
}


def read_gtfs_table(spark: SparkSession, folder: str, name: str,
                    multi_line: bool = False) -> DataFrame:
    """Read ``<folder>/<name>.txt`` of an extracted GTFS feed with Spark's CSV
    reader, which splits a large file across tasks.  A file whose quoted fields
    hold line ends needs ``multi_line`` and is then read by a single task.

    Every column is read as text by header name (``escape='"'`` handles
    doubled quotes, a UTF-8 BOM is skipped), so ids keep leading zeros; the
    wanted columns are then cast.  Missing optional columns become null.
    """
    raw = (spark.read.option("header", "true").option("escape", '"')
           .option("encoding", "UTF-8").option("multiLine", str(multi_line).lower())
           .csv(f"{folder.rstrip('/')}/{name}.txt"))
    present = {c.lstrip("﻿").strip(): c for c in raw.columns}
    target = "shape_points" if name == "shapes" else name
    types = {f.name: f.dataType for f in TABLES[target].fields}
    cols = []
    for col in GTFS_TABLE_COLUMNS[name]:
        src = F.col(f"`{present[col]}`") if col in present else F.lit(None)
        value = F.when(src != "", src)
        cols.append((value if types[col].simpleString() == "string"
                     else F.trim(value).try_cast(types[col])).alias(col))
    return raw.select(*cols)
