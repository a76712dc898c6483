"""Staging: validate, window and type the pings; type the timetable.

These filters run before any join or aggregate, so Catalyst pushes them into
the Parquet scan (``PushedFilters``) and, on a store partitioned by hour,
prunes whole partitions outside the retention window.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.functions import gtfs_time, nan_to_null, ts_literal, utc_instant
from transitlens.schemas import PING_HOUR
from transitlens.settings import RETENTION


def valid_coordinate(col: Column | str) -> Column:
    """True when a coordinate is present, not NaN and not exactly 0."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c) & (c != 0)


def drop_invalid_coordinates(raw: DataFrame, lat: str = "latitude",
                             lon: str = "longitude") -> DataFrame:
    """Drop rows whose latitude or longitude is null, NaN or 0.

    There is no range check: a latitude of 95 stays.
    """
    return raw.filter(valid_coordinate(lat) & valid_coordinate(lon))


def retention_cutoff(as_of: datetime | str, retention: timedelta = RETENTION) -> datetime:
    """The oldest instant still inside the window: ``as_of - retention``."""
    return utc_instant(as_of) - retention


def recent_pings(raw: DataFrame, as_of: datetime | str,
                 retention: timedelta = RETENTION, ts: str = "timestamp") -> DataFrame:
    """Keep rows with ``ts >= as_of - retention``; there is no upper bound.

    When the input carries the store's hour partition column, the same bound
    is stated on it as well so that expired hours are never listed or read.
    """
    cutoff = retention_cutoff(as_of, retention)
    out = raw.filter(F.col(ts) >= ts_literal(cutoff))
    if PING_HOUR in raw.columns:
        out = out.filter(F.col(PING_HOUR) >= F.lit(cutoff.strftime("%Y-%m-%d-%H")))
    return out


def stage_pings(raw: DataFrame, as_of: datetime | str,
                retention: timedelta = RETENTION) -> DataFrame:
    """Valid, recent pings with typed and renamed columns; repeats are kept.

    NaN bearings and speeds become null, so that one NaN cannot poison a
    segment mean.
    """
    kept = recent_pings(drop_invalid_coordinates(raw), as_of, retention)
    return kept.select(
        F.col("timestamp").alias("ping_timestamp"),
        "vehicle_id", "trip_id", "route_id",
        F.col("latitude").cast("double").alias("vehicle_lat"),
        F.col("longitude").cast("double").alias("vehicle_lon"),
        nan_to_null(F.col("bearing").cast("double")).alias("vehicle_bearing"),
        nan_to_null(F.col("speed").cast("double")).alias("vehicle_speed_mps"),
        F.col("current_stop_sequence").cast("int").alias("current_stop_sequence"),
    )


def in_service(staged: DataFrame) -> DataFrame:
    """Staged pings that belong to a trip and report a stop sequence.

    The trip must be neither null nor ``''`` and the sequence not null; an
    empty route id is kept as its own route.
    """
    return staged.filter(
        F.col("trip_id").isNotNull() & (F.col("trip_id") != "")
        & F.col("route_id").isNotNull()
        & F.col("current_stop_sequence").isNotNull())


def in_service_pings(raw: DataFrame, as_of: datetime | str,
                     retention: timedelta = RETENTION) -> DataFrame:
    """The shared input of all models: staged pings that are in service."""
    return in_service(stage_pings(raw, as_of, retention))


def stage_routes(routes: DataFrame) -> DataFrame:
    """Routes with string names and an integer route type."""
    return routes.select(
        F.col("route_id").cast("string"), F.col("route_short_name").cast("string"),
        F.col("route_long_name").cast("string"), F.col("route_type").cast("int"))


def keyed_routes(routes: DataFrame) -> DataFrame:
    """Routes with a usable id (not null and not ``''``)."""
    return routes.filter(F.col("route_id").isNotNull() & (F.col("route_id") != ""))


def stage_stop_times(stop_times: DataFrame) -> DataFrame:
    """Timetable rows with arrival and departure times as day-time intervals."""
    return stop_times.select(
        "trip_id", "stop_id", F.col("stop_sequence").cast("int").alias("stop_sequence"),
        gtfs_time("arrival_time").alias("scheduled_arrival_time"),
        gtfs_time("departure_time").alias("scheduled_departure_time"),
    )


def keyed_schedule(stop_times: DataFrame) -> DataFrame:
    """Timetable rows whose join key (trip, sequence) is complete."""
    return stop_times.filter(
        F.col("trip_id").isNotNull() & F.col("stop_sequence").isNotNull())


def normalize_network(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Give each timetable table its declared columns and types.

    Ids become strings verbatim and sequences integers; columns outside the
    declared schema are dropped.
    """
    from transitlens.sources.tables import conform

    return {name: conform(df, name) for name, df in tables.items()}
