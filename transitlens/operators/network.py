"""Timetable-side operators: trip assignments, shape lines, lookups, points."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.functions import gtfs_time, linestring_wkt, point_wkt, scheduled_instant
from transitlens.settings import NETWORK_TZ


def distinct_trips(trips: DataFrame) -> DataFrame:
    """Distinct (trip_id, shape_id, direction_id) of trips with a usable id
    and a shape; the direction may be null."""
    return (trips
            .filter(F.col("trip_id").isNotNull() & (F.col("trip_id") != "")
                    & F.col("shape_id").isNotNull())
            .select("trip_id", "shape_id", "direction_id")
            .distinct())


def build_shape_lines(points: DataFrame, keys: tuple[str, ...] = ("shape_id",),
                      lat: str = "shape_pt_lat", lon: str = "shape_pt_lon",
                      seq: str = "shape_pt_sequence") -> DataFrame:
    """One WKT line string per shape from its points ordered by sequence.

    Every point row is a vertex, repeats included; shapes with fewer than two
    points, or a null id, give no row.  A shape's vertices are the output row
    itself, so they are gathered per shape; ``array_sort`` orders them inside
    the group without a global sort.
    """
    key_cols = list(keys)
    pts = points.filter(F.col("shape_id").isNotNull())
    grouped = pts.groupBy(*key_cols).agg(
        F.array_sort(F.collect_list(F.struct(
            F.col(seq).alias("seq"), F.col(lon).alias("lon"), F.col(lat).alias("lat")))
        ).alias("_pts"))
    return (grouped.filter(F.size("_pts") > 1)
            .select(*key_cols, linestring_wkt("_pts").alias("geometry_wkt")))


def route_lookup(routes: DataFrame, short_name: str | None = None) -> DataFrame:
    """Distinct (route_short_name, route_id) pairs in picker order.

    ``short_name`` keeps only routes whose short name equals it exactly.
    Sorted by short name (nulls last), then id.
    """
    df = routes
    if short_name is not None:
        df = df.filter(F.col("route_short_name") == F.lit(short_name))
    return (df.select("route_short_name", "route_id").distinct()
            .orderBy(F.col("route_short_name").asc_nulls_last(), F.col("route_id").asc()))


def stop_points(stops: DataFrame) -> DataFrame:
    """Each stop with a ``POINT (lon lat)`` geometry; null without coordinates."""
    return stops.select("stop_id", "stop_name",
                        point_wkt("stop_lon", "stop_lat").alias("point_wkt"))


def scheduled_instants(stop_times: DataFrame, dates: list[date | str],
                       tz: str = NETWORK_TZ) -> DataFrame:
    """Scheduled UTC arrival instants of every timed stop for each given date.

    The dates are a short parameter list, so each timetable row is expanded
    with ``explode`` in place rather than joined to a date table.
    """
    day_values = [F.lit(str(d)).cast("date") for d in dates]
    timed = stop_times.filter(gtfs_time("arrival_time").isNotNull())
    return (timed
            .withColumn("service_date", F.explode(F.array(*day_values)))
            .select("trip_id", "stop_sequence", "stop_id", "service_date",
                    scheduled_instant("service_date", gtfs_time("arrival_time"), tz)
                    .alias("scheduled_arrival_timestamp")))


def key_conflicts(df: DataFrame, table_name: str, key_value) -> DataFrame:
    """Keys of one table held by more than one row.

    Rows are first counted per (key, whole row), a partial aggregate that
    collapses repeated copies before any shuffle; a second aggregate then
    gives the occurrences and the number of distinct rows per key.
    """
    cols = df.columns
    per_row = df.groupBy(key_value.alias("key_value"), *cols).agg(F.count(F.lit(1)).alias("n"))
    per_key = per_row.groupBy("key_value").agg(
        F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("distinct_rows"))
    return (per_key.filter(F.col("occurrences") > 1)
            .select(F.lit(table_name).alias("table_name"), "key_value",
                    "occurrences", "distinct_rows"))


def timetable_key_conflicts(stop_times: DataFrame, trips: DataFrame,
                            routes: DataFrame, stops: DataFrame) -> DataFrame:
    """Timetable keys held by more than one row, which would multiply joins."""
    st_key = F.concat(F.col("trip_id"), F.lit("#"), F.col("stop_sequence").cast("string"))
    parts = [
        key_conflicts(stop_times, "stop_times", st_key),
        key_conflicts(trips, "trips", F.col("trip_id")),
        key_conflicts(routes, "routes", F.col("route_id")),
        key_conflicts(stops, "stops", F.col("stop_id")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
