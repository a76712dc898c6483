"""Detours: how far vehicles were from the line that their trip should follow."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.functions.timefns import hour_start
from transitlens.operators.line_grid import METRES_PER_DEGREE, cell_of, in_grid, planar_segments
from transitlens.operators.network import distinct_trips
from transitlens.operators.staging import in_service_pings
from transitlens.settings import RETENTION, ensure_checkpoint_dir

# A vehicle further than this from its line is off its route.
OFF_ROUTE_M = 200.0
# Widths (metres) of the grids that a position is looked for in, one after the other.
GRIDS_M = (250.0, 4000.0)


def distance_to_segment() -> Column:
    """Metres from a vehicle to the nearest point of a segment, on a plane around the vehicle."""
    per_lon = F.cos(F.radians("vehicle_lat"))
    x, y = (F.col("lon") - F.col("vehicle_lon")) * per_lon, F.col("lat") - F.col("vehicle_lat")
    dx, dy = F.col("dlon") * per_lon, F.col("dlat")
    length = dx * dx + dy * dy
    along = F.when(length > 0, F.greatest(F.lit(0.0), F.least(
        F.lit(1.0), -(x * dx + y * dy) / length))).otherwise(0.0)
    return F.hypot(x + along * dx, y + along * dy) * METRES_PER_DEGREE


def distances_to_lines(positions: DataFrame, shape_points: DataFrame) -> DataFrame:
    """``positions`` (shape_id, vehicle_lat, vehicle_lon and more) with the ``metres`` to their line.

    A position is held against the segments around its cell of a fine grid.  If
    the nearest of them is further than the grid can vouch for, a coarser grid
    follows, and every segment only for the few that are far from their line.
    Positions whose shape has no line are left out.
    """
    ensure_checkpoint_dir(positions.sparkSession)
    segments = planar_segments(shape_points)
    lines = segments.groupBy("shape_id").agg(F.first("per_lon").alias("scale"))
    left, found = positions.join(lines, "shape_id"), []
    key = left.columns
    for size in GRIDS_M:
        cell = cell_of(F.col("vehicle_lon") * F.col("scale"), F.col("vehicle_lat") * METRES_PER_DEGREE, size)
        near = (left.withColumn("cell", cell).join(in_grid(segments, size), ["shape_id", "cell"], "left")
                .groupBy(*key, "cell").agg(F.min(distance_to_segment()).alias("metres")).drop("cell").checkpoint())
        # The line's plane and the vehicle's differ in the width of a degree.
        sure = F.coalesce(F.col("metres") <= size * F.least(F.lit(1.0), F.cos(F.radians(
            "vehicle_lat")) * METRES_PER_DEGREE / F.col("scale")), F.lit(False))
        found.append(near.filter(sure))
        left = near.filter(~sure).drop("metres")
    found.append(left.join(segments, "shape_id").groupBy(*key).agg(F.min(distance_to_segment()).alias("metres")))
    return found[0].unionByName(found[1]).unionByName(found[2]).drop("scale")


def route_detours(pings: DataFrame, trips: DataFrame, shape_points: DataFrame,
                  as_of: datetime | str, limit_m: float = OFF_ROUTE_M,
                  retention: timedelta = RETENTION) -> DataFrame:
    """Per line and hour: pings, those over ``limit_m`` from the line and their trips, and the
    median and greatest distance.

    A ping counts once for each line of its trip.  Pings without a line, or
    with an impossible latitude, are left out.
    """
    lines = distinct_trips(trips).select("trip_id", "shape_id").distinct()
    position = ["shape_id", "trip_id", "hour", "vehicle_lat", "vehicle_lon"]
    placed = (in_service_pings(pings, as_of, retention).filter(F.abs("vehicle_lat") <= 90)
              .withColumn("hour", hour_start("ping_timestamp")).join(lines, "trip_id")
              .groupBy(*position).agg(F.count("*").alias("n")))
    nearest = distances_to_lines(placed, shape_points)
    off = F.col("metres") > limit_m
    return nearest.groupBy("shape_id", "hour").agg(
        F.sum("n").alias("pings"), F.sum(F.when(off, F.col("n")).otherwise(0)).alias("off_route_pings"),
        F.count_distinct(F.when(off, F.col("trip_id"))).alias("off_route_trips"),
        F.percentile("metres", F.lit(0.5), F.col("n")).alias("median_distance_m"),
        F.max("metres").alias("max_distance_m"))
