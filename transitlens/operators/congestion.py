"""Congestion model: score each in-service ping's speed against its segment.

A segment is (route_id, direction_id, current_stop_sequence), nulls grouping
together.  Segment mean and sample standard deviation are algebraic
aggregates, so they are computed with a partial (map-side) aggregation and
joined back null-safely instead of with a window: a window would send every
ping of a busy segment to one task, while the aggregate shuffles only one
partial row per segment and task.  The segment table is materialised and
counted before the join; it is broadcast only when it fits the broadcast
threshold and joined by a shuffle otherwise, so the pings are never shuffled
just to meet a table that turns out small.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.operators.joins import join_checked
from transitlens.operators.network import distinct_trips
from transitlens.operators.staging import in_service_pings, keyed_routes
from transitlens.settings import CRAWL_MPS, RETENTION, Z_CUT

SEGMENT = ["route_id", "direction_id", "current_stop_sequence"]

CONGESTION_COLUMNS = [
    "local_ping_timestamp", "trip_id", "route_id", "vehicle_id", "vehicle_lat",
    "vehicle_lon", "vehicle_bearing", "vehicle_speed_mps", "current_stop_sequence",
    "shape_id", "direction_id", "route_short_name", "route_long_name",
    "segment_avg_speed_mps", "segment_stddev_speed", "speed_z_score",
    "is_congestion_bottleneck",
]


def attach_trips(pings: DataFrame, trips: DataFrame) -> DataFrame:
    """Left-join the distinct trip assignments: shape and direction per trip.

    A trip with k assignments gives k copies of its pings; an unknown trip
    keeps its pings with null shape and direction.  The route stays the
    ping's own.
    """
    assignments = distinct_trips(trips)
    return pings.join(assignments, "trip_id", "left")


def attach_routes(pings: DataFrame, routes: DataFrame) -> DataFrame:
    """Left-join route names on route id; repeated route rows multiply."""
    names = keyed_routes(routes).select("route_id", "route_short_name", "route_long_name")
    return pings.join(names, "route_id", "left")


def segment_speed_aggregate(placed: DataFrame) -> DataFrame:
    """Per segment: rows, non-null speeds, mean and sample stddev of speed."""
    speed = F.col("vehicle_speed_mps")
    return placed.groupBy(*SEGMENT).agg(
        F.count(F.lit(1)).alias("pings"), F.count(speed).alias("speeds"),
        F.avg(speed).alias("segment_avg_speed_mps"),
        F.stddev_samp(speed).alias("segment_stddev_speed"))


def speed_z_score(speed, mean, stddev):
    """(speed - mean) / stddev; 0 when the stddev is 0 or null."""
    return (F.when(stddev.isNull() | (stddev == 0), F.lit(0.0))
            .otherwise((speed - mean) / stddev))


def flag_bottlenecks(speed, z, crawl_mps: float = CRAWL_MPS, z_cut: float = Z_CUT):
    """Speed at most ``crawl_mps`` and z (rounded to 9 places) below ``z_cut``.

    The stored double is compared, so a float-widened 2.2 does not crawl.
    Rounding z removes the float noise that would otherwise flag the
    four-ping case whose z is exactly -1.5.  Never null.
    """
    cond = (speed <= F.lit(crawl_mps)) & (F.round(z, 9) < F.lit(z_cut))
    return F.coalesce(cond, F.lit(False))


def congestion_analysis(pings: DataFrame, trips: DataFrame, routes: DataFrame,
                        as_of: datetime | str, retention: timedelta = RETENTION,
                        crawl_mps: float = CRAWL_MPS, z_cut: float = Z_CUT,
                        measured: bool = True) -> DataFrame:
    """Every in-service ping placed on its segment, scored and flagged.

    With ``measured``, the segments' statistics are computed and counted right
    away.  Without, nothing runs before the result is used, and Spark chooses
    the join by the statistics' size at that time.
    """
    placed = attach_routes(attach_trips(in_service_pings(pings, as_of, retention), trips),
                           routes)
    stats = segment_speed_aggregate(placed).select(
        *[F.col(c).alias(f"_s_{c}") for c in SEGMENT],
        "segment_avg_speed_mps", "segment_stddev_speed")
    on = [placed[c].eqNullSafe(stats[f"_s_{c}"]) for c in SEGMENT]
    scored = join_checked(placed, stats, on, "left") if measured else placed.join(stats, on, "left")
    speed = F.col("vehicle_speed_mps")
    z = speed_z_score(speed, F.col("segment_avg_speed_mps"), F.col("segment_stddev_speed"))
    return (scored
            .withColumn("local_ping_timestamp", F.col("ping_timestamp"))
            .withColumn("speed_z_score", z)
            .withColumn("is_congestion_bottleneck",
                        flag_bottlenecks(speed, F.col("speed_z_score"), crawl_mps, z_cut))
            .select(*CONGESTION_COLUMNS))


def segment_speed_stats(congestion: DataFrame) -> DataFrame:
    """Per segment: pings, speeds, the speed baseline and bottleneck count."""
    speed = F.col("vehicle_speed_mps")
    return congestion.groupBy(*SEGMENT).agg(
        F.count(F.lit(1)).alias("pings"), F.count(speed).alias("speeds"),
        F.avg(speed).alias("segment_avg_speed_mps"),
        F.stddev_samp(speed).alias("segment_stddev_speed"),
        F.count_if("is_congestion_bottleneck").alias("bottlenecks"))
