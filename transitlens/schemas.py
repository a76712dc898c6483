"""Schemas of the input tables, the landed files and the ping store."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PINGS = _schema(
    ("timestamp", TimestampType()), ("vehicle_id", StringType()),
    ("trip_id", StringType()), ("route_id", StringType()),
    ("latitude", DoubleType()), ("longitude", DoubleType()),
    ("bearing", DoubleType()), ("speed", DoubleType()),
    ("current_stop_sequence", IntegerType()),
)

ROUTES = _schema(
    ("route_id", StringType()), ("route_short_name", StringType()),
    ("route_long_name", StringType()), ("route_type", IntegerType()),
)

TRIPS = _schema(
    ("trip_id", StringType()), ("route_id", StringType()),
    ("shape_id", StringType()), ("direction_id", IntegerType()),
)

STOP_TIMES = _schema(
    ("trip_id", StringType()), ("arrival_time", StringType()),
    ("departure_time", StringType()), ("stop_id", StringType()),
    ("stop_sequence", IntegerType()),
)

STOPS = _schema(
    ("stop_id", StringType()), ("stop_name", StringType()),
    ("stop_lat", DoubleType()), ("stop_lon", DoubleType()),
)

SHAPE_POINTS = _schema(
    ("shape_id", StringType()), ("shape_pt_lat", DoubleType()),
    ("shape_pt_lon", DoubleType()), ("shape_pt_sequence", IntegerType()),
)

SHAPES = _schema(("shape_id", StringType()), ("geometry_wkt", StringType()))

# Landed binary files, as stored (feed frames and timetable archives).
LANDED_FILES = _schema(
    ("path", StringType()), ("modification_time", TimestampType()),
    ("length", LongType()), ("content", BinaryType()),
)

TABLES: dict[str, StructType] = {
    "pings": PINGS, "routes": ROUTES, "trips": TRIPS, "stop_times": STOP_TIMES,
    "stops": STOPS, "shape_points": SHAPE_POINTS, "shapes": SHAPES,
    "feed_frames": LANDED_FILES, "gtfs_archives": LANDED_FILES,
}

# Partition column of the ping store: the UTC hour of the ping, as text
# ``yyyy-MM-dd-HH`` so that text order is time order.
PING_HOUR = "ping_hour"
PING_HOUR_FORMAT = "yyyy-MM-dd-HH"
