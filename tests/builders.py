"""Small hand-built input tables for tests.

Every id, name, position and time here is made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timezone

from transitlens.schemas import PINGS, ROUTES, SHAPE_POINTS, STOP_TIMES, STOPS, TRIPS


def utc(*args) -> datetime:
    return datetime(*args, tzinfo=timezone.utc)


def ping(spark_ts, trip, seq, speed=10.0, vehicle=None, route="route1",
         lat=37.3, lon=-121.9, bearing=90.0):
    return (spark_ts, vehicle or f"v-{trip}", trip, route, lat, lon, bearing, speed, seq)


def frames(spark, pings=(), routes=(), trips=(), stop_times=(), stops=(), shape_points=()):
    return {
        "pings": spark.createDataFrame(list(pings), PINGS),
        "routes": spark.createDataFrame(list(routes), ROUTES),
        "trips": spark.createDataFrame(list(trips), TRIPS),
        "stop_times": spark.createDataFrame(list(stop_times), STOP_TIMES),
        "stops": spark.createDataFrame(list(stops), STOPS),
        "shape_points": spark.createDataFrame(list(shape_points), SHAPE_POINTS),
    }


def golden(spark):
    """One route, six trips at one stop on 2024-01-10 (local time UTC-8)."""
    schedule = {"trip1": "08:00:00", "trip6": "06:04:00", "trip2": "08:10:00",
                "trip3": "08:20:00", "trip4": "08:30:00", "trip5": "08:15:00"}
    seen = [("trip1", utc(2024, 1, 10, 15, 59), 10.0), ("trip1", utc(2024, 1, 10, 16, 0), 10.0),
            ("trip6", utc(2024, 1, 10, 16, 5), 10.0), ("trip2", utc(2024, 1, 10, 16, 11), 10.0),
            ("trip3", utc(2024, 1, 10, 16, 25), 10.0), ("trip4", utc(2024, 1, 10, 16, 35, 30), 10.0),
            ("trip5", utc(2024, 1, 10, 16, 55), 1.0)]
    return frames(
        spark,
        pings=[ping(ts, trip, 2, speed) for trip, ts, speed in seen],
        routes=[("route1", "1", "Main", 3)],
        trips=[(t, "route1", "shape1", 0) for t in schedule],
        stop_times=[(t, s, s, "stop2", 2) for t, s in schedule.items()],
        stops=[("stop2", "Second St", 37.3, -121.9)],
        shape_points=[("shape1", 37.5, -122.0, 10), ("shape1", 37.3, -121.9, 2)],
    )


GOLDEN_AS_OF = utc(2024, 1, 11)
