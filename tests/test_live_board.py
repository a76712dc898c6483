"""Predicted arrivals and detours over small made-up tables, worked out by hand."""

import os

import pytest
from builders import frames, ping, utc
from pyspark.sql import functions as F

from transitlens.operators import arrival_board, detours
from transitlens.plans import queries

AS_OF = utc(2024, 1, 10, 17)


def test_remaining_stops(spark):
    # The only step of the last hour took 8 minutes instead of 10: a pace of 0.8.
    t = frames(spark, pings=[
        ping(utc(2024, 1, 10, 16, 40), "a", 1), ping(utc(2024, 1, 10, 16, 48), "a", 2),
        ping(utc(2024, 1, 10, 16, 59), "a", 2), ping(utc(2024, 1, 10, 17, 1), "a", 3),
        ping(utc(2024, 1, 10, 16, 58), "b", 1), ping(utc(2024, 1, 10, 16, 50), "parked", 1)],
        stop_times=[("a", "8:00:00", None, "s1", 1), ("a", "8:10:00", None, "s2", 2),
                    ("a", "8:15:00", None, "s3", 3), ("a", "8:25:00", None, "s4", 4),
                    ("a", None, None, "s5", 5), ("b", "9:00:00", None, "s1", 1),
                    ("b", "9:10:00", None, "s3", 2), ("b", "9:10:00", None, "s2", 2),
                    ("parked", "8:00:00", None, "s1", 1), ("parked", "8:10:00", None, "s2", 2)])
    rows = arrival_board.predict_stop_arrivals(t["pings"], t["stop_times"], AS_OF).select(
        "trip_id", "stop_sequence", "stop_id",
        F.date_format("predicted_arrival_timestamp", "HH:mm:ss")).collect()
    assert sorted(map(tuple, rows)) == [
        ("a", 3, "s3", "17:00:00"), ("a", 4, "s4", "17:08:00"), ("a", 5, "s5", "17:08:00"),
        ("b", 2, "s2", "17:06:00")]


@pytest.mark.parametrize("as_of", ["2026-03-07T17:00:00Z", "2026-03-08T01:00:00Z"])
def test_predictions_beat_the_timetable(spark, as_of):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    at = F.lit(as_of).cast("timestamp")
    near = F.expr("interval 3 hours")
    seen = queries.in_service_pings(spark, root, as_of).select(
        "trip_id", F.col("current_stop_sequence").alias("stop_sequence"), "ping_timestamp")
    key = ["trip_id", "stop_sequence"]
    truth = seen.filter((F.col("ping_timestamp") > at) & (F.col("ping_timestamp") <= at + near)
                        ).groupBy(key).agg(F.min("ping_timestamp").alias("truth"))
    before = seen.filter((F.col("ping_timestamp") <= at) & (F.col("ping_timestamp") >= at - near))
    present = before.groupBy("trip_id").agg(F.max(F.struct("ping_timestamp", "stop_sequence"))
                                            ["stop_sequence"].alias("stop_sequence"))
    due = queries.stage_stop_times(spark, root).groupBy(key).agg(
        F.min(F.col("scheduled_arrival_time")).alias("due"))
    start = before.join(present, key).groupBy(key).agg(F.min("ping_timestamp").alias("start")).join(
        due, key).select("trip_id", "start", F.col("due").alias("left"))
    found = (queries.predict_stop_arrivals(spark, root, as_of).join(truth, key).join(due, key)
             .join(start, "trip_id"))

    def error(column):
        return F.avg(F.abs(F.unix_micros(column) - F.unix_micros("truth"))) / 6e7

    ours, plain = found.agg(error(F.col("predicted_arrival_timestamp")),
                            error(F.col("start") + F.col("due") - F.col("left"))).first()
    assert ours <= 0.9 * plain


def test_distance_from_the_line(spark):
    lat = 60.0      # where a degree of longitude is half as long as one of latitude
    at = utc(2024, 1, 10, 16, 5)
    t = frames(spark, pings=[
        ping(at, "a", 1, lat=lat + 0.001, lon=10.5), ping(at, "a", 1, lat=lat, lon=10.25),
        ping(at, "b", 1, lat=lat, lon=11.004), ping(at, "b", 1, lat=95.0, lon=10.0),
        ping(at, "none", 1), ping(at, "dot", 1)],
        trips=[("a", "r", "s", 0), ("a", "r", "s", 1), ("b", "r", "s", 0), ("dot", "r", "d", 0)],
        shape_points=[("s", lat, 11.0, 2), ("s", lat, 10.0, 1), ("s", lat, 11.0, 2), ("d", lat, 1.0, 1)])
    (row,) = detours.route_detours(t["pings"], t["trips"], t["shape_points"], AS_OF).collect()
    assert (row.shape_id, row.hour.hour) == ("s", 16)
    assert (row.pings, row.off_route_pings, row.off_route_trips) == (3, 1, 1)
    assert row.median_distance_m == pytest.approx(111.32)
    assert row.max_distance_m == pytest.approx(222.64, rel=1e-4)
