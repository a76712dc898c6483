"""Queries over small made-up tables, with every expected value worked out by hand."""

from datetime import date, datetime

import pytest
from builders import GOLDEN_AS_OF, frames, golden, ping, utc

from transitlens.plans import queries as q

DAY = date(2024, 1, 10)


def stored(tables, folder):
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def network(spark, tmp_path_factory):
    """Five arrivals at one stop, with delays of -1, 1, 5, 5.5 and 40 minutes."""
    return stored(golden(spark), tmp_path_factory.mktemp("golden"))


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    """Repeated rows, missing values and ids that differ only in case."""
    nan, at = float("nan"), utc(2024, 1, 10, 16, 5)
    twice = ping(at, "T1", 2, vehicle="v1")
    return stored(frames(
        spark,
        pings=[twice, twice, ping(utc(2024, 1, 10, 16, 9), "t1", 3, nan, vehicle="v1", lat=37.5),
               ping(at, "", None, None, vehicle="v2", route="", lat=0.0),
               ping(utc(2024, 1, 10, 17), "t1", 4, vehicle="v3", route="", lon=nan)],
        routes=[("r2", "9", "A", 3), ("r2", "9", "A", 3), ("r1", "9", "B", 3), ("r0", None, "C", 3),
                ("r3", "10", "D", 3)],
        trips=[("t1", "r1", "s1", None), ("t1", "r1", "s1", None), ("t1", "r1", "s2", 0),
               ("t2", "r1", None, 0), ("", "r1", "s1", 0)],
        stop_times=[("t1", "8:00:00", None, "a", 1), ("t1", "8:01:00", None, "a", 1)],
        stops=[("a", "A ", 37.3, -122.0), ("b", None, None, -122.0)],
        shape_points=[("s1", 37.3, -122.0, 1)]), tmp_path_factory.mktemp("odd"))


def rows(table):
    return sorted((tuple(r) for r in table.collect()), key=str)


def test_arrival_summaries(spark, network):
    assert rows(q.stop_daily_p75(spark, network, GOLDEN_AS_OF)) == [("stop2", DAY, 5.5)]
    assert rows(q.headway_summary(spark, network, GOLDEN_AS_OF)) == [
        ("route1", "stop2", DAY, 4, 13.0, 10.5, 19.5)]
    assert rows(q.route_daily_otp(spark, network, GOLDEN_AS_OF)) == [("route1", DAY, 5, 3, 60.0)]
    assert rows(q.trip_delay_progression(spark, network, GOLDEN_AS_OF))[-1] == (
        "trip5", "route1", DAY, 1, 2, 40.0, 2, 40.0, 40.0)


def test_congestion_by_hour(spark, network):
    # One of the seven pings crawls, at 16:55 UTC.
    hours = {r.congestion_hour.hour: (r.total_pings, r.bottleneck_pings)
             for r in q.hourly_congestion(spark, network, GOLDEN_AS_OF).collect()}
    assert hours == {15: (1, 0), 16: (6, 1)}
    assert rows(q.congestion_by_time_of_day(spark, network, GOLDEN_AS_OF)) == [
        (DAY, 7, 1, 0, 0.0), (DAY, 8, 6, 1, 16.67)]
    assert rows(q.corridor_hourly_speeds(spark, network, GOLDEN_AS_OF)) == [
        ("route1", "shape1", 0, 7, 1, 0, 10.0), ("route1", "shape1", 0, 8, 6, 1, 10.0)]


def test_congestion_by_place(spark, network):
    (segment,) = q.segment_speed_stats(spark, network, GOLDEN_AS_OF).collect()
    assert (segment.pings, segment.speeds, segment.bottlenecks) == (7, 7, 1)
    assert segment.segment_avg_speed_mps == pytest.approx(61 / 7)
    (cell,) = q.bottleneck_hotspot_cells(spark, network, GOLDEN_AS_OF).collect()
    assert (cell.bottleneck_pings, cell.routes) == (1, 1)


def test_latest_positions(spark, odd):
    assert rows(q.vehicle_latest_positions(spark, odd, GOLDEN_AS_OF)) == [
        ("v1", datetime(2024, 1, 10, 16, 9), "t1", "route1", 37.5, -121.9, None, 3)]


def test_ping_profile(spark, odd):
    assert rows(q.ping_quality_profile(spark, odd)) == [
        (datetime(2024, 1, 10, 16), 4, 1, 1, 1, 0, 1, 2, 0),
        (datetime(2024, 1, 10, 17), 1, 0, 1, 0, 1, 0, 0, 0)]


def test_trips_missing_from_the_timetable(spark, odd):
    assert rows(q.unscheduled_trip_pings(spark, odd, GOLDEN_AS_OF)) == [("route1", 2, 1, 1)]


def test_timetable_tables(spark, odd):
    assert rows(q.timetable_key_conflicts(spark, odd)) == [
        ("routes", "r2", 2, 1), ("stop_times", "t1#1", 2, 2), ("trips", "t1", 3, 2)]
    assert [tuple(r) for r in q.route_lookup(spark, odd).collect()] == [
        ("10", "r3"), ("9", "r1"), ("9", "r2"), (None, "r0")]
    assert rows(q.distinct_trips(spark, odd)) == [("t1", "s1", None), ("t1", "s2", 0)]


def test_points(spark, odd):
    assert rows(q.stop_points(spark, odd)) == [
        ("a", "A ", "POINT (-122 37.3)"), ("b", None, None)]
    assert [r[2] for r in rows(q.ping_points(spark, odd, GOLDEN_AS_OF))] == [
        "POINT (-121.9 37.3)", "POINT (-121.9 37.3)", "POINT (-121.9 37.5)"]
