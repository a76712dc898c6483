"""Thresholds, time rules and formatting at their edges."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from builders import frames, ping, utc
from transitlens.functions import (
    gtfs_time, percent_2dp, plain_number, round_micros_to_minutes_2dp, scheduled_instant,
)
from transitlens.operators import arrivals, congestion, network, staging


def test_gtfs_time_parsing(spark):
    df = spark.createDataFrame([(" 25:10:00",), ("7:05:00",), ("",), (None,), ("7:5:00",)], "t string")
    got = [r[0] for r in df.select(gtfs_time("t")).collect()]
    assert got == [timedelta(hours=25, minutes=10), timedelta(hours=7, minutes=5), None, None, None]


@pytest.mark.parametrize("day,time,expected", [
    ("2024-03-10", "08:00:00", datetime(2024, 3, 10, 15, 0)),
    ("2024-11-03", "08:00:00", datetime(2024, 11, 3, 16, 0)),
    ("2024-03-10", "02:30:00", datetime(2024, 3, 10, 10, 30)),
    ("2024-11-03", "01:30:00", datetime(2024, 11, 3, 9, 30)),
    ("2026-03-07", "26:30:00", datetime(2026, 3, 8, 10, 30)),
])
def test_scheduled_instant_daylight_saving(spark, day, time, expected):
    df = spark.createDataFrame([(day, time)], "d string, t string")
    (row,) = df.select(scheduled_instant(F.col("d").cast("date"), gtfs_time("t"))).collect()
    assert row[0] == expected


def test_exact_percent_rounding(spark):
    df = spark.createDataFrame([(23, 160), (1, 3), (2, 3), (0, 0), (1, 8)], "n long, d long")
    got = [r[0] for r in df.select(percent_2dp("n", "d")).collect()]
    assert got == [14.38, 33.33, 66.67, None, 12.5]


def test_median_minute_rounding(spark):
    df = spark.createDataFrame([(300_000.0,), (-300_000.0,), (299_999.5,), (60_300_000.0,)], "us double")
    got = [r[0] for r in df.select(round_micros_to_minutes_2dp("us")).collect()]
    assert got == [0.01, -0.01, 0.0, 1.01]


def test_plain_number(spark):
    df = spark.createDataFrame([(-122.0,), (37.299999237060547,), (1e-9,), (0.0001,), (-0.0,), (None,)], "x double")
    got = [r[0] for r in df.select(plain_number("x")).collect()]
    assert got == ["-122", "37.299999237", "0.000000001", "0.0001", "0", None]


def test_coordinate_validation_and_window(spark):
    as_of = utc(2024, 1, 11)
    edge = as_of - timedelta(hours=48)
    t = frames(spark, pings=[
        ping(edge, "a", 1), ping(edge - timedelta(microseconds=1), "b", 1),
        ping(as_of + timedelta(hours=1), "c", 1),
        ping(edge, "d", 1, lat=None), ping(edge, "e", 1, lat=float("nan")),
        ping(edge, "f", 1, lon=0.0), ping(edge, "g", 1, lat=95.0),
        ping(edge, "", 1), ping(edge, "h", 1, route=""), ping(edge, "i", None),
    ])
    staged = {r["trip_id"] for r in staging.stage_pings(t["pings"], as_of).collect()}
    assert staged == {"a", "c", "g", "", "h", "i"}
    live = {r["trip_id"] for r in staging.in_service_pings(t["pings"], as_of).collect()}
    assert live == {"a", "c", "g", "h"}


def test_nan_speed_becomes_null(spark):
    as_of = utc(2024, 1, 11)
    t = frames(spark, pings=[ping(as_of, "a", 1, speed=float("nan"))])
    (row,) = staging.stage_pings(t["pings"], as_of).collect()
    assert row["vehicle_speed_mps"] is None


def _delays(spark, pings, stop_times, as_of):
    t = frames(spark, pings=pings, stop_times=stop_times)
    return arrivals.arrival_delays_frame(t["pings"], t["stop_times"], as_of)


def test_after_midnight_trips(spark):
    as_of = utc(2024, 1, 12)
    # 01:10 local on 2024-01-11 is 09:10 UTC; 23:58 local on 2024-01-10 is 07:58 UTC.
    d = _delays(spark, [ping(utc(2024, 1, 11, 9, 10), "late", 1),
                        ping(utc(2024, 1, 11, 7, 58), "early", 1)],
                [("late", "25:10:00", "25:10:00", "s", 1), ("early", "24:05:00", "24:05:00", "s", 1)],
                as_of)
    got = {r["trip_id"]: r["delay_minutes"] for r in d.collect()}
    assert got == {"late": -1440.0, "early": -7.0}
    kept = {r["trip_id"] for r in arrivals.plausible_arrivals(d).collect()}
    assert kept == {"early"}


def test_plausible_bounds_are_inclusive(spark):
    as_of = utc(2024, 1, 12)
    sched = utc(2024, 1, 10, 16, 0)
    offsets = {"m30": -30.0, "p120": 120.0, "m3001": -30.01, "p12001": 120.01, "null": None}
    pings, stop_times = [], []
    for trip, minutes in offsets.items():
        seen = sched + timedelta(minutes=minutes or 0)
        pings.append(ping(seen, trip, 1))
        stop_times.append((trip, None if minutes is None else "08:00:00", None, "s", 1))
    d = _delays(spark, pings, stop_times, as_of)
    kept = {r["trip_id"] for r in arrivals.plausible_arrivals(d).collect()}
    assert kept == {"m30", "p120"}


def test_headway_ties_in_one_frame(spark):
    as_of = utc(2024, 1, 12)
    ts = utc(2024, 1, 10, 16, 0)
    t = frames(spark, pings=[ping(ts, "tB", 1), ping(ts, "tA", 1)],
               stop_times=[("tA", "08:00:00", None, "s", 1), ("tB", "08:00:00", None, "s", 1)])
    perf = arrivals.arrival_performance(t["pings"], t["stop_times"], as_of)
    got = {r["trip_id"]: r["actual_headway_minutes"] for r in perf.collect()}
    assert got == {"tA": None, "tB": 0.0}


def test_four_ping_segment_is_not_a_bottleneck(spark):
    as_of = utc(2024, 1, 12)
    ts = utc(2024, 1, 11, 12, 0)
    speeds = [0.3, 9.0, 9.0, 9.0]
    def run(values):
        t = frames(spark, pings=[ping(ts + timedelta(minutes=i), f"t{i}", 3, speed=s)
                                 for i, s in enumerate(values)],
                   routes=[("route1", "1", "Main", 3)])
        return {r["vehicle_speed_mps"]: (r["speed_z_score"], r["is_congestion_bottleneck"])
                for r in congestion.congestion_analysis(t["pings"], t["trips"], t["routes"],
                                                        as_of).collect()}
    four = run(speeds)
    assert four[0.3][0] == pytest.approx(-1.5) and four[0.3][1] is False
    assert run(speeds + [9.0])[0.3][1] is True


def test_null_speed_and_equal_speeds(spark):
    as_of = utc(2024, 1, 12)
    ts = utc(2024, 1, 11, 12, 0)
    t = frames(spark, pings=[ping(ts, "a", 3, speed=1.0), ping(ts, "b", 3, speed=5.0),
                             ping(ts, "c", 3, speed=None),
                             ping(ts, "d", 4, speed=2.0), ping(ts, "e", 4, speed=2.0)])
    rows = {r["trip_id"]: r for r in congestion.congestion_analysis(
        t["pings"], t["trips"], t["routes"], as_of).collect()}
    assert rows["c"]["speed_z_score"] is None and rows["c"]["is_congestion_bottleneck"] is False
    assert rows["d"]["speed_z_score"] == 0.0 and rows["e"]["speed_z_score"] == 0.0


def test_trip_with_two_shapes_doubles_pings(spark):
    as_of = utc(2024, 1, 12)
    t = frames(spark, pings=[ping(utc(2024, 1, 11), "t", 2)],
               trips=[("t", "route1", "s1", 0), ("t", "route1", "s2", 0), ("t", "route1", None, 1)])
    rows = congestion.congestion_analysis(t["pings"], t["trips"], t["routes"], as_of).collect()
    assert sorted(r["shape_id"] for r in rows) == ["s1", "s2"]


def test_shape_lines_order_and_single_points(spark):
    t = frames(spark, shape_points=[("s", 1.0, 2.0, 10), ("s", 3.0, 4.0, 9), ("s", 5.0, 6.0, 100),
                                    ("one", 1.0, 1.0, 1), (None, 1.0, 1.0, 1), (None, 2.0, 2.0, 2)])
    rows = network.build_shape_lines(t["shape_points"]).collect()
    assert [(r["shape_id"], r["geometry_wkt"]) for r in rows] == [
        ("s", "LINESTRING (4 3, 2 1, 6 5)")]


def test_scheduled_instants_explodes_dates(spark):
    t = frames(spark, stop_times=[("t", "08:00:00", None, "s", 1), ("t", None, None, "s", 2)])
    rows = network.scheduled_instants(t["stop_times"], [date(2026, 3, 7), date(2026, 3, 8)]).collect()
    assert sorted(r["scheduled_arrival_timestamp"] for r in rows) == [
        datetime(2026, 3, 7, 16, 0), datetime(2026, 3, 8, 15, 0)]


def test_overnight_matching_keeps_late_trips(spark):
    as_of = utc(2024, 1, 12)
    # 01:10 local on 2024-01-11 is 09:10 UTC, i.e. 25:10 of service day 2024-01-10.
    t = frames(spark, pings=[ping(utc(2024, 1, 11, 9, 10), "late", 1),
                             ping(utc(2024, 1, 11, 18, 0), "day", 1)],
               stop_times=[("late", "25:10:00", None, "s", 1), ("day", "10:00:00", None, "s", 1)])
    rows = {r["trip_id"]: r for r in arrivals.overnight_arrival_delays(
        t["pings"], t["stop_times"], as_of).collect()}
    assert rows["late"]["delay_minutes"] == 0.0 and rows["late"]["matched_previous_day"]
    assert str(rows["late"]["service_date"]) == "2024-01-10"
    assert rows["day"]["delay_minutes"] == 0.0 and not rows["day"]["matched_previous_day"]


def test_offsets_per_date_equal_per_row_conversion(spark):
    from transitlens.schemas import STOP_TIMES

    days = [date(2024, 3, 9), date(2024, 3, 10), date(2024, 3, 11),
            date(2024, 11, 2), date(2024, 11, 3), date(2024, 11, 4)]
    steps = range(0, 51 * 3600, 7 * 60 + 13)
    times = [f"{s // 3600}:{s % 3600 // 60:02d}:{s % 60:02d}" for s in steps]
    stop_times = spark.createDataFrame(
        [(f"t{i}", t, None, "s", 1) for i, t in enumerate(times)], STOP_TIMES)
    seen = spark.createDataFrame(
        [(f"t{i}", "r", 1, d, datetime(2024, 1, 1)) for i in range(len(times)) for d in days],
        "trip_id string, route_id string, stop_sequence int, service_date date, "
        "actual_arrival_timestamp timestamp")
    # The last date and times past 48:00 are outside, so both paths are exercised.
    grid = arrivals.match_schedule(seen, stop_times, dates=(days[0], days[-2]))
    exact = arrivals.match_schedule(seen, stop_times)
    key = ["trip_id", "service_date"]
    a = {tuple(r[k] for k in key): r["scheduled_arrival_timestamp"] for r in grid.collect()}
    b = {tuple(r[k] for k in key): r["scheduled_arrival_timestamp"] for r in exact.collect()}
    assert len(a) == len(times) * len(days) and a == b
