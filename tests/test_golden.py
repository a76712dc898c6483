"""The golden network: every model's values derived by hand."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from builders import GOLDEN_AS_OF, golden
from transitlens.operators import arrivals, congestion, staging
from transitlens.plans import dashboard, marts


@pytest.fixture(scope="module")
def net(spark):
    t = golden(spark)
    perf = arrivals.arrival_performance_frame(t["pings"], t["stop_times"], GOLDEN_AS_OF)
    cong = congestion.congestion_analysis(t["pings"], t["trips"], t["routes"], GOLDEN_AS_OF)
    return t, perf, cong


def test_arrival_performance(net):
    _, perf, _ = net
    rows = {r["trip_id"]: r for r in perf.collect()}
    assert sorted(rows) == ["trip1", "trip2", "trip3", "trip4", "trip5"]
    delays = {k: r["delay_minutes"] for k, r in rows.items()}
    assert delays == {"trip1": -1.0, "trip2": 1.0, "trip3": 5.0, "trip4": 5.5, "trip5": 40.0}
    heads = {k: r["actual_headway_minutes"] for k, r in rows.items()}
    assert heads == {"trip1": None, "trip2": 12.0, "trip3": 14.0, "trip4": 10.5, "trip5": 19.5}
    assert {r["stop_delay_iqr"] for r in rows.values()} == {4.5}
    assert rows["trip1"]["actual_arrival_timestamp"] == datetime(2024, 1, 10, 15, 59)


def test_anomaly_fence(net):
    _, perf, _ = net
    rows = arrivals.anomalous_arrivals(perf).collect()
    assert [(r["trip_id"], r["anomaly_fence_minutes"]) for r in rows] == [("trip5", 12.25)]


def test_congestion_scores(net):
    _, _, cong = net
    rows = {r["trip_id"] + str(r["local_ping_timestamp"]): r for r in cong.collect()}
    assert len(rows) == 7
    r5 = next(r for k, r in rows.items() if k.startswith("trip5"))
    assert r5["segment_avg_speed_mps"] == pytest.approx(8.714286, abs=1e-6)
    assert r5["segment_stddev_speed"] == pytest.approx(3.401680, abs=1e-6)
    assert r5["speed_z_score"] == pytest.approx(-2.267787, abs=1e-6)
    assert r5["is_congestion_bottleneck"] is True
    others = [r for k, r in rows.items() if not k.startswith("trip5")]
    assert all(r["speed_z_score"] == pytest.approx(0.377964, abs=1e-6) for r in others)
    assert not any(r["is_congestion_bottleneck"] for r in others)
    assert {r["shape_id"] for r in rows.values()} == {"shape1"}
    assert {r["route_short_name"] for r in rows.values()} == {"1"}


def test_otp_hourly(net):
    t, perf, cong = net
    rows = marts.otp_hourly(perf, cong, t["routes"]).orderBy("performance_hour").collect()
    got = [(r["performance_hour"].hour, r["total_arrivals"], r["on_time_arrivals"],
            r["anomalous_delay_count"], r["median_delay_minutes"], r["otp_percentage"],
            r["congestion_rate"]) for r in rows]
    assert got == [(15, 1, 1, 0, -1.0, 100.0, 0.0), (16, 4, 2, 1, 5.25, 50.0, 16.67)]
    assert {str(r["service_date"]) for r in rows} == {"2024-01-10"}


def test_corridor_performance(net):
    t, _, cong = net
    (row,) = marts.corridor_performance(cong, t["shape_points"]).collect()
    assert (row["total_tracked_pings"], row["bottleneck_incidents"],
            row["bottleneck_rate_percentage"]) == (7, 1, 14.29)
    assert row["median_speed_mps"] == 10.0
    assert row["worst_case_speed_mps"] == pytest.approx(9.1)
    assert row["geometry_wkt"] == "LINESTRING (-121.9 37.3, -122 37.5)"


def test_feed_health(net):
    t, _, _ = net
    live = staging.in_service_pings(t["pings"], GOLDEN_AS_OF)
    rows = marts.feed_health(live).collect()
    assert [r["seconds_since_last_ingest"] for r in rows] == [None, 60, 300, 360, 840, 600, 1200]
    assert [r["records_ingested"] for r in rows] == [1] * 7
    assert [r["active_reporting_vehicles"] for r in rows] == [1] * 7
    assert [r["ingestion_minute"].minute for r in rows if r["dbt_run_expected"]] == [5]
    outages = marts.feed_outages(marts.feed_health(live)).collect()
    assert [(r["gap_end"].minute, r["missing_minutes"]) for r in outages] == [
        (5, 4), (11, 5), (25, 13), (35, 9), (55, 19)]


def test_dashboard_rollups(spark, net):
    t, perf, cong = net
    otp = marts.otp_hourly(perf, cong, t["routes"])
    overall = {r["route_id"]: r for r in dashboard.overall_otp(otp).collect()}
    assert overall[None]["otp_percentage"] == 60.0
    assert overall["route1"]["total_arrivals"] == 5
    trend = dashboard.otp_trend(otp).orderBy("performance_hour").collect()
    assert [r["change_points"] for r in trend] == [None, -50.0]
    (stop,) = dashboard.stop_performance(perf, t["stops"]).collect()
    assert (stop["stop_name"], stop["arrivals"], stop["on_time_arrivals"],
            stop["median_delay_minutes"]) == ("Second St", 5, 3, 5.0)
    health = marts.feed_health(staging.in_service_pings(t["pings"], GOLDEN_AS_OF))
    (tot,) = dashboard.network_totals(spark, cong, otp, health, t["pings"], GOLDEN_AS_OF).collect()
    assert (tot["bottleneck_pings"], tot["severe_delays"], tot["pings_in_window"]) == (1, 1, 7)
    assert tot["mean_pings_per_minute"] == 1.0
    live = staging.in_service_pings(t["pings"], GOLDEN_AS_OF)
    (fleet,) = dashboard.fleet_status(live, GOLDEN_AS_OF).collect()
    assert fleet["active_vehicles"] == 1
    assert fleet["freshness_seconds"] == pytest.approx(7 * 3600 + 5 * 60)


def test_empty_fleet_status(spark):
    t = golden(spark)
    live = staging.in_service_pings(t["pings"].filter(F.lit(False)), GOLDEN_AS_OF)
    (row,) = dashboard.fleet_status(live, GOLDEN_AS_OF).collect()
    assert row["active_vehicles"] == 0 and row["latest_minute"] is None
