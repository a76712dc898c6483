"""Sketch-based queries stay within their stated error of the exact ones."""

import bisect

from pyspark.sql import functions as F

from transitlens.plans import queries

KEY = ["route_id", "route_short_name", "route_long_name", "shape_id", "direction_id"]


def test_approx_vehicles_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    exact = {r["ingestion_minute"]: (r["records_ingested"], r["active_reporting_vehicles"])
             for r in queries.feed_health(spark, root).collect()}
    approx = {r["ingestion_minute"]: (r["records_ingested"], r["approx_active_vehicles"])
              for r in queries.approx_active_vehicles_per_minute(spark, root).collect()}
    assert approx.keys() == exact.keys()
    for minute, (rows, vehicles) in exact.items():
        assert approx[minute][0] == rows
        assert abs(approx[minute][1] - vehicles) <= 0.05 * vehicles


def test_approx_corridor_speeds_rank_error(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    cong = queries.congestion_analysis(spark, root)
    speeds = {}
    for r in (cong.filter((F.col("current_stop_sequence") > 1) & F.col("vehicle_speed_mps").isNotNull())
              .select(*KEY, "vehicle_speed_mps").collect()):
        speeds.setdefault(tuple(r[k] for k in KEY), []).append(r["vehicle_speed_mps"])
    rows = queries.approx_corridor_speeds(spark, root).collect()
    assert rows
    for r in rows:
        values = sorted(speeds.get(tuple(r[k] for k in KEY), []))
        if not values:
            assert r["approx_median_speed_mps"] is None
            continue
        n = len(values)
        for q, col in ((0.5, "approx_median_speed_mps"), (0.15, "approx_worst_case_speed_mps")):
            v = r[col]
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v) - 1
            target = q * (n - 1)
            assert v in values
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
