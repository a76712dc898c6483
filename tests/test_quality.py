"""Data checks count seeded faults and pass on clean models."""

from datetime import datetime

from builders import GOLDEN_AS_OF, golden, ping, utc
from transitlens.operators import arrivals, congestion, quality, staging
from transitlens.plans import marts
from transitlens.schemas import PINGS
from transitlens.settings import TASK_BYTES, byte_setting
from transitlens.sources.tables import load_table


def _report(df):
    return {(r["model"], r["column_name"], r["check_name"]): r["failures"] for r in df.collect()}


def test_clean_golden_models_pass(spark):
    t = golden(spark)
    perf = arrivals.arrival_performance_frame(t["pings"], t["stop_times"], GOLDEN_AS_OF)
    cong = congestion.congestion_analysis(t["pings"], t["trips"], t["routes"], GOLDEN_AS_OF)
    report = _report(quality.quality_report(
        cong, marts.otp_hourly(perf, cong, t["routes"]),
        marts.corridor_performance(cong, t["shape_points"]),
        marts.feed_health(staging.in_service_pings(t["pings"], GOLDEN_AS_OF))))
    assert len(report) == 10 and set(report.values()) == {0}


def test_seeded_faults_are_counted(spark):
    cong = spark.createDataFrame([("v", True), (None, False), (None, None)],
                                 "vehicle_id string, is_congestion_bottleneck boolean")
    otp = spark.createDataFrame(
        [(datetime(2026, 3, 7, 8), 50.0, 101.0), (None, None, -1.0), (datetime(2026, 3, 7, 9), 90.0, None)],
        "performance_hour timestamp, otp_percentage double, congestion_rate double")
    corridors = spark.createDataFrame([("s1", "LINESTRING (0 0, 1 1)"), ("s2", "LINESTRING (0 0, 1 1)"),
                                       (None, None)], "shape_id string, geometry_wkt string")
    health = spark.createDataFrame([(None,), (datetime(2026, 3, 7),)], "ingestion_minute timestamp")
    report = _report(quality.quality_report(cong, otp, corridors, health))
    assert report == {
        ("congestion_analysis", "vehicle_id", "not_null"): 2,
        ("congestion_analysis", "is_congestion_bottleneck", "accepted_values"): 0,
        ("otp_hourly", "performance_hour", "not_null"): 1,
        ("otp_hourly", "congestion_rate", "not_null"): 1,
        ("otp_hourly", "otp_percentage", "not_null"): 1,
        ("otp_hourly", "congestion_rate", "range"): 2,
        ("corridor_performance", "shape_id", "not_null"): 1,
        ("corridor_performance", "geometry_wkt", "not_null"): 1,
        ("corridor_performance", "geometry_wkt", "unique"): 1,
        ("feed_health", "ingestion_minute", "not_null"): 1,
    }
    assert len(quality.warn_failures(quality.quality_report(cong, otp, corridors, health).collect())) == 9


def test_large_shuffles_are_read_in_small_parts(spark, tmp_path):
    rows = spark.createDataFrame([ping(utc(2026, 3, 7), "t", 1)] * 2, PINGS)
    rows.write.parquet(str(tmp_path / "pings.parquet"))
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    for given, used in (("64m", TASK_BYTES), ("1m", 1 << 20)):
        spark.conf.set(name, given)
        try:
            profile = quality.ping_quality_profile(load_table(spark, str(tmp_path), "pings")).first()
            assert byte_setting(spark, name, "64m") == used and profile.exact_repeat_rows == 1
        finally:
            spark.conf.unset(name)
