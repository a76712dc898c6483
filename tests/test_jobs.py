"""Batch jobs publish whole versions and report what they wrote."""

from datetime import datetime

import pytest

from builders import GOLDEN_AS_OF, golden
from test_sources import FULL, _zip
from transitlens.operators.network import build_shape_lines
from transitlens.plans import jobs
from transitlens.schemas import LANDED_FILES
from transitlens.sources.publish import latest_version, read_published


def test_rebuild_marts_publishes_all_three(spark, tmp_path):
    t = golden(spark)
    out = str(tmp_path / "marts")
    result = jobs.rebuild_marts(spark, t["pings"], t["stop_times"], t["trips"], t["routes"],
                                build_shape_lines(t["shape_points"]), out, GOLDEN_AS_OF)
    assert {r["mart"]: r["rows"] for r in result.collect()} == {
        "otp_hourly": 2, "corridor_performance": 1, "feed_health": 7}
    first = latest_version(spark, out, "otp_hourly")
    jobs.rebuild_marts(spark, t["pings"], t["stop_times"], t["trips"], t["routes"],
                       build_shape_lines(t["shape_points"]), out, GOLDEN_AS_OF)
    second = latest_version(spark, out, "otp_hourly")
    assert second > first
    assert latest_version(spark, out, "feed_health") == second
    assert read_published(spark, out, "otp_hourly").count() == 2


def test_timetable_snapshot_is_all_or_nothing(spark, tmp_path):
    out = str(tmp_path / "network")
    archives = spark.createDataFrame([
        ("feeds/a/gtfs_1.zip", datetime(2026, 3, 1), 1, _zip(FULL)),
        ("feeds/a/gtfs_2.zip", datetime(2026, 3, 8), 1, _zip({"stops.txt": FULL["stops.txt"]})),
    ], LANDED_FILES)
    status = {r["path"]: r["status"] for r in jobs.load_timetable_archive(spark, archives, out).collect()}
    assert status == {"feeds/a/gtfs_1.zip": "loaded", "feeds/a/gtfs_2.zip": "rejected"}
    tables = {n: read_published(spark, out, n).count() for n in jobs.NETWORK_TABLES}
    assert tables == {"stops": 2, "routes": 1, "trips": 2, "stop_times": 2, "shapes": 1}
    with pytest.raises(ValueError):
        jobs.replace_network(spark, {"stops": spark.range(1)}, out)


def test_rebuild_marts_query_on_tables(spark, data_dir, tmp_path):
    from transitlens.plans import queries

    out = str(tmp_path / "marts")
    rows = {r["mart"]: r["rows"] for r in
            queries.rebuild_marts(spark, f"{data_dir}/sf0.001", out_root=out).collect()}
    assert set(rows) == {"otp_hourly", "corridor_performance", "feed_health"}
    assert rows["feed_health"] == read_published(spark, out, "feed_health").count() > 0
