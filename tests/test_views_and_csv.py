"""SQL views over the models, and the Spark CSV reader for extracted feeds."""

from builders import GOLDEN_AS_OF, golden
from transitlens.operators.staging import normalize_network
from transitlens.plans.views import register_views
from transitlens.sources.tables import read_gtfs_table


def test_register_views(spark):
    t = golden(spark)
    names = register_views(spark, t["pings"], t["stop_times"], t["trips"], t["routes"],
                           t["shape_points"], GOLDEN_AS_OF)
    assert "otp_hourly" in names
    (row,) = spark.sql("SELECT sum(total_arrivals) AS n FROM otp_hourly").collect()
    assert row["n"] == 5
    (row,) = spark.sql("SELECT count(*) AS n FROM congestion_analysis "
                       "WHERE is_congestion_bottleneck").collect()
    assert row["n"] == 1


def test_read_gtfs_table(spark, tmp_path):
    folder = tmp_path / "feed"
    folder.mkdir()
    # A made-up stops file: BOM, CRLF, reordered and extra columns, doubled quotes.
    (folder / "stops.txt").write_bytes(
        "﻿stop_name,stop_id,extra,stop_lat,stop_lon\r\n"
        "\"Main \"\"A\"\" St\",007,x,37.5,-122\r\n,008,y,,-121.9\r\n".encode("utf-8"))
    (folder / "stop_times.txt").write_text(
        "trip_id,arrival_time,departure_time,stop_id,stop_sequence\nT1, 7:05:00,,007,01\n")
    stops = read_gtfs_table(spark, str(folder), "stops").collect()
    assert [(r["stop_id"], r["stop_name"], r["stop_lat"], r["stop_lon"]) for r in stops] == [
        ("007", 'Main "A" St', 37.5, -122.0), ("008", None, None, -121.9)]
    (st,) = read_gtfs_table(spark, str(folder), "stop_times").collect()
    assert (st["arrival_time"], st["departure_time"], st["stop_sequence"]) == (" 7:05:00", None, 1)


def test_normalize_network(spark):
    t = golden(spark)
    wide = t["routes"].withColumn("route_color", t["routes"]["route_type"])
    out = normalize_network({"routes": wide})["routes"]
    assert out.columns == ["route_id", "route_short_name", "route_long_name", "route_type"]
