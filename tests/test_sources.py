"""Landed frames, timetable archives, the ping store and publishing."""

import io
import math
import os
import zipfile
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from builders import utc
from transitlens.plans import jobs
from transitlens.schemas import LANDED_FILES, PINGS
from transitlens.sources import archives, frames
from transitlens.sources.feed_proto import encode_feed
from transitlens.sources.publish import publish, read_published
from transitlens.sources.store import append_pings, expire_pings, read_store
from transitlens.streaming import ingest

MOD = datetime(2026, 3, 9, 7, 0, 30)


def _frames(spark, items):
    rows = [(path, MOD, len(content), content) for path, content in items]
    return spark.createDataFrame(rows, LANDED_FILES)


def _sample_feed(ts=1_773_039_618):
    """A made-up feed: a full vehicle, one without ids, one without position
    and an entity without a vehicle."""
    return encode_feed("2.0", ts, [
        {"id": "1", "vehicle": {"trip": {"trip_id": "007", "route_id": "88"},
                                "position": {"latitude": 37.3, "longitude": -121.9,
                                             "bearing": 90.0, "speed": 2.2},
                                "current_stop_sequence": 4, "vehicle": {"id": "v1"}}},
        {"id": "2", "vehicle": {"position": {"latitude": 37.4, "longitude": float("nan"),
                                             "speed": 0.0}}},
        {"id": "3", "vehicle": {"vehicle": {"id": "v3"}}},
        {"id": "4"},
    ])


def test_decode_round_trip(spark):
    good = _sample_feed()
    empty = encode_feed("2.0", 1, [])
    df = _frames(spark, [("a/vp_20260309T070018Z.pb", good), ("a/empty.pb", empty),
                         ("a/vp_20260309T070118Z.pb", good[: len(good) // 2]),
                         ("a/noheader.pb", b"\x12\x00")])
    rows = sorted(frames.decode_vehicle_positions(df).collect(), key=lambda r: r["vehicle_id"])
    assert len(rows) == 3
    r1 = next(r for r in rows if r["vehicle_id"] == "v1")
    assert (r1["trip_id"], r1["route_id"], r1["current_stop_sequence"]) == ("007", "88", 4)
    assert r1["speed"] == 2.200000047683716 and r1["timestamp"] == datetime(2026, 3, 9, 7, 0, 18)
    r2 = next(r for r in rows if r["vehicle_id"] == "")
    assert math.isnan(r2["longitude"]) and r2["speed"] == 0.0 and r2["bearing"] is None
    assert (r2["trip_id"], r2["route_id"], r2["current_stop_sequence"]) == ("", "", None)
    r3 = next(r for r in rows if r["vehicle_id"] == "v3")
    assert r3["latitude"] is None and r3["speed"] is None
    bad = {r["path"] for r in frames.quarantine_bad_frames(df).collect()}
    assert bad == {"a/vp_20260309T070118Z.pb", "a/noheader.pb"}


def test_fetch_times(spark):
    df = _frames(spark, [("x/vp_20260309T070018Z.pb", b""), ("x/vp_upload_1.pb", b""),
                         ("x/vp_20261399T000000Z.pb", b"")])
    got = {r["path"]: (r["fetch_time"], r["landing_delay_seconds"])
           for r in frames.frame_fetch_times(df).collect()}
    assert got["x/vp_20260309T070018Z.pb"] == (datetime(2026, 3, 9, 7, 0, 18), 12.0)
    assert got["x/vp_upload_1.pb"] == (MOD, 0.0)
    assert got["x/vp_20261399T000000Z.pb"] == (MOD, 0.0)


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    return buf.getvalue()


# A made-up timetable archive with a BOM, CRLF line ends, reordered and extra
# columns, doubled quotes and leading-zero ids.
FULL = {
    "stops.txt": "﻿stop_name,stop_id,extra,stop_lat,stop_lon\r\n\"Main \"\"A\"\" St\",007,x,37.5,-122\r\n,008,y,,-121.9\r\n",
    "routes.txt": "route_id,route_short_name,route_long_name,route_type\nR1,1,Main,3\n",
    "trips.txt": "trip_id,route_id,shape_id,direction_id\nT1,R1,,0\nT2,R1,S1,1\n",
    "shapes.txt": "shape_id,shape_pt_lat,shape_pt_lon,shape_pt_sequence\nS1,37.5,-122,10\nS1,37.3,-121.9,9\nS2,1,1,1\n",
    "stop_times.txt": "trip_id,arrival_time,departure_time,stop_id,stop_sequence\nT1, 7:05:00,,007,1\nT1,,,008,2\n",
}


def test_archive_extraction(spark):
    partial = {k: v for k, v in FULL.items() if k != "stop_times.txt"}
    df = spark.createDataFrame([
        ("feeds/a/old.zip", datetime(2026, 3, 1), 1, _zip(FULL)),
        ("feeds/a/new.zip", datetime(2026, 3, 8), 1, _zip(FULL)),
        ("feeds/a/partial.zip", datetime(2026, 3, 9), 1, _zip(partial)),
        ("feeds/b/broken.zip", datetime(2026, 3, 9), 1, _zip(FULL)[:40]),
    ], LANDED_FILES)
    stops = archives.extract_archive_stops(df.filter(F.col("path") == "feeds/a/new.zip")).collect()
    assert [(r["stop_id"], r["stop_name"], r["stop_lat"]) for r in stops] == [
        ("007", 'Main "A" St', 37.5), ("008", None, None)]
    times = archives.extract_archive_stop_times(df).collect()
    assert {(r["path"], r["arrival_time"], r["stop_sequence"]) for r in times} == {
        ("feeds/a/old.zip", " 7:05:00", 1), ("feeds/a/old.zip", None, 2),
        ("feeds/a/new.zip", " 7:05:00", 1), ("feeds/a/new.zip", None, 2)}
    lines = archives.extract_archive_shape_lines(df.filter(F.col("path") == "feeds/a/new.zip"))
    assert [(r["shape_id"], r["geometry_wkt"]) for r in lines.collect()] == [
        ("S1", "LINESTRING (-121.9 37.3, -122 37.5)")]
    status = {r["path"]: (r["folder"], r["status"]) for r in archives.classify_archives(df).collect()}
    assert status == {"feeds/a/old.zip": ("feeds/a", "superseded"),
                      "feeds/a/new.zip": ("feeds/a", "loaded"),
                      "feeds/a/partial.zip": ("feeds/a", "rejected"),
                      "feeds/b/broken.zip": ("feeds/b", "rejected")}


def _pings(spark, times):
    return spark.createDataFrame(
        [(t, "v", "t", "r", 37.3, -121.9, 0.0, 1.0, 1) for t in times], PINGS)


def test_store_retention(spark, tmp_path):
    store = str(tmp_path / "store")
    as_of = utc(2026, 3, 9, 6, 30)
    cutoff = as_of - timedelta(hours=48)
    times = [cutoff, cutoff - timedelta(microseconds=1), cutoff - timedelta(hours=3),
             cutoff + timedelta(hours=5), as_of + timedelta(hours=1)]
    append_pings(_pings(spark, times), store)
    expire_pings(spark, store, as_of)
    kept = sorted(r["timestamp"] for r in read_store(spark, store).collect())
    naive = [t.replace(tzinfo=None) for t in (cutoff, cutoff + timedelta(hours=5),
                                              as_of + timedelta(hours=1))]
    assert kept == naive
    assert not any(p.startswith("ping_hour=2026-03-07-03") for p in os.listdir(store))
    assert expire_pings(spark, store, as_of) == 0


def test_publish_versions(spark, tmp_path):
    root = str(tmp_path / "marts")
    publish(spark, root, {"m": spark.range(3)})
    publish(spark, root, {"m": spark.range(5)})
    assert read_published(spark, root, "m").count() == 5


def test_ingest_job_appends_and_expires(spark, tmp_path):
    store = str(tmp_path / "store")
    append_pings(_pings(spark, [utc(2026, 3, 6, 0, 0), utc(2026, 3, 8, 12, 0)]), store)
    df = _frames(spark, [("a/vp_20260309T070018Z.pb", _sample_feed()),
                         ("a/vp_20260309T070118Z.pb", b"\x0a\x05")])
    kept = jobs.ingest_vehicle_frames(spark, df, store, utc(2026, 3, 9, 7, 1, 18)).collect()
    assert [r["vehicle_id"] for r in kept] == ["v1"]
    stored = sorted(str(r["timestamp"]) for r in read_store(spark, store).collect())
    assert stored == ["2026-03-08 12:00:00", "2026-03-09 07:00:18"]


def test_stream_ingest_survives_restart(spark, tmp_path):
    landing, store, ckpt = (str(tmp_path / n) for n in ("landing", "store", "ckpt"))
    os.makedirs(landing)
    feeds = [encode_feed("2.0", i, [{"id": "1", "vehicle": {
        "position": {"latitude": 37.0 + i, "longitude": -122.0}, "vehicle": {"id": f"v{i}"}}}])
        for i in range(4)]
    for i in range(2):
        with open(os.path.join(landing, f"vp_2026030{i + 1}T000000Z.pb"), "wb") as fh:
            fh.write(feeds[i])
    ingest.stream_vehicle_frames(
        ingest.read_frame_stream(spark, landing), store, ckpt).awaitTermination()
    for i in range(2, 4):
        with open(os.path.join(landing, f"vp_2026030{i + 1}T000000Z.pb"), "wb") as fh:
            fh.write(feeds[i])
    with open(os.path.join(landing, "vp_20260305T000000Z.pb"), "wb") as fh:
        fh.write(feeds[0][:5])
    ingest.stream_vehicle_frames(
        ingest.read_frame_stream(spark, landing), store, ckpt).awaitTermination()
    got = sorted(r["vehicle_id"] for r in read_store(spark, store).collect())
    # v0 was fetched more than 48 hours before the newest frame.
    assert got == ["v1", "v2", "v3"]


def test_ingest_without_valid_rows_returns_normally(spark, tmp_path):
    store = str(tmp_path / "fresh-store")
    empty = encode_feed("2.0", 1, [{"id": "1", "vehicle": {
        "position": {"latitude": 0.0, "longitude": -122.0}}}])
    df = _frames(spark, [("a/vp_20260309T070018Z.pb", empty), ("a/bad.pb", b"\x0a")])
    kept = jobs.ingest_vehicle_frames(spark, df, store, utc(2026, 3, 9, 8))
    assert kept.count() == 0
    assert read_store(spark, store).count() == 0


def test_scan_landed_frames_and_batch_callback(spark, tmp_path):
    landing = tmp_path / "landing" / "p00"
    landing.mkdir(parents=True)
    (landing / "vp_20260309T070018Z.pb").write_bytes(_sample_feed())
    (landing / "notes.txt").write_bytes(b"ignored")
    scanned = frames.scan_feed_frames(spark, str(tmp_path / "landing"))
    rows = scanned.select("path", "fetch_time").collect()
    assert len(rows) == 1 and rows[0]["fetch_time"] == datetime(2026, 3, 9, 7, 0, 18)
    assert frames.decode_vehicle_positions(scanned).count() == 3
    seen = []
    query = ingest.stream_vehicle_frames(
        ingest.read_frame_stream(spark, str(tmp_path / "landing")), str(tmp_path / "store"),
        str(tmp_path / "ck"),
        on_batch=lambda session, batch_id: seen.append(batch_id))
    query.awaitTermination()
    assert seen == [0]
    assert read_store(spark, str(tmp_path / "store")).count() == 1
