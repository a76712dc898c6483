"""Damaged files, odd values and trips across midnight, in made-up input."""

import io
import zipfile
from datetime import datetime

import pytest
from builders import frames, ping, utc

from transitlens.operators import arrivals
from transitlens.plans import dashboard
from transitlens.sources import archives
from transitlens.sources import frames as feed
from transitlens.sources.feed_proto import encode_feed, feed_message_class


def archive(rows: int) -> bytes:
    """A made-up timetable archive with one large member."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for member in archives.GTFS_MEMBERS:
            names = [n for n, _ in archives.MEMBER_COLUMNS[member]]
            n = rows if member == "stops.txt" else 1
            lines = [",".join([str(i * 7919 % 1000003)] + ["1"] * (len(names) - 1)) for i in range(n)]
            zf.writestr(member, "\n".join([",".join(names), *lines]))
    return out.getvalue()


@pytest.mark.parametrize("rows", [300, 120_000])
def test_damaged_archive_gives_no_rows_and_stops_nothing(spark, rows):
    sound = archive(rows)
    data = []
    for k, at in enumerate((0.3, 0.6, 0.9)):
        bad = bytearray(sound)
        start = int(len(archive(rows)) * at * 0.9)
        bad[start:start + 40] = b"\xff" * 40
        data.append((f"f/{k}/a.zip", datetime(2024, 1, 1), bytes(bad)))
    data.append(("f/ok/a.zip", datetime(2024, 1, 1), sound))
    landed = spark.createDataFrame(
        data, "path string, modification_time timestamp, content binary")
    status = {r.path: r.status for r in archives.classify_archives(landed).collect()}
    assert status.pop("f/ok/a.zip") == "loaded" and set(status.values()) == {"rejected"}
    counts = archives.extract_archive_stops(landed).groupBy("path").count().collect()
    assert [tuple(r) for r in counts] == [("f/ok/a.zip", rows)]


def test_odd_frames_never_stop_decoding(spark):
    good = encode_feed("2.0", 1, [{"id": "1", "vehicle": {
        "vehicle": {"id": "v1"}, "current_stop_sequence": 4_000_000_000}}])
    text = encode_feed("2.0", 1, [{"id": "1", "vehicle": {"vehicle": {"id": "QQQQ"}}}])
    update = feed_message_class()()
    update.header.gtfs_realtime_version = "2.0"
    entity = update.entity.add(id="1")
    entity.trip_update.delay = 5                    # lacks its required trip
    header = encode_feed("2.0", 1, [])
    alert = header + b"\x12\x07\x0a\x011\x2a\x02\x0a\x05"      # an alert with a truncated body
    data = [(n, datetime(2024, 1, 1), len(c), c) for n, c in (
        ("good", good), ("text", text.replace(b"QQQQ", b"\xff\xfe\xff\xfe")),
        ("update", update.SerializePartialToString()), ("alert", alert))]
    landed = spark.createDataFrame(
        data, "path string, modification_time timestamp, length long, content binary")
    rows = feed.decode_vehicle_positions(landed).collect()
    assert [(r.vehicle_id, r.current_stop_sequence) for r in rows] == [("v1", None)]
    bad = {r.path: r.error for r in feed.quarantine_bad_frames(landed).collect()}
    assert set(bad) == {"text", "update", "alert"} and all(bad.values())


def test_waiting_across_midnight_is_one_arrival(spark):
    # 23:58 and 00:03 local on 2024-01-10/11; the stop is due at 23:59.
    t = frames(spark, pings=[ping(utc(2024, 1, 11, 7, 58), "t", 1), ping(utc(2024, 1, 11, 8, 3), "t", 1)],
               stop_times=[("t", "23:59:00", None, "s", 1)])
    rows = arrivals.overnight_arrival_delays(t["pings"], t["stop_times"], utc(2024, 1, 12)).collect()
    assert [(str(r.service_date), r.delay_minutes) for r in rows] == [("2024-01-10", -1.0)]


def test_coverage_leaves_out_trips_cut_by_the_window(spark):
    times = [("whole", "23:50:00", None, "a", 1), ("whole", "24:10:00", None, "b", 2),
             ("cut", "15:50:00", None, "a", 1), ("cut", "16:10:00", None, "b", 2)]
    # The window starts on 2024-01-10 at 00:00 UTC, which is 16:00 local on the 9th.
    t = frames(spark, pings=[ping(utc(2024, 1, 10, 7, 50), "whole", 1),
                             ping(utc(2024, 1, 10, 8, 10), "whole", 2),
                             ping(utc(2024, 1, 10, 0, 10), "cut", 2)], stop_times=times)
    rows = arrivals.trip_stop_coverage(t["pings"], t["stop_times"], utc(2024, 1, 12)).collect()
    assert [(r.trip_id, str(r.service_date), r.scheduled_stops, r.observed_stops,
             r.coverage_percentage) for r in rows] == [("whole", "2024-01-09", 2, 2, 100.0)]


def test_network_row_without_arrivals(spark):
    otp = spark.createDataFrame([], "route_id string, total_arrivals long, on_time_arrivals long")
    assert [tuple(r) for r in dashboard.overall_otp(otp).collect()] == [(None, 0, 0, None)]
