"""Transfers, reachability, retimed timetables and crawling stretches against plain Python."""

import heapq
import math
from collections import defaultdict
from datetime import timedelta
from statistics import median

import pytest
from builders import frames, utc

from transitlens.operators import congestion, line_stretches, trip_matching
from transitlens.plans import speed_history
from transitlens.sources.tables import load_table

AS_OF = utc(2024, 1, 12)          # local time is UTC - 8


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def seconds(text):
    parts = (text or "").strip().split(":")
    return sum(int(p) * u for p, u in zip(parts, (3600, 60, 1))) if len(parts) == 3 else None


def planar(lat, lon, from_lat, from_lon):
    return math.hypot(lat - from_lat, (lon - from_lon) * math.cos(math.radians(from_lat))) * 111_320


def test_stretches_equal_every_segment(spark, root):
    tables = [load_table(spark, root, n) for n in ("pings", "trips", "routes", "shape_points")]
    as_of = tables[0].agg({"timestamp": "max"}).first()[0]
    flagged = congestion.congestion_analysis(*tables[:3], as_of)
    lines = defaultdict(list)
    for r in tables[3].filter("shape_id is not null").collect():
        lines[r.shape_id].append((r.shape_pt_sequence, r.shape_pt_lat, r.shape_pt_lon))
    expected = defaultdict(lambda: [0, 0, []])
    for r in flagged.filter("shape_id is not null").collect():
        points = sorted(lines.get(r.shape_id, []))
        if len(points) < 2:
            continue
        scale = 111_320 * math.cos(math.radians(points[0][1]))
        flat = [(lon * scale, lat * 111_320) for _, lat, lon in points]
        px, py, along, best = r.vehicle_lon * scale, r.vehicle_lat * 111_320, 0.0, (math.inf, 0)
        for (x, y), (u, v) in zip(flat, flat[1:]):
            length = math.hypot(u - x, v - y)
            part = max(0, min(1, ((px - x) * (u - x) + (py - y) * (v - y)) / length**2)) if length else 0
            away = math.hypot(x + part * (u - x) - px, y + part * (v - y) - py)
            best = min(best, (round(away, 6), along + part * length))
            along += length
        last = max(0, math.ceil(along / 500) - 1)
        row = expected[r.shape_id, min(int(best[1] // 500), last) if best[0] <= 200 else None]
        row[0] += 1
        row[1] += r.is_congestion_bottleneck
        row[2] += [r.vehicle_speed_mps] * (r.vehicle_speed_mps is not None)
    got = {(r.shape_id, r.stretch): r for r in line_stretches.bottleneck_line_stretches(
        flagged, tables[3]).collect()}
    assert {k: (r.pings, r.bottleneck_pings) for k, r in got.items()} == {
        k: (n, b) for k, (n, b, _) in expected.items()}
    for key, (_, _, speeds) in expected.items():
        assert got[key].median_speed_mps == (pytest.approx(median(speeds)) if speeds else None)


def test_stretch_ends(spark):
    points = [("l", 0.0, 0.0, 1), ("l", 0.0, 0.006, 2), ("l", 0.004, 0.006, 3), ("one", 1.0, 1.0, 1)]
    ends = line_stretches.stretch_ends(line_stretches.planar_segments(
        frames(spark, shape_points=points)["shape_points"]), 500.0).orderBy("stretch").collect()
    assert [r.stretch for r in ends] == [0, 1, 2]               # 668 m east, then 445 m north
    degrees = 500 / 111_320
    assert ends[0].end == ends[1].start and ends[0].end.lon == pytest.approx(degrees)
    assert (ends[1].end.lat, ends[1].end.lon) == pytest.approx((2 * degrees - 0.006, 0.006))
    assert (ends[2].end.lat, ends[2].end.lon) == pytest.approx((0.004, 0.006))


def test_hidden_trip_ids_are_found_again(spark, data_dir):
    tables = {n: load_table(spark, f"{data_dir}/sf0.01", n) for n in ("pings", "stop_times", "trips", "stops")}
    as_of = tables["pings"].agg({"timestamp": "max"}).first()[0]
    hidden = tables["pings"].selectExpr(*[
        "case when trip_id != '' then 'new-' || trip_id else trip_id end as trip_id" if c == "trip_id" else c
        for c in tables["pings"].columns])
    found = trip_matching.match_unscheduled_trips(
        hidden, tables["stop_times"], tables["trips"], tables["stops"], as_of).collect()
    ways, starts = defaultdict(set), defaultdict(lambda: math.inf)
    for r in tables["trips"].collect():
        ways[r.trip_id].add(r.direction_id)
    for r in tables["stop_times"].filter("arrival_time is not null").collect():
        starts[r.trip_id] = min(starts[r.trip_id], seconds(r.arrival_time))
    pairs = [(r.trip_id[4:], r.matched_trip_id) for r in found if r.trip_id[4:] in starts]
    same_way = [(a, b) for a, b in pairs if ways[a] & ways[b]]
    assert len(pairs) > 300 and len(same_way) >= 0.95 * len(pairs)
    assert sum(abs(starts[a] - starts[b]) <= 600 for a, b in same_way) >= 0.75 * len(pairs)


def test_speed_history_outlives_its_pings(spark, data_dir, tmp_path):
    root, out = f"{data_dir}/sf0.01", str(tmp_path / "speeds")
    pings, trips = load_table(spark, root, "pings"), load_table(spark, root, "trips")
    for run in (utc(2026, 3, 7, 9), utc(2026, 3, 8, 9), utc(2026, 3, 8, 9), utc(2026, 3, 9, 6, 30)):
        speed_history.add_hours(spark, pings, trips, out, run)
    first, last = utc(2026, 3, 6, 18), utc(2026, 3, 9, 6)
    got = speed_history.corridor_speeds(speed_history.read_history(spark, out), first, last).collect()
    placed = congestion.attach_trips(speed_history.in_service_pings(pings, last, timedelta(days=9)), trips)
    groups = defaultdict(list)
    for r in placed.filter("current_stop_sequence > 1").filter(
            placed.ping_timestamp.between(first, last - timedelta(microseconds=1))).collect():
        groups[r.route_id, r.shape_id, r.direction_id].append((r.vehicle_id, r.vehicle_speed_mps))
    assert len(got) == len(groups) > 5
    for r in got:
        rows = groups[r.route_id, r.shape_id, r.direction_id]
        vehicles, speeds = {v for v, _ in rows}, sorted(s for _, s in rows if s is not None)
        assert r.pings == len(rows) and abs(r.vehicles - len(vehicles)) <= max(1, 0.05 * len(vehicles))
        for value, share in ((r.median_speed_mps, 0.5), (r.worst_case_speed_mps, 0.15)):
            slack = 0.01 * len(speeds) + 1
            assert sum(s < value for s in speeds) - slack <= share * len(speeds) <= sum(
                s <= value for s in speeds) + slack and value in speeds
