"""Timetable reloads, agencies that share ids, and the on-time history.

Every archive, id and time here is made up for the test.
"""

import io
import zipfile
from datetime import date, timedelta

from builders import GOLDEN_AS_OF, golden, utc

from transitlens.plans import history, jobs, timetables
from transitlens.schemas import LANDED_FILES
from transitlens.sources.publish import latest_version


def archive(stop_times, routes="R,1,Main,3", trips="a,R,S,0\nb,R,S,0\nc,R,S,0\nd,R,S,0"):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as zf:
        zf.writestr("stops.txt", "stop_id,stop_name,stop_lat,stop_lon\nx,X,37,-122\n")
        zf.writestr("routes.txt", f"route_id,route_short_name,route_long_name,route_type\n{routes}\n")
        zf.writestr("trips.txt", f"trip_id,route_id,shape_id,direction_id\n{trips}\n")
        zf.writestr("shapes.txt", "shape_id,shape_pt_lat,shape_pt_lon,shape_pt_sequence\nS,37,-122,1\n")
        zf.writestr("stop_times.txt", "trip_id,arrival_time,departure_time,stop_id,stop_sequence\n"
                    + "\n".join(stop_times) + "\n")
    return out.getvalue()


def landed(spark, *files):
    return spark.createDataFrame([(p, utc(2026, 3, day), len(c), c) for p, day, c in files],
                                 LANDED_FILES)


def test_changes_between_timetables(spark):
    old = archive(["a,7:05:00,7:05:00,x,1", "b,8:00:00,8:00:00,x,1", "c,9:00:00,,x,1",
                   "odd,,9:00:00,x,1", "same,noon,,x,1", "gone,9:00:00,9:00:00,x,1"])
    new = archive(["a,07:05:00, 7:05:00,x,1", "a,07:05:00,07:05:00,x,1",
                   "b,8:00:00,8:00:00,y,1", "c,9:00:00,9:01:00,x,1", "d,9:00:00,9:00:00,x,1",
                   "odd,noon,9:00:00,x,1", "same, noon,,x,1"])
    files = landed(spark, ("f/1/older.zip", 1, archive(["a,1:00:00,1:00:00,z,1"])),
                   ("f/1/old.zip", 2, old), ("f/1/new.zip", 3, new), ("f/1/bad.zip", 4, b"no"),
                   ("f/2/first.zip", 1, archive(["a,7:05:00,7:05:00,x,1"])))
    got = sorted(tuple(r) for r in timetables.timetable_changes(files).collect())
    assert got == [("f/1", "b", "rerouted"), ("f/1", "c", "retimed"), ("f/1", "d", "added"),
                   ("f/1", "gone", "removed"), ("f/1", "odd", "retimed"), ("f/2", "a", "added")]


def test_agencies_sharing_ids_stay_apart(spark, tmp_path):
    root = str(tmp_path)
    files = landed(
        spark, ("f/1/a.zip", 1, archive(["a,7:05:00, 7:06:00,x,1", "a,25:10:00,,y,2"])),
        ("f/2/a.zip", 1, archive(["a,5:00:00,5:00:00,q,1"], "R,2,Other,3\nidle,9,Idle,3", "a,R,S,0")))
    jobs.load_timetable_archive(spark, files, root)
    got = timetables.agency_route_service(spark, root, latest_version(spark, root, "routes"))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("f/1", "R", "1", 4, 2, 25560, 90600), ("f/2", "R", "2", 1, 1, 18000, 18000),
        ("f/2", "idle", "9", 0, 0, None, None)]


def test_whole_days_follow_daylight_saving():
    assert history.whole_days(utc(2026, 3, 9, 9)) == [date(2026, 3, 8)]
    assert history.whole_days(utc(2026, 3, 9, 6, 59)) == [date(2026, 3, 7)]
    assert history.whole_days(utc(2026, 3, 9, 7)) == [date(2026, 3, 7), date(2026, 3, 8)]


def test_history_takes_each_day_once(spark, tmp_path):
    t = golden(spark)
    tables = [t[n] for n in ("pings", "stop_times", "trips", "routes")]
    run = [GOLDEN_AS_OF, *[GOLDEN_AS_OF + timedelta(hours=h) for h in (9, 9, 10)]]
    sizes, rows = [], []
    for as_of in run:                         # 2024-01-10 ends at 08:00 UTC on the 11th
        rows = history.export_otp_history(spark, *tables, str(tmp_path), as_of).collect()
        sizes.append(sum(r.total_arrivals for r in rows))
    assert sizes[0] == 0 and sizes[1] > 0 and len(set(sizes[1:])) == 1
    assert {r.exported_at for r in rows} == {run[1].replace(tzinfo=None)}
