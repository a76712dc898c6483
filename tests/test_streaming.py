"""Streaming aggregates equal their batch forms, late rows included."""

import os
from datetime import timedelta

import pytest

from builders import ping, utc
from oracle import normalise
from transitlens.operators import arrivals, staging
from transitlens.plans import marts
from transitlens.schemas import PINGS, STOP_TIMES
from transitlens.sources.commits import live_folders
from transitlens.streaming import incremental, partials

BASE = utc(2026, 3, 7, 16, 0)


def _rows():
    rows = [ping(BASE + timedelta(minutes=m), f"t{m % 3}", 1 + m // 5, vehicle=f"v{m % 4}")
            for m in range(0, 30)]
    # A late ping for an early minute and trip stop, stored after newer rows.
    late = [ping(BASE + timedelta(minutes=1, seconds=-30), "t0", 1, vehicle="v9"),
            ping(BASE + timedelta(minutes=12), "t1", 3, vehicle="v1")]
    gap_filler = [ping(BASE + timedelta(minutes=45), "t2", 9)]
    return rows[:20] + late + rows[20:] + [ping(BASE + timedelta(minutes=50), "t2", 9)] + gap_filler


def _write_files(spark, folder, rows, files=4):
    os.makedirs(folder)
    size = -(-len(rows) // files)
    for i in range(files):
        part = rows[i * size:(i + 1) * size]
        path = os.path.join(folder, f"part-{i}")
        spark.createDataFrame(part, PINGS).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.rename(os.path.join(path, name), os.path.join(folder, f"{i:03d}.parquet"))
                os.utime(os.path.join(folder, f"{i:03d}.parquet"), (1_700_000_000 + i,) * 2)


@pytest.fixture()
def stream_dir(spark, tmp_path):
    folder = str(tmp_path / "pings")
    _write_files(spark, folder, _rows())
    return folder


def test_stream_per_minute_equals_batch(spark, stream_dir, tmp_path):
    got = incremental.stream_ingest_per_minute(spark, stream_dir, str(tmp_path / "out"),
                                               str(tmp_path / "ck"))
    pings = spark.createDataFrame(_rows(), PINGS)
    live = staging.in_service_pings(pings, utc(2030, 1, 1), retention=timedelta(days=3650))
    batch = marts.ingest_per_minute(live)
    assert normalise(got.collect()) == normalise(batch.collect())


def test_stream_outages_drop_filled_gaps(spark, stream_dir, tmp_path):
    got = incremental.stream_feed_outages(spark, stream_dir, str(tmp_path / "out"),
                                          str(tmp_path / "ck"))
    assert [(r["gap_start"].minute, r["gap_end"].minute, r["missing_minutes"])
            for r in got.orderBy("gap_end").collect()] == [(29, 45, 15), (45, 50, 4)]


def test_stream_arrivals_keep_earliest_sighting(spark, stream_dir, tmp_path):
    stop_times = spark.createDataFrame(
        [(f"t{t}", "08:00:00", None, f"s{q}", q) for t in range(3) for q in range(1, 10)], STOP_TIMES)
    got = incremental.stream_arrivals(spark, stream_dir, stop_times, str(tmp_path / "out"),
                                      str(tmp_path / "ck"))
    pings = spark.createDataFrame(_rows(), PINGS)
    batch = arrivals.arrival_delays(pings, stop_times, utc(2030, 1, 1),
                                    retention=timedelta(days=3650))
    assert normalise(got.collect()) == normalise(batch.collect())
    first = [r for r in got.collect() if r["trip_id"] == "t0" and r["stop_sequence"] == 1]
    assert first[0]["actual_arrival_timestamp"] == (BASE + timedelta(seconds=0)).replace(tzinfo=None)


def test_outages_are_the_same_with_several_files_in_a_batch(spark, stream_dir, tmp_path):
    out = str(tmp_path / "out")
    got = incremental.stream_feed_outages(spark, stream_dir, out, str(tmp_path / "ck"), files_per_batch=2)
    assert [r["missing_minutes"] for r in got.orderBy("gap_end").collect()] == [15, 4]
    assert live_folders(spark, out) == ["batches=0-0", "batches=1-1"]


def test_minutes_are_the_same_with_several_files_in_a_batch(spark, stream_dir, tmp_path):
    one, three = (incremental.stream_ingest_per_minute(
        spark, stream_dir, str(tmp_path / f"out{n}"), str(tmp_path / f"ck{n}"), files_per_batch=n)
        for n in (1, 3))
    assert normalise(one.collect()) == normalise(three.collect())
    assert len(live_folders(spark, str(tmp_path / "out3"))) == 2


def test_arrivals_are_the_same_with_several_files_in_a_batch(spark, stream_dir, tmp_path):
    stop_times = spark.createDataFrame([("t0", "08:00:00", None, "s1", 1), ("t1", "08:10:00", None, "s3", 3)],
                                       STOP_TIMES)
    one, three = (incremental.stream_arrivals(
        spark, stream_dir, stop_times, str(tmp_path / f"out{n}"), str(tmp_path / f"ck{n}"), files_per_batch=n)
        for n in (1, 3))
    assert normalise(one.collect()) == normalise(three.collect()) != []
    assert len(live_folders(spark, str(tmp_path / "out3"))) == 2


def test_a_batch_of_many_files_is_read_by_many_tasks(spark, tmp_path):
    folder, tasks = str(tmp_path / "pings"), []
    rows = spark.createDataFrame([ping(BASE, "t", i) for i in range(64)], PINGS)
    rows.write.option("maxRecordsPerFile", "1").parquet(folder)
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    (incremental.read_ping_stream(spark, folder, 64).writeStream
     .foreachBatch(lambda batch, _: tasks.append(batch.rdd.getNumPartitions()))
     .option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start()
     .awaitTermination())
    assert len(tasks) == 1 and tasks[0] >= 16


def test_stored_results_are_read_by_many_tasks(spark, tmp_path):
    out = str(tmp_path / "sightings")
    seen = incremental.sightings(spark.createDataFrame([ping(BASE, "t", i) for i in range(64)], PINGS))
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "1")
    try:
        partials.add_partial(seen, out, 0, incremental.merge_sightings)
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert partials.read_partials(spark, out, seen).rdd.getNumPartitions() >= 16
