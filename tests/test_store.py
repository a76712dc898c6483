"""One store for batch jobs and streams; every frame and ping is made up for the test."""

from datetime import timedelta

import pytest
from builders import ping, utc

from transitlens.plans import jobs
from transitlens.schemas import LANDED_FILES, PINGS
from transitlens.sources import store as ping_store
from transitlens.sources.feed_proto import encode_feed
from transitlens.sources.store import append_pings, expire_pings, read_added, read_store
from transitlens.sources.tables import load_table
from transitlens.streaming import ingest

AS_OF = utc(2026, 3, 9, 12, 30)
CUTOFF = AS_OF - timedelta(hours=48)


def vehicles(spark, store):
    return sorted(r.vehicle_id for r in read_store(spark, store).collect())


def pings(spark, **times):
    return spark.createDataFrame([ping(t, "t", 1, vehicle=v) for v, t in times.items()], PINGS)


def frame(hour, vehicle):
    content = encode_feed("2.0", 1, [{"id": "1", "vehicle": {
        "position": {"latitude": 37.0, "longitude": -122.0}, "vehicle": {"id": vehicle}}}])
    return (f"vp_20260309T{hour:02d}0000Z.pb", utc(2026, 3, 9, hour), len(content), content)


def arriving(spark, folder):
    return spark.readStream.schema(LANDED_FILES).option("maxFilesPerTrigger", "1").parquet(folder)


def test_named_batch_replaces_itself(spark, tmp_path):
    store = str(tmp_path / "store")
    append_pings(pings(spark, old=AS_OF), store)
    for _ in range(2):
        append_pings(pings(spark, a=AS_OF, b=AS_OF - timedelta(hours=1)), store, "night")
    assert vehicles(spark, store) == ["a", "b", "old"]


def test_interrupted_expiry_keeps_live_pings(spark, tmp_path, monkeypatch):
    store = str(tmp_path / "store")
    append_pings(pings(spark, live=CUTOFF, stale=CUTOFF - timedelta(seconds=1),
                       gone=CUTOFF - timedelta(hours=2)), store, "mixed")
    append_pings(pings(spark, whole=CUTOFF - timedelta(minutes=5)), store, "stale")

    def stop(*_):
        raise RuntimeError("stopped")

    # Before the new folders are written, between them and the commit, and before the old ones go.
    for step in ("_add", "commit", "clear_folders"):
        with monkeypatch.context() as patch, pytest.raises(RuntimeError):
            patch.setattr(ping_store, step, stop)
            expire_pings(spark, store, AS_OF)
        assert "live" in vehicles(spark, store)
    expire_pings(spark, store, AS_OF)
    assert vehicles(spark, store) == ["live"]
    assert expire_pings(spark, store, AS_OF) == 0


def test_backlog_then_stream_fill_one_store(spark, tmp_path):
    store, folder, checkpoint = (str(tmp_path / n) for n in ("store", "landing", "checkpoint"))
    append_pings(pings(spark, kept=CUTOFF, expired=CUTOFF - timedelta(hours=1)), store)
    backlog = spark.createDataFrame([frame(7, "v7"), frame(8, "v8")], LANDED_FILES)
    spark.createDataFrame([frame(9, "v9")], LANDED_FILES).write.parquet(folder)
    for hour in (10, 11):                       # run again after each new file
        spark.createDataFrame([frame(hour, f"v{hour}")], LANDED_FILES).write.mode(
            "append").parquet(folder)
        jobs.fill_ping_store(spark, backlog, arriving(spark, folder), store, checkpoint, AS_OF)
    assert vehicles(spark, store) == ["kept", "v10", "v11", "v7", "v8", "v9"]


def test_new_checkpoint_on_a_filled_store_is_refused(spark, tmp_path):
    store, folder = str(tmp_path / "store"), str(tmp_path / "landing")
    spark.createDataFrame([frame(9, "v9")], LANDED_FILES).write.parquet(folder)
    ingest.stream_vehicle_frames(arriving(spark, folder), store, str(tmp_path / "a")).awaitTermination()
    with pytest.raises(Exception, match="filled by another stream"):
        ingest.stream_vehicle_frames(arriving(spark, folder), store,
                                     str(tmp_path / "b")).awaitTermination()
    assert vehicles(spark, store) == ["v9"]


def hourly(spark):
    """One ping in each of 64 hours, so the store holds them in as many files."""
    return pings(spark, **{f"v{i}": AS_OF - timedelta(hours=i) for i in range(64)})


def test_a_task_reads_few_stored_files(spark, tmp_path):
    store = str(tmp_path / "store")
    append_pings(hourly(spark), store)
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert read_store(spark, store).rdd.getNumPartitions() >= 16


def test_a_large_table_is_stored_by_many_tasks(spark, tmp_path):
    store = str(tmp_path / "store")
    rows = spark.createDataFrame([ping(AS_OF, "t", i) for i in range(64)], PINGS)
    rows.write.option("maxRecordsPerFile", "1").parquet(str(tmp_path / "pings.parquet"))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    append_pings(load_table(spark, str(tmp_path), "pings"), store)
    assert len(read_store(spark, store).inputFiles()) >= 16 and read_store(spark, store).count() == 64


def test_a_task_reads_few_added_files(spark, tmp_path):
    store = str(tmp_path / "store")
    added = append_pings(hourly(spark), store)
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert read_added(spark, store, added).rdd.getNumPartitions() >= 16
