"""Stored tables stay whole and small: replaced versions, partial results and repeated runs."""

import pytest
from builders import GOLDEN_AS_OF, golden
from pyspark.sql import functions as F
from test_sources import FULL, _zip

from transitlens.operators.network import build_shape_lines
from transitlens.plans import jobs
from transitlens.schemas import LANDED_FILES
from transitlens.sources import publish as publishing
from transitlens.sources.commits import LOG, live_folders, stored_folders
from transitlens.streaming.partials import add_partial, read_partials


def test_many_publishes_leave_one_version_and_its_reader(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "zone=west" / "marts")
    for n in range(12):
        publishing.publish(spark, root, {"a": spark.range(n), "b": spark.range(1)})
        publishing.remove_replaced(spark, root, keep=1)
        assert len(stored_folders(spark, f"{root}/a")) == min(n + 1, 2)
    assert len(list((tmp_path / "zone=west" / "marts" / LOG).glob("slot=*"))) == 8
    reader = publishing.read_published(spark, root, "a")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(publishing, "commit", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        publishing.publish(spark, root, {"a": spark.range(99)})
    publishing.remove_replaced(spark, root)
    assert reader.count() == publishing.read_published(spark, root, "a").count() == 11
    assert len(stored_folders(spark, f"{root}/a")) == 1


def test_lasting_tables_keep_all_versions(spark, tmp_path):
    root = str(tmp_path / "history")
    for _ in range(3):
        publishing.publish(spark, root, {"a": spark.range(2)}, lasting=True)
    publishing.remove_replaced(spark, root)
    assert len(publishing.committed_versions(spark, root, "a")) == 3


def test_rebuilds_leave_the_last_version_of_each_table(spark, tmp_path):
    t, out = golden(spark), str(tmp_path / "all")
    landed = spark.createDataFrame([("feeds/a/gtfs_1.zip", GOLDEN_AS_OF, 1, _zip(FULL))], LANDED_FILES)
    for _ in range(2):
        held = jobs.rebuild_and_tidy(spark, landed, t["pings"], t["stop_times"], t["trips"], t["routes"],
                                     build_shape_lines(t["shape_points"]), out, GOLDEN_AS_OF)
    at = GOLDEN_AS_OF.replace(tzinfo=None)
    assert sorted(map(tuple, held.collect())) == [
        ("corridor_performance", at, 1), ("feed_health", at, 7), ("otp_hourly", at, 2), ("routes", at, 1),
        ("shapes", at, 1), ("stop_times", at, 2), ("stops", at, 2), ("trips", at, 2)]


def test_partial_results_are_merged_for_good(spark, tmp_path):
    out = str(tmp_path / "sums")

    def merge(rows):
        return rows.groupBy("k").agg(F.sum("n").alias("n"))

    def batch(i):
        return spark.createDataFrame([(i % 5, i), (7, 1)], "k long, n long")

    for i in range(45):
        add_partial(batch(i), out, i, merge, fan=3)
        if i % 10 == 0:
            add_partial(batch(i), out, i, merge, fan=3)         # a batch that Spark runs again
    got = dict(map(tuple, merge(read_partials(spark, out, batch(0))).collect()))
    assert got == {k: sum(range(k, 45, 5)) for k in range(5)} | {7: 45}
    # 45 is 1200 in base 3: one result over 27 batches and two over 9.
    assert len(live_folders(spark, out)) == 3 and stored_folders(spark, out) == set(live_folders(spark, out))
