"""Plan shape: filters and column pruning reach the Parquet scan."""

import contextlib
import io
import math

import pytest
from builders import GOLDEN_AS_OF, golden
from pyspark.sql import functions as F

from transitlens.operators import (
    arrivals, congestion, line_stretches,
)
from transitlens.plans import queries
from transitlens.plans.views import register_views
from transitlens.sources.tables import load_table


def _physical(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_window_filter_and_pruning_reach_the_scan(spark, data_dir):
    staged = queries.in_service_pings(spark, f"{data_dir}/sf0.001")
    plan = _physical(staged)
    assert "PushedFilters" in plan and "GreaterThanOrEqual(timestamp" in plan
    assert "IsNotNull(current_stop_sequence)" in plan
    health = queries._health(spark, f"{data_dir}/sf0.001", None)
    scan = [line for line in _physical(health).splitlines() if line.startswith("ReadSchema")]
    assert scan and all("bearing" not in line and "speed" not in line for line in scan)


def test_network_totals_hold_one_congestion_model(spark, data_dir):
    plan = _physical(queries.network_totals(spark, f"{data_dir}/sf0.001"))
    # The model places each ping by its trip's direction, so it reads the trips once.
    assert sum(line.startswith("ReadSchema") and "direction_id" in line for line in plan.splitlines()) == 1


def test_arrival_model_reads_the_pings_once(spark, data_dir):
    pings, stop_times = (load_table(spark, f"{data_dir}/sf0.001", n) for n in ("pings", "stop_times"))
    model = arrivals.arrival_performance_frame(pings, stop_times, "2026-03-09T00:00:00Z", daily_baseline=True)
    scans = [line for line in _physical(model).splitlines() if line.startswith("ReadSchema")]
    assert len(scans) == 2                                   # the pings and the timetable, once each


def test_arrivals_without_a_stop_have_no_spread(spark):
    t = golden(spark)
    nowhere = t["stop_times"].withColumn("stop_id", F.lit(None).cast("string"))
    rows = arrivals.arrival_performance_frame(t["pings"], nowhere, GOLDEN_AS_OF, daily_baseline=True).collect()
    assert {(r.stop_iqr_us, r.p75_us) for r in rows} == {(0.0, None)} and len(rows) == 5


def test_registering_views_runs_no_job(spark):
    t = golden(spark)
    spark.sparkContext.setJobGroup("views", "")
    register_views(spark, t["pings"], t["stop_times"], t["trips"], t["routes"], t["shape_points"], GOLDEN_AS_OF)
    assert list(spark.sparkContext.statusTracker().getJobIdsForGroup("views")) == []


def _grid_joins(plan):
    """The kinds of join that have a grid cell among their keys."""
    parts = [part.splitlines() for part in plan.split("\n\n")]
    return {p[0].split()[1] for p in parts if "Join" in p[0] and any("keys" in x and "cell#" in x for x in p)}


def _stored(spark, df, folder):
    """The table as read from a file, whose size Spark knows."""
    df.write.parquet(str(folder))
    return spark.read.parquet(str(folder))


def test_stretches_do_not_send_the_grid_whole_to_every_task(spark, tmp_path):
    t = golden(spark)
    points = _stored(spark, t["shape_points"], tmp_path / "points")
    flagged = congestion.congestion_analysis(t["pings"], t["trips"], t["routes"], GOLDEN_AS_OF)
    rows = line_stretches.bottleneck_line_stretches(flagged, points)
    assert _grid_joins(_physical(rows)) == {"SortMergeJoin"}
