"""Expose the staging, model and mart DataFrames to SQL users as temp views."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from transitlens.operators import arrivals, congestion, staging
from transitlens.plans import marts
from transitlens.settings import RETENTION


def register_views(spark: SparkSession, pings: DataFrame, stop_times: DataFrame,
                   trips: DataFrame, routes: DataFrame, shape_points: DataFrame,
                   as_of: datetime | str, retention: timedelta = RETENTION) -> list[str]:
    """Register every model at one ``as_of`` as a temporary view; returns the
    view names.  Views are lazy: registering runs no job, and each SQL query
    computes what it needs from the inputs."""
    perf = arrivals.arrival_performance_frame(pings, stop_times, as_of, retention)
    cong = congestion.congestion_analysis(pings, trips, routes, as_of, retention, measured=False)
    live = staging.in_service_pings(pings, as_of, retention)
    views = {
        "stage_pings": staging.stage_pings(pings, as_of, retention),
        "stage_routes": staging.stage_routes(routes),
        "stage_stop_times": staging.stage_stop_times(stop_times),
        "arrival_performance": perf.select(*arrivals.ARRIVAL_PERFORMANCE_COLUMNS),
        "congestion_analysis": cong,
        "otp_hourly": marts.otp_hourly(perf, cong, routes),
        "corridor_performance": marts.corridor_performance(cong, shape_points),
        "feed_health": marts.feed_health(live),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
