"""On-time results kept beyond the ping store's retention window.

Each run adds the service days that have ended and lie wholly inside the
window.  The rows of a run are committed together, and readers see committed
runs only, so a day is in the history whole or not at all.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.functions import ts_literal
from transitlens.functions.timefns import utc_instant
from transitlens.operators import arrivals, congestion
from transitlens.plans import marts
from transitlens.settings import NETWORK_TZ, RETENTION
from transitlens.sources.publish import committed_versions, publish

HISTORY = "otp_history"


def whole_days(as_of: datetime | str, retention: timedelta = RETENTION,
               tz: str = NETWORK_TZ) -> list[date]:
    """Local days that lie, midnight to midnight, in the window up to ``as_of``."""
    zone, end = ZoneInfo(tz), utc_instant(as_of)
    start = end - retention

    def midnight(day: date) -> datetime:
        return utc_instant(datetime(day.year, day.month, day.day, tzinfo=zone))

    first = start.astimezone(zone).date()
    days = [first + timedelta(days=i) for i in range(retention.days + 2)]
    return [d for d in days if midnight(d) >= start and midnight(d + timedelta(days=1)) <= end]


def read_otp_history(spark: SparkSession, root: str) -> DataFrame | None:
    """All committed rows of the history, or None before the first run.

    A day that two overlapping runs have added counts from the first one.
    """
    versions = committed_versions(spark, root, HISTORY)
    if not versions:
        return None
    rows = spark.read.option("basePath", f"{root}/{HISTORY}").parquet(
        *[f"{root}/{HISTORY}/v={v}" for v in versions])
    firsts = rows.groupBy("service_date").agg(F.min("v").alias("v"))
    return rows.join(firsts, ["service_date", "v"], "left_semi").drop("v")


def export_otp_history(spark: SparkSession, pings: DataFrame, stop_times: DataFrame,
                       trips: DataFrame, routes: DataFrame, root: str, as_of: datetime | str,
                       retention: timedelta = RETENTION) -> DataFrame:
    """Add the completed service days that the history lacks; returns the history.

    Repeating a run changes nothing, and neither does a run that failed.
    """
    known = read_otp_history(spark, root)
    held = set() if known is None else {
        r[0] for r in known.select("service_date").distinct().collect()}
    missing = [d for d in whole_days(as_of, retention) if d not in held]
    if missing or known is None:
        seen = pings.filter(F.col("timestamp") <= ts_literal(as_of))
        otp = marts.otp_hourly(
            arrivals.arrival_performance_frame(seen, stop_times, as_of, retention,
                                               daily_baseline=True),
            congestion.congestion_analysis(seen, trips, routes, as_of, retention), routes)
        publish(spark, root, {HISTORY: otp.filter(F.col("service_date").isin(missing))
                              .withColumn("exported_at", ts_literal(as_of))}, lasting=True)
    return read_otp_history(spark, root)
