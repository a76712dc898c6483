"""Corridor speeds and vehicle counts kept for months as mergeable sketches.

Each hour adds one row per corridor, whatever the number of its pings: an exact
count, a quantile sketch of the speeds and a distinct-count sketch of the
vehicles.  Sketches of any hours merge, so any span can be summed up long after
its pings have expired.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.functions import hour_start, ts_literal, utc_instant
from transitlens.operators.congestion import attach_trips
from transitlens.operators.staging import in_service_pings
from transitlens.settings import RETENTION, WORST_Q
from transitlens.sources.publish import committed_versions, publish

HISTORY = "corridor_speeds"
CORRIDOR = ["route_id", "shape_id", "direction_id"]
SPEED_ITEMS = 800       # of a quantile sketch: ranks err by about a third of a percent
VEHICLE_BITS = 13       # of a distinct-count sketch: counts err by about 1.2 percent


def whole_hours(as_of: datetime | str, retention: timedelta = RETENTION) -> list[datetime]:
    """Starts of the UTC hours that lie wholly in the window up to ``as_of``."""
    end, hour = utc_instant(as_of), timedelta(hours=1)
    start = (end - retention).replace(minute=0, second=0, microsecond=0)
    start += hour * (start < end - retention)
    return [start + i * hour for i in range((end - start) // hour)]


def read_history(spark: SparkSession, root: str) -> DataFrame | None:
    """All committed rows, or None before the first run.  An hour that two overlapping runs have
    added counts from the first one."""
    versions = committed_versions(spark, root, HISTORY)
    if not versions:
        return None
    rows = spark.read.option("basePath", f"{root}/{HISTORY}").parquet(
        *[f"{root}/{HISTORY}/v={v}" for v in versions])
    firsts = rows.groupBy("hour").agg(F.min("v").alias("v"))
    return rows.join(firsts, ["hour", "v"], "left_semi").drop("v")


def add_hours(spark: SparkSession, pings: DataFrame, trips: DataFrame, root: str, as_of: datetime | str,
              retention: timedelta = RETENTION) -> None:
    """Add every whole hour of the window up to ``as_of`` that the history lacks.

    An hour without pings is marked by a row that counts none.  The hours are
    committed together; repeating a run changes nothing.
    """
    known = read_history(spark, root)
    held = set() if known is None else {
        r[0] for r in known.select(F.unix_seconds("hour")).distinct().collect()}
    missing = [h for h in whole_hours(as_of, retention) if int(h.timestamp()) not in held]
    if not missing:
        return
    hours = spark.createDataFrame([(int(h.timestamp()),) for h in missing], "s long").select(
        F.timestamp_seconds("s").alias("hour"))
    seen = pings.filter((F.col("timestamp") >= ts_literal(missing[0])) & (F.col("timestamp") <= ts_literal(as_of)))
    live = (in_service_pings(seen, as_of, retention).filter("current_stop_sequence > 1")
            .withColumn("hour", hour_start("ping_timestamp")).join(F.broadcast(hours), "hour", "left_semi"))
    summed = attach_trips(live, trips).groupBy("hour", *CORRIDOR).agg(
        F.count("*").alias("pings"), F.hll_sketch_agg("vehicle_id", VEHICLE_BITS).alias("vehicles"),
        F.kll_sketch_agg_double("vehicle_speed_mps", SPEED_ITEMS).alias("speeds"))
    marks = hours.withColumn("pings", F.lit(0).cast("long"))
    publish(spark, root, {HISTORY: summed.unionByName(marks, allowMissingColumns=True)}, lasting=True)


def corridor_speeds(history: DataFrame, from_hour: datetime | str, to_hour: datetime | str,
                    worst_q: float = WORST_Q) -> DataFrame:
    """Pings, vehicles and speeds per corridor over the hours from ``from_hour`` until before ``to_hour``."""
    span = (F.col("hour") >= ts_literal(from_hour)) & (F.col("hour") < ts_literal(to_hour))
    merged = history.filter(span & (F.col("pings") > 0)).groupBy(*CORRIDOR).agg(
        F.sum("pings").alias("pings"), F.hll_sketch_estimate(F.hll_union_agg("vehicles")).alias("vehicles"),
        F.kll_merge_agg_double("speeds").alias("speeds"))

    def speed(share: float):
        return F.when(F.kll_sketch_get_n_double("speeds") > 0,
                      F.kll_sketch_get_quantile_double("speeds", F.lit(share)))

    return merged.select(*CORRIDOR, "pings", "vehicles", speed(0.5).alias("median_speed_mps"),
                         speed(worst_q).alias("worst_case_speed_mps"))
