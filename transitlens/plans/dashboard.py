"""Queries behind the dashboard panels, over the models and marts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlens.functions import (
    minute_start, nan_to_null, percent_2dp, percent_cents, point_wkt,
    round_micros_to_minutes_2dp, seconds_between, ts_literal,
)
from transitlens.operators.staging import drop_invalid_coordinates, recent_pings
from transitlens.plans.marts import on_time
from transitlens.settings import RETENTION


def fleet_status(in_service: DataFrame, as_of: datetime | str) -> DataFrame:
    """Vehicles reporting in the latest minute, their mean position and the
    feed's freshness at ``as_of``.

    The latest minute is a scalar subquery over the same input, so the plan
    stays one query; with no pings the row holds nulls and 0 vehicles.
    """
    latest = in_service.agg(F.max("ping_timestamp")).scalar()
    recent = in_service.filter(F.col("ping_timestamp") >= minute_start(latest))
    agg = recent.agg(F.max("ping_timestamp").alias("_latest"),
                     F.count_distinct("vehicle_id").alias("active_vehicles"),
                     F.avg("vehicle_lat").alias("mean_latitude"),
                     F.avg("vehicle_lon").alias("mean_longitude"))
    return agg.select(
        minute_start("_latest").alias("latest_minute"), "active_vehicles",
        "mean_latitude", "mean_longitude",
        seconds_between(ts_literal(as_of), F.col("_latest")).alias("freshness_seconds"))


def overall_otp(otp: DataFrame) -> DataFrame:
    """On-time share per route plus one network row (route_id null), from
    summed counts.  The network row is there even without any arrival."""
    sums = [F.sum(c).alias(c) for c in ("total_arrivals", "on_time_arrivals")]
    routes = otp.groupBy("route_id").agg(*sums)
    network = routes.agg(*sums).select(
        F.lit(None).cast("string").alias("route_id"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("total_arrivals", "on_time_arrivals")])
    share = F.when(F.col("total_arrivals") > 0, percent_2dp("on_time_arrivals", "total_arrivals"))
    return routes.unionByName(network).select(
        "route_id", "total_arrivals", "on_time_arrivals", share.alias("otp_percentage"))


def otp_trend(otp: DataFrame) -> DataFrame:
    """Network on-time share per hour and its change from the previous hour.

    Changes are taken on whole hundredths, so they are exact to 2 places.
    The window runs over one row per reported hour of the window.
    """
    hourly = (otp.groupBy("performance_hour")
              .agg(F.sum("total_arrivals").alias("total_arrivals"),
                   F.sum("on_time_arrivals").alias("on_time_arrivals"))
              .withColumn("_cents", percent_cents("on_time_arrivals", "total_arrivals")))
    prev = F.lag("_cents").over(Window.orderBy("performance_hour"))
    return hourly.select(
        "performance_hour", "total_arrivals", "on_time_arrivals",
        (F.col("_cents") / F.lit(100.0)).alias("otp_percentage"),
        ((F.col("_cents") - prev) / F.lit(100.0)).alias("change_points"))


def bottleneck_corridors(corridors: DataFrame) -> DataFrame:
    """Corridors with at least one bottleneck, worst rate first."""
    return (corridors.filter(F.col("bottleneck_incidents") >= 1)
            .orderBy(F.col("bottleneck_rate_percentage").desc(),
                     F.col("bottleneck_incidents").desc(),
                     F.col("route_id").asc_nulls_last(), F.col("shape_id").asc_nulls_last(),
                     F.col("direction_id").asc_nulls_last()))


def stop_performance(performance: DataFrame, stops: DataFrame) -> DataFrame:
    """Per route and stop: arrivals, on-time share, median delay, stop name.

    ``performance`` carries the exact ``delay_us`` column.  Names join after
    aggregation; ``stops`` has one row per stop id.
    """
    agg = (performance.groupBy("route_id", "stop_id")
           .agg(F.count(F.lit(1)).alias("arrivals"),
                F.count_if(on_time()).alias("on_time_arrivals"),
                F.percentile("delay_us", 0.5).alias("_median_us")))
    names = stops.select("stop_id", "stop_name")
    return agg.join(names, "stop_id", "left").select(
        "route_id", "stop_id", "stop_name", "arrivals", "on_time_arrivals",
        percent_2dp("on_time_arrivals", "arrivals").alias("otp_percentage"),
        round_micros_to_minutes_2dp("_median_us").alias("median_delay_minutes"))


def route_daily_otp(performance: DataFrame) -> DataFrame:
    """On-time share per route and service date, from arrival counts."""
    agg = (performance.groupBy("route_id", "service_date")
           .agg(F.count(F.lit(1)).alias("total_arrivals"),
                F.count_if(on_time()).alias("on_time_arrivals")))
    return agg.select("route_id", "service_date", "total_arrivals", "on_time_arrivals",
                      percent_2dp("on_time_arrivals", "total_arrivals").alias("otp_percentage"))


def network_totals(spark: SparkSession, congestion: DataFrame, hourly: DataFrame,
                   health: DataFrame, pings: DataFrame, as_of: datetime | str,
                   retention: timedelta = RETENTION) -> DataFrame:
    """Headline figures as one row of scalar subqueries over the models.

    ``hourly`` has the arrivals per hour, which need no congestion model.
    """
    window_pings = recent_pings(drop_invalid_coordinates(pings), as_of, retention)
    return spark.range(1).select(
        congestion.agg(F.count_if("is_congestion_bottleneck")).scalar()
        .alias("bottleneck_pings"),
        hourly.agg(F.coalesce(F.sum("anomalous_delay_count"), F.lit(0)).cast("long")).scalar()
        .alias("severe_delays"),
        window_pings.agg(F.count(F.lit(1))).scalar().alias("pings_in_window"),
        health.agg(F.avg("records_ingested")).scalar().alias("mean_pings_per_minute"))


def vehicle_latest_positions(pings: DataFrame, as_of: datetime | str,
                             retention: timedelta = RETENTION) -> DataFrame:
    """Each vehicle's most recent valid position in the window.

    The maximum of a struct led by the timestamp is a partial aggregate, so a
    vehicle with many pings never gathers them in one task.
    """
    valid = recent_pings(drop_invalid_coordinates(pings), as_of, retention).filter(
        F.col("vehicle_id") != "")
    latest = F.max(F.struct(
        F.col("timestamp").alias("last_seen"), "trip_id", "route_id", "latitude",
        "longitude", nan_to_null("speed").alias("speed"), "current_stop_sequence"))
    return valid.groupBy("vehicle_id").agg(latest.alias("_p")).select(
        "vehicle_id", "_p.last_seen", "_p.trip_id", "_p.route_id", "_p.latitude",
        "_p.longitude", "_p.speed", "_p.current_stop_sequence")


def ping_points(staged: DataFrame) -> DataFrame:
    """Each staged ping with a ``POINT (lon lat)`` geometry."""
    return staged.select("ping_timestamp", "vehicle_id",
                         point_wkt("vehicle_lon", "vehicle_lat").alias("point_wkt"))


def approx_active_vehicles_per_minute(in_service: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per minute: exact row count and a HyperLogLog++ distinct-vehicle estimate.

    The sketch has a fixed size per minute whatever the fleet size; at
    ``rsd=0.01`` the estimate stays well within 5 % of the exact count.
    """
    return (in_service.groupBy(minute_start("ping_timestamp").alias("ingestion_minute"))
            .agg(F.count(F.lit(1)).alias("records_ingested"),
                 F.approx_count_distinct("vehicle_id", rsd).alias("approx_active_vehicles")))
