"""The three marts and the corridor and congestion rollups behind them.

* ``otp_hourly``            on-time performance per UTC hour, date and route
* ``corridor_performance``  congestion and speeds per corridor, with geometry
* ``feed_health``           pings and vehicles per minute, with feed gaps

Aggregates run before the joins that decorate them (names, geometry), so the
decorating joins see one row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlens.functions import (
    hour_start, local_hour, minute_start, percent_2dp, round_micros_to_minutes_2dp,
    service_date,
)
from transitlens.operators.arrivals import flag_anomalous_delays
from transitlens.operators.network import build_shape_lines
from transitlens.settings import (
    HOTSPOT_CELL_DEG, IQR_K, NETWORK_TZ, ON_TIME_MINUTES, RUN_MINUTE, WORST_Q,
)

_US_PER_MINUTE = 60_000_000

CORRIDOR = ["route_id", "route_short_name", "route_long_name", "shape_id", "direction_id"]


def on_time(delay_us_col: str = "delay_us",
            bounds: tuple[int, int] = ON_TIME_MINUTES):
    """Delay within the on-time bounds (inclusive), decided on microseconds."""
    lo, hi = bounds
    return F.col(delay_us_col).between(lo * _US_PER_MINUTE, hi * _US_PER_MINUTE)


def hourly_congestion(congestion: DataFrame) -> DataFrame:
    """Pings and bottlenecks per UTC hour and route, first stops included."""
    return (congestion
            .groupBy(hour_start("local_ping_timestamp").alias("congestion_hour"), "route_id")
            .agg(F.count(F.lit(1)).alias("total_pings"),
                 F.count_if("is_congestion_bottleneck").alias("bottleneck_pings")))


def hourly_arrivals(performance: DataFrame, routes: DataFrame, iqr_k: float = IQR_K) -> DataFrame:
    """Arrivals per UTC hour, service date and route: all, on time and anomalous, and the median
    delay in microseconds."""
    named = flag_anomalous_delays(performance, iqr_k).join(
        routes.select("route_id", "route_short_name"), "route_id", "left")
    return (named.groupBy(hour_start("actual_arrival_timestamp").alias("performance_hour"),
                          "service_date", "route_id", "route_short_name")
            .agg(F.count(F.lit(1)).alias("total_arrivals"),
                 F.count_if(on_time()).alias("on_time_arrivals"),
                 F.count_if("is_anomalous").alias("anomalous_delay_count"),
                 F.percentile("delay_us", 0.5).alias("_median_us")))


def otp_hourly(performance: DataFrame, congestion: DataFrame, routes: DataFrame,
               iqr_k: float = IQR_K) -> DataFrame:
    """On-time mart per (UTC hour, service date, route, route short name).

    ``performance`` is the arrival model with its exact microsecond columns
    (:func:`~transitlens.operators.arrivals.arrival_performance_frame`).
    The congestion rate joins on route and hour; hours with pings but no
    arrival have no row, and hours with arrivals but no ping get null.
    """
    hourly = hourly_arrivals(performance, routes, iqr_k)
    cong = hourly_congestion(congestion).select(
        F.col("congestion_hour").alias("_c_hour"), F.col("route_id").alias("_c_route"),
        "total_pings", "bottleneck_pings")
    joined = hourly.join(
        cong, (hourly["route_id"] == cong["_c_route"])
        & (hourly["performance_hour"] == cong["_c_hour"]), "left")
    return joined.select(
        "performance_hour", "service_date", "route_id", "route_short_name",
        "total_arrivals", "on_time_arrivals", "anomalous_delay_count",
        round_micros_to_minutes_2dp("_median_us").alias("median_delay_minutes"),
        percent_2dp("on_time_arrivals", "total_arrivals").alias("otp_percentage"),
        percent_2dp("bottleneck_pings", "total_pings").alias("congestion_rate"))


def corridor_summary(congestion: DataFrame, worst_q: float = WORST_Q) -> DataFrame:
    """Per corridor, beyond first stops: pings, bottlenecks, their rate, and
    the exact median and ``worst_q`` speeds (null speeds count as pings).

    The exact percentile keeps one count per distinct speed and group and
    merges them after a map-side partial aggregate, so a busy corridor costs
    memory in its distinct speeds, not in its pings.
    """
    speed = F.col("vehicle_speed_mps")
    agg = (congestion.filter(F.col("current_stop_sequence") > 1)
           .groupBy(*CORRIDOR)
           .agg(F.count(F.lit(1)).alias("total_tracked_pings"),
                F.count_if("is_congestion_bottleneck").alias("bottleneck_incidents"),
                F.percentile(speed, [0.5, worst_q]).alias("_q")))
    return agg.select(
        *CORRIDOR, "total_tracked_pings", "bottleneck_incidents",
        percent_2dp("bottleneck_incidents", "total_tracked_pings")
        .alias("bottleneck_rate_percentage"),
        F.col("_q")[0].alias("median_speed_mps"),
        F.col("_q")[1].alias("worst_case_speed_mps"))


def corridor_performance(congestion: DataFrame, shape_points: DataFrame,
                         worst_q: float = WORST_Q) -> DataFrame:
    """Corridor mart: the corridor summary with its shape's WKT line.

    The geometry joins after aggregation; corridors without a shape id or
    with a shape lacking two points drop out (inner join).
    """
    lines = build_shape_lines(shape_points)
    return corridor_summary(congestion, worst_q).join(lines, "shape_id", "inner").select(
        *CORRIDOR, "total_tracked_pings", "bottleneck_incidents",
        "bottleneck_rate_percentage", "median_speed_mps", "worst_case_speed_mps",
        "geometry_wkt")


def approx_corridor_speeds(congestion: DataFrame, worst_q: float = WORST_Q,
                           accuracy: int = 10_000) -> DataFrame:
    """Corridor counts with sketch-based median and ``worst_q`` speeds.

    ``percentile_approx`` keeps a bounded quantile summary per group; with
    the default accuracy its rank error is at most n / 10000.
    """
    speed = F.col("vehicle_speed_mps")
    agg = (congestion.filter(F.col("current_stop_sequence") > 1)
           .groupBy(*CORRIDOR)
           .agg(F.count(F.lit(1)).alias("total_tracked_pings"),
                F.percentile_approx(speed, [0.5, worst_q], accuracy).alias("_q")))
    return agg.select(*CORRIDOR, "total_tracked_pings",
                      F.col("_q")[0].alias("approx_median_speed_mps"),
                      F.col("_q")[1].alias("approx_worst_case_speed_mps"))


def corridor_hourly_speeds(congestion: DataFrame, tz: str = NETWORK_TZ) -> DataFrame:
    """Per corridor and local hour of day, across days: pings, bottlenecks
    and median speed, for recurring rush-hour congestion."""
    return (congestion.filter(F.col("current_stop_sequence") > 1)
            .groupBy("route_id", "shape_id", "direction_id",
                     local_hour("local_ping_timestamp", tz).alias("local_hour"))
            .agg(F.count(F.lit(1)).alias("pings"),
                 F.count_if("is_congestion_bottleneck").alias("bottlenecks"),
                 F.percentile("vehicle_speed_mps", 0.5).alias("median_speed_mps")))


def congestion_by_time_of_day(congestion: DataFrame, tz: str = NETWORK_TZ) -> DataFrame:
    """Bottleneck count and rate per local date and local hour."""
    agg = (congestion
           .groupBy(service_date("local_ping_timestamp", tz).alias("local_date"),
                    local_hour("local_ping_timestamp", tz).alias("local_hour"))
           .agg(F.count(F.lit(1)).alias("total_pings"),
                F.count_if("is_congestion_bottleneck").alias("bottleneck_pings")))
    return agg.select("local_date", "local_hour", "total_pings", "bottleneck_pings",
                      percent_2dp("bottleneck_pings", "total_pings")
                      .alias("bottleneck_rate_percentage"))


def bottleneck_hotspot_cells(congestion: DataFrame,
                             cell: float = HOTSPOT_CELL_DEG) -> DataFrame:
    """Flagged pings per map-grid cell (south-west corner) and routes involved."""
    size = F.lit(float(cell))
    flagged = congestion.filter("is_congestion_bottleneck").select(
        F.floor(F.col("vehicle_lat") / size).alias("_i"),
        F.floor(F.col("vehicle_lon") / size).alias("_j"), "route_id")
    agg = flagged.groupBy("_i", "_j").agg(
        F.count(F.lit(1)).alias("bottleneck_pings"),
        F.count_distinct("route_id").alias("routes"))
    return agg.select((F.col("_i") * size).alias("cell_lat"),
                      (F.col("_j") * size).alias("cell_lon"),
                      "bottleneck_pings", "routes")


def repeated_corridor_geometries(corridors: DataFrame) -> DataFrame:
    """Geometries held by more than one corridor row (empty means the check passes)."""
    return (corridors.groupBy("geometry_wkt").agg(F.count(F.lit(1)).alias("corridors"))
            .filter(F.col("corridors") > 1))


def ingest_per_minute(in_service: DataFrame) -> DataFrame:
    """Per UTC minute with pings: rows, distinct vehicles and the latest ping."""
    return (in_service.groupBy(minute_start("ping_timestamp").alias("ingestion_minute"))
            .agg(F.count(F.lit(1)).alias("records_ingested"),
                 F.count_distinct("vehicle_id").alias("active_reporting_vehicles"),
                 F.max("ping_timestamp").alias("latest_ping_in_minute")))


def ingest_gaps(minutes: DataFrame, run_minute: int = RUN_MINUTE) -> DataFrame:
    """Whole seconds since the previous non-empty minute, and the run flag.

    The window has no partition key: its input is one row per non-empty
    minute of the retention window (at most 2,881 rows for 48 hours), so a
    single task is the right size.
    """
    w = Window.orderBy("ingestion_minute")
    prev = F.lag("ingestion_minute").over(w)
    gap = (F.unix_seconds(F.col("ingestion_minute")) - F.unix_seconds(prev)).cast("int")
    return minutes.select(
        "ingestion_minute", "records_ingested", "active_reporting_vehicles",
        "latest_ping_in_minute", gap.alias("seconds_since_last_ingest"),
        (F.minute("ingestion_minute") == run_minute).alias("dbt_run_expected"))


def feed_health(in_service: DataFrame, run_minute: int = RUN_MINUTE) -> DataFrame:
    """Feed-health mart: per-minute ingest with gaps, sorted by minute."""
    return ingest_gaps(ingest_per_minute(in_service), run_minute).orderBy("ingestion_minute")


def feed_outages(health: DataFrame, min_gap_seconds: int = 120) -> DataFrame:
    """Stretches without in-service pings longer than ``min_gap_seconds``."""
    gap = F.col("seconds_since_last_ingest")
    return (health.filter(gap > min_gap_seconds)
            .select((F.col("ingestion_minute") - F.make_dt_interval(secs=gap))
                    .alias("gap_start"),
                    F.col("ingestion_minute").alias("gap_end"),
                    (F.call_function("div", gap, F.lit(60)) - 1).cast("long")
                    .alias("missing_minutes")))


def segment_bottleneck_stops(congestion: DataFrame, stop_times: DataFrame,
                             stops: DataFrame) -> DataFrame:
    """Bottlenecks per route segment with the stop the vehicles head to.

    A ping's stop is the timetable stop of its trip at its sequence; each
    distinct (trip, sequence, stop) assignment counts once, so a repeated
    timetable row does not double the pings.  Pings of unscheduled trips have
    no stop and are left out.  Counts aggregate before the stop names join.
    """
    assigned = stop_times.select(F.col("trip_id"), F.col("stop_sequence").alias(
        "current_stop_sequence"), "stop_id").distinct()
    placed = congestion.join(assigned, ["trip_id", "current_stop_sequence"], "inner")
    agg = (placed.groupBy("route_id", "direction_id", "current_stop_sequence", "stop_id")
           .agg(F.count(F.lit(1)).alias("pings"),
                F.count_if("is_congestion_bottleneck").alias("bottlenecks")))
    names = stops.select("stop_id", "stop_name")
    return agg.join(names, "stop_id", "left").select(
        "route_id", "direction_id", "current_stop_sequence", "stop_id", "stop_name",
        "pings", "bottlenecks",
        percent_2dp("bottlenecks", "pings").alias("bottleneck_rate_percentage"))
