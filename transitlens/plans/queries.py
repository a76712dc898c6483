"""Ready-to-run queries: each reads the tables under a data folder ``root``.

Every function takes ``(spark, root)`` and returns a DataFrame.  ``as_of``
defaults to the latest ping in the store, the moment right after the newest
ingest, so that results are reproducible from the data alone.  It is
resolved once, on the driver, and then enters every plan as a literal, which
keeps partition pruning and constant folding available.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from transitlens.functions import service_date
from transitlens.operators import (
    arrival_board, arrivals, congestion, delay_model, detours, line_stretches, network,
    quality, staging, trip_matching,
)
from transitlens.plans import dashboard, history, jobs, marts, speed_history, timetables
from transitlens.settings import ensure_utc, mart_root, shared_work_dir
from transitlens.sources import archives, frames
from transitlens.sources.publish import latest_version, publish, read_version, remove_replaced
from transitlens.sources.tables import latest_ping_time, load_table


def _inputs(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    ensure_utc(spark)
    return [load_table(spark, root, n) for n in names]


def resolve_as_of(pings: DataFrame, as_of: datetime | str | None) -> datetime | str:
    """``as_of`` itself, or the latest ping time when it is not given."""
    if as_of is not None:
        return as_of
    latest = latest_ping_time(pings)
    if latest is None:
        raise ValueError("the ping store is empty; pass as_of explicitly")
    return latest


# -- staging ---------------------------------------------------------------

def stage_pings(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    (pings,) = _inputs(spark, root, "pings")
    return staging.stage_pings(pings, resolve_as_of(pings, as_of))


def in_service_pings(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    (pings,) = _inputs(spark, root, "pings")
    return staging.in_service_pings(pings, resolve_as_of(pings, as_of))


def stage_stop_times(spark: SparkSession, root: str) -> DataFrame:
    (stop_times,) = _inputs(spark, root, "stop_times")
    return staging.stage_stop_times(stop_times)


# -- arrivals --------------------------------------------------------------

def first_sightings(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    (pings,) = _inputs(spark, root, "pings")
    return arrivals.first_sightings(pings, resolve_as_of(pings, as_of))


def arrival_delays(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    pings, stop_times = _inputs(spark, root, "pings", "stop_times")
    return arrivals.arrival_delays(pings, stop_times, resolve_as_of(pings, as_of))


def overnight_arrival_delays(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Arrival delays with trips past midnight matched to the previous date."""
    pings, stop_times = _inputs(spark, root, "pings", "stop_times")
    return arrivals.overnight_arrival_delays(pings, stop_times, resolve_as_of(pings, as_of))


def trip_stop_coverage(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Scheduled stops per sighted trip and day, and how many were observed."""
    pings, stop_times = _inputs(spark, root, "pings", "stop_times")
    return arrivals.trip_stop_coverage(pings, stop_times, resolve_as_of(pings, as_of))


def _performance(spark: SparkSession, root: str, as_of, daily_baseline: bool = False
                 ) -> DataFrame:
    pings, stop_times = _inputs(spark, root, "pings", "stop_times")
    return arrivals.arrival_performance_frame(pings, stop_times, resolve_as_of(pings, as_of),
                                              daily_baseline=daily_baseline)


def arrival_performance(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return _performance(spark, root, as_of).select(*arrivals.ARRIVAL_PERFORMANCE_COLUMNS)


def stop_delay_iqr(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return arrivals.stop_delay_iqr(_performance(spark, root, as_of))


def stop_daily_p75(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return arrivals.stop_daily_p75(_performance(spark, root, as_of))


def anomalous_arrivals(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return arrivals.anomalous_arrivals(_performance(spark, root, as_of, daily_baseline=True))


def headway_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return arrivals.headway_summary(_performance(spark, root, as_of))


def trip_delay_progression(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return arrivals.trip_delay_progression(_performance(spark, root, as_of))


def route_daily_otp(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return dashboard.route_daily_otp(_performance(spark, root, as_of))


def stop_performance(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    (stops,) = _inputs(spark, root, "stops")
    return dashboard.stop_performance(_performance(spark, root, as_of), stops)


# -- congestion ------------------------------------------------------------

def _congestion(spark: SparkSession, root: str, as_of) -> DataFrame:
    pings, trips, routes = _inputs(spark, root, "pings", "trips", "routes")
    return congestion.congestion_analysis(pings, trips, routes, resolve_as_of(pings, as_of))


def congestion_analysis(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return _congestion(spark, root, as_of)


def segment_speed_stats(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return congestion.segment_speed_stats(_congestion(spark, root, as_of))


def hourly_congestion(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return marts.hourly_congestion(_congestion(spark, root, as_of))


def corridor_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return marts.corridor_summary(_congestion(spark, root, as_of))


def segment_bottleneck_stops(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Bottlenecks per route segment with the stop the vehicles head to."""
    stop_times, stops = _inputs(spark, root, "stop_times", "stops")
    return marts.segment_bottleneck_stops(_congestion(spark, root, as_of), stop_times, stops)


def _corridors(spark: SparkSession, root: str, as_of) -> DataFrame:
    (shape_points,) = _inputs(spark, root, "shape_points")
    return marts.corridor_performance(_congestion(spark, root, as_of), shape_points)


def corridor_performance(spark: SparkSession, root: str, as_of=None,
                         out_root: str | None = None) -> DataFrame:
    """The corridor mart, published as a full replacement."""
    return _published(spark, "corridor_performance", _corridors(spark, root, as_of), out_root)


def approx_corridor_speeds(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return marts.approx_corridor_speeds(_congestion(spark, root, as_of))


def corridor_hourly_speeds(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return marts.corridor_hourly_speeds(_congestion(spark, root, as_of))


def congestion_by_time_of_day(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return marts.congestion_by_time_of_day(_congestion(spark, root, as_of))


def bottleneck_hotspot_cells(spark: SparkSession, root: str, as_of=None,
                             cell: float = 0.01) -> DataFrame:
    return marts.bottleneck_hotspot_cells(_congestion(spark, root, as_of), cell)


def bottleneck_corridors(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return dashboard.bottleneck_corridors(_corridors(spark, root, as_of))


def repeated_corridor_geometries(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return marts.repeated_corridor_geometries(_corridors(spark, root, as_of))


# -- on-time and feed health -----------------------------------------------

def _otp(spark: SparkSession, root: str, as_of) -> DataFrame:
    pings, stop_times, trips, routes = _inputs(
        spark, root, "pings", "stop_times", "trips", "routes")
    at = resolve_as_of(pings, as_of)
    perf = arrivals.arrival_performance_frame(pings, stop_times, at, daily_baseline=True)
    cong = congestion.congestion_analysis(pings, trips, routes, at)
    return marts.otp_hourly(perf, cong, routes)


def _published(spark: SparkSession, name: str, df: DataFrame, out_root: str | None
               ) -> DataFrame:
    """Publish a mart as a full replacement and return its committed content."""
    target = out_root or mart_root(spark)
    version = publish(spark, target, {name: df})
    remove_replaced(spark, target, keep=1)
    return read_version(spark, target, name, version)


def otp_hourly(spark: SparkSession, root: str, as_of=None, out_root: str | None = None
               ) -> DataFrame:
    """The on-time mart, published as a full replacement."""
    return _published(spark, "otp_hourly", _otp(spark, root, as_of), out_root)


def overall_otp(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return dashboard.overall_otp(_otp(spark, root, as_of))


def otp_trend(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return dashboard.otp_trend(_otp(spark, root, as_of))


def _health(spark: SparkSession, root: str, as_of) -> DataFrame:
    (pings,) = _inputs(spark, root, "pings")
    return marts.feed_health(staging.in_service_pings(pings, resolve_as_of(pings, as_of)))


def feed_health(spark: SparkSession, root: str, as_of=None, out_root: str | None = None
                ) -> DataFrame:
    """The feed-health mart, published as a full replacement, in minute order."""
    written = _published(spark, "feed_health", _health(spark, root, as_of), out_root)
    return written.orderBy("ingestion_minute")


def feed_outages(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return marts.feed_outages(_health(spark, root, as_of))


def approx_active_vehicles_per_minute(spark: SparkSession, root: str,
                                      as_of=None) -> DataFrame:
    (pings,) = _inputs(spark, root, "pings")
    live = staging.in_service_pings(pings, resolve_as_of(pings, as_of))
    return dashboard.approx_active_vehicles_per_minute(live)


def fleet_status(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    (pings,) = _inputs(spark, root, "pings")
    at = resolve_as_of(pings, as_of)
    return dashboard.fleet_status(staging.in_service_pings(pings, at), at)


def network_totals(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    pings, stop_times, trips, routes = _inputs(
        spark, root, "pings", "stop_times", "trips", "routes")
    at = resolve_as_of(pings, as_of)
    cong = congestion.congestion_analysis(pings, trips, routes, at)
    hourly = marts.hourly_arrivals(
        arrivals.arrival_performance_frame(pings, stop_times, at, daily_baseline=True), routes)
    health = marts.feed_health(staging.in_service_pings(pings, at))
    return dashboard.network_totals(spark, cong, hourly, health, pings, at)


def vehicle_latest_positions(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    (pings,) = _inputs(spark, root, "pings")
    return dashboard.vehicle_latest_positions(pings, resolve_as_of(pings, as_of))


def ping_points(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    (pings,) = _inputs(spark, root, "pings")
    return dashboard.ping_points(staging.stage_pings(pings, resolve_as_of(pings, as_of)))


def quality_report(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Publish the three marts, then evaluate the data checks on the
    committed tables; failing checks are logged as warnings and never undo
    the publish."""
    pings, stop_times, trips, routes, shape_points = _inputs(
        spark, root, "pings", "stop_times", "trips", "routes", "shape_points")
    rows = jobs.publish_and_check(
        spark, pings, stop_times, trips, routes, network.build_shape_lines(shape_points),
        mart_root(spark), resolve_as_of(pings, as_of))[1]
    return spark.createDataFrame(rows, "model string, column_name string, check_name string, "
                                       "failures bigint")


def ping_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    (pings,) = _inputs(spark, root, "pings")
    return quality.ping_quality_profile(pings)


def unscheduled_trip_pings(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    pings, trips = _inputs(spark, root, "pings", "trips")
    return quality.unscheduled_trip_pings(pings, trips, resolve_as_of(pings, as_of))


# -- timetable ---------------------------------------------------------------

def distinct_trips(spark: SparkSession, root: str) -> DataFrame:
    (trips,) = _inputs(spark, root, "trips")
    return network.distinct_trips(trips)


def build_shape_lines(spark: SparkSession, root: str) -> DataFrame:
    (shape_points,) = _inputs(spark, root, "shape_points")
    return network.build_shape_lines(shape_points)


def route_lookup(spark: SparkSession, root: str, short_name: str | None = None) -> DataFrame:
    (routes,) = _inputs(spark, root, "routes")
    return network.route_lookup(routes, short_name)


def stop_points(spark: SparkSession, root: str) -> DataFrame:
    (stops,) = _inputs(spark, root, "stops")
    return network.stop_points(stops)


def timetable_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    stop_times, trips, routes, stops = _inputs(spark, root, "stop_times", "trips",
                                               "routes", "stops")
    return network.timetable_key_conflicts(stop_times, trips, routes, stops)


def scheduled_instants(spark: SparkSession, root: str, dates=None, as_of=None) -> DataFrame:
    """Scheduled instants for ``dates``; by default the local service dates
    that the windowed ping store covers."""
    (stop_times,) = _inputs(spark, root, "stop_times")
    if dates is None:
        (pings,) = _inputs(spark, root, "pings")
        live = staging.stage_pings(pings, resolve_as_of(pings, as_of))
        rows = (live.select(service_date("ping_timestamp").alias("d")).distinct()
                .orderBy("d").collect())
        dates = [r["d"] for r in rows]
    return network.scheduled_instants(stop_times, dates)



# -- landed frames -----------------------------------------------------------

def frame_fetch_times(spark: SparkSession, root: str) -> DataFrame:
    (feed,) = _inputs(spark, root, "feed_frames")
    return frames.frame_fetch_times(feed)


def decode_vehicle_positions(spark: SparkSession, root: str) -> DataFrame:
    (feed,) = _inputs(spark, root, "feed_frames")
    return frames.decode_vehicle_positions(feed)


def quarantine_bad_frames(spark: SparkSession, root: str) -> DataFrame:
    (feed,) = _inputs(spark, root, "feed_frames")
    return frames.quarantine_bad_frames(feed)


# -- timetable archives ------------------------------------------------------

def extract_archive_stop_times(spark: SparkSession, root: str) -> DataFrame:
    (landed,) = _inputs(spark, root, "gtfs_archives")
    return archives.extract_archive_stop_times(landed)


def extract_archive_stops(spark: SparkSession, root: str) -> DataFrame:
    (landed,) = _inputs(spark, root, "gtfs_archives")
    return archives.extract_archive_stops(landed)


def extract_archive_shape_lines(spark: SparkSession, root: str) -> DataFrame:
    (landed,) = _inputs(spark, root, "gtfs_archives")
    return archives.extract_archive_shape_lines(landed)


# -- jobs --------------------------------------------------------------------

def rebuild_marts(spark: SparkSession, root: str, as_of=None, out_root: str | None = None
                  ) -> DataFrame:
    """Rebuild the three marts into ``out_root`` (a fresh folder under the
    session's shared checkpoint folder by default)."""
    pings, stop_times, trips, routes, points = _inputs(
        spark, root, "pings", "stop_times", "trips", "routes", "shape_points")
    out = out_root or shared_work_dir(spark, "marts")
    return jobs.rebuild_marts(spark, pings, stop_times, trips, routes,
                              network.build_shape_lines(points), out,
                              resolve_as_of(pings, as_of))


def load_timetable_archive(spark: SparkSession, root: str, out_root: str | None = None
                           ) -> DataFrame:
    """Publish the latest complete archives as a network snapshot."""
    (landed,) = _inputs(spark, root, "gtfs_archives")
    return jobs.load_timetable_archive(spark, landed, out_root or shared_work_dir(spark, "network"))


def timetable_changes(spark: SparkSession, root: str) -> DataFrame:
    """Trips that the latest timetable of each agency changes for riders."""
    (landed,) = _inputs(spark, root, "gtfs_archives")
    return timetables.timetable_changes(landed)


def agency_route_service(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Publish the latest timetables, then sum up each agency's routes."""
    (landed,) = _inputs(spark, root, "gtfs_archives")
    out = out_root or shared_work_dir(spark, "network")
    jobs.load_timetable_archive(spark, landed, out)
    remove_replaced(spark, out)
    return timetables.agency_route_service(spark, out, latest_version(spark, out, "routes"))


def export_otp_history(spark: SparkSession, root: str, run_times=(
        "2026-03-07T09:00:00Z", "2026-03-08T09:00:00Z", "2026-03-09T09:00:00Z"),
        out_root: str | None = None) -> DataFrame:
    """The on-time history after one export at each of ``run_times``."""
    tables = _inputs(spark, root, "pings", "stop_times", "trips", "routes")
    out = out_root or shared_work_dir(spark, "history")
    for as_of in run_times:
        kept = history.export_otp_history(spark, *tables, out, as_of)
    return kept


def remove_replaced_tables(spark: SparkSession, root: str, run_times=(
        "2026-03-07T09:00:00Z", "2026-03-08T09:00:00Z", "2026-03-09T09:00:00Z"),
        out_root: str | None = None) -> DataFrame:
    """What storage holds after the timetable and the marts were rebuilt at each of ``run_times``."""
    landed, pings, stop_times, trips, routes, points = _inputs(
        spark, root, "gtfs_archives", "pings", "stop_times", "trips", "routes", "shape_points")
    out = out_root or shared_work_dir(spark, "tidy")
    for as_of in run_times:
        held = jobs.rebuild_and_tidy(spark, landed, pings, stop_times, trips, routes,
                                     network.build_shape_lines(points), out, as_of)
    return held


def full_refresh(spark: SparkSession, root: str, as_of=None, out_root: str | None = None
                 ) -> DataFrame:
    """Reload the timetable from the archives, then rebuild the marts."""
    landed, pings = _inputs(spark, root, "gtfs_archives", "pings")
    out = out_root or shared_work_dir(spark, "refresh")
    return jobs.full_refresh(spark, landed, pings, f"{out}/network", f"{out}/marts",
                             resolve_as_of(pings, as_of))


def arrival_delay_model(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Predicted delays of the latest service day from the earlier days."""
    return delay_model.arrival_delay_model(
        _performance(spark, root, as_of).select(*arrivals.ARRIVAL_PERFORMANCE_COLUMNS))


def bus_bunching(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Share of arrivals bunched behind the previous bus, per route and day."""
    return arrivals.bus_bunching(_performance(spark, root, as_of))


# -- service as it ran -----------------------------------------------------


def predict_stop_arrivals(spark: SparkSession, root: str, as_of="2026-03-07T17:00:00Z") -> DataFrame:
    """Arrivals board at ``as_of``: when trips under way reach their remaining stops."""
    pings, stop_times = _inputs(spark, root, "pings", "stop_times")
    return arrival_board.predict_stop_arrivals(pings, stop_times, resolve_as_of(pings, as_of))


def route_detours(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """How far vehicles were from the line of their trip, per line and hour."""
    pings, trips, points = _inputs(spark, root, "pings", "trips", "shape_points")
    return detours.route_detours(pings, trips, points, resolve_as_of(pings, as_of))


def match_unscheduled_trips(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The timetable trip behind each run whose trip id the timetable lacks."""
    pings, stop_times, trips, stops = _inputs(spark, root, "pings", "stop_times", "trips", "stops")
    return trip_matching.match_unscheduled_trips(pings, stop_times, trips, stops,
                                                 resolve_as_of(pings, as_of))


def bottleneck_line_stretches(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Bottlenecks on each stretch of every route line."""
    (points,) = _inputs(spark, root, "shape_points")
    return line_stretches.bottleneck_line_stretches(_congestion(spark, root, as_of), points)


def corridor_speed_history(spark: SparkSession, root: str, run_times=(
        "2026-03-07T09:00:00Z", "2026-03-08T09:00:00Z", "2026-03-09T09:00:00Z"),
        from_hour="2026-03-06T18:00:00Z", to_hour="2026-03-09T06:00:00Z",
        out_root: str | None = None) -> DataFrame:
    """Corridor speeds over a span of hours, from a history filled at each of ``run_times``."""
    pings, trips = _inputs(spark, root, "pings", "trips")
    out = out_root or shared_work_dir(spark, "speed-history")
    for as_of in run_times:
        speed_history.add_hours(spark, pings, trips, out, as_of)
    return speed_history.corridor_speeds(speed_history.read_history(spark, out), from_hour, to_hour)
