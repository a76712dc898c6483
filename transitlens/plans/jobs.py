"""Batch jobs: realtime ingest, retention, mart rebuild and timetable reload.

Each job reads its inputs, writes its outputs as full replacements or
appends, and returns a small DataFrame describing what it did.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from transitlens.operators import arrivals, congestion, quality, staging
from transitlens.operators.network import build_shape_lines
from transitlens.plans import marts
from transitlens.settings import RETENTION
from transitlens.sources import archives as gtfs
from transitlens.sources import frames as feed
from transitlens.sources.publish import (
    latest_version, publish, read_version, remove_replaced, stored_versions,
)
from transitlens.sources.store import (
    PING_COLUMNS, append_pings, expire_pings, read_added, read_store,
)
from transitlens.streaming.ingest import stream_vehicle_frames

log = logging.getLogger(__name__)

MARTS = ("otp_hourly", "corridor_performance", "feed_health")
# Columns of the congestion model that the marts and the data checks read.
SHARED_CONGESTION = [*marts.CORRIDOR, "local_ping_timestamp", "vehicle_id", "current_stop_sequence",
                     "vehicle_speed_mps", "is_congestion_bottleneck"]


def ingest_vehicle_frames(spark: SparkSession, frames: DataFrame, store: str,
                          as_of: datetime | str, retention: timedelta = RETENTION,
                          batch: str | None = None) -> DataFrame:
    """Decode landed frames, drop invalid coordinates, append to the store,
    then expire pings older than ``as_of - retention``.

    Undecodable frames are logged and skipped.  A job repeated under the same
    ``batch`` name replaces its earlier rows.  Returns the appended rows.
    """
    decoded = feed.decode_frames(frames).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        kept = staging.drop_invalid_coordinates(feed.positions_of(decoded))
        added = append_pings(kept, store, batch)
        feed.warn_undecodable(feed.errors_of(decoded, frames))
    finally:
        decoded.unpersist()
    expire_pings(spark, store, as_of, retention)
    # Decoded again only if some of them have expired at once.
    held = read_added(spark, store, added)
    return kept.select(*PING_COLUMNS) if held is None else held


def fill_ping_store(spark: SparkSession, backlog: DataFrame, arriving: DataFrame, store: str,
                    checkpoint: str, as_of: datetime | str,
                    retention: timedelta = RETENTION) -> DataFrame:
    """Ingest a backlog of frames as one batch, then the stream of all others.

    Both write the same store, which keeps the pings of the retention window
    before ``as_of``.  The job can be run again after a stop at any point.
    Returns the store's content.
    """
    ingest_vehicle_frames(spark, backlog, store, as_of, retention, batch="backlog")
    stream_vehicle_frames(arriving, store, checkpoint, retention, as_of=as_of).awaitTermination()
    return read_store(spark, store).select(*PING_COLUMNS)


def expire_old_pings(spark: SparkSession, store: str, as_of: datetime | str,
                     retention: timedelta = RETENTION) -> DataFrame:
    """Remove expired pings from the store; returns the store's content."""
    expire_pings(spark, store, as_of, retention)
    return read_store(spark, store).select(*PING_COLUMNS)


def build_marts(pings: DataFrame, stop_times: DataFrame, trips: DataFrame,
                routes: DataFrame, lines: DataFrame, as_of: datetime | str,
                retention: timedelta = RETENTION) -> dict[str, DataFrame]:
    """The three marts and the congestion model over one ``as_of``.

    ``lines`` holds (shape_id, geometry_wkt).  The arrival and congestion
    models are persisted so that every mart reads them once.
    """
    perf = arrivals.arrival_performance_frame(pings, stop_times, as_of, retention,
                                              daily_baseline=True).persist(
        StorageLevel.MEMORY_AND_DISK)
    cong = congestion.congestion_analysis(pings, trips, routes, as_of, retention).select(
        *SHARED_CONGESTION).persist(StorageLevel.MEMORY_AND_DISK)
    corridors = marts.corridor_summary(cong).join(lines, "shape_id", "inner").select(
        *marts.CORRIDOR, "total_tracked_pings", "bottleneck_incidents",
        "bottleneck_rate_percentage", "median_speed_mps", "worst_case_speed_mps",
        "geometry_wkt")
    return {
        "otp_hourly": marts.otp_hourly(perf, cong, routes),
        "corridor_performance": corridors,
        "feed_health": marts.feed_health(staging.in_service_pings(pings, as_of, retention)),
        "_congestion": cong, "_performance": perf,
    }


def publish_and_check(spark: SparkSession, pings: DataFrame, stop_times: DataFrame,
                      trips: DataFrame, routes: DataFrame, lines: DataFrame, out_root: str,
                      as_of: datetime | str, retention: timedelta = RETENTION
                      ) -> tuple[str, list[Row]]:
    """Rebuild and publish the three marts together, then run the data checks.

    The marts commit as one version, so readers see all old or all new.  The
    version before stays for its readers, older ones leave storage.  Failing checks are logged as warnings and never undo the publish.
    Returns the version and the checks' results.
    """
    built = build_marts(pings, stop_times, trips, routes, lines, as_of, retention)
    try:
        version = publish(spark, out_root, {m: built[m] for m in MARTS}, as_of)
        written = [read_version(spark, out_root, m, version) for m in MARTS]
        report = quality.quality_report(built["_congestion"], *written).collect()
    finally:
        built["_congestion"].unpersist()
        built["_performance"].unpersist()
    quality.warn_failures(report)
    remove_replaced(spark, out_root, keep=1)
    return version, report


def rebuild_marts(spark: SparkSession, pings: DataFrame, stop_times: DataFrame,
                  trips: DataFrame, routes: DataFrame, lines: DataFrame, out_root: str,
                  as_of: datetime | str, retention: timedelta = RETENTION) -> DataFrame:
    """:func:`publish_and_check`, returning (mart, rows)."""
    version, _ = publish_and_check(spark, pings, stop_times, trips, routes, lines, out_root,
                                   as_of, retention)
    counts = [(m, read_version(spark, out_root, m, version).count()) for m in MARTS]
    return spark.createDataFrame(counts, "mart string, rows bigint")


NETWORK_TABLES = ("stops", "routes", "trips", "stop_times", "shapes")


def replace_network(spark: SparkSession, tables: dict[str, DataFrame], out_root: str,
                    at: datetime | str | None = None) -> str:
    """Publish the five timetable tables as one new snapshot; readers move to
    it only once all five are written.  Returns the snapshot version."""
    missing = [t for t in NETWORK_TABLES if t not in tables]
    if missing:
        raise ValueError(f"network snapshot lacks {missing}")
    return publish(spark, out_root, {t: tables[t] for t in NETWORK_TABLES}, at)


def load_timetable_archive(spark: SparkSession, landed: DataFrame, out_root: str,
                           at: datetime | str | None = None) -> DataFrame:
    """Publish the latest complete archive of each folder as a new snapshot.

    The five tables (stops, routes, trips, stop_times and shapes as WKT
    lines) commit together.  Their rows keep ``path`` and ``folder``, within
    which ids are unique.  The snapshot before stays for its readers, older
    ones leave storage.  Returns every archive's status.
    """
    status = gtfs.classify_archives(landed).persist(StorageLevel.MEMORY_AND_DISK)
    chosen = landed.join(status.filter(F.col("status") == "loaded").select("path"),
                         "path", "left_semi")
    network = gtfs.extract_network(chosen).persist(StorageLevel.MEMORY_AND_DISK)
    members = {name: gtfs.member_of(network, f"{name}.txt") for name in NETWORK_TABLES}
    members["shapes"] = build_shape_lines(members["shapes"], keys=("path", "shape_id"))
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    try:
        replace_network(spark, {k: v.withColumn("folder", folder) for k, v in members.items()},
                        out_root, at)
    finally:
        network.unpersist()
    remove_replaced(spark, out_root, keep=1)
    rejected = status.filter(F.col("status") == "rejected").count()
    if rejected:
        log.warning("%d timetable archives rejected", rejected)
    return status


def full_refresh(spark: SparkSession, landed: DataFrame, pings: DataFrame,
                 network_root: str, marts_root: str, as_of: datetime | str,
                 retention: timedelta = RETENTION, folder: str | None = None) -> DataFrame:
    """Reload the timetable from the latest archives, then rebuild all marts
    against the new snapshot, or against one agency's ``folder`` of it.
    Returns (mart, rows)."""
    load_timetable_archive(spark, landed, network_root)
    # One snapshot for all tables, even if another reload commits meanwhile.
    version = latest_version(spark, network_root, "stop_times")
    chosen = F.lit(True) if folder is None else F.col("folder") == folder
    net = {n: read_version(spark, network_root, n, version).filter(chosen).drop("path", "folder")
           for n in ("stop_times", "trips", "routes", "shapes")}
    return rebuild_marts(spark, pings, net["stop_times"], net["trips"], net["routes"],
                         net["shapes"], marts_root, as_of, retention)


def rebuild_and_tidy(spark: SparkSession, landed: DataFrame, pings: DataFrame, stop_times: DataFrame,
                     trips: DataFrame, routes: DataFrame, lines: DataFrame, out_root: str,
                     as_of: datetime | str) -> DataFrame:
    """Reload the timetable and rebuild the marts, then take all that they replace out of storage.

    What an interrupted run or removal has left goes too.  Returns every
    version that storage still holds: one of each table, dated ``as_of``.
    """
    load_timetable_archive(spark, landed, out_root, as_of)
    publish_and_check(spark, pings, stop_times, trips, routes, lines, out_root, as_of)
    remove_replaced(spark, out_root)
    return stored_versions(spark, out_root)
