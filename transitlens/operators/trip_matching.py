"""Timetable trips for runs whose trip id the timetable doesn't know.

Added and mis-keyed trips have no delays, because nothing in the timetable
matches their id.  Where their vehicles were tells the way they took: on the
way to its next stop, a vehicle is near the straight line from the stop before
it.  When they were there tells the trip.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlens.functions import minutes_between, service_date
from transitlens.functions.timefns import gtfs_seconds, instant_between
from transitlens.operators.arrivals import window_dates
from transitlens.operators.detours import distance_to_segment
from transitlens.operators.staging import in_service_pings, keyed_schedule
from transitlens.settings import NETWORK_TZ, RETENTION, ensure_checkpoint_dir

RUN = ["trip_id", "route_id", "service_date"]
# Ways whose distance from a run differs by less than this (metres) are told apart by time.
SAME_WAY_M = 100.0


def _legs(rows: DataFrame, stops: DataFrame) -> DataFrame:
    """The straight line to each stop of a way, from the stop before it."""
    along = Window.partitionBy("route_id", "way").orderBy("stop_sequence")
    first = Window.partitionBy("route_id", "way")
    from_lat, from_lon = (F.coalesce(F.lag(c).over(along), F.col(c)) for c in ("stop_lat", "stop_lon"))
    return (rows.withColumn("example", F.min("timetabled").over(first)).filter("timetabled = example")
            .join(stops.select("stop_id", "stop_lat", "stop_lon"), "stop_id", "left")
            .select("route_id", "way", "stop_sequence", from_lat.alias("lat"), from_lon.alias("lon"),
                    (F.col("stop_lat") - from_lat).alias("dlat"), (F.col("stop_lon") - from_lon).alias("dlon")))


def match_unscheduled_trips(pings: DataFrame, stop_times: DataFrame, trips: DataFrame, stops: DataFrame,
                            as_of: datetime | str, retention: timedelta = RETENTION,
                            tz: str = NETWORK_TZ) -> DataFrame:
    """The timetable trip that each run of an unknown trip id most likely was, and its delay.

    A run is a trip id, route and local day in the pings.  Among the trips of
    its route on that day or the day before, those that go the way nearest to
    the vehicle compete, and the smallest median delay wins.  Only trips due
    within an hour of a sighting are compared; a run without any gets the trip
    that starts nearest in time.  Routes without a timetable give no rows.
    """
    ensure_checkpoint_dir(pings.sparkSession)
    dates = window_dates(as_of, retention)
    timetabled = stop_times.select("trip_id").distinct()
    seen = (in_service_pings(pings, as_of, retention).join(timetabled, "trip_id", "left_anti")
            .withColumn("service_date", service_date("ping_timestamp", tz))
            .groupBy(*RUN, F.col("current_stop_sequence").alias("stop_sequence"))
            .agg(F.min(F.struct("ping_timestamp", "vehicle_lat", "vehicle_lon")).alias("at"))
            .select(*RUN, "stop_sequence", "at.*").checkpoint())
    rows = (keyed_schedule(stop_times).groupBy(F.col("trip_id").alias("timetabled"), "stop_sequence")
            .agg(F.min("stop_id").alias("stop_id"), F.min(gtfs_seconds("arrival_time")).alias("due"))
            .join(trips.select(F.col("trip_id").alias("timetabled"), "route_id").distinct(), "timetabled")
            .join(seen.select("route_id").distinct(), "route_id", "left_semi"))
    ways = rows.groupBy("timetabled", "route_id").agg(
        F.xxhash64(F.array_sort(F.collect_list(F.struct("stop_sequence", "stop_id")))).alias("way"),
        F.min("due").alias("starts")).filter("starts is not null")
    rows = rows.join(ways, ["timetabled", "route_id"]).checkpoint()

    off = (seen.join(_legs(rows, stops), ["route_id", "stop_sequence"]).groupBy(*RUN, "way")
           .agg(F.percentile(distance_to_segment(), 0.5).alias("metres")))
    nearest = F.min("metres").over(Window.partitionBy(*RUN))
    taken = off.withColumn("nearest", nearest).filter(
        F.col("nearest").isNull() | (F.col("metres") <= F.col("nearest") + SAME_WAY_M))

    # Both days' trips, each under the hours around its due time, so that few meet a sighting.
    days = F.explode(F.array(F.col("service_date"), F.date_sub("service_date", 1))).alias("matched_service_date")
    hour = F.floor(F.unix_seconds("ping_timestamp") / 3600)
    runs = seen.select(*RUN).distinct()
    day_list = runs.select(days).distinct()
    due = (rows.filter("due is not null").crossJoin(F.broadcast(day_list))       # a handful of days
           .withColumn("due_at", instant_between("matched_service_date", "due", *dates, tz))
           .withColumn("hour", F.explode(F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda d: d + F.floor(
               F.unix_seconds("due_at") / 3600)))).drop("starts", "stop_id"))
    delay = minutes_between("ping_timestamp", "due_at")
    age = F.datediff("service_date", "matched_service_date")
    candidates = (seen.join(taken.select(*RUN, "way"), RUN).withColumn("hour", hour)
                  .join(due, ["route_id", "way", "stop_sequence", "hour"]).filter(age.between(0, 1))
                  .groupBy(*RUN, "timetabled", "matched_service_date")
                  .agg(F.count("*").alias("common"), F.abs(F.percentile(delay, 0.5)).alias("off")))
    most = F.max("common").over(Window.partitionBy(*RUN))
    best = F.min(F.struct((F.col("common") * 2 < F.col("most")).alias("few"), "off", "timetabled",
                          "matched_service_date")).alias("best")
    timed = candidates.withColumn("most", most).groupBy(*RUN).agg(best)

    begins = seen.groupBy(*RUN).agg(F.min("ping_timestamp").alias("begins"))
    apart = F.abs(minutes_between("begins", instant_between("matched_service_date", "starts", *dates, tz)))
    other = (begins.join(timed, RUN, "left_anti").withColumn("matched_service_date", F.explode(
                 F.array(F.col("service_date"), F.date_sub("service_date", 1))))
             .join(ways, "route_id").groupBy(*RUN)
             .agg(F.min(F.struct(apart.alias("off"), "timetabled", "matched_service_date")).alias("best")))
    chosen = timed.select(*RUN, "best.timetabled", "best.matched_service_date").unionByName(
        other.select(*RUN, "best.timetabled", "best.matched_service_date"))
    times = rows.filter("due is not null").select("timetabled", "route_id", "stop_sequence", "due")
    delays = (chosen.join(seen, RUN).join(times, ["timetabled", "route_id", "stop_sequence"])
              .groupBy(*RUN).agg(F.percentile(minutes_between("ping_timestamp", instant_between(
                  "matched_service_date", "due", *dates, tz)), 0.5).alias("median_delay_minutes")))
    return chosen.join(delays, RUN, "left").select(
        *RUN, F.col("timetabled").alias("matched_trip_id"), "matched_service_date", "median_delay_minutes")
