"""Published timetables: what agencies run, and what a reload changes.

Ids are unique within one agency's feed only, so every table here keeps the
feed's folder and is joined within it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlens.functions import gtfs_time
from transitlens.sources.archives import classify_archives, extract_archive_stop_times
from transitlens.sources.publish import read_version


def seconds_of_day(column: str) -> Column:
    """A GTFS time as whole seconds after 0:00:00, null if blank or malformed."""
    return F.unix_seconds(
        F.lit("1970-01-01T00:00:00Z").cast("timestamp") + gtfs_time(column))


def timetable_changes(landed: DataFrame) -> DataFrame:
    """Trips that the latest archive of each folder adds, removes, reroutes or
    retimes against the newest complete archive before it."""
    rank = F.row_number().over(Window.partitionBy("folder").orderBy(
        F.col("modification_time").desc(), F.col("path").desc()))
    sides = (classify_archives(landed).filter(F.col("status") != "rejected")
             .join(landed.select("path", "modification_time"), "path")
             .select("path", "folder", rank.alias("age")).filter(F.col("age") <= 2))
    lines = extract_archive_stop_times(
        landed.join(sides.select("path"), "path", "left_semi")).filter("trip_id IS NOT NULL")
    new = F.col("age") == 1

    def collected(side: Column, *columns: Column | str) -> Column:
        return F.array_sort(F.collect_set(F.when(side, F.struct("stop_sequence", *columns))))

    def comparable(time: str) -> Column:
        """Seconds of the day, or the text of a malformed time; null for a blank one."""
        return F.coalesce(seconds_of_day(time).cast("string"), F.concat(
            F.lit("?"), F.nullif(F.trim(time), F.lit(""))))

    times = [comparable(c).alias(c) for c in ("arrival_time", "departure_time")]
    trips = lines.join(sides, "path").groupBy("folder", "trip_id").agg(
        F.bool_or(new).alias("in_new"), F.bool_or(~new).alias("in_old"),
        *[collected(side, *columns).alias(f"{what}_{name}")
          for side, name in ((new, "new"), (~new, "old"))
          for what, columns in (("stops", ["stop_id"]), ("times", times))])
    change = (F.when(~F.col("in_old"), "added").when(~F.col("in_new"), "removed")
              .when(F.col("stops_new") != F.col("stops_old"), "rerouted")
              .when(F.col("times_new") != F.col("times_old"), "retimed"))
    return trips.select("folder", "trip_id", change.alias("change")).filter("change IS NOT NULL")


def agency_route_service(spark: SparkSession, network_root: str, version: str) -> DataFrame:
    """Each agency's routes with their trips, stops and hours of service, all
    read from one published snapshot."""
    routes, trips, stop_times = (read_version(spark, network_root, name, version)
                                 for name in ("routes", "trips", "stop_times"))
    named = (routes.filter("route_id IS NOT NULL").groupBy("folder", "route_id")
             .agg(F.min("route_short_name").alias("route_short_name")))
    runs = trips.filter("trip_id IS NOT NULL").select("folder", "route_id", "trip_id").distinct()
    # One row per trip and stop before the join, so repeated lines stay few.
    visits = stop_times.groupBy("folder", "trip_id", "stop_id").agg(
        F.min(seconds_of_day("departure_time")).alias("first"),
        F.max(seconds_of_day("arrival_time")).alias("last"))
    served = runs.join(visits, ["folder", "trip_id"], "left").groupBy("folder", "route_id").agg(
        F.count_distinct("trip_id").alias("trips"), F.count_distinct("stop_id").alias("stops"),
        F.min("first").alias("first_departure_seconds"),
        F.max("last").alias("last_arrival_seconds"))
    return named.join(served, ["folder", "route_id"], "left").select(
        "folder", "route_id", "route_short_name",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("trips", "stops")],
        "first_departure_seconds", "last_arrival_seconds")
