"""Live arrivals board: when trips under way reach their remaining stops."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlens.functions import ts_literal
from transitlens.functions.timefns import gtfs_seconds, seconds_between
from transitlens.operators.staging import in_service_pings, keyed_schedule
from transitlens.settings import RETENTION

# A trip is under way if it was seen this recently.
UNDER_WAY = timedelta(minutes=5)
# A trip's arrivals are looked for this far back.
TRIP_SPAN = timedelta(hours=3)
# Running times of this last stretch show the present pace of traffic.
PACE_SPAN = timedelta(hours=1)


def _ago(as_of: datetime | str, span: timedelta):
    return ts_literal(as_of) - F.lit(span)


def traffic_pace(arrivals: DataFrame, schedule: DataFrame, as_of: datetime | str,
                 span: timedelta = PACE_SPAN) -> DataFrame:
    """One row with the median ``pace``: running time between stops over the timetable's,
    for stops reached within ``span`` before ``as_of``; null without any."""
    in_trip = Window.partitionBy("trip_id").orderBy("stop_sequence")
    steps = arrivals.join(schedule, ["trip_id", "stop_sequence"]).select(
        "arrival", seconds_between("arrival", F.lag("arrival").over(in_trip)).alias("run"),
        (F.col("due") - F.lag("due").over(in_trip)).alias("planned"))
    recent = steps.filter((F.col("arrival") > _ago(as_of, span)) & (F.col("planned") > 0)
                          & (F.col("run") >= 0))
    return recent.agg(F.percentile(F.col("run") / F.col("planned"), F.lit(0.5)).alias("pace"))


def predict_stop_arrivals(pings: DataFrame, stop_times: DataFrame, as_of: datetime | str,
                          retention: timedelta = RETENTION) -> DataFrame:
    """Predicted arrival of every trip under way at each stop after its present one.

    The timetable's running times are scaled by the pace of traffic in the last
    hour and added to the arrival at the present stop.  A vehicle that is overdue
    at its next stop is expected there now, and later stops move with it.  Pings
    after ``as_of`` play no part.  Stops without a time share the one before.
    """
    live = (in_service_pings(pings, as_of, retention)
            .filter(F.col("ping_timestamp").between(_ago(as_of, TRIP_SPAN), ts_literal(as_of)))
            .select("trip_id", "ping_timestamp", F.col("current_stop_sequence").alias("stop_sequence")))
    arrivals = live.groupBy("trip_id", "stop_sequence").agg(F.min("ping_timestamp").alias("arrival"))
    schedule = keyed_schedule(stop_times).groupBy("trip_id", "stop_sequence").agg(
        F.min("stop_id").alias("stop_id"), F.min(gtfs_seconds("arrival_time")).alias("due"))
    under_way = (live.groupBy("trip_id")
                 .agg(F.max(F.struct("ping_timestamp", "stop_sequence")).alias("last"))
                 .filter(F.col("last.ping_timestamp") >= _ago(as_of, UNDER_WAY))
                 .select("trip_id", F.col("last.stop_sequence").alias("stop_sequence"))
                 .join(arrivals, ["trip_id", "stop_sequence"])
                 .withColumnRenamed("stop_sequence", "present"))

    trip = Window.partitionBy("trip_id")
    so_far = trip.orderBy("stop_sequence")
    ahead = F.col("stop_sequence") > F.col("present")
    stops = (schedule.join(under_way, "trip_id")
             .withColumn("due", F.max("due").over(so_far))
             .withColumn("next_due", F.min(F.when(ahead, F.col("due"))).over(trip))
             .withColumn("left_due", F.coalesce(F.max(F.when(~ahead, F.col("due"))).over(trip),
                                                "next_due"))
             .filter(ahead))
    pace = F.coalesce(traffic_pace(arrivals, schedule, as_of).scalar(), F.lit(1.0))

    def after(start, since):
        seconds = F.coalesce(pace * (F.col("due") - F.coalesce(since, "due")), F.lit(0.0))
        return F.timestamp_micros(F.unix_micros(start) + F.round(seconds * 1e6).cast("long"))

    expected = F.greatest(after(F.col("arrival"), "left_due"), after(ts_literal(as_of), "next_due"))
    return stops.select("trip_id", "stop_sequence", "stop_id",
                        expected.alias("predicted_arrival_timestamp"))
