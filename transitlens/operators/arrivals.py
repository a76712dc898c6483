"""Arrival model: stop arrivals inferred from pings, matched to the timetable.

Plan shape: the pings collapse to one row per trip stop and service date
(partial aggregation before the shuffle), and only then meet the timetable.
One shuffle by stop then serves the headways and the delay statistics alike.

Delays are also carried as whole microseconds (``delay_us``) so that the
anomaly fence is decided exactly; minutes are produced only for output.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.functions import (
    gtfs_time, micros_between, minutes_between, percent_2dp, scheduled_instant,
    service_date, ts_literal, utc_instant,
)
from transitlens.functions.timefns import gtfs_seconds, instant_between
from transitlens.operators.staging import in_service_pings, keyed_schedule, retention_cutoff
from transitlens.settings import IQR_K, NETWORK_TZ, PLAUSIBLE_MINUTES, RETENTION

_US_PER_MINUTE = 60_000_000

ARRIVAL_DELAY_COLUMNS = [
    "trip_id", "route_id", "stop_sequence", "service_date",
    "actual_arrival_timestamp", "scheduled_arrival_timestamp", "stop_id",
    "delay_minutes",
]

ARRIVAL_PERFORMANCE_COLUMNS = ARRIVAL_DELAY_COLUMNS + [
    "actual_headway_minutes", "stop_delay_iqr",
]


def infer_arrivals(in_service: DataFrame, tz: str = NETWORK_TZ) -> DataFrame:
    """First sighting of each (trip, route, stop sequence, local service date).

    The arrival is the earliest ping reporting that sequence; the vehicle is
    not part of the key and repeated pings do not matter.
    """
    return (in_service
            .withColumn("service_date", service_date("ping_timestamp", tz))
            .groupBy("trip_id", "route_id",
                     F.col("current_stop_sequence").alias("stop_sequence"),
                     "service_date")
            .agg(F.min("ping_timestamp").alias("actual_arrival_timestamp")))


def first_sightings(pings: DataFrame, as_of: datetime | str,
                    retention: timedelta = RETENTION, tz: str = NETWORK_TZ) -> DataFrame:
    """Stop arrivals inferred from the staged, in-service pings at ``as_of``."""
    return infer_arrivals(in_service_pings(pings, as_of, retention), tz)


def window_dates(as_of: datetime | str, retention: timedelta = RETENTION) -> tuple[date, date]:
    """First and last local date that pings in ``[as_of - retention, as_of]`` can
    fall on, with a day of margin either side for any zone offset."""
    end = utc_instant(as_of)
    return (end - retention).date() - timedelta(days=1), end.date() + timedelta(days=1)


def match_schedule(arrivals: DataFrame, stop_times: DataFrame,
                   tz: str = NETWORK_TZ, dates: tuple[date, date] | None = None) -> DataFrame:
    """Inner-join arrivals to the timetable and compute each delay.

    Every matching timetable row gives a row; unscheduled arrivals vanish.
    The scheduled instant is the service date plus the timetable time on the
    local wall clock.  ``delay_us`` is the exact delay in microseconds.

    With ``dates`` (first and last), the zone's offsets on these dates are
    looked up once for all rows.  The result is the same either way.
    """
    schedule = keyed_schedule(stop_times).select(
        "trip_id", "stop_sequence", "stop_id",
        (gtfs_seconds("arrival_time") if dates else gtfs_time("arrival_time")).alias("_due"))
    joined = arrivals.join(schedule, ["trip_id", "stop_sequence"], "inner")
    scheduled = (instant_between("service_date", "_due", *dates, tz) if dates
                 else scheduled_instant("service_date", "_due", tz))
    return (joined
            .withColumn("scheduled_arrival_timestamp", scheduled)
            .withColumn("delay_us", micros_between("actual_arrival_timestamp",
                                                   "scheduled_arrival_timestamp"))
            .withColumn("delay_minutes", F.col("delay_us") / F.lit(float(_US_PER_MINUTE)))
            .select(*ARRIVAL_DELAY_COLUMNS, "delay_us"))


def match_schedule_overnight(arrivals: DataFrame, stop_times: DataFrame,
                             tz: str = NETWORK_TZ,
                             bounds: tuple[int, int] = PLAUSIBLE_MINUTES) -> DataFrame:
    """Like :func:`match_schedule`, but a trip running past midnight may keep
    its arrival: when the delay against the ping's own local date is outside
    the plausible bounds and the delay against the previous date's timetable
    (times past 24:00) is inside them, the previous date is used.

    Both candidate instants come from the same joined row, so the fallback
    costs one more expression, not another join.  A bus that waits at a stop
    across midnight is sighted on two dates that can end up as one; of these,
    the plausible and then the earlier arrival stays.
    """
    lo, hi = (b * _US_PER_MINUTE for b in bounds)
    schedule = keyed_schedule(stop_times).select(
        "trip_id", "stop_sequence", "stop_id",
        gtfs_time("arrival_time").alias("scheduled_arrival_time"))
    joined = arrivals.join(schedule, ["trip_id", "stop_sequence"], "inner")
    same = scheduled_instant("service_date", "scheduled_arrival_time", tz)
    prev_date = F.date_sub("service_date", 1)
    prev = scheduled_instant(prev_date, "scheduled_arrival_time", tz)
    d_same = micros_between("actual_arrival_timestamp", same)
    d_prev = micros_between("actual_arrival_timestamp", prev)
    use_prev = F.coalesce(~d_same.between(lo, hi) & d_prev.between(lo, hi), F.lit(False))
    matched = (joined
               .withColumn("matched_previous_day", use_prev)
               .withColumn("service_date",
                           F.when(use_prev, prev_date).otherwise(F.col("service_date")))
               .withColumn("scheduled_arrival_timestamp", F.when(use_prev, prev).otherwise(same))
               .withColumn("delay_us", micros_between("actual_arrival_timestamp",
                                                      "scheduled_arrival_timestamp"))
               .withColumn("delay_minutes", F.col("delay_us") / F.lit(float(_US_PER_MINUTE))))
    visit = (Window.partitionBy("trip_id", "stop_sequence", "stop_id", "service_date",
                                "scheduled_arrival_timestamp")
             .orderBy(F.coalesce(F.col("delay_us").between(lo, hi), F.lit(False)).desc(),
                      "actual_arrival_timestamp", F.desc("route_id")))
    return (matched.withColumn("_nth", F.row_number().over(visit)).filter("_nth = 1")
            .select(*ARRIVAL_DELAY_COLUMNS, "matched_previous_day", "delay_us"))


def overnight_arrival_delays(pings: DataFrame, stop_times: DataFrame, as_of: datetime | str,
                             retention: timedelta = RETENTION,
                             tz: str = NETWORK_TZ) -> DataFrame:
    """Arrival delays where trips past midnight are matched to the previous
    service date's timetable when that gives the plausible delay."""
    return match_schedule_overnight(first_sightings(pings, as_of, retention, tz), stop_times,
                                    tz).select(*ARRIVAL_DELAY_COLUMNS, "matched_previous_day")


def arrival_delays_frame(pings: DataFrame, stop_times: DataFrame, as_of: datetime | str,
                         retention: timedelta = RETENTION,
                         tz: str = NETWORK_TZ) -> DataFrame:
    """First sightings matched to the timetable, with ``delay_us``."""
    return match_schedule(first_sightings(pings, as_of, retention, tz), stop_times, tz,
                          dates=window_dates(as_of, retention))


def arrival_delays(pings: DataFrame, stop_times: DataFrame, as_of: datetime | str,
                   retention: timedelta = RETENTION, tz: str = NETWORK_TZ) -> DataFrame:
    """Every matched arrival with its scheduled instant and delay in minutes.

    There is no plausibility filter here; a bus seen after midnight for a
    ``25:10:00`` time has a delay of about -1440 minutes.
    """
    return arrival_delays_frame(pings, stop_times, as_of, retention, tz).select(
        *ARRIVAL_DELAY_COLUMNS)


def plausible_arrivals(delays: DataFrame,
                       bounds: tuple[int, int] = PLAUSIBLE_MINUTES) -> DataFrame:
    """Keep delays within the plausible bounds (inclusive); drop null delays.

    The bounds are compared on whole microseconds, so the edges are exact.
    """
    lo, hi = bounds
    return delays.filter(F.col("delay_us").between(lo * _US_PER_MINUTE, hi * _US_PER_MINUTE))


def headways(arrivals: DataFrame) -> DataFrame:
    """Minutes since the previous arrival at the same route, stop and date.

    Ties on the arrival instant are broken by trip and sequence, then by the
    scheduled instant (a repeated timetable key); the first arrival of a
    group has a null headway.  Each group is one stop's arrivals
    on one day, whose size is bounded by the trips scheduled there.
    """
    w = (Window.partitionBy("route_id", "stop_id", "service_date")
         .orderBy("actual_arrival_timestamp", "trip_id", "stop_sequence",
                  "scheduled_arrival_timestamp"))
    previous = F.lag("actual_arrival_timestamp").over(w)
    return arrivals.withColumn(
        "actual_headway_minutes", minutes_between("actual_arrival_timestamp", previous))


def stop_delay_quartiles(arrivals: DataFrame) -> DataFrame:
    """Per stop, continuous p25 and p75 of the delay in microseconds.

    ``percentile`` is exact and partially aggregated (a count per distinct
    delay), so a busy stop does not hold its rows in one task.
    """
    q = F.percentile("delay_us", [0.25, 0.75])
    return (arrivals.groupBy("stop_id").agg(q.alias("_q"))
            .select("stop_id", F.col("_q")[0].alias("p25_us"), F.col("_q")[1].alias("p75_us")))


def arrival_performance_frame(pings: DataFrame, stop_times: DataFrame,
                              as_of: datetime | str, retention: timedelta = RETENTION,
                              tz: str = NETWORK_TZ,
                              bounds: tuple[int, int] = PLAUSIBLE_MINUTES,
                              daily_baseline: bool = False) -> DataFrame:
    """The arrival model with its exact microsecond columns.

    Besides the output columns it carries ``delay_us`` and ``stop_iqr_us``
    (the stop's window-wide IQR).  With ``daily_baseline`` it also carries
    ``p75_us``, the stop's same-day p75, so the anomaly fence needs no second
    pass over the model.  Both statistics are taken over the stop's plausible
    arrivals, whose number is bounded by the trips scheduled there.
    """
    kept = plausible_arrivals(arrival_delays_frame(pings, stop_times, as_of, retention, tz),
                              bounds)

    def at_stop(statistic: Column, *keys: str) -> Column:
        return F.when(F.col("stop_id").isNotNull(), statistic.over(Window.partitionBy("stop_id", *keys)))

    out = headways(kept.repartition("stop_id")).withColumn(
        "_q", at_stop(F.percentile("delay_us", [0.25, 0.75]))).withColumn(
        "stop_iqr_us", F.col("_q")[1] - F.col("_q")[0])
    extra = []
    if daily_baseline:
        out = out.withColumn("p75_us", at_stop(F.percentile("delay_us", 0.75), "service_date"))
        extra = ["p75_us"]
    iqr_us = F.coalesce(F.col("stop_iqr_us"), F.lit(0.0))
    return out.select(
        *ARRIVAL_DELAY_COLUMNS[:-1], "delay_minutes", "actual_headway_minutes",
        (iqr_us / F.lit(float(_US_PER_MINUTE))).alias("stop_delay_iqr"),
        "delay_us", iqr_us.alias("stop_iqr_us"), *extra)


def arrival_performance(pings: DataFrame, stop_times: DataFrame, as_of: datetime | str,
                        retention: timedelta = RETENTION, tz: str = NETWORK_TZ) -> DataFrame:
    """Plausible arrivals with headway and the stop's delay spread (IQR).

    Implausible delays are removed before headways and percentiles.  The IQR
    spans all routes and service dates in the window.
    """
    return arrival_performance_frame(pings, stop_times, as_of, retention, tz).select(
        *ARRIVAL_PERFORMANCE_COLUMNS)


def stop_delay_iqr(performance: DataFrame) -> DataFrame:
    """Per stop: p25, p75 and their difference over the arrival model's rows."""
    q = stop_delay_quartiles(performance)
    m = F.lit(float(_US_PER_MINUTE))
    return q.select(
        "stop_id", (F.col("p25_us") / m).alias("p25_delay_minutes"),
        (F.col("p75_us") / m).alias("p75_delay_minutes"),
        ((F.col("p75_us") - F.col("p25_us")) / m).alias("stop_delay_iqr"))


def stop_daily_p75_us(performance: DataFrame) -> DataFrame:
    """Per stop and service date, the continuous p75 of delay in microseconds."""
    return (performance.groupBy("stop_id", "service_date")
            .agg(F.percentile("delay_us", 0.75).alias("p75_us")))


def stop_daily_p75(performance: DataFrame) -> DataFrame:
    """Per stop and service date, the p75 delay in minutes (anomaly baseline)."""
    return stop_daily_p75_us(performance).select(
        "stop_id", "service_date",
        (F.col("p75_us") / F.lit(float(_US_PER_MINUTE))).alias("p75_delay_minutes"))


def flag_anomalous_delays(performance: DataFrame, iqr_k: float = IQR_K) -> DataFrame:
    """Add the anomaly fence and ``is_anomalous``: delay strictly above the
    stop's same-day p75 plus ``iqr_k`` window-wide IQRs.

    The comparison is made on microseconds.  The quartiles are interpolated
    at quarter steps between whole microseconds and ``iqr_k`` is 1.5, so the
    fence is a multiple of 1/8 µs and exact in a double.  Only the late side
    counts and a missing baseline is never anomalous.
    """
    joined = performance
    if "p75_us" not in performance.columns:
        baseline = stop_daily_p75_us(performance)
        joined = performance.join(baseline, ["stop_id", "service_date"], "left")
    fence_us = F.col("p75_us") + F.lit(iqr_k) * F.col("stop_iqr_us")
    return (joined
            .withColumn("fence_us", fence_us)
            .withColumn("is_anomalous",
                        F.coalesce(F.col("delay_us") > F.col("fence_us"), F.lit(False))))


def anomalous_arrivals(performance: DataFrame, iqr_k: float = IQR_K) -> DataFrame:
    """Arrivals whose delay exceeds the anomaly fence; repeated rows repeat."""
    flagged = flag_anomalous_delays(performance, iqr_k).filter("is_anomalous")
    return flagged.select(
        "trip_id", "route_id", "stop_sequence", "service_date", "stop_id",
        "delay_minutes",
        (F.col("fence_us") / F.lit(float(_US_PER_MINUTE))).alias("anomaly_fence_minutes"))


def headway_summary(performance: DataFrame) -> DataFrame:
    """Per route, stop and date: number, median, min and max of headways."""
    h = F.col("actual_headway_minutes")
    return (performance.filter(h.isNotNull())
            .groupBy("route_id", "stop_id", "service_date")
            .agg(F.count(F.lit(1)).alias("headways"),
                 F.percentile(h, 0.5).alias("median_headway_minutes"),
                 F.min(h).alias("min_headway_minutes"),
                 F.max(h).alias("max_headway_minutes")))


def trip_delay_progression(performance: DataFrame) -> DataFrame:
    """Per trip, route and date: how the delay develops from the first to the
    last observed stop.

    Rows sharing the first or last sequence contribute their smallest delay.
    Struct minima keep the whole computation a partial aggregate.
    """
    first = F.min(F.struct("stop_sequence", "delay_minutes"))
    last = F.max(F.struct(F.col("stop_sequence").alias("s"),
                          (-F.col("delay_minutes")).alias("neg")))
    agg = (performance.groupBy("trip_id", "route_id", "service_date")
           .agg(F.count_distinct("stop_sequence").alias("stops_observed"),
                first.alias("_first"), last.alias("_last"),
                F.max("delay_minutes").alias("max_delay_minutes")))
    return agg.select(
        "trip_id", "route_id", "service_date", "stops_observed",
        F.col("_first.stop_sequence").alias("first_stop_sequence"),
        F.col("_first.delay_minutes").alias("first_delay_minutes"),
        F.col("_last.s").alias("last_stop_sequence"),
        (F.lit(0.0) - F.col("_last.neg")).alias("last_delay_minutes"),
        "max_delay_minutes")


def bus_bunching(performance: DataFrame, ratio: float = 0.25) -> DataFrame:
    """Bus bunching per route and service date.

    An arrival is bunched when it follows the previous arrival at its stop
    (same route, stop and date, in headway order) by less than ``ratio`` of
    the time the timetable put between the same two arrivals.  Pairs whose
    scheduled gap is not positive are not compared.  The percentage is of the
    compared pairs, rounded half away from zero to 2 places.
    """
    w = (Window.partitionBy("route_id", "stop_id", "service_date")
         .orderBy("actual_arrival_timestamp", "trip_id", "stop_sequence",
                  "scheduled_arrival_timestamp"))
    prev_actual = F.lag("actual_arrival_timestamp").over(w)
    prev_sched = F.lag("scheduled_arrival_timestamp").over(w)
    pairs = performance.select(
        "route_id", "service_date",
        micros_between("actual_arrival_timestamp", prev_actual).alias("gap_us"),
        micros_between("scheduled_arrival_timestamp", prev_sched).alias("sched_us"))
    compared = pairs.filter(F.col("sched_us") > 0)
    agg = compared.groupBy("route_id", "service_date").agg(
        F.count(F.lit(1)).alias("compared_headways"),
        F.count_if(F.col("gap_us") < F.lit(ratio) * F.col("sched_us")).alias("bunched_arrivals"))
    return agg.select("route_id", "service_date", "compared_headways", "bunched_arrivals",
                      percent_2dp("bunched_arrivals", "compared_headways")
                      .alias("bunching_percentage"))


def trip_stop_coverage(pings: DataFrame, stop_times: DataFrame, as_of: datetime | str,
                       retention: timedelta = RETENTION, tz: str = NETWORK_TZ) -> DataFrame:
    """Per trip and service date: scheduled stops and those with an arrival.

    A trip counts on each service date it was sighted, where a trip running
    past midnight belongs to the date it started on.  Only trips whose whole
    timetable lies inside the window are judged.  ``scheduled_stops`` is the
    number of distinct timetable sequences of the trip and ``observed_stops``
    how many of them have an arrival that date; the percentage shows where the
    feed loses a vehicle along its route.  Both sides are aggregated before
    they meet.
    """
    at = gtfs_time("arrival_time")
    schedule = (keyed_schedule(stop_times).groupBy("trip_id")
                .agg(F.count_distinct("stop_sequence").alias("scheduled_stops"),
                     F.min(at).alias("_first"), F.max(at).alias("_last")))
    seen = (overnight_arrival_delays(pings, stop_times, as_of, retention, tz)
            .groupBy("trip_id", "service_date")
            .agg(F.count_distinct("stop_sequence").alias("observed_stops")))
    inside = ((scheduled_instant("service_date", "_first", tz)
               >= ts_literal(retention_cutoff(as_of, retention)))
              & (scheduled_instant("service_date", "_last", tz) <= ts_literal(as_of)))
    return seen.join(schedule, "trip_id").filter(inside).select(
        "trip_id", "service_date", "scheduled_stops", "observed_stops",
        percent_2dp("observed_stops", "scheduled_stops").alias("coverage_percentage"))
