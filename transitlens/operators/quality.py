"""Data checks over the models and marts, and profiles of the raw inputs.

Checks count failures and never raise: a failing check is reported as a
warning and does not block publishing.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.functions import hour_start
from transitlens.operators.staging import in_service_pings, valid_coordinate
from transitlens.settings import RETENTION

log = logging.getLogger(__name__)

QUALITY_COLUMNS = ["model", "column_name", "check_name", "failures"]


def not_null_failures(col: str) -> Column:
    """Rows whose column is null."""
    return F.count_if(F.col(col).isNull())


def accepted_values_failures(col: str, values: list) -> Column:
    """Distinct non-null values outside the accepted list."""
    c = F.col(col)
    return F.count_distinct(F.when(c.isNotNull() & ~c.isin(values), c))


def range_failures(col: str, lo: float, hi: float) -> Column:
    """Non-null values outside [lo, hi]."""
    c = F.col(col)
    return F.count_if(c.isNotNull() & ~c.between(lo, hi))


def unique_failures(df: DataFrame, col: str) -> DataFrame:
    """One-row frame: number of values held by more than one row."""
    dup = df.groupBy(col).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return dup.agg(F.count(F.lit(1)).alias("failures"))


def _evaluate_checks(df: DataFrame, model: str, checks: list[tuple[str, str, Column]]) -> DataFrame:
    """Evaluate several column checks of one model in a single aggregate."""
    agg = df.agg(*[expr.alias(f"c{i}") for i, (_, _, expr) in enumerate(checks)])
    stack = ", ".join(f"'{col}', '{name}', c{i}" for i, (col, name, _) in enumerate(checks))
    return agg.selectExpr(
        f"'{model}' AS model",
        f"stack({len(checks)}, {stack}) AS (column_name, check_name, failures)"
    ).select("model", "column_name", "check_name", F.col("failures").cast("long"))


def quality_report(congestion: DataFrame, otp: DataFrame, corridors: DataFrame,
                   health: DataFrame) -> DataFrame:
    """The ten declared checks with their failure counts."""
    parts = [
        _evaluate_checks(congestion, "congestion_analysis", [
            ("vehicle_id", "not_null", not_null_failures("vehicle_id")),
            ("is_congestion_bottleneck", "accepted_values",
             accepted_values_failures("is_congestion_bottleneck", [True, False])),
        ]),
        _evaluate_checks(otp, "otp_hourly", [
            ("performance_hour", "not_null", not_null_failures("performance_hour")),
            ("congestion_rate", "not_null", not_null_failures("congestion_rate")),
            ("otp_percentage", "not_null", not_null_failures("otp_percentage")),
            ("congestion_rate", "range", range_failures("congestion_rate", 0, 100)),
        ]),
        _evaluate_checks(corridors, "corridor_performance", [
            ("shape_id", "not_null", not_null_failures("shape_id")),
            ("geometry_wkt", "not_null", not_null_failures("geometry_wkt")),
        ]),
        unique_failures(corridors, "geometry_wkt").select(
            F.lit("corridor_performance").alias("model"),
            F.lit("geometry_wkt").alias("column_name"), F.lit("unique").alias("check_name"),
            "failures"),
        _evaluate_checks(health, "feed_health", [
            ("ingestion_minute", "not_null", not_null_failures("ingestion_minute")),
        ]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warn_failures(report_rows) -> list:
    """Log a warning for each failing check row; returns the failing rows."""
    failing = [r for r in report_rows if r["failures"]]
    for r in failing:
        log.warning("data check failed: %s.%s %s (%d rows)", r["model"],
                    r["column_name"], r["check_name"], r["failures"])
    return failing


def ping_quality_profile(pings: DataFrame) -> DataFrame:
    """Per UTC hour of the raw store: rows, exact repeats and dirty-row counts.

    Rows are first counted per (hour, whole row); this partial aggregate
    collapses repeated copies before the shuffle.  The dirty-row flags are
    functions of the row, so they are summed weighted by the copy count.
    """
    cols = [c for c in pings.columns if c != "ping_hour"]
    per_row = pings.groupBy(hour_start("timestamp").alias("hour"), *cols).agg(
        F.count(F.lit(1)).alias("n"))
    n = F.col("n")

    def weighted(cond: Column) -> Column:
        return F.sum(F.when(cond, n).otherwise(0))

    invalid = ~(valid_coordinate("latitude") & valid_coordinate("longitude"))
    return per_row.groupBy("hour").agg(
        F.sum(n).alias("rows"),
        (F.sum(n) - F.count(F.lit(1))).alias("exact_repeat_rows"),
        weighted(invalid).alias("invalid_coordinates"),
        weighted(F.col("trip_id") == "").alias("out_of_service"),
        weighted((F.col("trip_id") != "") & (F.col("route_id") == "")).alias("empty_route"),
        weighted(F.col("current_stop_sequence").isNull()).alias("null_sequence"),
        weighted(F.col("speed").isNull() | F.isnan("speed")).alias("null_speed"),
        weighted(F.col("vehicle_id") == "").alias("empty_vehicle"),
    ).select("hour", *[F.col(c).cast("long") for c in [
        "rows", "exact_repeat_rows", "invalid_coordinates", "out_of_service",
        "empty_route", "null_sequence", "null_speed", "empty_vehicle"]])


def unscheduled_trip_pings(pings: DataFrame, trips: DataFrame, as_of: datetime | str,
                           retention: timedelta = RETENTION) -> DataFrame:
    """In-service pings whose trip id is absent from the timetable, per route."""
    known = trips.select("trip_id").filter(F.col("trip_id").isNotNull()).distinct()
    missing = in_service_pings(pings, as_of, retention).join(known, "trip_id", "left_anti")
    return missing.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("pings"), F.count_distinct("trip_id").alias("trips"),
        F.count_distinct("vehicle_id").alias("vehicles"))
