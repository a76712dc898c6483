"""Arrival delay prediction from earlier service days.

Predictions are medians of training delays at the most specific level that
has data, falling back level by level to the network-wide median:

* ``route_stop``        (route_id, stop_id): the baseline level
* ``route_stop_hour``   (route_id, stop_id, local scheduled hour)
* ``trip_stop``         (trip_id, stop_sequence): the same scheduled trip on
  earlier days

Which hierarchy to use is chosen on held-out data: the last training day is
predicted from the days before it, and the hierarchy with the lowest mean
absolute error wins (ties keep the baseline).  All fitting is grouped
medians and joins, so it scales with the arrivals like the other models.
Features use only identifiers, the schedule and training labels, never a
predicted row's observed time or delay.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.functions import local_hour
from transitlens.settings import NETWORK_TZ

LEVELS = {
    "route_stop": ["route_id", "stop_id"],
    "route_stop_hour": ["route_id", "stop_id", "sched_hour"],
    "trip_stop": ["trip_id", "stop_sequence"],
}

# Candidate hierarchies, most specific level first; the baseline comes first
# so that it wins ties.
HIERARCHIES = {
    "route_stop": ["route_stop"],
    "route_stop_hour": ["route_stop_hour", "route_stop"],
    "trip_stop": ["trip_stop", "route_stop"],
}

OUTPUT_COLUMNS = ["trip_id", "route_id", "stop_sequence", "service_date", "stop_id",
                  "predicted_delay_minutes"]


def model_features(rows: DataFrame, tz: str) -> DataFrame:
    """Add the local hour of the scheduled arrival."""
    return rows.withColumn("sched_hour", local_hour("scheduled_arrival_timestamp", tz))


def fit_medians(train: DataFrame, hierarchy: list[str]) -> tuple[list[DataFrame], DataFrame]:
    """Median training delay per level of the hierarchy, and overall."""
    tables = []
    for i, level in enumerate(hierarchy):
        keys = LEVELS[level]
        tables.append(train.groupBy(*keys).agg(
            F.percentile("delay_minutes", 0.5).alias(f"_m{i}")))
    overall = train.agg(F.percentile("delay_minutes", 0.5).alias("_overall"))
    return tables, overall


def predict_medians(rows: DataFrame, hierarchy: list[str], fitted) -> DataFrame:
    """Add ``predicted_delay_minutes``: the most specific fitted median."""
    tables, overall = fitted
    out = rows
    for i, (level, table) in enumerate(zip(hierarchy, tables)):
        out = _join_level(out, table, LEVELS[level], i)
    fallback = overall.scalar()
    preds = [F.col(f"_m{i}") for i in range(len(hierarchy))] + [fallback, F.lit(0.0)]
    return out.withColumn("predicted_delay_minutes", F.coalesce(*preds))


def _join_level(rows: DataFrame, table: DataFrame, keys: list[str], i: int) -> DataFrame:
    renamed = table.select(*[F.col(k).alias(f"_k{i}_{k}") for k in keys], f"_m{i}")
    cond = [rows[k].eqNullSafe(renamed[f"_k{i}_{k}"]) for k in keys]
    return rows.join(renamed, cond, "left").drop(*[f"_k{i}_{k}" for k in keys])


def mean_absolute_error(pred: DataFrame) -> DataFrame:
    """One-row frame: mean absolute error of the predictions."""
    return pred.agg(F.avg(F.abs(F.col("predicted_delay_minutes") - F.col("delay_minutes"))))


def choose_hierarchy(train: DataFrame) -> str:
    """Name of the hierarchy with the lowest held-out error on the last
    training day; the baseline when there is a single training day."""
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        first, last = train.agg(F.min("service_date"), F.max("service_date")).first()
        if first == last:
            return "route_stop"
        earlier = train.filter(F.col("service_date") < F.lit(last))
        held = train.filter(F.col("service_date") == F.lit(last))
        errors = train.sparkSession.range(1).select(*[
            mean_absolute_error(predict_medians(held, levels, fit_medians(earlier, levels)))
            .scalar().alias(name) for name, levels in HIERARCHIES.items()]).first()
    finally:
        train.unpersist()
    # The first of equals wins, which is the baseline.
    return min(HIERARCHIES, key=lambda name: float("inf") if errors[name] is None else errors[name])


def arrival_delay_model(performance: DataFrame, tz: str = NETWORK_TZ,
                        hierarchy: str | None = None) -> DataFrame:
    """Predicted delays for the latest service day's arrivals.

    Training rows are the arrival model's rows on earlier service dates; the
    latest date's rows are predicted, repeats kept.
    """
    rows = model_features(performance, tz)
    latest = rows.agg(F.max("service_date")).first()[0]
    train = rows.filter(F.col("service_date") < F.lit(latest))
    test = rows.filter(F.col("service_date") == F.lit(latest))
    name = hierarchy or choose_hierarchy(train)
    levels = HIERARCHIES[name]
    return predict_medians(test, levels, fit_medians(train, levels)).select(*OUTPUT_COLUMNS)


def baseline_predictions(performance: DataFrame, tz: str = NETWORK_TZ) -> DataFrame:
    """The baseline predictor: training median per (route, stop), else the
    overall training median."""
    return arrival_delay_model(performance, tz, hierarchy="route_stop")
