"""The delay model meets the bar set by the per-(route, stop) median."""

from pyspark.sql import functions as F

from transitlens.operators import delay_model
from transitlens.plans import queries


def test_model_error_not_above_baseline(spark, data_dir):
    perf = queries.arrival_performance(spark, f"{data_dir}/sf0.01")
    rows = delay_model.model_features(perf, "America/Los_Angeles")
    latest = rows.agg(F.max("service_date")).first()[0]
    train = rows.filter(F.col("service_date") < F.lit(latest))
    test = rows.filter(F.col("service_date") == F.lit(latest))

    def mae(name):
        levels = delay_model.HIERARCHIES[name]
        pred = delay_model.predict_medians(test, levels, delay_model.fit_medians(train, levels))
        return delay_model.mean_absolute_error(pred).first()[0]

    chosen = delay_model.choose_hierarchy(train)
    assert mae(chosen) <= mae("route_stop") + 1e-12
    out = queries.arrival_delay_model(spark, f"{data_dir}/sf0.01")
    assert out.count() == test.count()
    assert out.filter(F.col("predicted_delay_minutes").isNull()).count() == 0
