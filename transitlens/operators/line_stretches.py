"""Where on its route line a vehicle crawls.

A position is held against the few segments near its own cell of a grid,
however long the line is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.operators.detours import OFF_ROUTE_M
from transitlens.operators.line_grid import METRES_PER_DEGREE, cell_of, in_grid, planar_segments

STRETCH_M = 500.0


def stretch_ends(segments: DataFrame, stretch_m: float) -> DataFrame:
    """Both ends of every stretch of each line, in degrees."""
    marks = F.sequence(F.ceil(F.col("at") / stretch_m), F.floor((F.col("at") + F.col("length")) / stretch_m))
    inside = F.when(F.ceil(F.col("at") / stretch_m) <= F.floor((F.col("at") + F.col("length")) / stretch_m), marks)

    def point(part: Column) -> Column:
        return F.struct(((F.col("y") + part * F.col("dy")) / METRES_PER_DEGREE).alias("lat"),
                        ((F.col("x") + part * F.col("dx")) / F.col("per_lon")).alias("lon"))

    part = F.when(F.col("length") > 0, (F.col("mark") * stretch_m - F.col("at")) / F.col("length")).otherwise(0.0)
    marked = (segments.withColumn("mark", F.explode(inside)).groupBy("shape_id", "mark")
              .agg(F.min_by(point(part), "at").alias("start")))
    last = segments.groupBy("shape_id").agg(
        F.max_by(point(F.lit(1.0)), F.struct("at", "length")).alias("line_end"),
        F.max(F.col("at") + F.col("length")).alias("total"))
    following = marked.select("shape_id", (F.col("mark") - 1).alias("mark"), F.col("start").alias("end"))
    return (marked.join(following, ["shape_id", "mark"], "left").join(last, "shape_id")
            .filter((F.col("mark") == 0) | (F.col("mark") * stretch_m < F.col("total")))
            .select("shape_id", F.col("mark").alias("stretch"), "start", F.coalesce("end", "line_end").alias("end")))


def bottleneck_line_stretches(congestion: DataFrame, shape_points: DataFrame, stretch_m: float = STRETCH_M,
                              limit_m: float = OFF_ROUTE_M) -> DataFrame:
    """Pings, bottlenecks and median speed on each stretch of every route line.

    A ping belongs to the nearest point of its line, the first of several.
    Those more than ``limit_m`` away count in a row without a stretch.
    """
    segments = planar_segments(shape_points)
    lines = segments.groupBy("shape_id").agg(F.first("per_lon").alias("scale"),
                                             F.max(F.col("at") + F.col("length")).alias("total"))
    place = ["shape_id", "px", "py", "total", "vehicle_speed_mps", "is_congestion_bottleneck"]
    pings = (congestion.filter("shape_id is not null").join(lines, "shape_id")
             .withColumn("px", F.col("vehicle_lon") * F.col("scale"))
             .withColumn("py", F.col("vehicle_lat") * METRES_PER_DEGREE)
             .groupBy(*place).agg(F.count("*").alias("n"))
             .withColumn("cell", cell_of(F.col("px"), F.col("py"), limit_m)))
    x, y = F.col("x") - F.col("px"), F.col("y") - F.col("py")
    part = F.when(F.col("length") > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), -(
        x * F.col("dx") + y * F.col("dy")) / (F.col("length") * F.col("length"))))).otherwise(0.0)
    # Micrometres don't decide which of two equally near points is nearest.
    away = F.round(F.hypot(x + part * F.col("dx"), y + part * F.col("dy")), 6)
    nearest = (pings.join(in_grid(segments, limit_m), ["shape_id", "cell"], "left")
               .groupBy(*place, "n", "cell").agg(F.min(F.struct(
                   away.alias("metres"), (F.col("at") + part * F.col("length")).alias("at"))).alias("point")))
    last = F.greatest(F.lit(0), F.ceil(F.col("total") / stretch_m) - 1)
    stretch = F.when(F.col("point.metres") <= limit_m, F.least(F.floor(F.col("point.at") / stretch_m), last))
    counted = nearest.groupBy("shape_id", stretch.alias("stretch")).agg(
        F.sum("n").alias("pings"),
        F.sum(F.when(F.col("is_congestion_bottleneck"), F.col("n")).otherwise(0)).alias("bottleneck_pings"),
        F.percentile("vehicle_speed_mps", F.lit(0.5), F.col("n")).alias("median_speed_mps"))
    return counted.join(stretch_ends(segments, stretch_m), ["shape_id", "stretch"], "left").select(
        "shape_id", "stretch", "pings", "bottleneck_pings", "median_speed_mps",
        F.col("start.lat").alias("from_lat"), F.col("start.lon").alias("from_lon"),
        F.col("end.lat").alias("to_lat"), F.col("end.lon").alias("to_lon"))
