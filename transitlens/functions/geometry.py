"""WKT text for points and line strings in WGS84 (longitude first)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_number(col: Column | str) -> Column:
    """A coordinate as plain decimal text: at most nine places, no trailing
    zeros, no bare point and no exponent (``-122``, ``37.299999237``)."""
    c = F.col(col) if isinstance(col, str) else col
    fixed = c.cast("decimal(38,9)").cast("string")
    return F.regexp_replace(F.regexp_replace(fixed, "0+$", ""), r"\.$", "")


def point_wkt(lon: Column | str, lat: Column | str) -> Column:
    """``POINT (lon lat)``; null when either coordinate is null."""
    return F.concat(F.lit("POINT ("), plain_number(lon), F.lit(" "),
                    plain_number(lat), F.lit(")"))


def linestring_wkt(points: Column | str, lon_field: str = "lon",
                   lat_field: str = "lat") -> Column:
    """``LINESTRING (lon lat, ...)`` from an ordered array of point structs."""
    pts = F.col(points) if isinstance(points, str) else points
    texts = F.transform(pts, lambda p: F.concat(
        plain_number(p[lon_field]), F.lit(" "), plain_number(p[lat_field])))
    return F.concat(F.lit("LINESTRING ("), F.array_join(texts, ", "), F.lit(")"))
