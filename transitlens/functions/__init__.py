"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from transitlens.functions.geometry import linestring_wkt, plain_number, point_wkt
from transitlens.functions.numeric import (
    nan_to_null, percent_2dp, percent_cents, round_micros_to_minutes_2dp,
)
from transitlens.functions.timefns import (
    gtfs_time, hour_start, local_hour, micros_between, minute_start, minutes_between,
    scheduled_instant, seconds_between, service_date, ts_literal, utc_instant,
)

__all__ = [
    "gtfs_time", "hour_start", "local_hour", "micros_between", "minute_start", "minutes_between",
    "scheduled_instant", "seconds_between", "service_date", "ts_literal",
    "utc_instant", "nan_to_null", "percent_2dp", "percent_cents",
    "round_micros_to_minutes_2dp", "linestring_wkt", "plain_number", "point_wkt",
]
