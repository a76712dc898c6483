"""Landed GTFS-Realtime frames: fetch times, decoding and quarantine.

A frame is one file holding one ``FeedMessage`` snapshot of the fleet.  The
fetch time is read from the file name (``vp_YYYYMMDDTHHMMSSZ``) and falls
back to the landing time.  Decoding runs in Python workers with
``mapInArrow``: Spark splits the frames across tasks and Arrow moves them
in batches; each frame is parsed once and yields its vehicle rows or one
error row.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType, IntegerType, StringType, StructField, StructType, TimestampType,
)

from transitlens.functions import seconds_between
from transitlens.settings import ship_package

log = logging.getLogger(__name__)

# File-name stamp of the fetch time, e.g. vp_20260309T070018Z.
FETCH_STAMP = r"vp_(\d{8}T\d{6}Z)"
FETCH_STAMP_FORMAT = "yyyyMMdd'T'HHmmss'Z'"

POSITION_COLUMNS = [
    "timestamp", "vehicle_id", "trip_id", "route_id", "latitude", "longitude",
    "bearing", "speed", "current_stop_sequence",
]

DECODED = StructType([
    StructField("path", StringType()), StructField("fetch_time", TimestampType()),
    StructField("vehicle_id", StringType()), StructField("trip_id", StringType()),
    StructField("route_id", StringType()), StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()), StructField("bearing", DoubleType()),
    StructField("speed", DoubleType()), StructField("current_stop_sequence", IntegerType()),
    StructField("error", StringType()),
])


def fetch_time(path_col: str = "path", modified_col: str = "modification_time"):
    """Fetch time: the first name stamp read as UTC whole seconds, else the
    landing time."""
    stamp = F.regexp_extract(F.col(path_col), FETCH_STAMP, 1)
    parsed = F.try_to_timestamp(F.when(stamp != "", stamp), F.lit(FETCH_STAMP_FORMAT))
    return F.coalesce(parsed, F.col(modified_col))


def with_fetch_time(frames: DataFrame) -> DataFrame:
    """Add ``fetch_time`` to a frame table (path, modification_time, ...)."""
    return frames.withColumn("fetch_time", fetch_time())


def scan_feed_frames(spark: SparkSession, landing_dir: str,
                     glob: str = "*.pb") -> DataFrame:
    """Read landed frame files with their fetch times (``binaryFile`` source)."""
    raw = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
           .option("recursiveFileLookup", "true").load(landing_dir))
    frames = raw.select("path", F.col("modificationTime").alias("modification_time"),
                        "length", "content")
    return with_fetch_time(frames)


def frame_fetch_times(frames: DataFrame) -> DataFrame:
    """Each frame's fetch time and how many seconds after it the file landed."""
    timed = with_fetch_time(frames)
    return timed.select(
        "path", "fetch_time", "modification_time", "length",
        seconds_between("modification_time", "fetch_time").alias("landing_delay_seconds"))


_MAX_SEQUENCE = 2**31 - 1


def _vehicle_rows(content: bytes, cls) -> list[tuple]:
    """Vehicle values of one frame; raises if any part of it cannot be read.

    A stop sequence beyond the range of an int becomes null.
    """
    from google.protobuf.message import DecodeError

    msg = cls()
    msg.ParseFromString(content)
    if not msg.IsInitialized():
        raise DecodeError("missing required fields")
    rows = []
    for ent in msg.entity:
        if not ent.HasField("vehicle"):
            continue
        vp = ent.vehicle
        trip = vp.trip if vp.HasField("trip") else None
        pos = vp.position if vp.HasField("position") else None
        veh = vp.vehicle if vp.HasField("vehicle") else None
        ids = (veh.id if veh is not None and veh.HasField("id") else "",
               trip.trip_id if trip is not None and trip.HasField("trip_id") else "",
               trip.route_id if trip is not None and trip.HasField("route_id") else "")
        for text in ids:
            text.encode()
        seq = vp.current_stop_sequence if vp.HasField("current_stop_sequence") else None
        rows.append((*ids, pos.latitude if pos is not None else None,
                     pos.longitude if pos is not None else None,
                     pos.bearing if pos is not None and pos.HasField("bearing") else None,
                     pos.speed if pos is not None and pos.HasField("speed") else None,
                     seq if seq is None or seq <= _MAX_SEQUENCE else None))
    return rows


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse each frame of each Arrow batch; floats keep NaN apart from null."""
    from transitlens.sources.feed_proto import feed_message_class

    cls = feed_message_class()
    arrow_schema = pa.schema([
        ("path", pa.string()), ("fetch_time", pa.timestamp("us", tz="UTC")),
        ("vehicle_id", pa.string()), ("trip_id", pa.string()), ("route_id", pa.string()),
        ("latitude", pa.float64()), ("longitude", pa.float64()), ("bearing", pa.float64()),
        ("speed", pa.float64()), ("current_stop_sequence", pa.int32()), ("error", pa.string()),
    ])
    for batch in batches:
        out: list[list] = [[] for _ in arrow_schema.names]

        def emit(*values):
            for column, value in zip(out, values):
                column.append(value)

        paths = batch.column("path").to_pylist()
        times = batch.column("fetch_time").to_pylist()
        contents = batch.column("content").to_pylist()
        for path, ts, content in zip(paths, times, contents):
            try:
                rows = _vehicle_rows(content or b"", cls)
            except Exception as exc:  # whatever is wrong with it, one frame never stops the rest
                emit(path, ts, *[None] * 8, f"{type(exc).__name__}: {exc}")
                continue
            for row in rows:
                emit(path, ts, *row, None)
        if out[0]:
            yield pa.RecordBatch.from_arrays(
                [pa.array(col, type=field.type) for col, field in zip(out, arrow_schema)],
                schema=arrow_schema)


def decode_frames(frames: DataFrame) -> DataFrame:
    """Parse every frame once: vehicle rows (``error`` null) and one row per
    undecodable frame (``error`` set, vehicle columns null)."""
    ship_package(frames.sparkSession)
    timed = frames if "fetch_time" in frames.columns else with_fetch_time(frames)
    return timed.select("path", "fetch_time", "content").mapInArrow(_decode_batches, DECODED)


def positions_of(decoded: DataFrame) -> DataFrame:
    """The vehicle-position rows of decoded frames, stamped with fetch time."""
    return decoded.filter(F.col("error").isNull()).select(
        F.col("fetch_time").alias("timestamp"), "vehicle_id", "trip_id", "route_id",
        "latitude", "longitude", "bearing", "speed", "current_stop_sequence")


def errors_of(decoded: DataFrame, frames: DataFrame) -> DataFrame:
    """The undecodable frames with their stored length and the reason."""
    bad = decoded.filter(F.col("error").isNotNull()).select("path", "fetch_time", "error")
    return bad.join(frames.select("path", "length"), "path", "left").select(
        "path", "fetch_time", "length", "error")


def warn_undecodable(errors: DataFrame) -> None:
    """Log each undecodable frame with its fetch time, length and reason, row by row."""
    for row in errors.toLocalIterator():
        log.warning("undecodable frame skipped: %s, fetched %s, %s bytes: %s",
                    row["path"], row["fetch_time"], row["length"], row["error"])


def decode_vehicle_positions(frames: DataFrame) -> DataFrame:
    """One row per vehicle entity of every decodable frame.

    Absent ids become ``''``, absent numbers null; positions are the wire's
    32-bit floats widened exactly to double, NaN kept.
    """
    return positions_of(decode_frames(frames))


def quarantine_bad_frames(frames: DataFrame) -> DataFrame:
    """Frames that cannot be decoded (truncated, corrupt, missing a required
    field); empty but valid frames are not listed."""
    return errors_of(decode_frames(frames), frames)
