"""Landed GTFS timetable archives (ZIP files of CSV members).

A ZIP cannot be split, so each archive is read whole by one task; archives
spread across tasks.  Members are parsed with the ``csv`` module inside
``mapInPandas`` and yielded in chunks, so a large ``stop_times.txt`` never
has to sit in memory as one frame.  An archive is read through once before its
first row leaves, so a damaged one gives no rows at all.  Reading the rows of all
members together (:func:`extract_network`) unpacks a checked archive once more.
Columns are matched by header name; ids and names are kept verbatim and an
empty field is null.
"""

from __future__ import annotations

import csv
import io
import struct
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DoubleType, IntegerType, StringType, StructField, StructType,
)

from transitlens.operators.network import build_shape_lines
from transitlens.settings import ship_package

GTFS_MEMBERS = ("stops.txt", "routes.txt", "trips.txt", "shapes.txt", "stop_times.txt")

# Columns read from each member, with their types.
MEMBER_COLUMNS = {
    "stops.txt": [("stop_id", StringType()), ("stop_name", StringType()),
                  ("stop_lat", DoubleType()), ("stop_lon", DoubleType())],
    "routes.txt": [("route_id", StringType()), ("route_short_name", StringType()),
                   ("route_long_name", StringType()), ("route_type", IntegerType())],
    "trips.txt": [("trip_id", StringType()), ("route_id", StringType()),
                  ("shape_id", StringType()), ("direction_id", IntegerType())],
    "shapes.txt": [("shape_id", StringType()), ("shape_pt_lat", DoubleType()),
                   ("shape_pt_lon", DoubleType()), ("shape_pt_sequence", IntegerType())],
    "stop_times.txt": [("trip_id", StringType()), ("arrival_time", StringType()),
                       ("departure_time", StringType()), ("stop_id", StringType()),
                       ("stop_sequence", IntegerType())],
}

_CHUNK_ROWS = 50_000


def member_schema(member: str) -> StructType:
    return StructType([StructField("path", StringType())] +
                      [StructField(n, t) for n, t in MEMBER_COLUMNS[member]])


def _convert(value: str | None, dtype):
    if value is None or value == "":
        return None
    if isinstance(dtype, StringType):
        return value
    try:
        if isinstance(dtype, IntegerType):
            return int(value.strip())
        return float(value.strip())
    except ValueError:
        return None


def _member_rows(content: bytes, member: str) -> Iterator[list]:
    """Rows of one CSV member, columns found by header name."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        if member not in zf.namelist():
            return
        with zf.open(member) as raw:
            text = io.TextIOWrapper(raw, encoding="utf-8-sig", newline="")
            reader = csv.reader(text)
            header = next(reader, None)
            if header is None:
                return
            index = {name.strip(): i for i, name in enumerate(header)}
            wanted = MEMBER_COLUMNS[member]
            positions = [index.get(name) for name, _ in wanted]
            for rec in reader:
                if not rec:
                    continue
                yield [_convert(rec[p] if p is not None and p < len(rec) else None, t)
                       for p, (_, t) in zip(positions, wanted)]


_DAMAGE = (zipfile.BadZipFile, zlib.error, struct.error, EOFError, OSError, UnicodeDecodeError,
           csv.Error, RuntimeError, ValueError)


def _readable_members(content: bytes) -> set[str] | None:
    """Names of the members of an archive that can be read from end to end, else None."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            names = set(zf.namelist())
            for other in names.difference(GTFS_MEMBERS):
                with zf.open(other) as raw:         # its checksum is compared at the end
                    while raw.read(1 << 20):
                        pass
        for member in names.intersection(GTFS_MEMBERS):
            for _ in _member_rows(content, member):
                pass
        return names
    except _DAMAGE:
        return None


def _extractor(member: str):
    names = ["path"] + [n for n, _ in MEMBER_COLUMNS[member]]
    ints = [n for n, t in MEMBER_COLUMNS[member] if isinstance(t, IntegerType)]

    def frame(rows):
        df = pd.DataFrame(rows, columns=names)
        for c in ints:
            df[c] = df[c].astype("Int64")
        return df

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                content = bytes(content or b"")
                if _readable_members(content) is None:
                    continue
                rows = []
                for rec in _member_rows(content, member):
                    rows.append([path] + rec)
                    if len(rows) >= _CHUNK_ROWS:
                        yield frame(rows)
                        rows = []
                if rows:
                    yield frame(rows)
    return run


def extract_gtfs_member(archives: DataFrame, member: str) -> DataFrame:
    """Rows of one member (``stops.txt`` ...) from every readable archive,
    with the archive's path first.  Unreadable archives, and archives without
    the member, give no rows."""
    ship_package(archives.sparkSession)
    return archives.select("path", "content").mapInPandas(_extractor(member),
                                                          member_schema(member))


NETWORK_ROWS = StructType([StructField("path", StringType()), StructField("member", StringType())] + [
    StructField(n, t) for n, t in dict(c for m in GTFS_MEMBERS for c in MEMBER_COLUMNS[m]).items()])


def _all_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = {StringType(): pa.string(), DoubleType(): pa.float64(), IntegerType(): pa.int32()}
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"].to_pylist()):
            for member in GTFS_MEMBERS:
                names = [n for n, _ in MEMBER_COLUMNS[member]]
                rows = _member_rows(content, member)
                while chunk := list(islice(rows, _CHUNK_ROWS)):
                    known = dict(zip(names, zip(*chunk)))
                    known |= {"path": [path] * len(chunk), "member": [member] * len(chunk)}
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(known[f.name], kinds[f.dataType]) if f.name in known
                         else pa.nulls(len(chunk), kinds[f.dataType]) for f in NETWORK_ROWS],
                        NETWORK_ROWS.names)


def extract_network(archives: DataFrame) -> DataFrame:
    """Rows of all five members of archives that :func:`classify_archives` found complete.

    ``member`` tells them apart; columns that a member lacks are null.
    """
    ship_package(archives.sparkSession)
    return archives.select("path", "content").mapInArrow(_all_rows, NETWORK_ROWS)


def member_of(network: DataFrame, member: str) -> DataFrame:
    """One member's rows and columns of :func:`extract_network`."""
    return network.filter(F.col("member") == member).select(
        "path", *[n for n, _ in MEMBER_COLUMNS[member]])


def extract_archive_stop_times(archives: DataFrame) -> DataFrame:
    return extract_gtfs_member(archives, "stop_times.txt")


def extract_archive_stops(archives: DataFrame) -> DataFrame:
    return extract_gtfs_member(archives, "stops.txt")


def extract_archive_shape_lines(archives: DataFrame) -> DataFrame:
    """Each archive shape's WKT line, built by Spark from ``shapes.txt`` points."""
    points = extract_gtfs_member(archives, "shapes.txt")
    return build_shape_lines(points, keys=("path", "shape_id"))


_INSPECTED = StructType([StructField("path", StringType()),
                         StructField("readable", BooleanType()),
                         StructField("complete", BooleanType())])


def _inspect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for path, content in zip(batch["path"], batch["content"]):
            names = _readable_members(bytes(content or b""))
            out.append((path, names is not None, bool(names) and names.issuperset(GTFS_MEMBERS)))
        yield pd.DataFrame(out, columns=["path", "readable", "complete"])


def classify_archives(archives: DataFrame) -> DataFrame:
    """Status of every archive: ``loaded`` (latest complete one of its folder),
    ``superseded`` (an older complete one) or ``rejected`` (unreadable or
    missing a member).  A folder is the path up to its last ``/``."""
    ship_package(archives.sparkSession)
    checked = archives.select("path", "content").mapInPandas(_inspect, _INSPECTED)
    meta = archives.select("path", "modification_time",
                           F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("folder"))
    joined = meta.join(checked, "path", "left")
    w = Window.partitionBy("folder", "complete").orderBy(
        F.col("modification_time").desc(), F.col("path").desc())
    rank = F.row_number().over(w)
    status = (F.when(~F.coalesce(F.col("complete"), F.lit(False)), F.lit("rejected"))
              .when(rank == 1, F.lit("loaded")).otherwise(F.lit("superseded")))
    return joined.select("path", "folder", status.alias("status"))
