"""Streaming ingest of landed frame files into the ping store.

Frames are read with the ``binaryFile`` stream source, so each landed file is
processed exactly once across restarts (the checkpoint records which files
each micro-batch took).  ``foreachBatch`` writes a micro-batch's rows to the
ping store under the batch's own name, so a retried batch replaces its earlier
attempt.  After each batch the store is trimmed to the retention window.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.operators.staging import drop_invalid_coordinates
from transitlens.settings import RETENTION
from transitlens.sources import frames as feed
from transitlens.sources.store import append_pings, expire_pings
from transitlens.streaming.ownership import claim

# Columns of Spark's binaryFile source.
BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"


def read_frame_stream(spark: SparkSession, landing_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Frame files as a stream, in the columns of the landed-file tables."""
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE)
              .option("pathGlobFilter", "*.pb")
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing_dir).select(
        "path", F.col("modificationTime").alias("modification_time"), "length", "content")


def _batch_writer(spark: SparkSession, store: str, retention: timedelta,
                  as_of: datetime | str | None,
                  on_batch: Callable[[SparkSession, int], None] | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        claim(spark, store, batch)
        decoded = feed.decode_frames(feed.with_fetch_time(batch)).persist(
            StorageLevel.MEMORY_AND_DISK)
        try:
            append_pings(drop_invalid_coordinates(feed.positions_of(decoded)), store,
                         f"stream-{batch_id}")
            feed.warn_undecodable(feed.errors_of(decoded, batch))
            newest = as_of or decoded.filter(F.col("error").isNull()).agg(
                F.max("fetch_time")).first()[0]
        finally:
            decoded.unpersist()
        if newest is not None:
            expire_pings(spark, store, newest, retention)
        if on_batch is not None:
            on_batch(spark, batch_id)
    return write


def stream_vehicle_frames(frames: DataFrame, store: str, checkpoint: str,
                          retention: timedelta = RETENTION, available_now: bool = True,
                          on_batch: Callable[[SparkSession, int], None] | None = None,
                          as_of: datetime | str | None = None):
    """Start the ingest of a stream of frames, as :func:`read_frame_stream` gives it.

    With ``available_now`` it processes every landed file and stops.  Pings
    expire measured back from ``as_of``, by default from each batch's newest
    frame.  A store takes one stream: one with a new checkpoint is refused.
    Returns the streaming query.
    """
    writer = (frames.writeStream
              .foreachBatch(_batch_writer(frames.sparkSession, store, retention, as_of, on_batch))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()
