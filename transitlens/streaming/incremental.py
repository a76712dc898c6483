"""Incremental per-minute ingest counts, feed outages and stop arrivals.

Each micro-batch is reduced to a partial result, and a reader merges the partial
results, of which few remain because neighbours are merged for good.  The work
of a batch thus depends on its own rows alone.  Minimum, maximum, sum and the
set of (minute, vehicle) pairs merge exactly, so late rows count in full.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.functions import minute_start, service_date
from transitlens.operators.arrivals import ARRIVAL_DELAY_COLUMNS, match_schedule
from transitlens.operators.staging import drop_invalid_coordinates
from transitlens.plans import marts
from transitlens.schemas import PINGS
from transitlens.settings import NETWORK_TZ, ensure_small_tasks
from transitlens.streaming.ownership import claim
from transitlens.streaming.partials import add_partial, read_partials

SIGHTING = ["trip_id", "route_id", "stop_sequence", "service_date"]


def read_ping_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Pings as a stream of Parquet files in file order."""
    ensure_small_tasks(spark)
    return (spark.readStream.schema(PINGS).option("maxFilesPerTrigger", str(max_files_per_trigger))
            .parquet(folder))


def live_rows(pings: DataFrame) -> DataFrame:
    """Valid coordinates, a trip and a stop sequence (no retention window)."""
    return drop_invalid_coordinates(pings).filter(
        (F.col("trip_id") != "") & F.col("current_stop_sequence").isNotNull())


def vehicle_minutes(pings: DataFrame) -> DataFrame:
    """Partial per-minute counts: rows and latest ping per minute and vehicle."""
    return (live_rows(pings).groupBy(minute_start("timestamp").alias("ingestion_minute"), "vehicle_id")
            .agg(F.count(F.lit(1)).alias("pings"), F.max("timestamp").alias("latest")))


def merge_vehicle_minutes(partial: DataFrame) -> DataFrame:
    """Several partial counts as one."""
    return partial.groupBy("ingestion_minute", "vehicle_id").agg(
        F.sum("pings").alias("pings"), F.max("latest").alias("latest"))


def merge_minutes(partial: DataFrame) -> DataFrame:
    """Per minute, rows, distinct vehicles and latest ping over all partial counts."""
    return (merge_vehicle_minutes(partial).groupBy("ingestion_minute")
            .agg(F.sum("pings").alias("records_ingested"),
                 F.count(F.lit(1)).alias("active_reporting_vehicles"),
                 F.max("latest").alias("latest_ping_in_minute")))


def sightings(pings: DataFrame, tz: str = NETWORK_TZ) -> DataFrame:
    """Earliest ping per trip, route, sequence and service date."""
    return merge_sightings(live_rows(pings).select(
        "trip_id", "route_id", F.col("current_stop_sequence").alias("stop_sequence"),
        service_date("timestamp", tz).alias("service_date"),
        F.col("timestamp").alias("actual_arrival_timestamp")))


def merge_sightings(partial: DataFrame) -> DataFrame:
    """The earliest of all partial sightings."""
    return partial.groupBy(*SIGHTING).agg(
        F.min("actual_arrival_timestamp").alias("actual_arrival_timestamp"))


def _run(spark: SparkSession, folder: str, reduce: Callable[[DataFrame], DataFrame],
         merge: Callable[[DataFrame], DataFrame], out: str, checkpoint: str,
         files_per_batch: int) -> DataFrame:
    """Store a partial result for every ``files_per_batch`` new files in ``folder``; returns all
    stored ones."""
    def write(batch: DataFrame, batch_id: int) -> None:
        claim(spark, out, batch)
        add_partial(reduce(batch), out, batch_id, merge)

    (read_ping_stream(spark, folder, files_per_batch).writeStream.foreachBatch(write)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
     .awaitTermination())
    return read_partials(spark, out, reduce(spark.createDataFrame([], PINGS)))


def stream_ingest_per_minute(spark: SparkSession, folder: str, out: str, checkpoint: str,
                             files_per_batch: int = 1) -> DataFrame:
    """Count the pings of every file in ``folder`` per minute, new files only once."""
    return merge_minutes(_run(spark, folder, vehicle_minutes, merge_vehicle_minutes, out,
                              checkpoint, files_per_batch))


def stream_feed_outages(spark: SparkSession, folder: str, out: str, checkpoint: str,
                        min_gap_seconds: int = 120, files_per_batch: int = 1) -> DataFrame:
    """Feed outages over the merged minutes, so a gap that a late row fills disappears."""
    minutes = stream_ingest_per_minute(spark, folder, out, checkpoint, files_per_batch)
    return marts.feed_outages(marts.ingest_gaps(minutes), min_gap_seconds)


def stream_arrivals(spark: SparkSession, folder: str, stop_times: DataFrame, out: str,
                    checkpoint: str, tz: str = NETWORK_TZ, files_per_batch: int = 1) -> DataFrame:
    """First sightings matched to the timetable when read; a late, earlier ping
    replaces the sighting it precedes."""
    partial = _run(spark, folder, lambda batch: sightings(batch, tz), merge_sightings, out,
                   checkpoint, files_per_batch)
    return match_schedule(merge_sightings(partial), stop_times, tz).select(*ARRIVAL_DELAY_COLUMNS)
