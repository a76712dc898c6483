"""One stream per output folder.

A stream numbers its micro-batches from 0 under its checkpoint.  Started anew
with another checkpoint, it would read every file again and add its rows a
second time.  So the first stream to write to a folder leaves its id there,
and any other stream is refused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitlens.sources.commits import read_if_present

OWNER = "_stream"


def claim(spark: SparkSession, folder: str, batch: DataFrame) -> None:
    """Let the stream that ``batch`` belongs to write to ``folder``, or raise."""
    stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    known = read_if_present(spark, f"{folder}/{OWNER}", "stream_id string")
    owner = known.first() if known is not None else None
    if owner is None:
        (spark.createDataFrame([(stream,)], "stream_id string").coalesce(1)
         .write.mode("overwrite").parquet(f"{folder}/{OWNER}"))
    elif owner["stream_id"] != stream:
        raise ValueError(f"{folder} is filled by another stream ({owner['stream_id']}): start this "
                         "one from that stream's checkpoint, or with a new folder")
