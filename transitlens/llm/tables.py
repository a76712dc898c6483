"""Reading the text tables and settings shared by the operators here."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.settings import ensure_checkpoint_dir, shared_work_dir, ship_package


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``<root>/<name>.parquet``; also readies the session for tasks in Python."""
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def fold(key: Column, folds: int) -> Column:
    """Fold of a row, from the CRC-32 of its key written as text."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_slices(batches: Iterator[pa.RecordBatch], chars: int
                ) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """Keys and texts of two-column Arrow batches, at most about ``chars`` characters
    at a time (or a single longer text)."""
    for batch in batches:
        keys, texts = batch.columns
        sizes = [0 if n is None else n for n in pc.binary_length(texts).to_pylist()]
        start = total = 0
        for i, size in enumerate(sizes):
            if total and total + size > chars:
                yield keys[start:i], texts[start:i].to_pylist()
                start, total = i, 0
            total += size
        if start < len(sizes):
            yield keys[start:], texts[start:].to_pylist()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that later steps neither
    compute it again nor depend on the executors that made it."""
    path = shared_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
