"""Token totals kept up to date by signed changes.

Totals by source, language and tokenizer are sums, so they never need a full
recount: a new document adds its count, a deleted one subtracts it, and a
revised one does both.  Each batch of changes is summed per group and written
to a folder of its own, and then one row in a log makes it count.  A batch
that is sent again changes nothing, and one that failed half-way was never
logged, so it can simply be sent again.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm.tables import text_slices

GROUP = ["source", "lang", "tokenizer"]
CHANGE = "source string, lang string, tokenizer string, n_docs long, n_tokens long"
# How the byte-level vocabulary splits a text before merging.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


@lru_cache(maxsize=1)
def _encoding(ranks: bytes):
    """The encoding that a Python worker keeps from task to task."""
    import base64

    import tiktoken

    table = {base64.b64decode(token): int(rank)
             for token, rank in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def count_document_tokens(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``tokenizer`` and ``n_tokens`` of every document.

    ``tokenizer`` names the vocabulary file and its version (the start of its
    digest).  A null or empty text has no tokens.
    """
    with open(ranks_path, "rb") as f:
        ranks = f.read()
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    version = f"{os.path.basename(ranks_path)}@{hashlib.sha256(ranks).hexdigest()[:8]}"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(shared.value)
        for keys, texts in text_slices(batches, 4_000_000):
            n = [len(encoding.encode_ordinary(t)) if t else 0 for t in texts]
            yield pa.RecordBatch.from_arrays([keys, pa.array(n, pa.int64())], ["doc", "n_tokens"])

    rows = docs.select(F.struct("doc_id", "source", "lang").alias("doc"), "text")
    kind = rows.schema["doc"].dataType.simpleString()
    return (rows.mapInArrow(count, f"doc {kind}, n_tokens bigint")
            .select("doc.*", F.lit(version).alias("tokenizer"), "n_tokens"))


def changes(added: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """Signed changes from document counts; a revised document is in both tables."""
    signed = [df.select(*GROUP, F.lit(sign).cast("long").alias("n_docs"),
                        (sign * F.col("n_tokens")).cast("long").alias("n_tokens"))
              for df, sign in ((added, 1), (removed, -1)) if df is not None]
    return signed[0] if len(signed) == 1 else signed[0].unionByName(signed[1])


def _log(spark: SparkSession, store: str) -> DataFrame | None:
    """Committed batches with the folder that counts for each, or None before the first."""
    try:
        rows = spark.read.schema("batch string, attempt string").parquet(f"{store}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return rows.groupBy("batch").agg(F.min("attempt").alias("attempt"))


def commit_batch(spark: SparkSession, store: str, batch: str, signed: DataFrame) -> bool:
    """Add a batch of signed changes to the totals; False if it was committed before."""
    log = _log(spark, store)
    if log is not None and not log.filter(F.col("batch") == batch).isEmpty():
        return False
    attempt = uuid.uuid4().hex
    sums = signed.groupBy(*GROUP).agg(F.sum("n_docs").alias("n_docs"),
                                      F.sum("n_tokens").alias("n_tokens"))
    sums.write.parquet(f"{store}/changes/attempt={attempt}")
    entry = spark.createDataFrame([(batch, attempt)], "batch string, attempt string")
    entry.coalesce(1).write.mode("append").parquet(f"{store}/log")
    return True


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Current documents and tokens per source, language and tokenizer.

    Null sources and languages are groups of their own.  Groups that hold no
    document any more are left out.
    """
    log = _log(spark, store)
    if log is None:
        return spark.createDataFrame([], CHANGE)
    rows = spark.read.schema(f"{CHANGE}, attempt string").parquet(f"{store}/changes")
    return (rows.join(log.select("attempt"), "attempt", "left_semi").groupBy(*GROUP)
            .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
            .filter("n_docs != 0 or n_tokens != 0"))
