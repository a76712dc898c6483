"""Exact nearest vectors by integer inner product, with a uniform threshold.

A vector's score is the sum of its partial scores over slices of dimensions.
The search has three phases:

1. each block of vectors lists its best partial scores per query and slice;
   the k-th best full score among the vectors listed is a safe cutoff, since at
   least k vectors reach it;
2. the cutoffs go back to the blocks.  A vector that reaches the cutoff in
   full must reach its share (the cutoff over the number of slices) in some
   slice, so blocks collect exactly those vectors;
3. the scores of these are resolved in full, and the best k are kept.

Queries and vectors meet in blocks of bounded size, spread by hash, so that no
task or the driver ever holds one side whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from transitlens.llm.tables import stored

SLICES = 4
QUERY_BLOCK, VECTOR_BLOCK = 2048, 4096       # rows that meet in one task, about
STEP = 128                                   # queries scored at a time
SCALE = 256
_FOUND = "query_id long, vec_id long, score long"


def _matrix(table: pa.Table, dims: int) -> np.ndarray:
    flat = table["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return np.floor(SCALE * flat.astype(np.float64)).reshape(-1, dims)


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest finite scores, ties to the first place."""
    usable = np.flatnonzero(scores > -np.inf)
    if len(usable) > k:
        least = np.partition(scores[usable], -k)[-k]
        above = np.flatnonzero(scores > least)
        usable = np.concatenate([above, np.flatnonzero(scores == least)[:k - len(above)]])
    return usable


def _search(k: int, final: bool):
    """A function that scores one block of queries against one block of vectors."""
    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if queries.num_rows and vectors.num_rows:
            dims = len(vectors["v"][0])
            vectors = vectors.sort_by("id")
            ids, own = vectors["id"].to_numpy(), queries["id"].to_numpy()
            v, q = _matrix(vectors, dims), _matrix(queries, dims)
            if dims * np.abs(v).max(initial=0) * np.abs(q).max(initial=0) >= 2**53:
                v, q = v.astype(np.int64), q.astype(np.int64)      # slower, but exact
            cutoffs = queries["cutoff"].to_numpy() if final else None
            parts = [p for p in np.array_split(np.arange(dims), SLICES) if len(p)] or [[]]
            for at in range(0, len(q), STEP):
                partial = [q[at:at + STEP, p] @ v[:, p].T for p in parts]
                full = sum(partial)
                if final:
                    share = cutoffs[at:at + STEP, None] / len(parts)
                    listed = np.any([p >= share for p in partial], axis=0)
                    listed &= full >= cutoffs[at:at + STEP, None]
                else:
                    listed = np.zeros(full.shape, bool)
                    for p in partial:
                        top = np.argpartition(p, -min(k + 1, p.shape[1]), axis=1)[:, -(k + 1):]
                        np.put_along_axis(listed, top, True, axis=1)
                listed &= ids != own[at:at + STEP, None]
                kept = np.where(listed, full, -np.inf)
                for i, row in enumerate(kept):
                    best = _best(row, k)
                    out.append((np.full(len(best), own[at + i]), ids[best],
                                full[i, best].astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table(columns, names=["query_id", "vec_id", "score"])
    return search


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """The ``k`` best partners of every query row: ``query_id``, ``rank``, ``vec_id``, ``score``.

    A component x counts as floor(256 x).  Ties go to the smaller key.  A row
    is no partner of its own key.  Vectors that are null or hold a null or
    non-finite component take no part; only vectors of equal length meet.
    With fewer than ``k`` partners, all are returned.
    """
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(F.col(vector).isNotNull() & whole).select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("v"),
        F.size(vector).alias("dims"), is_query.alias("is_query"))
    n, n_queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    across, down = max(1, ceil(n / VECTOR_BLOCK)), max(1, ceil(n_queries / QUERY_BLOCK))
    slot = F.xxhash64("id", F.lit(3))
    asked = rows.filter("is_query").select("id", "v", "dims", F.pmod(slot, F.lit(down)).alias("b"))
    blocks = rows.select("id", "v", "dims", F.pmod(slot, F.lit(across)).alias("a"),
                         F.explode(F.sequence(F.lit(0), F.lit(down - 1))).alias("b"))

    def meet(queries: DataFrame, final: bool) -> DataFrame:
        spread = queries.withColumn("a", F.explode(F.sequence(F.lit(0), F.lit(across - 1))))
        cell = [F.struct("dims", F.col("a").cast("int"), F.col("b").cast("int")).alias("cell")]
        left = spread.select(*cell, *[F.col(c).alias(c) for c in queries.columns if c not in "ab"])
        right = blocks.select(*cell, F.col("id").alias("id"), F.col("v").alias("v"))
        return (left.groupBy("cell").cogroup(right.groupBy("cell"))
                .applyInArrow(_search(k, final), _FOUND))

    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    listed = meet(asked, False).withColumn("rank", F.row_number().over(best_first))
    cutoffs = stored(listed.filter(F.col("rank") == k)
                     .select(F.col("query_id").alias("id"), "score"), "cutoffs").distinct()
    armed = asked.join(cutoffs, "id", "left").withColumn(
        "cutoff", F.coalesce(F.col("score").cast("double"), F.lit(float("-inf")))).drop("score")
    return (meet(armed, True).withColumn("rank", F.row_number().over(best_first))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
