"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit for each of 64 votes over the hashes of a text's word
shingles, so similar texts have similar fingerprints.  Equal fingerprints are
merged first.  Two fingerprints with at most d differing bits agree in full on
at least k of d + k bit ranges.  So each distinct fingerprint goes to a shard for
every choice of k ranges and their value, and every shard searches its own with the
Gray-order index.  More fingerprints take a larger k, so shards stay small.  Shards return only enough links to keep connected what
belongs together, and components join these.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlens.llm.components import connected_components
from transitlens.llm.hamming_tree import spanning_links
from transitlens.llm.tables import stored, text_slices

SEED = 42
VOTES_AT_ONCE = 1 << 16
SHARD_CODES = 512


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of a text's word shingles; zero for a text without words.

    A-Z count as lower case, and words are split at ASCII white space.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = (np.cumsum([len(w) + 1 for w in words]) - 1).tolist()
    starts = [0, *[e + 1 for e in ends[:-1]]]
    digest, n = xxhash.xxh64_intdigest, max(1, len(words) - shingle + 1)
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in
                          zip(starts[:n], ends[min(shingle, len(words)) - 1:])), np.uint64, n)
    votes = np.zeros(64, np.int64)
    for at in range(0, n, VOTES_AT_ONCE):
        part = hashes[at:at + VOTES_AT_ONCE].astype(">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``code`` (the fingerprint's bits as a signed long) of every row."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in text_slices(batches, 8_000_000):
            codes = np.array([fingerprint(t, shingle) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([keys, pa.array(codes.view(np.int64))],
                                             ["doc_id", "code"])

    kind = docs.schema["doc_id"].dataType
    return docs.select("doc_id", "text").mapInArrow(sketch, T.StructType([
        T.StructField("doc_id", kind), T.StructField("code", T.LongType())]))


def shard_ranges(codes: int, most: int) -> list[list[tuple[int, int]]]:
    """For each part of the search, the bit ranges (start, width) whose value names a code's shard."""
    bits, agree = (codes // SHARD_CODES).bit_length(), 1
    while agree * (64 // (most + agree)) < bits and agree < 4:
        agree += 1
    ranges = np.array_split(np.arange(64), most + agree)
    parts = []
    for chosen in combinations(ranges, agree):
        left = [bits // agree + (i < bits % agree) for i in range(agree)]
        parts.append([(int(r[0]), min(n, len(r))) for r, n in zip(chosen, left)])
    return parts


def link_codes(codes: DataFrame, most: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect all codes linked at ``most`` differing bits or fewer.

    A shard's value takes as many bits of its ranges as give it some
    ``SHARD_CODES`` codes; using fewer bits than there are loses no link.
    """
    shards = F.array(*[
        F.struct(F.lit(i).alias("part"), reduce(
            lambda value, r: F.shiftleft(value, r[1]) + F.shiftrightunsigned("code", r[0]).bitwiseAND(
                F.lit((1 << r[1]) - 1)), ranges, F.lit(0).cast("long")).alias("value"))
        for i, ranges in enumerate(shard_ranges(codes.count(), most))])

    def search(table: pa.Table) -> pa.Table:
        a, b = spanning_links(table["code"].to_numpy().view(np.uint64), most)
        return pa.table([a.view(np.int64), b.view(np.int64)], names=["a", "b"])

    spread = codes.select("code", F.explode(shards).alias("shard"))
    return spread.groupBy("shard").applyInArrow(search, "a long, b long").filter("a != b")


def group_near_copies(docs: DataFrame, shingle: int = 4, most: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    Documents are linked if their fingerprints differ in ``most`` bits or
    fewer; ``component_id`` is the smallest key reachable over links.  Texts
    that are null, empty or blank have fingerprint zero and are linked like
    any other.
    """
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    firsts = marked.groupBy("code").agg(F.min("doc_id").alias("first"))
    groups = connected_components(link_codes(firsts.select("code"), most))
    rooted = firsts.join(groups.withColumnRenamed("node", "code"), "code", "left").select(
        "code", "first", F.coalesce("component", "code").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.select("code", "root").join(lowest, "root").select("code", "component_id")
    return marked.join(named, "code").select(
        "doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")
