"""Removing passages that an earlier text, or an earlier place in the same text, has too.

A byte goes if a string of ``length`` bytes that covers it also starts earlier.
The work is done in three steps, none of which holds all texts anywhere:

1. Texts are cut into pieces at content-defined anchors (see ``anchors``).
   Equal strings lie in pieces with the same anchor, so anchors that occur once
   settle most of the text.  Of pieces that are equal as a whole, all but the
   first go.
2. Pieces that share an anchor but not all of their text are compared in
   detail.  They are cut into blocks of four strings, whose common core becomes
   a single symbol, and a suffix array over the blocks (see
   ``lyndon_suffixes``) brings equal strings together.
3. Each text loses the bytes that its repeated strings cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from transitlens.llm.anchors import MAX_BYTES, pieces
from transitlens.llm.lyndon_suffixes import suffix_array
from transitlens.llm.tables import stored, text_slices

LENGTH = 100
BLOCK = 4                       # strings per block in the detailed comparison
SEGMENT = MAX_BYTES // 2        # bytes of a very long text that are cut at a time

_PLACE = "doc_id long, copy int, start long, count long"


def _not_first(order: np.ndarray, groups: list[np.ndarray], place: list[np.ndarray]) -> np.ndarray:
    """For rows sorted by ``order`` (groups, then place): those placed after their group's first."""
    new = np.ones(len(order), bool)
    new[1:] = np.any([g[order][1:] != g[order][:-1] for g in groups], axis=0)
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    late = np.zeros(len(order), bool)
    late[order] = np.any([p[order] != p[first] for p in place], axis=0)
    return late


def _cut(length: int):
    """Task code of the first step."""
    def rows_of(segments: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        data = b"".join(s[3] for s in segments)
        ends = np.cumsum([len(s[3]) for s in segments])
        gram, text, start, count, lead = pieces(np.frombuffer(data, np.uint8), ends, length)
        view = memoryview(data)
        content = np.fromiter(
            (xxhash.xxh3_64_intdigest(view[a:b]) for a, b in
             zip(start.tolist(), (start + count + length - 1).tolist())), np.uint64, len(start))
        doc, copy, offset = (np.array([s[k] for s in segments], np.int64) for k in range(3))
        begins = ends - [len(s[3]) for s in segments]
        doc, copy, start = doc[text], copy[text], start - begins[text] + offset[text]
        # Repeats within these texts are settled here, which also thins out hot anchors.
        order = np.lexsort((start, copy, doc, content))
        gone = _not_first(order, [content], [doc, copy, start])
        joined = np.zeros(len(gone), bool)
        joined[1:] = (gone[1:] & gone[:-1] & (text[1:] == text[:-1])
                      & (start[1:] == start[:-1] + count[:-1]))
        runs = np.flatnonzero(~joined)
        count = np.add.reduceat(count, runs) if len(runs) else count
        gram = np.where(gone, content ^ (doc * 31 + start).astype(np.uint64), gram)[runs]
        return pa.RecordBatch.from_arrays(
            [pa.array(gram.view(np.int64)), pa.array(content[runs].view(np.int64)),
             pa.array(doc[runs]), pa.array(copy[runs].astype(np.int32)), pa.array(start[runs]),
             pa.array(count), pa.array(lead[runs].astype(np.int32)), pa.array(gone[runs])],
            ["gram", "content", "doc_id", "copy", "start", "count", "lead", "gone"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in text_slices(batches, SEGMENT // 4):
            held, size = [], 0
            for doc, copy, text in zip(keys.field(0).to_pylist(), keys.field(1).to_pylist(), texts):
                whole = (text or "").encode()
                for at in range(0, len(whole) - length + 1, SEGMENT):
                    part = whole[at:at + SEGMENT + length - 1]
                    if size + len(part) > MAX_BYTES:
                        yield rows_of(held)
                        held, size = [], 0
                    held.append((doc, copy, at, part))
                    size += len(part)
            if held:
                yield rows_of(held)
    return cut


def _take(length: int):
    """Task code that fetches the text of pieces from their documents."""
    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                text = zstandard.decompress(row["packed"])
                found = row["pieces"]
                columns = [[p[c] for p in found] for c in ("gram", "start", "lead")]
                data = [text[p["start"]:p["start"] + p["count"] + length - 1] for p in found]
                n = len(found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.int64()), pa.array([row["doc_id"]] * n, pa.int64()),
                     pa.array([row["copy"]] * n, pa.int32()), pa.array(columns[1], pa.int64()),
                     pa.array(columns[2], pa.int64()), pa.array(data, pa.binary())],
                    ["gram", "doc_id", "copy", "start", "lead", "data"])
    return take


def repeated_strings(doc: np.ndarray, copy: np.ndarray, start: np.ndarray, lead: np.ndarray,
                     data: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Strings of these pieces that also start earlier: document, copy, start and count.

    Pieces lie at ``start`` in their document, ``lead`` bytes before their anchor.
    """
    sizes = np.array([len(d) for d in data])
    strings, offset = sizes - length + 1, np.cumsum(sizes) - sizes
    first = -lead // BLOCK
    blocks = (strings - 1 - lead) // BLOCK - first + 1
    row = np.repeat(np.arange(len(data)), blocks)
    within = np.arange(len(row)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    at = (first[row] + within) * BLOCK + lead[row]         # block's start in its piece
    joined = b"".join(data)
    view, place = memoryview(joined), offset[row] + at
    core = np.fromiter((xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(
        (place + BLOCK - 1).tolist(), (place + length).tolist())), np.uint64, len(row))
    # What surrounds the core, as symbols from 0 to 255, or -1 where the piece ends.
    side = np.r_[np.arange(BLOCK - 1), length + np.arange(BLOCK - 1)]
    inner = at[:, None] + side
    known = (inner >= 0) & (inner < sizes[row][:, None])
    around = np.where(known, np.frombuffer(joined, np.uint8)[
        np.where(known, place[:, None] + side, 0)].astype(np.int64), -1)
    edges = (around + 1) @ (512 ** np.arange(len(side), dtype=np.int64))
    low, high = np.maximum(at, 0), np.minimum(at + BLOCK, strings[row])
    key = [doc[row], copy[row], start[row] + at]
    order = np.lexsort((key[2], key[1], key[0], edges, core))
    late = _not_first(order, [core, edges], key)
    out = [(key[0][late], key[1][late], (start[row] + low)[late], (high - low)[late])]

    # One block of each kind is left; compare those whose core has several kinds.
    kept = order[np.r_[True, (core[order][1:] != core[order][:-1])
                       | (edges[order][1:] != edges[order][:-1])]] if len(order) else order
    _, kind, times = np.unique(core[kept], return_inverse=True, return_counts=True)
    kept, kind = kept[times[kind] > 1], kind[times[kind] > 1]
    if len(kept):
        width = 2 * BLOCK - 1
        text = np.empty((len(kept), width), np.int64)
        text[:, :BLOCK - 1], text[:, BLOCK:] = np.split(around[kept], 2, axis=1)
        text[:, BLOCK - 1] = 256 + kind
        flat = text.reshape(-1)
        ends = flat < 0
        flat[ends] = 256 + len(times) + np.arange(ends.sum())      # equal to nothing else
        suffixes = np.array(suffix_array(flat.tolist()))
        suffixes = suffixes[suffixes % width < BLOCK]
        strings_of = flat[suffixes[:, None] + np.arange(BLOCK)]
        run = np.cumsum(np.r_[0, np.any(strings_of[1:] != strings_of[:-1], axis=1)])
        block = kept[suffixes // width]
        own = [doc[row][block], copy[row][block], key[2][block] + suffixes % width]
        late = _not_first(np.lexsort((own[2], own[1], own[0], run)), [run], own)
        # Blocks equal to a kept one are gone already, so only the kept ones are left to mark.
        out.append((own[0][late], own[1][late], own[2][late], np.ones(late.sum(), np.int64)))
    return tuple(np.concatenate(c) for c in zip(*out))


def _compare(length: int):
    """Task code of the second step, over pieces sorted by anchor."""
    def result(rows: pa.Table) -> pa.RecordBatch:
        found = repeated_strings(
            *(rows[c].to_numpy().astype(np.int64) for c in ("doc_id", "copy", "start", "lead")),
            rows["data"].to_pylist(), length)
        return pa.RecordBatch.from_arrays(
            [pa.array(found[0]), pa.array(found[1].astype(np.int32)), pa.array(found[2]),
             pa.array(found[3])], ["doc_id", "copy", "start", "count"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            rest = pa.concat_tables([rest, table]) if rest else table
            grams = rest["gram"].to_numpy()
            whole = int(np.searchsorted(grams, grams[-1]))       # the last anchor may go on
            if whole:
                yield result(rest[:whole])
                rest = rest[whole:]
        if rest:
            yield result(rest)
    return compare


def _drop(length: int, as_text: bool):
    """Task code of the third step."""
    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for packed, found in zip(*(batch[c].to_pylist() for c in ("packed", "spans"))):
                text, parts, at, removed, spans = zstandard.decompress(packed), [], 0, 0, 0
                end = -1
                for span in sorted((s["start"], s["count"]) for s in found or ()):
                    stop = span[0] + span[1] + length - 1
                    if span[0] > end:
                        parts.append(text[at:span[0]])
                        spans += 1
                        removed += stop - span[0]
                    elif stop > end:
                        removed += stop - end
                    end = at = max(end, stop)
                parts.append(text[at:])
                kept.append(b"".join(parts))
                counts.append((len(text), removed, spans))
            left = (pa.array([k.decode(errors="ignore") for k in kept], pa.string()) if as_text
                    else pa.array(kept, pa.binary()))
            yield pa.RecordBatch.from_arrays(
                [batch["row"], *(pa.array([c[k] for c in counts], pa.int64()) for k in range(3)),
                 left], ["row", "n_bytes", "n_removed", "n_spans", "kept"])
    return drop


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    packer = zstandard.ZstdCompressor(level=1)
    for keys, texts in text_slices(batches, SEGMENT):
        packed = [packer.compress((t or "").encode()) for t in texts]
        yield pa.RecordBatch.from_arrays([keys, pa.array(packed, pa.binary())], ["doc", "packed"])


def remove_repeats(docs: DataFrame, length: int = LENGTH, as_text: bool = False) -> DataFrame:
    """``row``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` of every row of ``docs``.

    ``row`` is a struct of all columns but ``text``.

    Texts are compared as UTF-8 bytes, in the order of ``doc_id`` (an integer);
    ``kept`` holds the bytes that stay, and may be cut inside a character; with
    ``as_text`` it is a string without such halves.  A null text counts as empty.  Rows that share a key are ordered by a hash of
    their text; exact repeats of a row count as one document.
    """
    keyed = docs.select(F.struct(F.col("doc_id").cast("long").alias("doc_id"),
                                 F.hash("text").alias("copy")).alias("doc"), "text")
    found = keyed.mapInArrow(_cut(length), "gram long, content long, doc_id long, copy int, "
                                           "start long, count long, lead int, gone boolean")
    anchor = Window.partitionBy("gram")
    equal = Window.partitionBy("gram", "content").orderBy("doc_id", "copy", "start")
    marked = stored(
        found.withColumn("nth", F.rank().over(equal))
        .withColumn("differs", F.min("content").over(anchor) != F.max("content").over(anchor))
        .filter("gone or nth > 1 or differs")
        .select("gram", "doc_id", "copy", "start", "count", "lead",
                (F.col("gone") | (F.col("nth") > 1)).alias("gone")), "repeated-pieces")

    def packed(*more: Column) -> DataFrame:
        rows = docs.select(F.struct(F.col("doc_id").cast("long").alias("doc_id"),
                                    F.hash("text").alias("copy"), *more).alias("doc"), "text")
        kind = rows.schema["doc"].dataType
        return rows.mapInArrow(_pack, T.StructType([
            T.StructField("doc", kind), T.StructField("packed", T.BinaryType())])).select(
            "doc.*", "packed")

    unsettled = marked.filter("not gone").groupBy("doc_id", "copy").agg(
        F.collect_set(F.struct("gram", "start", "count", "lead")).alias("pieces"))
    texts = (packed().join(unsettled, ["doc_id", "copy"]).dropDuplicates(["doc_id", "copy"])
             .mapInArrow(_take(length), "gram long, doc_id long, copy int, start long, "
                                        "lead long, data binary"))
    detailed = (texts.repartition("gram").sortWithinPartitions("gram")
                .mapInArrow(_compare(length), _PLACE))
    spans = (marked.filter("gone").select("doc_id", "copy", "start", "count")
             .unionByName(detailed).groupBy("doc_id", "copy")
             .agg(F.collect_list(F.struct("start", "count")).alias("spans")))
    others = [c for c in docs.columns if c != "text"]
    rows = packed(F.struct(*others).alias("row"))
    return rows.join(spans, ["doc_id", "copy"], "left").select("row", "packed", "spans").mapInArrow(
        _drop(length, as_text), T.StructType([
            rows.schema["row"], *(T.StructField(c, T.LongType()) for c in
                                  ("n_bytes", "n_removed", "n_spans")),
            T.StructField("kept", T.StringType() if as_text else T.BinaryType())]))
