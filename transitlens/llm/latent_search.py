"""Documents that contain items of a benchmark, also when reworded.

Items and passages of the documents are compared in a latent space:

1. each document is stored as the places of its words in the items' vocabulary,
   so that texts are taken apart once, however often the next steps read them;
2. document frequencies of the items' words are counted over all documents;
3. a randomised singular value decomposition of TF-IDF passages gives the
   space.  The passages are the items and those of all documents; tasks multiply
   their own passages, and only sums come to the driver;
4. every passage of every document is projected, and its cosine with each item
   tells whether it can hold most of that item;
5. such a pair counts if the item's words appear in order in a stretch of text
   of about its length (longest common subsequence), and either nearly all of
   them do or those of its answer, the closing words, do so too.

Scripts without spaces count in pairs of neighbouring characters, each a word.
Items of very few words are looked for as they are, word for word.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm.tables import stored, text_slices

ITEMS_AT_ONCE = 20_000      # items that are sent to the tasks together
WORDS_AT_ONCE = 10_000      # words of passages that are multiplied together, about
RANK, POWER_STEPS = 96, 2
SHARE = 0.5                 # of an item's weight that a candidate passage must hold
IN_ORDER = 0.7              # of an item's words that must appear in order
WHOLE = 0.9                 # from this share in order, the answer's words need not be checked
ANSWER = 0.6                # of the answer's words that must appear in order
ANSWER_WORDS = 5            # an answer has at least so many, so that one word cannot decide
STRETCH = 1.3               # length of the text searched, in item lengths
MIN_WORDS = 5               # shorter items must appear whole, word for word
STEP_CHARS = 1_500_000
PAIRS_AT_ONCE = 2_000_000  # passages of one text times items that are compared together

_WORD_BYTE = np.zeros(256, bool)
_WORD_BYTE[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
# Punctuation, symbols and spaces beyond ASCII.
_MARKS = re.compile("[%s\u200b\U0001f000-\U0001faff]" % "".join(
    c for c in map(chr, [*range(128, 0xd800), *range(0xf900, 0x10000)])
    if unicodedata.category(c)[0] in "PSZ"))
# Thai, Lao, Tibetan, Burmese, Khmer, Tai scripts, kana and Han: each pair of neighbours, and
# the last character of a run, which is part of a pair already.
_DENSE = ("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u1950-\u19df\u1a20-\u1aaf\u3005-\u3007\u3040-\u30ff"
          "\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")
_ONE_DENSE = re.compile(_DENSE)
_PAIRS = re.compile(f"({_DENSE})(?=({_DENSE}))|(?<={_DENSE}){_DENSE}")
_RUN_EDGE = re.compile(f"(?<!{_DENSE})(?={_DENSE})|(?<={_DENSE})(?!{_DENSE})")


def word_keys(text: str) -> np.ndarray:
    """A hash for each word of a text, whatever its case and the marks around it."""
    text = text.lower()
    if not text.isascii():
        text = _MARKS.sub(" ", text)
        if _ONE_DENSE.search(text):
            text = _PAIRS.sub(r" \1\2 ", _RUN_EDGE.sub(" ", text))
    data = np.frombuffer(text.encode() + b" " * 9, np.uint8)
    inside = _WORD_BYTE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    edges = np.r_[0, edges] if inside[0] else edges
    start, end = edges[::2], edges[1::2]
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))      # the eight bytes from each place
    size = end - start
    head = eight[start] & (np.uint64(2**64 - 1) >> (8 * np.maximum(8 - size, 0)).astype(np.uint64))
    tail = np.where(size > 8, eight[np.maximum(end - 8, 0)], 0).astype(np.uint64)
    key = head * np.uint64(0x9E3779B97F4A7C15) ^ tail * np.uint64(0xC2B2AE3D27D4EB4F)
    key ^= size.astype(np.uint64)
    key = (key ^ (key >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return key ^ (key >> np.uint64(29))


def common_in_order(words: list[int], item: list[int]) -> int:
    """Length of the longest common subsequence, 64 or more places at a time."""
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    open_ = full
    for word in words:
        if hit := open_ & places.get(word, 0):
            open_ = (open_ + hit | open_ - hit) & full
    return len(item) - open_.bit_count()


@dataclass
class Items:
    """Benchmark items, with words as places in their sorted vocabulary; 0: a word of no item."""

    ids: list
    words: list[np.ndarray]
    answers: list[np.ndarray]
    vocabulary: np.ndarray          # hashes of all words
    short: dict[int, list[tuple[list[int], int]]]     # by first word: all words, place in ids
    weights: np.ndarray | None = None     # inverse document frequency

    @property
    def size(self) -> int:
        return len(self.vocabulary) + 1

    def places(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.vocabulary):
            return np.zeros(len(keys), np.int32)
        at = np.searchsorted(self.vocabulary[:-1], keys)
        return np.where(self.vocabulary[at] == keys, at + 1, 0).astype(np.int32)


def prepare(rows: list[tuple]) -> Items:
    """Items from (id, text) pairs, those with fewer than ``MIN_WORDS`` words last."""
    hashed = [(item, text, word_keys(text or "")) for item, text in rows]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(keys for *_, keys in hashed)]))
    items = Items([], [], [], vocabulary, {})
    few = []
    for item, text, keys in hashed:
        words = items.places(keys)
        if len(words) >= MIN_WORDS:
            items.ids.append(item)
            items.words.append(words)
            sentences = [n for n in (len(word_keys(s)) for s in re.split(r"[.!?。！？\n]+", text)) if n]
            items.answers.append(words[-max(sentences[-1], ANSWER_WORDS):])
        elif len(words):
            few.append((item, words.tolist()))
    for item, words in few:
        items.short.setdefault(words[0], []).append((words, len(items.ids)))
        items.ids.append(item)
    return items


def text_keys(text: str | None) -> np.ndarray:
    """:func:`word_keys` of a text of any length, hashed in parts that end between words."""
    text, at, keys = text or "", 0, []
    while len(text) - at > STEP_CHARS:
        gap = max(text.rfind(space, at + 1, at + STEP_CHARS) for space in " \n")
        end = gap if gap > 0 else at + STEP_CHARS
        keys.append(word_keys(text[at:end]))
        at = end
    return np.concatenate([*keys, word_keys(text[at:])])


def _place_words(docs: DataFrame, items: Items) -> DataFrame:
    """``doc_id`` and ``words``, the places of all words of the text as 32-bit numbers, stored."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches, STEP_CHARS):
            words = [shared.value.places(text_keys(text)).tobytes() for text in texts]
            yield pa.RecordBatch.from_arrays([ids, pa.array(words, pa.binary())], ["doc_id", "words"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return stored(docs.select("doc_id", "text").mapInArrow(place, f"doc_id {kind}, words binary"),
                  "item-words")


def _word_lists(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The lists that :func:`_place_words` stored."""
    for words in batch["words"]:
        yield np.frombuffer(words.as_buffer(), np.int32)


def _weigh(placed: DataFrame, size: int) -> np.ndarray:
    """Inverse document frequencies of the items' words over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for words in _word_lists(batch):
                total[np.unique(words)] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["place", "n"])

    rows = (placed.select("words").mapInArrow(count, "place long, n long")
            .groupBy("place").agg(F.sum("n").alias("n")).toPandas())
    df = np.zeros(size)
    df[rows["place"]] = rows["n"]
    weights = np.log((df.max(initial=0) + 2) / (df + 1)) + 0.1
    weights[0] = weights.max()          # words of no item are mostly rare
    return weights.astype(np.float32)


def _multiply(texts: Iterator[np.ndarray], width: int, weights: np.ndarray, q: np.ndarray
              ) -> tuple[np.ndarray, int]:
    """``A.T @ (A @ q)`` for the TF-IDF rows A of all passages, each of length one, and their count.

    Words of no item count for a passage's length only.  A is written out for a
    few passages at a time, with columns for the words that they hold.
    """
    out, n = np.zeros_like(q), 0
    for words, passage, count in _numbered(texts, width):
        used, column = np.unique(words, return_inverse=True)
        a = np.zeros((count, len(used)), np.float32)
        np.add.at(a, (passage, column), weights[words])
        squares = np.einsum("ij,ij->i", a, a)           # of the rows' lengths
        a[:, used == 0] = 0
        out[used] += a.T @ (a @ q[used] / squares[:, None])
        n += count
    return out, n


def _numbered(texts: Iterator[np.ndarray], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Words of texts, the number of each word's passage and the count of passages, about
    ``WORDS_AT_ONCE`` words at a time."""
    step = max(1, WORDS_AT_ONCE // width) * width
    words, numbers, held, n = [], [], 0, 0
    for text in texts:
        for at in range(0, len(text), step):
            part = text[at:at + step]
            words.append(part)
            numbers.append(n + np.arange(len(part)) // width)
            n += -(-len(part) // width)
            held += len(part)
            if held >= step:
                yield np.concatenate(words), np.concatenate(numbers), n
                words, numbers, held, n = [], [], 0, 0
    if words:
        yield np.concatenate(words), np.concatenate(numbers), n


def latent_space(placed: DataFrame, items: Items, width: int) -> np.ndarray:
    """Orthonormal directions (vocabulary by rank) of a randomised SVD of all passages."""
    context = placed.sparkSession.sparkContext
    basis = np.random.default_rng(3).normal(size=(items.size, min(RANK, items.size - 1)))
    for _ in range(POWER_STEPS):
        q = np.linalg.qr(basis)[0].astype(np.float32)
        shared = context.broadcast((items.weights, q))

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, n = _multiply((words for batch in batches for words in _word_lists(batch)),
                                 width, *shared.value)
            if n:
                yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([total.tobytes()])],
                                                 ["n", "total"])

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, n = np.zeros(shared.value[1].size), 0
            for batch in batches:
                for count, part in zip(batch["n"].to_pylist(), batch["total"]):
                    total += np.frombuffer(part.as_buffer(), np.float32)
                    n += count
            yield pa.RecordBatch.from_arrays(
                [pa.array([n]), pa.array([total.astype(np.float32).tobytes()])], ["n", "total"])

        kind = "n long, total binary"
        sums = (placed.select("words").mapInArrow(multiply, kind)
                .repartition(8).mapInArrow(add, kind).collect())
        weight = max(1.0, sum(r["n"] for r in sums) / len(items.words))
        basis = np.float32(weight) * _multiply(iter(items.words), width, items.weights, q)[0]
        for r in sums:
            basis += np.frombuffer(r["total"], np.float32).reshape(q.shape)
    return np.linalg.qr(basis)[0].astype(np.float32)


def _search_short(items: Items, words: np.ndarray) -> Iterator[tuple[int, float, int]]:
    """The items of few words that a text holds, as ``_search`` gives them."""
    if items.short:
        for at in np.flatnonzero(np.isin(words, list(items.short))).tolist():
            for short, k in items.short[int(words[at])]:
                if words[at:at + len(short)].tolist() == short:
                    yield k, 1.0, at


def _search(items: Items, space: np.ndarray, block: int):
    """A function that finds the items in a text: (item, share in order, first word)."""
    vectors = space * items.weights[:, None]
    targets = np.array([vectors[w].sum(0) for w in items.words],
                       np.float32).reshape(-1, space.shape[1])
    norms = np.linalg.norm(targets, axis=1)
    targets /= np.maximum(norms, 1e-9)[:, None]
    at_once = max(1, PAIRS_AT_ONCE // max(1, len(items.words)))

    def search(words: np.ndarray) -> Iterator[tuple[int, float, int]]:
        yield from _search_short(items, words)
        # A passage has three blocks, so parts of a long text share two and none is cut.
        for at in range(0, max(len(words) - 2 * block, 1), at_once * block):
            for k, share, place in search_part(words[at:at + (at_once + 2) * block]):
                yield k, share, at + place

    def search_part(words: np.ndarray) -> Iterator[tuple[int, float, int]]:
        if len(words) < MIN_WORDS or not items.words:
            return
        used = np.flatnonzero(words)
        if not len(used):
            return
        sums = np.zeros((-(-len(words) // block) + 2, space.shape[1]), np.float32)
        filled, first = np.unique(used // block, return_index=True)
        sums[filled] = np.add.reduceat(vectors[words[used]], first)
        sums = sums[:-2] + sums[1:-1] + sums[2:]               # passages of three blocks
        # A passage that holds a whole item has at least the cosine norm / length with it.  The
        # passage's length divides both sides, so it is left out.
        passages, found = np.nonzero(sums @ targets.T >= SHARE * norms)
        for p, k in zip(passages.tolist(), found.tolist()):
            text = words[p * block:(p + 3) * block].tolist()
            item = items.words[k].tolist()
            least = IN_ORDER * len(item)
            if sum(map(set(text).__contains__, item)) < least or common_in_order(text, item) < least:
                continue
            long, step = int(STRETCH * len(item)) + 1, max(1, len(item) // 8)
            share, at = max((common_in_order(text[i:i + long], item) / len(item), -i)
                            for i in range(0, max(1, len(text) - len(item) + 1), step))
            stretch = text[-at:-at + long + step]
            if share >= WHOLE or share >= IN_ORDER and (
                    common_in_order(stretch, items.answers[k].tolist()) >= ANSWER * len(items.answers[k])):
                yield k, share, p * block - at

    return search


def find_leaks(docs: DataFrame, benchmark: DataFrame, item: str = "item_id") -> DataFrame:
    """Pairs of documents and benchmark items they hold: ``doc_id``, ``item_id``, ``share``.

    ``share`` is the part of the item's words that appear in order.  A pair
    appears once.  Documents without a match, and null or empty texts, give no
    row.  An item with fewer than ``MIN_WORDS`` words is found where they follow
    each other; one without any letter or digit is in no document.  Items are a
    stated list; they are searched ``ITEMS_AT_ONCE`` at a time.
    """
    spark = docs.sparkSession
    kind = benchmark.schema[item].dataType.simpleString()
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item long, share double"
    texts = benchmark.select(item, "text").filter("text is not null").distinct()
    turns = max(1, -(-texts.count() // ITEMS_AT_ONCE))
    out = spark.createDataFrame([], f"{schema.replace('item long', f'{item} {kind}')}")
    for turn in range(turns):
        part = texts.filter(F.pmod(F.xxhash64(item, "text"), F.lit(turns)) == turn)
        items = prepare(sorted(map(tuple, part.collect()), key=str))
        if not items.ids:
            continue
        block = max(8, -(-max(map(len, items.words), default=0) // 2))
        placed = _place_words(docs, items)
        if items.words:
            items.weights = _weigh(placed, items.size)
            space = latent_space(placed, items, 3 * block)
        else:
            items.weights = space = np.ones((items.size, 1), np.float32)
        shared = spark.sparkContext.broadcast((items, space, block))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            find = _search(*shared.value)
            for batch in batches:
                best: dict[tuple[int, int], float] = {}
                for i, words in enumerate(_word_lists(batch)):
                    for k, share, _ in find(words):
                        best[i, k] = max(share, best.get((i, k), 0.0))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array([i for i, _ in best], pa.int64())),
                     pa.array([k for _, k in best], pa.int64()),
                     pa.array(list(best.values()), pa.float64())], ["doc_id", "item", "share"])

        names = spark.createDataFrame(list(enumerate(items.ids)), f"item long, {item} {kind}")
        found = placed.mapInArrow(search, schema)
        out = out.unionByName(found.join(F.broadcast(names), "item")     # ITEMS_AT_ONCE rows
                              .groupBy("doc_id", item).agg(F.max("share").alias("share")))
    return out
