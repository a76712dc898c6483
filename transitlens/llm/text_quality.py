"""Quality classifier: a generalised additive model with pairwise interactions.

Each text is described by a dozen measures (length, share of symbols, repeated
words and so on).  The model is a sum of lookup tables: one per measure and one
per chosen pair of measures.  Training goes round the measures in turn and adds
to each table a shallow tree fitted to the gradient of the log loss; once the
single tables are learned, the pairs whose interaction explains most of what is
left are boosted in the same way.  Scoring finds a text's bins and adds up.

Measuring runs in tasks over whole texts.  Training uses a bounded sample of
labelled rows, whose measures (not texts) come to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlens.llm.tables import text_slices

SAMPLE_ROWS = 20_000    # labelled rows that a model is fitted on, at most
BINS, PAIR_BINS = 32, 8
ROUNDS, PAIR_ROUNDS, RATE = 150, 80, 0.15
PAIRS = 6
MEASURES = ("log_words", "word_length", "distinct_words", "distinct_word_pairs",
            "word_again_next", "distinct_lines", "capitals", "digits", "symbols", "bars",
            "stops", "line_ends", "short_words", "beyond_ascii")

_CLASS = np.zeros((256, 7))
for _i, _members in enumerate((
        range(65, 91), range(48, 58), b"#$%&*+/<=>@\\^_`{}~!?[]()", b"|", b".,;:", b"\n",
        range(128, 256))):
    _CLASS[list(_members), _i] = 1


def measure(text: str | None) -> np.ndarray:
    """The measures of one text, in the order of ``MEASURES``; zeros if it has no word."""
    words = (text or "").split()
    if not words:
        return np.zeros(len(MEASURES))
    data = np.frombuffer(text.encode(), np.uint8)
    shares = np.bincount(data, minlength=256) @ _CLASS / len(data)
    n, lines = len(words), text.split("\n")
    return np.array([
        np.log1p(n), len(text) / n, len(set(words)) / n, len(set(zip(words, words[1:]))) / n,
        sum(map(eq, words, islice(words, 1, None))) / n, len(set(lines)) / len(lines),
        *shares[:6], sum(len(w) < 4 for w in words) / n, shares[6]])


@dataclass
class AdditiveModel:
    """Lookup tables over binned measures; ``score`` adds them up."""

    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    start: float
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of measures."""
        total = np.full(len(x), self.start)
        for table, edges, values in zip(self.tables, self.edges, x.T):
            total += table[np.searchsorted(edges, values, side="right")]
        low = [np.searchsorted(e, v, side="right") for e, v in zip(self.coarse, x.T)]
        for table, (i, j) in zip(self.pair_tables, self.pairs):
            total += table[low[i], low[j]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1]))


def _gain(g, h):
    return g * g / (h + 1.0)


def _tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Newton steps of a tree with up to three leaves over ordered bins."""
    cuts: list[int] = []
    for _ in range(2):
        best, bounds = (1e-9, None), [0, *sorted(cuts), len(g)]
        for a, b in zip(bounds, bounds[1:]):
            if b - a < 2:
                continue
            left_g, left_h = np.cumsum(g[a:b])[:-1], np.cumsum(h[a:b])[:-1]
            all_g, all_h = g[a:b].sum(), h[a:b].sum()
            gains = (_gain(left_g, left_h) + _gain(all_g - left_g, all_h - left_h)
                     - _gain(all_g, all_h))
            k = int(gains.argmax())
            if gains[k] > best[0]:
                best = gains[k], a + k + 1
        if best[1] is None:
            break
        cuts.append(best[1])
    step, bounds = np.zeros(len(g)), [0, *sorted(cuts), len(g)]
    for a, b in zip(bounds, bounds[1:]):
        step[a:b] = g[a:b].sum() / (h[a:b].sum() + 1.0)
    return step


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """The best split of a grid into four quarters: its gain and Newton steps."""
    def quarters(a):
        c = np.pad(a.cumsum(0).cumsum(1), ((1, 0), (1, 0)))
        top = c[1:-1, 1:-1]
        right, under = c[1:-1, -1:] - top, c[-1:, 1:-1] - top
        return np.stack([top, right, under, c[-1, -1] - top - right - under])

    qg, qh = quarters(g), quarters(h)
    gains = _gain(qg, qh).sum(0)
    if not gains.size:
        return 0.0, np.zeros_like(g)
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    leaf, step = qg[:, i, j] / (qh[:, i, j] + 1.0), np.zeros_like(g)
    step[:i + 1, :j + 1], step[:i + 1, j + 1:] = leaf[0], leaf[1]
    step[i + 1:, :j + 1], step[i + 1:, j + 1:] = leaf[2], leaf[3]
    return float(gains[i, j] - _gain(g.sum(), h.sum())), step


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Learn the tables from measures and 0/1 labels."""
    if not len(y):
        x, y = np.zeros((2, len(MEASURES))), np.array([0.0, 1.0])
    edges = [_edges(v, BINS) for v in x.T]
    coarse = [_edges(v, PAIR_BINS) for v in x.T]
    bins = [np.searchsorted(e, v, side="right") for e, v in zip(edges, x.T)]
    low = [np.searchsorted(e, v, side="right") for e, v in zip(coarse, x.T)]
    share = (y.sum() + 1) / (len(y) + 2)
    start = float(np.log(share / (1 - share)))
    tables, total = np.zeros((len(edges), BINS)), np.full(len(y), start)

    def slopes():
        p = 1 / (1 + np.exp(-total))
        return y - p, np.maximum(p * (1 - p), 1e-6)

    for _ in range(ROUNDS):
        for f, own in enumerate(bins):
            g, h = slopes()
            step = RATE * _tree(np.bincount(own, g, BINS), np.bincount(own, h, BINS))
            tables[f] += step
            total += step[own]
    size = PAIR_BINS * PAIR_BINS
    cells = {(i, j): low[i] * PAIR_BINS + low[j] for i, j in combinations(range(len(low)), 2)}

    def grid(pair, weights):
        return np.bincount(cells[pair], weights, size).reshape(PAIR_BINS, PAIR_BINS)

    g, h = slopes()
    pairs = sorted(cells, key=lambda p: -_pair_tree(grid(p, g), grid(p, h))[0])[:PAIRS]
    pair_tables = np.zeros((len(pairs), PAIR_BINS, PAIR_BINS))
    for _ in range(PAIR_ROUNDS):
        for k, pair in enumerate(pairs):
            g, h = slopes()
            step = RATE * _pair_tree(grid(pair, g), grid(pair, h))[1]
            pair_tables[k] += step
            total += step.reshape(-1)[cells[pair]]
    return AdditiveModel(edges, coarse, start, tables, pairs, pair_tables)


def fit_quality(docs: DataFrame, labels: DataFrame, may_learn: Column,
                label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit on ``sample_rows`` labelled documents at most, those with the smallest key hashes.

    ``may_learn`` is a condition on ``labels``.  Rows without a label take no
    part.  Without any labelled row the model scores every text 0.5.
    """
    chosen = (labels.filter(may_learn & F.col(label).isin(0, 1)).join(docs.select("doc_id"), "doc_id", "left_semi")
              .groupBy("doc_id").agg(F.max(label).alias("_label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))

    def measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, texts in text_slices(batches, 8_000_000):
            yield pa.RecordBatch.from_arrays(
                [own, pa.array([measure(t).tolist() for t in texts])], ["label", "x"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select(F.col("_label").cast("double").alias("label"), "text")
            .mapInArrow(measures, "label double, x array<double>").toPandas())
    x = np.array(rows["x"].tolist()).reshape(len(rows), len(MEASURES))
    order = np.lexsort([*x.T, rows["label"]])       # the same sums whatever the rows' order
    return fit(x[order], rows["label"].to_numpy()[order])


def score_texts(docs: DataFrame, model: AdditiveModel, score: str = "score") -> DataFrame:
    """``docs`` with the column ``score`` (probability of label 1, 0 to 1).

    Null and empty texts are scored like a text without words.  A column that
    is called like the new one is replaced.
    """
    rows = docs.drop(score)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                x = np.array([measure(t) for t in batch["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(x))],
                                                 [*batch.schema.names, score])

    return rows.mapInArrow(add, T.StructType([*rows.schema.fields,
                                              T.StructField(score, T.DoubleType())]))
