"""Language identification from character n-grams.

A text becomes TF-IDF weights of its character 1- to 3-grams, hashed into
buckets and scaled to length one.  A multinomial logistic regression is
trained on them with the follow-the-regularised-leader rule, whose elastic-net
penalty sets most weights to exactly zero.  A temperature, fitted on texts set
aside, turns its scores into honest probabilities.

Counting n-grams runs in tasks over whole texts.  Training uses a bounded
sample per language, of which only the n-gram counts come to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlens.llm.tables import text_slices

PER_LANGUAGE = 600          # texts per language to learn from, about
BUCKET_BITS = 15
EPOCHS, ALPHA, BETA, L1, L2 = 3, 0.5, 1.0, 0.02, 0.01
SLICE = 1 << 20             # characters counted at a time

_MIX = np.array([2654435761, 2246822519, 3266489917], np.uint32)


def count_ngrams(text: str) -> np.ndarray:
    """Occurrences of the text's n-grams in each bucket."""
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    codes = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    shift = np.uint32(32 - BUCKET_BITS)
    for at in range(0, len(codes), SLICE):
        one = (codes[max(0, at - 2):at + SLICE] + np.uint32(1)) * _MIX[0]
        skip = min(at, 2)
        two = (one[:-1] ^ np.uint32(0x5bd1e995)) * _MIX[1] + one[1:]
        three = (two[:-1] ^ np.uint32(0x1b873593)) * _MIX[2] + one[2:]
        own = [one[skip:], two[max(skip - 1, 0):], three]
        counts += np.bincount(np.concatenate(own) >> shift, minlength=len(counts))
    return counts


@dataclass
class LanguageModel:
    """Weights per bucket and language, inverse document frequencies and temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str) -> tuple[str, float]:
        """The likeliest language and its probability."""
        counts = count_ngrams(text)
        used = np.flatnonzero(counts)
        x = counts[used] * self.idf[used]
        scores = x @ self.weights[used] / max(float(np.sqrt(x @ x)), 1e-12)
        p = _softmax(scores / self.temperature)
        k = int(p.argmax())
        return self.languages[k], float(p[k])


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(used: list[np.ndarray], counts: list[np.ndarray], labels: list[str]) -> LanguageModel:
    """Train on sparse n-gram counts; every fifth text is set aside for the temperature."""
    languages = sorted(set(labels))
    df = np.bincount(np.concatenate(used), minlength=1 << BUCKET_BITS)
    idf = np.log((1 + len(used)) / (1 + df)) + 0.1
    rows = []
    for idx, n in zip(used, counts):
        x = n * idf[idx]
        rows.append((idx, x / np.sqrt(x @ x)))
    target = np.eye(len(languages))[[languages.index(v) for v in labels]]
    z, n = np.zeros((2, len(idf), len(languages)))

    def weights(idx):
        rate = (BETA + np.sqrt(n[idx])) / ALPHA + L2
        return np.where(np.abs(z[idx]) <= L1, 0.0, (np.sign(z[idx]) * L1 - z[idx]) / rate)

    order = np.random.default_rng(11).permutation(len(rows))
    aside = order[::5] if len(rows) >= 50 else order
    train = np.setdiff1d(order, aside) if len(rows) >= 50 else order
    for epoch in range(EPOCHS):
        for i in np.random.default_rng(epoch).permutation(train):
            idx, x = rows[i]
            w = weights(idx)
            g = x[:, None] * (_softmax(x @ w) - target[i])
            z[idx] += g - (np.sqrt(n[idx] + g * g) - np.sqrt(n[idx])) / ALPHA * w
            n[idx] += g * g
    w = weights(np.arange(len(idf)))
    scores = np.array([rows[i][1] @ w[rows[i][0]] for i in aside])
    grid = np.geomspace(0.05, 5, 60)
    loss = [-np.log((_softmax(scores / t) * target[aside]).sum(1) + 1e-12).mean() for t in grid]
    return LanguageModel(languages, idf, w, float(grid[int(np.argmin(loss))]))


def fit_languages(docs: DataFrame, may_learn: Column, label: str = "lang",
                  per_language: int = PER_LANGUAGE) -> LanguageModel | None:
    """Fit on about ``per_language`` texts of each language, chosen by a hash of their key.

    Only rows with a label and a letter in their text count.  Without any such
    row there is no model.
    """
    usable = docs.filter(may_learn & F.col(label).isNotNull() & F.col("text").rlike("\\p{L}"))
    sizes = {r[label]: r["count"] for r in usable.groupBy(label).count().collect()}
    if not sizes:
        return None
    rates = F.create_map(*[F.lit(v) for k, n in sizes.items()
                           for v in (k, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for labels, texts in text_slices(batches, 8_000_000):
            found = [count_ngrams(t) for t in texts]
            used = [np.flatnonzero(c) for c in found]
            yield pa.RecordBatch.from_arrays(
                [labels, pa.array(used, pa.list_(pa.int32())),
                 pa.array([c[u] for c, u in zip(found, used)], pa.list_(pa.int32()))],
                ["label", "used", "counts"])

    rows = (usable.filter(draw < rates[F.col(label)]).select(label, "text")
            .mapInArrow(count, "label string, used array<int>, counts array<int>").toPandas())
    if rows.empty:
        return fit_languages(docs, may_learn, label, 1 << 40)
    rows = rows.iloc[np.lexsort([rows["used"].map(len), rows["counts"].map(sum), rows["label"]])]
    return fit(list(rows["used"]), list(rows["counts"]), list(rows["label"]))


def identify(docs: DataFrame, model: LanguageModel | None, key: str = "doc_id") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` (0 to 1) for every row of ``docs``.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text when there is no model.
    """
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType),
                           T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in text_slices(batches, 8_000_000):
            found = [("und", 0.0) if t is None or model is None else model.predict(t)
                     for t in texts]
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], [key, "lang_pred", "score"])

    lettered = F.when(F.col("text").rlike("\\p{L}"), F.col("text"))
    return docs.select(key, lettered.alias("text")).mapInArrow(predict, schema)
