"""Spelling variants: words that one edited letter turns into each other.

Two words are near if the longer one, of M letters, shares M - 1 letters with
the other at its start and end together.  The letter that differs lies in one
of M / 3 short gaps, and the words agree on everything outside that gap.  So a
word goes to a group for each gap it may have, and near words meet in exactly
one.  A group holds words that differ within three letters only: its size is
bounded by the alphabet, however large the corpus.

Groups are compared densely: sorted words become matrices of code points,
aligned at their start and at their end, and blocks of rows are held against
each other.  Only counts and the best neighbour leave a block, never pairs.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.llm.tables import stored, text_slices

WORD = re.compile("[A-Za-zÀ-ÿ]+")
GAP, MOST_GAPS = 3, 16      # letters of a gap, unless a word would have more gaps than this
BLOCK = 64                  # words compared at a time with as many others
CELLS = 4_000_000           # letters compared at a time at most
HELD_WORDS = 200_000


def count_words(docs: DataFrame, min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and ``n`` of all words of Latin letters in the texts of ``docs``.

    A-Z count as lower case.  Words with fewer letters or occurrences are left
    out.  A null text has no words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def packed() -> pa.RecordBatch:
            kept = {w: n for w, n in seen.items() if len(w) >= min_letters}
            seen.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())], ["word", "n"])

        for _, texts in text_slices(batches, 1_000_000):
            for text in texts:
                # Lower-casing bytes leaves letters beyond A-Z alone.
                seen.update(WORD.findall((text or "").encode().lower().decode()))
            if len(seen) > HELD_WORDS:
                yield packed()
        yield packed()

    counted = docs.select(F.lit(0), "text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def gap_groups() -> Column:
    """Every group of a word: the longer word's length, the gap, and a hash of what surrounds it.

    Words that only share a hash are told apart when they are compared.
    """
    letters = F.char_length("word")

    def groups(longer: Column) -> Column:
        width = F.greatest(F.lit(GAP), F.ceil(longer / MOST_GAPS).cast("int"))

        def group(start: Column) -> Column:
            until = F.least(start + width, longer)
            around = F.xxhash64(F.substring("word", F.lit(1), start), F.right(F.col("word"), longer - until))
            return F.struct(longer.alias("longer"), start.alias("start"), until.alias("until"), around.alias("around"))

        return F.transform(F.sequence(F.lit(0), longer - 1, width), group)

    return F.explode(F.concat(groups(letters), groups(letters + 1)))


def letter_matrix(words: list[str], width: int, from_end: bool) -> np.ndarray:
    """Code points of each word in a row, aligned at its start or, reversed, at its end."""
    step = -1 if from_end else 1
    text = "".join(w[::step].ljust(width, "\0") for w in words)
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(len(words), width)


def agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of equal leading columns for every row of ``a`` against every row of ``b``."""
    differs = a[:, None, :] != b[None, :, :]
    return np.where(differs.any(2), differs.argmax(2), a.shape[1])


def compare_groups(table: pa.Table, group: np.ndarray) -> pa.Table:
    """Near words found among the rows of whole groups: their number and the most frequent one,
    for each row that has any.  ``group`` numbers the groups, which stand in order of length."""
    words, n = table["word"].to_pylist(), table["n"].to_numpy()
    longer, start, until = (table[c].to_numpy() for c in ("longer", "start", "until"))
    by_text = np.argsort(np.array(words, object), kind="stable")
    order = by_text[np.argsort(-n[by_text], kind="stable")]      # most frequent first, then by text
    rank = np.empty(len(words), np.int64)
    rank[order] = np.arange(len(words))
    found, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    i = 0
    while i < len(words):
        step = max(1, min(BLOCK, math.isqrt(CELLS // int(longer[i:i + BLOCK].max()))))
        a, end = slice(i, i + step), int(np.searchsorted(group, group[i:i + step][-1], "right"))
        width = int(longer[a].max())
        for j in range(i, end, step):
            b = slice(j, min(j + step, end))
            head, tail = (agreement(*(letter_matrix(words[x], width, from_end) for x in (a, b)))
                          for from_end in (False, True))
            near = ((group[a, None] == group[b]) & (head + tail >= longer[a, None] - 1)
                    & (head >= start[a, None]) & (head < until[a, None]))
            if j == i:
                np.fill_diagonal(near, False)
            if near.any():
                found[a] += near.sum(1)
                best[a] = np.minimum(best[a], np.where(near, rank[b], len(words)).min(1))
                if j > i:
                    found[b] += near.sum(0)
                    best[b] = np.minimum(best[b], np.where(near, rank[a, None], len(words)).min(0))
        i += step
    hit = np.flatnonzero(found)
    top = order[best[hit]]
    return pa.table({"word": table["word"].take(pa.array(hit)), "near": found[hit],
                     "near_n": n[top], "near_word": table["word"].take(pa.array(top))})


def group_numbers(table: pa.Table) -> np.ndarray:
    """A number for the group of each row, rising from group to group."""
    keys = [table[c].to_numpy() for c in ("longer", "start", "around")]
    return np.r_[0, np.cumsum(np.any([k[1:] != k[:-1] for k in keys], axis=0))][:table.num_rows]


def near_in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare sorted rows, as many whole groups at a time as a batch completes."""
    def compared(table: pa.Table, group: np.ndarray) -> Iterator[pa.RecordBatch]:
        same = group[1:] == group[:-1]
        several = np.r_[same, False] | np.r_[False, same] if len(group) else np.zeros(0, bool)
        if several.any():               # most groups have a single word
            yield from compare_groups(table.filter(pa.array(several)), group[several]).to_batches()

    rest = None
    for batch in batches:
        rest = pa.concat_tables([rest, pa.Table.from_batches([batch])]) if rest else pa.Table.from_batches([batch])
        group = group_numbers(rest)
        cut = int(np.searchsorted(group, group[-1])) if len(group) else 0
        yield from compared(rest.slice(0, cut), group[:cut])
        rest = rest.slice(cut)
    if rest:
        yield from compared(rest, group_numbers(rest))


def near_words(words: DataFrame) -> DataFrame:
    """``n_near`` and the most frequent near word (``near_word``, ``near_n``) of every word with any."""
    dealt = words.select("word", "n", gap_groups().alias("group")).select("word", "n", "group.*")
    group = ["longer", "start", "around"]
    found = (dealt.repartition(*group).sortWithinPartitions(*group)
             .mapInArrow(near_in_groups, "word string, near long, near_n long, near_word string"))
    first = F.min(F.struct((-F.col("near_n")).alias("less"), "near_word"))
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), first.alias("best")).select(
        "word", "n_near", "best.near_word", (-F.col("best.less")).alias("near_n"))


def group_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """The usual form of every word in ``words`` (word, n), and the root that forms lead to.

    A word's ``form`` is its most frequent near word, the first in code-point
    order of several, if that is at least ``times`` as frequent.  ``n_near`` is the
    number of near words.  Each word must occur once; an empty table gives no rows.
    """
    words = stored(words.select("word", "n"), "words")
    usual = F.col("near_n") >= times * F.col("n")
    named = stored(words.join(near_words(words), "word", "left").select(
        "word", F.when(usual, F.col("near_word")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("near_n")).alias("form_n")), "forms")
    # Forms grow more frequent with each step, so a few rounds of doubled steps reach every root.
    steps = named.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = stored(steps.join(onward, "root", "left").select("word", "root", "further"), "roots")
        steps = longer.select("word", F.coalesce("further", "root").alias("root"))
        if longer.filter("further is not null").isEmpty():
            break
    return named.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
