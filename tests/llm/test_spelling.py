"""Spelling variants of made-up words against every pair of them."""

import random

from transitlens.llm.spelling import count_words, group_variants


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[start:] == b[start + 1:] or a[start + 1:] == b[start + 1:])


def test_variants_equal_all_pairs(spark):
    rng = random.Random(5)
    words = {"".join(rng.choices("abÿ", k=rng.choice((5, 6, 7, 8)))) for _ in range(700)}
    words |= {"a" * n for n in range(5, 40)} | {"日本語の単語" + c for c in "のはが"} | {"b", "xy" * 9000, "xy" * 9000 + "z"}
    counts = {w: rng.choice((1, 2, 7, 40, 300)) for w in sorted(words)}
    got = {r.word: r for r in group_variants(spark.createDataFrame(
        [(w, n, "x") for w, n in counts.items()], "word string, n long, form string")).collect()}
    assert got.keys() == words
    for word, n in counts.items():
        near = [b for b in words if one_edit(word, b)]
        best = min(near, key=lambda b: (-counts[b], b), default=None)
        form = best if best and counts[best] >= 5 * n else None
        assert (got[word].n_near, got[word].form) == (len(near), form)
        assert got[word].root == (got[form].root if form else word)


def test_words_are_counted(spark):
    texts = ["Straße STRASSE strasse, ÉCOLE école", None, "", "strasse2straße éco", "x" * 100_000]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n long")
    got = dict(map(tuple, count_words(docs, min_letters=5, min_count=1).collect()))
    assert got == {"straße": 2, "strasse": 3, "École": 1,
                   "école": 1, "x" * 100_000: 1}
    assert group_variants(count_words(docs.limit(0))).count() == 0
