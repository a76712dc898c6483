"""Fingerprints of made-up texts against the exact share of common word runs."""

import random

from transitlens.llm import text_sketch as ts


def made_up_words(rng, n):
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]


def test_likeness_estimates_containment():
    rng = random.Random(3)
    for small, large, shared in ((400, 400, 300), (300, 9000, 300), (300, 9000, 150), (500, 3000, 0)):
        part = made_up_words(rng, shared)
        a = " ".join(part + made_up_words(rng, small - shared))
        b = " ".join(made_up_words(rng, (large - shared) // 2) + part + made_up_words(rng, (large - shared) // 2))
        assert abs(ts.likeness(ts.fingerprint(a), ts.fingerprint(b)) - shared / small) < 0.12


def test_fingerprints_merge_and_keep_a_fixed_share():
    rng = random.Random(4)
    a, b = (" ".join(made_up_words(rng, 4000)) for _ in range(2))
    both = ts.merge(ts.fingerprint(a), ts.fingerprint(b))
    assert ts.likeness(both, ts.fingerprint(a)) == ts.likeness(both, ts.fingerprint(b)) == 1
    assert abs(len(ts.decode_hashes(ts.fingerprint(a))) / 4004 - ts.FRACTION) < 0.03
    assert ts.encode_hashes(ts.decode_hashes(both)) == both


def test_odd_texts(spark):
    texts = [None, "", " \n", "One", "one", "é", "a b " * 50_000]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in ts.replace_by_fingerprints(df, {"text": "text"}).collect()}
    assert got[0] == got[1] == got[2] == "" and got[3] == got[4]
    assert [got[i] for i in range(7)] == [ts.fingerprint(t) for t in texts]
    assert ts.likeness("", "") == 1 and ts.likeness("", got[6]) == 0
    assert df.limit(0).select(ts.likeness_of("text", "text")).count() == 0
