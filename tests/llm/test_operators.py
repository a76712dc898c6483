"""Small made-up tables through the text and vector operators, checked by brute force."""

import itertools
import random
import textwrap
import time

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from transitlens.llm import (
    components,
    language_id,
    latent_search,
    license_lookup,
    repeated_passages,
    simhash,
    text_quality,
    token_totals,
    top_k,
)
from transitlens.llm.hamming_tree import spanning_links
from transitlens.llm.license_texts import LICENSES
from transitlens.llm.lyndon_suffixes import suffix_array
from transitlens.llm.tag_paths import extract_text, main_text
from transitlens.llm.tables import tokenizer_file

DOCS = "doc_id long, text string, lang string, source string, score double, ids string"


def made_up_words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


def table(spark, texts, first=0):
    """Documents with extra columns, some of them called like an operator's own."""
    return spark.createDataFrame(
        [(first + i, t, "en" if i % 2 else None, None, 0.5, "x") for i, t in enumerate(texts)], DOCS)


def test_suffix_array_equals_sorting():
    for n in range(8):
        for text in itertools.product(range(3), repeat=n):
            assert suffix_array(text) == sorted(range(n), key=lambda i: text[i:])


def first_and_removed(docs, length):
    """Brute force: kept bytes and removed spans by document."""
    seen, out = set(), {}
    for key, text in docs:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            part = data[i:i + length]
            if part in seen:
                gone[i:i + length] = [True] * length
            seen.add(part)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[key] = bytes(b for b, g in zip(data, gone) if not g), sum(gone), spans
    return out


def test_repeated_passages(spark):
    rng = random.Random(2)
    shared = made_up_words(rng, 60)
    texts = [None, "", "short", shared, shared, "é" * 300, "ab" * 200, "z" * 99, "z" * 101,
             shared[:150] + "!" + shared[150:], *(made_up_words(rng, 9) + shared[i:i + 120] + "é" * i
                                                 for i in range(0, 200, 7))]
    got = repeated_passages.remove_repeats(table(spark, texts)).collect()
    expected = first_and_removed(enumerate(texts), 100)
    assert {r.row.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in got} == expected
    assert repeated_passages.remove_repeats(table(spark, texts).limit(0)).count() == 0
    twice = table(spark, texts[3:4]).union(table(spark, texts[3:4]))
    assert [r.n_removed for r in repeated_passages.remove_repeats(twice).collect()] == [0, 0]


def test_spanning_links_equal_brute_force():
    rng = np.random.default_rng(4)
    codes = rng.integers(0, 2**63, 400, dtype=np.uint64)
    near = codes[:1] ^ (np.uint64(1) << rng.integers(0, 40, 300).astype(np.uint64)) \
        ^ (np.uint64(1) << rng.integers(0, 40, 300).astype(np.uint64))
    codes = np.unique(np.concatenate([codes, near, codes[:50] ^ np.uint64(31)]))
    linked = np.bitwise_count(codes[:, None] ^ codes) <= 4
    low = np.arange(len(codes))
    while not np.array_equal(new := np.where(linked, low, len(codes)).min(1), low):
        low = new
    expected = {int(c): int(codes[k]) for c, k in zip(codes, low) if (low == k).sum() > 1}
    assert dict(zip(*(a.tolist() for a in spanning_links(codes, 4)))) == expected


def test_near_copies(spark):
    rng = random.Random(3)
    text = made_up_words(rng, 300)
    texts = [text, text.upper(), text + " end", None, "", " \n", made_up_words(rng, 50), "one two"]
    rows = {r.doc_id: r for r in simhash.group_near_copies(table(spark, texts, 5)).collect()}
    assert [rows[i].component_id for i in range(5, 13)] == [5, 5, 5, 8, 8, 8, 11, 12]
    assert rows[8].fingerprint == "0" * 16
    assert rows[12].fingerprint == f"{xxhash.xxh64_intdigest(b'one two', 42):016x}"
    assert simhash.group_near_copies(table(spark, [])).count() == 0


def test_fingerprints_equal_plain_votes():
    rng = random.Random(21)
    for n in (1, 2, 3, 4, 5, 40, 400):
        words = made_up_words(rng, n).title().split()
        runs = [" ".join(words[i:i + 4]).lower() for i in range(max(1, n - 3))]
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        votes = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint("\t ".join(words)) == votes


@pytest.mark.parametrize("shard_codes", [512, 1, 0.001])
def test_linked_codes_equal_brute_force_however_many_shards(spark, monkeypatch, shard_codes):
    monkeypatch.setattr(simhash, "SHARD_CODES", shard_codes)
    if shard_codes < 1:         # as for half a million times the codes
        monkeypatch.setattr(simhash, "shard_ranges", lambda n, most, f=simhash.shard_ranges: f(2**27, most))
        monkeypatch.setattr(simhash, "SHARD_CODES", 512)
    rng = np.random.default_rng(5)
    codes = rng.integers(0, 2**63, 60, dtype=np.uint64)
    for _ in range(3):
        flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (4, len(codes))).astype(np.uint64))
        codes = np.unique(np.concatenate([codes, codes ^ flips]))
    table_ = spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "code long")
    got = components.connected_components(simhash.link_codes(table_, 4))
    groups = {r.node: r.component for r in got.collect()}
    low = np.arange(len(codes))
    linked = np.bitwise_count(codes[:, None] ^ codes) <= 4
    while not np.array_equal(new := np.where(linked, low, len(codes)).min(1), low):
        low = new
    signed = codes.view(np.int64).tolist()
    for k in set(low.tolist()):
        group = [c for c, of in zip(signed, low) if of == k]
        assert len({groups.get(c, c) for c in group}) == 1 and groups.get(group[0], group[0]) == min(group)


def test_shards_of_a_hundred_million_codes_stay_small():
    for ranges in simhash.shard_ranges(100_000_000, 4):
        assert 100_000_000 / 2 ** sum(width for _, width in ranges) < 500


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(50, 60), (60, 50), (60, 61), (7, 7)]
    got = components.connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert dict(map(tuple, got.collect())) == {**dict.fromkeys(range(41), 0), 50: 50, 60: 50, 61: 50}


def test_nearest_vectors(spark):
    rng = np.random.default_rng(6)
    vectors = [rng.normal(size=9).round(3).tolist() for _ in range(80)]
    vectors[3:6] = [vectors[2]] * 3
    odd = [None, [None] * 9, [float("nan")] * 9, [float("inf")] * 9]
    rows = [(i, v, "x") for i, v in enumerate(vectors + odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    whole = np.floor(256 * np.array(vectors, np.float32).astype(float)).astype(int)
    expected = set()
    for query in range(0, 80, 10):
        scores = whole @ whole[query]
        best = sorted((-s, i) for i, s in enumerate(scores.tolist()) if i != query)[:5]
        expected |= {(query, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    got = top_k.nearest(df, F.col("vec_id") % 10 == 0)
    assert set(map(tuple, got.collect())) == expected
    assert top_k.nearest(df.filter("vec_id < 3"), F.col("vec_id") == 0).count() == 2
    assert top_k.nearest(df.limit(0), F.col("vec_id") == 0).count() == 0


def test_token_totals_follow_changes(spark, tmp_path):
    store = str(tmp_path / "totals")
    assert token_totals.totals(spark, store).count() == 0
    docs = table(spark, ["one two three", None, "", "four"])
    counts = token_totals.count_document_tokens(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    assert token_totals.commit_batch(spark, store, "a", token_totals.changes(added=counts))
    assert not token_totals.commit_batch(spark, store, "a", token_totals.changes(added=counts))
    old = counts.filter("doc_id = 0")
    new = old.withColumn("n_tokens", F.lit(7).cast("long"))
    token_totals.commit_batch(spark, store, "b", token_totals.changes(new, old))
    token_totals.commit_batch(spark, store, "c", token_totals.changes(
        removed=counts.filter("lang = 'en'")))
    got = [(r.lang, r.n_docs, r.n_tokens) for r in token_totals.totals(spark, store).collect()]
    assert got == [(None, 2, 7)]


def test_licenses(spark):
    mit = next(t for key, kind, t in LICENSES if (key, kind) == ("MIT", "text"))
    texts = ["(c) 2001 Made-up Owner\n" + mit.upper().replace("LICENSE", "LICENCE").replace(",", ""),
             "words\nReleased under the MIT Licence!\nmore", mit + " but not quite", None, ""]
    got = {r.doc_id: (r.license, r.notices)
           for r in license_lookup.find_licenses(table(spark, texts)).collect()}
    assert got == {0: ("MIT", []), 1: (None, ["MIT"]), 2: (None, []), 3: (None, []), 4: (None, [])}


def test_long_licenses_are_known_whole(spark):
    long = {key: t for key, kind, t in reversed(LICENSES) if kind == "text" and len(t) > 5000}
    assert long.keys() >= {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0",
                           "CC0-1.0", "CC-BY-SA-4.0"}
    got = license_lookup.find_licenses(table(spark, [t.upper() for t in long.values()])).collect()
    assert [r.license for r in sorted(got, key=lambda r: r.doc_id)] == list(long)
    older = [t for key, _, t in LICENSES if key == "GPL-2.0" and "59 Temple Place" in t]
    assert license_lookup.find_licenses(table(spark, older[:1])).first().license == "GPL-2.0"


def test_licenses_without_title_or_with_other_lines(spark):
    known = {key: t for key, kind, t in reversed(LICENSES) if kind == "text"}
    texts, expected = [], []
    for key in ("MIT", "ISC", "0BSD", "BSD-2-Clause", "BSD-3-Clause", "Zlib"):
        title, body = known[key].split("\n", 1)
        owned = f"{title}\n\nCopyright (c) 2001, 2003 Made-up Owner. All rights reserved.\n\n{body}"
        texts += [body, f"Copyright Made-up Owner\n{body}", f"The {title} ({key})\n{body}"]
        texts += [textwrap.fill(t, width) for t in (owned, body) for width in range(30, 100, 7)]
        expected += [key] * (len(texts) - len(expected))
    for key in ("Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0", "CC0-1.0"):
        texts += [textwrap.fill(known[key], width) for width in (50, 77)]
        expected += [key] * 2
    texts.append("Copyright 2001 Made-up Owner. You may not sell it.\n" + known["MIT"].split("\n", 1)[1]
                 + "\nYou may not sell it.")
    got = license_lookup.find_licenses(table(spark, texts)).collect()
    assert [r.license for r in sorted(got, key=lambda r: r.doc_id)] == [*expected, None]


def test_licenses_of_many_owners(spark):
    title, body = next(t for key, kind, t in LICENSES if (key, kind) == ("MIT", "text")).split("\n", 1)
    owners = "\n".join(f"Copyright (c) {1990 + i % 30} Made-up Owner {i}" for i in range(100))
    whole = f"{title}\n{owners}\n{body}"
    terms = whole.replace("Permission is", "You may not sell it. Permission is", 1)
    texts = [whole, *(textwrap.fill(whole, w) for w in (40, 66, 90)), *(textwrap.fill(terms, w) for w in (40, 90))]
    got = license_lookup.find_licenses(table(spark, texts)).collect()
    assert [r.license for r in sorted(got, key=lambda r: r.doc_id)] == ["MIT"] * 4 + [None] * 2


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("just words", "just words"),
    ("<nav><a href=x>Home</a></nav><article><h1>Top</h1><p>One &amp;\n two.<p>Three.</article>"
     "<div class='comments'><p>Nice, thanks.</p></div><footer>Us</footer>", "Top\nOne & two.\nThree."),
    ("<div class=sidebar>Links, more.</div><div><p>Long enough text, with marks.</p></div>"
     "<form>Name<input></form><script>if (a<b) '</p>'</script>", "Long enough text, with marks."),
])
def test_main_text(html, text):
    assert main_text(html) == text


MENUS = "<nav><a href=x>Home</a></nav><div class=sidebar><ul><li><a href=x>Other</a></ul></div>"
TEXT = "<p>Long enough text, with marks.</p><p>And more of it, to the end.</p>"
PLAIN = "Long enough text, with marks.\nAnd more of it, to the end."


@pytest.mark.parametrize("wrapper", ["<form id=whole>{}</form>", "<div class='layout has-sidebar'>{}</div>"])
@pytest.mark.parametrize("inner", ["<article>{}</article>", "<main>{}</main>", "<div>{}</div>"])
def test_wrappers_keep_the_article(wrapper, inner):
    for title, shown in (("<h1>Top</h1>", "Top\n"), ("", "")):
        page = wrapper.format(MENUS + inner.format(title + TEXT)) + "<footer>Us</footer>"
        assert main_text(page) == shown + PLAIN


def test_surroundings_stay_out():
    talk = f"<div class=comments><article class=comment>{TEXT * 5}</article></div>"
    hidden = f"<div class=modal style='display: none'><h1>Offer</h1>{TEXT * 5}</div>"
    site = "<header><h1><a href=/>Site</a></h1></header>"
    assert main_text(f"{site}{hidden}<div>{TEXT}</div>{talk}") == PLAIN
    assert main_text(f"<ul><li><a href=x>Home</a><li><a href=y>News</a></ul>{TEXT}") == PLAIN


def test_links_inside_the_article_stay():
    page = (f"{MENUS}<article><h1><a href=#>Top</a></h1><h2><a href=#a>Part</a></h2>{TEXT}"
            "<ul><li><a href=x>First source</a><li><a href=y>Second source</a></ul>"
            "<div class=ad><a href=z>Buy</a></div></article>")
    assert main_text(page) == f"Top\nPart\n{PLAIN}\nFirst source\nSecond source"


def test_names_count_as_a_whole():
    page = "<article><h1>Top</h1><div class='social-science'>{}</div><div class='social-bar'>Share</div>{}</article>"
    assert main_text(page.format(TEXT, TEXT)) == f"Top\n{PLAIN}\n{PLAIN}"


@pytest.mark.parametrize("part", ["<div>a ", "<b>x", "<p>one, two</i>", "<ul><li>"])
def test_long_broken_pages_take_seconds(part):
    start = time.process_time()
    main_text(part * (1_000_000 // len(part)))
    main_text("<div>" * 50_000 + TEXT + "</div>" * 50_000)
    assert time.process_time() - start < 60


def test_pages_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, "<p>a</p>", "t"), (1, None, "t")],
                                  "page_id long, html string, text string")
    assert sorted(map(tuple, extract_text(pages).collect())) == [(1, ""), (1, "a")]


def test_languages(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choices(letters, k=80)) for _ in range(40) for letters in ("abc d", "xyz w")]
    rows = [(i, t, "ac"[i % 2]) for i, t in enumerate(texts)] + [(90, None, "a"), (91, "12 !", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs, F.col("doc_id") < 60)
    got = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert all(got[i].lang_pred == "ac"[i % 2] and 0 <= got[i].score <= 1 for i in range(60, 80))
    assert got[90].lang_pred == got[91].lang_pred == "und"
    assert language_id.fit_languages(docs.limit(0), F.lit(True)) is None


def test_quality(spark):
    rng = random.Random(9)
    texts = [made_up_words(rng, 40) if i % 2 else "$$ !! " * 40 for i in range(80)] + [None, ""]
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(80, None)],
                                   "doc_id long, quality int")
    docs = table(spark, texts)
    model = text_quality.fit_quality(docs, labels, F.lit(True))
    scored = text_quality.score_texts(docs, model).collect()
    assert len(scored) == 82 and all(0 <= r.score <= 1 for r in scored)
    assert all((r.score > 0.5) == (r.doc_id % 2 == 1) for r in scored if r.doc_id < 80)
    none = text_quality.fit_quality(docs, labels.limit(0), F.lit(True))
    assert text_quality.score_texts(docs, none).count() == 82


def test_benchmark_leaks(spark):
    rng = random.Random(10)
    items = [made_up_words(rng, 30) + ". " + made_up_words(rng, 5) + "." for _ in range(12)]
    words = items[2].split()
    reworded = " ".join(w for i, w in enumerate(words) if i % 8 != 3)
    texts = [made_up_words(rng, 200) for _ in range(20)]
    texts += [f"{texts[0]} {items[1].upper()} {texts[1]}", f"{texts[2]} {reworded}", None, "", items[4]]
    benchmark = spark.createDataFrame(
        [*enumerate(items), (50, None), (51, "a b")], "item_id long, text string")
    got = latent_search.find_leaks(table(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(20, 1), (21, 2), (24, 4)}
    assert latent_search.find_leaks(table(spark, []), benchmark).count() == 0
    assert latent_search.find_leaks(table(spark, texts), benchmark.limit(0)).count() == 0


def test_leaks_with_a_changed_last_word(spark):
    rng = random.Random(12)
    items = [made_up_words(rng, 30) + ". Zzyzx." for _ in range(3)]
    texts = [f"{made_up_words(rng, 90)} {items[0].replace('Zzyzx', 'other')}",
             f"{' '.join(w for i, w in enumerate(items[1].split()[:-1]) if i % 8 != 3)}. Other."]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    got = latent_search.find_leaks(table(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(0, 0), (1, 1)}


def test_leaks_of_short_items_and_scripts_without_spaces(spark):
    # Made-up sentences.
    items = ["小明每天早上骑车去学校，路上要花二十分钟。他几点到？八点。", "นักเรียนเดินไปโรงเรียนทุกวันตอนเช้า",
             "Zyx qua?", "水は何度"]
    texts = [f"前面的话。{items[0]}后面的话", f"ก่อน{items[1]}หลัง", "so (zyx QUA) it is", "zyx, but qua", "冷水は何度か",
             "今天天气很好，我们一起去公园散步，然后回家吃饭看书。", "วันนี้อากาศดีมากเราจะไปเที่ยวทะเลกัน", None]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    got = latent_search.find_leaks(table(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(0, 0), (1, 1), (2, 2), (4, 3)}
    only_short = latent_search.find_leaks(table(spark, texts), benchmark.filter("item_id = 2"))
    assert [(r.doc_id, r.item_id) for r in only_short.collect()] == [(2, 2)]


def test_latent_space_rests_on_all_passages(spark):
    rng = random.Random(14)
    source = [made_up_words(rng, 40) for _ in range(9)]
    items = latent_search.prepare([*enumerate(source)])
    items.weights = np.linspace(1, 2, items.size).astype(np.float32)
    texts = [" ".join(rng.choices(f"{made_up_words(rng, 20)} {rng.choice(source)}".split(), k=50)) for _ in range(1500)]
    q = np.random.default_rng(3).normal(size=(items.size, 7)).astype(np.float32)
    words = [items.places(latent_search.word_keys(text)) for text in texts]
    whole, n = latent_search._multiply(iter(words), 20, items.weights, q)
    assert n == 1500 * 3
    dense = []
    for places in words:
        for at in range(0, 50, 20):
            counts = np.bincount(places[at:at + 20], minlength=items.size) * items.weights
            dense.append(np.r_[0, counts[1:]] / np.linalg.norm(counts))
    assert abs(whole).max() > 1
    assert np.allclose(whole, np.array(dense).T @ (np.array(dense) @ q), atol=1e-3)


def test_reworded_items_are_found_as_by_exact_search(spark):
    rng = random.Random(31)
    vocabulary = made_up_words(rng, 3000).split()
    items = [" ".join(rng.choices(vocabulary, k=rng.randint(15, 60))) + "." for _ in range(150)]
    texts = []
    for item in items:
        words = [rng.choice(vocabulary) if i % 5 == 2 else w for i, w in enumerate(item.split())]
        texts.append(" ".join(rng.choices(vocabulary, k=200) + words + rng.choices(vocabulary, k=200)))
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in latent_search.find_leaks(table(spark, texts), benchmark).collect()}
    keys = [[latent_search.word_keys(t).tolist() for t in side] for side in (texts, items)]
    exact = {(i, k) for i, text in enumerate(keys[0]) for k, item in enumerate(keys[1])
             if max(latent_search.common_in_order(text[a:a + int(1.3 * len(item))], item)
                    for a in range(0, len(text), 8)) >= 0.75 * len(item)}
    assert len(exact) >= 140 and len(got & exact) >= 0.9 * len(exact)


def test_only_the_words_of_items_have_a_place():
    items = latent_search.prepare([(1, "one two three four five six"), (2, "seven eight")])
    texts = ["five SIX, eleven seven", "", "twelve"]
    places = [items.places(latent_search.word_keys(text)).tolist() for text in texts]
    assert [[p > 0 for p in text] for text in places] == [[True, True, False, True], [], [False]]
    assert len({*places[0]}) == 4 and max(places[0]) < items.size == 9
    assert latent_search.prepare([]).places(latent_search.word_keys("one two")).tolist() == [0, 0]


def test_long_items_across_the_parts_of_a_long_text(spark, monkeypatch):
    monkeypatch.setattr(latent_search, "STEP_CHARS", 9000)
    monkeypatch.setattr(latent_search, "PAIRS_AT_ONCE", 1)
    rng = random.Random(32)
    item = made_up_words(rng, 3000)
    texts = [made_up_words(rng, n) + " " + item + " " + made_up_words(rng, 4000) for n in (10, 1500, 2900)]
    items = latent_search.prepare([(0, item)])
    items.weights = np.ones(items.size, np.float32)
    search = latent_search._search(items, np.linalg.qr(np.random.default_rng(1).normal(size=(items.size, 64)))[0]
                                   .astype(np.float32), 1500)
    for text in texts:
        assert np.array_equal(latent_search.text_keys(text), latent_search.word_keys(text))
        assert max(share for _, share, _ in search(items.places(latent_search.text_keys(text)))) > 0.95
