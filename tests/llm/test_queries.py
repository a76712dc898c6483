"""What the ready-made queries return for the tables of a data folder."""

import hashlib
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from transitlens.llm import queries


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, root):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}


def test_quality_of_every_document(spark, root, texts):
    df = queries.score_quality(spark, root)
    assert df.dtypes == [("doc_id", "bigint"), ("held_out", "boolean"), ("score", "double"), ("predicted", "int")]
    rows = {r.doc_id: r for r in df.collect()}
    assert rows.keys() == texts.keys()
    for key, r in rows.items():
        assert r.held_out == (crc32(str(key).encode()) % 5 == 0) and r.predicted == (r.score >= 0.3)
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    judged = [rows[k].predicted == q for k, q in labels.items() if k in rows and q is not None and rows[k].held_out]
    assert sum(judged) >= 0.9 * len(judged) > 0


def test_language_of_every_document(spark, root, texts):
    df = queries.identify_languages(spark, root)
    assert df.dtypes == [("doc_id", "bigint"), ("held_out", "boolean"), ("lang_pred", "string"), ("score", "double")]
    rows = {r.doc_id: r for r in df.collect()}
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    assert rows.keys() == texts.keys()
    assert all(r.held_out == (crc32(str(k).encode()) % 4 == 2) for k, r in rows.items())
    judged = [rows[k].lang_pred == lang for k, lang in langs.items() if lang and rows[k].held_out]
    assert sum(judged) >= 0.9 * len(judged) > 0


def test_digests_of_kept_text(spark, root, texts):
    df = queries.remove_repeated_passages(spark, root)
    assert df.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    rows = {r.doc_id: r for r in df.collect()}
    assert {k: r.n_bytes for k, r in rows.items()} == {k: len(t.encode()) for k, t in texts.items()}
    whole = [k for k, r in rows.items() if not r.n_removed]
    assert whole and all(rows[k].kept_sha256 == hashlib.sha256(texts[k].encode()).hexdigest() for k in whole)


def test_digests_of_token_ids(spark, root, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(queries.tokenizer_file("word_bpe_49k.json"))
    tokenizer.no_truncation()
    df = queries.encode_texts(spark, root)
    assert df.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    for r in df.collect():
        ids = tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert r.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_other_queries_cover_their_tables(spark, root, texts):
    copies = queries.group_near_copies(spark, root)
    assert copies.columns == ["doc_id", "fingerprint", "component_id"] and copies.count() == len(texts)
    assert copies.filter("component_id > doc_id or fingerprint not rlike '^[0-9a-f]{16}$'").count() == 0
    pages = queries.extract_main_text(spark, root)
    assert pages.columns == ["page_id", "url", "text", "n_chars"]
    assert pages.filter(F.char_length("text") != F.col("n_chars")).count() == 0
    assert pages.count() == spark.read.parquet(f"{root}/pages.parquet").count()
    near = queries.nearest_vectors(spark, root)
    assert near.columns == ["query_id", "rank", "vec_id", "score"] and near.filter("query_id % 50 != 0").count() == 0
    assert queries.find_licenses(spark, root).count() == len(texts)
