"""The operators of this package applied to the tables of a data folder.

Every function takes ``(spark, root)``, reads whole tables and returns a
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm import (
    chunked_bpe,
    language_id,
    latent_search,
    license_lookup,
    repeated_passages,
    simhash,
    tag_paths,
    text_quality,
    top_k,
)
from transitlens.llm.tables import fold, read, tokenizer_file


def encode_texts(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded text."""
    coded = chunked_bpe.encode_documents(
        read(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def extract_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page, with its length in characters."""
    pages = read(spark, root, "pages").select("page_id", "url", "html")
    rows = pages.select(F.struct("page_id", "url").alias("page"), "html")
    texts = tag_paths.extract_text(rows, "page")
    return texts.select("page.page_id", "page.url", "text",
                        F.char_length("text").cast("long").alias("n_chars"))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of them by key."""
    docs = read(spark, root, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = language_id.fit_languages(docs, ~held_out)
    return language_id.identify(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


QUALITY_CUT = 0.3       # a document scored lower counts as poor


def fit_quality(spark: SparkSession, root: str) -> text_quality.AdditiveModel:
    """The quality model, learned from four fifths of the labels by key."""
    return text_quality.fit_quality(read(spark, root, "documents"), read(spark, root, "labels"),
                                    fold(F.col("doc_id"), 5) != 0)


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document and the class that follows from it."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    scored = text_quality.score_texts(docs, fit_quality(spark, root))
    return scored.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= QUALITY_CUT).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return top_k.nearest(read(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def find_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence of every document that is one, and the licences its lines name."""
    return license_lookup.find_licenses(read(spark, root, "documents"))


def group_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    return simhash.group_near_copies(read(spark, root, "documents"))


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without its passages that occur earlier."""
    left = repeated_passages.remove_repeats(
        read(spark, root, "documents").select("doc_id", "text"))
    return left.select("row.doc_id", "n_bytes", "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold items of the benchmark, with the items."""
    return latent_search.find_leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))
