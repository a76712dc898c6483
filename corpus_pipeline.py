"""From raw documents to token ids for training, in five stages.

Each stage takes ``(spark, docs, root)`` and returns a table, which is written
and read again as the next stage's documents.  All but the last keep the
columns of ``documents``.  ``root`` is the data folder with the labels and the
benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm import (
    chunked_bpe,
    latent_search,
    queries,
    repeated_passages,
    simhash,
    text_quality,
)
from transitlens.llm.tables import read, stored, tokenizer_file


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality model does not reject."""
    score = "_".join(["score", *docs.columns])      # no column of the documents has this name
    scored = text_quality.score_texts(docs, queries.fit_quality(spark, root), score)
    return scored.filter(F.col(score) >= queries.QUALITY_CUT).drop(score)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each group of near copies.

    Rows that share a key are one document, and stay or go together.  The list
    of documents to drop is stored, so Spark knows its size and broadcasts it
    only if it is small.
    """
    groups = simhash.group_near_copies(docs)
    dropped = stored(groups.filter("doc_id != component_id").select("doc_id").distinct(), "copies")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents without the passages that an earlier one has; ``n_chars`` is counted anew.

    A document that held nothing else stays with an empty text.
    """
    left = repeated_passages.remove_repeats(docs, as_text=True)
    columns = {c: F.col("row")[c] for c in docs.columns if c != "text"}
    columns |= {"text": F.col("kept")}
    if "n_chars" in columns:
        kind = docs.schema["n_chars"].dataType
        columns["n_chars"] = F.char_length("kept").cast(kind)
    return left.select(*[columns[c].alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    leaks = latent_search.find_leaks(docs, read(spark, root, "benchmark"))
    dropped = stored(leaks.select("doc_id").distinct(), "leaks")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document."""
    coded = chunked_bpe.encode_documents(docs, tokenizer_file("word_bpe_49k.json"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good_texts),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
