"""Chunked encoding gives exactly what the tokenizer gives for whole texts."""

import random

import pytest
from tokenizers import Tokenizer

from transitlens.llm.chunked_bpe import ChunkEncoder, encode_documents
from transitlens.llm.tables import tokenizer_file

WORDS = ["the", "İstanbul's", "ΣΑΣ", "ȩ́", "don't", "7,5", "<|endoftext|>x", "汉字",
         " ", " a", "\x1c", "x" * 700, "😀!", "́", "l'été", "\x85b", "ﬁn", "End.", "END,", "€,", "x'.", "<|ENDOFTEXT|>",
         "A\u0300,", "7!?", "...", "É."]
SPACES = [" ", "\n", "\t\t", "  ", "\r\n", "\x0b"]


def made_up_texts():
    rng = random.Random(5)
    shared = " ".join(rng.choice(WORDS) for _ in range(300))
    texts = ["", " ", "\n\n", "a", shared, shared + " end", "start" + shared, "y" * 5000]
    for n in (3, 40, 900):
        texts.append("".join(rng.choice(WORDS) + rng.choice(SPACES) for _ in range(n)))
    return texts


@pytest.mark.parametrize("bits", [4, 9])
def test_equals_whole_text(spark, bits):
    path = tokenizer_file("word_bpe_49k.json")
    texts = [*made_up_texts(), None]
    rows = [(i, t, "other") for i, t in enumerate(texts)] + [(0, "", "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = encode_documents(docs, path, bits=bits).collect()
    whole = Tokenizer.from_file(path)
    assert len(got) == len(rows)
    for row in got:
        expected = whole.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == expected
        assert row.decoded == whole.decode(expected, skip_special_tokens=False)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert encode_documents(docs, tokenizer_file("word_bpe_49k.json")).count() == 0


def test_tokenizer_that_keeps_spaces_is_refused():
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        content = f.read()
    with pytest.raises(ValueError):
        ChunkEncoder(content)
