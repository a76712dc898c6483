"""BPE encoding and decoding that encodes repeated text once.

A rolling hash over the last 16 bytes cuts each text into chunks of about 512
bytes.  The cut depends on nearby content only, so passages shared by
documents give the same chunks, and a chunk met before is not encoded again.
A cut can fall inside a word.  The two halves are then joined and encoded
again, growing over as many chunks as needed until white space is met on both
sides; from there on, the encoding equals that of the whole text, because the
tokenizer never merges across white space (checked when it is loaded).  Words
of new chunks are encoded once each as well, whatever their case or the mark
after them, if the tokenizer treats those alike (checked, too).

What was encoded is remembered within a Python worker, in tables of bounded
size.  Sharing it between workers would shuffle all text, which costs more
than it saves.  Tasks keep no other state, so a lost executor's tasks are
simply run again.
"""

from __future__ import annotations

import functools
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from transitlens.llm.tables import text_slices

CUT_BITS = 9                 # a cut every 2**9 bytes on average
MAX_WORDS = 500_000          # words remembered by a worker
MAX_CHUNKS = 20_000          # chunks remembered by a worker
LONG_WORD = 64               # longer words are seldom met again
MARKS = b",.;:!?|"            # marks that end many words
STEP_CHARS = 2_000_000       # text taken at a time, to bound memory

_GEAR = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64)


def cut_points(data: bytes, bits: int = CUT_BITS) -> list[int]:
    """Ends of the content-defined chunks of ``data``."""
    if len(data) < 32:
        return [len(data)] if data else []
    h = _GEAR[np.frombuffer(data, np.uint8)]
    for span in (1, 2, 4, 8):
        h[span:] = h[span:] + (h[:-span] << np.uint64(span))
    ends = np.flatnonzero((h[16:-1] >> np.uint64(16)) % np.uint64(1 << bits) == 0) + 17
    return [*ends.tolist(), len(data)]


class ChunkEncoder:
    """Encodes texts with a tokenizer of the ``tokenizers`` library, given as JSON."""

    def __init__(self, tokenizer_json: str, bits: int = CUT_BITS):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.bits = bits
        self.words: dict[bytes, bytes] = {}            # ids as 32-bit integers
        self.chunks: dict[bytes, tuple] = {}
        self.names = {i: t for t, i in self.tokenizer.get_vocab().items()}
        self.added = [t.content.lower().encode()
                      for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.any_case = self._ids("A The NOW") == self._ids("a the now")
        self.marks_apart = self._ids("he,") == self._ids("he") + self._ids(",")
        one = [self._ids(x) for x in ("in\n", " 7 ", "\tout's.")]
        if self._ids("in\n 7 \tout's.") != sum(one, []) or self._ids(" \n"):
            raise ValueError("this tokenizer merges across white space")

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _one_case(self, data: bytes) -> bytes:
        """A-Z in lower case, where the tokenizer sees no difference."""
        low = data.lower() if self.any_case else data
        return data if any(t in low for t in self.added) else low

    def _learn(self, words: Iterable[bytes]) -> None:
        """Encode words that are not known yet."""
        new = [w for w in words if w not in self.words]
        if len(self.words) + len(new) > MAX_WORDS:
            self.words.clear()
            self.chunks.clear()
            new = list(words)
        marked = []                     # words with a mark after a plain letter or digit
        if self.marks_apart:
            for word in new:
                stem = word.rstrip(MARKS)
                if stem != word and stem[-1:].isalnum():
                    marked.append((word, stem, word[len(stem):]))
            apart = {m[0] for m in marked}
            new = [w for w in new if w not in apart]
            new += {w for m in marked for w in m[1:]}.difference(self.words, new)
        for k in range(0, len(new), 4096):
            part = new[k:k + 4096]
            found = self.tokenizer.encode_batch_fast(
                [w.decode() for w in part], add_special_tokens=False)
            for word, e in zip(part, found):
                self.words[word] = array("i", e.ids).tobytes()
        for word, stem, mark in marked:
            self.words[word] = self.words[stem] + self.words[mark]

    def decode(self, ids: bytes) -> str:
        """The tokenizer's decoding of ids; without a decoder, tokens are joined by a space."""
        numbers = memoryview(ids).cast("i").tolist()
        if self.tokenizer.decoder is None:
            return " ".join(map(self.names.__getitem__, numbers))
        return self.tokenizer.decode(numbers, skip_special_tokens=False)

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text, as 32-bit integers."""
        ends: dict[bytes, tuple] = {}        # chunk -> its parts; () if it has no white space
        done: dict[bytes, bytes] = {}        # chunk -> encoding of its inner words
        wanted: dict[bytes, None] = {}
        plans = []                           # per text: where to find each part's encoding
        for text in texts:
            data, at, carry, plan = self._one_case((text or "").encode()), 0, b"", []
            for end in cut_points(data, self.bits):
                chunk, at = data[at:end], end
                if chunk not in ends:
                    if known := self.chunks.get(chunk):
                        ends[chunk], done[chunk] = known
                    else:
                        ends[chunk] = split = _split(chunk)
                        wanted.update(dict.fromkeys(split[1] if split else ()))
                if not ends[chunk]:
                    carry += chunk
                    continue
                head, _, tail = ends[chunk]
                plan += [(self.words, carry + head), (done, chunk)]
                carry = tail
            plan = [p for p in [*plan, (self.words, carry)] if p[1]]
            wanted.update((word, None) for table, word in plan if table is self.words)
            plans.append(plan)
        self._learn(wanted)
        new = [c for c, parts in ends.items() if parts and c not in done]
        word_ids = self.words.__getitem__
        done.update((c, b"".join(map(word_ids, ends[c][1]))) for c in new)
        for plan in plans:
            yield b"".join([table[key] for table, key in plan])
        if len(self.chunks) + len(new) > MAX_CHUNKS:
            self.chunks.clear()
        self.chunks.update((c, ((ends[c][0], (), ends[c][2]), done[c])) for c in new[:MAX_CHUNKS])
        for word in wanted:
            if len(word) > LONG_WORD:
                del self.words[word]


def _split(chunk: bytes) -> tuple:
    """The start up to the first white space, the whole words, the rest after the last."""
    words = chunk.split()
    head = words.pop(0) if words and not chunk[:1].isspace() else b""
    if len(head) == len(chunk):
        return ()
    tail = words.pop() if words and not chunk[-1:].isspace() else b""
    return head, words, tail


@functools.lru_cache(maxsize=1)
def worker_encoder(tokenizer_json: str, bits: int) -> ChunkEncoder:
    """The encoder that a Python worker keeps from task to task."""
    return ChunkEncoder(tokenizer_json, bits)


def encode_documents(docs: DataFrame, tokenizer_path: str, key: str = "doc_id",
                     text: str = "text", bits: int = CUT_BITS) -> DataFrame:
    """Encode and decode whole texts: one row per row of ``docs``.

    Returns ``key``, ``ids`` (the ids that the tokenizer gives for the whole
    text, without special tokens around it) and ``decoded`` (what its decoder
    makes of them).  A null or empty text has no ids and decodes to an empty
    string.  Rows with repeated keys each give a row, and other columns play
    no part.  ``tokenizer_path`` is read where the job is started and its
    content, a few megabytes, is sent to the tasks.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    kind = docs.schema[key].dataType
    schema = T.StructType([T.StructField(key, kind),
                           T.StructField("ids", T.ArrayType(T.IntegerType(), False)),
                           T.StructField("decoded", T.StringType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared.value, bits)
        for keys, texts in text_slices(batches, STEP_CHARS):
            ids = list(encoder.encode(texts))
            offsets = np.cumsum([0] + [len(x) // 4 for x in ids]).astype(np.int32)
            flat = pa.array(np.frombuffer(b"".join(ids), np.int32))
            yield pa.RecordBatch.from_arrays(
                [keys, pa.ListArray.from_arrays(pa.array(offsets), flat),
                 pa.array(map(encoder.decode, ids), pa.string())], [key, "ids", "decoded"])

    return docs.select(key, text).mapInArrow(encode, schema)
