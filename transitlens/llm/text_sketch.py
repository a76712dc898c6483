"""Document fingerprints that tell how much of one text another one holds.

A fingerprint keeps the hash of every word shingle that falls below a fixed
fraction of the range of hashes.  The choice depends on the shingle alone, so
the fingerprints of two texts of any length keep the same shingles of what they
share.  The union of two fingerprints is the fingerprint of both texts together.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

SHINGLE = 5
FRACTION = 0.25
HASH_BYTES = 6          # of each kept hash, eight characters in a fingerprint
# Odd multipliers that tell the places of a shingle's words apart.
PLACES = np.array([2 * xxhash.xxh64_intdigest(bytes([i]), 5) % 2**64 + 1 for i in range(SHINGLE)], np.uint64)


def shingle_hashes(text: str | None) -> np.ndarray:
    """48-bit hash of every run of five words, A-Z in lower case.

    Runs reach over both ends of the text by up to four words, so that short
    texts have several.  A text without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    digest, edge = xxhash.xxh64_intdigest, np.zeros(SHINGLE - 1, np.uint64)
    hashes = np.r_[edge, np.fromiter(map(digest, words), np.uint64, len(words)), edge]
    n = len(hashes) - SHINGLE + 1
    mixed = np.zeros(n, np.uint64)
    for i, place in enumerate(PLACES):
        mixed = (mixed ^ (mixed >> np.uint64(29))) + hashes[i:i + n] * place
    mixed = (mixed ^ (mixed >> np.uint64(32))) * PLACES[0]
    return (mixed ^ (mixed >> np.uint64(29))) * PLACES[1] >> np.uint64(64 - 8 * HASH_BYTES)


def encode_hashes(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - HASH_BYTES:].tobytes()).decode()


def decode_hashes(fingerprint: str) -> np.ndarray:
    kept = np.frombuffer(base64.b64decode(fingerprint), np.uint8).reshape(-1, HASH_BYTES)
    return np.pad(kept, ((0, 0), (8 - HASH_BYTES, 0))).copy().view(">u8").ravel().astype(np.uint64)


def fingerprint(text: str | None) -> str:
    """The text's kept hashes in rising order, as text; "" for a text without any."""
    hashes = np.unique(shingle_hashes(text))
    return encode_hashes(hashes[hashes < np.uint64(FRACTION * 2 ** (8 * HASH_BYTES))])


def merge(a: str, b: str) -> str:
    """Fingerprint of two texts taken together."""
    return encode_hashes(np.union1d(decode_hashes(a), decode_hashes(b)))


def likeness(a: str | None, b: str | None) -> float:
    """Estimated share of the smaller text that the larger one holds, from 0 to 1.

    Equal fingerprints give 1, also empty ones; an empty and another one give 0.
    """
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    left, right = decode_hashes(a), decode_hashes(b)
    return len(np.intersect1d(left, right, assume_unique=True)) / min(len(left), len(right))


def replace_by_fingerprints(table: DataFrame, texts: dict[str, str]) -> DataFrame:
    """``table`` with the fingerprints of its text columns instead of these; ``texts`` names both.

    Texts are decoded one at a time, so that long ones don't add up in memory.
    """
    rest = [c for c in table.columns if c not in texts]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [pa.array([fingerprint(text.as_py()) for text in batch[c]], pa.string()) for c in texts]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in rest), *prints], [*rest, *texts.values()])

    return table.select(*rest, *texts).mapInArrow(sketch, StructType(
        [table.schema[c] for c in rest] + [StructField(c, StringType()) for c in texts.values()]))


@F.pandas_udf(DoubleType())
def likeness_of(a: pd.Series, b: pd.Series) -> pd.Series:
    """:func:`likeness` of two columns of fingerprints."""
    return pd.Series([likeness(x, y) for x, y in zip(a, b)], dtype=float)
