"""Cutting texts into pieces that equal strings share wherever they stand.

Every string of ``length`` bytes has one anchor: its 16-byte gram with the
lowest hash, the first of them if there are several.  Neighbouring strings
with the same anchor form a piece.  Equal strings have equal anchors, so to
find repeated strings it is enough to compare pieces with the same anchor.
"""

from __future__ import annotations

import numpy as np

GRAM = 16
_PLACE_BITS = np.uint64(24)      # a buffer holds fewer than 2**24 bytes
MAX_BYTES = (1 << 24) - 1


def grams(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the 16 bytes from each position on."""
    word = data.astype(np.uint64)
    for size in (1, 2, 4):
        word = word[:-size] | (word[size:] << np.uint64(8 * size))
    h = (word[:-8] * np.uint64(0x9E3779B97F4A7C15)) ^ (word[8:] * np.uint64(0xC2B2AE3D27D4EB4F))
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def pieces(data: np.ndarray, ends: np.ndarray, length: int
           ) -> tuple[np.ndarray, ...]:
    """Pieces of the texts that lie one after another in ``data``, up to ``ends``.

    Returns, per piece, the anchor's hash, the text's number, the first string's
    start in ``data``, the number of strings and how far the anchor lies from that
    start.  Strings across texts don't count.
    """
    if len(data) < length:
        return (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 4)
    own = grams(data)
    low = (own >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(own), dtype=np.uint64)
    width, span = length - GRAM + 1, 1
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    if span < width:
        low = np.minimum(low[:span - width], low[width - span:])
    place = (low & np.uint64(MAX_BYTES)).astype(np.int64)
    text = np.searchsorted(ends, np.arange(len(place)), side="right")
    inside = np.arange(len(place)) + length <= ends[text]
    new = np.ones(len(place), bool)
    new[1:] = (place[1:] != place[:-1]) | (text[1:] != text[:-1])
    starts = np.flatnonzero(new & inside)
    breaks = np.append(np.flatnonzero(new | ~inside), len(place))
    counts = breaks[np.searchsorted(breaks, starts, side="right")] - starts
    return own[place[starts]], text[starts], starts, counts, place[starts] - starts
