"""Word shingles of texts as 64-bit hashes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], "u8")


def words_of(text: Column) -> Column:
    """The runs of letters and digits of a text in lower case; an empty list for a null text."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), "")


def word_codes(text: Column) -> Column:
    """One 64-bit hash per word of the text, in order."""
    return F.transform(words_of(text), lambda word: F.xxhash64(word))


def shingle_hashes(codes: np.ndarray, words: int) -> np.ndarray:
    """One hash per run of ``words`` consecutive words, given the codes of all words.

    A text of fewer words gives one hash of them all, and a text without words gives none.
    """
    if not len(codes):
        return np.zeros(0, "u8")
    code = codes.view("u8")
    words = min(words, len(code))
    hashes = np.zeros(len(code) - words + 1, "u8")
    for place in range(words):
        hashes ^= code[place : place + len(hashes)]
        hashes *= _FACTORS[place % 4]
        hashes ^= hashes >> np.uint64(29)
    return hashes
