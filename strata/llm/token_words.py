"""Exact and fast encoding with a word-level tokenizer of the ``tokenizers`` library.

The tokenizer drops white space and never joins characters across it, so the parts between white
space can be encoded one by one and kept in a table. Most new parts are a word of Latin letters
with a comma or full stop after it; those go straight to the library's own model, which skips its
normalising and splitting steps. Everything else takes the library's full path.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from strata.llm.chunks import ChunkTable

#: Marks that often end a word and are always split from it.
FINAL_MARKS = (",", ".")

#: Whether a text is one word of the letters that have one code point each in every normal form.
LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch


class WordEncoder:
    """Encodes texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)`` does."""

    def __init__(self, tokenizer_file: str, max_parts: int = 500_000):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.letters = {ord(letter): self._model_text(letter) for letter in map(chr, range(256)) if LATIN(letter)}
        self.words: dict[str, bytes] = {}
        self.marks = {mark: self._ids_of(mark) for mark in FINAL_MARKS}
        self.max_parts = max_parts
        self.parts = ChunkTable(self._encode_parts, max_parts)

    def _model_text(self, letter: str) -> str:
        """The letter as the tokenizer's model sees it: normalised, lower case and with its bytes as characters."""
        normal = self.tokenizer.normalizer.normalize_str(letter)
        return "".join(text for text, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal))

    def _ids_of(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _encode_parts(self, parts: list[str]) -> Iterator[bytes]:
        words, marks, tokenize, letters = self.words, self.marks, self.tokenizer.model.tokenize, self.letters
        if len(words) > self.max_parts:
            words.clear()
        for part in parts:
            mark = marks.get(part[-1:])
            word = part if mark is None else part[:-1]
            ids = words.get(word)
            if ids is None:
                if LATIN(word):
                    ids = array("I", [token.id for token in tokenize(word.translate(letters))]).tobytes()
                    words[word] = ids
                else:
                    yield self._ids_of(part)
                    continue
            yield ids if mark is None else ids + mark

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """For each text its ids as little-endian 32-bit integers; a null text counts as empty."""
        return self.parts.join((text or "").replace("\n", " ").split(" ") for text in texts)


@lru_cache(maxsize=2)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder per worker process and file, so that its tables outlive a task."""
    return WordEncoder(tokenizer_file)


def as_ids(encoded: bytes) -> np.ndarray:
    return np.frombuffer(encoded, dtype="<u4")
