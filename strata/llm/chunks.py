"""A table of distinct text chunks and their token ids, filled as texts pass."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice


class ChunkTable:
    """Maps each distinct chunk to its ids, as little-endian 32-bit integers, and tokenizes only new ones.

    When the table holds more than ``max_chunks`` entries it starts anew. That only costs time: the
    ids of a chunk do not depend on what the table holds.
    """

    def __init__(self, tokenize: Callable[[list[str]], Iterable[bytes]], max_chunks: int):
        self.tokenize = tokenize
        self.max_chunks = max_chunks
        self.ids: dict[str, bytes] = {}

    def join(self, texts: Iterable[list[str]], group: int = 200) -> Iterator[bytes]:
        """For each text, given as its chunks, the ids of the chunks one after the other.

        The new chunks of ``group`` texts go to the tokenizer in one call, which has a fixed cost.
        """
        texts = iter(texts)
        while part := list(islice(texts, group)):
            if len(self.ids) > self.max_chunks:
                self.ids.clear()
            new = list(set().union(*part).difference(self.ids))
            self.ids.update(zip(new, self.tokenize(new), strict=True))
            for chunks in part:
                yield b"".join(map(self.ids.__getitem__, chunks))
