"""SentencePiece encoding and decoding of whole documents.

The model's pieces never contain a white-space marker after another character, so no piece
spans the start of a marked word, and words can be segmented one by one. Each task therefore
keeps a table of the distinct marked words it has met with their ids, segments every word only
once, and joins the ids back by position. Documents repeat most of their words, which makes
this several times cheaper than segmenting running text.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.chunks import ChunkTable
from strata.llm.tokenizer_files import tokenizer_path
from strata.tables import read_table

MARKER = "▁"


class PieceEncoder:
    """Encodes and decodes texts exactly as the model does, through a table of distinct marked words."""

    def __init__(self, model_file: str, max_words: int = 500_000):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        self.separable = not any(MARKER in piece.lstrip(MARKER) for piece in pieces)
        self.begin, self.end = (array("I", [i]).tobytes() for i in (self.model.bos_id(), self.model.eos_id()))
        self.words = ChunkTable(self._segment, max_words)

    def _segment(self, words: list[str]) -> Iterator[bytes]:
        """Ids of each marked word; the model puts the first marker before it, but gives nothing for an empty text."""
        marker = [self.model.piece_to_id(MARKER)]
        for word, ids in zip(words, self.model.encode(words, num_threads=1), strict=True):
            yield array("I", ids if word else marker).tobytes()

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """For each text its ids with the begin and end ids, as little-endian 32-bit integers; null counts as empty."""
        if self.separable:
            bodies = self.words.join(marked_words(text) if text else [] for text in texts)
        else:
            bodies = (array("I", self.model.encode(text or "")).tobytes() for text in texts)
        for body in bodies:
            yield self.begin + body + self.end

    def decode(self, ids: Iterable[int]) -> str:
        return self.model.decode(list(ids))


def marked_words(text: str) -> list[str]:
    """Split at the markers: each part starts at one marker, except that a run of markers stays with its word.

    Spaces and literal marker characters both are markers. The first marker of each part is left
    out, since the model adds it to whatever it encodes.
    """
    parts = text.replace(MARKER, " ").split(" ")
    if "" not in parts:
        return parts
    words, spaces = [], 0
    for part in parts[:-1]:
        if part:
            words.append(" " * spaces + part)
            spaces = 0
        else:
            spaces += 1
    words.append(" " * spaces + parts[-1])
    return words


@lru_cache(maxsize=2)
def piece_encoder(model_file: str) -> PieceEncoder:
    """One encoder per worker process and model, so that its word table outlives a task."""
    return PieceEncoder(model_file)


def encode_pieces(documents: DataFrame, model_file: str, *, text_column: str = "text") -> DataFrame:
    """Add ``ids`` (array of int): the text's ids with the begin and end ids; a null text counts as empty.

    A column named ``ids`` in the input is replaced; all rows and other columns stay.
    """

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = piece_encoder(model_file)
        for texts in batches:
            yield pd.Series([np.frombuffer(ids, dtype="<i4") for ids in encoder.encode(texts)], dtype=object)

    return documents.withColumn("ids", ids(F.col(text_column)))


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``decoded``, the text of the ``ids`` column; null ids give null."""

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = piece_encoder(model_file)
        for rows in batches:
            yield pd.Series([None if ids is None else encoder.decode(ids) for ids in rows], dtype=object)

    return encoded.withColumn("decoded", decoded(F.col("ids")))


def piece_digests(documents: DataFrame, model_file: str, *, keep_ids: bool = False) -> DataFrame:
    """Per document the number of ids and digests of the ids and of the text decoded from them; with ``keep_ids`` also the ``ids``.

    Both steps run in one pass. A null text counts as empty and
    gives the begin and end ids alone; repeated rows give repeated results.
    """

    names = ["n_tokens", "ids_sha256", "decoded_sha256", "ids"][: 4 if keep_ids else 3]

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * keep_ids)
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = piece_encoder(model_file)
        for texts in batches:
            rows = []
            for ids in encoder.encode(texts):
                decoded = encoder.decode(array("I", ids)).encode()
                row = len(ids) // 4, sha256(ids).hexdigest(), sha256(decoded).hexdigest(), np.frombuffer(ids, dtype="<i4")
                rows.append(row[: len(names)])
            yield pd.DataFrame(rows, columns=names)

    return documents.select("doc_id", digests(F.col("text")).alias("encoded")).select("doc_id", "encoded.*")


def run_document_pieces(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Encode and decode every document, and return digests that prove the round trip."""
    return piece_digests(read_table(spark, root, "documents"), model_file or tokenizer_path("piece_bpe_32k.model"))
