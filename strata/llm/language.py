"""Language identification by compression.

One raw-content zstandard dictionary is kept per language. A text is compressed with each of
them, and the language whose dictionary gives the smallest result is its language: words and
endings that the dictionary already holds cost almost nothing. When the two best sizes are
nearly equal the choice is not trusted, and the text is marked as rejected.

A dictionary saves a bounded number of bytes, and a compressor soon knows the words of a long text
without it. So long texts are compressed in slices, each with the dictionary afresh, and their sizes
are added up: how clear the choice is does not depend on the length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.tables import read_table

UNDETERMINED = "und"

WORD = re.compile(r"[^\W\d_]+")

#: A slice of a text ends when its distinct words have this many characters.
SLICE_CHARACTERS = 4_000


def distinct_words(text: str) -> str:
    """The text's words in lower case, each once, so that repeated lines and lists do not drown the rest."""
    return " ".join(dict.fromkeys(WORD.findall(text.lower())))


def slices(text: str) -> Iterator[str]:
    """The text's words in slices of bounded size, each word once in a slice. A repeated line does not fill a slice."""
    words = distinct_words(text)
    if len(words) <= SLICE_CHARACTERS:
        yield words
        return
    held: dict[str, None] = {}
    size = 0
    for word in WORD.findall(text.lower()):
        for start in range(0, len(word), SLICE_CHARACTERS):
            part = word[start : start + SLICE_CHARACTERS]
            if part not in held:
                held[part] = None
                size += len(part) + 1
            if size > SLICE_CHARACTERS:
                yield " ".join(held)
                held, size = {}, 0
    if held:
        yield " ".join(held)


def fit_dictionaries(
    labelled: DataFrame,
    *,
    id_column: str = "doc_id",
    documents_per_language: int = 400,
    dictionary_bytes: int = 65_536,
) -> dict[str, bytes]:
    """One dictionary per value of ``lang``, from about ``documents_per_language`` texts each.

    The texts are those whose id has a hash below a bound, which is set by the number of texts of the language. So the
    choice does not depend on the order of the rows, and no language is gathered anywhere. Of each text, the distinct
    words of its start are used, up to a 64th of ``dictionary_bytes``. Rows without a text, an id or
    a language are not used. A table without labelled rows gives no dictionaries, and every text is then undetermined.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col(id_column).isNotNull())
    chosen = F.lit(False)
    for lang, n in known.groupBy("lang").count().collect():
        bound = int(2**63 * min(2 * documents_per_language / n, 2)) - 2**63
        chosen |= (F.col("lang") == lang) & (F.xxhash64(id_column) <= min(bound, 2**63 - 1))
    share = max(1, dictionary_bytes // 64)
    samples: dict[str, list[bytes]] = {}
    for lang, _, text in sorted(known.where(chosen).select("lang", id_column, F.substring("text", 1, 4 * share)).collect()):
        samples.setdefault(lang, []).append(distinct_words(text).encode()[:share])
    return {lang: b" ".join(parts)[:dictionary_bytes] for lang, parts in sorted(samples.items())}


@lru_cache(maxsize=4)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list[tuple[str, zstandard.ZstdCompressor]]:
    """Compressors that look for matches of four bytes and more, which short words and endings need."""
    settings = zstandard.ZstdCompressionParameters(
        window_log=18, hash_log=17, chain_log=17, search_log=3, min_match=4, strategy=zstandard.STRATEGY_GREEDY
    )
    made = []
    for lang, content in dictionaries:
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=settings)
        made.append((lang, zstandard.ZstdCompressor(compression_params=settings, dict_data=dictionary)))
    return made


def classify(text: str | None, dictionaries: dict[str, bytes]) -> tuple[str, float]:
    """The language of one text and the share by which the runner-up's compressed size is larger."""
    parts = [part.encode("utf-8", "replace") for part in slices(text or "") if any(map(str.isalpha, part))]
    if not dictionaries or not parts:
        return UNDETERMINED, 0.0
    compressors = _compressors(tuple(dictionaries.items()))
    sizes = sorted((sum(len(c.compress(part)) for part in parts), lang) for lang, c in compressors)
    runner_up = sizes[1][0] if len(sizes) > 1 else sizes[0][0] * 2
    return sizes[0][1], (runner_up - sizes[0][0]) / runner_up


def identify_languages(
    documents: DataFrame, dictionaries: dict[str, bytes], *, text_column: str = "text", min_margin: float = 0.005
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to every row.

    ``score`` is the relative margin over the runner-up, from 0 to 1. A null text, and a text
    without a letter, is ``und`` with score 0 and rejected; so is one whose margin is below
    ``min_margin``, which keeps its best guess in ``lang_pred``. Columns of these names that the
    input already has are replaced. All other rows and columns stay as they are.
    """

    @F.pandas_udf("lang_pred string, score double")
    def language(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([classify(t, dictionaries) for t in texts], columns=["lang_pred", "score"])

    found = "__language"
    return (
        documents.withColumn(found, language(F.col(text_column)))
        .withColumns(
            {
                "lang_pred": F.col(found)["lang_pred"],
                "score": F.col(found)["score"],
                "rejected": (F.col(found)["lang_pred"] == UNDETERMINED) | (F.col(found)["score"] < min_margin),
            }
        )
        .drop(found)
    )


def is_held_out(id_column: str = "doc_id") -> F.Column:
    """Whether a document is kept out of the training rows: a quarter of all, by the checksum of its id."""
    return F.crc32(F.col(id_column).cast("string")) % 4 == 2


def run_document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labelled documents outside the held-out quarter."""
    documents = read_table(spark, root, "documents")
    dictionaries = fit_dictionaries(documents.where(~is_held_out()))
    predicted = identify_languages(documents.select("doc_id", "text"), dictionaries)
    return predicted.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected")
