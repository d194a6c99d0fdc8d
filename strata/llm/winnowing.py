"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters is hashed, and of every ``WINDOW`` consecutive hashes the smallest is kept, the
rightmost one of equals, with its position. Two texts that share a passage of at least ``GRAM + WINDOW - 1``
characters are sure to share a kept hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.tables import read_table

GRAM, WINDOW = 7, 4

#: Characters of fingerprints that a task hands on at once, which bounds its memory.
OUTPUT_AT_ONCE = 1 << 22

_BASE = 0x9E3779B97F4A7C15


def _rolling(values: np.ndarray, length: int, join) -> np.ndarray:
    """Combine every ``length`` consecutive values, from left to right."""
    n = len(values) - length + 1
    joined = values[:n]
    for place in range(1, length):
        joined = join(joined, values[place : place + n])
    return joined


def gram_hashes(text: str) -> np.ndarray:
    """A 32-bit hash of every run of ``GRAM`` code points; of the whole text if it is shorter, of nothing if empty."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype("u8") + np.uint64(1)
    if 0 < len(codes) < GRAM:
        codes = np.append(codes, np.zeros(GRAM - len(codes), "u8"))
    if not len(codes):
        return codes
    hashes = _rolling(codes, GRAM, lambda a, b: a * np.uint64(_BASE) + b)
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes >> np.uint64(32)


def winnow(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The kept hashes and their positions, in the order of the text."""
    hashes = gram_hashes(text)
    if not len(hashes):
        return hashes.astype("u4"), hashes.astype("u4")
    last = np.uint64(0xFFFFFFFF)
    ranked = (hashes << np.uint64(32)) | (last - np.arange(len(hashes), dtype="u8"))
    if len(ranked) < WINDOW:
        kept = ranked.min(keepdims=True)
    else:
        lowest = _rolling(ranked, WINDOW, np.minimum)
        kept = lowest[np.append(True, lowest[1:] != lowest[:-1])]
    return (kept >> np.uint64(32)).astype("u4"), (last - (kept & last)).astype("u4")


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of all hashes of two fingerprints that both have; two empty ones are alike."""
    a, b = np.unique(a), np.unique(b)
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared) if len(a) or len(b) else 1.0


def fingerprint_documents(documents: DataFrame, *, text_column: str = "text") -> DataFrame:
    """Add ``hashes`` and ``positions``, the winnowed fingerprint of each text; a null text counts as empty.

    Columns of these names are replaced; all rows and other columns stay.
    """

    @F.pandas_udf("hashes array<long>, positions array<long>")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            kept = [[part.astype("i8") for part in winnow(text or "")] for text in texts]
            yield pd.DataFrame(kept, columns=["hashes", "positions"])

    found = "__fingerprint"
    added = {name: F.col(found)[name] for name in ("hashes", "positions")}
    return documents.withColumn(found, fingerprints(F.col(text_column))).withColumns(added).drop(found)


def _blocks_in_order(documents: DataFrame) -> DataFrame:
    """Deal documents out in ranges of ``doc_id``, each with the first document of the next range after its own.

    Only the ids at which ranges start, four for each shuffle partition, are known to the driver.
    """
    ranges = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [place / ranges for place in range(1, ranges)]
    least, others = documents.agg(F.min("doc_id"), F.percentile_approx("doc_id", shares)).first()
    starts = np.array(sorted({least, *(others or [])} - {None}), "i8")

    @F.pandas_udf("array<int>")
    def ranges_of(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(starts, ids.to_numpy(), side="right") - 1
        first = starts[own] == ids.to_numpy()
        return pd.Series([[o, (o - 1) % len(starts)] if f else [o] for o, f in zip(own.tolist(), first, strict=True)])

    dealt = documents.select("doc_id", "text", F.posexplode(ranges_of("doc_id")).alias("is_next", "block"))
    return dealt.repartition("block").sortWithinPartitions("block", "is_next", "doc_id", "text")


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited copy whose second half is the start of the next document.

    The next document is that of the next larger ``doc_id``, and the first one after the last. Null texts count as
    empty. Rows without an id have no place in the order and are left out; rows that share an id follow each other.
    """
    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [field.split()[0] for field in schema.split(", ")]
        block, held, rows, size = None, None, [], 0
        for batch in batches:
            for number, is_next, doc_id, text in zip(batch["block"], batch["is_next"], batch["doc_id"], batch["text"], strict=True):
                text = text or ""
                if number != block:
                    block, held = number, None
                elif held is None:
                    continue
                hashes = winnow(text)[0]
                if held is not None:
                    own_id, own, own_hashes = held
                    edited = own[: len(own) - len(own) // 2] + text[: len(own) // 2]
                    edited_hashes = winnow(edited)[0]
                    rows.append(
                        (
                            own_id,
                            len(own),
                            sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                            own_hashes.tobytes().hex(),
                            edited_hashes.tobytes().hex(),
                            likeness(own_hashes, edited_hashes),
                            likeness(own_hashes, hashes),
                        )
                    )
                    size += len(rows[-1][3]) + len(rows[-1][4])
                    if size > OUTPUT_AT_ONCE:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, size = [], 0
                held = None if is_next else (doc_id, text, hashes)
        yield pd.DataFrame(rows, columns=columns)

    keyed = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    return _blocks_in_order(keyed).mapInPandas(compared, schema)


def run_document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, and how alike they are."""
    return compare_with_edits(read_table(spark, root, "documents"))
