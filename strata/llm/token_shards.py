"""Token-id shards: documents as raw ids in key order, with constant-time access by document key.

A shard is one row of a Parquet folder, so it can lie in any store that Spark writes to:

=================  ======================================================================
``part, start``    the range partition that wrote it, and the ids before it in that partition
``first_key``, ``last_key``  the range of its keys; shards never overlap, so a reader skips by these
``ids``            the ids of its documents, one after the other, as little-endian unsigned
                   integers of ``width`` bytes
``keys``           its document keys in ascending order, as little-endian 64-bit integers
``displacements``, ``fingerprints``  the minimal perfect hash index over the keys
``offsets``, ``lengths``  where each slot's document lies in ``ids``, counted in ids
=================  ======================================================================
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.key_index import build_index, find
from strata.llm.token_words import as_ids, word_encoder
from strata.llm.tokenizer_files import tokenizer_path
from strata.tables import read_table
from strata.workspace import fresh_folder

SHARD_SCHEMA = (
    "part int, start long, n_ids long, width int, first_key long, last_key long, ids binary, keys binary, "
    "displacements binary, fingerprints binary, offsets binary, lengths binary"
)


def pack_shard(keys: np.ndarray, encoded: list[bytes], width: int) -> dict:
    """One shard of documents in ascending key order. Rows with the same key become one document, in their order."""
    distinct, first = np.unique(keys, return_index=True)
    lengths = np.add.reduceat(np.array([len(e) // 4 for e in encoded], "i8"), first)
    displacements, fingerprints, slots = build_index(distinct)
    by_slot = np.argsort(slots)
    ids = as_ids(b"".join(encoded))
    return {
        "n_ids": len(ids),
        "width": width,
        "first_key": int(distinct[0]),
        "last_key": int(distinct[-1]),
        "ids": ids.astype(f"<u{width}").tobytes(),
        "keys": distinct.astype("<i8").tobytes(),
        "displacements": displacements.astype("<u4").tobytes(),
        "fingerprints": fingerprints.astype("<u4").tobytes(),
        "offsets": (np.cumsum(lengths) - lengths)[by_slot].astype("<i8").tobytes(),
        "lengths": lengths[by_slot].astype("<i8").tobytes(),
    }


def write_token_shards(
    documents: DataFrame, path: str, tokenizer_file: str, *, end_id: int = 2, ids_per_shard: int = 1 << 21
) -> None:
    """Encode every text, end it with ``end_id`` and write the ids to ``path`` in ascending order of ``doc_id``.

    A null text counts as empty and leaves the end id alone. Rows without a key cannot be asked for
    and are not written. A document is never split: a shard holds at least one.
    """

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer_file)
        width = 2 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        end, part, start = np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId(), 0
        keys: list[int] = []
        encoded: list[bytes] = []
        size = 0

        def packed() -> pd.DataFrame:
            shard = pack_shard(np.array(keys, "i8"), encoded, width)
            return pd.DataFrame([{"part": part, "start": start, **shard}])

        for batch in batches:
            for key, ids in zip(batch["doc_id"], encoder.encode(batch["text"]), strict=True):
                if size >= ids_per_shard and key != keys[-1]:
                    yield packed()
                    start, size, keys, encoded = start + size, 0, [], []
                keys.append(key)
                encoded.append(ids + end)
                size += len(ids) // 4 + 1
        if keys:
            yield packed()

    keyed = documents.select(F.col("doc_id").cast("long"), "text").where(F.col("doc_id").isNotNull())
    ordered = keyed.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(shards, SHARD_SCHEMA).write.parquet(path)


def documents_of(shard: dict | pd.Series, keys: np.ndarray | None = None) -> Iterator[tuple[int, int, np.ndarray]]:
    """Key, place in the shard and ids of the wanted documents, or of all; keys that are not there give nothing."""
    if keys is None:
        keys = np.frombuffer(shard["keys"], "<i8")
    slots = find(keys, np.frombuffer(shard["displacements"], "<u4"), np.frombuffer(shard["fingerprints"], "<u4"))
    offsets, lengths = np.frombuffer(shard["offsets"], "<i8"), np.frombuffer(shard["lengths"], "<i8")
    ids = np.frombuffer(shard["ids"], f"<u{shard['width']}")
    for key, slot in zip(keys[slots >= 0].tolist(), slots[slots >= 0], strict=True):
        yield key, int(offsets[slot]), ids[offsets[slot] : offsets[slot] + lengths[slot]]


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards with ``start`` counted from the first id of all.

    For that, one row per partition is ordered and sent to the tasks, which never moves the shards themselves.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    totals = shards.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    return shards.join(F.broadcast(starts), "part").withColumn("start", F.col("start") + F.col("part_start")).drop("part_start")


def look_up(spark: SparkSession, path: str, keys: list[int]) -> dict[int, np.ndarray]:
    """The ids of a few documents by their keys. Shards without any of them are skipped by their key range."""
    wanted = np.array(sorted(set(keys)), "i8")
    within = F.lit(False)
    for key in wanted.tolist():
        within |= (F.col("first_key") <= key) & (F.col("last_key") >= key)
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path).where(within)
    return {key: ids for shard in shards.toLocalIterator() for key, _, ids in documents_of(shard.asDict(), wanted)}


def shard_checksums(shards: DataFrame) -> DataFrame:
    """Per document, read through the index: where its ids start, how many there are, and their checksum."""

    def checksums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, shard in batch.iterrows():
                rows = [
                    (key, shard["start"] + place, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                    for key, place, ids in documents_of(shard)
                ]
                yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])

    return shards.mapInPandas(checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def run_document_token_shards(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as token-id shards, read them back, and return where and what each one is."""
    path = fresh_folder(spark, "token-shards")
    write_token_shards(
        read_table(spark, root, "documents"), path, tokenizer_file or tokenizer_path("word_bpe_49k.json")
    )
    return shard_checksums(read_token_shards(spark, path))
