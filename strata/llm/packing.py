"""Packing documents into as few training sequences of bounded length as possible.

Every task packs the documents it reads: longest first, each into the fullest sequence that still has room. Sequences
with next to no room left are done. The others are gathered in fewer tasks and packed again as if each were one
document, round after round, until one task holds all that is left or a round saves nothing worth another. Each round
reads only what the one before it left open, and is written as Parquet, so a lost executor costs its own tasks alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.byte_encoder import byte_encoder
from strata.llm.tokenizer_files import tokenizer_path
from strata.tables import read_table
from strata.workspace import fresh_folder

#: A sequence with room for at most this many more tokens counts as full.
SPARE = 2

#: Sequences that a task packs at once, counted in their tokens. This bounds its memory.
TOKENS_AT_ONCE = 1 << 23

SEQUENCES = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int32(),
        "done": pa.bool_(),
        "ids": pa.binary(),
        "pieces": pa.list_(
            pa.struct(
                {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "offset": pa.int64()}
            )
        ),
    }
)
SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens int, done boolean, ids binary, "
    "pieces array<struct<doc_id: long, piece: int, start: long, length: long, offset: long>>"
)

#: The ids of a sequence, four bytes each, and the pieces of documents in it.
Sequence = tuple[bytes, list[dict]]


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Deal items out to bins: the largest first, each into the fullest bin that has room for it."""
    bins: list[list[int]] = []
    by_room: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if there are bins with room r
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        size = sizes[item]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, []
            bins.append(chosen)
        chosen.append(item)
        by_room[room - size].append(chosen)
        rooms |= 1 << (room - size)
    return bins


def cut(doc_id: int | None, ids: bytes, capacity: int) -> Iterator[Sequence]:
    """The pieces of a document. All have the full length, but for the first one."""
    n = len(ids) // 4
    start, end = 0, n % capacity or capacity
    for piece in range(-(-n // capacity)):
        end = min(end, n)
        yield ids[4 * start : 4 * end], [{"doc_id": doc_id, "piece": piece, "start": start, "length": end - start, "offset": 0}]
        start, end = end, end + capacity


def joined(parts: list[Sequence]) -> Sequence:
    """One sequence of several, one behind the other."""
    if len(parts) == 1:
        return parts[0]
    pieces, before = [], 0
    for ids, own in parts:
        pieces += [piece | {"offset": piece["offset"] + before} for piece in own]
        before += len(ids) // 4
    return b"".join(ids for ids, _ in parts), pieces


def pack(parts: Iterable[Sequence], capacity: int, tokens_at_once: int) -> Iterator[Sequence]:
    """Join sequences where they fit together. Full ones pass; the others are held until there are enough to choose from."""
    held: list[Sequence] = []
    tokens = 0

    def packed() -> Iterator[Sequence]:
        for members in best_fit([len(ids) // 4 for ids, _ in held], capacity):
            yield joined([held[i] for i in members])

    for part in parts:
        size = len(part[0]) // 4
        if size >= capacity - SPARE:
            yield part
            continue
        held.append(part)
        tokens += size
        if tokens >= tokens_at_once:
            yield from packed()
            held, tokens = [], 0
    yield from packed()


def _packing_task(
    read: Callable[[pa.RecordBatch], Iterator[Sequence]], number: int, capacity: int, tokens_at_once: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What a task of a round does with its batches. Sequence ids hold the round, the task and a running number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = (number << 56) + (TaskContext.get().partitionId() << 32)
        rows = []
        for ids, pieces in pack((part for batch in batches for part in read(batch)), capacity, tokens_at_once):
            n = len(ids) // 4
            rows.append({"sequence_id": next_id, "n_tokens": n, "done": n >= capacity - SPARE, "ids": ids, "pieces": pieces})
            next_id += 1
            if len(rows) == 1000:
                yield pa.RecordBatch.from_pylist(rows, SEQUENCES)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, SEQUENCES)

    return run


def pack_documents(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    *,
    end_id: int = 2,
    capacity: int = 1024,
    tokens_at_once: int = TOKENS_AT_ONCE,
) -> DataFrame:
    """Encode every text, end it with ``end_id``, pack all into sequences below ``path`` and return these.

    A sequence has ``ids`` (little-endian 32-bit integers), ``n_tokens`` and ``pieces``, which tell what lies where.
    Only documents of more than ``capacity`` tokens are cut. Null and empty texts are the end id alone; repeated rows
    and rows without a ``doc_id`` are packed like any others. An empty table gives no sequences.
    """
    spark = documents.sparkSession

    def encoded(batch: pa.RecordBatch) -> Iterator[Sequence]:
        encoder, end = byte_encoder(tokenizer_file), end_id.to_bytes(4, "little")
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
            yield from cut(doc_id, encoder.encode(text.as_py()) + end, capacity)

    def left_open(batch: pa.RecordBatch) -> Iterator[Sequence]:
        yield from zip(batch["ids"].to_pylist(), batch["pieces"].to_pylist(), strict=True)

    def write(rows: DataFrame, read: Callable, number: int) -> tuple[DataFrame, int, int]:
        task = _packing_task(read, number, capacity, tokens_at_once)
        rows.mapInArrow(task, SEQUENCE_SCHEMA).write.parquet(f"{path}/round={number}")
        rest = spark.read.schema(SEQUENCE_SCHEMA).parquet(f"{path}/round={number}").where("NOT done")
        return rest, *rest.agg(F.count("*"), F.coalesce(F.sum("n_tokens"), F.lit(0))).first()

    number, n_tasks = 0, None
    rest, n, tokens = write(documents.select(F.col("doc_id").cast("long"), "text"), encoded, number)
    while n > 1 and n_tasks != 1:
        n_tasks = -(-tokens // tokens_at_once)
        before, number = n, number + 1
        rest, n, tokens = write(rest.repartition(n_tasks).select("ids", "pieces"), left_open, number)
        if 100 * (before - n) < before:
            break
    return spark.read.schema(f"{SEQUENCE_SCHEMA}, round int").parquet(path).where(F.col("done") | (F.col("round") == number)).drop("round")


def placed_pieces(sequences: DataFrame) -> DataFrame:
    """One row per piece: its document, where it lies in its document and in its sequence, and a checksum of its ids."""
    ids = lambda piece: F.substring("ids", (4 * piece["offset"] + 1).cast("int"), (4 * piece["length"]).cast("int"))
    checked = F.transform("pieces", lambda piece: F.struct(piece.alias("place"), F.crc32(ids(piece)).alias("ids_crc32")))
    return sequences.select("sequence_id", F.inline(checked)).select(
        *[f"place.{name}" for name in ("doc_id", "piece", "start", "length")], "ids_crc32", "sequence_id", "place.offset"
    )


def run_packed_documents(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens, and return where each piece of each document lies."""
    return placed_pieces(
        pack_documents(
            read_table(spark, root, "documents"), fresh_folder(spark, "packed"), tokenizer_file or tokenizer_path("byte_bpe_50k.json")
        )
    )
