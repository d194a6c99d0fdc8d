"""Collocations: words that stand together far more often than their own frequencies suggest.

Phrases are counted by sorting. Every place in the texts gives one row, the up to ``LONGEST`` words from there on; in
sorted order the counts of all beginnings of these rows are sums over neighbours. The counts are then kept in two sorted
streams, in the order of the phrases' beginnings and in the order of their ends. Merging a phrase's parts with these
gives how often each part occurs, and merging neighbours gives how often the phrase itself is continued to the left and
to the right.

Words are numbers by then. Texts are first written in blocks, each with a list of its own words, and only the entries of
these lists are joined with the common list of frequent words; a word that is rarer than a phrase has to be ends every
phrase. So neither the texts nor the list of words of a language ever lie in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.ordinal import ordinal_within
from strata.tables import read_table
from strata.workspace import checkpoint_root, fresh_folder

LONGEST = 5

#: Words in a block of texts.
BLOCK = 1 << 20

#: A full stop stands for every mark that ends a piece, and a space for every one that ends a word.
MARKS = bytes.maketrans(b",;:!?\n\x0b\x0c\r\t", b"......... ")

BLOCK_SCHEMA = "block long, lang string, words array<binary>, counts array<long>, places binary"

#: A row of up to five words: two numbers to a long, 0 where there is none. The fifth shares its long with the row's count.
RUN_SCHEMA = "first long, second long, last long"


def write_blocks(texts: DataFrame, path: str) -> None:
    """Write ``lang`` and ``text`` as blocks of one language each: the distinct words, how often each occurs, and the
    texts as 32-bit places in that list, counted from 1, with 0 between pieces."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held: dict[str, list[bytes]] = {}
        size = 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal number
            for lang, parts in held.items():
                words = b" . ".join(parts).split()
                known = {word: place for place, word in enumerate(set(words) - {b"."}, 1)}
                places = np.fromiter(map((known | {b".": 0}).__getitem__, words), "<i4", len(words))
                counts = np.bincount(places, minlength=len(known) + 1)[1:]
                columns = [[number], [lang], [list(known)], [counts.tolist()], [places.tobytes()]]
                types = [pa.int64(), pa.string(), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["block", "lang", "words", "counts", "places"]
                )
                number += 1

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                # In UTF-8, the bytes of A-Z and of the marks stand for nothing else, and lower() changes only A-Z.
                spaced = text.as_py().lower().translate(MARKS).replace(b".", b" . ")
                held.setdefault(lang, []).append(spaced)
                size += len(spaced)
                if size > 8 * BLOCK:
                    yield from packed()
                    held, size = {}, 0
        yield from packed()

    rows = texts.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary")).where("text IS NOT NULL")
    rows.mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(path, compression="zstd")


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From blocks with the numbers of their frequent words: every run of two to five of these, with its count."""
    for batch in batches:
        for places, codes in zip(batch["places"], batch["codes"], strict=True):
            places = np.frombuffer(places, "<i4")
            numbers = np.zeros(int(places.max(initial=0)) + 1, "i8")
            numbers[codes >> 32] = codes & 0xFFFFFFFF
            words = np.append(numbers[places], np.zeros(LONGEST - 1, "i8"))
            run = [words[: len(places)]]
            for ahead in range(1, LONGEST):
                run.append(np.where(run[-1] > 0, words[ahead : ahead + len(places)], 0))
            run = [column[run[1] > 0] for column in run]
            keys = [run[0] << 32 | run[1], run[2] << 32 | run[3], run[4]]
            order = np.lexsort(keys[::-1])
            keys = [key[order] for key in keys]
            starts = _starts(keys)
            counts = np.diff(np.append(starts, len(order)))
            yield pd.DataFrame({"first": keys[0][starts], "second": keys[1][starts], "last": keys[2][starts] << 32 | counts})


def _starts(sorted_keys: list[np.ndarray]) -> np.ndarray:
    """Where a new value begins."""
    changes = np.zeros(max(len(sorted_keys[0]) - 1, 0), bool)
    for key in sorted_keys:
        changes |= key[1:] != key[:-1]
    return np.flatnonzero(np.append(np.ones(min(len(sorted_keys[0]), 1), bool), changes))


def _count_beginnings(least: int):
    """From sorted runs: the phrases they begin with, and their counts, as far as this batch knows them.

    A phrase at either end of a batch may go on in the next one, and one of two very frequent words in other tasks; their
    counts are parts. All other counts are final, and those under ``least`` are left out.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            first, second, last = (batch[name].to_numpy() for name in ("first", "second", "last"))
            words = np.column_stack([first >> 32, first & 0xFFFFFFFF, second >> 32, second & 0xFFFFFFFF, last >> 32])
            n = last & 0xFFFFFFFF
            for length in range(2, LONGEST + 1):
                starts = _starts([words[:, place] for place in range(length)])
                totals = np.add.reduceat(n, starts) if len(n) else n
                found = words[starts, :length]
                part = np.zeros(len(starts), bool)
                part[:1] = part[-1:] = True
                if length == 2:
                    part |= (found & 1).all(axis=1)
                keep = (found[:, -1] > 0) & (part | (totals >= least))
                if keep.any():
                    yield pd.DataFrame({"words": list(found[keep]), "n": totals[keep]})

    return count


def count_phrases(texts: DataFrame, least: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """How often phrases occur, of those that do at least ``least`` times.

    Returns the number of words of each ``lang``; the frequent words (``lang``, ``word``, ``code``, ``n``); and the frequent
    phrases of one to five words (``words``: their codes; ``n``).
    """
    spark = texts.sparkSession
    checkpoint_root(spark)
    path = fresh_folder(spark, "phrases")
    write_blocks(texts, path)
    blocks = spark.read.parquet(path)
    entries = blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "entry"))
    entries = entries.select("block", "lang", F.col("entry.words").alias("word"), (F.col("place") + 1).alias("place"), "entry.counts")
    counted = entries.groupBy("lang", "word").agg(F.sum("counts").alias("n"))
    totals = blocks.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("total")).checkpoint()
    all_words = totals.agg(F.sum("total")).first()[0] or 0
    # The lowest bit of a code marks words that make up a thousandth of all texts, of which there are a thousand at most.
    very_frequent = (F.col("n") * 1000 >= all_words).cast("long")
    numbered = ordinal_within(counted.where(F.col("n") >= least), [], ["lang", "word"], name="number")
    frequent = numbered.select("lang", "word", "n", ((F.col("number") + 1) * 2 + very_frequent).alias("code")).checkpoint()

    code_at = F.shiftleft(F.col("place").cast("long"), 32).bitwiseOR(F.col("code"))
    codes = entries.join(frequent.drop("n"), ["lang", "word"]).groupBy("block").agg(F.collect_list(code_at).alias("codes"))
    runs = blocks.select("block", "places").join(codes, "block").select("places", "codes").mapInPandas(_runs, RUN_SCHEMA)
    # Runs that begin with the same two words meet in one task; those of two very frequent words are dealt out by the third.
    both = F.lit(1 << 32 | 1)
    third = F.when(F.col("first").bitwiseAND(both) == both, F.shiftright("second", 32)).otherwise(F.lit(0))
    ordered = runs.repartition("first", third).sortWithinPartitions("first", "second", "last")
    phrases = ordered.mapInPandas(_count_beginnings(least), "words array<long>, n long").groupBy("words").agg(F.sum("n").alias("n"))
    single = frequent.select(F.array("code").alias("words"), "n")
    return totals, frequent, phrases.where(F.col("n") >= least).union(single).checkpoint()


def collocations(texts: DataFrame, *, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of each ``lang``, among phrases of two to five words that occur ``least`` times or more.

    Texts are lower-cased (A-Z only) and split into pieces at ``.,;:!?`` and line ends, and pieces into words at spaces
    and tabs. A phrase of ``a`` occurrences is cut in two parts of ``l`` and ``r`` occurrences where ``1000 * a * n / (l * r)``,
    rounded down, is least, ``n`` being the words of the language; this is its ``score``. Phrases that only ever occur
    inside one longer frequent phrase are left out. Ties go to the more frequent phrase, then to the first by UTF-8 bytes.
    Null texts are empty and texts without a language are ``und``; each row counts, repeated or not.
    """
    totals, frequent, phrases = count_phrases(texts, least)
    several = phrases.where(F.size("words") > 1)

    # What a phrase is continued by is found among the phrases of one word more, in both orders.
    longer = several.where(F.size("words") > 2)
    beginnings = longer.select(F.expr("slice(words, 1, size(words) - 1)").alias("words"), "n")
    endings = longer.select(F.expr("slice(words, 2, size(words) - 1)").alias("words"), "n")
    continued = beginnings.union(endings).groupBy("words").agg(F.max("n").alias("longest"))
    candidates = several.join(continued.hint("merge"), "words", "left").where("longest IS NULL OR longest < n").drop("longest")

    cuts = candidates.select("words", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    cuts = cuts.withColumns({"left": F.expr("slice(words, 1, k)"), "right": F.expr("slice(words, k + 1, size(words) - k)")})
    prefix_order = phrases.select(F.col("words").alias("left"), F.col("n").alias("l"))
    suffix_order = phrases.select(F.col("words").alias("right"), F.col("n").alias("r"))
    cuts = cuts.join(prefix_order.hint("merge"), "left").join(suffix_order.hint("merge"), "right")
    languages = frequent.join(totals, "lang").select("lang", F.col("code").alias("first"), F.col("total").alias("n"))
    cuts = cuts.withColumn("first", F.col("words")[0]).join(languages, "first")
    score = F.expr("(1000BD * a * CAST(n AS DECIMAL(19, 0))) div (CAST(l AS DECIMAL(19, 0)) * r)").alias("score")
    scored = cuts.select("lang", "words", "a", "n", F.struct(score, "k", "l", "r").alias("cut"))
    scored = scored.groupBy("lang", "words", "a", "n").agg(F.min("cut").alias("cut")).select("lang", "words", "a", "n", "cut.*")

    # Only phrases that can be among the first are spelled out; ties are all kept until then.
    order = [F.desc("score"), F.desc("a")]
    best = scored.withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    places = best.select("lang", "words", F.posexplode("words").alias("place", "code"))
    spelled = places.join(frequent.select("code", "word"), "code").groupBy("lang", "words").agg(
        F.sort_array(F.collect_list(F.struct("place", F.col("word").cast("string").alias("word")))).alias("spelled")
    )
    phrase = F.array_join("spelled.word", " ").alias("phrase")
    named = best.drop("rank").join(spelled, ["lang", "words"]).select("lang", phrase, "a", "l", "r", "n", "score")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase")).cast("long")
    return named.withColumn("rank", rank).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def run_document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest collocations of each language of the documents."""
    return collocations(read_table(spark, root, "documents"))
