"""Finds benchmark passages in training documents, tolerating substituted words.

A spaced seed is a mask over consecutive words that looks at some places and ignores the others. The
words at its places are hashed at every position of the benchmark items and of the documents, and equal
hashes join them. Substituted words that fall on ignored places do not hide a passage. Around each hit the item is laid
over the document and compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.expressions import let
from strata.llm.shingles import words_of
from strata.tables import read_table

#: The places that each mask looks at. Together they hit every run of 13 words with 2 substitutions, and
#: every run of 8 words with one.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 6))

#: An overlap is this many consecutive words, or the whole item if it is shorter.
WINDOW_WORDS = 13

#: A seed looks at five words. Items with fewer have no seed, and occur by chance.
LEAST_WORDS = 5

#: Up to this many hashed positions of the benchmark are sent to every executor (16 bytes each);
#: beyond it Spark chooses how to join.
BROADCAST_POSITIONS = 1_000_000


def seed_hashes(texts: DataFrame, id_column: str) -> DataFrame:
    """One row per position and mask of the column ``words``: the id, the position and the hash of the words it looks at."""
    word = lambda place: F.get("words", F.col("position") + place)
    seeds = [F.xxhash64(F.lit(number), *(word(place) for place in mask)) for number, mask in enumerate(MASKS)]
    fits = [F.col("position") + max(mask) < F.size("words") for mask in MASKS]
    return (
        texts.where(F.size("words") >= LEAST_WORDS)
        .select(id_column, "words", F.explode(F.sequence(F.lit(0), F.size("words") - 5)).alias("position"))
        .select(id_column, "position", F.explode(F.array(*map(F.when, fits, seeds))).alias("seed"))
        .where("seed IS NOT NULL")
    )


def allowed_substitutions(words: Column) -> Column:
    """Two substitutions in 13 words, one in 8 to 12, none in fewer."""
    return F.when(words >= WINDOW_WORDS, 2).when(words >= 8, 1).otherwise(0)


def contaminated_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every document and benchmark item that overlap: ``doc_id``, ``item_id``, ``equal_words``, ``item_words``.

    ``equal_words`` counts the item's words that stand at their place in the document, at the best of the places
    where the two overlap. Case and punctuation do not count. Null texts, ids and items of fewer than five
    words have no overlaps; repeated rows count once. Other columns are not looked at.
    """
    documents = documents.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    items = benchmark.where("item_id IS NOT NULL").select("item_id", words_of(F.col("text")).alias("words")).distinct()
    item_seeds = seed_hashes(items, "item_id").withColumnRenamed("position", "item_position")
    if item_seeds.count() <= BROADCAST_POSITIONS:
        item_seeds = F.broadcast(item_seeds)
    hits = (
        seed_hashes(documents.select("doc_id", words_of(F.col("text")).alias("words")), "doc_id")
        .join(item_seeds, "seed")
        .select("doc_id", "item_id", (F.col("position") - F.col("item_position")).alias("shift"))
        .distinct()
    )
    compared = (
        documents.join(hits, "doc_id")
        .join(items.select("item_id", F.col("words").alias("item")), "item_id")
        .withColumn("overlap", let(words_of(F.col("text")), lambda words: overlap(F.col("item"), words, F.col("shift"))))
        .select("doc_id", "item_id", "overlap.*")
    )
    return (
        compared.where(F.col("best") >= F.col("window") - allowed_substitutions(F.col("window")))
        .groupBy("doc_id", "item_id")
        .agg(F.max("equal_words").alias("equal_words"), F.first("item_words").alias("item_words"))
    )


def overlap(item: Column, words: Column, shift: Column) -> Column:
    """Lay an item's words over a document's, ``shift`` words from its start, and compare word by word.

    Gives the item's ``item_words``, its ``equal_words``, the ``window`` that must agree, and the most equal words of
    any such window as ``best``. Places outside the document count as different.
    """
    window = F.least(F.lit(WINDOW_WORDS), F.size(item))
    same = F.transform(item, lambda word, i: F.coalesce(word == F.get(words, shift + i), F.lit(False)).cast("int"))
    total = lambda marks: F.aggregate(marks, F.lit(0), lambda n, one: n + one)

    def measured(equal: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(item) - window + 1)
        best = F.array_max(F.transform(starts, lambda start: total(F.slice(equal, start, window))))
        return F.struct(
            F.size(item).alias("item_words"), total(equal).alias("equal_words"), window.alias("window"), best.alias("best")
        )

    return let(same, measured)


def run_document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items that each document holds."""
    return contaminated_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
