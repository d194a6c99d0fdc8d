"""Licence scans: passages of documents compared with licence templates by the Dice coefficient of their word bigrams.

A template can only reach the threshold in a document that holds most of its distinct bigrams. One look at the
document's bigrams rules out nearly all templates; each of the others is compared with all passages of its length.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.shingles import shingle_hashes, word_codes
from strata.tables import read_table

#: Notices and full texts of common licences, one JSON object per line with ``licence`` and ``text``. A licence may have several.
TEMPLATE_FILE = Path(__file__).with_name("licence_templates.jsonl")

LEAST_DICE = 0.85


def best_passages(bigrams: np.ndarray, held: np.ndarray, length: int, size: int, least: float) -> Iterator[tuple[int, int, float]]:
    """First bigram, number of bigrams and Dice coefficient of the passages that match a template, without overlaps.

    ``held`` tells which bigrams of the text the template has; it has ``length`` bigrams, of which ``size`` are distinct.
    A passage starts at a bigram of the template and is as long as the template, or ends with the text.
    """
    places = np.arange(len(bigrams))
    order = np.argsort(bigrams, kind="stable")
    again = np.flatnonzero(bigrams[order][1:] == bigrams[order][:-1])
    previous = np.full(len(bigrams), -1)
    previous[order[again + 1]] = order[again]
    # A bigram is the first of its kind in the passages that start after its previous place and reach its own.
    first = np.maximum(np.maximum(previous, places - length) + 1, 0)

    def distinct(counted: np.ndarray) -> np.ndarray:
        begun = np.bincount(first[counted], minlength=len(bigrams) + 1)
        return np.cumsum(begun - np.bincount(places[counted] + 1, minlength=len(bigrams) + 1))[:-1]

    dice = 2 * distinct(held) / (distinct(np.ones(len(bigrams), bool)) + size)
    found = np.flatnonzero(held & (dice >= least))
    taken: list[tuple[int, int]] = []
    for start in found[np.argsort(-dice[found], kind="stable")].tolist():
        end = min(start + length, len(bigrams))
        if all(end <= a or b <= start for a, b in taken):
            taken.append((start, end))
            yield start, end - start, float(dice[start])


def read_templates(spark: SparkSession) -> DataFrame:
    """``licence`` and ``text`` of the templates that come with the library."""
    rows = [json.loads(line) for line in TEMPLATE_FILE.read_text("utf-8").splitlines()]
    return spark.createDataFrame([(row["licence"], row["text"]) for row in rows], "licence string, text string")


def scan_licences(documents: DataFrame, templates: DataFrame, *, least_dice: float = LEAST_DICE) -> DataFrame:
    """One row per licence passage of a document: ``doc_id``, ``licence``, ``dice``, ``first_word`` and ``n_words``.

    ``templates`` has ``licence`` and ``text``; it is a list that people keep, and goes to every task. Where passages
    of several templates overlap, the one with the highest coefficient is returned, and the longer one of equals.
    Case and punctuation do not count. Null texts, and templates of fewer than two words, match nothing; repeated
    rows give repeated results. Other columns are not looked at.
    """
    known = [
        (row["licence"], shingle_hashes(np.array(row["codes"], "i8"), 2))
        for row in templates.select("licence", word_codes(F.col("text")).alias("codes")).where("size(codes) > 1").collect()
    ]
    every = np.unique(np.concatenate([np.zeros(1, "u8"), *(bigrams for _, bigrams in known)]))
    members = np.stack([np.isin(every, bigrams) for _, bigrams in known], axis=1) if known else np.zeros((len(every), 0), bool)
    sizes = members.sum(axis=0)
    columns = ["doc_id", "licence", "dice", "first_word", "n_words"]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, codes in zip(batch["doc_id"], batch["codes"], strict=True):
                bigrams = shingle_hashes(codes, 2) if len(codes) > 1 else np.zeros(0, "u8")
                place = np.searchsorted(every, bigrams).clip(max=len(every) - 1)
                place[every[place] != bigrams] = -1
                shared = members[np.unique(place[place >= 0])].sum(axis=0)
                found = sorted(
                    (-dice, -size, start, known[number][0])
                    for number in np.flatnonzero((shared > 0) & (2 * shared >= least_dice * (shared + sizes))).tolist()
                    for start, size, dice in best_passages(
                        bigrams, members[place, number] & (place >= 0), len(known[number][1]), sizes[number], least_dice
                    )
                )
                taken: list[tuple[int, int]] = []
                for dice, size, start, licence in found:
                    if all(start - size <= a or b <= start for a, b in taken):
                        taken.append((start, start - size))
                        rows.append((doc_id, licence, -dice, start, 1 - size))
            yield pd.DataFrame(rows, columns=columns)

    worded = documents.select(F.col("doc_id").cast("long"), word_codes(F.col("text")).alias("codes"))
    return worded.mapInPandas(scan, "doc_id long, licence string, dice double, first_word int, n_words int")


def run_document_licences(spark: SparkSession, root: str) -> DataFrame:
    """The licence notices in all documents."""
    return scan_licences(read_table(spark, root, "documents"), read_templates(spark))
