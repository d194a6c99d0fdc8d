"""Near-duplicate documents by consistent weighted sampling over TF-IDF shingles.

1. The share of different texts that hold a shingle gives its weight, so that passages which many
   texts share count little.
2. Improved consistent weighted sampling draws samples of each document's weighted shingles. Two
   documents draw the same sample with a probability equal to their weighted Jaccard similarity.
   As many samples are drawn of the plain set of shingles, whose similarity does not depend on
   how many other documents are like the two.
3. Documents that agree in a whole band of samples are candidates. Those whose samples agree often
   enough form loose groups.
4. Within each loose group both Jaccard similarities are computed in full, and the pairs of which
   either reaches the threshold are linked. The connected documents are one class.

Exact copies stand behind one representative from step 3 on. Groups of any size are dealt out in
blocks: every two blocks of a group meet in one task, which returns only the links that hold its
documents together. So no pair is missed, and neither a task nor a result grows with the group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.shingles import shingle_hashes, word_codes
from strata.operators.components import connected_components
from strata.tables import read_table
from strata.workspace import checkpoint_root

SHINGLE_WORDS = 5
SIMILARITY = 0.8

#: Document shares are counted in this many cells. Shingles of one cell are counted together, which adds
#: the same small share to all of them at every corpus size and leaves frequent shingles apart.
SHARE_CELLS = 1 << 18

#: Samples of each kind per document, and how many of them make a band: at similarity 0.8, two
#: documents agree in no band with probability 0.0002.
SAMPLES, BAND = 64, 4

#: Two documents whose samples agree less often than this are not compared: four standard
#: deviations below the similarity that is asked for.
LOOSE_MARGIN = 0.2

BLOCK = 512


def shingle_shares(documents: DataFrame) -> np.ndarray:
    """For each cell the share of all different texts that hold one of its shingles."""

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, rows = np.zeros(SHARE_CELLS, "i8"), 0
        for batch in batches:
            rows += len(batch)
            for codes in batch["codes"]:
                cells = np.unique(shingle_hashes(codes, SHINGLE_WORDS) % np.uint64(SHARE_CELLS))
                held[cells.astype("i8")] += 1
        used = np.flatnonzero(held)
        yield pd.DataFrame({"cell": np.append(used, -1), "n": np.append(held[used], rows)})

    texts = documents.groupBy(F.md5("text")).agg(F.first("text").alias("text"))
    held = texts.select(word_codes(F.col("text")).alias("codes")).mapInPandas(counts, "cell long, n long")
    found = held.groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    shares, total = np.zeros(SHARE_CELLS), found.loc[found["cell"] < 0, "n"].sum()
    cells = found[found["cell"] >= 0]
    shares[cells["cell"]] = cells["n"] / max(total, 1)
    return shares


def weighted_shingles(codes: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles, how often each occurs, and the weight of one occurrence."""
    shingles, times = np.unique(shingle_hashes(codes, SHINGLE_WORDS), return_counts=True)
    share = shares[(shingles % np.uint64(SHARE_CELLS)).astype("i8")]
    return shingles, times, np.log(1.05 / np.maximum(share, 1e-9).clip(max=1)).astype("f4")


class WeightedSampler:
    """Draws the same samples from equal weighted sets in every process.

    The random numbers of a shingle and sample come from a table of fixed draws, entered by a hash of
    both. A table is several times cheaper than drawing gamma variates anew for every shingle.
    """

    ENTRIES = 1 << 16
    WIDTH = 1024

    def __init__(self, samples: int = SAMPLES, seed: int = 7):
        draws = np.random.default_rng(seed)
        self.r = draws.gamma(2, 1, self.ENTRIES).astype("f4")
        self.log_c = np.log(draws.gamma(2, 1, self.ENTRIES)).astype("f4")
        self.beta = draws.random(self.ENTRIES).astype("f4")
        self.factors = draws.integers(1, 2**63, samples, dtype="u8") | np.uint64(1)
        self.buffers = [np.empty(samples * self.WIDTH, kind) for kind in ("u8", "f4", "f4", "f4")]

    def draw(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """One 64-bit code per sample: of the chosen shingle and the step of its weight.

        A sample chooses the shingle with the smallest ``c / (y * exp(r))``, compared as logarithms. The
        shingles pass in slices through buffers that are used again, which bounds the memory for long texts.
        """
        samples, log_weights = np.arange(len(self.factors)), np.log(weights).astype("f4")
        lowest, codes = np.full(len(samples), np.inf, "f4"), np.zeros(len(samples), "u8")
        for low in range(0, len(shingles), self.WIDTH):
            part, log_weight = shingles[low : low + self.WIDTH], log_weights[low : low + self.WIDTH]
            shape = len(samples), len(part)
            hashed, r, step, distance = (b[: shape[0] * shape[1]].reshape(shape) for b in self.buffers)
            np.multiply(self.factors[:, None], part, out=hashed)
            np.right_shift(hashed, np.uint64(48), out=hashed)
            entry = hashed.view("i8")
            self.r.take(entry, out=r, mode="clip")
            self.beta.take(entry, out=distance, mode="clip")
            np.divide(log_weight, r, out=step)
            step += distance
            np.floor(step, out=step)
            distance -= step
            distance -= 1
            distance *= r
            distance += self.log_c.take(entry, out=r, mode="clip")
            best = distance.argmin(axis=1)
            better = distance[samples, best] < lowest
            lowest = np.where(better, distance[samples, best], lowest)
            steps = step[samples, best].astype("i8").astype("u8")
            codes = np.where(better, part[best] ^ (steps * self.factors), codes)
        return codes


def plain_samples(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """For each factor the smallest hash of the distinct shingles, which pass in slices as for weighted samples."""
    lowest = np.full(len(factors), np.iinfo("u8").max, "u8")
    for low in range(0, len(shingles), WeightedSampler.WIDTH):
        mixed = shingles[low : low + WeightedSampler.WIDTH] * factors[:, None]
        mixed ^= mixed >> np.uint64(32)
        mixed *= factors[::-1, None]
        np.minimum(lowest, mixed.min(axis=1), out=lowest)
    return lowest * factors


def sampled_documents(documents: DataFrame, shares: np.ndarray) -> DataFrame:
    """Per document 8 bits of each sample, the weighted ones first, and one key per band. A text without words has neither.

    Equal samples have equal bits. Others agree by chance once in 256 times, which only adds pairs to compare in full.
    """
    weights = documents.sparkSession.sparkContext.broadcast(shares)

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sampler = WeightedSampler()
        mixers = sampler.factors[:BAND]
        number = np.arange(2 * SAMPLES // BAND, dtype="u8")
        for batch in batches:
            samples, bands = [], []
            for words in batch["codes"]:
                shingles, times, weight = weighted_shingles(words, weights.value)
                if not len(shingles):
                    samples.append(b"")
                    bands.append(np.zeros(0, "i8"))
                    continue
                codes = np.append(sampler.draw(shingles, times * weight), plain_samples(shingles, sampler.factors))
                samples.append((codes >> np.uint64(40)).astype("u1").tobytes())
                keys = (codes.reshape(-1, BAND) * mixers).sum(axis=1, dtype="u8") * sampler.factors[-1] + number
                bands.append(keys.view("i8"))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text_key": batch["text_key"], "samples": samples, "bands": bands})

    keyed = documents.select("doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("text_key"), word_codes(F.col("text")).alias("codes"))
    return keyed.mapInPandas(sample, "doc_id long, text_key string, samples binary, bands array<long>")


def linked_rows(alike: np.ndarray) -> Iterator[tuple[int, int]]:
    """For a symmetric matrix of links, each row with the first row of its connected part, without the first."""
    waiting = np.ones(len(alike), bool)
    for first in range(len(alike)):
        if not waiting[first]:
            continue
        waiting[first] = False
        reached = np.array([first])
        while len(reached):
            reached = np.flatnonzero(alike[reached].any(axis=0) & waiting)
            waiting[reached] = False
            for row in reached.tolist():
                yield first, row


def links_within(groups: DataFrame, value: str, alike: Callable[[list], np.ndarray]) -> DataFrame:
    """Links ``a``, ``b`` that connect the alike documents of each group, for the columns ``key``, ``doc_id``, ``value``.

    ``alike`` takes the values of some documents and returns the matrix of those that are alike.
    """
    sizes = groups.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own, other = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"), F.col("other")
    dealt = (
        groups.join(sizes, "key")
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("key", F.least("own", other).alias("low"), F.greatest("own", other).alias("high"), "doc_id", value)
    )

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["key", "low", "high"]):
            ends = [
                (ids[a], ids[b])
                for _, group in rows.groupby(["key", "low", "high"], sort=False)
                if len(group) > 1
                for ids in [group["doc_id"].tolist()]
                for a, b in linked_rows(alike(group[value].tolist()))
            ]
            yield pd.DataFrame(ends, columns=["a", "b"], dtype="int64")

    together = dealt.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
    return together.mapInPandas(links, "a long, b long")


def whole_groups(batches: Iterator[pd.DataFrame], by: list[str]) -> Iterator[pd.DataFrame]:
    """The same sorted rows, cut so that no group is spread over two parts."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        last = (batch[by] == batch[by].iloc[-1]).all(axis=1).to_numpy() if len(batch) else np.zeros(0, bool)
        if held and len(batch) and not (held[-1][by].iloc[-1] == batch[by].iloc[0]).all():
            yield pd.concat(held)
            held = []
        if last.all():
            held.append(batch)
            continue
        first_of_last = int(last.argmax())
        yield pd.concat([*held, batch.iloc[:first_of_last]])
        held = [batch.iloc[first_of_last:]]
    if held:
        yield pd.concat(held)


def agreeing_samples(samples: list[bytes]) -> np.ndarray:
    """Which documents share enough samples to be worth a full comparison."""
    codes = np.frombuffer(b"".join(samples), "u1").reshape(len(samples), SAMPLES)
    enough = (SIMILARITY - LOOSE_MARGIN) * SAMPLES
    return np.stack([(codes == own).sum(axis=1) >= enough for own in codes])


def similar_texts(shares: np.ndarray) -> Callable[[list[bytes]], np.ndarray]:
    """Which documents have a weighted or a plain Jaccard similarity of at least ``SIMILARITY``, given their packed shingles.

    For the weighted one, each further occurrence of a shingle counts as an element of its own, so the smaller of
    two counts is the number of shared elements. The plain one looks at first occurrences only. All similarities of
    a block come from one matrix product each.
    """

    def reached(owner: np.ndarray, column: np.ndarray, weight: np.ndarray, documents: int) -> np.ndarray:
        total = np.bincount(owner, weight[column], minlength=documents)
        shared = np.zeros((documents, documents))
        for low in range(0, len(weight), 4096):
            part = slice(*np.searchsorted(column, [low, low + 4096]))
            held = np.zeros((documents, min(4096, len(weight) - low)), "f4")
            held[owner[part], column[part] - low] = np.sqrt(weight[column[part]])
            shared += held @ held.T
        return shared >= SIMILARITY * (total[:, None] + total[None, :] - shared) - 1e-4 * total[:, None]

    def similar(packed: list[bytes]) -> np.ndarray:
        elements = [np.frombuffer(p, "u8") for p in packed]
        owner = np.repeat(np.arange(len(packed)), [len(e) for e in elements])
        distinct, column = np.unique(np.concatenate(elements), return_inverse=True)
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        weighted = reached(owner, column, element_weights(distinct, shares), len(packed))
        first = (distinct & ((np.uint64(1) << OCCURRENCE_BITS) - np.uint64(1))) == 0
        once = first[column]
        return weighted | reached(owner[once], (np.cumsum(first) - 1)[column[once]], np.ones(first.sum()), len(packed))

    return similar


#: The upper bits of an element are its shingle, the lower ones tell the shingle's occurrences apart.
OCCURRENCE_BITS = np.uint64(16)


def packed_elements(codes: np.ndarray) -> bytes:
    """The text's shingles with their occurrences, each a 64-bit integer. Cells of shares stay readable."""
    shingles, times = np.unique(shingle_hashes(codes, SHINGLE_WORDS), return_counts=True)
    occurrence = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    spread = (occurrence.astype("u8") * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)
    return ((np.repeat(shingles, times) << OCCURRENCE_BITS) | spread).tobytes()


def element_weights(elements: np.ndarray, shares: np.ndarray) -> np.ndarray:
    share = shares[((elements >> OCCURRENCE_BITS) % np.uint64(SHARE_CELLS)).astype("i8")]
    return np.log(1.05 / np.maximum(share, 1e-9).clip(max=1))


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id of its class, for every row of ``doc_id``, ``text``.

    A document without near duplicates is a class of its own. Equal texts are one class, empty ones and
    texts without words too; a null text counts as empty. Rows that share an id are one document. A row
    without an id has no class. Other columns are not looked at.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    shares = shingle_shares(documents)
    sampled = sampled_documents(documents, shares).checkpoint()
    distinct = sampled.groupBy("text_key").agg(
        F.min("doc_id").alias("first_id"), F.first("samples").alias("samples"), F.first("bands").alias("bands")
    )
    own_kind = F.when(F.col("band") < SAMPLES // BAND, F.substring("samples", 1, SAMPLES)).otherwise(F.substring("samples", SAMPLES + 1, SAMPLES))
    banded = (
        distinct.where("first_id IS NOT NULL")
        .select(F.posexplode("bands").alias("band", "key"), F.col("first_id").alias("doc_id"), "samples")
        .select("key", "doc_id", own_kind.alias("samples"))
    )
    loose = connected_components(links_within(banded, "samples", agreeing_samples))

    @F.pandas_udf("binary")
    def elements(codes: pd.Series) -> pd.Series:
        return codes.map(packed_elements)

    grouped = documents.join(loose, documents["doc_id"] == loose["node"]).select(
        F.col("component").alias("key"), "doc_id", elements(word_codes(F.col("text"))).alias("elements")
    )
    exact = connected_components(links_within(grouped, "elements", similar_texts(shares)))
    classes = distinct.select("text_key", "first_id").join(exact, F.col("first_id") == F.col("node"), "left")
    return (
        sampled.select("doc_id", "text_key")
        .join(classes, "text_key")
        .select("doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first_id")).alias("class_id"))
    )


def run_document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, root, "documents"))
