"""Finds secrets in texts: known forms by pattern, and random strings by how their characters follow each other.

Two character Markov models are trained, one on random strings and one on ordinary identifiers. A long token
is a secret when the first model explains it better, by the ratio of the two likelihoods.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.expressions import let
from strata.tables import read_table

#: The known forms, in the order in which spans of one start are listed: the pattern, which of its groups must
#: be long enough, and the least length. Runs of one character class carry their least length in the pattern.
FORMS = {
    "assign": (r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}

#: What may be a random string: a long run of these characters.
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
RANDOM = "random"

#: A token counts as random when each of its character pairs speaks for that by this much on average (in nats).
LEAST_RATIO = 1.0

#: Tokens are ASCII, so a pair of characters is one of this many squared.
CHARACTERS = 128


def train_models(samples: DataFrame) -> np.ndarray:
    """For each pair of characters, how much it speaks for a random string: the log of the two models' ratio.

    ``samples`` has ``token`` and ``is_random``. Only counts of pairs, at most one row for each pair and label,
    leave Spark. Pairs that were never seen count as seen half a time, so an empty table gives a ratio of zero for all.
    """
    letters = F.split("token", "")
    pairs = (
        samples.where("token IS NOT NULL AND is_random IS NOT NULL")
        .select("is_random", F.explode(F.arrays_zip(letters.alias("a"), F.slice(letters, 2, F.length("token")).alias("b"))).alias("pair"))
        .select("is_random", F.ascii("pair.a").alias("a"), F.ascii("pair.b").alias("b"))
        .where(F.col("a").between(1, CHARACTERS - 1) & F.col("b").between(1, CHARACTERS - 1))
    )
    counts = np.full((2, CHARACTERS, CHARACTERS), 0.5)
    for is_random, a, b, n in pairs.groupBy("is_random", "a", "b").count().collect():
        counts[int(is_random), a, b] += n
    ordinary, random = np.log(counts / counts.sum(axis=2, keepdims=True))
    return random - ordinary


def training_samples(documents: DataFrame, size: int = 2_000) -> DataFrame:
    """Labelled samples: digests in three notations as random strings; as ordinary ones, 40 words of each of about ``size``
    documents joined as identifiers are, dates, and rows of one repeated character.

    The documents are those whose id has a hash below a bound, so none are gathered or put in order. A table of at most
    ``size`` documents gives all of them.
    """
    digest = F.sha2(F.col("id").cast("string"), 256)
    notations = F.array(digest, F.base64(F.unhex(digest)), F.upper(F.conv(F.substring(digest, 1, 15), 16, 36)))
    random = documents.sparkSession.range(size).select(F.explode(notations).alias("token"), F.lit(True).alias("is_random"))
    share = min(1.0, size / max(1, documents.count()))
    chosen = documents.where(F.xxhash64("doc_id") <= min(int(2**64 * share) - 2**63, 2**63 - 1)).select("text")
    words = F.slice(F.filter(F.split("text", "[^A-Za-z]+"), lambda word: F.length(word) > 2), 1, 40)
    joined = [F.array_join("words", mark) for mark in ("_", "-", "/", "")]
    camel = F.replace(F.initcap(F.array_join("words", " ")), F.lit(" "))
    ordinary = chosen.select(words.alias("words")).select(F.explode(F.array(*joined, F.upper(joined[0]), camel)).alias("token"))
    number = F.col("id").cast("int")
    rulers = F.repeat(F.char(33 + number % 94), F.lit(30))
    dates = F.date_format(F.date_add(F.lit("2000-01-01").cast("date"), number * 7), "yyyy-MM-dd-yyyyMMdd")
    ordinary = ordinary.union(documents.sparkSession.range(size).select(F.explode(F.array(rulers, dates))))
    return random.union(ordinary.withColumn("is_random", F.lit(False)))


def _spans(text: Column, kind: str, number: int, pattern: str, group: int, holds: Callable[[Column], Column]) -> Column:
    """Spans of the leftmost, non-overlapping matches whose ``group`` passes ``holds``, counted in code points.

    The text between the matches and the matches themselves alternate, so their lengths add up to the positions.
    """
    pattern = F.lit(pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    tested = found if group == 0 else F.regexp_extract_all(text, pattern, F.lit(group))
    lengths = F.arrays_zip(
        F.transform(F.split(text, pattern), F.length).alias("before"),
        F.transform(found, F.length).alias("own"),
        F.transform(tested, holds).alias("holds"),
    )
    none = F.array().cast("array<struct<start:int,number:int,end:int,kind:string>>")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + part["before"]
        end = start + F.coalesce(part["own"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(number).alias("number"), end.alias("end"), F.lit(kind).alias("kind"))
        spans = F.when(part["holds"], F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    spans = F.aggregate(lengths, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])
    return F.when(F.regexp_like(text, pattern), spans).otherwise(none)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(documents: DataFrame, ratios: np.ndarray) -> DataFrame:
    """Add ``base_spans``, the secrets of known form, and ``all_spans``, those and the random strings.

    A random string that lies within a secret of known form is not listed again; one that reaches beyond it is. Both are arrays of ``start``, ``number``, ``end`` and ``kind`` in order of start and kind, in code points and with
    an exclusive end. A null text counts as empty and has none. Columns of these names are replaced; all rows and
    other columns stay.
    """
    text = F.coalesce("text", F.lit(""))
    long_enough = lambda least: lambda match: F.length(match) >= least
    known = [
        _spans(text, kind, number, pattern, group, long_enough(least))
        for number, (kind, (pattern, group, least)) in enumerate(FORMS.items())
    ]
    table = F.split(F.lit(",".join(f"{ratio:.4f}" for ratio in ratios.flat)), ",").cast("array<float>")

    def ratio(token: Column) -> Column:
        pair = lambda a, b: F.coalesce(F.get(table, a * CHARACTERS + b), F.lit(0.0))
        pairs = lambda codes: F.zip_with(codes, F.slice(codes, 2, F.size(codes)), pair)
        scores = let(F.transform(F.split(token, ""), F.ascii), pairs)
        return F.aggregate(scores, F.lit(0.0), lambda n, one: n + one) / (F.length(token) - 1)

    def is_new(span: Column) -> Column:
        return ~F.exists("base_spans", lambda s: (s["start"] <= span["start"]) & (span["end"] <= s["end"]))

    tokens = _spans(text, RANDOM, len(FORMS), TOKEN, 0, lambda token: ratio(token) >= LEAST_RATIO)
    return (
        documents.withColumn("base_spans", F.array_sort(F.concat(*known)))
        .withColumn("all_spans", tokens)
        .withColumn("all_spans", F.array_sort(F.concat("base_spans", F.filter("all_spans", is_new))))
    )


def redact_secrets(documents: DataFrame, ratios: np.ndarray, mark: str = "[secret]") -> DataFrame:
    """The same rows and columns with every secret in ``text`` replaced by ``mark``; overlapping ones by one mark."""
    text = F.col("text")

    def replace(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        added = F.when(span["start"] >= state["at"], F.concat(state["out"], before, F.lit(mark))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), added.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))
    redacted = F.when(F.size("all_spans") > 0, F.aggregate("all_spans", start, replace, rest)).otherwise(text)
    columns = [redacted.alias("text") if name == "text" else F.col(f"__row.`{name}`") for name in documents.columns]
    return find_secrets(documents.select("text", F.struct(*documents.columns).alias("__row")), ratios).select(*columns)


def run_document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secrets of every document: counts by known form, a digest of their spans, and all spans."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_secrets(documents, train_models(training_samples(documents)))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.sha2(_listed(F.col("base_spans")), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, FORMS), base, _listed(F.col("all_spans")).alias("spans"))
