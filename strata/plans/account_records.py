"""One record for each company, out of an accounts export with repeated and conflicting lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.game import empty_to_null, strip_space
from strata.tables import read_table
from strata.workspace import checkpoint_root


def merged_records(rows: DataFrame, key: str) -> DataFrame:
    """One row for each ``key``: the most frequent value of every other column, of equally frequent ones the largest.

    NULL counts only where there is nothing else. ``lines`` counts the rows of the key, and ``conflicts`` names the columns with
    several values. Equal values are counted in each task first, so that a key may have any number of rows.
    """
    others = [name for name in rows.columns if name != key]
    # Each row gives one row for every column, which holds that column's value alone, and one for the line itself.
    alone = lambda kept: F.struct(
        F.lit(kept).alias("_column"), *[(F.col(c) if c == kept else F.lit(None).cast(rows.schema[c].dataType)).alias(c) for c in others]
    )
    values = rows.select(F.col(key).alias("_key"), F.inline(F.array(*map(alone, ["", *others]))))
    counts = values.groupBy("_key", "_column", *others).agg(F.count("*").alias("_n"))
    known = {c: (F.col("_column") == c) & F.col(c).isNotNull() for c in others}
    several = [F.when(F.count_if(known[c]) > 1, c) for c in others]
    merged = counts.groupBy("_key").agg(
        *[F.max(F.when(known[c], F.struct("_n", c)))[c].alias(c) for c in others],
        F.sum(F.when(F.col("_column") == "", F.col("_n"))).alias("lines"),
        F.concat_ws(",", *several).alias("conflicts"),
    )
    return merged.withColumnRenamed("_key", key)


def likely_misspellings(values: DataFrame, column: str, times: int = 10) -> DataFrame:
    """Values one inserted, removed or replaced character away from one at least ``times`` as frequent, and that one as ``meant``.

    Of several, the most frequent is meant, then the smallest. Two texts that close become equal when at most one character
    is taken from each, so only texts that share such a form are compared.
    """
    counts = values.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("text")).agg(F.count("*").alias("n"))
    shortened = F.transform(
        F.sequence(F.lit(0), F.length("text")),
        lambda i: F.xxhash64(F.concat(F.substring("text", F.lit(1), i), F.substring(F.col("text"), i + 2, F.length("text")))),
    )
    forms = counts.select("text", "n", F.explode(F.array_distinct(shortened)).alias("form"))
    common = forms.select(F.col("text").alias("meant"), F.col("n").alias("meant_n"), "form")
    close = forms.join(common, "form").where((F.col("meant_n") >= times * F.col("n")) & (F.levenshtein("text", "meant") == 1))
    return close.groupBy("text").agg(F.min_by("meant", F.struct(-F.col("meant_n"), "meant")).alias("meant"))


def golden_records(accounts: DataFrame) -> DataFrame:
    """One record for each account, with the sector in lower case and its misspellings mended."""
    tidy = accounts.withColumn("sector", empty_to_null(F.lower(strip_space("sector"))))
    # The records are used twice, to count the sectors and to mend them.
    records = merged_records(tidy, "account").checkpoint()
    mended = records.join(likely_misspellings(records, "sector"), F.col("sector") == F.col("text"), "left")
    return mended.withColumn("sector", F.coalesce("meant", "sector")).select(*records.columns)


def run_account_golden_records(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    return golden_records(read_table(spark, root, "accounts"))


# ---- the same result stated in SQL (DuckDB dialect), for tests ----------------------------

_OTHERS = ["sector", "year_established", "revenue", "employees", "office_location", "subsidiary_of"]

GOLDEN_RECORDS_SQL = f"""
WITH tidy AS (SELECT * REPLACE (nullif(lower(regexp_replace(sector, '^\\s+|\\s+$', '', 'g')), '') AS sector) FROM accounts),
{"".join(f'''
c_{c} AS (SELECT account, arg_max({c}, (n, {c})) AS {c}, count(*) AS n FROM
  (SELECT account, {c}, count(*) AS n FROM tidy WHERE {c} IS NOT NULL GROUP BY account, {c}) GROUP BY account),''' for c in _OTHERS)}
records AS (SELECT account, {", ".join(f"c_{c}.{c}" for c in _OTHERS)}, lines,
  concat_ws(',', {", ".join(f"CASE WHEN c_{c}.n > 1 THEN '{c}' END" for c in _OTHERS)}) AS conflicts
  FROM (SELECT account, count(*) AS lines FROM tidy GROUP BY account) {" ".join(f"LEFT JOIN c_{c} USING (account)" for c in _OTHERS)}),
sectors AS (SELECT sector, count(*) AS n FROM records WHERE sector IS NOT NULL GROUP BY sector),
meant AS (SELECT a.sector, arg_min(b.sector, (-b.n, b.sector)) AS other FROM sectors a JOIN sectors b
  ON b.n >= 10 * a.n AND levenshtein(a.sector, b.sector) = 1 GROUP BY a.sector)
SELECT r.* REPLACE (coalesce(other, r.sector) AS sector) FROM records r LEFT JOIN meant USING (sector)
"""
