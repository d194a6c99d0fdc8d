"""Keys that hold an outsized share of a table, and joins that stay even despite them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.numeric import percent_half_up


def heavy_keys(rows: DataFrame, key: str, share: float) -> DataFrame:
    """The keys that at least ``share`` of all rows name: ``key``, ``n`` and ``pct`` (two places, rounded half up).

    At most ``1 / share`` keys. Rows without a key count in the total but are never listed. Tasks count their own keys
    first, so that a heavy key is one row for each task.
    """
    counts = rows.groupBy(key).agg(F.count("*").alias("n"))
    total = counts.select(F.sum("n")).scalar()
    heavy = counts.where(F.col(key).isNotNull() & (F.col("n").cast("decimal(38,12)") >= F.lit(str(share)).cast("decimal(18,12)") * total))
    return heavy.select(key, "n", percent_half_up(F.col("n"), total).alias("pct"))


def split_join(facts: DataFrame, listed: DataFrame, key: str, heavy: DataFrame, splits: int = 64) -> DataFrame:
    """Inner join on ``key`` in which the rows of each heavy key are dealt out to ``splits`` groups.

    The listed rows of these keys, and only of these, are repeated for each group. ``heavy`` comes from ``heavy_keys`` and
    is therefore small enough to send to every task.
    """
    marks = F.broadcast(heavy.select(F.col(key).alias("_heavy")))
    is_heavy = F.col("_heavy").isNotNull()
    group = F.when(is_heavy, F.pmod(F.xxhash64(*facts.columns), F.lit(splits))).otherwise(F.lit(0)).cast("int")
    groups = F.when(is_heavy, F.sequence(F.lit(0), F.lit(splits - 1))).otherwise(F.array(F.lit(0)))
    left = facts.join(marks, F.col(key) == F.col("_heavy"), "left").withColumn("_group", group).drop("_heavy")
    right = listed.join(marks, F.col(key) == F.col("_heavy"), "left").withColumn("_group", F.explode(groups)).drop("_heavy")
    return left.join(right, [key, "_group"]).drop("_group")


def write_in_even_parts(rows: DataFrame, path: str, parts: int) -> None:
    """Write rows as ``parts`` parts, each a folder ``part=<number>`` that can be read by itself.

    A row's part is a hash of the whole row, so parts are even whatever key holds most rows, and a repeated task deals its
    rows out as before. Only rows that are equal in every column must share a part.
    """
    placed = rows.withColumn("part", F.pmod(F.xxhash64(*rows.columns), F.lit(parts)).cast("int"))
    placed.hint("rebalance", "part").write.partitionBy("part").parquet(path)
