"""Reproducible series of uniform random integers, generated in parallel.

A value is a pure function of ``(seed, pos)``: ``pmod(xxhash64(seed, pos), high - low) + low``.
It does not depend on the partitioning, the cluster size or the run (``rand(seed)`` does),
and different seeds give unrelated series. The 64-bit hash reduced modulo 200000 is uniform
to within 1e-14.

Rows are produced in blocks: one small row per (size, seed, block) is spread over the
cluster and each expands to at most ``block_rows`` positions, so no task generates a whole
long series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def seeded_int_series(
    pairs: DataFrame,
    low: int = -100_000,
    high: int = 100_000,
    block_rows: int = 1 << 20,
    partitions: int | None = None,
) -> DataFrame:
    """For every ``(size, seed)`` row, ``size`` rows ``(size, seed, pos, value)``, ``low <= value < high``."""
    spark = pairs.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sizes = pairs.select(F.col("size").cast("bigint").alias("size"), F.col("seed").cast("bigint").alias("seed"))
    blocks = sizes.where(F.col("size") > 0).select(
        "size",
        "seed",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("size") - 1) / F.lit(block_rows)).cast("bigint"))).alias("_block"),
    )
    spread = blocks.repartition(n_parts, "size", "seed", "_block")
    start = F.col("_block") * F.lit(block_rows)
    stop = F.least(F.col("size"), start + F.lit(block_rows)) - F.lit(1)
    rows = spread.select("size", "seed", F.explode(F.sequence(start, stop)).alias("pos"))
    value = F.pmod(F.xxhash64(F.col("seed"), F.col("pos")), F.lit(high - low)) + F.lit(low)
    return rows.select("size", "seed", "pos", value.cast("bigint").alias("value"))
