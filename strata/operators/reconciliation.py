"""Finding the rows in which two copies of a large table differ, reading only the places where they do.

Each copy is summed up in ranges of the hashed key: rows and a checksum that does not depend on their order. The sums of
both copies are compared from coarse to fine, and only the finest ranges that differ are read again, row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the hashed key that name a coarse and a fine range.
COARSE_BITS, FINE_BITS = 10, 20


def _range_of(key: str, bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 64 - bits)


def range_sums(rows: DataFrame, key: str, bits: int = FINE_BITS) -> DataFrame:
    """``range``, ``n`` and two checksums over the whole rows. The order of rows does not matter, repeated rows do.

    At most ``2 ** bits`` rows, whatever the size of the table, so that the sums of a load can be kept beside it.
    """
    whole = F.struct(*[F.col(name) for name in sorted(rows.columns)])
    # NULL leaves a hash as it is, so which columns are NULL is hashed as well.
    absent = F.concat(*[F.col(name).isNull().cast("int").cast("string") for name in sorted(rows.columns)])
    checksum = lambda seed: F.sum(F.xxhash64(F.lit(seed), absent, whole).cast("decimal(20,0)")).cast("decimal(38,0)")
    return rows.groupBy(_range_of(key, bits).alias("range")).agg(
        F.count("*").alias("n"), checksum(1).alias("sum_1"), checksum(2).alias("sum_2")
    )


def differing_ranges(left: DataFrame, right: DataFrame) -> DataFrame:
    """The fine ranges whose sums differ. A coarse range whose sums agree is not looked into."""
    sums = ["n", "sum_1", "sum_2"]

    def differing(a: DataFrame, b: DataFrame) -> DataFrame:
        both = a.select("range", *sums, F.lit(1).alias("side")).union(b.select("range", *sums, F.lit(-1).alias("side")))
        signed = [F.sum(F.col(name) * F.col("side")) != 0 for name in sums]
        return both.groupBy("range").agg((signed[0] | signed[1] | signed[2]).alias("differs")).where("differs").select("range")

    coarse = F.shiftright("range", FINE_BITS - COARSE_BITS)
    rough = lambda fine: fine.groupBy(coarse.alias("range")).agg(*[F.sum(name).alias(name) for name in sums])
    suspect = differing(rough(left), rough(right)).select(F.col("range").alias("coarse"))
    inside = lambda fine: fine.join(suspect, coarse == F.col("coarse"), "left_semi")
    return differing(inside(left), inside(right))


def reconcile_rows(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """One row per key whose rows differ: ``difference`` and how many rows each copy has.

    ``difference`` is ``lost`` if only the source has the key, ``added`` if only the target has it, else ``changed``. Both
    copies have the same columns. Rows compare as a whole, NULL equal to NULL, and count as often as they occur; a NULL key
    is a key like any other. Equal copies give no rows.
    """
    columns = source.columns
    ranges = differing_ranges(range_sums(source, key), range_sums(target, key))
    there = lambda rows: rows.join(ranges, _range_of(key, FINE_BITS) == F.col("range"), "left_semi")
    sides = there(source).select(*columns, F.lit(1).alias("_s"), F.lit(0).alias("_t"))
    sides = sides.union(there(target).select(*columns, F.lit(0).alias("_s"), F.lit(1).alias("_t")))
    per_row = sides.groupBy(*columns).agg(F.sum("_s").alias("_s"), F.sum("_t").alias("_t"))
    per_key = per_row.groupBy(key).agg(
        F.sum("_s").alias("source_rows"), F.sum("_t").alias("target_rows"), F.max(F.col("_s") != F.col("_t")).alias("_differs")
    )
    difference = F.when(F.col("target_rows") == 0, "lost").when(F.col("source_rows") == 0, "added").otherwise("changed")
    return per_key.where("_differs").select(key, difference.alias("difference"), "source_rows", "target_rows")
