"""Least-squares lines through series of whole numbers, exact up to the limits of 64 bits.

A line follows from six sums, which Spark adds up as decimals in one aggregation, in each task first. Squares and products of
two 64-bit numbers would leave a decimal no room to add them up, so one factor is cut into halves of 32 bits. The few divisions
for each series are done in whole numbers of any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HALF = 32


def _product_sums(a: Column, b: Column, name: str) -> list[Column]:
    whole = a.cast("decimal(19,0)")
    halves = {"high": F.shiftright(b, _HALF), "low": b.bitwiseAND(F.lit((1 << _HALF) - 1))}
    return [F.sum(whole * half.cast("decimal(10,0)")).alias(f"{name}_{part}") for part, half in halves.items()]


def line_through(n: int, x: int, y: int, xx: int, xy: int, yy: int) -> tuple[float | None, float | None, float | None]:
    """Slope, intercept and r squared from the sums of a series, each rounded once.

    All are None where no two x differ; r squared is None where all y are equal.
    """
    spread_x, spread_y, common = n * xx - x * x, n * yy - y * y, n * xy - x * y
    if not spread_x:
        return None, None, None
    slope = Fraction(common, spread_x)
    explained = float(slope * Fraction(common, spread_y)) if spread_y else None
    return float(slope), float((y - slope * x) / n), explained


def linear_fit(df: DataFrame, x: str, y: str, keys: list[str]) -> DataFrame:
    """``keys``, ``n``, ``slope``, ``intercept`` and ``r_squared`` of each group's line ``y = intercept + slope * x``.

    Rows without x or y are left out.
    """
    a, b = F.col(x).cast("bigint"), F.col(y).cast("bigint")
    products = {"xx": (a, a), "xy": (b, a), "yy": (b, b)}
    sums = df.where(a.isNotNull() & b.isNotNull()).groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.sum(a.cast("decimal(19,0)")).alias("x"), F.sum(b.cast("decimal(19,0)")).alias("y"),
        *[part for name, factors in products.items() for part in _product_sums(*factors, name)],
    )

    product_names = list(products)

    @F.pandas_udf("slope double, intercept double, r_squared double")
    def line(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in groups:
            rows = [
                line_through(row.n, int(row.x), int(row.y), *[(int(row[f"{p}_high"]) << _HALF) + int(row[f"{p}_low"]) for p in product_names])
                for _, row in group.iterrows()
            ]
            yield pd.DataFrame(rows, columns=["slope", "intercept", "r_squared"], dtype="float64")

    names = [name for name in sums.columns if name not in keys]
    return sums.withColumn("_line", line(F.struct(*names))).select(*keys, "n", "_line.*")
