"""Integrity checks a loaded star schema needs when the storage enforces no constraints.

Each check is one aggregation per table (partial aggregation first, so a hot key is
combined map-side), and its result is small: violations, one row per column, or one row
per orphan value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class IntegrityError(ValueError):
    """Raised by a check run in strict mode when it finds a violation."""


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def primary_key_violations(tables: dict[str, tuple[DataFrame, str]], strict: bool = False) -> DataFrame:
    """Key values that occur more than once, and one NULL row per table with NULL keys.

    ``tables`` maps a table name to ``(frame, key column)``. Values compare as exact text.
    """
    parts = []
    for name, (df, key) in tables.items():
        counts = df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("occurrences"))
        parts.append(
            counts.where((F.col("occurrences") > 1) | F.col("_k").isNull()).select(
                F.lit(name).alias("table_name"), F.col("_k").cast("string").alias("key_value"), "occurrences"
            )
        )
    result = _union(parts)
    if strict and not result.isEmpty():
        raise IntegrityError("primary key violations found")
    return result


def not_null_violations(tables: dict[str, tuple[DataFrame, list[str]]], strict: bool = False) -> DataFrame:
    """NULL count of every required column, one row per column even when it is 0."""
    parts = []
    for name, (df, cols) in tables.items():
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(
            counts.unpivot([], cols, "column_name", "null_rows").select(
                F.lit(name).alias("table_name"), "column_name", F.col("null_rows").cast("bigint")
            )
        )
    result = _union(parts)
    if strict and not result.where(F.col("null_rows") > 0).isEmpty():
        raise IntegrityError("NULL values in required columns")
    return result


def orphan_references(fact: DataFrame, links: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Non-NULL fact values with no dimension row, per link, with the fact rows holding them.

    ``links`` lists ``(fact column, dimension frame, dimension key)``. The fact is
    aggregated per value before the anti join, so the join sees one row per value.
    """
    parts = []
    for col, dim, key in links:
        values = fact.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("missing_value")).agg(
            F.count(F.lit(1)).alias("fact_rows")
        )
        keys = dim.select(F.col(key).alias("missing_value")).distinct()
        parts.append(
            values.join(keys, "missing_value", "left_anti").select(
                F.lit(col).alias("link"), "missing_value", "fact_rows"
            )
        )
    return _union(parts)


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, exact distinct values, minimum and maximum of every column, as text.

    Minimum and maximum follow the column's own order (numbers numerically, dates by time,
    text by UTF-8 bytes) and are written as text: decimals with two places, dates as
    YYYY-MM-DD. Each column is read alone and counted by value; all its figures follow from those counts.
    """
    return _union([_column_profile(name, df, column) for name, df in tables.items() for column in df.columns])


def _column_profile(table: str, df: DataFrame, column: str) -> DataFrame:
    value, n = F.col("value"), F.col("n")
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    decimal = df.schema[column].dataType.typeName() == "decimal"
    text = lambda bound: (bound.cast("decimal(38,2)") if decimal else bound).cast("string")
    return counts.agg(
        F.coalesce(F.sum(n), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum(F.when(value.isNull(), n)), F.lit(0)).alias("null_count"),
        F.count(value).alias("distinct_count"),
        text(F.min(value)).alias("min_value"),
        text(F.max(value)).alias("max_value"),
    ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*")
