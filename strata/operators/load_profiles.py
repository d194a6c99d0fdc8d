"""Column statistics of a table that grows by loads, kept up to date without reading earlier loads again.

Each load is summed up once, in a few numbers and two sketches for each column: one of the distinct values, one of their
order. These lie beside the table, in one partition for each load. All of them can be merged, so the statistics of a table
after any load follow from the summaries alone. A load that is summed up anew replaces its own summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.workspace import partition_values

#: Binary logarithm of the number of registers of a distinct count: a standard error of 0.8 %.
DISTINCT_BITS = 14

#: Size of a sketch of ranks: a rank is off by 0.3 % at most, with 99 % confidence.
RANK_SIZE = 1000

_UNIT = "decimal(10,9)"

SUMMARY_SCHEMA = (
    "column_name string, kind string, unit decimal(10,9), row_count bigint, null_count bigint, distinct_sketch binary, "
    "rank_sketch binary, min_text string, max_text string, min_number bigint, max_number bigint, load int"
)


def _kind(field: T.StructField) -> tuple[str, int]:
    """How a column's values are summed up, and their decimal places."""
    kind = field.dataType
    if isinstance(kind, T.DecimalType) and kind.precision <= 18 and kind.scale <= 9:
        return "decimal", kind.scale
    if isinstance(kind, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return "whole", 0
    if isinstance(kind, T.DateType):
        return "date", 0
    if isinstance(kind, T.StringType):
        return "text", 0
    raise TypeError(f"no statistics for column {field.name} of type {kind.simpleString()}")


def _summary(field: T.StructField) -> Column:
    kind, places = _kind(field)
    value = F.col(f"`{field.name}`")
    number = {
        "decimal": (value * F.lit(10**places)).cast("bigint"),
        "whole": value.cast("bigint"),
        "date": F.unix_date(value).cast("bigint"),
        "text": F.lit(None).cast("bigint"),
    }[kind]
    text = value if kind == "text" else F.lit(None).cast("string")
    ranks = F.lit(None).cast("binary") if kind == "text" else F.kll_sketch_agg_bigint(number, F.lit(RANK_SIZE))
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.lit(kind).alias("kind"),
        F.lit(f"{10**-places:.9f}").cast(_UNIT).alias("unit"),
        F.count("*").alias("row_count"),
        F.count_if(value.isNull()).alias("null_count"),
        # The sketch would pass over empty texts, but not over their hash.
        F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), F.lit(DISTINCT_BITS)).alias("distinct_sketch"),
        ranks.alias("rank_sketch"),
        F.min(text).alias("min_text"), F.max(text).alias("max_text"),
        F.min(number).alias("min_number"), F.max(number).alias("max_number"),
    )


def summarise_loads(rows: DataFrame, load: str = "load") -> DataFrame:
    """One row for each load and column, in one scan; a load of any size is summed up in each task first."""
    fields = [field for field in rows.schema if field.name != load]
    summed = rows.groupBy(F.col(load).cast("int").alias("load")).agg(F.array(*map(_summary, fields)).alias("_columns"))
    return summed.select(F.inline("_columns"), "load")


def record_loads(spark: SparkSession, landing: str, store: str, again: tuple[int, ...] = ()) -> list[int]:
    """Sum up the loads below ``landing`` that ``store`` lacks, and those named in ``again``; return which.

    A load is a folder ``load=<number>`` of Parquet files, complete when it appears. Only the files of these loads are read.
    """
    known = set(partition_values(spark, store, "load")) - {str(load) for load in again}
    new = sorted(int(load) for load in partition_values(spark, landing, "load") if load not in known)
    if new:
        summaries = summarise_loads(spark.read.parquet(landing).where(F.col("load").isin(new)))
        summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load").parquet(store)
    return new


def profiles_by_load(spark: SparkSession, store: str) -> DataFrame:
    """Statistics of every column after each load, over the rows of that load and of all before it.

    Row and NULL counts, minimum and maximum are exact; distinct count and median are close estimates. Values are written
    as text, decimals with two places. Text has no median. Where no value is known yet, there is no minimum, maximum or median.
    """
    so_far = Window.partitionBy("column_name").orderBy("load").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = spark.read.schema(SUMMARY_SCHEMA).parquet(store).select(
        "load", "column_name", "kind", "unit",
        *[F.sum(name).over(so_far).alias(name) for name in ("row_count", "null_count")],
        F.hll_union_agg("distinct_sketch").over(so_far).alias("distinct_sketch"),
        F.kll_merge_agg_bigint("rank_sketch").over(so_far).alias("rank_sketch"),
        *[F.min(name).over(so_far).alias(name) for name in ("min_text", "min_number")],
        *[F.max(name).over(so_far).alias(name) for name in ("max_text", "max_number")],
    )
    ranked = (F.col("kind") != "text") & (F.col("row_count") > F.col("null_count"))
    return merged.select(
        "load", "column_name", "row_count", "null_count",
        F.hll_sketch_estimate("distinct_sketch").alias("distinct_count"),
        F.coalesce("min_text", _written(F.col("min_number"))).alias("min_value"),
        F.coalesce("max_text", _written(F.col("max_number"))).alias("max_value"),
        _written(F.when(ranked, F.kll_sketch_get_quantile_bigint("rank_sketch", F.lit(0.5)))).alias("median_value"),
    )


def _written(number: Column) -> Column:
    return (
        F.when(F.col("kind") == "date", F.date_from_unix_date(number.cast("int")).cast("string"))
        .when(F.col("kind") == "decimal", (number.cast("decimal(19,0)") * F.col("unit")).cast("decimal(38,2)").cast("string"))
        .otherwise(number.cast("string"))
    )
