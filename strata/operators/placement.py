"""Hash placement of tables into buckets: measure it, write it, change it.

A row's bucket is ``pmod(hash(key), buckets)``, the very id Spark's bucketed writer uses,
so the measured distribution is the physical one. Bucket ids depend on the key's type
(``hash(1)`` and ``hash(1L)`` differ), so tables meant to be co-located must use keys of
the same type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.numeric import percent_half_up, ratio_half_up


def bucket_of(key: str | Column, buckets: int) -> Column:
    """The bucket a key value is placed in; NULL keys all go to one bucket."""
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.hash(k), F.lit(buckets)).cast("int")


def bucket_distribution(df: DataFrame, key: str, buckets: int = 4) -> DataFrame:
    """Rows per non-empty bucket and each bucket's exact share of the table (two places),
    ascending by bucket (at most ``buckets`` rows, so the sort is trivial)."""
    per = df.groupBy(bucket_of(key, buckets).alias("bucket")).agg(F.count(F.lit(1)).alias("rows_cnt"))
    total = per.select(F.sum("rows_cnt")).scalar()
    return per.select("bucket", "rows_cnt", percent_half_up(F.col("rows_cnt"), total).alias("pct")).orderBy("bucket")


def skew_ratio(distribution: DataFrame, buckets: int = 4) -> DataFrame:
    """Largest over smallest non-empty bucket (half up, six places) and the empty buckets.

    A table on one bucket scores 1; with no rows the ratio is NULL and every bucket is empty.
    """
    agg = distribution.agg(
        F.max("rows_cnt").alias("_hi"), F.min("rows_cnt").alias("_lo"), F.count(F.lit(1)).alias("_used")
    )
    return agg.select(
        ratio_half_up(F.col("_hi"), F.col("_lo"), 6).alias("skew_ratio"),
        (F.lit(buckets) - F.col("_used")).cast("int").alias("empty_buckets"),
    )


def key_concentration(df: DataFrame, key: str, buckets: int = 4) -> DataFrame:
    """How concentrated a candidate placement key is: rows, distinct non-NULL values, NULL
    rows, the most rows sharing one value (NULL counted as one value) and the bucket skew."""
    per_key = df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_c"))
    summary = per_key.agg(
        F.sum("_c").alias("rows"),
        F.count("_k").alias("distinct_keys"),
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_c"))), F.lit(0)).alias("null_keys"),
        F.max("_c").alias("max_key_rows"),
    )
    per_bucket = per_key.groupBy(bucket_of("_k", buckets).alias("bucket")).agg(F.sum("_c").alias("rows_cnt"))
    # The skew is one value, passed to the summary as a scalar subquery.
    value = skew_ratio(per_bucket, buckets).select("skew_ratio").scalar()
    return summary.select(
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.col("distinct_keys").cast("bigint"),
        F.col("null_keys").cast("bigint"),
        F.col("max_key_rows").cast("bigint"),
        value.cast("decimal(38,6)").alias("bucket_skew"),
    )


def spread_for_buckets(df: DataFrame, key: str, buckets: int, files_per_bucket: int | None = None) -> DataFrame:
    """Shuffle rows on (bucket, salt): a bucket's rows are spread over up to ``k`` tasks and a
    task holds rows of few buckets. Adaptive execution merges the shuffle's small partitions,
    so a small table is written by few tasks."""
    spark = df.sparkSession
    k = files_per_bucket or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // buckets)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(k))
    return df.repartition(bucket_of(key, buckets), salt)


def write_bucketed(
    df: DataFrame,
    table: str,
    key: str,
    buckets: int = 4,
    files_per_bucket: int | None = None,
    mode: str = "overwrite",
) -> None:
    """Save ``df`` as a table placed by ``key`` into ``buckets`` buckets, sorted by key.

    Before writing, rows are shuffled on (bucket, salt) so each write task holds rows of few
    buckets: the table gets a bounded number of files per bucket instead of one file per
    bucket per input task, and a key holding much of the table is written by up to
    ``files_per_bucket`` tasks in parallel rather than one. The salt is a hash of the whole
    row, so a re-run of a lost task places every row in the same task again.
    """
    spread = spread_for_buckets(df, key, buckets, files_per_bucket)
    spread.write.mode(mode).format("parquet").bucketBy(buckets, key).sortBy(key).saveAsTable(table)


def replace_placement(spark: SparkSession, table: str, key: str, buckets: int = 4) -> None:
    """Rewrite a table placed by a new key and put it back under the same name.

    The rows are written to a staging table first (Spark cannot overwrite a table it is
    reading); then the old table is renamed aside, the staging table renamed in, and the
    old one dropped. The table is readable under its name before and after the change.
    """
    staging = f"{table}__staging"
    aside = f"{table}__previous"
    spark.sql(f"DROP TABLE IF EXISTS {staging}")
    write_bucketed(spark.table(table), staging, key, buckets)
    spark.sql(f"DROP TABLE IF EXISTS {aside}")
    spark.sql(f"ALTER TABLE {table} RENAME TO {aside}")
    spark.sql(f"ALTER TABLE {staging} RENAME TO {table}")
    spark.sql(f"DROP TABLE {aside}")


def analyze(spark: SparkSession, table: str) -> None:
    """Refresh the table's size and column statistics in the catalog for the optimizer."""
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS FOR ALL COLUMNS")
