"""Exact statistics of integer series, chunked partials and the run-log metrics.

The work splits the way the underlying computation does: partial moments per chunk (any
chunking), a merge, and a check that the merge equals the direct statistics. Chunks are
contiguous runs of positions, so ranks within a series are computed with the skew-safe
``ordinal_within`` rather than a window over the whole series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.linear_fit import linear_fit
from strata.operators.moments import (
    PARTIAL_COLUMNS,
    STATE_COLUMNS,
    exact_stats,
    finish,
    merge_aggs,
    merge_partials,
    partial_moments,
    reconcile,
)
from strata.operators.ordinal import ordinal_within
from strata.sources.generated import seeded_int_series
from strata.tables import read_table

DEFAULT_WORKER_COUNTS = list(range(1, 17)) + [32, 64]


class StatsMismatch(RuntimeError):
    """Raised when merged chunk statistics disagree with the direct statistics."""


def _check_workers(workers: int) -> int:
    if int(workers) < 1:
        raise ValueError(f"worker count must be at least 1, got {workers}")
    return int(workers)


def series_stats(values: DataFrame) -> DataFrame:
    """Exact n, sum, mean, population variance, minimum and maximum per ``series_id``."""
    return exact_stats(values, "value", ["series_id"])


def _ranked(values: DataFrame) -> DataFrame:
    return ordinal_within(values.select("series_id", "pos", "value"), ["series_id"], ["pos"], "_rank", "_size")


def _chunk_of(workers: int):
    chunk_len = F.floor((F.col("_size") + F.lit(workers - 1)) / F.lit(workers))
    return F.floor(F.col("_rank") / chunk_len).cast("int")


def chunk_moments(values: DataFrame, workers: int = 4) -> DataFrame:
    """Partial moments of each contiguous chunk: a series of n rows ordered by ``pos`` is cut
    into chunks of ``ceil(n / workers)`` rows (so there may be fewer than ``workers`` chunks)."""
    w = _check_workers(workers)
    chunked = _ranked(values).withColumn("chunk_index", _chunk_of(w))
    return partial_moments(chunked, "value", ["series_id", "chunk_index"]).select(
        "series_id", "chunk_index", *STATE_COLUMNS
    )


def merged_stats(chunks: DataFrame) -> DataFrame:
    """Merge chunk partials back into per-series statistics (equal to ``series_stats``)."""
    return merge_partials(chunks, ["series_id"])


def stats_reconcile(direct: DataFrame, merged: DataFrame) -> DataFrame:
    """Series-by-series comparison of two statistics tables."""
    return reconcile(direct, merged, ["series_id"])


def stats_parallel_check(values: DataFrame, worker_counts: list[int] | None = None, fail: bool = True) -> DataFrame:
    """For every series and worker count: the chunk count, the direct statistics and whether
    the merged chunk partials reproduce them.

    One pass serves every worker count. Rows are first grouped by the vector of their chunk
    indices under all worker counts (the "atoms" between any two chunk boundaries); each
    worker count's chunks are unions of atoms, so they are merged from the small atom table.
    With ``fail`` the job raises ``StatsMismatch`` when any row does not match.
    """
    counts = [_check_workers(w) for w in (worker_counts or DEFAULT_WORKER_COUNTS)]
    ranked = _ranked(values)
    kcols = [f"_k{w}" for w in counts]
    atoms = ranked.select("series_id", "value", *[_chunk_of(w).alias(k) for w, k in zip(counts, kcols)])
    atoms = partial_moments(atoms, "value", ["series_id", *kcols])
    per_worker = atoms.select(
        "series_id",
        *STATE_COLUMNS,
        F.explode(
            F.array(*[F.struct(F.lit(w).alias("parallelism"), F.col(k).alias("chunk_index")) for w, k in zip(counts, kcols)])
        ).alias("_w"),
    ).select("series_id", "_w.parallelism", "_w.chunk_index", *STATE_COLUMNS)
    chunks = per_worker.groupBy("series_id", "parallelism", "chunk_index").agg(*merge_aggs())
    merged_partials = chunks.groupBy("series_id", "parallelism").agg(
        *merge_aggs(), F.count(F.lit(1)).alias("chunks")
    )
    merged = finish(merged_partials, ["series_id", "parallelism", "chunks"])
    direct = series_stats(values).withColumn(
        "parallelism", F.explode(F.array(*[F.lit(w) for w in counts]))
    )
    result = (
        reconcile(
            direct, merged, ["series_id", "parallelism"],
            carry_left=("total_sum", "mean", "variance", "minimum", "maximum"), carry_right=("chunks",),
        )
        .select(
            "series_id",
            F.col("parallelism").cast("int").alias("parallelism"),
            F.col("chunks").cast("bigint").alias("chunks"),
            "total_sum", "mean", "variance", "minimum", "maximum",
            F.coalesce(F.col("matches"), F.lit(False)).alias("matches"),
        )
        .checkpoint(eager=True)
    )
    if fail and result.where(~F.col("matches")).limit(1).count() > 0:
        raise StatsMismatch("merged chunk statistics differ from the direct statistics")
    return result


def run_series_trend(spark: SparkSession, root: str) -> DataFrame:
    """The straight line through each series, and how much of its variance the line explains."""
    return linear_fit(read_table(spark, root, "int_values"), "pos", "value", ["series_id"])


def run_median_times(timing: DataFrame) -> DataFrame:
    """Median wall time of the repeats of each (sweep, size, parallelism); NULL times skipped.

    The exact median (mean of the two middle values for an even count) is taken from ranks
    computed by ``ordinal_within``, so no configuration's values are gathered in one buffer.
    """
    keys = ["sweep_id", "size", "parallelism"]
    runs = timing.groupBy(*keys).agg(F.count("seconds").alias("runs"))
    timed = timing.where(F.col("seconds").isNotNull()).select(*keys, "seconds", "run_id")
    ranked = ordinal_within(timed, keys, ["seconds", "run_id"], "_rank", "_size")
    middle = ranked.where(
        (F.col("_rank") == F.floor((F.col("_size") - 1) / 2)) | (F.col("_rank") == F.floor(F.col("_size") / 2))
    )
    medians = middle.groupBy(*keys).agg(F.avg("seconds").alias("median_seconds"))
    return runs.join(medians, keys, "left").select(*keys, "runs", "median_seconds")


def scaling_metrics(medians: DataFrame) -> DataFrame:
    """Speedup and efficiency of each parallel configuration against the sequential baseline
    (parallelism 0) of the same sweep and size; +Infinity when the parallel time is 0."""
    base = medians.where(F.col("parallelism") == 0).select(
        "sweep_id", "size", F.col("median_seconds").alias("sequential_seconds")
    )
    par = medians.where(F.col("parallelism") > 0).select(
        "sweep_id", "size", "parallelism", F.col("median_seconds").alias("parallel_seconds")
    )
    joined = par.join(base, ["sweep_id", "size"], "left")
    seq, p = F.col("sequential_seconds"), F.col("parallel_seconds")
    speedup = (
        F.when(seq.isNull() | p.isNull(), F.lit(None).cast("double"))
        .when(p > 0, seq / p)
        .otherwise(F.lit(float("inf")))
    )
    return joined.select(
        "sweep_id", "size", "parallelism", "sequential_seconds", "parallel_seconds",
        speedup.alias("speedup"),
        (speedup / F.col("parallelism")).alias("efficiency"),
    )


def deal_value_stats(opportunities: DataFrame) -> DataFrame:
    """Exact statistics of deal values in whole cents per stage; NULL values skipped."""
    cents = (F.col("close_value") * F.lit(100)).cast("bigint")
    return exact_stats(opportunities.select("deal_stage", cents.alias("cents")), "cents", ["deal_stage"])


# ---- jobs over a folder of input tables -------------------------------------------------


def run_series_stats(spark: SparkSession, root: str) -> DataFrame:
    return series_stats(read_table(spark, root, "int_values"))


def run_chunk_moments(spark: SparkSession, root: str, workers: int = 4) -> DataFrame:
    chunks = chunk_moments(read_table(spark, root, "int_values"), workers)
    return chunks.select("series_id", "chunk_index", *PARTIAL_COLUMNS)


def run_merged_stats(spark: SparkSession, root: str, workers: int = 4) -> DataFrame:
    return merged_stats(chunk_moments(read_table(spark, root, "int_values"), workers))


def run_stats_reconcile(spark: SparkSession, root: str, workers: int = 4) -> DataFrame:
    values = read_table(spark, root, "int_values")
    return stats_reconcile(series_stats(values), merged_stats(chunk_moments(values, workers)))


def run_stats_parallel_check(spark: SparkSession, root: str) -> DataFrame:
    return stats_parallel_check(read_table(spark, root, "int_values"))


def run_run_median_times(spark: SparkSession, root: str) -> DataFrame:
    return run_median_times(read_table(spark, root, "timing_runs"))


def run_scaling_metrics(spark: SparkSession, root: str) -> DataFrame:
    return scaling_metrics(run_median_times(read_table(spark, root, "timing_runs")))


def run_seeded_int_series(spark: SparkSession, root: str) -> DataFrame:
    pairs = read_table(spark, root, "timing_runs").select("size", "seed").distinct()
    return seeded_int_series(pairs)


def seeded_series_stats(pairs: DataFrame) -> DataFrame:
    """Exact statistics of every seeded series named by ``(size, seed)`` pairs."""
    return exact_stats(seeded_int_series(pairs.select("size", "seed").distinct()), "value", ["size", "seed"])


def run_seeded_series_stats(spark: SparkSession, root: str) -> DataFrame:
    """Generate each (size, seed) series of the run log and compute its exact statistics."""
    return seeded_series_stats(read_table(spark, root, "timing_runs"))


def run_deal_value_stats(spark: SparkSession, root: str) -> DataFrame:
    return deal_value_stats(read_table(spark, root, "opportunities"))


# ---- the same results stated in SQL (DuckDB dialect), for tests --------------------------

SERIES_STATS_SQL = """
SELECT series_id, count(*) AS n,
       CAST(sum(value::HUGEINT) AS DECIMAL(38,0)) AS total_sum,
       sum(value::HUGEINT)::DOUBLE / count(*) AS mean,
       (count(*)::HUGEINT * sum(value::HUGEINT * value::HUGEINT) - sum(value::HUGEINT) * sum(value::HUGEINT))::DOUBLE
         / (count(*)::DOUBLE * count(*)::DOUBLE) AS variance,
       min(value) AS minimum, max(value) AS maximum
FROM int_values GROUP BY series_id
"""

MERGED_STATS_SQL = SERIES_STATS_SQL

CHUNK_MOMENTS_SQL = """
WITH r AS (
  SELECT series_id, value,
         row_number() OVER (PARTITION BY series_id ORDER BY pos) - 1 AS rk,
         count(*) OVER (PARTITION BY series_id) AS sz
  FROM int_values)
SELECT series_id, CAST(rk // ((sz + 3) // 4) AS INTEGER) AS chunk_index, count(*) AS n,
       CAST(sum(value::HUGEINT) AS DECIMAL(38,0)) AS total_sum,
       CAST(sum(value::HUGEINT * value::HUGEINT) AS DECIMAL(38,0)) AS total_sum_sq,
       min(value) AS minimum, max(value) AS maximum
FROM r GROUP BY 1, 2
"""

STATS_RECONCILE_SQL = """
SELECT DISTINCT series_id, true AS sum_equal, true AS min_equal, true AS max_equal,
       true AS mean_close, true AS variance_close, true AS matches
FROM int_values
"""

STATS_PARALLEL_CHECK_SQL = """
WITH s AS (""" + SERIES_STATS_SQL + """),
     w AS (SELECT unnest([1,2,3,4,5,6,7,8,9,10,11,12,13,14,15,16,32,64]) AS parallelism)
SELECT s.series_id, CAST(w.parallelism AS INTEGER) AS parallelism,
       CAST((s.n + ((s.n + w.parallelism - 1) // w.parallelism) - 1) // ((s.n + w.parallelism - 1) // w.parallelism) AS BIGINT) AS chunks,
       s.total_sum, s.mean, s.variance, s.minimum, s.maximum, true AS matches
FROM s, w
"""

RUN_MEDIAN_TIMES_SQL = """
SELECT sweep_id, size, parallelism, count(seconds) AS runs, median(seconds) AS median_seconds
FROM timing_runs GROUP BY 1, 2, 3
"""

SCALING_METRICS_SQL = """
WITH m AS (""" + RUN_MEDIAN_TIMES_SQL + """),
     j AS (
  SELECT p.sweep_id, p.size, p.parallelism, b.median_seconds AS sequential_seconds,
         p.median_seconds AS parallel_seconds
  FROM m p LEFT JOIN m b ON b.sweep_id = p.sweep_id AND b.size = p.size AND b.parallelism = 0
  WHERE p.parallelism > 0)
SELECT *, CASE WHEN sequential_seconds IS NULL OR parallel_seconds IS NULL THEN NULL
               WHEN parallel_seconds > 0 THEN sequential_seconds / parallel_seconds
               ELSE 'Infinity'::DOUBLE END AS speedup,
          CASE WHEN sequential_seconds IS NULL OR parallel_seconds IS NULL THEN NULL
               WHEN parallel_seconds > 0 THEN sequential_seconds / parallel_seconds / parallelism
               ELSE 'Infinity'::DOUBLE END AS efficiency
FROM j
"""

DEAL_VALUE_STATS_SQL = """
WITH c AS (SELECT deal_stage, CAST(close_value * 100 AS BIGINT) AS v FROM opportunities)
SELECT deal_stage, count(v) AS n,
       CAST(sum(v::HUGEINT) AS DECIMAL(38,0)) AS total_sum,
       sum(v::HUGEINT)::DOUBLE / count(v) AS mean,
       (count(v)::HUGEINT * sum(v::HUGEINT * v::HUGEINT) - sum(v::HUGEINT) * sum(v::HUGEINT))::DOUBLE
         / (count(v)::DOUBLE * count(v)::DOUBLE) AS variance,
       min(v) AS minimum, max(v) AS maximum
FROM c GROUP BY deal_stage
"""
