import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from strata.operators.moments import PARTIAL_COLUMNS, exact_stats, partial_moments
from strata.operators.ordinal import ordinal_within
from strata.plans import stats
from tests.oracle import assert_same, duck

CASES = [
    ("run_series_stats", stats.SERIES_STATS_SQL),
    ("run_chunk_moments", stats.CHUNK_MOMENTS_SQL),
    ("run_merged_stats", stats.MERGED_STATS_SQL),
    ("run_stats_reconcile", stats.STATS_RECONCILE_SQL),
    ("run_stats_parallel_check", stats.STATS_PARALLEL_CHECK_SQL),
    ("run_run_median_times", stats.RUN_MEDIAN_TIMES_SQL),
    ("run_scaling_metrics", stats.SCALING_METRICS_SQL),
    ("run_deal_value_stats", stats.DEAL_VALUE_STATS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES)
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_stats_match_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_same(getattr(stats, job)(spark, root), duck(root), sql)


def test_small_cases(spark):
    df = spark.createDataFrame([(1, v) for v in [1, 2, 3, 4]] + [(2, 7)], "series_id long, value long")
    got = {r.series_id: r for r in exact_stats(df, "value", ["series_id"]).collect()}
    assert (int(got[1].total_sum), got[1].mean, got[1].variance, got[1].minimum, got[1].maximum) == (10, 2.5, 1.25, 1, 4)
    assert got[2].variance == 0.0 and got[2].n == 1


def test_sum_never_overflows(spark):
    df = spark.createDataFrame([(2**63 - 1,), (1,)], "value long")
    r = exact_stats(df, "value").collect()[0]
    assert int(r.total_sum) == 2**63


def test_variance_near_1e9_is_exact(spark):
    df = spark.createDataFrame([(v,) for v in [1000000001, 1000000002, 1000000003]], "value long")
    r = exact_stats(df, "value").collect()[0]
    assert math.isclose(r.variance, 2 / 3, rel_tol=1e-12)


def test_empty_input_gives_no_group_and_null_overall(spark):
    df = spark.createDataFrame([], "series_id long, value long")
    assert exact_stats(df, "value", ["series_id"]).count() == 0
    r = exact_stats(df, "value").collect()[0]
    assert r.n == 0 and r.mean is None and r.variance is None


@pytest.mark.parametrize("n,expected", [(10, [3, 3, 3, 1]), (9, [3, 3, 3])])
def test_chunk_sizes(spark, n, expected):
    df = spark.createDataFrame([(1, p * 10, p) for p in range(n)], "series_id long, pos long, value long")
    got = [r.n for r in stats.chunk_moments(df, 4).orderBy("chunk_index").collect()]
    assert got == expected


def test_workers_below_one_rejected(spark):
    df = spark.createDataFrame([(1, 0, 1)], "series_id long, pos long, value long")
    with pytest.raises(ValueError):
        stats.chunk_moments(df, 0)


def test_ordinal_matches_window_on_skewed_groups(spark):
    # One group holds most rows; positions have gaps.
    rows = [(0, p * 3, p) for p in range(5000)] + [(g, p, p) for g in range(1, 40) for p in range(g)]
    df = spark.createDataFrame(rows, "g long, pos long, v long")
    got = ordinal_within(df, ["g"], ["pos"], "rk", "sz", partitions=7)
    bad = got.where(
        (F.col("rk") != F.col("v")) | (F.col("sz") != F.when(F.col("g") == 0, 5000).otherwise(F.col("g")))
    )
    assert got.count() == len(rows) and bad.count() == 0


def test_scaling_zero_time_is_infinite(spark):
    med = spark.createDataFrame(
        [(1, 10, 0, 2.0), (1, 10, 2, 0.0), (1, 10, 4, 1.0), (2, 10, 2, 1.0)],
        "sweep_id long, size long, parallelism int, median_seconds double",
    )
    got = {(r.sweep_id, r.parallelism): r for r in stats.scaling_metrics(med).collect()}
    assert got[(1, 2)].speedup == float("inf") and got[(1, 2)].efficiency == float("inf")
    assert got[(1, 4)].speedup == 2.0 and got[(1, 4)].efficiency == 0.5
    assert got[(2, 2)].speedup is None and got[(2, 2)].sequential_seconds is None


def test_seeded_series_is_reproducible_and_uniform(spark):
    pairs = spark.createDataFrame([(1_000_000, 42), (1000, 43), (0, 7)], "size long, seed long")
    a = stats.seeded_int_series(pairs, block_rows=1 << 16)
    b = stats.seeded_int_series(pairs.repartition(3), block_rows=1 << 12, partitions=5)
    assert a.count() == 1_001_000
    assert a.exceptAll(b).count() == 0
    big = a.where("seed = 42")
    hist = big.groupBy(F.floor((F.col("value") + 100000) / 10000).alias("bin")).count().collect()
    assert len(hist) == 20
    assert all(abs(r["count"] / 1_000_000 - 0.05) < 0.002 for r in hist)
    agg = a.agg(F.min("value"), F.max("value"), F.countDistinct("seed", "pos")).collect()[0]
    assert agg[0] >= -100000 and agg[1] < 100000 and agg[2] == 1_001_000


def test_sums_and_squares_beyond_64_bits_are_exact(spark):
    # Group 1 overflows 64-bit squares, group 2 overflows the 64-bit sum, group 3 fits.
    rows = [(1, 3_000_000_000 + i) for i in range(5)] + [(2, 2**62), (2, 2**62), (2, 2**62)] + \
        [(3, i - 50) for i in range(100)] + [(4, None)]
    df = spark.createDataFrame(rows, "g long, value long")
    got = {r.g: r for r in partial_moments(df, "value", ["g"]).collect()}
    assert got.keys() == {1, 2, 3, 4}
    for g in (1, 2, 3):
        values = [v for group, v in rows if group == g]
        assert (got[g].n, int(got[g].total_sum), int(got[g].total_sum_sq)) == (len(values), sum(values), sum(v * v for v in values))
    assert got[4].n == 0 and got[4].total_sum is None


@pytest.mark.parametrize("values", [
    [9 * 10**18] * 2 + [0] * 2,
    [9 * 10**18] * 4 + [1, -2, 3, 4],
    [9_000_000_000_000_000_000 + i for i in range(3)],
    [-(2**63), 2**63 - 1] * 500,
    [2**63 - 1 - i % 3 for i in range(999)],
    [-(2**63) + i % 2 for i in range(10)],
    [3_037_000_499, 3_037_000_500, -3_037_000_500],
])
def test_variance_at_the_limits_of_64_bits(spark, values):
    """Direct, merged from chunks, and merged from chunks that have the plain sum of squares only."""
    true = float(Fraction(sum(v * v for v in values), len(values)) - Fraction(sum(values), len(values)) ** 2)
    rows = spark.createDataFrame([(1, i, v) for i, v in enumerate(values)], "series_id long, pos long, value long")
    chunks = stats.chunk_moments(rows, 3)
    for row in (stats.series_stats(rows).first(), stats.merged_stats(chunks).first()):
        assert (row.n, int(row.total_sum), row.maximum) == (len(values), sum(values), max(values))
        assert row.variance == pytest.approx(true, rel=1e-12)
    plain = stats.merged_stats(chunks.select("series_id", "chunk_index", *PARTIAL_COLUMNS)).first()
    assert plain.variance == (None if chunks.where("total_sum_sq IS NULL").count() else pytest.approx(true, rel=1e-12))


def test_statistics_follow_a_replaced_file(spark, tmp_path):
    path = str(tmp_path / "int_values.parquet")
    for values in ([1, 2, 3], [1, 2, 3, 10]):
        rows = spark.createDataFrame([(1, i, v) for i, v in enumerate(values)], "series_id long, pos long, value long")
        rows.write.mode("overwrite").parquet(path)
        row = stats.run_series_stats(spark, str(tmp_path)).first()
        assert (row.n, int(row.total_sum)) == (len(values), sum(values))


def test_seeded_series_stats_counts_every_position(spark):
    pairs = spark.createDataFrame([(50_000, 1), (3, 2), (50_000, 1)], "size long, seed long")
    got = {(r.size, r.seed): r for r in stats.seeded_series_stats(pairs).collect()}
    assert set(got) == {(50_000, 1), (3, 2)}
    assert got[(50_000, 1)].n == 50_000 and got[(3, 2)].n == 3
    direct = stats.seeded_int_series(pairs.distinct()).where("seed = 1").agg(F.sum("value")).collect()[0][0]
    assert int(got[(50_000, 1)].total_sum) == direct


def test_ordinal_over_several_ranges(spark):
    rows = [(g, p, p) for g in range(30) for p in range(g * 7)]
    df = spark.createDataFrame(rows, "g long, pos long, v long")
    small = ordinal_within(df, ["g"], ["pos"], "rk", partitions=5)
    assert small.count() == len(rows) and small.where(F.col("rk") != F.col("v")).count() == 0


def test_results_identical_across_partitionings_and_repeats(spark, sf001):
    values = spark.read.parquet(f"{sf001}/int_values.parquet")
    runs = []
    for parts in (1, 3, 17, 17):
        shuffled = values.repartition(parts)
        s = sorted(tuple(r) for r in stats.series_stats(shuffled).collect())
        c = sorted(tuple(r) for r in stats.chunk_moments(shuffled, 16).collect())
        runs.append((s, c))
    assert all(r == runs[0] for r in runs[1:])


def test_strict_mode_rejects_empty_input(spark):
    from strata.operators.moments import merge_partials

    empty = spark.createDataFrame([], "series_id long, value long")
    with pytest.raises(ValueError):
        exact_stats(empty, "value", strict=True)
    one = spark.createDataFrame([(1, 5)], "series_id long, value long")
    assert exact_stats(one, "value", strict=True).collect()[0].variance == 0.0
    no_parts = spark.createDataFrame(
        [], "series_id long, n long, total_sum decimal(38,0), total_sum_sq decimal(38,0), minimum long, maximum long"
    )
    with pytest.raises(ValueError):
        merge_partials(no_parts, ["series_id"], strict=True)
