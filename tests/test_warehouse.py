import datetime
import os
from decimal import Decimal
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from strata.operators.placement import bucket_distribution, skew_ratio, write_bucketed
from strata.plans import warehouse as w
from strata.schemas import CRM_KEYS, CRM_TABLES
from strata.workspace import fresh_database
from tests.oracle import assert_rows_equal, assert_same, duck

SQL_CASES = [
    ("run_primary_key_violations", w.PRIMARY_KEY_VIOLATIONS_SQL),
    ("run_not_null_violations", w.NOT_NULL_VIOLATIONS_SQL),
    ("run_orphan_references", w.ORPHAN_REFERENCES_SQL),
    ("run_insert_select_load", w.INSERT_SELECT_LOAD_SQL),
    ("run_table_profile", w.TABLE_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES)
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_warehouse_matches_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_same(getattr(w, job)(spark, root), duck(root), sql)


def _text(v):
    if isinstance(v, Decimal):
        return str(v.quantize(Decimal("0.01")))
    if isinstance(v, datetime.date):
        return v.isoformat()
    return str(v)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_table_profile_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    got = [tuple(r) for r in w.run_table_profile(spark, root).collect()]
    want = []
    for t in CRM_TABLES:
        tab = pq.read_table(os.path.join(root, f"{t}.parquet"))
        for c in tab.column_names:
            vals = tab.column(c).to_pylist()
            nn = [v for v in vals if v is not None]
            want.append((t, c, len(vals), len(vals) - len(nn), len(set(nn)),
                         _text(min(nn)) if nn else None, _text(max(nn)) if nn else None))
    assert_rows_equal(got, want, list(range(7)))


def test_bucketed_tables_place_keys_in_their_buckets(spark, sf001):
    summary = {r.table_name: r for r in w.run_bucketed_tables(spark, sf001).collect()}
    for t in CRM_TABLES:
        n = pq.read_metadata(os.path.join(sf001, f"{t}.parquet")).num_rows
        assert summary[t].rows == n and summary[t].buckets == 4 and summary[t].placement_key == CRM_KEYS[t]


def test_bucket_files_match_hash_placement(spark, odd_dir):
    db = fresh_database(spark, "test")
    accounts = spark.read.parquet(os.path.join(odd_dir, "accounts.parquet"))
    write_bucketed(accounts, f"{db}.acc", "sector", 4)
    files = spark.table(f"{db}.acc").select("sector", F.col("_metadata.file_name").alias("f"))
    per_file = files.withColumn("file_bucket", F.regexp_extract("f", r"_(\d{5})(\.c\d+)?\.", 1).cast("int"))
    check = per_file.select(
        "sector", "file_bucket", F.pmod(F.hash("sector"), F.lit(4)).alias("hash_bucket")
    )
    assert check.count() == accounts.count()
    assert check.where(F.col("file_bucket") != F.col("hash_bucket")).count() == 0
    assert check.groupBy("sector").agg(F.countDistinct("file_bucket").alias("b")).where("b > 1").count() == 0


def _half_up(x: Fraction, places: int) -> Decimal:
    scaled = (x * 10**places * 2 + 1) // 2
    return Decimal(int(scaled)).scaleb(-places)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_bucket_distribution_and_skew(spark, request, which):
    root = request.getfixturevalue(which)
    opps = spark.read.parquet(os.path.join(root, "opportunities.parquet"))
    dist = {r.bucket: r for r in w.run_bucket_distribution(spark, root).where("table_name = 'opportunities'").collect()}
    total = opps.count()
    assert sum(r.rows_cnt for r in dist.values()) == total
    for r in dist.values():
        assert 0 <= r.bucket < 4
        assert r.pct == _half_up(Fraction(100 * r.rows_cnt, total), 2)
    skew = w.run_skew_ratio(spark, root).where("table_name = 'opportunities'").first()
    counts = [r.rows_cnt for r in dist.values()]
    assert skew.skew_ratio == _half_up(Fraction(max(counts), min(counts)), 6)
    assert skew.empty_buckets == 4 - len(counts)


def test_skew_edge_cases(spark):
    one = spark.createDataFrame([("k",)] * 5, "key string")
    r = skew_ratio(bucket_distribution(one, "key", 4), 4).collect()[0]
    assert r.skew_ratio == Decimal("1.000000") and r.empty_buckets == 3
    empty = spark.createDataFrame([], "key string")
    r = skew_ratio(bucket_distribution(empty, "key", 4), 4).collect()[0]
    assert r.skew_ratio is None and r.empty_buckets == 4
    d = bucket_distribution(spark.createDataFrame([("a",)] + [(None,)] * 31, "key string"), "key", 4).collect()
    assert sorted(float(x.pct) for x in d) in ([3.13, 96.88], [100.0])


LAYOUT_SQL = """
WITH c AS (
  SELECT 'accounts' AS table_name, 'account' AS key_column, account AS k FROM accounts
  UNION ALL SELECT 'accounts', 'sector', sector FROM accounts
  UNION ALL SELECT 'products', 'product', product FROM products
  UNION ALL SELECT 'sales_teams', 'sales_agent', sales_agent FROM sales_teams
  UNION ALL SELECT 'sales_teams', 'regional_office', regional_office FROM sales_teams
  UNION ALL SELECT 'opportunities', 'opportunity_id', opportunity_id FROM opportunities
  UNION ALL SELECT 'opportunities', 'account', account FROM opportunities),
per AS (SELECT table_name, key_column, k, count(*) AS n FROM c GROUP BY ALL)
SELECT table_name, key_column, sum(n)::BIGINT AS rows, count(k) AS distinct_keys,
       coalesce(sum(n) FILTER (WHERE k IS NULL), 0)::BIGINT AS null_keys, max(n) AS max_key_rows
FROM per GROUP BY ALL
"""


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_layout_skew_survey(spark, request, which):
    root = request.getfixturevalue(which)
    survey = w.run_layout_skew_survey(spark, root)
    assert_same(survey.drop("bucket_skew"), duck(root), LAYOUT_SQL)
    for r in survey.collect():
        df = spark.read.parquet(os.path.join(root, f"{r.table_name}.parquet"))
        expected = skew_ratio(bucket_distribution(df, r.key_column, 4), 4).collect()[0].skew_ratio
        assert r.bucket_skew == expected


def test_warehouse_rekey_keeps_rows(spark, sf001):
    got = {(r.table_name, r.placement_key): r.rows for r in w.run_warehouse_rekey(spark, sf001).collect()}
    counts = {t: pq.read_metadata(os.path.join(sf001, f"{t}.parquet")).num_rows for t in CRM_TABLES}
    assert got == {
        ("opportunities", "account"): counts["opportunities"], ("accounts", "sector"): counts["accounts"],
        ("sales_teams", "regional_office"): counts["sales_teams"],
        ("opportunities", "opportunity_id"): counts["opportunities"], ("accounts", "account"): counts["accounts"],
        ("sales_teams", "sales_agent"): counts["sales_teams"],
    }

