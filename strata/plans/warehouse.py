"""The CRM warehouse: load, check, place, profile and re-key the star's tables.

Tables are Parquet tables in a database of the session catalog, placed by a key with
``bucketBy`` (Spark's equivalent of hash distribution). Jobs that build a warehouse create
a fresh database whose files live below the shared checkpoint root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.placement import (
    analyze,
    bucket_distribution,
    key_concentration,
    replace_placement,
    skew_ratio,
    spread_for_buckets,
    write_bucketed,
)
from strata.operators.quality import (
    IntegrityError,
    not_null_violations,
    orphan_references,
    primary_key_violations,
    table_profile,
)
from strata.plans import crm
from strata.schemas import CRM_DDL, CRM_KEYS, CRM_REQUIRED, CRM_TABLES
from strata.sources.csv import declare_csv_table, load_csv_typed
from strata.tables import read_table
from strata.workspace import fresh_database

DEFAULT_BUCKETS = 4

# Placement keys after re-keying, and the candidate keys surveyed for placement.
REKEYED = {"opportunities": "account", "accounts": "sector", "sales_teams": "regional_office"}
CANDIDATE_KEYS = [
    ("accounts", "account"), ("accounts", "sector"), ("products", "product"),
    ("sales_teams", "sales_agent"), ("sales_teams", "regional_office"),
    ("opportunities", "opportunity_id"), ("opportunities", "account"),
]


def _crm_inputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, root, t) for t in CRM_TABLES}


def place_tables(
    spark: SparkSession,
    frames: dict[str, DataFrame],
    database: str,
    keys: dict[str, str] | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Drop and recreate each table placed by its key; one summary row per table."""
    keys = keys or CRM_KEYS
    rows = []
    for name, df in frames.items():
        target = f"{database}.{name}"
        spark.sql(f"DROP TABLE IF EXISTS {target}")
        write_bucketed(df, target, keys[name], buckets)
        rows.append(
            spark.table(target).select(
                F.lit(name).alias("table_name"), F.lit(keys[name]).alias("placement_key"),
                F.lit(buckets).cast("int").alias("buckets"), F.count(F.lit(1)).alias("rows"),
            )
        )
    return reduce(DataFrame.unionByName, rows)


def insert_select(spark: SparkSession, staged: DataFrame, target: str, ddl: str) -> DataFrame:
    """Create an empty table with declared columns and append every staged row by position."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {target} ({ddl}) USING parquet")
    staged.write.insertInto(target)
    return spark.table(target)


def crm_violations(frames: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    keys = {t: (frames[t], CRM_KEYS[t]) for t in frames}
    required = {t: (frames[t], CRM_REQUIRED[t]) for t in frames}
    return primary_key_violations(keys), not_null_violations(required)


def orphan_deal_references(frames: dict[str, DataFrame]) -> DataFrame:
    return orphan_references(
        frames["opportunities"],
        [
            ("account", frames["accounts"], "account"),
            ("product", frames["products"], "product"),
            ("sales_agent", frames["sales_teams"], "sales_agent"),
        ],
    )


def layout_skew_survey(frames: dict[str, DataFrame], buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Concentration of every candidate placement key of every table."""
    parts = [
        key_concentration(frames[t], k, buckets).select(
            F.lit(t).alias("table_name"), F.lit(k).alias("key_column"), "*"
        )
        for t, k in CANDIDATE_KEYS
    ]
    return reduce(DataFrame.unionByName, parts)


def reports_union(frames: dict[str, DataFrame]) -> DataFrame:
    """Reports 1-3 in one shape: ``report, group_key, deals, value``."""
    o, a, p, s = frames["opportunities"], frames["accounts"], frames["products"], frames["sales_teams"]
    money = "decimal(24,2)"
    funnel = crm.deal_funnel(o, a).select(
        F.lit("funnel").alias("report"), F.col("deal_stage").alias("group_key"), "deals",
        F.col("total_value").cast(money).alias("value"),
    )
    office = crm.office_series_counts(o, p, s).select(
        F.lit("office_series").alias("report"),
        F.concat_ws("/", "regional_office", "series").alias("group_key"), "deals",
        F.lit(None).cast(money).alias("value"),
    )
    top = crm.top_account_groups(o, a).select(
        F.lit("top_groups").alias("report"), F.col("group_name").alias("group_key"), "deals",
        F.col("revenue").cast(money).alias("value"),
    )
    return funnel.unionByName(office).unionByName(top)


def same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Whether two frames hold the same multiset of rows (one distributed aggregation)."""
    cols = left.columns
    tagged = left.select(*cols, F.lit(1).alias("_side")).unionByName(right.select(*cols, F.lit(-1).alias("_side")))
    diff = tagged.groupBy(*cols).agg(F.sum("_side").alias("_d")).where(F.col("_d") != 0)
    return diff.isEmpty()


def rekey(spark: SparkSession, database: str, keys: dict[str, str], buckets: int = DEFAULT_BUCKETS) -> list[tuple]:
    """Place each named table by a new key; returns ``(table, key, rows)`` counted after."""
    out = []
    for table, key in keys.items():
        name = f"{database}.{table}"
        replace_placement(spark, name, key, buckets)
        out.append((table, key, spark.table(name).count()))
    return out


def warehouse_refresh(
    spark: SparkSession,
    exports: dict[str, str],
    database: str,
    buckets: int = DEFAULT_BUCKETS,
    strict: bool = False,
) -> DataFrame:
    """Full refresh of the star from its CSV exports.

    Each export is read with its declared column types; every row is loaded, repeats
    included. Keys and required columns are checked on the loaded rows; each target is
    dropped, recreated placed by its key and filled; table and column statistics are
    refreshed. In ``strict`` mode a table with a violation is not replaced and the job
    raises ``IntegrityError`` after the other tables are done.
    """
    summaries, failed = [], []
    for name, path in exports.items():
        staged = f"{database}.{name}__load"
        spark.sql(f"DROP TABLE IF EXISTS {staged}")
        loaded = load_csv_typed(spark, path, CRM_DDL[name])
        loaded.write.mode("overwrite").format("parquet").saveAsTable(staged)
        rows = spark.table(staged)
        key, required = CRM_KEYS[name], sorted(set(CRM_REQUIRED[name]) | {CRM_KEYS[name]})
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
        rows_loaded, null_violations = rows.agg(F.count(F.lit(1)), F.count_if(any_null)).first()
        per_key = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
        key_violations = per_key.agg(
            F.count_if((F.col("_c") > 1) & F.col(key).isNotNull())
            + F.coalesce(F.max(F.when(F.col(key).isNull(), 1)), F.lit(0))
        ).first()[0]
        summaries.append((name, rows_loaded, key_violations, null_violations))
        if strict and (key_violations or null_violations):
            failed.append(name)
            spark.sql(f"DROP TABLE {staged}")
            continue
        target = f"{database}.{name}"
        spark.sql(f"DROP TABLE IF EXISTS {target}")
        spark.sql(
            f"CREATE TABLE {target} ({CRM_DDL[name]}) USING parquet "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS"
        )
        spread_for_buckets(rows, key, buckets).write.insertInto(target)
        spark.sql(f"DROP TABLE {staged}")
        analyze(spark, target)
    if failed:
        raise IntegrityError(f"integrity violations; tables not replaced: {', '.join(failed)}")
    return spark.createDataFrame(
        summaries, "table_name string, rows_loaded bigint, key_violations bigint, null_violations bigint"
    )


def accounts_file_load(spark: SparkSession, csv_path: str, database: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Declare a table over the accounts CSV, copy it into a new table placed by account,
    refresh statistics and read back ``account, sector, employees``."""
    external = f"{database}.accounts_file"
    target = f"{database}.accounts_copy"
    declare_csv_table(spark, external, CRM_DDL["accounts"], csv_path)
    spark.sql(f"DROP TABLE IF EXISTS {target}")
    spark.sql(
        f"CREATE TABLE {target} ({CRM_DDL['accounts']}) USING parquet "
        f"CLUSTERED BY (account) SORTED BY (account) INTO {buckets} BUCKETS"
    )
    spark.sql(f"INSERT INTO {target} SELECT * FROM {external}")
    analyze(spark, target)
    return spark.table(target).select("account", "sector", "employees")


# ---- jobs over a folder of input tables -------------------------------------------------


def run_bucketed_tables(spark: SparkSession, root: str) -> DataFrame:
    return place_tables(spark, _crm_inputs(spark, root), fresh_database(spark, "crm"))


def run_insert_select_load(spark: SparkSession, root: str) -> DataFrame:
    database = fresh_database(spark, "crm")
    return insert_select(spark, read_table(spark, root, "opportunities"), f"{database}.opportunities",
                         CRM_DDL["opportunities"])


def run_table_profile(spark: SparkSession, root: str) -> DataFrame:
    database = fresh_database(spark, "crm")
    place_tables(spark, _crm_inputs(spark, root), database).collect()
    for t in CRM_TABLES:
        analyze(spark, f"{database}.{t}")
    return table_profile({t: spark.table(f"{database}.{t}") for t in CRM_TABLES})


def run_primary_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return crm_violations(_crm_inputs(spark, root))[0]


def run_not_null_violations(spark: SparkSession, root: str) -> DataFrame:
    return crm_violations(_crm_inputs(spark, root))[1]


def run_orphan_references(spark: SparkSession, root: str) -> DataFrame:
    return orphan_deal_references(_crm_inputs(spark, root))


def _per_candidate(spark: SparkSession, root: str, candidates: dict[str, str], measure) -> DataFrame:
    """``measure(table, key)`` of every table and candidate key, in one result that names both."""
    parts = [
        measure(read_table(spark, root, table), key).select(F.lit(table).alias("table_name"), F.lit(key).alias("key_column"), "*")
        for table, key in candidates.items()
    ]
    return reduce(DataFrame.union, parts)


def run_bucket_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows per bucket of the deals and the accounts when each is placed by its own key."""
    candidates = {"opportunities": "opportunity_id", "accounts": "account"}
    return _per_candidate(spark, root, candidates, lambda df, key: bucket_distribution(df, key, DEFAULT_BUCKETS))


def run_skew_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Bucket skew of the deals and accounts placed by their keys, and of the agents placed by office."""
    candidates = {"opportunities": "opportunity_id", "accounts": "account", "sales_teams": "regional_office"}
    skew = lambda df, key: skew_ratio(bucket_distribution(df, key, DEFAULT_BUCKETS), DEFAULT_BUCKETS)
    return _per_candidate(spark, root, candidates, skew)


def run_layout_skew_survey(spark: SparkSession, root: str) -> DataFrame:
    return layout_skew_survey(_crm_inputs(spark, root))


def run_warehouse_rekey(spark: SparkSession, root: str) -> DataFrame:
    """Place the star by its keys, re-key three tables, refresh the fact's statistics,
    restore the initial keys; one row per table and state with its row count."""
    database = fresh_database(spark, "crm")
    place_tables(spark, _crm_inputs(spark, root), database).collect()
    changed = rekey(spark, database, REKEYED)
    analyze(spark, f"{database}.opportunities")
    restored = rekey(spark, database, {t: CRM_KEYS[t] for t in REKEYED})
    analyze(spark, f"{database}.opportunities")
    return spark.createDataFrame(changed + restored, "table_name string, placement_key string, rows bigint")


def run_reports_after_rekey(spark: SparkSession, root: str) -> DataFrame:
    """Reports 1-3 over the re-keyed tables, checked equal to those over the initial placement."""
    database = fresh_database(spark, "crm")
    place_tables(spark, _crm_inputs(spark, root), database).collect()
    def tables() -> dict[str, DataFrame]:
        return {t: spark.table(f"{database}.{t}") for t in CRM_TABLES}

    before = reports_union(tables()).checkpoint(eager=True)
    rekey(spark, database, REKEYED)
    after = reports_union(tables()).checkpoint(eager=True)
    if not same_rows(before, after):
        raise AssertionError("reports differ after re-keying")
    return after


# ---- the same results stated in SQL (DuckDB dialect), for tests --------------------------

PRIMARY_KEY_VIOLATIONS_SQL = """
SELECT 'accounts' AS table_name, account AS key_value, count(*) AS occurrences FROM accounts
  GROUP BY account HAVING count(*) > 1 OR account IS NULL
UNION ALL SELECT 'products', product, count(*) FROM products GROUP BY product HAVING count(*) > 1 OR product IS NULL
UNION ALL SELECT 'sales_teams', sales_agent, count(*) FROM sales_teams
  GROUP BY sales_agent HAVING count(*) > 1 OR sales_agent IS NULL
UNION ALL SELECT 'opportunities', opportunity_id, count(*) FROM opportunities
  GROUP BY opportunity_id HAVING count(*) > 1 OR opportunity_id IS NULL
"""

NOT_NULL_VIOLATIONS_SQL = """
SELECT 'accounts' AS table_name, 'account' AS column_name, count(*) - count(account) AS null_rows FROM accounts
UNION ALL SELECT 'accounts', 'sector', count(*) - count(sector) FROM accounts
UNION ALL SELECT 'products', 'product', count(*) - count(product) FROM products
UNION ALL SELECT 'products', 'series', count(*) - count(series) FROM products
UNION ALL SELECT 'products', 'sales_price', count(*) - count(sales_price) FROM products
UNION ALL SELECT 'sales_teams', 'sales_agent', count(*) - count(sales_agent) FROM sales_teams
UNION ALL SELECT 'sales_teams', 'manager', count(*) - count(manager) FROM sales_teams
UNION ALL SELECT 'sales_teams', 'regional_office', count(*) - count(regional_office) FROM sales_teams
UNION ALL SELECT 'opportunities', 'opportunity_id', count(*) - count(opportunity_id) FROM opportunities
UNION ALL SELECT 'opportunities', 'sales_agent', count(*) - count(sales_agent) FROM opportunities
UNION ALL SELECT 'opportunities', 'product', count(*) - count(product) FROM opportunities
UNION ALL SELECT 'opportunities', 'deal_stage', count(*) - count(deal_stage) FROM opportunities
"""

ORPHAN_REFERENCES_SQL = """
SELECT 'account' AS link, o.account AS missing_value, count(*) AS fact_rows FROM opportunities o
  WHERE o.account IS NOT NULL AND o.account NOT IN (SELECT account FROM accounts WHERE account IS NOT NULL)
  GROUP BY o.account
UNION ALL SELECT 'product', o.product, count(*) FROM opportunities o
  WHERE o.product IS NOT NULL AND o.product NOT IN (SELECT product FROM products WHERE product IS NOT NULL)
  GROUP BY o.product
UNION ALL SELECT 'sales_agent', o.sales_agent, count(*) FROM opportunities o
  WHERE o.sales_agent IS NOT NULL AND o.sales_agent NOT IN (SELECT sales_agent FROM sales_teams WHERE sales_agent IS NOT NULL)
  GROUP BY o.sales_agent
"""

INSERT_SELECT_LOAD_SQL = "SELECT * FROM opportunities"

BUCKETED_TABLES_SQL = """
SELECT 'accounts' AS table_name, 'account' AS placement_key, 4 AS buckets, count(*) AS rows FROM accounts
UNION ALL SELECT 'products', 'product', 4, count(*) FROM products
UNION ALL SELECT 'sales_teams', 'sales_agent', 4, count(*) FROM sales_teams
UNION ALL SELECT 'opportunities', 'opportunity_id', 4, count(*) FROM opportunities
"""

WAREHOUSE_REKEY_SQL = """
SELECT 'opportunities' AS table_name, 'account' AS placement_key, count(*) AS rows FROM opportunities
UNION ALL SELECT 'accounts', 'sector', count(*) FROM accounts
UNION ALL SELECT 'sales_teams', 'regional_office', count(*) FROM sales_teams
UNION ALL SELECT 'opportunities', 'opportunity_id', count(*) FROM opportunities
UNION ALL SELECT 'accounts', 'account', count(*) FROM accounts
UNION ALL SELECT 'sales_teams', 'sales_agent', count(*) FROM sales_teams
"""


def _profile_sql() -> str:
    parts = []
    for table in CRM_TABLES:
        for column_ddl in CRM_DDL[table].split(", "):
            col, dtype = column_ddl.split(" ", 1)
            parts.append(
                f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS row_count, "
                f"count(*) - count({col}) AS null_count, count(DISTINCT {col}) AS distinct_count, "
                f"CAST(min({col}) AS VARCHAR) AS min_value, CAST(max({col}) AS VARCHAR) AS max_value FROM {table}"
            )
    return "\nUNION ALL ".join(parts)


TABLE_PROFILE_SQL = _profile_sql()
