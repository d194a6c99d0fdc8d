"""CRM star reports: deals joined to accounts, products and sales teams.

All joins are inner equi-joins on one text key compared exactly (case and spaces
matter), so deals with a NULL or unknown key drop out and a dimension row listed k
times matches k times.

Scale notes. The deals fact grows with the data and one account can hold a large share
of it. Where a report only needs counts and sums, the fact is aggregated by its join key
first (map-side partial aggregation collapses a hot key before any shuffle) and the
dimension contributes its multiplicity per key, so the join sees one row per key instead
of one per deal. Dimension sides are left to the planner: Spark broadcasts a side only when
its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` (and adaptive execution
re-checks it at run time); otherwise it uses a shuffle join whose skewed partitions adaptive
execution splits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from strata.functions.numeric import parent_or_self, percent_half_up
from strata.operators.components import connected_components
from strata.operators.heavy_keys import heavy_keys, split_join, write_in_even_parts
from strata.tables import read_table
from strata.workspace import checkpoint_root, fresh_folder

MONEY_SUM = "decimal(24,2)"


def account_groups(accounts: DataFrame) -> DataFrame:
    """Every account with the group it reports under and whether its parent is listed.

    ``group_name`` is ``subsidiary_of`` when set, else the account (one level, text
    unchanged). ``parent_listed`` is true when the parent equals some account exactly,
    false when it equals none and NULL when there is no parent.
    """
    listed = accounts.select(F.col("account").alias("_parent")).distinct().withColumn("_listed", F.lit(True))
    companies = accounts.select("account", "subsidiary_of")
    # Most companies have no parent; as NULL keys they would all meet in one task of the join.
    subsidiaries = companies.where("subsidiary_of IS NOT NULL").join(
        listed, F.col("subsidiary_of") == F.col("_parent"), "left"
    )
    return (
        subsidiaries.select("account", "subsidiary_of", F.coalesce("_listed", F.lit(False)).alias("parent_listed"))
        .union(companies.where("subsidiary_of IS NULL").withColumn("parent_listed", F.lit(None).cast("boolean")))
        .select("account", "subsidiary_of", parent_or_self().alias("group_name"), "parent_listed")
    )


def _account_multiplicity(accounts: DataFrame) -> DataFrame:
    return accounts.groupBy("account").agg(F.count(F.lit(1)).alias("_m"))


def deal_funnel(opportunities: DataFrame, accounts: DataFrame) -> DataFrame:
    """Report 1: deals and total closed value per stage, over deals joined to their account."""
    per_key = (
        opportunities.where(F.col("account").isNotNull())
        .groupBy("account", "deal_stage")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("close_value").alias("_v"))
    )
    joined = per_key.join(_account_multiplicity(accounts), "account")
    return joined.groupBy("deal_stage").agg(
        F.sum(F.col("_n") * F.col("_m")).alias("deals"),
        F.sum(F.col("_v") * F.col("_m")).cast(MONEY_SUM).alias("total_value"),
    )


def office_series_counts(opportunities: DataFrame, products: DataFrame, sales_teams: DataFrame) -> DataFrame:
    """Report 2: deals per regional office and product series, every stage counted."""
    per_key = opportunities.groupBy("product", "sales_agent").agg(F.count(F.lit(1)).alias("_n"))
    joined = per_key.join(products.select("product", "series"), "product").join(
        sales_teams.select("sales_agent", "regional_office"), "sales_agent"
    )
    return joined.groupBy("regional_office", "series").agg(F.sum("_n").alias("deals"))


def group_revenue(opportunities: DataFrame, accounts: DataFrame, won_stage: str = "Won") -> DataFrame:
    """Won deals (distinct ids) and summed revenue per company group, a subsidiary under its parent.

    Only the stage spelled exactly ``won_stage`` counts. A repeated deal row or a repeated
    account row adds its value again; revenue is NULL when every value is NULL.
    """
    won = opportunities.where(F.col("deal_stage") == F.lit(won_stage)).select(
        "account", "opportunity_id", "close_value"
    )
    groups = accounts.select("account", parent_or_self().alias("group_name"))
    joined = won.join(groups, "account")
    return joined.groupBy("group_name").agg(
        F.count_distinct("opportunity_id").alias("deals"),
        F.sum("close_value").cast(MONEY_SUM).alias("revenue"),
    )


def top_account_groups(opportunities: DataFrame, accounts: DataFrame, k: int = 20) -> DataFrame:
    """Report 3: the ``k`` groups with the highest won revenue, NULL revenue last.

    ``orderBy(...).limit(k)`` plans as a distributed top-k (each task keeps its best k,
    the final step merges them); there is no global sort. Ties are broken by name.
    """
    return group_revenue(opportunities, accounts).orderBy(
        F.desc_nulls_last("revenue"), F.asc("group_name")
    ).limit(k)


def deal_star_join(opportunities: DataFrame, products: DataFrame, sales_teams: DataFrame) -> DataFrame:
    """Each deal with its product's series and price and its agent's manager and office."""
    return (
        opportunities.select("opportunity_id", "deal_stage", "close_value", "product", "sales_agent")
        .join(products.select("product", "series", "sales_price"), "product")
        .join(sales_teams.select("sales_agent", "manager", "regional_office"), "sales_agent")
        .select(
            "opportunity_id", "deal_stage", "close_value", "product", "series", "sales_price",
            "sales_agent", "manager", "regional_office",
        )
    )


def deals_with_accounts(
    opportunities: DataFrame,
    accounts: DataFrame,
    join: Callable[[DataFrame, DataFrame], DataFrame] = lambda deals, listed: deals.join(listed, "account"),
) -> DataFrame:
    """Each deal joined to its account's sector, revenue, size, location and parent. ``join`` matches by account."""
    deals = opportunities.select("opportunity_id", "deal_stage", "close_value", "account")
    listed = accounts.select("account", "sector", "revenue", "employees", "office_location", "subsidiary_of")
    return join(deals, listed).select(
        "opportunity_id", "deal_stage", "close_value", "account", "sector", "revenue",
        "employees", "office_location", "subsidiary_of",
    )


def heavy_account_join(
    opportunities: DataFrame, accounts: DataFrame, path: str, share: float = 0.01, parts: int = 16
) -> DataFrame:
    """Write ``deals_with_accounts`` to ``path`` in evenly filled parts, and report the accounts that made it hard.

    One row per account that at least ``share`` of all deals name: its deals, their percentage, its rows in the written
    table and the parts that hold them. The written rows do not depend on ``share`` or ``parts``.
    """
    checkpoint_root(opportunities.sparkSession)
    heavy = heavy_keys(opportunities, "account", share).checkpoint()
    joined = deals_with_accounts(opportunities, accounts, lambda deals, listed: split_join(deals, listed, "account", heavy))
    write_in_even_parts(joined, path, parts)
    schema = StructType([*joined.schema, StructField("part", IntegerType())])
    written = opportunities.sparkSession.read.schema(schema).parquet(path)
    found = written.groupBy("account").agg(F.count("*").alias("joined_rows"), F.countDistinct("part").cast("int").alias("parts_used"))
    return heavy.join(found, "account", "left").select(
        "account", F.col("n").alias("deals"), "pct", *[F.coalesce(name, F.lit(0)).alias(name) for name in ("joined_rows", "parts_used")]
    )


def share_of_total(grouped: DataFrame, count_col: str, pct_col: str = "pct") -> DataFrame:
    """Add each group's exact percentage of the summed ``count_col`` (half up, two places).

    The total is one scalar subquery, computed once and handed to every task as a value,
    so neither a cross join nor a single-partition window is needed.
    """
    total = grouped.select(F.sum(count_col)).scalar()
    return grouped.withColumn(pct_col, percent_half_up(F.col(count_col), total))


def deal_stage_share(opportunities: DataFrame) -> DataFrame:
    """Deals per stage as stored and each stage's percentage of all deals."""
    per_stage = opportunities.groupBy("deal_stage").agg(F.count(F.lit(1)).alias("deals"))
    return share_of_total(per_stage, "deals")


def ownership_revenue(opportunities: DataFrame, accounts: DataFrame) -> DataFrame:
    """Won deals and revenue of whole chains of ownership, under the company at the top.

    Companies are all names of accounts and of their parents; those linked directly or through others form one
    group. The top company is the smallest name without a parent, or the smallest of all where ownership is
    circular. A repeated deal row adds its value again, a repeated account row does not.
    """
    owned = accounts.where("subsidiary_of <> account").select(F.col("account").alias("a"), F.col("subsidiary_of").alias("b"))
    names = accounts.select(F.explode(F.array("account", "subsidiary_of")).alias("company"))
    companies = names.where("company IS NOT NULL").distinct()
    has_parent = owned.select(F.col("a").alias("company"), F.lit(True).alias("has_parent")).distinct()
    members = (
        companies.join(connected_components(owned).withColumnRenamed("node", "company"), "company", "left")
        .join(has_parent, "company", "left")
        .select("company", F.coalesce("component", "company").alias("component"), "has_parent")
    )
    groups = members.groupBy("component").agg(
        F.coalesce(F.min(F.when(F.col("has_parent").isNull(), F.col("company"))), F.min("company")).alias("top_company"),
        F.count("*").alias("companies"),
    )
    won = opportunities.where("deal_stage = 'Won'").select(F.col("account").alias("company"), "opportunity_id", "close_value")
    revenue = (
        won.join(members.select("company", "component"), "company")
        .groupBy("component")
        .agg(F.count_distinct("opportunity_id").alias("deals"), F.sum("close_value").cast(MONEY_SUM).alias("revenue"))
    )
    return groups.join(revenue, "component", "left").select(
        "top_company", "companies", F.coalesce("deals", F.lit(0)).alias("deals"), "revenue"
    )


def agent_quarter_scorecard(opportunities: DataFrame, sales_teams: DataFrame) -> DataFrame:
    """Per calendar quarter and sales agent: closed deals, win rate, revenue, its change and the rank in the office.

    The deals are summed up per agent and quarter before they meet the teams, so the windows see one row for each.
    ``revenue_change`` is NULL unless the agent also closed deals in the quarter just before.
    """
    is_won = F.col("deal_stage") == "Won"
    per_agent = (
        opportunities.where(F.col("deal_stage").isin("Won", "Lost") & F.col("close_date").isNotNull())
        .groupBy(F.trunc("close_date", "quarter").alias("quarter"), "sales_agent")
        .agg(
            F.count_if(is_won).alias("won"),
            F.count_if(~is_won).alias("lost"),
            F.coalesce(F.sum(F.when(is_won, F.col("close_value"))), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
        )
    )
    by_agent = Window.partitionBy("sales_agent").orderBy("quarter")
    by_office = Window.partitionBy("quarter", "regional_office").orderBy(F.desc("revenue"))
    follows = F.lag("quarter").over(by_agent) == F.add_months("quarter", -3)
    change = F.when(follows, F.col("revenue") - F.lag("revenue").over(by_agent))
    return (
        per_agent.withColumn("revenue_change", change.cast("decimal(25,2)"))
        .join(sales_teams.select("sales_agent", "manager", "regional_office"), "sales_agent")
        .select(
            "quarter", "sales_agent", "manager", "regional_office", "won", "lost",
            percent_half_up(F.col("won"), F.col("won") + F.col("lost")).alias("win_rate_pct"),
            "revenue", "revenue_change", F.rank().over(by_office).alias("office_rank"),
        )
    )


# ---- jobs over a folder of input tables -------------------------------------------------


def run_account_groups(spark: SparkSession, root: str) -> DataFrame:
    return account_groups(read_table(spark, root, "accounts"))


def run_deal_funnel(spark: SparkSession, root: str) -> DataFrame:
    return deal_funnel(read_table(spark, root, "opportunities"), read_table(spark, root, "accounts"))


def run_office_series_counts(spark: SparkSession, root: str) -> DataFrame:
    return office_series_counts(
        read_table(spark, root, "opportunities"),
        read_table(spark, root, "products"),
        read_table(spark, root, "sales_teams"),
    )


def run_group_revenue(spark: SparkSession, root: str) -> DataFrame:
    return group_revenue(read_table(spark, root, "opportunities"), read_table(spark, root, "accounts"))


def run_top_account_groups(spark: SparkSession, root: str) -> DataFrame:
    return top_account_groups(read_table(spark, root, "opportunities"), read_table(spark, root, "accounts"))


def run_deal_star_join(spark: SparkSession, root: str) -> DataFrame:
    return deal_star_join(
        read_table(spark, root, "opportunities"),
        read_table(spark, root, "products"),
        read_table(spark, root, "sales_teams"),
    )


def run_deals_with_accounts(spark: SparkSession, root: str) -> DataFrame:
    return deals_with_accounts(read_table(spark, root, "opportunities"), read_table(spark, root, "accounts"))


def run_heavy_account_join(spark: SparkSession, root: str) -> DataFrame:
    path = fresh_folder(spark, "deals-with-accounts")
    return heavy_account_join(read_table(spark, root, "opportunities"), read_table(spark, root, "accounts"), path)


def run_deal_stage_share(spark: SparkSession, root: str) -> DataFrame:
    return deal_stage_share(read_table(spark, root, "opportunities"))


def run_ownership_revenue(spark: SparkSession, root: str) -> DataFrame:
    return ownership_revenue(read_table(spark, root, "opportunities"), read_table(spark, root, "accounts"))


def run_agent_quarter_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return agent_quarter_scorecard(read_table(spark, root, "opportunities"), read_table(spark, root, "sales_teams"))


# ---- the same results stated in SQL (DuckDB dialect), for tests --------------------------

ACCOUNT_GROUPS_SQL = """
SELECT a.account, a.subsidiary_of, COALESCE(a.subsidiary_of, a.account) AS group_name,
       CASE WHEN a.subsidiary_of IS NULL THEN NULL
            ELSE a.subsidiary_of IN (SELECT account FROM accounts) END AS parent_listed
FROM accounts a
"""

DEAL_STAR_JOIN_SQL = """
SELECT o.opportunity_id, o.deal_stage, o.close_value, o.product, p.series, p.sales_price,
       o.sales_agent, t.manager, t.regional_office
FROM opportunities o
JOIN products p ON p.product = o.product
JOIN sales_teams t ON t.sales_agent = o.sales_agent
"""

DEALS_WITH_ACCOUNTS_SQL = """
SELECT o.opportunity_id, o.deal_stage, o.close_value, o.account, a.sector, a.revenue,
       a.employees, a.office_location, a.subsidiary_of
FROM opportunities o JOIN accounts a ON a.account = o.account
"""

HEAVY_ACCOUNTS_SQL = """
WITH t AS (SELECT count(*) AS total FROM opportunities), a AS (SELECT account, count(*) AS lines FROM accounts GROUP BY account),
     d AS (SELECT account, count(*) AS deals FROM opportunities WHERE account IS NOT NULL GROUP BY account)
SELECT d.account, d.deals, CAST(CAST((20000 * d.deals + t.total) // (2 * t.total) AS DOUBLE) / 100 AS DECIMAL(38,2)) AS pct,
       d.deals * coalesce(a.lines, 0) AS joined_rows
FROM t, d LEFT JOIN a ON a.account = d.account WHERE 100 * d.deals >= t.total
"""

DEAL_STAGE_SHARE_SQL = """
WITH s AS (SELECT deal_stage, count(*) AS deals FROM opportunities GROUP BY deal_stage),
     t AS (SELECT count(*) AS total FROM opportunities)
SELECT s.deal_stage, s.deals,
       CAST(CAST((20000 * s.deals + t.total) // (2 * t.total) AS DOUBLE) / 100 AS DECIMAL(38,2)) AS pct
FROM s, t
"""

OWNERSHIP_REVENUE_SQL = """
WITH RECURSIVE company AS (
  SELECT account AS name FROM accounts WHERE account IS NOT NULL
  UNION SELECT subsidiary_of FROM accounts WHERE subsidiary_of IS NOT NULL),
owned AS (SELECT DISTINCT account AS child, subsidiary_of AS parent FROM accounts WHERE subsidiary_of <> account),
link AS (SELECT child AS x, parent AS y FROM owned UNION SELECT parent, child FROM owned),
reach AS (SELECT name AS start, name AS found FROM company
  UNION SELECT reach.start, link.y FROM reach JOIN link ON link.x = reach.found),
member AS (SELECT start AS name, min(found) AS grp FROM reach GROUP BY start),
top AS (
  SELECT grp, coalesce(min(name) FILTER (WHERE name NOT IN (SELECT child FROM owned)), min(name)) AS top_company,
         count(*) AS companies
  FROM member GROUP BY grp),
won AS (
  SELECT grp, count(DISTINCT opportunity_id) AS deals, sum(close_value) AS revenue
  FROM opportunities JOIN member ON member.name = account WHERE deal_stage = 'Won' GROUP BY grp)
SELECT top_company, companies, coalesce(deals, 0) AS deals, CAST(revenue AS DECIMAL(24,2)) AS revenue
FROM top LEFT JOIN won USING (grp)
"""

AGENT_QUARTER_SCORECARD_SQL = """
WITH score AS (
  SELECT CAST(date_trunc('quarter', close_date) AS DATE) AS quarter, sales_agent, manager, regional_office,
         count(*) FILTER (WHERE deal_stage = 'Won') AS won, count(*) FILTER (WHERE deal_stage = 'Lost') AS lost,
         CAST(coalesce(sum(close_value) FILTER (WHERE deal_stage = 'Won'), 0) AS DECIMAL(24,2)) AS revenue
  FROM opportunities JOIN sales_teams USING (sales_agent)
  WHERE deal_stage IN ('Won', 'Lost') AND close_date IS NOT NULL GROUP BY ALL)
SELECT s.quarter, s.sales_agent, s.manager, s.regional_office, s.won, s.lost,
       CAST(((20000 * s.won + s.won + s.lost) // (2 * (s.won + s.lost))) / 100 AS DECIMAL(38,2)) AS win_rate_pct,
       s.revenue, CAST(s.revenue - p.revenue AS DECIMAL(25,2)) AS revenue_change,
       CAST(1 + (SELECT count(*) FROM score o WHERE o.quarter = s.quarter AND o.regional_office = s.regional_office
                 AND o.revenue > s.revenue) AS INTEGER) AS office_rank
FROM score s LEFT JOIN score p ON p.sales_agent = s.sales_agent AND p.quarter = s.quarter - INTERVAL 3 MONTH
"""
