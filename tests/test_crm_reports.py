import pytest
from pyspark.sql import functions as F

from strata.plans import crm
from tests.oracle import assert_same, duck

CASES = [
    ("run_account_groups", crm.ACCOUNT_GROUPS_SQL),
    ("run_deal_star_join", crm.DEAL_STAR_JOIN_SQL),
    ("run_deals_with_accounts", crm.DEALS_WITH_ACCOUNTS_SQL),
    ("run_deal_stage_share", crm.DEAL_STAGE_SHARE_SQL),
    ("run_ownership_revenue", crm.OWNERSHIP_REVENUE_SQL),
    ("run_agent_quarter_scorecard", crm.AGENT_QUARTER_SCORECARD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES)
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_report_matches_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_same(getattr(crm, job)(spark, root), duck(root), sql)


def test_funnel_and_office_counts_of_a_few_deals(spark):
    deals = spark.createDataFrame(
        [
            ("1", "A", "Won", "P", "Ann", 10), ("2", "A", "Won", "P", "Bo", None), ("3", "B", "Lost", "Q", "Ann", 0),
            ("4", None, "Won", "Q", "Ann", 5), ("5", "unknown", "Won", "no such", "Ann", 5),
        ],
        "opportunity_id string, account string, deal_stage string, product string, sales_agent string, close_value int",
    ).withColumn("close_value", F.col("close_value").cast("decimal(14,2)"))
    accounts = spark.createDataFrame([("A", None), ("B", None)], "account string, subsidiary_of string")
    products = spark.createDataFrame([("P", "X", 1), ("Q", "Y", 1)], "product string, series string, sales_price int")
    teams = spark.createDataFrame([("Ann", "M", "East"), ("Bo", "M", "West")], "sales_agent string, manager string, regional_office string")
    funnel = {row[0]: (row[1], float(row[2])) for row in crm.deal_funnel(deals, accounts).collect()}
    assert funnel == {"Won": (2, 10.0), "Lost": (1, 0.0)}
    counts = {tuple(row) for row in crm.office_series_counts(deals, products, teams).collect()}
    assert counts == {("East", "X", 1), ("West", "X", 1), ("East", "Y", 2)}


def test_group_revenue_edge_cases(spark):
    # A is the parent of B and B of C: one level only. Deal 1 appears twice.
    accounts = spark.createDataFrame(
        [("A", None), ("B", "A"), ("C", "B"), ("D", None)], "account string, subsidiary_of string"
    )
    opps = spark.createDataFrame(
        [
            ("1", "B", "Won", 10.0), ("1", "B", "Won", 10.0), ("2", "C", "Won", 5.0),
            ("3", "A", "won", 7.0), ("4", None, "Won", 1.0), ("5", "D", "Won", None),
        ],
        "opportunity_id string, account string, deal_stage string, close_value double",
    ).withColumn("close_value", F.col("close_value").cast("decimal(14,2)"))
    got = {r.group_name: (r.deals, r.revenue) for r in crm.group_revenue(opps, accounts).collect()}
    assert set(got) == {"A", "B", "D"}
    assert got["A"][0] == 1 and float(got["A"][1]) == 20.0
    assert got["B"][0] == 1 and float(got["B"][1]) == 5.0
    assert got["D"] == (1, None)
    top = crm.top_account_groups(opps, accounts).collect()
    assert [r.group_name for r in top] == ["A", "B", "D"]


def test_ownership_revenue_of_chains_and_circles(spark):
    # C belongs to B and B to A; X and Y own each other; Z owns itself.
    accounts = spark.createDataFrame(
        [("B", "A"), ("C", "B"), ("C", "B"), ("X", "Y"), ("Y", "X"), ("Z", "Z"), (None, None)], "account string, subsidiary_of string"
    )
    deals = spark.createDataFrame(
        [("1", "C", "Won", 5), ("1", "C", "Won", 5), ("2", "A", "Won", 1), ("3", "Y", "Won", None), ("4", "Z", "won", 9)],
        "opportunity_id string, account string, deal_stage string, close_value int",
    ).withColumn("close_value", F.col("close_value").cast("decimal(14,2)"))
    found = {tuple(row) for row in crm.ownership_revenue(deals, accounts).collect()}
    assert found == {("A", 3, 2, 11), ("X", 2, 1, None), ("Z", 1, 0, None)}
