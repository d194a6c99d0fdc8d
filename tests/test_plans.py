"""Physical-plan properties the jobs rely on for scale."""

import contextlib
import io
import os

from pyspark.sql import functions as F

from strata.operators.placement import write_bucketed
from strata.plans import crm, game_feed
from strata.workspace import fresh_database


def plan_of(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_game_chain_runs_without_python_workers(spark, sf001):
    for job in (game_feed.run_decode_messages, game_feed.run_typed_game_fields, game_feed.run_risk_tiers,
                game_feed.run_stream_batch_equivalence):
        plan = plan_of(job(spark, sf001))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_top_k_has_no_global_sort(spark, sf001):
    plan = plan_of(crm.run_top_account_groups(spark, sf001), "simple")
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan.lower()


def test_scans_are_pruned_and_filtered(spark, sf001):
    plan = plan_of(crm.run_deal_funnel(spark, sf001))
    assert "ReadSchema: struct<account:string,deal_stage:string,close_value:decimal(14,2)>" in plan
    assert "PushedFilters: [IsNotNull(account)]" in plan
    won = plan_of(crm.run_group_revenue(spark, sf001))
    assert "EqualTo(deal_stage,Won)" in won


def test_co_bucketed_join_needs_no_exchange(spark, sf001):
    db = fresh_database(spark, "plans")
    write_bucketed(spark.read.parquet(os.path.join(sf001, "opportunities.parquet")), f"{db}.o", "account", 4)
    write_bucketed(spark.read.parquet(os.path.join(sf001, "accounts.parquet")), f"{db}.a", "account", 4)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.table(f"{db}.o").join(spark.table(f"{db}.a"), "account").groupBy("deal_stage").count()
        plan = plan_of(joined, "simple")
        join_part = plan.split("SortMergeJoin", 1)[1]
        assert "SortMergeJoin" in plan and "Exchange hashpartitioning(account" not in join_part
        assert joined.select(F.sum("count")).collect()[0][0] > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
