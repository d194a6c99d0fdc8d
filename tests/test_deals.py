"""Keeping the deals table up to date and in order."""

import os

import pytest

from strata.operators.changes import apply_changes, read_parts, write_in_parts
from strata.operators.heavy_keys import heavy_keys, split_join
from strata.operators.reconciliation import differing_ranges, range_sums, reconcile_rows
from strata.plans import crm, deal_repair
from strata.workspace import fresh_database, fresh_folder
from tests.oracle import assert_same, duck

DEAL = "opportunity_id string, sales_agent string, product string, account string, deal_stage string"


def _files(spark, table):
    return {row[0] for row in spark.table(table).selectExpr("_metadata.file_path").distinct().collect()}


def test_changes_replace_only_the_parts_they_touch(spark):
    table = f"{fresh_database(spark, 'changes')}.deals"
    rows = [(f"id{i}", i) for i in range(200)] + [("id7", 70), ("id7", 70), (None, 5)]
    write_in_parts(spark.createDataFrame(rows, "id string, value int"), table, "id", parts=16)
    before = _files(spark, table)
    changes = spark.createDataFrame([(1, "id7"), (2, "new"), (2, "new"), (3, None)], "value int, id string")
    want = [row for row in rows if row[0] not in ("id7", None)] + [("id7", 1), ("new", 2), ("new", 2), (None, 3)]
    actions = apply_changes(spark, table, changes)
    assert sorted(map(tuple, actions.collect()), key=str) == [("id7", "updated"), ("new", "inserted"), (None, "updated")]
    assert sorted(map(tuple, read_parts(spark, table).collect()), key=str) == sorted(want, key=str)
    assert len(before & _files(spark, table)) >= len(before) - 3 > 0
    assert {row.action for row in apply_changes(spark, table, changes).collect()} == {"updated"}
    assert sorted(map(tuple, read_parts(spark, table).collect()), key=str) == sorted(want, key=str)
    after = _files(spark, table)
    assert apply_changes(spark, table, changes.limit(0)).count() == 0 and _files(spark, table) == after


def test_deals_are_repaired_only_where_one_name_fits(spark):
    # Made-up names; two accounts differ only in case.
    names = lambda column, *values: spark.createDataFrame([(v,) for v in values], f"{column} string")
    deals = [
        ("1", "Ann Lee", "Nimbus Pro", "Acme", "Won"), ("2", "ann LEE", "nimbus  pro", None, " won\n"),
        ("3", "Ann Lee", "Nimbus Pro", "ACME", "Closed Won"), ("4", None, "Nimbus", "twin", "Lost"), ("5", "Ann Lee", "Nimbus Pro", "TWIN", "Lost"),
    ]
    parts = names("product", "Nimbus Pro"), names("sales_agent", "Ann Lee"), names("account", "Acme", "Acme", "Twin", "TWIN")
    repaired = deal_repair.repair_deals(spark.createDataFrame(deals, DEAL), *parts)
    assert sorted(map(tuple, repaired.collect())) == [
        ("1", "Ann Lee", "Nimbus Pro", "Acme", "Won", "", "clean"),
        ("2", "Ann Lee", "Nimbus Pro", None, "Won", "", "repaired"),
        ("3", "Ann Lee", "Nimbus Pro", "Acme", "Closed Won", "deal_stage", "quarantined"),
        ("4", None, "Nimbus", "twin", "Lost", "product,sales_agent,account", "quarantined"),
        ("5", "Ann Lee", "Nimbus Pro", "TWIN", "Lost", "", "clean"),
    ]
    again = deal_repair.repair_deals(repaired.drop("problems", "status"), *parts)
    assert again.drop("status").exceptAll(repaired.drop("status")).count() == 0 and again.where("status = 'repaired'").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repaired_deals_match_sql(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    assert_same(deal_repair.run_deal_repair(spark, root), duck(root), deal_repair.DEAL_REPAIR_SQL)


def test_copies_are_compared_only_where_they_differ(spark):
    rows = [(f"id{i}", i, None) for i in range(3000)] + [("twice", 1, 2), ("twice", 1, 2), (None, 0, 0)]
    schema = "id string, a int, b int"
    changed = {"id5": ("id5", None, 5), "twice": ("twice", 2, 1)}  # NULL and value have changed places
    other = [changed.get(row[0], row) for row in rows if row[0] != "id9"][:-2] + [("new", 1, 1), (None, 0, 0)]
    source, target = spark.createDataFrame(rows, schema), spark.createDataFrame(other[::-1], schema)
    found = {row.id: tuple(row)[1:] for row in reconcile_rows(source, target, "id").collect()}
    assert found == {"id5": ("changed", 1, 1), "id9": ("lost", 1, 0), "twice": ("changed", 2, 1), "new": ("added", 0, 1)}
    assert differing_ranges(range_sums(source, "id"), range_sums(target, "id")).count() == 4
    assert reconcile_rows(source, source.repartition(5), "id").count() == 0


def test_a_heavy_key_is_split_and_joined_whole(spark):
    facts = spark.createDataFrame([("hot", i) for i in range(500)] + [(f"k{i}", i) for i in range(400)] + [(None, 1)] * 100, "k string, v int")
    listed = spark.createDataFrame([("hot", "x"), ("hot", "y"), ("k1", "z"), (None, "n")], "k string, w string")
    heavy = heavy_keys(facts, "k", 0.5)
    assert [(row.k, row.n, str(row.pct)) for row in heavy.collect()] == [("hot", 500, "50.00")]
    assert heavy_keys(facts, "k", 0.501).count() == 0 and heavy_keys(facts.limit(0), "k", 0.1).count() == 0
    got, want = split_join(facts, listed, "k", heavy), facts.join(listed, "k")
    assert got.count() == want.count() == 1001 and got.exceptAll(want.select(*got.columns)).count() == 0


def test_joined_deals_lie_in_even_parts(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    deals, accounts = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("opportunities", "accounts"))
    path = fresh_folder(spark, "even-parts")
    report = crm.heavy_account_join(deals, accounts, path)
    assert_same(report.drop("parts_used"), duck(root), crm.HEAVY_ACCOUNTS_SQL)
    assert report.where("parts_used < 16").count() == 0
    written = spark.read.parquet(path)
    sizes = [row["count"] for row in written.groupBy("part").count().collect()]
    assert len(sizes) == 16 and max(sizes) <= 1.2 * sum(sizes) / 16
    assert_same(written.drop("part"), duck(root), crm.DEALS_WITH_ACCOUNTS_SQL)
