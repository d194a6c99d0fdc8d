"""Merged account records, products bought together, and lines through series."""

import os
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from math import prod

import pytest

from strata.plans import account_records, bundles, stats
from strata.operators.linear_fit import linear_fit
from strata.schemas import CRM_DDL
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_golden_records_match_sql(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    assert_same(account_records.run_account_golden_records(spark, root), duck(root), account_records.GOLDEN_RECORDS_SQL)


def test_conflicting_lines_and_misspelt_sectors(spark):
    # Made-up companies.
    rows = [(f"c{i}", "technology", 2000, None, i, "Peru", None) for i in range(20)]
    rows += [("x", " Techology\t", 1990, None, 5, "Chile", None), ("x", None, 1991, None, 5, "Cuba", None), ("x", " ", 1991, None, None, "Chile", None)]
    rows += [("y", "technologies", None, None, None, None, None), ("y", "technologies", None, None, None, None, None)]
    found = {r.account: tuple(r)[1:] for r in account_records.golden_records(spark.createDataFrame(rows, CRM_DDL["accounts"])).collect()}
    assert len(found) == 22
    assert found["x"] == ("technology", 1991, None, 5, "Chile", None, 3, "year_established,office_location")
    assert found["y"] == ("technologies", None, None, None, None, None, 2, "")


def test_misspellings_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(5)
    words = Counter("".join(draw.choices("abé", k=draw.randint(1, 4))) for _ in range(900))
    words = {word: n**2 for word, n in words.items()}

    def apart(a, b):
        one_less = lambda long, short: any(long[:i] + long[i + 1:] == short for i in range(len(long)))
        return one_less(a, b) or one_less(b, a) or (len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1)

    want = {}
    for word, n in words.items():
        close = [other for other, m in words.items() if m >= 10 * n and apart(word, other)]
        if close:
            want[word] = min(close, key=lambda other: (-words[other], other.encode()))
    rows = spark.createDataFrame([(word,) for word, n in words.items() for _ in range(n)] + [(None,)], "w string")
    assert dict(map(tuple, account_records.likely_misspellings(rows, "w").collect())) == want and len(want) > 10


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bundles_equal_counts_of_all_sets(spark, data_dir, folder):
    deals = spark.read.parquet(os.path.join(data_dir, folder, "opportunities.parquet"))
    baskets = defaultdict(set)
    for deal in deals.where("deal_stage = 'Won' AND account IS NOT NULL").collect():
        baskets[deal.account].add(deal["product"])
    counts = Counter(chosen for basket in baskets.values() for k in range(1, len(basket) + 1) for chosen in combinations(sorted(basket), k))
    share = {chosen: n / len(baskets) for chosen, n in counts.items() if n * 20 >= len(baskets)}
    found = {tuple(r.products.split(",")): r for r in bundles.product_bundles(deals).collect()}
    assert set(found) == {chosen for chosen in share if len(chosen) > 1}
    for chosen, row in found.items():
        assert (row["size"], row.accounts, row.share) == (len(chosen), counts[chosen], share[chosen])
        assert row.lift == pytest.approx(share[chosen] / prod(share[one,] for one in chosen))
    assert bundles.product_bundles(deals.limit(0)).count() == 0


def test_lines_are_exact_up_to_the_limits(spark):
    top = 2**63 - 1
    series = {
        1: [(i, 10**9 + i % 3) for i in range(1000)], 2: [(0, -top - 1), (1, top), (2, top), (5, -top)], 3: [(4, 7)],
        4: [(i, -5) for i in range(9)], 5: [(-top - 1, 3), (top, 4), (0, top)], 6: [(i, 2 * i - 7) for i in range(50)],
    }
    rows = [(key, x, y) for key, points in series.items() for x, y in points] + [(6, None, 5), (6, 5, None)]
    found = {r.s: tuple(r)[1:] for r in linear_fit(spark.createDataFrame(rows, "s int, x long, y long"), "x", "y", ["s"]).collect()}
    assert found[3] == (1, None, None, None) and found[4] == (9, 0.0, -5.0, None) and found[6] == (50, 2.0, -7.0, 1.0)
    for key in (1, 2, 5):
        points = series[key]
        mean_x, mean_y = (Fraction(sum(p[i] for p in points), len(points)) for i in (0, 1))
        common = sum((x - mean_x) * (y - mean_y) for x, y in points)
        spread_x, spread_y = sum((x - mean_x) ** 2 for x, _ in points), sum((y - mean_y) ** 2 for _, y in points)
        slope = common / spread_x
        assert found[key] == (len(points), float(slope), float(mean_y - slope * mean_x), float(common**2 / (spread_x * spread_y)))


def test_every_series_has_a_line(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    want = (
        "SELECT series_id, count(*) AS n, regr_slope(value, pos) AS slope, regr_intercept(value, pos) AS intercept FROM int_values "
        "GROUP BY series_id HAVING count(*) > 1 AND max(abs(value)) < 1000000"
    )
    found = stats.run_series_trend(spark, root)
    small = spark.read.parquet(f"{root}/int_values.parquet").groupBy("series_id").agg({"value": "max"}).count()
    assert found.count() == small
    con = duck(root)
    wanted = {row[0]: row[1:] for row in con.execute(want).fetchall()}
    for row in found.where("n > 1").collect():
        if row.series_id in wanted:
            assert (row.n, row.slope, row.intercept) == pytest.approx(wanted[row.series_id], rel=1e-6, abs=1e-6)
