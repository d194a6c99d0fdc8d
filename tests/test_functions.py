from decimal import Decimal

from pyspark.sql import functions as F

from strata.functions.game import empty_to_null, encode_game_json, message_key
from strata.functions.numeric import parent_or_self, percent_half_up, ratio_half_up, safe_ratio
from strata.plans import game_feed


def test_empty_to_null_keeps_white_space(spark):
    df = spark.createDataFrame([("",), (" ",), (None,), ("x",)], "v string")
    assert [r[0] for r in df.select(empty_to_null("v")).collect()] == [None, " ", None, "x"]


def test_percent_and_ratio_round_half_up_exactly(spark):
    df = spark.createDataFrame([(1, 32), (1, 8), (2, 3), (0, 5), (3, 0)], "a long, b long")
    got = [tuple(r) for r in df.select(percent_half_up("a", "b"), ratio_half_up("a", "b", 6)).collect()]
    assert got == [
        (Decimal("3.13"), Decimal("0.031250")), (Decimal("12.50"), Decimal("0.125000")),
        (Decimal("66.67"), Decimal("0.666667")), (Decimal("0.00"), Decimal("0.000000")), (None, None),
    ]


def test_safe_ratio_is_null_on_zero(spark):
    df = spark.createDataFrame([(7, 2), (7, 0), (None, 1)], "a long, b long")
    got = [r[0] for r in df.select(safe_ratio("a", "b")).collect()]
    assert got[0] == Decimal("3.5") and got[1] is None and got[2] is None


def test_parent_or_self_and_keys(spark):
    df = spark.createDataFrame([("A", None), ("B", "A")], "account string, subsidiary_of string")
    assert [r[0] for r in df.select(parent_or_self()).collect()] == ["A", "A"]
    k = spark.createDataFrame([(0, 0), (12, 49)], "tick long, i int").select(message_key("tick", "i")).collect()
    assert [r[0] for r in k] == ["0-0", "12-49"]


def test_json_encoding_keeps_text_and_nulls(spark):
    # Made-up catalog fields with non-ASCII text and surrounding spaces.
    df = spark.createDataFrame([(" Café ", "", None)], "casino string, game string, provider string")
    assert df.select(encode_game_json("casino", "game", "provider")).collect()[0][0] == \
        '{"casino":" Café ","game":null,"provider":null}'


def test_latest_batch_rows_orders_newest_first(spark):
    agg = spark.createDataFrame(
        [(b, c, 1, 97.0, None) for b in range(4) for c in ("b", "a", "c")],
        "batch_id long, game_category string, event_count long, avg_rtp double, avg_max_win double",
    )
    got = [(r.batch_id, r.game_category) for r in game_feed.latest_batch_rows(agg).collect()]
    assert got == [(3, "a"), (3, "b"), (3, "c"), (2, "a"), (2, "b"), (2, "c"), (1, "a"), (1, "b"), (1, "c"), (0, "a")]
    assert game_feed.latest_batch_rows(agg.limit(2)).count() == 2
    assert agg.select(F.count("*")).collect()[0][0] == 12


def test_rounding_stays_exact_for_large_totals(spark):
    # 10^6 of 2*10^10 + 1 is just below 0.005 %, and 10^12 over 10^12 + 1 just below 1.
    df = spark.createDataFrame([(10**6, 2 * 10**10 + 1), (10**12, 10**12 + 1)], "a long, b long")
    got = [tuple(r) for r in df.select(percent_half_up("a", "b"), ratio_half_up("a", "b", 6)).collect()]
    assert got[0][0] == Decimal("0.00")
    assert got[1] == (Decimal("100.00"), Decimal("1.000000"))
    near = spark.createDataFrame([(2 * 10**12 - 1, 2 * 10**12)], "a long, b long")
    assert near.select(ratio_half_up("a", "b", 6)).collect()[0][0] == Decimal("1.000000")
    below = spark.createDataFrame([(10**12 - 1, 2 * 10**12)], "a long, b long")
    assert below.select(ratio_half_up("a", "b", 6)).collect()[0][0] == Decimal("0.500000")
