import collections
import math
import os

import pytest
from pyspark.sql import functions as F

from strata.functions import game as G
from strata.plans import game_feed
from tests import brute_force as ref
from tests.oracle import assert_rows_equal


def _msgs(root):
    return os.path.join(root, "game_messages.parquet")


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_decode_messages_matches_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    got = [tuple(r) for r in game_feed.run_decode_messages(spark, root).collect()]
    want = []
    for m in ref.messages(_msgs(root)):
        d = ref.decode(m["value"]) or {f: None for f in ref.FIELDS}
        want.append(tuple(d[f] for f in ref.FIELDS) + (m["offset"], m["partition"]))
    assert_rows_equal(got, want, ref.FIELDS + ["kafka_offset", "kafka_partition"])


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_typed_fields_and_tiers_match_reference(spark, request, which):
    root = request.getfixturevalue(which)
    typed = [tuple(r) for r in game_feed.run_typed_game_fields(spark, root).collect()]
    tiers = [tuple(r)[:4] for r in game_feed.run_risk_tiers(spark, root).collect()]
    want_typed, want_tiers = [], []
    for m in ref.messages(_msgs(root)):
        d = ref.decode(m["value"]) or {f: None for f in ref.FIELDS}
        rtp = ref.to_double(d["rtp"])
        want_typed.append((m["partition"], m["offset"], rtp, ref.to_double(d["min_bet"]), ref.to_double(d["max_win"]),
                           ref.to_double(d["max_multiplier"]), ref.to_int(d["release_year"]),
                           ref.to_flag(d["mobile_compatible"])))
        want_tiers.append((m["partition"], m["offset"], rtp, d["volatility"]))
    assert_rows_equal(typed, want_typed, list(range(8)))
    assert_rows_equal(tiers, want_tiers, list(range(4)))


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_batch_detail_matches_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    detail = game_feed.run_stream_batch_equivalence(spark, root)
    got = [tuple(r) for r in detail.drop(detail.columns[13]).collect()]
    assert_rows_equal(got, ref.detail(_msgs(root)), list(range(15)))


@pytest.mark.parametrize("rtp,volatility,expected", [
    (None, "low", "unknown"), (94.99, "low", "high"), (95.0, "low", "medium"), (97.0, " Very Low\t", "low"),
    (96.99, "low", "medium"), (97.5, "HIGH", "high"), (97.5, None, "medium"), (96.0, "very high", "high"),
    (float("nan"), "low", "medium"),
])
def test_risk_tier_of_worked_cases(spark, rtp, volatility, expected):
    row = spark.createDataFrame([(rtp, volatility)], "rtp double, volatility string")
    assert row.select(G.risk_tier("rtp", "volatility")).first()[0] == expected


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).collect()[0].r


@pytest.mark.parametrize("text,expected", [
    ("96", 96.0), (" 96.5 ", 96.5), ("\t96.5\n", 96.5), ("1e3", 1000.0), ("-.5", -0.5), ("96,5", None),
    ("96.5%", None), ("n/a", None), ("5000x", None), ("x5000", None), ("", None), (None, None), ("Infinity", None),
])
def test_lenient_double(spark, text, expected):
    assert _one(spark, G.lenient_double, text) == expected


def test_lenient_double_nan(spark):
    assert math.isnan(_one(spark, G.lenient_double, "NaN"))


@pytest.mark.parametrize("text,expected", [
    ("2019", 2019), ("2019.7", 2019), (" 2019.0 ", 2019), ("1e3", None), ("99999999999", None),
    ("unknown", None), ("2019.", None), ("-5", -5), (None, None),
])
def test_lenient_int(spark, text, expected):
    assert _one(spark, G.lenient_int, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("True", True), ("true", True), ("1", True), ("TRUE", False), ("yes", False), (" true", False), (None, None),
])
def test_parse_flag(spark, text, expected):
    assert _one(spark, G.parse_flag, text) == expected


@pytest.mark.parametrize("rtp,vol,expected", [
    (None, "Low", "unknown"), (94.99, "Low", "high"), (95.0, "Low", "medium"), (96.99, "Low", "medium"),
    (97.0, "\tVery Low", "low"), (99.0, "High", "high"), (99.0, None, "medium"), (float("nan"), "Low", "medium"),
    (float("nan"), "High", "high"), (98.0, "very  low", "medium"), (98.0, " LOW ", "low"),
])
def test_risk_tier(spark, rtp, vol, expected):
    df = spark.createDataFrame([(rtp, vol)], "rtp double, vol string")
    assert df.select(G.risk_tier(F.col("rtp"), F.col("vol"))).collect()[0][0] == expected


def test_decode_drops_bad_messages(spark):
    # Made-up messages for the test: broken, empty, wrong key case, not an object, not UTF-8.
    values = [b'{"casino": "A", "rtp": "97"}', b'{"casino": "A", "rt', b"", None, b'{"Casino": "A"}', b'["x"]',
              b'\xff{"casino": "A"}', b'{"casino": "A", "rtp": 97.5, "extra": 1}']
    df = spark.createDataFrame([(v,) for v in values], "value binary")
    got = [r.j.casino for r in df.select(G.decode_game_json(F.col("value")).alias("j")).collect()]
    assert got == ["A", None, None, None, None, None, None, "A"]
    rtp = df.select(G.decode_game_json(F.col("value")).rtp.alias("r")).collect()[-1].r
    assert rtp == "97.5"


def test_replay_ticks_small(spark):
    cat = spark.createDataFrame([(5,), (9,), (7,)], "line_no long")
    got = [(r.key, r.line_no) for r in game_feed.replay_ticks(cat, cycles=2, per_tick=2).orderBy("tick", "i").collect()]
    assert got == [("0-0", 5), ("0-1", 7), ("1-0", 9), ("1-1", 5), ("2-0", 7), ("2-1", 9)]


def test_catalog_messages_encode_nulls_and_keep_text(spark, sf001):
    import json
    msgs = game_feed.run_replay_ticks(spark, sf001)
    n = spark.read.parquet(os.path.join(sf001, "game_catalog.parquet")).count()
    assert msgs.count() == 3 * n and msgs.select("tick", "i").distinct().count() == 3 * n
    cat = spark.read.parquet(os.path.join(sf001, "game_catalog.parquet"))
    values = game_feed.catalog_messages(cat).select("line_no", "value").collect()
    rows = {r["line_no"]: r for r in (x.asDict() for x in cat.collect())}
    for r in values:
        obj = json.loads(r.value)
        assert list(obj) == ref.FIELDS
        src = rows[r.line_no]
        assert all(obj[f] == (src[f] if src[f] not in ("", None) else None) for f in ref.FIELDS)


def test_detail_aggregates(spark):
    detail = spark.createDataFrame(
        [("slots", 97.0, None, "low"), ("slots", 99.0, None, "low"), ("live", float("nan"), 10.0, "high"),
         ("live", 96.0, 30.0, "medium")],
        "game_category string, rtp double, max_win double, risk_tier string",
    )
    agg = {r.game_category: r for r in game_feed.category_aggregate(detail).collect()}
    assert agg["slots"].event_count == 2 and agg["slots"].avg_rtp == 98.0 and agg["slots"].avg_max_win is None
    assert math.isnan(agg["live"].avg_rtp) and agg["live"].avg_max_win == 20.0
    share = {r.risk_tier: (r.rows, float(r.pct)) for r in game_feed.tier_share(detail).collect()}
    assert share == {"low": (2, 50.0), "high": (1, 25.0), "medium": (1, 25.0)}
    assert collections.Counter(game_feed.processed_count(detail.limit(0)).collect()[0]) == collections.Counter([0])


@pytest.mark.parametrize("text,expected", [
    ('{"casino":"a","rtp":96.50,"game":1E2,"provider":true}', ("a", "96.50", "1E2", "true")),
    ('{"casino":"7 \\"-5\\" 8","rtp":-3.10}', ('7 "-5" 8', "-3.10", None, None)),
    ("{'casino':'a'}", None), ('{"casino":"a"} trailing', None), ('{"casino":NaN}', None),
    ('{"casino":"a"},{"casino":"b"}', None), ('["a"]', None), ("", None), ('{"casino":"a"} ]', None),
    ('{"casino":"a"}] {"casino":"b"}', None), ('{"casino":"a","rtp":1} ]', None), (' {"casino":"a"}\n', ("a", None, None, None)),
])
def test_messages_are_read_as_strict_json(spark, text, expected):
    got = _one(spark, G.decode_game_json, text)
    assert (got.casino, got.rtp, got.game, got.provider) == (expected or (None,) * 4)
    once = G.with_game_json(spark.createDataFrame([(text.encode(),)], "value binary")).first().game_json
    assert once == (got if expected else None)
