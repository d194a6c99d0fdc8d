import pytest

from strata.plans import game_feed as g
from strata.plans import game_stream_jobs as j
from tests.oracle import assert_same, duck

CASES = [
    (g.run_decode_messages, g.DECODE_MESSAGES_SQL),
    (g.run_typed_game_fields, g.TYPED_GAME_FIELDS_SQL),
    (g.run_risk_tiers, g.RISK_TIERS_SQL),
    (g.run_stream_batch_equivalence, g.DETAIL_ROWS_SQL),
    (j.run_game_stream_ingest, g.DETAIL_ROWS_SQL),
    (j.run_processed_count, g.PROCESSED_COUNT_SQL),
    (j.run_count_by_tier, g.COUNT_BY_TIER_SQL),
    (j.run_tier_share, g.TIER_SHARE_SQL),
    (j.run_casino_tier_counts, g.CASINO_TIER_COUNTS_SQL),
    (j.run_category_totals, g.CATEGORY_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_game_queries_match_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)
