import pytest

from strata.plans import game_feed, game_stream_jobs, warehouse
from tests.oracle import assert_same, duck

CASES = [
    (game_feed.run_replay_ticks, game_feed.REPLAY_TICKS_SQL),
    (game_stream_jobs.run_committed_offsets, game_stream_jobs.COMMITTED_OFFSETS_SQL),
    (game_stream_jobs.run_message_source_scan, game_stream_jobs.MESSAGE_SOURCE_SCAN_SQL),
    (game_stream_jobs.run_detail_surrogate_ids, game_stream_jobs.DETAIL_SURROGATE_IDS_SQL),
    (warehouse.run_bucketed_tables, warehouse.BUCKETED_TABLES_SQL),
    (warehouse.run_warehouse_rekey, warehouse.WAREHOUSE_REKEY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES)
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)
