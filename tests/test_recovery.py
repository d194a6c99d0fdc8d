"""Messages that come back from quarantine."""

import datetime
import os

import pytest

from strata.functions.game import reformatted_number
from strata.plans import game_feed, game_stream_jobs
from tests.oracle import assert_same, duck


def test_numbers_in_other_formats(spark):
    texts = {"96,5": "96.5", "96.5%": "96.5", " 96,5 % ": "96.5", "1,096.5": "1,096.5", "1,0,9": "1,0,9", "9%%": "9%", "n/a": "n/a", "": "", None: None}
    rows = spark.createDataFrame([(text,) for text in texts], "t string").select("t", reformatted_number("t"))
    assert dict(map(tuple, rows.collect())) == texts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    assert_same(game_stream_jobs.run_reject_replay(spark, root), duck(root), game_feed.REJECT_REPLAY_SQL)
