"""Messages that were sent again count once, however they arrive."""

import datetime
import os

import pytest

from strata.plans import game_stream_jobs
from strata.schemas import MESSAGE_ENVELOPE
from strata.sources.messages import Topic
from strata.streaming.resends import SendTable
from strata.workspace import fresh_folder
from tests.oracle import assert_same, duck

START = datetime.datetime(2026, 3, 1)


def test_chains_of_resends_across_batches(spark):
    # Made-up messages: (partition, offset, key, value).
    sent = [(0, 0, b"a", b"x"), (0, 3, b"a", b"x"), (0, 6, b"a", b"x"), (0, 10, b"a", b"x"), (0, 5, b"a", b"y"), (1, 1, b"a", b"x"),
            (0, 1, None, b"x"), (0, 2, None, b"x"), (0, 7, b"n", None), (0, 8, b"n", None)]
    rows = [(key, value, "t", part, offset, START + datetime.timedelta(seconds=offset), 0) for part, offset, key, value in sent]
    folder = fresh_folder(spark, "test-topic")
    table, topic = SendTable(fresh_folder(spark, "test-sends"), reach=3), Topic(kind="files", path=folder)
    for batch in (rows[2:], rows[1:4], rows[:2]):  # the newest first, some twice
        spark.createDataFrame(batch, MESSAGE_ENVELOPE).write.mode("append").parquet(folder)
        table.update(spark, topic)
    found = table.read(spark, spark.createDataFrame(rows, MESSAGE_ENVELOPE)).collect()
    assert all(row.timestamp == START + datetime.timedelta(seconds=row.kafka_offset) for row in found)
    plain = lambda value: value and bytes(value)
    assert sorted((r.kafka_partition, r.kafka_offset, plain(r.key), plain(r.value), r.copies) for r in found) == [
        (0, 0, b"a", b"x", 3), (0, 1, None, b"x", 1), (0, 2, None, b"x", 1), (0, 5, b"a", b"y", 1), (0, 7, b"n", None, 1),
        (0, 8, b"n", None, 1), (0, 10, b"a", b"x", 1), (1, 1, b"a", b"x", 1),
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    assert_same(game_stream_jobs.run_topic_without_resends(spark, root), duck(root), game_stream_jobs.TOPIC_WITHOUT_RESENDS_SQL)
