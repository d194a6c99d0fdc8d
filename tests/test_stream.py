import datetime
import os
import re

import pytest
from pyspark.sql import functions as F

from strata.plans import game_feed, game_stream_jobs
from strata.schemas import DETAIL_COLUMNS
from strata.sources.messages import Topic
from strata.workspace import fresh_folder
from tests.oracle import assert_rows_equal, assert_same, duck

FIXED = datetime.datetime(2026, 1, 1, 12, 0, 0)


def _clock():
    return F.lit(FIXED).cast("timestamp")


@pytest.fixture(scope="module")
def messages(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.001", "game_messages.parquet"))


def _deliver(rows, folder):
    rows.repartition(3).write.mode("append").parquet(folder)


class Stop(RuntimeError):
    """Raised between two writes of a batch."""


def _stop_once(step):
    stops = []

    def hook(name, batch_id):
        if name == step and not stops:
            stops.append(batch_id)
            raise Stop(f"after {name} of batch {batch_id}")

    return hook, stops


@pytest.mark.parametrize("table", [game_stream_jobs.offers_table, game_stream_jobs.hours_table])
def test_keyed_tables_do_not_depend_on_arrival_or_restarts(spark, messages, table):
    """Newest messages first, in several batches, some twice, with a stop after a write."""
    folder = fresh_folder(spark, "test-topic")
    kept = table(fresh_folder(spark, "test-table"))
    assert kept.read(spark, messages).count() == 0
    topic = Topic(kind="files", path=folder, max_per_trigger=2)
    _deliver(messages.where("offset % 3 = 2").orderBy(F.desc("timestamp")), folder)
    hook, stops = _stop_once("rows_written")
    with pytest.raises(Exception, match="after"):
        kept.update(spark, topic, on_step=hook)
    _deliver(messages.where("offset % 3 > 0"), folder)
    kept.update(spark, topic, on_step=hook)
    _deliver(messages.where("offset % 3 < 2"), folder)
    kept.update(spark, topic)
    got = [tuple(r) for r in kept.read(spark, messages).collect()]
    want = [tuple(r) for r in kept.summarise(messages.distinct()).collect()]
    assert stops == [0] and len(want) > 10
    assert_rows_equal(got, want, kept.read(spark, messages).columns)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (game_stream_jobs.run_game_stream_rejects, game_feed.REJECTS_SQL),
    (game_stream_jobs.run_current_game_offers, game_feed.CURRENT_OFFERS_SQL),
    (game_stream_jobs.run_category_hourly_agg, game_feed.CATEGORY_HOURS_SQL),
])
def test_stream_tables_match_sql(spark, data_dir, folder, job, sql):
    root = os.path.join(data_dir, folder)
    assert_same(job(spark, root), duck(root), sql)


def test_stream_ingest_equals_batch_on_odd_rows(spark, odd_dir):
    from strata.plans import game_stream_jobs

    got = [tuple(r) for r in game_stream_jobs.run_game_stream_ingest(spark, odd_dir).collect()]
    want = [tuple(r) for r in game_feed.run_stream_batch_equivalence(spark, odd_dir).collect()]
    assert_rows_equal(got, want, DETAIL_COLUMNS)
    offsets = game_stream_jobs.run_committed_offsets(spark, odd_dir).collect()
    msgs = spark.read.parquet(os.path.join(odd_dir, "game_messages.parquet"))
    assert sum(r.messages for r in offsets) == msgs.select("topic", "partition", "offset").distinct().count()


def test_catalog_to_sinks_repeats_each_line_per_cycle(spark, data_dir):
    from strata.plans import game_stream_jobs

    root = os.path.join(data_dir, "sf0.001")
    once = game_stream_jobs.run_catalog_to_sinks(spark, root, cycles=1)
    twice = game_stream_jobs.run_catalog_to_sinks(spark, root, cycles=2)
    cols = [c for c in DETAIL_COLUMNS if c not in ("kafka_offset", "kafka_partition")]
    a = once.groupBy(*cols).count().withColumnRenamed("count", "a")
    b = twice.groupBy(*cols).count().withColumnRenamed("count", "b")
    assert once.count() > 0 and twice.count() == 2 * once.count()
    assert twice.select("kafka_partition", "kafka_offset").distinct().count() == twice.count()
    # Every line's row appears exactly twice as often (NULL-safe comparison of all columns).
    pairs = a.alias("x").join(b.alias("y"), [F.col(f"x.{c}").eqNullSafe(F.col(f"y.{c}")) for c in cols], "full")
    assert pairs.count() == a.count() == b.count()
    assert pairs.where(F.col("b") != 2 * F.col("a")).count() == 0
