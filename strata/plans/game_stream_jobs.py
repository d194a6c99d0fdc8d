"""Jobs that run the game stream over a folder's message table and report on its sinks.

The stream reads the folder's ``game_messages`` table as a file topic from the earliest
offset, runs until all available input is consumed and leaves its sinks in a fresh folder
below the checkpoint root. Every report runs the stream over the messages as they are now; to read
several reports from one run, call ``ingest`` once and pass its sinks' tables on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans import game_feed
from strata.schemas import DETAIL_COLUMNS
from strata.sources.messages import Topic, publish
from strata.streaming.game_stream import (
    StreamSinks,
    category_batch_table,
    committed_offsets,
    detail_table,
    recovered_rows,
    reject_table,
    run_stream,
)
from strata.streaming.recovery import recover_rejects
from strata.streaming.resends import SendTable
from strata.streaming.state import KeyedTable
from strata.tables import read_table, table_path
from strata.workspace import fresh_folder, is_directory


def message_topic(spark: SparkSession, root: str, name: str = "game_messages") -> Topic:
    """The folder's message table as a file topic (a directory of files, or one file)."""
    path = table_path(root, name)
    if not is_directory(spark, path):
        head, tail = path.rsplit("/", 1)
        path = f"{head}/{tail.replace('.', '[.]')}"
    return Topic(kind="files", path=path)


def ingest(spark: SparkSession, root: str, mode: str = "game") -> StreamSinks:
    """Run the stream job over the folder's messages until all are consumed."""
    sinks = StreamSinks(fresh_folder(spark, f"stream-{mode}"))
    run_stream(spark, message_topic(spark, root), sinks, mode=mode)
    return sinks


def run_game_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    return detail_table(spark, ingest(spark, root))


def run_category_batch_agg(spark: SparkSession, root: str) -> DataFrame:
    return category_batch_table(spark, ingest(spark, root))


def run_category_totals(spark: SparkSession, root: str) -> DataFrame:
    return game_feed.category_aggregate(detail_table(spark, ingest(spark, root)))


def run_processed_count(spark: SparkSession, root: str) -> DataFrame:
    return game_feed.processed_count(detail_table(spark, ingest(spark, root)))


def run_count_by_tier(spark: SparkSession, root: str) -> DataFrame:
    return game_feed.count_by_tier(detail_table(spark, ingest(spark, root)))


def run_tier_share(spark: SparkSession, root: str) -> DataFrame:
    return game_feed.tier_share(detail_table(spark, ingest(spark, root)))


def run_casino_tier_counts(spark: SparkSession, root: str) -> DataFrame:
    return game_feed.casino_tier_counts(detail_table(spark, ingest(spark, root)))


def run_latest_batch_rows(spark: SparkSession, root: str) -> DataFrame:
    return game_feed.latest_batch_rows(category_batch_table(spark, ingest(spark, root)))


def run_detail_surrogate_ids(spark: SparkSession, root: str) -> DataFrame:
    return ingest(spark, root).read_detail(spark).select("kafka_partition", "kafka_offset", "id")


def run_committed_offsets(spark: SparkSession, root: str) -> DataFrame:
    return committed_offsets(ingest(spark, root).read_ledger(spark))


def run_message_source_scan(spark: SparkSession, root: str) -> DataFrame:
    sinks = ingest(spark, root, mode="raw")
    return sinks.read_raw(spark).select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def run_game_stream_rejects(spark: SparkSession, root: str) -> DataFrame:
    return reject_table(spark, ingest(spark, root))


def run_reject_replay(spark: SparkSession, root: str) -> DataFrame:
    """The messages that come back from quarantine once their rtp is read in other formats too."""
    sinks = ingest(spark, root)
    recover_rejects(spark, sinks)
    return recovered_rows(spark, sinks).select(*DETAIL_COLUMNS)


def offers_table(path: str) -> KeyedTable:
    """What each casino offers now."""
    return KeyedTable(path, ["casino", "game"], game_feed.current_offers)


def hours_table(path: str) -> KeyedTable:
    """Detail rows of each game category by the hour of their message."""
    return KeyedTable(path, ["hour_start", "game_category"], game_feed.category_hours)


def _kept_up_to_date(spark: SparkSession, root: str, table: KeyedTable | SendTable) -> DataFrame:
    table.update(spark, message_topic(spark, root))
    return table.read(spark, read_table(spark, root, "game_messages"))


def run_current_game_offers(spark: SparkSession, root: str) -> DataFrame:
    return _kept_up_to_date(spark, root, offers_table(fresh_folder(spark, "offers")))


def run_category_hourly_agg(spark: SparkSession, root: str) -> DataFrame:
    return _kept_up_to_date(spark, root, hours_table(fresh_folder(spark, "hours")))


def run_topic_without_resends(spark: SparkSession, root: str) -> DataFrame:
    return _kept_up_to_date(spark, root, SendTable(fresh_folder(spark, "sends")))


def publish_catalog_file(spark: SparkSession, path: str, cycles: int = 1) -> DataFrame:
    """Publish the messages of a catalog CSV file to a fresh file topic and return them; without its header it fails."""
    messages = game_feed.catalog_messages(game_feed.catalog_from_csv(spark, path), cycles=cycles)
    publish(messages, Topic(kind="files", path=fresh_folder(spark, "topic")))
    return messages


def run_catalog_to_sinks(spark: SparkSession, root: str, cycles: int = 1) -> DataFrame:
    """Publish the catalog, consume the topic with the stream job and return its detail table."""
    topic = Topic(kind="files", path=fresh_folder(spark, "topic"))
    publish(game_feed.catalog_messages(read_table(spark, root, "game_catalog"), cycles=cycles), topic)
    sinks = StreamSinks(fresh_folder(spark, "stream-game"))
    run_stream(spark, topic, sinks)
    return detail_table(spark, sinks)


# ---- the same results stated in SQL (DuckDB dialect), for tests --------------------------

COMMITTED_OFFSETS_SQL = """
SELECT topic, "partition", max("offset") + 1 AS next_offset, count(DISTINCT "offset") AS messages
FROM game_messages GROUP BY topic, "partition"
"""

MESSAGE_SOURCE_SCAN_SQL = """
SELECT DISTINCT "key", "value", topic, "partition", "offset", "timestamp", "timestampType" FROM game_messages
"""

TOPIC_WITHOUT_RESENDS_SQL = """
WITH m AS (SELECT DISTINCT * FROM game_messages),
s AS (SELECT *, "key" IS NULL OR "value" IS NULL
        OR coalesce("offset" - lag("offset") OVER (PARTITION BY topic, "partition", "key", "value" ORDER BY "offset") > 100, true) AS begins FROM m),
c AS (SELECT *, sum(begins::INT) OVER (PARTITION BY topic, "partition", "key", "value" ORDER BY "offset") AS send FROM s)
SELECT "partition" AS kafka_partition, min("offset") AS kafka_offset, "key", "value", arg_min("timestamp", "offset") AS "timestamp",
  count(*) AS copies FROM c GROUP BY topic, "partition", "key", "value", send
"""

DETAIL_SURROGATE_IDS_SQL = (
    "WITH " + game_feed.DETAIL_CTE
    + " SELECT kafka_partition, kafka_offset, (CAST(kafka_partition AS BIGINT) << 48) | kafka_offset AS id FROM detail"
)

CATALOG_PUBLISH_SQL = (
    "WITH r AS (SELECT *, row_number() OVER (ORDER BY line_no) - 1 AS s FROM game_catalog) "
    "SELECT CAST(s // 50 AS BIGINT) AS tick, CAST(s % 50 AS INTEGER) AS i, "
    "CAST(s // 50 AS VARCHAR) || '-' || CAST(s % 50 AS VARCHAR) AS key, line_no, "
    "CAST(json_object("
    + ", ".join(f"'{f}', NULLIF({f}, '')" for f in game_feed.GAME_FIELDS)
    + ") AS VARCHAR) AS value FROM r"
)
