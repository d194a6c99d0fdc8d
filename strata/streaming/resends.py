"""A topic without the messages that its producer sent again for lack of an acknowledgement.

A resend has the key and the value of a message shortly before it in its partition. The stream sums up equal messages in
blocks of offsets so short that all of one block belong together. Its state for each block has a fixed size, however often
a message is repeated, and does not depend on the order of arrival. Blocks next to each other are joined when the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.streaming.state import KeyedTable

_SENT = ["topic", "partition", "key", "value"]


def resend_blocks(messages: DataFrame, reach: int = 100) -> DataFrame:
    """Equal messages of each block of ``reach + 1`` offsets. A message without key or value has a negative block of its own."""
    alone = F.col("key").isNull() | F.col("value").isNull()
    block = F.when(alone, -1 - F.col("offset")).otherwise(F.floor(F.col("offset") / (reach + 1))).cast("bigint")
    return messages.groupBy(*_SENT, block.alias("block")).agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.min_by("timestamp", "offset").alias("timestamp"), F.count("*").alias("copies"),
    )


def sends(blocks: DataFrame, reach: int = 100) -> DataFrame:
    """One row per send: its first message, and ``copies`` counts it and its resends.

    A message is a resend if the same key and value stand at most ``reach`` offsets before it; that one may be a resend itself.
    """
    in_order = Window.partitionBy(*_SENT).orderBy("block")
    gap = F.col("first_offset") - F.lag("last_offset").over(in_order)
    begins = F.coalesce(gap > reach, F.lit(True)).cast("int")
    numbered = blocks.where("block >= 0").withColumn("_begins", begins).withColumn("_send", F.sum("_begins").over(in_order))
    joined = numbered.groupBy(*_SENT, "_send").agg(
        F.min_by("timestamp", "first_offset").alias("timestamp"), F.min("first_offset").alias("first_offset"), F.sum("copies").alias("copies")
    )
    return joined.drop("_send").unionByName(blocks.where("block < 0").drop("block", "last_offset")).select(
        F.col("partition").alias("kafka_partition"), F.col("first_offset").alias("kafka_offset"), "key", "value", "timestamp", "copies"
    )


class SendTable:
    """The sends of a topic, kept up to date by a stream. ``reach`` is fixed when the table is first filled."""

    def __init__(self, path: str, reach: int = 100):
        self.reach = reach
        self.blocks = KeyedTable(path, [*_SENT, "block"], lambda messages: resend_blocks(messages, reach))

    def update(self, spark: SparkSession, topic, **options):
        """Consume the topic from where the table stands; ``options`` are those of ``KeyedTable.update``."""
        return self.blocks.update(spark, topic, **options)

    def read(self, spark: SparkSession, messages: DataFrame) -> DataFrame:
        return sends(self.blocks.read(spark, messages), self.reach)
