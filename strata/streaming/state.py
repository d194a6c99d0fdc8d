"""Streams that remember: each message once, and tables with one up-to-date row for each key.

What a stream has to remember lies in Spark's state store, on RocksDB, so that it may outgrow the executors' memory. It is
part of the checkpoint: after a stop, the stream goes on where it was, with what it knew. How many parts the state has is
fixed by ``spark.sql.shuffle.partitions`` when the stream first starts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from strata.sources.messages import Topic, read_stream
from strata.workspace import path_exists

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def each_message_once(messages: DataFrame) -> DataFrame:
    """Drop messages that the stream has seen before, however long ago."""
    return messages.dropDuplicates(["topic", "partition", "offset"])


def replace_batch(rows: DataFrame, path: str) -> None:
    """Write one batch's rows, replacing whatever an earlier attempt wrote for that batch.

    Rows are dealt out anew for that, in files of even size however many parts the state has.
    """
    even = rows.hint("rebalance")
    even.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def start_stateful(spark: SparkSession, stream: DataStreamWriter, available_now: bool = True, processing_time: str | None = None):
    """Start a query with its state on RocksDB; with ``available_now``, return once it has consumed what there is.

    The session's own choice of a state store is as before afterwards.
    """
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        if available_now:
            stream = stream.trigger(availableNow=True)
        elif processing_time:
            stream = stream.trigger(processingTime=processing_time)
        query = stream.start()
    finally:
        spark.conf.set(_PROVIDER, before)
    if available_now:
        query.awaitTermination()
    return query


class KeyedTable:
    """A table below ``path`` with one row for each value of ``keys``, kept up to date by a stream.

    ``summarise`` turns messages into rows by one aggregation over ``keys``. Spark holds the aggregates as state; each batch
    writes the rows that it changed, and a reader takes the newest row of each key. A key that nothing new is heard of
    costs a batch nothing.
    """

    def __init__(self, path: str, keys: list[str], summarise: Callable[[DataFrame], DataFrame]):
        self.rows = f"{path}/rows"
        self.checkpoint = f"{path}/checkpoint"
        self.keys = keys
        self.summarise = summarise

    def update(
        self,
        spark: SparkSession,
        topic: Topic,
        on_step: Callable[[str, int], None] | None = None,
        available_now: bool = True,
        processing_time: str | None = None,
    ):
        """Consume the topic from where the table stands. ``on_step(name, batch_id)`` is called after each write."""

        def write(changed: DataFrame, batch_id: int) -> None:
            replace_batch(changed.withColumn("batch_id", F.lit(batch_id).cast("long")), self.rows)
            if on_step:
                on_step("rows_written", batch_id)

        changes = self.summarise(each_message_once(read_stream(spark, topic)))
        stream = changes.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", self.checkpoint)
        return start_stateful(spark, stream, available_now, processing_time)

    def read(self, spark: SparkSession, messages: DataFrame) -> DataFrame:
        """The table as it stands. ``messages`` gives the schema of a table that no batch has reached yet."""
        schema = self.summarise(messages.limit(0)).schema
        if not path_exists(spark, self.rows):
            return spark.createDataFrame([], schema)
        rows = spark.read.schema(StructType([*schema, StructField("batch_id", LongType())])).parquet(self.rows)
        others = [name for name in schema.names if name not in self.keys]
        newest = F.max_by(F.struct(*others), "batch_id").alias("_newest")
        return rows.groupBy(*self.keys).agg(newest).select(*self.keys, "_newest.*").select(*schema.names)
