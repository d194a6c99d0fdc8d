"""Message topics: read as a stream or a batch, and publish keyed messages.

A topic is either a Kafka topic (the ``kafka`` source and sink, when its connector is on
the classpath) or a folder of landed envelope files in Parquet with the same columns the
Kafka source delivers: ``key, value, topic, partition, offset, timestamp, timestampType``.
Jobs are written against the envelope, so either transport serves them unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import SparkSession

from strata.operators.ordinal import ordinal_within
from strata.schemas import MESSAGE_ENVELOPE
from strata.workspace import path_exists

ENVELOPE_COLUMNS = [f.name for f in MESSAGE_ENVELOPE.fields]


@dataclass
class Topic:
    """Where a topic's messages live.

    ``kind`` is ``"kafka"`` (``bootstrap`` servers and topic ``name``) or ``"files"``
    (``path``: a folder or glob of Parquet envelope files). ``max_per_trigger`` bounds a
    micro-batch: offsets for Kafka, files for a folder.
    """

    kind: str
    name: str = "game-feed"
    path: str | None = None
    bootstrap: str | None = None
    options: dict = field(default_factory=dict)
    max_per_trigger: int | None = None

    def _kafka_options(self) -> dict:
        opts = {"kafka.bootstrap.servers": self.bootstrap, "subscribe": self.name, "startingOffsets": "earliest"}
        if self.max_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(self.max_per_trigger)
        opts.update(self.options)
        return opts


def read_stream(spark: SparkSession, topic: Topic) -> DataFrame:
    """The topic as a streaming DataFrame of envelope rows, from the earliest offset."""
    if topic.kind == "kafka":
        return spark.readStream.format("kafka").options(**topic._kafka_options()).load()
    reader = spark.readStream.schema(MESSAGE_ENVELOPE)
    if topic.max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(topic.max_per_trigger))
    return reader.options(**topic.options).parquet(topic.path)


def read_batch(spark: SparkSession, topic: Topic) -> DataFrame:
    """Everything the topic holds now, as a batch DataFrame of envelope rows."""
    if topic.kind == "kafka":
        opts = topic._kafka_options()
        opts.pop("maxOffsetsPerTrigger", None)
        return spark.read.format("kafka").options(**opts).load()
    return spark.read.schema(MESSAGE_ENVELOPE).parquet(topic.path)


def publish(
    messages: DataFrame,
    topic: Topic,
    partitions: int = 3,
    order_cols: tuple[str, ...] = ("tick", "i"),
    acks: str = "all",
    retries: int = 5,
    linger_ms: int = 10,
) -> None:
    """Publish rows with text ``key`` and ``value`` as UTF-8 bytes.

    Kafka: every row is sent with ``acks`` acknowledgements, up to ``retries`` retries and
    ``linger_ms`` batching delay. Files: each message is placed in partition
    ``pmod(hash(key), partitions)`` and given the next dense offset of that partition in
    ``order_cols`` order (continuing after offsets already in the folder), stamped with
    the producer time, and appended to the folder as new files.
    """
    body = messages.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), *order_cols
    )
    if topic.kind == "kafka":
        (
            body.select("key", "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", topic.bootstrap)
            .option("topic", topic.name)
            .option("kafka.acks", acks)
            .option("kafka.retries", str(retries))
            .option("kafka.linger.ms", str(linger_ms))
            .options(**topic.options)
            .save()
        )
        return
    spark = messages.sparkSession
    placed = body.withColumn("partition", F.pmod(F.hash(F.col("key")), F.lit(partitions)).cast("int"))
    numbered = ordinal_within(placed, ["partition"], list(order_cols), "_seq")
    if path_exists(spark, topic.path):
        # One row per partition already in the topic: a bounded, tiny side.
        start = read_batch(spark, topic).groupBy("partition").agg((F.max("offset") + 1).alias("_start"))
        numbered = numbered.join(F.broadcast(start), "partition", "left")
    else:
        numbered = numbered.withColumn("_start", F.lit(None).cast("bigint"))
    envelope = numbered.select(
        "key",
        "value",
        F.lit(topic.name).alias("topic"),
        "partition",
        (F.coalesce(F.col("_start"), F.lit(0)) + F.col("_seq")).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    envelope.write.mode("append").parquet(topic.path)
