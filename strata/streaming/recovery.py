"""Recovery of messages that the game stream rejected only because their rtp is written in another format.

One write moves a message: its row in the detail table also takes it out of the quarantine, which leaves out whatever was
recovered (see ``reject_table``). So no failure leaves a message in both tables or in neither, and running the job again
finds only what is still in quarantine. Recovered rows have negative batch ids, one for each run; the stream's own are never
negative, so the stream may go on meanwhile. Only one recovery may run at a time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.game import reformatted_number
from strata.plans.game_feed import decode_envelope, detail_projection, qualify, with_typed_fields
from strata.schemas import DETAIL_COLUMNS
from strata.streaming.game_stream import StreamSinks, recovered_rows, reject_table, surrogate_id
from strata.streaming.state import replace_batch


def recoverable(rejects: DataFrame, min_rtp: float = 96.0) -> DataFrame:
    """Detail rows of the messages rejected as ``no rtp`` that pass once their rtp is read again. Nothing else is mended."""
    messages = rejects.where("reason = 'no rtp'").select(
        "value", F.lit(None).cast("string").alias("topic"), F.col("kafka_partition").alias("partition"), F.col("kafka_offset").alias("offset")
    )
    read_again = decode_envelope(messages).withColumn("rtp", reformatted_number("rtp"))
    return detail_projection(qualify(with_typed_fields(read_again), min_rtp))


def recover_rejects(spark: SparkSession, sinks: StreamSinks, clock: Callable[[], Column] | None = None) -> int:
    """Add recoverable messages to the detail table; return the batch id of this run's rows, if there are any."""
    last = recovered_rows(spark, sinks).agg(F.min("batch_id")).first()[0] or 0
    rows = recoverable(reject_table(spark, sinks)).select(
        surrogate_id(F.col("kafka_partition"), F.col("kafka_offset")).alias("id"),
        *DETAIL_COLUMNS,
        (clock or F.current_timestamp)().cast("timestamp").alias("processed_at"),
        F.lit(last - 1).cast("long").alias("batch_id"),
    )
    replace_batch(rows, sinks.detail)
    return last - 1
