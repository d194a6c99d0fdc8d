"""Dense 0-based ordinals within groups, without gathering a group into one task.

``row_number()`` over a window partitioned by the group puts every row of a group into
one task, so a group holding a third of the data would run on one core. Here rows are
range-partitioned on (group, order) instead: Spark samples the keys and cuts even ranges,
splitting a large group over many tasks. Within each range partition rows are sorted and
numbered by ``monotonically_increasing_id`` (partition index in the upper bits, position in
the lower ones). The numbered rows are checkpointed once to the shared checkpoint folder:
range bounds come from a sample seeded per evaluation, so every later use must read the same
materialised rows, and the checkpoint also survives the loss of any executor. A small table with one row per
(range partition, group) then gives each group's running count before that partition, and every row's ordinal is that
base plus its position. The small table is checkpointed as well; Spark chooses how to join it.

Order keys should be unique within a group; rows with equal keys get distinct ordinals in
an arbitrary order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.workspace import checkpoint_root

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the lower 33 bits


def ordinal_within(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    name: str = "ordinal",
    size_name: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the row's 0-based rank within its group by ``order_cols``.

    With ``size_name`` also add the group's row count. ``partitions`` fixes the number of
    range partitions; by default it is ``spark.sql.shuffle.partitions``, which adaptive
    execution may reduce for a small input. How the small
    per-(partition, group) table is joined back is left to Spark.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = [*group_cols, *order_cols]
    # Without an explicit count, adaptive execution may merge neighbouring ranges of a small
    # input; the numbered rows are checkpointed, so every later use sees the same ranges.
    ranger = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    ranged = (
        ranger
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright(F.col("_mid"), _POSITION_BITS))
        .checkpoint(eager=True)
    )
    starts = ranged.groupBy("_pid", *group_cols).agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_cnt")
    )
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("_base", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    if size_name:
        starts = starts.withColumn("_size", F.sum("_cnt").over(Window.partitionBy(*group_cols)))
    starts = starts.drop("_cnt").checkpoint(eager=True)
    s = starts.alias("_s")
    r = ranged.alias("_r")
    cond = reduce(
        lambda a, b: a & b,
        [F.col("_r._pid") == F.col("_s._pid")]
        + [F.col(f"_r.{c}").eqNullSafe(F.col(f"_s.{c}")) for c in group_cols],
    )
    out = r.join(s, cond).select(
        "_r.*",
        (F.col("_s._base") + F.col("_r._mid") - F.col("_s._first")).alias(name),
        *([F.col("_s._size").alias(size_name)] if size_name else []),
    )
    return out.drop("_mid", "_pid")
