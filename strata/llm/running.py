"""Running totals within groups of which one may hold most rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.workspace import checkpoint_root


def totals_before(
    rows: DataFrame, group: str, order: str, totals: dict[str, str], combine: Callable[[str], Column] = F.sum
) -> DataFrame:
    """Add, for each ``name: column`` of ``totals``, what ``combine`` makes of the column over the earlier rows of the group.

    0 stands before the first row. ``order`` must be unique within a group. Rows are dealt out in ranges of group and
    order, so that a large group is spread over many tasks. What a group had before a range starts is one row at most for
    each range, and is therefore small enough to send to every task.
    """
    checkpoint_root(rows.sparkSession)
    columns = rows.columns
    ranged = rows.repartitionByRange(group, order).withColumn("__range", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        ranged.groupBy("__range", group)
        .agg(*[combine(column).alias(f"__{name}") for name, column in totals.items()])
        .select("__range", group, F.row_number().over(Window.partitionBy(group).orderBy("__range")).alias("__place"),
                *[combine(f"__{name}").over(earlier).alias(f"__{name}") for name in totals])
        .where("__place > 1")
        .drop("__place")
    )
    within = Window.partitionBy("__range", group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select("__range", *columns, *[combine(column).over(within).alias(name) for name, column in totals.items()])
    both = local.join(F.broadcast(carried), ["__range", group], "left")
    zero = lambda column: F.coalesce(F.col(column), F.lit(0))
    # Each pair is combined as two elements, by the function that combines rows.
    join = (lambda a, b: a + b) if combine is F.sum else (lambda a, b: a.bitwiseXOR(b))
    return both.select(*columns, *[join(zero(name), zero(f"__{name}")).alias(name) for name in totals])
