"""Bringing a placed table up to date from a set of changes, without loading it anew.

The table is cut into parts by the hash of its key, and each part is a partition on disk. Applying a change set reads and
replaces only the parts that hold a changed key; all others keep their very files. A part is replaced when all its rows are
written, so a failed job leaves the table as it was, part by part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.placement import analyze, bucket_of
from strata.workspace import checkpoint_root

PART = "key_part"

_OVERWRITE = "spark.sql.sources.partitionOverwriteMode"


def _in_parts(rows: DataFrame, key: str, parts: int) -> DataFrame:
    """Rows with their part as the last column, a large part spread over several tasks."""
    placed = rows.withColumn(PART, bucket_of(key, parts))
    return placed.hint("rebalance", PART)


def write_in_parts(rows: DataFrame, table: str, key: str, parts: int = 64) -> None:
    """Create a table placed by ``key``. The number of parts and the key are kept as table properties."""
    spark = rows.sparkSession
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema)
    spark.sql(
        f"CREATE TABLE {table} ({columns}, {PART} INT) USING parquet PARTITIONED BY ({PART}) "
        f"TBLPROPERTIES ('placed.by' = '{key}', 'placed.parts' = '{parts}')"
    )
    _in_parts(rows, key, parts).write.insertInto(table)
    analyze(spark, table)


def read_parts(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).drop(PART)


def apply_changes(spark: SparkSession, table: str, changes: DataFrame) -> DataFrame:
    """Replace all rows of each changed key by its rows in ``changes``, and refresh the table's statistics.

    ``changes`` has the columns of the table. Returns the changed keys with an ``action``: ``updated`` where the table had
    rows of the key, else ``inserted``. Rows that repeat count each time, and a NULL key is a key like any other. Applying
    the same changes again leaves the same rows. Without changes nothing is written.
    """
    checkpoint_root(spark)
    properties = {row.key: row.value for row in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    key, parts = properties["placed.by"], int(properties["placed.parts"])
    columns = [name for name in spark.table(table).columns if name != PART]
    changes = changes.select(*columns).withColumn(PART, bucket_of(key, parts))
    touched = [row[0] for row in changes.select(PART).distinct().collect()]  # at most one for each part

    present = spark.table(table).where(F.col(PART).isin(touched))
    changed = changes.select(F.col(key).alias("_key")).distinct()
    known = present.select(F.col(key).alias("_known")).distinct()
    action = F.when(F.col("_known").isNull() & F.col("_found").isNull(), "inserted").otherwise("updated").alias("action")
    actions = changed.join(known.withColumn("_found", F.lit(1)), F.col("_key").eqNullSafe(F.col("_known")), "left")
    actions = actions.select(F.col("_key").alias(key), action).checkpoint()
    if not touched:
        return actions

    kept = present.join(changed, F.col(key).eqNullSafe(F.col("_key")), "left_anti")
    rows = kept.select(*columns).union(changes.select(*columns))
    before = spark.conf.get(_OVERWRITE)
    spark.conf.set(_OVERWRITE, "dynamic")  # only partitions that get rows are replaced
    try:
        _in_parts(rows, key, parts).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(_OVERWRITE, before)
    analyze(spark, table)
    return actions
