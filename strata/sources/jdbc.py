"""Relational tables over JDBC: read under declared schemas, append batches.

One named connection (URL and properties) serves every table. Reads can be split into
parallel slices on a numeric column (``column``, ``lower``, ``upper``, ``num_partitions``) or
by explicit ``predicates`` for text keys; predicates must cover every row exactly once, so a
NULL key needs its own ``IS NULL`` slice.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass
class Connection:
    """A named JDBC connection: URL plus driver properties (user, password, driver class)."""

    name: str
    url: str
    properties: dict = field(default_factory=dict)


def text_key_slices(column: str, boundaries: list[str]) -> list[str]:
    """Predicates that split a text key into ordered ranges, plus one slice for NULL keys."""
    preds = []
    lower = None
    for b in boundaries + [None]:
        parts = []
        if lower is not None:
            parts.append(f"{column} >= '{lower}'")
        if b is not None:
            parts.append(f"{column} < '{b}'")
        preds.append(" AND ".join(parts) if parts else f"{column} IS NOT NULL")
        lower = b
    preds.append(f"{column} IS NULL")
    return preds


def read_table(
    spark: SparkSession,
    conn: Connection,
    table: str,
    schema: T.StructType,
    predicates: list[str] | None = None,
    column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read one table under its declared schema (columns cast by name, in declared order)."""
    props = dict(conn.properties)
    if predicates:
        df = spark.read.jdbc(conn.url, table, predicates=predicates, properties=props)
    elif column is not None:
        df = spark.read.jdbc(conn.url, table, column=column, lowerBound=lower, upperBound=upper,
                             numPartitions=num_partitions, properties=props)
    else:
        df = spark.read.jdbc(conn.url, table, properties=props)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def declare_tables(
    spark: SparkSession,
    conn: Connection,
    schemas: dict[str, T.StructType],
    prefix: str = "",
) -> dict[str, DataFrame]:
    """Expose each remote table as a temporary view (replacing an earlier definition)."""
    out = {}
    for name, schema in schemas.items():
        df = read_table(spark, conn, name, schema)
        df.createOrReplaceTempView(f"{prefix}{name}")
        out[name] = df
    return out


def append(df: DataFrame, conn: Connection, table: str, max_connections: int | None = None) -> None:
    """Append a batch to a table; ``max_connections`` caps the parallel writers."""
    writer = df.coalesce(max_connections) if max_connections else df
    writer.write.jdbc(conn.url, table, mode="append", properties=dict(conn.properties))
