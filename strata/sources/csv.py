"""CSV exports: read back as text rows, load into declared types, or expose as a table.

Quoted fields may hold line breaks, so each file is read by one task: write large exports as many
files. Pass ``multi_line=False`` for files without such breaks, which Spark can then split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# A value no export contains: with it as the null marker, an unquoted empty field is NULL
# while a quoted empty field ("") stays an empty string.
_UNUSED_NULL_MARKER = "\u0000"


class MissingHeader(ValueError):
    """Raised when a CSV file does not start with the expected header line."""


def read_header(spark: SparkSession, path: str) -> list[str]:
    """The column names on the first line of the export (reads one line)."""
    return spark.read.option("header", True).option("escape", '"').csv(path).columns


def read_csv_strings(
    spark: SparkSession,
    path: str,
    expected_header: list[str],
    multi_line: bool = True,
) -> DataFrame:
    """All-text rows under the header's names; empty fields and missing trailing fields are NULL.

    No type is inferred. A file whose first line is not ``expected_header`` is an error.
    """
    header = read_header(spark, path)
    if header != list(expected_header):
        raise MissingHeader(f"{path}: expected header {expected_header}, found {header}")
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in header])
    return spark.read.schema(schema).csv(path, header=True, escape='"', multiLine=multi_line, mode="PERMISSIVE")


def load_csv_typed(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    multi_line: bool = True,
) -> DataFrame:
    """Load an export by column position into a declared schema, skipping its header.

    An unquoted empty field is NULL and a quoted empty string stays empty text. A line with
    a wrong field count or an unparsable value fails the whole load (``FAILFAST``).
    """
    return spark.read.schema(schema).csv(
        path,
        header=True,
        escape='"',
        nullValue=_UNUSED_NULL_MARKER,
        mode="FAILFAST",
        multiLine=multi_line,
        enforceSchema=True,
    )


def declare_csv_table(spark: SparkSession, table: str, ddl: str, path: str) -> None:
    """Declare a read-only table over a CSV export; the file is read at query time."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(
        f"CREATE TABLE {table} ({ddl}) USING csv "
        f"OPTIONS (path '{path}', header 'true', escape '\"', multiLine 'true', nullValue '{_UNUSED_NULL_MARKER}', mode 'FAILFAST')"
    )
