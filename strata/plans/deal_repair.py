"""Repairing the deals export: names that differ from the listed ones only in case or white space become the listed names,
and deals that still name something unknown are set apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strata.tables import read_table
from strata.workspace import fresh_folder

STAGES = ["Prospecting", "Engaging", "Won", "Lost"]

#: The checked columns, in the order in which problems are named.
CHECKED = ["deal_stage", "product", "sales_agent", "account"]


def loose_form(text: str | Column) -> Column:
    """Lower case without white space of any kind."""
    return F.regexp_replace(F.lower(text), r"(?U)\s+", "")


def listed_names(values: DataFrame, listed: DataFrame, column: str) -> DataFrame:
    """For each distinct value of ``column``: the listed name that it stands for, or NULL.

    A value that is listed stands for itself, any other for the one listed name of the same loose form, if there is
    exactly one. ``listed`` has one column, which may repeat names and hold NULL.
    """
    names = listed.select(F.col(listed.columns[0]).alias("_name")).where("_name IS NOT NULL").distinct()
    by_form = names.groupBy(loose_form("_name").alias("_form")).agg(F.count("*").alias("_n"), F.max("_name").alias("_only"))
    distinct = values.select(column).where(F.col(column).isNotNull()).distinct()
    found = distinct.withColumn("_form", loose_form(column)).join(by_form, "_form", "left")
    found = found.join(names, F.col(column) == F.col("_name"), "left")
    stands_for = F.coalesce("_name", F.when(F.col("_n") == 1, F.col("_only")))
    return found.select(column, stands_for.alias(f"_{column}"))


def repair_deals(deals: DataFrame, products: DataFrame, sales_teams: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every deal with repaired names, its ``problems`` (columns, comma-separated) and its ``status``.

    ``status`` is ``quarantined`` with a problem, else ``repaired`` if a name changed, else ``clean``. A missing account is
    no problem; any other missing name is. Each name is looked up once for all its deals, so the listed names are joined
    with distinct values and a hot account costs no more than others.
    """
    spark = deals.sparkSession
    listed = {
        "deal_stage": spark.createDataFrame([(stage,) for stage in STAGES], "stage string"),
        "product": products.select("product"),
        "sales_agent": sales_teams.select("sales_agent"),
        "account": accounts.select("account"),
    }
    rows = deals
    for column in CHECKED:
        rows = rows.join(listed_names(deals, listed[column], column), column, "left")
    unknown = lambda c: F.col(f"_{c}").isNull() & (F.col(c).isNotNull() if c == "account" else F.lit(True))
    problems = F.concat_ws(",", *[F.when(unknown(c), c) for c in CHECKED])
    changed = F.lit(False)
    for column in CHECKED:
        changed |= F.coalesce(F.col(f"_{column}") != F.col(column), F.lit(False))
    status = F.when(F.col("problems") != "", "quarantined").when(changed, "repaired").otherwise("clean")
    rows = rows.withColumn("problems", problems).withColumn("status", status)
    return rows.select(*[F.coalesce(f"_{c}", c).alias(c) if c in CHECKED else c for c in deals.columns], "problems", "status")


def write_repaired(repaired: DataFrame, good: str, quarantine: str) -> None:
    """Write usable deals to one folder and quarantined ones to another."""
    spark = repaired.sparkSession
    # Both writes come from one pass over the deals, so that each deal is in exactly one folder.
    staged = fresh_folder(spark, "repaired-deals")
    repaired.withColumn("_part", F.when(F.col("status") == "quarantined", "bad").otherwise("good")).write.partitionBy("_part").parquet(staged)
    both = spark.read.schema(StructType([*repaired.schema, StructField("_part", StringType())])).parquet(staged)
    for part, path in (("good", good), ("bad", quarantine)):
        both.where(F.col("_part") == part).drop("_part").write.parquet(path)


def run_deal_repair(spark: SparkSession, root: str) -> DataFrame:
    """Repair all deals, write usable and quarantined ones apart, and return both."""
    tables = [read_table(spark, root, name) for name in ("opportunities", "products", "sales_teams", "accounts")]
    good, quarantine = fresh_folder(spark, "deals"), fresh_folder(spark, "quarantined-deals")
    repaired = repair_deals(*tables)
    write_repaired(repaired, good, quarantine)
    return spark.read.schema(repaired.schema).parquet(good).union(spark.read.schema(repaired.schema).parquet(quarantine))


# ---- the same result stated in SQL (DuckDB dialect), for tests ---------------------------

_FORM = r"regexp_replace(lower({}), '[\s\x{{0B}}\x{{85}}\x{{A0}}\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}]+', '', 'g')"

_LISTED = {
    "deal_stage": "(SELECT unnest(['Prospecting', 'Engaging', 'Won', 'Lost']) AS name)",
    "product": "(SELECT DISTINCT product AS name FROM products)",
    "sales_agent": "(SELECT DISTINCT sales_agent AS name FROM sales_teams)",
    "account": "(SELECT DISTINCT account AS name FROM accounts)",
}


def _stands_for(column: str) -> str:
    listed = _LISTED[column]
    same = f"{_FORM.format('l.name')} = {_FORM.format('v.value')}"
    return (
        f"{column}_names AS (SELECT v.value, CASE WHEN v.value IN (SELECT name FROM {listed}) THEN v.value "
        f"WHEN (SELECT count(*) FROM {listed} l WHERE {same}) = 1 THEN (SELECT max(name) FROM {listed} l WHERE {same}) END AS found "
        f"FROM (SELECT DISTINCT {column} AS value FROM opportunities WHERE {column} IS NOT NULL) v)"
    )


DEAL_REPAIR_SQL = (
    "WITH " + ", ".join(map(_stands_for, CHECKED))
    + ", r AS (SELECT o.*, " + ", ".join(f"{c}_names.found AS {c}_found" for c in CHECKED) + " FROM opportunities o "
    + " ".join(f"LEFT JOIN {c}_names ON {c}_names.value = o.{c}" for c in CHECKED)
    + "), p AS (SELECT *, concat_ws(',', "
    + ", ".join(f"CASE WHEN {c}_found IS NULL{' AND account IS NOT NULL' if c == 'account' else ''} THEN '{c}' END" for c in CHECKED)
    + ") AS problems FROM r) SELECT opportunity_id, "
    + ", ".join(f"coalesce({c}_found, {c}) AS {c}" for c in ("sales_agent", "product", "account", "deal_stage"))
    + ", engage_date, close_date, close_value, problems, CASE WHEN problems <> '' THEN 'quarantined' WHEN "
    + " OR ".join(f"coalesce({c}_found <> {c}, false)" for c in CHECKED)
    + " THEN 'repaired' ELSE 'clean' END AS status FROM p"
)
