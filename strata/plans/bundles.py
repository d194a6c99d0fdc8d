"""Products that many accounts have bought together."""

from __future__ import annotations

from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.tables import read_table


def product_bundles(deals: DataFrame, min_share: float = 0.05) -> DataFrame:
    """All sets of two or more products that at least ``min_share`` of the accounts with won deals have bought.

    ``lift`` above 1 means that they are bought together more often than by chance. An account's basket has each product
    once, so it is no longer than the list of products.
    """
    won = deals.where("deal_stage = 'Won' AND account IS NOT NULL").select("account", "product").distinct()
    baskets = won.groupBy("account").agg(F.collect_set("product").alias("items")).select("items").persist()
    try:
        total = baskets.count()
        # The search rounds its own bound; the exact one follows.
        sets = FPGrowth(itemsCol="items", minSupport=min_share * (1 - 1e-9)).fit(baskets).freqItemsets if total else None
    finally:
        baskets.unpersist()
    if sets is None:
        return deals.sparkSession.createDataFrame([], "products string, size int, accounts bigint, share double, lift double")
    found = sets.where(F.col("freq") >= F.lit(Decimal(str(min_share)) * total)).withColumn("share", F.col("freq") / total)
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("product"), F.col("share").alias("alone"))
    bundles = found.where(F.size("items") > 1).select(F.array_sort("items").alias("items"), "freq", "share")
    parts = bundles.withColumn("product", F.explode("items")).join(single, "product")
    return parts.groupBy("items", "freq", "share").agg(F.product("alone").alias("by_chance")).select(
        F.array_join("items", ",").alias("products"), F.size("items").alias("size"), F.col("freq").alias("accounts"), "share",
        (F.col("share") / F.col("by_chance")).alias("lift"),
    )


def run_product_bundles(spark: SparkSession, root: str) -> DataFrame:
    return product_bundles(read_table(spark, root, "opportunities"))
