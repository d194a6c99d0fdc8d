"""Column statistics that grow with each load."""

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from strata.operators.load_profiles import profiles_by_load, record_loads
from strata.workspace import fresh_folder

SCHEMA = "name string, day date, price decimal(14,2), stock int, load int"


def _land(spark, rows, landing, mode="append"):
    frame = spark.createDataFrame(rows, SCHEMA)
    frame.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy("load").parquet(landing)


def _profiles(spark, store):
    return {(row.load, row.column_name): tuple(row)[2:] for row in profiles_by_load(spark, store).collect()}


def test_each_load_is_read_once(spark):
    landing, store = fresh_folder(spark, "test-landing"), fresh_folder(spark, "test-profiles")
    day = datetime.date
    assert record_loads(spark, landing, store) == []
    _land(spark, [("b", None, Decimal("-10.50"), None, 0), ("", None, Decimal("9.00"), None, 0), ("b", None, None, None, 0)], landing)
    assert record_loads(spark, landing, store) == [0]
    first = {
        (0, "name"): (3, 0, 2, "", "b", None), (0, "day"): (3, 3, 0, None, None, None),
        (0, "price"): (3, 1, 2, "-10.50", "9.00", "-10.50"), (0, "stock"): (3, 3, 0, None, None, None),
    }
    assert _profiles(spark, store) == first
    # The first load is replaced by other rows, which go unnoticed until it is named.
    _land(spark, [("z", None, None, 1, 0)], landing, mode="overwrite")
    _land(spark, [("c", day(2025, 1, 31), Decimal("100.00"), 7, 202501), (None, day(2024, 12, 1), None, 7, 202501)], landing)
    assert record_loads(spark, landing, store) == [202501] and record_loads(spark, landing, store) == []
    assert _profiles(spark, store) == first | {
        (202501, "name"): (5, 1, 3, "", "c", None), (202501, "day"): (5, 3, 2, "2024-12-01", "2025-01-31", "2024-12-01"),
        (202501, "price"): (5, 2, 3, "-10.50", "100.00", "9.00"), (202501, "stock"): (5, 3, 1, "7", "7", "7"),
    }
    assert record_loads(spark, landing, store, again=(0,)) == [0]
    assert _profiles(spark, store)[202501, "name"] == (3, 1, 2, "c", "z", None)


def test_estimates_stay_close_over_many_loads(spark):
    landing, store = fresh_folder(spark, "test-landing"), fresh_folder(spark, "test-profiles")
    rows = spark.range(300_000).select(
        (F.col("id") % 70_000).cast("string").alias("name"), (F.col("id") * F.col("id") % 99_991).cast("int").alias("stock"),
        (F.col("id") % 30).cast("int").alias("load"),
    )
    rows.write.partitionBy("load").parquet(landing)
    record_loads(spark, landing, store)
    found = _profiles(spark, store)
    assert len(found) == 60 and found[29, "name"][:2] == (300_000, 0)
    assert abs(found[29, "name"][2] / 70_000 - 1) < 0.03
    values = [i * i % 99_991 for i in range(300_000)]
    below = sum(value < int(found[29, "stock"][5]) for value in values) / len(values)
    above = sum(value > int(found[29, "stock"][5]) for value in values) / len(values)
    assert max(below, above) <= 0.505 and found[29, "stock"][3:5] == (str(min(values)), str(max(values)))
