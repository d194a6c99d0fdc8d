import pytest

from strata.operators.quality import IntegrityError, not_null_violations, primary_key_violations
from strata.plans import warehouse
from strata.schemas import CRM_DDL
from strata.workspace import fresh_database

# Made-up CRM export lines for the tests.
ACCOUNTS = (
    "account,sector,year_established,revenue,employees,office_location,subsidiary_of\n"
    'Acme,tech,1990,12.50,10,"",\n'
    "Bolt,,2001,3.00,2,Oslo,Acme\n"
    "Acme,tech,1990,99.00,10,Rome,\n"
)
PRODUCTS = "product,series,sales_price\nArc,A,10.00\nBox,B,20.00\n"


def _write(tmp_path, name, text):
    path = tmp_path / f"{name}.csv"
    path.write_text(text)
    return str(path)


def test_refresh_loads_places_and_reports_violations(spark, tmp_path):
    db = fresh_database(spark, "test")
    exports = {"accounts": _write(tmp_path, "accounts", ACCOUNTS), "products": _write(tmp_path, "products", PRODUCTS)}
    got = {r.table_name: r for r in warehouse.warehouse_refresh(spark, exports, db).collect()}
    assert (got["accounts"].rows_loaded, got["accounts"].key_violations, got["accounts"].null_violations) == (3, 1, 1)
    assert (got["products"].rows_loaded, got["products"].key_violations, got["products"].null_violations) == (2, 0, 0)
    assert spark.table(f"{db}.accounts").count() == 3
    info = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {db}.accounts").collect()}
    assert info.get("Num Buckets") == "4" and "account" in info.get("Bucket Columns", "")
    assert "rows" in info.get("Statistics", "")
    empty_location = spark.table(f"{db}.accounts").where("account = 'Acme' and revenue = 12.50").collect()[0]
    assert empty_location.office_location == "" and empty_location.subsidiary_of is None


def test_strict_refresh_keeps_old_table_and_fails(spark, tmp_path):
    db = fresh_database(spark, "test")
    clean = {"accounts": _write(tmp_path, "clean", ACCOUNTS.splitlines()[0] + "\nAcme,tech,1990,1.00,1,x,\n")}
    warehouse.warehouse_refresh(spark, clean, db, strict=True)
    dirty = {"accounts": _write(tmp_path, "accounts", ACCOUNTS)}
    with pytest.raises(IntegrityError):
        warehouse.warehouse_refresh(spark, dirty, db, strict=True)
    assert spark.table(f"{db}.accounts").count() == 1


def test_file_backed_load_copies_rows(spark, tmp_path):
    db = fresh_database(spark, "test")
    rows = warehouse.accounts_file_load(spark, _write(tmp_path, "accounts", ACCOUNTS), db).collect()
    assert sorted((r.account, r.sector, r.employees) for r in rows) == [
        ("Acme", "tech", 10), ("Acme", "tech", 10), ("Bolt", None, 2)
    ]


def test_insert_twice_doubles_rows(spark, sf001):
    db = fresh_database(spark, "test")
    staged = spark.read.parquet(f"{sf001}/opportunities.parquet")
    warehouse.insert_select(spark, staged, f"{db}.o", CRM_DDL["opportunities"])
    assert warehouse.insert_select(spark, staged, f"{db}.o", CRM_DDL["opportunities"]).count() == 2 * staged.count()


def test_strict_checks_raise(spark):
    df = spark.createDataFrame([("a", "x"), ("a", None), (None, "y")], "k string, v string")
    with pytest.raises(IntegrityError):
        primary_key_violations({"t": (df, "k")}, strict=True)
    with pytest.raises(IntegrityError):
        not_null_violations({"t": (df, ["v"])}, strict=True)
    got = {(r.table_name, r.key_value): r.occurrences for r in primary_key_violations({"t": (df, "k")}).collect()}
    assert got == {("t", "a"): 2, ("t", None): 1}
