import datetime as dt

from pyspark.sql import functions as F

from meridian.plans.warehouse import (Star, Warehouse, build_daily_summary, build_dim_customer, customer_rows, build_dim_product,
                                      build_dim_store, incremental_customer_load, load_star, star_row_counts)
from meridian.session import new_workspace

T1 = dt.datetime(2024, 1, 2, 3, 0)
T2 = dt.datetime(2024, 2, 2, 3, 0)
SALES = "transaction_id string, transaction_date string, customer_id string, product_id string, " \
        "store_id string, quantity string, unit_price string, discount string, payment_method string, " \
        "promotion_code string, file_name string, load_timestamp timestamp"
CUSTOMERS = ", ".join(f"{c} string" for c in [
    "customer_id", "first_name", "last_name", "email", "phone", "gender", "birth_date", "address", "city",
    "state", "postal_code", "country", "segment", "registration_date", "file_name"]) + ", load_timestamp timestamp"
PRODUCTS = ", ".join(f"{c} string" for c in [
    "product_id", "product_name", "category", "brand", "price", "cost", "description", "launch_date",
    "file_name"]) + ", load_timestamp timestamp"
STORES = ", ".join(f"{c} string" for c in [
    "store_id", "store_name", "store_type", "address", "city", "state", "postal_code", "size_sqft", "manager",
    "opening_date", "file_name"]) + ", load_timestamp timestamp"


def _cust(cid, first, city, segment, birth, ts, f="c.csv"):
    return (cid, first, "Lee", None, None, None, birth, None, city, "NV", None, None, segment, "2020-01-01", f, ts)


def _star(spark):
    # Made-up staging rows for the test, including malformed values and repeated rows.
    sales = spark.createDataFrame([
        ("T1", "2024-03-05", "C1", "P1", "S1", "2", "10.00", "1.50", "Cash", None, "s.csv", T1),
        ("T1", "2024-03-05", "C1", "P1", "S1", "2", "10.00", "1.50", "Cash", None, "s.csv", T1),
        ("T1", "2024-03-05", "c1", "P9", "S1", "two", "5", "0", "Cash", "", "s.csv", T2),
        ("T2", "2024-13-45", "C2", "P1", "S9", "3", "$12.99", "0", "Card", "X", "s.csv", T1),
        ("T3", "2019-12-31", "C2", "P1", "S1", "1", "4", " ", "Card", "X", "s.csv", T1),
        (None, "2024-03-05", "C1", "P1", "S1", "1", "1", "0", "Cash", None, "s.csv", T1),
    ], SALES)
    customers = spark.createDataFrame([
        _cust("C1", "Ann", "Reno", "Consumer", "1990-02-31", T2),
        _cust("C1", "Ann", "Vegas", "Corporate", "1990-01-01", T1),
        _cust("C2", None, "Reno", "Consumer", "1985/07/12", T1),
        _cust(None, "X", "Reno", "Consumer", None, T1),
    ], CUSTOMERS)
    products = spark.createDataFrame([
        ("P1", "Lamp", "Home>Light>Desk", "B", "19.99", "$5", None, "2020-01-01", "p.csv", T1),
    ], PRODUCTS)
    stores = spark.createDataFrame([
        ("S1", "One", "Flagship", None, "Reno", "NV", None, "12,500", "M", "2001-01-01", "st.csv", T1),
    ], STORES)
    return Star(spark, sales, customers, products, stores)


def test_fact_rules(spark):
    star = _star(spark)
    fact = {(r["transaction_id"], r["line_item_number"]): r for r in star.fact.collect()}
    assert len(fact) == 5
    first = fact[("T1", 1)]
    assert first["date_key"] == 20240305 and first["customer_id"] == "C1"
    assert str(first["gross_amount"]) == "20.00" and str(first["net_amount"]) == "18.50"
    late = fact[("T1", 3)]
    assert late["quantity_sold"] == 1 and str(late["gross_amount"]) == "0.00"
    assert late["customer_id"] is None and late["product_id"] is None
    bad = fact[("T2", 1)]
    assert bad["date_key"] == 19000101 and bad["store_id"] is None and str(bad["net_amount"]) == "0.00"
    old = fact[("T3", 1)]
    assert old["date_key"] == 19000101 and str(old["discount_amount"]) == "0.00"
    assert str(old["gross_amount"]) == "4.00" and str(old["net_amount"]) == "0.00"


def test_dimension_first_load_wins(spark):
    star = _star(spark)
    dim = {r["customer_id"]: r for r in build_dim_customer(star.stg_customers).collect()}
    assert dim["C1"]["city"] == "Vegas" and dim["C1"]["birth_date"] == dt.date(1990, 1, 1)
    assert dim["C2"]["full_name"] == " Lee" and dim["C2"]["birth_date"] is None
    assert dim[None]["customer_key"] == -1
    assert sorted(r["customer_key"] for r in dim.values()) == [-1, 1, 2]
    prod = build_dim_product(star.stg_products).first()
    assert prod["category_l1"] == "Home" and prod["cost"] is None
    assert build_dim_store(star.stg_stores).first()["size_sqft"] is None
    assert customer_rows(star.stg_customers).count() == 2


def test_incremental_load_keeps_existing_keys(spark):
    star = _star(spark)
    existing = build_dim_customer(star.stg_customers.filter(F.col("customer_id") == "C1"))
    batch = star.stg_customers.filter(F.col("customer_id").isin("C1", "C2")) \
        .withColumn("city", F.lit("Elsewhere"))
    grown = {r["customer_id"]: r for r in incremental_customer_load(existing, batch).collect()}
    before = {r["customer_id"]: r for r in existing.collect()}
    assert grown["C1"]["customer_key"] == before["C1"]["customer_key"]
    assert grown["C1"]["city"] == "Vegas"
    assert grown["C2"]["customer_key"] > max(r["customer_key"] for r in before.values())


def test_rerun_after_stop_equals_clean_run(spark):
    star = _star(spark)
    wh = Warehouse(spark, new_workspace(spark, "test-rerun"))
    load_star(star, wh, stop_after="dim_customer")
    load_star(star, wh)
    again = load_star(star, wh)
    clean = load_star(star, Warehouse(spark, new_workspace(spark, "test-clean")))
    counts = lambda loaded: sorted(tuple(r) for r in star_row_counts(star, loaded).collect())
    assert counts(again) == counts(clean)
    keys = lambda loaded: sorted((tuple(r) for r in loaded["dim_customer"].select("customer_id", "customer_key").collect()),
                                 key=str)
    assert keys(again) == keys(clean)


def test_daily_summary_deals_lines_before_counting_ids(spark, capsys):
    amounts = ["0.10", "0.20", "0.30"]
    fact = spark.createDataFrame([(20240301, "S1", f"T{n % 2}", None, 1, a, a, "0", None) for n, a in enumerate(amounts)],
                                 "date_key int, store_id string, transaction_id string, customer_id string, quantity_sold int, "
                                 "gross_amount string, net_amount string, discount_amount string, promotion_code string")
    money = {c: F.col(c).cast("decimal(12,2)") for c in ("gross_amount", "net_amount", "discount_amount")}
    summary = build_daily_summary(fact.withColumns(money))
    row = summary.first()
    assert (row.total_transactions, row.total_customers, row.total_line_items, row.avg_line_net) == (2, 0, 3, 0.6 / 3)
    summary.explain()
    assert "REPARTITION_BY_COL" in capsys.readouterr().out
