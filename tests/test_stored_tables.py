"""Stored tables survive reruns and failed reads; the rows are made up for the tests."""

import datetime as dt
import json

import pytest

from meridian.plans import customers, payloads
from meridian.plans.warehouse import Warehouse
from meridian.session import new_workspace
from meridian.sources import read_if_there
from meridian.streaming import ticks

SALES = ", ".join(f"{c} string" for c in ("transaction_id", "transaction_date", "customer_id", "product_id", "store_id", "quantity",
                                          "unit_price", "discount", "payment_method", "promotion_code", "file_name")) + ", load_timestamp timestamp"
PRODUCTS = ", ".join(f"{c} string" for c in ("product_id", "product_name", "category", "brand", "price", "cost", "description",
                                             "launch_date", "file_name")) + ", load_timestamp timestamp"
DAY = dt.datetime(2024, 5, 1)


def staged(spark, quantity):
    sales = [(f"T{n}", "2024-05-01", f"C{n}", f"P{n}", "S1", quantity, "10.00", "0", "cash", "SPRING", "f", DAY) for n in range(20)]
    products = [(f"P{n}", "Lamp", "Home>Light>Desk", "Glow", "10.00", "4.00", "A lamp", "2023-01-01", "f", DAY) for n in range(20)]
    return spark.createDataFrame(sales, SALES), spark.createDataFrame(products, PRODUCTS)


def purchases(spark, amount):
    return spark.createDataFrame([(f"C{n}", dt.date(2024, 5, 1 + n), amount + n) for n in range(8)],
                                 "customer_id string, transaction_date date, amount int").withColumn("amount", customers.F.col("amount").cast("decimal(12,2)"))


def runs(spark, root):
    return sorted(r.status for r in spark.read.json(f"{root}/reports/runs").collect())


def test_platform_run_upserts_only_behind_the_gate(spark):
    root = new_workspace(spark, "platform-test")
    sales, products = staged(spark, "2")
    _, passed = customers.daily_platform_run(spark, sales, products, purchases(spark, 10), root, dt.date(2025, 1, 1))
    assert passed
    _, passed = customers.daily_platform_run(spark, sales, products, purchases(spark, 50), root, dt.date(2025, 2, 1))
    assert passed
    stored = Warehouse(spark, f"{root}/warehouse").read("customers").filter("customer_id = 'C0'").first()
    assert (stored.total_spent, stored.created_at, stored.updated_at) == (50, dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1))
    assert spark.read.json(f"{root}/reports/insights").count() > 0
    bad_sales, bad_products = staged(spark, "many")
    rows, passed = customers.daily_platform_run(spark, bad_sales.withColumn("unit_price", customers.F.lit("none")), bad_products.withColumn(
        "price", customers.F.lit(None).cast("string")), purchases(spark, 90), root, dt.date(2025, 3, 1))
    assert not passed and rows.count() == 8
    assert Warehouse(spark, f"{root}/warehouse").read("customers").filter("customer_id = 'C0'").first().total_spent == 50
    assert runs(spark, root) == ["FAILED", "SUCCESS", "SUCCESS"]


def test_only_a_missing_path_counts_as_no_table(spark, tmp_path):
    assert read_if_there(spark, str(tmp_path / "absent")) is None
    broken = tmp_path / "broken"
    broken.mkdir()
    (broken / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception):
        read_if_there(spark, str(broken))


def test_snapshot_keeps_countries_of_earlier_cycles(spark):
    warehouse = Warehouse(spark, new_workspace(spark, "snapshot-test"))
    frame = lambda rows: spark.createDataFrame(rows, "country string, cases long")
    payloads.refresh_snapshot(warehouse, frame([("in", 1), ("us", 2)]))
    after = payloads.refresh_snapshot(warehouse, frame([("us", 5), ("fr", 3)]))
    assert sorted(map(tuple, after.collect())) == [("fr", 3), ("in", 1), ("us", 5)]


def message(seq, price, minute):
    body = {"symbol": "AAA", "timestamp": f"2024-03-04T10:{minute:02d}:00", "price": {"current": price, "change": 0.1, "changePercent": 2.0}}
    return seq, "AAA", json.dumps(body), "stock-prices", dt.datetime(2024, 3, 4, 10 + seq % 8, minute)


def test_tick_monitor_counts_every_tick_in_any_file_order(spark, tmp_path):
    source, root = str(tmp_path / "ticks.parquet"), new_workspace(spark, "ticks-test")
    rows = [message(n, float(n), n) for n in range(30)]
    schema = ticks.MESSAGE_SCHEMA
    for part in (rows[20:], rows[10:22]):  # newest first, with copies
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(source)
    assert ticks.run_tick_monitor(spark, source, root).first().tick_count == 20
    spark.createDataFrame(rows[:12], schema).coalesce(1).write.mode("append").parquet(source)
    found = ticks.run_tick_monitor(spark, source, root).first()
    assert (found.tick_count, found.last_price, found.min_price, found.max_price) == (30, 29.0, 0.0, 29.0)
    assert spark.read.parquet(f"{root}/alerts").count() == 30
