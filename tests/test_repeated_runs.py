"""Runs given the same input twice, and values beyond a column's range."""

from decimal import Decimal

from pyspark.sql import functions as F

from meridian.plans import payloads, retail
from meridian.plans.warehouse import Warehouse
from meridian.session import new_workspace
from meridian.sources import read_table


def test_repeated_refresh_counts_every_call_once(spark, data_root):
    folder, root = f"{data_root}/sf0.001", new_workspace(spark, "refresh-test")
    tables = read_table(spark, folder, "source_payloads"), read_table(spark, folder, "api_calls")
    state = []
    for _ in range(2):
        payloads.source_refresh_cycle(spark, *tables, root)
        stored = Warehouse(spark, root)
        state.append((stored.read("api_metrics").count(), sorted(map(str, stored.read("health_alerts").collect()))))
    assert state[0] == state[1] and state[0][0] > 0


def test_oversized_profit_becomes_null(spark):
    text = {c: F.lit("x") for c in ("transaction_id", "customer_id", "customer_name", "segment", "region", "postal_code", "product_id",
                                    "product_name", "category")}
    raw = spark.range(2).select(*(v.alias(k) for k, v in text.items()), F.lit("2024-05-01").cast("date").alias("order_date"),
                                F.lit("2024-05-03").cast("date").alias("ship_date"), F.lit(10).cast("decimal(12,2)").alias("sales"),
                                F.when(F.col("id") == 0, F.lit("-19000000000.00")).otherwise("5").cast("decimal(23,4)").alias("profit"))
    rows = retail.enrich_sales(raw).orderBy("profit").collect()
    assert [r.profit for r in rows] == [None, Decimal("5.00")] and rows[1].profit_margin == 50.0
