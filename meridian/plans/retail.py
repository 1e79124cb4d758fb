"""Retail sales ETL and reports over an order extract.

The extract has one row per order line: transaction_id, order_date, ship_date, customer_id,
customer_name, segment, region, postal_code, product_id, product_name, category, sales, profit.
``enrich_sales`` adds margin, shipping days and calendar parts; the reports aggregate the enriched
rows. Reports that rank or window over *all* rows (deciles, previous row, 7-row mean) number rows
through a range-partitioned order instead of a single-task window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.operators.ordered import FRAME_BLOCK_ROWS, ntile_of, ordered_frame, with_row_number


def enrich_sales(raw: DataFrame) -> DataFrame:
    """profit_margin = round(profit / sales · 100, 2) half-even (exact decimal arithmetic), 0 when
    sales is 0 or profit is NULL; days_to_ship; order year, month, quarter and day name; a NULL
    postal code becomes 'Unknown'."""
    sales, profit = F.col("sales"), F.col("profit")
    margin = F.bround(F.try_divide(profit.try_cast("decimal(22,2)") * 100, F.when(sales != 0, sales)), 2)
    return raw.select(
        "transaction_id", "order_date", "ship_date", "customer_id", "customer_name", "segment",
        "region", F.coalesce("postal_code", F.lit("Unknown")).alias("postal_code"),
        "product_id", "product_name", "category",
        sales.try_cast("decimal(12,2)").alias("sales"), profit.try_cast("decimal(12,2)").alias("profit"),
        F.coalesce(margin.cast("double"), F.lit(0.0)).alias("profit_margin"),
        F.date_diff("ship_date", "order_date").cast("int").alias("days_to_ship"),
        F.year("order_date").alias("order_year"),
        F.month("order_date").alias("order_month"),
        F.quarter("order_date").alias("order_quarter"),
        F.date_format("order_date", "EEEE").alias("day_of_week"),
    )


def _sum(c: str, name: str):
    return F.sum(c).cast("decimal(22,2)").alias(name)


def monthly_summary(sales: DataFrame) -> DataFrame:
    """Per (order year, month): line count (named total_orders), distinct customers, Σ sales,
    Σ profit, mean margin."""
    return sales.groupBy("order_year", "order_month").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        _sum("sales", "total_sales"), _sum("profit", "total_profit"),
        F.avg("profit_margin").alias("avg_profit_margin"))


def category_performance(sales: DataFrame) -> DataFrame:
    return sales.groupBy("category").agg(
        F.count(F.lit(1)).alias("transactions"),
        _sum("sales", "total_sales"), _sum("profit", "total_profit"),
        F.avg("profit_margin").alias("avg_profit_margin"),
        F.avg("days_to_ship").alias("avg_days_to_ship"))


def top_customers(sales: DataFrame) -> DataFrame:
    """Per (customer name, segment, region), every group; namesakes merge."""
    return sales.groupBy("customer_name", "segment", "region").agg(
        F.count(F.lit(1)).alias("transactions"),
        _sum("sales", "total_sales"),
        F.avg(F.col("sales").cast("double")).alias("avg_sales"),
        _sum("profit", "total_profit"))


def business_totals(sales: DataFrame) -> DataFrame:
    return sales.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("product_id").alias("unique_products"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        _sum("sales", "total_sales"), _sum("profit", "total_profit"),
        F.avg("profit_margin").alias("avg_profit_margin"))


def top_products(sales: DataFrame, k: int = 5) -> DataFrame:
    """The k product names with the largest Σ sales (ties by name, NULL last)."""
    per = sales.groupBy("product_name").agg(_sum("sales", "total_sales"))
    order = [F.col("total_sales").desc(), F.col("product_name").asc_nulls_last()]
    top = per.orderBy(*order).limit(k)
    # The window below runs over the k rows kept by the top-k, not over the data.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "product_name", "total_sales")


def sales_by_region(sales: DataFrame) -> DataFrame:
    return sales.groupBy("region").agg(_sum("sales", "total_sales"),
                                       F.count(F.lit(1)).alias("transactions"))


def customer_deciles(sales: DataFrame) -> DataFrame:
    """Per customer name: Σ sales, rank by Σ sales descending (ties by name), and NTILE(10) in
    ascending order with the tie order reversed, so decile 10 holds the best customers."""
    per = sales.filter(F.col("customer_name").isNotNull()).groupBy("customer_name") \
        .agg(_sum("sales", "total_sales"))
    ranked = with_row_number(per, [F.col("total_sales").desc(), F.col("customer_name").asc()],
                             name="sales_rank")
    # Counted from the ranked rows, which read the ranking's checkpoint rather than the sales.
    n = ranked.agg(F.count(F.lit(1))).scalar()
    position = n + 1 - F.col("sales_rank")
    return ranked.select("customer_name", "total_sales",
                         F.col("sales_rank").cast("int").alias("sales_rank"),
                         ntile_of(position, n, 10).alias("decile"))


SALES_ORDER = ["order_date", "transaction_id", "product_id", "sales"]


def sales_lag(sales: DataFrame, block_rows: int = FRAME_BLOCK_ROWS) -> DataFrame:
    """Each row with the previous **row's** sales in (date, transaction, product, sales) order."""
    base = sales.select(*SALES_ORDER)
    ranked = with_row_number(base, [F.col(c).asc() for c in SALES_ORDER], name="_rn")
    out = ordered_frame(ranked, "_rn", [], 1,
                        {"previous_sales": lambda w: F.lag("sales", 1).over(w)}, block_rows)
    return out.select(*SALES_ORDER, "previous_sales")


def sales_moving_average(sales: DataFrame, n: int = 7, block_rows: int = FRAME_BLOCK_ROWS) -> DataFrame:
    """Mean sales of the current and n−1 preceding **rows** in the same order as `sales_lag`."""
    base = sales.select(*SALES_ORDER)
    ranked = with_row_number(base, [F.col(c).asc() for c in SALES_ORDER], name="_rn")
    out = ordered_frame(
        ranked, "_rn", [], n - 1,
        {"moving_avg_7": lambda w: F.avg(F.col("sales").cast("double")).over(w.rowsBetween(-(n - 1), 0))},
        block_rows)
    return out.select(*SALES_ORDER, "moving_avg_7")


def high_value_customers(sales: DataFrame, minimum: float = 1000) -> DataFrame:
    per = sales.filter(F.col("customer_name").isNotNull()).groupBy("customer_name") \
        .agg(_sum("sales", "total_sales"))
    return per.filter(F.col("total_sales") > F.lit(minimum))


def monthly_sales_summary(sales: DataFrame) -> DataFrame:
    """Σ sales and line count per calendar month (first day of the month)."""
    return sales.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        _sum("sales", "total_sales"), F.count(F.lit(1)).alias("transactions"))


def ecommerce_slices(sales: DataFrame, region: str = "NV",
                     since: dt.date = dt.date(2024, 7, 1)) -> DataFrame:
    """Σ sales and rows per category for one region since a date."""
    f = sales.filter((F.col("region") == region) & (F.col("order_date") >= F.lit(since)))
    return f.groupBy("category").agg(_sum("sales", "total_sales"),
                                     F.count(F.lit(1)).alias("transactions"))


def category_month_region(sales: DataFrame, category: str = "Electronics") -> DataFrame:
    """For one category: Σ, mean and count of sales by month number (years merge) and region."""
    f = sales.filter(F.col("category") == category)
    return f.groupBy("order_month", "region").agg(
        _sum("sales", "total_sales"), F.avg(F.col("sales").cast("double")).alias("avg_sales"),
        F.count(F.lit(1)).alias("transactions"))


def completed_transactions(transactions: DataFrame) -> DataFrame:
    """Count and revenue (one total) of transactions whose status is 'completed'."""
    done = transactions.filter(F.col("status") == "completed")
    return done.agg(F.count(F.lit(1)).alias("completed_count"),
                    F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(22,2)").alias("revenue"))


def publish_retail_reports(spark: SparkSession, enriched: DataFrame, root: str) -> DataFrame:
    """Replace the enriched sales table under `root`, register the monthly, category and customer
    report views, and materialise the monthly summary. Returns the enriched table as written."""
    import uuid

    path = f"{root.rstrip('/')}/enriched_sales/v={uuid.uuid4().hex}"
    enriched.write.mode("errorifexists").parquet(path)
    written = spark.read.parquet(path)
    monthly_summary(written).createOrReplaceTempView("monthly_summary")
    category_performance(written).createOrReplaceTempView("category_performance")
    top_customers(written).createOrReplaceTempView("top_customers")
    monthly_sales_summary(written).write.mode("overwrite").parquet(
        f"{root.rstrip('/')}/monthly_sales_summary")
    return written
