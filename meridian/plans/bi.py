"""Warehouse analytics over the sales star: revenue trends, rankings, segments, RFM scores,
growth, efficiency, seasonality, cohorts and promotion lift.

``net`` is the fact's ``net_amount`` and every "mean" is per fact line. Labels that count rows
(a "7-day" mean, the "previous month") really count rows, as documented per function.
Dimension joins are equi-joins that Catalyst plans itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.functions.exprs import safe_div
from meridian.plans.warehouse import STAR_CTES, Star

AS_OF = dt.date(2025, 1, 1)


def _net_sum(name: str = "total_net"):
    return F.sum("net_amount").cast("decimal(22,2)").alias(name)


def _net_mean(name: str = "avg_line_net"):
    return F.avg(F.col("net_amount").cast("double")).alias(name)


def fact_with_dates(star: Star) -> DataFrame:
    """Fact rows inner-joined to the date dimension (unknown dates drop out)."""
    dates = star.dim_date
    return star.fact.join(dates, "date_key", "inner")


def monthly_sales_trend(star: Star) -> DataFrame:
    """Per (year, month): Σ net, distinct customers and transactions, mean net per line."""
    return fact_with_dates(star).groupBy("year_number", "month_number").agg(
        _net_sum(),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("transaction_id").alias("transactions"),
        _net_mean())


def product_ranking(star: Star) -> DataFrame:
    """Per (product name, top category, brand): Σ quantity, Σ net, distinct customers; no limit."""
    prods = star.dim_product.select("product_id", "product_name", "category_l1",
                                                       "brand")
    return star.fact.join(prods, "product_id").groupBy("product_name", "category_l1", "brand").agg(
        F.sum(F.col("quantity_sold").cast("long")).alias("total_quantity"),
        _net_sum(),
        F.count_distinct("customer_id").alias("customers"))


def store_performance(star: Star) -> DataFrame:
    """Per store: Σ net, distinct transactions and customers, mean net, net per square foot."""
    stores = star.dim_store.select("store_id", "store_name", "city", "state",
                                                      "size_sqft")
    agg = star.fact.join(stores, "store_id").groupBy("store_name", "city", "state", "size_sqft").agg(
        _net_sum(),
        F.count_distinct("transaction_id").alias("transactions"),
        F.count_distinct("customer_id").alias("customers"),
        _net_mean())
    return agg.withColumn("net_per_sqft",
                          safe_div(F.col("total_net").cast("double"), F.col("size_sqft").cast("double")))


def _with_customers(star: Star, cols: list[str]) -> DataFrame:
    cust = star.customers.select("customer_id", *cols)
    return star.fact.join(cust, "customer_id")


def segment_analysis(star: Star) -> DataFrame:
    """Per customer segment (as stored): distinct customers, Σ and mean net, Σ quantity."""
    return _with_customers(star, ["segment"]).groupBy("segment").agg(
        F.count_distinct("customer_id").alias("customers"), _net_sum(), _net_mean(),
        F.sum(F.col("quantity_sold").cast("long")).alias("total_quantity"))


def daily_sales(star: Star) -> DataFrame:
    """Per day: sums of the per-store summary rows (a customer in two stores counts twice) and
    the unweighted mean of their per-line means."""
    dates = star.dim_date.select("date_key", "date_actual")
    return star.daily_summary.join(dates, "date_key").groupBy("date_actual").agg(
        F.sum("total_transactions").alias("transactions"),
        F.sum("total_line_items").alias("line_items"),
        F.sum("total_customers").alias("customers"),
        F.sum("total_net").cast("decimal(22,2)").alias("total_net"),
        F.avg("avg_line_net").alias("avg_line_net"))


def category_sales(star: Star) -> DataFrame:
    """Per top-level category: distinct products, Σ net, Σ quantity, mean fact unit price."""
    prods = star.dim_product.select("product_id", "category_l1")
    return star.fact.join(prods, "product_id").groupBy("category_l1").agg(
        F.count_distinct("product_id").alias("products"), _net_sum(),
        F.sum(F.col("quantity_sold").cast("long")).alias("total_quantity"),
        F.avg(F.col("unit_price").cast("double")).alias("avg_unit_price"))


def customer_geography(star: Star) -> DataFrame:
    """Per (state, city) as stored: distinct customers, Σ and mean net."""
    return _with_customers(star, ["state", "city"]).groupBy("state", "city").agg(
        F.count_distinct("customer_id").alias("customers"), _net_sum(), _net_mean())


def payment_analysis(star: Star) -> DataFrame:
    """Per non-NULL payment method (case and space variants are separate groups)."""
    return star.fact.filter(F.col("payment_method").isNotNull()).groupBy("payment_method").agg(
        F.count_distinct("transaction_id").alias("transactions"), _net_sum(), _net_mean(),
        F.sum("discount_amount").cast("decimal(22,2)").alias("total_discount"))


def weekend_vs_weekday(star: Star) -> DataFrame:
    """Weekend against weekday: distinct transactions and customers, Σ and mean net."""
    f = fact_with_dates(star).withColumn(
        "day_type", F.when(F.col("is_weekend"), "Weekend").otherwise("Weekday"))
    return f.groupBy("day_type").agg(
        F.count_distinct("transaction_id").alias("transactions"), _net_sum(), _net_mean(),
        F.count_distinct("customer_id").alias("customers"))


def promotion_summary(star: Star) -> DataFrame:
    """Per promotion code that is neither NULL nor empty (a code of spaces is a code)."""
    f = star.fact.filter(F.col("promotion_code").isNotNull() & (F.col("promotion_code") != ""))
    return f.groupBy("promotion_code").agg(
        F.count_distinct("transaction_id").alias("transactions"),
        F.sum("discount_amount").cast("decimal(22,2)").alias("total_discount"),
        F.avg(F.col("discount_amount").cast("double")).alias("avg_discount"),
        _net_sum())


def rfm_thresholds(star: Star, as_of: dt.date = AS_OF) -> DataFrame:
    """Fixed-threshold RFM scores and named segments for current customers.

    recency = as_of − last purchase date; frequency = distinct purchase dates; monetary = Σ net.
    """
    cust = star.customers.filter(F.col("is_current")).select("customer_id")
    f = fact_with_dates(star).join(cust, "customer_id")
    per = f.groupBy("customer_id").agg(
        F.date_diff(F.lit(as_of), F.max("date_actual")).cast("int").alias("recency_days"),
        F.count_distinct("date_actual").alias("frequency"),
        F.sum("net_amount").cast("decimal(22,2)").alias("monetary"))
    r, fq, m = F.col("recency_days"), F.col("frequency"), F.col("monetary")

    def score(conds):
        e = F.when(conds[0], 5).when(conds[1], 4).when(conds[2], 3).when(conds[3], 2).otherwise(1)
        return e.cast("int")

    per = per.select(
        "*",
        score([r <= 7, r <= 14, r <= 30, r <= 60]).alias("recency_score"),
        score([fq >= 5, fq >= 4, fq >= 3, fq >= 2]).alias("frequency_score"),
        score([m >= 5000, m >= 2000, m >= 1000, m >= 500]).alias("monetary_score"))
    rs, fs, ms = F.col("recency_score"), F.col("frequency_score"), F.col("monetary_score")
    segment = (F.when((rs >= 4) & (fs >= 4) & (ms >= 4), "Champions")
               .when((rs >= 3) & (fs >= 3) & (ms >= 3), "Loyal Customers")
               .when((rs >= 4) & (fs <= 2), "New Customers")
               .when((rs <= 2) & (fs >= 3), "At Risk")
               .when((rs <= 2) & (fs <= 2), "Lost Customers")
               .otherwise("Standard"))
    return per.withColumn("segment", segment)


def product_growth(star: Star) -> DataFrame:
    """Month-over-month revenue and quantity change per product name.

    The previous row is the previous month *with sales* for that name (not the calendar month);
    growth is NULL unless the previous value is positive; each name's first month is dropped.
    The window is partitioned by product name over a monthly aggregate, so each partition holds
    at most one row per month.
    """
    prods = star.dim_product.select("product_id", "product_name")
    monthly = (fact_with_dates(star).join(prods, "product_id")
               .withColumn("month", F.trunc("date_actual", "month"))
               .groupBy("product_name", "month").agg(
                   F.sum("net_amount").cast("decimal(22,2)").alias("revenue"),
                   F.sum(F.col("quantity_sold").cast("long")).alias("quantity")))
    w = Window.partitionBy("product_name").orderBy("month")
    prev_r = F.lag("revenue").over(w)
    prev_q = F.lag("quantity").over(w)
    out = monthly.select(
        "*",
        prev_r.alias("_pr"), prev_q.alias("_pq"),
        F.row_number().over(w).alias("_n"))
    growth = lambda cur, prev: F.when(F.col(prev) > 0, (F.col(cur).cast("double") - F.col(prev).cast("double"))
                                      / F.col(prev).cast("double") * 100)
    return out.filter(F.col("_n") > 1).select(
        "product_name", "month", "revenue", "quantity",
        growth("revenue", "_pr").alias("revenue_growth_pct"),
        growth("quantity", "_pq").alias("quantity_growth_pct"))


def store_efficiency(star: Star) -> DataFrame:
    """Per store: revenue per square foot and per trading day, customers per day, three RANKs
    (ties share and leave gaps) and a tier from the revenue rank. The ranks run over one row per
    store."""
    stores = star.dim_store.select("store_id", "size_sqft")
    per = fact_with_dates(star).join(stores, "store_id").groupBy("store_id", "size_sqft").agg(
        F.sum("net_amount").cast("decimal(22,2)").alias("revenue"),
        F.count_distinct("date_actual").alias("trading_days"),
        F.count_distinct("customer_id").alias("_customers"),
        _net_mean())
    per = per.select(
        "store_id", "revenue", "trading_days",
        safe_div(F.col("revenue").cast("double"), F.col("size_sqft").cast("double")).alias("revenue_per_sqft"),
        safe_div(F.col("revenue").cast("double"), F.col("trading_days").cast("double")).alias("revenue_per_day"),
        safe_div(F.col("_customers").cast("double"), F.col("trading_days").cast("double")).alias("customers_per_day"),
        "avg_line_net")
    per = per.select(
        "*",
        F.rank().over(Window.orderBy(F.col("revenue").desc())).cast("int").alias("revenue_rank"),
        F.rank().over(Window.orderBy(F.col("revenue_per_sqft").desc_nulls_last())).cast("int")
        .alias("efficiency_rank"),
        F.rank().over(Window.orderBy(F.col("avg_line_net").desc_nulls_last())).cast("int")
        .alias("avg_line_rank"))
    return per.withColumn("tier", F.when(F.col("revenue_rank") <= 3, "Top Performer")
                          .when(F.col("revenue_rank") <= 7, "Above Average")
                          .otherwise("Needs Improvement"))


def sales_seasonality(star: Star) -> DataFrame:
    """Daily Σ net with a 7-row moving mean, the total 7 rows earlier, and growth against it.
    Rows, not calendar days; the windows run over one row per day with sales."""
    daily = fact_with_dates(star).groupBy("date_actual").agg(
        _net_sum(),
        F.count_distinct("transaction_id").alias("transactions"),
        F.count_distinct("customer_id").alias("customers"))
    w = Window.orderBy("date_actual")
    out = daily.select(
        "*",
        F.avg(F.col("total_net").cast("double")).over(w.rowsBetween(-6, 0)).alias("moving_avg_7"),
        F.lag("total_net", 7).over(w).alias("net_lag_7"))
    return out.withColumn("growth_pct_7", safe_div(
        F.col("total_net").cast("double") - F.col("net_lag_7").cast("double"),
        F.col("net_lag_7").cast("double")) * 100)


def cohort_retention(star: Star, max_months: int = 12) -> DataFrame:
    """Monthly first-purchase cohorts and the share active at each whole-month offset.

    The offset counts whole months from the first purchase date (a month counts once the day of
    month is reached), so 31 Jan to 29 Feb is 0 months.
    """
    f = fact_with_dates(star).filter(F.col("customer_id").isNotNull()) \
        .select("customer_id", "date_actual")
    first = f.groupBy("customer_id").agg(F.min("date_actual").alias("first_date"))
    j = f.join(first, "customer_id")
    offset = F.timestamp_diff("MONTH", F.col("first_date").cast("timestamp"),
                              F.col("date_actual").cast("timestamp")).cast("int")
    active = (j.select("customer_id", F.trunc("first_date", "month").alias("cohort"),
                       offset.alias("month_offset"))
              .filter(F.col("month_offset").between(0, max_months))
              .groupBy("cohort", "month_offset")
              .agg(F.count_distinct("customer_id").alias("active_customers")))
    sizes = first.groupBy(F.trunc("first_date", "month").alias("cohort")).agg(
        F.count(F.lit(1)).alias("cohort_size"))
    out = active.join(sizes, "cohort")
    return out.select("cohort", "month_offset", "cohort_size", "active_customers",
                      (F.col("active_customers") / F.col("cohort_size") * 100).alias("retention_pct"))


def promotion_lift(star: Star) -> DataFrame:
    """Per non-empty promotion code: discount rate, lift of mean net over lines without a code,
    net per discount unit, distinct customers. The baseline is a scalar subquery."""
    f = star.fact
    no_code = F.col("promotion_code").isNull() | (F.col("promotion_code") == "")
    baseline = f.filter(no_code).agg(F.avg(F.col("net_amount").cast("double")).alias("_base"))
    per = f.filter(~no_code).groupBy("promotion_code").agg(
        F.sum("discount_amount").alias("_disc"),
        F.sum("gross_amount").alias("_gross"),
        F.sum("net_amount").alias("_net"),
        F.avg(F.col("net_amount").cast("double")).alias("_mean"),
        F.count_distinct("customer_id").alias("customers"))
    base = baseline.select(F.col("_base")).scalar()
    j = per.withColumn("_base", base)
    return j.select(
        "promotion_code",
        (safe_div(F.col("_disc").cast("double"), F.col("_gross").cast("double")) * 100).alias("discount_rate_pct"),
        (safe_div(F.col("_mean") - F.col("_base"), F.col("_base")) * 100).alias("lift_pct"),
        safe_div(F.col("_net").cast("double"), F.col("_disc").cast("double")).alias("net_per_discount"),
        "customers")


def key_skew(star: Star) -> DataFrame:
    """Rows and Σ net per store key (the unknown store is a group), with each key's share."""
    per = star.fact.groupBy("store_id").agg(F.count(F.lit(1)).alias("rows"), _net_sum())
    total = star.fact.agg(F.count(F.lit(1))).scalar()
    return per.withColumn("_all", total).select(
        "store_id", "rows", "total_net", (F.col("rows") / F.col("_all") * 100).alias("share_pct"))


# Jobs over the staged tables in `data_dir`: each builds the star plan and runs one report.


def monthly_sales_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_sales_trend(Star.from_tables(spark, data_dir))


def product_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_ranking(Star.from_tables(spark, data_dir))


def store_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_performance(Star.from_tables(spark, data_dir))


def segment_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_analysis(Star.from_tables(spark, data_dir))


def daily_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_sales(Star.from_tables(spark, data_dir))


def category_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_sales(Star.from_tables(spark, data_dir))


def customer_geography_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_geography(Star.from_tables(spark, data_dir))


def payment_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_analysis(Star.from_tables(spark, data_dir))


def weekend_vs_weekday_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekend_vs_weekday(Star.from_tables(spark, data_dir))


def promotion_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return promotion_summary(Star.from_tables(spark, data_dir))


def rfm_thresholds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_thresholds(Star.from_tables(spark, data_dir))


def product_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_growth(Star.from_tables(spark, data_dir))


def store_efficiency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_efficiency(Star.from_tables(spark, data_dir))


def sales_seasonality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_seasonality(Star.from_tables(spark, data_dir))


def cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_retention(Star.from_tables(spark, data_dir))


def promotion_lift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return promotion_lift(Star.from_tables(spark, data_dir))


def key_skew_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return key_skew(Star.from_tables(spark, data_dir))


# Reference SQL (DuckDB, tables registered as views under their names): the monthly trend
# computed straight from the staged tables with the same guards and lookups.
MONTHLY_SALES_TREND_SQL = """
WITH s AS (
  SELECT *,
         regexp_full_match(quantity, '[0-9]+') AS q_ok,
         regexp_full_match(unit_price, '[0-9]+\\.?[0-9]*') AS p_ok,
         regexp_full_match(discount, '[0-9]+\\.?[0-9]*') AS d_ok,
         CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(transaction_date, '%Y-%m-%d') AS DATE) END AS d
  FROM stg_sales WHERE transaction_id IS NOT NULL),
m AS (
  SELECT transaction_id,
         CASE WHEN customer_id IN (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL)
              THEN customer_id END AS customer_id,
         d,
         CASE WHEN q_ok AND p_ok AND d_ok
              THEN CAST(CAST(quantity AS INTEGER) * TRY_CAST(unit_price AS DECIMAL(10,2)) AS DECIMAL(12,2))
                   - TRY_CAST(discount AS DECIMAL(10,2))
              ELSE 0 END AS net
  FROM s)
SELECT CAST(year(d) AS INTEGER) AS year_number, CAST(month(d) AS INTEGER) AS month_number,
       CAST(SUM(net) AS DECIMAL(22,2)) AS total_net, COUNT(DISTINCT customer_id) AS customers,
       COUNT(DISTINCT transaction_id) AS transactions, AVG(CAST(net AS DOUBLE)) AS avg_line_net
FROM m WHERE d BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'
GROUP BY 1, 2
"""


PAYMENT_ANALYSIS_SQL = STAR_CTES + """
SELECT payment_method, COUNT(DISTINCT transaction_id) AS transactions, SUM(net_amount) AS total_net,
       AVG(CAST(net_amount AS DOUBLE)) AS avg_line_net, SUM(discount_amount) AS total_discount
FROM fact WHERE payment_method IS NOT NULL GROUP BY 1
"""

PROMOTION_SUMMARY_SQL = STAR_CTES + """
SELECT promotion_code, COUNT(DISTINCT transaction_id) AS transactions, SUM(discount_amount) AS total_discount,
       AVG(CAST(discount_amount AS DOUBLE)) AS avg_discount, SUM(net_amount) AS total_net
FROM fact WHERE promotion_code IS NOT NULL AND promotion_code <> '' GROUP BY 1
"""

SEGMENT_ANALYSIS_SQL = STAR_CTES + """
SELECT c.segment, COUNT(DISTINCT f.customer_id) AS customers, SUM(net_amount) AS total_net,
       AVG(CAST(net_amount AS DOUBLE)) AS avg_line_net, SUM(quantity_sold) AS total_quantity
FROM fact f JOIN dim_customer c USING (customer_id) GROUP BY 1
"""

STORE_PERFORMANCE_SQL = STAR_CTES + """
SELECT s.store_name, s.city, s.state, s.size_int AS size_sqft, SUM(net_amount) AS total_net,
       COUNT(DISTINCT transaction_id) AS transactions, COUNT(DISTINCT customer_id) AS customers,
       AVG(CAST(net_amount AS DOUBLE)) AS avg_line_net,
       CASE WHEN s.size_int IS NULL OR s.size_int = 0 THEN NULL
            ELSE CAST(SUM(net_amount) AS DOUBLE) / s.size_int END AS net_per_sqft
FROM fact f JOIN dim_store s USING (store_id) GROUP BY 1, 2, 3, 4
"""

CATEGORY_SALES_SQL = STAR_CTES + """
SELECT p.category_l1, COUNT(DISTINCT f.product_id) AS products, SUM(net_amount) AS total_net,
       SUM(quantity_sold) AS total_quantity, AVG(CAST(f.unit_price AS DOUBLE)) AS avg_unit_price
FROM fact f JOIN dim_product p USING (product_id) GROUP BY 1
"""

KEY_SKEW_SQL = STAR_CTES + """
SELECT store_id, COUNT(*) AS rows, SUM(net_amount) AS total_net,
       COUNT(*) * 100.0 / (SELECT COUNT(*) FROM fact) AS share_pct
FROM fact GROUP BY 1
"""

PRODUCT_RANKING_SQL = STAR_CTES + """
SELECT p.product_name, p.category_l1, p.brand, SUM(quantity_sold) AS total_quantity, SUM(net_amount) AS total_net,
       COUNT(DISTINCT customer_id) AS customers
FROM fact f JOIN dim_product p USING (product_id) GROUP BY 1, 2, 3
"""

CUSTOMER_GEOGRAPHY_SQL = STAR_CTES + """
SELECT c.state, c.city, COUNT(DISTINCT customer_id) AS customers, SUM(net_amount) AS total_net,
       AVG(CAST(net_amount AS DOUBLE)) AS avg_line_net
FROM fact f JOIN dim_customer c USING (customer_id) GROUP BY 1, 2
"""

WEEKEND_VS_WEEKDAY_SQL = STAR_CTES + """
SELECT CASE WHEN is_weekend THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       COUNT(DISTINCT transaction_id) AS transactions, SUM(net_amount) AS total_net,
       AVG(CAST(net_amount AS DOUBLE)) AS avg_line_net, COUNT(DISTINCT customer_id) AS customers
FROM fact_dated GROUP BY 1
"""

DAILY_SALES_SQL = STAR_CTES + """,
per_store AS (
  SELECT date_key, store_id, COUNT(DISTINCT transaction_id) AS t, COUNT(*) AS li,
         COUNT(DISTINCT customer_id) AS c, SUM(net_amount) AS n, AVG(CAST(net_amount AS DOUBLE)) AS a
  FROM fact GROUP BY 1, 2)
SELECT date_actual, SUM(t) AS transactions, SUM(li) AS line_items, SUM(c) AS customers, SUM(n) AS total_net,
       AVG(a) AS avg_line_net
FROM per_store JOIN dim_date USING (date_key) GROUP BY 1
"""

RFM_THRESHOLDS_SQL = STAR_CTES + """,
g AS (
  SELECT customer_id, DATE '2025-01-01' - MAX(date_actual) AS recency_days,
         COUNT(DISTINCT date_actual) AS frequency, SUM(net_amount) AS monetary
  FROM fact_dated JOIN dim_customer USING (customer_id) GROUP BY 1),
sc AS (
  SELECT *,
         CASE WHEN recency_days <= 7 THEN 5 WHEN recency_days <= 14 THEN 4 WHEN recency_days <= 30 THEN 3
              WHEN recency_days <= 60 THEN 2 ELSE 1 END AS r,
         CASE WHEN frequency >= 5 THEN 5 WHEN frequency >= 4 THEN 4 WHEN frequency >= 3 THEN 3
              WHEN frequency >= 2 THEN 2 ELSE 1 END AS fq,
         CASE WHEN monetary >= 5000 THEN 5 WHEN monetary >= 2000 THEN 4 WHEN monetary >= 1000 THEN 3
              WHEN monetary >= 500 THEN 2 ELSE 1 END AS m
  FROM g)
SELECT customer_id, recency_days, frequency, monetary, r AS recency_score, fq AS frequency_score,
       m AS monetary_score,
       CASE WHEN r >= 4 AND fq >= 4 AND m >= 4 THEN 'Champions'
            WHEN r >= 3 AND fq >= 3 AND m >= 3 THEN 'Loyal Customers'
            WHEN r >= 4 AND fq <= 2 THEN 'New Customers'
            WHEN r <= 2 AND fq >= 3 THEN 'At Risk'
            WHEN r <= 2 AND fq <= 2 THEN 'Lost Customers'
            ELSE 'Standard' END AS segment
FROM sc
"""

PRODUCT_GROWTH_SQL = STAR_CTES + """,
monthly AS (
  SELECT p.product_name, date_trunc('month', date_actual)::DATE AS "month", SUM(net_amount) AS revenue,
         SUM(quantity_sold) AS quantity
  FROM fact_dated JOIN dim_product p USING (product_id) GROUP BY 1, 2),
l AS (
  SELECT *, LAG(revenue) OVER w AS pr, LAG(quantity) OVER w AS pq, ROW_NUMBER() OVER w AS rn
  FROM monthly WINDOW w AS (PARTITION BY product_name ORDER BY "month"))
SELECT product_name, "month", revenue, quantity,
       CASE WHEN pr > 0 THEN CAST(revenue - pr AS DOUBLE) / CAST(pr AS DOUBLE) * 100 END AS revenue_growth_pct,
       CASE WHEN pq > 0 THEN (quantity - pq) / pq * 100 END AS quantity_growth_pct
FROM l WHERE rn > 1
"""

STORE_EFFICIENCY_SQL = STAR_CTES + """,
g AS (
  SELECT store_id, SUM(net_amount) AS revenue, COUNT(DISTINCT date_actual) AS trading_days, MAX(s.size_int) AS sz,
         COUNT(DISTINCT customer_id) AS cu, AVG(CAST(net_amount AS DOUBLE)) AS avg_line_net
  FROM fact_dated JOIN dim_store s USING (store_id) GROUP BY 1),
h AS (
  SELECT *, CASE WHEN sz IS NULL OR sz = 0 THEN NULL ELSE CAST(revenue AS DOUBLE) / sz END AS revenue_per_sqft,
         CAST(revenue AS DOUBLE) / trading_days AS revenue_per_day, cu / trading_days AS customers_per_day,
         RANK() OVER (ORDER BY revenue DESC) AS revenue_rank
  FROM g)
SELECT store_id, revenue, trading_days, revenue_per_sqft, revenue_per_day, customers_per_day, avg_line_net,
       revenue_rank, RANK() OVER (ORDER BY revenue_per_sqft DESC NULLS LAST) AS efficiency_rank,
       RANK() OVER (ORDER BY avg_line_net DESC) AS avg_line_rank,
       CASE WHEN revenue_rank <= 3 THEN 'Top Performer' WHEN revenue_rank <= 7 THEN 'Above Average'
            ELSE 'Needs Improvement' END AS tier
FROM h
"""

SALES_SEASONALITY_SQL = STAR_CTES + """,
daily AS (
  SELECT date_actual, SUM(net_amount) AS total_net, COUNT(DISTINCT transaction_id) AS transactions,
         COUNT(DISTINCT customer_id) AS customers
  FROM fact_dated GROUP BY 1),
w AS (
  SELECT *, AVG(CAST(total_net AS DOUBLE)) OVER (ORDER BY date_actual ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
              AS moving_avg_7,
         LAG(total_net, 7) OVER (ORDER BY date_actual) AS net_lag_7
  FROM daily)
SELECT *, CASE WHEN net_lag_7 IS NULL OR net_lag_7 = 0 THEN NULL
               ELSE CAST(total_net - net_lag_7 AS DOUBLE) / CAST(net_lag_7 AS DOUBLE) * 100 END AS growth_pct_7
FROM w
"""

COHORT_RETENTION_SQL = STAR_CTES + """,
p AS (SELECT customer_id, date_actual FROM fact_dated WHERE customer_id IS NOT NULL),
firsts AS (SELECT customer_id, MIN(date_actual) AS fp FROM p GROUP BY 1),
o AS (
  SELECT p.customer_id, date_trunc('month', fp)::DATE AS cohort,
         (year(date_actual) - year(fp)) * 12 + month(date_actual) - month(fp)
           - CASE WHEN day(date_actual) < day(fp) THEN 1 ELSE 0 END AS off
  FROM p JOIN firsts USING (customer_id)),
sizes AS (SELECT date_trunc('month', fp)::DATE AS cohort, COUNT(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT cohort, off AS month_offset, cohort_size, COUNT(DISTINCT customer_id) AS active_customers,
       COUNT(DISTINCT customer_id) / cohort_size * 100 AS retention_pct
FROM o JOIN sizes USING (cohort) WHERE off BETWEEN 0 AND 12 GROUP BY 1, 2, 3
"""

PROMOTION_LIFT_SQL = STAR_CTES + """,
b AS (SELECT AVG(CAST(net_amount AS DOUBLE)) AS base FROM fact WHERE promotion_code IS NULL OR promotion_code = ''),
g AS (
  SELECT promotion_code, SUM(discount_amount) AS sd, SUM(gross_amount) AS sg, AVG(CAST(net_amount AS DOUBLE)) AS mn,
         SUM(net_amount) AS sn, COUNT(DISTINCT customer_id) AS customers
  FROM fact WHERE promotion_code IS NOT NULL AND promotion_code <> '' GROUP BY 1)
SELECT promotion_code,
       CASE WHEN sg <> 0 THEN CAST(sd AS DOUBLE) / CAST(sg AS DOUBLE) * 100 END AS discount_rate_pct,
       CASE WHEN base <> 0 THEN (mn - base) / base * 100 END AS lift_pct,
       CASE WHEN sd <> 0 THEN CAST(sn AS DOUBLE) / CAST(sd AS DOUBLE) END AS net_per_discount, customers
FROM g, b
"""
