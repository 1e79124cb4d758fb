"""Customer and marketing analytics: unified customer view, RFM quintiles and segments, product
performance, source standardisation with a quality gate, and the daily platform run.

Quantile edges are exact (linear interpolation between order statistics). Only the handful of
order statistics each edge needs reaches the driver; the ranking itself is distributed.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.functions.exprs import SIGNED_NUMBER_TEXT, safe_div
from meridian.operators.ordered import checkpointed, exact_quantiles, with_row_number
from meridian.operators.upsert import upsert
from meridian.plans.warehouse import STAR_CTES, UNKNOWN_DATE_KEY, Star, Warehouse, build_dim_product
from meridian.session import new_workspace
from meridian.sources.tables import read_if_there, read_table

log = logging.getLogger(__name__)
AS_OF = dt.date(2025, 1, 1)
QUINTILES = [0.2, 0.4, 0.6, 0.8]


def purchases_from_fact(fact: DataFrame) -> DataFrame:
    """(customer_id, transaction_date, amount) for fact lines with a known date and customer."""
    return fact.filter((F.col("date_key") != UNKNOWN_DATE_KEY) & F.col("customer_id").isNotNull()) \
        .select("customer_id",
                F.to_date(F.col("date_key").cast("string"), "yyyyMMdd").alias("transaction_date"),
                F.col("net_amount").alias("amount"))


def customer_360(purchases: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Per customer: Σ amount, mean amount (2 dp, half-even), count of non-NULL amounts, first
    and last purchase dates, days since the last purchase."""
    return purchases.groupBy("customer_id").agg(
        F.sum("amount").cast("decimal(22,2)").alias("total_spent"),
        F.bround(F.avg("amount"), 2).cast("decimal(14,2)").alias("avg_order_value"),
        F.count("amount").alias("order_count"),
        F.min("transaction_date").alias("first_purchase"),
        F.max("transaction_date").alias("last_purchase"),
    ).withColumn("days_since_last", F.date_diff(F.lit(as_of), F.col("last_purchase")).cast("int"))


def _edges_below(value: Column, edges: list[float | None]) -> Column:
    total = F.lit(0)
    for e in edges:
        if e is not None:
            total = total + F.when(value > F.lit(e), 1).otherwise(0)
    return total


def rfm_quintiles(c360: DataFrame) -> DataFrame:
    """Quintile scores from the 20/40/60/80% edges over all customers.

    Recency is reversed (5 − edges strictly below); frequency scores the row rank of
    order_count (ties by customer id); monetary scores total_spent (1 + edges strictly below).
    A repeated edge leaves a bin empty, as value-based quantile binning does.
    """
    # One row per customer, read by four passes below: checkpoint it once in the shared folder.
    c360 = checkpointed(c360)
    rec_edges = exact_quantiles(c360, "days_since_last", QUINTILES)
    mon_edges = exact_quantiles(c360, "total_spent", QUINTILES)
    ranked = with_row_number(c360.select("customer_id", "order_count", "days_since_last", "total_spent"),
                             [F.col("order_count").asc(), F.col("customer_id").asc()], name="_f_rank")
    n = c360.agg(F.count(F.lit(1))).first()[0]
    # Rank edges 1 + (n - 1)p computed in decimal: in binary, (n - 1)·0.6 can fall just below a whole
    # rank and move that rank up a score.
    freq_edges = [float(1 + (n - 1) * Decimal(str(p))) for p in QUINTILES] if n else []
    r = (5 - _edges_below(F.col("days_since_last").cast("double"), rec_edges)).cast("int")
    f = (1 + _edges_below(F.col("_f_rank").cast("double"), freq_edges)).cast("int")
    m = (1 + _edges_below(F.col("total_spent").cast("double"), mon_edges)).cast("int")
    scored = ranked.select("customer_id", r.alias("recency_score"), f.alias("frequency_score"),
                           m.alias("monetary_score"))
    score = F.col("recency_score") * 100 + F.col("frequency_score") * 10 + F.col("monetary_score")
    scored = scored.withColumn("rfm_score", score.cast("int"))
    s = F.col("rfm_score")
    return scored.withColumn("segment", F.when(s >= 544, "Champions").when(s >= 334, "Loyal Customers")
                             .when(s >= 244, "Potential Loyalists").when(s >= 144, "At Risk")
                             .otherwise("Lost Customers"))


def segment_insights(rfm: DataFrame, c360: DataFrame) -> DataFrame:
    """Per segment: size, share, mean and Σ spend, mean orders, the largest segment and risk flags.
    The share and top-segment windows run over one row per segment (five at most)."""
    j = rfm.select("customer_id", "segment").join(c360, "customer_id")
    per = j.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("total_spent").cast("double")).alias("avg_spent"),
        F.sum("total_spent").cast("decimal(22,2)").alias("total_spent"),
        F.avg(F.col("order_count").cast("double")).alias("avg_orders"))
    everyone = Window.partitionBy()
    per = per.withColumn("share_pct", F.col("customers") / F.sum("customers").over(everyone) * 100)
    top = F.row_number().over(Window.orderBy(F.col("customers").desc(), F.col("segment").asc())) == 1
    flag = (F.when((F.col("segment") == "Champions") & (F.col("share_pct") < 20), "LOW_CHAMPIONS")
            .when((F.col("segment") == "At Risk") & (F.col("share_pct") > 25), "HIGH_AT_RISK"))
    return per.select("segment", "customers", "share_pct", "avg_spent", "total_spent", "avg_orders",
                      top.alias("is_top"), flag.alias("flag"))


def behaviour_segments(c360: DataFrame) -> DataFrame:
    spent, orders = F.col("total_spent"), F.col("order_count")
    label = (F.when((spent > 500) & (orders > 10), "High Value")
             .when((spent > 200) & (orders > 5), "Medium Value")
             .when(F.col("days_since_last") < 30, "Recent")
             .otherwise("Low Value"))
    return c360.select("customer_id", label.alias("behaviour_segment"))


def value_age_segments(purchasers: DataFrame) -> DataFrame:
    """Per (value segment, age group): customers and Σ purchase amount. Amount > 300 is High
    Value; age < 30 Young, < 50 Middle, else Senior."""
    value = F.when(F.col("purchase_amount") > 300, "High Value").otherwise("Regular")
    age = F.when(F.col("age") < 30, "Young").when(F.col("age") < 50, "Middle").otherwise("Senior")
    return purchasers.groupBy(value.alias("value_segment"), age.alias("age_group")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("purchase_amount").cast("decimal(16,2)").alias("total_amount"))


def _number(c: str) -> Column:
    t = F.trim(F.col(c))
    return F.when(t.rlike(SIGNED_NUMBER_TEXT), t.try_cast("double"))


def standard_transactions(stg_sales: DataFrame) -> DataFrame:
    """Staged sales lines in the common model: parsed date, numeric quantity and amount."""
    return stg_sales.select(
        "transaction_id", "customer_id", "product_id",
        F.try_to_date(F.col("transaction_date"), "yyyy-MM-dd").alias("transaction_date"),
        _number("quantity").alias("quantity"),
        (_number("quantity") * _number("unit_price")).alias("total_amount"))


def standardize_sources(stg_sales: DataFrame, stg_products: DataFrame) -> dict[str, DataFrame]:
    """Rename to the common model, parse dates, coerce amounts and add price tiers."""
    transactions = standard_transactions(stg_sales)
    price = _number("price")
    tier = (F.when((price > 0) & (price <= 25), "Budget").when((price > 25) & (price <= 100), "Mid-range")
            .when((price > 100) & (price <= 500), "Premium").when(price > 500, "Luxury"))
    products = stg_products.select("product_id", "product_name", "category", "brand",
                                   price.alias("price"), tier.alias("price_tier"))
    return {"transactions": transactions, "products": products}


def source_row_counts(sources: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name, amount in (("transactions", "total_amount"), ("products", "price")):
        df = sources[name]
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"),
                            F.count_if(F.col(amount).isNull()).alias("null_amounts"))
                     .select(F.lit(name).alias("source"), "row_count", "null_amounts"))
    return parts[0].unionByName(parts[1])


NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")


def _source_quality(name: str, df: DataFrame) -> DataFrame:
    """Completeness, id uniqueness and numeric validity of one source in a single aggregate."""
    cols = df.columns
    ids = [c for c in cols if "id" in c.lower()]
    numeric = [c for c, t in df.dtypes if t in NUMERIC_TYPES or t.startswith("decimal")]
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count(c).alias(f"nn_{i}") for i, c in enumerate(cols)]
    aggs += [F.count_distinct(c).alias(f"nd_{i}") for i, c in enumerate(ids)]
    aggs += [F.count_if(F.col(c) >= 0).alias(f"ok_{i}") for i, c in enumerate(numeric)]
    a = df.agg(*aggs)
    n = F.col("rows").cast("double")

    def mean(names):
        if not names:
            return F.lit(1.0)
        return sum((F.col(x) / n for x in names), F.lit(0.0)) / len(names)

    comp = F.bround(mean([f"nn_{i}" for i in range(len(cols))]), 4)
    uniq = F.bround(mean([f"nd_{i}" for i in range(len(ids))]), 4)
    valid = F.bround(mean([f"ok_{i}" for i in range(len(numeric))]), 4)
    out = a.select(F.lit(name).alias("source"), "rows", comp.alias("completeness"),
                   uniq.alias("uniqueness"), valid.alias("validity"))
    out = out.withColumn("overall", F.bround((F.col("completeness") + F.col("uniqueness")
                                               + F.col("validity")) / 3, 4))
    return out.withColumn("passed", (F.col("completeness") >= 0.95) & (F.col("uniqueness") >= 0.99)
                          & (F.col("validity") >= 0.90))


def dataset_quality_gate(sources: dict[str, DataFrame], pass_share: float = 0.8) -> DataFrame:
    """One row per source; gate_passed when at least `pass_share` of the sources pass."""
    rows = None
    for name, df in sources.items():
        q = _source_quality(name, df)
        rows = q if rows is None else rows.unionByName(q)
    everyone = Window.partitionBy()
    share = F.sum(F.col("passed").cast("int")).over(everyone) / F.count(F.lit(1)).over(everyone)
    return rows.withColumn("gate_passed", share >= pass_share)


def quality_metric_log(gate: DataFrame, run_date: dt.date = AS_OF) -> DataFrame:
    """Long rows per (source, metric) with PASS at ≥ 0.95 (overall ≥ 0.90)."""
    long = gate.select("source", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for m in ("completeness", "uniqueness", "validity", "overall")])).alias("m"))
    long = long.select("source", "m.metric", "m.value")
    bar = F.when(F.col("metric") == "overall", 0.90).otherwise(0.95)
    return long.select(F.lit(run_date).alias("run_date"), "source", "metric", "value",
                       F.when(F.col("value") >= bar, "PASS").otherwise("FAIL").alias("status"))


def log_quality_run(spark: SparkSession, rows: DataFrame, month: dt.date, log: str) -> None:
    """Check the staged sales loaded in one month and append the four metrics to the log. The log is only ever appended to."""
    gate = dataset_quality_gate({"transactions": standard_transactions(rows)})
    (quality_metric_log(gate, month).select(F.col("run_date").alias("run_month"), "metric", "value", "status")
     .coalesce(1).write.mode("append").parquet(log))


def quality_history(spark: SparkSession, stg_sales: DataFrame, log: str) -> DataFrame:
    """Run the check for every load month that the log doesn't hold yet, in time order, and report the whole log.

    Each run reads its own month only. `fails_so_far` counts a metric's failed runs up to each run; the log has four rows
    a month, so the window over it stays small. Rows without a load time belong to no run.
    """
    month = F.trunc("load_timestamp", "month")
    months = {r[0] for r in stg_sales.filter("load_timestamp is not null").select(month).distinct().collect()}
    stored = read_if_there(spark, log)
    done = {r[0] for r in stored.select("run_month").distinct().collect()} if stored is not None else set()
    for run in sorted(months - done):
        end = (run + dt.timedelta(days=32)).replace(day=1)
        loaded = (F.col("load_timestamp") >= F.lit(run).cast("timestamp")) & (F.col("load_timestamp") < F.lit(end).cast("timestamp"))
        log_quality_run(spark, stg_sales.filter(loaded), run, log)
    so_far = Window.partitionBy("metric").orderBy("run_month")
    return spark.read.schema("run_month date, metric string, value double, status string").parquet(log).withColumn(
        "fails_so_far", F.count_if(F.col("status") == "FAIL").over(so_far))


def referential_integrity(relations: list[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """Per (name, child, child column, parent, parent column): distinct non-NULL child keys, those
    absent from the parent, and 1 − missing / child keys."""
    parts = []
    for name, child, ccol, parent, pcol in relations:
        keys = child.select(F.col(ccol).alias("k")).filter(F.col("k").isNotNull()).distinct()
        pkeys = parent.select(F.col(pcol).alias("k")).filter(F.col("k").isNotNull()).distinct()
        marked = keys.join(pkeys.withColumn("_hit", F.lit(True)), "k", "left")
        parts.append(marked.agg(F.count(F.lit(1)).alias("child_keys"),
                                F.count_if(F.col("_hit").isNull()).alias("missing_keys"))
                     .select(F.lit(name).alias("relation"), "child_keys", "missing_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("integrity", F.when(F.col("child_keys") == 0, 1.0)
                          .otherwise(1 - F.col("missing_keys") / F.col("child_keys")))


def product_performance(transactions: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per (product, full category) with a known category: Σ quantity, Σ and mean amount,
    distinct customers, revenue per customer."""
    cats = dim_product.select("product_id", "category")
    j = transactions.join(cats, "product_id", "left").filter(F.col("category").isNotNull())
    per = j.groupBy("product_id", "category").agg(
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("total_amount").alias("avg_amount"),
        F.count_distinct("customer_id").alias("customers"))
    return per.withColumn("revenue_per_customer",
                          safe_div(F.col("total_revenue"), F.col("customers").cast("double")))


def customer_profiles(purchases: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """customer_360 with the quintile RFM scores and segment attached."""
    c360 = customer_360(purchases, as_of)
    rfm = rfm_quintiles(c360)
    return c360.join(rfm.select("customer_id", "recency_score", "frequency_score", "monetary_score",
                                "segment"), "customer_id")


def daily_platform_run(spark: SparkSession, stg_sales: DataFrame, stg_products: DataFrame,
                       purchases: DataFrame, root: str, as_of: dt.date = AS_OF) -> tuple[DataFrame, bool]:
    """Standardise sources, gate on quality, build customer value and segments, upsert them into
    the warehouse table under `root` (only when the gate passes) and log the metrics.

    Returns this run's processed customer rows and whether the gate passed. A run whose gate fails is logged as
    an error and recorded as FAILED under `root`/reports/runs.
    """
    root = root.rstrip("/")
    run = uuid.uuid4().hex
    sources = standardize_sources(stg_sales, stg_products)
    for name, df in sources.items():
        df.write.mode("overwrite").parquet(f"{root}/staged/{name}")
    staged = {name: spark.read.parquet(f"{root}/staged/{name}") for name in sources}
    gate = dataset_quality_gate(staged)
    gate_rows = gate.collect()  # one row per source
    passed = bool(gate_rows and gate_rows[0]["gate_passed"])
    quality_metric_log(gate, as_of).write.mode("append").parquet(f"{root}/quality_metrics")

    profiles = customer_profiles(purchases, as_of)
    profiles.write.mode("overwrite").parquet(f"{root}/processed/customers")
    processed = spark.read.parquet(f"{root}/processed/customers")
    perf = product_performance(staged["transactions"], build_dim_product(stg_products))
    perf.write.mode("overwrite").parquet(f"{root}/processed/products")

    if passed:
        stamp = F.lit(dt.datetime.combine(as_of, dt.time()))
        warehouse = Warehouse(spark, f"{root}/warehouse")
        old = warehouse.read("customers")
        warehouse.publish("customers", upsert(old, processed, ["customer_id"], stamp) if old is not None else
                          processed.select("*", stamp.alias("created_at"), stamp.alias("updated_at")))
        insights = segment_insights(processed.select("customer_id", "segment"), processed.drop("segment"))
        insights.coalesce(1).write.mode("overwrite").json(f"{root}/reports/insights")
    else:
        failed = ", ".join(r["source"] for r in gate_rows if not r["passed"])
        log.error("Quality gate failed for %s; the warehouse keeps its customers", failed)
    outcome = spark.createDataFrame([(run, as_of, "SUCCESS" if passed else "FAILED")], "run_id string, run_date date, status string")
    outcome.coalesce(1).write.mode("append").json(f"{root}/reports/runs")
    return processed, passed


def star_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases_from_fact(Star.from_tables(spark, data_dir).fact)


# Jobs over the staged tables in `data_dir`.


def customer_360_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_360(star_purchases(spark, data_dir))


def rfm_quintiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_quintiles(customer_360(star_purchases(spark, data_dir)))


def segment_insights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c360 = customer_360(star_purchases(spark, data_dir))
    return segment_insights(rfm_quintiles(c360), c360)


def behaviour_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour_segments(customer_360(star_purchases(spark, data_dir)))


def standardize_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_workspace(spark, "sources")
    sources = standardize_sources(read_table(spark, data_dir, "stg_sales"),
                                  read_table(spark, data_dir, "stg_products"))
    for name, df in sources.items():
        df.write.mode("overwrite").parquet(f"{root}/{name}")
    return source_row_counts({n: spark.read.parquet(f"{root}/{n}") for n in sources})


def dataset_quality_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dataset_quality_gate(standardize_sources(read_table(spark, data_dir, "stg_sales"),
                                                    read_table(spark, data_dir, "stg_products")))


def quality_metric_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    gate = dataset_quality_gate_job(spark, data_dir)
    path = f"{new_workspace(spark, 'metrics')}/quality_metrics"
    quality_metric_log(gate).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def referential_integrity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = read_table(spark, data_dir, "stg_sales")
    return referential_integrity([
        ("stg_sales.product_id → stg_products.product_id", sales, "product_id",
         read_table(spark, data_dir, "stg_products"), "product_id"),
        ("stg_sales.customer_id → stg_customers.customer_id", sales, "customer_id",
         read_table(spark, data_dir, "stg_customers"), "customer_id"),
        ("stg_sales.store_id → stg_stores.store_id", sales, "store_id",
         read_table(spark, data_dir, "stg_stores"), "store_id"),
    ])


def product_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    sources = standardize_sources(read_table(spark, data_dir, "stg_sales"),
                                  read_table(spark, data_dir, "stg_products"))
    return product_performance(sources["transactions"],
                               build_dim_product(read_table(spark, data_dir, "stg_products")))


def daily_platform_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    processed, _ = daily_platform_run(
        spark, read_table(spark, data_dir, "stg_sales"), read_table(spark, data_dir, "stg_products"),
        star_purchases(spark, data_dir), new_workspace(spark, "platform"))
    return processed.select("customer_id", "total_spent", "avg_order_value", "order_count",
                            "first_purchase", "last_purchase", "days_since_last", "recency_score",
                            "frequency_score", "monetary_score", "segment")


# The mean is rounded half-even on exact integer cents (sum of cents over the line count), so the
# reference does not depend on a floating-point mean at .xx5 ties.
CUSTOMER_360_CTES = STAR_CTES + """,
purchases AS (
  SELECT customer_id, strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE AS d, net_amount
  FROM fact WHERE date_key <> 19000101 AND customer_id IS NOT NULL),
per_customer AS (
  SELECT customer_id, SUM(net_amount) AS total_spent, SUM(CAST(net_amount * 100 AS HUGEINT)) AS cents,
         COUNT(net_amount) AS order_count, MIN(d) AS first_purchase, MAX(d) AS last_purchase
  FROM purchases GROUP BY 1),
floored AS (SELECT *, CAST(floor(cents::DOUBLE / order_count) AS HUGEINT) AS fl FROM per_customer),
c360 AS (
  SELECT customer_id, total_spent,
         (fl + CASE WHEN 2 * (cents - fl * order_count) > order_count THEN 1
                    WHEN 2 * (cents - fl * order_count) = order_count AND fl % 2 <> 0 THEN 1
                    ELSE 0 END) / 100.0 AS avg_order_value,
         order_count, first_purchase, last_purchase, DATE '2025-01-01' - last_purchase AS days_since_last
  FROM floored)
"""

CUSTOMER_360_SQL = CUSTOMER_360_CTES + """
SELECT * FROM c360
"""

RFM_CTES = CUSTOMER_360_CTES + """,
edges AS (
  SELECT quantile_cont(days_since_last, [0.2, 0.4, 0.6, 0.8]) AS re,
         quantile_cont(CAST(total_spent AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS me, COUNT(*) AS n
  FROM c360),
ranked AS (SELECT *, ROW_NUMBER() OVER (ORDER BY order_count, customer_id) AS fr FROM c360),
scored AS (
  SELECT customer_id,
         5 - ((days_since_last > re[1])::INT + (days_since_last > re[2])::INT
              + (days_since_last > re[3])::INT + (days_since_last > re[4])::INT) AS recency_score,
         1 + ((fr > 1 + (n - 1) * 0.2)::INT + (fr > 1 + (n - 1) * 0.4)::INT
              + (fr > 1 + (n - 1) * 0.6)::INT + (fr > 1 + (n - 1) * 0.8)::INT) AS frequency_score,
         1 + ((CAST(total_spent AS DOUBLE) > me[1])::INT + (CAST(total_spent AS DOUBLE) > me[2])::INT
              + (CAST(total_spent AS DOUBLE) > me[3])::INT + (CAST(total_spent AS DOUBLE) > me[4])::INT)
           AS monetary_score
  FROM ranked, edges),
rfm AS (
  SELECT *, 100 * recency_score + 10 * frequency_score + monetary_score AS rfm_score,
         CASE WHEN 100 * recency_score + 10 * frequency_score + monetary_score >= 544 THEN 'Champions'
              WHEN 100 * recency_score + 10 * frequency_score + monetary_score >= 334 THEN 'Loyal Customers'
              WHEN 100 * recency_score + 10 * frequency_score + monetary_score >= 244 THEN 'Potential Loyalists'
              WHEN 100 * recency_score + 10 * frequency_score + monetary_score >= 144 THEN 'At Risk'
              ELSE 'Lost Customers' END AS segment
  FROM scored)
"""

RFM_QUINTILES_SQL = RFM_CTES + """
SELECT * FROM rfm
"""

SEGMENT_INSIGHTS_SQL = RFM_CTES + """,
per AS (
  SELECT segment, COUNT(*) AS customers, AVG(CAST(c.total_spent AS DOUBLE)) AS avg_spent,
         SUM(c.total_spent) AS total_spent, AVG(CAST(c.order_count AS DOUBLE)) AS avg_orders
  FROM rfm JOIN c360 c USING (customer_id) GROUP BY 1),
shares AS (SELECT *, customers * 100.0 / SUM(customers) OVER () AS share_pct FROM per)
SELECT segment, customers, share_pct, avg_spent, total_spent, avg_orders,
       ROW_NUMBER() OVER (ORDER BY customers DESC, segment) = 1 AS is_top,
       CASE WHEN segment = 'Champions' AND share_pct < 20 THEN 'LOW_CHAMPIONS'
            WHEN segment = 'At Risk' AND share_pct > 25 THEN 'HIGH_AT_RISK' END AS flag
FROM shares
"""

BEHAVIOUR_SEGMENTS_SQL = CUSTOMER_360_CTES + """
SELECT customer_id,
       CASE WHEN total_spent > 500 AND order_count > 10 THEN 'High Value'
            WHEN total_spent > 200 AND order_count > 5 THEN 'Medium Value'
            WHEN days_since_last < 30 THEN 'Recent'
            ELSE 'Low Value' END AS behaviour_segment
FROM c360
"""


def quality_metric_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_history(spark, read_table(spark, data_dir, "stg_sales"), f"{new_workspace(spark, 'quality')}/log")
