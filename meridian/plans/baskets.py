"""Reports on what sells together and on store days that depart from the usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.plans.warehouse import UNKNOWN_DATE_KEY, Star


def bought_together(fact: DataFrame, k: int = 5) -> DataFrame:
    """The `k` products that share most transactions with each product, with the lift over chance.

    A basket is the set of products of one transaction, so pairs grow with the few lines of a transaction only.
    """
    lines = fact.filter(F.col("product_id").isNotNull() & F.col("transaction_id").isNotNull()) \
        .select("transaction_id", "product_id").distinct()
    other = lines.select("transaction_id", F.col("product_id").alias("companion_id"))
    pairs = lines.join(other, "transaction_id").filter("product_id <> companion_id") \
        .groupBy("product_id", "companion_id").agg(F.count(F.lit(1)).alias("baskets"))
    single = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    total = lines.select("transaction_id").distinct().agg(F.count(F.lit(1))).scalar()
    place = F.row_number().over(Window.partitionBy("product_id").orderBy(F.col("baskets").desc(), "companion_id"))
    best = pairs.withColumn("rank", place.cast("int")).filter(F.col("rank") <= k)
    return (best.join(single, "product_id")
            .join(single.select(F.col("product_id").alias("companion_id"), F.col("_n").alias("_m")), "companion_id")
            .select("product_id", "rank", "companion_id", "baskets",
                    (F.col("baskets").cast("double") * total / (F.col("_n") * F.col("_m"))).alias("lift")))


def store_sales_anomalies(fact: DataFrame, days: int = 28, deviations: float = 3.0) -> DataFrame:
    """Store days whose revenue lies more than `deviations` standard deviations from the mean of the `days` before.

    Days without sales count as 0. The window runs over one row per store and day.
    """
    date = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    sales = fact.filter((F.col("date_key") != UNKNOWN_DATE_KEY) & F.col("store_id").isNotNull()) \
        .groupBy("store_id", date.alias("date")).agg(F.sum("net_amount").alias("_sum"))
    calendar = sales.groupBy("store_id").agg(F.min("date").alias("a"), F.max("date").alias("b")) \
        .select("store_id", F.explode(F.sequence("a", "b")).alias("date"))
    daily = calendar.join(sales, ["store_id", "date"], "left") \
        .withColumn("revenue", F.coalesce("_sum", F.lit(0)).cast("decimal(22,2)"))
    before = Window.partitionBy("store_id").orderBy("date").rowsBetween(-days, -1)
    value = F.col("revenue").cast("double")
    judged = daily.select("store_id", "date", "revenue", F.avg(value).over(before).alias("expected"),
                          F.stddev_samp(value).over(before).alias("deviation"), F.count(F.lit(1)).over(before).alias("_days"))
    return judged.filter((F.col("_days") == days) & (F.col("deviation") > 0)
                         & (F.abs(value - F.col("expected")) > deviations * F.col("deviation"))).select(
        "store_id", "date", "revenue", "expected", "deviation",
        F.when(value > F.col("expected"), "HIGH").otherwise("LOW").alias("direction"))


# Jobs over the staged tables in `data_dir`.


def bought_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bought_together(Star.from_tables(spark, data_dir).fact)


def store_sales_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_sales_anomalies(Star.from_tables(spark, data_dir).fact)
