"""Reports on the daily data platform and on the channels through which customers buy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.sources.tables import read_table

UNKNOWN_CHANNEL = "unknown"


def platform_delivery_report(runs: DataFrame, minutes: int = 15) -> DataFrame:
    """Per platform and month: days due, delivered, and delivered within `minutes` of the run's start."""
    tasks = runs.dropDuplicates(["run_id", "task_id", "attempt"])
    loaded = (F.col("task_id") == "load_warehouse") & (F.col("status") == "SUCCESS")
    per_run = tasks.groupBy("pipeline_name", "execution_date", "run_id").agg(
        F.min("start_time").alias("_start"), F.min(F.when(loaded, F.col("end_time"))).alias("_end"),
        F.count_if(loaded).alias("_loads"), F.count_if(F.col("attempt") > 1).alias("_retries"),
        F.sum(F.when(loaded, F.col("records_processed"))).alias("_records"))
    on_time = F.col("_end") < F.col("_start") + F.make_dt_interval(mins=F.lit(minutes))
    day = F.col("execution_date")
    return per_run.groupBy("pipeline_name", F.trunc("execution_date", "month").alias("month")).agg(
        F.count_distinct(day).alias("due_days"),
        F.count_distinct(F.when(F.col("_loads") > 0, day)).alias("delivered_days"),
        F.count_distinct(F.when(on_time, day)).alias("on_time_days"),
        F.sum("_retries").alias("retries"), F.coalesce(F.sum("_records"), F.lit(0)).alias("records_loaded"))


def clean_channel(channel: str = "channel") -> Column:
    text = F.trim(F.regexp_replace(F.lower(channel), r"(?U)\s+", " "))
    return F.when(text != "", text).otherwise(UNKNOWN_CHANNEL)


def channel_mix(purchases: DataFrame) -> DataFrame:
    """Customers, purchases and spend for each combination of channels that customers use."""
    own = purchases.dropDuplicates(["purchase_id"]).withColumn("channel", clean_channel())
    known = F.when(F.col("channel") != UNKNOWN_CHANNEL, F.col("channel"))
    per_customer = own.groupBy("customer_id").agg(
        F.array_join(F.array_sort(F.collect_set(known)), "+").alias("channels"), F.count(F.lit(1)).alias("_purchases"),
        F.coalesce(F.sum("amount_spent"), F.lit(0.0)).alias("_spent"))
    return per_customer.groupBy("channels").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("_purchases").alias("purchases"), F.sum("_spent").alias("total_spent")) \
        .withColumn("spent_per_customer", F.col("total_spent") / F.col("customers"))


# Jobs over the platform_runs and retail_purchases tables in `data_dir`.


def platform_delivery_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return platform_delivery_report(read_table(spark, data_dir, "platform_runs"))


def channel_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_mix(read_table(spark, data_dir, "retail_purchases"))
