"""Predictions from the purchase history: which customers stop buying, and what each sales channel will take in.

Purchases are read as (purchase_id, customer_id, purchase_date, channel, amount_spent); rows with the same purchase_id are
copies and count once. Both models learn only from purchases before the day they predict from.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.plans.platform import clean_channel
from meridian.sources.tables import read_table

AS_OF = dt.date(2024, 10, 1)
FORECAST_FROM = dt.date(2024, 12, 4)
BUYING_FEATURES = ["recency", "purchase_days", "tenure", "usual_gap", "overdue", "last_30", "last_90", "last_180"]


def quarter_later(day: dt.date, quarters: int) -> dt.date:
    """The first of the month `quarters` quarters after the month of `day` (before it, if negative)."""
    months = day.year * 12 + day.month - 1 + 3 * quarters
    return dt.date(months // 12, months % 12 + 1, 1)


def buying_habits(purchases: DataFrame, starts: list[dt.date]) -> DataFrame:
    """Per customer and quarter start: features of the purchases before it, and whether the quarter has none (`churned`).

    Only customers with a purchase before the start have a row. Each purchase is counted for every start in one pass, with
    partial sums before the shuffle; `starts` is a short list.
    """
    ends = F.create_map(*[F.lit(x) for start in starts for x in (start, quarter_later(start, 1))])
    dated = (purchases.select("purchase_id", "customer_id", "purchase_date").dropDuplicates(["purchase_id"])
             .groupBy("customer_id", "purchase_date").agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("start", F.explode(F.array(*[F.lit(s) for s in starts])))
             .filter(F.col("purchase_date") < ends[F.col("start")]))
    age = F.date_diff("start", "purchase_date")
    before = age > 0

    def recent(days: int) -> Column:
        return F.log1p(F.sum(F.when(before & (age <= days), F.col("_n")).otherwise(0)))

    habits = dated.groupBy("customer_id", "start").agg(
        F.min(F.when(before, age)).alias("_last"), F.max(F.when(before, age)).alias("_first"),
        F.count(F.when(before, 1)).alias("_days"), F.count(F.when(~before, 1)).alias("_later"),
        recent(30).alias("last_30"), recent(90).alias("last_90"), recent(180).alias("last_180")).filter("_days > 0")
    # a customer with one purchase day has no gap yet; the time since then is the least it can be
    gap = F.when(F.col("_days") > 1, (F.col("_first") - F.col("_last")) / (F.col("_days") - 1)).otherwise(F.col("_last"))
    return habits.select(
        "customer_id", "start", (F.col("_later") == 0).alias("churned"), F.log("_last").alias("recency"),
        F.log("_days").alias("purchase_days"), F.log("_first").alias("tenure"), F.log(gap).alias("usual_gap"),
        F.log(F.col("_last") / gap).alias("overdue"), "last_30", "last_90", "last_180")


def churn_model(purchases: DataFrame, as_of: dt.date = AS_OF, quarters: int = 3) -> DataFrame:
    """For each customer with a purchase before `as_of`, the chance of buying nothing in the quarter that starts there.

    A logistic regression learns from the `quarters` quarters before `as_of`, each with the features that were known at its
    start. Where those quarters hold no customer, or only customers of one kind, everyone gets their smoothed churn rate.
    `churned` is what came true, and plays no part in the probability.
    """
    past = buying_habits(purchases, [quarter_later(as_of, -n) for n in range(1, quarters + 1)])
    now = buying_habits(purchases, [as_of])
    seen, left = past.agg(F.count(F.lit(1)), F.count_if("churned")).first()
    if 0 < left < seen:
        model = Pipeline(stages=[
            VectorAssembler(inputCols=BUYING_FEATURES, outputCol="features"),
            LogisticRegression(labelCol="label", regParam=0.001, maxIter=100)]).fit(
            past.withColumn("label", F.col("churned").cast("double")))
        chance = vector_to_array("probability")[1]
        now = model.transform(now)
    else:
        chance = F.lit((left + 1) / (seen + 2))
    return now.select("customer_id", chance.cast("decimal(5,4)").alias("churn_probability"), "churned")


def revenue_forecast(purchases: DataFrame, start: dt.date = FORECAST_FROM, days: int = 28, level_days: int = 56) -> DataFrame:
    """Revenue per channel and day for `days` days from `start`, forecast from the purchases before, beside what came in.

    The forecast is the channel's mean daily revenue over the last `level_days` days, times how the weekday compares with an
    average day over all channels and the whole history. The weekday shares are pooled because a small channel has too few
    purchases a weekday. Amounts that are null count as nothing and refunds are taken off. Every channel of the history has
    a row for every day.
    """
    sales = (purchases.select("purchase_id", "purchase_date", "channel", "amount_spent").dropDuplicates(["purchase_id"])
             .filter(F.col("purchase_date") < F.lit(start + dt.timedelta(days)))
             .groupBy(clean_channel().alias("channel"), F.col("purchase_date").alias("date"))
             .agg(F.coalesce(F.sum("amount_spent"), F.lit(0.0)).alias("revenue")))
    history = sales.filter(F.col("date") < F.lit(start))
    since = F.lit(start - dt.timedelta(level_days))
    levels = history.groupBy("channel").agg(
        (F.sum(F.when(F.col("date") >= since, F.col("revenue")).otherwise(0.0)) / level_days).alias("level"))

    first = history.agg(F.min("date")).first()[0] or start
    calendar = purchases.sparkSession.range((start - first).days).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("date"))
    daily = (calendar.join(history.groupBy("date").agg(F.sum("revenue").alias("revenue")), "date", "left").fillna(0.0, "revenue"))
    weekdays = daily.groupBy(F.weekday("date").alias("weekday")).agg(F.avg("revenue").alias("weekday_mean"))
    overall = daily.agg(F.avg("revenue")).first()[0]
    share = F.coalesce(F.try_divide("weekday_mean", F.lit(overall)), F.lit(1.0))

    coming = F.explode(F.sequence(F.lit(start), F.lit(start + dt.timedelta(days - 1))))
    return (levels.withColumn("date", coming).withColumn("weekday", F.weekday("date"))
            .join(weekdays, "weekday", "left").join(sales, ["channel", "date"], "left")
            .select("channel", "date", (F.col("level") * share).alias("forecast"),
                    F.coalesce("revenue", F.lit(0.0)).alias("actual")))


# Jobs over the purchases in `data_dir`.


def churn_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_model(read_table(spark, data_dir, "retail_purchases"))


def revenue_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_forecast(read_table(spark, data_dir, "retail_purchases"))
