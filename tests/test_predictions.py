"""Predictions and clusters: values on small made-up rows, no look into the future, and errors against plain methods."""

import datetime as dt
import random

import numpy as np

from meridian.plans import marketing
from meridian.plans.predictions import buying_habits, churn_model, revenue_forecast

PURCHASE = "purchase_id long, customer_id long, purchase_date date, channel string, amount_spent double"


def made_up_purchases(spark, customers=300, until=dt.date(2025, 1, 1)):
    """Customers who buy at their own pace and stop on a day of their own; weekends sell three times as much."""
    rng, rows = random.Random(5), []
    for customer in range(customers):
        day, pace = dt.date(2023, 7, 1) + dt.timedelta(rng.randrange(200)), rng.choice([5, 10, 20])
        stop = day + dt.timedelta(rng.randrange(60, 700))
        while day < min(stop, until):
            rows.append((len(rows), customer, day, rng.choice(["Store", " store", "On  line"]), 30.0 if day.weekday() > 4 else 10.0))
            day += dt.timedelta(rng.randrange(1, 2 * pace))
    return spark.createDataFrame(rows + rows[:50], PURCHASE)


def test_buying_habits(spark):
    rows = [(1, 1, dt.date(2024, 6, 1), None, None), (1, 1, dt.date(2024, 6, 1), None, None), (2, 1, dt.date(2024, 6, 21), "a", -1.0),
            (3, 1, dt.date(2024, 9, 30), "a", 1.0), (4, 2, dt.date(2024, 7, 1), "a", 1.0), (5, 3, dt.date(2024, 6, 30), "a", 1.0),
            (6, 3, dt.date(2024, 10, 1), "a", 1.0)]
    found = {r.customer_id: r for r in buying_habits(spark.createDataFrame(rows, PURCHASE), [dt.date(2024, 7, 1)]).collect()}
    assert {c: r.churned for c, r in found.items()} == {1: False, 3: True}  # customer 2 first buys on the day itself
    assert np.allclose([np.exp(found[1][n]) for n in ("recency", "purchase_days", "tenure", "usual_gap", "overdue", "last_30", "last_90")],
                       [10, 2, 30, 20, 0.5, 3, 3])


def test_churn_model_ranks_customers_without_the_future(spark):
    purchases = made_up_purchases(spark)
    found = {r.customer_id: r for r in churn_model(purchases).collect()}
    left = np.array([float(r.churn_probability) for r in found.values() if r.churned])
    stayed = np.array([float(r.churn_probability) for r in found.values() if not r.churned])
    assert min(len(left), len(stayed)) >= 50
    assert np.mean((left[:, None] > stayed) + 0.5 * (left[:, None] == stayed)) >= 0.85
    assert (np.sum((1 - left) ** 2) + np.sum(stayed ** 2)) / len(found) <= 0.16

    earlier = churn_model(purchases.filter("purchase_date < '2024-10-01'")).collect()
    assert len(earlier) == len(found) and all(r.churned for r in earlier)
    assert all(abs(r.churn_probability - found[r.customer_id].churn_probability) < 0.001 for r in earlier)


def test_churn_model_without_examples(spark):
    rows = [(1, 7, dt.date(2024, 9, 30), None, None)]
    assert [tuple(r) for r in churn_model(spark.createDataFrame(rows, PURCHASE)).selectExpr("customer_id", "double(churn_probability)", "churned").collect()] \
        == [(7, 0.5, True)]
    assert churn_model(spark.createDataFrame([], PURCHASE)).count() == 0


def test_revenue_forecast(spark):
    start = dt.date(2024, 12, 4)
    days = [dt.date(2024, 9, 11) + dt.timedelta(n) for n in range(112)]  # whole weeks before the start, and four after it
    rows = [(n, 1, day, "Store", 30.0 if day.weekday() > 4 else 10.0) for n, day in enumerate(days)]
    rows += [(1000, 1, days[0], None, None), (1001, 1, dt.date(2024, 12, 5), "New", 5.0), (1002, 1, dt.date(2024, 12, 5), "STORE ", -4.0), rows[90]]
    found = {(r.channel, r.date): (r.forecast, r.actual) for r in revenue_forecast(spark.createDataFrame(rows, PURCHASE)).collect()}
    assert {channel for channel, _ in found} == {"store", "unknown"} and len(found) == 56
    for n in range(28):
        day = start + dt.timedelta(n)
        usual = 30.0 if day.weekday() > 4 else 10.0
        forecast, actual = found["store", day]
        assert abs(forecast - usual) < 1e-9 and actual == usual - 4 * (n == 1)
        assert found["unknown", day] == (0.0, 0.0)
    assert revenue_forecast(spark.createDataFrame([], PURCHASE)).count() == 0


def test_customer_clusters(spark):
    rng = np.random.default_rng(3)
    centres = [(20000, 100, 5), (40000, 900, 10), (60000, 200, 30), (90000, 1500, 20)]  # made up, far apart
    rows = [(40 * c + n, float(x[0] + rng.normal(0, 500)), int(x[1] + n % 3), int(x[2])) for c, x in enumerate(centres) for n in range(40)]
    rows += [rows[0], (900, None, 5, 5), (901, float("nan"), 5, 5)]
    other = {c: None for c in marketing.SPEND_COLUMNS[1:] + marketing.PURCHASE_COLUMNS[1:]}
    profiles = spark.createDataFrame(rows, "ID long, Income double, MntWines int, NumWebPurchases int") \
        .selectExpr("*", "1980 Year_Birth", *[f"cast(null as int) {c}" for c in other])
    found = marketing.customer_clusters(marketing.prepare(profiles)).collect()
    assert {r.ID: r.cluster for r in found} == {40 * c + n: c for c in range(4) for n in range(40)} and len(found) == 160

    points = np.array([r[1:] for r in rows[:160]])
    points = (points - points.mean(0)) / points.std(0, ddof=1)
    means = points.reshape(4, 40, 3).mean(1)
    assert all(abs(r.distance - np.linalg.norm(points[r.ID] - means[r.cluster])) < 1e-9 for r in found)
    assert marketing.customer_clusters(marketing.prepare(profiles.filter("ID >= 900"))).count() == 0
