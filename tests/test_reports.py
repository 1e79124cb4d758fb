"""Values of the basket, store, platform, channel and expectation reports on small made-up rows."""

import datetime as dt

from meridian.operators import expectations as ex
from meridian.plans.baskets import bought_together, store_sales_anomalies
from meridian.plans.platform import channel_mix, platform_delivery_report


def test_bought_together(spark):
    lines = [("T1", "A"), ("T1", "B"), ("T1", "B"), ("T2", "A"), ("T2", "B"), ("T3", "A"), ("T3", "C"), ("T4", "D"), ("T5", None)]
    found = bought_together(spark.createDataFrame(lines, "transaction_id string, product_id string"), k=1)
    assert {tuple(r) for r in found.collect()} == {("A", 1, "B", 2, 2 * 4 / (3 * 2)), ("B", 1, "A", 2, 2 * 4 / (2 * 3)),
                                                   ("C", 1, "A", 1, 1 * 4 / (1 * 3))}


def test_store_sales_anomalies(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(n) for n in range(40)]
    rows = [(int(d.strftime("%Y%m%d")), "S1", 10 + n % 2) for n, d in enumerate(days) if n != 35] + [(20240205, "S1", 500), (19000101, "S1", 9)]
    fact = spark.createDataFrame(rows, "date_key int, store_id string, amount int").selectExpr(
        "date_key", "store_id", "cast(amount as decimal(12,2)) net_amount")
    # 5 February has 11 + 500 and follows 27 ordinary days and one of none
    found = store_sales_anomalies(fact).orderBy("date").collect()
    assert [(str(r.date), r.direction) for r in found] == [("2024-02-05", "HIGH")]


def test_platform_delivery_report(spark):
    at = lambda minute: dt.datetime(2024, 3, 1, 0, minute)
    rows = [(1, "p", dt.date(2024, 3, 1), "check_health", 1, at(0), at(1), "SUCCESS", 5),
            (1, "p", dt.date(2024, 3, 1), "load_warehouse", 1, at(2), at(3), "FAILED", 5),
            (1, "p", dt.date(2024, 3, 1), "load_warehouse", 2, at(4), at(15), "SUCCESS", 7),
            (1, "p", dt.date(2024, 3, 1), "load_warehouse", 2, at(4), at(15), "SUCCESS", 7),
            (2, "p", dt.date(2024, 3, 2), "load_warehouse", 1, at(4), at(5), "SUCCESS", None),
            (3, "p", dt.date(2024, 3, 3), "check_health", 1, at(0), None, "FAILED", None)]
    runs = spark.createDataFrame(rows, "run_id long, pipeline_name string, execution_date date, task_id string, attempt int, "
                                       "start_time timestamp, end_time timestamp, status string, records_processed long")
    assert [tuple(r) for r in platform_delivery_report(runs).collect()] == [("p", dt.date(2024, 3, 1), 3, 2, 1, 1, 7)]


def test_channel_mix(spark):
    rows = [(1, 1, "Online", 5.0), (1, 1, "Online", 5.0), (2, 1, " call  Center ", None), (3, 1, "", 1.0), (4, 2, None, -2.0)]
    found = channel_mix(spark.createDataFrame(rows, "purchase_id long, customer_id long, channel string, amount_spent double"))
    assert {tuple(r) for r in found.collect()} == {("call center+online", 1, 3, 6.0, 6.0), ("", 1, 1, -2.0, -2.0)}


def test_expectations_on_any_table(spark):
    table = spark.createDataFrame([(1, "a", None), (1, "bb", None), (2, None, None), (3, " ", None)], "n int, t string, e string")
    found = {(r.rule, r.column_name): (r.observed, r.success) for r in ex.check(table, [
        ex.expect_row_count(1, 3), ex.expect_columns(table, ["n", "t", "e"]), ex.expect_unique("n", 0.5), ex.expect_not_null("t", 0.8),
        ex.expect_in_set("n", [1, 2], 0.7), ex.expect_between("n", 1, 3), ex.expect_match("t", "^[a-z]+$", 0.9),
        ex.expect_not_match("t", r"^\s*$", 0.6), ex.expect_mean_between("n", 1, 2), ex.expect_length_between("t", 1, 1, 0.6),
        ex.expect_between("e", "a", "b"), ex.expect_not_null("e"), ex.expect_mean_between("e", 1, 2)]).collect()}
    third = 2 / 3
    assert found == {
        ("row_count", "*"): (4, False), ("columns", "*"): (1, True), ("unique", "n"): (0.5, True), ("not_null", "t"): (0.75, False),
        ("in_set", "n"): (0.75, True), ("between", "n"): (1, True), ("match", "t"): (third, False), ("not_match", "t"): (third, True),
        ("mean_between", "n"): (1.75, True), ("length_between", "t"): (third, True), ("between", "e"): (None, True),
        ("not_null", "e"): (0, False), ("mean_between", "e"): (None, True)}
