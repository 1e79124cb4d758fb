"""Customer versions, sales batches, lasting keys, merged documents and the metric log; all rows are made up for the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from meridian.plans import catalog, customers, history, increments
from meridian.plans.warehouse import Star, Warehouse
from meridian.session import new_workspace

CUSTOMERS = "customer_id string, first_name string, city string, segment string, file_name string, load_timestamp timestamp"
SALES = ", ".join(f"{c} string" for c in (
    "transaction_id", "transaction_date", "customer_id", "product_id", "store_id", "quantity", "unit_price", "discount",
    "payment_method", "promotion_code", "file_name")) + ", load_timestamp timestamp"


def at(month, day, hour=0, year=2024):
    return dt.datetime(year, month, day, hour)


def extracts(spark):
    return spark.createDataFrame([
        ("C1", "Ann", "Reno", "Retail", "a", at(1, 5)),
        ("C1", "Ann", "Reno", "retail", "a", at(1, 5, 9)),     # later on the same day: this one counts
        ("C1", "Ann", "Reno", "retail", "b", at(2, 1)),        # no change
        ("C1", "Ann", None, "retail", "c", at(3, 1)),          # a detail goes
        ("C1", "Ann", "Reno", "retail", "d", at(4, 1)),        # and comes back
        ("C2", "Bo", "Ely", "Trade", "a", at(3, 1)),
        ("C2", "Bo", "Ely", None, "a", at(3, 1)),              # tied: NULL is the smallest
        (None, "X", "Ely", "Trade", "a", at(1, 1)),
    ], CUSTOMERS)


EXPECTED = [
    ("C1", 1, "Reno", "retail", dt.date(2024, 1, 5), dt.date(2024, 2, 29), False),
    ("C1", 2, None, "retail", dt.date(2024, 3, 1), dt.date(2024, 3, 31), False),
    ("C1", 3, "Reno", "retail", dt.date(2024, 4, 1), dt.date(9999, 12, 31), True),
    ("C2", 1, "Ely", None, dt.date(2024, 3, 1), dt.date(9999, 12, 31), True),
]


def rows(frame, *columns):
    return sorted((tuple(r) for r in frame.select(*columns).collect()), key=str)


def version_rows(frame):
    return rows(frame, "customer_id", "version", "city", "segment", "effective_date", "expiry_date", "is_current")


def test_versions_of_all_extracts(spark):
    assert version_rows(history.customer_versions(extracts(spark))) == EXPECTED


def test_extracts_one_by_one_and_again_give_the_same_versions(spark):
    staged, warehouse = extracts(spark), Warehouse(spark, new_workspace(spark, "versions-test"))
    days = [dt.date(2024, 1, 5), dt.date(2024, 2, 1), dt.date(2024, 1, 5), dt.date(2024, 3, 1), dt.date(2024, 2, 1), dt.date(2024, 4, 1),
            dt.date(2024, 3, 1)]
    for day in days:
        stored = history.load_customer_history(warehouse, staged.filter(F.to_date("load_timestamp") == F.lit(day)))
    assert version_rows(stored) == EXPECTED


def line(number, date, customer, store, price, loaded, product="P1"):
    return f"T{number}", date, customer, product, store, "1", price, "0", "cash", None, "f", loaded


def test_sales_count_under_the_segment_of_their_day(spark):
    people = spark.createDataFrame([("C1", "Ann", "Reno", "A", "a", at(2, 10)), ("C1", "Ann", "Reno", "B", "b", at(2, 20))], CUSTOMERS)
    days = ["2023-12-31", "2024-02-09", "2024-02-10", "2024-02-19", "2024-02-20", "2024-02-21", "bad date"]
    sales = spark.createDataFrame([line(n, day, "C1", "S1", "1.00", at(3, 1)) for n, day in enumerate(days)]
                                  + [line(9, "2024-02-21", "C9", "S1", "1.00", at(3, 1))], SALES)
    found = history.segment_revenue(sales, history.customer_versions(people))
    assert [(str(m), s, c, n, str(x)) for m, s, c, n, x in rows(found, "*")] == [
        ("2023-12-01", "A", 1, 1, "1.00"), ("2024-02-01", "A", 1, 3, "3.00"), ("2024-02-01", "B", 1, 2, "2.00")]


def star(spark, sales):
    def staged(name, ids):
        columns = {"customer": ["first_name", "last_name", "email", "phone", "gender", "birth_date", "address", "city", "state", "postal_code",
                                "country", "segment", "registration_date"],
                   "product": ["product_name", "category", "brand", "price", "cost", "description", "launch_date"],
                   "store": ["store_name", "store_type", "address", "city", "state", "postal_code", "size_sqft", "manager", "opening_date"]}[name]
        frame = spark.createDataFrame([(i, at(1, 1)) for i in ids], f"{name}_id string, load_timestamp timestamp")
        return frame.select(f"{name}_id", *(F.lit("x").alias(c) for c in columns), F.lit("f").alias("file_name"), "load_timestamp")
    return Star(spark, spark.createDataFrame(sales, SALES), staged("customer", ["C1", "C2"]), staged("product", ["P1", "P2"]),
                staged("store", ["S1", "S2"]))


def many_lines(count=300):
    draw = random.Random(4)
    return [line(draw.randrange(120), draw.choice(["2024-05-01", "2024-06-03", "2024-06-04", "soon"]), draw.choice(["C1", "C2", "C7", None]),
                 draw.choice(["S1", "S1", "S2", "S7"]), draw.choice(["1.50", "2.00"]), at(draw.randrange(5, 11), 3)) for _ in range(count)]


def test_batches_add_up_to_one_load(spark):
    source = star(spark, many_lines())
    root = new_workspace(spark, "batches-test")
    total = increments.load_months(spark, source, root)
    columns = ("date_key", "store_id", "total_transactions", "total_line_items", "total_net")
    assert rows(total, *columns) == rows(source.daily_summary, *columns)
    before = rows(total, "*")
    # batch of each line: before July, July, August, September, October
    batches = {}
    for fact in source.stg_sales.select("transaction_date", "store_id", F.month("load_timestamp").alias("m")).collect():
        key = (int(fact[0].replace("-", "")) if fact[0] != "soon" else 19000101, fact[1] if fact[1] != "S7" else None)
        batches.setdefault(key, []).append(max(fact[2], 6))
    assert {(r.date_key, r.store_id): (r.batches, r.restated_line_items) for r in total.collect()} == {
        key: (len(set(found)), sum(b > min(found) for b in found)) for key, found in batches.items()}
    assert rows(increments.load_months(spark, source, root), "*") == before
    ledger = increments.SalesLedger(spark, root)
    assert ledger.fact().count() == 300 and not ledger.load("2024-07", source.fact)


def test_lines_of_a_batch_are_computed_once(spark):
    source, met = star(spark, many_lines(60)), spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(value):
        met.add(1)
        return value

    lines = source.fact.localCheckpoint().withColumn("payment_method", counted("payment_method"))
    assert increments.SalesLedger(spark, new_workspace(spark, "once-test")).load("one", lines)
    assert met.value == 60


def test_a_load_stopped_before_its_ledger_line_has_no_effect(spark):
    source, root = star(spark, many_lines(60)), new_workspace(spark, "stopped-test")
    ledger = increments.SalesLedger(spark, root)
    assert ledger.load("one", source.fact)
    # files of a second load that never reached the ledger
    source.fact.withColumn("batch", F.lit(2)).withColumn("year_month", F.lit(202405)).write.partitionBy("year_month").parquet(f"{root}/fact/load=two-x")
    assert ledger.fact().count() == 60
    assert ledger.load("two", source.fact.limit(0)) and ledger.fact().count() == 60
    assert ledger.summary().agg(F.sum("total_line_items")).first()[0] == 60


def test_keys_last_over_loads(spark):
    source, warehouse = star(spark, many_lines()), Warehouse(spark, new_workspace(spark, "keys-test"))
    first = increments.load_keyed_star(source, warehouse)
    usage, keys = rows(increments.key_usage(first), "*"), rows(first["product"], "product_id", "product_key")
    assert keys == [("P1", keys[0][1]), ("P2", keys[1][1]), (None, -1)] and {k for _, k in keys} == {-1, 0, 1}
    again = increments.load_keyed_star(source, warehouse)
    assert rows(increments.key_usage(again), "*") == usage and rows(again["product"], "product_id", "product_key") == keys
    source._cache.clear()
    source.stg_products = source.stg_products.unionByName(source.stg_products.limit(1).withColumn("product_id", F.lit("P0")))
    grown = rows(increments.load_keyed_star(source, warehouse)["product"], "product_id", "product_key")
    assert grown == [("P0", 2), *keys]
    lines = {u[0]: u for u in usage}
    assert lines["customer"][1:5] == (3, 2, 300, sum(r[2] not in ("C1", "C2") for r in many_lines()))


def test_documents_hold_every_review_once(spark):
    blank = {c: None for c in catalog.RAW_COLUMNS}
    made = [("P1", "r2", "t", "c"), ("P1", "r1", None, "c"), ("P1", "r1", "t", " c "), ("P1", "r2", "t", "c"), ("P1", None, None, None),
            ("P2", None, None, None), (None, "r1", "t", "c")]
    raw = spark.createDataFrame([{**blank, "product_id": p, "product_name": f"name {n}", "actual_price": f"₹{n}", "review_id": i, "review_title": t,
                                  "review_content": c} for n, (p, i, t, c) in enumerate(made)], ", ".join(f"{c} string" for c in catalog.RAW_COLUMNS))
    found = {r.product_id: r for r in catalog.merged_documents(raw).collect()}
    assert [tuple(r) for r in found["P1"].reviews] == [("r1", None, "c"), ("r1", "t", " c "), ("r2", "t", "c")]
    assert (found["P1"].review_count, found["P1"].source_rows) == (3, 5)
    assert (found["P2"].reviews, found["P2"].review_count, found["P2"].source_rows) == ([], 0, 1)
    assert found[None].review_count == 1
    assert found["P1"].product_name == "name 0" and found["P1"].pricing.actual_price == 0.0


def test_quality_log_keeps_earlier_runs(spark):
    log = f"{new_workspace(spark, 'log-test')}/log"
    good = [line(n, "2024-05-01", f"C{n}", "S1", "1.50", at(5, 3), f"P{n}") for n in range(10)]
    poor = [line(1, None, None, "S1", "-1", at(6, 30, 23)) for _ in range(10)]
    first = customers.quality_history(spark, spark.createDataFrame(good + poor, SALES), log)
    seen = {(str(r.run_month), r.metric): (r.value, r.status, r.fails_so_far) for r in first.collect()}
    assert seen["2024-05-01", "overall"] == (1.0, "PASS", 0) and seen["2024-06-01", "uniqueness"][1:] == ("FAIL", 1) and len(seen) == 8
    # other rows of a month that was checked leave its entry as it is
    later = customers.quality_history(spark, spark.createDataFrame(poor + [(*r[:-1], at(7, 1)) for r in poor], SALES), log)
    after = {(str(r.run_month), r.metric): (r.value, r.status, r.fails_so_far) for r in later.collect()}
    assert {k: v for k, v in after.items() if k in seen} == seen
    assert after["2024-07-01", "uniqueness"][1:] == ("FAIL", 2) and len(after) == 12
