"""Values of the sales audit, the error digest and the merged titles, worked out by hand or by plain Python."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from meridian.plans.audit import error_digest, judge_sales_lines, sales_load_audit
from meridian.plans.listings import master_ids, merge_titles
from meridian.plans.warehouse import Star


def test_sales_audit_adds_up_to_the_fact(spark, data_root):
    star = Star.from_tables(spark, f"{data_root}/sf0.001")
    files = sales_load_audit(judge_sales_lines(star)).collect()
    assert sum(r.lines for r in files) == star.stg_sales.count()
    assert all(r.lines == r.rejected + r.repaired + r.clean for r in files)
    fact = star.fact.selectExpr("count(*) n", "sum(net_amount) net", "count_if(customer_id is null) c", "count_if(date_key = 19000101) d").first()
    assert (sum(r.repaired + r.clean for r in files), sum(r.net_amount for r in files)) == (fact.n, fact.net)
    defects = sum((Counter(r.defects) for r in files), Counter())
    assert (defects["customer_id"], defects["transaction_date"]) == (fact.c, fact.d)


def test_sales_audit_names_the_columns_at_fault(spark, data_root):
    whole = Star.from_tables(spark, f"{data_root}/sf0.001")
    ids = [df.filter(f"{c} is not null").first()[c] for df, c in
           ((whole.customers, "customer_id"), (whole.dim_product, "product_id"), (whole.dim_store, "store_id"))]
    good = dict(zip(("customer_id", "product_id", "store_id"), ids), transaction_id="T1", transaction_date="2024-02-29", quantity="2",
                unit_price="5.5", discount="1", file_name="f")
    lines = [good, good, {**good, "transaction_id": None, "quantity": "x"}, {**good, "quantity": "-1", "store_id": "nowhere"},
             {**good, "quantity": "99999999999"}, {**good, "transaction_date": "2023-02-29", "file_name": "g", "discount": None}]
    schema = whole.stg_sales.schema
    sales = spark.createDataFrame([tuple(line.get(c) for c in schema.names) for line in lines],
                                  ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema))
    judged = judge_sales_lines(Star(spark, sales, whole.stg_customers, whole.stg_products, whole.stg_stores))
    assert {tuple(r) for r in judged.filter("size(defects) > 0").selectExpr("store_id", "rejected", "array_join(defects, ',')").collect()} == {
        (ids[2], True, "transaction_id"), ("nowhere", False, "quantity,store_id"), (ids[2], False, "quantity"),
        (ids[2], False, "transaction_date,discount")}
    found = {r.file_name: tuple(r)[1:] for r in sales_load_audit(judged).collect()}
    assert found == {"f": (5, 1, 2, 2, {"quantity": 2, "store_id": 1}, Decimal(20)),
                     "g": (1, 0, 1, 0, {"transaction_date": 1, "discount": 1}, Decimal(0))}


def test_error_digest(spark):
    at = lambda day, second=0: dt.datetime(2024, 5, day, 10, 0, second)
    logs = [("a.log", "2024-05-01 10:00:00 ERROR disk 12  full\t at /dev/3 "), ("b.log", " 2024-05-02\t10:00:00  ERROR disk 7 full at /dev/44"),
            ("b.log", "2024-05-02 10:00:05 ERROR disk 7 full at /dev/44"), ("b.log", "2024-02-30 10:00:00 ERROR disk 7 full at /dev/4"),
            ("b.log", "2024-05-02 10:00:00 ERRORS none"), ("b.log", "2024-05-02 10:00:00 INFO no ERROR"), ("b.log", None),
            ("b.log", "2024-05-03 10:00:00 ERROR")]
    calls = [("x", at(1), False, None), ("y", at(1), False, " \n "), ("y", at(1), True, "fine"), ("y", at(1), False, "Disk 1")]
    # made-up traceback, given twice
    runs = [(1, "t", 1, "p", at(4), "FAILED", "Traceback:\n line 3\nValueError: 17\r\n  \n")] * 2 + [(1, "t", 2, "p", at(5), "SUCCESS", None)]
    found = error_digest(
        spark.createDataFrame(logs, "file_name string, value string"),
        spark.createDataFrame(calls, "api_name string, called_at timestamp, success boolean, error_message string"),
        spark.createDataFrame(runs, "run_id long, task_id string, attempt int, pipeline_name string, start_time timestamp, status string, error_message string"))
    assert {tuple(r) for r in found.collect()} == {
        ("log", "disk # full at /dev/#", 3, 2, 2, at(1), at(2, 5)), ("log", "", 1, 1, 1, at(3), at(3)),
        ("api", "", 2, 2, 1, at(1), at(1)), ("api", "Disk #", 1, 1, 1, at(1), at(1)), ("platform", "ValueError: #", 1, 1, 1, at(4), at(4))}


TITLE = "show_id string, title string, type string, release_year int, director string, country string, description string"


def test_merged_titles_match_plain_python(spark):
    rng = random.Random(4)
    rows = [(f"s{rng.randrange(60):02}", rng.choice([f"T{rng.randrange(40)}", f"T{rng.randrange(40)}", " ", None]), rng.choice(["Movie", "Movie", ""]),
             rng.choice([2001, 2001, 2002, None]), rng.choice(["X", "Y", " ", None]), None, "d") for _ in range(90)]
    # a chain of 20 listings, each tied to the next by id or by content
    rows += [(f"z{(n + 1) // 2:02}", f"chain {n // 2}", "Movie", 999, None, "", None) for n in range(20)]
    groups, before = list(range(len(rows))), None
    while groups != before:
        before = list(groups)
        for i, a in enumerate(rows):
            for j, b in enumerate(rows):
                if a[0] == b[0] or (a[1:4] == b[1:4] and all(v is not None and str(v).strip() for v in a[1:4])):
                    groups[i] = groups[j] = min(groups[i], groups[j])
    expected = set()
    for group in set(groups):
        own = [r for r, g in zip(rows, groups) if g == group]
        ids = sorted({r[0] for r in own})

        def usual(place):
            counts = Counter(r[place] for r in own if r[place] is not None and str(r[place]).strip())
            return min(counts, key=lambda v: (-counts[v], v)) if counts else None

        expected.add((ids[0], tuple(ids), len(own), *[usual(n) for n in range(1, 7)]))
    titles = spark.createDataFrame(rows, TITLE)
    found = merge_titles(titles, master_ids(titles)).select("master_id", "show_ids", "listings", "title", "type", "release_year", "director",
                                                            "country", "description")
    assert {(r[0], tuple(r[1]), *r[2:]) for r in found.collect()} == expected
    assert max(len(e[1]) for e in expected if e[0] == "z00") == 11
    assert master_ids(titles.limit(0)).count() == 0
