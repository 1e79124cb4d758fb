"""Values of the retail reports against plain Python, on made-up order lines with nulls, refunds and repeated rows."""

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

import pytest

from meridian.plans import retail
from meridian.session import new_workspace

EXTRACT = ("transaction_id string, order_date date, ship_date date, customer_id string, customer_name string, segment string, region string, "
           "postal_code string, product_id string, product_name string, category string, sales decimal(12,2), profit decimal(12,2)")
FIELDS = [f.split()[0] for f in EXTRACT.split(", ")]


@pytest.fixture(scope="module")
def lines():
    rng, rows = random.Random(8), []
    for n in range(120):
        day, product, person = dt.date(2024, 1, 25) + dt.timedelta(rng.randrange(200)), rng.randrange(7), rng.randrange(13)
        rows.append((f"T{n:03}", day, rng.choice([None, day + dt.timedelta(rng.randrange(9))]), f"C{person}", f"N{person % 12}" if person else None,
                     rng.choice(["Home", "Work"]), rng.choice(["NV", "CA", None]), rng.choice([None, "01234"]), f"P{product}", f"Name {product % 6}",
                     rng.choice(["Electronics", "Toys"]), Decimal(rng.choice([0, -250, 999, 12345, 40000])) / 100,
                     rng.choice([None, Decimal(rng.randrange(-500, 5000)) / 100])))
    return rows + rows[:4]


@pytest.fixture(scope="module")
def sales(spark, lines):
    return retail.enrich_sales(spark.createDataFrame(lines, EXTRACT)).persist()


def groups(lines, *keys):
    found = defaultdict(list)
    for line in lines:
        row = dict(zip(FIELDS, line))
        found[tuple(k(row) if callable(k) else row[k] for k in keys)].append(row)
    return found


def total(rows, column="sales"):
    values = [r[column] for r in rows if r[column] is not None]
    return sum(values) if values else None


def margin(row):
    if row["profit"] is None or not row["sales"]:
        return 0.0
    return float((row["profit"] * 100 / row["sales"]).quantize(Decimal("0.01"), ROUND_HALF_EVEN))


def mean(values):
    values = [float(v) for v in values if v is not None]
    return pytest.approx(sum(values) / len(values)) if values else None


def keyed(frame, *keys):
    found = {tuple(r[k] for k in keys): tuple(v for k, v in r.asDict().items() if k not in keys) for r in frame.collect()}
    assert len(found) == frame.count()
    return found


def test_enriched_lines(sales, lines):
    found = {r.transaction_id: r for r in sales.collect()}
    assert sales.count() == len(lines)
    for line in lines:
        row = dict(zip(FIELDS, line))
        r, day = found[row["transaction_id"]], row["order_date"]
        assert r.profit_margin == pytest.approx(margin(row)) and r.postal_code == (row["postal_code"] or "Unknown")
        assert r.days_to_ship == (row["ship_date"] and (row["ship_date"] - day).days)
        assert (r.order_year, r.order_month, r.order_quarter, r.day_of_week) == (day.year, day.month, (day.month + 2) // 3, day.strftime("%A"))


def test_margins_round_half_to_even_and_survive_large_amounts(spark):
    rows = [("a", "800", "1"), ("b", "800", "3"), ("c", "0", "5"), ("d", "0.01", "9999999999.99")]  # 0.125 %, 0.375 %
    raw = spark.createDataFrame([(i,) + (None,) * 10 + (Decimal(s), Decimal(p)) for i, s, p in rows], EXTRACT)
    assert {r.transaction_id: r.profit_margin for r in retail.enrich_sales(raw).collect()} == {"a": 0.12, "b": 0.38, "c": 0.0, "d": 99999999999900.0}


def test_grouped_reports(sales, lines):
    assert keyed(retail.monthly_summary(sales), "order_year", "order_month") == {
        k: (len(g), len({r["customer_id"] for r in g}), total(g), total(g, "profit"), mean(map(margin, g)))
        for k, g in groups(lines, lambda r: r["order_date"].year, lambda r: r["order_date"].month).items()}
    assert keyed(retail.category_performance(sales), "category") == {
        k: (len(g), total(g), total(g, "profit"), mean(map(margin, g)), mean((r["ship_date"] - r["order_date"]).days for r in g if r["ship_date"]))
        for k, g in groups(lines, "category").items()}
    assert keyed(retail.top_customers(sales), "customer_name", "segment", "region") == {
        k: (len(g), total(g), mean(r["sales"] for r in g), total(g, "profit")) for k, g in groups(lines, "customer_name", "segment", "region").items()}
    assert keyed(retail.sales_by_region(sales), "region") == {k: (total(g), len(g)) for k, g in groups(lines, "region").items()}
    assert keyed(retail.monthly_sales_summary(sales), "month") == {
        k: (total(g), len(g)) for k, g in groups(lines, lambda r: r["order_date"].replace(day=1)).items()}
    assert keyed(retail.ecommerce_slices(sales), "category") == {
        k: (total(g), len(g)) for k, g in groups([x for x in lines if x[6] == "NV" and x[1] >= dt.date(2024, 7, 1)], "category").items()}
    assert keyed(retail.category_month_region(sales), "order_month", "region") == {
        k: (total(g), mean(r["sales"] for r in g), len(g))
        for k, g in groups([x for x in lines if x[10] == "Electronics"], lambda r: r["order_date"].month, "region").items()}


def test_totals_and_top_products(sales, lines):
    rows = groups(lines)[()]
    assert tuple(retail.business_totals(sales).first()) == (
        len(rows), len({r["customer_id"] for r in rows}), len({r["product_id"] for r in rows}), min(r["order_date"] for r in rows),
        max(r["order_date"] for r in rows), total(rows), total(rows, "profit"), mean(map(margin, rows)))
    best = sorted(((-total(g), name) for (name,), g in groups(lines, "product_name").items()))[:5]
    assert [tuple(r) for r in retail.top_products(sales).orderBy("rank").collect()] == [(n + 1, name, -amount) for n, (amount, name) in enumerate(best)]


def test_customers_by_sales(sales, lines):
    totals = {name: total(g) for (name,), g in groups(lines, "customer_name").items() if name is not None}
    order = sorted(totals, key=lambda name: (-totals[name], name))
    # 12 names less the missing one: deciles of sizes 2, 1, 1 and so on, from the lowest sales up
    sizes = [len(order) // 10 + (d < len(order) % 10) for d in range(10)]
    deciles = [d + 1 for d in range(10) for _ in range(sizes[d])]
    assert {tuple(r) for r in retail.customer_deciles(sales).collect()} == {
        (name, totals[name], n + 1, deciles[len(order) - 1 - n]) for n, name in enumerate(order)}
    assert {tuple(r) for r in retail.high_value_customers(sales).collect()} == {x for x in totals.items() if x[1] > 1000}


def test_rows_in_order(sales, lines):
    rows = sorted((x[1], x[0], x[8], x[11]) for x in lines)
    before = [None] + [r[3] for r in rows[:-1]]
    lagged = {tuple(r) for r in retail.sales_lag(sales, block_rows=16).collect()}
    assert lagged == {(*r, b) for r, b in zip(rows, before)}
    averaged = retail.sales_moving_average(sales, block_rows=16).collect()
    means = [round(sum(float(x[3]) for x in rows[max(0, n - 6):n + 1]) / min(n + 1, 7), 6) for n in range(len(rows))]
    assert sorted((*(r[c] for c in retail.SALES_ORDER), round(r.moving_avg_7, 6)) for r in averaged) == sorted((*r, m) for r, m in zip(rows, means))


def test_completed_transactions(spark):
    rows = [("completed", Decimal("1.50")), ("completed", None), ("completed", Decimal("2.00")), ("Completed", Decimal(9)), (None, Decimal(9))]
    table = spark.createDataFrame(rows, "status string, amount decimal(12,2)")
    assert tuple(retail.completed_transactions(table).first()) == (3, Decimal("3.50"))
    assert tuple(retail.completed_transactions(table.limit(0)).first()) == (0, Decimal(0))


def test_published_reports_replace_the_earlier_ones(spark, sales, lines):
    root = new_workspace(spark, "retail-test")
    retail.publish_retail_reports(spark, sales.limit(3), root)
    assert retail.publish_retail_reports(spark, sales, root).count() == len(lines)
    assert spark.table("monthly_summary").selectExpr("sum(total_orders)").first()[0] == len(lines)
    assert spark.read.parquet(f"{root}/monthly_sales_summary").selectExpr("sum(transactions)").first()[0] == len(lines)
