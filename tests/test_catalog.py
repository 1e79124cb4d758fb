"""Values of the catalogue documents and reports on made-up product rows, worked out by hand or by plain Python."""

import random
import re
from collections import Counter, defaultdict

import pytest

from meridian.plans import catalog

RAW = ", ".join(f"{c} string" for c in catalog.RAW_COLUMNS)


def product(product_id, name, actual=None, discounted=None, category="Home", rating=None, count=None, about=None, review=None, content=None):
    return (product_id, name, category, discounted, actual, None, rating, count, about, review, None, content)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    made = [product(f"B{rng.randrange(60):02}", rng.choice(["Copper River", "copperhead lamp", "River", "Acme  pot", "Acme É-speakers"]),
                    f"₹{rng.choice([5, 25, 99.99, 100, 250])}", f"{rng.choice([1, 4, 90])}", rng.choice(["Home", "Garden", "", None]),
                    str(rng.choice([2.9, 3.5, 4, 4.5])), str(rng.choice([10, 50, "1,100"])), rng.choice([None, "by the RIVER."]), rng.choice([None, "R1", "R2"]))
            for _ in range(90)]
    return made + made[:3]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return catalog.describe_products(spark.createDataFrame(rows, RAW)).persist()


def test_product_documents(spark):
    raw = spark.createDataFrame([product("B2", "Pot", "₹1,099", " $549.50 ", rating="4.46", count="1,234.9", about="A pot", review=" "),
                                 product("B1", "Pan", "free", None, "", "none", None, "")], RAW)
    pan, pot = catalog.build_product_documents(raw).orderBy("doc_id").collect()
    assert (pan.doc_id, pot.doc_id) == ("PROD_000001", "PROD_000002")
    assert tuple(pot.pricing) == (1099.0, 549.5, 549.5, 50.0, True) and tuple(pot.ratings) == (4.5, 1234, "excellent")
    assert tuple(pot.analytics) == (True, True, True, True)
    assert pot.original_data == {"product_id": "B2", "product_name": "Pot", "category": "Home", "discounted_price": " $549.50 ",
                                 "actual_price": "₹1,099", "rating": "4.46", "rating_count": "1,234.9", "about_product": "A pot"}
    assert (pan.category, pan.description) == ("Unknown", "Description for Pan")
    assert tuple(pan.pricing) == (0.0, 0.0, 0.0, 0.0, False) and tuple(pan.ratings) == (0.0, 0, "poor")


def test_review_documents(spark):
    raw = spark.createDataFrame([product("B1", "Pot", "₹1,099", "$99", rating="4.4", count="7.9", content=" x "),
                                 product("B2", "Pan", "free", "$99", rating="", count=None, content=" \t")], RAW)
    pot, pan = catalog.build_review_documents(raw).orderBy("product_id").collect()
    assert (pot.actual_price, pot.discounted_price, pot.discount_amount, pot.rating, pot.rating_count, pot.has_review) == (1099, 99, 1000, 4.4, 7, True)
    assert (pan.actual_price, pan.discounted_price, pan.discount_amount, pan.rating, pan.rating_count, pan.has_review) == (None, 99, None, None, None, False)


def price(row):
    return float(row[4].strip("₹"))


def test_reports_by_group(documents, rows):
    counts = Counter(r[2] or "Unknown" for r in rows)
    assert [tuple(r) for r in catalog.category_counts(documents).orderBy("rank").collect()] == [
        (name, n, place + 1) for place, (name, n) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0])))]
    assert {r.rating_category: r.documents for r in catalog.rating_distribution(documents).collect()} == Counter(
        {"2.9": "poor", "3.5": "good", "4": "very_good", "4.5": "excellent"}[r[6]] for r in rows)

    bands, brands, categories = defaultdict(list), defaultdict(list), defaultdict(list)
    for r in rows:
        bands[{5: "Under $25", 25: "$25-$50", 99.99: "$50-$100", 100: "$100-$200", 250: "Over $200"}[price(r)]].append(float(r[6]))
        brands[r[1].split(" ")[0]].append(price(r))
        categories[r[2] or "Unknown"].append((price(r), float(r[6])))
    mean = lambda values: pytest.approx(sum(values) / len(values))
    assert {r.price_range: (r.documents, r.avg_rating) for r in catalog.price_range_distribution(documents).collect()} == {
        band: (len(g), mean(g)) for band, g in bands.items()}
    most = sorted(brands, key=lambda b: (-len(brands[b]), b))[:2]
    assert [(r.brand, r.documents, r.avg_price) for r in catalog.brand_analysis(documents, k=2).orderBy("rank").collect()] == [
        (b, len(brands[b]), mean(brands[b])) for b in most]
    dearest = sorted(categories, key=lambda c: -sum(p for p, _ in categories[c]) / len(categories[c]))
    assert [(r.category, r.avg_price, r.documents, r.avg_rating) for r in catalog.price_by_category(documents).orderBy("rank").collect()] == [
        (c, mean([p for p, _ in categories[c]]), len(categories[c]), mean([x for _, x in categories[c]])) for c in dearest]


def test_searches(documents, rows):
    terms = ["river", "copper", "speakers", "nothing"]
    found = {(r.term, r.rank): (r.product_id, r.product_name) for r in catalog.text_search(documents, terms).collect()}
    ids = lambda r: (r[0], r[9] is not None, r[9] or "")
    expected = {}
    for term in terms:
        hits = [r for r in rows if term in re.findall(r"[^\W_]+", f"{r[1]} | {r[8]} | {r[2]}".lower())]
        expected |= {(term, n + 1): r[0] for n, r in enumerate(sorted(hits, key=ids)[:3])}
    assert {k: v[0] for k, v in found.items()} == expected and len(expected) == 9

    reviews = lambda r: int(r[7].replace(",", ""))
    presets = {"expensive": (lambda r: price(r) > 100, price, 5), "highly_rated": (lambda r: float(r[6]) >= 4.5, lambda r: float(r[6]), 5),
               "premium_popular": (lambda r: price(r) >= 100 and float(r[6]) >= 4 and reviews(r) >= 50, price, 5),
               "well_reviewed": (lambda r: reviews(r) >= 100, reviews, 1)}
    found = {(r.preset, r.rank): r.product_id for r in catalog.find_products(documents).collect() if r.preset != "big_discount"}
    assert found == {(name, n + 1): r[0] for name, (keep, by, k) in presets.items()
                     for n, r in enumerate(sorted(filter(keep, rows), key=lambda r: (-by(r), *ids(r)))[:k])}
