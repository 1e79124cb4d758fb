"""Marketplace catalogue: raw scraped product rows to nested product documents, flat review
records, and the catalogue queries (category counts, preset searches, price bands, brands,
word search, statistics).

Numbers are parsed after removing the rupee and dollar signs and thousands separators; prices
keep 2 decimals and ratings 1 (half-even). One document per raw row: repeated rows stay separate.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.functions.exprs import strip_ws
from meridian.operators.ordered import with_row_number
from meridian.plans.warehouse import Warehouse
from meridian.sources.tables import read_table

RAW_COLUMNS = ["product_id", "product_name", "category", "discounted_price", "actual_price",
               "discount_percentage", "rating", "rating_count", "about_product", "review_id",
               "review_title", "review_content"]


def parse_number(c: str | Column) -> Column:
    """Number in text such as '₹1,099' or '$12.50'; NULL when absent or unparseable."""
    c = F.col(c) if isinstance(c, str) else c
    cleaned = strip_ws(F.translate(c, "₹$,", ""))
    return F.when(cleaned != "", cleaned.try_cast("double"))


def describe_products(raw: DataFrame, keep: tuple[str, ...] = ("review_id",)) -> DataFrame:
    """Nested product documents without numbers, for reports that don't return `doc_id`; the raw columns in `keep`
    (by default `review_id`, for ordering ties) stay."""
    actual = F.bround(F.coalesce(parse_number("actual_price"), F.lit(0.0)), 2)
    disc_text = F.col("discounted_price")
    discounted = F.bround(F.when(disc_text.isNull() | (disc_text == ""), actual)
                          .otherwise(F.coalesce(parse_number(disc_text), F.lit(0.0))), 2)
    amount = F.bround(actual - discounted, 2)
    pct = F.bround(F.when(actual > 0, amount / actual * 100).otherwise(0.0), 1)
    rating = F.bround(F.coalesce(parse_number("rating"), F.lit(0.0)), 1)
    total = F.coalesce(F.floor(parse_number("rating_count")), F.lit(0)).cast("long")
    category = F.when(F.col("category").isNull() | (F.col("category") == ""), "Unknown") \
        .otherwise(F.col("category"))
    about = F.col("about_product")
    description = F.when(about.isNull() | (about == ""),
                         F.concat(F.lit("Description for "), F.col("product_name"))).otherwise(about)
    rating_category = (F.when(rating >= 4.5, "excellent").when(rating >= 4, "very_good")
                       .when(rating >= 3.5, "good").when(rating >= 3, "average").otherwise("poor"))
    original = F.map_filter(
        F.create_map(*[x for c in RAW_COLUMNS for x in (F.lit(c), F.col(c))]),
        lambda k, v: v.isNotNull() & (strip_ws(v) != ""))
    return raw.select(
        "product_id", "product_name", category.alias("category"), description.alias("description"),
        F.struct(actual.alias("actual_price"), discounted.alias("discounted_price"),
                 amount.alias("discount_amount"), pct.alias("discount_percentage"),
                 (amount > 0).alias("has_discount")).alias("pricing"),
        F.struct(rating.alias("average_rating"), total.alias("total_ratings"),
                 rating_category.alias("rating_category")).alias("ratings"),
        F.struct((actual >= 100).alias("premium"), (rating >= 4).alias("highly_rated"),
                 (total >= 50).alias("popular"), (amount > 0).alias("on_sale")).alias("analytics"),
        original.alias("original_data"), *keep)


def product_documents(raw: DataFrame) -> DataFrame:
    """Nested product documents, numbered in product order."""
    docs = describe_products(raw)
    numbered = with_row_number(docs, [F.col("product_id").asc(), F.col("review_id").asc_nulls_first(),
                                      F.col("product_name").asc()], name="_doc_rn")
    return numbered.select(F.format_string("PROD_%06d", F.col("_doc_rn")).alias("doc_id"),
                           *[c for c in docs.columns])


DOCUMENT_COLUMNS = ["doc_id", "product_id", "product_name", "category", "description", "pricing",
                    "ratings", "analytics", "original_data"]


def build_product_documents(raw: DataFrame) -> DataFrame:
    return product_documents(raw).select(*DOCUMENT_COLUMNS)


REVIEW = ("review_id", "review_title", "review_content")


def merged_documents(raw: DataFrame) -> DataFrame:
    """One document per product with all its distinct reviews, ordered by id, title and content (NULL first).

    Name, category, prices and ratings come from the product's smallest row. Repeated reviews are combined before
    the shuffle, so a product scraped many times costs no more than its distinct reviews. Rows without a product id form
    a document of their own.
    """
    review = F.when(F.coalesce(*REVIEW).isNotNull(), F.struct(
        "review_id", F.col("review_title").alias("title"), F.col("review_content").alias("content"))).alias("review")
    facts = F.struct("product_name", "category", "pricing", "ratings").alias("facts")
    per_review = (describe_products(raw, REVIEW).select("product_id", facts, review)
                  .groupBy("product_id", "review").agg(F.min("facts").alias("facts"), F.count(F.lit(1)).alias("copies")))
    merged = per_review.groupBy("product_id").agg(
        F.min("facts").alias("facts"), F.sort_array(F.collect_list("review")).alias("reviews"), F.sum("copies").alias("source_rows"))
    return merged.select("product_id", "facts.*", "reviews", F.size("reviews").alias("review_count"), "source_rows")


def replace_collection(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Replace the stored product collection with the merged documents of `raw`."""
    return warehouse.publish("products", merged_documents(raw))


def build_review_documents(raw: DataFrame) -> DataFrame:
    """Flat review rows: numbers parsed (NULL when absent or bad), discount amount, has_review."""
    actual, discounted = parse_number("actual_price"), parse_number("discounted_price")
    content = F.col("review_content")
    return raw.select(
        "product_id", "product_name", "category", discounted.alias("discounted_price"),
        actual.alias("actual_price"), "discount_percentage", parse_number("rating").alias("rating"),
        F.floor(parse_number("rating_count")).cast("long").alias("rating_count"),
        "review_id", "review_title", "review_content",
        (actual - discounted).alias("discount_amount"),
        (content.isNotNull() & (strip_ws(content) != "")).alias("has_review"))


def _flat(docs: DataFrame) -> DataFrame:
    return docs.select("product_id", "product_name", "category", "description", "review_id",
                       F.col("pricing.actual_price").alias("actual_price"),
                       F.col("pricing.discount_percentage").alias("discount_percentage"),
                       F.col("ratings.average_rating").alias("average_rating"),
                       F.col("ratings.total_ratings").alias("total_ratings"),
                       F.col("ratings.rating_category").alias("rating_category"))


def category_counts(docs: DataFrame) -> DataFrame:
    """Documents per category, ranked largest first (ties by category). The rank window runs over
    one row per category."""
    per = docs.groupBy("category").agg(F.count(F.lit(1)).alias("documents"))
    rank = F.row_number().over(Window.orderBy(F.col("documents").desc(), F.col("category").asc()))
    return per.withColumn("rank", rank.cast("int"))


PRESETS = [
    # name, condition, order column, k
    ("expensive", lambda: F.col("actual_price") > 100, "actual_price", 5),
    ("highly_rated", lambda: F.col("average_rating") >= 4.5, "average_rating", 5),
    ("big_discount", lambda: F.col("discount_percentage") > 20, "discount_percentage", 5),
    ("premium_popular", lambda: (F.col("actual_price") >= 100) & (F.col("average_rating") >= 4)
     & (F.col("total_ratings") >= 50), "actual_price", 5),
    ("well_reviewed", lambda: F.col("total_ratings") >= 100, "total_ratings", 1),
]


def find_products(docs: DataFrame) -> DataFrame:
    """Preset searches, each a filter and a top-k (ties by product id, then review id NULL first)."""
    flat = _flat(docs)
    parts = []
    for name, cond, by, k in PRESETS:
        order = [F.col(by).desc(), F.col("product_id").asc(), F.col("review_id").asc_nulls_first()]
        top = flat.filter(cond()).orderBy(*order).limit(k)
        # The rank window runs over the k rows of the top-k.
        parts.append(top.select(F.lit(name).alias("preset"),
                                F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                                "product_id", "product_name", "actual_price", "average_rating",
                                "discount_percentage", "total_ratings"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def price_by_category(docs: DataFrame, k: int = 10) -> DataFrame:
    flat = _flat(docs)
    per = flat.groupBy("category").agg(F.avg("actual_price").alias("avg_price"),
                                       F.count(F.lit(1)).alias("documents"),
                                       F.avg("average_rating").alias("avg_rating"))
    order = [F.col("avg_price").desc(), F.col("category").asc()]
    top = per.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "category", "avg_price", "documents", "avg_rating")


def price_range_distribution(docs: DataFrame) -> DataFrame:
    p = F.col("actual_price")
    band = (F.when(p < 25, "Under $25").when(p < 50, "$25-$50").when(p < 100, "$50-$100")
            .when(p < 200, "$100-$200").otherwise("Over $200"))
    return _flat(docs).groupBy(band.alias("price_range")).agg(
        F.count(F.lit(1)).alias("documents"), F.avg("average_rating").alias("avg_rating"))


def brand_analysis(docs: DataFrame, minimum: int = 10, k: int = 10) -> DataFrame:
    """Brand = product name up to the first space; brands with at least `minimum` documents, the
    k largest."""
    flat = _flat(docs).withColumn("brand", F.substring_index("product_name", " ", 1))
    per = flat.groupBy("brand").agg(F.count(F.lit(1)).alias("documents"),
                                    F.avg("actual_price").alias("avg_price"))
    order = [F.col("documents").desc(), F.col("brand").asc()]
    top = per.filter(F.col("documents") >= minimum).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "brand", "documents", "avg_price")


def text_search(docs: DataFrame, terms: list[str], k: int = 3) -> DataFrame:
    """Per term, the k documents (smallest product id, then review id NULL first) having the term
    as a whole word (runs of letters and digits, case-insensitive, no stemming) in name,
    description or category."""
    flat = _flat(docs)
    parts = []
    for term in terms:
        pattern = r"(?iu)(^|[^\p{L}\p{N}])" + re.escape(term) + r"([^\p{L}\p{N}]|$)"
        hit = (F.col("product_name").rlike(pattern) | F.col("description").rlike(pattern)
               | F.col("category").rlike(pattern))
        order = [F.col("product_id").asc(), F.col("review_id").asc_nulls_first()]
        top = flat.filter(hit).orderBy(*order).limit(k)
        parts.append(top.select(F.lit(term).alias("term"),
                                F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                                "product_id", "product_name"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def catalog_stats(docs: DataFrame) -> DataFrame:
    flat = _flat(docs)
    out = flat.agg(
        F.count(F.lit(1)).alias("documents"),
        F.min("actual_price").alias("min_price"), F.avg("actual_price").alias("avg_price"),
        F.max("actual_price").alias("max_price"),
        F.min("average_rating").alias("min_rating"), F.avg("average_rating").alias("avg_rating"),
        F.max("average_rating").alias("max_rating"),
        F.avg("discount_percentage").alias("avg_discount_pct"),
        F.sum("total_ratings").alias("total_ratings"),
        F.count_if(F.col("discount_percentage") > 0).alias("on_sale"))
    return out.withColumn("on_sale_pct", F.col("on_sale") / F.col("documents") * 100)


def rating_distribution(docs: DataFrame) -> DataFrame:
    return docs.groupBy(F.col("ratings.rating_category").alias("rating_category")) \
        .agg(F.count(F.lit(1)).alias("documents"))


def catalogue_import(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Replace the product collection under `root` with documents built from `raw`, and write
    the category counts and catalogue statistics reports. Returns the stored documents."""
    import uuid

    root = root.rstrip("/")
    version = f"{root}/products/v={uuid.uuid4().hex}"
    product_documents(raw).write.mode("errorifexists").parquet(version)
    stored = spark.read.parquet(version)
    category_counts(stored).write.mode("overwrite").parquet(f"{root}/reports/category_counts")
    catalog_stats(stored).write.mode("overwrite").parquet(f"{root}/reports/catalog_stats")
    return stored.select(*DOCUMENT_COLUMNS)


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_products(read_table(spark, data_dir, "catalog_raw"))


# Jobs over the catalog_raw table in `data_dir`.

SEARCH_TERMS = ["river", "copper", "speakers"]


def build_product_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_product_documents(read_table(spark, data_dir, "catalog_raw"))


def build_review_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_review_documents(read_table(spark, data_dir, "catalog_raw"))


def category_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_counts(_docs(spark, data_dir))


def find_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_products(_docs(spark, data_dir))


def price_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_by_category(_docs(spark, data_dir))


def price_range_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_range_distribution(_docs(spark, data_dir))


def brand_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return brand_analysis(_docs(spark, data_dir))


def text_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_search(_docs(spark, data_dir), SEARCH_TERMS)


def catalog_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_stats(_docs(spark, data_dir))


def rating_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_distribution(_docs(spark, data_dir))


def catalogue_import_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from meridian.session import new_workspace

    return catalogue_import(spark, read_table(spark, data_dir, "catalog_raw"),
                            new_workspace(spark, "catalogue"))


def merge_product_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from meridian.session import new_workspace

    return replace_collection(Warehouse(spark, new_workspace(spark, "products")), read_table(spark, data_dir, "catalog_raw"))
