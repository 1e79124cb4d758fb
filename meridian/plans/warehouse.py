"""Star-schema load: all-text staging tables into date, customer, product and store dimensions,
a line-level sales fact and a daily per-store summary.

Rules (money stays decimal throughout):

* A dimension keeps, per natural id, the row of the earliest load; ties go to the smallest row in
  column order. Later loads never change a loaded id (insert-only).
* Staged numbers and dates pass a whole-text guard before a ``try_cast``; a bad quantity becomes
  1, a bad price or discount 0, and gross and net become 0 when an input they need is bad.
* The fact keeps natural ids; an id missing from its dimension maps to NULL (the unknown member,
  key -1 in the customer dimension); a date outside the calendar maps to 19000101.

Published tables are written to a new version folder and then registered in a manifest, so a run
stopped part-way never exposes a partial table and a rerun replaces each table exactly once.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.functions.exprs import (DECIMAL_TEXT, INT_TEXT, ISO_DATE_TEXT, guarded_decimal,
                                      guarded_int, guarded_iso_date)
from meridian.operators.upsert import next_keys
from meridian.sources.tables import read_if_there, read_table

STAGING_COLUMNS = {
    "stg_sales": ["transaction_id", "transaction_date", "customer_id", "product_id", "store_id",
                  "quantity", "unit_price", "discount", "payment_method", "promotion_code"],
    "stg_customers": ["customer_id", "first_name", "last_name", "email", "phone", "gender",
                      "birth_date", "address", "city", "state", "postal_code", "country",
                      "segment", "registration_date"],
    "stg_products": ["product_id", "product_name", "category", "brand", "price", "cost",
                     "description", "launch_date"],
    "stg_stores": ["store_id", "store_name", "store_type", "address", "city", "state",
                   "postal_code", "size_sqft", "manager", "opening_date"],
}

CALENDAR_START = "2020-01-01"
CALENDAR_END = "2025-12-31"
UNKNOWN_DATE_KEY = 19000101
FAR_FUTURE = dt.date(9999, 12, 31)


def first_load_per_id(stg: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """One row per non-NULL id: the earliest load, ties broken by the smallest row in column order.

    An aggregate (with map-side partial minimums) rather than a window, so repeated ids are
    combined before the shuffle.
    """
    ordered = ["load_timestamp"] + columns + ["file_name"]
    winners = (stg.filter(F.col(id_col).isNotNull())
               .groupBy(id_col)
               .agg(F.min(F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate(ordered)]))
                    .alias("_w")))
    return winners.select(*[F.col(f"_w.c{i}").alias(c) for i, c in enumerate(ordered)])


def build_dim_date(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END,
                   fiscal_start: int = 4) -> DataFrame:
    """One row per calendar day, both ends inclusive. ISO weekday (Monday=1) and ISO week;
    the fiscal year is named for the calendar year in which it starts."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("d"))
    d = F.col("d")
    m = F.month(d)
    return days.select(
        (F.year(d) * 10000 + m * 100 + F.dayofmonth(d)).cast("int").alias("date_key"),
        d.alias("date_actual"),
        (F.weekday(d) + 1).cast("int").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("week_of_year"),
        m.alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year_number"),
        (F.weekday(d) >= 5).alias("is_weekend"),
        F.when(m >= fiscal_start, F.year(d)).otherwise(F.year(d) - 1).alias("fiscal_year"),
        (F.floor(F.pmod(m - fiscal_start, F.lit(12)) / 3) + 1).cast("int").alias("fiscal_quarter"),
    )


def build_dim_customer(stg_customers: DataFrame, with_unknown: bool = True,
                       key_start: Column | int = 0) -> DataFrame:
    """Customer dimension: first load per id, full name, guarded ISO dates, SCD columns."""
    w = first_load_per_id(stg_customers, "customer_id", STAGING_COLUMNS["stg_customers"])
    dim = w.select(
        "customer_id",
        F.concat(F.coalesce("first_name", F.lit("")), F.lit(" "),
                 F.coalesce("last_name", F.lit(""))).alias("full_name"),
        "email", "segment", "city", "state", "country",
        guarded_iso_date("birth_date").alias("birth_date"),
        guarded_iso_date("registration_date").alias("registration_date"),
        F.lit(True).alias("is_current"),
        F.to_date("load_timestamp").alias("effective_date"),
        F.lit(FAR_FUTURE).alias("expiry_date"),
    )
    dim = next_keys(dim, ["customer_id"], key_start, "customer_key")
    dim = dim.select("customer_key", *[c for c in dim.columns if c != "customer_key"])
    if with_unknown:
        dim = dim.unionByName(unknown_customer(dim.sparkSession))
    return dim


def unknown_customer(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(-1, None, None, None, None, None, None, None, None, None, True, None, FAR_FUTURE)],
        "customer_key bigint, customer_id string, full_name string, email string, segment string, "
        "city string, state string, country string, birth_date date, registration_date date, "
        "is_current boolean, effective_date date, expiry_date date")


def build_dim_product(stg_products: DataFrame) -> DataFrame:
    """Product dimension: first load per id, top-level category, guarded price, cost, launch."""
    w = first_load_per_id(stg_products, "product_id", STAGING_COLUMNS["stg_products"])
    return w.select(
        "product_id", "product_name", "category",
        F.substring_index("category", ">", 1).alias("category_l1"),
        "brand",
        guarded_decimal("price").alias("price"),
        guarded_decimal("cost").alias("cost"),
        guarded_iso_date("launch_date").alias("launch_date"),
        F.lit(True).alias("is_current"),
    )


def build_dim_store(stg_stores: DataFrame) -> DataFrame:
    """Store dimension: first load per id, guarded size and opening date."""
    w = first_load_per_id(stg_stores, "store_id", STAGING_COLUMNS["stg_stores"])
    return w.select(
        "store_id", "store_name", "store_type", "city", "state",
        guarded_int("size_sqft").alias("size_sqft"),
        "manager",
        guarded_iso_date("opening_date").alias("opening_date"),
    )


def lookup_member(fact: DataFrame, ids: DataFrame, col: str) -> DataFrame:
    """Keep the staged id where the dimension has it, else NULL (the unknown member)."""
    hits = ids.select(F.col(col).alias(f"_{col}_hit")).distinct()
    joined = fact.join(hits, fact[col] == hits[f"_{col}_hit"], "left")
    return joined.withColumn(col, F.col(f"_{col}_hit")).drop(f"_{col}_hit")


def sales_measures(stg_sales: DataFrame) -> DataFrame:
    """Guarded staging numbers and dates of each line, before any dimension lookup."""
    q_ok = F.col("quantity").rlike(INT_TEXT)
    p_ok = F.col("unit_price").rlike(DECIMAL_TEXT)
    d_ok = F.col("discount").rlike(DECIMAL_TEXT)
    qty = F.col("quantity").try_cast("int")
    price = F.col("unit_price").try_cast("decimal(10,2)")
    disc = F.col("discount").try_cast("decimal(10,2)")
    # Text already shaped yyyy-MM-dd orders like the date it names, so the calendar range is a
    # text comparison and the key is the text without dashes. The date is parsed once, only to
    # reject days that do not exist (2023-02-30). Filters on date_key inline this expression,
    # so it is kept to one regex and one parse per row.
    text = F.col("transaction_date")
    in_calendar = (text.rlike(ISO_DATE_TEXT) & text.between(CALENDAR_START, CALENDAR_END)
                   & F.try_to_date(text, "yyyy-MM-dd").isNotNull())
    # NULL beyond the column's range; such a line then counts as one without a usable price
    gross = (qty.cast("decimal(12,2)") * price).try_cast("decimal(12,2)")
    return stg_sales.filter(F.col("transaction_id").isNotNull()).select(
        "*",
        F.when(in_calendar, F.translate(text, "-", "").cast("int"))
        .otherwise(F.lit(UNKNOWN_DATE_KEY)).cast("int").alias("date_key"),
        F.coalesce(F.when(q_ok, qty), F.lit(1)).alias("quantity_sold"),
        F.coalesce(F.when(p_ok, price), F.lit(0)).cast("decimal(10,2)").alias("unit_price_d"),
        F.coalesce(F.when(d_ok, disc), F.lit(0)).cast("decimal(10,2)").alias("discount_amount"),
        F.coalesce(F.when(q_ok & p_ok, gross), F.lit(0)).cast("decimal(12,2)").alias("gross_amount"),
        F.coalesce(F.when(q_ok & p_ok & d_ok, (gross - disc).try_cast("decimal(12,2)")), F.lit(0))
        .cast("decimal(12,2)").alias("net_amount"),
        (q_ok & p_ok).alias("_priced"),
    )


FACT_COLUMNS = ["transaction_id", "line_item_number", "date_key", "customer_id", "product_id",
                "store_id", "quantity_sold", "unit_price", "discount_amount", "gross_amount",
                "net_amount", "payment_method", "promotion_code"]


def build_fact_sales(stg_sales: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                     dim_store: DataFrame, keep_load_time: bool = False) -> DataFrame:
    """Line-level sales fact at (transaction, line) grain; repeated staging rows stay."""
    m = sales_measures(stg_sales)
    m = lookup_member(m, dim_customer.filter(F.col("customer_id").isNotNull()), "customer_id")
    m = lookup_member(m, dim_product, "product_id")
    m = lookup_member(m, dim_store, "store_id")
    return fact_lines(m, ["customer_id", "product_id", "store_id"], ["load_timestamp"] if keep_load_time else [])


def fact_lines(measured: DataFrame, members: list[str], extra: list[str] = ()) -> DataFrame:
    """Number the lines of each transaction and keep the fact's columns; `members` name the columns that refer to dimensions."""
    line = Window.partitionBy("transaction_id").orderBy(
        "load_timestamp", "file_name", "transaction_date", "customer_id", "product_id",
        "store_id", "quantity", "unit_price", "discount", "payment_method", "promotion_code")
    return measured.select(
        "transaction_id",
        F.row_number().over(line).cast("int").alias("line_item_number"),
        "date_key", *members, "quantity_sold",
        F.col("unit_price_d").alias("unit_price"),
        "discount_amount", "gross_amount", "net_amount", "payment_method", "promotion_code",
        *extra)


def build_daily_summary(fact: DataFrame) -> DataFrame:
    """Per (date_key, store_id): distinct transactions and customers, line count, sums, means
    per line. Unknown stores and dates are groups of their own.

    A task remembers each transaction and customer it has met, so lines are first dealt into parts of bounded size; a
    task that reads files may hold many millions of lines."""
    dealt = fact.repartition("date_key", "store_id", "transaction_id")
    return dealt.groupBy("date_key", "store_id").agg(
        F.count_distinct("transaction_id").alias("total_transactions"),
        F.count(F.lit(1)).alias("total_line_items"),
        F.count_distinct("customer_id").alias("total_customers"),
        F.sum(F.col("quantity_sold").cast("long")).alias("total_quantity"),
        F.sum("gross_amount").cast("decimal(22,2)").alias("total_gross"),
        F.sum("discount_amount").cast("decimal(22,2)").alias("total_discount"),
        F.sum("net_amount").cast("decimal(22,2)").alias("total_net"),
        # from the exact sum, as a sum of doubles depends on the order of lines
        F.try_divide(F.sum("net_amount").cast("double"), F.count("net_amount")).alias("avg_line_net"),
        F.avg(F.col("quantity_sold").cast("double")).alias("avg_line_quantity"),
    )


@dataclass
class Star:
    """The staged tables and the star built from them, as lazily planned DataFrames."""

    spark: SparkSession
    stg_sales: DataFrame
    stg_customers: DataFrame
    stg_products: DataFrame
    stg_stores: DataFrame
    _cache: dict = field(default_factory=dict)

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "Star":
        return cls(spark, *(read_table(spark, data_dir, t) for t in
                            ("stg_sales", "stg_customers", "stg_products", "stg_stores")))

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def dim_date(self) -> DataFrame:
        return self._get("dim_date", lambda: build_dim_date(self.spark))

    @property
    def dim_customer(self) -> DataFrame:
        return self._get("dim_customer", lambda: build_dim_customer(self.stg_customers))

    @property
    def customers(self) -> DataFrame:
        """Customer dimension rows without the unknown member and without surrogate keys."""
        return self._get("customers", lambda: customer_rows(self.stg_customers))

    @property
    def dim_product(self) -> DataFrame:
        return self._get("dim_product", lambda: build_dim_product(self.stg_products))

    @property
    def dim_store(self) -> DataFrame:
        return self._get("dim_store", lambda: build_dim_store(self.stg_stores))

    @property
    def fact(self) -> DataFrame:
        return self._get("fact", lambda: build_fact_sales(
            self.stg_sales, self.customers, self.dim_product, self.dim_store))

    @property
    def daily_summary(self) -> DataFrame:
        return self._get("daily_summary", lambda: build_daily_summary(self.fact))


def customer_rows(stg_customers: DataFrame) -> DataFrame:
    """Customer dimension content (first load per id) without keys: what lookups and reports use."""
    w = first_load_per_id(stg_customers, "customer_id", STAGING_COLUMNS["stg_customers"])
    return w.select(
        "customer_id", "first_name", "last_name",
        F.concat(F.coalesce("first_name", F.lit("")), F.lit(" "),
                 F.coalesce("last_name", F.lit(""))).alias("full_name"),
        "email", "segment", "city", "state", "postal_code", "country",
        guarded_iso_date("birth_date").alias("birth_date"),
        guarded_iso_date("registration_date").alias("registration_date"),
        F.lit(True).alias("is_current"),
        F.to_date("load_timestamp").alias("effective_date"),
    )


class Warehouse:
    """Versioned Parquet tables under one root, made visible through an append-only manifest.

    ``publish`` writes a table to a fresh version folder and only then appends its manifest entry;
    readers see the latest entry. A stop between the two leaves an unreferenced folder and the
    previous version in place.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest_path = f"{self.root}/_manifest"

    def _manifest(self) -> DataFrame | None:
        return read_if_there(self.spark, self.manifest_path)

    def current_path(self, name: str) -> str | None:
        m = self._manifest()
        if m is None:
            return None
        row = (m.filter(F.col("table_name") == name)
               .orderBy(F.col("published_at").desc(), F.col("version").desc()).limit(1).collect())
        return row[0]["path"] if row else None

    def read(self, name: str) -> DataFrame | None:
        path = self.current_path(name)
        return None if path is None else self.spark.read.parquet(path)

    def publish(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
                sort_within: list[str] | None = None) -> DataFrame:
        version = uuid.uuid4().hex
        path = f"{self.root}/{name}/v={version}"
        writer_df = df
        if partition_by:
            # by range, so that one large partition is written by several tasks
            writer_df = writer_df.repartitionByRange(*partition_by, *(sort_within or []))
        if sort_within:
            writer_df = writer_df.sortWithinPartitions(*(partition_by or []), *sort_within)
        w = writer_df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
        entry = self.spark.createDataFrame(
            [(name, version, path, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
            "table_name string, version string, path string, published_at timestamp")
        entry.coalesce(1).write.mode("append").parquet(self.manifest_path)
        return self.spark.read.parquet(path)


STAGES = ("dim_date", "dim_customer", "dim_product", "dim_store", "fact_sales", "daily_summary")


def load_star(star: Star, warehouse: Warehouse, stop_after: str | None = None) -> dict[str, DataFrame]:
    """Run the load stage by stage into `warehouse` and return the published tables.

    Dimensions are insert-only: ids already published keep their rows and surrogate keys; new ids
    get keys above the current maximum. The fact and summary are rebuilt from staging and
    replace their previous versions, so a rerun never doubles them.
    """
    out: dict[str, DataFrame] = {}

    def stage(name, build):
        out[name] = warehouse.publish(name, build())
        return name == stop_after

    if stage("dim_date", lambda: star.dim_date):
        return out

    def grow_customers():
        old = warehouse.read("dim_customer")
        if old is None:
            return build_dim_customer(star.stg_customers, with_unknown=True)
        fresh = build_dim_customer(star.stg_customers, with_unknown=False)
        fresh = fresh.join(old.select("customer_id").filter(F.col("customer_id").isNotNull()),
                           "customer_id", "left_anti")
        top = old.agg(F.max("customer_key")).first()[0]
        fresh = next_keys(fresh.drop("customer_key"), ["customer_id"], int(top or 0), "customer_key")
        return old.unionByName(fresh)

    if stage("dim_customer", grow_customers):
        return out

    def grow(name, build, key):
        def run():
            old = warehouse.read(name)
            new = build()
            if old is None:
                return new
            return old.unionByName(new.join(old.select(key), key, "left_anti"))
        return run

    if stage("dim_product", grow("dim_product", lambda: star.dim_product, "product_id")):
        return out
    if stage("dim_store", grow("dim_store", lambda: star.dim_store, "store_id")):
        return out

    def fact():
        cust = out["dim_customer"].filter(F.col("customer_id").isNotNull())
        return build_fact_sales(star.stg_sales, cust, out["dim_product"], out["dim_store"])

    if stage("fact_sales", fact):
        return out
    stage("daily_summary", lambda: build_daily_summary(out["fact_sales"]))
    return out


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Labelled row count per table, one small aggregate per table stacked by union."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"),
                                                                   "row_count")
             for name, df in tables.items()]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def star_row_counts(star: Star, loaded: dict[str, DataFrame]) -> DataFrame:
    """Counts of the four staging tables as read and of each loaded table (dimensions without
    their unknown member)."""
    tables = {
        "stg_sales": star.stg_sales, "stg_customers": star.stg_customers,
        "stg_products": star.stg_products, "stg_stores": star.stg_stores,
        "dim_date": loaded["dim_date"],
        "dim_customer": loaded["dim_customer"].filter(F.col("customer_key") >= 0),
        "dim_product": loaded["dim_product"], "dim_store": loaded["dim_store"],
        "fact_sales": loaded["fact_sales"], "daily_summary": loaded["daily_summary"],
    }
    return table_row_counts(tables)


def constraint_violations(star: Star) -> DataFrame:
    """Rows of the loaded star breaking NOT NULL, UNIQUE and foreign-key rules, counted before
    unknown-member mapping."""
    m = sales_measures(star.stg_sales)
    cust = star.stg_customers.filter(F.col("customer_id").isNotNull())
    prod = star.stg_products.filter(F.col("product_id").isNotNull())
    store = star.stg_stores.filter(F.col("store_id").isNotNull())

    not_null = m.agg(F.count_if(F.col("transaction_id").isNull()).alias("v")) \
        .select(F.lit("fact_sales").alias("table_name"), F.lit("transaction_id").alias("column_name"),
                F.lit("not_null").alias("rule"), F.col("v").alias("violations"))
    # Dimensions hold one row per id after the first-load rule, so duplicates are zero by
    # construction; the count is still taken from the published rows.
    uniques = []
    for table, df, c in (("dim_customer", star.customers, "customer_id"),
                         ("dim_product", star.dim_product, "product_id"),
                         ("dim_store", star.dim_store, "store_id")):
        u = (df.filter(F.col(c).isNotNull()).groupBy(c).count()
             .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("v"))
             .select(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.lit("unique").alias("rule"), F.col("v").alias("violations")))
        uniques.append(u)
    fks = []
    for c, parent in (("customer_id", cust), ("product_id", prod), ("store_id", store)):
        hits = parent.select(F.col(c).alias("_p")).distinct()
        j = m.filter(F.col(c).isNotNull()).join(hits, F.col(c) == F.col("_p"), "left_anti")
        fks.append(j.agg(F.count(F.lit(1)).alias("v")).select(
            F.lit("fact_sales").alias("table_name"), F.lit(c).alias("column_name"),
            F.lit("foreign_key").alias("rule"), F.col("v").alias("violations")))
    dates = star.dim_date.select("date_key")
    fk_date = (m.join(dates, "date_key", "left_anti").agg(F.count(F.lit(1)).alias("v"))
               .select(F.lit("fact_sales").alias("table_name"), F.lit("date_key").alias("column_name"),
                       F.lit("foreign_key").alias("rule"), F.col("v").alias("violations")))
    result = not_null
    for part in uniques + fks + [fk_date]:
        result = result.unionByName(part)
    return result


def incremental_customer_load(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Insert-if-absent: ids of the staged `batch` missing from the `existing` dimension are added
    with keys above its maximum; existing rows never change, however the batch differs."""
    fresh = build_dim_customer(batch, with_unknown=False)
    fresh = fresh.join(existing.select("customer_id").filter(F.col("customer_id").isNotNull()),
                       "customer_id", "left_anti")
    top = existing.agg(F.coalesce(F.max("customer_key"), F.lit(0))).scalar()
    fresh = next_keys(fresh.drop("customer_key"), ["customer_id"], top, "customer_key")
    return existing.unionByName(fresh)


def customers_by_city(star: Star) -> DataFrame:
    """Customer records per city as given (first load per id), NULL city a group."""
    return star.customers.groupBy("city").agg(F.count(F.lit(1)).alias("customers"))


def fact_layout(warehouse: Warehouse, fact: DataFrame) -> DataFrame:
    """Write the fact partitioned by transaction month (yyyyMM of date_key, 190001 for unknown
    dates), sorted within files by date_key and store_id; report rows per partition from the
    written table."""
    staged = fact.withColumn("year_month", F.floor(F.col("date_key") / 100).cast("int"))
    written = warehouse.publish("fact_sales_by_month", staged, partition_by=["year_month"],
                                sort_within=["date_key", "store_id", "transaction_id"])
    return written.groupBy("year_month").agg(F.count(F.lit(1)).alias("rows"))


# Jobs over the staged tables in `data_dir`. Jobs that write use a fresh folder under the
# session's shared checkpoint folder.


def star_schema_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from meridian.session import new_workspace

    star = Star.from_tables(spark, data_dir)
    loaded = load_star(star, Warehouse(spark, new_workspace(spark, "star")))
    return loaded["fact_sales"].select(*FACT_COLUMNS)


def table_row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from meridian.session import new_workspace

    star = Star.from_tables(spark, data_dir)
    loaded = load_star(star, Warehouse(spark, new_workspace(spark, "star")))
    return star_row_counts(star, loaded)


def build_dim_customer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_dim_customer(read_table(spark, data_dir, "stg_customers"))


def build_dim_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_dim_product(read_table(spark, data_dir, "stg_products"))


def build_dim_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_dim_store(read_table(spark, data_dir, "stg_stores"))


def build_daily_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Star.from_tables(spark, data_dir).daily_summary


def constraint_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraint_violations(Star.from_tables(spark, data_dir))


def customers_by_city_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers_by_city(Star.from_tables(spark, data_dir))


def partitioned_fact_layout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from meridian.session import new_workspace

    star = Star.from_tables(spark, data_dir)
    return fact_layout(Warehouse(spark, new_workspace(spark, "layout")), star.fact)


def platform_run_scores(star: Star) -> DataFrame:
    """Score each daily load run (the load date of the staged sales lines) from five rates:

    health = share of the day's files with at least one line carrying a transaction id;
    ingest = lines with a transaction id / lines; quality = lines whose quantity, price, discount
    and date all pass their guards / lines; processing = lines whose customer is known / lines;
    loading = lines whose product and store are known / lines.
    overall = mean of the five; below 0.8 the run is DEGRADED with a HIGH alert; otherwise a
    MEDIUM alert when quality < 0.9 or ingest < 1.
    """
    s = star.stg_sales.withColumn("run_date", F.to_date("load_timestamp"))
    ok_date = guarded_iso_date("transaction_date").isNotNull()
    valid = (F.col("quantity").rlike(INT_TEXT) & F.col("unit_price").rlike(DECIMAL_TEXT)
             & F.col("discount").rlike(DECIMAL_TEXT) & ok_date)
    cust = star.customers.select(F.col("customer_id").alias("_c"), F.lit(True).alias("_cust"))
    prod = star.dim_product.select(F.col("product_id").alias("_p"), F.lit(True).alias("_prod"))
    store = star.dim_store.select(F.col("store_id").alias("_s"), F.lit(True).alias("_store"))
    j = (s.join(cust, s["customer_id"] == cust["_c"], "left")
         .join(prod, s["product_id"] == prod["_p"], "left")
         .join(store, s["store_id"] == store["_s"], "left"))
    per_file = j.groupBy("run_date", "file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("transaction_id").alias("ingested"),
        F.count_if(F.coalesce(valid, F.lit(False))).alias("valid"),
        F.count_if(F.coalesce(F.col("_cust"), F.lit(False))).alias("known_customer"),
        F.count_if(F.coalesce(F.col("_prod") & F.col("_store"), F.lit(False))).alias("known_refs"))
    per_run = per_file.groupBy("run_date").agg(
        (F.count_if(F.col("ingested") > 0) / F.count(F.lit(1))).alias("health_score"),
        (F.sum("ingested") / F.sum("lines")).alias("ingest_rate"),
        (F.sum("valid") / F.sum("lines")).alias("quality_rate"),
        (F.sum("known_customer") / F.sum("lines")).alias("processing_rate"),
        (F.sum("known_refs") / F.sum("lines")).alias("loading_rate"))
    parts = ["health_score", "ingest_rate", "quality_rate", "processing_rate", "loading_rate"]
    overall = sum((F.col(c) for c in parts), F.lit(0.0)) / len(parts)
    out = per_run.withColumn("overall_score", overall)
    degraded = F.col("overall_score") < 0.8
    return out.withColumn("status", F.when(degraded, "DEGRADED").otherwise("HEALTHY")).withColumn(
        "alert_level", F.when(degraded, "HIGH").when((F.col("quality_rate") < 0.9) | (F.col("ingest_rate") < 1),
                                                     "MEDIUM"))


def platform_run_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return platform_run_scores(Star.from_tables(spark, data_dir))


# The star as DuckDB common table expressions, for reference checks of the queries built on it:
# `fact` (the line-level fact), `dim_customer`, `dim_product` and `dim_store` (first load per id,
# ties by the smallest row, NULL first), `dim_date` (the calendar) and `fact_dated` (fact lines
# joined to the calendar). A query continues the WITH list or starts its SELECT after it.
STAR_CTES = """
WITH s AS (
  SELECT *, regexp_full_match(quantity, '[0-9]+') AS q_ok,
         regexp_full_match(unit_price, '[0-9]+\\.?[0-9]*') AS p_ok,
         regexp_full_match(discount, '[0-9]+\\.?[0-9]*') AS d_ok,
         CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(transaction_date, '%Y-%m-%d') AS DATE) END AS d
  FROM stg_sales WHERE transaction_id IS NOT NULL),
fact AS (
  SELECT transaction_id,
         CASE WHEN d BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'
              THEN CAST(strftime(d, '%Y%m%d') AS INTEGER) ELSE 19000101 END AS date_key,
         CASE WHEN customer_id IN (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL)
              THEN customer_id END AS customer_id,
         CASE WHEN product_id IN (SELECT product_id FROM stg_products WHERE product_id IS NOT NULL)
              THEN product_id END AS product_id,
         CASE WHEN store_id IN (SELECT store_id FROM stg_stores WHERE store_id IS NOT NULL)
              THEN store_id END AS store_id,
         CASE WHEN q_ok THEN CAST(quantity AS INTEGER) ELSE 1 END AS quantity_sold,
         CASE WHEN p_ok THEN TRY_CAST(unit_price AS DECIMAL(10,2)) ELSE 0 END AS unit_price,
         CASE WHEN d_ok THEN TRY_CAST(discount AS DECIMAL(10,2)) ELSE 0 END AS discount_amount,
         CASE WHEN q_ok AND p_ok
              THEN CAST(CAST(quantity AS INTEGER) * TRY_CAST(unit_price AS DECIMAL(10,2)) AS DECIMAL(12,2))
              ELSE 0 END AS gross_amount,
         CASE WHEN q_ok AND p_ok AND d_ok
              THEN CAST(CAST(quantity AS INTEGER) * TRY_CAST(unit_price AS DECIMAL(10,2)) AS DECIMAL(12,2))
                   - TRY_CAST(discount AS DECIMAL(10,2))
              ELSE 0 END AS net_amount,
         payment_method, promotion_code, load_timestamp
  FROM s),
dim_customer AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY load_timestamp NULLS FIRST,
             first_name NULLS FIRST, last_name NULLS FIRST, email NULLS FIRST, phone NULLS FIRST,
             gender NULLS FIRST, birth_date NULLS FIRST, address NULLS FIRST, city NULLS FIRST,
             state NULLS FIRST, postal_code NULLS FIRST, country NULLS FIRST, segment NULLS FIRST,
             registration_date NULLS FIRST, file_name NULLS FIRST) AS rn
    FROM stg_customers WHERE customer_id IS NOT NULL)
  WHERE rn = 1),
dim_product AS (
  SELECT *, split_part(category, '>', 1) AS category_l1 FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY load_timestamp NULLS FIRST,
             product_name NULLS FIRST, category NULLS FIRST, brand NULLS FIRST, price NULLS FIRST,
             cost NULLS FIRST, description NULLS FIRST, launch_date NULLS FIRST, file_name NULLS FIRST) AS rn
    FROM stg_products WHERE product_id IS NOT NULL)
  WHERE rn = 1),
dim_store AS (
  SELECT *, CASE WHEN regexp_full_match(size_sqft, '[0-9]+') THEN TRY_CAST(size_sqft AS INTEGER) END AS size_int
  FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY load_timestamp NULLS FIRST,
             store_name NULLS FIRST, store_type NULLS FIRST, address NULLS FIRST, city NULLS FIRST,
             state NULLS FIRST, postal_code NULLS FIRST, size_sqft NULLS FIRST, manager NULLS FIRST,
             opening_date NULLS FIRST, file_name NULLS FIRST) AS rn
    FROM stg_stores WHERE store_id IS NOT NULL)
  WHERE rn = 1),
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d::DATE AS date_actual,
         dayofweek(d) IN (0, 6) AS is_weekend
  FROM (SELECT unnest(generate_series(DATE '2020-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS d)),
fact_dated AS (
  SELECT f.*, dd.date_actual, dd.is_weekend FROM fact f JOIN dim_date dd USING (date_key))
"""

BUILD_DAILY_SUMMARY_SQL = STAR_CTES + """
SELECT date_key, store_id, COUNT(DISTINCT transaction_id) AS total_transactions, COUNT(*) AS total_line_items,
       COUNT(DISTINCT customer_id) AS total_customers, SUM(quantity_sold) AS total_quantity,
       SUM(gross_amount) AS total_gross, SUM(discount_amount) AS total_discount, SUM(net_amount) AS total_net,
       AVG(CAST(net_amount AS DOUBLE)) AS avg_line_net, AVG(CAST(quantity_sold AS DOUBLE)) AS avg_line_quantity
FROM fact GROUP BY 1, 2
"""

CUSTOMERS_BY_CITY_SQL = STAR_CTES + """
SELECT city, COUNT(*) AS customers FROM dim_customer GROUP BY 1
"""
