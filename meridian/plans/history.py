"""Customer history: a versioned dimension from dated extracts, and revenue by the segment a customer had at the time.

Per customer and load date one row counts: the latest, and among equally late rows the smallest in column order (NULL
smallest). A version starts where a customer's details differ from those of the row before; file name and load time are not
details. Rows without a customer id or a load time are left out. Extra columns of the extracts count as details.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.plans.warehouse import FAR_FUTURE, STAR_CTES, UNKNOWN_DATE_KEY, Warehouse, sales_measures
from meridian.session import new_workspace
from meridian.sources import read_table

NOT_DETAILS = ("customer_id", "file_name", "load_timestamp")
INTERVAL = ("version", "effective_date", "expiry_date", "is_current")
HISTORY_COLUMNS = ["customer_id", "version", "first_name", "last_name", "email", "city", "state", "segment",
                   "effective_date", "expiry_date", "is_current"]


def counted_rows(extract: DataFrame) -> DataFrame:
    """customer_id, effective_date (the load date) and details of the one row that counts per customer and load date."""
    order = [c for c in extract.columns if c not in ("customer_id", "load_timestamp")]
    best = F.min(F.struct((-F.unix_micros(F.col("load_timestamp").cast("timestamp"))).alias("_late"), *order))
    return (extract.filter("customer_id is not null and load_timestamp is not null")
            .groupBy("customer_id", F.to_date("load_timestamp").alias("effective_date")).agg(best.alias("_row"))
            .select("customer_id", "effective_date", F.struct(*(f"_row.{c}" for c in order if c not in NOT_DETAILS)).alias("details")))


def _versions(rows: DataFrame) -> DataFrame:
    """Versions of the rows (customer_id, effective_date, details, start), numbered from the first row's start."""
    by_date = Window.partitionBy("customer_id").orderBy("effective_date")
    following = F.lead("effective_date").over(by_date)
    return (rows.withColumn("before", F.lag("details").over(by_date))
            .withColumn("first", F.min("start").over(Window.partitionBy("customer_id")))
            .filter(~F.col("before").eqNullSafe(F.col("details")))
            .select("customer_id", (F.col("first") + F.row_number().over(by_date) - 1).cast("int").alias("version"), "details.*",
                    "effective_date", F.coalesce(F.date_sub(following, 1), F.lit(FAR_FUTURE)).alias("expiry_date"),
                    following.isNull().alias("is_current")))


def customer_versions(extracts: DataFrame) -> DataFrame:
    """All versions of all customers in any number of dated extracts."""
    return _versions(counted_rows(extracts).withColumn("start", F.lit(1)))


def apply_extract(stored: DataFrame, extract: DataFrame) -> DataFrame:
    """The stored versions after one more extract, which may cover several dates.

    Extracts are applied in date order. Rows no later than the start of a customer's current version are already part of
    the history, so an extract that is applied again changes nothing. Only current versions of the extract's customers
    are compared; closed versions pass through.
    """
    current = stored.filter("is_current")
    since = current.select("customer_id", F.col("effective_date").alias("since"))
    later = (counted_rows(extract).join(since, "customer_id", "left").filter("since is null or effective_date > since")
             .drop("since").withColumn("start", F.lit(1)))
    details = [c for c in stored.columns if c != "customer_id" and c not in INTERVAL]
    touched = later.select("customer_id").distinct()
    open_rows = current.join(touched, "customer_id", "left_semi").select(
        "customer_id", "effective_date", F.struct(*details).alias("details"), F.col("version").alias("start"))
    # a new customer starts at 1; for others the current version's number is the greatest start
    numbered = later.join(open_rows.select("customer_id", F.col("start").alias("open")), "customer_id", "left").select(
        "customer_id", "effective_date", "details", F.coalesce("open", "start").alias("start"))
    return (stored.filter("not is_current").unionByName(current.join(touched, "customer_id", "left_anti"))
            .unionByName(_versions(open_rows.unionByName(numbered))))


def load_customer_history(warehouse: Warehouse, extract: DataFrame) -> DataFrame:
    """Apply an extract to the stored history, or start it, and publish the result."""
    stored = warehouse.read("customer_history")
    return warehouse.publish("customer_history", customer_versions(extract) if stored is None else apply_extract(stored, extract))


def _as_date(date_key: str) -> Column:
    return F.make_date(F.floor(F.col(date_key) / 10000).cast("int"), F.floor(F.col(date_key) / 100).cast("int") % 100, F.col(date_key) % 100)


def segment_revenue(stg_sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Monthly revenue per segment, each sale under the version that held on its day; sales before the first version
    belong to the first.

    Sales are summed per customer and day first, so a very frequent customer is at most one row a day. Versions and days
    are then read in one order per customer, and each day takes the latest version before it: no day is paired with more
    than one version. Sales of unknown customers or on unknown dates are left out.
    """
    days = (sales_measures(stg_sales).filter((F.col("date_key") != UNKNOWN_DATE_KEY) & F.col("customer_id").isNotNull())
            .groupBy("customer_id", "date_key").agg(F.count(F.lit(1)).alias("lines"), F.sum("net_amount").alias("net"))
            .select("customer_id", _as_date("date_key").alias("day"), F.lit(1).alias("kind"), "lines", "net"))
    starts = versions.select(
        "customer_id", F.when(F.col("version") > 1, F.col("effective_date")).otherwise(F.lit("0001-01-01").cast("date")).alias("day"),
        F.lit(0).alias("kind"), F.struct("version", "segment").alias("held"))
    so_far = Window.partitionBy("customer_id").orderBy("day", "kind").rowsBetween(Window.unboundedPreceding, 0)
    return (days.unionByName(starts, allowMissingColumns=True).withColumn("held", F.last("held", ignorenulls=True).over(so_far))
            .filter("kind = 1 and held is not null")
            .groupBy(F.trunc("day", "month").alias("month"), F.col("held.segment").alias("segment"))
            .agg(F.count_distinct("customer_id").alias("customers"), F.sum("lines").alias("line_items"),
                 F.sum("net").cast("decimal(22,2)").alias("net_amount")))


def customer_history_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history of all extracts but the newest, then apply the newest to it."""
    extracts = read_table(spark, data_dir, "stg_customers")
    warehouse, day = Warehouse(spark, new_workspace(spark, "history")), F.to_date("load_timestamp")
    newest = extracts.filter("customer_id is not null").agg(F.max(day)).first()[0]
    load_customer_history(warehouse, extracts.filter(day < F.lit(newest)))
    return load_customer_history(warehouse, extracts.filter(day == F.lit(newest))).select(*HISTORY_COLUMNS)


def segment_revenue_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_revenue(read_table(spark, data_dir, "stg_sales"), customer_versions(read_table(spark, data_dir, "stg_customers")))


# The versions as DuckDB common table expressions: `versions` has one row per version.
VERSION_CTES = """
counted AS (
  SELECT *, load_timestamp::DATE AS day,
         row(first_name, last_name, email, phone, gender, birth_date, address, city, state, postal_code, country, segment,
             registration_date) AS details
  FROM stg_customers WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY customer_id, load_timestamp::DATE
    ORDER BY load_timestamp DESC, first_name NULLS FIRST, last_name NULLS FIRST, email NULLS FIRST, phone NULLS FIRST,
             gender NULLS FIRST, birth_date NULLS FIRST, address NULLS FIRST, city NULLS FIRST, state NULLS FIRST,
             postal_code NULLS FIRST, country NULLS FIRST, segment NULLS FIRST, registration_date NULLS FIRST) = 1),
changes AS (
  SELECT * FROM counted
  WINDOW w AS (PARTITION BY customer_id ORDER BY day)
  QUALIFY lag(day) OVER w IS NULL OR lag(details) OVER w IS DISTINCT FROM details),
versions AS (
  SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, first_name, last_name, email, city, state, segment,
         day AS effective_date, coalesce(lead(day) OVER w - 1, DATE '9999-12-31') AS expiry_date, lead(day) OVER w IS NULL AS is_current
  FROM changes WINDOW w AS (PARTITION BY customer_id ORDER BY day))
"""

CUSTOMER_HISTORY_SQL = "WITH" + VERSION_CTES + "SELECT * FROM versions"

SEGMENT_REVENUE_HISTORY_SQL = STAR_CTES + "," + VERSION_CTES + """
SELECT date_trunc('month', f.date_actual)::DATE AS month, v.segment, COUNT(DISTINCT f.customer_id) AS customers, COUNT(*) AS line_items,
       SUM(f.net_amount) AS net_amount
FROM fact_dated f JOIN versions v ON f.customer_id = v.customer_id AND f.date_actual <= v.expiry_date
 AND (f.date_actual >= v.effective_date OR v.version = 1)
WHERE f.date_key <> 19000101 GROUP BY 1, 2
"""
