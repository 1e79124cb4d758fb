"""Loads that build on what is stored: sales in batches, and a star whose dimensions keep their keys.

A sales batch is written first and counts once its line is in the ledger, which also names the daily summary that includes
the batch. A load stopped before that line leaves the earlier state in force; a batch that is in the ledger is not loaded again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.operators.upsert import offset_keys
from meridian.plans.warehouse import STAR_CTES, Star, Warehouse, build_fact_sales, fact_lines, sales_measures
from meridian.session import new_workspace
from meridian.sources import read_if_there

FIRST_BATCH_END = dt.date(2024, 7, 1)
UNKNOWN_KEY = -1
MONTH_PARTS = 32
FACT_SCHEMA = ("transaction_id string, line_item_number int, date_key int, customer_id string, product_id string, store_id string, "
               "quantity_sold int, unit_price decimal(10,2), discount_amount decimal(10,2), gross_amount decimal(12,2), "
               "net_amount decimal(12,2), payment_method string, promotion_code string, batch int, load string, year_month int")
DIMENSIONS = ("customer", "product", "store")


def _same_day(a: DataFrame, b: DataFrame) -> Column:
    return (a.date_key == b.date_key) & a.store_id.eqNullSafe(b.store_id)


@dataclass
class SalesLedger:
    """The sales fact under ``root``, in batches partitioned by month of sale, and its daily summary per store."""

    spark: SparkSession
    root: str

    def _entries(self) -> list:
        entries = read_if_there(self.spark, f"{self.root}/ledger")
        return [] if entries is None else sorted(entries.collect(), key=lambda e: e.number)  # one short row per batch

    def _read(self, *batches: str) -> DataFrame:
        return self.spark.read.schema(FACT_SCHEMA).option("basePath", f"{self.root}/fact").parquet(*batches)

    def fact(self) -> DataFrame | None:
        entries = self._entries()
        return self._read(*(e.fact for e in entries)) if entries else None

    def summary(self) -> DataFrame | None:
        entries = self._entries()
        return self.spark.read.parquet(entries[-1].summary) if entries else None

    def load(self, batch: str, lines: DataFrame) -> bool:
        """Append a batch of fact lines and restate the store days that it touches; False if it was loaded before.

        Only the months of the touched days are read from earlier batches. Numbers of a transaction's lines start again in
        each batch.
        """
        entries = self._entries()
        if batch in {e.batch for e in entries}:
            return False
        number, version = len(entries) + 1, uuid.uuid4().hex
        fact, summary = f"{self.root}/fact/load={batch}-{version}", f"{self.root}/summary/{version}"
        (lines.withColumn("batch", F.lit(number)).withColumn("year_month", F.floor(F.col("date_key") / 100).cast("int"))
         # in parts, so that several tasks write a month with many lines; ranges would take a second pass over the lines
         .repartition("year_month", F.pmod(F.xxhash64("date_key", "store_id", "transaction_id"), F.lit(MONTH_PARTS)))
         .write.partitionBy("year_month").parquet(fact))
        self._restate(fact, [e.fact for e in entries], entries[-1].summary if entries else None).write.parquet(summary)
        self.spark.createDataFrame([(number, batch, fact, summary)], "number int, batch string, fact string, summary string") \
            .coalesce(1).write.mode("append").parquet(f"{self.root}/ledger")
        return True

    def _restate(self, new: str, earlier: list[str], summary: str | None) -> DataFrame:
        added = self._read(new)
        if summary is None:
            return summarise(added).withColumn("first_line_items", F.col("total_line_items"))
        old, days = self.spark.read.parquet(summary), added.select("date_key", "store_id").distinct()
        months = [r[0] for r in added.select("year_month").distinct().collect()]  # bounded by the calendar
        known = self._read(*earlier, new).filter(F.col("year_month").isin(months))
        fresh = summarise(known.join(days, _same_day(known, days), "left_semi"))
        first = old.select("date_key", "store_id", "first_line_items")
        restated = fresh.join(first, _same_day(fresh, first), "left").select(
            *(fresh[c] for c in fresh.columns), F.coalesce(first.first_line_items, fresh.total_line_items).alias("first_line_items"))
        return old.join(days, _same_day(old, days), "left_anti").unionByName(restated)


def summarise(fact: DataFrame) -> DataFrame:
    """Per day and store: distinct transactions, lines, net amount and number of batches."""
    return fact.groupBy("date_key", "store_id").agg(
        F.count_distinct("transaction_id").alias("total_transactions"), F.count(F.lit(1)).alias("total_line_items"),
        F.sum("net_amount").cast("decimal(22,2)").alias("total_net"), F.count_distinct("batch").cast("int").alias("batches"))


def load_months(spark: SparkSession, star: Star, root: str, first_end: dt.date = FIRST_BATCH_END) -> DataFrame:
    """Load staged sales in time order: everything loaded before ``first_end`` at once, then one batch per load month.

    Rows without a load time go with the first batch. Returns the daily summary after the last batch.
    """
    ledger, month = SalesLedger(spark, root), F.trunc("load_timestamp", "month")
    dims = Warehouse(spark, f"{root}/dimensions")
    known = [dims.publish(name, frame.select(f"{name}_id")) for name, frame in
             (("customer", star.customers), ("product", star.dim_product), ("store", star.dim_store))]
    first_load = F.lit(first_end).cast("timestamp")
    later = star.stg_sales.filter(F.col("load_timestamp") >= first_load)
    months = sorted(r[0] for r in later.select(month).distinct().collect())
    loaded = F.col("load_timestamp")
    batches = [(f"before-{first_end}", loaded.isNull() | (loaded < first_load))]
    for start in months:
        end = (start + dt.timedelta(days=32)).replace(day=1)
        batches.append((f"{start:%Y-%m}", (loaded >= F.lit(start).cast("timestamp")) & (loaded < F.lit(end).cast("timestamp"))))
    for name, rows in batches:
        ledger.load(name, build_fact_sales(star.stg_sales.filter(rows), *known))
    return ledger.summary().select("date_key", "store_id", "total_transactions", "total_line_items", "total_net", "batches",
                                   (F.col("total_line_items") - F.col("first_line_items")).alias("restated_line_items"))


def grow_dimension(warehouse: Warehouse, name: str, members: DataFrame) -> DataFrame:
    """Add members whose id is new to the stored dimension and publish it. Stored members keep their rows and keys; new ones
    get the next keys. The first load adds the unknown member, which has key -1 and no id."""
    key, member = f"{name}_key", f"{name}_id"
    stored = warehouse.read(f"dim_{name}")
    if stored is None:
        stored = members.sparkSession.range(1).select(F.lit(UNKNOWN_KEY).cast("long").alias(key),
                                                      *(F.lit(None).cast(f.dataType).alias(f.name) for f in members.schema))
    fresh = members.filter(F.col(member).isNotNull()).join(stored.select(member), member, "left_anti")
    top = stored.agg(F.max(key)).first()[0]
    keyed = offset_keys(fresh, top + 1, key, f"{warehouse.root}/new_{name}/{uuid.uuid4().hex}")
    return warehouse.publish(f"dim_{name}", stored.unionByName(keyed))


def load_keyed_star(star: Star, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Grow the three dimensions and rebuild the fact, which refers to them by key; unknown and missing ids get -1."""
    members = {"customer": star.customers, "product": star.dim_product, "store": star.dim_store}
    out = {name: grow_dimension(warehouse, name, members[name]) for name in DIMENSIONS}
    lines = sales_measures(star.stg_sales)
    for name in DIMENSIONS:
        keys = out[name].filter(F.col(f"{name}_id").isNotNull()).select(f"{name}_id", f"{name}_key")
        lines = lines.join(keys, f"{name}_id", "left").withColumn(f"{name}_key", F.coalesce(f"{name}_key", F.lit(UNKNOWN_KEY)))
    out["fact"] = warehouse.publish("fact_sales", fact_lines(lines, [f"{name}_key" for name in DIMENSIONS]))
    return out


def key_usage(loaded: dict[str, DataFrame]) -> DataFrame:
    """Per dimension: members, members in use, and lines and net amount found through the key. Lines are summed per key
    before the join, so a frequent member is one row."""
    parts = []
    for name in DIMENSIONS:
        key = f"{name}_key"
        used = loaded["fact"].groupBy(key).agg(F.count(F.lit(1)).alias("lines"), F.sum("net_amount").alias("net"))
        known = F.col(key) != UNKNOWN_KEY
        parts.append(loaded[name].select(key).join(used, key, "left").agg(
            F.count(F.lit(1)).alias("members"), F.count_if(known & F.col("lines").isNotNull()).alias("used_members"),
            F.coalesce(F.sum("lines"), F.lit(0)).alias("line_items"),
            F.coalesce(F.sum(F.when(~known, F.col("lines"))), F.lit(0)).alias("unknown_line_items"),
            F.coalesce(F.sum(F.when(known, F.col("net"))), F.lit(0)).cast("decimal(22,2)").alias("known_net"))
            .select(F.lit(name).alias("dimension"), "*"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def incremental_sales_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_months(spark, Star.from_tables(spark, data_dir), new_workspace(spark, "sales"))


def keyed_star_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return key_usage(load_keyed_star(Star.from_tables(spark, data_dir), Warehouse(spark, new_workspace(spark, "keyed-star"))))


INCREMENTAL_SALES_SQL = STAR_CTES + """
, lines AS (
  SELECT *, CASE WHEN load_timestamp < DATE '2024-07-01' THEN DATE '2024-06-01' ELSE date_trunc('month', load_timestamp)::DATE END AS batch
  FROM fact),
placed AS (SELECT *, min(batch) OVER (PARTITION BY date_key, store_id) AS first_batch FROM lines)
SELECT date_key, store_id, COUNT(DISTINCT transaction_id) AS total_transactions, COUNT(*) AS total_line_items, SUM(net_amount) AS total_net,
       COUNT(DISTINCT batch) AS batches, COUNT(*) FILTER (batch > first_batch) AS restated_line_items
FROM placed GROUP BY 1, 2
"""

KEYED_STAR_SQL = STAR_CTES + "UNION ALL".join(f"""
SELECT '{name}' AS dimension, (SELECT COUNT(*) FROM dim_{name}) + 1 AS members, COUNT(DISTINCT {name}_id) AS used_members, COUNT(*) AS line_items,
       COUNT(*) FILTER ({name}_id IS NULL) AS unknown_line_items,
       coalesce(SUM(net_amount) FILTER ({name}_id IS NOT NULL), 0) AS known_net
FROM fact
""" for name in DIMENSIONS)
