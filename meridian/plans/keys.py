"""Likely foreign keys among tables that declare none."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.operators.ordered import checkpointed
from meridian.sources.tables import read_table

STAGED = ["stg_sales", "stg_customers", "stg_products", "stg_stores"]
LOAD_COLUMNS = ("file_name", "load_timestamp")


def find_foreign_keys(tables: dict[str, DataFrame], skip: Collection[str] = LOAD_COLUMNS, percent: int = 80) -> DataFrame:
    """Pairs of columns of different tables where the second looks like the key that the first refers to.

    A column can be referred to if its distinct values number at least `percent` of its rows with a value, and a column refers
    to it if it holds at least `percent` of the column's distinct values. Values compare as exact text; nulls and blank text are
    none. Columns are not compared pair by pair: every distinct value lists the few columns that hold it, and the pairs in these
    lists are counted.
    """
    parts = []
    for name, df in tables.items():
        cells = F.array(*[F.struct(F.lit(name).alias("table"), F.lit(c).alias("column"), F.col(f"`{c}`").cast("string").alias("value"))
                          for c in df.columns if c not in skip])
        parts.append(df.select(F.explode(cells).alias("_c")).select("_c.*").filter(F.col("value").rlike(r"(?U)\S"))
                     .groupBy("table", "column", "value").agg(F.count(F.lit(1)).alias("n")))
    values = parts[0]
    for part in parts[1:]:
        values = values.unionByName(part)
    values = checkpointed(values)
    # one row per column of the tables
    columns = values.groupBy("table", "column").agg(F.count(F.lit(1)).alias("distinct_values"), F.sum("n").alias("rows")) \
        .withColumn("is_key", F.col("distinct_values") * 100 >= F.col("rows") * percent)
    held = (values.join(columns.select("table", "column", "is_key"), ["table", "column"])
            .groupBy("value").agg(F.collect_list(F.struct("table", "column", "n", "is_key")).alias("_in")))
    pairs = (held.select(F.explode("_in").alias("a"), F.filter("_in", lambda c: c["is_key"]).alias("_keys"))
             .select("a", F.explode("_keys").alias("b")).filter("a.table <> b.table")
             .groupBy(F.col("a.table").alias("table"), F.col("a.column").alias("column"),
                      F.col("b.table").alias("referenced_table"), F.col("b.column").alias("referenced_column"))
             .agg(F.count(F.lit(1)).alias("_held"), F.sum("a.n").alias("_rows")))
    return (pairs.join(columns, ["table", "column"]).filter(F.col("_held") * 100 >= F.col("distinct_values") * percent)
            .select(F.col("table").alias("table_name"), F.col("column").alias("column_name"), "referenced_table", "referenced_column",
                    "distinct_values", (F.col("_held") / F.col("distinct_values")).alias("coverage"),
                    (F.col("rows") - F.col("_rows")).alias("orphan_rows")))


def find_foreign_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_foreign_keys({t: read_table(spark, data_dir, t) for t in STAGED})
