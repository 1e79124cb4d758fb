"""Master records of titles that are listed more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.operators.ordered import checkpointed
from meridian.session import new_workspace
from meridian.sources.tables import read_table

MASTER_COLUMNS = ["title", "type", "release_year", "director", "country", "description"]


def _filled(column: str) -> Column:
    return F.col(column).isNotNull() & F.col(column).cast("string").rlike(r"(?U)\S")


def master_ids(titles: DataFrame) -> DataFrame:
    """The master_id of every show_id: the smallest id among all listings that are the same title.

    Listings are the same if they share a show_id, or title, release year and type, directly or over other listings. Each
    round hands the smallest id known on to all listings with the same content, then to the listings of that id's own master,
    so long chains shorten fast. Both steps are minimums per key, which combine before the shuffle.
    """
    content = F.when(_filled("title") & _filled("type") & _filled("release_year"), F.struct("title", "release_year", "type"))
    listed = checkpointed(titles.select("show_id", content.alias("content")).distinct())
    links = listed.filter(F.col("content").isNotNull())
    masters = listed.select("show_id", F.col("show_id").alias("master_id")).distinct()
    while True:
        per_content = links.join(masters, "show_id").groupBy("content").agg(F.min("master_id").alias("_near"))
        near = links.join(per_content, "content").groupBy("show_id").agg(F.min("_near").alias("_near"))
        nearer = masters.join(near, "show_id", "left").select(
            "show_id", F.col("master_id").alias("_old"), F.least("master_id", "_near").alias("_new"))
        onward = nearer.select(F.col("show_id").alias("_new"), F.col("_new").alias("_next"))
        found = checkpointed(nearer.join(onward, "_new").select("show_id", "_old", F.col("_next").alias("master_id")))
        masters = found.drop("_old")
        if found.filter("master_id <> _old").isEmpty():
            return masters


def merge_titles(titles: DataFrame, masters: DataFrame) -> DataFrame:
    """One record per title with its ids, its number of listings and the most frequent value of each column.

    Nulls and blank text don't count as values; the smallest of equally frequent values is taken.
    """
    rows = titles.join(masters, "show_id")
    ids = rows.groupBy("master_id").agg(F.array_sort(F.collect_set("show_id")).alias("show_ids"), F.count(F.lit(1)).alias("listings"))
    # years are compared as numbers, all else as text
    values = [F.when(_filled(c), F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("text"),
                                          (F.col(c) if c == "release_year" else F.lit(None)).cast("int").alias("number")))
              for c in MASTER_COLUMNS]
    counted = (rows.select("master_id", F.explode(F.array_compact(F.array(*values))).alias("_v")).select("master_id", "_v.*")
               .groupBy("master_id", "name", "text", "number").agg(F.count(F.lit(1)).alias("_n")))
    best = (counted.groupBy("master_id", "name").agg(F.min_by("text", F.struct(-F.col("_n"), "number", "text")).alias("text"))
            .groupBy("master_id").agg(*[F.max(F.when(F.col("name") == c, F.col("text"))).alias(c) for c in MASTER_COLUMNS]))
    return ids.join(best, "master_id", "left").withColumn("release_year", F.col("release_year").cast("int"))


def merge_titles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the map from every show_id to its master and the master records to the run's folder, and return the records."""
    titles, root = read_table(spark, data_dir, "titles"), new_workspace(spark, "titles")
    master_ids(titles).write.parquet(f"{root}/masters")
    merge_titles(titles, spark.read.parquet(f"{root}/masters")).write.parquet(f"{root}/records")
    return spark.read.parquet(f"{root}/records")
