"""Accounts of what went wrong: every staged sales line by what the load made of it, and errors grouped into problems."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.exprs import guarded_decimal, guarded_int
from meridian.plans.warehouse import UNKNOWN_DATE_KEY, Star, lookup_member, sales_measures
from meridian.session import new_workspace
from meridian.sources.tables import read_table

DEFAULTED_COLUMNS = ["transaction_date", "quantity", "unit_price", "discount", "customer_id", "product_id", "store_id"]


def judge_sales_lines(star: Star) -> DataFrame:
    """Every staged sales line with `defects`, the columns at fault, and the `net_amount` it adds to the fact.

    A line without a transaction_id is not loaded (`rejected`). For any other column at fault the load puts a default in place
    of the value: the first of 1900 for a date, 1 or 0 for a number, the unknown member for an id.
    """
    staged = star.stg_sales.withColumns({f"_{c}": F.col(c) for c in ("customer_id", "product_id", "store_id")})
    lines = sales_measures(staged)
    for dimension, column in ((star.customers.filter(F.col("customer_id").isNotNull()), "customer_id"),
                              (star.dim_product, "product_id"), (star.dim_store, "store_id")):
        lines = lookup_member(lines, dimension, column)
    faults = {"transaction_date": F.col("date_key") == UNKNOWN_DATE_KEY, "quantity": guarded_int("quantity").isNull(),
              "unit_price": guarded_decimal("unit_price").isNull(), "discount": guarded_decimal("discount").isNull(),
              **{c: F.col(c).isNull() for c in ("customer_id", "product_id", "store_id")}}
    defects = F.array_compact(F.array(*[F.when(faults[c], F.lit(c)) for c in DEFAULTED_COLUMNS]))
    as_staged = [F.col(f"_{c}").alias(c) if f"_{c}" in staged.columns else F.col(c) for c in star.stg_sales.columns]
    loaded = lines.select(*as_staged, F.lit(False).alias("rejected"), defects.alias("defects"), "net_amount")
    rejected = star.stg_sales.filter(F.col("transaction_id").isNull()).select(
        "*", F.lit(True).alias("rejected"), F.array(F.lit("transaction_id")).alias("defects"),
        F.lit(0).cast("decimal(12,2)").alias("net_amount"))
    return loaded.unionByName(rejected)


def sales_load_audit(judged: DataFrame) -> DataFrame:
    """Per staged file: lines rejected, repaired with defaults and clean, the defects of the repaired ones, and net sales."""
    repaired = ~F.col("rejected") & (F.size("defects") > 0)
    counts = judged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("rejected").alias("rejected"), F.count_if(repaired).alias("repaired"),
        F.count_if(~F.col("rejected") & ~repaired).alias("clean"),
        F.array(*[F.struct(F.lit(c).alias("key"), F.count_if(repaired & F.array_contains("defects", c)).alias("value"))
                  for c in DEFAULTED_COLUMNS]).alias("_defects"),
        F.sum("net_amount").cast("decimal(22,2)").alias("net_amount"))
    return counts.select("file_name", "lines", "rejected", "repaired", "clean",
                         F.map_from_entries(F.filter("_defects", lambda d: d["value"] > 0)).alias("defects"), "net_amount")


def problem_text(message: Column) -> Column:
    """The last line of `message` that isn't blank, with numbers as '#' and white space made even; '' if there is none."""
    lines = F.filter(F.split(message, r"\r\n|\r|\n"), lambda line: line.rlike(r"(?U)\S"))
    last = F.regexp_replace(F.regexp_replace(F.try_element_at(lines, F.lit(-1)), "[0-9]+", "#"), r"(?U)\s+", " ")
    return F.coalesce(F.trim(last), F.lit(""))


def error_digest(log_lines: DataFrame, api_calls: DataFrame, platform_runs: DataFrame) -> DataFrame:
    """Distinct problems behind the errors of application logs, API calls and platform runs: how often, where and when.

    Messages that differ only in numbers or white space are one problem. A log line is an error if it starts with a real date
    and time and the level ERROR. Rows are counted per problem, place and day first, so that a problem that fills the logs
    is a few rows by the time it is gathered.
    """
    field = r"[^ \t]+"
    parts = [F.regexp_extract("value", rf"(?s)^[ \t]*({field})[ \t]+({field})[ \t]+({field})(.*)\z", n) for n in range(1, 5)]
    stamp = F.concat_ws(" ", parts[0], parts[1])
    real = F.when(stamp.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"), stamp.try_cast("timestamp"))
    logged = log_lines.filter(F.col("value").contains("ERROR")).filter(parts[2] == "ERROR").select(
        F.lit("log").alias("source"), F.col("file_name").alias("place"), real.alias("at"), parts[3].alias("message"))
    called = api_calls.filter(~F.col("success")).select(
        F.lit("api").alias("source"), F.col("api_name").alias("place"), F.col("called_at").cast("timestamp").alias("at"),
        F.col("error_message").alias("message"))
    ran = platform_runs.filter(F.col("status") == "FAILED").dropDuplicates(["run_id", "task_id", "attempt"]).select(
        F.lit("platform").alias("source"), F.col("pipeline_name").alias("place"), F.col("start_time").cast("timestamp").alias("at"),
        F.col("error_message").alias("message"))
    errors = logged.unionByName(called).unionByName(ran).filter(F.col("at").isNotNull())
    daily = errors.groupBy("source", problem_text(F.col("message")).alias("problem"), "place", F.to_date("at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.min("at").alias("first"), F.max("at").alias("last"))
    return daily.groupBy("source", "problem").agg(
        F.sum("n").alias("occurrences"), F.count_distinct("place").alias("places"), F.count_distinct("day").alias("days"),
        F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))


# Jobs over the tables in `data_dir`.


def sales_load_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the rejected and repaired lines aside in the run's folder, with the columns at fault, and report every file."""
    judged = judge_sales_lines(Star.from_tables(spark, data_dir))
    judged.filter(F.size("defects") > 0).drop("net_amount").write.parquet(f"{new_workspace(spark, 'sales-audit')}/set_aside")
    return sales_load_audit(judged)


def error_digest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return error_digest(*[read_table(spark, data_dir, t) for t in ("log_lines", "api_calls", "platform_runs")])
