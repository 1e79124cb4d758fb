"""Marketing-profile analytics: lifetime value, income and spend segments, features, running
income mean, education and population summaries, audience rules and type narrowing.

NaN income is treated as missing everywhere (it compares false in the source system, while Spark
orders NaN above every number). age = 2024 − Year_Birth; spend = Σ of the six spend columns with
NULLs skipped (0 when all are NULL). Repeated rows are kept.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.functions.exprs import nan_to_null, row_mean, row_sum, safe_div
from meridian.operators.ordered import FRAME_BLOCK_ROWS, ordered_frame, with_row_number
from meridian.sources.tables import read_table

SPEND_COLUMNS = ["MntWines", "MntFruits", "MntMeatProducts", "MntFishProducts", "MntSweetProducts",
                 "MntGoldProds"]
PURCHASE_COLUMNS = ["NumWebPurchases", "NumCatalogPurchases", "NumStorePurchases"]
REFERENCE_YEAR = 2024
# Education levels and their scores, lowest first.
EDUCATION_SCORES = {"BASIC": 1, "2N CYCLE": 2, "GRADUATION": 3, "MASTER": 4, "PHD": 5}


def prepare(profiles: DataFrame, year: int = REFERENCE_YEAR) -> DataFrame:
    """Profiles with NaN income as NULL, `age` and `spend` added."""
    return profiles.withColumns({
        "Income": nan_to_null("Income"),
        "age": (F.lit(year) - F.col("Year_Birth")).cast("int"),
        "spend": row_sum(SPEND_COLUMNS),
    })


def income_segment(income: Column, spend: Column) -> Column:
    return (F.when((income > 75000) & (spend > 1000), "Premium").when(income > 75000, "High-Income")
            .when(income > 40000, "Middle-Income").otherwise("Budget"))


def customer_lifetime_value(p: DataFrame, years: int = 2) -> DataFrame:
    """Mean of the six spend columns × Σ of the three purchase counts × years."""
    avg_spend = row_mean(SPEND_COLUMNS)
    purchases = row_sum(PURCHASE_COLUMNS).cast("int")
    return p.select("ID", avg_spend.alias("avg_spend"), purchases.alias("purchases"),
                    (avg_spend * purchases * years).alias("customer_lifetime_value"))


def income_segments(p: DataFrame) -> DataFrame:
    return p.select("ID", "Income", F.col("spend").cast("long").alias("spend"),
                    income_segment(F.col("Income"), F.col("spend")).alias("income_segment"))


def feature_columns() -> list[Column]:
    """Age, right-closed age band, education score and ratio features (NULL for a NULL or zero
    divisor)."""
    age, income = F.col("age"), F.col("Income")
    band = (F.when((age > 0) & (age <= 30), "Young").when((age > 30) & (age <= 45), "Middle-Aged")
            .when((age > 45) & (age <= 60), "Senior").when((age > 60) & (age <= 100), "Elder"))
    edu = F.upper(F.col("Education"))
    score = None
    for level, s in EDUCATION_SCORES.items():
        score = F.when(edu == level, s) if score is None else score.when(edu == level, s)
    return [age.alias("age"), band.alias("age_group"), score.cast("int").alias("education_score"),
            safe_div(income, age.cast("double")).alias("income_per_age"),
            safe_div(F.col("spend").cast("double"), income).alias("spend_to_income"),
            (income / 1000 + age / 10).alias("composite_score")]


def marketing_features(p: DataFrame) -> DataFrame:
    return p.select("ID", *feature_columns())


def rolling_income(p: DataFrame, n: int = 100, block_rows: int = FRAME_BLOCK_ROWS) -> DataFrame:
    """Mean of non-NULL income over each row and the n−1 before it, in income order (NULLs last,
    then ID), over all rows without a partition key."""
    base = p.select("ID", "Income")
    ranked = with_row_number(base, [F.col("Income").asc_nulls_last(), F.col("ID").asc()], name="_rn")
    out = ordered_frame(ranked, "_rn", [], n - 1,
                        {"rolling_income_avg": lambda w: F.avg("Income").over(w.rowsBetween(-(n - 1), 0))},
                        block_rows)
    return out.select("ID", "Income", "rolling_income_avg")


SEGMENT_COLUMNS = {"Budget": "budget", "High-Income": "high_income", "Middle-Income": "middle_income",
                   "Premium": "premium"}


def education_stats(p: DataFrame) -> DataFrame:
    """Per education: mean and sample deviation of income, mean age, and mean income per income
    segment as columns (conditional means: one pass, same result as a pivot)."""
    seg = income_segment(F.col("Income"), F.col("spend"))
    return p.groupBy("Education").agg(
        F.avg("Income").alias("avg_income"), F.stddev_samp("Income").alias("std_income"),
        F.avg("age").alias("avg_age"),
        *[F.avg(F.when(seg == label, F.col("Income"))).alias(name)
          for label, name in SEGMENT_COLUMNS.items()])


def population_summary(p: DataFrame) -> DataFrame:
    """Total row (income summed over non-NULL values but divided by all rows), and counts and
    shares per education and per income segment."""
    total = p.agg(F.count(F.lit(1)).alias("customers"), F.sum("Income").alias("_inc"))
    n = p.agg(F.count(F.lit(1))).scalar()
    total_row = total.select(F.lit("total").alias("kind"), F.lit(None).cast("string").alias("label"),
                             "customers", F.lit(100.0).alias("share_pct"),
                             (F.col("_inc") / F.col("customers")).alias("avg_income"))
    edu = p.filter(F.col("Education").isNotNull()).groupBy(F.col("Education").alias("label")) \
        .agg(F.count(F.lit(1)).alias("customers"))
    seg = p.groupBy(income_segment(F.col("Income"), F.col("spend")).alias("label")) \
        .agg(F.count(F.lit(1)).alias("customers"))

    def shares(df, kind):
        return df.select(F.lit(kind).alias("kind"), "label", "customers",
                         (F.col("customers") / n * 100).alias("share_pct"),
                         F.lit(None).cast("double").alias("avg_income"))

    return total_row.unionByName(shares(edu, "education")).unionByName(shares(seg, "segment"))


def audience_filter(p: DataFrame) -> DataFrame:
    """Rows matching any preset audience rule, with one flag per rule (NULL comparisons false)."""
    income, age, edu = F.col("Income"), F.col("age"), F.col("Education")
    rules = {
        "mid_age_high_income": (income > 60000) & age.between(25, 55),
        "graduate_high_income": (income > 75000) & (edu == "Graduation"),
        "advanced_degree": edu.isin("PhD", "Master") & (income > 50000),
        "birth_year_outlier": F.col("Year_Birth") <= 1930,
        "phd_text": edu.contains("PhD"),
    }
    flagged = p.select("ID", *[F.coalesce(c, F.lit(False)).alias(n) for n, c in rules.items()])
    any_rule = None
    for n in rules:
        any_rule = F.col(n) if any_rule is None else any_rule | F.col(n)
    return flagged.filter(any_rule)


def customer_clusters(p: DataFrame, clusters: int = 4, starts: int = 8) -> DataFrame:
    """Group profiles by income, spend and number of purchases, each scaled to mean 0 and deviation 1.

    K-means ends in a local optimum, so it runs from `starts` different starts and the tightest result counts. Repeated IDs
    count once and profiles without an income are left out. Clusters are numbered from the lowest mean income up; `distance`
    is a profile's distance to the mean of its cluster. There are fewer clusters where there are fewer different profiles.
    """
    raw = p.filter(F.col("Income").isNotNull()).dropDuplicates(["ID"]).select(
        "ID", F.col("Income").cast("double").alias("income"), F.col("spend").cast("double").alias("spend"),
        row_sum(PURCHASE_COLUMNS).cast("double").alias("purchases"))
    names = ["income", "spend", "purchases"]
    scale = raw.agg(*[f(n).alias(f"{f.__name__}_{n}") for n in names for f in (F.avg, F.stddev_samp)]).first()
    if scale["avg_income"] is None:
        return raw.select("ID", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
    # a feature that is the same for all profiles has deviation 0 and tells nothing apart
    scaled = raw.select("ID", F.array(*[(F.col(n) - scale[f"avg_{n}"]) / (scale[f"stddev_samp_{n}"] or 1.0) for n in names]).alias("_x"))
    points = scaled.withColumn("features", array_to_vector("_x")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        models = [KMeans(k=clusters, seed=seed, maxIter=100, tol=1e-6).fit(points) for seed in range(starts)]
    finally:
        points.unpersist()
    best = min(models, key=lambda model: model.summary.trainingCost)
    placed = best.transform(points).select("ID", "_x", F.col("prediction").alias("_found"))
    means = placed.groupBy("_found").agg(F.array(*[F.avg(F.col("_x")[i]) for i in range(len(names))]).alias("_mean"))
    # one row per cluster
    numbered = means.withColumn("cluster", F.row_number().over(Window.orderBy("_mean")) - 1)
    apart = F.aggregate(F.zip_with("_x", "_mean", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, x: total + x)
    return placed.join(numbered, "_found").select("ID", F.col("cluster").cast("int").alias("cluster"), F.sqrt(apart).alias("distance"))


INTEGER_TYPES = [("tinyint", -(1 << 7), (1 << 7) - 1), ("smallint", -(1 << 15), (1 << 15) - 1),
                 ("int", -(1 << 31), (1 << 31) - 1), ("bigint", -(1 << 63), (1 << 63) - 1)]


def narrow_schema(df: DataFrame) -> DataFrame:
    """Per column: the narrowest integer type holding its range, doubles kept, and the distinct
    ratio of text columns (categorical below 0.5). One aggregate over the table."""
    spark = df.sparkSession
    ints = [c for c, t in df.dtypes if t in ("tinyint", "smallint", "int", "bigint")]
    strings = [c for c, t in df.dtypes if t == "string"]
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(df.columns):
        if c in ints:
            aggs += [F.min(c).cast("long").alias(f"mn{i}"), F.max(c).cast("long").alias(f"mx{i}")]
        if c in strings:
            aggs.append(F.count_distinct(c).alias(f"nd{i}"))
    stats = df.agg(*aggs).first()  # one row of per-column statistics
    rows = []
    n = stats["_n"]
    for i, (c, t) in enumerate(df.dtypes):
        mn = mx = ratio = cat = None
        new = t
        if c in ints:
            mn, mx = stats[f"mn{i}"], stats[f"mx{i}"]
            if mn is not None:
                new = next(name for name, lo, hi in INTEGER_TYPES if lo <= mn and mx <= hi)
        if c in strings:
            ratio = (stats[f"nd{i}"] / n) if n else None
            cat = None if ratio is None else ratio < 0.5
        rows.append((c, t, mn, mx, new, ratio, cat))
    return spark.createDataFrame(rows, "column_name string, original_type string, min bigint, "
                                       "max bigint, new_type string, distinct_ratio double, "
                                       "categorical boolean")


def apply_narrow_schema(df: DataFrame, plan: DataFrame) -> DataFrame:
    """Cast each column to the type proposed by `narrow_schema`."""
    types = {r["column_name"]: r["new_type"] for r in plan.collect()}  # one row per column
    return df.select(*[F.col(c).cast(types.get(c, t)).alias(c) for c, t in df.dtypes])


def marketing_profile_run(spark: SparkSession, profiles: DataFrame, root: str) -> DataFrame:
    """Narrow types and write the profiles, add features, lifetime value and income segment, and
    write the education and population summaries. Returns one row per profile."""
    root = root.rstrip("/")
    narrowed = apply_narrow_schema(profiles, narrow_schema(profiles))
    narrowed.write.mode("overwrite").parquet(f"{root}/profiles")
    p = prepare(spark.read.parquet(f"{root}/profiles"))
    education_stats(p).write.mode("overwrite").parquet(f"{root}/education_stats")
    population_summary(p).write.mode("overwrite").parquet(f"{root}/population_summary")
    avg_spend = row_mean(SPEND_COLUMNS)
    purchases = row_sum(PURCHASE_COLUMNS).cast("int")
    return p.select(F.col("ID").cast("long").alias("ID"), *feature_columns(),
                    (avg_spend * purchases * 2).alias("customer_lifetime_value"),
                    income_segment(F.col("Income"), F.col("spend")).alias("income_segment"))


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare(read_table(spark, data_dir, "marketing"))


# Jobs over the marketing table in `data_dir`.


def customer_lifetime_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_lifetime_value(_profiles(spark, data_dir))


def income_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return income_segments(_profiles(spark, data_dir))


def marketing_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return marketing_features(_profiles(spark, data_dir))


def rolling_income_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_income(_profiles(spark, data_dir))


def education_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return education_stats(_profiles(spark, data_dir))


def population_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return population_summary(_profiles(spark, data_dir))


def customer_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_clusters(_profiles(spark, data_dir))


def audience_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience_filter(_profiles(spark, data_dir))


def narrow_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from meridian.session import new_workspace

    profiles = read_table(spark, data_dir, "marketing")
    plan = narrow_schema(profiles)
    apply_narrow_schema(profiles, plan).write.mode("overwrite").parquet(
        f"{new_workspace(spark, 'narrow')}/profiles")
    return plan


def marketing_profile_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from meridian.session import new_workspace

    return marketing_profile_run(spark, read_table(spark, data_dir, "marketing"),
                                 new_workspace(spark, "marketing"))


# Reference SQL (DuckDB, tables registered as views under their names).
INCOME_SEGMENTS_SQL = """
WITH p AS (
  SELECT ID, CASE WHEN isnan(Income) THEN NULL ELSE Income END AS Income,
         COALESCE(MntWines, 0) + COALESCE(MntFruits, 0) + COALESCE(MntMeatProducts, 0)
         + COALESCE(MntFishProducts, 0) + COALESCE(MntSweetProducts, 0) + COALESCE(MntGoldProds, 0) AS spend
  FROM marketing)
SELECT ID, Income, CAST(spend AS BIGINT) AS spend,
       CASE WHEN Income > 75000 AND spend > 1000 THEN 'Premium' WHEN Income > 75000 THEN 'High-Income'
            WHEN Income > 40000 THEN 'Middle-Income' ELSE 'Budget' END AS income_segment
FROM p
"""


AUDIENCE_FILTER_SQL = """
WITH p AS (
  SELECT ID, Education, Year_Birth, 2024 - Year_Birth AS age,
         CASE WHEN isnan(Income) THEN NULL ELSE Income END AS Income
  FROM marketing),
r AS (
  SELECT ID,
         COALESCE(Income > 60000 AND age BETWEEN 25 AND 55, false) AS mid_age_high_income,
         COALESCE(Income > 75000 AND Education = 'Graduation', false) AS graduate_high_income,
         COALESCE(Education IN ('PhD', 'Master') AND Income > 50000, false) AS advanced_degree,
         COALESCE(Year_Birth <= 1930, false) AS birth_year_outlier,
         COALESCE(contains(Education, 'PhD'), false) AS phd_text
  FROM p)
SELECT * FROM r
WHERE mid_age_high_income OR graduate_high_income OR advanced_degree OR birth_year_outlier OR phd_text
"""

CUSTOMER_LIFETIME_VALUE_SQL = """
WITH p AS (
  SELECT ID,
         (COALESCE(MntWines, 0) + COALESCE(MntFruits, 0) + COALESCE(MntMeatProducts, 0) + COALESCE(MntFishProducts, 0)
          + COALESCE(MntSweetProducts, 0) + COALESCE(MntGoldProds, 0)) AS mnt_sum,
         (MntWines IS NOT NULL)::INT + (MntFruits IS NOT NULL)::INT + (MntMeatProducts IS NOT NULL)::INT
          + (MntFishProducts IS NOT NULL)::INT + (MntSweetProducts IS NOT NULL)::INT
          + (MntGoldProds IS NOT NULL)::INT AS mnt_n,
         CAST(COALESCE(NumWebPurchases, 0) + COALESCE(NumCatalogPurchases, 0) + COALESCE(NumStorePurchases, 0)
              AS INTEGER) AS purchases
  FROM marketing)
SELECT ID, CASE WHEN mnt_n > 0 THEN mnt_sum / mnt_n END AS avg_spend, purchases,
       CASE WHEN mnt_n > 0 THEN mnt_sum / mnt_n END * purchases * 2 AS customer_lifetime_value
FROM p
"""


POPULATION_SUMMARY_SQL = """
WITH m AS (
  SELECT Education, CASE WHEN isnan(Income) THEN NULL ELSE Income END AS Income,
         COALESCE(MntWines, 0) + COALESCE(MntFruits, 0) + COALESCE(MntMeatProducts, 0)
         + COALESCE(MntFishProducts, 0) + COALESCE(MntSweetProducts, 0) + COALESCE(MntGoldProds, 0) AS spend
  FROM marketing),
p AS (
  SELECT Education, Income,
         CASE WHEN Income > 75000 AND spend > 1000 THEN 'Premium' WHEN Income > 75000 THEN 'High-Income'
              WHEN Income > 40000 THEN 'Middle-Income' ELSE 'Budget' END AS income_segment
  FROM m),
n AS (SELECT COUNT(*) AS total FROM p)
SELECT 'total' AS kind, NULL::VARCHAR AS label, COUNT(*) AS customers, 100.0 AS share_pct,
       COALESCE(SUM(Income), 0) / COUNT(*) AS avg_income
FROM p
UNION ALL
SELECT 'education', Education, COUNT(*), COUNT(*) * 100.0 / MAX(n.total), NULL
FROM p, n WHERE Education IS NOT NULL GROUP BY Education
UNION ALL
SELECT 'segment', income_segment, COUNT(*), COUNT(*) * 100.0 / MAX(n.total), NULL
FROM p, n GROUP BY income_segment
"""
