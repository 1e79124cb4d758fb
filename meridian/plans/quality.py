"""Data quality for the titles catalogue: profiling, histogram, validity and duplicate reports,
an expectation suite, four quality scores with an overall grade and alerts, title cleaning and
the checks run on the cleaned output.

Each report is one aggregate over the table (rules are fused into a single scan), unpivoted into
rows with ``explode`` of a struct array. ``as_of`` fixes the current year (2025 by default).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.exprs import strip_ws, title_case
from meridian.operators import expectations as ex
from meridian.operators.ordered import exact_quantiles, group_quantile
from meridian.session import new_workspace
from meridian.sources.tables import read_table

AS_OF = dt.datetime(2025, 1, 1)
TITLE_COLUMNS = ["show_id", "type", "title", "director", "cast", "country", "date_added",
                 "release_year", "rating", "duration", "listed_in", "description"]
VALID_TYPES = ["Movie", "TV Show"]
# Accepted content ratings: movie ratings, TV ratings, then unrated labels.
VALID_RATINGS = ["G", "PG", "PG-13", "R", "NC-17",
                 "TV-Y", "TV-Y7", "TV-G", "TV-PG", "TV-14", "TV-MA",
                 "NR", "UR", "NOT RATED"]
# Completeness weights: 3 critical, 2 important, 1 optional.
COMPLETENESS_WEIGHTS = {"show_id": 3, "title": 3, "type": 3, "director": 2, "cast": 2,
                        "release_year": 2, "rating": 2, "country": 1, "date_added": 1,
                        "duration": 1, "listed_in": 1, "description": 1}
PASS_MARKS = {"completeness": 80.0, "validity": 95.0, "uniqueness": 99.0, "consistency": 90.0}
DIMENSION_WEIGHTS = {"completeness": 0.3, "validity": 0.3, "uniqueness": 0.25, "consistency": 0.15}
NUMERIC = ("tinyint", "smallint", "int", "bigint", "float", "double")


def _unpivot(wide: DataFrame, rows: list[dict[str, Column]]) -> DataFrame:
    """Turn one wide aggregate row into several rows (one struct per output row)."""
    return wide.select(F.explode(F.array(*[F.struct(*[c.alias(k) for k, c in r.items()])
                                           for r in rows])).alias("_r")).select("_r.*")


def _present(c: str, dtype: str) -> Column:
    col = F.col(f"`{c}`")
    if dtype in ("float", "double"):
        return col.isNotNull() & ~F.isnan(col)
    return col.isNotNull()


def profile_table(df: DataFrame) -> DataFrame:
    """Per column in schema order: Spark type, rows, NULLs (NaN counts as NULL), distinct values;
    numeric columns also mean, sample deviation, min, quartiles (linear interpolation) and max."""
    dtypes = df.dtypes
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, (c, t) in enumerate(dtypes):
        val = F.when(_present(c, t), F.col(f"`{c}`"))
        aggs += [F.count(val).alias(f"nn{i}"), F.count_distinct(val).alias(f"nd{i}")]
        if t in NUMERIC:
            v = val.cast("double")
            aggs += [F.avg(v).alias(f"mean{i}"), F.stddev_samp(v).alias(f"sd{i}"),
                     F.min(v).alias(f"min{i}"), F.max(v).alias(f"max{i}")]
    wide = df.agg(*aggs)
    quartiles = {}
    for i, (c, t) in enumerate(dtypes):
        if t in NUMERIC:
            quartiles[i] = exact_quantiles(df.filter(_present(c, t)), c, [0.25, 0.5, 0.75])
    rows = []
    none = F.lit(None).cast("double")
    for i, (c, t) in enumerate(dtypes):
        q = quartiles.get(i)
        rows.append({
            "column_name": F.lit(c), "data_type": F.lit(t), "rows": F.col("_rows"),
            "null_count": F.col("_rows") - F.col(f"nn{i}"),
            "null_pct": (F.col("_rows") - F.col(f"nn{i}")) / F.col("_rows") * 100,
            "non_null": F.col(f"nn{i}"), "distinct_count": F.col(f"nd{i}"),
            "mean": F.col(f"mean{i}") if q else none, "stddev": F.col(f"sd{i}") if q else none,
            "min": F.col(f"min{i}") if q else none,
            "q1": F.lit(q[0]).cast("double") if q else none,
            "median": F.lit(q[1]).cast("double") if q else none,
            "q3": F.lit(q[2]).cast("double") if q else none,
            "max": F.col(f"max{i}") if q else none,
        })
    return _unpivot(wide, rows)


def profile_by_group(df: DataFrame, by: str = "type") -> DataFrame:
    """profile_table per value of `by` (NULL a group) for the other columns. The medians of all
    numeric columns come from one pass of counts per distinct value."""
    dtypes = [(c, t) for c, t in df.dtypes if c != by]
    aggs, numbers = [F.count(F.lit(1)).alias("_rows")], []
    for i, (c, t) in enumerate(dtypes):
        val = F.when(_present(c, t), F.col(f"`{c}`"))
        aggs += [F.count(val).alias(f"nn{i}"), F.count_distinct(val).alias(f"nd{i}")]
        if t in NUMERIC:
            v = val.cast("double")
            aggs += [F.avg(v).alias(f"mean{i}"), F.stddev_samp(v).alias(f"sd{i}"),
                     F.min(v).alias(f"min{i}"), F.max(v).alias(f"max{i}")]
            numbers.append(F.struct(F.lit(i).alias("_column"), v.alias("_value")))
    wide = df.groupBy(by).agg(*aggs)
    if numbers:
        values = df.select(F.col(by).alias("_by"), F.explode(F.array(*numbers)).alias("_c")).select("_by", "_c.*")
        medians = group_quantile(values, ["_by", "_column"], "_value", 0.5, "_median").groupBy("_by").agg(
            F.map_from_entries(F.collect_list(F.struct("_column", "_median"))).alias("_medians"))
        wide = wide.join(medians, F.col(by).eqNullSafe(F.col("_by")), "left")
    none = F.lit(None).cast("double")
    rows = []
    for i, (c, t) in enumerate(dtypes):
        num = t in NUMERIC
        rows.append({
            by: F.col(by), "column_name": F.lit(c), "rows": F.col("_rows"),
            "null_count": F.col("_rows") - F.col(f"nn{i}"),
            "null_pct": (F.col("_rows") - F.col(f"nn{i}")) / F.col("_rows") * 100,
            "distinct_count": F.col(f"nd{i}"),
            "mean": F.col(f"mean{i}") if num else none, "stddev": F.col(f"sd{i}") if num else none,
            "min": F.col(f"min{i}") if num else none, "median": F.col("_medians")[i] if num else none,
            "max": F.col(f"max{i}") if num else none,
        })
    return _unpivot(wide, rows)


def histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Equal-width bins from min to max; bin i holds lo ≤ v < hi, the last also the maximum.
    All bins are returned, empty ones with count 0; equal values give a single bin."""
    spark = df.sparkSession
    vals = df.select(F.col(column).cast("double").alias("v")).filter(F.col("v").isNotNull())
    bounds = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    width = (hi - lo) / bins
    single = hi == lo
    idx = F.when(single, 1).otherwise(F.least(F.floor((F.col("v") - lo) / width) + 1, F.lit(bins)))
    counts = vals.withColumn("_b", idx).groupBy(F.col("_b").cast("int").alias("bin")) \
        .agg(F.count(F.lit(1)).alias("count"))
    n_bins = F.when(single, 1).otherwise(bins)
    # The bin list itself has `bins` rows.
    ids = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).filter(F.col("bin") <= n_bins)
    j = ids.withColumn("lo", lo).withColumn("hi", hi)
    w = (F.col("hi") - F.col("lo")) / n_bins
    return j.join(counts, "bin", "left").select(
        "bin", (F.col("lo") + (F.col("bin") - 1) * w).alias("lower"),
        F.when(F.col("bin") == n_bins, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * w).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def validity_issues(titles: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    year = F.col("release_year")
    movie_bad = (F.col("type") == "Movie") & F.col("duration").isNotNull() & ~F.col("duration").contains("min")
    tv_bad = (F.col("type") == "TV Show") & F.col("duration").isNotNull() & ~F.col("duration").contains("Season")
    out = titles.agg(
        F.count_if((year < 1900) | (year > as_of.year)).alias("invalid_release_years"),
        F.count_if(~F.coalesce(F.col("type").isin(*VALID_TYPES), F.lit(False))).alias("invalid_types"),
        F.count_if(F.coalesce(movie_bad, F.lit(False)) | F.coalesce(tv_bad, F.lit(False)))
        .alias("duration_format_issues"))
    total = F.col("invalid_release_years") + F.col("invalid_types") + F.col("duration_format_issues")
    return out.withColumn("total_issues", total).withColumn(
        "usability", F.when(F.col("total_issues") < 100, "Good").otherwise("Needs Attention"))


def duplicate_report(titles: DataFrame) -> DataFrame:
    """Repeated ids beyond the first (NULL one value) and all rows of repeated (title, year, type)
    combinations, from two grouped counts."""
    ids = titles.groupBy("show_id").count().agg(F.sum(F.col("count") - 1).alias("duplicate_ids"))
    combos = titles.groupBy("title", "release_year", "type").count() \
        .agg(F.sum(F.when(F.col("count") > 1, F.col("count")).otherwise(0)).alias("duplicate_content_rows"))
    return ids.select(F.coalesce("duplicate_ids", F.lit(0)).cast("long").alias("duplicate_ids"),
                      F.coalesce(combos.select("duplicate_content_rows").scalar(), F.lit(0)).cast("long")
                      .alias("duplicate_content_rows"))


def format_patterns(titles: DataFrame) -> DataFrame:
    country = titles.filter(F.col("country").isNotNull()).select(
        F.lit("country").alias("kind"),
        F.when(F.col("country").contains(","), "Multiple").otherwise("Single").alias("label"))
    tokens = F.size(F.split(strip_ws("date_added"), r"(?U)\s+")).cast("string")
    dates = titles.filter(F.col("date_added").isNotNull()).select(F.lit("date_tokens").alias("kind"),
                                                                  tokens.alias("label"))
    return country.unionByName(dates).groupBy("kind", "label").agg(F.count(F.lit(1)).alias("count"))


# Names of the rules in the suite's report.
SUITE_NAMES = {
    "row_count": "expect_table_row_count_to_be_between", "columns": "expect_table_columns_to_match_ordered_list",
    "unique": "expect_column_values_to_be_unique", "not_null": "expect_column_values_to_not_be_null",
    "in_set": "expect_column_values_to_be_in_set", "between": "expect_column_values_to_be_between",
    "match": "expect_column_values_to_match_regex", "not_match": "expect_column_values_to_not_match_regex",
    "mean_between": "expect_column_mean_to_be_between", "length_between": "expect_column_value_lengths_to_be_between"}


def validate_suite(titles: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The titles expectations. Each rule reports its observed value and success; the 'suite' row reports the
    percentage of rules that succeeded."""
    y = as_of.year
    needed = {"show_id": 1.0, "title": 1.0, "type": 1.0, "director": 0.7, "cast": 0.8, "release_year": 0.99, "duration": 0.95}
    results = ex.check(titles, [
        ex.expect_row_count(1000, 50000), ex.expect_columns(titles, TITLE_COLUMNS), ex.expect_unique("show_id"),
        *(ex.expect_not_null(c, mostly) for c, mostly in needed.items()),
        ex.expect_in_set("type", VALID_TYPES), ex.expect_between("release_year", 1900, y),
        ex.expect_in_set("rating", VALID_RATINGS, 0.95), ex.expect_match("show_id", r"^s\d+\z"),
        ex.expect_not_match("title", r"^\s*\z"), ex.expect_mean_between("release_year", 1990, y),
        ex.expect_length_between("title", 1, 200)])
    names = F.create_map(*[F.lit(x) for pair in SUITE_NAMES.items() for x in pair])
    results = results.select(names[F.col("rule")].alias("rule"), F.nullif("column_name", F.lit("*")).alias("column_name"),
                             "observed", "success")
    suite = results.agg((F.count_if("success") / F.count(F.lit(1)) * 100).alias("observed")).select(
        F.lit("suite").alias("rule"), F.lit(None).cast("string").alias("column_name"), "observed",
        (F.col("observed") == 100).alias("success"))
    return results.unionByName(suite)


def table_expectations(marketing: DataFrame, trips: DataFrame, calls: DataFrame, stores: DataFrame) -> DataFrame:
    """Basic expectations of four source tables: table_name, rule, column_name, observed and success."""
    checks = {
        "marketing": ex.check(marketing, [
            ex.expect_row_count(50, 1_000_000), ex.expect_unique("ID"), ex.expect_not_null("ID"),
            ex.expect_in_set("Education", ["Graduation", "PhD", "Master", "2n Cycle", "Basic"]),
            ex.expect_match("Dt_Customer", r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"), ex.expect_between("Year_Birth", 1900, 2025)]),
        "trips": ex.check(trips, [ex.expect_between("passenger_count", 1, 6, 0.95), ex.expect_mean_between("trip_distance", 0.5, 20)]),
        "api_calls": ex.check(calls, [
            ex.expect_columns(calls, ["api_name", "called_at", "response_time", "status_code", "success", "error_message",
                                      "data_quality_score"]), ex.expect_length_between("error_message", 1, 500)]),
        "stg_stores": ex.check(stores, [ex.expect_not_match("store_name", r"^\s*\z"), ex.expect_not_null("manager", 0.9)])}
    named = [rows.select(F.lit(name).alias("table_name"), "*") for name, rows in checks.items()]
    return named[0].unionByName(named[1]).unionByName(named[2]).unionByName(named[3])


def completeness_score(titles: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    pct = {c: F.try_divide(F.count(F.col(f"`{c}`")), n) * 100 for c in COMPLETENESS_WEIGHTS}
    total_w = sum(COMPLETENESS_WEIGHTS.values())
    score = sum((pct[c] * w for c, w in COMPLETENESS_WEIGHTS.items()), F.lit(0.0)) / total_w
    unweighted = sum((pct[c] for c in COMPLETENESS_WEIGHTS), F.lit(0.0)) / len(COMPLETENESS_WEIGHTS)
    return titles.agg(score.alias("score"), unweighted.alias("unweighted")) \
        .withColumn("passed", F.col("score") >= PASS_MARKS["completeness"])


def validity_score(titles: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    n = F.count(F.lit(1))

    def pct(cond):
        return F.try_divide(F.count_if(F.coalesce(cond, F.lit(False))), n) * 100

    out = titles.agg(
        pct(F.col("type").isin(*VALID_TYPES)).alias("type_pct"),
        pct(F.col("release_year").between(1900, as_of.year)).alias("year_pct"),
        pct(F.col("show_id").rlike(r"^s\d+\z")).alias("id_pct"),
        pct(F.col("title").isNotNull() & (strip_ws("title") != "")).alias("title_pct"))
    score = (F.col("type_pct") + F.col("year_pct") + F.col("id_pct") + F.col("title_pct")) / 4
    return out.withColumn("score", score).withColumn("passed", F.col("score") >= PASS_MARKS["validity"])


def uniqueness_score(titles: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    out = titles.agg(
        (F.try_divide(F.count_distinct("show_id"), n) * 100).alias("id_pct"),
        (F.try_divide(F.count_distinct(F.struct("title", "release_year", "type")), n) * 100).alias("combo_pct"),
        (F.try_divide(F.count_distinct("title"), n) * 100).alias("title_pct"))
    score = 0.5 * F.col("id_pct") + 0.3 * F.col("combo_pct") + 0.2 * F.col("title_pct")
    return out.withColumn("score", score).withColumn("passed", F.col("score") >= PASS_MARKS["uniqueness"])


def consistency_score(titles: DataFrame) -> DataFrame:
    def pct_of(cond: Column, among: Column, empty: float) -> Column:
        total = F.count_if(among)
        return F.when(total == 0, F.lit(empty)).otherwise(
            F.count_if(among & F.coalesce(cond, F.lit(False))) / total * 100)

    date_pct = pct_of(F.col("date_added").rlike(r"^[A-Za-z]+ \d{1,2}, \d{4}\z"),
                      F.col("date_added").isNotNull(), 0.0)
    country_pct = pct_of(F.col("country") == title_case(strip_ws("country")),
                         F.col("country").isNotNull(), 100.0)
    movie = (F.col("type") == "Movie") & F.col("duration").isNotNull()
    tv = (F.col("type") == "TV Show") & F.col("duration").isNotNull()
    movie_pct = pct_of(F.col("duration").rlike(r"\d+ min\z"), F.coalesce(movie, F.lit(False)), 100.0)
    tv_pct = pct_of(F.col("duration").rlike(r"\d+ Seasons?\z"), F.coalesce(tv, F.lit(False)), 100.0)
    out = titles.agg(date_pct.alias("date_pct"), country_pct.alias("country_pct"),
                     ((movie_pct + tv_pct) / 2).alias("duration_pct"))
    score = (F.col("date_pct") + F.col("country_pct") + F.col("duration_pct")) / 3
    return out.withColumn("score", score).withColumn("passed", F.col("score") >= PASS_MARKS["consistency"])


def quality_scores(titles: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """One row: the four dimension scores, the weighted overall score, grade and failed count."""
    parts = {
        "completeness": completeness_score(titles),
        "validity": validity_score(titles, as_of),
        "uniqueness": uniqueness_score(titles),
        "consistency": consistency_score(titles),
    }
    spark = titles.sparkSession
    row = spark.range(1).select(F.lit(as_of).alias("measured_at"),
                                *[df.select("score").scalar().alias(name) for name, df in parts.items()])
    overall = sum((F.col(d) * w for d, w in DIMENSION_WEIGHTS.items()), F.lit(0.0))
    failed = sum((F.when(F.col(d) < mark, 1).otherwise(0) for d, mark in PASS_MARKS.items()), F.lit(0))
    row = row.withColumn("overall", overall)
    grade = (F.when(F.col("overall") >= 90, "EXCELLENT").when(F.col("overall") >= 80, "GOOD")
             .when(F.col("overall") >= 70, "ACCEPTABLE").otherwise("NEEDS_IMPROVEMENT"))
    return row.withColumn("grade", grade).withColumn("failed_dimensions", failed.cast("int"))


def quality_alerts(scores: DataFrame) -> DataFrame:
    """One alert per dimension below its pass mark: HIGH under 50, else MEDIUM."""
    rows = [{"dimension": F.lit(d), "score": F.col(d).cast("double"), "threshold": F.lit(mark)}
            for d, mark in PASS_MARKS.items()]
    long = _unpivot(scores, rows)
    return long.filter(F.col("score") < F.col("threshold")).select(
        "dimension", F.when(F.col("score") < 50, "HIGH").otherwise("MEDIUM").alias("level"),
        "score", "threshold")


def clean_titles(titles: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """NULL-preserving cleaning: trimmed title case; comma lists trimmed and sorted by code point;
    years outside 1900..now as NULL; content age; positive movie minutes."""
    y = as_of.year
    country = F.col("country")
    pieces = F.array_sort(F.transform(F.split(country, ","), lambda p: strip_ws(p)))
    country_clean = F.when(country.contains(","), F.array_join(pieces, ", ")).otherwise(strip_ws(country))
    year = F.when(F.col("release_year").between(1900, y), F.col("release_year"))
    minutes = strip_ws(F.regexp_replace("duration", "min", "")).try_cast("int")
    duration = F.when((F.col("type") == "Movie") & F.col("duration").contains("min") & (minutes > 0), minutes)
    return titles.select(
        "show_id", "type", title_case(strip_ws("title")).alias("title_cleaned"),
        country_clean.alias("country_cleaned"), year.cast("int").alias("release_year_validated"),
        F.when(year.isNotNull(), F.greatest(F.lit(0), F.lit(y) - year)).cast("int").alias("content_age"),
        duration.cast("int").alias("duration_minutes"))


def business_rule_rates(clean: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    movies = F.count_if(F.col("type") == "Movie")
    movie_rate = F.when(movies == 0, F.lit(0.0)).otherwise(
        F.count_if((F.col("type") == "Movie") & F.col("duration_minutes").isNotNull()) / movies * 100)
    wide = clean.agg(movie_rate.alias("m"),
                     (F.try_divide(F.count("release_year_validated"), n) * 100).alias("y"),
                     (F.try_divide(F.count("title_cleaned"), n) * 100).alias("t"),
                     (F.try_divide(F.count_distinct("show_id"), n) * 100).alias("u"),
                     movies.alias("_movies"))
    rows = [
        {"rule": F.lit("movies_duration"), "pass_rate": F.col("m").cast("double"), "threshold": F.lit(80.0),
         "passed": (F.col("m") >= 80) & (F.col("_movies") > 0)},
        {"rule": F.lit("release_year"), "pass_rate": F.col("y").cast("double"), "threshold": F.lit(95.0),
         "passed": F.col("y") >= 95},
        {"rule": F.lit("title_completeness"), "pass_rate": F.col("t").cast("double"), "threshold": F.lit(100.0),
         "passed": F.col("t") >= 100},
        {"rule": F.lit("unique_id"), "pass_rate": F.col("u").cast("double"), "threshold": F.lit(100.0),
         "passed": F.col("u") >= 100},
    ]
    return _unpivot(wide, rows)


def cleaned_titles_score(clean: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    out = clean.agg(
        ((F.count("show_id") + F.count("title_cleaned") + F.count("type")) / (3 * n)).alias("completeness"),
        (F.try_divide(F.count("release_year_validated") + F.count_if(F.col("show_id").rlike(r"^s\d+\z")), n) / 2)
        .alias("validity"),
        F.try_divide(F.count_distinct("show_id"), n).alias("uniqueness"))
    return out.withColumn("score", (F.col("completeness") + F.col("validity") + F.col("uniqueness")) / 3 * 100)


def title_quality_monitor(spark: SparkSession, titles: DataFrame, root: str,
                          as_of: dt.datetime = AS_OF) -> DataFrame:
    """Store the profile and suite results, append the scores with their timestamp and the
    alerts under `root`; return the scores row."""
    root = root.rstrip("/")
    profile_table(titles).write.mode("overwrite").parquet(f"{root}/profile")
    validate_suite(titles, as_of).withColumn("run_at", F.lit(as_of)) \
        .write.mode("append").parquet(f"{root}/suite_results")
    scores = quality_scores(titles, as_of)
    scores.write.mode("append").parquet(f"{root}/scores")
    quality_alerts(scores).withColumn("raised_at", F.lit(as_of)).write.mode("append").parquet(f"{root}/alerts")
    return scores


def _titles(spark, data_dir):
    return read_table(spark, data_dir, "titles")


# Jobs over the titles table in `data_dir`.


def profile_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_table(_titles(spark, data_dir))


def profile_by_group_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_by_group(_titles(spark, data_dir))


def histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return histogram(_titles(spark, data_dir), "release_year")


def validity_issues_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return validity_issues(_titles(spark, data_dir))


def duplicate_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_report(_titles(spark, data_dir))


def format_patterns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return format_patterns(_titles(spark, data_dir))


def log_results(results: DataFrame, folder: str) -> DataFrame:
    """Append results with their run time to the log in `folder`; returns this run's rows as written."""
    run = uuid.uuid4().hex
    results.select("*", F.lit(run).alias("run_id"), F.current_timestamp().alias("run_at")).write.mode("append").parquet(folder)
    return results.sparkSession.read.parquet(folder).filter(F.col("run_id") == run).drop("run_id", "run_at")


def validate_suite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_results(validate_suite(_titles(spark, data_dir)), f"{new_workspace(spark, 'expectations')}/log")


def table_expectations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = (read_table(spark, data_dir, name) for name in ("marketing", "trips", "api_calls", "stg_stores"))
    return log_results(table_expectations(*tables), f"{new_workspace(spark, 'expectations')}/log")


def completeness_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return completeness_score(_titles(spark, data_dir))


def validity_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return validity_score(_titles(spark, data_dir))


def uniqueness_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return uniqueness_score(_titles(spark, data_dir))


def consistency_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return consistency_score(_titles(spark, data_dir))


def quality_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_alerts(quality_scores(_titles(spark, data_dir)))


def clean_titles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_titles(_titles(spark, data_dir))


def business_rule_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return business_rule_rates(clean_titles(_titles(spark, data_dir)))


def cleaned_titles_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_titles_score(clean_titles(_titles(spark, data_dir)))


def title_quality_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from meridian.session import new_workspace

    return title_quality_monitor(spark, _titles(spark, data_dir), new_workspace(spark, "titles"))



# Reference SQL (DuckDB, tables registered as views under their names), current year 2025.
VALIDITY_ISSUES_SQL = """
WITH c AS (
  SELECT COUNT(*) FILTER (WHERE release_year < 1900 OR release_year > 2025) AS invalid_release_years,
         COUNT(*) FILTER (WHERE type IS NULL OR type NOT IN ('Movie', 'TV Show')) AS invalid_types,
         COUNT(*) FILTER (WHERE (type = 'Movie' AND duration IS NOT NULL AND NOT contains(duration, 'min'))
                             OR (type = 'TV Show' AND duration IS NOT NULL AND NOT contains(duration, 'Season')))
           AS duration_format_issues
  FROM titles)
SELECT *, invalid_release_years + invalid_types + duration_format_issues AS total_issues,
       CASE WHEN invalid_release_years + invalid_types + duration_format_issues < 100 THEN 'Good'
            ELSE 'Needs Attention' END AS usability
FROM c
"""


COMPLETENESS_SCORE_SQL = """
WITH c AS (
  SELECT COUNT(*) AS n, COUNT(show_id) AS a, COUNT(title) AS b, COUNT(type) AS c, COUNT(director) AS d,
         COUNT("cast") AS e, COUNT(release_year) AS f, COUNT(rating) AS g, COUNT(country) AS h,
         COUNT(date_added) AS i, COUNT(duration) AS j, COUNT(listed_in) AS k, COUNT(description) AS l
  FROM titles)
SELECT (3 * (a + b + c) + 2 * (d + e + f + g) + (h + i + j + k + l)) * 100.0 / n / 22 AS score,
       (a + b + c + d + e + f + g + h + i + j + k + l) * 100.0 / n / 12 AS unweighted,
       (3 * (a + b + c) + 2 * (d + e + f + g) + (h + i + j + k + l)) * 100.0 / n / 22 >= 80 AS passed
FROM c
"""

VALIDITY_SCORE_SQL = """
WITH v AS (
  SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE type IN ('Movie', 'TV Show')) AS t,
         COUNT(*) FILTER (WHERE release_year BETWEEN 1900 AND 2025) AS y,
         COUNT(*) FILTER (WHERE regexp_full_match(show_id, 's\\d+.*', 's')) AS i,
         COUNT(*) FILTER (WHERE title IS NOT NULL AND trim(title, ' \t\n\r\x0b\x0c') <> '') AS ti
  FROM titles)
SELECT t * 100.0 / n AS type_pct, y * 100.0 / n AS year_pct, i * 100.0 / n AS id_pct, ti * 100.0 / n AS title_pct,
       (t + y + i + ti) * 100.0 / n / 4 AS score, (t + y + i + ti) * 100.0 / n / 4 >= 95 AS passed
FROM v
"""

UNIQUENESS_SCORE_SQL = """
WITH u AS (
  SELECT COUNT(*) AS n, COUNT(DISTINCT show_id) AS i,
         (SELECT COUNT(*) FROM (SELECT DISTINCT title, release_year, type FROM titles)) AS c,
         COUNT(DISTINCT title) AS t
  FROM titles)
SELECT i * 100.0 / n AS id_pct, c * 100.0 / n AS combo_pct, t * 100.0 / n AS title_pct,
       0.5 * i * 100.0 / n + 0.3 * c * 100.0 / n + 0.2 * t * 100.0 / n AS score,
       0.5 * i * 100.0 / n + 0.3 * c * 100.0 / n + 0.2 * t * 100.0 / n >= 99 AS passed
FROM u
"""

DUPLICATE_REPORT_SQL = """
SELECT (SELECT SUM(k - 1) FROM (SELECT COUNT(*) AS k FROM titles GROUP BY show_id)) AS duplicate_ids,
       (SELECT COALESCE(SUM(k), 0) FROM (SELECT COUNT(*) AS k FROM titles GROUP BY title, release_year, type
                                          HAVING COUNT(*) > 1)) AS duplicate_content_rows
"""

FORMAT_PATTERNS_SQL = """
SELECT 'country' AS kind, CASE WHEN country LIKE '%,%' THEN 'Multiple' ELSE 'Single' END AS label, COUNT(*) AS count
FROM titles WHERE country IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'date_tokens', CAST(len(regexp_split_to_array(trim(date_added, ' \t\n\r\x0b\x0c'), '\\s+')) AS VARCHAR), COUNT(*)
FROM titles WHERE date_added IS NOT NULL GROUP BY 2
"""

RELEASE_YEAR_HISTOGRAM_SQL = """
WITH s AS (SELECT MIN(release_year)::DOUBLE AS lo, MAX(release_year)::DOUBLE AS hi FROM titles),
     b AS (SELECT unnest(range(1, 31)) AS bin),
     v AS (SELECT CASE WHEN hi = lo THEN 1
                       ELSE LEAST(30, CAST(floor((release_year - lo) / ((hi - lo) / 30)) AS INT) + 1) END AS bin
           FROM titles, s WHERE release_year IS NOT NULL)
SELECT bin, lo + (bin - 1) * (hi - lo) / 30 AS lower, lo + bin * (hi - lo) / 30 AS upper,
       (SELECT COUNT(*) FROM v WHERE v.bin = b.bin) AS count
FROM b, s
"""
