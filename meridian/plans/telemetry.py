"""Service telemetry: API call classification, health over a trailing hour (and its hourly
history), per-call alerts over a ten-minute range, failure streaks where a circuit breaker would
open, grades, health alerts, retention, latency percentiles, and application log summaries.

No API's calls meet in a single task: alerts come from running sums, and failure streaks use
range-partitioned row numbers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.operators.ordered import with_row_number
from meridian.sources.tables import read_table

HEALTH_AS_OF = dt.datetime(2024, 6, 3, 15, 0)
HOUR_US = 3_600_000_000


def classify_responses(calls: DataFrame) -> DataFrame:
    s = F.col("status_code")
    msg = F.lower(F.coalesce(F.col("error_message"), F.lit("")))
    category = (F.when(s.between(200, 299), "success")
                .when((s == 429) | msg.contains("rate limit"), "rate_limited")
                .when(s.isin(401, 403), "auth_error")
                .when(s.between(500, 599), "server_error")
                .when(s.between(400, 499), "client_error")
                .otherwise("unknown"))
    return calls.select("api_name", "called_at", "status_code", category.alias("category"))


def _status(calls: Column, rate: Column, latency: Column) -> Column:
    return (F.when(calls == 0, "unknown").when(rate < 0.9, "unhealthy").when(latency > 5, "degraded")
            .when(rate < 0.95, "degraded").otherwise("healthy"))


def _health_aggs() -> list[Column]:
    return [F.count(F.lit(1)).alias("calls"),
            F.count_if(F.col("success")).alias("_ok"),
            F.avg("response_time").alias("avg_response_time"),
            F.max(F.when(F.col("success"), F.col("called_at"))).alias("last_success")]


def api_health(calls: DataFrame, as_of: dt.datetime = HEALTH_AS_OF) -> DataFrame:
    """Per API seen anywhere in the log: calls in (as_of − 1 h, as_of], success rate, mean
    latency, errors, last success, status; overall HEALTHY only when every API is healthy."""
    apis = calls.select("api_name").distinct()
    start = as_of - dt.timedelta(hours=1)
    window = calls.filter((F.col("called_at") > F.lit(start)) & (F.col("called_at") <= F.lit(as_of)))
    per = window.groupBy("api_name").agg(*_health_aggs())
    j = apis.join(per, "api_name", "left")
    n = F.coalesce(F.col("calls"), F.lit(0)).cast("long")
    rate = F.when(n > 0, F.col("_ok") / n).otherwise(0.0)
    out = j.select("api_name", n.alias("calls"), rate.alias("success_rate"), "avg_response_time",
                   (n - F.coalesce(F.col("_ok"), F.lit(0))).cast("long").alias("error_count"),
                   "last_success")
    out = out.withColumn("status", _status(F.col("calls"), F.col("success_rate"), F.col("avg_response_time")))
    # One row per API: the overall flag is a window over that handful of rows.
    all_ok = F.min(F.when(F.col("status") == "healthy", 1).otherwise(0)).over(Window.partitionBy())
    return out.withColumn("overall", F.when(all_ok == 1, "HEALTHY").otherwise("DEGRADED"))


def _hour_end(ts: Column) -> Column:
    """The hour boundary h with ts in (h − 1 h, h]."""
    floor = F.date_trunc("hour", ts)
    return F.when(floor == ts, ts).otherwise(floor + F.expr("INTERVAL 1 HOUR"))


def api_health_history(calls: DataFrame) -> DataFrame:
    """api_health at every hour boundary from the first after the earliest call to the one
    covering the last call: each call belongs to exactly one trailing hour, so this is one
    aggregate per (API, hour) plus an (API, hour) grid for hours without calls."""
    ts = F.col("called_at").cast("timestamp")
    per = calls.withColumn("as_of", _hour_end(ts)).groupBy("api_name", "as_of").agg(*_health_aggs())
    lo = calls.agg(F.min(ts)).scalar()
    hi = calls.agg(F.max(ts)).scalar()
    first = F.date_trunc("hour", lo) + F.expr("INTERVAL 1 HOUR")
    # One row per API, each exploded into its hour boundaries.
    grid = calls.select("api_name").distinct().select(
        "api_name", F.explode(F.sequence(first, _hour_end(hi), F.expr("INTERVAL 1 HOUR"))).alias("as_of"))
    j = grid.join(per, ["api_name", "as_of"], "left")
    n = F.coalesce(F.col("calls"), F.lit(0)).cast("long")
    rate = F.when(n > 0, F.col("_ok") / n).otherwise(0.0)
    out = j.select("api_name", "as_of", n.alias("calls"), rate.alias("success_rate"), "avg_response_time")
    return out.withColumn("status", _status(F.col("calls"), F.col("success_rate"), F.col("avg_response_time")))


def api_alerts(calls: DataFrame, minutes: int = 10, min_calls: int = 5) -> DataFrame:
    """For every call, the same API's calls in (t − 10 min, t]; with at least `min_calls` of them,
    alerts on error rate > 0.1, mean latency > 5 s and mean data quality < 0.8.

    Each call adds to its API's sums when it happens and takes the same away ten minutes later, so the sums at
    any moment are running totals and the work grows in line with the calls. Totals are exact decimals, run
    within one-hour blocks, and each block starts from the total of those before it.
    """
    span_us = minutes * 60 * 1_000_000
    calls = calls.withColumn("_us", F.unix_micros(F.col("called_at").cast("timestamp")))

    def exact(value: Column) -> Column:
        return F.coalesce(value.cast("decimal(28,12)"), F.lit(0).cast("decimal(28,12)"))

    sums = {"_n": exact(F.lit(1)), "_fail": exact(F.when(~F.col("success"), 1)),
            "_lat": exact(F.col("response_time")), "_lat_n": exact(F.when(F.col("response_time").isNotNull(), 1)),
            "_dq": exact(F.col("data_quality_score")), "_dq_n": exact(F.when(F.col("data_quality_score").isNotNull(), 1))}
    enter = calls.select("api_name", "_us", *(v.alias(k) for k, v in sums.items()))
    leave = enter.select("api_name", (F.col("_us") + span_us).alias("_us"), *((-F.col(k)).alias(k) for k in sums))
    moments = enter.unionByName(leave).groupBy("api_name", "_us").agg(*(F.sum(k).alias(k) for k in sums)) \
        .withColumn("_blk", F.floor(F.col("_us") / HOUR_US))
    earlier = Window.partitionBy("api_name").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    start = moments.groupBy("api_name", "_blk").agg(*(F.sum(k).alias(k) for k in sums)) \
        .select("api_name", "_blk", *(F.coalesce(F.sum(k).over(earlier), F.lit(0)).alias(f"{k}_before") for k in sums))
    inside = Window.partitionBy("api_name", "_blk").orderBy("_us").rowsBetween(Window.unboundedPreceding, 0)
    running = moments.select("api_name", "_us", "_blk", *(F.sum(k).over(inside).alias(k) for k in sums)) \
        .join(start, ["api_name", "_blk"]) \
        .select("api_name", "_us", *((F.col(k) + F.col(f"{k}_before")).cast("double").alias(k) for k in sums))
    framed = calls.select("api_name", "called_at", "_us").join(running, ["api_name", "_us"]).select(
        "api_name", "called_at", "_n", "_fail", F.try_divide("_lat", "_lat_n").alias("_lat"),
        F.try_divide("_dq", "_dq_n").alias("_dq"))
    enough = framed.filter(F.col("_n") >= min_calls)
    alerts = F.array(
        F.when(F.col("_fail") / F.col("_n") > 0.1,
               F.struct(F.lit("HIGH_ERROR_RATE").alias("alert"), (F.col("_fail") / F.col("_n")).alias("value"))),
        F.when(F.col("_lat") > 5, F.struct(F.lit("SLOW_RESPONSE").alias("alert"), F.col("_lat").alias("value"))),
        F.when(F.col("_dq") < 0.8, F.struct(F.lit("LOW_DATA_QUALITY").alias("alert"), F.col("_dq").alias("value"))))
    return enough.select("api_name", "called_at", F.explode(F.array_compact(alerts)).alias("a")) \
        .select("api_name", "called_at", "a.alert", F.col("a.value").cast("double").alias("value"))


def call_order() -> list[Column]:
    """Call order within an API: time, then status code, then response time (NULL first)."""
    return [F.col("called_at").asc(), F.col("status_code").asc(), F.col("response_time").asc_nulls_first()]


def failure_streaks(calls: DataFrame, n: int = 5) -> DataFrame:
    """Maximal runs of ≥ n consecutive failed calls per API (gaps and islands: a failure's island
    is its row number among all calls minus its row number among failures)."""
    base = calls.select("api_name", "called_at", "status_code", "response_time", "success")
    ranked = with_row_number(base, call_order(), keys=["api_name"], name="_all")
    fails = ranked.filter(~F.col("success"))
    fails = with_row_number(fails, [F.col("_all").asc()], keys=["api_name"], name="_fail")
    runs = fails.groupBy("api_name", (F.col("_all") - F.col("_fail")).alias("_island")).agg(
        F.min_by("called_at", "_all").alias("started_at"),
        F.max_by("called_at", "_all").alias("ended_at"),
        F.count(F.lit(1)).alias("run_length"),
        F.min("_fail").alias("_first"))
    long_runs = runs.filter(F.col("run_length") >= n)
    opened = fails.select("api_name", F.col("_fail").alias("_nth"), F.col("called_at").alias("opened_at"))
    j = long_runs.join(opened, (long_runs.api_name == opened.api_name)
                       & (opened._nth == long_runs._first + n - 1)).drop(opened.api_name)
    return j.select("api_name", "started_at", "opened_at", "ended_at", "run_length")


def api_grades(health: DataFrame) -> DataFrame:
    rate, lat = F.col("success_rate"), F.col("avg_response_time")
    dash = (F.when((rate >= 0.98) & F.coalesce(lat < 2, F.lit(False)), "A")
            .when((rate >= 0.95) & F.coalesce(lat < 3, F.lit(False)), "B")
            .when(rate >= 0.90, "C").otherwise("D"))
    report = (F.when(rate < 0.9, "D").when(rate < 0.95, "C")
              .when(F.coalesce(lat > 3, F.lit(False)), "B").otherwise("A"))
    return health.select("api_name", dash.alias("dashboard_grade"), report.alias("report_grade"))


def health_alerts(health: DataFrame, streaks: DataFrame, calls: DataFrame,
                  as_of: dt.datetime = HEALTH_AS_OF) -> DataFrame:
    """'error'/'unhealthy', 'error'/'breaker_open' (a run opened by as_of with no later success of
    that API before as_of) and 'warning'/'degraded'."""
    by_status = health.filter(F.col("status").isin("unhealthy", "degraded")).select(
        "api_name", F.when(F.col("status") == "unhealthy", "error").otherwise("warning").alias("level"),
        F.col("status").alias("reason"))
    opened = streaks.filter(F.col("opened_at") <= F.lit(as_of)).select("api_name", "opened_at")
    latest = calls.filter(F.col("success") & (F.col("called_at") < F.lit(as_of))) \
        .groupBy("api_name").agg(F.max("called_at").alias("_ok_at"))
    still = opened.join(latest, "api_name", "left").filter(
        F.col("_ok_at").isNull() | (F.col("_ok_at") <= F.col("opened_at")))
    breaker = still.select("api_name").distinct().select(
        "api_name", F.lit("error").alias("level"), F.lit("breaker_open").alias("reason"))
    return by_status.unionByName(breaker)


def apply_retention(calls: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    cutoff = as_of - dt.timedelta(days=days)
    return calls.filter(F.col("called_at") >= F.lit(cutoff))


def resolve_old_alerts(alerts: DataFrame, as_of: dt.datetime, days: int = 30, at: str = "called_at") -> DataFrame:
    """Mark alerts from before the retention period as resolved; `at` names their time."""
    cutoff = as_of - dt.timedelta(days=days)
    return alerts.withColumn("resolved", F.col(at) < F.lit(cutoff))


def api_latency_percentiles(calls: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95, p99 of response time per (API, day); rank error ≤ calls / accuracy."""
    q = F.percentile_approx("response_time", [0.5, 0.95, 0.99], accuracy)
    return calls.filter(F.col("response_time").isNotNull()) \
        .groupBy("api_name", F.to_date("called_at").alias("day")) \
        .agg(F.count(F.lit(1)).alias("calls"), q.alias("_q")) \
        .select("api_name", "day", "calls", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                F.col("_q")[2].alias("p99"))


def log_summary(lines: DataFrame) -> DataFrame:
    """Per log file: lines, lines per third field (fewer than three fields count under ''),
    lines containing 'ERROR', and the first two fields of the first and last line."""
    fields = F.regexp_extract_all(F.col("value"), F.lit(r"[^ \t]+"), 0)
    stamp = F.concat(F.coalesce(F.get(fields, 0), F.lit("")), F.lit(" "),
                     F.coalesce(F.get(fields, 1), F.lit("")))
    parsed = lines.select("file_name", "line_no", "value",
                          F.coalesce(F.get(fields, 2), F.lit("")).alias("level"), stamp.alias("stamp"))
    per_file = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.col("value").contains("ERROR")).alias("error_lines"),
        F.min_by("stamp", "line_no").alias("first_stamp"),
        F.max_by("stamp", "line_no").alias("last_stamp"))
    levels = parsed.groupBy("file_name", "level").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("file_name").agg(F.map_from_entries(F.collect_list(F.struct("level", "n"))).alias("level_counts"))
    return per_file.join(levels, "file_name").select("file_name", "line_count", "level_counts",
                                                     "error_lines", "first_stamp", "last_stamp")


def _calls(spark, data_dir):
    return read_table(spark, data_dir, "api_calls")


# Jobs over the api_calls and log_lines tables in `data_dir`.


def classify_responses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_responses(_calls(spark, data_dir))


def api_health_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return api_health(_calls(spark, data_dir))


def api_health_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return api_health_history(_calls(spark, data_dir))


def api_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return api_alerts(_calls(spark, data_dir))


def failure_streaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return failure_streaks(_calls(spark, data_dir))


def api_grades_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return api_grades(api_health(_calls(spark, data_dir)))


def health_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    calls = _calls(spark, data_dir)
    return health_alerts(api_health(calls), failure_streaks(calls), calls)


def apply_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from meridian.session import new_workspace

    as_of = dt.datetime(2024, 7, 10)
    calls = _calls(spark, data_dir)
    root = new_workspace(spark, "retention")
    kept = apply_retention(calls, as_of)
    kept.write.mode("errorifexists").parquet(f"{root}/api_calls_v2")
    resolve_old_alerts(api_alerts(calls), as_of).write.mode("errorifexists").parquet(f"{root}/alerts_v2")
    return spark.read.parquet(f"{root}/api_calls_v2")


def api_latency_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return api_latency_percentiles(_calls(spark, data_dir))


def log_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_summary(read_table(spark, data_dir, "log_lines"))


CLASSIFY_RESPONSES_SQL = """
SELECT api_name, called_at, status_code,
       CASE WHEN status_code BETWEEN 200 AND 299 THEN 'success'
            WHEN status_code = 429 OR lower(coalesce(error_message, '')) LIKE '%rate limit%' THEN 'rate_limited'
            WHEN status_code IN (401, 403) THEN 'auth_error'
            WHEN status_code BETWEEN 500 AND 599 THEN 'server_error'
            WHEN status_code BETWEEN 400 AND 499 THEN 'client_error'
            ELSE 'unknown' END AS category
FROM api_calls
"""

API_HEALTH_SQL = """
WITH w AS (SELECT * FROM api_calls
           WHERE called_at > TIMESTAMP '2024-06-03 14:00:00' AND called_at <= TIMESTAMP '2024-06-03 15:00:00'),
     a AS (SELECT DISTINCT api_name FROM api_calls),
     g AS (SELECT api_name, COUNT(*) AS calls, COUNT(*) FILTER (WHERE success) AS ok,
                  AVG(response_time) AS avg_response_time, MAX(called_at) FILTER (WHERE success) AS last_success
           FROM w GROUP BY 1)
SELECT a.api_name, COALESCE(calls, 0) AS calls,
       CASE WHEN COALESCE(calls, 0) > 0 THEN ok / calls ELSE 0 END AS success_rate, avg_response_time,
       COALESCE(calls, 0) - COALESCE(ok, 0) AS error_count, last_success
FROM a LEFT JOIN g USING (api_name)
"""

FAILURE_STREAKS_SQL = """
WITH o AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY api_name
                                        ORDER BY called_at, status_code, response_time NULLS FIRST) AS rn
           FROM api_calls),
     g AS (SELECT *, rn - ROW_NUMBER() OVER (PARTITION BY api_name ORDER BY rn) AS grp FROM o WHERE success = false),
     r AS (SELECT api_name, grp, MIN(called_at) AS started_at, MAX(called_at) AS ended_at, COUNT(*) AS run_length,
                  MIN(rn) AS r0
           FROM g GROUP BY 1, 2)
SELECT r.api_name, started_at,
       (SELECT called_at FROM o WHERE o.api_name = r.api_name AND o.rn = r.r0 + 4) AS opened_at,
       ended_at, run_length
FROM r WHERE run_length >= 5
"""

API_ALERTS_SQL = """
WITH c AS (SELECT *, ROW_NUMBER() OVER () AS id FROM api_calls),
     w AS (SELECT a.id, a.api_name, a.called_at, COUNT(*) AS n, COUNT(*) FILTER (WHERE b.success = false) AS f,
                  AVG(b.response_time) AS rt, AVG(b.data_quality_score) AS dq
           FROM c a JOIN c b ON a.api_name = b.api_name
                            AND b.called_at > a.called_at - INTERVAL 10 MINUTE AND b.called_at <= a.called_at
           GROUP BY 1, 2, 3 HAVING COUNT(*) >= 5)
SELECT api_name, called_at, 'HIGH_ERROR_RATE' AS alert, f / n AS value FROM w WHERE f / n > 0.1
UNION ALL SELECT api_name, called_at, 'SLOW_RESPONSE', rt FROM w WHERE rt > 5
UNION ALL SELECT api_name, called_at, 'LOW_DATA_QUALITY', dq FROM w WHERE dq < 0.8
"""
