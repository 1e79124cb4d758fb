"""Landed country-data payloads: flatten four response shapes, score payload quality, enrich
requested countries with fallbacks, build and upsert the country snapshot, report the latest
rates, and summarise operations in one row.

Bodies are parsed once into Spark's VARIANT type (``try_parse_json``); fields are read with
``try_variant_get`` so one malformed body never fails the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.operators.upsert import insert_if_absent, replace_by_key
from meridian.plans.telemetry import (api_alerts, api_health, apply_retention, failure_streaks, health_alerts,
                                      resolve_old_alerts)
from meridian.plans.warehouse import Warehouse
from meridian.sources.tables import read_table

# Alternative names tried in order when a country's demographics are missing.
DEMOGRAPHIC_ALIASES = {"usa": ["United States", "US", "America"],
                       "uk": ["United Kingdom", "Britain", "England"],
                       "uae": ["United Arab Emirates"]}
# Country name (lower case) to economy code; others use their first two letters.
ECONOMY_CODES = {"usa": "US", "united states": "US", "india": "IN", "brazil": "BR",
                 "germany": "DE", "france": "FR", "uk": "GB", "united kingdom": "GB",
                 "china": "CN", "japan": "JP", "italy": "IT", "spain": "ES", "canada": "CA",
                 "australia": "AU"}
EXPECTED_FIELDS = {"stats": ["country", "cases", "deaths", "recovered"],
                   "history": ["country", "timeline"]}
NORMAL_COLUMNS = ["source", "fetched_at", "request", "country", "code", "metric_date", "cases",
                  "deaths", "recovered", "population", "gdp_per_capita"]


def _get(v: Column, path: str, t: str) -> Column:
    return F.try_variant_get(v, path, t)


def _row(v: Column, **cols: Column) -> Column:
    """A normalised record struct; absent columns are NULL."""
    types = {"country": "string", "code": "string", "metric_date": "date", "cases": "bigint",
             "deaths": "bigint", "recovered": "bigint", "population": "bigint",
             "gdp_per_capita": "double", "_date": "string"}
    return F.struct(*[cols.get(c, F.lit(None)).cast(t).alias(c) for c, t in types.items()])


def normalize_payloads(payloads: DataFrame) -> DataFrame:
    """One row per country record of the 200-status payloads whose body parses as JSON."""
    v = F.try_parse_json(F.col("body"))
    shape = F.schema_of_variant(v)
    is_obj, is_arr = shape.startswith("OBJECT"), shape.startswith("ARRAY")
    only_message = F.coalesce(F.json_object_keys("body") == F.array(F.lit("message")), F.lit(False))
    elements = F.coalesce(_get(v, "$", "array<variant>"), F.array())

    def stats(e):
        return _row(e, country=_get(e, "$.country", "string"), code=_get(e, "$.countryInfo.iso3", "string"),
                    cases=_get(e, "$.cases", "bigint"), deaths=_get(e, "$.deaths", "bigint"),
                    recovered=_get(e, "$.recovered", "bigint"), population=_get(e, "$.population", "bigint"))

    def demo(e):
        return _row(e, country=_get(e, "$.name.common", "string"), code=_get(e, "$.cca2", "string"),
                    population=_get(e, "$.population", "bigint"))

    def econ(e):
        return _row(e, country=_get(e, "$.country.value", "string"), code=_get(e, "$.country.id", "string"),
                    gdp_per_capita=_get(e, "$.value", "double"), _date=_get(e, "$.date", "string"))

    cases = F.coalesce(_get(v, "$.timeline.cases", "map<string,bigint>"), F.create_map().cast("map<string,bigint>"))
    deaths = _get(v, "$.timeline.deaths", "map<string,bigint>")
    recovered = _get(v, "$.timeline.recovered", "map<string,bigint>")
    history = F.transform(F.map_keys(cases), lambda k: _row(
        v, country=_get(v, "$.country", "string"),
        metric_date=F.try_to_date(k, "M/d/yy"),
        cases=cases[k], deaths=F.try_element_at(deaths, k), recovered=F.try_element_at(recovered, k)))
    second = F.coalesce(_get(v, "$[1]", "array<variant>"), F.array())
    src = F.col("source")
    records = (F.when(src == "stats", F.when(is_obj & ~only_message & (F.size(F.json_object_keys("body")) > 0),
                                             F.array(stats(v))).when(is_arr, F.transform(elements, stats)))
               .when((src == "demographics") & is_arr, F.transform(elements, demo))
               .when((src == "economy") & is_arr, F.transform(second, econ))
               .when((src == "history") & is_obj & ~only_message, history))
    ok = payloads.filter((F.col("status_code") == 200) & v.isNotNull())
    out = ok.select("source", "fetched_at", "request", F.explode(records).alias("r"))
    return out.select("source", "fetched_at", "request", "r.*")


def payload_quality(payloads: DataFrame) -> DataFrame:
    """0 for an unparseable, NULL or empty body; 1 for a non-empty array; for an object
    1 − 0.3·missing expected share − 0.2·NULL-valued key share, clamped to [0, 1]."""
    v = F.try_parse_json(F.col("body"))
    shape = F.schema_of_variant(v)
    fields = F.from_json(F.col("body"), "map<string,string>")
    keys = F.map_keys(fields)
    n_keys = F.size(keys)
    nulls = F.size(F.filter(F.map_values(fields), lambda x: x.isNull()))
    expected = F.coalesce(F.element_at(F.create_map(*[x for s, f in EXPECTED_FIELDS.items()
                                                      for x in (F.lit(s), F.array(*[F.lit(c) for c in f]))]),
                                       F.col("source")), F.array().cast("array<string>"))
    missing = F.size(F.array_except(expected, keys))
    missing_term = F.when(F.size(expected) > 0, 0.3 * missing / F.size(expected)).otherwise(0.0)
    obj_score = F.greatest(F.lit(0.0), F.least(F.lit(1.0), 1 - missing_term - 0.2 * nulls / n_keys))
    score = (F.when(v.isNull(), 0.0)
             .when(shape.startswith("ARRAY"), F.when(F.size(_get(v, "$", "array<variant>")) > 0, 1.0).otherwise(0.0))
             .when(shape.startswith("OBJECT"), F.when(n_keys > 0, obj_score).otherwise(0.0))
             .otherwise(0.0))
    return payloads.select("source", "fetched_at", "request", "status_code", score.cast("double").alias("quality"))


def _latest(rows: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """The first row per `key` in `order` (one small aggregate of structs)."""
    packed = F.struct(*[c for c in rows.columns if c != key])
    return rows.groupBy(key).agg(F.max_by(packed, F.struct(*order)).alias("_r")).select(key, "_r.*")


def enrich_with_fallback(payloads: DataFrame) -> DataFrame:
    """Per requested country (lower-cased, trimmed): the latest statistics and demographics by
    name (demographics also by the alias list, in order) and the latest economy record by code,
    with the answering sources and the fallback reasons used."""
    spark = payloads.sparkSession
    norm = normalize_payloads(payloads)
    keys = payloads.select(F.lower(F.trim("request")).alias("request_key")).distinct()

    stats = _latest(norm.filter(F.col("source") == "stats").withColumn("_k", F.lower("country")),
                    "_k", [F.col("fetched_at"), F.col("cases")])
    stats = stats.select(F.col("_k").alias("request_key"), F.col("cases"), F.col("deaths"), F.col("recovered"),
                         F.col("fetched_at").alias("_stats_at"), F.lit(True).alias("_stats"))

    demo_rows = norm.filter(F.col("source") == "demographics").withColumn("_name", F.lower("country"))
    alias_rows = [(k, i + 1, a.lower(), a) for k, names in DEMOGRAPHIC_ALIASES.items()
                  for i, a in enumerate(names)]
    names = keys.select("request_key", F.lit(0).alias("_try"), F.col("request_key").alias("_name"),
                        F.lit(None).cast("string").alias("_alias"))
    aliases = spark.createDataFrame(alias_rows, "request_key string, _try int, _name string, _alias string")
    names = names.unionByName(keys.join(aliases, "request_key"))
    demo_hits = names.join(demo_rows, "_name").select(
        "request_key", "_try", "_alias", "population", "fetched_at")
    demo = demo_hits.groupBy("request_key").agg(F.min_by(F.struct(
        "population", "fetched_at", "_alias", "_try"),
        F.struct(F.col("_try"), -F.unix_micros(F.col("fetched_at").cast("timestamp")))).alias("d"))
    demo = demo.select("request_key", F.col("d.population").alias("population"),
                       F.col("d.fetched_at").alias("_demo_at"),
                       F.when(F.col("d._try") > 0, F.concat(F.lit("used_alternative_name_"), F.col("d._alias")))
                       .alias("_demo_reason"), F.lit(True).alias("_demo"))

    code_map = F.create_map(*[x for k, c in ECONOMY_CODES.items() for x in (F.lit(k), F.lit(c))])
    codes = keys.select("request_key", F.coalesce(F.try_element_at(code_map, F.col("request_key")),
                                                  F.upper(F.substring("request_key", 1, 2))).alias("code"))
    econ = _latest(norm.filter(F.col("source") == "economy"), "code",
                   [F.col("fetched_at"), F.col("_date")])
    econ = codes.join(econ.select("code", "gdp_per_capita", F.col("fetched_at").alias("_econ_at"),
                                  F.lit(True).alias("_econ")), "code")

    j = keys.join(stats, "request_key", "left").join(demo, "request_key", "left") \
        .join(econ.drop("code"), "request_key", "left")
    sources = F.array_compact(F.array(F.when(F.col("_stats"), F.lit("stats")),
                                      F.when(F.col("_demo"), F.lit("demographics")),
                                      F.when(F.col("_econ"), F.lit("economy"))))
    reasons = F.array_compact(F.array(F.col("_demo_reason")))
    updated = F.greatest(F.col("_stats_at"), F.col("_demo_at"), F.col("_econ_at"))
    return j.select("request_key", "cases", "deaths", "recovered", "population", "gdp_per_capita",
                    sources.alias("sources"), reasons.alias("fallback_reasons"), updated.alias("_updated_at"),
                    F.coalesce("_stats", F.lit(False)).alias("_has_stats"),
                    F.coalesce("_demo", F.lit(False)).alias("_has_demo"))


ENRICHED_COLUMNS = ["request_key", "cases", "deaths", "recovered", "population", "gdp_per_capita",
                    "sources", "fallback_reasons"]


def country_snapshot(enriched: DataFrame) -> DataFrame:
    """Per country: statistics (0 when no record, NULL when the record has a NULL field),
    population, answering sources, quality = sources / 3, and the newest payload time used."""
    def stat(c, has):
        return F.when(F.col(has), F.col(c)).otherwise(F.lit(0)).cast("long")

    return enriched.select(
        F.col("request_key").alias("country"), stat("cases", "_has_stats").alias("cases"),
        stat("deaths", "_has_stats").alias("deaths"), stat("recovered", "_has_stats").alias("recovered"),
        stat("population", "_has_demo").alias("population"), "sources",
        (F.size("sources") / 3.0).alias("quality"),
        F.col("_updated_at").cast("timestamp").alias("updated_at"))


def latest_rates(payloads: DataFrame, k: int = 5) -> DataFrame:
    """Top countries by peak cases from the history payloads, with the latest values and rates."""
    hist = normalize_payloads(payloads).filter(F.col("source") == "history")
    per = hist.groupBy("country").agg(
        F.max("cases").alias("peak_cases"),
        F.max_by(F.struct("cases", "deaths", "recovered"), F.struct("metric_date", "fetched_at")).alias("l"))
    rates = per.select("country", "peak_cases", F.col("l.cases").alias("latest_cases"),
                       F.col("l.deaths").alias("latest_deaths"),
                       F.try_divide(F.col("l.deaths") * 100.0, F.when(F.col("l.cases") != 0, F.col("l.cases")))
                       .alias("death_rate_pct"),
                       F.try_divide(F.col("l.recovered") * 100.0, F.when(F.col("l.cases") != 0, F.col("l.cases")))
                       .alias("recovery_rate_pct"))
    order = [F.col("peak_cases").desc(), F.col("country").asc()]
    top = rates.orderBy(*order).limit(k)
    # The rank window runs over the k rows of the top-k.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "country", "peak_cases", "latest_cases", "latest_deaths", "death_rate_pct",
                      "recovery_rate_pct")


def ops_snapshot(snapshot: DataFrame, calls: DataFrame, as_of: dt.datetime = dt.datetime(2024, 7, 1)) -> DataFrame:
    """One row: fresh countries (updated within the hour before as_of), mean snapshot quality,
    healthy and total APIs at as_of, and alerts raised in the 24 hours up to as_of."""
    health = api_health(calls, as_of)
    alerts = api_alerts(calls).filter((F.col("called_at") > F.lit(as_of - dt.timedelta(hours=24)))
                                      & (F.col("called_at") <= F.lit(as_of)))
    snap = snapshot.agg(F.count_if(F.col("updated_at") >= F.lit(as_of - dt.timedelta(hours=1))).alias("countries_fresh"),
                        F.avg("quality").alias("avg_quality"))
    return snap.select(
        "countries_fresh", "avg_quality",
        health.agg(F.count_if(F.col("status") == "healthy")).scalar().alias("healthy_apis"),
        health.agg(F.count(F.lit(1))).scalar().alias("total_apis"),
        alerts.agg(F.count(F.lit(1))).scalar().alias("alerts_24h"))


def refresh_snapshot(warehouse: Warehouse, snapshot: DataFrame) -> DataFrame:
    """Upsert into the stored snapshot by country: a country in `snapshot` replaces its old row whole."""
    old = warehouse.read("country_snapshot")
    return warehouse.publish("country_snapshot", snapshot if old is None else replace_by_key(old, snapshot, ["country"]))


def write_ops_report(snapshot: DataFrame, folder: str) -> DataFrame:
    """Write the one-row operations snapshot as JSON and return it as written."""
    snapshot.coalesce(1).write.mode("overwrite").json(folder)
    return snapshot.sparkSession.read.schema(snapshot.schema).json(folder)


def source_refresh_cycle(spark: SparkSession, payloads: DataFrame, calls: DataFrame, root: str,
                         as_of: dt.datetime = dt.datetime(2024, 7, 1), retention_days: int = 30) -> DataFrame:
    """Add call metrics, upsert the country snapshot, add health alerts, drop metrics and resolve alerts older
    than the retention period, and write the operations snapshot as JSON. Returns the snapshot after the cycle."""
    root = root.rstrip("/")
    warehouse, day = Warehouse(spark, root), F.to_date("called_at")
    result = refresh_snapshot(warehouse, country_snapshot(enrich_with_fallback(payloads)))
    old_metrics, old_alerts = warehouse.read("api_metrics"), warehouse.read("health_alerts")
    if old_metrics is not None:  # the calls of a day replace those stored before, so a repeated cycle counts none twice
        calls = replace_by_key(old_metrics.withColumn("day", day), calls.withColumn("day", day), ["day"]).drop("day")
    metrics = warehouse.publish("api_metrics", apply_retention(calls, as_of, retention_days))
    alerts = health_alerts(api_health(metrics, as_of), failure_streaks(metrics), metrics, as_of) \
        .withColumn("raised_at", F.lit(as_of))
    if old_alerts is not None:  # an alert that is still open isn't raised again
        still_open = insert_if_absent(old_alerts.filter("not resolved").drop("resolved"), alerts, ["api_name", "level", "reason"])
        alerts = old_alerts.filter("resolved").drop("resolved").unionByName(still_open)
    warehouse.publish("health_alerts", resolve_old_alerts(alerts, as_of, retention_days, "raised_at"))
    write_ops_report(ops_snapshot(result, metrics, as_of), f"{root}/reports/ops_snapshot")
    return result


def _payloads(spark, data_dir):
    return read_table(spark, data_dir, "source_payloads")


# Jobs over the source_payloads and api_calls tables in `data_dir`.


def normalize_payloads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_payloads(_payloads(spark, data_dir)).select(*NORMAL_COLUMNS)


def payload_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payload_quality(_payloads(spark, data_dir))


def enrich_with_fallback_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_with_fallback(_payloads(spark, data_dir)).select(*ENRICHED_COLUMNS)


def country_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from meridian.session import new_workspace

    return refresh_snapshot(Warehouse(spark, new_workspace(spark, "snapshot")),
                            country_snapshot(enrich_with_fallback(_payloads(spark, data_dir))))


def latest_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_rates(_payloads(spark, data_dir))


def ops_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from meridian.session import new_workspace

    snap = country_snapshot(enrich_with_fallback(_payloads(spark, data_dir)))
    return write_ops_report(ops_snapshot(snap, read_table(spark, data_dir, "api_calls")),
                            f"{new_workspace(spark, 'operations')}/ops_snapshot")


def source_refresh_cycle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from meridian.session import new_workspace

    return source_refresh_cycle(spark, _payloads(spark, data_dir), read_table(spark, data_dir, "api_calls"),
                                new_workspace(spark, "refresh"))
