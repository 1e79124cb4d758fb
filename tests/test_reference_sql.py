"""Each query with reference SQL is compared with DuckDB over the sf0.01 tables."""

import math
import os
from decimal import Decimal

import duckdb
import pytest

from meridian.plans import bi, customers, history, increments, marketing, quality, telemetry, trips, warehouse

CASES = [
    ("monthly_sales_trend", bi.monthly_sales_trend_job, bi.MONTHLY_SALES_TREND_SQL),
    ("clean_trips", trips.clean_trips_job, trips.CLEAN_TRIPS_SQL),
    ("tips_by_payment", trips.tips_by_payment_job, trips.TIPS_BY_PAYMENT_SQL),
    ("grid_revenue", trips.grid_revenue_job, trips.GRID_REVENUE_SQL),
    ("income_segments", marketing.income_segments_job, marketing.INCOME_SEGMENTS_SQL),
    ("validity_issues", quality.validity_issues_job, quality.VALIDITY_ISSUES_SQL),
    ("peak_hours", trips.peak_hours_job, trips.PEAK_HOURS_SQL),
    ("weekday_patterns", trips.weekday_patterns_job, trips.WEEKDAY_PATTERNS_SQL),
    ("distance_bands", trips.distance_bands_job, trips.DISTANCE_BANDS_SQL),
    ("pickup_hotspots", trips.pickup_hotspots_job, trips.PICKUP_HOTSPOTS_SQL),
    ("trip_distributions", trips.trip_distributions_job, trips.TRIP_DISTRIBUTIONS_SQL),
    ("completeness_score", quality.completeness_score_job, quality.COMPLETENESS_SCORE_SQL),
    ("validity_score", quality.validity_score_job, quality.VALIDITY_SCORE_SQL),
    ("uniqueness_score", quality.uniqueness_score_job, quality.UNIQUENESS_SCORE_SQL),
    ("duplicate_report", quality.duplicate_report_job, quality.DUPLICATE_REPORT_SQL),
    ("format_patterns", quality.format_patterns_job, quality.FORMAT_PATTERNS_SQL),
    ("histogram", quality.histogram_job, quality.RELEASE_YEAR_HISTOGRAM_SQL),
    ("classify_responses", telemetry.classify_responses_job, telemetry.CLASSIFY_RESPONSES_SQL),
    ("api_health", telemetry.api_health_job, telemetry.API_HEALTH_SQL),
    ("failure_streaks", telemetry.failure_streaks_job, telemetry.FAILURE_STREAKS_SQL),
    ("api_alerts", telemetry.api_alerts_job, telemetry.API_ALERTS_SQL),
    ("payment_analysis", bi.payment_analysis_job, bi.PAYMENT_ANALYSIS_SQL),
    ("promotion_summary", bi.promotion_summary_job, bi.PROMOTION_SUMMARY_SQL),
    ("segment_analysis", bi.segment_analysis_job, bi.SEGMENT_ANALYSIS_SQL),
    ("store_performance", bi.store_performance_job, bi.STORE_PERFORMANCE_SQL),
    ("category_sales", bi.category_sales_job, bi.CATEGORY_SALES_SQL),
    ("key_skew", bi.key_skew_job, bi.KEY_SKEW_SQL),
    ("product_ranking", bi.product_ranking_job, bi.PRODUCT_RANKING_SQL),
    ("customer_geography", bi.customer_geography_job, bi.CUSTOMER_GEOGRAPHY_SQL),
    ("weekend_vs_weekday", bi.weekend_vs_weekday_job, bi.WEEKEND_VS_WEEKDAY_SQL),
    ("daily_sales", bi.daily_sales_job, bi.DAILY_SALES_SQL),
    ("rfm_thresholds", bi.rfm_thresholds_job, bi.RFM_THRESHOLDS_SQL),
    ("product_growth", bi.product_growth_job, bi.PRODUCT_GROWTH_SQL),
    ("store_efficiency", bi.store_efficiency_job, bi.STORE_EFFICIENCY_SQL),
    ("sales_seasonality", bi.sales_seasonality_job, bi.SALES_SEASONALITY_SQL),
    ("cohort_retention", bi.cohort_retention_job, bi.COHORT_RETENTION_SQL),
    ("promotion_lift", bi.promotion_lift_job, bi.PROMOTION_LIFT_SQL),
    ("customer_360", customers.customer_360_job, customers.CUSTOMER_360_SQL),
    ("rfm_quintiles", customers.rfm_quintiles_job, customers.RFM_QUINTILES_SQL),
    ("behaviour_segments", customers.behaviour_segments_job, customers.BEHAVIOUR_SEGMENTS_SQL),
    ("segment_insights", customers.segment_insights_job, customers.SEGMENT_INSIGHTS_SQL),
    ("audience_filter", marketing.audience_filter_job, marketing.AUDIENCE_FILTER_SQL),
    ("population_summary", marketing.population_summary_job, marketing.POPULATION_SUMMARY_SQL),
    ("customer_lifetime_value", marketing.customer_lifetime_value_job, marketing.CUSTOMER_LIFETIME_VALUE_SQL),
    ("build_daily_summary", warehouse.build_daily_summary_job, warehouse.BUILD_DAILY_SUMMARY_SQL),
    ("customers_by_city", warehouse.customers_by_city_job, warehouse.CUSTOMERS_BY_CITY_SQL),
    ("customer_history_load", history.customer_history_load_job, history.CUSTOMER_HISTORY_SQL),
    ("segment_revenue_history", history.segment_revenue_history_job, history.SEGMENT_REVENUE_HISTORY_SQL),
    ("incremental_sales_load", increments.incremental_sales_load_job, increments.INCREMENTAL_SALES_SQL),
    ("keyed_star_load", increments.keyed_star_load_job, increments.KEYED_STAR_SQL),
]


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))
    return a == b


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, data_root, name, job, sql):
    sf = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    for f in os.listdir(sf):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(sf, f)}')")
    expected_cur = con.execute(sql)
    cols = [d[0] for d in expected_cur.description]
    expected = sorted((tuple(_norm(v) for v in r) for r in expected_cur.fetchall()), key=str)
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in job(spark, sf).collect()), key=str)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert all(_same(x, y) for x, y in zip(g, e)), (g, e)
