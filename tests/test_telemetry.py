import datetime as dt

from meridian.plans.telemetry import api_alerts, api_health, failure_streaks, log_summary

CALLS = "api_name string, called_at timestamp, response_time double, status_code int, success boolean, " \
        "error_message string, data_quality_score double"
T0 = dt.datetime(2024, 6, 3, 14, 10)


def _call(i, ok, api="stats_api", seconds=60):
    return (api, T0 + dt.timedelta(seconds=seconds * i), 0.2, 200 if ok else 503, ok, None if ok else "boom", 0.9)


def test_health_ten_successes_then_three_failures(spark):
    rows = [_call(i, True) for i in range(10)] + [_call(10 + i, False) for i in range(3)] + \
        [("other_api", dt.datetime(2024, 6, 1), 0.1, 200, True, None, 1.0)]
    h = {r["api_name"]: r for r in api_health(spark.createDataFrame(rows, CALLS), dt.datetime(2024, 6, 3, 15)).collect()}
    assert abs(h["stats_api"]["success_rate"] - 10 / 13) < 1e-12
    assert h["stats_api"]["status"] == "unhealthy" and h["other_api"]["status"] == "unknown"
    assert h["stats_api"]["overall"] == "DEGRADED"


def test_breaker_opens_on_fifth_of_seven_failures(spark):
    rows = [_call(0, True)] + [_call(1 + i, False) for i in range(7)] + [_call(8, True)]
    streaks = failure_streaks(spark.createDataFrame(rows, CALLS)).collect()
    assert len(streaks) == 1
    s = streaks[0]
    assert s["run_length"] == 7 and s["opened_at"] == T0 + dt.timedelta(seconds=60 * 5)


def test_alerts_match_brute_force(spark):
    # Calls every 70 s across an hour boundary, every fourth one failing.
    rows = [_call(i, i % 4 != 0, seconds=70) for i in range(80)]
    got = sorted((r["called_at"], r["alert"]) for r in api_alerts(spark.createDataFrame(rows, CALLS)).collect())
    expect = []
    for _, t, *_ in rows:
        frame = [r for r in rows if t - dt.timedelta(minutes=10) < r[1] <= t]
        if len(frame) >= 5 and sum(1 for r in frame if not r[4]) / len(frame) > 0.1:
            expect.append((t, "HIGH_ERROR_RATE"))
    assert got == sorted(expect)


def test_log_summary(spark):
    # Made-up log lines for the test, including a blank line and a tab-separated entry.
    rows = [("a.log", 1, "2025-01-13 00:00:01 INFO start"), ("a.log", 2, ""),
            ("a.log", 3, "2025-01-13\t00:00:02\tERROR failed ERRORS"), ("a.log", 4, "  at frame")]
    r = log_summary(spark.createDataFrame(rows, "file_name string, line_no long, value string")).first()
    assert r["line_count"] == 4 and r["error_lines"] == 1
    assert r["level_counts"] == {"INFO": 1, "": 2, "ERROR": 1}
    assert r["first_stamp"] == "2025-01-13 00:00:01" and r["last_stamp"] == "at frame"
