import datetime as dt
import json

from meridian.session import new_workspace
from meridian.streaming.ticks import (decode_ticks, on_time, relay_ticks, run_tick_monitor, run_tumbling, tick_running_stats, tick_sessions,
                                      tick_sliding, tick_tumbling)

MSG = "seq long, key string, value string, topic string, arrival_ts timestamp_ntz"
T0 = dt.datetime(2024, 3, 4, 9, 30)


def _msg(seq, sym, offset_s, price, pct=0.5, arrive_s=None):
    ts = T0 + dt.timedelta(seconds=offset_s)
    body = json.dumps({"symbol": sym, "timestamp": ts.isoformat(), "price": {"current": price, "change": 0.1,
                                                                            "changePercent": pct}})
    return (seq, sym, body, "stock-prices", T0 + dt.timedelta(seconds=arrive_s if arrive_s is not None else offset_s))


def test_decode_rejects_bad_messages(spark):
    # Made-up messages for the test: a copy, truncated JSON, a quoted price and an empty value.
    rows = [_msg(1, "QRTX", 0, 10.0), _msg(1, "QRTX", 0, 10.0), (2, "QRTX", '{"symbol": "QRTX"', "t", T0),
            (3, "QRTX", json.dumps({"symbol": "QRTX", "timestamp": "2024-03-04T09:30:00", "price": {"current": "1.5"}}),
             "t", T0), (4, None, "", "t", T0)]
    good, rejected = decode_ticks(spark.createDataFrame(rows, MSG))
    assert [r["seq"] for r in good.collect()] == [1]
    assert sorted(r["seq"] for r in rejected.collect()) == [2, 3, 4]


def test_session_gaps(spark):
    offsets = [0, 15.0, 30.9, 46.9, 62.4]
    rows = [_msg(i + 1, "QRTX", off, 10.0 + i) for i, off in enumerate(offsets)]
    good, _ = decode_ticks(spark.createDataFrame(rows, MSG))
    sessions = sorted(tick_sessions(good, block_rows=2).collect(), key=lambda r: r["session_start"])
    # Gaps 15.0 and 15.9 s stay in one session; 16.0 s starts a new one.
    assert [r["tick_count"] for r in sessions] == [3, 2]
    assert sessions[0]["duration_s"] == 30


def test_sliding_and_lateness_match_brute_force(spark):
    prices = [10, 11, 11, 9, 12, 13, 13, 8, 7, 15, 16, 14, 14]
    rows = [_msg(i + 1, "QRTX", i * 5, float(p)) for i, p in enumerate(prices)]
    rows.append(_msg(99, "QRTX", -7200, 50.0, arrive_s=100))  # two hours late: excluded
    good, _ = decode_ticks(spark.createDataFrame(rows, MSG))
    kept = on_time(good, block_rows=3)
    assert 99 not in [r["seq"] for r in kept.collect()]
    got = {r["seq"]: r for r in tick_sliding(kept, block_rows=9).collect()}
    for i in range(4, len(prices)):
        window = prices[max(0, i - 9):i + 1]
        r = got[i + 1]
        assert abs(r["moving_avg"] - sum(window) / len(window)) < 1e-9
        assert r["direction"] == ("UP" if prices[i] > prices[i - 1] else "DOWN")
    assert len(got) == len(prices) - 4


def test_tumbling_stream_equals_the_batch_form_after_stops(spark, tmp_path):
    source, root = str(tmp_path / "ticks.parquet"), new_workspace(spark, "tumbling-test")
    rows = [_msg(n, "AB"[n % 2], 400 * n, 10.0 + n % 7, pct=None if n % 3 else 0.5, arrive_s=400 * n) for n in range(60)]
    # Late ticks: one exactly an hour behind the greatest time before it, and one a second more.
    rows[30:30] = [_msg(100, "A", 400 * 29 - 3600, 99.0, arrive_s=400 * 29 + 1), _msg(101, "A", 400 * 29 - 3601, 1.0, arrive_s=400 * 29 + 2)]
    rows[45:45] = [_msg(102, "B", 0, 1.0, arrive_s=400 * 42 + 1), rows[40], (103, "B", "no tick", "t", T0)]
    for first, end in ((0, 30), (30, 31), (31, 47), (47, len(rows))):
        spark.createDataFrame(rows[first:end], MSG).coalesce(1).write.mode("append").parquet(source)
        found = run_tumbling(spark, source, root)
        whole = tick_tumbling(on_time(decode_ticks(spark.createDataFrame(rows[:end], MSG))[0]))
        assert sorted(map(str, found.collect())) == sorted(map(str, whole.select(*found.columns).collect()))
    assert sorted(map(str, run_tumbling(spark, source, root).collect())) == sorted(map(str, found.collect()))
    # tick 100 shares the window of tick 20 (price 16); the later ones are left out
    assert [(r.avg_price, r.price_range) for r in found.filter("tick_count > 1").collect()] == [((99 + 16) / 2, 83.0)]
    assert found.count() == 60


def _backlog(spark, path, files=4):
    """Ticks waiting in several files, the latest arrivals first and hours before the rest."""
    rows = [_msg(n, "AB"[n % 2], 1800 * n, 10.0 + n, arrive_s=1800 * n) for n in range(4 * files)]
    for n in reversed(range(files)):
        spark.createDataFrame(rows[4 * n:4 * n + 4], MSG).coalesce(1).write.mode("append").parquet(path)
    return decode_ticks(spark.createDataFrame(rows, MSG))[0]


def test_monitor_takes_a_backlog_of_files_in_one_batch(spark, tmp_path):
    source, root = str(tmp_path / "ticks.parquet"), new_workspace(spark, "backlog-test")
    whole = tick_running_stats(_backlog(spark, source))
    assert sorted(map(str, run_tick_monitor(spark, source, root).collect())) == sorted(map(str, whole.collect()))
    assert spark.read.parquet(f"{root}/ticks").select("batch").distinct().count() == 1


def test_tumbling_puts_a_backlog_in_order_of_arrival(spark, tmp_path):
    source = str(tmp_path / "ticks.parquet")
    whole = tick_tumbling(on_time(_backlog(spark, source)))
    found = run_tumbling(spark, source, new_workspace(spark, "backlog-test"))
    assert found.count() == 16 and sorted(map(str, found.collect())) == sorted(map(str, whole.select(*found.columns).collect()))


def test_relay_takes_a_backlog_of_files_in_one_batch(spark, tmp_path):
    source, root = str(tmp_path / "ticks.parquet"), new_workspace(spark, "backlog-test")
    whole = _backlog(spark, source)
    sent = relay_ticks(spark, source, root)
    assert sorted(map(tuple, sent.select("seq", "key", "ts", "price").collect())) == \
        sorted(map(tuple, whole.select("seq", "symbol", "ts", "price").collect()))
    assert spark.read.text(f"{root}/_checkpoints/topic/commits").select("_metadata.file_name").distinct().count() == 1
