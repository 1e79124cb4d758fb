import random

import numpy as np
from pyspark.sql import functions as F

from meridian.operators.ordered import (exact_quantiles, ntile_of, ordered_frame, running,
                                        with_row_number)


def _rows(n=300, keys=("hot", "a", "b", None), seed=7):
    rnd = random.Random(seed)
    # A third or more of the rows share one key, and values repeat.
    out = []
    for i in range(n):
        k = "hot" if i % 2 == 0 else rnd.choice(keys)
        out.append((i, k, rnd.choice([None, rnd.randint(0, 20)]) if i % 11 == 0 else rnd.randint(0, 20)))
    return out


def test_row_number_matches_python_sort(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id int, k string, v int")
    got = {r["id"]: r["_rn"] for r in with_row_number(df, [F.col("v").asc_nulls_last(), F.col("id").asc()],
                                                        keys=["k"]).collect()}
    for key in {r[1] for r in rows}:
        group = sorted([r for r in rows if r[1] == key], key=lambda r: (r[2] is None, r[2] or 0, r[0]))
        for pos, r in enumerate(group, start=1):
            assert got[r[0]] == pos


def test_ordered_frame_with_small_blocks_matches_brute_force(spark):
    rows = _rows(250)
    df = spark.createDataFrame(rows, "id int, k string, v int")
    ranked = with_row_number(df, [F.col("id").asc()], keys=["k"])
    out = ordered_frame(ranked, "_rn", ["k"], 4, {
        "avg5": lambda w: F.avg("v").over(w.rowsBetween(-4, 0)),
        "prev": lambda w: F.lag("v", 1).over(w),
    }, block_rows=6)
    got = {r["id"]: (r["avg5"], r["prev"]) for r in out.collect()}
    assert len(got) == len(rows)
    for key in {r[1] for r in rows}:
        group = sorted([r for r in rows if r[1] == key])
        for i, r in enumerate(group):
            window = [x[2] for x in group[max(0, i - 4):i + 1] if x[2] is not None]
            expect_avg = sum(window) / len(window) if window else None
            expect_prev = group[i - 1][2] if i > 0 else None
            avg, prev = got[r[0]]
            assert (avg is None and expect_avg is None) or abs(avg - expect_avg) < 1e-9
            assert prev == expect_prev


def test_running_max_and_sum_match_brute_force(spark):
    rows = _rows(200)
    df = spark.createDataFrame(rows, "id int, k string, v int")
    ranked = with_row_number(df, [F.col("id").asc()], keys=["k"])
    mx = running(ranked, "_rn", ["k"], "v", "max", "m", include_current=False, block_rows=5)
    sm = running(ranked, "_rn", ["k"], "v", "sum", "s", block_rows=5)
    got_m = {r["id"]: r["m"] for r in mx.collect()}
    got_s = {r["id"]: r["s"] for r in sm.collect()}
    for key in {r[1] for r in rows}:
        group = sorted([r for r in rows if r[1] == key])
        for i, r in enumerate(group):
            before = [x[2] for x in group[:i] if x[2] is not None]
            upto = [x[2] for x in group[:i + 1] if x[2] is not None]
            assert got_m[r[0]] == (max(before) if before else None)
            assert got_s[r[0]] == sum(upto)


def test_ntile_sizes(spark):
    for n in (1, 9, 10, 11, 25, 103):
        df = spark.range(1, n + 1).select(ntile_of(F.col("id"), F.lit(n), 10).alias("t"))
        sizes = [r["count"] for r in df.groupBy("t").count().orderBy("t").collect()]
        assert max(sizes) - min(sizes) <= 1
        assert sizes == sorted(sizes, reverse=True)


def test_exact_quantiles_match_numpy(spark):
    rnd = random.Random(3)
    values = [rnd.choice([1.0, 2.0, 2.0, 5.5, rnd.uniform(0, 100)]) for _ in range(157)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    got = exact_quantiles(df, "x", [0.2, 0.4, 0.6, 0.8])
    expect = np.percentile(values, [20, 40, 60, 80])
    assert np.allclose(got, expect)
