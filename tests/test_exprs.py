from pyspark.sql import functions as F

from meridian.functions.exprs import (guarded_decimal, guarded_int, guarded_iso_date, row_mean,
                                      row_sum, strip_ws, title_case)


def test_title_case_known_answers(spark):
    rows = [("  RIVER TOWN  ",), ("anna's old clock",), ("",), (None,), ("état civil",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(title_case(strip_ws("t"))).collect()]
    assert got == ["River Town", "Anna'S Old Clock", "", None, "État Civil"]


def test_strip_removes_tabs_and_newlines(spark):
    df = spark.createDataFrame([("\t peru \n",)], "t string")
    assert df.select(strip_ws("t")).first()[0] == "peru"


def test_guarded_casts(spark):
    rows = [("2024-02-29", "3", "12.50"), ("2023-02-29", "3.0", "$12.99"), ("2024-13-45", "-1", "1e3"),
            (" 2024-01-01", "two", "12,99"), ("2024-01-01\n", "7\n", "12."), (None, None, None)]
    df = spark.createDataFrame(rows, "d string, q string, p string")
    got = df.select(guarded_iso_date("d").cast("string"), guarded_int("q"),
                    guarded_decimal("p").cast("string")).collect()
    assert [tuple(r) for r in got] == [
        ("2024-02-29", 3, "12.50"), (None, None, None), (None, None, None),
        (None, None, None), (None, None, "12.00"), (None, None, None)]


def test_row_sum_and_mean_skip_nulls(spark):
    df = spark.createDataFrame([(1, None, 3), (None, None, None)], "a int, b int, c int")
    got = df.select(row_sum(["a", "b", "c"]), row_mean(["a", "b", "c"])).collect()
    assert tuple(got[0]) == (4, 2.0)
    assert tuple(got[1]) == (0, None)
