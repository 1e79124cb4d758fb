import datetime as dt

import numpy as np
import pytest

from meridian.plans import quality
from meridian.plans.quality import (clean_titles, completeness_score, consistency_score,
                                    duplicate_report, histogram, uniqueness_score, validate_suite,
                                    validity_score)

TITLES = ", ".join(f"{c} string" for c in ["show_id", "type", "title", "director", "cast", "country",
                                           "date_added"]) + ", release_year int, " + \
    ", ".join(f"{c} string" for c in ["rating", "duration", "listed_in", "description"])


def _titles(spark):
    # Made-up catalogue rows for the test, with blank, padded and repeated entries.
    rows = [
        ("s1", "Movie", "  RIVER TOWN  ", None, None, "Norway, Chile", "March 1, 2020", 2010, "PG", "120 min", None, None),
        ("s2", "Movie", "anna's old clock", None, None, "  peru  ", "2020-03-01", 1800, "R", "0 min", None, None),
        ("s3", "TV Show", "", None, None, "Peru", "March 1, 2020", 2030, "TV-MA", "2 Seasons", None, None),
        ("s3", "TV Show", "", None, None, "Peru", "March 1, 2020", 2030, "TV-MA", "2 Seasons", None, None),
        ("x4", None, None, None, None, None, None, None, None, None, None, None),
    ]
    return spark.createDataFrame(rows, TITLES)


def test_clean_titles_known_answers(spark):
    got = {r["show_id"] + r["title_cleaned"].__str__(): r for r in clean_titles(_titles(spark), dt.datetime(2025, 1, 1)).collect()}
    a = got["s1River Town"]
    assert a["country_cleaned"] == "Chile, Norway" and a["release_year_validated"] == 2010
    assert a["content_age"] == 15 and a["duration_minutes"] == 120
    m = got["s2Anna'S Old Clock"]
    assert m["country_cleaned"] == "peru" and m["release_year_validated"] is None and m["duration_minutes"] is None
    assert m["content_age"] is None
    assert got["s3"]["duration_minutes"] is None and got["s3"]["release_year_validated"] is None


def test_scores(spark):
    t = _titles(spark)
    v = validity_score(t).first()
    assert v["type_pct"] == 80.0 and v["id_pct"] == 80.0 and v["title_pct"] == 40.0 and v["year_pct"] == 20.0
    u = uniqueness_score(t).first()
    assert u["id_pct"] == 80.0 and u["combo_pct"] == 80.0 and u["title_pct"] == 60.0
    c = completeness_score(t).first()
    assert 0 < c["score"] < 100
    k = consistency_score(t).first()
    assert k["date_pct"] == 75.0
    d = duplicate_report(t).first()
    assert d["duplicate_ids"] == 1 and d["duplicate_content_rows"] == 2


def test_histogram_edges(spark):
    df = spark.createDataFrame([(float(x),) for x in [0, 1, 2, 3, 29, 30, 30]] + [(None,)], "v double")
    rows = histogram(df, "v", 30).orderBy("bin").collect()
    assert len(rows) == 30 and rows[-1]["count"] == 3 and rows[0]["count"] == 1
    assert sum(r["count"] for r in rows) == 7
    same = histogram(spark.createDataFrame([(5.0,), (5.0,)], "v double"), "v", 30).collect()
    assert len(same) == 1 and same[0]["count"] == 2


def test_empty_and_null_titles_give_no_error(spark):
    empty = _titles(spark).limit(0)
    assert completeness_score(empty).first()["score"] is None
    nothing = spark.createDataFrame([(None,) * 12], TITLES)
    for titles in (empty, nothing):
        assert validate_suite(titles, dt.datetime(2025, 1, 1)).filter("rule = 'suite'").first()["success"] is False


def test_profile_by_group_matches_numpy(spark):
    rng = np.random.default_rng(2)
    # One group holds most rows, one is null, one has no value.
    rows = [("big", int(x), float(x) / 3) for x in rng.integers(0, 50, 400)] + [(None, 7, None), (None, 4, 1.5), ("none", None, float("nan"))]
    found = {(r.kind, r.column_name): r for r in quality.profile_by_group(spark.createDataFrame(rows, "kind string, n int, x double"), "kind").collect()}
    assert len(found) == 6
    for place, column in ((1, "n"), (2, "x")):
        for kind in ("big", None, "none"):
            values = np.array([r[place] for r in rows if r[0] == kind and r[place] is not None and r[place] == r[place]], float)
            row = found[kind, column]
            assert row.null_count == sum(r[0] == kind for r in rows) - len(values) and row.distinct_count == len(set(values))
            expected = (np.median(values), values.mean(), values.min(), values.max()) if len(values) else (None,) * 4
            assert (row.median, row.mean, row.min, row.max) == (expected if not len(values) else pytest.approx(expected))
