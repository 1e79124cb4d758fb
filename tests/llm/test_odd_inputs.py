"""Inputs that once stopped an operator or lost rows; all are made up."""

from pyspark.sql import functions as F

from meridian.llm import pages, vector_search


def test_vectors_with_negative_ids_and_other_lengths(spark):
    rows = [(-7, [9.0, 9.0]), (-1, [8.0, 8.0]), (0, [1.0, 1.0]), (3, [2.0, 2.0]), (4, [5.0]), (5, [7.0, 7.0, 7.0])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = vector_search.top_k(frame, F.col("vec_id") == 0, 2).collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in found] == [(1, -7, 18), (2, -1, 16)]
    assert vector_search.top_k(frame.limit(0), F.lit(True), 2).count() == 0


def test_pages_with_foreign_labels_and_sections(spark):
    html = '<article data-content="More"><p>One two three.</p><![foo[x]]><p>Four.</p></article>'
    frame = spark.createDataFrame([(1, html), (2, html), (3, "<![if !IE]><p>Five</p>")], "page_id long, html string")
    texts = {r.page_id: r.text for r in pages.main_text(frame).collect()}
    assert texts[1] == texts[2] == "One two three.\nFour." and 3 in texts
    assert pages.main_text(frame.limit(0)).count() == 0
