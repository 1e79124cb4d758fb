"""Toxicity, quality and page-text models: accuracy on rows that training never saw, and odd rows."""

import html
import re

import numpy as np
from pyspark.sql import functions as F

from meridian.llm import pages, quality_model, toxicity
from meridian.sources import read_table


def ranking(scores, truth):
    """Share of (1, 0) pairs in the right order."""
    order = np.argsort(np.argsort(scores))
    ones = truth == 1
    return (order[ones].sum() - ones.sum() * (ones.sum() - 1) / 2) / (ones.sum() * (~ones).sum())


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = (toxicity.score_documents(spark, folder).filter("held_out")
             .join(read_table(spark, folder, "labels"), "doc_id").toPandas())
    assert ranking(found.score.to_numpy(), found.toxic.to_numpy()) > 0.95
    assert ((found.predicted == found.toxic).mean()) > 0.97


def test_toxic_sentences_are_found(spark):
    # made-up texts: "grump" stands for an offending word
    rows = [(n, f"This is fine number {n}. " + ("You are a grump! " if n % 4 == 0 else "You are a friend! ") + "Bye.") for n in range(200)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    weights = toxicity.fit(documents, documents.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")))
    odd = spark.createDataFrame([(1, "Hello. What a grump you are. Bye", "x"), (2, None, "x"), (3, "", "x"), (4, "Hello " * 5000, "x")],
                                "doc_id long, text string, toxicity string")
    found = {r.doc_id: r for r in toxicity.score(odd, weights).collect()}
    assert found[1].toxicity > 0.3 and ["grump" in s for s in found[1].offending] == [True]
    assert [found[n].toxicity < 0.05 for n in (2, 3, 4)] == [True] * 3
    nothing = toxicity.fit(documents, documents.select("doc_id", F.lit(0).alias("toxic")))
    assert toxicity.score(odd, nothing).agg(F.max("toxicity")).first()[0] < 0.01


def test_toxic_words_do_not_depend_on_partitions(spark):
    # made-up texts: "grump" stands for an offending word, the others are as common in clean documents
    rows = [(n, f"word{'abcdefghijklmnopqrst'[n // 20 % 20]} " + ("grump" if n % 20 == 0 else "friend"), int(n % 20 == 0)) for n in range(2000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    few, many = (np.flatnonzero(toxicity.fit(documents.repartition(n), documents)[:-1]) for n in (1, 200))
    assert len(few) and few.tolist() == many.tolist()


def test_quality_without_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = quality_model.grade_documents(spark, folder).join(read_table(spark, folder, "labels"), "doc_id").toPandas()
    assert ranking(found.score.to_numpy(), found.quality.to_numpy()) > 0.97
    assert found.keep[found.quality == 1].mean() > 0.98


def test_quality_of_odd_texts(spark):
    rows = spark.createDataFrame([(1, None, 1), (2, "", 1), (3, "one", 1), (3, "one", 1)], "doc_id long, text string, quality int")
    weights = quality_model.fit(rows)
    assert [r.quality == 0 for r in quality_model.score(rows, weights).orderBy("doc_id").collect()] == [True, True, False, False]
    assert quality_model.score(rows.limit(0), quality_model.fit(rows.limit(0))).count() == 0


def test_vote_patterns_give_accuracies():
    make = np.random.default_rng(0)
    good = make.random(20_000) < 0.8
    votes = np.stack([np.where(good, make.random(len(good)) < 0.997, make.random(len(good)) > 0.5) for _ in quality_model.RULES], 1)
    patterns, which, counts = np.unique(quality_model._pattern(votes.astype(int)), return_inverse=True, return_counts=True)
    chance, _, share = quality_model.estimate_labels(patterns, counts)
    assert ((chance[which] > 0.5) == good).mean() > 0.95
    assert abs(share - 0.8) < 0.05


def test_accuracies_follow_the_votes_where_few_texts_are_bad():
    make, noticed = np.random.default_rng(1), np.array([0.9, 0.7, 0.5, 0.3, 0.6, 0.4])
    good = make.random(100_000) > 0.05
    votes = np.stack([np.where(good, make.random(len(good)) < 0.995, make.random(len(good)) > share) for share in noticed], 1)
    patterns, counts = np.unique(quality_model._pattern(votes.astype(int)), return_counts=True)
    _, accuracies, share = quality_model.estimate_labels(patterns, counts)
    assert np.abs(accuracies[:, 0] - noticed).max() < 0.06 and np.abs(accuracies[:, 1] - 0.995).max() < 0.002
    assert abs(share - 0.95) < 0.005


def test_page_elements_on_other_labelled_pages():
    model, right = pages.default_model(), []
    for page in pages.labelled_pages(150, seed=77):
        tree = pages.PageTree(page)
        below, above, _ = model.beliefs(tree)
        right += [(below[n] + above[n] > 0) == tree.labels[n] for n, _ in tree.texts]
    assert np.mean(right) > 0.93


def test_messages_give_exact_marginals():
    model, tree = pages.default_model(), pages.PageTree("<main><p>a</p><nav><p>b</p></nav></main>")
    own = [sum(model.weights.get(f, 0) for f in tree.features(n)) for n in range(len(tree.tags))]
    weights = {}
    for code in range(1 << len(own)):
        labels = [code >> n & 1 for n in range(len(own))]
        weights[code] = np.exp(sum(o * y for o, y in zip(own, labels)) + sum(
            model.pairs[labels[tree.parents[n]]][labels[n]] for n in range(1, len(own))))
    below, above, _ = model.beliefs(tree)
    for n in range(len(own)):
        share = sum(w for code, w in weights.items() if code >> n & 1) / sum(weights.values())
        assert abs(share - 1 / (1 + np.exp(-below[n] - above[n]))) < 1e-9


def test_page_text(spark, data_root):
    # a made-up page with the usual frames around its text
    page = """<html><head><title>T</title><script>if (a < b) "<p>no</p>"</script></head><body><header><nav><a>Home</a></nav></header>
      <div class="cookie-banner">We use cookies <button>OK</button></div><main><h1>Head&amp;line</h1><p>A <b>long</b> line,
      with&nbsp;an <a href=x>odd</a> space.<br>More<p>Unclosed &lt;b&gt;</p><div class="ad">Buy</div></main>
      <section id="comments"><article class="comment"><p>First!</p></article></section><footer>&copy; us</footer>"""
    rows = [(1, page, "x"), (2, None, "x"), (3, "", "x"), (4, "<nav><a>only</a></nav>", "x")]
    found = pages.main_text(spark.createDataFrame(rows, "page_id long, html string, text string")).orderBy("page_id").collect()
    assert [r.text for r in found] == ["Head&line\nA long line, with an odd space. More\nUnclosed <b>", "", "", ""]
    for row in pages.page_texts(spark, f"{data_root}/sf0.01").join(
            read_table(spark, f"{data_root}/sf0.01", "pages").select("page_id", "html"), "page_id").collect():
        article = re.search(r"<article>(.*?)</article>", row.html, re.S)[1]
        lines = (" ".join(html.unescape(re.sub("<[^>]*>", " ", x)).split()) for x in re.split("</?(?:p|h1)>", article))
        assert row.text == "\n".join(x for x in lines if x) and row.n_chars == len(row.text)
