"""The stages keep the documents' columns and act on what the stage before kept."""

import corpus_pipeline
from meridian.llm.graphs import saved
from meridian.session import new_workspace
from meridian.sources import read_table


def test_stages(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = read_table(spark, folder, "documents")
    columns, kept = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = saved(stage(spark, docs, folder), new_workspace(spark, "stage"))
        kept.append(docs.count())
        assert docs.columns == columns or name == corpus_pipeline.STAGES[-1][0]
    assert kept == sorted(kept, reverse=True) and kept[-1] > 0.7 * kept[0]
    assert docs.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]


def test_row_given_twice_stays_once(spark):
    text, other = (" ".join(f"{letter}{n}" for n in range(30)) for letter in "ab")
    docs = spark.createDataFrame([(1, text), (1, text), (1, other), (2, text), (3, "short")], "doc_id long, text string")
    left = corpus_pipeline.cut_repeats(spark, corpus_pipeline.keep_one_of_similar(spark, docs, ""), "")
    assert sorted(map(tuple, left.collect())) == [(1, text), (1, other), (3, "short")]


def test_documents_without_similar_ones_are_not_moved(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    rows = [(n, " ".join(f"w{n}-{k}" for k in range(9))) for n in range(40)]
    docs = saved(spark.createDataFrame([*rows, (40, rows[0][1])], "doc_id long, text string").coalesce(1), new_workspace(spark, "docs"))
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        left = corpus_pipeline.keep_one_of_similar(spark, docs, "")
        places = left.select("doc_id", corpus_pipeline.F.spark_partition_id().alias("place")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted(r.doc_id for r in places) == list(range(40))
    assert len({r.place for r in places}) == 1


def test_documents_without_an_id_stay(spark):
    rows = [(None, "one two three"), (None, "four five six"), (1, "seven eight"), (1, "seven eight"), (2, "seven eight")]
    left = corpus_pipeline.keep_one_of_similar(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r.text for r in left.collect()) == ["four five six", "one two three", "seven eight"]


def test_columns_of_the_same_names_and_empty_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    names = {"toxicity": "high", "offending": 1, "n_words": "many", "n_removed": None, "linked": True}
    docs = read_table(spark, folder, "documents").withColumns({n: corpus_pipeline.F.lit(v).cast("string") for n, v in names.items()})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder)
        assert left.dtypes == docs.dtypes and stage(spark, docs.limit(0), folder).count() == 0
        row = left.first()
        assert (row.toxicity, row.n_words, row.n_removed) == ("high", "many", None)


def test_benchmark_items_in_documents_without_an_id(spark, data_root):
    folder = f"{data_root}/sf0.001"
    item = read_table(spark, folder, "benchmark").first().text
    docs = spark.createDataFrame([(None, f"before {item} after"), (1, "clean text"), (1, item), (None, "clean")], "doc_id long, text string")
    assert sorted(r.text for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, folder).collect()) == ["clean", "clean text"]
