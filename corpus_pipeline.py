"""The corpus pipeline: stages that turn raw documents into encoded training text.

Each stage gets all documents that the one before it kept and returns those that it keeps, with the same columns. Its
result is written to shared storage before the next stage reads it. The last stage returns token ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm import bpe, decontamination, repeats, similar, toxicity
from meridian.llm.graphs import SetFilter, saved
from meridian.session import new_workspace
from meridian.sources import read_table


def _apart(docs: DataFrame, names: set[str], stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run a stage that adds columns of these names without losing columns of ``docs`` that have them already."""
    own = {c: f"_own_{c}" for c in docs.columns if c in names}
    return stage(docs.withColumnsRenamed(own)).select(*(F.col(f"`{own.get(c, c)}`").alias(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored below 0.3 by a model learnt from the labels, held-out documents aside."""
    labels = read_table(spark, sf_dir, "labels").filter(~toxicity.held_out_rows())
    weights = toxicity.fit(docs, labels)
    return _apart(docs, {"toxicity", "offending"}, lambda own: toxicity.score(own, weights).filter("toxicity < 0.3"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of similar documents the one with the smallest id; a row given several times stays once.

    Documents without an id can't be told apart by it, so they all stay.
    """
    known, unknown = docs.filter("doc_id is not null"), docs.filter("doc_id is null")
    groups = saved(similar.similar_documents(known), new_workspace(spark, "groups"))
    several = groups.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    # only these need a look at their group, so the other texts stay where they are
    careful = SetFilter(groups.filter("doc_id <> component_id").select("doc_id").union(several))
    among = careful(F.coalesce(F.col("doc_id").cast("long"), F.lit(0)))
    first = known.filter(among).join(groups.filter("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")
    kept = known.filter(~among).unionByName(first.dropDuplicates(["doc_id", "text"]))
    return kept.unionByName(unknown).select(*(F.col(f"`{c}`") for c in docs.columns))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that occurred earlier; those of which nothing stays are dropped."""
    spans = repeats.repeated_spans(docs)
    length = {"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return _apart(docs, {"n_words", "n_removed"}, lambda own: repeats.remove_spans(own, spans).filter(
        "n_removed = 0 or n_removed < n_words").withColumns(length))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item. Texts are told apart by their hash, as ids may be missing or repeated."""
    text = F.xxhash64("text")
    leaks = decontamination.find_items(docs.select(text.alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct().withColumnRenamed("doc_id", "_leak"), text == F.col("_leak"), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with digests of the ids and of the text decoded from them."""
    return bpe.digests(docs, bpe.vocabulary_path())


STAGES = [("toxicity", drop_toxic), ("similar documents", keep_one_of_similar), ("repeated passages", cut_repeats),
          ("benchmark leaks", drop_benchmark_leaks), ("token ids", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each on the written result of the one before."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = saved(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
