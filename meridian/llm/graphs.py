"""Helpers for links between many items: connected components, and set filters of a fixed size."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILTER_BITS = 25


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Hand whole texts to Python in batches of few rows, so that long ones fit in memory; applies to actions inside."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def tidy(task: Callable) -> Callable:
    """Make a function for mapInArrow give its freed memory back to the system at the end.

    Python workers live on and serve later tasks, and several idle ones can share an executor with the working ones.
    """
    @wraps(task)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # in glibc only
        if trim:
            trim(0)
    return run


def saved(frame: DataFrame, path: str) -> DataFrame:
    """Write a frame to shared storage and read it back, so that nothing before it runs again."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def components(links: DataFrame, folder: str) -> DataFrame:
    """item and component (its smallest item) of every item in ``links`` (a, b), which may repeat.

    Each round takes the smallest label among an item's neighbours and then follows labels one step, so long chains
    shrink quickly. Labels are written to ``folder`` after every round.
    """
    both = saved(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(),
                 f"{folder}/links")
    labels = saved(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("label")), f"{folder}/labels-0")
    turn = 0
    while True:
        turn += 1
        near = (both.join(labels.withColumnRenamed("a", "b"), "b").groupBy("a").agg(F.min("label").alias("near")))
        lower = labels.join(near, "a").select("a", F.least("label", "near").alias("next"), "label")
        jump = lower.select(F.col("a").alias("next"), F.col("next").alias("far"))
        new = saved(lower.join(jump, "next", "left").select(
            "a", F.least("next", F.coalesce("far", "next")).alias("label"), F.col("label").alias("old")), f"{folder}/labels-{turn}")
        labels = new.select("a", "label")
        if new.filter(F.col("label") != F.col("old")).isEmpty():
            return labels.select(F.col("a").alias("item"), F.col("label").alias("component"))


class SetFilter:
    """A test of long values that is true for every item of a one-column frame and for few others.

    It is a bit set of 2^FILTER_BITS bits whatever the number of items, joined from at most 16 tasks. ``key`` may make the
    values from several columns.
    """

    def __init__(self, items: DataFrame, key: Callable[[pa.RecordBatch], np.ndarray] = lambda batch: batch.column(0).to_numpy()):
        def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = np.zeros(1 << FILTER_BITS, bool)
            for batch in batches:
                found[filter_slot(key(batch))] = True
            yield pa.RecordBatch.from_arrays([pa.array([np.packbits(found).tobytes()], pa.binary())], ["bits"])

        whole = np.zeros(1 << FILTER_BITS - 3, np.uint8)
        for row in items.coalesce(16).mapInArrow(mark, "bits binary").toLocalIterator():
            whole |= np.frombuffer(row.bits, np.uint8)
        self.bits = items.sparkSession.sparkContext.broadcast(whole)

    def __call__(self, column: Column) -> Column:
        bits = self.bits

        @F.pandas_udf("boolean")
        def among(values: pd.Series) -> pd.Series:
            return pd.Series(in_filter(bits.value, values.to_numpy(np.int64)))
        return among(column)


def in_filter(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    slot = filter_slot(values)
    return (bits[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1).astype(bool)


def filter_slot(values: np.ndarray) -> np.ndarray:
    mixed = values.astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
