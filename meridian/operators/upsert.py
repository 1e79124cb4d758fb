"""Keyed inserts and upserts for tables stored as Parquet folders (which have no MERGE).

A new version is always written to a new path; the path being read is never overwritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def insert_if_absent(target: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """ON CONFLICT DO NOTHING: rows of `new` whose key is absent from `target` are appended."""
    fresh = new.join(target.select(*keys).distinct(), list(keys), "left_anti")
    return target.unionByName(fresh, allowMissingColumns=True)


def upsert(target: DataFrame, new: DataFrame, keys: Sequence[str], as_of: Column,
           created: str = "created_at", updated: str = "updated_at") -> DataFrame:
    """Matched keys take the new values and `updated = as_of` but keep `created`; new keys get
    both set to `as_of`; unmatched old rows stay."""
    value_cols = [c for c in new.columns if c not in keys]
    old = target.select(*keys, F.col(created).alias("_old_created"), F.lit(True).alias("_old"))
    merged = new.join(old, list(keys), "left")
    fresh = merged.select(
        *keys, *value_cols,
        F.when(F.col("_old"), F.col("_old_created")).otherwise(as_of).alias(created),
        as_of.alias(updated))
    kept = target.join(new.select(*keys), list(keys), "left_anti")
    return kept.unionByName(fresh, allowMissingColumns=True)


def replace_by_key(target: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of `new` replace whole rows of `target` with the same key; others are kept."""
    kept = target.join(new.select(*keys).distinct(), list(keys), "left_anti")
    return kept.unionByName(new, allowMissingColumns=True)


def next_keys(df: DataFrame, order: Sequence[str], start: Column | int, name: str) -> DataFrame:
    """Deterministic surrogate keys: `start` plus the row number in `order` (ids are unique)."""
    from meridian.operators.ordered import with_row_number

    numbered = with_row_number(df, [F.col(c).asc_nulls_first() for c in order], name="_k_rn")
    base = start if isinstance(start, Column) else F.lit(start)
    return numbered.withColumn(name, (base + F.col("_k_rn")).cast("long")).drop("_k_rn")


def offset_keys(df: DataFrame, start: int, name: str, folder: str) -> DataFrame:
    """Distinct keys from `start` upwards without gaps and without a sort: each partition of `df` gets a range of its own.

    Rows are written to `folder` with their place first, so a task that runs again later cannot give other keys.
    """
    df.withColumn("_place", F.monotonically_increasing_id()).write.parquet(folder)
    placed = df.sparkSession.read.parquet(folder).withColumn("_part", F.shiftright("_place", 33))
    sizes = placed.groupBy("_part").count()
    # one row per partition of the written rows
    before = F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    key = F.lit(start) + F.col("_before") + F.col("_place").bitwiseAND((1 << 33) - 1)
    return placed.join(offsets, "_part").withColumn(name, key.cast("long")).drop("_part", "_place", "_before")


__all__ = ["insert_if_absent", "upsert", "replace_by_key", "next_keys", "offset_keys"]
