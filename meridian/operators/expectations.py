"""Expectations that any table can be put to: each rule reports what it observed and whether that is good enough.

``check(table, rules)`` runs all rules of a table in one aggregate; only uniqueness needs a grouped count of its own.
Rules about values ignore NULLs; where a column has no other value, the observed value is NULL and the rule holds.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Expectation:
    """A rule, the column it is about (if any), its observed value as an aggregate, and the bounds of that value."""

    rule: str
    column: str | None
    observed: Column | None  # None: the share of values that occur once
    low: float
    high: float = float("inf")
    empty_holds: bool = True


def _share(rule: str, column: str, good: Column, mostly: float) -> Expectation:
    value = F.col(f"`{column}`")
    met = F.count_if(value.isNotNull() & F.coalesce(good, F.lit(False)))
    return Expectation(rule, column, F.try_divide(met, F.count(value)), mostly)


def expect_row_count(low: int, high: int) -> Expectation:
    return Expectation("row_count", None, F.count(F.lit(1)), low, high)


def expect_columns(table: DataFrame, names: Sequence[str]) -> Expectation:
    """The table has exactly these columns in this order."""
    return Expectation("columns", None, F.max(F.lit(1)) * 0 + float(table.columns == list(names)), 1)


def expect_unique(column: str, mostly: float = 1.0) -> Expectation:
    return Expectation("unique", column, None, mostly)


def expect_not_null(column: str, mostly: float = 1.0) -> Expectation:
    return Expectation("not_null", column, F.try_divide(F.count(F.col(f"`{column}`")), F.count(F.lit(1))), mostly, empty_holds=False)


def expect_in_set(column: str, values: Iterable, mostly: float = 1.0) -> Expectation:
    return _share("in_set", column, F.col(f"`{column}`").isin(*values), mostly)


def expect_between(column: str, low, high, mostly: float = 1.0) -> Expectation:
    return _share("between", column, F.col(f"`{column}`").between(low, high), mostly)


def expect_match(column: str, pattern: str, mostly: float = 1.0) -> Expectation:
    return _share("match", column, F.col(f"`{column}`").rlike(pattern), mostly)


def expect_not_match(column: str, pattern: str, mostly: float = 1.0) -> Expectation:
    return _share("not_match", column, ~F.col(f"`{column}`").rlike(pattern), mostly)


def expect_mean_between(column: str, low: float, high: float) -> Expectation:
    return Expectation("mean_between", column, F.avg(F.col(f"`{column}`")), low, high)


def expect_length_between(column: str, low: int, high: int, mostly: float = 1.0) -> Expectation:
    return _share("length_between", column, F.length(F.col(f"`{column}`")).between(low, high), mostly)


def check(table: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """rule, column_name ('*' for rules about the table), observed and success, one row per rule."""
    one = table.agg(F.count(F.lit(1)).alias("_rows"), *(
        r.observed.cast("double").alias(f"o{n}") for n, r in enumerate(rules) if r.observed is not None))
    for n, rule in enumerate(rules):
        if rule.observed is None:
            value = F.col(f"`{rule.column}`")
            single = table.filter(value.isNotNull()).groupBy(value.alias("_v")).count().agg(
                F.try_divide(F.count_if(F.col("count") == 1), F.sum("count")).cast("double").alias("_u"))
            one = one.withColumn(f"o{n}", single.scalar())
    rows = [F.struct(F.lit(r.rule).alias("rule"), F.lit(r.column or "*").alias("column_name"), F.col(f"o{n}").alias("observed"),
                     F.coalesce(F.col(f"o{n}").between(r.low, r.high), F.lit(r.empty_holds)).alias("success"))
            for n, r in enumerate(rules)]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
