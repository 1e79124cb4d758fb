"""Column expressions shared by the jobs. All are native Catalyst expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text patterns. Java's `$` also matches before a final newline, so `\z` anchors the end.
INT_TEXT = r"^[0-9]+\z"
DECIMAL_TEXT = r"^[0-9]+\.?[0-9]*\z"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
SIGNED_NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_match(c: str | Column, pattern: str) -> Column:
    """True when the whole text matches; NULL text gives NULL."""
    return col(c).rlike(pattern)


def guarded_int(c: str | Column, pattern: str = INT_TEXT) -> Column:
    """Integer when the text passes the guard pattern, else NULL."""
    c = col(c)
    return F.when(c.rlike(pattern), c.try_cast("int"))


def guarded_decimal(c: str | Column, precision: int = 10, scale: int = 2,
                    pattern: str = DECIMAL_TEXT) -> Column:
    """Decimal when the text passes the guard pattern, else NULL."""
    c = col(c)
    return F.when(c.rlike(pattern), c.try_cast(f"decimal({precision},{scale})"))


def guarded_iso_date(c: str | Column) -> Column:
    """Date for `yyyy-MM-dd` text naming a real calendar day, else NULL."""
    c = col(c)
    return F.when(c.rlike(ISO_DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs and newlines too, unlike `trim`)."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+\z", "")


def title_case(c: str | Column) -> Column:
    """Upper-case each letter that starts the text or follows a non-letter; lower-case the rest.

    `initcap` only splits on spaces; this splits into letter and non-letter runs, so
    "marvel's" becomes "Marvel'S".
    """
    runs = F.regexp_extract_all(col(c), F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(r.rlike(r"^\p{L}"),
                         F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
        .otherwise(r),
    )
    return F.when(col(c).isNotNull(), F.array_join(cased, ""))


def nan_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(~F.isnan(c), c)


def safe_div(num: Column, den: Column) -> Column:
    """Division that yields NULL for a NULL or zero divisor."""
    return F.try_divide(num, F.when(den != 0, den))


def row_sum(cols: list[str]) -> Column:
    """Sum across columns, skipping NULLs; 0 when all are NULL."""
    return F.aggregate(F.array_compact(F.array(*[F.col(c) for c in cols])), F.lit(0).cast("long"),
                       lambda acc, x: acc + x)


def row_mean(cols: list[str]) -> Column:
    """Mean across columns over non-NULL values; NULL when all are NULL."""
    arr = F.array_compact(F.array(*[F.col(c).cast("double") for c in cols]))
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(arr) > 0, total / F.size(arr))


def first_match(pairs: list[tuple[Column, object]], default: object = None) -> Column:
    """CASE WHEN ... in order; the first true condition wins."""
    expr = None
    for cond, value in pairs:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    if default is not None:
        d = default if isinstance(default, Column) else F.lit(default)
        expr = expr.otherwise(d)
    return expr
