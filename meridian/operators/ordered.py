"""Row numbers, row frames and running aggregates over a global (or per-key) order, without
gathering the whole order, or one hot key, into a single task.

A plain ``Window.orderBy(...)`` with no partition key, or one whose key holds a large share of the
rows, runs in one task. Here the order is split instead:

1. ``with_row_number`` range-partitions on (keys, order), sorts within partitions, takes each
   row's position inside its partition from ``monotonically_increasing_id`` and adds the counts of
   earlier partitions (a table with one row per partition and key, joined back).
2. ``ordered_frame`` cuts each key's rows into blocks of ``block_rows`` consecutive row numbers and
   copies the last ``preceding`` rows of every block into the next one, so an n-row frame can be
   evaluated by an ordinary window partitioned by (keys, block). Blocks have bounded size.
3. ``running`` combines per-block totals (a small table) with in-block running values for frames
   that start at the first row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pyspark import StorageLevel

from meridian.session import checkpoint_root

# Rows per block for running totals (`running`): the per-block totals are combined in one ordered
# pass per key, so blocks are large.
DEFAULT_BLOCK_ROWS = 1 << 20
# Rows per block for bounded frames (`ordered_frame`): blocks only copy the `preceding` rows of the
# block before, so small blocks cost little and spread one key's order over more tasks.
FRAME_BLOCK_ROWS = 1 << 16

_PART = "_ord_part"
_POS = "_ord_pos"
_BLK = "_ord_blk"
_CTX = "_ord_ctx"


def with_row_number(df: DataFrame, order: Sequence[Column], keys: Sequence[str] = (),
                    name: str = "_rn") -> DataFrame:
    """Add `name`: the 1-based row number within `keys` in `order` (ties in `order` are open).

    Range partitioning spreads one key's rows over several partitions, so a key holding a third
    of the data still splits across tasks. The partition id and in-partition position are
    materialised once (a reliable checkpoint in the shared checkpoint folder) before the
    per-partition counts are taken, so the counts and the rows always describe the same layout,
    and a lost executor does not replay the ranking.

    Range partitioning first runs a sampling job over its whole input and then the shuffle over it
    again. The input is persisted (memory, spilling to disk) for the span of the two, so scans and
    joins upstream of the ranking run once.
    """
    key_cols = [F.col(k) for k in keys]
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ranged = (source.repartitionByRange(*key_cols, *order)
                  .sortWithinPartitions(*key_cols, *order)
                  .withColumn(_PART, F.spark_partition_id())
                  .withColumn(_POS, F.monotonically_increasing_id()
                              - F.shiftleft(F.col(_PART).cast("long"), 33)))
        ranged = checkpointed(ranged)
    finally:
        source.unpersist()
    runs = ranged.groupBy(_PART, *keys).agg(F.count(F.lit(1)).alias("_run_n"),
                                            F.min(_POS).alias("_run_first"))
    before = Window.partitionBy(*keys).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_run_offset", F.coalesce(F.sum("_run_n").over(before), F.lit(0)))
    runs = runs.select(F.col(_PART).alias("_r_part"), *[F.col(k).alias(f"_r_{k}") for k in keys],
                       "_run_first", "_run_offset")
    cond = ranged[_PART] == runs["_r_part"]
    for k in keys:
        cond = cond & ranged[k].eqNullSafe(runs[f"_r_{k}"])
    joined = ranged.join(runs, cond, "inner")
    out = joined.withColumn(name, (F.col("_run_offset") + F.col(_POS) - F.col("_run_first") + 1)
                            .cast("long"))
    return out.drop(_PART, _POS, "_r_part", "_run_first", "_run_offset", *[f"_r_{k}" for k in keys])


def checkpointed(df: DataFrame) -> DataFrame:
    """Reliable checkpoint in the session's shared checkpoint folder, computing `df` once: it is
    persisted only while the checkpoint files are written."""
    checkpoint_root(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()


def ordered_frame(df: DataFrame, rn: str, keys: Sequence[str], preceding: int,
                  columns: dict[str, Callable[[WindowSpec], Column]],
                  block_rows: int = FRAME_BLOCK_ROWS) -> DataFrame:
    """Evaluate window expressions whose frames reach at most `preceding` rows back.

    `columns` maps an output name to a function of the window spec (partitioned by keys and block,
    ordered by `rn`), e.g. ``lambda w: F.avg("x").over(w.rowsBetween(-6, 0))``.
    """
    if block_rows < max(preceding, 1):
        raise ValueError("block_rows must be at least the frame length")
    blk = F.floor((F.col(rn) - 1) / F.lit(block_rows)).cast("long")
    base = df.withColumn(_BLK, blk).withColumn(_CTX, F.lit(False))
    if preceding > 0:
        tail = (base.filter(((F.col(rn) - 1) % F.lit(block_rows)) >= block_rows - preceding)
                .withColumn(_BLK, F.col(_BLK) + 1).withColumn(_CTX, F.lit(True)))
        base = base.unionByName(tail)
    spec = Window.partitionBy(*keys, _BLK).orderBy(F.col(rn))
    out = base.select("*", *[fn(spec).alias(name) for name, fn in columns.items()])
    return out.filter(~F.col(_CTX)).drop(_BLK, _CTX)


def running(df: DataFrame, rn: str, keys: Sequence[str], value: str, how: str, name: str,
            include_current: bool = True, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Running `how` ('max', 'min', 'sum' or 'count') of `value` from the first row of each key.

    With `include_current` False the frame stops at the preceding row (NULL at the first row).
    """
    aggs = {"max": F.max, "min": F.min, "sum": F.sum, "count": F.count}
    combine = {"max": F.greatest, "min": F.least}
    agg = aggs[how]
    blk = F.floor((F.col(rn) - 1) / F.lit(block_rows)).cast("long")
    blocked = df.withColumn(_BLK, blk)
    totals = blocked.groupBy(*keys, _BLK).agg(agg(value).alias("_blk_val"))
    prior = Window.partitionBy(*keys).orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*[F.col(k).alias(f"_t_{k}") for k in keys], F.col(_BLK).alias("_t_blk"),
                           agg("_blk_val").over(prior).alias("_before"))
    end = 0 if include_current else -1
    inner = Window.partitionBy(*keys, _BLK).orderBy(F.col(rn)).rowsBetween(Window.unboundedPreceding, end)
    withinner = blocked.withColumn("_inner", agg(value).over(inner))
    cond = withinner[_BLK] == totals["_t_blk"]
    for k in keys:
        cond = cond & withinner[k].eqNullSafe(totals[f"_t_{k}"])
    j = withinner.join(totals, cond, "left")
    if how in combine:
        result = combine[how](F.col("_before"), F.col("_inner"))
    else:
        result = F.coalesce(F.col("_before"), F.lit(0)) + F.coalesce(F.col("_inner"), F.lit(0))
    return (j.withColumn(name, result)
            .drop(_BLK, "_inner", "_before", "_t_blk", *[f"_t_{k}" for k in keys]))


def ntile_of(position: Column, total: Column, buckets: int) -> Column:
    """NTILE(buckets) for a 1-based position among `total` rows: sizes differ by at most one,
    larger buckets first."""
    q = F.floor(total / buckets)
    rem = total - q * buckets
    big = rem * (q + 1)
    return F.when(position <= big, F.floor((position - 1) / (q + 1)) + 1) \
        .otherwise(rem + F.floor((position - big - 1) / q) + 1).cast("int")


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float]) -> list[float | None]:
    """Quantiles with linear interpolation between order statistics (numpy's default method).

    Rows are counted per distinct value before they are ordered, so a value that many rows share costs no
    more than any other. Only the order statistics the interpolation needs (at most two per probability)
    reach the driver.
    """
    vals = df.select(F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    ranked = with_row_number(vals.groupBy("_v").agg(F.count(F.lit(1)).alias("_n")), [F.col("_v").asc()], name="_q_rn")
    n = ranked.agg(F.sum("_n")).first()[0]  # reads the ranking's checkpoint, not `df` again
    if not n:
        return [None for _ in probs]
    wanted = set()
    plan = []
    for p in probs:
        h = (n - 1) * p
        lo = int(h // 1)
        hi = min(lo + 1, n - 1)
        plan.append((lo, hi, h - lo))
        wanted.update({lo + 1, hi + 1})
    counted = running(ranked, "_q_rn", [], "_n", "sum", "_less", include_current=False)
    before = F.coalesce("_less", F.lit(0))
    places = F.filter(F.lit(sorted(wanted)), lambda k: (k > before) & (k <= before + F.col("_n")))
    got = {k: r["_v"] for r in counted.select("_v", places.alias("_k")).filter(F.size("_k") > 0).collect() for k in r["_k"]}
    out = []
    for lo, hi, t in plan:
        a, b = got[lo + 1], got[hi + 1]
        out.append(b - (b - a) * (1 - t) if t >= 0.5 else a + (b - a) * t)
    return out


def group_quantile(df: DataFrame, keys: Sequence[str], value: str, prob: float, name: str) -> DataFrame:
    """Per group, the quantile of `value` as `exact_quantiles` defines it; groups without a value have no row.

    Unlike `percentile`, which holds a group's values in one task, it counts rows per distinct value and runs the counts up
    in value order, so a group with most of the rows is spread over many tasks.
    """
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    ranked = with_row_number(vals.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_n")), [F.col("_v").asc()], keys, "_q_rn")
    totals = ranked.groupBy(*[F.col(k).alias(f"_g_{k}") for k in keys]).agg(F.sum("_n").alias("_all"))
    counted = running(ranked, "_q_rn", keys, "_n", "sum", "_upto")
    same = F.lit(True)
    for k in keys:
        same = same & counted[k].eqNullSafe(totals[f"_g_{k}"])
    place = (F.col("_all") - 1) * F.lit(prob)

    def at(position: Column) -> Column:
        return F.max(F.when((position >= F.col("_upto") - F.col("_n")) & (position < F.col("_upto")), F.col("_v")))

    return (counted.join(totals, same).groupBy(*keys)
            .agg(at(F.floor(place)).alias("_a"), at(F.ceil(place)).alias("_b"), F.max(place - F.floor(place)).alias("_t"))
            .select(*keys, (F.col("_a") + (F.col("_b") - F.col("_a")) * F.col("_t")).alias(name)))
