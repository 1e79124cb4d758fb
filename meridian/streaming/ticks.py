"""Price-tick stream: decoding, running statistics, large moves, tumbling windows, count-based
moving averages, activity sessions, throttled and volatility alerts, portfolio value,
throughput and latency.

Every operator has a batch form over the whole message log, which defines the final result of
reading the log as a stream (late-tick exclusion, per-symbol order by (ts, seq), one tick per
sequence number). ``run_tick_monitor``, ``run_tumbling`` and ``relay_ticks`` run the stream itself with
Structured Streaming: explicit schema, sinks and checkpointed state, resumable after a stop.

Per-symbol row frames use range-partitioned row numbers so the busiest symbol is split over
many tasks; the global "greatest ts seen before" uses per-block running maxima.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from meridian.operators.ordered import (DEFAULT_BLOCK_ROWS, FRAME_BLOCK_ROWS, ordered_frame, running,
                                       with_row_number)
from meridian.session import new_workspace
from meridian.sources.tables import read_if_there, read_table, table_path

MESSAGE_SCHEMA = StructType([
    StructField("seq", LongType()), StructField("key", StringType()), StructField("value", StringType()),
    StructField("topic", StringType()), StructField("arrival_ts", TimestampNTZType()),
])
ISO_LOCAL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
LATENESS_US = 3600 * 1_000_000
# Holdings: symbol and number of shares.
HOLDINGS = [("QRTX", 100), ("ZELN", 50), ("MOVA", 75), ("PLIX", 20), ("NOPE", 10)]
TICK_COLUMNS = ["seq", "key", "symbol", "ts", "price", "change", "change_pct", "session", "arrival_ts"]


def _kind(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _is_number(kind: Column) -> Column:
    return kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def _numeric(v: Column, path: str) -> Column:
    return F.when(_is_number(_kind(v, path)), F.try_variant_get(v, path, "double"))


def parse_messages(raw: DataFrame) -> DataFrame:
    """Decode each message; `reason` is NULL for a good tick, else why it is rejected.

    Three projections: parse once, read each field and its type once, then decide. Conditional
    branches are not shared between uses, so one expression would parse a message many times.
    """
    parsed = raw.select("seq", "key", "value", "arrival_ts", F.try_parse_json(F.col("value")).alias("_v"))
    v = F.col("_v")
    fields = parsed.select(
        "seq", "key", "value", "arrival_ts", v.isNull().alias("_null"),
        F.schema_of_variant(v).alias("_top"),
        _kind(v, "$.symbol").alias("_k_symbol"), F.try_variant_get(v, "$.symbol", "string").alias("symbol"),
        _kind(v, "$.timestamp").alias("_k_ts"), F.try_variant_get(v, "$.timestamp", "string").alias("_ts_text"),
        _kind(v, "$.price.current").alias("_k_price"), _numeric(v, "$.price.current").alias("price"),
        _numeric(v, "$.price.change").alias("change"),
        _numeric(v, "$.price.changePercent").alias("change_pct"),
        F.try_variant_get(v, "$.market.session", "string").alias("session"))
    ts_text = F.col("_ts_text")
    ts = F.when((F.col("_k_ts") == "STRING") & ts_text.rlike(ISO_LOCAL), ts_text.try_cast("timestamp_ntz"))
    timed = fields.withColumn("_ts", ts)
    reason = (F.when(F.col("_null"), "unparseable")
              .when(~F.col("_top").startswith("OBJECT"), "not_an_object")
              .when(F.coalesce(F.col("_k_symbol") != "STRING", F.lit(True)), "bad_symbol")
              .when(F.col("_ts").isNull(), "bad_timestamp")
              .when(~F.coalesce(_is_number(F.col("_k_price")), F.lit(False)), "bad_price"))
    return timed.select(
        "seq", "key", "value", "arrival_ts", reason.alias("reason"), "symbol",
        F.col("_ts").cast("timestamp").alias("ts"), "price", "change", "change_pct", "session")


def decode_ticks(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good ticks, one per sequence number; rejected messages with seq, raw value and reason).
    Redelivered copies share their sequence number and content.

    Messages are parsed before the per-sequence dedup: the filters on `reason` below cannot pass
    through that aggregate, so the parse is not inlined into them and runs once per message.
    """
    parsed = parse_messages(raw).dropDuplicates(["seq"])
    good = parsed.filter(F.col("reason").isNull()).select(
        "seq", "key", "symbol", "ts", "price", "change", "change_pct", "session",
        F.col("arrival_ts").cast("timestamp").alias("arrival_ts"))
    rejected = parsed.filter(F.col("reason").isNotNull()).select("seq", "value", "reason", "arrival_ts")
    return good, rejected


def on_time(ticks: DataFrame, lateness_us: int = LATENESS_US,
            block_rows: int = DEFAULT_BLOCK_ROWS, seen_us: int | None = None) -> DataFrame:
    """Drop ticks whose ts is more than the allowed lateness behind the greatest ts of the ticks
    that arrived before them (arrival order is (arrival_ts, seq)). `seen_us` is the greatest ts, in
    microseconds, of ticks that arrived before all of these."""
    us = ticks.withColumn("_ts_us", F.unix_micros("ts"))
    ranked = with_row_number(us, [F.col("arrival_ts").asc(), F.col("seq").asc()], name="_arr")
    seen = running(ranked, "_arr", [], "_ts_us", "max", "_seen", include_current=False,
                   block_rows=block_rows)
    greatest = F.greatest("_seen", F.lit(seen_us).cast("long"))
    kept = seen.filter(greatest.isNull() | (F.col("_ts_us") >= greatest - lateness_us))
    return kept.drop("_ts_us", "_arr", "_seen")


def _symbol_order() -> list[Column]:
    return [F.col("ts").asc(), F.col("seq").asc()]


def tick_running_stats(ticks: DataFrame) -> DataFrame:
    """Per symbol: ticks, mean change %, last price by (ts, seq), min and max price. Partial
    aggregation combines each symbol's ticks before the shuffle."""
    return ticks.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("tick_count"), F.avg("change_pct").alias("avg_change_pct"),
        F.max_by("price", F.struct("ts", "seq")).alias("last_price"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))


def tick_large_moves(ticks: DataFrame, pct: float = 1.5) -> DataFrame:
    return ticks.filter(F.abs("change_pct") > pct).select("seq", "symbol", "ts", "price", "change_pct")


def tick_tumbling(ticks: DataFrame, size: str = "30 seconds") -> DataFrame:
    w = F.window("ts", size)
    return ticks.groupBy("symbol", w.alias("w")).agg(
        F.avg("price").alias("avg_price"), F.count(F.lit(1)).alias("tick_count"),
        (F.max("price") - F.min("price")).alias("price_range"),
        F.avg("change_pct").alias("avg_change_pct")).select(
        "symbol", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "avg_price", "tick_count", "price_range", "avg_change_pct")


def _per_symbol_frames(ticks: DataFrame, n: int, block_rows: int) -> DataFrame:
    ranked = with_row_number(ticks, _symbol_order(), keys=["symbol"], name="_rn")
    return ordered_frame(ranked, "_rn", ["symbol"], n - 1, {
        "_avg": lambda w: F.avg("price").over(w.rowsBetween(-(n - 1), 0)),
        "_min": lambda w: F.min("price").over(w.rowsBetween(-(n - 1), 0)),
        "_max": lambda w: F.max("price").over(w.rowsBetween(-(n - 1), 0)),
        "_prev": lambda w: F.lag("price", 1).over(w),
    }, block_rows)


def tick_sliding(ticks: DataFrame, n: int = 10, min_n: int = 5,
                 block_rows: int = FRAME_BLOCK_ROWS) -> DataFrame:
    """From each symbol's min_n-th tick: mean of this and up to n−1 earlier prices; UP when the
    price is above the previous tick's, else DOWN (ties are DOWN)."""
    f = _per_symbol_frames(ticks, n, block_rows).filter(F.col("_rn") >= min_n)
    return f.select("seq", "symbol", "ts", "price", F.col("_avg").alias("moving_avg"),
                    F.when(F.col("price") > F.col("_prev"), "UP").otherwise("DOWN").alias("direction"))


def tick_volatility_alerts(ticks: DataFrame, pct: float = 3.0, n: int = 10, min_n: int = 5,
                           bucket_s: int = 300, block_rows: int = FRAME_BLOCK_ROWS) -> DataFrame:
    """(max − min)/mean·100 of the last ≤ n prices once a symbol has min_n ticks; the first
    qualifying tick per symbol and epoch-aligned bucket."""
    f = _per_symbol_frames(ticks, n, block_rows).filter(F.col("_rn") >= min_n)
    f = f.withColumn("volatility_pct", (F.col("_max") - F.col("_min")) / F.col("_avg") * 100) \
        .filter(F.col("volatility_pct") > pct)
    bucket = F.window("ts", f"{bucket_s} seconds").start
    first = f.groupBy("symbol", bucket.alias("bucket")).agg(
        F.min_by(F.struct("seq", "ts", "volatility_pct"), F.struct("ts", "seq")).alias("f"))
    return first.select("symbol", "bucket", "f.seq", "f.ts", "f.volatility_pct")


def tick_throttled_alerts(ticks: DataFrame, pct: float = 1.5, bucket_s: int = 60) -> DataFrame:
    """At most one large-move alert per symbol per epoch-aligned minute: the first by (ts, seq)."""
    moves = ticks.filter(F.abs("change_pct") > pct)
    bucket = F.window("ts", f"{bucket_s} seconds").start
    first = moves.groupBy("symbol", bucket.alias("bucket")).agg(
        F.min_by(F.struct("seq", "ts", "price", "change_pct"), F.struct("ts", "seq")).alias("f"))
    return first.select("symbol", "bucket", "f.seq", "f.ts", "f.price", "f.change_pct")


def tick_sessions(ticks: DataFrame, gap_s: int = 16, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per symbol, consecutive ticks (by (ts, seq)) less than `gap_s` seconds apart share a
    session; duration in whole seconds (truncated), count, first-to-last change %, price range."""
    ranked = with_row_number(ticks.withColumn("_us", F.unix_micros("ts")), _symbol_order(),
                             keys=["symbol"], name="_rn")
    framed = ordered_frame(ranked, "_rn", ["symbol"], 1,
                           {"_prev_us": lambda w: F.lag("_us", 1).over(w)}, block_rows)
    breaks = framed.withColumn("_new", F.when(F.col("_prev_us").isNull()
                                              | (F.col("_us") - F.col("_prev_us") >= gap_s * 1_000_000), 1)
                               .otherwise(0))
    sid = running(breaks, "_rn", ["symbol"], "_new", "sum", "_sid", block_rows=block_rows)
    order = F.struct("ts", "seq")
    per = sid.groupBy("symbol", "_sid").agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("tick_count"),
        F.min_by("price", order).alias("_first"), F.max_by("price", order).alias("_last"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.min("_us").alias("_a"), F.max("_us").alias("_b"))
    return per.select("symbol", "session_start", "session_end",
                      F.floor((F.col("_b") - F.col("_a")) / 1_000_000).cast("long").alias("duration_s"),
                      "tick_count",
                      ((F.col("_last") - F.col("_first")) / F.col("_first") * 100).alias("change_pct"),
                      "min_price", "max_price")


def portfolio_value(ticks: DataFrame, holdings: list[tuple[str, int]] = HOLDINGS) -> DataFrame:
    """Σ shares × latest price per holding (0 for a symbol never seen), total on every row."""
    spark = ticks.sparkSession
    latest = ticks.groupBy("symbol").agg(F.max_by("price", F.struct("ts", "seq")).alias("latest_price"))
    held = spark.createDataFrame(holdings, "symbol string, shares bigint")
    j = held.join(latest, "symbol", "left")
    value = F.coalesce(F.col("shares") * F.col("latest_price"), F.lit(0.0))
    out = j.select("symbol", "shares", "latest_price", value.alias("value"))
    # The total is a window over the handful of holding rows.
    return out.withColumn("portfolio_total", F.sum("value").over(Window.partitionBy()))


def stream_throughput(raw: DataFrame, block_rows: int = FRAME_BLOCK_ROWS) -> DataFrame:
    """Messages and UTF-8 bytes per arrival second (every second from first to last, empty ones 0),
    60-second mean and peak, and instability (max − min over 10 seconds above 10)."""
    sec = F.floor(F.unix_micros(F.col("arrival_ts").cast("timestamp")) / 1_000_000).cast("long")
    per = raw.groupBy(sec.alias("_s")).agg(F.count(F.lit(1)).alias("messages"),
                                           F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).alias("bytes"))
    lo, hi = per.agg(F.min("_s"), F.max("_s")).first()
    if lo is None:
        return per.select(F.timestamp_seconds("_s").alias("second"), "messages", "bytes",
                          F.lit(None).cast("double").alias("mean_60"),
                          F.lit(None).cast("long").alias("peak_60"),
                          F.lit(None).cast("boolean").alias("unstable"))
    # Every second of the span, generated in parallel (one row per second, not one exploded row).
    seconds = raw.sparkSession.range(lo, hi + 1).withColumnRenamed("id", "_s")
    filled = seconds.join(per, "_s", "left").select(
        "_s", F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
        F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"), (F.col("_s") - lo + 1).alias("_rn"))
    out = ordered_frame(filled, "_rn", [], 59, {
        "mean_60": lambda w: F.avg("messages").over(w.rowsBetween(-59, 0)),
        "peak_60": lambda w: F.max("messages").over(w.rowsBetween(-59, 0)),
        "_max10": lambda w: F.max("messages").over(w.rowsBetween(-9, 0)),
        "_min10": lambda w: F.min("messages").over(w.rowsBetween(-9, 0)),
    }, block_rows)
    return out.select(F.timestamp_seconds("_s").alias("second"), "messages", "bytes", "mean_60", "peak_60",
                      ((F.col("_max10") - F.col("_min10")) > 10).alias("unstable"))


def stream_latency(ticks: DataFrame, last: int = 100, recent: int = 10) -> DataFrame:
    """Latency (arrival − event time, ms) of the last `last` good ticks by (arrival_ts, seq):
    mean, max, p95 = sorted[floor(0.95·n)], and a status from the max of the last `recent`."""
    lat = (F.unix_micros("arrival_ts") - F.unix_micros("ts")) / 1000.0
    newest = ticks.select("seq", "arrival_ts", lat.alias("latency_ms")) \
        .orderBy(F.col("arrival_ts").desc(), F.col("seq").desc()).limit(last)
    # Everything below works on at most `last` rows.
    ordered = newest.withColumn("_pos", F.row_number().over(
        Window.orderBy(F.col("arrival_ts").desc(), F.col("seq").desc())))
    agg = ordered.agg(F.count(F.lit(1)).alias("n"), F.avg("latency_ms").alias("mean_ms"),
                      F.max("latency_ms").alias("max_ms"),
                      F.array_sort(F.collect_list("latency_ms")).alias("_sorted"),
                      F.max(F.when(F.col("_pos") <= recent, F.col("latency_ms"))).alias("_recent"))
    p95 = F.get(F.col("_sorted"), F.floor(F.col("n") * 0.95).cast("int"))
    status = F.when(F.col("_recent") > 1000, "high").when(F.col("_recent") > 100, "moderate").otherwise("normal")
    return agg.select("n", "mean_ms", "max_ms", p95.alias("p95_ms"), status.alias("status"))


def _message_stream(spark: SparkSession, source: str, files_per_trigger: int | None) -> DataFrame:
    """Messages in `source` as a stream. The name is given as a pattern of one choice, since the file source
    takes a plain path for a folder and then refuses a single file.

    All files that are there make one micro-batch unless `files_per_trigger` limits it. Each micro-batch opens and stores
    every partition of the state, whatever it reads, so small ones make a backlog of many files slow.
    """
    folder, _, name = source.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder}/{{{name}}}")


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB; afterwards the session has its own setting again."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name, None)
    spark.conf.set(name, ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def _consume(stream: DataFrame, checkpoint: str, store: Callable[[DataFrame, int], None], mode: str = "append") -> None:
    """Hand `stream` to `store` batch by batch until no input is left, resuming from `checkpoint`."""
    (stream.writeStream.outputMode(mode).foreachBatch(store).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def _read_batches(spark: SparkSession, path: str) -> DataFrame:
    """The ticks written below `path`, one folder a batch, as a stream. All that is there makes one batch."""
    return spark.readStream.schema(spark.read.parquet(path).schema).parquet(path)


def run_tick_monitor(spark: SparkSession, source: str, root: str, files_per_trigger: int | None = None,
                     pct: float = 1.5) -> DataFrame:
    """Consume the price messages in `source`, a Parquet file or a folder of them, as a stream until none are left.

    One stream parses each message and sorts it out: undecodable ones go to a reject sink, good ticks to a tick sink and
    large moves to an alert sink too. Copies of a sequence number count once, however late they or their file arrive, so
    the numbers seen stay in state, which RocksDB keeps on disk. A second stream reads the good ticks and keeps per-symbol
    statistics in checkpointed state, written in full each micro-batch. A batch that is repeated after a stop replaces its
    own folders. Rerunning with the same `root` resumes from the checkpoints. Returns the latest statistics table.
    """
    root = root.rstrip("/")

    def sort_out(batch: DataFrame, batch_id: int) -> None:
        held = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            good = held.filter(F.col("reason").isNull())
            sinks = {"rejects": held.filter(F.col("reason").isNotNull()).select("seq", "value", "reason", "arrival_ts"),
                     "ticks": good.drop("value", "reason"), "alerts": tick_large_moves(good, pct)}
            for name, rows in sinks.items():
                rows.write.mode("overwrite").parquet(f"{root}/{name}/batch={batch_id}")
        finally:
            held.unpersist()

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/stats/batch={batch_id}")
        spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("append").parquet(f"{root}/stats_log")

    with _state_on_disk(spark):
        unique = _message_stream(spark, source, files_per_trigger).dropDuplicates(["seq"])
        _consume(parse_messages(unique).withColumn("arrival_ts", F.col("arrival_ts").cast("timestamp")),
                 f"{root}/_checkpoints/messages", sort_out)
        _consume(tick_running_stats(_read_batches(spark, f"{root}/ticks")), f"{root}/_checkpoints/stats", publish, "complete")
    last = spark.read.parquet(f"{root}/stats_log").agg(F.max("batch_id")).first()[0]
    return spark.read.parquet(f"{root}/stats/batch={last}")


def run_tumbling(spark: SparkSession, source: str, root: str, files_per_trigger: int | None = None, size: str = "30 seconds",
                 lateness_us: int = LATENESS_US) -> DataFrame:
    """`tick_tumbling` of the messages in `source` as a stream, up to the last message there is.

    Spark moves a watermark only between micro-batches, so which late ticks it drops depends on how files fall into
    batches. The first stream therefore leaves out late ticks one by one, carrying the greatest time seen from batch to
    batch. The second keeps the windows in checkpointed state and writes those that changed; its watermark closes windows
    that no tick on time can reach any more, and so never drops a tick. Ticks are put in order of arrival within a
    micro-batch, so only files of different ones must appear in that order. Rerunning
    with the same `root` resumes, and windows still open go on from their state. Returns the latest form of every window.
    """
    root = root.rstrip("/")

    def keep_on_time(batch: DataFrame, batch_id: int) -> None:
        before = read_if_there(spark, f"{root}/seen/batch={batch_id - 1}")
        seen_us = before.first().us if before is not None else None
        path = f"{root}/on_time/batch={batch_id}"
        on_time(batch, lateness_us, seen_us=seen_us).write.mode("overwrite").parquet(path)
        latest = spark.read.parquet(path).agg(F.greatest(F.max(F.unix_micros("ts")), F.lit(seen_us).cast("long")).alias("us"))
        latest.write.mode("overwrite").parquet(f"{root}/seen/batch={batch_id}")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/windows/batch={batch_id}")

    with _state_on_disk(spark):
        unique = _message_stream(spark, source, files_per_trigger).dropDuplicates(["seq"])
        good = parse_messages(unique).filter(F.col("reason").isNull()).select(
            "seq", "symbol", "ts", "price", "change_pct", F.col("arrival_ts").cast("timestamp").alias("arrival_ts"))
        _consume(good, f"{root}/_checkpoints/messages", keep_on_time)
        timely = _read_batches(spark, f"{root}/on_time").withWatermark("ts", f"{lateness_us} microseconds")
        _consume(tick_tumbling(timely, size), f"{root}/_checkpoints/windows", publish, "update")
    written = spark.read.parquet(f"{root}/windows")
    columns = [c for c in written.columns if c != "batch"]
    return (written.groupBy("symbol", "window_start").agg(F.max_by(F.struct(*columns), "batch").alias("_latest"))
            .select("_latest.*"))


# Fields of a published message, by the struct that holds them.
MESSAGE_FIELDS = {"": ["eventId", "eventType", "timestamp", "symbol"], "price": ["current", "change", "changePercent"],
                  "market": ["session", "status"]}


def relay_ticks(spark: SparkSession, source: str, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Publish each good tick in `source` once, as a clean JSON message keyed by its symbol, to a topic folder.

    The sink's log and the checkpointed state of published sequence numbers let a stopped relay resume without loss or
    repetition, in whatever order files arrive. Returns the published messages read back.
    """
    root = root.rstrip("/")
    stream = _message_stream(spark, source, files_per_trigger)
    good = parse_messages(stream.dropDuplicates(["seq"])).filter(F.col("reason").isNull())
    body = F.try_parse_json("value")

    def fields(part: str) -> list[Column]:
        path = f"$.{part}." if part else "$."
        return [F.try_variant_get(body, path + name, "variant").alias(name) for name in MESSAGE_FIELDS[part]]

    message = F.struct(*fields(""), F.struct(*fields("price")).alias("price"), F.struct(*fields("market")).alias("market"))
    with _state_on_disk(spark):
        (good.select("seq", F.col("symbol").alias("key"), F.to_json(message).alias("value"))
         .writeStream.format("parquet").option("path", f"{root}/topic")
         .option("checkpointLocation", f"{root}/_checkpoints/topic").trigger(availableNow=True).start().awaitTermination())
    value = F.try_parse_json("value")
    return spark.read.parquet(f"{root}/topic").select(
        "seq", "key", "value", F.try_variant_get(value, "$.timestamp", "string").cast("timestamp").alias("ts"),
        F.try_variant_get(value, "$.price.current", "double").alias("price"))


def _good(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_ticks(read_table(spark, data_dir, "ticks"))[0]


# Jobs over the ticks table in `data_dir` (batch forms give the final result of the stream).


def decode_ticks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _good(spark, data_dir).select(*TICK_COLUMNS)


def tick_stream_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_tick_monitor(spark, table_path(data_dir, "ticks"), new_workspace(spark, "ticks"))


def tick_message_relay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return relay_ticks(spark, table_path(data_dir, "ticks"), new_workspace(spark, "relay"))


def tick_large_moves_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tick_large_moves(_good(spark, data_dir))


def tick_tumbling_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_tumbling(spark, table_path(data_dir, "ticks"), new_workspace(spark, "tumbling"))


def tick_sliding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tick_sliding(on_time(_good(spark, data_dir)))


def tick_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tick_sessions(on_time(_good(spark, data_dir)))


def tick_throttled_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tick_throttled_alerts(on_time(_good(spark, data_dir)))


def tick_volatility_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tick_volatility_alerts(on_time(_good(spark, data_dir)))


def portfolio_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio_value(_good(spark, data_dir))


def stream_throughput_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_throughput(read_table(spark, data_dir, "ticks"))


def stream_latency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_latency(_good(spark, data_dir))

