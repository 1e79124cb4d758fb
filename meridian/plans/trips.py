"""Taxi-trip analytics: cleaning rules, trip features and the hourly, weekday, distance, hotspot,
airport-zone, grid, payment, running-fare and quantile reports, plus partition balance.

Reports over the cleaned feature trips count repeated rows. Means are rounded half-up where the
report says so. The per-hour running mean and rank run through range-partitioned row numbers, so
one busy hour does not land in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.operators.ordered import FRAME_BLOCK_ROWS, ordered_frame, with_row_number
from meridian.sources.tables import read_table

# Payment type codes and their labels.
PAYMENT_LABELS = {1: "Credit Card", 2: "Cash", 3: "No Charge", 4: "Dispute", 5: "Unknown",
                  6: "Voided Trip"}
DAY_NAMES = {1: "Sunday", 2: "Monday", 3: "Tuesday", 4: "Wednesday", 5: "Thursday", 6: "Friday",
             7: "Saturday"}
# City box for hotspots: lon_min, lon_max, lat_min, lat_max.
CITY_BOX = (-74.05, -73.75, 40.65, 40.85)
# Airport boxes: name, lon_min, lon_max, lat_min, lat_max (bounds inclusive).
AIRPORT_BOXES = [("JFK Airport", -73.79, -73.76, 40.64, 40.66),
                 ("LGA Airport", -73.89, -73.85, 40.76, 40.78)]


def cleaning_rules() -> dict[str, Column]:
    """Each rule as a condition; a row fails a rule unless the condition is true."""
    return {
        "distance": (F.col("trip_distance") > 0) & (F.col("trip_distance") < 50),
        "fare": (F.col("fare_amount") > 0) & (F.col("fare_amount") < 200),
        "total": (F.col("total_amount") > 0) & (F.col("total_amount") < 300),
        "passengers": (F.col("passenger_count") > 0) & (F.col("passenger_count") <= 6),
    }


def clean_trips(raw: DataFrame) -> DataFrame:
    """Rows failing each rule (NULL fails) and the rows passing all four, in one aggregate."""
    rules = cleaning_rules()
    passed = {n: F.coalesce(c, F.lit(False)) for n, c in rules.items()}
    all_ok = F.lit(True)
    for c in passed.values():
        all_ok = all_ok & c
    counts = raw.agg(*[F.count_if(~c).alias(n) for n, c in passed.items()],
                     F.count_if(all_ok).alias("kept"))
    names = list(rules) + ["kept"]
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("rule"), F.col(n).alias("rows_failing")) for n in names])).alias("r")) \
        .select("r.rule", "r.rows_failing")


def _seconds(c: str) -> Column:
    return F.unix_micros(F.col(c).cast("timestamp")) / 1_000_000


def trip_features(raw: DataFrame) -> DataFrame:
    """Clean trips with pickup hour, weekday (Sunday=1), minutes, tip % and fare per mile; keep
    1 < minutes < 120 and 0 < fare per mile < 50."""
    ok = F.lit(True)
    for c in cleaning_rules().values():
        ok = ok & c
    minutes = (_seconds("tpep_dropoff_datetime") - _seconds("tpep_pickup_datetime")) / 60
    feats = raw.filter(ok).select(
        "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
        "payment_type", "fare_amount", "tip_amount", "total_amount", "pickup_longitude",
        "pickup_latitude", "dropoff_longitude", "dropoff_latitude",
        F.hour("tpep_pickup_datetime").alias("pickup_hour"),
        F.dayofweek("tpep_pickup_datetime").alias("pickup_weekday"),
        minutes.alias("trip_minutes"),
        (F.col("tip_amount") / F.col("fare_amount") * 100).alias("tip_pct"),
        (F.col("fare_amount") / F.col("trip_distance")).alias("fare_per_mile"))
    return feats.filter((F.col("trip_minutes") > 1) & (F.col("trip_minutes") < 120)
                        & (F.col("fare_per_mile") > 0) & (F.col("fare_per_mile") < 50))


FEATURE_COLUMNS = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
                   "trip_distance", "payment_type", "fare_amount", "tip_amount", "total_amount",
                   "pickup_longitude", "pickup_latitude", "pickup_hour", "pickup_weekday",
                   "trip_minutes", "tip_pct", "fare_per_mile"]


def trip_distributions(raw: DataFrame) -> DataFrame:
    """Overall pickup range, and trips per payment type and per passenger count."""
    allrow = raw.agg(F.count(F.lit(1)).alias("trips"),
                     F.min("tpep_pickup_datetime").alias("earliest_pickup"),
                     F.max("tpep_pickup_datetime").alias("latest_pickup")) \
        .select(F.lit("all").alias("kind"), F.lit(None).cast("int").alias("value"), "trips",
                "earliest_pickup", "latest_pickup")
    ts_type = dict(allrow.dtypes)["earliest_pickup"]

    def per(col):
        return raw.groupBy(F.col(col).cast("int").alias("value")).agg(F.count(F.lit(1)).alias("trips")) \
            .select(F.lit(col).alias("kind"), "value", "trips",
                    F.lit(None).cast(ts_type).alias("earliest_pickup"),
                    F.lit(None).cast(ts_type).alias("latest_pickup"))

    return allrow.unionByName(per("payment_type")).unionByName(per("passenger_count"))


def peak_hours(feats: DataFrame) -> DataFrame:
    return feats.groupBy("pickup_hour").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.round(F.avg("trip_distance"), 2).alias("avg_distance"),
        F.round(F.avg("total_amount"), 2).alias("avg_total"),
        F.round(F.avg("tip_pct"), 2).alias("avg_tip_pct"),
        F.sum("total_amount").alias("total_revenue"))


def weekday_patterns(feats: DataFrame) -> DataFrame:
    name = F.element_at(F.create_map(*[x for k, v in DAY_NAMES.items() for x in (F.lit(k), F.lit(v))]),
                        F.col("pickup_weekday"))
    return feats.groupBy(name.alias("day_name")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.round(F.avg("trip_distance"), 2).alias("avg_distance"),
        F.round(F.avg("total_amount"), 2).alias("avg_total"))


def distance_bands(feats: DataFrame) -> DataFrame:
    d = F.col("trip_distance")
    band = (F.when(d <= 1, "Short (≤1 mi)").when(d <= 5, "Medium (1-5 mi)")
            .when(d <= 10, "Long (5-10 mi)").otherwise("Very Long (>10 mi)"))
    return feats.groupBy(band.alias("distance_category")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.round(F.avg("trip_minutes"), 1).alias("avg_duration_min"),
        F.round(F.avg("total_amount"), 2).alias("avg_total"))


def pickup_hotspots(feats: DataFrame, box=CITY_BOX, minimum: int = 100, k: int = 20) -> DataFrame:
    lon_min, lon_max, lat_min, lat_max = box
    inside = F.col("pickup_longitude").between(lon_min, lon_max) & \
        F.col("pickup_latitude").between(lat_min, lat_max)
    per = feats.filter(inside).groupBy(F.round("pickup_longitude", 3).alias("lon"),
                                       F.round("pickup_latitude", 3).alias("lat")).agg(
        F.count(F.lit(1)).alias("pickup_count"),
        F.avg("trip_distance").alias("avg_trip_distance"),
        F.avg("total_amount").alias("avg_total"))
    order = [F.col("pickup_count").desc(), F.col("lon").asc(), F.col("lat").asc()]

    top = per.filter(F.col("pickup_count") >= minimum).orderBy(*order).limit(k)
    # The rank window runs over the k rows of the top-k.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "lon", "lat", "pickup_count", "avg_trip_distance", "avg_total")


def zone_trips(feats: DataFrame, boxes=AIRPORT_BOXES) -> DataFrame:
    """Trips starting or ending in each box, from one pass of conditional aggregates; every zone
    yields a row, empty ones with NULL means."""
    aggs = []
    for i, (_, lon0, lon1, lat0, lat1) in enumerate(boxes):
        inside = ((F.col("pickup_longitude").between(lon0, lon1) & F.col("pickup_latitude").between(lat0, lat1))
                  | (F.col("dropoff_longitude").between(lon0, lon1)
                     & F.col("dropoff_latitude").between(lat0, lat1)))
        aggs += [F.count_if(inside).alias(f"n{i}"),
                 F.avg(F.when(inside, F.col("trip_distance"))).alias(f"d{i}"),
                 F.avg(F.when(inside, F.col("total_amount"))).alias(f"t{i}"),
                 F.avg(F.when(inside, F.col("trip_minutes"))).alias(f"m{i}")]
    wide = feats.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(name).alias("location"), F.col(f"n{i}").alias("trip_count"),
                              F.col(f"d{i}").alias("avg_distance"), F.col(f"t{i}").alias("avg_total"),
                              F.col(f"m{i}").alias("avg_minutes"))
                     for i, (name, *_rest) in enumerate(boxes)])
    return wide.select(F.explode(rows).alias("z")).select("z.*")


def grid_revenue(raw: DataFrame, minimum: int = 100) -> DataFrame:
    cell = F.concat_ws("_", F.floor(F.col("pickup_latitude") * 100).cast("long").cast("string"),
                       F.floor(F.col("pickup_longitude") * 100).cast("long").cast("string"))
    cell = F.when(F.col("pickup_latitude").isNotNull() & F.col("pickup_longitude").isNotNull(), cell)
    per = raw.groupBy(cell.alias("location_grid")).agg(
        F.count(F.lit(1)).alias("trip_count"), F.sum("total_amount").alias("total_revenue"),
        F.avg("trip_distance").alias("avg_distance"))
    return per.filter(F.col("trip_count") >= minimum)


def tips_by_payment(raw: DataFrame) -> DataFrame:
    """Mean tip ratio (tip / fare, 0 without a positive fare; kept within [0, 1]), trips and mean
    total per payment type, labelled through a literal map (a broadcast-free lookup)."""
    ratio = F.when(F.col("fare_amount") > 0, F.col("tip_amount") / F.col("fare_amount")).otherwise(0.0)
    kept = raw.withColumn("tip_ratio", ratio).filter(F.col("tip_ratio").between(0, 1))
    label = F.element_at(F.create_map(*[x for k, v in PAYMENT_LABELS.items()
                                        for x in (F.lit(k), F.lit(v))]), F.col("payment_type"))
    per = kept.groupBy("payment_type").agg(F.avg("tip_ratio").alias("avg_tip_ratio"),
                                           F.count(F.lit(1)).alias("trips"),
                                           F.avg("total_amount").alias("avg_total"))
    return per.select("payment_type", F.when(F.col("payment_type").isNotNull(), label).alias("payment_method"),
                      "avg_tip_ratio", "trips", "avg_total")


ORDER_A = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "total_amount", "trip_distance",
           "fare_amount", "tip_amount"]


def hourly_fare_windows(feats: DataFrame, n: int = 101, block_rows: int = FRAME_BLOCK_ROWS) -> DataFrame:
    """Per pickup hour: the mean total over each trip and the n−1 before it in pickup order, and
    the trip's row number by total descending (then pickup order)."""
    base = feats.select("pickup_hour", *ORDER_A)
    ranked = with_row_number(base, [F.col(c).asc() for c in ORDER_A], keys=["pickup_hour"], name="_rn")
    ranked = with_row_number(ranked, [F.col("total_amount").desc()] + [F.col(c).asc() for c in ORDER_A],
                             keys=["pickup_hour"], name="_by_total")
    out = ordered_frame(ranked, "_rn", ["pickup_hour"], n - 1,
                        {"running_avg_total": lambda w: F.avg("total_amount").over(w.rowsBetween(-(n - 1), 0))},
                        block_rows)
    return out.select("pickup_hour", "tpep_pickup_datetime", "tpep_dropoff_datetime", "total_amount",
                      "running_avg_total", F.col("_by_total").cast("int").alias("rank_in_hour"))


def trip_fare_quantiles(feats: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of total per pickup hour; rank error at most n / accuracy."""
    q = F.percentile_approx("total_amount", [0.25, 0.5, 0.75], accuracy)
    return feats.groupBy("pickup_hour").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q")) \
        .select("pickup_hour", "trips", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                F.col("_q")[2].alias("q3"))


def partition_balance(raw: DataFrame, n: int = 8) -> DataFrame:
    """Rows per partition after hash-partitioning trips by pickup hour into n partitions (empty
    partitions included), with min, max, mean and min/max balance."""
    spark = raw.sparkSession
    spread = raw.select(F.hour("tpep_pickup_datetime").alias("h")).repartition(n, "h")
    counts = spread.groupBy(F.spark_partition_id().alias("partition_id")).agg(F.count(F.lit(1)).alias("rows"))
    ids = spark.range(n).select(F.col("id").cast("int").alias("partition_id"))
    per = ids.join(counts, "partition_id", "left").select(
        "partition_id", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))

    everyone = Window.partitionBy()
    # The statistics window runs over the n partition rows only.
    return per.select("partition_id", "rows",
                      F.min("rows").over(everyone).alias("min_rows"),
                      F.max("rows").over(everyone).alias("max_rows"),
                      F.avg("rows").over(everyone).alias("mean_rows"),
                      (F.min("rows").over(everyone) / F.max("rows").over(everyone)).alias("balance"))


def trip_analytics_run(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Count removals per rule, write the feature trips and the hourly, weekday, distance and
    hotspot reports under `root`. Returns the written feature trips."""
    root = root.rstrip("/")
    clean_trips(raw).write.mode("overwrite").parquet(f"{root}/cleaning_counts")
    trip_features(raw).select(*FEATURE_COLUMNS).write.mode("overwrite").parquet(f"{root}/trip_features")
    feats = spark.read.parquet(f"{root}/trip_features")
    for name, build in (("peak_hours", peak_hours), ("weekday_patterns", weekday_patterns),
                        ("distance_bands", distance_bands), ("pickup_hotspots", pickup_hotspots)):
        build(feats).write.mode("overwrite").parquet(f"{root}/reports/{name}")
    return feats


def _raw(spark, data_dir):
    return read_table(spark, data_dir, "trips")


def _feats(spark, data_dir):
    return trip_features(_raw(spark, data_dir))


# Jobs over the trips table in `data_dir`.


def clean_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_trips(_raw(spark, data_dir))


def trip_distributions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_distributions(_raw(spark, data_dir))


def peak_hours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_hours(_feats(spark, data_dir))


def weekday_patterns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekday_patterns(_feats(spark, data_dir))


def distance_bands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distance_bands(_feats(spark, data_dir))


def pickup_hotspots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pickup_hotspots(_feats(spark, data_dir))


def zone_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_trips(_feats(spark, data_dir))


def grid_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_revenue(_raw(spark, data_dir))


def tips_by_payment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tips_by_payment(_raw(spark, data_dir))


def hourly_fare_windows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_fare_windows(_feats(spark, data_dir))


def trip_fare_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_fare_quantiles(_feats(spark, data_dir))


def partition_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return partition_balance(_raw(spark, data_dir))


def trip_analytics_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from meridian.session import new_workspace

    return trip_analytics_run(spark, _raw(spark, data_dir), new_workspace(spark, "trips"))


# Reference SQL (DuckDB, tables registered as views under their names).
CLEAN_TRIPS_SQL = """
WITH f AS (
  SELECT COALESCE(trip_distance > 0 AND trip_distance < 50, false) AS distance,
         COALESCE(fare_amount > 0 AND fare_amount < 200, false) AS fare,
         COALESCE(total_amount > 0 AND total_amount < 300, false) AS total,
         COALESCE(passenger_count > 0 AND passenger_count <= 6, false) AS passengers
  FROM trips)
SELECT 'distance' AS rule, COUNT(*) FILTER (WHERE NOT distance) AS rows_failing FROM f
UNION ALL SELECT 'fare', COUNT(*) FILTER (WHERE NOT fare) FROM f
UNION ALL SELECT 'total', COUNT(*) FILTER (WHERE NOT total) FROM f
UNION ALL SELECT 'passengers', COUNT(*) FILTER (WHERE NOT passengers) FROM f
UNION ALL SELECT 'kept', COUNT(*) FILTER (WHERE distance AND fare AND total AND passengers) FROM f
"""

TIPS_BY_PAYMENT_SQL = """
WITH t AS (
  SELECT payment_type, total_amount,
         CASE WHEN fare_amount > 0 THEN tip_amount / fare_amount ELSE 0 END AS tip_ratio
  FROM trips)
SELECT payment_type,
       CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge'
                         WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided Trip' END
         AS payment_method,
       AVG(tip_ratio) AS avg_tip_ratio, COUNT(*) AS trips, AVG(total_amount) AS avg_total
FROM t WHERE tip_ratio BETWEEN 0 AND 1
GROUP BY payment_type
"""

GRID_REVENUE_SQL = """
SELECT CASE WHEN pickup_latitude IS NOT NULL AND pickup_longitude IS NOT NULL
            THEN CAST(CAST(floor(pickup_latitude * 100) AS BIGINT) AS VARCHAR) || '_' ||
                 CAST(CAST(floor(pickup_longitude * 100) AS BIGINT) AS VARCHAR) END AS location_grid,
       COUNT(*) AS trip_count, SUM(total_amount) AS total_revenue, AVG(trip_distance) AS avg_distance
FROM trips GROUP BY 1 HAVING COUNT(*) >= 100
"""


# The feature trips as SQL: the cleaning rules, then the duration and fare-per-mile rules.
FEATURE_TRIPS_SQL = """
SELECT * FROM (
  SELECT *, hour(tpep_pickup_datetime) AS pickup_hour, dayofweek(tpep_pickup_datetime) + 1 AS pickup_weekday,
         (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1e6 / 60 AS trip_minutes,
         tip_amount / fare_amount * 100 AS tip_pct, fare_amount / trip_distance AS fare_per_mile
  FROM trips
  WHERE trip_distance > 0 AND trip_distance < 50 AND fare_amount > 0 AND fare_amount < 200
    AND total_amount > 0 AND total_amount < 300 AND passenger_count > 0 AND passenger_count <= 6)
WHERE trip_minutes > 1 AND trip_minutes < 120 AND fare_per_mile > 0 AND fare_per_mile < 50
"""

PEAK_HOURS_SQL = f"""
SELECT pickup_hour, COUNT(*) AS trip_count, ROUND(AVG(trip_distance), 2) AS avg_distance,
       ROUND(AVG(total_amount), 2) AS avg_total, ROUND(AVG(tip_pct), 2) AS avg_tip_pct,
       SUM(total_amount) AS total_revenue
FROM ({FEATURE_TRIPS_SQL}) GROUP BY pickup_hour
"""

WEEKDAY_PATTERNS_SQL = f"""
SELECT ['Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday'][pickup_weekday] AS day_name,
       COUNT(*) AS trip_count, ROUND(AVG(trip_distance), 2) AS avg_distance, ROUND(AVG(total_amount), 2) AS avg_total
FROM ({FEATURE_TRIPS_SQL}) GROUP BY 1
"""

DISTANCE_BANDS_SQL = f"""
SELECT CASE WHEN trip_distance <= 1 THEN 'Short (≤1 mi)' WHEN trip_distance <= 5 THEN 'Medium (1-5 mi)'
            WHEN trip_distance <= 10 THEN 'Long (5-10 mi)' ELSE 'Very Long (>10 mi)' END AS distance_category,
       COUNT(*) AS trip_count, ROUND(AVG(trip_minutes), 1) AS avg_duration_min, ROUND(AVG(total_amount), 2) AS avg_total
FROM ({FEATURE_TRIPS_SQL}) GROUP BY 1
"""

PICKUP_HOTSPOTS_SQL = f"""
WITH g AS (
  SELECT ROUND(pickup_longitude, 3) AS lon, ROUND(pickup_latitude, 3) AS lat, COUNT(*) AS pickup_count,
         AVG(trip_distance) AS avg_trip_distance, AVG(total_amount) AS avg_total
  FROM ({FEATURE_TRIPS_SQL})
  WHERE pickup_longitude BETWEEN -74.05 AND -73.75 AND pickup_latitude BETWEEN 40.65 AND 40.85
  GROUP BY 1, 2 HAVING COUNT(*) >= 100)
SELECT * FROM (
  SELECT ROW_NUMBER() OVER (ORDER BY pickup_count DESC, lon, lat) AS rank, lon, lat, pickup_count,
         avg_trip_distance, avg_total FROM g)
WHERE rank <= 20
"""

TRIP_DISTRIBUTIONS_SQL = """
SELECT 'all' AS kind, NULL::INT AS value, COUNT(*) AS trips, MIN(tpep_pickup_datetime) AS earliest_pickup,
       MAX(tpep_pickup_datetime) AS latest_pickup FROM trips
UNION ALL SELECT 'payment_type', payment_type, COUNT(*), NULL, NULL FROM trips GROUP BY 2
UNION ALL SELECT 'passenger_count', passenger_count, COUNT(*), NULL, NULL FROM trips GROUP BY 2
"""
