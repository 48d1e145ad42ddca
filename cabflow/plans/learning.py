"""Models learned from the raw trips: fare, duration and tip regressions,
daily zone demand forecasts and clusters of zones by weekly demand shape.

The regressions are Spark ML pipelines: one-hot encoders for zones and time
slots, an interaction of distance with the time slots where speed varies
with the clock, and a linear model with Huber loss so the few absurd fares
and distances in the raw data do not pull the fit. Fitting runs as
distributed passes over the training rows (L-BFGS with tree aggregation), so
it scales with executors. Training rows come from the files of January to
October, test rows from November and December; the pipeline is fitted on
training rows only and saved below the shared folder for later scoring.
Scores are aggregated per split in one pass.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Interaction, OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.timestamps import file_month, micros_between, pickup_date
from cabflow.session import run_dir, shared_dir
from cabflow.sources import tables

TRAIN_MONTHS = ("2021-01", "2021-10")
TEST_MONTHS = ("2021-11", "2021-12")
MAX_TRIP_SECONDS = 3 * 3600
MAX_TRIP_MILES = 100.0
QUANTILE_ACCURACY = 10_000
TRAINING_ROWS_A_TASK = 500_000

_RAW_COLUMNS = [
    "pickup_datetime",
    "dropoff_datetime",
    "RatecodeID",
    "PULocationID",
    "DOLocationID",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "payment_type",
]


def trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows of both services with split, duration and pickup time slots."""
    raw = tables.both_services(spark, tables_dir, _RAW_COLUMNS)
    month = file_month("source_file")
    split = F.when(month.between(*TRAIN_MONTHS), "train").when(month.between(*TEST_MONTHS), "test")
    pickup = F.col("pickup_datetime")
    return raw.withColumns(
        {
            "split": split,
            "duration_s": micros_between(pickup, F.col("dropoff_datetime")) / 1e6,
            # A missing pickup time gets a slot of its own (hour 24, weekday 7).
            "pickup_hour": F.coalesce(F.hour(pickup), F.lit(24)).cast("double"),
            "pickup_weekday": F.coalesce(F.dayofweek(F.to_date(pickup)) - 1, F.lit(7)).cast("double"),
            "pu_zone": F.coalesce(F.col("PULocationID"), F.lit(0)).cast("double"),
            "do_zone": F.coalesce(F.col("DOLocationID"), F.lit(0)).cast("double"),
            "is_green": (F.col("service") == "green").cast("double"),
        }
    ).where(F.col("split").isNotNull())


def metered_trips(rows: DataFrame) -> DataFrame:
    """Standard-rate trips with a positive fare, a plausible distance and duration."""
    return rows.where(
        (F.col("RatecodeID") == 1)
        & (F.col("fare_amount") > 0)
        & (F.col("trip_distance") > 0)
        & (F.col("trip_distance") <= MAX_TRIP_MILES)
        & (F.col("duration_s") > 0)
        & (F.col("duration_s") < MAX_TRIP_SECONDS)
    )


def card_trips(rows: DataFrame) -> DataFrame:
    """Card-paid trips with a positive fare and a tip that is not negative."""
    return rows.where(
        (F.col("payment_type") == 1) & (F.col("fare_amount") > 0) & (F.col("tip_amount") >= 0)
    ).withColumns(
        {
            "distance_known": F.col("trip_distance").isNotNull().cast("double"),
            "trip_distance": F.coalesce(F.col("trip_distance"), F.lit(0.0)),
        }
    )


def _one_hot(columns: list[str]) -> OneHotEncoder:
    return OneHotEncoder(
        inputCols=columns, outputCols=[f"{c}_vec" for c in columns], handleInvalid="keep"
    )


def regression_pipeline(
    label: str,
    numeric: list[str],
    categorical: list[str],
    distance_by: list[str] = (),
) -> Pipeline:
    """One-hot categories, optional distance-by-slot interactions, Huber linear model."""
    stages = [_one_hot(categorical)]
    inputs = list(numeric) + [f"{c}_vec" for c in categorical]
    for c in distance_by:
        out = f"distance_x_{c}"
        stages.append(Interaction(inputCols=["trip_distance", f"{c}_vec"], outputCol=out))
        inputs.append(out)
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features"))
    stages.append(
        LinearRegression(
            featuresCol="features", labelCol=label, loss="huber", maxIter=200, regParam=1e-4
        )
    )
    return Pipeline(stages=stages)


def evenly_dealt(train: DataFrame, most: int = TRAINING_ROWS_A_TASK) -> DataFrame:
    """Deal the rows out anew if a task would hold more than ``most`` of them.

    A row takes many times its size in the file once its features are laid out.
    """
    sizes = train.groupBy(F.spark_partition_id().alias("task")).agg(F.count(F.lit(1)).alias("rows"))
    largest, rows = sizes.agg(F.max("rows"), F.sum("rows")).first()
    if (largest or 0) <= most:
        return train
    return train.repartition(max(train.sparkSession.sparkContext.defaultParallelism, -(-rows // most)))


def fit_on_train(pipeline: Pipeline, rows: DataFrame, path: str) -> PipelineModel:
    """Fit on the training split only, keep the columns it learns from for the passes, save the model."""
    stages = pipeline.getStages()
    used = {c for stage in stages if stage.hasParam("inputCols") for c in stage.getInputCols()}
    used.add(stages[-1].getLabelCol())
    train = rows.where(F.col("split") == "train").select(*[c for c in rows.columns if c in used])
    train = evenly_dealt(train).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = pipeline.fit(train)
    finally:
        train.unpersist()
    model.write().overwrite().save(path)
    return model


def median_ape(label: str) -> Column:
    """Median absolute percentage error (from a quantile summary)."""
    ape = F.abs(F.col("prediction") - F.col(label)) / F.abs(F.col(label))
    return F.percentile_approx(ape, 0.5, QUANTILE_ACCURACY)


def r_squared(label: str) -> Column:
    """Coefficient of determination from one pass of sums."""
    y, p = F.col(label), F.col("prediction")
    n = F.count(F.lit(1))
    residual = F.sum((y - p) * (y - p))
    total = F.sum(y * y) - F.sum(y) * F.sum(y) / n
    return F.lit(1.0) - residual / total


def split_scores(scored: DataFrame, label: str, score: Column) -> DataFrame:
    """One row per split: row count, mean absolute error and the model's score."""
    return scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(F.col("prediction") - F.col(label))).alias("mae"),
        score.alias("score"),
    )


def _train_and_score(
    spark: SparkSession, rows: DataFrame, name: str, pipeline: Pipeline, label: str, score: Column
) -> DataFrame:
    model = fit_on_train(pipeline, rows, f"{run_dir(spark, name)}/model")
    return split_scores(model.transform(rows), label, score)


def fare_estimate_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metered fare from distance, duration, pickup hour and weekday and both zones."""
    rows = metered_trips(trip_rows(spark, tables_dir))
    pipeline = regression_pipeline(
        "fare_amount",
        numeric=["trip_distance", "duration_s"],
        categorical=["pickup_hour", "pickup_weekday", "pu_zone", "do_zone"],
    )
    return _train_and_score(spark, rows, "fare-model", pipeline, "fare_amount", median_ape("fare_amount"))


def trip_duration_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration in seconds from what is known at pickup: distance, zones, time, service.

    No fare or amount column is a feature. Speed depends on the hour and the
    day, so distance also enters multiplied by each hour and weekday slot.
    """
    rows = metered_trips(trip_rows(spark, tables_dir))
    pipeline = regression_pipeline(
        "duration_s",
        numeric=["trip_distance", "is_green"],
        categorical=["pickup_hour", "pickup_weekday", "pu_zone", "do_zone"],
        distance_by=["pickup_hour", "pickup_weekday"],
    )
    return _train_and_score(spark, rows, "duration-model", pipeline, "duration_s", median_ape("duration_s"))


def tip_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tip of card-paid trips from fare, distance, zones, pickup hour and service (not the total)."""
    rows = card_trips(trip_rows(spark, tables_dir))
    pipeline = regression_pipeline(
        "tip_amount",
        numeric=["fare_amount", "trip_distance", "distance_known", "is_green"],
        categorical=["pickup_hour", "pu_zone", "do_zone"],
    )
    return _train_and_score(spark, rows, "tip-model", pipeline, "tip_amount", r_squared("tip_amount"))


# --------------------------------------------------------------------------- demand forecast

FORECAST_START = "2021-12-01"
FORECAST_DAYS = 31


def daily_zone_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw pickups per service, pickup zone and date, repeats included."""
    raw = tables.both_services(spark, tables_dir, ["pickup_datetime", "PULocationID"])
    return (
        raw.where(F.col("pickup_datetime").isNotNull() & F.col("PULocationID").isNotNull())
        .groupBy("service", F.col("PULocationID").alias("zone_id"), pickup_date("pickup_datetime").alias("day"))
        .agg(F.count(F.lit(1)).alias("pickups"))
    )


def forecast_daily_pickups(
    daily: DataFrame, start: str = FORECAST_START, days: int = FORECAST_DAYS
) -> DataFrame:
    """Forecast each zone's daily pickups for ``days`` days from ``start``.

    A zone's share of its service's pickups is steady over the year, while the
    service's volume moves. So the level is the share over all dates before
    ``start`` times the service's mean daily pickups in the last month, added
    up over the services. The weekday profile is each weekday's median day
    against the mean of those medians, which stray dates hardly move. Nothing
    from ``start`` on is used for fitting. Zones forecast are those with a
    pickup in that last month; ``actual`` is the observed count (0 when none).
    """
    first = F.to_date(F.lit(start))
    last_month_start = F.add_months(first, -1)
    fitted = daily.where(F.col("day") < first)
    recent = F.sum(F.when(F.col("day") >= last_month_start, F.col("pickups")).otherwise(0))

    zones = fitted.groupBy("service", "zone_id").agg(F.sum("pickups").alias("zone_pickups"), recent.alias("zone_recent"))
    services = zones.groupBy("service").agg(
        F.sum("zone_pickups").alias("service_pickups"),
        (F.sum("zone_recent") / F.datediff(first, last_month_start)).alias("service_level"),
    )
    share = F.col("zone_pickups") / F.col("service_pickups")
    level = (
        zones.join(services, "service")
        .groupBy("zone_id")
        .agg(F.sum(share * F.col("service_level")).alias("level"), F.sum("zone_recent").alias("recent"))
        .where(F.col("recent") > 0)
    )
    medians = (
        fitted.groupBy("day").agg(F.sum("pickups").alias("pickups"))
        .groupBy(F.dayofweek("day").alias("weekday")).agg(F.median("pickups").alias("usual"))
    )
    profile = medians.select("weekday", (F.col("usual") / medians.select(F.avg("usual")).scalar()).alias("factor"))

    grid = level.select(
        "zone_id",
        "level",
        F.explode(F.sequence(first, F.date_add(first, days - 1))).alias("forecast_date"),
    )
    # At most seven rows, one per weekday.
    forecast = grid.join(F.broadcast(profile), F.dayofweek("forecast_date") == F.col("weekday"), "left").select(
        "zone_id",
        "forecast_date",
        (F.col("level") * F.coalesce(F.col("factor"), F.lit(1.0))).alias("forecast"),
    )
    actual = (
        daily.where(F.col("day").between(first, F.date_add(first, days - 1)))
        .groupBy("zone_id", F.col("day").alias("forecast_date"))
        .agg(F.sum("pickups").alias("pickups"))
    )
    return forecast.join(actual, ["zone_id", "forecast_date"], "left").select(
        F.col("zone_id").cast("bigint").alias("zone_id"),
        "forecast_date",
        "forecast",
        F.coalesce(F.col("pickups"), F.lit(0)).cast("bigint").alias("actual"),
    )


def zone_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    shared_dir(spark)
    return forecast_daily_pickups(daily_zone_pickups(spark, tables_dir).checkpoint())


# --------------------------------------------------------------------------- zone clusters

HOURS_PER_WEEK = 168
ZONE_CLUSTERS = 8
KMEANS_SEED = 7


def hour_of_week(ts: Column) -> Column:
    """0 for Monday 00:00-00:59 up to 167 for Sunday 23:00-23:59."""
    monday_based = (F.dayofweek(F.to_date(ts)) + 5) % 7
    return monday_based * 24 + F.hour(ts)


def zone_week_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per known pickup zone: trips and the share of them in each of the 168 hours of the week."""
    raw = tables.both_services(spark, tables_dir, ["pickup_datetime", "PULocationID"])
    zones = tables.taxi_zones(spark, tables_dir).select(
        F.col("locationid").cast("bigint").alias("zone_id"), "borough", "zone"
    )
    counts = (
        raw.where(F.col("pickup_datetime").isNotNull() & F.col("PULocationID").isNotNull())
        .groupBy(F.col("PULocationID").alias("zone_id"), hour_of_week(F.col("pickup_datetime")).alias("how"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_zone = counts.groupBy("zone_id").agg(
        F.sum("n").alias("trips"), F.map_from_entries(F.collect_list(F.struct("how", "n"))).alias("by_hour")
    )
    shares = F.transform(
        F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1)),
        lambda h: F.coalesce(F.col("by_hour")[h], F.lit(0)).cast("double") / F.col("trips"),
    )
    return per_zone.join(zones, "zone_id").select(
        "zone_id", "borough", "zone", "trips", array_to_vector(shares).alias("profile")
    )


def fit_zone_clusters(profiles: DataFrame, k: int = ZONE_CLUSTERS, seed: int = KMEANS_SEED):
    """k-means (k-means|| start, distributed Lloyd rounds) over the profile vectors."""
    return KMeans(featuresCol="profile", predictionCol="cluster", k=k, seed=seed, maxIter=50).fit(profiles)


def assign_clusters(profiles: DataFrame, model) -> DataFrame:
    """Each zone's cluster, its distance to that cluster's centre and its peak hour of week."""
    centres = model.clusterCenters()
    spark = profiles.sparkSession
    centre_rows = spark.createDataFrame(
        [(i, [float(v) for v in c]) for i, c in enumerate(centres)], "cluster int, centre array<double>"
    )
    assigned = model.transform(profiles).withColumn("shares", vector_to_array("profile"))
    joined = assigned.join(F.broadcast(centre_rows), "cluster")
    distance = F.sqrt(
        F.aggregate(
            F.zip_with("shares", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v
        )
    )
    peak = F.array_position("shares", F.array_max("shares")) - 1
    return joined.select(
        "zone_id",
        "borough",
        "zone",
        "trips",
        F.col("cluster").cast("int").alias("cluster"),
        distance.alias("distance_to_centre"),
        peak.cast("int").alias("peak_hour_of_week"),
    )


def kmeans_zone_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group pickup zones whose normalized hour-of-week demand looks alike."""
    profiles = zone_week_profiles(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    return assign_clusters(profiles, fit_zone_clusters(profiles))
