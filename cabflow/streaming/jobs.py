"""Structured Streaming jobs over monthly trip files landing in a folder.

Every job reads the landing folder with fixed schemas, keeps its progress
(and its aggregation state) in a checkpoint folder, and by default drains
the files that have landed and stops (``availableNow``), so a scheduler can
rerun it whenever files arrive; a restart resumes from the checkpoint with
no file lost or taken twice. Results are stated once every file has
arrived, and no row is dropped for arriving late, except in
:func:`start_late_rows_watermark`, whose point is to show the watermark, and
:func:`start_silent_zones`, which must decide at some time that a zone is silent.

Output folders and checkpoints are arguments; jobs never remove them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cabflow.functions.names import snake_case
from cabflow.functions.timestamps import (
    file_month,
    instant_as_wallclock,
    micros_between,
    pickup_date,
    wallclock_as_instant,
)
from cabflow.operators.cleaning import clean_positive_trips, snake_case_columns
from cabflow.plans import merge
from cabflow.plans.models import dim_zones_model
from cabflow.schemas import LAKE_COLUMNS, RAW_SCHEMAS, SHARED_TRIP_COLUMNS
from cabflow.sinks.lake import with_date_parts
from cabflow.sources.files import read_daily_lake
from cabflow.sources.tables import SERVICES, with_trip_times
from cabflow.streaming import sinks
from cabflow.streaming.sources import FILES_PER_TRIGGER, landed_trips, timed_trip_stream, trip_file_stream

log = logging.getLogger("cabflow.streaming")

# A pickup this long or longer after the previous one starts a new session.
SESSION_GAP_MINUTES = 30
# A zone with so many pickups in one spell is missed after so long without one.
SILENCE = "6 hours"
BUSY_TRIPS = 20
# Monthly files of both services may arrive in any order within a month.
DELIVERY_DELAY = "31 days"
_MERGE_IN_TASKS = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BRONZE_COLUMNS = ["service", "source_file"] + [
    {"tpep_pickup_datetime": "pickup_datetime", "tpep_dropoff_datetime": "dropoff_datetime"}.get(c, snake_case(c))
    for c in SHARED_TRIP_COLUMNS
]


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _started_with(spark: SparkSession, setting: str, value: str, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream with a setting of its own; it keeps what it was started with."""
    before = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        return writer.start()
    finally:
        spark.conf.set(setting, before)


# --------------------------------------------------------------------------- bronze


def conforms(spark: SparkSession, path: str, service: str) -> str | None:
    """Why a landed file does not match the raw schema (missing or mistyped column), or None."""
    want = {f.name: f.dataType for f in RAW_SCHEMAS[f"{service}_trips"].fields}
    have = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    missing = sorted(set(want) - set(have))
    if missing:
        return f"missing {', '.join(missing)}"
    wrong = sorted(c for c in want if have[c] != want[c])
    return f"mistyped {', '.join(wrong)}" if wrong else None


def bronze_rows(raw: DataFrame, service: str) -> DataFrame:
    """Raw rows in the bronze layout: service, source file, shared columns snake-cased, times typed."""
    timed = with_trip_times(raw.withColumn("service", F.lit(service)), service)
    shared = timed.select(
        "service", "source_file", *[c for c in SHARED_TRIP_COLUMNS if not c.startswith("tpep_")],
        "pickup_datetime", "dropoff_datetime",
    )
    renamed = snake_case_columns(shared)
    return renamed.select(*BRONZE_COLUMNS)


def start_raw_to_bronze(
    spark: SparkSession, landing: str, bronze: str, rejected: str, checkpoint: str,
    files_per_trigger: int = FILES_PER_TRIGGER, available_now: bool = True,
) -> list[StreamingQuery]:
    """Load each landed file of both services once into the bronze table at ``bronze``.

    A micro-batch lists its new files, checks each file's own schema and
    loads the conforming ones whole; a file with a missing or mistyped column
    is written to ``rejected`` with the reason and none of its rows load.
    Each batch replaces its own output folder, so a replayed batch cannot
    double rows.
    """
    queries = []
    for s in SERVICES:
        stream = trip_file_stream(spark, landing, s, files_per_trigger).select(
            F.col("_metadata.file_path").alias("_path")
        )

        def handle(batch: DataFrame, batch_id: int, service: str = s) -> None:
            paths = sorted(r[0] for r in batch.distinct().collect())
            reasons = {p: conforms(spark, p, service) for p in paths}
            good = [p for p in paths if reasons[p] is None]
            bad = [(service, p, reasons[p]) for p in paths if reasons[p] is not None]
            schema = RAW_SCHEMAS[f"{service}_trips"]
            rows = bronze_rows(spark.read.schema(schema).parquet(*good), service) if good else None
            if rows is not None:
                sinks.write_batch(rows, f"{bronze}/service={service}", batch_id)
            if bad:
                log.warning("rejected files: %s", bad)
                sinks.write_batch(
                    spark.createDataFrame(bad, "service string, file string, reason string"),
                    f"{rejected}/service={service}", batch_id,
                )

        queries.append(
            sinks.start_batches(stream, handle, f"{checkpoint}/{s}", available_now=available_now)
        )
    return queries


def read_bronze(spark: SparkSession, bronze: str) -> DataFrame:
    """The bronze table: every row of every loaded file once."""
    return spark.read.parquet(bronze).drop(sinks.BATCH_COL).select(*BRONZE_COLUMNS)


def raw_to_bronze(
    spark: SparkSession, landing: str, root: str, files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    for q in start_raw_to_bronze(
        spark, landing, f"{root}/bronze", f"{root}/rejected", f"{root}/checkpoints/bronze", files_per_trigger
    ):
        _run(q)
    return read_bronze(spark, f"{root}/bronze")


# --------------------------------------------------------------------------- daily lake


def start_files_to_daily_lake(
    spark: SparkSession, landing: str, lake: str, checkpoint: str,
    files_per_trigger: int = FILES_PER_TRIGGER, available_now: bool = True,
) -> StreamingQuery:
    """Append each arriving green file's cleaned rows to their pickup-date folders of ``lake``.

    The file sink commits each micro-batch atomically in its log, and readers
    of ``lake`` see committed files only, so a restart neither loses nor
    doubles rows.
    """
    raw = trip_file_stream(spark, landing, "green", files_per_trigger)
    cleaned = clean_positive_trips(raw.drop("source_file"))
    rows = with_date_parts(
        snake_case_columns(cleaned.withColumn("lpep_pickup_date", pickup_date("lpep_pickup_datetime"))).select(
            *LAKE_COLUMNS
        ),
        "lpep_pickup_date",
    )
    writer = (
        rows.writeStream.format("parquet")
        .option("path", lake)
        .option("checkpointLocation", checkpoint)
        .partitionBy("year", "month", "day")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def files_to_daily_lake(
    spark: SparkSession, landing: str, root: str, files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    _run(start_files_to_daily_lake(spark, landing, f"{root}/lake", f"{root}/checkpoints/lake", files_per_trigger))
    return read_daily_lake(spark, f"{root}/lake")


# --------------------------------------------------------------------------- windowed counts


def start_hourly_zone_counts(
    spark: SparkSession, landing: str, out: str, checkpoint: str,
    files_per_trigger: int = FILES_PER_TRIGGER, available_now: bool = True,
) -> StreamingQuery:
    """Pickups per zone in tumbling one-hour windows, kept in state and logged per batch (update mode)."""
    trips = timed_trip_stream(spark, landing, ["PULocationID"], files_per_trigger).where(
        F.col("pickup_datetime").isNotNull() & F.col("PULocationID").isNotNull()
    )
    counts = trips.groupBy(F.window("pickup_datetime", "1 hour"), F.col("PULocationID").alias("pickup_zone_id")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    flat = counts.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "pickup_zone_id", "trips"
    )
    return sinks.start_batches(
        flat, lambda df, i: sinks.write_batch(df, out, i), checkpoint, "update", available_now
    )


def hourly_zone_counts(
    spark: SparkSession, landing: str, root: str, files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    _run(start_hourly_zone_counts(spark, landing, f"{root}/hourly", f"{root}/checkpoints/hourly", files_per_trigger))
    return sinks.latest_versions(spark, f"{root}/hourly", ["window_start", "window_end", "pickup_zone_id"])


def start_sliding_borough_revenue(
    spark: SparkSession, landing: str, zones: DataFrame, out: str, checkpoint: str,
    files_per_trigger: int = FILES_PER_TRIGGER, available_now: bool = True,
) -> StreamingQuery:
    """Trips and revenue per pickup borough in one-hour windows sliding by 15 minutes (update mode).

    Each row lands in its four windows.
    """
    trips = timed_trip_stream(spark, landing, ["PULocationID", "total_amount"], files_per_trigger).where(
        F.col("pickup_datetime").isNotNull()
    )
    boroughs = zones.select(F.col("locationid").alias("PULocationID"), "borough")
    joined = trips.join(boroughs, "PULocationID")
    agg = joined.groupBy(F.window("pickup_datetime", "1 hour", "15 minutes"), "borough").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")
    )
    flat = agg.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "borough", "trips", "revenue",
    )
    return sinks.start_batches(flat, lambda df, i: sinks.write_batch(df, out, i), checkpoint, "update", available_now)


def sliding_borough_revenue(
    spark: SparkSession, landing: str, zones: DataFrame, root: str, files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    _run(start_sliding_borough_revenue(
        spark, landing, zones, f"{root}/sliding", f"{root}/checkpoints/sliding", files_per_trigger
    ))
    return sinks.latest_versions(spark, f"{root}/sliding", ["window_start", "window_end", "borough"])


def start_zone_slot_pickups(
    spark: SparkSession, landing: str, out: str, checkpoint: str, gap_minutes: int = SESSION_GAP_MINUTES,
    files_per_trigger: int = FILES_PER_TRIGGER, available_now: bool = True,
) -> StreamingQuery:
    """Per zone and time slot of ``gap_minutes``: the first and last pickup and their number.

    Pickups of one slot are less than ``gap_minutes`` apart, so they always
    belong to one session. The state grows with zones and time, not with trips,
    and a batch writes only the slots it changed.
    """
    trips = timed_trip_stream(spark, landing, ["PULocationID"], files_per_trigger).where(
        F.col("pickup_datetime").isNotNull() & F.col("PULocationID").isNotNull()
    )
    slot = F.floor(F.unix_micros(wallclock_as_instant("pickup_datetime")) / (gap_minutes * 60_000_000))
    slots = trips.groupBy(F.col("PULocationID").alias("pickup_zone_id"), slot.alias("slot")).agg(
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
        F.count(F.lit(1)).alias("trips"),
    )
    return sinks.start_batches(slots, lambda df, i: sinks.write_batch(df, out, i), checkpoint, "update", available_now)


def activity_sessions(slots: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions of pickups per zone, closed ``gap_minutes`` after the last one, from slots no longer than that."""
    in_order = Window.partitionBy("pickup_zone_id").orderBy("slot")
    pause = micros_between(F.lag("last_pickup").over(in_order), "first_pickup")
    starts = F.when(pause < gap_minutes * 60_000_000, 0).otherwise(1)
    numbered = slots.withColumn("_starts", starts).withColumn("_session", F.sum("_starts").over(in_order))
    return numbered.groupBy("pickup_zone_id", "_session").agg(
        F.min("first_pickup").alias("session_start"),
        F.timestamp_add("MINUTE", F.lit(gap_minutes), F.max("last_pickup")).alias("session_end"),
        F.sum("trips").alias("trips"),
    ).drop("_session")


def zone_activity_sessions(
    spark: SparkSession, landing: str, root: str, files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Sessions over everything that has landed; only the counts per slot are streaming state."""
    _run(start_zone_slot_pickups(
        spark, landing, f"{root}/slots", f"{root}/checkpoints/slots", files_per_trigger=files_per_trigger
    ))
    return activity_sessions(sinks.latest_versions(spark, f"{root}/slots", ["pickup_zone_id", "slot"]))


# --------------------------------------------------------------------------- dedupe


def start_dedupe_trips(
    spark: SparkSession, landing: str, out: str, checkpoint: str,
    files_per_trigger: int = FILES_PER_TRIGGER, available_now: bool = True,
) -> StreamingQuery:
    """Pass on the first arriving row of each (service, vendor, pickup); seen keys live in the state.

    There may be as many keys as trips, so the state is kept on disk. The file
    sink's commit log makes the output exactly-once, so a key is never written
    twice, also across restarts.
    """
    trips = timed_trip_stream(
        spark, landing, ["VendorID", "fare_amount", "total_amount"], files_per_trigger
    ).where(F.col("VendorID").isNotNull() & F.col("pickup_datetime").isNotNull())
    firsts = trips.select(
        "service", F.col("VendorID").alias("vendor_id"), "pickup_datetime", "dropoff_datetime",
        "fare_amount", "total_amount",
    ).dropDuplicates(["service", "vendor_id", "pickup_datetime"])
    writer = (
        firsts.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _started_with(spark, _STATE_STORE, _ON_DISK, writer)


def dedupe_trips(
    spark: SparkSession, landing: str, root: str, files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    _run(start_dedupe_trips(spark, landing, f"{root}/dedupe", f"{root}/checkpoints/dedupe", files_per_trigger))
    return spark.read.parquet(f"{root}/dedupe")


# --------------------------------------------------------------------------- watermark


def start_late_rows_watermark(
    spark: SparkSession, landing: str, out: str, checkpoint: str, delay: str = "2 hours",
    files_per_trigger: int = FILES_PER_TRIGGER, available_now: bool = True,
) -> StreamingQuery:
    """Hourly zone counts under an event-time watermark of ``delay``, emitted when a window closes.

    The watermark trails the latest pickup seen by ``delay``. A row whose window
    the watermark has closed by the batch before is dropped;
    :func:`late_rows` counts those rows.
    """
    trips = timed_trip_stream(spark, landing, ["PULocationID"], files_per_trigger).where(
        F.col("pickup_datetime").isNotNull() & F.col("PULocationID").isNotNull()
    )
    counts = (
        trips.withColumn("event_time", wallclock_as_instant("pickup_datetime"))
        .withWatermark("event_time", delay)
        .groupBy(F.window("event_time", "1 hour"), F.col("PULocationID").alias("pickup_zone_id"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .select(
            instant_as_wallclock("window.start").alias("window_start"),
            instant_as_wallclock("window.end").alias("window_end"),
            "pickup_zone_id", "trips",
        )
    )
    writer = (
        counts.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def late_rows(closed: DataFrame, landed: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Closed windows with the trips emitted for them and the rows that came too late for each.

    ``landed`` has the ``pickup_datetime`` and ``PULocationID`` of every row
    that has arrived. Windows that end ``delay`` or more before the latest of
    these pickups are closed, so what landed in them and was not emitted was
    dropped. Windows whose rows were all late appear with no trips, also those
    after the last emitted one: a single pickup dated far ahead closes them all.
    """
    landed = landed.where(F.col("pickup_datetime").isNotNull() & F.col("PULocationID").isNotNull())
    hour = F.floor(F.unix_micros(wallclock_as_instant("pickup_datetime")) / 3_600_000_000) * 3_600_000_000
    arrived = (
        landed.groupBy(
            instant_as_wallclock(F.timestamp_micros(hour.cast("bigint"))).alias("window_start"),
            F.col("PULocationID").alias("pickup_zone_id"),
        )
        .agg(F.count(F.lit(1)).alias("arrived"))
        .withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 1 HOUR"))
    )
    watermark = landed.select(F.max("pickup_datetime") - F.lit(delay).cast("interval")).scalar()
    return (
        arrived.where(F.col("window_end") <= watermark)
        .join(closed.drop("window_end"), ["window_start", "pickup_zone_id"], "left")
        .select(
            "window_start", "window_end", "pickup_zone_id",
            F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
            (F.col("arrived") - F.coalesce("trips", F.lit(0))).cast("bigint").alias("rows_dropped_late"),
        )
    )


def late_rows_watermark(
    spark: SparkSession, landing: str, root: str, delay: str = "2 hours", files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Closed hourly windows per zone, each with the number of rows the watermark dropped."""
    _run(start_late_rows_watermark(
        spark, landing, f"{root}/watermark", f"{root}/checkpoints/watermark", delay, files_per_trigger
    ))
    return late_rows(spark.read.parquet(f"{root}/watermark"), landed_trips(spark, landing, ["PULocationID"]), delay)


# --------------------------------------------------------------------------- silent zones


def start_silent_zones(
    spark: SparkSession, landing: str, out: str, checkpoint: str, silence: str = SILENCE, busy_trips: int = BUSY_TRIPS,
    delay: str = DELIVERY_DELAY, files_per_trigger: int = FILES_PER_TRIGGER, available_now: bool = True,
) -> StreamingQuery:
    """Report a busy zone once when it has had no pickup for ``silence``.

    Pickups up to ``silence`` apart form one spell of activity. Once the
    watermark, which trails the latest pickup by ``delay``, has passed the end
    of the silence, the spell leaves the state and is written, if it had
    ``busy_trips`` pickups or more. The state holds one row for each open
    spell, and tasks merge the pickups of a busy zone before they exchange them.

    A pickup outside the month of its file comes from a wrong meter clock. It
    is left out, as one of them far ahead would end every spell.
    """
    month = F.substring(F.col("pickup_datetime").cast("string"), 1, 7)
    pickups = timed_trip_stream(spark, landing, ["PULocationID"], files_per_trigger).where(
        F.col("PULocationID").isNotNull() & (month == file_month("source_file"))
    )
    spells = (
        pickups.withColumn("event_time", wallclock_as_instant("pickup_datetime"))
        .withWatermark("event_time", delay)
        .groupBy(F.session_window("event_time", silence), F.col("PULocationID").alias("pickup_zone_id"))
        .agg(F.max("event_time").alias("last"), F.count(F.lit(1)).alias("trips"))
        .where(F.col("trips") >= busy_trips)
        .select(
            "pickup_zone_id",
            instant_as_wallclock("session_window.start").alias("active_since"),
            instant_as_wallclock("last").alias("last_pickup"),
            "trips",
        )
    )
    writer = (
        spells.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _started_with(spark, _MERGE_IN_TASKS, "true", writer)


def silent_zones(
    spark: SparkSession, landing: str, root: str, silence: str = SILENCE, busy_trips: int = BUSY_TRIPS,
    delay: str = DELIVERY_DELAY, files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """Every silence of a busy zone reported so far, with the spell of activity before it."""
    out = f"{root}/silent"
    _run(start_silent_zones(
        spark, landing, out, f"{root}/checkpoints/silent", silence, busy_trips, delay, files_per_trigger
    ))
    return spark.read.parquet(out)


# --------------------------------------------------------------------------- incremental fact


def start_fact_trips_incremental(
    spark: SparkSession, landing: str, zones: DataFrame, store: str, checkpoint: str, service: str,
    files_per_trigger: int = FILES_PER_TRIGGER, available_now: bool = True,
) -> StreamingQuery:
    """Merge each batch of one service's arriving files into the fact store by (service_type, tripid).

    Each micro-batch is a batch of the store under its own name, so a replay
    replaces it.
    """
    dim = dim_zones_model(zones)
    stream = trip_file_stream(spark, landing, service, files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge.merge_raw(store, {service: batch}, dim, f"{service}-{batch_id}")

    return sinks.start_batches(stream, handle, f"{checkpoint}/{service}", available_now=available_now)


def fact_trips_incremental(
    spark: SparkSession, landing: str, zones: DataFrame, root: str, files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Drain both services' streams into the fact store, one service after the other."""
    for s in SERVICES:
        _run(start_fact_trips_incremental(
            spark, landing, zones, f"{root}/fact_store", f"{root}/checkpoints/fact", s, files_per_trigger
        ))
    return merge.fact_from_store(spark, f"{root}/fact_store")
