"""Structured Streaming jobs over a landing folder where trip files arrive.

New ``*.parquet`` and ``*.csv`` files directly in the landing folder are read
as they land, with a declared schema (no inference on a stream), and each
job keeps its progress in a checkpoint folder.  Restarting a job with the
same checkpoint resumes where it stopped: no file is read twice or skipped.

* File sinks (ingest, enrichment, dedupe) are
  exactly-once through the sink's own commit log.
* Sinks fed by ``foreachBatch`` write each micro-batch to a folder named by
  its batch id with overwrite, so a batch replayed after a failure replaces
  its own output instead of adding to it.
* Aggregates whose rows change as data arrives keep their state in the
  state store.  The running weather rollup (a few dozen rows) replaces its
  table with the complete result at every batch; window counts, which grow
  with history, add only the windows a batch changed, and readers take the
  latest count of each.

Jobs run with ``trigger(availableNow=True)``: each run processes every file
that has landed, in arrival order, then stops; run them on a schedule or
switch the trigger to ``processingTime`` for a long-running query.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tripflow.functions.columns import PICKUP, col, normalize_timestamps
from tripflow.operators.enrich import enrich_trips
from tripflow.operators.quality import with_reasons
from tripflow.operators.rollups import WEATHER as WEATHER_ROLLUP
from tripflow.session import pin_session_zone

# The raw trip record: (name, type); pickup and dropoff are zoneless in Parquet.
TRIP_FIELDS = (
    ("trip_id", LongType()),
    ("VendorID", IntegerType()),
    ("tpep_pickup_datetime", TimestampNTZType()),
    ("tpep_dropoff_datetime", TimestampNTZType()),
    ("passenger_count", LongType()),
    ("trip_distance", DoubleType()),
    ("RateCodeID", LongType()),
    ("store_and_fwd_flag", StringType()),
    ("PULocationID", IntegerType()),
    ("DOLocationID", IntegerType()),
    ("payment_type", LongType()),
    ("fare_amount", DoubleType()),
    ("extra", DoubleType()),
    ("mta_tax", DoubleType()),
    ("tip_amount", DoubleType()),
    ("tolls_amount", DoubleType()),
    ("improvement_surcharge", DoubleType()),
    ("total_amount", DoubleType()),
    ("congestion_surcharge", DoubleType()),
    ("Airport_fee", DoubleType()),
    ("source_file", StringType()),
    ("_rescued_data", StringType()),
)

PARQUET_TRIP_SCHEMA = StructType([StructField(n, t) for n, t in TRIP_FIELDS])
CSV_TRIP_SCHEMA = StructType(
    [StructField(n, TimestampType() if isinstance(t, TimestampNTZType) else t) for n, t in TRIP_FIELDS]
)


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job reads, writes and keeps its progress."""

    landing: str
    output: str
    checkpoint: str


def read_trip_stream(
    spark: SparkSession, landing: str, max_files_per_trigger: int = 1, zoned: bool = True
) -> DataFrame:
    """New trip files of both formats as one stream.

    With ``zoned`` the stamps become session-zone TIMESTAMP (as bronze
    holds them); without, both formats keep the zoneless wall-clock value
    (as delivered).  ``max_files_per_trigger`` bounds each micro-batch, so
    a backlog of many files is processed in order in batches of bounded
    size.
    """
    pin_session_zone(spark)
    parquet = (
        spark.readStream.schema(PARQUET_TRIP_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(f"{landing.rstrip('/')}/*.parquet")
    )
    csv = (
        spark.readStream.schema(CSV_TRIP_SCHEMA if zoned else PARQUET_TRIP_SCHEMA)
        .option("header", "true")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .csv(f"{landing.rstrip('/')}/*.csv")
    )
    return (normalize_timestamps(parquet) if zoned else parquet).unionByName(csv)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _file_sink(df: DataFrame, paths: StreamPaths, partition_by: tuple[str, ...] = ()) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", paths.output)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start()


def ingest_trip_stream(spark: SparkSession, paths: StreamPaths) -> None:
    """Append every newly landed trip file to the bronze trip table, exactly once."""
    _run(_file_sink(read_trip_stream(spark, paths.landing), paths))


def enrich_trip_stream(
    spark: SparkSession, paths: StreamPaths, weather: DataFrame, zones: DataFrame, codes: DataFrame
) -> None:
    """Enrich arriving trips exactly as silver does and append them, partitioned by pickup date.

    Weather, zones and codes are static tables read at start; each arriving
    trip probes their broadcast copies.  Trips of one date are then written by
    one task, which sorts only those and not a whole block of a large file.
    """
    trips = read_trip_stream(spark, paths.landing)
    silver = enrich_trips(trips, normalize_timestamps(weather), zones, codes)
    _run(_file_sink(silver.repartition("pickup_date"), paths, ("pickup_date",)))


def configure_state_store(spark: SparkSession) -> None:
    """Keep large streaming state in RocksDB (off the JVM heap) unless a provider is set.

    Each micro-batch then saves what it changed in the state, not the files of
    the whole state, unless the session says otherwise.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    if spark.conf.get(key, default) == default:
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    changes = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
    if spark.conf.get(changes, None) is None:
        spark.conf.set(changes, "true")


def dedupe_trip_stream(spark: SparkSession, paths: StreamPaths) -> None:
    """Emit each trip id once, the first time it arrives, across files and restarts.

    The state holds every trip id seen so far (exact, no watermark), kept in
    the RocksDB state store and checkpointed with the query.  Records are
    emitted as delivered, stamps zoneless.
    """
    configure_state_store(spark)
    trips = read_trip_stream(spark, paths.landing, zoned=False)
    _run(_file_sink(trips.dropDuplicates(["trip_id"]), paths))


def is_misdated() -> Column:
    """True for a record picked up after the month its delivery file is named for."""
    month = F.to_date(F.concat(F.regexp_extract(col("source_file"), r"(\d{4}-\d{2})", 1), F.lit("-01")))
    return F.coalesce(F.to_date(col(PICKUP)) >= F.add_months(month, 1), F.lit(False))


def hourly_pickups_with_watermark(
    spark: SparkSession, paths: StreamPaths, delay: str = "2 hours", window: str = "1 hour"
) -> None:
    """Pickups per event-time window; records older than the watermark are dropped as too late.

    The watermark lies ``delay`` behind the latest pickup of earlier files.
    Misdated records (see :func:`is_misdated`) would push it years ahead, so
    they go to a side table (:func:`misdated_path`) and count in no window.
    Read the counts, open windows included, with :func:`read_window_table`.
    """
    configure_state_store(spark)
    trips = read_trip_stream(spark, paths.landing)
    _run(_file_sink(trips.filter(is_misdated()), StreamPaths(paths.landing, misdated_path(paths), f"{paths.checkpoint}/misdated")))
    counts = (
        trips.filter(~is_misdated())
        .withWatermark(PICKUP, delay)
        .groupBy(F.window(col(PICKUP), window).alias("w"))
        .agg(F.count(F.lit(1)).alias("pickups"))
    )
    out = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "pickups")
    _changed_windows_to_table(out, StreamPaths(paths.landing, paths.output, f"{paths.checkpoint}/counts"))


def misdated_path(paths: StreamPaths) -> str:
    """Where the watermarked count puts the misdated records."""
    return f"{paths.output}_misdated"


def late_records(spark: SparkSession, paths: StreamPaths) -> int:
    """How many records the watermarked count dropped as too late, once it has read all landed files."""
    root = paths.landing.rstrip("/")
    landed = spark.read.schema(PARQUET_TRIP_SCHEMA).option("pathGlobFilter", "*.parquet").parquet(root)
    csv = spark.read.schema(PARQUET_TRIP_SCHEMA).option("header", "true").option("pathGlobFilter", "*.csv").csv(root)
    on_time = landed.unionByName(csv).filter(col(PICKUP).isNotNull() & ~is_misdated()).count()
    return on_time - (read_window_table(spark, paths.output).agg(F.sum("pickups")).first()[0] or 0)


def _replace_table(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def _complete_to_table(df: DataFrame, paths: StreamPaths) -> None:
    query = (
        df.writeStream.outputMode("complete")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(_replace_table(paths.output))
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def _changed_windows_to_table(counts: DataFrame, paths: StreamPaths) -> None:
    """Store the windows each micro-batch changed, with their full counts, in a folder of its own.

    Nothing stored is ever rewritten, so a stop at any point loses no window,
    and a replayed batch replaces only its own folder.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{paths.output}/batch_id={batch_id}")

    query = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def zone_sliding_demand_stream(
    spark: SparkSession, paths: StreamPaths, window: str = "60 minutes", slide: str = "15 minutes"
) -> None:
    """Pickups per zone in sliding windows, nothing dropped as late.

    The state store keeps every window's count; each micro-batch emits only
    the windows it changed (update mode), so the cost of a batch follows
    what arrived, not the length of history.  Read the table with
    :func:`read_window_table`.
    """
    configure_state_store(spark)
    trips = read_trip_stream(spark, paths.landing)
    counts = trips.groupBy(F.window(col(PICKUP), window, slide).alias("w"), col("PULocationID")).agg(
        F.count(F.lit(1)).alias("pickups")
    )
    out = counts.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.col("PULocationID").alias("location_id"),
        "pickups",
    )
    _changed_windows_to_table(out, paths)


def read_window_table(spark: SparkSession, path: str) -> DataFrame:
    """The latest count of every window (and zone, if the table has zones)."""
    stored = spark.read.parquet(path)
    keys = [c for c in stored.columns if c not in ("pickups", "batch_id")]
    return stored.groupBy(*keys).agg(F.max_by("pickups", "batch_id").alias("pickups"))


def weather_metrics_stream(
    spark: SparkSession, paths: StreamPaths, weather: DataFrame, zones: DataFrame, codes: DataFrame
) -> None:
    """Keep the weather-label rollup current as trips arrive (running per-label state)."""
    configure_state_store(spark)
    trips = read_trip_stream(spark, paths.landing)
    silver = enrich_trips(trips, normalize_timestamps(weather), zones, codes)
    _complete_to_table(WEATHER_ROLLUP.compute(silver), paths)


def _batch_folder_writer(valid_path: str, quarantine_path: str, trip_columns: list[str]):
    """Write a batch's valid and failing records; its files are read for each.

    Of the failing records only the columns that the rules test are read, which
    costs less than to keep whole records between the two writes.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        valid = batch.filter(F.size("reasons") == 0).select(*[col(c) for c in trip_columns])
        rejected = batch.filter(F.size("reasons") > 0).select(col("trip_id"), F.col("reasons"))
        valid.write.mode("overwrite").parquet(f"{valid_path}/batch_id={batch_id}")
        rejected.write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")

    return write


def quarantine_trip_stream(
    spark: SparkSession, landing: str, valid_path: str, quarantine_path: str, checkpoint: str, zones: DataFrame
) -> None:
    """Route each arriving record to the valid or the quarantine table under the quality rules.

    Each micro-batch writes its two outputs into folders named by its batch
    id, replacing them if the batch is replayed, so both tables hold every
    input record exactly once between them.
    """
    trips = read_trip_stream(spark, landing)
    tagged = with_reasons(trips, zones)
    query = (
        tagged.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_batch_folder_writer(valid_path, quarantine_path, [n for n, _ in TRIP_FIELDS]))
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def read_batch_table(spark: SparkSession, path: str) -> DataFrame:
    """A table written one folder per micro-batch, without the batch id column."""
    return spark.read.parquet(path).drop("batch_id")
