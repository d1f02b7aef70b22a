"""Bronze, silver and gold refreshes over a table store.

* Bronze: raw trip and weather folders (Parquet and CSV mixed) become the
  ``taxi_fares`` and ``weather`` tables, zoneless stamps cast to the session
  zone.
* Silver: ``enriched_trips``, partitioned by ``pickup_date``.
* Gold: the five rollups, each computed from ``gold_summary``, partial
  aggregates of the *stored* silver table kept per pickup date.

Every table is fully replaced, and all tables of a refresh change at once, so
gold never mixes an old and a new silver, and a rerun, or a run restarted after
a stop at any point, ends with the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tripflow.functions.columns import normalize_timestamps
from tripflow.operators.enrich import enrich_trips
from tripflow.operators.rollups import GOLD_ROLLUPS, gold_summary
from tripflow.session import pin_session_zone
from tripflow.sources.files import check_format, scan_by_format, scan_mixed
from tripflow.sources.tables import TableStore, read_table

BRONZE_TRIPS = "taxi_fares"
BRONZE_WEATHER = "weather"
SILVER = "enriched_trips"
SILVER_PARTITIONS = ("pickup_date",)
SUMMARY = "gold_summary"
STAGES = ("all", "silver", "gold")
REFRESH = "refresh"  # the reason recorded with the state a full or partial refresh leaves

REPORT_SCHEMA = StructType([StructField("table_name", StringType(), False), StructField("row_count", LongType(), False)])


def ingest_bronze(
    spark: SparkSession, folder: str, csv_schema: StructType | None = None, data_format: str = "mixed"
) -> DataFrame:
    """Scan of a raw folder, by default of both formats, with zoneless stamps made session-zone stamps.

    Without ``csv_schema`` the CSV column types are inferred, which costs a
    full extra pass over the CSV files; at scale pass the declared schema
    (for trips, ``tripflow.streaming.trips.CSV_TRIP_SCHEMA``).
    """
    return normalize_timestamps(scan_by_format(spark, folder, data_format, csv_schema=csv_schema))


def write_bronze(
    store: TableStore,
    trips_folder: str,
    weather_folder: str,
    trips_csv_schema: StructType | None = None,
    weather_csv_schema: StructType | None = None,
    data_format: str = "mixed",
) -> tuple[DataFrame, DataFrame]:
    """Replace the two bronze tables from their raw folders."""
    trips = store.write(ingest_bronze(store.spark, trips_folder, trips_csv_schema, data_format), BRONZE_TRIPS)
    weather = store.write(ingest_bronze(store.spark, weather_folder, weather_csv_schema, data_format), BRONZE_WEATHER)
    return trips, weather


def write_silver(
    store: TableStore,
    trips: DataFrame,
    weather: DataFrame,
    zones: DataFrame,
    codes: DataFrame,
    rebalance: bool = True,
    weather_time_column: str = "time",
) -> DataFrame:
    """Replace ``enriched_trips`` (partitioned by pickup date) and return the stored rows.

    ``weather_time_column`` names the weather column matched with the pickup hour.

    With ``rebalance`` (the default) silver is shuffled on the pickup date
    before the write, so each date ends in a few well-sized files whatever
    the input order.  Inputs already clustered by time (monthly delivery
    files read in order) can skip that shuffle with ``rebalance=False``:
    each task then writes only the few dates its split covers.
    """
    silver = enrich_trips(trips, weather, zones, codes, weather_time_column)
    return store.write(silver, SILVER, partition_by=SILVER_PARTITIONS, balance=rebalance)


def write_gold(store: TableStore, silver: DataFrame | None = None) -> dict[str, DataFrame]:
    """Replace the five gold tables from stored silver (read from the store if not given).

    Silver is scanned once into :func:`dated_summary`, which is stored, and every
    rollup is derived from that table, whose size does not grow with the trips.
    """
    silver = silver if silver is not None else store.read(SILVER)
    with store.together(REFRESH):
        return write_rollups(store, store.write(dated_summary(silver), SUMMARY, partition_by=SILVER_PARTITIONS))


def dated_summary(silver: DataFrame) -> DataFrame:
    """The partial aggregates of :func:`gold_summary` with the pickup date they belong to."""
    return gold_summary(silver).withColumn("pickup_date", F.to_date("pickup_hour"))


def write_rollups(store: TableStore, summary: DataFrame) -> dict[str, DataFrame]:
    """Replace the five gold tables (one row per key) from the stored summary."""
    return {rollup.name: store.write(rollup.compute_from_summary(summary), rollup.name) for rollup in GOLD_ROLLUPS}


def table_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per written table: its name and stored row count."""
    rows = [(name, df.count()) for name, df in tables.items()]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def refresh_layers(
    spark: SparkSession,
    store: TableStore,
    trips_folder: str | None = None,
    weather_folder: str | None = None,
    zones: DataFrame | None = None,
    codes: DataFrame | None = None,
    stage: str = "all",
    trips_csv_schema: StructType | None = None,
    weather_csv_schema: StructType | None = None,
    weather_time_column: str = "time",
    data_format: str = "mixed",
) -> DataFrame:
    """Rebuild the layers and report each written table with its row count.

    ``stage`` is ``all`` (bronze, silver and gold), ``silver`` (bronze and
    silver only) or ``gold`` (gold only, from the stored silver).  The CSV
    schemas, when given, spare the type-inference pass over raw CSV files.
    """
    stage = stage.lower()
    if stage not in STAGES:
        raise ValueError(f"Unknown stage {stage!r}; expected one of {', '.join(STAGES)}")
    pin_session_zone(spark)
    if stage != "gold" and None in (trips_folder, weather_folder, zones, codes):
        raise ValueError("The silver stage needs the trip and weather folders and both lookups")
    written: dict[str, DataFrame] = {}
    silver = None
    with store.together(REFRESH):
        if stage in ("all", "silver"):
            trips, weather = write_bronze(store, trips_folder, weather_folder, trips_csv_schema, weather_csv_schema, data_format)
            written[BRONZE_TRIPS], written[BRONZE_WEATHER] = trips, weather
            silver = write_silver(store, trips, weather, zones, codes, weather_time_column=weather_time_column)
            written[SILVER] = silver
        if stage in ("all", "gold"):
            written.update(write_gold(store, silver))
    return table_report(spark, written)


def refresh_gold_only(spark: SparkSession, store: TableStore) -> DataFrame:
    """Recompute the five gold tables from the stored silver; bronze and silver are only read."""
    pin_session_zone(spark)
    return table_report(spark, write_gold(store))


# Session settings that name the inputs of a refresh when a caller does not.
TRIPS_FOLDER_SETTING = "tripflow.trips.folder"
SETTINGS = {
    "trips_folder": TRIPS_FOLDER_SETTING,
    "weather_folder": "tripflow.weather.folder",
    "zones_table": "tripflow.zones.table",
    "codes_table": "tripflow.codes.table",
    "weather_time_column": "tripflow.weather.time.column",
    "data_format": "tripflow.data.format",
}
SETTING_DEFAULTS = {"weather_time_column": "time", "data_format": "mixed"}


def resolve_settings(spark: SparkSession, **given: str | None) -> dict[str, str]:
    """Every entry of SETTINGS: as given, else as the session sets it, else its default.

    All that are missing are named in one error.
    """
    if unknown := given.keys() - SETTINGS.keys():
        raise TypeError(f"Unknown settings: {', '.join(sorted(unknown))}")
    found = {name: given.get(name) or spark.conf.get(key, None) or SETTING_DEFAULTS.get(name) for name, key in SETTINGS.items()}
    if missing := [SETTINGS[name] for name, value in found.items() if not value]:
        raise ValueError(f"Missing settings: {', '.join(missing)}")
    return found


def refresh_from_settings(spark: SparkSession, store: TableStore, **given: str | None) -> DataFrame:
    """Rebuild all layers from named settings; arguments named as in SETTINGS win over the session's.

    Zones and codes are catalog tables, named by one to three parts.  All
    settings are resolved, and both tables found, before anything is written.
    """
    found = resolve_settings(spark, **given)
    check_format(found["data_format"])
    zones, codes = read_table(spark, found["zones_table"]), read_table(spark, found["codes_table"])
    return refresh_layers(
        spark,
        store,
        found["trips_folder"],
        found["weather_folder"],
        zones,
        codes,
        weather_time_column=found["weather_time_column"],
        data_format=found["data_format"],
    )


def load_raw_trips(spark: SparkSession, folder: str | None = None) -> DataFrame:
    """Both formats of the raw trip folder, aligned by name, nothing cast or written.

    The folder defaults to the session setting ``tripflow.trips.folder``.
    Zoneless Parquet stamps and CSV stamps unite as TIMESTAMP; a folder of
    Parquet only keeps them zoneless.
    """
    folder = folder or spark.conf.get(TRIPS_FOLDER_SETTING, None)
    if not folder:
        raise ValueError(f"No trip folder given and {TRIPS_FOLDER_SETTING} is not set")
    return scan_mixed(spark, folder)


def ingest_trips(spark: SparkSession, folder: str, store: TableStore) -> DataFrame:
    """Replace bronze ``taxi_fares`` from a raw trip folder; return the stored table."""
    pin_session_zone(spark)
    return store.write(ingest_bronze(spark, folder), BRONZE_TRIPS)


def ingest_weather(spark: SparkSession, folder: str, store: TableStore) -> DataFrame:
    """Replace bronze ``weather`` from a raw weather folder; return the stored table."""
    pin_session_zone(spark)
    return store.write(ingest_bronze(spark, folder), BRONZE_WEATHER)
