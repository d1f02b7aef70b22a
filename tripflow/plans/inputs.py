"""The four raw tables a job reads, from a folder of ``<name>.parquet`` files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripflow.functions.columns import normalize_timestamps
from tripflow.operators.enrich import enrich_trips
from tripflow.session import pin_session_zone

TRIPS = "taxi_trips"
WEATHER = "weather_hourly"
ZONES = "taxi_zones"
CODES = "weather_codes"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Inputs:
    """Raw trips and weather (zoneless stamps) with the zone and code lookups."""

    trips: DataFrame
    weather: DataFrame
    zones: DataFrame
    codes: DataFrame

    def silver(self) -> DataFrame:
        """Silver rows built in-plan: bronze casts, then the enrichment joins."""
        return enrich_trips(normalize_timestamps(self.trips), normalize_timestamps(self.weather), self.zones, self.codes)


def load_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Pin the session zone and read the four raw tables under ``data_dir``."""
    pin_session_zone(spark)
    return Inputs(
        trips=read_input(spark, data_dir, TRIPS),
        weather=read_input(spark, data_dir, WEATHER),
        zones=read_input(spark, data_dir, ZONES),
        codes=read_input(spark, data_dir, CODES),
    )


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pin the session zone and read the raw trip table."""
    pin_session_zone(spark)
    return read_input(spark, data_dir, TRIPS)


def raw_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pin the session zone and read the raw hourly weather table."""
    pin_session_zone(spark)
    return read_input(spark, data_dir, WEATHER)
