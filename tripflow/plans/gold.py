"""Jobs that build silver from the raw tables and store it and the gold rollups.

Each job takes the session and the folder holding the raw tables, writes
its tables into a fresh folder under the session's shared checkpoint root,
and returns the stored table as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import rollups
from tripflow.plans.inputs import load_inputs
from tripflow.plans.layers import SILVER, SILVER_PARTITIONS
from tripflow.session import fresh_work_dir
from tripflow.sources.tables import TableStore


def stored_silver(spark: SparkSession, data_dir: str, label: str) -> tuple[TableStore, DataFrame]:
    """Write ``enriched_trips`` from the raw tables into a new store; return both."""
    store = TableStore(spark, fresh_work_dir(spark, label))
    silver = store.write(load_inputs(spark, data_dir).silver(), SILVER, partition_by=SILVER_PARTITIONS)
    return store, silver


def enriched_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver table, stored partitioned by pickup date and read back."""
    return stored_silver(spark, data_dir, "enriched_trips")[1]


def _gold(spark: SparkSession, data_dir: str, rollup: rollups.Rollup) -> DataFrame:
    store, silver = stored_silver(spark, data_dir, rollup.name)
    return store.write(rollup.compute(silver), rollup.name)


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold statistics per pickup date, from stored silver."""
    return _gold(spark, data_dir, rollups.DAILY)


def hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold statistics per clock hour of each date, from stored silver."""
    return _gold(spark, data_dir, rollups.HOURLY)


def dayofweek_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold statistics per weekday, from stored silver."""
    return _gold(spark, data_dir, rollups.DAY_OF_WEEK)


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold statistics per borough route, from stored silver."""
    return _gold(spark, data_dir, rollups.ROUTES)


def weather_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold statistics per weather label, from stored silver."""
    return _gold(spark, data_dir, rollups.WEATHER)


def hour_of_day_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics per clock hour 0-23 over silver built in-plan."""
    return rollups.hour_of_day_metrics(load_inputs(spark, data_dir).silver())


def monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics per calendar month of pickup over silver built in-plan."""
    return rollups.monthly_metrics(load_inputs(spark, data_dir).silver())


# Silver stated in SQL over the raw tables, for checking the enrichment.
ENRICHED_TRIPS_SQL = """
SELECT t.trip_id, t.VendorID AS vendor_id, t.tpep_pickup_datetime AS pickup_datetime,
       t.tpep_dropoff_datetime AS dropoff_datetime, t.passenger_count, t.trip_distance,
       t.RateCodeID AS rate_code, t.payment_type, t.fare_amount, t.extra, t.mta_tax, t.tip_amount,
       t.tolls_amount, t.improvement_surcharge, t.total_amount, t.Airport_fee AS airport_fee, t.source_file,
       w.temp, w.dwpt, w.rhum, w.prcp, w.snow, w.wdir, w.wspd, w.wpgt, w.pres, w.tsun,
       pz.Borough AS pickup_location, pz.Zone AS pickup_zone,
       dz.Borough AS dropoff_location, dz.Zone AS dropoff_zone,
       coalesce(c.w_desc, 'Unknown') AS w_desc,
       round(date_diff('second', t.tpep_pickup_datetime, t.tpep_dropoff_datetime) / 60, 2) AS trip_duration,
       CAST(t.tpep_pickup_datetime AS DATE) AS pickup_date
FROM taxi_trips t
LEFT JOIN weather_hourly w ON date_trunc('hour', t.tpep_pickup_datetime) = w.time
LEFT JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
LEFT JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
LEFT JOIN weather_codes c ON w.coco = c.w_code
"""


def _measures_sql(tag: str, with_weather: bool, with_ratio: bool) -> str:
    parts = ["count(*) AS count_trips"]
    for short, source in (("total", "total_amount"), ("fare", "fare_amount"), ("tip", "tip_amount")):
        parts += [f"avg({source}) AS avg_{short}", f"min({source}) AS min_{short}",
                  f"max({source}) AS max_{short}", f"sum({source}) AS {short}_{tag}_sum"]
    for short, source in (("duration", "trip_duration"), ("distance", "trip_distance")):
        parts += [f"avg({source}) AS avg_{short}", f"min({source}) AS min_{short}", f"max({source}) AS max_{short}"]
    if with_weather:
        parts += ["avg(prcp) AS avg_rain", "sum(prcp) AS total_rain", "avg(temp) AS avg_temp", "avg(wspd) AS avg_wind"]
    if with_ratio:
        parts.append("CASE WHEN sum(trip_duration) <> 0 THEN sum(total_amount) / sum(trip_duration) END AS profitability")
    return ",\n       ".join(parts)


def _rollup_sql(key_expr: str, key: str, tag: str, with_weather: bool, with_ratio: bool) -> str:
    return (f"WITH silver AS ({ENRICHED_TRIPS_SQL})\n"
            f"SELECT {key_expr} AS {key},\n       {_measures_sql(tag, with_weather, with_ratio)}\n"
            f"FROM silver GROUP BY 1")


# The rollups stated in SQL over the raw tables.
DAILY_METRICS_SQL = _rollup_sql("pickup_date", "pickup_date", "daily", True, False)
HOURLY_METRICS_SQL = _rollup_sql("date_trunc('hour', pickup_datetime)", "pickup_hour", "hourly", True, False)
DAYOFWEEK_METRICS_SQL = _rollup_sql("CAST(dayofweek(pickup_datetime) + 1 AS INTEGER)", "day_of_week", "dow", False, False)
TOP_ROUTES_SQL = _rollup_sql("concat_ws(' > ', pickup_location, dropoff_location)", "route", "route", False, True)
WEATHER_METRICS_SQL = _rollup_sql("w_desc", "w_desc", "weather", True, True)
HOUR_OF_DAY_METRICS_SQL = _rollup_sql("CAST(hour(pickup_datetime) AS INTEGER)", "hour_of_day", "hod", False, True)
MONTHLY_METRICS_SQL = _rollup_sql("CAST(date_trunc('month', pickup_date) AS DATE)", "pickup_month", "month", False, True)


def gold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial aggregates per (pickup hour, pickup borough, dropoff borough, label) from which gold derives."""
    return rollups.gold_summary(load_inputs(spark, data_dir).silver())


def _summary_sql() -> str:
    parts = ["count(*) AS n"]
    for source in rollups.SUMMARY_MEASURES:
        parts += [f"sum({source}) AS s_{source}", f"count({source}) AS c_{source}",
                  f"min({source}) AS lo_{source}", f"max({source}) AS hi_{source}"]
    for source in rollups.SUMMARY_WEATHER:
        parts += [f"sum({source}) AS s_{source}", f"count({source}) AS c_{source}"]
    return (f"WITH silver AS ({ENRICHED_TRIPS_SQL})\n"
            "SELECT date_trunc('hour', pickup_datetime) AS pickup_hour, pickup_location, dropoff_location, w_desc,\n       "
            + ",\n       ".join(parts) + "\nFROM silver GROUP BY 1, 2, 3, 4")


# The gold summary stated in SQL over the raw tables.
GOLD_SUMMARY_SQL = _summary_sql()
