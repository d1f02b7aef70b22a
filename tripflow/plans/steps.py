"""Each step of the silver build and each column function as its own job over the raw tables.

Silver is a chain of small steps (timestamp casts, the weather join, the
two zone roles, the label join, column drops and renames, derived
columns).  These jobs run one step at a time on the raw tables, which is
how a step is inspected or checked in isolation.  The ``*_SQL`` constants
state the same results in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions import columns
from tripflow.operators import enrich, rollups
from tripflow.plans.gold import ENRICHED_TRIPS_SQL, _measures_sql
from tripflow.plans.inputs import load_inputs, raw_trips


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips with zoneless stamps cast to session-zone timestamps."""
    return columns.normalize_timestamps(raw_trips(spark, data_dir))


def drop_optional_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips without the columns silver does not keep."""
    return columns.drop_present(raw_trips(spark, data_dir), enrich.TRIP_DROPS)


def standardize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips with columns renamed to the silver spelling."""
    return columns.standardize_names(raw_trips(spark, data_dir))


def zone_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup in its pickup role."""
    role = enrich.PICKUP_ROLE
    out = enrich.zone_roles(load_inputs(spark, data_dir).zones, role)
    return out.withColumnRenamed(role.lookup_key, role.trip_key)


def project_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather-code lookup narrowed to code and label."""
    return enrich.project_codes(load_inputs(spark, data_dir).codes)


def _bronze(spark: SparkSession, data_dir: str):
    inputs = load_inputs(spark, data_dir)
    return inputs, columns.normalize_timestamps(inputs.trips), columns.normalize_timestamps(inputs.weather)


def join_hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with the weather rows of its pickup hour."""
    _, trips, weather = _bronze(spark, data_dir)
    return enrich.join_hourly_weather(trips, weather).drop(enrich.WEATHER_CODE)


def join_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with its pickup borough and zone."""
    inputs, trips, _ = _bronze(spark, data_dir)
    return enrich.join_pickup_zone(trips, inputs.zones)


def join_dropoff_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with its dropoff borough and zone."""
    inputs, trips, _ = _bronze(spark, data_dir)
    return enrich.join_dropoff_zone(trips, inputs.zones)


def join_weather_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with its pickup hour's weather and weather label."""
    inputs, trips, weather = _bronze(spark, data_dir)
    joined = enrich.join_weather_code(enrich.join_hourly_weather(trips, weather), inputs.codes)
    return joined.drop(enrich.WEATHER_CODE)


def hour_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip's pickup floored to the hour."""
    trips = raw_trips(spark, data_dir)
    return trips.select("trip_id", columns.hour_bucket(F.col(columns.PICKUP)).alias("pickup_hour"))


def trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip's duration in minutes."""
    trips = raw_trips(spark, data_dir)
    pickup, dropoff = F.col(columns.PICKUP), F.col(columns.DROPOFF)
    return trips.select("trip_id", columns.trip_duration(pickup, dropoff).alias("trip_duration"))


def pickup_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip's pickup date."""
    trips = raw_trips(spark, data_dir)
    return trips.select("trip_id", columns.pickup_date(F.col(columns.PICKUP)).alias("pickup_date"))


def day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip's pickup weekday, 1 = Sunday."""
    trips = raw_trips(spark, data_dir)
    return trips.select("trip_id", columns.day_of_week(F.col(columns.PICKUP)).alias("day_of_week"))


def route_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each enriched trip's borough route."""
    silver = load_inputs(spark, data_dir).silver()
    return silver.select(
        "trip_id", columns.route_label(F.col("pickup_location"), F.col("dropoff_location")).alias("route")
    )


def default_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each enriched trip's weather label (``Unknown`` when missing)."""
    return load_inputs(spark, data_dir).silver().select("trip_id", "w_desc")


def measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold statistics block over all silver rows, weather and revenue per minute included."""
    silver = load_inputs(spark, data_dir).silver()
    return silver.agg(*rollups.measure_summary("all", with_weather=True, with_ratio=True))


def profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per minute (a ratio of sums) per pickup borough."""
    silver = load_inputs(spark, data_dir).silver()
    return silver.groupBy("pickup_location").agg(rollups.profitability())


_DROPPED = "store_and_fwd_flag, PULocationID, DOLocationID, congestion_surcharge, _rescued_data"
_WEATHER_SQL = "w.temp, w.dwpt, w.rhum, w.prcp, w.snow, w.wdir, w.wspd, w.wpgt, w.pres, w.tsun"
_WEATHER_JOIN_SQL = "FROM taxi_trips t LEFT JOIN weather_hourly w ON date_trunc('hour', t.tpep_pickup_datetime) = w.time"

NORMALIZE_TIMESTAMPS_SQL = "SELECT * FROM taxi_trips"
DROP_OPTIONAL_COLUMNS_SQL = f"SELECT * EXCLUDE ({_DROPPED}) FROM taxi_trips"
STANDARDIZE_NAMES_SQL = """
SELECT trip_id, VendorID AS vendor_id, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime, passenger_count, trip_distance, RateCodeID AS rate_code,
       store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee AS airport_fee,
       source_file, _rescued_data
FROM taxi_trips
"""
ZONE_ROLES_SQL = "SELECT LocationID AS PULocationID, Borough AS pickup_location, Zone AS pickup_zone FROM taxi_zones"
PROJECT_CODES_SQL = "SELECT w_code, w_desc FROM weather_codes"
JOIN_HOURLY_WEATHER_SQL = f"SELECT t.*, {_WEATHER_SQL} {_WEATHER_JOIN_SQL}"
JOIN_PICKUP_ZONE_SQL = """
SELECT t.*, z.Borough AS pickup_location, z.Zone AS pickup_zone
FROM taxi_trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
"""
JOIN_DROPOFF_ZONE_SQL = """
SELECT t.*, z.Borough AS dropoff_location, z.Zone AS dropoff_zone
FROM taxi_trips t LEFT JOIN taxi_zones z ON t.DOLocationID = z.LocationID
"""
JOIN_WEATHER_CODE_SQL = f"""
SELECT t.*, {_WEATHER_SQL}, coalesce(c.w_desc, 'Unknown') AS w_desc
{_WEATHER_JOIN_SQL} LEFT JOIN weather_codes c ON w.coco = c.w_code
"""
HOUR_BUCKET_SQL = "SELECT trip_id, date_trunc('hour', tpep_pickup_datetime) AS pickup_hour FROM taxi_trips"
TRIP_DURATION_SQL = """
SELECT trip_id, round(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60, 2) AS trip_duration
FROM taxi_trips
"""
PICKUP_DATE_SQL = "SELECT trip_id, CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM taxi_trips"
DAY_OF_WEEK_SQL = "SELECT trip_id, CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS day_of_week FROM taxi_trips"
ROUTE_LABEL_SQL = (
    f"WITH silver AS ({ENRICHED_TRIPS_SQL}) "
    "SELECT trip_id, concat_ws(' > ', pickup_location, dropoff_location) AS route FROM silver"
)
DEFAULT_LABEL_SQL = f"WITH silver AS ({ENRICHED_TRIPS_SQL}) SELECT trip_id, w_desc FROM silver"
PROFITABILITY_SQL = (
    f"WITH silver AS ({ENRICHED_TRIPS_SQL}) SELECT pickup_location, "
    "CASE WHEN sum(trip_duration) <> 0 THEN sum(total_amount) / sum(trip_duration) END AS profitability "
    "FROM silver GROUP BY 1"
)
MEASURE_SUMMARY_SQL = f"WITH silver AS ({ENRICHED_TRIPS_SQL}) SELECT {_measures_sql('all', True, True)} FROM silver"
