"""Jobs whose results are estimates, samples, graph measures or fitted models.

None has a single exact SQL statement; their checks compare against
brute-force computations, stated error bounds or held-out accuracy.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from tripflow.functions.columns import normalize_timestamps
from tripflow.operators import approx, graph, models, trips as trip_ops
from tripflow.operators.weather import PERIOD_END, PERIOD_START, hourly_readings
from tripflow.plans.inputs import load_inputs, raw_trips

logger = logging.getLogger(__name__)

# SQL for the graph measure that has one: breadth-first hops from zone 142.
ZONE_HOP_DISTANCE_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT PULocationID AS src, DOLocationID AS dst FROM taxi_trips
                     WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL),
bfs(node, hops) AS (SELECT 142, 0
                    UNION SELECT e.dst, bfs.hops + 1 FROM bfs JOIN e ON e.src = bfs.node WHERE bfs.hops < 64)
SELECT CAST(node AS INTEGER) AS location_id, CAST(min(hops) AS INTEGER) AS hops FROM bfs GROUP BY node
"""


def approx_distinct_zone_pairs_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup date: trips and the estimated number of distinct zone pairs."""
    return approx.approx_distinct_zone_pairs_per_day(raw_trips(spark, data_dir))


def approx_fare_quantiles_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup borough: approximate 50th, 90th and 99th percentile fares."""
    return approx.approx_fare_quantiles_by_borough(load_inputs(spark, data_dir).silver())


def approx_top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zones with at least one percent of all trips."""
    return approx.approx_top_pickup_zones(raw_trips(spark, data_dir))


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """About one percent of trip records from each pickup date."""
    return approx.stratified_trip_sample(raw_trips(spark, data_dir))


def sampled_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per pickup date estimated from a ten percent sample."""
    return approx.sampled_daily_revenue(raw_trips(spark, data_dir))


def zone_flow_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of zones over the trip graph weighted by trip counts."""
    return graph.zone_flow_pagerank(raw_trips(spark, data_dir))


def zone_hop_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest trip legs from zone 142 to every reachable zone."""
    return graph.zone_hop_distance(raw_trips(spark, data_dir))


def fare_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fare model on distance and minutes."""
    return models.fare_linear_model(raw_trips(spark, data_dir))


def tip_given_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic model of the probability that a card trip is tipped."""
    return models.tip_given_model(raw_trips(spark, data_dir))


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zones clustered by their 24-hour demand profile."""
    return models.zone_demand_clusters(raw_trips(spark, data_dir))


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted duration of every enriched trip, with held-out rows marked."""
    return models.trip_duration_model(load_inputs(spark, data_dir).silver())


def zone_hourly_demand_forecast(spark: SparkSession, data_dir: str, forecast_day: dt.date = PERIOD_END.date() - dt.timedelta(days=1)) -> DataFrame:
    """Hourly pickups per zone forecast for one day; logs the error beside that of the plain average."""
    inputs = load_inputs(spark, data_dir)
    series = trip_ops.zone_hourly_demand(inputs.trips)
    readings = hourly_readings(normalize_timestamps(inputs.weather))
    forecast = models.zone_hourly_demand_forecast(series, readings, forecast_day, PERIOD_START.date()).checkpoint()
    logger.info("Forecast error for %s: %s; of each zone-hour's average: %s", forecast_day, *models.forecast_errors(forecast))
    return forecast.drop("average_pickups")


def fare_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust score of how unusual each trip's fare is."""
    inputs = load_inputs(spark, data_dir)
    return models.fare_anomaly_scores(inputs.trips, inputs.zones)
