"""Jobs over silver rows built in-plan from the raw tables.

Silver is the enrichment of every trip (see ``tripflow.operators.enrich``);
these jobs group, rank and correlate it.  The ``*_SQL`` constants state the
same results in SQL over the raw tables, with silver as a common table
expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import breakdowns
from tripflow.plans.gold import ENRICHED_TRIPS_SQL
from tripflow.plans.inputs import load_inputs


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_inputs(spark, data_dir).silver()


def revenue_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue by borough and date, borough subtotals and a grand total."""
    return breakdowns.revenue_grouping_sets(_silver(spark, data_dir))


def borough_weekday_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube of trips, revenue and revenue per minute over borough and weekday."""
    return breakdowns.borough_weekday_cube(_silver(spark, data_dir))


def rain_vs_dry_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips in dry, wet and unknown-rain hours."""
    return breakdowns.rain_vs_dry_metrics(_silver(spark, data_dir))


def temperature_band_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per five-degree temperature band."""
    return breakdowns.temperature_band_metrics(_silver(spark, data_dir))


def weather_label_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per minute per weather label and borough."""
    return breakdowns.weather_label_by_borough(_silver(spark, data_dir))


def weather_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: share of trips with a weather label and with both zones."""
    return breakdowns.weather_match_coverage(_silver(spark, data_dir))


def top_routes_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest borough routes, ties at the cut kept."""
    return breakdowns.top_routes_ranked(_silver(spark, data_dir))


def route_rank_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes ranked by trips within each pickup date."""
    return breakdowns.route_rank_per_day(_silver(spark, data_dir))


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 90th percentile duration per route."""
    return breakdowns.route_duration_percentiles(_silver(spark, data_dir))


def demand_temperature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borough: correlation of hourly trips with the hour's temperature."""
    return breakdowns.demand_temperature_correlation(_silver(spark, data_dir))


def distance_band_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares, tips, durations and revenue per minute per trip-distance band."""
    return breakdowns.distance_band_metrics(_silver(spark, data_dir))


def borough_hour_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per minute per pickup borough and clock hour of day."""
    return breakdowns.borough_hour_profitability(_silver(spark, data_dir))


_WITH_SILVER = f"WITH silver AS ({ENRICHED_TRIPS_SQL})\n"
_PROFIT_SQL = "CASE WHEN sum(trip_duration) <> 0 THEN sum(total_amount) / sum(trip_duration) END AS profitability"
_ROUTE_SQL = "concat_ws(' > ', pickup_location, dropoff_location)"

REVENUE_GROUPING_SETS_SQL = _WITH_SILVER + """
SELECT CASE GROUPING(pickup_location, pickup_date) WHEN 0 THEN 'borough_date' WHEN 1 THEN 'borough' ELSE 'all' END
         AS level,
       pickup_location, pickup_date, count(*) AS count_trips, sum(total_amount) AS revenue
FROM silver GROUP BY ROLLUP (pickup_location, pickup_date)
"""

BOROUGH_WEEKDAY_CUBE_SQL = _WITH_SILVER + f"""
SELECT pickup_location, day_of_week, GROUPING(pickup_location) = 1 AS borough_all,
       GROUPING(day_of_week) = 1 AS weekday_all, count(*) AS count_trips, sum(total_amount) AS revenue,
       {_PROFIT_SQL}
FROM (SELECT *, CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS day_of_week FROM silver)
GROUP BY CUBE (pickup_location, day_of_week)
"""

RAIN_VS_DRY_METRICS_SQL = _WITH_SILVER + f"""
SELECT CASE WHEN prcp > 0 THEN 'wet' WHEN prcp = 0 THEN 'dry' ELSE 'unknown' END AS rain_class,
       count(*) AS count_trips, avg(total_amount) AS avg_total, avg(tip_amount) AS avg_tip,
       avg(trip_duration) AS avg_duration, {_PROFIT_SQL}
FROM silver GROUP BY 1
"""

TEMPERATURE_BAND_METRICS_SQL = _WITH_SILVER + """
SELECT CAST(floor(temp / 5) * 5 AS INTEGER) AS temp_band, count(*) AS count_trips, avg(total_amount) AS avg_total,
       avg(trip_distance) AS avg_distance, avg(trip_duration) AS avg_duration
FROM silver GROUP BY 1
"""

WEATHER_LABEL_BY_BOROUGH_SQL = _WITH_SILVER + f"""
SELECT w_desc, pickup_location, count(*) AS count_trips, avg(total_amount) AS avg_total, {_PROFIT_SQL}
FROM silver GROUP BY 1, 2
"""

WEATHER_MATCH_COVERAGE_SQL = _WITH_SILVER + """
SELECT pickup_month, trips, labelled, both_zones, labelled / trips AS labelled_share,
       both_zones / trips AS both_zones_share
FROM (SELECT CAST(date_trunc('month', pickup_date) AS DATE) AS pickup_month, count(*) AS trips,
             count(*) FILTER (WHERE w_desc <> 'Unknown') AS labelled,
             count(*) FILTER (WHERE pickup_location IS NOT NULL AND dropoff_location IS NOT NULL) AS both_zones
      FROM silver GROUP BY 1)
"""

TOP_ROUTES_RANKED_SQL = _WITH_SILVER + f"""
SELECT * FROM (
  SELECT route, count_trips, total_revenue, CAST(rank() OVER (ORDER BY count_trips DESC) AS INTEGER) AS rank_no
  FROM (SELECT {_ROUTE_SQL} AS route, count(*) AS count_trips, sum(total_amount) AS total_revenue
        FROM silver GROUP BY 1))
WHERE rank_no <= 10
"""

ROUTE_RANK_PER_DAY_SQL = _WITH_SILVER + f"""
SELECT pickup_date, route, count_trips,
       CAST(rank() OVER (PARTITION BY pickup_date ORDER BY count_trips DESC) AS INTEGER) AS rank_no,
       count_trips / sum(count_trips) OVER (PARTITION BY pickup_date) AS share
FROM (SELECT pickup_date, {_ROUTE_SQL} AS route, count(*) AS count_trips FROM silver GROUP BY 1, 2)
"""

ROUTE_DURATION_PERCENTILES_SQL = _WITH_SILVER + f"""
SELECT {_ROUTE_SQL} AS route, count(*) AS n, quantile_cont(trip_duration, 0.5) AS median_duration,
       quantile_cont(trip_duration, 0.9) AS p90_duration
FROM silver WHERE trip_duration IS NOT NULL GROUP BY 1
"""

DEMAND_TEMPERATURE_CORRELATION_SQL = _WITH_SILVER + """
SELECT pickup_location, count(*) AS hours,
       CASE WHEN count(*) >= 2 AND var_pop(trips) > 0 AND var_pop(t) > 0 THEN corr(trips, t) END AS corr
FROM (SELECT pickup_location, date_trunc('hour', pickup_datetime) AS h, CAST(count(*) AS DOUBLE) AS trips,
             avg(temp) AS t
      FROM silver WHERE pickup_datetime IS NOT NULL AND temp IS NOT NULL GROUP BY 1, 2)
GROUP BY 1
"""

DISTANCE_BAND_METRICS_SQL = _WITH_SILVER + f"""
SELECT CASE WHEN trip_distance IS NULL THEN NULL WHEN trip_distance < 1 THEN '0-1' WHEN trip_distance < 2 THEN '1-2'
            WHEN trip_distance < 5 THEN '2-5' WHEN trip_distance < 10 THEN '5-10' WHEN trip_distance < 20 THEN '10-20'
            ELSE '20+' END AS distance_band,
       count(*) AS count_trips, avg(fare_amount) AS avg_fare, avg(tip_amount) AS avg_tip,
       avg(trip_duration) AS avg_duration,
       CASE WHEN sum(fare_amount) <> 0 THEN sum(tip_amount) / sum(fare_amount) END AS tip_rate, {_PROFIT_SQL}
FROM silver GROUP BY 1
"""

BOROUGH_HOUR_PROFITABILITY_SQL = _WITH_SILVER + f"""
SELECT pickup_location, CAST(hour(pickup_datetime) AS INTEGER) AS hour_of_day, count(*) AS count_trips,
       sum(total_amount) AS revenue, {_PROFIT_SQL}
FROM silver GROUP BY 1, 2
"""
