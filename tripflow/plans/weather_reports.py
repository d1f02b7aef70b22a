"""Jobs over the hourly weather table (and trips, where weather meets demand).

Weather stamps are cast to session-zone timestamps first, as bronze does.
The ``*_SQL`` constants state the same results in SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.functions.columns import normalize_timestamps
from tripflow.operators import weather as weather_ops
from tripflow.plans.inputs import load_inputs, raw_weather


def _weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_timestamps(raw_weather(spark, data_dir))


def weather_hour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clock hours of the trip period without an on-the-hour weather row."""
    return weather_ops.weather_hour_gaps(spark, _weather(spark, data_dir))


def weather_duplicate_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather times delivered more than once, and whether the copies agree."""
    return weather_ops.weather_duplicate_hours(_weather(spark, data_dir))


def weather_off_hour_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather rows not stamped on the hour."""
    return weather_ops.weather_off_hour_rows(_weather(spark, data_dir))


def daily_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual daily weather from the hourly observations."""
    return weather_ops.daily_weather_summary(_weather(spark, data_dir))


def rain_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unbroken spell of rainy clock hours."""
    return weather_ops.rain_streaks(_weather(spark, data_dir))


def asof_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip with the latest observation at or before pickup within two hours."""
    inputs = load_inputs(spark, data_dir)
    return weather_ops.asof_weather_join(normalize_timestamps(inputs.trips), normalize_timestamps(inputs.weather))



def rain_demand_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups in wet hours against dry hours of the same weekday and clock hour, per borough."""
    inputs = load_inputs(spark, data_dir)
    return weather_ops.rain_demand_uplift(inputs.trips, inputs.weather, inputs.zones)

def hourly_demand_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per clock hour of the period beside that hour's weather."""
    inputs = load_inputs(spark, data_dir)
    return weather_ops.hourly_demand_with_weather(
        spark, normalize_timestamps(inputs.trips), normalize_timestamps(inputs.weather), inputs.codes
    )


_HOURLY_SQL = """h AS (
  SELECT time AS hour, avg(temp) AS temp, avg(prcp) AS prcp, avg(wspd) AS wspd,
         CASE WHEN count(coco) = count(*) AND min(coco) = max(coco) THEN min(coco) END AS code
  FROM weather_hourly WHERE time = date_trunc('hour', time) GROUP BY 1)"""

_PERIOD_SQL = "range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-07-01', INTERVAL 1 HOUR) p(hour)"

WEATHER_HOUR_GAPS_SQL = f"""
SELECT hour AS missing_hour FROM {_PERIOD_SQL}
WHERE NOT EXISTS (SELECT 1 FROM weather_hourly w WHERE w.time = p.hour)
"""

WEATHER_DUPLICATE_HOURS_SQL = """
SELECT time, count(*) AS rows,
       count(DISTINCT {'c0': _c0, 't': time, 'dt': datetime, 'temp': temp, 'dwpt': dwpt, 'rhum': rhum, 'prcp': prcp,
                       'snow': snow, 'wdir': wdir, 'wspd': wspd, 'wpgt': wpgt, 'pres': pres, 'tsun': tsun,
                       'coco': coco}) = 1 AS identical
FROM weather_hourly GROUP BY time HAVING count(*) >= 2
"""

WEATHER_OFF_HOUR_ROWS_SQL = """
SELECT _c0, time, date_trunc('hour', time) AS hour_floor FROM weather_hourly WHERE time <> date_trunc('hour', time)
"""

DAILY_WEATHER_SUMMARY_SQL = f"""
WITH {_HOURLY_SQL}
SELECT CAST(hour AS DATE) AS obs_date, count(*) AS hours_observed, sum(prcp) AS total_rain,
       count(*) FILTER (WHERE prcp > 0) AS rain_hours, avg(temp) AS avg_temp, min(temp) AS min_temp,
       max(temp) AS max_temp, avg(wspd) AS avg_wind
FROM h GROUP BY 1
"""

RAIN_STREAKS_SQL = f"""
WITH {_HOURLY_SQL},
r AS (SELECT hour, prcp, epoch(hour) // 3600 - row_number() OVER (ORDER BY hour) AS run FROM h WHERE prcp > 0)
SELECT min(hour) AS start_hour, max(hour) AS end_hour, CAST(count(*) AS INTEGER) AS hours, sum(prcp) AS total_rain
FROM r GROUP BY run
"""

ASOF_WEATHER_JOIN_SQL = """
WITH obs AS (SELECT time AS obs_time, avg(temp) AS temp, avg(prcp) AS prcp FROM weather_hourly GROUP BY 1),
j AS (SELECT t.trip_id, t.tpep_pickup_datetime AS pickup_datetime,
             CASE WHEN o.obs_time > t.tpep_pickup_datetime - INTERVAL 2 HOUR THEN o.obs_time END AS ok_time,
             o.temp, o.prcp
      FROM taxi_trips t ASOF LEFT JOIN obs o ON t.tpep_pickup_datetime >= o.obs_time)
SELECT trip_id, pickup_datetime, ok_time AS obs_time,
       CASE WHEN ok_time IS NOT NULL THEN temp END AS temp,
       CASE WHEN ok_time IS NOT NULL THEN prcp END AS prcp,
       (epoch_us(pickup_datetime) - epoch_us(ok_time)) / 60000000.0::DOUBLE AS lag_minutes
FROM j
"""

HOURLY_DEMAND_WITH_WEATHER_SQL = f"""
WITH {_HOURLY_SQL},
c AS (SELECT date_trunc('hour', tpep_pickup_datetime) AS hour, count(*) AS n FROM taxi_trips GROUP BY 1)
SELECT p.hour, coalesce(c.n, 0) AS pickups, h.temp, h.prcp, h.wspd, coalesce(wc.w_desc, 'Unknown') AS w_desc
FROM {_PERIOD_SQL}
LEFT JOIN c ON c.hour = p.hour
LEFT JOIN h ON h.hour = p.hour
LEFT JOIN weather_codes wc ON wc.w_code = h.code
"""

RAIN_DEMAND_UPLIFT_SQL = f"""
WITH {_HOURLY_SQL},
hour AS (SELECT p.hour, h.prcp > 0 AS wet, dayofweek(p.hour) AS d, hour(p.hour) AS c
         FROM {_PERIOD_SQL} JOIN h ON h.hour = p.hour WHERE h.prcp IS NOT NULL),
wet AS (SELECT * FROM hour w WHERE wet AND EXISTS (SELECT 1 FROM hour x WHERE NOT x.wet AND x.d = w.d AND x.c = w.c)),
trip AS (SELECT z.Borough AS borough, date_trunc('hour', tpep_pickup_datetime) AS hour
         FROM taxi_trips LEFT JOIN taxi_zones z ON z.LocationID = PULocationID
         WHERE tpep_pickup_datetime >= '2024-01-01' AND tpep_pickup_datetime < '2024-07-01'),
borough AS (SELECT DISTINCT borough FROM trip),
n AS (SELECT borough, hour, count(*) AS n FROM trip GROUP BY ALL),
filled AS (SELECT b.borough, hour.*, coalesce(n.n, 0) AS n
           FROM borough b CROSS JOIN hour LEFT JOIN n ON n.hour = hour.hour AND n.borough IS NOT DISTINCT FROM b.borough),
dry AS (SELECT borough, d, c, avg(n) AS n FROM filled WHERE NOT wet GROUP BY ALL),
e AS (SELECT f.borough, count(*) AS hours, sum(f.n) AS actual, sum(dry.n) AS expected
      FROM filled f JOIN wet ON wet.hour = f.hour
      JOIN dry ON dry.borough IS NOT DISTINCT FROM f.borough AND dry.d = f.d AND dry.c = f.c GROUP BY 1)
SELECT b.borough, CAST(coalesce(e.hours, 0) AS BIGINT) AS wet_hours, CAST(coalesce(e.actual, 0) AS BIGINT) AS actual_pickups,
       coalesce(e.expected, 0.0::DOUBLE) AS expected_pickups,
       CASE WHEN e.expected > 0 THEN e.actual / e.expected - 1 END AS uplift
FROM borough b LEFT JOIN e ON e.borough IS NOT DISTINCT FROM b.borough
"""
