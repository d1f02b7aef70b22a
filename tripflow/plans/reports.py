"""Jobs over the raw trip records: reports, quality checks and trip lists.

Each job takes the session and the folder of raw tables and returns a
DataFrame.  Jobs that store tables (the quarantine split) write into a new
folder under the session's shared checkpoint root.  The ``*_SQL`` constants
state the same results in SQL over the raw tables, for checking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import occupancy, quality, trips as trip_ops
from tripflow.plans.inputs import load_inputs, raw_trips
from tripflow.session import fresh_work_dir
from tripflow.sources.tables import TableStore

VALID_TABLE = "trips_valid"
QUARANTINE_TABLE = "trips_quarantine"


def payment_type_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of trips, average tip and tip rate per payment type."""
    return trip_ops.payment_type_metrics(raw_trips(spark, data_dir))


def vendor_daily_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vendor's trips and share per pickup date."""
    return trip_ops.vendor_daily_share(raw_trips(spark, data_dir))


def zone_pair_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and average duration per pickup-dropoff zone pair."""
    return trip_ops.zone_pair_matrix(raw_trips(spark, data_dir))


def pickup_zone_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue, tip and revenue per minute per pickup zone, with its names."""
    inputs = load_inputs(spark, data_dir)
    return trip_ops.pickup_zone_metrics(inputs.trips, inputs.zones)


def terminal_zone_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of pickups in terminal service zones."""
    inputs = load_inputs(spark, data_dir)
    return trip_ops.terminal_zone_metrics(inputs.trips, inputs.zones)


def zone_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups and revenue per pickup zone per clock hour."""
    return trip_ops.zone_hourly_demand(raw_trips(spark, data_dir))


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups by weekday (rows) and clock hour (columns)."""
    return trip_ops.weekday_hour_heatmap(raw_trips(spark, data_dir))


def busiest_hour_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest clock hour(s) of every pickup date."""
    return trip_ops.busiest_hour_per_day(raw_trips(spark, data_dir))


def top_pickup_zones_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three busiest pickup zones of every clock hour, ties kept."""
    return trip_ops.top_pickup_zones_per_hour(raw_trips(spark, data_dir))


def daily_trips_rolling_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips and revenue with trailing seven-day totals."""
    return trip_ops.daily_trips_rolling_7d(raw_trips(spark, data_dir))


def daily_revenue_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue with its month-to-date running total."""
    return trip_ops.daily_revenue_running_total(raw_trips(spark, data_dir))


def day_over_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips against the previous calendar day."""
    return trip_ops.day_over_day_change(raw_trips(spark, data_dir))


def fare_outliers_by_zone_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose fare is over three SDs from their zone pair's mean."""
    return trip_ops.fare_outliers_by_zone_pair(raw_trips(spark, data_dir))


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing records and share for each data-quality check."""
    inputs = load_inputs(spark, data_dir)
    return quality.trip_quality_report(inputs.trips, inputs.zones)


def quarantine_invalid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and quarantined records to their tables; return the quarantine table."""
    inputs = load_inputs(spark, data_dir)
    store = TableStore(spark, fresh_work_dir(spark, "quarantine"))
    valid, rejected = quality.split_valid_quarantine(inputs.trips, inputs.zones)
    store.write(valid, VALID_TABLE)
    return store.write(rejected, QUARANTINE_TABLE)


def dedupe_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per trip id."""
    return quality.dedupe_trip_records(raw_trips(spark, data_dir))


def total_amount_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose total differs from the sum of its parts."""
    return quality.total_amount_mismatch(raw_trips(spark, data_dir))


def late_arrival_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per delivery month and pickup month."""
    return quality.late_arrival_matrix(raw_trips(spark, data_dir))


def unmatched_zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone ids used by trips but missing from the lookup."""
    inputs = load_inputs(spark, data_dir)
    return quality.unmatched_zone_ids(inputs.trips, inputs.zones)



def trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak and average number of trips under way in every clock hour of the trip period."""
    return occupancy.trips_in_progress(raw_trips(spark, data_dir))

def speed_outlier_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips faster than 100 mph on average."""
    return quality.speed_outlier_trips(raw_trips(spark, data_dir))


_DURATION_SQL = "round(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60, 2)"
_DATE_SQL = "CAST(tpep_pickup_datetime AS DATE)"

PAYMENT_TYPE_METRICS_SQL = """
SELECT payment_type, count(*) AS count_trips, count(*) / sum(count(*)) OVER () AS share,
       avg(tip_amount) AS avg_tip,
       CASE WHEN sum(fare_amount) <> 0 THEN sum(tip_amount) / sum(fare_amount) END AS tip_rate
FROM taxi_trips GROUP BY payment_type
"""

VENDOR_DAILY_SHARE_SQL = f"""
SELECT {_DATE_SQL} AS pickup_date, VendorID AS vendor_id, count(*) AS count_trips,
       count(*) / sum(count(*)) OVER (PARTITION BY {_DATE_SQL}) AS share
FROM taxi_trips GROUP BY 1, 2
"""

ZONE_PAIR_MATRIX_SQL = f"""
SELECT PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id, count(*) AS count_trips,
       sum(total_amount) AS revenue, avg({_DURATION_SQL}) AS avg_duration
FROM taxi_trips GROUP BY 1, 2
"""

PICKUP_ZONE_METRICS_SQL = f"""
WITH per AS (
  SELECT PULocationID AS location_id, count(*) AS count_trips, sum(total_amount) AS revenue,
         avg(tip_amount) AS avg_tip, sum({_DURATION_SQL}) AS minutes
  FROM taxi_trips GROUP BY 1)
SELECT per.location_id, z.Borough AS borough, z.Zone AS zone, count_trips, revenue, avg_tip,
       CASE WHEN minutes <> 0 THEN revenue / minutes END AS profitability
FROM per LEFT JOIN taxi_zones z ON per.location_id = z.LocationID
"""

TERMINAL_ZONE_METRICS_SQL = f"""
SELECT t.PULocationID AS location_id, z.Zone AS zone, count(*) AS count_trips, avg(total_amount) AS avg_total,
       avg({_DURATION_SQL}) AS avg_duration,
       count(*) FILTER (WHERE RateCodeID = 2) / count(*) AS flat_fare_share
FROM taxi_trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID
WHERE z.service_zone = 'Terminal' GROUP BY 1, 2
"""

ZONE_HOURLY_DEMAND_SQL = """
SELECT PULocationID AS location_id, date_trunc('hour', tpep_pickup_datetime) AS hour,
       count(*) AS pickups, sum(total_amount) AS revenue
FROM taxi_trips GROUP BY 1, 2
"""

WEEKDAY_HOUR_HEATMAP_SQL = (
    "SELECT CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS day_of_week, "
    + ", ".join(f"count(*) FILTER (WHERE hour(tpep_pickup_datetime) = {h}) AS h{h:02d}" for h in range(24))
    + " FROM taxi_trips GROUP BY 1"
)

BUSIEST_HOUR_PER_DAY_SQL = f"""
WITH c AS (SELECT {_DATE_SQL} AS pickup_date, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour_of_day,
                  count(*) AS pickups FROM taxi_trips GROUP BY 1, 2)
SELECT * FROM c WHERE pickups = (SELECT max(pickups) FROM c c2 WHERE c2.pickup_date = c.pickup_date)
"""

TOP_PICKUP_ZONES_PER_HOUR_SQL = """
WITH c AS (SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour_of_day, PULocationID AS location_id,
                  count(*) AS pickups FROM taxi_trips GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY hour_of_day ORDER BY pickups DESC) AS INTEGER) AS rank_no FROM c)
SELECT * FROM r WHERE rank_no <= 3
"""

_DAILY_SQL = f"""d AS (SELECT {_DATE_SQL} AS pickup_date, count(*) AS count_trips, sum(total_amount) AS revenue
                FROM taxi_trips GROUP BY 1)"""

DAILY_TRIPS_ROLLING_7D_SQL = f"""
WITH {_DAILY_SQL}
SELECT a.pickup_date, a.count_trips, a.revenue, CAST(sum(b.count_trips) AS BIGINT) AS trips_7d,
       sum(b.revenue) AS revenue_7d, sum(b.revenue) / sum(b.count_trips) AS avg_revenue_7d
FROM d a JOIN d b ON b.pickup_date BETWEEN a.pickup_date - 6 AND a.pickup_date
GROUP BY 1, 2, 3
"""

DAILY_REVENUE_RUNNING_TOTAL_SQL = f"""
WITH {_DAILY_SQL}
SELECT pickup_date, revenue,
       sum(revenue) OVER (PARTITION BY date_trunc('month', pickup_date) ORDER BY pickup_date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS month_to_date
FROM d
"""

DAY_OVER_DAY_CHANGE_SQL = f"""
WITH {_DAILY_SQL}
SELECT a.pickup_date, a.count_trips, coalesce(b.count_trips, 0) AS prev_day_trips,
       a.count_trips - coalesce(b.count_trips, 0) AS change,
       CASE WHEN coalesce(b.count_trips, 0) <> 0 THEN (a.count_trips - b.count_trips) / b.count_trips END AS pct_change
FROM d a LEFT JOIN d b ON b.pickup_date = a.pickup_date - 1
"""

FARE_OUTLIERS_BY_ZONE_PAIR_SQL = """
WITH s AS (
  SELECT PULocationID AS pu, DOLocationID AS dz, avg(fare_amount) AS pair_mean, stddev_pop(fare_amount) AS pair_sd
  FROM taxi_trips WHERE fare_amount IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 30)
SELECT t.trip_id, t.PULocationID AS pickup_location_id, t.DOLocationID AS dropoff_location_id, t.fare_amount,
       s.pair_mean, s.pair_sd, (t.fare_amount - s.pair_mean) / s.pair_sd AS z
FROM taxi_trips t JOIN s ON t.PULocationID = s.pu AND t.DOLocationID = s.dz
WHERE s.pair_sd > 0 AND abs(t.fare_amount - s.pair_mean) > 3 * s.pair_sd
"""

_FLAGGED_SQL = """
z AS (SELECT DISTINCT LocationID FROM taxi_zones),
f AS (
  SELECT t.*, pz.LocationID IS NOT NULL AS pu_known, dz.LocationID IS NOT NULL AS do_known,
         (tpep_pickup_datetime < TIMESTAMP '2024-01-01' OR tpep_pickup_datetime >= TIMESTAMP '2024-07-01')
           AS pickup_outside_period,
         tpep_dropoff_datetime < tpep_pickup_datetime AS dropoff_before_pickup,
         trip_distance <= 0 AS nonpositive_distance,
         total_amount < 0 AS negative_total,
         (PULocationID IS NOT NULL AND pz.LocationID IS NULL) AS unknown_pickup_zone,
         (DOLocationID IS NOT NULL AND dz.LocationID IS NULL) AS unknown_dropoff_zone,
         passenger_count IS NULL AS missing_rider_block
  FROM taxi_trips t
  LEFT JOIN z pz ON t.PULocationID = pz.LocationID
  LEFT JOIN z dz ON t.DOLocationID = dz.LocationID)"""

_RULES = (
    "dropoff_before_pickup",
    "missing_rider_block",
    "negative_total",
    "nonpositive_distance",
    "pickup_outside_period",
    "unknown_dropoff_zone",
    "unknown_pickup_zone",
)

TRIP_QUALITY_REPORT_SQL = (
    f"WITH {_FLAGGED_SQL},\nc AS (SELECT count(*) AS n, count(DISTINCT trip_id) AS ids, "
    + ", ".join(f"count(*) FILTER (WHERE {r}) AS {r}" for r in _RULES)
    + " FROM f)\nSELECT check_name, failing_rows, failing_rows / n AS share FROM (\n"
    + "SELECT 'repeated_record' AS check_name, n - ids AS failing_rows, n FROM c"
    + "".join(f"\nUNION ALL SELECT '{r}', {r}, n FROM c" for r in _RULES)
    + ")"
)

QUARANTINE_INVALID_TRIPS_SQL = (
    f"WITH {_FLAGGED_SQL},\nr AS (SELECT trip_id, list_filter(["
    + ", ".join(f"CASE WHEN {r} THEN '{r}' END" for r in _RULES)
    + "], lambda x: x IS NOT NULL) AS reasons FROM f)\nSELECT trip_id, reasons FROM r WHERE len(reasons) > 0"
)

DEDUPE_TRIP_RECORDS_SQL = "SELECT DISTINCT * FROM taxi_trips"

TOTAL_AMOUNT_MISMATCH_SQL = """
SELECT trip_id, total_amount, components, total_amount - components AS difference
FROM (SELECT trip_id, total_amount,
             coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0) + coalesce(tip_amount, 0)
             + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0) + coalesce(congestion_surcharge, 0)
             + coalesce(Airport_fee, 0) AS components
      FROM taxi_trips)
WHERE abs(total_amount - components) > 0.005
"""

LATE_ARRIVAL_MATRIX_SQL = """
SELECT file_month, pickup_month, count(*) AS rows, pickup_month < file_month AS late
FROM (SELECT NULLIF(regexp_extract(source_file, 'trips_(.{7})', 1), '') AS file_month,
             strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month FROM taxi_trips)
GROUP BY 1, 2
"""

UNMATCHED_ZONE_IDS_SQL = """
WITH pu AS (SELECT PULocationID AS id, count(*) AS n FROM taxi_trips GROUP BY 1),
dz AS (SELECT DOLocationID AS id, count(*) AS n FROM taxi_trips GROUP BY 1),
ids AS (SELECT id FROM pu UNION SELECT id FROM dz)
SELECT CAST(ids.id AS INTEGER) AS location_id, coalesce(pu.n, 0) AS pickup_rows, coalesce(dz.n, 0) AS dropoff_rows
FROM ids LEFT JOIN pu ON ids.id = pu.id LEFT JOIN dz ON ids.id = dz.id
WHERE ids.id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM taxi_zones WHERE LocationID = ids.id)
"""

SPEED_OUTLIER_TRIPS_SQL = """
SELECT trip_id, trip_distance, seconds, trip_distance / (seconds / 3600.0::DOUBLE) AS speed_mph
FROM (SELECT trip_id, trip_distance, date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS seconds
      FROM taxi_trips)
WHERE seconds > 0 AND trip_distance / (seconds / 3600.0::DOUBLE) > 100
"""

TRIPS_IN_PROGRESS_SQL = """
WITH trip AS (SELECT DISTINCT trip_id, tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b
              FROM taxi_trips WHERE tpep_dropoff_datetime > tpep_pickup_datetime),
h AS (SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-06-30 23:00', INTERVAL 1 HOUR)) AS hour),
part AS (SELECT hour, greatest(a, hour) AS a, least(b, hour + INTERVAL 1 HOUR) AS b
         FROM h JOIN trip ON a < hour + INTERVAL 1 HOUR AND b > hour),
event AS (SELECT hour, moment, sum(change) AS change
          FROM (SELECT hour, a AS moment, 1 AS change FROM part UNION ALL SELECT hour, b, -1 FROM part) GROUP BY ALL),
level AS (SELECT hour, sum(change) OVER (PARTITION BY hour ORDER BY moment) AS n FROM event),
peak AS (SELECT hour, max(n) AS n FROM level GROUP BY 1),
busy AS (SELECT hour, sum(epoch_us(b) - epoch_us(a)) AS us FROM part GROUP BY 1)
SELECT h.hour, CAST(coalesce(peak.n, 0) AS BIGINT) AS peak_trips, coalesce(busy.us, 0) / 3600000000.0::DOUBLE AS avg_trips
FROM h LEFT JOIN peak ON peak.hour = h.hour LEFT JOIN busy ON busy.hour = h.hour
"""
