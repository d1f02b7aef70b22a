"""Gold rollups of silver: one measure specification, many grouping keys.

Every rollup groups all silver rows by one key (a NULL key is its own
group) and computes the same statistics block: the trip count, then avg,
min, max and sum of the total, fare and tip, and avg, min and max of the
duration and distance.  Some rollups add per-trip weather statistics and
revenue per minute.  Nothing is rounded, filtered or ordered.

All measures are decomposable, so Spark aggregates partially before the
shuffle; a key holding a third of the rows costs no more than any other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.columns import day_of_week, hour_bucket, month_start, route_label, safe_ratio


def money_block(tag: str) -> list[Column]:
    """``count_trips`` plus avg/min/max/sum of total, fare and tip."""
    cols = [F.count(F.lit(1)).alias("count_trips")]
    for short, source in (("total", "total_amount"), ("fare", "fare_amount"), ("tip", "tip_amount")):
        c = F.col(source)
        cols += [
            F.avg(c).alias(f"avg_{short}"),
            F.min(c).alias(f"min_{short}"),
            F.max(c).alias(f"max_{short}"),
            F.sum(c).alias(f"{short}_{tag}_sum"),
        ]
    return cols


def trip_block() -> list[Column]:
    """avg/min/max of duration and distance."""
    cols = []
    for short, source in (("duration", "trip_duration"), ("distance", "trip_distance")):
        c = F.col(source)
        cols += [F.avg(c).alias(f"avg_{short}"), F.min(c).alias(f"min_{short}"), F.max(c).alias(f"max_{short}")]
    return cols


def weather_block() -> list[Column]:
    """Per-trip weather: each trip row counts its hour's reading once."""
    return [
        F.avg("prcp").alias("avg_rain"),
        F.sum("prcp").alias("total_rain"),
        F.avg("temp").alias("avg_temp"),
        F.avg("wspd").alias("avg_wind"),
    ]


def profitability() -> Column:
    """Revenue per minute as a ratio of sums; NULL when the minutes sum to 0 or NULL."""
    return safe_ratio(F.sum("total_amount"), F.sum("trip_duration")).alias("profitability")


def measure_summary(tag: str, with_weather: bool = False, with_ratio: bool = False) -> list[Column]:
    """The statistics block of a rollup whose sums are named ``X_<tag>_sum``."""
    cols = money_block(tag) + trip_block()
    if with_weather:
        cols += weather_block()
    if with_ratio:
        cols.append(profitability())
    return cols


@dataclass(frozen=True)
class Rollup:
    """A gold table: its key, the key's expression and the optional blocks."""

    name: str
    key: str
    tag: str
    with_weather: bool
    with_ratio: bool

    def key_expr(self) -> Column:
        return ROLLUP_KEYS[self.key]().alias(self.key)

    def compute(self, silver: DataFrame) -> DataFrame:
        return silver.groupBy(self.key_expr()).agg(*measure_summary(self.tag, self.with_weather, self.with_ratio))

    def compute_from_summary(self, summary: DataFrame) -> DataFrame:
        """The same rollup from :func:`gold_summary` rows instead of silver rows."""
        key = SUMMARY_ROLLUP_KEYS[self.key]().alias(self.key)
        cols = [F.sum("n").alias("count_trips")]
        for short, source in (("total", "total_amount"), ("fare", "fare_amount"), ("tip", "tip_amount")):
            cols += [
                safe_ratio(F.sum(f"s_{source}"), F.sum(f"c_{source}")).alias(f"avg_{short}"),
                F.min(f"lo_{source}").alias(f"min_{short}"),
                F.max(f"hi_{source}").alias(f"max_{short}"),
                F.sum(f"s_{source}").alias(f"{short}_{self.tag}_sum"),
            ]
        for short, source in (("duration", "trip_duration"), ("distance", "trip_distance")):
            cols += [
                safe_ratio(F.sum(f"s_{source}"), F.sum(f"c_{source}")).alias(f"avg_{short}"),
                F.min(f"lo_{source}").alias(f"min_{short}"),
                F.max(f"hi_{source}").alias(f"max_{short}"),
            ]
        if self.with_weather:
            cols += [
                safe_ratio(F.sum("s_prcp"), F.sum("c_prcp")).alias("avg_rain"),
                F.sum("s_prcp").alias("total_rain"),
                safe_ratio(F.sum("s_temp"), F.sum("c_temp")).alias("avg_temp"),
                safe_ratio(F.sum("s_wspd"), F.sum("c_wspd")).alias("avg_wind"),
            ]
        if self.with_ratio:
            cols.append(safe_ratio(F.sum("s_total_amount"), F.sum("s_trip_duration")).alias("profitability"))
        return summary.groupBy(key).agg(*cols)


# Measures whose sum, count, min and max the summary keeps; weather keeps sum and count.
SUMMARY_MEASURES = ("total_amount", "fare_amount", "tip_amount", "trip_duration", "trip_distance")
SUMMARY_WEATHER = ("prcp", "temp", "wspd")


def gold_summary(silver: DataFrame) -> DataFrame:
    """One scan of silver into (pickup hour, pickup borough, dropoff borough, label) partial aggregates.

    Every gold key is a function of these four columns, and every gold
    measure is decomposable (sums, non-NULL counts, minima, maxima), so the
    five rollups can all be derived from this summary.  Its size is bounded
    by hours x borough pairs x labels, independent of the trip count, which
    turns five scans of silver into one.
    """
    cols = [F.count(F.lit(1)).alias("n")]
    for source in SUMMARY_MEASURES:
        c = F.col(source)
        cols += [
            F.sum(c).alias(f"s_{source}"),
            F.count(c).alias(f"c_{source}"),
            F.min(c).alias(f"lo_{source}"),
            F.max(c).alias(f"hi_{source}"),
        ]
    for source in SUMMARY_WEATHER:
        cols += [F.sum(source).alias(f"s_{source}"), F.count(source).alias(f"c_{source}")]
    return silver.groupBy(
        hour_bucket(F.col("pickup_datetime")).alias("pickup_hour"), "pickup_location", "dropoff_location", "w_desc"
    ).agg(*cols)


ROLLUP_KEYS = {
    "pickup_date": lambda: F.col("pickup_date"),
    "pickup_hour": lambda: hour_bucket(F.col("pickup_datetime")),
    "day_of_week": lambda: day_of_week(F.col("pickup_datetime")),
    "route": lambda: route_label(F.col("pickup_location"), F.col("dropoff_location")),
    "w_desc": lambda: F.col("w_desc"),
    "hour_of_day": lambda: F.hour(F.col("pickup_datetime")),
    "pickup_month": lambda: month_start(F.col("pickup_date")),
}

SUMMARY_ROLLUP_KEYS = {
    "pickup_date": lambda: F.to_date(F.col("pickup_hour")),
    "pickup_hour": lambda: F.col("pickup_hour"),
    "day_of_week": lambda: day_of_week(F.col("pickup_hour")),
    "route": lambda: route_label(F.col("pickup_location"), F.col("dropoff_location")),
    "w_desc": lambda: F.col("w_desc"),
    "hour_of_day": lambda: F.hour(F.col("pickup_hour")),
    "pickup_month": lambda: month_start(F.to_date(F.col("pickup_hour"))),
}

DAILY = Rollup("daily_metrics", "pickup_date", "daily", True, False)
HOURLY = Rollup("hourly_metrics", "pickup_hour", "hourly", True, False)
DAY_OF_WEEK = Rollup("dayofweek_metrics", "day_of_week", "dow", False, False)
ROUTES = Rollup("top_routes", "route", "route", False, True)
WEATHER = Rollup("weather_metrics", "w_desc", "weather", True, True)
HOUR_OF_DAY = Rollup("hour_of_day_metrics", "hour_of_day", "hod", False, True)
MONTHLY = Rollup("monthly_metrics", "pickup_month", "month", False, True)

# The five gold tables of a refresh, in the order they are written.
GOLD_ROLLUPS = (DAILY, HOURLY, DAY_OF_WEEK, ROUTES, WEATHER)


def daily_metrics(silver: DataFrame) -> DataFrame:
    """Statistics and per-trip weather per pickup date."""
    return DAILY.compute(silver)


def hourly_metrics(silver: DataFrame) -> DataFrame:
    """Statistics and per-trip weather per clock hour of each date (a TIMESTAMP key)."""
    return HOURLY.compute(silver)


def dayofweek_metrics(silver: DataFrame) -> DataFrame:
    """Statistics per weekday of pickup (1 = Sunday)."""
    return DAY_OF_WEEK.compute(silver)


def top_routes(silver: DataFrame) -> DataFrame:
    """Statistics and revenue per minute for every directed borough route, unsorted."""
    return ROUTES.compute(silver)


def weather_metrics(silver: DataFrame) -> DataFrame:
    """Statistics, per-trip weather and revenue per minute per weather label."""
    return WEATHER.compute(silver)


def hour_of_day_metrics(silver: DataFrame) -> DataFrame:
    """Statistics and revenue per minute per clock hour 0-23 across all dates."""
    return HOUR_OF_DAY.compute(silver)


def monthly_metrics(silver: DataFrame) -> DataFrame:
    """Statistics and revenue per minute per calendar month of pickup."""
    return MONTHLY.compute(silver)
