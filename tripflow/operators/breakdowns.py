"""Breakdowns of silver rows: grouping sets, cubes, weather classes, rankings,
exact percentiles, correlations and coverage.

Each input row is a silver (enriched) trip.  Groupings aggregate map-side
before the shuffle; rank windows run over aggregated rows only, partitioned
by date where the ranking is per date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.columns import UNKNOWN_LABEL, day_of_week, month_start, route_label, safe_ratio


def _count():
    return F.count(F.lit(1))


def _profitability():
    return safe_ratio(F.sum("total_amount"), F.sum("trip_duration")).alias("profitability")


def _route():
    return route_label(F.col("pickup_location"), F.col("dropoff_location"))


def revenue_grouping_sets(silver: DataFrame) -> DataFrame:
    """Trips and revenue per (borough, date), per borough, and in total, in one result.

    ``level`` tells the grouping apart, so a NULL borough or date stays a
    value of its own at the finer levels.  Trips are aggregated once; only
    the rows per borough and date are expanded to the coarser levels.
    """
    per = silver.groupBy("pickup_location", "pickup_date").agg(
        _count().alias("trips"), F.sum("total_amount").alias("revenue")
    )
    out = per.rollup("pickup_location", "pickup_date").agg(
        F.coalesce(F.sum("trips"), F.lit(0)).cast("long").alias("count_trips"),
        F.sum("revenue").alias("revenue"),
        F.grouping_id().alias("__gid"),
    )
    level = F.when(F.col("__gid") == 0, "borough_date").when(F.col("__gid") == 1, "borough").otherwise("all")
    return out.select(level.alias("level"), "pickup_location", "pickup_date", "count_trips", "revenue")


def borough_weekday_cube(silver: DataFrame) -> DataFrame:
    """Trips, revenue and revenue per minute over every subset of (borough, weekday).

    Only the rows per borough and weekday are expanded, not the trips.
    """
    per = silver.groupBy("pickup_location", day_of_week(F.col("pickup_datetime")).alias("day_of_week")).agg(
        _count().alias("trips"),
        F.sum("total_amount").alias("total_amount"),
        F.sum("trip_duration").alias("trip_duration"),
    )
    out = per.cube("pickup_location", "day_of_week").agg(
        F.grouping("pickup_location").alias("__b"),
        F.grouping("day_of_week").alias("__w"),
        F.coalesce(F.sum("trips"), F.lit(0)).cast("long").alias("count_trips"),
        F.sum("total_amount").alias("revenue"),
        _profitability(),
    )
    return out.select(
        "pickup_location",
        "day_of_week",
        (F.col("__b") == 1).alias("borough_all"),
        (F.col("__w") == 1).alias("weekday_all"),
        "count_trips",
        "revenue",
        "profitability",
    )


def rain_vs_dry_metrics(silver: DataFrame) -> DataFrame:
    """Trips in dry, wet and unknown-rain hours (per-trip hour reading)."""
    rain_class = F.when(F.col("prcp") > 0, "wet").when(F.col("prcp") == 0, "dry").otherwise("unknown")
    return silver.groupBy(rain_class.alias("rain_class")).agg(
        _count().alias("count_trips"),
        F.avg("total_amount").alias("avg_total"),
        F.avg("tip_amount").alias("avg_tip"),
        F.avg("trip_duration").alias("avg_duration"),
        _profitability(),
    )


def temperature_band_metrics(silver: DataFrame, width: int = 5) -> DataFrame:
    """Trips, totals, distances and durations per ``width``-degree band of the hour's temperature."""
    band = (F.floor(F.col("temp") / width) * width).cast("int")
    return silver.groupBy(band.alias("temp_band")).agg(
        _count().alias("count_trips"),
        F.avg("total_amount").alias("avg_total"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("trip_duration").alias("avg_duration"),
    )


def weather_label_by_borough(silver: DataFrame) -> DataFrame:
    """Trips, average total and revenue per minute per (weather label, pickup borough)."""
    return silver.groupBy("w_desc", "pickup_location").agg(
        _count().alias("count_trips"), F.avg("total_amount").alias("avg_total"), _profitability()
    )


def weather_match_coverage(silver: DataFrame) -> DataFrame:
    """Per pickup month: share of trips with a weather label and with both zones resolved."""
    out = silver.groupBy(month_start(F.col("pickup_date")).alias("pickup_month")).agg(
        _count().alias("trips"),
        F.count(F.when(F.col("w_desc") != UNKNOWN_LABEL, 1)).alias("labelled"),
        F.count(F.when(F.col("pickup_location").isNotNull() & F.col("dropoff_location").isNotNull(), 1)).alias(
            "both_zones"
        ),
    )
    return out.withColumns(
        {
            "labelled_share": F.col("labelled") / F.col("trips"),
            "both_zones_share": F.col("both_zones") / F.col("trips"),
        }
    )


def route_counts(silver: DataFrame) -> DataFrame:
    """Trips and revenue per borough route."""
    return silver.groupBy(_route().alias("route")).agg(
        _count().alias("count_trips"), F.sum("total_amount").alias("total_revenue")
    )


def top_routes_ranked(silver: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` busiest routes by trips; ties at the cut are all kept.

    The rank window runs over one row per route (bounded by the number of
    borough pairs), not over trips.
    """
    ranked = route_counts(silver).withColumn(
        "rank_no", F.rank().over(Window.partitionBy(F.lit(1)).orderBy(F.col("count_trips").desc()))
    )
    return ranked.filter(F.col("rank_no") <= top).select("route", "count_trips", "total_revenue", "rank_no")


def route_rank_per_day(silver: DataFrame) -> DataFrame:
    """Every route ranked by trips within its pickup date, with its share of the day."""
    per = silver.groupBy("pickup_date", _route().alias("route")).agg(_count().alias("count_trips"))
    day = Window.partitionBy("pickup_date")
    return per.select(
        "pickup_date",
        "route",
        "count_trips",
        F.rank().over(day.orderBy(F.col("count_trips").desc())).alias("rank_no"),
        (F.col("count_trips") / F.sum("count_trips").over(day)).alias("share"),
    )


def route_duration_percentiles(silver: DataFrame) -> DataFrame:
    """Exact median and 90th percentile duration per route (linear interpolation).

    ``percentile`` keeps one count per distinct duration and merges them
    map-side, so memory follows the distinct durations of a route, not its
    trip count.
    """
    rows = silver.filter(F.col("trip_duration").isNotNull())
    out = rows.groupBy(_route().alias("route")).agg(
        _count().alias("n"), F.percentile(F.col("trip_duration"), [0.5, 0.9]).alias("__p")
    )
    return out.select("route", "n", F.col("__p")[0].alias("median_duration"), F.col("__p")[1].alias("p90_duration"))


def demand_temperature_correlation(silver: DataFrame) -> DataFrame:
    """Per pickup borough: Pearson correlation of hourly trip counts with the hour's temperature."""
    hourly = (
        silver.filter(F.col("pickup_datetime").isNotNull() & F.col("temp").isNotNull())
        .groupBy("pickup_location", F.date_trunc("hour", "pickup_datetime").alias("__hour"))
        .agg(_count().cast("double").alias("__trips"), F.avg("temp").alias("__t"))
    )
    out = hourly.groupBy("pickup_location").agg(
        _count().alias("hours"),
        F.covar_pop("__trips", "__t").alias("__cov"),
        F.var_pop("__trips").alias("__vx"),
        F.var_pop("__t").alias("__vt"),
    )
    valid = (F.col("hours") >= 2) & (F.col("__vx") > 0) & (F.col("__vt") > 0)
    corr = safe_ratio(F.col("__cov"), F.sqrt(F.col("__vx") * F.col("__vt")))
    return out.select("pickup_location", "hours", F.when(valid, corr).alias("corr"))


# Upper bounds (miles, exclusive) of the distance bands and their labels.
DISTANCE_BANDS = ((1, "0-1"), (2, "1-2"), (5, "2-5"), (10, "5-10"), (20, "10-20"))
LAST_DISTANCE_BAND = "20+"


def distance_band_metrics(silver: DataFrame) -> DataFrame:
    """Trips, fares, tips, durations, tip rate and revenue per minute per trip-distance band.

    Bands are 0-1, 1-2, 2-5, 5-10, 10-20 and 20+ miles (lower bound
    included); a NULL distance forms the NULL band.
    """
    distance = F.col("trip_distance")
    band = F.when(distance.isNull(), F.lit(None))
    for upper, label in DISTANCE_BANDS:
        band = band.when(distance < upper, label)
    band = band.otherwise(LAST_DISTANCE_BAND)
    return silver.groupBy(band.alias("distance_band")).agg(
        _count().alias("count_trips"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("tip_amount").alias("avg_tip"),
        F.avg("trip_duration").alias("avg_duration"),
        safe_ratio(F.sum("tip_amount"), F.sum("fare_amount")).alias("tip_rate"),
        _profitability(),
    )


def borough_hour_profitability(silver: DataFrame) -> DataFrame:
    """Trips, revenue and revenue per minute per pickup borough and clock hour of day."""
    return silver.groupBy("pickup_location", F.hour("pickup_datetime").alias("hour_of_day")).agg(
        _count().alias("count_trips"), F.sum("total_amount").alias("revenue"), _profitability()
    )
