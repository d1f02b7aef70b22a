"""Analytics over raw trip records (every record, repeats included).

Pickup means the meter start.  All groupings aggregate map-side before the
shuffle, so a hot zone or date costs no more than any other key.  Windows
run only over already-aggregated rows partitioned by a small key (a date or
an hour), never over raw trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.columns import DROPOFF, PICKUP, col, hour_bucket, safe_ratio, trip_duration
from tripflow.operators.enrich import broadcast_if_small


def _pickup_date():
    return F.to_date(col(PICKUP))


def _count():
    return F.count(F.lit(1))


def payment_type_metrics(trips: DataFrame) -> DataFrame:
    """Trips, share of all trips, average tip and tip rate per payment type."""
    per_type = trips.groupBy(col("payment_type").alias("payment_type")).agg(
        _count().alias("count_trips"),
        F.avg(col("tip_amount")).alias("avg_tip"),
        safe_ratio(F.sum(col("tip_amount")), F.sum(col("fare_amount"))).alias("tip_rate"),
    )
    # The share divides by a total over the few aggregated rows.
    total = F.sum("count_trips").over(Window.partitionBy(F.lit(1)))
    return per_type.select(
        "payment_type", "count_trips", (F.col("count_trips") / total).alias("share"), "avg_tip", "tip_rate"
    )


def vendor_daily_share(trips: DataFrame) -> DataFrame:
    """Each vendor's trips and share of the day's trips per pickup date."""
    per = trips.groupBy(_pickup_date().alias("pickup_date"), col("VendorID").alias("vendor_id")).agg(
        _count().alias("count_trips")
    )
    day_total = F.sum("count_trips").over(Window.partitionBy("pickup_date"))
    return per.withColumn("share", F.col("count_trips") / day_total)


def zone_pair_matrix(trips: DataFrame) -> DataFrame:
    """Origin-destination matrix: trips, revenue and average duration per zone pair."""
    return trips.groupBy(
        col("PULocationID").alias("pickup_location_id"), col("DOLocationID").alias("dropoff_location_id")
    ).agg(
        _count().alias("count_trips"),
        F.sum(col("total_amount")).alias("revenue"),
        F.avg(trip_duration(col(PICKUP), col(DROPOFF))).alias("avg_duration"),
    )


def pickup_zone_metrics(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pickup zone with its borough and name: trips, revenue, average tip, revenue per minute."""
    per = trips.groupBy(col("PULocationID").alias("location_id")).agg(
        _count().alias("count_trips"),
        F.sum(col("total_amount")).alias("revenue"),
        F.avg(col("tip_amount")).alias("avg_tip"),
        F.sum(trip_duration(col(PICKUP), col(DROPOFF))).alias("__minutes"),
    )
    names = broadcast_if_small(
        zones.select(col("LocationID").alias("__id"), col("Borough").alias("borough"), col("Zone").alias("zone"))
    )
    out = per.join(names, F.col("location_id") == F.col("__id"), "left")
    return out.select(
        "location_id", "borough", "zone", "count_trips", "revenue", "avg_tip",
        safe_ratio(F.col("revenue"), F.col("__minutes")).alias("profitability"),
    )


def terminal_zone_metrics(trips: DataFrame, zones: DataFrame, service_zone: str = "Terminal") -> DataFrame:
    """Trip, fare and duration statistics for pickups in terminal zones, with the flat-fare share."""
    terminals = broadcast_if_small(
        zones.filter(col("service_zone") == service_zone).select(
            col("LocationID").alias("__id"), col("Zone").alias("zone")
        )
    )
    joined = trips.join(terminals, col("PULocationID") == F.col("__id"), "inner")
    per = joined.groupBy(col("PULocationID").alias("location_id"), F.col("zone")).agg(
        _count().alias("count_trips"),
        F.avg(col("total_amount")).alias("avg_total"),
        F.avg(trip_duration(col(PICKUP), col(DROPOFF))).alias("avg_duration"),
        F.count(F.when(col("RateCodeID") == 2, 1)).alias("__flat"),
    )
    return per.select(
        "location_id", "zone", "count_trips", "avg_total", "avg_duration",
        (F.col("__flat") / F.col("count_trips")).alias("flat_fare_share"),
    )


def zone_hourly_demand(trips: DataFrame) -> DataFrame:
    """Demand series: pickups and revenue per pickup zone per clock hour."""
    return trips.groupBy(col("PULocationID").alias("location_id"), hour_bucket(col(PICKUP)).alias("hour")).agg(
        _count().alias("pickups"), F.sum(col("total_amount")).alias("revenue")
    )


def weekday_hour_heatmap(trips: DataFrame) -> DataFrame:
    """Pickups pivoted by weekday (rows, 1 = Sunday) and clock hour (columns h00..h23)."""
    hours = list(range(24))
    pivot = (
        trips.withColumn("__hour", F.hour(col(PICKUP)))
        .groupBy(F.dayofweek(col(PICKUP)).alias("day_of_week"))
        .pivot("__hour", hours)
        .agg(_count())
    )
    return pivot.select(
        "day_of_week", *[F.coalesce(F.col(str(h)), F.lit(0)).cast("bigint").alias(f"h{h:02d}") for h in hours]
    )


def busiest_hour_per_day(trips: DataFrame) -> DataFrame:
    """For each pickup date, the clock hour(s) with the most pickups, ties kept."""
    per = trips.groupBy(_pickup_date().alias("pickup_date"), F.hour(col(PICKUP)).alias("hour_of_day")).agg(
        _count().alias("pickups")
    )
    best = F.max("pickups").over(Window.partitionBy("pickup_date"))
    return per.withColumn("__best", best).filter(F.col("pickups") == F.col("__best")).drop("__best")


def top_pickup_zones_per_hour(trips: DataFrame, top: int = 3) -> DataFrame:
    """For each hour of day, the ``top`` pickup zones by trips, ties kept."""
    per = trips.groupBy(F.hour(col(PICKUP)).alias("hour_of_day"), col("PULocationID").alias("location_id")).agg(
        _count().alias("pickups")
    )
    rank = F.rank().over(Window.partitionBy("hour_of_day").orderBy(F.col("pickups").desc()))
    return per.withColumn("rank_no", rank).filter(F.col("rank_no") <= top)


def daily_totals(trips: DataFrame) -> DataFrame:
    """Trips and revenue per pickup date."""
    return trips.groupBy(_pickup_date().alias("pickup_date")).agg(
        _count().alias("count_trips"), F.sum(col("total_amount")).alias("revenue")
    )


def daily_trips_rolling_7d(trips: DataFrame) -> DataFrame:
    """Per pickup date: trips and revenue, with trailing seven-calendar-day totals.

    Each day's totals are spread to the seven dates whose window contains
    it and summed there, so no window runs over one unpartitioned group.
    The daily totals (one row per date) are checkpointed, so the trips are
    scanned once although the totals are used twice.
    """
    daily = daily_totals(trips).checkpoint()
    spread = daily.select(
        F.explode(F.sequence(F.lit(0), F.lit(6))).alias("__k"), "pickup_date", "count_trips", "revenue"
    ).select(F.date_add("pickup_date", F.col("__k")).alias("__target"), "count_trips", "revenue")
    rolling = spread.groupBy("__target").agg(
        F.sum("count_trips").alias("trips_7d"), F.sum("revenue").alias("revenue_7d")
    )
    out = daily.join(rolling, daily["pickup_date"] == rolling["__target"], "inner")
    return out.select(
        "pickup_date", "count_trips", "revenue", F.col("trips_7d").cast("bigint").alias("trips_7d"), "revenue_7d",
        (F.col("revenue_7d") / F.col("trips_7d")).alias("avg_revenue_7d"),
    )


def daily_revenue_running_total(trips: DataFrame) -> DataFrame:
    """Revenue per pickup date and its running total within the calendar month."""
    daily = daily_totals(trips)
    month = Window.partitionBy(F.trunc("pickup_date", "month")).orderBy("pickup_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select("pickup_date", "revenue", F.sum("revenue").over(month).alias("month_to_date"))


def day_over_day_change(trips: DataFrame) -> DataFrame:
    """Trips per pickup date against the previous calendar day (0 when it had none)."""
    daily = daily_totals(trips).select("pickup_date", "count_trips").checkpoint()
    prev = daily.select(F.date_add("pickup_date", 1).alias("__next"), F.col("count_trips").alias("__prev"))
    out = daily.join(prev, daily["pickup_date"] == prev["__next"], "left")
    prev_trips = F.coalesce("__prev", F.lit(0)).cast("bigint")
    return out.select(
        "pickup_date", "count_trips", prev_trips.alias("prev_day_trips"),
        (F.col("count_trips") - prev_trips).alias("change"),
        safe_ratio((F.col("count_trips") - prev_trips).cast("double"), prev_trips.cast("double")).alias("pct_change"),
    )


def fare_outliers_by_zone_pair(trips: DataFrame, min_rows: int = 30, sigmas: float = 3.0) -> DataFrame:
    """Trips whose fare is more than ``sigmas`` population SDs from their zone pair's mean.

    Pair statistics are one partial aggregate; they are joined back on the
    pair, so a pair holding a third of all trips is never gathered in one
    task.  The statistics have at most one row per zone pair; they are stored
    first and broadcast if a count proves them small, so trips stay in place.
    """
    keys = [col("PULocationID").alias("__pu"), col("DOLocationID").alias("__do")]
    stats = (
        trips.filter(col("fare_amount").isNotNull())
        .groupBy(*keys)
        .agg(
            _count().alias("__n"),
            F.avg(col("fare_amount")).alias("pair_mean"),
            F.stddev_pop(col("fare_amount")).alias("pair_sd"),
        )
        .filter((F.col("__n") >= min_rows) & (F.col("pair_sd") > 0))
    )
    joined = trips.join(
        broadcast_if_small(stats.checkpoint()), (col("PULocationID") == F.col("__pu")) & (col("DOLocationID") == F.col("__do")), "inner"
    )
    z = (col("fare_amount") - F.col("pair_mean")) / F.col("pair_sd")
    out = joined.select(
        col("trip_id"),
        col("PULocationID").alias("pickup_location_id"),
        col("DOLocationID").alias("dropoff_location_id"),
        col("fare_amount"),
        "pair_mean",
        "pair_sd",
        z.alias("z"),
    )
    return out.filter(F.abs(col("fare_amount") - F.col("pair_mean")) > sigmas * F.col("pair_sd"))
