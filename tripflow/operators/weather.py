"""Hourly weather: readings per hour, gaps, duplicates, off-hour stamps,
daily summaries, rain spells and the as-of join of trips to observations.

Weather is a time series with one expected row per clock hour: it grows
with the calendar (8,760 rows a year), never with trip volume.  Only rows
stamped exactly on the hour count as that hour's reading; an hour's reading
is the average of its rows' non-NULL values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.columns import PICKUP, UNKNOWN_LABEL, col, hour_bucket, wall_clock
from tripflow.operators.enrich import broadcast_if_small

# The trip period: every clock hour in [start, end).
PERIOD_START = dt.datetime(2024, 1, 1)
PERIOD_END = dt.datetime(2024, 7, 1)

READINGS = ("temp", "dwpt", "rhum", "prcp", "snow", "wdir", "wspd", "wpgt", "pres", "tsun")


def on_the_hour(weather: DataFrame, time_column: str = "time") -> Column:
    """True for rows stamped exactly on a clock hour."""
    return col(time_column) == hour_bucket(col(time_column))


def hourly_readings(weather: DataFrame, codes: DataFrame | None = None, time_column: str = "time") -> DataFrame:
    """One row per observed clock hour: the average of each reading over its rows.

    With ``codes``, adds ``w_desc``: the label of the hour's condition code
    when all its rows carry the same listed code, else ``Unknown``.
    """
    present = [r for r in READINGS if r in weather.columns]
    hourly = weather.filter(on_the_hour(weather, time_column)).groupBy(col(time_column).alias("hour"))
    aggs = [F.avg(col(r)).alias(r) for r in present]
    if codes is None:
        return hourly.agg(*aggs)
    out = hourly.agg(
        *aggs,
        F.min(col("coco")).alias("__code_min"),
        F.max(col("coco")).alias("__code_max"),
        (F.count(col("coco")) == F.count(F.lit(1))).alias("__code_all"),
    )
    agreed = F.when(F.col("__code_all") & (F.col("__code_min") == F.col("__code_max")), F.col("__code_min"))
    labels = broadcast_if_small(codes.select(col("w_code").alias("__code"), col("w_desc").alias("__label")))
    out = out.withColumn("__agreed", agreed).join(labels, F.col("__agreed") == F.col("__code"), "left")
    return out.select(
        "hour", *present, F.coalesce(F.col("__label"), F.lit(UNKNOWN_LABEL)).alias("w_desc")
    )


def period_hours(spark: SparkSession, start: dt.datetime = PERIOD_START, end: dt.datetime = PERIOD_END) -> DataFrame:
    """Every clock hour in ``[start, end)`` as column ``hour`` (session-zone TIMESTAMP)."""
    n = int((end - start).total_seconds() // 3600)
    return spark.range(n).select(
        (wall_clock(start).cast("timestamp") + F.make_dt_interval(hours=F.col("id").cast("int"))).alias("hour")
    )


def weather_hour_gaps(spark: SparkSession, weather: DataFrame, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Clock hours of the period with no weather row stamped exactly on them."""
    stamped = weather.select(col("time").cast("timestamp").alias("__t"))
    hours = period_hours(spark, start, end)
    return hours.join(stamped, F.col("hour") == F.col("__t"), "left_anti").select(F.col("hour").alias("missing_hour"))


def weather_duplicate_hours(weather: DataFrame) -> DataFrame:
    """Times delivered more than once, and whether all their copies are identical.

    Copies agree exactly when the smallest and largest whole row of the
    group are equal (NULL equal to NULL), which needs no per-group memory.
    """
    row = F.struct(*[col(c) for c in weather.columns])
    out = weather.groupBy(col("time").alias("time")).agg(
        F.count(F.lit(1)).alias("rows"), F.min(row).alias("__lo"), F.max(row).alias("__hi")
    )
    return out.filter(F.col("rows") >= 2).select(
        "time", "rows", F.col("__lo").eqNullSafe(F.col("__hi")).alias("identical")
    )


def weather_off_hour_rows(weather: DataFrame) -> DataFrame:
    """Observations not stamped on the hour, which the hourly join never matches."""
    return weather.filter(~on_the_hour(weather)).select(
        col("_c0"), col("time"), hour_bucket(col("time")).alias("hour_floor")
    )


def daily_weather_summary(weather: DataFrame) -> DataFrame:
    """Actual daily weather: hours observed, rain counted once per hour, temperature range."""
    hourly = hourly_readings(weather)
    return hourly.groupBy(F.to_date("hour").alias("obs_date")).agg(
        F.count(F.lit(1)).alias("hours_observed"),
        F.sum("prcp").alias("total_rain"),
        F.count(F.when(F.col("prcp") > 0, 1)).alias("rain_hours"),
        F.avg("temp").alias("avg_temp"),
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
        F.avg("wspd").alias("avg_wind"),
    )


def rain_streaks(weather: DataFrame) -> DataFrame:
    """Every maximal run of consecutive rainy clock hours, with its length and rain.

    Runs are labelled by pointer doubling, with joins only: each rainy hour
    first points to the previous hour when that hour is rainy too (else to
    itself), then every round replaces a pointer by its target's pointer.
    After about log2(longest run) rounds every hour points to the first
    hour of its run.  No window orders the whole series, and lineage is cut
    with ``checkpoint()`` after each round.
    """
    index = (F.unix_seconds("hour") / 3600).cast("bigint")
    rainy = hourly_readings(weather).filter(F.col("prcp") > 0).select(index.alias("__i"), "hour", "prcp")
    rainy = rainy.checkpoint()
    hours = rainy.select(F.col("__i").alias("__prev"))
    pointers = rainy.join(hours, F.col("__prev") == F.col("__i") - 1, "left").select(
        "__i", F.coalesce("__prev", "__i").alias("__run")
    ).checkpoint()
    while True:
        targets = pointers.select(F.col("__i").alias("__t"), F.col("__run").alias("__next"))
        jumped = pointers.join(targets, F.col("__run") == F.col("__t")).select("__i", F.col("__next").alias("__run"))
        jumped = jumped.checkpoint()
        moved = jumped.alias("a").join(pointers.alias("b"), "__i").filter(F.col("a.__run") != F.col("b.__run"))
        pointers = jumped
        if moved.isEmpty():
            break
    labelled = rainy.join(pointers, "__i")
    return labelled.groupBy("__run").agg(
        F.min("hour").alias("start_hour"),
        F.max("hour").alias("end_hour"),
        F.count(F.lit(1)).cast("int").alias("hours"),
        F.sum("prcp").alias("total_rain"),
    ).drop("__run")


def observation_intervals(weather: DataFrame, max_lag_hours: int = 2, time_column: str = "time") -> DataFrame:
    """For each distinct observation time t: the pickups that take it as latest.

    A pickup p takes t when t <= p < min(next observation, t + max_lag).
    The intervals are disjoint.  The next observation is found by an
    equi-join on hour buckets (it can only matter within ``max_lag`` hours),
    so no window orders the whole series.  Readings are averaged over all
    rows stamped exactly t.
    """
    obs = weather.groupBy(col(time_column).alias("obs_time")).agg(
        F.avg(col("temp")).alias("temp"), F.avg(col("prcp")).alias("prcp")
    )
    times = obs.select("obs_time", hour_bucket(F.col("obs_time")).alias("__bucket"))
    later = times.select(F.col("obs_time").alias("__next"), F.col("__bucket").alias("__next_bucket"))
    ahead = times.select(
        "obs_time", F.explode(F.sequence(F.lit(0), F.lit(max_lag_hours))).alias("__k"), "__bucket"
    ).withColumn("__probe", F.col("__bucket") + F.make_dt_interval(hours=F.col("__k")))
    nxt = (
        ahead.join(later, F.col("__probe") == F.col("__next_bucket"))
        .filter(F.col("__next") > F.col("obs_time"))
        .groupBy("obs_time")
        .agg(F.min("__next").alias("__next"))
    )
    lag_end = F.col("obs_time") + F.make_dt_interval(hours=F.lit(max_lag_hours))
    return obs.join(nxt, "obs_time", "left").select(
        "obs_time",
        F.least(F.coalesce(F.col("__next"), lag_end), lag_end).alias("valid_until"),
        "temp",
        "prcp",
    )


def asof_weather_join(trips: DataFrame, weather: DataFrame, max_lag_hours: int = 2) -> DataFrame:
    """Each trip with the latest weather observation at or before pickup within ``max_lag_hours``.

    The disjoint validity intervals of :func:`observation_intervals` are
    exploded into the hour buckets they cover (at most ``max_lag + 1``
    each) and broadcast after a bounded size check; each trip then probes
    its own pickup hour bucket, so trips are never shuffled and every trip
    finds at most one interval.
    """
    intervals = observation_intervals(weather, max_lag_hours)
    cover = intervals.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(max_lag_hours))).alias("__k")
    ).select(
        "*", (hour_bucket(F.col("obs_time")) + F.make_dt_interval(hours=F.col("__k"))).alias("__bucket")
    ).filter(F.col("__bucket") < F.col("valid_until"))
    cover = broadcast_if_small(cover.drop("__k"))
    pickup = col(PICKUP).cast("timestamp")
    t = trips.select(col("trip_id"), pickup.alias("pickup_datetime"))
    joined = t.join(
        cover,
        (hour_bucket(F.col("pickup_datetime")) == F.col("__bucket"))
        & (F.col("obs_time") <= F.col("pickup_datetime"))
        & (F.col("pickup_datetime") < F.col("valid_until")),
        "left",
    )
    lag = (F.unix_micros("pickup_datetime") - F.unix_micros("obs_time")) / F.lit(60_000_000.0)
    return joined.select(
        "trip_id", "pickup_datetime", "obs_time", "temp", "prcp", lag.alias("lag_minutes")
    )


def hourly_demand_with_weather(
    spark: SparkSession,
    trips: DataFrame,
    weather: DataFrame,
    codes: DataFrame,
    start: dt.datetime = PERIOD_START,
    end: dt.datetime = PERIOD_END,
) -> DataFrame:
    """Pickups per clock hour of the period beside that hour's actual weather."""
    hours = period_hours(spark, start, end)
    pickups = trips.groupBy(hour_bucket(col(PICKUP)).alias("__h")).agg(F.count(F.lit(1)).alias("__n"))
    readings = hourly_readings(weather.withColumn("time", col("time").cast("timestamp")), codes)
    out = hours.join(pickups, F.col("hour") == F.col("__h"), "left").join(
        readings.select(F.col("hour").alias("__wh"), "temp", "prcp", "wspd", "w_desc"),
        F.col("hour") == F.col("__wh"),
        "left",
    )
    return out.select(
        "hour",
        F.coalesce("__n", F.lit(0)).cast("bigint").alias("pickups"),
        "temp",
        "prcp",
        "wspd",
        F.coalesce("w_desc", F.lit(UNKNOWN_LABEL)).alias("w_desc"),
    )


def rain_demand_uplift(
    trips: DataFrame, weather: DataFrame, zones: DataFrame, start: dt.datetime = PERIOD_START, end: dt.datetime = PERIOD_END
) -> DataFrame:
    """How many more pickups wet hours see than dry hours of the same weekday and clock hour, per borough.

    Every hour of the period counts, also without pickups.  A wet hour is
    compared if its weekday and clock hour had a dry one; hours without a rain
    reading are left out.  Zones without a borough form one NULL borough.
    """
    slot = (F.dayofweek("hour") * 24 + F.hour("hour")).alias("slot")
    readings = hourly_readings(weather).select(col("hour").cast("timestamp").alias("hour"), "prcp")
    hours = period_hours(trips.sparkSession, start, end).join(readings, "hour").where("prcp IS NOT NULL")
    hours = hours.select("hour", slot, (F.col("prcp") > 0).alias("wet")).checkpoint()  # one row per hour of the period
    dry = hours.where("NOT wet").groupBy("slot").agg(F.count("*").alias("dry_hours"))
    slots = hours.where("wet").groupBy("slot").agg(F.count("*").alias("wet_hours")).join(dry, "slot")

    boroughs = broadcast_if_small(zones.select(col("LocationID").alias("__id"), col("Borough").alias("borough")))
    stamp = hour_bucket(col(PICKUP)).cast("timestamp")
    counted = trips.groupBy(col("PULocationID").alias("__zone"), stamp.alias("hour")).agg(F.count("*").alias("n"))
    counted = counted.where((F.col("hour") >= wall_clock(start).cast("timestamp")) & (F.col("hour") < wall_clock(end).cast("timestamp")))
    demand = counted.join(boroughs, F.col("__zone") == F.col("__id"), "left").groupBy("borough", "hour").agg(F.sum("n").alias("n"))
    pickups = demand.join(F.broadcast(hours), "hour", "left").join(F.broadcast(slots), "slot", "left")
    compared = F.col("dry_hours").isNotNull()
    per_borough = pickups.groupBy("borough").agg(
        F.coalesce(F.sum(F.when(compared & F.col("wet"), F.col("n"))), F.lit(0)).alias("actual_pickups"),
        F.coalesce(F.sum(F.when(compared & ~F.col("wet"), F.col("n") * F.col("wet_hours") / F.col("dry_hours"))), F.lit(0.0)).alias("expected_pickups"),
    )
    wet_hours = slots.agg(F.coalesce(F.sum("wet_hours"), F.lit(0))).first()[0]
    uplift = F.try_divide(F.col("actual_pickups").cast("double"), F.col("expected_pickups")) - 1
    return per_borough.select("borough", F.lit(wet_hours).cast("long").alias("wet_hours"), "actual_pickups", "expected_pickups", uplift.alias("uplift"))
