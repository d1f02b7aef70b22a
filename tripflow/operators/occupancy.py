"""How many trips are under way at once, by a sweep over their starts and ends.

A trip is two events: one more trip under way at its start, one less at its
end.  Events at the same moment are added up first, then running totals are
taken within each minute, over the minutes of each day and over the days.  No
step orders all events, and a long trip costs no more than a short one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.columns import DROPOFF, PICKUP, col
from tripflow.operators.weather import PERIOD_END, PERIOD_START, period_hours

MINUTE, HOUR, DAY = 60_000_000, 3_600_000_000, 86_400_000_000  # microseconds


def _micros(moment: dt.datetime) -> int:
    return int((moment - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000


def trip_spans(trips: DataFrame) -> DataFrame:
    """(start, end) in microseconds of every distinct trip that ends after it starts."""
    spans = trips.select(
        col("trip_id").alias("trip"),
        F.unix_micros(col(PICKUP).cast("timestamp")).alias("start"),
        F.unix_micros(col(DROPOFF).cast("timestamp")).alias("end"),
    )
    return spans.where("end > start").dropDuplicates(["trip"]).select("start", "end")


def trips_in_progress(trips: DataFrame, start: dt.datetime = PERIOD_START, end: dt.datetime = PERIOD_END) -> DataFrame:
    """Peak and average number of trips under way in every clock hour of ``[start, end)``.

    A trip counts from its pickup up to but not including its dropoff, in every
    hour it reaches.  Repeated records of a trip count once.  The session zone
    is taken to have no clock changes (UTC).
    """
    first, last = _micros(start), _micros(end)
    spans = trip_spans(trips).where((F.col("end") > first) & (F.col("start") < last))
    moments = F.array(
        F.struct(F.greatest("start", F.lit(first)).alias("at"), F.lit(1).cast("long").alias("change")),
        F.struct(F.col("end").alias("at"), F.lit(-1).cast("long").alias("change")),
    )
    events = spans.select(F.explode(moments).alias("e")).select("e.at", "e.change").where(F.col("at") < last)
    hours = period_hours(trips.sparkSession, start, end).select(F.unix_micros("hour").alias("at"), F.lit(0).cast("long").alias("change"))
    events = events.union(hours).groupBy("at").agg(F.sum("change").alias("change"))

    minute, hour, day = ((F.col("at") - F.pmod("at", F.lit(unit))).alias(name) for name, unit in (("minute", MINUTE), ("hour", HOUR), ("day", DAY)))
    within = F.sum("change").over(Window.partitionBy("minute").orderBy("at"))
    minutes = (
        events.select("at", "change", minute, hour, day)
        .withColumn("level", within)
        .groupBy("day", "hour", "minute")
        .agg(
            F.sum("change").alias("net"),
            F.max("level").alias("top"),
            F.sum(F.col("change") * (F.col("hour") + HOUR - F.col("at"))).alias("time"),
        )
    )
    earlier = F.coalesce(F.sum("net").over(Window.partitionBy("day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    minutes = minutes.withColumn("earlier", earlier)
    days = minutes.groupBy("day").agg(F.sum("net").alias("day_net"))
    carried = days.alias("d").join(days.alias("p"), F.col("p.day") < F.col("d.day"), "left")  # one row per calendar day on each side
    carried = carried.groupBy("d.day").agg(F.coalesce(F.sum("p.day_net"), F.lit(0)).alias("carried"))

    per_hour = minutes.join(carried, "day").withColumn("before", F.col("carried") + F.col("earlier"))
    per_hour = per_hour.groupBy("hour").agg(
        F.max(F.col("before") + F.col("top")).alias("peak_trips"),
        F.min_by("before", "minute").alias("at_start"),
        F.sum("time").alias("time"),
    )
    return per_hour.select(
        F.timestamp_micros("hour").alias("hour"),
        "peak_trips",
        ((F.col("at_start") * HOUR + F.col("time")) / F.lit(float(HOUR))).alias("avg_trips"),
    )
