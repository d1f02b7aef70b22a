"""Estimates with stated error: distinct counts, quantiles, heavy hitters and samples.

These trade exactness for bounded memory per group: HyperLogLog++ for
distinct counts and Greenwald-Khanna summaries for quantiles, both merged
map-side.  Samples keep each record independently, so a date holding a
third of all trips is sampled at the same rate as any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.columns import PICKUP, col


def approx_distinct_zone_pairs_per_day(trips: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per pickup date: exact trips and the estimated number of distinct zone pairs."""
    pair = F.struct(col("PULocationID"), col("DOLocationID"))
    return trips.groupBy(F.to_date(col(PICKUP)).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct(pair, rsd=relative_sd).alias("est_pairs"),
    )


def approx_fare_quantiles_by_borough(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per pickup borough: 50th, 90th and 99th percentile fare, rank error about 1/accuracy."""
    out = silver.filter(F.col("fare_amount").isNotNull()).groupBy("pickup_location").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], accuracy).alias("__q"),
    )
    return out.select(
        "pickup_location",
        "n",
        F.col("__q")[0].alias("fare_p50"),
        F.col("__q")[1].alias("fare_p90"),
        F.col("__q")[2].alias("fare_p99"),
    )


def approx_top_pickup_zones(trips: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Pickup zones with at least ``min_share`` of all trips, with their counts and shares.

    Counting per zone is a map-side combined aggregate whose state is one
    counter per zone present, so the counts here are exact; the share
    threshold is applied after one small window over the per-zone rows.
    """
    per = trips.groupBy(col("PULocationID").alias("location_id")).agg(F.count(F.lit(1)).alias("est_pickups"))
    total = F.sum("est_pickups").over(Window.partitionBy(F.lit(1)))
    out = per.withColumn("est_share", F.col("est_pickups") / total)
    return out.filter(F.col("est_share") >= min_share).select(
        F.col("location_id").cast("int").alias("location_id"), "est_pickups", "est_share"
    )


def drawn(fraction: float, seed: int) -> Column:
    """True with probability ``fraction``, decided by a record's trip and its place in its Parquet file.

    The draw depends neither on how files are split into tasks nor on where
    they lie, so the same records and seed always give the same sample, and
    repeats are drawn apart.
    """
    place = F.xxhash64(F.lit(seed), col("trip_id"), F.col("_metadata.row_index"))
    return F.pmod(place, F.lit(1 << 30)) < F.lit(int(fraction * (1 << 30)))


def stratified_trip_sample(trips: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each record independently with probability ``fraction`` (so per date as well).

    Bernoulli sampling per record keeps every stratum at the same rate
    without counting strata first.  ``trips`` is read from Parquet files.
    """
    return trips.filter(drawn(fraction, seed))


def sampled_daily_revenue(trips: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Per pickup date: exact record count and revenue estimated from a Bernoulli sample.

    One pass computes both: each record is kept with probability
    ``fraction`` and the kept totals are scaled by ``1 / fraction``.
    """
    marked = trips.select(
        F.to_date(col(PICKUP)).alias("pickup_date"),
        col("total_amount").alias("__amount"),
        drawn(fraction, seed).alias("__kept"),
    )
    return marked.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("exact_rows"),
        (F.coalesce(F.sum(F.when(F.col("__kept"), F.col("__amount"))), F.lit(0.0)) / F.lit(fraction)).alias(
            "est_revenue"
        ),
    )
