"""Data-quality checks on raw trip records: report, quarantine, dedupe, mismatches.

Raw deliveries are dirty: repeated records, pickups outside the period,
dropoffs before pickups, zero or absurd distances, reversed charges and
zone ids missing from the lookup.  These operators name and count such
records without changing the silver semantics, which keep every row.

A NULL in a tested column never fails that check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.columns import DROPOFF, PICKUP, col, wall_clock, whole_seconds_between
from tripflow.operators.enrich import broadcast_if_small

# The trip period the checks assume: [start, end).
PERIOD_START = dt.datetime(2024, 1, 1)
PERIOD_END = dt.datetime(2024, 7, 1)

# Check names, in report order.
CHECKS = (
    "repeated_record",
    "pickup_outside_period",
    "dropoff_before_pickup",
    "nonpositive_distance",
    "negative_total",
    "unknown_pickup_zone",
    "unknown_dropoff_zone",
    "missing_rider_block",
)

# Columns summed into the charged total, in the order they are listed.
TOTAL_COMPONENTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "Airport_fee",
)


def _known_zone_ids(zones: DataFrame) -> DataFrame:
    return broadcast_if_small(zones.select(col("LocationID").alias("known_id")).distinct())


def with_zone_flags(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``__pu_known`` / ``__do_known``: whether each zone id is in the lookup.

    The lookup is broadcast (after a bounded size check), so the trips are
    not shuffled even when one zone holds a large share of them.
    """
    known = _known_zone_ids(zones)
    pu = known.select(F.col("known_id").alias("__pu_id"), F.lit(True).alias("__pu_known"))
    do = known.select(F.col("known_id").alias("__do_id"), F.lit(True).alias("__do_known"))
    out = (
        trips.join(pu, col("PULocationID") == F.col("__pu_id"), "left")
        .join(do, col("DOLocationID") == F.col("__do_id"), "left")
        .drop("__pu_id", "__do_id")
    )
    return out.withColumns(
        {"__pu_known": F.coalesce("__pu_known", F.lit(False)), "__do_known": F.coalesce("__do_known", F.lit(False))}
    )


def rule_conditions(period_start: dt.datetime = PERIOD_START, period_end: dt.datetime = PERIOD_END) -> dict[str, Column]:
    """Per-row failure conditions of every check except ``repeated_record``.

    Requires the zone flags of :func:`with_zone_flags`.  Each condition is
    NULL (not failing) when its tested column is NULL.
    """
    pickup = col(PICKUP)
    return {
        "pickup_outside_period": (pickup < wall_clock(period_start)) | (pickup >= wall_clock(period_end)),
        "dropoff_before_pickup": col(DROPOFF) < pickup,
        "nonpositive_distance": col("trip_distance") <= 0,
        "negative_total": col("total_amount") < 0,
        "unknown_pickup_zone": col("PULocationID").isNotNull() & ~F.col("__pu_known"),
        "unknown_dropoff_zone": col("DOLocationID").isNotNull() & ~F.col("__do_known"),
        "missing_rider_block": col("passenger_count").isNull(),
    }


def trip_quality_report(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """One row per check: failing rows (repeats count) and their share of all rows.

    The row checks are one global aggregate that never shuffles rows (each
    task sends one row of partial counts).  ``repeated_record`` (all rows
    minus distinct trip ids) shuffles the trip id alone, after counting
    copies map-side; the two small results are stacked, not joined.
    """
    rules = rule_conditions()
    flagged = with_zone_flags(trips, zones)
    counts = flagged.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.when(cond, 1)).alias(name) for name, cond in rules.items()],
    )
    stacked = ", ".join(f"'{name}', `{name}`" for name in rules)
    row_checks = counts.select(
        F.col("__rows"), F.expr(f"stack({len(rules)}, {stacked}) AS (check_name, failing_rows)")
    )
    copies = trips.groupBy(col("trip_id").alias("__id")).agg(F.count(F.lit(1)).alias("__copies"))
    extra = F.when(F.col("__id").isNull(), F.col("__copies")).otherwise(F.col("__copies") - 1)
    repeated = copies.agg(
        F.coalesce(F.sum("__copies"), F.lit(0)).alias("__rows"),
        F.lit("repeated_record").alias("check_name"),
        F.coalesce(F.sum(extra), F.lit(0)).alias("failing_rows"),
    )
    report = repeated.unionByName(row_checks)
    return report.select(
        "check_name",
        F.col("failing_rows").cast("bigint").alias("failing_rows"),
        F.try_divide(F.col("failing_rows").cast("double"), F.col("__rows").cast("double")).alias("share"),
    )


def with_reasons(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``reasons``: the names of every failed rule, sorted, no duplicates."""
    rules = rule_conditions()
    flagged = with_zone_flags(trips, zones)
    names = sorted(rules)
    reasons = F.array_sort(F.array_compact(F.array(*[F.when(rules[n], F.lit(n)) for n in names])))
    return flagged.withColumn("reasons", reasons).drop("__pu_known", "__do_known")


def split_valid_quarantine(trips: DataFrame, zones: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows unchanged, failing rows as ``trip_id, reasons``).

    Every input row lands in exactly one of the two.
    """
    tagged = with_reasons(trips, zones)
    valid = tagged.filter(F.size("reasons") == 0).select(*[col(c) for c in trips.columns])
    quarantine = tagged.filter(F.size("reasons") > 0).select(col("trip_id"), F.col("reasons"))
    return valid, quarantine


def dedupe_trip_records(trips: DataFrame) -> DataFrame:
    """One row per trip id.

    Records sharing a trip id are copies (equal in every column), so
    removing exact duplicate rows keeps exactly one row per id.  That is a
    hash aggregate on the whole row, about twice as fast here as keeping the
    first row per id, which needs a sort-based aggregate for its text
    columns.  Records are dealt out by trip id first: a task then remembers
    the records of its share of ids, not those of a whole block of a file, of
    which few are copies.
    """
    return trips.repartition("trip_id").distinct()


def total_amount_mismatch(trips: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Records whose total differs from the sum of its components by more than ``tolerance``."""
    present = {c.lower(): c for c in trips.columns}
    parts = [F.coalesce(col(present[c.lower()]), F.lit(0.0)) for c in TOTAL_COMPONENTS if c.lower() in present]
    components = parts[0]
    for part in parts[1:]:
        components = components + part
    out = trips.select(col("trip_id"), col("total_amount"), components.alias("components"))
    out = out.withColumn("difference", F.col("total_amount") - F.col("components"))
    return out.filter(F.abs(F.col("difference")) > tolerance)


def late_arrival_matrix(trips: DataFrame) -> DataFrame:
    """Records per (delivery month, pickup month), flagging pickups older than their file."""
    file_month = F.regexp_extract(col("source_file"), r"trips_(.{7})", 1)
    out = trips.groupBy(
        F.when(file_month != "", file_month).alias("file_month"),
        F.date_format(col(PICKUP), "yyyy-MM").alias("pickup_month"),
    ).agg(F.count(F.lit(1)).alias("rows"))
    return out.withColumn("late", F.col("pickup_month") < F.col("file_month"))


def unmatched_zone_ids(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Zone ids used by trips but missing from the lookup, with pickup and dropoff counts."""
    pu = trips.groupBy(col("PULocationID").alias("location_id")).agg(F.count(F.lit(1)).alias("pickup_rows"))
    do = trips.groupBy(col("DOLocationID").alias("location_id")).agg(F.count(F.lit(1)).alias("dropoff_rows"))
    used = pu.join(do, "location_id", "full").filter(F.col("location_id").isNotNull())
    known = _known_zone_ids(zones)
    missing = used.join(known, F.col("location_id") == F.col("known_id"), "left_anti")
    return missing.select(
        F.col("location_id").cast("int").alias("location_id"),
        F.coalesce("pickup_rows", F.lit(0)).cast("bigint").alias("pickup_rows"),
        F.coalesce("dropoff_rows", F.lit(0)).cast("bigint").alias("dropoff_rows"),
    )


def speed_outlier_trips(trips: DataFrame, max_mph: float = 100.0) -> DataFrame:
    """Trips whose implied average speed exceeds ``max_mph``."""
    seconds = whole_seconds_between(col(PICKUP), col(DROPOFF))
    out = trips.select(col("trip_id"), col("trip_distance"), seconds.alias("seconds"))
    out = out.filter(F.col("seconds") > 0).withColumn(
        "speed_mph", F.col("trip_distance") / (F.col("seconds") / F.lit(3600.0))
    )
    return out.filter(F.col("speed_mph") > max_mph)
