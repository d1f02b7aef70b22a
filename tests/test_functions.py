"""Column functions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripflow.functions import columns


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_trip_duration_rounds_whole_seconds(spark):
    d = dt.datetime
    rows = [
        (d(2024, 1, 1, 0, 0, 0), d(2024, 1, 1, 0, 20, 20)),  # 20.333.. minutes
        (d(2024, 1, 1, 0, 0, 0, 900000), d(2024, 1, 1, 0, 0, 1, 100000)),  # one whole second
        (d(2024, 1, 1, 1, 0, 0), d(2024, 1, 1, 0, 55, 0)),  # dropoff before pickup
        (d(2024, 1, 1, 1, 0, 0), None),
    ]
    got = _one(spark, columns.trip_duration(F.col("a"), F.col("b")), rows, "a timestamp, b timestamp")
    assert got == [20.33, 0.02, -5.0, None]


def test_route_label_skips_null_parts(spark):
    rows = [("North", "South"), ("North", None), (None, "South"), (None, None)]
    got = _one(spark, columns.route_label(F.col("a"), F.col("b")), rows, "a string, b string")
    assert got == ["North > South", "North", "South", ""]


def test_default_label_fills_missing(spark):
    got = _one(spark, columns.default_label(F.col("a")), [("Rain",), (None,)], "a string")
    assert got == ["Rain", "Unknown"]


def test_day_of_week_starts_on_sunday(spark):
    rows = [(dt.datetime(2024, 1, 7, 12),), (dt.datetime(2024, 1, 13, 12),)]
    assert _one(spark, columns.day_of_week(F.col("a")), rows, "a timestamp") == [1, 7]


def test_safe_ratio_is_null_on_zero_or_null(spark):
    rows = [(3.0, 2.0), (3.0, 0.0), (3.0, None), (-3.0, 2.0)]
    got = _one(spark, columns.safe_ratio(F.col("a"), F.col("b")), rows, "a double, b double")
    assert got == [1.5, None, None, -1.5]


def test_wall_clock_literal_ignores_the_session_zone(spark):
    lit = columns.wall_clock(dt.datetime(2024, 3, 10, 2, 30))
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ny = spark.range(1).select(lit.cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = spark.range(1).select(lit.cast("string")).first()[0]
    assert ny == utc == "2024-03-10 02:30:00"


def test_standardize_names_matches_case_insensitively(spark):
    df = spark.createDataFrame([(1, 2, 3.0)], "vendorid int, RateCodeID bigint, AIRPORT_FEE double")
    assert columns.standardize_names(df).columns == ["vendor_id", "rate_code", "airport_fee"]


def test_normalize_timestamps_keeps_wall_clock_and_order(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1, 8, 15))], "id int, t timestamp_ntz"
    ).select("t", "id")
    out = columns.normalize_timestamps(df)
    assert out.columns == ["t", "id"]
    assert out.schema["t"].dataType.simpleString() == "timestamp"
    assert out.select(F.date_format("t", "yyyy-MM-dd HH:mm")).first()[0] == "2024-01-01 08:15"
