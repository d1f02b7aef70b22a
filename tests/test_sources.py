"""Folder scans and edge cases of ingest and enrichment."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tripflow.functions.columns import normalize_timestamps
from tripflow.operators.enrich import enrich_trips
from tripflow.operators.rollups import GOLD_ROLLUPS
from tripflow.sources.files import CSV_TIMESTAMP_FORMAT, NoInputError, scan_by_format, scan_csv, scan_mixed


def _csv(df, path):
    (
        df.write.mode("append")
        .option("header", "true")
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .csv(path)
    )


@pytest.fixture(scope="module")
def trips(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/taxi_trips.parquet")


def test_mixed_folder_reads_each_format_once_and_ignores_decoys(spark, trips, scratch_dir):
    even = trips.filter(F.col("trip_id") % 2 == 0)
    odd = trips.filter(F.col("trip_id") % 2 == 1).drop("Airport_fee")
    even.write.mode("append").parquet(scratch_dir)
    _csv(odd, scratch_dir)
    even.limit(3).write.mode("append").parquet(os.path.join(scratch_dir, "subfolder"))
    # Made up for the test: a stray text file the scans must ignore.
    with open(os.path.join(scratch_dir, "readme.txt"), "w") as handle:
        handle.write("not a trip file\n")

    got = scan_mixed(spark, scratch_dir)
    assert got.count() == trips.count()
    assert got.columns[: len(trips.columns)] == trips.columns
    fees = got.filter(F.col("trip_id") % 2 == 1).agg(F.count("Airport_fee")).first()[0]
    assert fees == 0
    want = normalize_timestamps(trips).drop("Airport_fee")
    assert normalize_timestamps(got).drop("Airport_fee").select(want.columns).exceptAll(want).count() == 0


def test_one_format_and_trailing_slash(spark, trips, scratch_dir):
    trips.write.mode("append").parquet(scratch_dir)
    n = trips.count()
    assert scan_by_format(spark, scratch_dir, "parquet").count() == n
    assert scan_by_format(spark, scratch_dir + "/", "PARQUET").count() == n
    assert scan_mixed(spark, scratch_dir + "/").count() == n
    with pytest.raises(NoInputError, match=scratch_dir):
        scan_by_format(spark, scratch_dir, "csv")


def test_each_format_reads_only_its_own_files(spark, trips, scratch_dir):
    is_parquet = F.col("source_file").endswith(".parquet")
    trips.filter(is_parquet).write.mode("append").parquet(scratch_dir)
    _csv(trips.filter(~is_parquet), scratch_dir)
    parquet = scan_by_format(spark, scratch_dir, "Parquet")
    csv = scan_by_format(spark, scratch_dir, "CSV")
    mixed = scan_by_format(spark, scratch_dir, "mixed")
    assert parquet.count() == trips.filter(is_parquet).count()
    assert csv.count() == trips.filter(~is_parquet).count()
    assert mixed.count() == trips.count()
    assert parquet.schema["tpep_pickup_datetime"].dataType.simpleString() == "timestamp_ntz"
    assert csv.schema["tpep_pickup_datetime"].dataType.simpleString() == "timestamp"
    assert mixed.schema["tpep_pickup_datetime"].dataType.simpleString() == "timestamp"


def test_unknown_format_is_rejected(spark, scratch_dir):
    with pytest.raises(ValueError, match="Unknown data format"):
        scan_by_format(spark, scratch_dir, "json")


def test_empty_and_missing_folders_name_the_path(spark, scratch_dir):
    with pytest.raises(NoInputError, match=scratch_dir):
        scan_mixed(spark, scratch_dir)
    missing = os.path.join(scratch_dir, "missing")
    with pytest.raises(NoInputError, match=missing):
        scan_mixed(spark, missing)


def test_corrupt_parquet_fails_instead_of_dropping_the_format(spark, trips, scratch_dir):
    _csv(trips.limit(10), scratch_dir)
    # Made up for the test: a deliberately corrupt Parquet file.
    with open(os.path.join(scratch_dir, "broken.parquet"), "wb") as handle:
        handle.write(b"made up for the test: not a parquet file")
    with pytest.raises(Exception) as caught:
        scan_mixed(spark, scratch_dir).count()
    assert not isinstance(caught.value, NoInputError)


def test_same_rows_in_both_formats_are_kept_twice(spark, trips, scratch_dir):
    month = trips.limit(50)
    month.write.mode("append").parquet(scratch_dir)
    _csv(month, scratch_dir)
    assert scan_mixed(spark, scratch_dir).count() == 100


def test_case_and_type_drift_unite_by_name(spark, trips, scratch_dir):
    rows = trips.limit(20)
    rows.withColumn("Airport_fee", F.lit(1).cast("int")).write.mode("append").parquet(scratch_dir)
    _csv(rows.withColumnRenamed("Airport_fee", "airport_fee"), scratch_dir)
    got = scan_mixed(spark, scratch_dir)
    assert "Airport_fee" in got.columns and "airport_fee" not in got.columns
    assert got.schema["Airport_fee"].dataType.simpleString() == "double"
    assert got.count() == 40


def test_added_column_is_kept_and_null_elsewhere(spark, trips, scratch_dir):
    trips.limit(10).write.mode("append").parquet(scratch_dir)
    trips.limit(10).withColumn("extra_note", F.lit("x")).write.mode("append").parquet(scratch_dir)
    got = scan_mixed(spark, scratch_dir)
    assert "extra_note" in got.columns
    assert got.filter(F.col("extra_note").isNull()).count() == 10


def test_integers_take_the_wider_type_found(spark, trips, scratch_dir):
    rows = trips.select("trip_id").limit(10)
    rows.select(F.col("trip_id").cast("int")).write.mode("append").parquet(scratch_dir)
    rows.write.mode("append").parquet(scratch_dir)
    got = scan_mixed(spark, scratch_dir)
    assert got.schema["trip_id"].dataType == LongType()
    assert sorted(got.collect()) == sorted(rows.collect() * 2)


@pytest.mark.parametrize("declared", [None, StructType([StructField(c, LongType()) for c in ("id", "fare", "tip")])])
def test_csv_columns_align_by_header(spark, scratch_dir, declared):
    # Made up for the test: three deliveries with reordered, missing and differently cased headers.
    for name, lines in {"a": "id,fare,tip\n1,10,2\n", "b": "ID,tip,fare\n2,3,20\n", "c": "fare,id\n30,3\n"}.items():
        with open(os.path.join(scratch_dir, f"{name}.csv"), "w") as handle:
            handle.write(lines)
    got = scan_csv(spark, scratch_dir, schema=declared)
    assert got.columns == ["id", "fare", "tip"]
    assert sorted(map(tuple, got.collect())) == [(1, 10, 2), (2, 20, 3), (3, 30, None)]


@pytest.mark.parametrize("row", ["abc,10", "1"])
def test_bad_csv_rows_fail_the_job(spark, scratch_dir, row):
    # Made up for the test: a word in a number column, and a cut-off row.
    with open(os.path.join(scratch_dir, "bad.csv"), "w") as handle:
        handle.write(f"id,fare\n7,70\n{row}\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        scan_csv(spark, scratch_dir, schema=StructType([StructField(c, LongType()) for c in ("id", "fare")])).collect()


def test_blank_csv_header_reads_as_c0_and_leaves_silver(spark, small_dir, scratch_dir):
    weather = spark.read.parquet(f"{small_dir}/weather_hourly.parquet")
    _csv(weather.withColumnRenamed("_c0", ""), scratch_dir)
    got = scan_csv(spark, scratch_dir)
    assert got.columns[0] == "_c0"
    trips = normalize_timestamps(spark.read.parquet(f"{small_dir}/taxi_trips.parquet"))
    zones = spark.read.parquet(f"{small_dir}/taxi_zones.parquet")
    codes = spark.read.parquet(f"{small_dir}/weather_codes.parquet")
    silver = enrich_trips(trips, got, zones, codes)
    assert "_c0" not in silver.columns and "time" not in silver.columns


def test_declared_csv_schema_reads_the_same_bronze(spark, trips, scratch_dir):
    from tripflow.plans.layers import ingest_bronze
    from tripflow.streaming.trips import CSV_TRIP_SCHEMA

    trips.filter(F.col("source_file").endswith(".parquet")).write.mode("append").parquet(scratch_dir)
    _csv(trips.filter(~F.col("source_file").endswith(".parquet")), scratch_dir)
    declared = ingest_bronze(spark, scratch_dir, CSV_TRIP_SCHEMA)
    inferred = ingest_bronze(spark, scratch_dir)
    want = normalize_timestamps(trips)
    assert declared.schema == want.schema
    assert declared.exceptAll(want).count() == 0 and want.exceptAll(declared).count() == 0
    assert inferred.select(want.columns).exceptAll(want).count() == 0


def _one_trip(spark, pickup, dropoff, pu=1, do=2):
    # Made-up trip rows for edge cases.
    return spark.createDataFrame(
        [(1, pickup, dropoff, pu, do, 10.0, 1.0, 12.0, 2.0)],
        "trip_id long, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, PULocationID int, "
        "DOLocationID int, fare_amount double, tip_amount double, total_amount double, trip_distance double",
    )


def _lookups(spark):
    # Made-up lookups for edge cases.
    zones = spark.createDataFrame([(1, "North", "N1"), (2, "South", "S1")], "LocationID long, Borough string, Zone string")
    codes = spark.createDataFrame([(1, "Clear"), (7, "Rain")], "w_code long, w_desc string")
    return zones, codes


def _weather(spark, rows):
    return spark.createDataFrame(rows, "time timestamp, temp double, prcp double, wspd double, coco double")


def test_duplicate_weather_hour_doubles_the_trip(spark):
    zones, codes = _lookups(spark)
    hour = dt.datetime(2024, 1, 7, 8)
    weather = _weather(spark, [(hour, 2.0, 0.5, 10.0, 7.0), (hour, 3.0, 0.5, 10.0, 7.0)])
    trips = _one_trip(spark, dt.datetime(2024, 1, 7, 8, 15), dt.datetime(2024, 1, 7, 8, 30))
    silver = enrich_trips(trips, weather, zones, codes)
    assert silver.count() == 2
    assert {r.w_desc for r in silver.collect()} == {"Rain"}


def test_off_hour_observation_never_matches(spark):
    zones, codes = _lookups(spark)
    weather = _weather(spark, [(dt.datetime(2024, 1, 7, 8, 51), 2.0, 0.5, 10.0, 7.0)])
    trips = _one_trip(spark, dt.datetime(2024, 1, 7, 8, 55), dt.datetime(2024, 1, 7, 9, 5))
    row = enrich_trips(trips, weather, zones, codes).first()
    assert row.w_desc == "Unknown" and row.temp is None


def test_sub_second_trip_counts_whole_seconds(spark):
    zones, codes = _lookups(spark)
    trips = _one_trip(spark, dt.datetime(2024, 1, 1, 0, 0, 0, 900000), dt.datetime(2024, 1, 1, 0, 0, 1, 100000))
    row = enrich_trips(trips, _weather(spark, []), zones, codes).first()
    assert row.trip_duration == 0.02


def test_clock_change_follows_the_session_zone(spark):
    zones, codes = _lookups(spark)
    raw = spark.createDataFrame(
        [(1, dt.datetime(2024, 3, 10, 1, 50), dt.datetime(2024, 3, 10, 3, 10), 1, 2)],
        "trip_id long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "PULocationID int, DOLocationID int",
    )
    weather = _weather(spark, [])
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        new_york = enrich_trips(normalize_timestamps(raw), weather, zones, codes).first().trip_duration
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = enrich_trips(normalize_timestamps(raw), weather, zones, codes).first().trip_duration
    assert (utc, new_york) == (80.0, 20.0)


def test_no_trips_gives_empty_rollups_with_full_schemas(spark, small_dir):
    trips = normalize_timestamps(spark.read.parquet(f"{small_dir}/taxi_trips.parquet").limit(0))
    weather = normalize_timestamps(spark.read.parquet(f"{small_dir}/weather_hourly.parquet"))
    zones = spark.read.parquet(f"{small_dir}/taxi_zones.parquet")
    codes = spark.read.parquet(f"{small_dir}/weather_codes.parquet")
    silver = enrich_trips(trips, weather, zones, codes)
    widths = {"daily_metrics": 24, "hourly_metrics": 24, "dayofweek_metrics": 20, "top_routes": 21, "weather_metrics": 25}
    for rollup in GOLD_ROLLUPS:
        out = rollup.compute(silver)
        assert out.count() == 0
        assert len(out.columns) == widths[rollup.name]


def test_golden_case(spark):
    # Made-up zones, codes, weather and trips with hand-worked expected rollups.
    zones = spark.createDataFrame(
        [(1, "North", "N1"), (2, "North", "N2"), (3, "South", "S1")], "LocationID long, Borough string, Zone string"
    )
    codes = spark.createDataFrame([(1, "Clear"), (7, "Rain")], "w_code long, w_desc string")
    weather = _weather(
        spark,
        [
            (dt.datetime(2024, 1, 7, 8), 2.0, 0.5, 10.0, 7.0),
            (dt.datetime(2024, 1, 7, 23), 0.0, None, 20.0, 1.0),
            (dt.datetime(2024, 1, 8, 9), 4.0, 0.0, 6.0, 99.0),
        ],
    )
    d = dt.datetime
    trips = spark.createDataFrame(
        [
            (1, d(2024, 1, 7, 8, 0), d(2024, 1, 7, 8, 10), 1, 3, 2.0, 10.0, 2.0, 12.0),
            (2, d(2024, 1, 7, 8, 59, 59), d(2024, 1, 7, 9, 20, 19), 2, 3, 4.0, 20.0, None, 20.0),
            (3, d(2024, 1, 7, 23, 50), d(2024, 1, 8, 0, 20), 3, 1, 9.0, 30.0, 6.0, 36.0),
            (4, d(2024, 1, 8, 9, 15), d(2024, 1, 8, 9, 10), 1, 99, 0.0, -5.0, 0.0, -5.0),
            (5, d(2024, 1, 8, 10, 0), d(2024, 1, 8, 10, 15), 99, 2, 3.0, 14.0, 1.0, 15.0),
            (6, d(2024, 1, 8, 10, 30), d(2024, 1, 8, 10, 30), None, 99, 0.0, 3.0, 0.0, 3.0),
            (7, None, None, 3, 3, 1.0, 8.0, 0.0, 8.0),
        ],
        "trip_id long, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, PULocationID int, "
        "DOLocationID int, trip_distance double, fare_amount double, tip_amount double, total_amount double",
    )
    silver = enrich_trips(trips, weather, zones, codes)
    by_id = {r.trip_id: r for r in silver.collect()}
    assert [by_id[i].trip_duration for i in range(1, 8)] == [10.0, 20.33, 30.0, -5.0, 15.0, 0.0, None]
    assert [by_id[i].w_desc for i in range(1, 8)] == ["Rain", "Rain", "Clear", "Unknown", "Unknown", "Unknown", "Unknown"]

    routes = {r.route: r for r in GOLD_ROLLUPS[3].compute(silver).collect()}
    assert set(routes) == {"North > South", "South > North", "South > South", "North", ""}
    assert routes["North > South"].count_trips == 2
    assert routes["North > South"].profitability == pytest.approx(32 / 30.33, rel=1e-9)
    assert routes["South > South"].profitability is None
    assert routes["North"].profitability == pytest.approx(1.0)
    weather_rows = {r.w_desc: r for r in GOLD_ROLLUPS[4].compute(silver).collect()}
    assert weather_rows["Unknown"].count_trips == 4
    assert weather_rows["Unknown"].profitability == pytest.approx(2.1)
    assert weather_rows["Rain"].total_rain == pytest.approx(1.0)
    assert weather_rows["Clear"].total_rain is None
    daily = {r.pickup_date: r for r in GOLD_ROLLUPS[0].compute(silver).collect()}
    assert daily[dt.date(2024, 1, 8)].avg_tip == pytest.approx(1 / 3)
    assert daily[None].count_trips == 1
