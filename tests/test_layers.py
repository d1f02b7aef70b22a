"""Layer refreshes, reruns, incremental partition refresh and upserts over a table store."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tripflow.functions.columns import normalize_timestamps
from tripflow.operators import rollups
from tripflow.operators.enrich import enrich_trips
from tripflow.plans.inputs import load_inputs
from tripflow.sources.files import CSV_TIMESTAMP_FORMAT


def _stage(spark, small_dir, root):
    """Raw folders built from the small tables: Parquet and CSV side by side."""
    trips = spark.read.parquet(f"{small_dir}/taxi_trips.parquet")
    weather = spark.read.parquet(f"{small_dir}/weather_hourly.parquet")
    trip_dir, weather_dir = f"{root}/raw_trips", f"{root}/raw_weather"
    is_parquet = F.col("source_file").endswith(".parquet")
    trips.filter(is_parquet).write.parquet(trip_dir)
    csv = trips.filter(~is_parquet).write.mode("append").option("header", "true")
    csv.option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT).csv(trip_dir)
    weather.filter(F.col("_c0") % 2 == 0).write.parquet(weather_dir)
    (
        weather.filter(F.col("_c0") % 2 == 1)
        .withColumnRenamed("_c0", "")
        .write.mode("append")
        .option("header", "true")
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .csv(weather_dir)
    )
    return trip_dir, weather_dir


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_rollups_from_the_summary_equal_direct_rollups(spark, request, which):
    silver = load_inputs(spark, request.getfixturevalue(which)).silver()
    summary = rollups.gold_summary(silver).checkpoint()
    for rollup in rollups.GOLD_ROLLUPS + (rollups.HOUR_OF_DAY, rollups.MONTHLY):
        direct = rollup.compute(silver)
        derived = rollup.compute_from_summary(summary)
        assert [(f.name, f.dataType) for f in derived.schema] == [(f.name, f.dataType) for f in direct.schema]
        assert_same_rows(derived, direct.columns, direct.collect())


def test_weather_columns_named_like_trip_columns_get_a_prefix(spark, small_dir):
    inputs = load_inputs(spark, small_dir)
    weather = inputs.weather.withColumn("extra", F.col("temp")).withColumnRenamed("time", "observed")
    silver = enrich_trips(inputs.trips, weather, inputs.zones, inputs.codes, "observed")
    assert silver.filter("NOT weather_extra <=> temp").count() == 0
    assert silver.filter("temp IS NOT NULL").count() > 0
    assert "extra" in silver.columns


def _partition_files(table):
    """The files that hold a stored table's current rows, with the date of their folder."""
    return {(r.pickup_date, r.file) for r in table.select("pickup_date", F.input_file_name().alias("file")).distinct().collect()}


def test_command_line_refresh_and_schema(spark, small_dir, scratch_dir, capsys):
    from tripflow import cli

    trip_dir, weather_dir = _stage(spark, small_dir, scratch_dir)
    args = [
        "refresh", "--trips", trip_dir, "--weather", weather_dir,
        "--zones", f"{small_dir}/taxi_zones.parquet", "--codes", f"{small_dir}/weather_codes.parquet",
        "--warehouse", f"{scratch_dir}/warehouse", "--stage", "silver",
    ]
    assert cli.main(args) == 0
    assert "enriched_trips" in capsys.readouterr().out
    assert cli.main(["refresh", "--warehouse", f"{scratch_dir}/warehouse", "--stage", "gold"]) == 0
    assert "weather_metrics" in capsys.readouterr().out
    assert cli.main(["schema", "--trips", trip_dir]) == 0
    assert "tpep_pickup_datetime" in capsys.readouterr().out
