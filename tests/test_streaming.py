"""Streaming jobs over a landing folder, restarted between deliveries, against batch results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tripflow.functions.columns import normalize_timestamps
from tripflow.operators.quality import split_valid_quarantine
from tripflow.sources.files import CSV_TIMESTAMP_FORMAT
from tripflow.streaming import trips as streams


@pytest.fixture(scope="module")
def raw(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/taxi_trips.parquet")


def _deliver(trips, landing, name):
    rows = trips.filter(F.col("source_file") == name).coalesce(1)
    if name.endswith(".parquet"):
        rows.write.mode("append").parquet(landing)
    else:
        rows.write.mode("append").option("header", "true").option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT).csv(
            landing
        )


def _paths(root, landing):
    return streams.StreamPaths(landing, f"{root}/out", f"{root}/checkpoint")


def test_quarantine_does_not_cache_whole_records(spark, raw, small_dir, scratch_dir, monkeypatch):
    kept = []
    monkeypatch.setattr(type(raw), "persist", lambda df, *level: kept.append(df.columns) or df)
    zones = spark.read.parquet(f"{small_dir}/taxi_zones.parquet")
    raw.coalesce(1).write.parquet(f"{scratch_dir}/landing")
    valid, rejected = f"{scratch_dir}/valid", f"{scratch_dir}/rejected"
    streams.quarantine_trip_stream(spark, f"{scratch_dir}/landing", valid, rejected, f"{scratch_dir}/checkpoint", zones)
    assert not kept
    assert streams.read_batch_table(spark, valid).count() + streams.read_batch_table(spark, rejected).count() == raw.count()
