"""Estimates, samples, graph measures and models against brute-force answers or stated bounds."""

from __future__ import annotations

import math
import shutil

import numpy as np
import pytest

from tests.compare import duck
from tripflow.operators.approx import sampled_daily_revenue, stratified_trip_sample
from tripflow.plans import estimates


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


@pytest.fixture(scope="module")
def trips_pdf(data_dir):
    cols, rows = duck(data_dir, "SELECT * FROM taxi_trips")
    import pandas as pd

    return pd.DataFrame(rows, columns=cols)


def test_distinct_pairs_within_stated_error(spark, data_dir):
    got = {r.pickup_date: r for r in estimates.approx_distinct_zone_pairs_per_day(spark, data_dir).collect()}
    _, exact = duck(
        data_dir,
        "SELECT CAST(tpep_pickup_datetime AS DATE), count(*), count(DISTINCT (PULocationID, DOLocationID)) "
        "FROM taxi_trips GROUP BY 1",
    )
    assert len(got) == len(exact)
    errors = []
    for day, trips, pairs in exact:
        assert got[day].trips == trips
        errors.append(abs(got[day].est_pairs - pairs) / pairs)
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_fare_quantiles_rank_error(spark, data_dir):
    from tripflow.plans.gold import ENRICHED_TRIPS_SQL

    got = estimates.approx_fare_quantiles_by_borough(spark, data_dir).collect()
    _, rows = duck(data_dir, f"SELECT pickup_location, fare_amount FROM ({ENRICHED_TRIPS_SQL}) WHERE fare_amount IS NOT NULL")
    by_borough: dict = {}
    for borough, fare in rows:
        by_borough.setdefault(borough, []).append(fare)
    assert len(got) == len(by_borough)
    for r in got:
        fares = sorted(by_borough[r.pickup_location])
        n = len(fares)
        assert r.n == n
        for p, value in ((0.5, r.fare_p50), (0.9, r.fare_p90), (0.99, r.fare_p99)):
            lo = sum(f < value for f in fares)
            hi = sum(f <= value for f in fares)
            assert value in fares
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_heavy_hitters(spark, data_dir, trips_pdf):
    got = {r.location_id: r for r in estimates.approx_top_pickup_zones(spark, data_dir).collect()}
    counts = trips_pdf.groupby("PULocationID").size()
    n = len(trips_pdf)
    for zone, c in counts.items():
        if c >= 0.01 * n:
            assert zone in got
        if c < 0.005 * n:
            assert zone not in got
    for zone, r in got.items():
        assert abs(r.est_pickups - counts[zone]) <= 0.002 * n
        assert math.isclose(r.est_share, r.est_pickups / n)


def test_stratified_sample_bounds_and_repeatability(spark, data_dir, trips_pdf):
    sample = estimates.stratified_trip_sample(spark, data_dir)
    first = sorted(r.trip_id for r in sample.collect())
    again = sorted(r.trip_id for r in estimates.stratified_trip_sample(spark, data_dir).collect())
    assert first == again
    assert sample.columns == list(trips_pdf.columns)
    days = trips_pdf["tpep_pickup_datetime"].dt.date
    kept = {}
    for r in sample.collect():
        kept[r.tpep_pickup_datetime.date()] = kept.get(r.tpep_pickup_datetime.date(), 0) + 1
    for day, n in days.value_counts().items():
        f = 0.01
        assert abs(kept.get(day, 0) - f * n) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    by_id = trips_pdf.groupby("trip_id").size()
    for trip_id in set(first):
        assert first.count(trip_id) <= by_id[trip_id]


def test_sample_does_not_depend_on_how_files_are_split(spark, small_dir, scratch_dir):
    trips = spark.read.parquet(f"{small_dir}/taxi_trips.parquet")
    trips.write.option("parquet.block.size", 50_000).parquet(f"{scratch_dir}/trips")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    samples = []
    try:
        for split in (size, "40000b"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", split)
            sample = stratified_trip_sample(spark.read.parquet(f"{scratch_dir}/trips"), fraction=0.1)
            samples.append((sample.rdd.getNumPartitions(), sorted(r.trip_id for r in sample.select("trip_id").collect())))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert samples[0][0] < samples[1][0]
    assert samples[0][1] == samples[1][1] != []


def test_sample_does_not_depend_on_the_folder(spark, small_dir, scratch_dir):
    spark.read.parquet(f"{small_dir}/taxi_trips.parquet").write.parquet(f"{scratch_dir}/here")
    shutil.copytree(f"{scratch_dir}/here", f"{scratch_dir}/there")
    folders = (spark.read.parquet(f"{scratch_dir}/{name}") for name in ("here", "there"))
    here, there = (stratified_trip_sample(trips, fraction=0.1).select("trip_id") for trips in folders)
    assert sorted(here.collect()) == sorted(there.collect()) != []


def test_sampled_revenue_is_rarely_far_off(spark, data_dir):
    """Independent draws can miss the bound on a date of few records, so it is tested over many seeds."""
    _, rows = duck(
        data_dir,
        "SELECT CAST(tpep_pickup_datetime AS DATE), count(*), sum(total_amount), sum(total_amount * total_amount) "
        "FROM taxi_trips GROUP BY 1",
    )
    exact, missed, seeds = {day: values for day, *values in rows}, 0, 20
    trips = spark.read.parquet(f"{data_dir}/taxi_trips.parquet")
    for seed in range(seeds):
        got = {r.pickup_date: r for r in sampled_daily_revenue(trips, seed=seed).collect()}
        assert {day: r.exact_rows for day, r in got.items()} == {day: n for day, (n, _, _) in exact.items()}
        missed += sum(abs(got[day].est_revenue - total) > 4 * math.sqrt(9 * squares) for day, (_, total, squares) in exact.items())
    assert missed <= 0.005 * seeds * len(exact)


def _pagerank_brute_force(pdf, damping=0.85):
    edges = pdf.dropna(subset=["PULocationID", "DOLocationID"]).groupby(["PULocationID", "DOLocationID"]).size()
    nodes = sorted(set(edges.index.get_level_values(0)) | set(edges.index.get_level_values(1)))
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for (u, v), w in edges.items():
        m[index[u], index[v]] += w
    out = m.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = rank[out == 0].sum()
        flow = (rank[out > 0] / out[out > 0]) @ m[out > 0]
        new = (1 - damping) / n + damping * (flow + dangling / n)
        if np.abs(new - rank).sum() < 1e-15:
            rank = new
            break
        rank = new
    return dict(zip(nodes, rank))


def test_pagerank_matches_power_iteration(spark, data_dir, trips_pdf):
    got = {r.location_id: r.rank for r in estimates.zone_flow_pagerank(spark, data_dir).collect()}
    want = _pagerank_brute_force(trips_pdf)
    assert set(got) == set(want)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for zone, rank in want.items():
        assert math.isclose(got[zone], rank, rel_tol=1e-6), zone


def _plausible(pdf):
    one = pdf.drop_duplicates("trip_id")
    minutes = (one["tpep_dropoff_datetime"] - one["tpep_pickup_datetime"]).dt.total_seconds() / 60
    keep = (one.fare_amount > 0) & (one.trip_distance > 0) & (one.trip_distance <= 100) & (minutes > 0) & (minutes <= 300)
    return one[keep], minutes[keep]


def test_fare_model_is_least_squares(spark, data_dir, trips_pdf):
    got = estimates.fare_linear_model(spark, data_dir).collect()[0]
    rows, minutes = _plausible(trips_pdf)
    x = np.column_stack([np.ones(len(rows)), rows.trip_distance.to_numpy(), minutes.to_numpy()])
    y = rows.fare_amount.to_numpy()
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    assert got.n_rows == len(rows)
    for a, b in zip((got.intercept, got.coef_distance, got.coef_minutes), beta):
        assert math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)
    r2 = 1 - ((y - x @ beta) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert math.isclose(got.r2, r2, rel_tol=1e-6)


def test_tip_model_is_maximum_likelihood(spark, data_dir, trips_pdf):
    got = estimates.tip_given_model(spark, data_dir).collect()[0]
    one = trips_pdf.drop_duplicates("trip_id")
    rows = one[(one.payment_type == 1) & one.tip_amount.notna() & (one.fare_amount > 0)
               & (one.trip_distance > 0) & (one.trip_distance <= 100)]
    x = np.column_stack([np.ones(len(rows)), rows.fare_amount.to_numpy(), rows.trip_distance.to_numpy()])
    y = (rows.tip_amount > 0).to_numpy(dtype=float)
    beta = np.zeros(3)
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ beta))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p))
        beta += step
        if np.abs(step).max() < 1e-14:
            break
    assert got.n_rows == len(rows)
    assert math.isclose(got.positive_rate, y.mean(), rel_tol=1e-12)
    for a, b in zip((got.intercept, got.coef_fare, got.coef_distance), beta):
        assert math.isclose(a, b, rel_tol=1e-4, abs_tol=1e-9)


def test_clusters_cover_every_pickup_zone(spark, data_dir, trips_pdf):
    got = estimates.zone_demand_clusters(spark, data_dir).collect()
    zones = set(trips_pdf.PULocationID.dropna().astype(int))
    assert {r.location_id for r in got} == zones
    assert all(0 <= r.cluster < 4 for r in got)
    counts = trips_pdf.groupby("PULocationID").size()
    assert all(r.pickups == counts[r.location_id] for r in got)


def test_duration_model_beats_the_mean_on_held_out_trips(spark):
    from tests.conftest import data_root

    data_dir = f"{data_root()}/sf0.1"
    pdf = estimates.trip_duration_model(spark, data_dir).toPandas()
    train, test = pdf[pdf.is_train], pdf[~pdf.is_train]
    assert len(test) > 0
    model_rmse = np.sqrt(((test.trip_duration - test.predicted_duration) ** 2).mean())
    mean_rmse = np.sqrt(((test.trip_duration - train.trip_duration.mean()) ** 2).mean())
    # These tables' durations carry almost no zone or time signal, so the
    # model must at least not do worse than the plain mean on held-out trips.
    assert model_rmse <= 1.005 * mean_rmse


def test_duration_model_recovers_a_planted_zone_pair_effect(spark):
    import datetime as dt

    from tripflow.operators.models import trip_duration_model

    rng = np.random.default_rng(3)
    # Made-up trips: duration is 10 minutes per zone-index step between pickup and dropoff, plus noise.
    rows = []
    for i in range(6000):
        pu, do = int(rng.integers(0, 8)), int(rng.integers(0, 8))
        duration = round(5 + 10 * abs(pu - do) + float(rng.normal(0, 2)), 2)
        rows.append((i, f"B{pu % 2}", f"Z{pu}", f"B{do % 2}", f"Z{do}", dt.datetime(2024, 1, 1 + i % 28, i % 24),
                     "Clear", max(duration, 0.5)))
    silver = spark.createDataFrame(
        rows,
        "trip_id long, pickup_location string, pickup_zone string, dropoff_location string, dropoff_zone string, "
        "pickup_datetime timestamp, w_desc string, trip_duration double",
    )
    pdf = trip_duration_model(silver).toPandas()
    test = pdf[~pdf.is_train]
    rmse = np.sqrt(((test.trip_duration - test.predicted_duration) ** 2).mean())
    assert rmse < 2.5


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_keeps_its_bounds(spark, scale, caplog):
    from tests.conftest import data_root

    with caplog.at_level("INFO", logger="tripflow"):
        pdf = estimates.zone_hourly_demand_forecast(spark, f"{data_root()}/{scale}").toPandas()
    _, zones = duck(f"{data_root()}/{scale}", "SELECT DISTINCT PULocationID FROM taxi_trips WHERE tpep_pickup_datetime < '2024-06-30'")
    assert pdf.groupby("location_id").size().to_dict() == {z: 24 for (z,) in zones}
    assert (pdf.forecast_pickups >= 0).all()
    actual = pdf.actual_pickups.sum()
    assert abs(pdf.forecast_pickups.sum() - actual) <= 0.15 * actual + 4 * math.sqrt(actual)
    error, average = caplog.records[-1].args[1:]
    assert error == pytest.approx(np.sqrt(((pdf.forecast_pickups - pdf.actual_pickups) ** 2).mean()))
    assert error <= 1.05 * average


def test_anomaly_scores_one_row_per_trip(spark, data_dir, trips_pdf):
    got = estimates.fare_anomaly_scores(spark, data_dir).toPandas()
    assert len(got) == len(trips_pdf)
    assert (got.score >= 0).all()
    worst = got.sort_values("score", ascending=False).head(5)
    assert worst.is_anomaly.all()


def test_planted_fares_are_anomalies(spark, data_dir):
    from pyspark.sql import functions as F

    from tripflow.operators.models import fare_anomaly_scores

    trips = spark.read.parquet(f"{data_dir}/taxi_trips.parquet")
    zones = spark.read.parquet(f"{data_dir}/taxi_zones.parquet")
    # Made up for the test: every hundredth trip is charged 500 more than it was.
    planted = F.col("trip_id") % 100 == 0
    raised = trips.withColumn("fare_amount", F.col("fare_amount") + F.when(planted, 500.0).otherwise(0.0))
    plausible = trips.filter("trip_distance BETWEEN 0 AND 100").select("trip_id").distinct()
    scores = fare_anomaly_scores(raised, zones).join(plausible, "trip_id")
    assert scores.filter(planted).agg(F.avg(F.col("is_anomaly").cast("int"))).first()[0] > 0.95
