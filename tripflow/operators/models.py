"""Models over trips: fare regression, tip probability, demand clusters,
duration prediction, demand forecast and fare anomaly scores.

Training statistics are distributed aggregates (sums of products, gradients
and Hessians) computed by Spark; only the few resulting numbers reach the
driver, where a 3x3 system is solved.  MLlib estimators are used where the
feature space is large (one-hot zones) or the method is iterative by nature
(k-means).
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.columns import DROPOFF, PICKUP, col
from tripflow.operators.enrich import broadcast_if_small
from tripflow.operators.quality import dedupe_trip_records


def exact_minutes() -> F.Column:
    """Dropoff minus pickup in minutes, to the microsecond."""
    return (F.unix_micros(col(DROPOFF).cast("timestamp")) - F.unix_micros(col(PICKUP).cast("timestamp"))) / F.lit(
        60_000_000.0
    )


def plausible_fare_rows(trips: DataFrame) -> DataFrame:
    """One record per trip id with a positive fare, 0-100 miles and 0-300 minutes.

    Records sharing a trip id are copies, so filtering before removing the
    copies gives the same rows and shuffles only the plausible ones (and
    only the four columns the fit needs).
    """
    rows = trips.select(
        col("trip_id"), col("fare_amount").alias("y"), col("trip_distance").alias("x1"), exact_minutes().alias("x2")
    ).filter(
        (F.col("y") > 0) & (F.col("x1") > 0) & (F.col("x1") <= 100) & (F.col("x2") > 0) & (F.col("x2") <= 300)
    )
    return dedupe_trip_records(rows).drop("trip_id")


def fare_linear_model(trips: DataFrame) -> DataFrame:
    """Least-squares fit of fare on distance and minutes; one row of coefficients and r2.

    One aggregate pass gives the normal equations (centered, for accuracy);
    a second pass measures the residual sum of squares exactly.
    """
    rows = plausible_fare_rows(trips).checkpoint()
    means = rows.agg(F.count(F.lit(1)), F.avg("y"), F.avg("x1"), F.avg("x2")).first()
    n, my, m1, m2 = means
    if not n:
        return rows.agg(
            F.lit(None).cast("double").alias("intercept"),
            F.lit(None).cast("double").alias("coef_distance"),
            F.lit(None).cast("double").alias("coef_minutes"),
            F.count(F.lit(1)).alias("n_rows"),
            F.lit(None).cast("double").alias("r2"),
        )
    d1, d2, dy = F.col("x1") - m1, F.col("x2") - m2, F.col("y") - my
    s = rows.agg(
        F.sum(d1 * d1), F.sum(d1 * d2), F.sum(d2 * d2), F.sum(d1 * dy), F.sum(d2 * dy)
    ).first()
    xtx = np.array([[s[0], s[1]], [s[1], s[2]]], dtype=float)
    xty = np.array([s[3], s[4]], dtype=float)
    b1, b2 = np.linalg.lstsq(xtx, xty, rcond=None)[0]
    b0 = my - b1 * m1 - b2 * m2
    resid = F.col("y") - (F.lit(float(b0)) + F.lit(float(b1)) * F.col("x1") + F.lit(float(b2)) * F.col("x2"))
    return rows.agg(
        F.lit(float(b0)).alias("intercept"),
        F.lit(float(b1)).alias("coef_distance"),
        F.lit(float(b2)).alias("coef_minutes"),
        F.count(F.lit(1)).alias("n_rows"),
        (F.lit(1.0) - F.sum(resid * resid) / F.sum((F.col("y") - F.lit(my)) ** 2)).alias("r2"),
    )


def tip_training_rows(trips: DataFrame) -> DataFrame:
    """Card trips (one per id) with a tip value, a positive fare and 0-100 miles.

    Filtered before the copies are removed, as in :func:`plausible_fare_rows`.
    """
    rows = trips.filter(
        (col("payment_type") == 1)
        & col("tip_amount").isNotNull()
        & (col("fare_amount") > 0)
        & (col("trip_distance") > 0)
        & (col("trip_distance") <= 100)
    ).select(
        col("trip_id"),
        (col("tip_amount") > 0).cast("double").alias("label"),
        col("fare_amount").alias("x1"),
        col("trip_distance").alias("x2"),
    )
    return dedupe_trip_records(rows).drop("trip_id")


def tip_given_model(trips: DataFrame, max_iterations: int = 50, tolerance: float = 1e-12) -> DataFrame:
    """Unpenalized logistic regression of 'tipped' on fare and distance (Newton's method).

    Each Newton step is one distributed aggregate of the gradient and the
    3x3 Hessian at the current coefficients; the step is solved on the
    driver.  Iteration stops when the step is below ``tolerance`` relative
    to the coefficients; a fit that does not settle raises.
    """
    rows = tip_training_rows(trips).checkpoint()
    beta = np.zeros(3)
    for _ in range(max_iterations):
        eta = F.lit(float(beta[0])) + F.lit(float(beta[1])) * F.col("x1") + F.lit(float(beta[2])) * F.col("x2")
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
        r = F.col("label") - p
        w = p * (F.lit(1.0) - p)
        xs = [F.lit(1.0), F.col("x1"), F.col("x2")]
        aggs = [F.sum(r * x) for x in xs] + [F.sum(w * xs[i] * xs[j]) for i in range(3) for j in range(i, 3)]
        g = rows.agg(*aggs).first()
        if g[0] is None:
            break
        grad = np.array(g[0:3], dtype=float)
        h = np.zeros((3, 3))
        k = 3
        for i in range(3):
            for j in range(i, 3):
                h[i, j] = h[j, i] = g[k]
                k += 1
        step = np.linalg.lstsq(h, grad, rcond=None)[0]
        beta = beta + step
        if np.max(np.abs(step) / np.maximum(np.abs(beta), 1e-12)) < tolerance:
            break
    else:
        raise RuntimeError(f"The tip model did not settle in {max_iterations} steps")
    return rows.agg(
        F.lit(float(beta[0])).alias("intercept"),
        F.lit(float(beta[1])).alias("coef_fare"),
        F.lit(float(beta[2])).alias("coef_distance"),
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("label").alias("positive_rate"),
    )


def zone_demand_clusters(trips: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster pickup zones by the shape of their 24-hour demand profile (k-means).

    A zone's profile is its share of pickups in each clock hour, so zones
    cluster by when they are busy, not by how busy they are.
    """
    hours = list(range(24))
    per = trips.withColumn("__hour", F.hour(col(PICKUP))).groupBy(col("PULocationID").alias("location_id")).pivot(
        "__hour", hours
    ).agg(F.count(F.lit(1)))
    per = per.fillna(0, subset=[str(h) for h in hours])
    total = sum(F.col(str(h)) for h in hours)
    profile = per.select(
        F.col("location_id").cast("int").alias("location_id"),
        total.cast("bigint").alias("pickups"),
        *[(F.col(str(h)) / total).alias(f"s{h:02d}") for h in hours],
    )
    features = VectorAssembler(inputCols=[f"s{h:02d}" for h in hours], outputCol="features").transform(profile)
    n_zones = features.count()
    model = KMeans(k=max(1, min(k, n_zones)), seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    shares = F.array(*[F.col(f"s{h:02d}") for h in hours])
    return model.transform(features).select(
        "location_id",
        F.col("cluster").cast("int").alias("cluster"),
        "pickups",
        (F.array_position(shares, F.array_max(shares)) - 1).cast("int").alias("peak_hour"),
    )


def duration_features(silver: DataFrame) -> DataFrame:
    """All silver trips, keyed for the duration model.

    ``is_train`` picks 80% of the trips with a plausible duration (0-300
    minutes) by a hash of the trip id, so the split is stable across runs and
    repeated records fall on the same side.
    """
    plausible = F.coalesce((F.col("trip_duration") > 0) & (F.col("trip_duration") <= 300), F.lit(False))
    return silver.select(
        "trip_id",
        F.coalesce(F.col("pickup_location"), F.lit("?")).alias("pu_borough"),
        F.coalesce(F.col("dropoff_location"), F.lit("?")).alias("do_borough"),
        F.concat_ws("/", F.coalesce("pickup_location", F.lit("?")), F.coalesce("pickup_zone", F.lit("?"))).alias(
            "pu_zone"
        ),
        F.concat_ws("/", F.coalesce("dropoff_location", F.lit("?")), F.coalesce("dropoff_zone", F.lit("?"))).alias(
            "do_zone"
        ),
        F.hour("pickup_datetime").alias("hour"),
        F.dayofweek("pickup_datetime").alias("weekday"),
        F.col("w_desc"),
        F.col("trip_duration"),
        (plausible & (F.abs(F.xxhash64("trip_id")) % 10 < 8)).alias("is_train"),
    )


def _shrinkage_strength(train: DataFrame, keys: list[str], parent: str, target: str) -> float:
    """Empirical-Bayes pseudo-count for group means: within-group variance / between-group variance.

    Groups whose means vary no more than their sampling noise explains get
    a very large pseudo-count, so they fall back to the parent level.
    """
    groups = train.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"),
        F.avg(F.col(target) - F.col(parent)).alias("__offset"),
        F.coalesce(F.var_samp(target), F.lit(0.0)).alias("__var"),
    )
    stats = groups.agg(
        F.sum((F.col("__n") - 1) * F.col("__var")).alias("__ss"),
        F.sum(F.col("__n") - 1).alias("__dof"),
        F.var_pop("__offset").alias("__between"),
        F.avg(F.lit(1.0) / F.col("__n")).alias("__inv_n"),
    ).first()
    if not stats["__dof"] or stats["__between"] is None:
        return 1e12
    within = stats["__ss"] / stats["__dof"]
    signal = stats["__between"] - within * stats["__inv_n"]
    return within / signal if signal > 1e-12 else 1e12


def _shrunk_means(train: DataFrame, keys: list[str], parent: str, target: str, strength: float | None) -> DataFrame:
    """Per group of ``keys``: (sum + k * parent) / (n + k), shrinking small groups toward the parent.

    ``k`` is ``strength``, or estimated from the data when it is None.
    """
    if strength is None:
        strength = _shrinkage_strength(train, keys, parent, target)
    level = (F.sum(target) + F.lit(strength) * F.first(parent)) / (F.count(F.lit(1)) + F.lit(strength))
    return broadcast_if_small(train.groupBy(*keys, parent).agg(level.alias("__level")).drop(parent).checkpoint())


def trip_duration_model(silver: DataFrame, strength: float | None = None) -> DataFrame:
    """Predict trip duration from pickup zone, dropoff zone, hour, weekday and weather.

    A hierarchical mean model fitted with group-by aggregates: the overall
    mean duration, refined by the borough pair, then by the zone pair, each
    level shrunk toward its parent by a pseudo-count (``strength``, or by
    default the empirical-Bayes ratio of within- to between-group variance),
    so pairs with few trips fall back to their borough pair and levels that
    carry no signal fall back to their parent.  The
    residual is then adjusted by the shrunk mean residual of the pickup
    (weekday, hour) cell and of the weather label.  Every fit is an
    aggregate joined back by key; the per-key tables are stored first and
    broadcast if a count proves them small.

    Trained on 80% of trips (``is_train``) and applied to all, so the
    held-out rows measure the error honestly.
    """
    rows = duration_features(silver)
    train = rows.filter("is_train")
    overall = train.agg(F.avg("trip_duration")).first()[0] or 0.0
    boroughs = _shrunk_means(
        train.withColumn("__p", F.lit(overall)), ["pu_borough", "do_borough"], "__p", "trip_duration", strength
    ).withColumnRenamed("__level", "__borough_mean")
    with_b = train.join(boroughs, ["pu_borough", "do_borough"])
    pairs = _shrunk_means(with_b, ["pu_zone", "do_zone"], "__borough_mean", "trip_duration", strength)
    pairs = pairs.withColumnRenamed("__level", "__pair_mean")

    def base(df: DataFrame) -> DataFrame:
        out = df.join(boroughs, ["pu_borough", "do_borough"], "left").join(pairs, ["pu_zone", "do_zone"], "left")
        mean = F.coalesce("__pair_mean", "__borough_mean", F.lit(overall))
        return out.withColumn("__base", mean).drop("__pair_mean", "__borough_mean")

    residual = base(train).withColumn("__r", F.col("trip_duration") - F.col("__base")).withColumn("__zero", F.lit(0.0))
    cell = _shrunk_means(residual, ["weekday", "hour"], "__zero", "__r", strength).withColumnRenamed(
        "__level", "__cell"
    )
    label = _shrunk_means(residual, ["w_desc"], "__zero", "__r", strength).withColumnRenamed("__level", "__label")
    scored = base(rows).join(cell, ["weekday", "hour"], "left").join(label, ["w_desc"], "left")
    prediction = F.col("__base") + F.coalesce("__cell", F.lit(0.0)) + F.coalesce("__label", F.lit(0.0))
    return scored.select("trip_id", "trip_duration", prediction.alias("predicted_duration"), "is_train")


def demand_lag_features(series: DataFrame) -> DataFrame:
    """Per (zone, hour) target rows with lagged demand: previous day, previous week, week mean.

    Built by spreading each observed (zone, hour) count forward by 1..7
    days and aggregating at the target hour, so targets exist for every
    zone-hour with demand in the past week; no dense zone x hour grid is
    materialised.
    """
    spread = series.select(
        "location_id", "hour", "pickups", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("__lag")
    ).select(
        "location_id",
        (F.col("hour") + F.make_dt_interval(days=F.col("__lag"))).alias("hour"),
        F.when(F.col("__lag") == 1, F.col("pickups")).alias("__d1"),
        F.when(F.col("__lag") == 7, F.col("pickups")).alias("__d7"),
        F.col("pickups").alias("__any"),
    )
    lags = spread.groupBy("location_id", "hour").agg(
        F.coalesce(F.sum("__d1"), F.lit(0)).cast("double").alias("lag_1d"),
        F.coalesce(F.sum("__d7"), F.lit(0)).cast("double").alias("lag_7d"),
        (F.sum("__any") / F.lit(7.0)).alias("mean_7d"),
    )
    return lags


def zone_hourly_demand_forecast(series: DataFrame, weather_hours: DataFrame, forecast_day: dt.date, history_start: dt.date) -> DataFrame:
    """Forecast one day's hourly pickups per zone from earlier demand and the hour's weather.

    ``series`` holds (location_id, hour, pickups); ``weather_hours`` holds
    (hour, temp, prcp).  A linear model of pickups on the zone's average at
    that clock hour, its demand on the previous day, a week before and over
    the week, and the weather's pull on that average is fitted on every
    zone-hour from ``history_start`` to the day before, quiet ones included.
    Every zone with an earlier pickup has a row for each of the day's 24 hours.
    ``average_pickups`` is the plain average and ``actual_pickups`` what came,
    so that both errors can be measured (:func:`forecast_errors`).
    """
    kind = series.schema["hour"].dataType
    start, midnight = (F.lit(day.isoformat()).cast("date").cast(kind) for day in (history_start, forecast_day))
    earlier, days = series.filter(F.col("hour") < midnight), (forecast_day - history_start).days
    hours = F.sequence(start, midnight + F.make_dt_interval(hours=F.lit(23)), F.make_dt_interval(hours=F.lit(1)))
    grid = earlier.select("location_id").distinct().withColumn("hour", F.explode(hours))  # zones times hours, whatever the trips
    known = earlier.filter(F.col("hour") >= start)
    usual = known.groupBy("location_id", F.hour("hour").alias("hod")).agg(F.sum("pickups").alias("total"))
    filled = (
        grid.join(series.select("location_id", "hour", "pickups"), ["location_id", "hour"], "left")
        .join(demand_lag_features(known), ["location_id", "hour"], "left")
        .withColumn("hod", F.hour("hour"))
        .join(usual, ["location_id", "hod"], "left")
        .join(weather_hours.select("hour", "temp", "prcp"), "hour", "left")
        .fillna(0, subset=["pickups", "lag_1d", "lag_7d", "mean_7d", "total", "prcp"])
        .fillna(10.0, subset=["temp"])
    )
    past = F.col("hour") < midnight
    others = F.when(past, (F.col("total") - F.col("pickups")) / max(1, days - 1)).otherwise(F.col("total") / max(1, days))  # without the hour itself
    rows = filled.select(
        F.col("location_id").cast("int").alias("location_id"),
        "hour",
        F.col("pickups").cast("double").alias("pickups"),
        past.alias("past"),
        others.alias("usual"),
        "lag_1d",
        "lag_7d",
        "mean_7d",
        (others * (F.col("temp") - 10) / 10).alias("warm"),
        (others * F.log1p("prcp")).alias("wet"),
    ).checkpoint()
    features = VectorAssembler(inputCols=["usual", "lag_1d", "lag_7d", "mean_7d", "warm", "wet"], outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol="pickups", regParam=0.0, solver="normal").fit(features.transform(rows.filter("past")))
    return model.transform(features.transform(rows.filter("NOT past"))).select(
        "location_id",
        "hour",
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_pickups"),
        F.col("pickups").cast("bigint").alias("actual_pickups"),
        F.col("usual").alias("average_pickups"),
    )


def forecast_errors(forecast: DataFrame) -> tuple[float, float]:
    """Root mean square error of the forecast, and of each zone-hour's plain average."""
    errors = [F.sqrt(F.avg((F.col(c) - F.col("actual_pickups")) ** 2)) for c in ("forecast_pickups", "average_pickups")]
    return tuple(forecast.agg(*errors).first())


def fare_anomaly_scores(
    trips: DataFrame, zones: DataFrame, threshold: float = 6.0, strength: float = 30.0
) -> DataFrame:
    """Score every trip for how unusual its fare is given distance, duration, zones and time.

    The expected fare comes from a least-squares fit on distance and minutes
    (plausible trips only).  Residuals are then scaled robustly within each
    (pickup borough, dropoff borough, six-hour band) group: score =
    |residual - group median| / (1.4826 * group median absolute deviation).
    Both group values are averaged with the overall ones, which weigh as
    much as ``strength`` trips, so small groups lean on all trips, and a
    quarter of the overall deviation bounds the scale from below.  Medians
    are approximate (Greenwald-Khanna) summaries merged map-side.  There is
    one row per group, so their tables are stored and, after a size check,
    broadcast: the trips are never shuffled by group.
    """
    fit = fare_linear_model(trips).first()
    b0, b1, b2 = fit["intercept"] or 0.0, fit["coef_distance"] or 0.0, fit["coef_minutes"] or 0.0
    names = broadcast_if_small(zones.select(col("LocationID").alias("__id"), col("Borough").alias("__b")))
    scored = (
        trips.join(names.alias("p"), col("PULocationID") == F.col("p.__id"), "left")
        .select("*", F.col("p.__b").alias("__pu_b"))
        .drop("__id", "__b")
        .join(names.alias("d"), col("DOLocationID") == F.col("d.__id"), "left")
        .select("*", F.col("d.__b").alias("__do_b"))
        .drop("__id", "__b")
    )
    expected = F.lit(b0) + F.lit(b1) * col("trip_distance") + F.lit(b2) * exact_minutes()
    scored = scored.select(
        col("trip_id"),
        F.coalesce("__pu_b", F.lit("?")).alias("__pu"),
        F.coalesce("__do_b", F.lit("?")).alias("__do"),
        F.hour(col(PICKUP)).alias("__hour"),
        col("fare_amount"),
        expected.alias("expected_fare"),
        (col("fare_amount") - expected).alias("residual"),
    )
    scored = scored.withColumn("__hour", F.coalesce((F.col("__hour") / 6).cast("int"), F.lit(-1)))
    keys = ["__pu", "__do", "__hour"]
    global_med = scored.agg(F.percentile_approx("residual", 0.5, 10_000)).first()[0] or 0.0
    global_mad = (
        scored.agg(F.percentile_approx(F.abs(F.col("residual") - F.lit(global_med)), 0.5, 10_000)).first()[0] or 0.0
    )
    med = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"), F.percentile_approx("residual", 0.5, 1000).alias("__gmed")
    )

    def shrunk(group: str, overall: float) -> F.Column:
        own = F.coalesce(group, F.lit(overall))  # a group may hold no fare at all
        return (F.col("__n") * own + F.lit(strength * overall)) / (F.col("__n") + F.lit(strength))

    med = broadcast_if_small(med.select(*keys, "__n", shrunk("__gmed", global_med).alias("__med")).checkpoint())
    dev = scored.join(med, keys).withColumn("__absdev", F.abs(F.col("residual") - F.col("__med")))
    mad = dev.groupBy(*keys).agg(F.percentile_approx("__absdev", 0.5, 1000).alias("__gmad"))
    out = dev.join(broadcast_if_small(mad.checkpoint()), keys)
    group_mad = shrunk("__gmad", global_mad)
    scale = F.greatest(F.lit(1.4826) * group_mad, F.lit(1.4826 * 0.25 * global_mad), F.lit(0.01))
    score = F.col("__absdev") / scale
    return out.select(
        "trip_id",
        "fare_amount",
        "expected_fare",
        "residual",
        score.alias("score"),
        (score > threshold).alias("is_anomaly"),
    )
