"""Silver and the gold rollups against the same queries stated in SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duck
from tripflow.plans import gold

CASES = [
    (gold.enriched_trips, gold.ENRICHED_TRIPS_SQL),
    (gold.daily_metrics, gold.DAILY_METRICS_SQL),
    (gold.hourly_metrics, gold.HOURLY_METRICS_SQL),
    (gold.dayofweek_metrics, gold.DAYOFWEEK_METRICS_SQL),
    (gold.top_routes, gold.TOP_ROUTES_SQL),
    (gold.weather_metrics, gold.WEATHER_METRICS_SQL),
    (gold.hour_of_day_metrics, gold.HOUR_OF_DAY_METRICS_SQL),
    (gold.monthly_metrics, gold.MONTHLY_METRICS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    cols, rows = duck(data_dir, sql)
    assert_same_rows(job(spark, data_dir), cols, rows)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_gold_summary_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    cols, rows = duck(data_dir, gold.GOLD_SUMMARY_SQL)
    assert_same_rows(gold.gold_summary(spark, data_dir), cols, rows)
