"""Every report, breakdown, weather and step job against its SQL statement in DuckDB."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duck
from tripflow.operators.quality import CHECKS
from tripflow.plans import estimates, reports, silver_reports, steps, weather_reports


def _pairs(module):
    out = []
    for name in dir(module):
        if name.endswith("_SQL") and not name.startswith("_"):
            job = getattr(module, name[: -len("_SQL")].lower(), None)
            if callable(job):
                out.append((f"{module.__name__.rsplit('.', 1)[1]}.{job.__name__}", job, getattr(module, name)))
    return out


CASES = [p for m in (reports, silver_reports, weather_reports, steps, estimates) for p in _pairs(m)]


def test_every_sql_statement_has_its_job():
    statements = [
        name
        for m in (reports, silver_reports, weather_reports, steps, estimates)
        for name in dir(m)
        if name.endswith("_SQL") and not name.startswith("_") and name != "ENRICHED_TRIPS_SQL"
    ]
    assert len(CASES) == len(statements)


@pytest.mark.parametrize("label,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, label, job, sql):
    data_dir = request.getfixturevalue(which)
    cols, rows = duck(data_dir, sql)
    assert_same_rows(job(spark, data_dir), cols, rows)


def test_quality_report_lists_every_check(spark, small_dir):
    got = reports.trip_quality_report(spark, small_dir).collect()
    assert sorted(r.check_name for r in got) == sorted(CHECKS)
