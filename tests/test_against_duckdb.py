"""Every report with a SQL statement of its result, compared with DuckDB on the real tables.

The SQL is written in the plain join-then-group shape, so it also checks
the early aggregation and one-pass rewrites of the Spark plans.
"""

import importlib

import pytest

from helpers import duck, norm, same_bag
from reelytics import jobs

MODULES = ["reelytics.plans.films", "reelytics.plans.actors", "reelytics.plans.revenue",
           "reelytics.plans.cities", "reelytics.plans.hours", "reelytics.plans.rentals",
           "reelytics.plans.quality", "reelytics.plans.decisions", "reelytics.plans.batch", "reelytics.sources.tables",
           "reelytics.streaming.jobs", "reelytics.streaming.alerts", "reelytics.plans.patterns",
           "reelytics.plans.catalogue", "reelytics.plans.renters"]


def _cases():
    cases = []
    for m in MODULES:
        mod = importlib.import_module(m)
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                cases.append((attr[:-4].lower(), getattr(mod, attr)))
    return cases


CASES = _cases()
SLOW = {"nightly_report_batch", "incremental_revenue_by_category_merge"}


def _ordered(sql: str) -> bool:
    return "ORDER BY" in sql.split(")")[-1]


def _check(spark, folder, name, sql):
    got = [tuple(norm(x) for x in r) for r in getattr(jobs, name)(spark, folder).collect()]
    want = [tuple(norm(x) for x in r) for r in duck(folder).execute(sql).fetchall()]
    if _ordered(sql):
        assert got == want
    else:
        assert same_bag(got, want)


def test_every_sql_has_a_job():
    assert len(CASES) >= 50
    for name, _ in CASES:
        assert callable(getattr(jobs, name))


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_on_odd_rows(spark, folders, name, sql):
    _check(spark, folders["odd"], name, sql)


@pytest.mark.parametrize("name,sql", [c for c in CASES if c[0] not in SLOW],
                         ids=[c[0] for c in CASES if c[0] not in SLOW])
def test_matches_duckdb_at_small_scale(spark, folders, name, sql):
    _check(spark, folders["sf0.01"], name, sql)
