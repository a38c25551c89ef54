"""Every warehouse query equals its plain-SQL statement on small and odd data."""

import os

import pytest

from forkyard.plans import balances, checks, expiry, order_reports, staging
from forkyard.plans import queries as tables
from forkyard.plans.plain_sql import available, plain_sql
from tests.compare import diff, duck, rows_of_duck, rows_of_spark

MODULES = (tables, staging, checks, balances, order_reports, expiry)


def query(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", available())
def test_query_matches_plain_sql(spark, data_dir, folder, name):
    path = os.path.join(data_dir, folder)
    got = rows_of_spark(query(name)(spark, path))
    want = rows_of_duck(duck(path), plain_sql(name))
    assert not diff(got, want), diff(got, want)
