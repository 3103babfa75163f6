"""Every query that has reference SQL returns exactly the rows the SQL states (DuckDB oracle)."""

import os

import pytest

import oracle
from dropline.plans import reports, routes
from dropline.streaming import jobs

FUNCS = {}
for module in (reports, routes, jobs):
    for name in dir(module):
        if not name.startswith("_"):
            FUNCS.setdefault(name, getattr(module, name))

NAMES = [n for n in oracle.sql_names() if n in FUNCS]


def test_every_sql_has_a_query():
    assert set(oracle.sql_names()) <= set(FUNCS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, data_dir, name, folder):
    path = os.path.join(data_dir, folder)
    problem = oracle.diff(FUNCS[name](spark, path), path, oracle.reference_sql(name))
    assert problem == "", problem
