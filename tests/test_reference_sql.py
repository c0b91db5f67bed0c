"""Every job with reference SQL returns the same rows as that SQL, on two scales."""

import importlib

import pytest

from pulsegraph.plans import sql as reference_sql
from tests.compare import assert_same_rows, duck_result

PLAN_MODULES = ["pulsegraph.plans.traffic", "pulsegraph.plans.dumps", "pulsegraph.plans.links"]


def job(name):
    for mod in PLAN_MODULES:
        try:
            m = importlib.import_module(mod)
        except ModuleNotFoundError:
            continue
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", reference_sql.names())
@pytest.mark.parametrize("scale", ["sf001", "sf01"])
def test_job_matches_reference_sql(spark, request, name, scale):
    tables = request.getfixturevalue(scale)
    got = job(name)(spark, tables)
    want = duck_result(tables, reference_sql.load(name))
    assert_same_rows(got, want)
