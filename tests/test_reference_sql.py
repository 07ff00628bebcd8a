"""Every job that has reference SQL returns exactly the rows of that SQL (DuckDB)."""

from __future__ import annotations

import importlib
import os

import pytest

from clickwise.plans.sql import reference_sql
from tests.compare import assert_same

PLAN_MODULES = ["windows", "transforms", "running", "text", "logs", "layout", "lateness", "sessions", "pages", "udfs", "sketches"]


def _job(name):
    for m in PLAN_MODULES:
        mod = importlib.import_module(f"clickwise.plans.{m}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


SQL = reference_sql()


@pytest.mark.parametrize("scale", ["sf0.001"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_root, name, scale):
    tables = os.path.join(data_root, scale)
    assert_same(_job(name)(spark, tables), tables, SQL[name])
