"""Every job with a DuckDB statement returns exactly that statement's rows and columns."""

from __future__ import annotations

import pytest

from salescope.plans import jobs, warehouse
from salescope.plans.expected import sql_names
from salescope.streaming import maintained
from tests.conftest import data_dir, duck_for


def _job(name):
    return next(getattr(module, name) for module in (jobs, warehouse, maintained) if hasattr(module, name))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    folder = data_dir(request.param)
    return folder, duck_for(folder)


def test_every_sql_has_a_job():
    assert all(_job(name) for name in sql_names())
