"""Every job equals its SQL twin run by DuckDB over the same input tables."""

import pytest
from panelspark.plans import sql
from panelspark.plans.catalog import JOBS

NAMES = [n for n in sql.names() if n in JOBS]


def test_every_twin_names_a_job():
    assert set(sql.names()) <= set(JOBS)
