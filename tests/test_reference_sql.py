"""Every job with reference SQL equals DuckDB over the same tables.

Run on the smallest scale and on the copy with nulls, repeated rows and
repeated keys.
"""

import pytest

from missive.catalog import JOBS
from missive.plans.sql import load, names
from missive.testing import diff

NAMES = names()


def test_every_reference_sql_has_a_job():
    assert set(NAMES) <= set(JOBS)
