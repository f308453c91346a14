"""Each job with a reference SQL statement returns the same rows as DuckDB at sf0.01."""

import pytest

from contractgeo.plans import jobs
from contractgeo.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same(df, sf001, REFERENCE_SQL[name])
