"""Every query with reference SQL gives the same rows as DuckDB running it."""

import pytest

from sparkrisk import jobs
from sparkrisk.oracles import reference_sql
from tests.compare import assert_same, data_dir, duck

SQL = reference_sql()


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, name, sf):
    d = data_dir(sf)
    assert_same(getattr(jobs, name)(spark, d), duck(d), SQL[name])
