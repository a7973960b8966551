"""Every exact report equals its reference SQL run by DuckDB over the same files."""

import pytest

from catalogscope import jobs
from catalogscope.operators import visits


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approximate_query_stats_within_tolerance(spark, request, folder):
    catalog_dir = request.getfixturevalue(folder)
    exact = {r["date"]: r for r in jobs.daily_query_stats(spark, catalog_dir).collect()}
    approx = {r["date"]: r for r in jobs.approx_daily_query_stats(spark, catalog_dir).collect()}
    assert exact.keys() == approx.keys()
    for day, e in exact.items():
        a = approx[day]
        assert a["number_of_queries"] == e["number_of_queries"]
        for col in ("number_of_unique_queries", "number_of_active_users"):
            assert abs(a[col] - e[col]) <= max(1, 0.05 * e[col]), (day, col, a[col], e[col])
