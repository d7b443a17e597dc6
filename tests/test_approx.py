"""Sketched distinct counts stay within 2% of the exact ones."""

import pytest

from cartwheel.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_cardinalities(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    exact = jobs.cardinalities(spark, d).first().asDict()
    approx = jobs.approx_cardinalities(spark, d).first().asDict()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.02 * v, (k, approx[k], v)


def test_approx_daily_distinct(spark, sf001):
    exact = {r["event_date"]: r for r in jobs.build_daily_funnel(spark, sf001).collect()}
    approx = {r["event_date"]: r for r in jobs.approx_daily_distinct(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for d, e in exact.items():
        a = approx[d]
        assert a["n_events"] == e["n_views"] + e["n_carts"] + e["n_purchases"] or a["n_events"] >= e["n_views"]
        assert abs(a["n_sessions"] - e["n_sessions"]) <= 0.02 * e["n_sessions"]
        assert abs(a["n_users"] - e["n_users"]) <= 0.02 * e["n_users"]
