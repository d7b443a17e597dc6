"""Price periods and the breakdown of a conversion change, by hand and by adding up."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from cartwheel.operators import changes
from cartwheel.plans.tables import EventTables


def test_conversion_change_adds_up(spark, data_root):
    fact = EventTables.from_folder(spark, os.path.join(data_root, "sf0.01"), ("fact_events",)).fact
    found = changes.conversion_change_breakdown(fact).collect()
    weeks = [fact.where(f"event_date >= '{a}' and event_date < '{b}'") for a, b in (("2026-04-13", "2026-04-20"), ("2026-04-20", "2026-04-27"))]
    (av, ap), (bv, bp) = [(w.where("event_type = 'view'").count(), w.where("event_type = 'purchase'").count()) for w in weeks]
    totals = defaultdict(lambda: [0] * 5)
    for r in found:
        totals[r.dimension] = [x + y for x, y in zip(totals[r.dimension], (r.a_views, r.b_views, r.a_purchases, r.b_purchases, r.change_pct))]
        assert r.rate_effect_pct + r.traffic_effect_pct == pytest.approx(r.change_pct, abs=2e-6)
    assert dict(totals) == {d: [av, bv, ap, bp, pytest.approx(100 * (bp / bv - ap / av), abs=1e-3)] for d in ("category", "price_band", "user_type")}
    firsts = fact.groupBy("user_id").agg({"event_date": "min"}).toDF("user_id", "first")
    new = weeks[1].join(firsts, "user_id").where("event_type = 'view' and first >= '2026-04-20'").count()
    assert next(r.b_views for r in found if r.value == "new") == new
