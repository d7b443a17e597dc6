"""The figures behind answers, on a made-up log small enough to work them out by hand."""

import pytest

from cartwheel.operators.questions import EVIDENCE, answer_evidence
from cartwheel.plans.tables import EventTables
from tests.events import event, raw_frame

# product: category, brand, price, sessions that view it, that cart it, that buy it
PRODUCTS = {1: ("a.x", "p", 10.0, 600, 600, 300), 2: ("a.x", "p", 10.0, 700, 70, 70), 3: ("b.y", "q", 30.0, 800, 80, 80), 4: ("b.y", "q", 30.0, 1200, 0, 0)}


def test_evidence(spark):
    rows = [event(f"{product}-{i}", product, kind, minute, user=i, price=price, brand=brand, code=code)
            for product, (code, brand, price, *steps) in PRODUCTS.items()
            for minute, (kind, n) in enumerate(zip(("view", "cart", "purchase"), steps)) for i in range(n)]
    tables = EventTables(raw_frame(spark, rows), write_once=("fact_events", "session_product_funnel", "event_summary", "pair_summary"))
    found = {(r.intent, r.fact): (r.subject, r.value, r.has_data) for r in answer_evidence(tables).collect()}
    near = pytest.approx
    assert set(found) == set(EVIDENCE) and len(EVIDENCE) == 12
    assert found.pop(("funnel_dropoff", "worst_stage"))[1:] == (near(100 * 2550 / 3300), True)
    assert {fact: row for (_, fact), row in found.items()} == {
        "overall": (None, near(40), True), "worst_category": ("a.x", near(100 * 300 / 670), True),
        "widest_gap": ("b.y", near(100 * 2000 / 3300 - 100 * 2400 / 6100), True), "flagged_products": (None, 1, True), "first_product": ("4", 0, True),
        "revenue": ("2026-03-09", None, False), "top_mover": (None, None, False),
        "best_band": ("$0-25", near(100 * 370 / 1300), True), "worst_band": ("$25-50", near(4), True),
        "top_brand": ("p", near(3700), True), "top_category": ("a.x", near(3700), True)}
