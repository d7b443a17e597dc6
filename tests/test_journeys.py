"""Carts, baskets and split sessions against plain Python versions and rows worked out by hand."""

import os
from collections import defaultdict

import pytest

from cartwheel.operators import journeys
from cartwheel.plans.tables import EventTables
from tests.events import event, raw_frame


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return EventTables.from_folder(spark, os.path.join(data_root, "sf0.001"), ("fact_events",))


def test_cart_outcomes_by_hand(spark):
    found = EventTables(raw_frame(spark, [
        event("a", 1, "purchase", 0), event("a", 1, "cart", 5), event("b", 1, "cart", 6), event("b", 1, "purchase", 65),   # bought later
        event("a", 2, "cart", 1), event("b", 2, "purchase", 1), event("a", 2, "purchase", 1),     # same second, in two sessions
        event("a", 3, "cart", 1), event("a", 3, "view", 2), event("c", 3, "purchase", 2, user=2),  # bought by someone else only
    ]))
    out = {r.product_id: (r.user_id, r.hours_to_purchase, r.outcome) for r in journeys.cart_outcomes(found.fact, found.dim_product).collect()}
    assert out == {1: (1, 1.0, "Later session"), 2: (1, 0.0, "Same session"), 3: (1, None, "Never bought")}


def test_cart_outcomes_equal_a_plain_search(tables):
    events = defaultdict(list)
    for r in tables.fact.collect():
        events[r.user_id, r.product_id].append((r.event_time, r.event_type, r.user_session))
    expected = {}
    for key, steps in events.items():
        carts = [t for t, kind, _ in steps if kind == "cart"]
        if carts:
            bought = min((t for t, kind, _ in steps if kind == "purchase" and t >= min(carts)), default=None)
            same = {s for t, kind, s in steps if kind == "cart" and t == min(carts)} & {s for t, kind, s in steps if kind == "purchase" and t == bought}
            expected[key] = (min(carts), bought, "Never bought" if bought is None else "Same session" if same else "Later session")
    found = journeys.cart_outcomes(tables.fact, tables.dim_product).collect()
    assert len(found) == len(expected) and {r.outcome for r in found} == {"Never bought", "Same session", "Later session"}
    assert {(r.user_id, r.product_id): (r.carted_at, r.bought_at, r.outcome) for r in found} == expected
