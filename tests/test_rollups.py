"""Rollups and rankings against rows worked out by hand."""

import pytest
from cartwheel.plans.tables import EventTables
from tests.events import event, raw_frame


@pytest.fixture(scope="module")
def tables(spark):
    """Two sessions view product 1, and one of them carts and buys it; two more view products 2 and 3. Made up for the tests."""
    return EventTables(raw_frame(spark, [
        event("a", 1, "view", 0, code="toys.cars"), event("a", 1, "cart", 1, code="toys.cars"),
        event("a", 1, "purchase", 2, code="toys.cars"), event("b", 1, "view", 0, user=2, code="toys.cars"),
        event("c", 2, "view", 0, user=3, brand="zen", code="home.lamps", price=5.0),
        event("d", 3, "view", 0, user=4, brand=None, code=None),
    ]))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_category_metrics(tables):
    assert rows(tables.categories) == [
        ("home.lamps", 1, 1, 0, 0, 1, 0, 0, 0.0, None, 0.0, 0.0, pytest.approx(1 / 3), 0.0),
        ("toys.cars", 1, 2, 1, 1, 2, 1, 1, 0.5, 1.0, 0.5, 10.0, pytest.approx(2 / 3), 1.0)]


def test_brand_metrics(tables):
    assert rows(tables.brands) == [("acme", 1, 2, 1, 1, 2, 0.5, 1.0, 0.5, 10.0), ("zen", 1, 1, 0, 0, 1, 0.0, None, 0.0, 0.0)]


def test_dim_category(tables):
    assert rows(tables.dim_category) == [("home.lamps", "home", "lamps", 1, 1), ("toys.cars", "toys", "cars", 1, 1)]
