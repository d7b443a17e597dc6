"""Hand-checked cases for event order, ties, NULLs, band edges and segments."""

import datetime as dt

import pytest

from cartwheel.functions.expressions import band_order, price_band
from cartwheel.operators import  users
from tests.events import event, raw_frame


GOLDEN = [
    # session, events, view_to_cart, cart_to_purchase, view_to_purchase
    ("full", [("view", 0), ("cart", 1), ("purchase", 2)], True, True, True),
    ("views", [("view", 0), ("view", 1), ("view", 2)], False, False, False),
    ("abandoned", [("view", 0), ("cart", 1)], True, False, False),
    ("direct", [("view", 0), ("purchase", 1)], False, False, True),
    ("cart_first", [("cart", 0), ("view", 1), ("cart", 2)], False, False, False),
    ("buy_before_cart", [("view", 0), ("purchase", 1), ("cart", 2)], True, False, True),
    ("same_second", [("view", 0), ("cart", 0), ("purchase", 0)], True, True, True),
    ("no_view", [("cart", 0), ("purchase", 1)], False, True, False),
]


@pytest.mark.parametrize("price,band,order", [
    (0.0, "Free ($0)", 0), (0.01, "$0-25", 1), (25.0, "$0-25", 1), (25.01, "$25-50", 2), (50.0, "$25-50", 2),
    (100.0, "$50-100", 3), (250.0, "$100-250", 4), (500.0, "$250-500", 5), (1000.0, "$500-1000", 6),
    (1000.01, "$1000+", 7), (-1.0, None, None), (None, None, None)])
def test_price_band_edges(spark, price, band, order):
    row = spark.createDataFrame([(price,)], "p double").select(
        price_band("p").alias("b"), band_order(price_band("p")).alias("o")).first()
    assert (row["b"], row["o"]) == (band, order)


def test_money_keeps_small_prices_and_leaves_out_absurd_ones(spark):
    from cartwheel.plans.tables import EventTables
    from tests.events import event, raw_frame
    prices = (0.00004, 12.5, float("inf"), 1e36)
    rows = [event("s", 1, "purchase", i, price=p) for i, p in enumerate(prices)]
    assert EventTables(raw_frame(spark, rows)).daily.first()["revenue"] == 12.50004


def test_means_leave_absurd_prices_out_of_their_divisor_too(spark):
    from cartwheel.plans.tables import EventTables
    from tests.events import event, raw_frame
    rows = [event("s", 1, "view", i, price=p) for i, p in enumerate((10.0, 20.0, 1e16, None))]
    assert EventTables(raw_frame(spark, rows)).dim_product.first()["avg_price"] == 15.0
