"""Readers of the serving snapshot work from its written tables alone."""

import os
import tempfile

import pytest

from cartwheel.plans import builds, snapshot
from cartwheel.plans.tables import EventTables


@pytest.fixture(scope="module")
def root(spark, data_root):
    out = tempfile.mkdtemp(prefix="cartwheel-snap-")
    tables = EventTables.from_folder(spark, os.path.join(data_root, "sf0.001"), builds.READ_SEVERAL_TIMES)
    builds.export_serving_snapshot(spark, tables, out)
    return out


def test_readers_keep_their_order_and_limits(spark, root):
    products = spark.read.parquet(f"{root}/agg_product_metrics").collect()
    expected = [r.product_id for r in sorted(products, key=lambda r: (-r.view_events, r.product_id))]
    assert [r.product_id for r in snapshot.busiest_products(spark, root).collect()] == expected[:25]
    assert [r.product_id for r in snapshot.busiest_products(spark, root, limit=None).collect()] == expected
    cells = snapshot.all_readers(spark, root).collect()
    assert {c.reader for c in cells} <= set(snapshot.READERS)
    assert [int(c.number_value) for c in sorted(cells, key=lambda c: c.position) if (c.reader, c.column_name) == ("agg_product_metrics", "product_id")] == expected[:25]
    days = sorted((c.position, c.text_value) for c in cells if (c.reader, c.column_name) == ("agg_daily_funnel", "event_date"))
    assert [d for _, d in days] == sorted(d for _, d in days) and days[0] == (1, "2026-03-01")


def test_category_lookup_is_exact(spark, root):
    stored = spark.read.parquet(f"{root}/snapshot_category_price_band_conversion").where("category = 'Uncategorized'").count()
    assert snapshot.category_price_bands(spark, root).count() == stored > 0
    assert [snapshot.category_price_bands(spark, root, c).count() for c in ("uncategorized", "Uncategorized ", "", None)] == [0] * 4
